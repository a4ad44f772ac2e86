import math

import numpy as np
import pytest

from docforge.llm.quality import (
    MIN_VARIANCE,
    STATISTICS,
    QualityModel,
    document_statistics,
)
from tests.llm.corpora import EDGE_CASE_DOCS, corpus
from tests.support import make_df

SCHEMA = "statistics array<double>, quality int"


def test_computes_statistics_for_short_text(spark):
    ((_, actual),) = document_statistics(
        corpus(spark, [(1, "go go go go\nSTOP! 42 ##")])
    ).collect()
    sizes = [7, 17 / 7, 3.5]
    counts = [2, 1, 1, 1, 3, 3, 1, 3]
    ratios = [3 / 18, *(count / 8 for count in counts)]
    assert actual == pytest.approx(
        [*map(math.log1p, sizes), *(math.asin(ratio**0.5) for ratio in ratios)]
    )


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(0, 1.5, (150, num_features)),
        rng.normal(0.3, 1, (450, num_features)),
    ]
    rows = [
        (features.tolist(), label)
        for label, samples in enumerate(class_samples)
        for features in samples
    ]
    invalid_rows = [(rows[0][0], None), (rows[0][0], 7), (None, 1)]
    model = QualityModel.fit(
        make_df(spark, SCHEMA, rows + invalid_rows).repartition(3),
        pooling=0.2,
        shrinkage=0.1,
    )

    all_samples = np.concatenate(class_samples)
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        blended_cov = 0.8 * class_cov + 0.2 * (class_covs[0] + 3 * class_covs[1]) / 4
        shrunk_cov = 0.9 * blended_cov + np.diag(
            0.1 * all_samples.var(axis=0) + MIN_VARIANCE
        )
        deviations = all_samples - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [row.score for row in model.score(make_df(spark, SCHEMA, rows)).collect()]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-8)


def test_scores_edge_case_texts_with_only_two_training_examples(spark):
    stats_df = document_statistics(corpus(spark, EDGE_CASE_DOCS + EDGE_CASE_DOCS[:1]))
    model = QualityModel.fit(
        stats_df.filter("doc_id IN (902, 903)").selectExpr(
            "*", "doc_id - 902 AS quality"
        )
    )
    rows = model.score(stats_df).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[900] == scores[901] == scores[902] < 0.5 < scores[903]
    assert model.score(document_statistics(corpus(spark, []))).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 0, 0, None], 0.2)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    features = [1.0] * len(STATISTICS)
    model = QualityModel.fit(
        make_df(spark, SCHEMA, [(features, label) for label in labels])
    )
    assert model.score(
        make_df(spark, SCHEMA, [(features, None)])
    ).first().score == pytest.approx(score)
