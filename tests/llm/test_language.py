import random
import statistics

import numpy as np
import pytest

from docforge.llm.language import (
    LanguageModel,
    TrainingConfig,
    _sample_training_examples,
)
from tests.llm.corpora import corpus
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {"aa": "ka lo mi ne tu", "bb": "ka lo mi ne zö", "cc": "да не ко ли мы"}


def make_sentence(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def make_labelled_docs(ids: range, longest: int = 40) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (n, make_sentence(languages[n % 3], 1 + n % longest, n), languages[n % 3])
        for n in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [(-1, None, "dd"), (-2, "12 34", "dd"), (-3, "zözö", None)]
    return LanguageModel.fit(
        corpus(spark, make_labelled_docs(range(1500)) + edge_case_docs, SCHEMA)
    )


def test_predictions_on_unseen_texts_are_accurate_and_calibrated(spark, model):
    docs = make_labelled_docs(range(5000, 8000), longest=20)
    rows = sorted(model.predict(corpus(spark, docs, SCHEMA).drop("lang")).collect())
    correct = [
        row.language == language
        for row, (_, _, language) in zip(rows, docs, strict=True)
    ]
    assert model.languages == tuple(SYLLABLES)
    assert statistics.mean(correct) > 0.94
    assert statistics.mean(row.score for row in rows) == pytest.approx(
        statistics.mean(correct), abs=0.03
    )
    assert (
        statistics.mean(
            is_correct for row, is_correct in zip(rows, correct) if row.rejected
        )
        < 0.75
    )


def test_predict_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        make_sentence("aa", 20_000, 1) + " " + make_sentence("cc", 300_000, 2)
    )
    texts = [
        None,
        "",
        " \n",
        "12 ?! ́ 😀",
        mixed_language_text,
        "这是 一种 没有 学过 的 语言",
        "ДАНЕ КОЛИ МЫДА!",
    ]
    docs = [*enumerate(texts), (6, texts[6])]
    rows = sorted(model.predict(corpus(spark, docs)).collect())
    assert [row[1:] for row in rows[:4]] == [("und", 0.0, True)] * 4
    assert (
        (rows[4].language, rows[4].rejected)
        == (rows[6].language, rows[6].rejected)
        == ("cc", False)
    )
    assert rows[5].rejected and rows[5].language in SYLLABLES
    assert rows[6] == rows[7] and len(rows) == 8
    assert model.predict(corpus(spark, [])).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = corpus(
        spark, make_labelled_docs(range(900)) + [(-1, "rare", "dd")], SCHEMA
    )
    config = TrainingConfig(max_rows=80, steps=20)
    label_counts = to_multiset(
        _sample_training_examples(docs_df, config, "text", "lang").select("label")
    )
    assert label_counts.total() <= 80 and len(label_counts) == 4
    model_a, model_b = (
        LanguageModel.fit(docs_df.repartition(num_partitions), config)
        for num_partitions in (1, 3)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


@pytest.mark.parametrize(
    ("known", "answer"),
    [
        ([], ("und", 0.0)),
        ([(1, "kalo", None)], ("und", 0.0)),
        ([(1, "kalo", "aa")], ("aa", 1.0)),
    ],
)
def test_model_with_at_most_one_language_rejects_only_texts_without_letters(
    spark, known, answer
):
    model = LanguageModel.fit(corpus(spark, known, SCHEMA), TrainingConfig(steps=5))
    predictions_df = model.predict(corpus(spark, [(1, "mine"), (2, "42")]))
    assert to_multiset(predictions_df) == to_multiset(
        [(1, *answer, False), (2, "und", 0.0, True)]
    )
