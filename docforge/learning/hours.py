"""Regression model that estimates course duration from categorical features."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = (
    "training_type",
    "course_level",
    "delivery_method",
    "course_priority",
    "target_audience",
    "source_system",
)

# Small enough to solve the regression in a single pass, regardless of feature cardinality.
NUM_FEATURES = 512


def with_estimated_hours(courses: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``estimated_hours`` to ``courses``, training on ``FEATURE_COLUMNS`` and ``known_hours`` in ``train_df``.

    Durations vary multiplicatively, so a ridge regression is fitted to log hours. Predictions are clipped to
    the training range, and are null only if no training row has positive hours.
    """
    train_df = train_df.filter("known_hours > 0")
    min_hours, max_hours = train_df.agg(
        F.min("known_hours"), F.max("known_hours")
    ).first()
    if min_hours == max_hours:
        return courses.withColumn("estimated_hours", F.lit(min_hours).cast("double"))
    stages = [
        FeatureHasher(
            inputCols=[f"_{name}" for name in FEATURE_COLUMNS],
            outputCol="features",
            numFeatures=NUM_FEATURES,
        ),
        LinearRegression(solver="normal", regParam=0.001, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(
        _normalize_features(train_df).withColumn("label", F.log("known_hours"))
    )
    estimate = F.least(
        F.greatest(F.exp("prediction"), F.lit(min_hours)), F.lit(max_hours)
    )
    return model.transform(_normalize_features(courses)).select(
        *courses.columns, estimate.alias("estimated_hours")
    )


def _normalize_features(courses: DataFrame) -> DataFrame:
    """Add trimmed, lowercased copies of the feature columns, treating missing values as a separate category."""
    return courses.selectExpr(
        "*",
        *[f"coalesce(lower(trim({name})), '') AS _{name}" for name in FEATURE_COLUMNS],
    )
