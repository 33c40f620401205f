"""Prediction of which warning keys will recur within a week, to prioritize device servicing."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import utc_date
from tallyflow.operators.frames import union_by_name
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.plans.events.reports import created_at
from tallyflow.scratch import materialize, create_scratch_folder
from tallyflow.sources.tables import read_table

PREDICTION_HORIZON = timedelta(days=7)
RECENCY_WINDOW = timedelta(days=28)
_FEATURES = ["n_before", "active_days", "recent_days"]


def count_by_key_and_day(events: DataFrame) -> DataFrame:
    """Count events per key and ``day`` as ``n_rows``, excluding rows with invalid timestamps."""
    grouped = events.groupBy(*KEY_COLUMNS, utc_date(created_at()).alias("day"))
    return materialize(grouped.agg(F.count("*").alias("n_rows"))).filter(
        F.col("day").isNotNull()
    )


def _build_labeled_examples(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Compute each key's features as of ``cutoff`` and whether it ``recurred`` within the horizon."""
    day = F.col("day")
    examples = daily_counts.groupBy(*KEY_COLUMNS).agg(
        F.sum(F.when(day < cutoff, F.col("n_rows"))).alias("n_before"),
        F.count_if(day < cutoff).alias("active_days"),
        F.count_if((day >= cutoff - RECENCY_WINDOW) & (day < cutoff)).alias(
            "recent_days"
        ),
        F.bool_or((day >= cutoff) & (day < cutoff + PREDICTION_HORIZON)).alias(
            "recurred"
        ),
    )
    return examples.filter(F.col("active_days") > 0)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*map(F.log1p, _FEATURES))))


def train_model(daily_counts: DataFrame, cutoff: date, model_dir: Folder) -> None:
    """Fit a logistic regression to outcomes in the week before ``cutoff``; save to a new folder.

    Keys with identical features and labels are collapsed into one weighted example. A prior of one
    example per class keeps the fit well defined when the history is too short to contain both.
    """
    label = F.col("recurred").cast("long").alias("label")
    examples = (
        _build_labeled_examples(daily_counts, cutoff - PREDICTION_HORIZON)
        .groupBy(*_FEATURES, label)
        .count()
    )
    class_labels = daily_counts.sparkSession.range(2, numPartitions=1).toDF("label")
    prior = class_labels.withColumns(dict.fromkeys([*_FEATURES, "count"], F.lit(1)))
    training_df = materialize(union_by_name(examples, prior))
    estimator = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=25, tol=1e-5
    )
    estimator.fit(_with_features(training_df)).save(model_dir.path)


def score(daily_counts: DataFrame, cutoff: date, model_dir: Folder) -> DataFrame:
    """Use the saved model to predict recurrence ``probability`` for keys seen before ``cutoff``."""
    model = LogisticRegressionModel.load(model_dir.path)
    predictions = model.transform(
        _with_features(_build_labeled_examples(daily_counts, cutoff))
    )
    probability = vector_to_array("probability")[1]
    return predictions.select(
        *KEY_COLUMNS, "n_before", "recurred", probability.alias("probability")
    )


def warning_recurrence_model(
    spark: SparkSession, tables: str, cutoff: date = date(2024, 12, 24)
) -> DataFrame:
    """Return predicted and actual recurrence of stored keys for the week starting at ``cutoff``."""
    daily_counts = count_by_key_and_day(read_table(spark, tables, "stored_events"))
    model_dir = create_scratch_folder(spark, "recurrence") / "model"
    train_model(daily_counts, cutoff, model_dir)
    return score(daily_counts, cutoff, model_dir)
