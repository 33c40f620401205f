"""Anomaly detection and forecasting for daily event volumes per tenant."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.times import utc_date
from tallyflow.operators.joins import null_safe_join
from tallyflow.plans.events.reports import created_at
from tallyflow.scratch import materialize
from tallyflow.sources.tables import read_table

LOOKBACK_DAYS = 28
# Just above 3, so that floating-point error cannot flag a score of exactly 3.
Z_SCORE_THRESHOLD = 3.000001
HALF_LIFE_DAYS = 28


def compute_daily_volumes(events: DataFrame) -> DataFrame:
    """Count rows per tenant and ``day`` as ``n_rows``, excluding rows without a valid timestamp.

    The result has at most one row per tenant and day, so per-tenant window partitions stay small.
    """
    grouped = events.groupBy("tid", utc_date(created_at()).alias("day"))
    return materialize(grouped.agg(F.count("*").alias("n_rows"))).filter(
        F.col("day").isNotNull()
    )


def detect_anomalies(
    volumes: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return days with a z-score above 3 relative to the tenant's previous ``lookback_days``.

    Missing days are not zero-filled, since they add nothing to either sum and cannot be flagged.
    """
    lookback_window = (
        Window.partitionBy("tid")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    volume = F.col("n_rows").cast("decimal(18, 0)")
    total = F.zeroifnull(F.sum(volume).over(lookback_window))
    sum_squares = F.zeroifnull(F.sum(volume * volume).over(lookback_window))
    with_stats = volumes.withColumns(
        {
            "expected": total.cast("double") / lookback_days,
            "spread": F.greatest(
                F.sqrt(sum_squares * lookback_days - total * total) / lookback_days,
                F.lit(1.0),
            ),
        }
    )
    first_scored_day = volumes.agg(F.date_add(F.min("day"), lookback_days)).scalar()
    z_score = (F.col("n_rows") - F.col("expected")) / F.col("spread")
    scored = with_stats.filter(F.col("day") >= first_scored_day).withColumn(
        "score", z_score
    )
    return scored.filter(F.col("score") > Z_SCORE_THRESHOLD)


def _compute_weekday_seasonality(
    history: DataFrame, decay: Column
) -> tuple[Column, float]:
    """Compute weekday seasonality across all tenants.

    Return a column with the decay-weighted mean volume for the weekday of ``day``, and the
    decay-weighted total volume of ``history``.
    """
    daily_totals = history.groupBy("day").agg(F.sum("n_rows").alias("n_rows"))
    weekday_totals = daily_totals.groupBy(F.weekday("day")).agg(
        F.sum(F.col("n_rows") * decay), F.sum(decay)
    )
    weekday_means, decayed_sum = [0.0] * 7, 0.0
    for weekday, volume, weight in weekday_totals.collect():
        weekday_means[weekday] = volume / weight if weight else 0.0
        decayed_sum += volume
    return F.get(F.lit(weekday_means), F.weekday("day")), decayed_sum


def forecast(volumes: DataFrame, start: date, horizon_days: int = 7) -> DataFrame:
    """Forecast each tenant's volume for ``horizon_days`` from ``start``, using only earlier days.

    Each tenant is modelled as a share of a weekday seasonality common to all tenants. Recent days
    are weighted more heavily, and spikes are clipped so that they do not inflate the share.
    ``forecast`` is the median of a Poisson distribution with the modelled mean. The output also
    includes the ``actual`` volume and a ``baseline``, the mean of the last four weeks.
    """
    history = volumes.filter(F.col("day") < start)
    age_days = F.date_diff(F.lit(start), "day")
    volume = F.col("n_rows")
    decay = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    weekday_mean, decayed_sum = _compute_weekday_seasonality(history, decay)
    weight = F.try_divide(decay, F.lit(decayed_sum))

    raw_mean = F.sum(volume * weight).over(Window.partitionBy("tid")) * weekday_mean
    clipped = history.withColumn(
        "clipped", F.least(volume, raw_mean + 3 * F.sqrt(raw_mean) + 1)
    )
    recent_volume = F.when(age_days <= LOOKBACK_DAYS, volume).otherwise(0)
    tenant_stats = clipped.groupBy("tid").agg(
        F.zeroifnull(F.sum(F.col("clipped") * weight)).alias("share"),
        (F.sum(recent_volume) / LOOKBACK_DAYS).alias("baseline"),
    )

    forecast_day = F.explode(
        F.sequence(F.lit(start), F.date_add(F.lit(start), horizon_days - 1))
    )
    with_actuals = null_safe_join(
        tenant_stats.withColumn("day", forecast_day), volumes, ["tid", "day"], "left"
    )
    poisson_median = F.floor(F.col("share") * weekday_mean + 1 / 3).cast("double")
    return with_actuals.select(
        "tid",
        "day",
        F.zeroifnull(volume).alias("actual"),
        "baseline",
        poisson_median.alias("forecast"),
    )


def warning_volume_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Flag spikes in each tenant's daily event volume relative to the previous four weeks."""
    return detect_anomalies(
        compute_daily_volumes(read_table(spark, tables, "stored_events"))
    )


def warning_volume_forecast(
    spark: SparkSession, tables: str, start: date = date(2024, 12, 24)
) -> DataFrame:
    """Forecast each tenant's daily event volume for the week beginning on ``start``."""
    return forecast(
        compute_daily_volumes(read_table(spark, tables, "stored_events")), start
    )
