"""Reports on the offsets and timestamps of a record log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import times
from tallyflow.operators.ordering import PrecedingLastValue, with_ordered_scans
from tallyflow.scratch import materialize
from tallyflow.sources.tables import read_table
from tallyflow.sources.topics import RECORD_IDENTITY, TOPIC_PARTITION

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000
_UNKNOWN_FLAG = 0


def _summarize_offset_blocks(records: DataFrame) -> DataFrame:
    """Summarize each block of 64 consecutive offsets with a bitmap to reduce shuffle size."""
    offset = F.col("offset_no")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    blocks = records.groupBy(
        *TOPIC_PARTITION, offset.bitwiseAND(-64).alias("base")
    ).agg(
        F.bin(F.bit_or(bitmask)).alias("bits"),
        F.bit_count(F.bit_or(bitmask)).alias("n_records"),
        F.count("*").alias("n_rows"),
    )
    # The binary string runs from the highest offset present down to the block's base offset.
    last_offset = F.col("base") + (F.length("bits") - 1)
    trimmed_bits = F.rtrim("bits", F.lit("0"))
    gaps = F.regexp_extract_all(trimmed_bits, F.lit("0+"), 0)
    return blocks.select(
        *TOPIC_PARTITION,
        (last_offset - (F.length(trimmed_bits) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        "n_records",
        "n_rows",
        F.size(gaps).alias("n_gaps"),
        F.length(F.array_max(gaps)).alias("longest_gap"),
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count each partition's distinct, duplicate and missing offsets, and measure its gaps."""
    blocks = with_ordered_scans(
        materialize(_summarize_offset_blocks(records)),
        TOPIC_PARTITION,
        ["first_offset"],
        {"previous_offset": PrecedingLastValue("last_offset")},
    )
    gap_before = F.col("first_offset") - F.col("previous_offset") - 1
    first = F.min("first_offset")
    last = F.max("last_offset")
    n_records = F.sum("n_records")
    return blocks.groupBy(*TOPIC_PARTITION).agg(
        first.alias("first_offset"),
        last.alias("last_offset"),
        n_records.alias("n_records"),
        (F.sum("n_rows") - n_records).alias("n_repeats"),
        (last - first - n_records + 1).alias("n_missing"),
        (F.sum("n_gaps") + F.count_if(gap_before > 0)).alias("n_gaps"),
        F.max(F.greatest("longest_gap", gap_before, F.lit(0))).alias("longest_gap"),
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles in seconds per topic and hour. The maximum is exact."""
    delay = (
        F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    ) / times.MICROS_PER_SECOND
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        records.filter(F.col("sent_at").isNotNull())
        .groupBy(
            "topic",
            times.tumbling_window_start(F.col("arrived_at"), times.HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            F.count("*").alias("n_records"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def format_date_labels(records: DataFrame) -> DataFrame:
    """Format each record's send time in every date label pattern and as year and month strings."""
    sent_at = F.col("sent_at")
    flags = times.DATE_LABEL_PATTERNS
    return records.select(
        *RECORD_IDENTITY,
        *(
            times.format_date_label(sent_at, flag).alias(f"flag_{flag}")
            for flag in flags
        ),
        times.format_date_label(sent_at, _UNKNOWN_FLAG).alias("flag_other"),
        times.year_text(sent_at).alias("year_text"),
        times.month_text(sent_at).alias("month_text"),
    )


def topic_offset_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the record log for missing and duplicate offsets that would distort its counts."""
    return audit_offsets(read_table(spark, tables, "topic_records"))


def arrival_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Report arrival delay quantiles to help choose how long a job should wait for late data."""
    return estimate_delay_quantiles(read_table(spark, tables, "topic_records"))


def record_date_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date labels for the send time of every record in the log."""
    return format_date_labels(read_table(spark, tables, "topic_records"))
