"""Batch and streaming readers for the application's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream skips newly copied files whose modification time is over a week old.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

SCHEMAS = {
    "topic_records": (
        "topic string, partition_no bigint, offset_no bigint, record_key string, payload string,"
        " sent_at timestamp, arrived_at timestamp"
    ),
    "person_lines": "line_no bigint, arrived_at timestamp, line_text string",
    "tenant_files": "file_path string, modified_at timestamp, file_text string",
    "http_posts": "post_id bigint, arrived_at timestamp, endpoint string, body string",
    "queue_messages": "message_id bigint, queue_name string, arrived_at timestamp, body string",
    "exchange_messages": (
        "message_id bigint, exchange_name string, routing_key string, arrived_at timestamp,"
        " body string"
    ),
    "queue_bindings": (
        "exchange_name string, exchange_kind string, binding_key string, queue_name string"
    ),
    "stored_events": (
        "id bigint, tid string, mid string, did string, times bigint, create_at string,"
        " update_at string"
    ),
    "stored_persons": "name string, sex string, age int",
    "stored_name_counts": "name string, total bigint",
    "students": (
        "idcardnum bigint, column1 struct<name: string, identy_num: string>,"
        " column2 struct<age: int>"
    ),
    "student_upserts": (
        "upsert_id bigint, arrived_at timestamp, idcardnum bigint, set_columns array<string>,"
        " name string, identy_num string, age int"
    ),
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def stream_table(
    spark: SparkSession, base_path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that also picks up files added later.

    By default, all pending files form one micro-batch, so their order does not matter. Set
    ``files_per_batch`` to process a backlog incrementally if files were written in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(**ANY_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a folder or glob; the braces turn a single file name into a glob.
    return reader.parquet(f"{base_path}/{{{name}.parquet}}")
