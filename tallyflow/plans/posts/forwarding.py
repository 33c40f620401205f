"""Forward posted JSON arrays to the warning topic and posted events to the event queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.json_values import (
    allow_duplicate_json_keys,
    parse_json_lossless,
    parse_lenient_json,
    write_exactly,
)
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.messages import mark_errors
from tallyflow.plans.events.messages import EVENT_QUEUE, KEY_COLUMNS
from tallyflow.plans.events.store import open_event_table
from tallyflow.plans.monitoring.history import WarningCountJob
from tallyflow.plans.monitoring.records import BATCH_SECONDS, WARNING_TOPIC
from tallyflow.scratch import cached, create_scratch_folder
from tallyflow.sinks.quarantine import OnError, Quarantine
from tallyflow.sinks.queues import QueuePublisher, Queues
from tallyflow.sinks.topics import TopicLog, TopicPublisher
from tallyflow.sources.tables import stream_table
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up

# HTTP endpoints for an array of warnings and for a single event.
ARRAY_ENDPOINT = "/kafka/producer"
EVENT_ENDPOINT = "/sendMsg"
POSTS = "posts"


def validate_posts(posts: DataFrame) -> DataFrame:
    """Normalize each ``body`` into a single-line JSON ``message`` and flag invalid posts.

    Numbers keep their original formatting. For invalid posts, ``flaw`` is ``unknown_endpoint``, or
    ``bad_body`` if the body does not match the format its endpoint expects.
    """
    allow_duplicate_json_keys(posts.sparkSession)
    endpoint, body = F.col("endpoint"), F.col("body")
    array_json = write_exactly(parse_json_lossless(body, "array<variant>"))
    # A map preserves field order, which determines precedence between two spellings of a name.
    object_json = write_exactly(parse_json_lossless(body, "map<string, variant>"))
    expects_array = endpoint == ARRAY_ENDPOINT
    expects_event = endpoint == EVENT_ENDPOINT
    message = F.when(expects_array, array_json).when(expects_event, object_json)
    error_code = F.when(expects_array | expects_event, "bad_body").otherwise(
        "unknown_endpoint"
    )
    error = F.when(F.col("message").isNull(), error_code)
    return mark_errors(posts.withColumn("message", message), error, body).drop("body")


def forward_stage(
    posts: DataFrame,
    topics: TopicPublisher,
    queues: QueuePublisher,
    quarantine: Quarantine,
    checkpoint: Folder,
) -> Stage:
    """Build a stage that forwards each valid post as a keyless topic record or a queue message."""

    def forward_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            valid_posts = quarantine.screen(
                batch.rows, ["post_id", "endpoint"], batch.label
            )
            records = valid_posts.filter(F.col("endpoint") == ARRAY_ENDPOINT).select(
                F.lit(WARNING_TOPIC).alias("topic"),
                F.col("message").alias("payload"),
                "arrived_at",
                F.lit(POSTS).alias("source"),
                F.col("post_id").alias("source_position"),
            )
            topics.publish(records, batch.label)
            messages = valid_posts.filter(F.col("endpoint") == EVENT_ENDPOINT).select(
                F.lit(EVENT_QUEUE).alias("queue_name"),
                F.lit(POSTS).alias("sender"),
                F.col("post_id").alias("message_id"),
                F.col("message").alias("body"),
            )
            queues.publish(messages, batch.label)

    return Stage(validate_posts(posts), forward_batch, checkpoint)


def read_post_outcomes(
    topics: TopicLog, queues: Queues, quarantine: Quarantine
) -> DataFrame:
    """Return the outcome of each post: sent to a topic, sent to a queue or quarantined."""
    topic_posts = topics.read().select(
        F.col("source_position").alias("post_id"),
        F.lit("topic").alias("outcome"),
        F.col("topic").alias("destination"),
        F.json_array_length("payload").alias("n_elements"),
        F.col("payload").alias("message"),
    )
    queue_posts = queues.read().select(
        F.col("message_id").alias("post_id"),
        F.lit("queue").alias("outcome"),
        F.col("queue_name").alias("destination"),
        F.col("body").alias("message"),
    )
    quarantined_posts = quarantine.read().select(
        parse_lenient_json(F.col("origin"), "post_id bigint")["post_id"].alias(
            "post_id"
        ),
        F.col("flaw").alias("outcome"),
    )
    return union_by_name(topic_posts, queue_posts, quarantined_posts)


class PostsToEventsJob:
    """End-to-end pipeline from posts to the event table: forward, count and store.

    Posted events go straight to the event queue alongside the aggregated counts, so they never
    affect a count. Each is stored under a generated ID, so a post cannot overwrite a row either.
    """

    def __init__(
        self,
        posts: DataFrame,
        output: Folder,
        checkpoint: Folder,
        interval_seconds: int = BATCH_SECONDS,
        on_error: OnError = OnError.QUARANTINE,
    ):
        self.topics = TopicLog(output / "topics")
        self.events = open_event_table(output / "event", append_only=True)
        settings = WARNING_TOPIC, interval_seconds, on_error
        count_job = WarningCountJob(
            self.topics.stream(), output, checkpoint, *settings, self.events
        )
        self.queues = count_job.queues
        self.quarantine = count_job.quarantine
        self.stages = [
            forward_stage(
                posts, self.topics, self.queues, self.quarantine, checkpoint / "forward"
            ),
            *count_job.stages,
        ]

    def read(self) -> DataFrame:
        """Return events with their ``origin``: ``counted``, or ``direct`` with a ``post_id``."""
        is_direct = F.col("sender") == POSTS
        return self.events.read().select(
            F.when(is_direct, "direct").otherwise("counted").alias("origin"),
            F.when(is_direct, F.col("message_id")).alias("post_id"),
            *KEY_COLUMNS,
            "times",
            "create_at",
            "update_at",
        )


def post_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and forward the received posts, and return the outcome of each."""
    scratch_dir = create_scratch_folder(spark, "post-ingest")
    sinks = (
        TopicLog(scratch_dir / "topics"),
        Queues(scratch_dir / "queues"),
        Quarantine(scratch_dir / "refused"),
    )
    posts = stream_table(spark, tables, "http_posts")
    catch_up(forward_stage(posts, *sinks, scratch_dir / "checkpoint"))
    return read_post_outcomes(*sinks)


def posts_to_event_table(spark: SparkSession, tables: str) -> DataFrame:
    """Run the received posts through the pipeline into an empty event table and return its rows."""
    scratch_dir = create_scratch_folder(spark, "posts-to-events")
    job = PostsToEventsJob(
        stream_table(spark, tables, "http_posts"),
        scratch_dir,
        scratch_dir / "checkpoint",
    )
    catch_up(*job.stages, drain=True)
    return job.read()
