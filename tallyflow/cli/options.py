"""Argument parser and option definitions for each CLI command."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable

from tallyflow.catalog import table_queries
from tallyflow.cli import commands
from tallyflow.plans.archive.topics import ARCHIVE_INTERVAL_SECONDS, TARGET_FILE_BYTES
from tallyflow.plans.monitoring.records import BATCH_SECONDS, WARNING_TOPIC
from tallyflow.plans.persons.counts import SLIDE_SECONDS, WINDOW_SECONDS
from tallyflow.plans.tenants.replay import TOPIC_PREFIX
from tallyflow.plans.topics.consumers import WORD_BATCH_SECONDS, WORDS_TOPIC
from tallyflow.sinks.quarantine import OnError

Option = Callable[[ArgumentParser], object]


def _option(name: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _mutually_exclusive_group(*options: Option, required: bool = True) -> Option:
    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=required)
        for option in options:
            option(group)

    return add_group


def _tables_option(required: bool = False) -> Option:
    return _option(
        "--tables", "folder that holds the Parquet tables", required=required
    )


def _jdbc_option(required: bool = False) -> Option:
    return _option(
        "--jdbc", "use the tables of this database", metavar="URL", required=required
    )


def _streaming_options(default_interval: int = BATCH_SECONDS) -> list[Option]:
    return [
        _OUTPUT,
        _option("--checkpoint", "folder from which the job resumes", required=True),
        _option(
            "--interval",
            "seconds per batch (%(default)s)",
            type=int,
            default=default_interval,
        ),
        _option("--files-per-batch", "read a table's backlog in steps", type=int),
        _option(
            "--preview",
            "also print so many rows of each batch",
            type=int,
            metavar="ROWS",
        ),
        _mutually_exclusive_group(
            _option("--live", "run until SIGINT or SIGTERM", action="store_true"),
            _option(
                "--drain",
                "the input is complete; publish all of it",
                action="store_true",
            ),
            required=False,
        ),
    ]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _record_source_options(default_topics: str = WARNING_TOPIC) -> list[Option]:
    return [
        _mutually_exclusive_group(
            _tables_option(),
            _option("--kafka", "read from these Kafka servers", metavar="SERVERS"),
        ),
        _KAFKA_OPTION,
        _option(
            "--topics",
            "comma-separated topic names (%(default)s)",
            default=default_topics,
        ),
    ]


def _query_name(parser: ArgumentParser) -> None:
    queries = table_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )


_OUTPUT = _option(
    "--output", "folder for everything that the job writes", required=True
)
_RESULT_OUTPUT = _option(
    "--output", "write the result to this new folder instead of printing it"
)
_AMQP = _option("--amqp", "publish to this broker instead of a folder", metavar="URL")
_FILE_SIZE = _option(
    "--target-bytes", "size of a merged file", type=int, default=TARGET_FILE_BYTES
)
_ON_ERROR = _option(
    "--on-error",
    "what to do with flawed input (%(default)s)",
    type=OnError,
    choices=list(OnError),
    default=OnError.QUARANTINE,
)
_KAFKA_OPTION = _option(
    "--kafka-option",
    "an option of Spark's Kafka connector, such as startingOffsets=earliest; may be repeated",
    metavar="NAME=VALUE",
    type=_setting,
    action="append",
    default=[],
)
_LINE_SOURCE = _mutually_exclusive_group(
    _tables_option(),
    _option("--text-folder", "folder in which text files appear"),
    _option("--socket", "read lines from this peer", metavar="HOST:PORT"),
)
_PERSON_TABLES = [
    _option("--person-table", "folder of the person table"),
    _option("--count-table", "folder of the count table"),
    _jdbc_option(),
]
_PRODUCER = [
    _option(
        "--kafka",
        "publish to these Kafka servers instead of a folder",
        metavar="SERVERS",
    ),
    _KAFKA_OPTION,
]
_REPLAY = [
    _option("--input", "folder of JSON array files", required=True),
    _option(
        "--topic-prefix",
        "goes before the tenant's id (%(default)s)",
        default=TOPIC_PREFIX,
    ),
    *_PRODUCER,
    _ON_ERROR,
]

_COMMANDS: dict[Callable, list[Option]] = {
    commands.warning_counts: [
        *_record_source_options(),
        *_streaming_options(),
        _jdbc_option(),
        _option(
            "--acknowledge", "take stored messages off the queue", action="store_true"
        ),
        _ON_ERROR,
    ],
    commands.publish_totals: [
        *_record_source_options(),
        *_streaming_options(),
        _AMQP,
        _ON_ERROR,
    ],
    commands.store_events: [
        _mutually_exclusive_group(
            _tables_option(),
            _option("--queues", "queue folder that another job writes"),
        ),
        *_streaming_options(),
        _jdbc_option(),
        _ON_ERROR,
    ],
    commands.recover_warnings: [
        _option("--quarantine", "quarantine folder of a count job", required=True),
        _option(
            "--topics",
            "rescue records of these topics (%(default)s)",
            default=WARNING_TOPIC,
        ),
        _option(
            "--target-topic", "topic to publish to (%(default)s)", default=WARNING_TOPIC
        ),
        *_PRODUCER,
        *_streaming_options(),
    ],
    commands.export_events: [
        _jdbc_option(required=True),
        _option(
            "--connections",
            "slices read in parallel (%(default)s)",
            type=int,
            default=8,
        ),
        _OUTPUT,
    ],
    commands.posts: [_tables_option(required=True), *_streaming_options(), _ON_ERROR],
    commands.persons: [
        _LINE_SOURCE,
        *_streaming_options(),
        *_PERSON_TABLES,
        _AMQP,
        _ON_ERROR,
    ],
    commands.append_persons: [
        _LINE_SOURCE,
        *_streaming_options(),
        _jdbc_option(required=True),
        _ON_ERROR,
    ],
    commands.sliding_counts: [
        _LINE_SOURCE,
        *_streaming_options(SLIDE_SECONDS),
        _option(
            "--window",
            "seconds per window (%(default)s)",
            type=int,
            default=WINDOW_SECONDS,
        ),
    ],
    commands.word_counts: [
        *_record_source_options(WORDS_TOPIC),
        *_streaming_options(WORD_BATCH_SECONDS),
    ],
    commands.upsert_students: [
        _tables_option(required=True),
        *_streaming_options(),
        _option("--student-table", "folder of the student table"),
        _ON_ERROR,
    ],
    commands.students: [
        _option("table", "folder of the student table"),
        _RESULT_OUTPUT,
    ],
    commands.archive: [
        *_record_source_options(),
        *_streaming_options(ARCHIVE_INTERVAL_SECONDS),
        _option(
            "--compact-every", "merge the small files after so many batches", type=int
        ),
        _FILE_SIZE,
    ],
    commands.compact_archive: [_option("archive", "the archive's folder"), _FILE_SIZE],
    commands.preview: [*_record_source_options(), *_streaming_options()],
    commands.replay_files: [
        *_REPLAY,
        _OUTPUT,
        _option(
            "--label", "name of this run; repeating it publishes nothing to a folder"
        ),
    ],
    commands.replay_new_events: [*_REPLAY, *_streaming_options()],
    commands.deliver: [_tables_option(required=True), *_streaming_options(), _AMQP],
    commands.sql: [
        _option("statement", "Spark SQL text"),
        _tables_option(required=True),
        _RESULT_OUTPUT,
    ],
    commands.query: [_query_name, _tables_option(required=True), _RESULT_OUTPUT],
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyflow",
        description="Count and deliver JSON messages.",
        epilog="@FILE reads more arguments, one per line, which keeps credentials off the shell.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--cores", type=int, help="run on this many local threads")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for option in options:
            option(subparser)
    return parser
