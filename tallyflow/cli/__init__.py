"""Command-line entry point for running jobs from a shell or with spark-submit."""

import logging
from collections.abc import Sequence

from tallyflow.cli.options import build_parser
from tallyflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    spark = build_session(cores=options.cores)
    try:
        options.run(spark, options)
    finally:
        spark.stop()
