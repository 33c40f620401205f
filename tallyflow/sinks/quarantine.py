"""Error policies and quarantine storage for invalid input records."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.sinks.append_log import AppendLog

QUARANTINE_SCHEMA = "origin string, flaw string, flawed_text string"


class OnError(StrEnum):
    FAIL = "fail"
    DROP = "drop"
    QUARANTINE = "quarantine"


class InvalidInputError(ValueError):
    """Raised for invalid input under the ``fail`` policy."""


class Quarantine:
    """Stores raw invalid input with its error (``flaw``) and JSON source metadata (``origin``)."""

    def __init__(self, folder: Folder, on_error: OnError | str = OnError.QUARANTINE):
        self._log = AppendLog(folder, QUARANTINE_SCHEMA)
        self._on_error = OnError(on_error)

    def screen(
        self,
        df: DataFrame,
        origin: Sequence[str],
        label: str,
        count_col: str | None = None,
    ) -> DataFrame:
        """Apply the error policy to rows with a non-null ``flaw`` and return the valid rows.

        The ``origin`` columns identify a row's source, and ``count_col`` holds the number of
        identical rows it represents. Callers should cache or materialize ``df``.
        """
        invalid = df.filter(F.col("flaw").isNotNull())
        if count_col:
            invalid = invalid.withColumn(
                count_col, F.explode(F.sequence(F.lit(1), count_col))
            )
        invalid = invalid.select(
            F.to_json(F.struct(*origin)).alias("origin"), "flaw", "flawed_text"
        )
        if self._on_error is OnError.FAIL:
            first_error = invalid.select("flaw", "origin").first()
            if first_error:
                raise InvalidInputError(
                    f"{first_error.flaw} input at {first_error.origin}"
                )
        elif self._on_error is OnError.QUARANTINE:
            self._log.append(invalid, label)
        return df.filter(F.col("flaw").isNull()).drop("flaw", "flawed_text")

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(self) -> DataFrame:
        return self._log.stream()
