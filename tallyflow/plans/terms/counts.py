"""A long-running job that combines the sliding-window name count and the word count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.merges import sum_per_key
from tallyflow.plans.persons.counts import sliding_counts
from tallyflow.plans.topics.consumers import WORDS_TOPIC, count_words
from tallyflow.scratch import materialize
from tallyflow.sources.topics import subscribe

_WINDOW_TERM_KEY = ["job", "window_end", "term"]


class TermCounts:
    """Counts names in ``lines`` per one-minute sliding window and words in ``records`` per batch.

    Each count has its own output and checkpoint. Both can be read at any time, including open
    windows, and late data updates its windows no matter when it arrives.
    """

    def __init__(
        self,
        lines: DataFrame,
        records: DataFrame,
        output: Folder,
        checkpoint: Folder,
        topics: str = WORDS_TOPIC,
    ):
        messages = subscribe(records, topics)
        self._jobs = {
            "names": sliding_counts(lines, output / "names", checkpoint / "names"),
            "words": count_words(messages, output / "words", checkpoint / "words"),
        }
        self.stages = [counts.stage for counts in self._jobs.values()]

    def read(self) -> DataFrame:
        """Return the count ``n`` for each ``job``, ``window_end`` and ``term``."""
        job_dfs = (
            counts.read().select(F.lit(job), "*") for job, counts in self._jobs.items()
        )
        return union_by_name(*(df.toDF(*_WINDOW_TERM_KEY, "n") for df in job_dfs))

    def snapshot(self) -> DataFrame:
        """Return a materialized copy of :meth:`read` that later runs do not change."""
        return materialize(self.read())

    def compared_with(self, snapshot: DataFrame) -> DataFrame:
        """Return current counts with the snapshot's count as ``n_at_stop`` (0 if absent)."""
        combined = union_by_name(
            snapshot.withColumnRenamed("n", "n_at_stop"), self.read()
        )
        return sum_per_key(combined, _WINDOW_TERM_KEY).fillna({"n_at_stop": 0})
