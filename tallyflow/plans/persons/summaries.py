"""Approximate name frequency and membership queries using probabilistic data structures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.merges import sum_per_key
from tallyflow.operators.sketches import BloomFilter, CountMinSketch
from tallyflow.plans.persons.lines import parse_names
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.versions import VersionStore
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming.carry import BatchStateStore
from tallyflow.streaming.stages import MicroBatch, Stage, catch_up


class NameCountSketch:
    """Counts names in a fixed-size count-min sketch, applying each micro-batch exactly once."""

    def __init__(
        self,
        lines: DataFrame,
        checkpoint: Folder,
        sketch: CountMinSketch = CountMinSketch(),
    ):
        self._shape = sketch
        self._cells = BatchStateStore(checkpoint / "cells", "cell bigint, n bigint")
        self.stage = Stage(parse_names(lines).select("name"), self._absorb, checkpoint)

    def _absorb(self, batch: MicroBatch) -> None:
        cells, _ = self._cells.load(batch.label)
        increments = batch.rows.select(self._shape.cells("name"), F.lit(1).alias("n"))
        self._cells.save(
            sum_per_key(union_by_name(increments, cells), ["cell"]), batch.label
        )

    def estimate(self, names: DataFrame) -> DataFrame:
        """Return each distinct name's ``total_estimate`` (an upper bound) and the exact ``n_all``."""
        cells, _ = self._cells.load()
        estimates = self._shape.estimate(cells, names, "name", "total_estimate")
        return estimates.withColumn("n_all", self._shape.total(cells))


class NameBloomFilter:
    """A persisted Bloom filter over the names in a table."""

    def __init__(self, folder: Folder):
        self._versions = VersionStore(folder)

    def build(self, stored: DataFrame) -> None:
        """Build and save a filter of the names in ``stored``, sized by approximate distinct count."""
        bloom_filter = BloomFilter.sized_for(
            stored.agg(F.approx_count_distinct("name")).first()[0]
        )
        self._versions.add(
            "filter", bloom_filter.build(stored, "name"), blocks=bloom_filter.blocks
        )

    def screen(self, names: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` flag. Only names for which it is true need a table lookup."""
        latest_version = self._versions.newest()
        if latest_version is None:
            raise FileNotFoundError("the filter has not been built")
        bloom_filter = BloomFilter(latest_version.folder.read_notes()["blocks"])
        return bloom_filter.screen(
            latest_version.read(bloom_filter.SCHEMA), names, "name", "maybe_stored"
        )


def name_count_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each stored name's frequency in ``person_lines`` without keeping per-name totals."""
    lines = stream_table(spark, tables, "person_lines")
    sketch = NameCountSketch(lines, create_scratch_folder(spark, "name-sketch"))
    catch_up(sketch.stage)
    return sketch.estimate(read_table(spark, tables, "stored_persons"))


def stored_name_prefilter(spark: SparkSession, tables: str) -> DataFrame:
    """Use a Bloom filter to flag incoming names that need a lookup in the person table."""
    name_filter = NameBloomFilter(create_scratch_folder(spark, "name-filter"))
    name_filter.build(read_table(spark, tables, "stored_persons"))
    names = parse_names(read_table(spark, tables, "person_lines"))
    return name_filter.screen(
        names.groupBy("name").agg(F.count("*").alias("n_persons"))
    )
