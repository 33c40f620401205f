"""Data sketches for large tables. Each is a DataFrame, so it need not fit on one machine."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers take at most 16 kB and give a standard error of 0.8%.
HLL_PRECISION = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch that counts null and empty strings as values."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as rows of ``cell`` and ``n``.

    It never underestimates. The probability of overestimating by more than ``e / width`` of the
    total row count is below ``exp(-depth)``.
    """

    width: int = 2**16
    depth: int = 5

    def cells(self, key: str) -> Column:
        """Explode a key into one row for each cell it hashes to."""
        hashes = (F.xxhash64(F.lit(row_index), key) for row_index in range(self.depth))
        cells = [
            F.pmod(key_hash, F.lit(self.width)) + row_index * self.width
            for row_index, key_hash in enumerate(hashes)
        ]
        return F.explode(F.array(*cells)).alias("cell")

    def total(self, sketch: DataFrame) -> Column:
        """Return the exact number of rows counted by the sketch."""
        first_row_cells = sketch.filter(F.col("cell") < self.width)
        return first_row_cells.agg(F.zeroifnull(F.sum("n"))).scalar()

    def estimate(
        self, sketch: DataFrame, keys_df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Return each distinct value of ``key`` with its estimated count in ``output_col``."""
        key_cells = keys_df.select(key).distinct().select(key, self.cells(key))
        # Safe to broadcast: a sketch has at most width * depth rows, regardless of input size.
        counts = key_cells.join(F.broadcast(sketch), "cell", "left")
        return counts.groupBy(key).agg(F.min(F.zeroifnull("n")).alias(output_col))


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as one row per block.

    A key sets one bit in each word of a single block, so a lookup is an equi-join. At 32 keys per
    block the filter uses two bytes per key and has a false positive rate of about 0.1%.
    """

    WORDS = 8
    KEYS_PER_BLOCK = 32
    SCHEMA = "block bigint, " + ", ".join(
        f"word_{word} bigint" for word in range(WORDS)
    )

    blocks: int

    @classmethod
    def sized_for(cls, distinct_keys: int) -> "BloomFilter":
        return cls(max(1, math.ceil(distinct_keys / cls.KEYS_PER_BLOCK)))

    def _block(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(self.blocks))

    def _bits(self, key: str) -> dict[str, Column]:
        key_hash = F.xxhash64(F.lit("bits"), key)
        offsets = (
            F.shiftright(key_hash, 6 * word).bitwiseAND(63)
            for word in range(self.WORDS)
        )
        one = F.lit(1).cast("long")
        return {
            f"word_{word}": F.call_function("shiftleft", one, offset.cast("int"))
            for word, offset in enumerate(offsets)
        }

    def build(self, df: DataFrame, key: str) -> DataFrame:
        words = [F.bit_or(mask).alias(word) for word, mask in self._bits(key).items()]
        return df.groupBy(self._block(key).alias("block")).agg(*words)

    def screen(
        self, blocks: DataFrame, df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Add a membership flag, ``output_col``, that is false only if the key is definitely absent."""
        all_bits_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in self._bits(key).items()
            ),
        )
        joined_df = df.withColumn("block", self._block(key)).join(
            blocks, "block", "left"
        )
        return joined_df.select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
        )


def build_misra_gries_sketches(keys_df: DataFrame, max_counters: int) -> DataFrame:
    """Build one Misra-Gries sketch per partition, avoiding a full aggregation by key.

    Each sketch is one row: ``counters`` (up to ``max_counters`` keys with their count ``n``),
    ``n_rows`` (rows read) and ``taken_off`` (the total decrement). See :func:`prune_counters`.
    """
    keys = keys_df.columns

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, n_rows, total_decrement = [], 0, 0
        for batch in batches:
            n_rows += batch.num_rows
            combined = pa.Table.from_batches([batch, *counters])
            sums = combined.group_by(keys).aggregate([("n", "sum")])
            counts = sums["n_sum"]
            decrement = (
                counts.sort("descending")[max_counters].as_py()
                if len(counts) > max_counters
                else 0
            )
            columns = [*sums.select(keys).columns, pc.subtract(counts, decrement)]
            counters = (
                pa.table(columns, schema=batch.schema)
                .filter(pc.field("n") > 0)
                .to_batches()
            )
            total_decrement += decrement
        if n_rows:
            entries = [row for chunk in counters for row in chunk.to_pylist()]
            entries = pa.array([entries], pa.list_(pa.struct(batch.schema)))
            totals = {"n_rows": [n_rows], "taken_off": [total_decrement]}
            yield pa.record_batch({"counters": entries, **totals})

    ones_df = keys_df.withColumn("n", F.lit(1).cast("long"))
    schema = (
        f"counters array<{ones_df.schema.simpleString()}>, n_rows long, taken_off long"
    )
    return ones_df.mapInArrow(sketch_partition, schema)


def prune_counters(
    counts: DataFrame, keys: Sequence[str], max_counters: int
) -> tuple[DataFrame, int]:
    """Decrement all counts ``n`` equally so that at most ``max_counters`` remain positive.

    Returns the remaining counters and the decrement. This is the Misra-Gries merge step
    (Agarwal et al., 2012): over any number of merges, the decrements sum to at most
    ``1 / (max_counters + 1)`` of the total row count.
    """
    first_dropped = counts.select("n").orderBy(F.desc("n")).offset(max_counters).first()
    decrement = first_dropped.n if first_dropped else 0
    pruned_df = counts.filter(F.col("n") > decrement).select(
        *keys, (F.col("n") - decrement).alias("n")
    )
    return pruned_df, decrement
