"""Message routing based on exchange bindings."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyflow.functions.patterns import binding_regex, normalize_routing_key
from tallyflow.operators.joins import lookup_join

ROUTE_COLUMNS = ["exchange_name", "routing_key"]
BINDING_COLUMNS = ["exchange_name", "exchange_kind", "binding_key", "queue_name"]

MAX_INLINE_BINDINGS = 256
_SALTS_PER_EXCHANGE = 64
_MATCHES_TYPE = ArrayType(
    StructType([StructField(name, StringType()) for name in BINDING_COLUMNS])
)


class Router:
    """Finds the bindings that match each message.

    Up to ``inline_limit`` bindings are inlined into one expression, which avoids a shuffle and
    compiles each pattern once. Larger sets are joined to the distinct routing keys instead.
    """

    def __init__(self, bindings: DataFrame, inline_limit: int = MAX_INLINE_BINDINGS):
        self.bindings = bindings.select(*BINDING_COLUMNS).distinct()
        regex = binding_regex(F.col("exchange_kind"), F.col("binding_key"))
        self._patterns = self.bindings.withColumn("regex", regex).filter(
            "regex IS NOT NULL"
        )
        head = self._patterns.take(inline_limit + 1)
        self._inline = (
            _match_bindings(head, F.col("_words"))
            if 0 < len(head) <= inline_limit
            else None
        )

    def match(self, messages: DataFrame) -> DataFrame:
        """Add ``matches``, a possibly empty array of the distinct matching bindings."""
        if self._inline is None:
            return self._match_by_join(messages)
        normalized_df = messages.withColumn(
            "_words", normalize_routing_key(F.col("routing_key"))
        )
        return normalized_df.withColumn("matches", self._inline).drop("_words")

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and destination queue, adding ``queue_name``."""
        queues = F.explode(F.array_distinct("matches.queue_name"))
        return self.match(messages).select(
            *messages.columns, queues.alias("queue_name")
        )

    def _match_by_join(self, messages: DataFrame) -> DataFrame:
        salt = F.pmod(F.hash("routing_key"), F.lit(_SALTS_PER_EXCHANGE))
        routes = messages.select(*ROUTE_COLUMNS).distinct().withColumn("salt", salt)
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS_PER_EXCHANGE - 1)))
        patterns = self._patterns.withColumn("salt", all_salts)
        is_match = F.regexp_like(
            normalize_routing_key(F.col("routing_key")), F.col("regex")
        )
        matches = (
            routes.join(patterns, ["exchange_name", "salt"], "left")
            .groupBy(*ROUTE_COLUMNS)
            .agg(
                F.collect_list(F.when(is_match, F.struct(*BINDING_COLUMNS))).alias(
                    "matches"
                )
            )
        )
        return lookup_join(messages, matches, ROUTE_COLUMNS)


def _match_bindings(bindings: list[Row], normalized_key: Column) -> Column:
    literals = F.from_json(
        F.lit(json.dumps([row.asDict() for row in bindings])), _MATCHES_TYPE
    )
    exchange = F.col("exchange_name")
    candidates = [
        F.when(
            (exchange == row.exchange_name) & normalized_key.rlike(row.regex),
            literals[index],
        )
        for index, row in enumerate(bindings)
    ]
    return F.array_compact(F.array(candidates))
