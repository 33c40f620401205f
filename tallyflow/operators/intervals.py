"""Count events in a lookback window without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.times import MICROS_PER_SECOND
from tallyflow.operators.frames import union_by_name
from tallyflow.operators.ordering import (
    PrecedingLastValue,
    PrecedingSum,
    with_ordered_scans,
)

# Breaking timestamp ties in this order makes both window bounds inclusive.
_OPENS, _EVENT, _CLOSES = 0, 1, 2


def count_preceding(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """For each distinct probe, count events with its key in the preceding ``seconds``, inclusive.

    Both inputs must be materialized and have the key columns and ``arrived_at``. Each event row
    represents ``n`` events. The result adds their total ``n`` and latest timestamp ``last_at`` to
    each probe. Counts are the difference of a running total between the window bounds, so the cost
    is that of a sort.
    """
    arrival_micros = F.unix_micros("arrived_at")
    window_start = arrival_micros - seconds * MICROS_PER_SECOND
    window_bounds = F.array(
        F.struct(window_start.alias("_at"), F.lit(_OPENS).alias("_kind")),
        F.struct(arrival_micros.alias("_at"), F.lit(_CLOSES).alias("_kind")),
    )
    timeline = union_by_name(
        probes.select("*", F.inline(window_bounds)),
        events.select(
            *keys,
            "n",
            F.col("arrived_at").alias("_event_at"),
            arrival_micros.alias("_at"),
            F.lit(_EVENT).alias("_kind"),
        ),
    )
    scans = {"_so_far": PrecedingSum("n"), "_latest": PrecedingLastValue("_event_at")}
    scanned = with_ordered_scans(timeline, keys, ["_at", "_kind"], scans)
    boundary_rows = scanned.filter(F.col("_kind") != _EVENT)
    window_count = F.max("_so_far") - F.min("_so_far")
    return boundary_rows.groupBy(*probes.columns).agg(
        window_count.alias("n"),
        F.when(window_count > 0, F.max("_latest")).alias("last_at"),
    )
