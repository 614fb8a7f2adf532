"""The nearest row of another feed in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import window_start

#: Rows of a key are matched in slots of this length, so that a key with many rows is spread over tasks.
SLOT_MS = 60_000


def in_slots(rows: DataFrame, ts: str, within_ms: int) -> DataFrame:
    """Put each row into its slot (``slot``, ``guest`` false) and as a guest into others that lie ``within_ms``."""
    own = window_start(ts, SLOT_MS)
    slots = F.array_distinct(F.array(own, window_start(F.col(ts) - within_ms, SLOT_MS), window_start(F.col(ts) + within_ms, SLOT_MS)))
    return rows.withColumn("slot", F.explode(slots)).withColumn("guest", F.col("slot") != own)


def nearest_in_slots(rows: DataFrame, groups: list[str], left: Column, ts: str, seq: str, within_ms: int) -> DataFrame:
    """For each row that is no guest, the nearest row of the other side in its group, at most ``within_ms`` away.

    ``left`` tells the two sides apart.  Of equally near rows the earlier one counts, then the
    smaller ``seq``.  Adds partner_seq and gap_ms (the partner's time less the row's own), null
    without a partner.  Every row is passed twice, so a group's cost doesn't grow with its pairs.
    """
    up = Window.partitionBy(*groups).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*groups).orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def other(pick, order: Column, w) -> Column:
        place = F.struct(F.col(ts).alias("ts"), order.alias("order"), F.col(seq).alias("seq"))
        return F.when(left, pick(F.when(~left, place)).over(w)).otherwise(pick(F.when(left, place)).over(w))

    found = rows.withColumns({"before": other(F.max, -F.col(seq), up), "after": other(F.min, F.col(seq), down)}).where("NOT guest")
    gaps = F.col(ts) - F.col("before.ts"), F.col("after.ts") - F.col(ts)
    nearest = F.when(F.coalesce(gaps[0] <= gaps[1], F.col("after").isNull()), F.col("before")).otherwise(F.col("after"))
    near = found.withColumn("nearest", nearest)
    gap = F.col("nearest.ts") - F.col(ts)
    close = F.abs(gap) <= within_ms
    return near.withColumns({"partner_seq": F.when(close, F.col("nearest.seq")), "gap_ms": F.when(close, gap)}).drop(
        "before", "after", "nearest", "guest")
