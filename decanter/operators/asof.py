"""Backward as-of join: each left row meets the right row in force at its time.

Spark has no as-of join.  A plain join on the key with a range condition would
test every version of a key against every row of that key, which explodes on
hot keys.  Instead the time axis is cut into buckets and the join key becomes
``(key, bucket)``:

* every right row is listed in its own bucket, and
* every bucket gets one *carry* row: the right row in force at the bucket's
  start, listed for each later bucket its interval reaches.

A left row then has at most ``1 + (right rows starting in its bucket)``
candidates, and the interval condition ``from <= t < to`` keeps exactly one.
The bucket table is built from the right side alone.  Its size is bounded before
it is built (keys x buckets + right rows); within the bound it is broadcast and
the left side is never shuffled, beyond it a shuffle join on ``(key, bucket)``
with AQE skew splitting takes over.  Buckets are clamped to the right side's
time span, so left rows outside it still find their match: the result is exact
whatever the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000  # bucket-table rows we accept to broadcast (~100 bytes each)
FEW_VERSIONS = 8  # keys with more get time buckets of their own width when one width for all makes too many
VERSIONS_PER_BUCKET = (1, 2, 4, 8)  # of such a key; more of them make a smaller bucket table
_MICROS = 1_000_000


@dataclass
class BucketPlan:
    width_us: int
    lo: int
    hi: int
    broadcast: bool
    bound_rows: int
    t0: int = 0
    t1: int = 0
    widths: DataFrame | None = None  # if one width makes too many buckets: keys with many versions, their width and span


def _floor_div(col, width):
    width = F.lit(width)
    return ((col - F.pmod(col, width)) / width).cast("long")


def _ceil_div(col, width):
    return _floor_div(col + F.lit(width) - 1, width)


def plan_buckets(right: DataFrame, by: list[str], right_time: str,
                 bucket_seconds: float | None = None,
                 broadcast_rows: int = BROADCAST_ROWS) -> BucketPlan:
    """Choose the bucket width from the right side's statistics (one small aggregate).

    One width serves all keys while every key's buckets fit the broadcast budget.
    Beyond it, keys with few versions have one bucket, and each other key gets a width
    of about one version per bucket, so a record still meets only a few of them.  That
    table grows with the versions alone and is broadcast while it fits the budget itself,
    if need be with a few versions per bucket.
    """
    t_us = F.unix_micros(right_time)
    per_key = right.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(t_us).alias("t0"), F.max(t_us).alias("t1"))
    many = F.col("n") > FEW_VERSIONS
    stats = per_key.agg(F.count(F.lit(1)).alias("keys"), F.max("n").alias("hot"), F.sum("n").alias("rows"),
                        F.count_if(many).alias("many"), F.sum(F.when(many, F.col("n"))).alias("many_rows"),
                        F.min("t0").alias("t0"), F.max("t1").alias("t1")).first()
    rows = stats["rows"] or 0
    n_keys = stats["keys"] or 0
    if rows == 0:
        return BucketPlan(3600 * _MICROS, 0, 0, True, 0)
    t0, t1 = stats["t0"], stats["t1"]
    width_span = max(t1 - t0, _MICROS)
    if bucket_seconds:
        width = max(1, int(bucket_seconds * _MICROS))
    else:
        width = max(_MICROS, math.ceil(width_span / stats["hot"]))  # about one version of the hottest key per bucket
    lo = (t0 // width) - 1
    hi = (t1 // width) + 1
    bound = n_keys * (hi - lo + 1) + rows
    if bound <= broadcast_rows or bucket_seconds:
        return BucketPlan(width, lo, hi, bound <= broadcast_rows, bound, t0, t1)
    width = width_span + 1
    # A key has its versions, and a carry row for each later bucket up to the one after its last version.
    bounds = {per: rows + 2 * n_keys + (stats["many_rows"] or 0) // per for per in VERSIONS_PER_BUCKET}
    per_bucket = next((per for per, n in bounds.items() if n <= broadcast_rows), 1)
    widths = per_key.where(many).select(
        *by, F.greatest(F.lit(_MICROS), F.ceil((F.col("t1") - F.col("t0")) * per_bucket / F.col("n"))).cast("long").alias("_w"),
        F.col("t0").alias("_t0"), F.col("t1").alias("_t1"))
    if stats["many"] <= BROADCAST_ROWS:  # so the left side isn't exchanged to learn its keys' widths
        widths = F.broadcast(widths)
    bound = bounds[per_bucket]
    return BucketPlan(width, (t0 // width) - 1, (t1 // width) + 1, bound <= broadcast_rows, bound, t0, t1, widths)


def with_next_time(right: DataFrame, by: list[str], right_time: str, right_order: list[str],
                   width_us: int | Column, out: str = "valid_to") -> DataFrame:
    """Add ``out``: the time of the next row of the same key in (time, order) order.

    A window over a whole key would put a hot key's rows in one task.  Rows are
    grouped by key and time bucket instead: the next row inside the bucket comes
    from a window over that bucket, and the last row of a bucket takes the first
    time of the key's next non-empty bucket, found on a table with one row per
    key and bucket.
    """
    bucketed = right.withColumn("_nb", _floor_div(F.unix_micros(right_time), width_us))
    inner = Window.partitionBy(*by, "_nb").orderBy(right_time, *right_order)
    bucketed = bucketed.withColumn("_next_in", F.lead(right_time).over(inner))
    firsts = bucketed.groupBy(*by, "_nb").agg(F.min(right_time).alias("_first"))
    following = Window.partitionBy(*by).orderBy("_nb")
    firsts = firsts.withColumn("_next_bucket", F.lead("_first").over(following)).drop("_first")
    return (bucketed.join(firsts, [*by, "_nb"], "left")
            .withColumn(out, F.coalesce(F.col("_next_in"), F.col("_next_bucket")))
            .drop("_nb", "_next_in", "_next_bucket"))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: list[str] | str,
    left_time: str,
    right_time: str,
    right_order: list[str] | None = None,
    how: str = "inner",
    plan: BucketPlan | None = None,
    bucket_seconds: float | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join each left row to the right row with the greatest ``(right_time, *right_order)``
    at or before ``left_time`` and the same ``by`` values.

    ``right`` must not share column names with ``left`` except ``by``; it gains
    ``valid_to`` (the next right row's time).  ``how`` is ``inner``, ``left`` or
    ``left_anti``.  Equal right times leave only the last of them in force.
    """
    by = [by] if isinstance(by, str) else list(by)
    right_order = list(right_order or [])
    if plan is None:
        plan = plan_buckets(right, by, right_time, bucket_seconds, broadcast_rows)
    width, lo, hi = plan.width_us, plan.lo, plan.hi
    if plan.widths is not None:
        left, right = (side.join(plan.widths, by, "left").select(*side.columns, "_w", "_t0", "_t1") for side in (left, right))
        width = F.coalesce(F.col("_w"), F.lit(width))
        lo = _floor_div(F.coalesce(F.col("_t0"), F.lit(plan.t0)), width) - 1
        hi = _floor_div(F.coalesce(F.col("_t1"), F.lit(plan.t1)), width) + 1

    def clamp(b):
        return F.least(F.greatest(b, F.lit(lo)), F.lit(hi))

    versions = (with_next_time(right, by, right_time, right_order, width)
                .withColumn("_from_us", F.unix_micros(right_time))
                .withColumn("_to_us", F.unix_micros("valid_to")))
    own = versions.withColumn("_b", clamp(_floor_div(F.col("_from_us"), width)))
    first = F.greatest(_floor_div(F.col("_from_us"), width) + 1, F.lit(lo) + 1)
    last = F.when(F.col("_to_us").isNull(), F.lit(hi)).otherwise(
        F.least(_ceil_div(F.col("_to_us"), width) - 1, F.lit(hi)))
    carry = (versions
             .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col(right_time)))
             .withColumn("_first", first).withColumn("_last", last)
             .filter(F.col("_first") <= F.col("_last"))
             .withColumn("_b", F.explode(F.sequence("_first", "_last")))
             .drop("_first", "_last"))
    table = own.unionByName(carry).drop("_to_us", "_w", "_t0", "_t1")

    probe = left.withColumn("_lb", clamp(_floor_div(F.unix_micros(left_time), width))).drop("_w", "_t0", "_t1")
    keys = {k: f"_by_{k}" for k in by}
    table = table.withColumnsRenamed(keys)
    if plan.broadcast:
        table = F.broadcast(table)
    cond = [F.col(k) == F.col(own) for k, own in keys.items()]
    cond += [F.col("_lb") == F.col("_b"),
             F.col(left_time) >= F.col(right_time),
             F.col("valid_to").isNull() | (F.col(left_time) < F.col("valid_to"))]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    if how == "left_anti":
        return probe.join(table, cond_all, "left_anti").drop("_lb")
    joined = probe.join(table, cond_all, how)
    return joined.drop(*keys.values(), "_lb", "_b", "_from_us")
