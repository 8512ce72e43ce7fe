"""Shards of near equal bytes by histogram sort.

Rows are ordered by a key of hexadecimal digits.  Exact bytes are counted below
candidate boundaries, which are key prefixes; only prefixes that a shard
boundary falls into are looked at again, two digits deeper, until every
boundary is as near to its target as asked.  Then rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.storage import written

# Digits that a refinement adds: 256 candidates within each open prefix.
STEP = 2
KEY_DIGITS = 32


def spread_key(group: Column, row_id: Column) -> Column:
    """32 digits that order rows at random but keep rows of equal ``group`` side by side."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (group, row_id)])


def splitters(keys: DataFrame, shards: int, tolerance: float, group_digits: int = KEY_DIGITS) -> list[str]:
    """Key prefixes that cut ``keys`` (columns ``key``, ``size``) into ``shards`` parts of near equal size.

    Each lies within ``tolerance`` of an even shard's size from its target.  Keys
    that agree in their first ``group_digits`` stay together: where such a group
    is heavier than that, the cut is at its nearer end.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    near = tolerance * total / shards
    found: dict[int, str] = {}
    # Targets that are still open, by the prefix they fall into and the bytes below it.
    open_at: dict[tuple[str, int], list[int]] = {("", 0): list(range(1, shards))} if total else {}
    for digits in range(STEP, group_digits + 1, STEP):
        if not open_at:
            break
        within = [prefix for prefix, _ in open_at]
        counts = keys.where(F.substring("key", 1, digits - STEP).isin(within)) if digits > STEP else keys
        bins: dict[str, list[tuple[str, int]]] = {}
        for prefix, size in counts.groupBy(F.substring("key", 1, digits)).agg(F.sum("size")).collect():
            bins.setdefault(prefix[: digits - STEP], []).append((prefix, size))
        deeper: dict[tuple[str, int], list[int]] = {}
        for (parent, below), targets in open_at.items():
            children = sorted(bins[parent])
            for target in targets:
                at, low = total * target / shards, below
                for prefix, size in children:
                    if low + size >= at:
                        break
                    low += size
                if at - low <= near or digits == group_digits and at - low <= low + size - at:
                    found[target] = prefix
                elif low + size - at <= near or digits == group_digits:
                    found[target] = prefix + "~"  # above every key with this prefix
                else:
                    deeper.setdefault((prefix, low), []).append(target)
        open_at = deeper
    return [found[i] for i in sorted(found)]


def shard_by_bytes(rows: DataFrame, shards: int, key: str = "key", size: str = "size", tolerance: float = 0.001, group_digits: int = KEY_DIGITS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard, in key order).

    ``key`` names a column of 32 hexadecimal digits, such as :func:`spread_key`
    makes, and ``size`` one of whole numbers; a null size counts as zero.  Rows
    whose keys agree in the first ``group_digits``, an even number, share a shard;
    with 16 these are the rows of a group of :func:`spread_key`, however large.
    Columns of the input named ``shard`` or ``slot`` are replaced.  Repeated
    rows each get a slot of their own.  ``rows`` is read a few times, so pass a
    stored table.  An empty table gives no rows.
    """
    cuts = splitters(rows.select(F.col(key).alias("key"), F.coalesce(size, F.lit(0)).alias("size")), shards, tolerance, group_digits)
    shard = sum((F.when(F.col(key) >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    moved = rows.select(*columns).repartitionByRange(key).sortWithinPartitions(key)
    placed = written(
        moved.select(F.struct(*columns).alias("row"), shard.alias("shard"), F.monotonically_increasing_id().alias("position")),
        "shards",
    )
    # Rows of a shard lie in a row within each task; the upper bits of a position name the task.
    task = F.shiftright("position", 33)
    runs = placed.groupBy("shard", task.alias("task")).agg(F.min("position").alias("start"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n").over(before), F.lit(0))
    starts = runs.select("shard", "task", (F.col("start") - earlier).alias("offset"))
    # At most one row per task and shard boundary.
    return (
        placed.withColumn("task", task)
        .join(F.broadcast(starts), ["shard", "task"])
        .select("row.*", "shard", (F.col("position") - F.col("offset")).alias("slot"))
    )
