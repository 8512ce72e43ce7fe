"""Exact duplicates by progressive refinement: length, then prefix, then whole text.

Each step looks further into a text, and only where the step before found
company: texts alone in their length are never hashed, and texts alone in
length and prefix are never read to their end.  What a step found travels as
bitmaps of fixed total size, so they are broadcast whatever the size of the
corpus, and no text is shuffled to decide on it.  A bitmap may name a key too
many, which costs one more look at a text and changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.storage import written

# Bits of the filter between two steps: 1,024 bitmaps of 4 KB, 4 MB in all.
FILTER_BITS = 1 << 25
# Characters that the second step reads of each text.
PREFIX_CHARS = 256
# Parts that a group is dealt out in when its rows learn which one stays.
PARTS = 8


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Group equal texts: one row per input row, with the row of its group that stays.

    Returns ``id_col``, ``keep_id`` (the largest id of the group), ``group_size``
    (rows of the group), ``kept``, and a struct ``carried`` with the columns of
    ``carry`` (else the id), whatever their names.

    A null text equals an empty one.  Of rows that also share their id, one
    stays.  A null id is smaller than any other.  An empty table gives no rows.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(*(carry or [id_col])).alias("carried"),
    )
    by_length = F.xxhash64(F.octet_length("text"))
    by_prefix = F.xxhash64(F.octet_length("text"), F.substring("text", 1, PREFIX_CHARS))

    same_length = _with_company(texts.select("text"), by_length, _shared(texts.select(by_length.alias("key"))))
    same_prefix = _shared(same_length.where("company").select(by_prefix.alias("key")))
    rows = written(
        _with_company(texts, by_prefix, same_prefix).select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.when(F.col("company"), F.sha2("text", 256)).alias("digest"),
            "carried",
        ),
        "exact-dedup",
    )

    best = F.max(F.struct("id", "row"))
    groups = rows.where("digest IS NOT NULL").groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    alone = rows.where("digest IS NULL").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "carried"
    )
    grouped = join_groups(rows, groups, "digest", F.col("row")).select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "carried"
    )
    return alone.unionByName(grouped).withColumnRenamed("id", id_col)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: Column) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per ``key``, without a hot key in one task.

    ``spread`` is a whole number that deals the rows of a key out in parts; each
    group is repeated once for each part.
    """
    parts = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return rows.withColumn("part", F.pmod(spread, F.lit(PARTS))).join(parts, [key, "part"]).drop("part")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id."""
    return exact_duplicates(docs, id_col, text_col, carry=docs.columns).where("kept").select("carried.*")


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_BITS)) + 1


def _shared(keys: DataFrame) -> DataFrame:
    """Bitmaps of the slots of every value of ``key`` that more than one row has."""
    slots = keys.groupBy("key").count().where("count > 1").select(_slot(F.col("key")).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")
    )


def _with_company(rows: DataFrame, key: Column, shared: DataFrame) -> DataFrame:
    """``rows`` with ``company``: false where no other row has the same ``key``."""
    keyed = rows.withColumn("slot", _slot(key))
    marked = keyed.join(F.broadcast(shared), F.bitmap_bucket_number("slot") == F.col("bucket"), "left")
    company = "getbit(cast(conv(hex(substring(bitmap, cast(position div 8 AS int) + 1, 1)), 16, 10) AS int), cast(position % 8 AS int)) = 1"
    return (
        marked.withColumn("position", F.bitmap_bit_position("slot"))
        .withColumn("company", F.coalesce(F.expr(company), F.lit(False)))
        .drop("slot", "bucket", "bitmap", "position")
    )
