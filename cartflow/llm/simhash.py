"""Near-duplicates by SimHash fingerprints, linked by ball hashing.

Two fingerprints that differ in few bits have a value between them, within half
the distance of each.  So every fingerprint emits all values within half the
distance, and equal values meet in a shuffle.  Links run to one fingerprint per
value, so a large group of near copies gives as many links as it has members
and not one for each pair.

Fingerprints that share too few of their eight bytes with any other can't have
a neighbour.  They are set aside first, since a ball has thousands of values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.components import components
from cartflow.llm.exact_dedup import join_groups
from cartflow.llm.storage import small_batches, written

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Shingles whose bits are counted at a time.
_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of ``text``: each bit as most of its shingles' hashes have it."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), signed=True)


def fingerprint(text_col: str, shingle: int) -> Column:
    """:func:`simhash` of a column, as a signed long."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return hashed(text_col)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits (up to 7), directly or through others.

    Fingerprints are taken of runs of ``shingle`` words, repeats included; A-Z
    count as lower case.  A text of fewer words is one run; one without words,
    or null, has fingerprint zero and is linked like any other.

    Returns a row per input row: ``id_col``, ``fingerprint`` (signed long) and
    ``component`` (the smallest id of the group).  Rows that share an id count
    as one document with several texts.  Rows with a null id link nothing, and
    have the component of their fingerprint if another row has one.
    """
    small_batches(docs.sparkSession)
    marked = written(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("fp")), "fingerprints")
    # A fingerprint goes by the smallest id that has it.
    nodes = written(marked.groupBy("fp").agg(F.min("id").alias("node")), "fingerprint-nodes")
    groups = components(_links(nodes.where("node IS NOT NULL"), max_bits))
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    linked = join_groups(marked, named, "fp", F.xxhash64("id"))
    return linked.select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component")


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``nodes`` (``fp``, ``node``) within ``max_bits`` of each other."""
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = nodes.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    keyed = keyed.select("fp", "node", F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("fp"))).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key")
    # Spark's size estimates don't see that rows are multiplied here, so the joins must not broadcast.
    near = written(keyed.join(shared.hint("merge"), "key", "left_semi").select("fp", "node").distinct(), "fingerprints-with-company")

    centres = _ball(near, max_bits // 2).groupBy("value").agg(F.min(F.struct("node", "fp")).alias("centre"))
    met = _ball(near, max_bits - max_bits // 2).join(centres.hint("merge"), "value").where("node > centre.node")
    verified = met.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("centre.fp"))) <= max_bits)
    return verified.select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct()


def _ball(nodes: DataFrame, radius: int) -> DataFrame:
    """``nodes`` with every ``value`` within ``radius`` bits of ``fp``."""
    ball = nodes.withColumn("value", F.col("fp")).withColumn("bit", F.lit(-1))
    for _ in range(radius):
        # Bits are flipped in ascending order; 64 stands for no further flip.
        ball = ball.withColumn("bit", F.explode(F.expr("sequence(least(bit + 1, 64), 64)")))
        ball = ball.withColumn("value", F.expr("if(bit < 64, value ^ shiftleft(1L, bit), value)"))
    return ball.drop("bit")
