"""Texts that differ only in spelling."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alike_texts(texts: DataFrame, column: str, edits: int = 2, crowd: int = 100) -> DataFrame:
    """Pairs of different texts at most ``edits`` single-character changes apart, with their number.

    A change inserts, deletes or replaces a code point.  A-Z equal a-z, and the
    digits of both texts must be the same, so that neighbouring house numbers
    don't count as misspellings.  Null is like nothing, and repeated texts count once.
    Returns ``text_a``, ``text_b`` (in byte order) and ``edits``.

    No pair is missed.  Texts meet by their digits, for which each is shuffled
    once.  Where more than ``crowd`` texts have the same digits, or none, only
    those with a part in common meet (see :func:`_meet_by_parts`).
    """
    # A hash of 64 bits stands for the digits: it is shorter, and different digits don't share one in practice.
    given = texts.select(F.col(column).alias("text")).where("text IS NOT NULL")
    given = given.withColumn("digits", F.xxhash64(F.regexp_replace("text", "[^0-9]+", "")))
    # At most one row for each ``crowd`` texts, so every task can hold them all.
    crowded = F.broadcast(given.groupBy("digits").count().where(F.col("count") > crowd).select("digits"))
    # Dealt out by digits first, the texts need no other shuffle to drop repeats and to meet.
    few = given.join(crowded, "digits", "left_anti").repartition("digits").distinct()
    met = few.alias("a").join(few.alias("b"), (F.col("a.digits") == F.col("b.digits")) & (F.col("a.text") < F.col("b.text")))
    many = given.join(crowded, "digits", "left_semi").distinct()
    return _apart(met, edits).union(_apart(_meet_by_parts(many, edits), edits).distinct())


def _folded(text: str) -> Column:
    """The text with A-Z as a-z; ``lower`` is much faster, but changes other letters too."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _apart(met: DataFrame, edits: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are alike, with the number of changes between them."""
    # Taken out of an array, the number is worked out once, not again for the filter.
    changes = F.explode(F.array(F.levenshtein(_folded("a.text"), _folded("b.text"), edits)))
    pair = F.least("a.text", "b.text").alias("text_a"), F.greatest("a.text", "b.text").alias("text_b")
    return met.select(*pair, changes.alias("edits")).where("edits >= 0")


def _meet_by_parts(known: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` with the same digits and a part in common, all alike ones among them; some come repeatedly.

    Cut the shorter text into ``edits + 1`` equal parts.  From left to right,
    take the first part up to whose end there are fewer changes than parts.  It
    is untouched, with as many changes before it as parts, and the others after
    it.  So it stands in the longer text, moved by no more places than that.
    """
    parts = edits + 1

    def piece(short: str, part: int, shift: int = 0) -> str:
        """A hash of the place in ``folded`` where part ``part`` of a text of length ``short`` would stand after a shift."""
        start, end = f"{short} * {part} div {parts}", f"{short} * {part + 1} div {parts}"
        found = f"substr(folded, int({start}) + {shift + 1}, int({end} - {start}))"
        return f"IF({start} + {shift} >= 0, xxhash64(digits, {short}, {part}, {found}), NULL)"

    of_shorter = [piece("length", part) for part in range(parts)]
    of_longer = [
        piece(f"(length - {less})", part, shift)
        for less in range(parts)
        for part in range(parts)
        for shift in range(-part, part + 1)
        if abs(less - shift) <= edits - part
    ]
    cut = known.select("*", _folded("text").alias("folded"), F.char_length("text").alias("length"))
    keyed = lambda pieces: cut.select("text", "length", F.explode(F.array(*map(F.expr, pieces))).alias("piece"))
    # Texts of one length meet in both roles; one of them is enough.
    once = (F.col("a.length") < F.col("b.length")) | (F.col("a.text") < F.col("b.text"))
    return keyed(of_shorter).alias("a").join(keyed(of_longer).alias("b"), (F.col("a.piece") == F.col("b.piece")) & once)
