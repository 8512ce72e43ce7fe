"""Lines that several documents share, found by a range-partitioned sort of line hashes.

Line hashes are dealt out by range and sorted by document and position, so the
first occurrence of a line is the first row of its run.  A line that very many
documents hold is cut into slices by document: each slice streams its own first
occurrence, and only those meet in one place.  The result is a bitmap of lines
to keep per document, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.storage import written

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Parts that the occurrences of one line are cut into.
SLICES = 256


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Per document, which lines stay when a repeated line stays only in its first document.

    Lines are compared without white space at their ends and with A-Z in lower
    case; those of fewer than ``min_chars`` characters always stay.  The first
    document is the one with the smallest id, and keeps all its copies.

    Returns ``id_col`` and ``keep``, a map from ``line number div 64`` to 64
    bits, lowest first, set for lines that stay.  Absent words and absent
    documents keep every line.  Null and empty texts have one empty line.  Rows
    that share an id count as one document and share its bitmap.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("line", "text"))
    keys = lines.select("id", "line", F.translate(F.btrim("text", F.lit(WHITE_SPACE)), UPPER, LOWER).alias("key"))
    occurrences = written(
        keys.where(F.char_length("key") >= min_chars).select(
            "id",
            "line",
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.xxhash64("id"), F.lit(SLICES)).alias("slice"),
        ),
        "line-hashes",
    )

    in_slice = Window.partitionBy("h1", "h2", "slice").orderBy("id", "line")
    streamed = occurrences.repartitionByRange("h1", "h2", "slice").withColumn("later", ~F.col("id").eqNullSafe(F.first("id").over(in_slice)))
    # Rows already known to be later ones stay in their slices; the others of a line come together.
    together = Window.partitionBy("h1", "h2", F.when(F.col("later"), F.col("slice")).otherwise(-1)).orderBy("id", "line")
    repeated = streamed.withColumn("later", F.col("later") | ~F.col("id").eqNullSafe(F.first("id").over(together))).where("later")

    words = repeated.groupBy("id", F.expr("line div 64").alias("word")).agg(
        F.bitwise_not(F.expr("bit_or(shiftleft(1L, line % 64))")).alias("bits")
    )
    maps = words.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    return maps.withColumnRenamed("id", id_col)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """One row per document: ``id_col``, ``text`` of the lines that stay, ``n_lines`` before, ``n_dropped``."""
    keep = keep_bitmaps(docs, id_col, text_col, min_chars).withColumnRenamed(id_col, "keep_id")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    stays = "keep IS NULL OR getbit(coalesce(keep[i div 64], -1L), i % 64) = 1"
    return (
        texts.join(keep, F.col("id").eqNullSafe(F.col("keep_id")), "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", F.expr(f"filter(lines, (line, i) -> {stays})"))
        .select(
            F.col("id").alias(id_col),
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )
