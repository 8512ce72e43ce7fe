"""SentencePiece encoding by a relational lattice, and decoding.

The frequent words of the corpus are encoded once, in Spark: all their short
substrings are joined to the table of pieces, the matches of a word form its
lattice, and a fold over the lattice picks the path.  The models served here are
BPE models, whose best path is the one that merging in order of score leads to,
so the fold merges where a Viterbi fold would add scores up.  Texts are then
looked up word by word; words outside the table are encoded where they stand.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartflow.llm.storage import small_batches, written

SPACE = "▁"
# Words that are encoded ahead, the most frequent ones, and their longest length in characters.
TABLE_WORDS = 100_000
WORD_CHARS = 32
# Tasks that fold lattices; they hold few bytes and much work, so Spark must not merge them.
FOLD_TASKS = 96
# Words that a worker remembers, those of the table included, before it starts afresh.
REMEMBERED = 400_000
# Spaces belong to the word that follows them; no piece has one elsewhere.
WORD = regex.compile(f"{SPACE}+[^{SPACE}]*")


def _load(path: str) -> SentencePieceProcessor:
    model = SentencePieceProcessor(model_file=path)
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces across words")
    return model


def piece_table(spark: SparkSession, model: SentencePieceProcessor) -> DataFrame:
    """The pieces that text can match: ``piece``, ``id`` and ``score``."""
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return spark.createDataFrame(
        pd.DataFrame({"piece": [model.id_to_piece(i) for i in ids], "id": ids, "score": [model.get_score(i) for i in ids]}),
        "piece string, id int, score double",
    )


def frequent_words(docs: DataFrame, text_col: str, limit: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words of all texts, at most ``limit``, each with the space before it.

    Words are ranked by the rounded logarithm of their count, so no task sorts them all.
    """
    words = docs.select(F.explode(F.split(text_col, " ")).alias("word")).where(F.length("word") < WORD_CHARS)
    words = words.where(~F.contains("word", F.lit(SPACE))).groupBy("word").count()
    ranked = written(words.withColumn("rank", F.floor(8 * F.log2("count")).cast("int")), "word-counts")
    room, lowest = limit, 1 << 30
    for rank, n in ranked.groupBy("rank").count().orderBy(F.desc("rank")).collect():
        if n > room:
            break
        room, lowest = room - n, rank
    return ranked.where(F.col("rank") >= lowest).select(F.concat(F.lit(SPACE), "word").alias("word"))


def encode_words(words: DataFrame, pieces: DataFrame, byte_ids: list[int]) -> DataFrame:
    """Piece ids of distinct words: ``word`` and ``ids``.

    Characters that no piece holds become the pieces of their UTF-8 bytes.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    starts = words.withColumn("start", F.explode(F.expr("sequence(0, length(word) - 1)")))
    spans = starts.withColumn("end", F.explode(F.expr(f"sequence(start + 1, least(length(word), start + {longest}))")))
    edges = spans.withColumn("piece", F.expr("substring(word, start + 1, end - start)")).join(F.broadcast(pieces), "piece")
    edge = F.struct((F.col("start") * (WORD_CHARS + 1) + F.col("end")).alias("key"), F.struct("score", "id").alias("value"))
    lattices = words.join(edges.groupBy("word").agg(F.map_from_entries(F.collect_list(edge)).alias("edges")), "word", "left")

    # A word starts cut at every character; each step takes out the cut whose two sides make the best piece.
    at = f"edges[cuts[i - 1] * {WORD_CHARS + 1} + cuts[i + 1]]"
    best = f"array_max(transform(sequence(1, size(cuts) - 2), i -> if({at} IS NULL, NULL, struct({at}.score AS score, -i AS place))))"
    merge = f"if(size(cuts) < 3, cuts, transform(array({best}), b -> if(b IS NULL, cuts, array_remove(cuts, cuts[-b.place])))[0])"
    cuts = f"aggregate(sequence(1, length(word)), sequence(0, length(word)), (cuts, step) -> {merge})"
    hexes = "hex(encode(substring(word, cuts[i - 1] + 1, cuts[i] - cuts[i - 1]), 'UTF-8'))"
    as_bytes = f"transform(sequence(1, length({hexes}), 2), b -> byte_ids[cast(conv(substring({hexes}, b, 2), 16, 10) AS int)])"
    known = f"edges[cuts[i - 1] * {WORD_CHARS + 1} + cuts[i]]"
    ids = f"flatten(transform(sequence(1, size(cuts) - 1), i -> if({known} IS NULL, {as_bytes}, array({known}.id))))"
    folded = lattices.withColumn("edges", F.coalesce("edges", F.expr("cast(map() AS map<int, struct<score: double, id: int>>)")))
    # Exploding a single value keeps Spark from folding the word anew for each place that reads its cuts.
    folded = folded.withColumn("cuts", F.explode(F.array(F.expr(cuts))))
    return folded.withColumn("byte_ids", F.array(*map(F.lit, byte_ids))).select("word", F.expr(ids).alias("ids"))


def _words(text: str | None) -> list[str]:
    """The words of a text, each without the one space before it that every word has."""
    if not text:
        return []
    if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in WORD.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


class _Encoder(dict):
    """Piece ids of words, as 32-bit integers; words that are asked for are encoded and remembered."""

    def __init__(self, proto: bytes):
        self.model = SentencePieceProcessor(model_proto=proto)

    def __missing__(self, word: str) -> bytes:
        # The model puts a space before each text by itself.
        self[word] = ids = array("i", self.model.encode(word)).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, _words(text))), dtype=np.int32)


@lru_cache(maxsize=1)
def _encoder(proto: bytes) -> _Encoder:
    """The encoder of this worker, kept from task to task."""
    return _Encoder(proto)


def with_pieces(docs: DataFrame, model_path: str, text_col: str = "text", name: str = "piece_ids") -> DataFrame:
    """``docs`` with the column ``name``: the piece ids of each whole text.

    ``model_path`` is a SentencePiece BPE model with byte fallback.  No begin
    or end pieces are added.  Null and empty texts have no pieces.  A column of
    that name is replaced.
    """
    spark, model = docs.sparkSession, _load(model_path)
    small_batches(spark)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    words = written(frequent_words(docs, text_col), "frequent-words")
    encoded = encode_words(words.repartition(FOLD_TASKS, "word"), piece_table(spark, model), byte_ids)
    # At most TABLE_WORDS words of WORD_CHARS characters.
    table = {r.word[1:]: array("i", r.ids).tobytes() for r in encoded.collect()}
    # A lone space, which ends a text; the model drops one if it gets it alone.
    table[""] = array("i", [model.piece_to_id(SPACE)]).tobytes()
    shared = spark.sparkContext.broadcast((model.serialized_model_proto(), table))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        proto, table = shared.value
        encoder = _encoder(proto)
        encoder.update(table)
        for texts in batches:
            if len(encoder) > REMEMBERED:
                encoder.clear()
                encoder.update(table)
            yield pd.Series([encoder.encode(text) for text in texts], dtype=object)

    return docs.withColumn(name, encode(text_col))


def with_decoded(docs: DataFrame, model_path: str, ids_col: str = "piece_ids", name: str = "text") -> DataFrame:
    """``docs`` with the column ``name``: the text that ``ids_col`` stands for, empty for null."""
    model = _load(model_path)
    parts = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace(SPACE, " ").encode()
        for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    ]
    shared = docs.sparkSession.sparkContext.broadcast(np.array(parts, dtype=object))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = shared.value
        for rows in batches:
            yield pd.Series([b"".join(parts[ids].tolist())[1:].decode("utf-8", "replace") if ids is not None else "" for ids in rows], dtype=object)

    return docs.withColumn(name, decode(ids_col))
