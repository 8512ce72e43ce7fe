"""Ranked lexical search as a search for the largest inner products.

A document is a vector of the impacts of its terms, a query one of term weights,
and a score their inner product.  Document vectors are sorted by length and read
in buckets.  A bucket whose longest vector is too short to reach a query's best
scores so far is skipped (Cauchy-Schwarz).  In the others, only documents with
one of the query's weightiest terms can reach them, and of these only those
whose remaining terms could still add enough.  What is left is scored exactly in
whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.decontamination import words_of
from cartflow.llm.storage import small_batches, written

# Text of queries that are searched for at a time; more queries take more passes.
BLOCK_BYTES = 8_000_000
# Documents of a bucket.
BUCKET = 8192
# Share of the vectors, the longest ones, that are searched first, for scores that the others must reach.
FIRST_SHARE = 0.02
# Bounds are floating-point numbers, scores are whole: what rounding may cost.
SLACK = 1 + 1e-9


@dataclass
class Query:
    """Terms by falling weight, and the length of what is left of the weights from each term on."""

    number: int
    terms: np.ndarray
    weights: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(number: int, terms: list[int], weights: dict[int, int]) -> Query:
        ordered = sorted((t for t in terms if weights.get(t)), key=lambda t: (-weights[t], t))
        each = np.array([weights[t] for t in ordered], dtype=np.int64)
        rest = np.sqrt(np.append(np.cumsum(each[::-1].astype(np.float64) ** 2)[::-1], 0.0))
        return Query(number, np.array(ordered, dtype=np.int64), each, rest)


class Bucket:
    """Document vectors of similar length, by term."""

    def __init__(self, rows: pd.DataFrame, terms: int):
        self.ids = rows["id"].reset_index(drop=True)
        self.lengths = rows["length"].to_numpy()
        self.longest = float(self.lengths.max())
        flat = np.concatenate(list(rows["terms"]))
        order = np.argsort(flat, kind="stable")
        self.documents = np.repeat(np.arange(len(rows)), rows["terms"].map(len))[order]
        self.impacts = np.concatenate(list(rows["impacts"])).astype(np.int64)[order]
        self.starts = np.searchsorted(flat[order], np.arange(terms + 1))

    def candidates(self, query: Query, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``floor`` and above 0, with their scores."""
        none = np.zeros(0, dtype=np.int64)
        if query.rest[0] * self.longest * SLACK < floor:
            return none, none
        # A document with none of the first terms can't reach the floor by the others.
        first = int(np.argmax(query.rest * self.longest * SLACK < max(floor, 1)))
        scores, seen = np.zeros(len(self.ids), dtype=np.int64), np.zeros(len(self.ids))
        for term, weight in zip(query.terms[:first], query.weights[:first], strict=True):
            at = slice(self.starts[term], self.starts[term + 1])
            scores[self.documents[at]] += weight * self.impacts[at]
            seen[self.documents[at]] += self.impacts[at].astype(np.float64) ** 2
        left = np.sqrt(np.maximum(self.lengths**2 * SLACK - seen, 0))
        found = np.flatnonzero((scores > 0) & ((scores + query.rest[first] * left) * SLACK >= floor))
        if not len(found):
            return none, none
        for term, weight in zip(query.terms[first:], query.weights[first:], strict=True):
            own, impacts = (a[self.starts[term] : self.starts[term + 1]] for a in (self.documents, self.impacts))
            if len(own):
                place = np.minimum(np.searchsorted(own, found), len(own) - 1)
                scores[found] += np.where(own[place] == found, weight * impacts[place], 0)
        found = found[scores[found] >= floor]
        return found, scores[found]


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BUCKET:
            yield pd.concat(held)
            held = []
    if held and sum(map(len, held)):
        yield pd.concat(held)


def _search(vectors: DataFrame, queries: list[Query], terms: int, floors: dict[int, int], top: int) -> DataFrame:
    """The best ``top`` documents of each task for each query, none below its floor: ``query``, ``id``, ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, floors))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, floors = shared.value
        floors, best = dict(floors), {}
        for rows in _buckets(batches):
            bucket = Bucket(rows, terms)
            for query in queries:
                found, scores = bucket.candidates(query, floors.get(query.number, 0))
                if not len(found):
                    continue
                held = pd.DataFrame({"id": bucket.ids.iloc[found], "score": scores})
                if query.number in best:
                    held = pd.concat([best[query.number], held])
                held = held.sort_values(["score", "id"], ascending=[False, True]).head(top)
                best[query.number] = held
                if len(held) == top:
                    floors[query.number] = int(held["score"].iloc[-1])
        for number, held in best.items():
            yield held.assign(query=number)[["query", "id", "score"]]

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "length", "terms", "impacts").mapInPandas(search, f"query int, id {id_type}, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def _term_counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (terms of the document) and the ``terms`` among them that ``vocabulary`` numbers, with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, terms array<int>, counts array<long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                rows.append((len(words), *np.unique(np.array([known[w] for w in words if w in known], dtype=np.int32), return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select(F.col(id_col).alias("id"), count(text_col).alias("found")).select("id", "found.*")


def _search_block(docs: DataFrame, items: dict, id_col: str, text_col: str, top: int) -> DataFrame:
    """:func:`best_documents` for the words of a few items."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*items.values())))}
    counted = written(_term_counts(docs, id_col, text_col, vocabulary), "term-counts")
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = {r[0]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r[1] + 1))) for r in holding}
    names = list(items)
    queries = [Query.of(i, [vocabulary[w] for w in items[name]], weights) for i, name in enumerate(names)]
    queries = [q for q in queries if len(q.terms)]

    usual = F.expr(f"50 + (50 * n * {documents}L) div {max(total, 1)}L")
    impacts = F.expr("transform(counts, c -> (1000000000L * c) div (1000L * c + 20L * usual))")
    length = F.expr("sqrt(aggregate(impacts, 0D, (sum, i) -> sum + double(i) * i))")
    vectors = counted.where(F.col("id").isNotNull() & (F.size("terms") > 0)).withColumn("usual", usual).withColumn("impacts", impacts)
    vectors = vectors.select("id", "terms", "impacts", length.alias("length")).where("length > 0")
    order = [F.desc("length"), F.col("id")]
    vectors = written(vectors.repartitionByRange(*order).sortWithinPartitions(*order), "term-vectors")

    cut = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    first = written(_search(vectors.where(F.col("length") >= cut), queries, len(vocabulary), {}, top), "first-results")
    floors = {r["query"]: r["score"] for r in _ranked(first, top).where(F.col("rank") == top).collect()}
    # No query reaches its floor with a vector shorter than this.
    reach = min((floors.get(q.number, 0) / (q.rest[0] * SLACK) for q in queries), default=0.0)
    others = vectors.where((F.col("length") < cut) & (F.col("length") >= reach))
    found = _ranked(first.union(_search(others, queries, len(vocabulary), floors, top)), top)
    named = docs.sparkSession.createDataFrame([(i, name) for i, name in enumerate(names)], "query int, name string")
    return found.join(F.broadcast(named), "query").select("name", "rank", "id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each row of ``queries``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  A rare term weighs more, and repeats of a term in a document
    add less and less, the less the longer the document.  Equal scores rank by
    ascending id.

    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.  Queries
    that share an id are one query with the terms of all.  Null and empty texts
    have no terms, and queries without a term that documents have give no rows.
    Documents with a null id count in the statistics but aren't ranked, and those
    that share an id are ranked each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    asked = queries.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).where("name IS NOT NULL")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        items: dict[str, set[bytes]] = {}
        for r in asked.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).collect():
            items.setdefault(r["name"], set()).update(words_of(r["text"]))
        part = _search_block(docs, items, id_col, text_col, top)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select(F.lit("").alias("name"), F.lit(0).alias("rank"), F.col(id_col).alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found.select(F.col("name").cast(queries.schema[item_col].dataType).alias(item_col), "rank", F.col("id").alias(id_col), "score")
