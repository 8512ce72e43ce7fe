"""Exact k-means on whole numbers, with bounds that spare most vectors the search for their nearest centroid.

A vector keeps a lower bound on its distance to every centroid but its own.
When centroids move, the bound loosens by what any vector of its cluster can
have lost.  The cluster lies in a ball around its old centroid, and seen from
the middle of another centroid's move, the ball covers only some directions.  A
vector in direction t comes closer by at most the length of the move times
cos(t), so the loss is mostly less than the whole move.  Vectors whose own
centroid may no longer be the nearest are compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.storage import written

# Largest whole component; squared distances of vectors of up to 64 of them fit a long.
LARGEST = 1 << 27
# Bounds are floating-point numbers, distances are whole: what rounding may cost.
SLACK = 1e-6
ASSIGNED = "vector binary, cluster int, distance long, others double"


@dataclass
class Clustering:
    """``vectors`` (id, ``cluster``, ``distance`` squared) and ``centroids`` (``cluster``, ``centroid``, ``size``, ``inertia``)."""

    vectors: DataFrame
    centroids: DataFrame


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down, as little-endian 32-bit numbers."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.floor(scale * np.asarray(v, dtype=np.float64)) for v in batch["vector"]]
            fits = [bool((np.abs(v) <= LARGEST).all()) for v in found]
            yield pd.DataFrame({"id": batch["id"][fits], "vector": [v.astype("<i4").tobytes() for v, ok in zip(found, fits, strict=True) if ok]})

    complete = (F.size(vector_col) == dims) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x))
    rows = vectors.where(F.col(id_col).isNotNull() & complete).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return rows.mapInPandas(convert, f"id {rows.schema['id'].dataType.simpleString()}, vector binary")


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<i4").reshape(-1, dims).astype(np.int64)


def _assign(rows: DataFrame, centroids: np.ndarray, losses: np.ndarray | None) -> DataFrame:
    """``rows`` with the nearest centroid; ``losses`` is how much the bound of each cluster loosens, None at first."""
    dims = centroids.shape[1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"], dims)
            if losses is None:
                cluster, distance = np.zeros((2, len(batch)), dtype=np.int64)
                others = np.full(len(batch), -1.0)
            else:
                cluster = batch["cluster"].to_numpy(dtype=np.int64)
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                others = batch["others"].to_numpy(dtype=np.float64) - losses[cluster]
            open_ = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) + SLACK >= others)
            cluster, others = cluster.copy(), others.copy()
            if len(open_):
                to_all = np.stack([((vectors[open_] - c) ** 2).sum(axis=1) for c in centroids], axis=1)
                cluster[open_] = nearest = to_all.argmin(axis=1)
                at = np.arange(len(open_)), nearest
                distance[open_] = to_all[at]
                to_all[at] = np.iinfo(np.int64).max
                others[open_] = np.sqrt(to_all.min(axis=1))
            yield pd.DataFrame({"id": batch["id"], "vector": batch["vector"], "cluster": cluster, "distance": distance, "others": others})

    return rows.mapInPandas(assign, f"id {rows.schema['id'].dataType.simpleString()}, {ASSIGNED}")


def _totals(assigned: DataFrame, dims: int) -> tuple[dict[int, list[int]], dict[int, tuple[int, int, int]]]:
    """By cluster: sums of the components; and its size, summed distance and largest distance."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, clusters = _matrix(batch["vector"], dims), batch["cluster"].to_numpy()
            found = np.unique(clusters)
            yield pd.DataFrame({"cluster": found, "sums": [vectors[clusters == c].sum(axis=0) for c in found]})

    partial = assigned.select("vector", "cluster").mapInPandas(add, "cluster int, sums array<long>")
    each = partial.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("part").alias("sum"))
    sums: dict[int, list[int]] = {}
    for r in each.collect():
        sums.setdefault(r["cluster"], [0] * dims)[r["at"]] = r["sum"]
    spread = assigned.groupBy("cluster").agg(F.count("*"), F.sum("distance"), F.max("distance")).collect()
    return sums, {r[0]: tuple(r)[1:] for r in spread}


def losses_of(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid can have come to a vector within its radius."""
    moves = np.sqrt(((after - before).astype(np.float64) ** 2).sum(axis=1))
    found = np.zeros(len(before))
    for own, radius in enumerate(radii):
        for other in range(len(before)):
            if other == own or not moves[other]:
                continue
            middle = (before[other] + after[other]) / 2
            away = before[own] - middle
            far = float(np.sqrt((away**2).sum()))
            share = 1.0
            if far > radius:
                along = np.clip(away @ (after[other] - before[other]) / (far * moves[other]), -1, 1)
                # The least angle between the move and a vector of the ball.
                share = np.cos(min(np.pi / 2, max(0.0, np.arccos(along) - np.arcsin(radius / far))))
            found[own] = max(found[own], moves[other] * share)
    return found * (1 + SLACK) + SLACK


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, dims: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> Clustering:
    """Cluster the vectors of ``vector_col``, each component times ``scale`` and rounded down.

    Centroids start as the vectors whose ids, after ``seed`` and a colon, have
    the smallest SHA-256.  In each round every vector goes to the nearest
    centroid (of equally near ones to that with the smaller number), and every
    centroid with vectors moves to their mean, rounded down.  Then vectors are
    assigned once more.

    Left out are rows with a null id, vectors that haven't ``dims`` components,
    that have null or infinite ones or NaN, or whose scaled components exceed
    2**27.  Fewer vectors than ``clusters`` give one centroid each; none give no
    rows.  Rows that share an id count each.
    """
    rows = written(whole_vectors(vectors, id_col, vector_col, dims, scale), "whole-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.select(place.alias("place"), "vector").orderBy("place", "vector").limit(clusters).collect()
    if not first:
        none = rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clustering(none, rows.sparkSession.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"))
    centroids = _matrix(pd.Series([bytes(r["vector"]) for r in first]), dims)
    losses = None
    for _ in range(rounds):
        rows = written(_assign(rows, centroids, losses), "assigned-vectors")
        sums, spread = _totals(rows, dims)
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for cluster, total in sums.items():
            moved[cluster] = [part // spread[cluster][0] for part in total]
            radii[cluster] = np.sqrt(spread[cluster][2]) * (1 + SLACK)
        losses, centroids = losses_of(centroids, moved, radii), moved
    rows = written(_assign(rows, centroids, losses), "assigned-vectors")
    spread = {r[0]: (r[1], r[2]) for r in rows.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()}
    table = [(i, c.tolist(), *spread.get(i, (0, 0))) for i, c in enumerate(centroids)]
    return Clustering(
        rows.select(F.col("id").alias(id_col), "cluster", "distance"),
        rows.sparkSession.createDataFrame(table, "cluster int, centroid array<long>, size long, inertia long"),
    )
