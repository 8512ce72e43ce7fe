"""Search, packing and clustering against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers

from cartflow.llm import lexical_search
from cartflow.llm.centroids import cluster_vectors, losses_of
from cartflow.llm.lexical_search import best_documents
from cartflow.llm.packing import hilbert_keys, pack_documents

WORDS = [f"w{i}" for i in range(60)]


def ranking(docs, items, top):
    """Every document scored for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [c.total() for _, c in counted]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for (i, c), n in zip(counted, sizes, strict=True):
            m = 50 + 50 * n * n_docs // total if total else 0
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c), i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("bucket,block", [(8192, 8_000_000), (40, 200)])
def test_best_documents(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rng = random.Random(3)
    common = lambda k: " ".join(WORDS[min(int(rng.expovariate(0.1)), 59)] for _ in range(k))
    docs = [(i, common(rng.randint(1, 80))) for i in range(400)]
    # Copies that tie, odd texts, and one that is very long.
    docs += [(400 + i, "W7 w8, w50!") for i in range(90)] + [(900, None), (901, ""), (902, " .,"), (903, "É日本 x"), (904, common(30000))]
    items = [(i, common(12)) for i in range(12)] + [(20, "W50 w8"), (21, "É日本"), (22, None), (23, "absent"), (24, "")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS score", "'x' AS terms").repartition(5)
    found = best_documents(rows, spark.createDataFrame(items, "item_id int, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == ranking(docs, items, 7)


def test_best_documents_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, item_id int, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert best_documents(none, some).count() == best_documents(some, none).count() == 0


def test_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_packed_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(5)
    odd = ["It's  Ünïcode, 12½\t³ don't!!", "日本語 ǅ Σας ́x 　 <|endoftext|>y <|ENDOFTEXT|>", "é \x1c\x85z\xa0q", "", None, "...\n\n'S 'll"]
    texts = odd + [" ".join(rng.choices(WORDS, k=rng.choice([3, 40, 900]))) for _ in range(40)] + ["same text"] * 60
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "x", 1)], "doc_id long, text string, ids int")
    pieces = pack_documents(docs.repartition(4), path, length=256).collect()
    tokens = lambda text: library.encode(text or "", add_special_tokens=False).ids + [2]
    sequences, parts = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        parts.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, dtype="<u4").tolist(), p.doc_tokens))
    for i, text in enumerate(texts):
        copies = 2 if i == 0 else 1
        assert sorted(t for _, ids, _ in parts[i] for t in ids) == sorted(tokens(text) * copies)
        if copies == 1:
            assert [t for _, ids, _ in sorted(parts[i]) for t in ids] == tokens(text)
            assert {n for *_, n in parts[i]} == {len(tokens(text))}
    assert sum(len(ids) for _, ids, _ in parts[None]) == len(tokens("x"))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert pack_documents(docs.limit(0), path).count() == 0


def plain_clusters(vectors, k, rounds, scale):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [whole[i] for i in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * rounds + [True]:
        found = {i: min((apart(v, c), n) for n, c in enumerate(centroids)) for i, v in whole.items()}
        if last:
            return {i: (n, d) for i, (d, n) in found.items()}, centroids
        for n in range(len(centroids)):
            own = [whole[i] for i in whole if found[i][1] == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]


@pytest.mark.parametrize("count,rounds", [(500, 6), (3, 2)])
def test_clusters(spark, count, rounds):
    rng = random.Random(11)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(9)]
    vectors = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(count)]
    # Equal vectors, and some that can't be placed.
    vectors += [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(count // 2)]
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0, 0.0]), (2003, [1.0, float("nan"), 0.0, 0.0]), (2004, [float("inf")] * 4), (None, [0.0] * 4)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster").repartition(3)
    found = cluster_vectors(rows, clusters=8, rounds=rounds, dims=4)
    want, centroids = plain_clusters(vectors, 8, rounds, 64)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.vectors.collect()} == want
    assert [r.centroid for r in found.centroids.orderBy("cluster").collect()] == centroids
    assert found.centroids.agg({"inertia": "sum"}).first()[0] == sum(d for _, d in want.values())


def test_clusters_of_nothing(spark):
    found = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.vectors.count() == found.centroids.count() == 0


def test_bounds_loosen_by_what_can_be_lost():
    rng = np.random.default_rng(2)
    for _ in range(200):
        before = rng.integers(-50, 50, (5, 3))
        after = before + rng.integers(-20, 20, (5, 3))
        radii = rng.uniform(0, 60, 5)
        losses = losses_of(before, after, radii)
        assert (losses <= np.sqrt(((after - before) ** 2).sum(axis=1)).max() * 1.001 + 0.001).all()
        for own in range(5):
            inside = rng.standard_normal((200, 3))
            inside *= radii[own] * rng.uniform(0, 1, (200, 1)) ** 0.2 / np.linalg.norm(inside, axis=1, keepdims=True)
            inside += before[own]
            for other in set(range(5)) - {own}:
                lost = np.linalg.norm(inside - before[other], axis=1) - np.linalg.norm(inside - after[other], axis=1)
                assert lost.max() <= losses[own]
