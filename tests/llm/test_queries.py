"""Every column of the corpus queries against plain Python, over tables with odd rows and without."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import tokenizers
import xxhash

from cartflow.llm import queries as q
from tests.llm.test_rankings_and_sequences import ranking

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows_of(folder, table, columns):
    return duckdb.connect().execute(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_copies(spark, folder):
    docs = [(i, text or "") for i, text in rows_of(folder, "documents", "doc_id, text")]
    groups = defaultdict(list)
    for i, text in docs:
        groups[text].append(i)
    found = q.document_copies(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter((i, max(groups[t]), len(groups[t]), sha(t)) for i, t in docs)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(map(sha, groups))
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_archive(spark, folder):
    pages = [(i, (html or "").encode()) for i, html in rows_of(folder, "pages", "page_id, html")]
    first = {}
    for i, payload in sorted(pages):
        first.setdefault(payload, i)
    ids = Counter(i for i, _ in pages)
    want = Counter()
    for i, payload in pages:
        revisit = len(payload) >= 100 and first[payload] != i
        want[i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first[payload] if revisit else None] += 1
    found = bag(q.page_archive(spark, folder))
    assert found.total() == want.total() and all(found[row] == n for row, n in want.items() if ids[row[0]] == 1)


def test_token_counts(spark, folder):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = rows_of(folder, "documents", "doc_id, coalesce(text, '')")
    counts = [len(e.ids) for e in library.encode_batch([t for _, t in docs], add_special_tokens=False)]
    assert bag(q.document_token_counts(spark, folder)) == Counter((i, len(t.encode()), n, n > 1024) for (i, t), n in zip(docs, counts, strict=True))


def test_shards(spark, folder):
    docs = rows_of(folder, "documents", "doc_id, coalesce(text, '')")
    found = q.document_shards(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in docs)
    shards, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        shards[r.text_crc32, r.size].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert r.law == "bytes" and r.grown_shard is None and 0 <= r.shard < 24
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for r in found:
        groups[r.text_crc32, r.size] += r.size
    assert max(abs(n - sizes.total() / 24) for n in sizes.values()) <= 2 * max(groups.values())


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, folder):
    docs = rows_of(folder, "documents", "doc_id, text")
    prints = [plain_print(t) for _, t in docs]
    each = sorted(set(prints))
    keys = np.array(each, dtype=np.uint64)
    near = [np.flatnonzero(np.bitwise_count(keys ^ key) <= 3) for key in keys]
    smallest = {fp: min(i for (i, _), p in zip(docs, prints, strict=True) if p == fp) for fp in each}
    before = None
    while before != smallest:
        before = dict(smallest)
        smallest = {fp: min(before[each[k]] for k in near[at]) for at, fp in enumerate(each)}
    # Rows that share an id are one document.
    if len({i for i, _ in docs}) == len(docs):
        assert bag(q.near_copies(spark, folder)) == Counter((i, f"{p:016x}", smallest[p]) for (i, _), p in zip(docs, prints, strict=True))
    else:
        assert Counter(r[:2] for r in bag(q.near_copies(spark, folder)).elements()) == Counter((i, f"{p:016x}") for (i, _), p in zip(docs, prints, strict=True))


def test_benchmark_overlap(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = defaultdict(set)
    for item, text in rows_of(folder, "benchmark", "item_id, text"):
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at : at + 10])].add(str(item))
    lengths = {len(w) for w in windows}
    want = Counter()
    for i, text in rows_of(folder, "documents", "doc_id, text"):
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for at in range(len(own) - n + 1):
                if (run := tuple(own[at : at + n])) in windows:
                    hit.update(range(at, at + n))
                    items |= windows[run]
        want[i, len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    assert bag(q.benchmark_overlap(spark, folder)) == want


def test_line_dedup(spark, folder):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    docs = [(i, (text or "").split("\n")) for i, text in rows_of(folder, "documents", "doc_id, text")]
    holders = defaultdict(set)
    for i, lines in docs:
        for line in lines:
            holders[key(line)].add(i)
    want = Counter()
    for i, lines in docs:
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        want[i, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert bag(q.document_line_dedup(spark, folder)) == want


def test_page_verdicts(spark, folder):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    want = Counter()
    for i, url in rows_of(folder, "pages", "page_id, url"):
        found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        want[i, host, path, *(max(fits)[1:] if fits else (None, "allow"))] += 1
    assert bag(q.page_verdicts(spark, folder)) == want


def test_languages(spark, folder):
    docs = {i: (text, lang) for i, text, lang in rows_of(folder, "documents", "doc_id, text, lang")}
    found = q.document_languages(spark, folder).collect()
    assert {r.doc_id for r in found} == docs.keys()
    right = []
    for r in found:
        text, lang = docs[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        if r.held_out and lang and any(map(str.isalpha, text or "")):
            right.append(r.lang_pred == lang)
    assert sum(right) >= 0.9 * len(right)


def test_benchmark_neighbours(spark, folder):
    want = ranking(rows_of(folder, "documents", "doc_id, text"), rows_of(folder, "benchmark", "item_id, text"), 50)
    assert sorted(map(tuple, q.benchmark_neighbours(spark, folder).collect())) == want


def test_packed_documents(spark, folder):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = rows_of(folder, "documents", "doc_id, coalesce(text, '')")
    encoded = defaultdict(list)
    for (i, _), e in zip(docs, library.encode_batch([t for _, t in docs], add_special_tokens=False), strict=True):
        encoded[i].append(np.array([*e.ids, 2], dtype="<u4"))
    pieces, fill = defaultdict(list), Counter()
    for r in q.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        fill[r.sequence_id] += r.length
    assert pieces.keys() == encoded.keys() and max(fill.values()) <= 4096
    for i, texts in encoded.items():
        assert sum(p.length for p in pieces[i]) == sum(map(len, texts))
        for p in pieces[i]:
            parts = [ids[p.start : p.start + p.length] for ids in texts if len(ids) == p.doc_tokens]
            assert p.ids_crc32 in {zlib.crc32(ids.tobytes()) for ids in parts}


def test_vector_clusters(spark, folder):
    found = q.vector_clusters(spark, folder).collect()
    vectors = {i: v for i, v in rows_of(folder, "embeddings", "vec_id, embedding") if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    assert {r.vec_id for r in found} == vectors.keys()
    inertia = Counter()
    for r in found:
        inertia[r.cluster] += r.distance
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == inertia.total() for r in found)
    assert len({(r.cluster, r.centroid_sha256) for r in found}) == len(inertia)
