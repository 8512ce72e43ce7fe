"""Corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from cartflow.llm import decontamination
from cartflow.llm.components import components
from cartflow.llm.decontamination import with_passages, without_passages
from cartflow.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from cartflow.llm.language_id import learn_languages, with_language
from cartflow.llm.line_dedup import without_repeated_lines
from cartflow.llm.pieces import with_decoded, with_pieces
from cartflow.llm.sharding import shard_by_bytes, spread_key
from cartflow.llm.simhash import near_duplicates, simhash
from cartflow.llm.token_counts import with_token_counts
from cartflow.llm.url_rules import judge_urls
from cartflow.llm.warc_archive import export_warc, parse_records, read_archive, write_archive

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen " * 400
# Made up for the tests; the extra columns bear names that the operators use themselves.
TEXTS = [
    (1, "The same long line\nsecond line here", 0, "x"),
    (2, " THE SAME LONG LINE \nother line here", 0, "x"),
    (3, "The same long line\nsecond line here", 1, "y"),
    (3, "The same long line\nsecond line here", 1, "y"),
    (4, None, 2, None),
    (5, "", None, "z"),
    (6, LONG, 4, "z"),
    (7, LONG + "end", 4, "z"),
    (8, "<|endoftext|> né 日本語 it's  \n\t 12 😀 ", 4, "z"),
]
SCHEMA = "doc_id long, text string, part int, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    rows = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert rows == [
        (1, 3, 3, False), (2, 2, 1, True), (3, 3, 3, False), (3, 3, 3, True), (4, 5, 2, False), (5, 5, 2, True),
        (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True),
    ]
    assert sorted(r.doc_id for r in without_exact_duplicates(docs).collect()) == [2, 3, 5, 6, 7, 8]
    assert exact_duplicates(none).count() == 0


def test_repeated_lines(docs, none):
    rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_repeated_lines(docs).collect()}
    assert rows[1] == (TEXTS[0][1], 2, 0)
    assert rows[2] == ("other line here", 2, 1)
    assert rows[3] == ("", 2, 2)
    assert rows[4] == rows[5] == ("", 1, 0)
    assert without_repeated_lines(none).count() == 0


def test_shards(spark, none):
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 'same', string(id)) AS text", "id % 97 + 1 AS size", "0 AS slot")
    placed = shard_by_bytes(rows.withColumn("key", spread_key(rows.text, rows.id)), 7).collect()
    assert sorted(r.id for r in placed) == list(range(3000))
    total = sum(r.size for r in placed)
    for shard in range(7):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 7) <= 200
    assert shard_by_bytes(none.selectExpr("text AS key", "doc_id AS size"), 3).count() == 0


def test_shards_keep_groups_together(spark):
    # Groups of up to several shards' size.
    rows = spark.range(4000).selectExpr("id", "string(int(sqrt(id % 1000)) div 4) AS text", "id % 7 + 1 AS size")
    placed = shard_by_bytes(rows.withColumn("key", spread_key(rows.text, rows.id)), 9, group_digits=16).collect()
    assert len(placed) == 4000
    shards = {}
    for r in placed:
        shards.setdefault(r.text, set()).add(r.shard)
    assert all(len(found) == 1 for found in shards.values()) and len(set.union(*shards.values())) > 3


def test_token_counts(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for r in with_token_counts(docs, path).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
    assert with_token_counts(none, path).count() == 0


def test_pieces_round_trip(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in with_decoded(with_pieces(docs, path), path, name="back").collect():
        assert r.piece_ids == library.encode(r.text or "") and r.back == (r.text or "")
    assert with_pieces(none, path).count() == 0


def test_pieces_of_odd_spaces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["two  spaces", " before", "after ", "   ", " ", "a▁b", "one two one", "line\n next"]
    for r in with_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), path).collect():
        assert r.piece_ids == library.encode(r.text), repr(r.text)


def test_archive(spark, tmp_path):
    html = "<p>" + "é" * 100
    pages = spark.createDataFrame([(2, "http://a", html), (1, "http://b", html), (3, None, "short"), (4, "c", "short"), (5, "d", None)], "page_id int, url string, html string")
    write_archive(pages, str(tmp_path / "a"), "2026-03-01T00:00:00Z")
    records = read_archive(spark, str(tmp_path / "a"))
    rows = {r.page_id: r for r in records.collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        "1": ("response", None), "2": ("revisit", "1"), "3": ("response", None), "4": ("response", None), "5": ("response", None),
    }
    assert bytes(rows["2"].payload) == html.encode() and rows["2"].payload_digest == hashlib.sha256(html.encode()).hexdigest()
    for r in rows.values():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert rest[length:] == b"\r\n\r\n"
    export_warc(records, str(tmp_path / "warc"))
    written = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    assert len(written) == sum(len(r.record) for r in rows.values())


def test_parsed_records(spark, tmp_path):
    # Invented pages; one payload is frequent enough to be dealt out in parts.
    html = {i: "<p>é\r\n\r\n" + ("same" if i % 2 else str(i)) * 40 for i in range(500)} | {500: ""}
    write_archive(spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in html.items()], "page_id int, url string, html string"), str(tmp_path / "a"), "2026-03-01T00:00:00Z")
    records = read_archive(spark, str(tmp_path / "a"))
    found = {int(r.page_id): (r.payload_bytes, r.payload_digest, r.refers_to) for r in parse_records(records).collect()}
    assert found == {
        i: (len(h.encode()), hashlib.sha256(h.encode()).hexdigest(), "1" if i % 2 and i > 1 else None) for i, h in html.items()
    }
    cut = records.withColumn("record", F.expr("substring(record, 1, octet_length(record) - 5)"))
    with pytest.raises(Exception, match="damaged record"):
        parse_records(cut).collect()


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/x", "allow"), ("b.a.net", "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.net/x?y", "http://c.a.net/xy#z", "http://b.a.net/x", "http://ba.net/", "http://a.net", "http://a.org/x", "a.net/x", None]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()
    assert [r.rule for r in sorted(got)] == ["a.net/x", "a.net/x", "b.a.net/", "net/", None, None, None, None]


def test_url_rules_of_one_busy_host(spark):
    # Rules and urls of one host that take up several tasks.
    rules = [("shop.net", f"/{i}/", "block" if i % 2 else "allow") for i in range(300)] + [("net", "/", "block")]
    urls = [(i, f"http://{'www.' if i % 3 else ''}shop.net/{i % 400}/{i}") for i in range(3000)]
    asked = spark.createDataFrame(urls, "page_id int, url string")
    got = judge_urls(asked, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    want = {i: (f"shop.net/{i % 400}/", "block" if i % 2 else "allow") if i % 400 < 300 else ("net/", "block") for i, _ in urls}
    assert len(got) == 3000 and {r.page_id: (r.rule, r.verdict) for r in got} == want
    assert judge_urls(asked.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_passages_of_a_benchmark_in_parts(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(i, " ".join(words[i : i + 8 + i % 3])) for i in range(25)] + [(90, "short one")], "item_id int, text string")
    texts = [" ".join(words[i:] + ["x"] + words[: i + 3]) for i in range(30)] + ["a short one", None, "clean"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS found", "2 AS doc")
    result = lambda: [sorted(map(str, f(rows, items, window=9).collect())) for f in (with_passages, without_passages)]
    whole = result()
    monkeypatch.setattr(decontamination, "PART_BYTES", 250)
    assert result() == whole


def test_passages(spark, docs, none):
    items = spark.createDataFrame([(1, "A b c d e f g h i j k l"), (2, "Short one!"), (3, None)], "item_id int, text string")
    texts = ["x b C d, e f g h i j k y", "a b c d e f g h i", "so short one ends", "short one", None, "clean"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: ([tuple(s) for s in r.passages.spans], r.passages.items) for r in with_passages(rows, items).collect()}
    assert found == {0: ([(1, 10)], ["1"]), 1: ([], []), 2: ([(1, 2)], ["2"]), 3: ([(0, 1)], ["2"]), 4: ([], []), 5: ([], [])}
    left = {r.doc_id: r.text for r in without_passages(rows, items).collect()}
    assert left == {0: "x  y", 1: texts[1], 2: "so  ends", 4: None, 5: "clean"}
    assert with_passages(none, items).count() == 0


def plain_fingerprint(text):
    words = (text or "").lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_links(spark, docs, none):
    # Besides the odd rows, a text that loses one more of its many words each time.
    many = [f"word{i}" for i in range(300)]
    texts = [(r[0], r[1]) for r in TEXTS] + [(20 + i, " ".join(many[i:])) for i in range(8)]
    prints = [(i, plain_fingerprint(text)) for i, text in texts]
    assert all(simhash(text, 3) % 2**64 == fp for (_, text), (_, fp) in zip(texts, prints, strict=True))
    groups = {i: i for i, _ in texts}
    for _ in texts:
        for i, a in prints:
            groups[i] = min(groups[j] for j, b in prints if (a ^ b).bit_count() <= 3)
    assert len(set(groups.values())) < len(groups)
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component for r in found} == groups
    assert near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(100, 101)], "a long, b long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}


def test_languages(spark, none):
    # Invented sentences of two languages.
    texts = {"en": "the ship and the tree with {} things that were there", "de": "der Baum und das Schiff mit {} Dingen die nicht da sind"}
    rows = [(i, texts[lang].format("abcdefgh"[i % 8] * 3), lang) for i in range(80) for lang in ("en", "de")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    asked = [("with the tree", "en"), ("mit dem BAUM", "de"), (None, "und"), ("12 !", "und"), ("12 \u0301 3", "und")]
    found = with_language(spark.createDataFrame(asked, "text string, want string"), model).collect()
    assert all(r.language.lang == r.want and 0 <= r.language.score <= 1 for r in found)
    untaught = learn_languages(none.withColumnRenamed("digest", "lang"))
    assert not untaught.languages


def test_languages_without_labels_are_rejected(spark):
    # Invented texts of shuffled words; one in a language without labels of its own is labelled wrongly.
    words = {
        "en": "the ship and tree with things that were there when night came over hills where people sing about water",
        "de": "der Baum und das Schiff mit Dingen die nicht da sind wenn Nacht über Berge kommt wo Menschen vom Wasser singen",
        "es": "los barcos y árboles que estaban allí cuando la noche llegó sobre colinas donde gente canta del agua",
        "fi": "kaikki puut ja laivat olivat siellä missä tuuli käy yli kun yö saapui mäkien ylle ja ihmiset lauloivat vedestä",
    }
    rng = random.Random(7)
    text = lambda *langs: " ".join(" ".join(rng.choices(words[lang].split(), k=60)) for lang in langs)
    labels = ["en", "de"] * 400 + ["es"] * 2
    # The wrong label is on a text that is kept back, as its id tells.
    rows = [(i, text(lang), lang) for i, lang in enumerate(labels)] + [(1000, text("fi"), "en")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert model.languages == ["de", "en", "es"] and max(model.limit) < float("inf")
    asked = [(text("fi"), True) for _ in range(20)] + [(text(*langs), False) for langs in (["en"], ["de"], ["es"], ["en"] * 8 + ["de"] * 8) for _ in range(20)]
    found = with_language(spark.createDataFrame(asked, "text string, want boolean"), model).collect()
    assert [r.language.rejected for r in found] == [r.want for r in found]
