"""Named queries over whole corpus tables, each a function of (spark, base folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.llm.centroids import cluster_vectors
from cartflow.llm.decontamination import with_passages
from cartflow.llm.exact_dedup import exact_duplicates
from cartflow.llm.language_id import learn_languages, with_language
from cartflow.llm.lexical_search import best_documents
from cartflow.llm.line_dedup import without_repeated_lines
from cartflow.llm.packing import pack_documents
from cartflow.llm.pieces import with_decoded, with_pieces
from cartflow.llm.sharding import shard_by_bytes, spread_key
from cartflow.llm.simhash import near_duplicates
from cartflow.llm.storage import written
from cartflow.llm.token_counts import with_token_counts
from cartflow.llm.url_rules import judge_urls
from cartflow.llm.warc_archive import parse_records, read_archive, write_archive
from cartflow.session import new_run_folder

CONTEXT_TOKENS = 1024
SHARDS = 24
SEQUENCE_TOKENS = 4096
CRAWL_TIME = "2026-03-01T00:00:00Z"
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the document that stays of all with the same text."""
    docs = documents(spark, base).select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    copies = exact_duplicates(docs, carry=["text_sha256"])
    return copies.select("doc_id", "keep_id", "group_size", "kept", "carried.text_sha256")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document, and whether it is too long for one context window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(documents(spark, base).select("doc_id", "text"), path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deal documents out to shards of near equal bytes, copies of a text in the same one.

    A document takes the bytes of its text and eight for its id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, base).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        spread_key(text, F.col("doc_id")).alias("key"),
    )
    placed = shard_by_bytes(written(rows, "document-sizes"), SHARDS, group_digits=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each document, how many go as repeats of an earlier document's, and a digest of the rest."""
    kept = without_repeated_lines(documents(spark, base).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that lie inside passages of the benchmark, and the items these come from."""
    found = with_passages(documents(spark, base).select("doc_id", "text"), spark.read.parquet(f"{base}/benchmark.parquet"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "passages.n_words",
        hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"),
    )


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages as WARC records, each payload once, put every record together again and list what it says."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    path = new_run_folder(spark, "page-archive")
    write_archive(pages, path, CRAWL_TIME)
    id_type = pages.schema["page_id"].dataType
    return parse_records(read_archive(spark, path)).select(
        F.col("page_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every page's url by the crawl's host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url"), rules)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the smallest document that near copies lead to."""
    found = near_duplicates(documents(spark, base).select("doc_id", "text"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document by a model of three quarters of them; the rest are held out to measure it."""
    docs = documents(spark, base).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = with_language(docs.drop("lang"), learn_languages(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, weighted by how rare the shared terms are."""
    return best_documents(documents(spark, base).select("doc_id", "text"), spark.read.parquet(f"{base}/benchmark.parquet"), top=50)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, and a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(documents(spark, base).select("doc_id", "text"), path, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of each vector, how far it lies from its centroid, and how well all clusters fit."""
    found = cluster_vectors(spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    clusters = found.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(components, 256).alias("centroid_sha256"),
    )
    return found.vectors.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Each document as piece ids, and whether decoding them gives its text back."""
    return encoded_documents(documents(spark, base).select("doc_id", "text"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``piece_ids``, ``n_pieces`` and ``restored`` in place of ``text`` and of columns of these names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = with_decoded(with_pieces(docs.select(F.struct("*").alias("doc"), "text"), path), path, name="decoded")
    added = {
        "piece_ids": F.col("piece_ids"),
        "n_pieces": F.size("piece_ids").cast("long"),
        "restored": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "text" and c not in added]
    return found.select(*kept, *[column.alias(name) for name, column in added.items()])
