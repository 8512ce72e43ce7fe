"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns what it
keeps, with the columns of ``documents``; the last returns piece ids in place
of texts.  Without documents, every stage returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm.decontamination import without_passages
from cartflow.llm.exact_dedup import without_exact_duplicates
from cartflow.llm.language_id import learn_languages, with_language
from cartflow.llm.queries import encoded_documents
from cartflow.llm.simhash import near_duplicates
from cartflow.llm.storage import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those too unlike every language that labels name.

    Where no document has a label, nothing can be judged and all stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return with_language(rows, model, name="found").where(~F.col("found.rejected")).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return without_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows with a null id stay: no group can be named by them.  Rows that share an
    id are one document, which goes or stays as a whole.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle=3, max_bits=3)
    dropped = groups.where("doc_id <> component").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts; a document that is nothing else goes."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without_passages(docs, benchmark).withColumn("n_chars", F.length("text").cast("long"))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text for the model, and check that it can be decoded."""
    return encoded_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_fingerprints),
    ("decontamination", without_benchmark),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents at ``sf_dir``; each result is stored and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
