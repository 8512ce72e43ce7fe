"""Allow and block rules for urls, matched by a sorted sweep.

Hosts are compared label by label from the end, so a rule's host covers one
unbroken interval of reversed hosts: itself and all its subdomains.  Rules and
urls are range-partitioned and sorted together; a sweep keeps a stack of the
rules whose intervals are open.  A busy host's urls spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.line_dedup import LOWER, UPPER
from cartflow.session import work_root

RULE, URL = 0, 1


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    """``a.example.net`` as ``net.example.a.``, so that a parent domain is a prefix."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on each url by the longest rule that fits.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the url's path starts with the rule's; an empty host
    fits every url.  Of rules of equal length, the one with the longer host
    wins, then the greater verdict (block before allow).

    Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path, or null)
    and ``verdict`` (the rule's, else ``default``), a row for each input row.
    Null urls have an empty host and path.
    """
    sites = (
        rules.select(F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _reversed(F.col("host")))
    )
    judged = urls.select(F.col(id_col).cast("string").alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    events = judged.withColumn("key", _reversed(F.col("host"))).withColumn("kind", F.lit(URL)).unionByName(
        sites.withColumn("kind", F.lit(RULE)), allowMissingColumns=True
    )
    work_root(urls.sparkSession)
    order = ["key", "kind", "path", "id"]
    # Stored, so that the order and the tasks stay as they are between the two passes.
    sweep = events.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id()).checkpoint()

    # Rules that are open where a task begins, those on the hosts that its first host lies under, go ahead of it.
    heads = sweep.groupBy("task").agg(F.min("key").alias("first"))
    above = F.expr("transform(sequence(0, length(first)), i -> left(first, i))")
    open_hosts = heads.withColumn("key", F.explode(F.array_distinct(above)))
    carried = open_hosts.join(sites, "key").drop("first").withColumn("kind", F.lit(RULE))
    stretches = sweep.unionByName(carried, allowMissingColumns=True).repartition("task").sortWithinPartitions("task", *order)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple[str, dict[str, tuple]]] = []
        current = None
        for batch in batches:
            found = []
            for task, key, kind, host, path, verdict in zip(*(batch[c] for c in ("task", "key", "kind", "host", "path", "verdict")), strict=True):
                if task != current:
                    current = task
                    stack.clear()
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == RULE:
                    _open(stack, key, host, path, verdict)
                    found.append((None, None))
                else:
                    found.append(_longest(stack, path) or (None, default))
            batch["rule"], batch["verdict"] = zip(*found, strict=True) if found else ([], [])
            yield batch.loc[batch["kind"] == URL, ["id", "host", "path", "rule", "verdict"]]

    result = stretches.mapInPandas(match, "id string, host string, path string, rule string, verdict string")
    return result.select(F.col("id").cast(urls.schema[id_col].dataType).alias(id_col), "host", "path", "rule", "verdict")


def _open(stack: list[tuple[str, dict[str, tuple]]], key: str, host: str, path: str, verdict: str) -> None:
    """Put a rule on the stack, with those of the same host."""
    if not stack or stack[-1][0] != key:
        stack.append((key, {}))
    stack[-1][1][path] = (len(host) + len(path), len(host), host + path, verdict)


def _longest(stack: list[tuple[str, dict[str, tuple]]], path: str) -> tuple[str, str] | None:
    """Rule and verdict of the longest open rule that fits ``path``."""
    fits = [paths[start] for _, paths in stack for start in {path[:n] for n in set(map(len, paths))} if start in paths]
    return max(fits)[2:] if fits else None
