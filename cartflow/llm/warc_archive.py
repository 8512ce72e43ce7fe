"""A content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest; the exact header of
each record is stored apart.  A record is put together again by joining the
two.  Pages that repeat a payload become ``revisit`` records, which refer to
the ``response`` record that came with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm.exact_dedup import join_groups

END = "\r\n\r\n"
# Records that share a copy of their payload when they are put together; a more frequent payload is repeated.
SHARING = 100


def write_archive(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 100) -> None:
    """Write one record per row of ``pages`` into the new folder ``path``.

    Payloads are the UTF-8 bytes of ``html_col``; null is an empty payload.  Of
    equal payloads of at least ``min_bytes`` bytes, the row with the smallest id
    becomes the response and the others revisits; shorter ones are always
    responses.  Null urls give records without a target.  A null id comes after
    all others.  Rows that repeat the smallest id are all responses.  ``date``
    is the crawl time for all headers, such as ``2026-03-01T00:00:00Z``.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    payloads = rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.first("payload").alias("payload"), F.count("*").alias("copies"))
    payloads.write.option("compression", "zstd").parquet(f"{path}/payloads")

    firsts = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id", "copies", F.octet_length("payload").alias("bytes"))
    records = join_groups(rows.drop("payload"), firsts, "digest", F.xxhash64("id"))
    revisit = (F.col("bytes") >= min_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    part = F.pmod(F.xxhash64("id"), _parts())
    records.select("id", "digest", part.alias("part"), revisit.alias("revisit"), _header(revisit, date).alias("header")).write.parquet(f"{path}/headers")


def _parts() -> Column:
    """Parts in which the records of a payload are dealt out."""
    return F.floor(F.col("copies") / SHARING) + 1


def _line(name: str, value: Column | str) -> Column:
    """A header line, or nothing for a null value."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _header(revisit: Column, date: str) -> Column:
    """The exact text before the payload: WARC header, then the head of the HTTP response."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn("id")),
        _line("WARC-Date", date),
        _line("WARC-Target-URI", target),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, urn("first_id"))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", length),
        F.lit("\r\n"),
        http,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archive at ``path``.

    Returns ``page_id``, ``record_type``, ``refers_to`` (both ids as text, as
    headers have them), ``url``, ``payload_digest``, ``payload_bytes``, the full ``payload`` (for
    revisits too), and ``record``, the record's exact bytes.  Reading fails if
    a payload doesn't match its digest.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged)
    payloads = stored.select("digest", verified.alias("payload"), F.explode(F.sequence(F.lit(0).cast("long"), _parts() - 1)).alias("part"))
    headers = spark.read.parquet(f"{path}/headers")
    field = lambda name, value: F.nullif(F.regexp_extract("header", f"\r\n{name}: {value}\r\n", 1), F.lit(""))
    records = headers.join(payloads, ["digest", "part"])
    block = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload"))
    return records.select(
        field("WARC-Record-ID", "<urn:page:(.*?)>").alias("page_id"),
        field("WARC-Type", "(.*?)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(.*?)>").alias("refers_to"),
        field("WARC-Target-URI", "(.*?)").alias("url"),
        field("WARC-Payload-Digest", "sha256:(.*?)").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
        F.concat(F.encode("header", "UTF-8"), block, F.encode(F.lit(END), "UTF-8")).alias("record"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """What the exact bytes in ``record`` of :func:`read_archive` say.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest``, the last two measured on the record's own payload, or for
    a revisit on the one it refers to.  Fails if these aren't what its header says.
    """
    head = F.substring_index(F.col("record").cast("string"), END, 2)
    parsed = records.select("record", "payload", head.alias("head"))
    field = lambda name, value: F.nullif(F.regexp_extract("head", f"\r\n{name}: {value}(\r\n|$)", 1), F.lit(""))
    start = F.octet_length("head") + len(END)
    body = F.substring("record", start + 1, F.octet_length("record") - start - len(END))
    parsed = parsed.select(
        field("WARC-Record-ID", "<urn:page:(.*?)>").alias("page_id"),
        field("WARC-Type", "(.*?)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(.*?)>").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:(.*?)").alias("digest"),
        F.regexp_extract("head", "Content-Length: ([0-9]+)$", 1).cast("long").alias("length"),
        body.alias("body"),
        "payload",
    )
    own = F.when(F.col("record_type") == "revisit", F.concat("body", "payload")).otherwise(F.col("body"))
    measured = parsed.withColumn("own", own).withColumns({"payload_bytes": F.octet_length("own").cast("long"), "found": F.sha2("own", 256)})
    whole = F.col("payload_bytes").eqNullSafe(F.col("length")) & F.col("found").eqNullSafe(F.col("digest"))
    digest = F.when(whole, F.col("found")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), F.coalesce("page_id", F.lit("without an id")))))
    return measured.select("page_id", "record_type", "refers_to", "payload_bytes", digest.alias("payload_digest"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write ``record`` of :func:`read_archive` as plain WARC files into the new folder ``path``."""
    # The writer ends each row with the four bytes that end a record.
    body = F.expr(f"substring(record, 1, octet_length(record) - {len(END)})").cast("string")
    records.select(body).write.option("lineSep", END).text(path)
