"""Operators on raw broker deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once_per_message(rows: DataFrame) -> DataFrame:
    """Keep one row per message_id of a frame derived from order messages.

    Redelivered copies of a message are identical, so every column derived
    from them is identical too.  On a batch this is a plain ``distinct``: a
    hash aggregation (no sort) that runs after the query has pruned its
    columns, so the shuffle carries only what the query needs rather than
    whole payloads.  On a stream the state is keyed by message_id alone and is
    restored from the checkpoint.
    """
    if rows.isStreaming:
        return rows.dropDuplicates(["message_id"])
    return rows.distinct()


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per message_id; client retries (new message_id) are kept."""
    return once_per_message(messages)


def republished_payloads(messages: DataFrame) -> DataFrame:
    """Payloads sent under two or more message ids, such as client retries.

    Groups on the SHA-256 of the exact payload bytes, so only 64 characters
    per message cross the shuffle rather than whole payloads.  The first
    message is the earliest by (publish_time, message_id) and the last the
    latest by the same pair.
    """
    keyed = once_per_message(
        messages.select("message_id", "publish_time", F.sha2(F.col("payload"), 256).alias("payload_sha256"))
    )
    grouped = keyed.groupBy("payload_sha256").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("publish_time", "message_id")).alias("first"),
        F.max(F.struct("publish_time", "message_id")).alias("last"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "payload_sha256",
        "copies",
        F.col("first.message_id").alias("first_message_id"),
        F.col("last.message_id").alias("last_message_id"),
        F.col("first.publish_time").alias("first_publish"),
        F.col("last.publish_time").alias("last_publish"),
    )


# DuckDB statement of dedupe_redeliveries over the order_messages table: copies
# sharing a message_id are identical, so a plain DISTINCT keeps one of each.
REDELIVERY_DEDUPE_SQL = """
SELECT DISTINCT message_id, publish_time, payload
FROM order_messages
"""

# DuckDB statement of republished_payloads over the order_messages table.
REPUBLISHED_PAYLOADS_SQL = """
SELECT lower(sha256(payload)) AS payload_sha256,
       count(*) AS copies,
       first(message_id ORDER BY publish_time, message_id) AS first_message_id,
       first(message_id ORDER BY publish_time DESC, message_id DESC) AS last_message_id,
       min(publish_time) AS first_publish,
       max(publish_time) AS last_publish
FROM (SELECT DISTINCT message_id, publish_time, payload FROM order_messages)
GROUP BY 1
HAVING count(*) >= 2
"""


def not_among(messages: DataFrame, taken: DataFrame) -> DataFrame:
    """``messages`` whose id isn't in ``taken``, of which only the days that they were published on are read.

    All copies of a message have the same publish time.
    """
    day = F.floor(F.unix_seconds("publish_time") / 86400).alias("day")
    days = [r["day"] for r in messages.select(day).distinct().collect()]
    within = F.lit(False)
    for d in days:
        if d is None:
            within |= F.col("publish_time").isNull()
        else:
            within |= (F.col("publish_time") >= F.timestamp_seconds(F.lit(d * 86400))) & (F.col("publish_time") < F.timestamp_seconds(F.lit((d + 1) * 86400)))
    return messages.join(taken.where(within).select("message_id"), "message_id", "left_anti")
