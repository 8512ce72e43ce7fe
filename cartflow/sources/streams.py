"""Streaming reader of order messages, landed as files or taken from a broker."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.schemas import MESSAGE_SCHEMA
from cartflow.sources.tables import ORDER_MESSAGES, table_path


@dataclass(frozen=True)
class MessageFormat:
    """A format of Spark's streaming readers, its options, and where it keeps what the job needs."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    message_id: str = "message_id"
    publish_time: str = "publish_time"
    payload: str = "payload"


LANDED_PARQUET = MessageFormat()


def message_table_source(spark: SparkSession, base: str) -> dict[str, str | None]:
    """``source`` and ``file_glob`` that stream the whole message table at ``base``.

    A table of several files is a folder and streams as it is.  Spark can't
    stream a single file, so that one is picked by name from the folder above.
    """
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, ORDER_MESSAGES))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(table).isDirectory():
        return {"source": table_path(base, ORDER_MESSAGES), "file_glob": None}
    return {"source": base, "file_glob": f"{ORDER_MESSAGES}.parquet"}


def read_message_stream(
    spark: SparkSession,
    folder: str | None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    stored: MessageFormat = LANDED_PARQUET,
) -> DataFrame:
    """Unbounded stream of (message_id, publish_time, payload) from a folder, or from a broker if that is None.

    The schema of files is fixed; nothing is inferred or decoded.  Files are taken in
    arrival (modification-time) order; ``max_files_per_trigger`` bounds the
    size of each micro-batch.  The stream's position is kept in the query's
    checkpoint, so a restart resumes after the last committed file.
    """
    names = [stored.message_id, stored.publish_time, stored.payload]
    reader = spark.readStream.format(stored.name).options(**stored.options)
    if folder is not None:
        reader = reader.schema(T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, MESSAGE_SCHEMA, strict=True)]))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.load(folder)
    return rows.select(*[F.col(n).cast(f.dataType).alias(f.name) for n, f in zip(names, MESSAGE_SCHEMA, strict=True)])


def spread_by_message(messages: DataFrame) -> DataFrame:
    """Hash-partition a message stream by message_id before parsing.

    For micro-batches that hold fewer files than cores.  The partitioning is
    the one a per-message dedupe state needs (same key, the session's shuffle
    partitions), so the dedupe adds no second shuffle; the shuffle then
    carries raw payloads rather than parsed rows.
    """
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return messages.repartition(partitions, "message_id")
