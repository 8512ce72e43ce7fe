"""Customer sessions kept current by a stream, with no lateness limit.

State lives in a table of slice sessions ("pieces": activity intervals of
one IP inside one time slice), partitioned by day and by the micro-batch
that wrote them.  Each micro-batch re-merges its orders with the latest
pieces of only the days it touches, late days included, and writes them as a
new version; a small manifest records which version of a day is current.  A
micro-batch reads only versions older than itself, so a replay after a
failure rewrites the same partitions and counts nothing twice.  Reading the
sessions stitches the current pieces across slice edges, a step bounded by
time per IP rather than by orders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators.analytics import session_events, slice_pieces, stitch_sessions
from cartflow.operators.messages import once_per_message
from cartflow.operators.orders import accepted, classify
from cartflow.session import use_rocksdb_state
from cartflow.sources.streams import read_message_stream, spread_by_message

PIECE_SCHEMA = T.StructType(
    [
        T.StructField("customer_ip", T.StringType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("cents", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("v", T.LongType()),
    ]
)
MANIFEST_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("v", T.LongType())])
_PIECE_COLUMNS = ["customer_ip", "bucket", "first", "last", "orders", "cents"]


def _day_of_bucket(bucket_seconds: int):
    return F.date_from_unix_date(F.floor(F.col("bucket") * bucket_seconds / 86_400).cast("int"))


def _current_pieces(spark: SparkSession, target: str, days: list | None = None, before: int | None = None) -> DataFrame:
    """The current version of each day's pieces (optionally of some days, older than a batch)."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/manifest")
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(f"{target}/pieces")
    if days is not None:
        manifest = manifest.where(F.col("day").isin(days))
        pieces = pieces.where(F.col("day").isin(days))
    if before is not None:
        manifest = manifest.where(F.col("v") < before)
    latest = manifest.groupBy("day").agg(F.max("v").alias("v"))
    # One row per day: the broadcast is bounded by the number of days.
    return pieces.join(F.broadcast(latest), ["day", "v"])


def _create(spark: SparkSession, target: str) -> None:
    spark.createDataFrame([], T.StructType(PIECE_SCHEMA.fields[:6])).write.mode("ignore").parquet(
        f"{target}/pieces/day=1970-01-01/v=-1"
    )
    spark.createDataFrame([], T.StructType(MANIFEST_SCHEMA.fields[:1])).write.mode("ignore").parquet(
        f"{target}/manifest/v=-1"
    )


def start_customer_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    gap_seconds: int = 1800,
    bucket_seconds: int = 600,
    after_write: Callable[[str, int], None] | None = None,
    spread_input: bool = False,
) -> StreamingQuery:
    """Keep the session pieces of accepted orders current in ``target``.

    ``after_write`` is called with ("pieces" or "manifest", batch id) after
    each write, e.g. to record progress.
    """
    if 86_400 % bucket_seconds:
        raise ValueError("bucket_seconds must divide a day")
    use_rocksdb_state(spark)
    _create(spark, target)
    stream = read_message_stream(spark, source, file_glob, max_files_per_trigger)
    if spread_input:
        stream = spread_by_message(stream)
    orders = accepted(classify(stream)).select("message_id", "customer_ip", "publish_time", "cost_total")

    def process(batch: DataFrame, batch_id: int) -> None:
        events = session_events(batch, bucket_seconds).select("*", _day_of_bucket(bucket_seconds).alias("day"))
        events = events.persist()
        try:
            # The days one micro-batch touches: a short list, bounded by the calendar.
            days = [r.day for r in events.select("day").distinct().collect()]
            if not days:
                return
            prior = _current_pieces(spark, target, days, before=batch_id).select(*_PIECE_COLUMNS)
            merged = slice_pieces(prior.unionByName(events.select(*_PIECE_COLUMNS)), gap_seconds)
            (
                merged.select(
                    *_PIECE_COLUMNS,
                    _day_of_bucket(bucket_seconds).alias("day"),
                    F.lit(batch_id).cast("bigint").alias("v"),
                )
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "v")
                .parquet(f"{target}/pieces")
            )
            if after_write is not None:
                after_write("pieces", batch_id)
            manifest = spark.createDataFrame([(d,) for d in days], T.StructType(MANIFEST_SCHEMA.fields[:1]))
            manifest.write.mode("overwrite").parquet(f"{target}/manifest/v={batch_id}")
            if after_write is not None:
                after_write("manifest", batch_id)
        finally:
            events.unpersist()

    writer = once_per_message(orders).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sessions(spark: SparkSession, target: str, gap_seconds: int = 1800) -> DataFrame:
    """Whole sessions from the current pieces."""
    pieces = _current_pieces(spark, target).select(*_PIECE_COLUMNS)
    return stitch_sessions(pieces, gap_seconds)
