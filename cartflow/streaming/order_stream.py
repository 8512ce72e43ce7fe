"""The streaming order job.

Messages are read from a folder as a stream and prepared (decoded, checked,
enriched, routed); redeliveries are then dropped with state keyed by
message_id (kept in the checkpoint). Each micro-batch is persisted once and
written to every output. Its rows count in all of them at once, as a batch of
the load that the query id names. A micro-batch replayed after a failure is
written again only if it doesn't count yet, so no output gains a duplicate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators.messages import not_among, once_per_message
from cartflow.plans.job import HISTORICAL_RULES, JobRules, outputs_of, prepare
from cartflow.plans.sinks import TAKEN, AfterWrite, OrderSinks
from cartflow.schemas import DEFAULT_CURRENCY_TABLES
from cartflow.session import use_rocksdb_state
from cartflow.sources.streams import LANDED_PARQUET, MessageFormat, read_message_stream, spread_by_message


def start_order_stream(
    spark: SparkSession,
    source: str | None,
    sinks: OrderSinks,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    after_write: AfterWrite | None = None,
    query_name: str | None = None,
    rocksdb_state: bool = True,
    output_files: int | None = None,
    spread_input: bool = False,
    on_error: str = "quarantine",
    rules: JobRules = HISTORICAL_RULES,
    message_format: MessageFormat = LANDED_PARQUET,
    remember: str | None = None,
) -> StreamingQuery:
    """Start the job on the message folder ``source``.

    ``message_format`` says how messages are stored there; with a broker's
    format ``source`` is None and its options name the subscription.

    ``available_now`` consumes everything present and stops; otherwise the
    query runs continuously with ``processing_time`` between triggers.
    ``rocksdb_state`` keeps the dedupe state in RocksDB (see
    :func:`cartflow.session.use_rocksdb_state`).  ``output_files`` caps, if given,
    the files each output gains per micro-batch: the batch is computed once at
    full parallelism and cached, and only the writes are coalesced.
    ``spread_input`` hash-partitions raw messages by message_id before
    parsing, for sources whose micro-batches hold fewer files than cores; it
    is the partitioning the dedupe state needs anyway, so it adds no shuffle,
    but that shuffle then carries raw payloads instead of prepared rows.
    ``on_error`` is "quarantine" (rejects output) or "fail" (stop the query).
    ``remember`` is how long the dedupe state keeps a message id after its
    arrival, such as "2 days"; without it, ids are kept for good.  Messages
    published longer ago are then looked up among the ids of their day that the
    sinks hold, so a redelivery is recognised however late it comes.  Publishers'
    clocks may be fast by up to half that time.
    The load is named by the query id that Spark keeps in the checkpoint, so
    restarts go on with it, and a new checkpoint, at whatever path, begins
    another.
    """
    if rocksdb_state:
        use_rocksdb_state(spark)
    sinks.create(spark)
    mapping: Mapping[str, str] = sinks.currency_tables or DEFAULT_CURRENCY_TABLES

    def process(batch: DataFrame, batch_id: int) -> None:
        run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not run:
            raise RuntimeError("Spark did not name the streaming query of this micro-batch")
        if sinks.is_done(batch.sparkSession, run, batch_id):
            # Nothing to write, but the dedupe state must take the batch in.
            batch.write.format("noop").mode("overwrite").save()
            return
        prepared = batch.persist()
        try:
            prepared.count()
            new = _without_taken(prepared, sinks, remember).persist() if remember else prepared
            rows = new.coalesce(output_files) if output_files else new
            outputs = outputs_of(rows, sinks.tables, sinks.archived) | ({TAKEN: rows} if remember else {})
            sinks.write(outputs, run, batch_id, after_write)
            new.unpersist()
        finally:
            prepared.unpersist()

    messages = read_message_stream(spark, source, file_glob, max_files_per_trigger, message_format)
    if spread_input:
        messages = spread_by_message(messages)
    prepared = prepare(messages, mapping, on_error, rules, sinks.typed, (), sinks.timed, sinks.archived)
    if remember:
        # By its time of arrival no message is late, so none is dropped and ids leave the state in time.
        arrived = prepared.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", remember)
        prepared = arrived.dropDuplicatesWithinWatermark(["message_id"])
    else:
        prepared = once_per_message(prepared)
    writer = prepared.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _without_taken(rows: DataFrame, sinks: OrderSinks, remember: str) -> DataFrame:
    """``rows`` without messages that were taken in so long ago that the dedupe state may have forgotten them."""
    old = F.coalesce(F.col("publish_time") < F.current_timestamp() - F.expr(f"INTERVAL {remember}") / 2, F.lit(True))
    return rows.where(~old).unionByName(not_among(rows.where(old), sinks.read_taken(rows.sparkSession)))
