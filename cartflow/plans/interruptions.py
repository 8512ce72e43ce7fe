"""Named queries that stop the streaming job, change what it has stored, and let it go on.

Each is a function of (spark, base folder), like those of
:mod:`cartflow.plans.queries`, and reads the whole message table in several
micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.plans import queries as q
from cartflow.plans.job import HISTORICAL_RULES, WRITTEN_RULES, JobRules, replay_rejects
from cartflow.plans.sinks import STOCK, Destination, OrderSinks
from cartflow.plans.upkeep import add_order_time
from cartflow.schemas import CURRENCY_TABLES_WITH_USA, PAYMENT_TABLES, UNROUTED
from cartflow.session import new_run_folder
from cartflow.sources.streams import message_table_source
from cartflow.sources.tables import read_messages, table_path
from cartflow.streaming.order_stream import start_order_stream

BATCHES = 4
_STOPPED = "the stream was stopped on purpose"


@dataclass
class SteppedStream:
    """The message table as a stream of ``batches`` micro-batches, to be stopped where one likes."""

    spark: SparkSession
    source: str
    run: str
    files_per_batch: int
    batches: int
    remember: str | None = None

    @staticmethod
    def of(spark: SparkSession, base: str, name: str, batches: int = BATCHES) -> SteppedStream:
        """A table of too few files is first laid out as one file per micro-batch."""
        run = new_run_folder(spark, name)
        source = message_table_source(spark, base)["source"]
        messages = read_messages(spark, base)
        files = len(messages.inputFiles())
        if files < batches:
            source = f"{run}/landing"
            messages.repartition(batches).write.parquet(source)
            files = len(spark.read.schema(messages.schema).parquet(source).inputFiles())
        each = -(-files // batches)
        return SteppedStream(spark, source, run, each, -(-files // each))

    def go(self, sinks: OrderSinks, stop_after: tuple[str, int] | None = None, rules: JobRules = HISTORICAL_RULES) -> None:
        """Start or resume the job; stop once an output of a micro-batch is written, if ``stop_after`` names them.

        The output "ledger" stops it when the micro-batch counts, but before the
        stream has recorded that, so it will repeat this micro-batch.
        """

        def stop(output: str, load_id: str) -> None:
            if stop_after and output == stop_after[0] and load_id.endswith(f"-{stop_after[1]:012d}"):
                raise RuntimeError(_STOPPED)

        query = start_order_stream(
            self.spark, self.source, sinks, f"{self.run}/checkpoint", max_files_per_trigger=self.files_per_batch, after_write=stop, rules=rules, remember=self.remember
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as stopped:
            if _STOPPED not in str(stopped):
                raise
        else:
            if stop_after:
                raise AssertionError("the stream ended before it could be stopped")

    def load(self, sinks: OrderSinks) -> str:
        """The load that the stream writes."""
        return next(iter(sinks.ledger(self.spark).current().done))


def _stopped_and_resumed(spark: SparkSession, base: str, **sink_options) -> OrderSinks:
    """Stop once between two outputs of a micro-batch and once before the stream records one."""
    stream = SteppedStream.of(spark, base, "restart")
    sinks = OrderSinks(f"{stream.run}/out", **sink_options)
    stream.go(sinks, (STOCK, min(1, stream.batches - 1)))
    stream.go(sinks, ("ledger", stream.batches - 1))
    stream.go(sinks)
    return sinks


def order_stream_restart(spark: SparkSession, base: str) -> DataFrame:
    """Stop and resume the job on its way; return the payment rows written."""
    return _stopped_and_resumed(spark, base).read_tables(spark)


def stock_update_replay_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many stock messages came from each accepted order's message; exactly one, or the sink lost or doubled some."""
    sent = _stopped_and_resumed(spark, base, stock_to=Destination("parquet")).read_stock(spark)
    copies = sent.groupBy("message_id").agg(F.count("*").alias("copies"))
    accepted = q.stock_update(spark, base).select("message_id")
    return accepted.join(copies, "message_id", "full").select("message_id", F.coalesce("copies", F.lit(0)).alias("copies"))


def payment_history_compact(spark: SparkSession, base: str) -> DataFrame:
    """Stream the month onto the payment tables, merge the small files this leaves, and resume the stream.

    Returns each table's content, which is that before the merge.
    """
    stream = SteppedStream.of(spark, base, "compact")
    sinks = OrderSinks(f"{stream.run}/out", earlier={t: table_path(base, t) for t in PAYMENT_TABLES})
    stream.go(sinks, ("ledger", stream.batches - 1))
    sinks.compact(spark)
    stream.go(sinks)
    return sinks.read_tables(spark)


def payment_history_add_time(spark: SparkSession, base: str) -> DataFrame:
    """Stop the stream on its way, give the payment tables the time of each order, and resume it.

    Returns each table's content; rows of earlier loads have no time.
    """
    stream = SteppedStream.of(spark, base, "add-time")
    before = OrderSinks(f"{stream.run}/out", earlier={t: table_path(base, t) for t in PAYMENT_TABLES}, traced=True)
    stream.go(before, ("ledger", min(1, stream.batches - 1)))
    after = replace(before, timed=True)
    add_order_time(spark, after, read_messages(spark, base))
    stream.go(after)
    return after.read_tables(spark)


def stream_reject_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay all that a stopped stream has set aside, resume it, and return where each message ended.

    ``outcome`` is a payment table, unrouted, or the reason why the message is
    set aside; ``payment_rows`` and ``stock_messages`` count what the outputs
    hold of it.
    """
    stream = SteppedStream.of(spark, base, "stream-replay")
    kept = {"stock_to": Destination("parquet"), "traced": True}
    sinks = OrderSinks(f"{stream.run}/out", **kept)
    stream.go(sinks, ("ledger", stream.batches - 1))
    corrected = OrderSinks(f"{stream.run}/out", CURRENCY_TABLES_WITH_USA, **kept)
    replay_rejects(spark, corrected, stream.load(sinks), f"{stream.run}/staging", WRITTEN_RULES)
    stream.go(sinks)

    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    held = lambda outcome, payments, messages: [outcome.alias("outcome"), payments.alias("payment_rows"), messages.alias("stock_messages")]
    every = (
        read_messages(spark, base).select("message_id", *held(F.lit(None).cast("string"), none, none))
        .unionByName(sinks.read_payment_sources(spark).select("message_id", *held(F.col("table_name"), one, none)))
        .unionByName(sinks.read_stock(spark).select("message_id", *held(F.lit(None).cast("string"), none, one)))
        .unionByName(sinks.read_rejects(spark).select("message_id", *held(F.col("reason"), none, none)))
    )
    return every.groupBy("message_id").agg(
        F.coalesce(F.max("outcome"), F.lit(UNROUTED)).alias("outcome"),
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("stock_messages").alias("stock_messages"),
    )


def order_stream_long_run(spark: SparkSession, base: str, remember: str = "1 day") -> DataFrame:
    """Stream the job with a dedupe state that forgets, stopping it on its way.

    Returns per UTC date of publishing the different messages taken in, the
    redeliveries recognised, and the payment rows and stock messages that the
    outputs hold of that date's messages.
    """
    stream = SteppedStream.of(spark, base, "long-run")
    stream.remember = remember
    sinks = OrderSinks(f"{stream.run}/out", stock_to=Destination("parquet"), traced=True)
    stream.go(sinks, (STOCK, min(1, stream.batches - 1)))
    stream.go(sinks)

    day = F.to_date(F.to_utc_timestamp("publish_time", F.current_timezone())).alias("day")
    taken = sinks.read_taken(spark)
    counted = {
        "deliveries": read_messages(spark, base).select(day),
        "messages": taken.select(day),
        "payment_rows": sinks.read_payment_sources(spark).join(taken, "message_id").select(day),
        "stock_messages": sinks.read_stock(spark).join(taken, "message_id").select(day),
    }
    every = reduce(DataFrame.unionByName, [rows.withColumn("kind", F.lit(kind)) for kind, rows in counted.items()])
    count = lambda kind: F.count_if(F.col("kind") == kind)
    return every.groupBy("day").agg(
        count("messages").alias("messages"),
        (count("deliveries") - count("messages")).alias("redeliveries"),
        count("payment_rows").alias("payment_rows"),
        count("stock_messages").alias("stock_messages"),
    )
