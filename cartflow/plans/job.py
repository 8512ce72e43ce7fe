"""The order job: one preparation step shared by every output.

:func:`prepare` decodes, checks, enriches and routes deduplicated messages
and builds each stock message.  :func:`outputs_of` takes the rows of every
output from that single prepared frame.  Both the streaming job (per
micro-batch) and :func:`run_backfill` (whole table) use these two functions,
so their outputs are equal by construction.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.codec import to_json_text
from cartflow.functions.text import strict_bigint
from cartflow.functions.times import parse_customer_time
from cartflow.operators.messages import once_per_message
from cartflow.operators.orders import classify
from cartflow.operators.payments import target_table, text_columns, typed_columns
from cartflow.plans.sinks import ARCHIVE, REJECTS, STOCK, AfterWrite, OrderSinks
from cartflow.schemas import DEFAULT_CURRENCY_TABLES


@dataclass(frozen=True)
class JobRules:
    """How the job splits addresses and announces stock; the defaults are its historical ways."""

    # "compat" or "spec", see cartflow.functions.address.
    address: str = "compat"
    # One stock message per cart entry, with integer ids, in place of one per order.
    stock_per_item: bool = False


HISTORICAL_RULES = JobRules()
# The job as its written requirements have it.
WRITTEN_RULES = JobRules(address="spec", stock_per_item=True)


def _stock_messages(per_item: bool) -> Column:
    """The messages that an order sends, as a list."""
    if per_item:
        order_id = strict_bigint(F.col("order_id")).alias("order_id")
        return F.transform("order_items", lambda i: to_json_text(order_id, F.array(strict_bigint(i["id"])).alias("item_list")))
    return F.array(to_json_text(F.col("order_id"), F.transform("order_items", lambda i: i["id"]).alias("item_list")))


def prepare(
    messages: DataFrame,
    mapping: Mapping[str, str] = DEFAULT_CURRENCY_TABLES,
    on_error: str = "quarantine",
    rules: JobRules = HISTORICAL_RULES,
    typed: bool = True,
    carry: Sequence[str] = (),
    timed: bool = False,
    archived: bool = False,
) -> DataFrame:
    """Everything the outputs need, one row per delivery of a message.

    ``on_error="quarantine"`` (the default) keeps failing messages as rows with
    a ``reason`` for the rejects output; ``on_error="fail"`` stops the job at
    the first message that fails a check, naming the reason and message id.

    Apply :func:`once_per_message` to the result to drop redeliveries; doing
    it after this projection shuffles the prepared rows, not the raw payloads.

    Columns: message_id, publish_time, reason, payload (kept only for
    rejected messages unless ``archived``), table_name (null when unrouted or
    rejected), the payment columns (as text unless ``typed``), ``order_time`` if
    ``timed``, ``values``, the stock messages of the order, and the columns of
    ``messages`` named in ``carry``.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    classified = classify(messages, rules.address)
    if on_error == "fail":
        failure = F.raise_error(F.format_string("order message %d rejected: %s", F.col("message_id"), F.col("reason")))
        classified = classified.where(F.when(F.col("reason").isNotNull(), failure).isNull())
    accepted = F.col("reason").isNull()
    return classified.select(
        "message_id",
        "publish_time",
        "reason",
        F.col("payload") if archived else F.when(~accepted, F.col("payload")).alias("payload"),
        F.when(accepted, target_table(F.col("order_currency"), mapping)).alias("table_name"),
        *(typed_columns() if typed else text_columns()),
        *([parse_customer_time(F.col("customer_time")).alias("order_time")] if timed else []),
        F.when(accepted, _stock_messages(rules.stock_per_item)).alias("values"),
        *carry,
    )


def outputs_of(prepared: DataFrame, tables: Sequence[str], archived: bool = False) -> dict[str, DataFrame]:
    """The rows of every output, by its name; with ``archived`` the messages themselves are one."""
    accepted = prepared.where(F.col("reason").isNull())
    announced = accepted.select("message_id", F.explode("values").alias("value"))
    payments = {table: accepted.where(F.col("table_name") == F.lit(table)) for table in tables}
    archive = {ARCHIVE: prepared} if archived else {}
    return {STOCK: announced, **payments, **archive, REJECTS: prepared.where(F.col("reason").isNotNull())}


def run_backfill(
    spark: SparkSession,
    messages: DataFrame,
    sinks: OrderSinks,
    load_id: str,
    staging_path: str,
    after_write: AfterWrite | None = None,
    on_error: str = "quarantine",
    rules: JobRules = HISTORICAL_RULES,
) -> None:
    """Run the job over a whole table of messages as one load.

    ``load_id`` names what is loaded, such as a month: a run with the same id
    takes the place of the earlier one, a run with another id adds to it.

    The prepared frame is written once to a new folder under
    ``staging_path`` (a shared folder) and every output reads it back, so
    payloads are parsed once and a lost executor costs a re-read rather than
    a re-parse of the input.  Nothing already under ``staging_path`` is
    touched.
    """
    prepared = once_per_message(prepare(messages, sinks.currency_tables, on_error, rules, sinks.typed, (), sinks.timed, sinks.archived))
    staged = _staged(prepared, staging_path)
    sinks.create(spark)
    sinks.write(outputs_of(staged, sinks.tables, sinks.archived), load_id, after_write=after_write)


def replay_rejects(
    spark: SparkSession, sinks: OrderSinks, load_id: str, staging_path: str, rules: JobRules
) -> DataFrame:
    """Judge the messages that load ``load_id`` set aside again, under ``rules``.

    For a stream the load is its query id, and the rejects are those of all its
    micro-batches so far.  Orders now accepted get their payment record and
    stock messages and leave the rejects; the others stay there with their new
    reason.  All of that counts at once, so a replay that was stopped can be run
    again, and one that ended books nothing more.  What it booked belongs to the
    load, and goes when a backfill replaces that.  A stream may go on meanwhile.

    Returns the prepared rows with ``first_reason``, the reason before.
    """
    version, parts = sinks.rejects_of(spark, load_id)
    messages = sinks.rows_of(spark, REJECTS, parts).select(
        "message_id",
        F.lit(None).cast("timestamp").alias("publish_time"),
        "payload",
        F.col("reason").alias("first_reason"),
    )
    prepared = prepare(messages, sinks.currency_tables, rules=rules, typed=sinks.typed, carry=["first_reason"], timed=sinks.timed)
    staged = _staged(prepared, staging_path)
    sinks.replace_rejects(parts, outputs_of(staged, sinks.tables), load_id, version.number)
    return staged


def _staged(prepared: DataFrame, staging_path: str) -> DataFrame:
    """``prepared`` written to a new folder under ``staging_path`` and read back."""
    path = f"{staging_path.rstrip('/')}/{uuid.uuid4().hex}"
    prepared.write.parquet(path)
    return prepared.sparkSession.read.schema(prepared.schema).parquet(path)
