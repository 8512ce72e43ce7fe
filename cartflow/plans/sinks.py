"""The job's outputs: three payment tables, stock updates and rejects.

Each output is a set of folders named by a :class:`~cartflow.plans.ledger.Ledger`,
or, for payment tables and stock updates, any writer of Spark, such as that of a
message broker.  Rows belong to a load: a backfill, or all micro-batches of a
stream.  A backfill takes the place of what its load held before, replayed
rejects included, even where it has no rows for an output.  A micro-batch that
counts already is never written again.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.plans.ledger import Ledger, Part, Version
from cartflow.schemas import (
    DEFAULT_CURRENCY_TABLES,
    MESSAGE_SCHEMA,
    PAYMENT_TABLE_SCHEMA,
    REJECT_SCHEMA,
    TEXT_PAYMENT_TABLE_SCHEMA,
)

# Load of the empty files with which a table begins, so that it exists with its
# declared schema before any row arrives.
CREATED_LOAD = "created"
# Load of rows that were in a table before this layout and have been rewritten; no other load can have this name.
EARLIER_LOAD = "earlier+"
STOCK, REJECTS = "stock_updates", "rejects"
# Ids of all messages that a stream has taken in, if it is to forget old ones.
TAKEN = "message_ids"
# Every message as it was received, if the sinks are to keep an archive.
ARCHIVE = "messages"
MESSAGE_ID = T.StructField("message_id", T.LongType())
TAKEN_SCHEMA = T.StructType([MESSAGE_ID, T.StructField("publish_time", T.TimestampType())])
ORDER_TIME = T.StructField("order_time", T.TimestampType())
STOCK_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
# Bytes that a data file should have.
FILE_BYTES = 128 << 20

# Called after each output is written, and with "ledger" once all of them count: (output, load id).
AfterWrite = Callable[[str, str], None]


@dataclass(frozen=True)
class Destination:
    """A format of Spark's writers with its options.

    With ``in_folders`` rows go to folders that the ledger names.  Otherwise the
    options say where, and may hold ``{output}``, ``{load}`` and ``{batch}``.
    The latter two are the same when a stopped run writes again what it may have
    written, so a writer that is told both can keep rows from coming twice.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    in_folders: bool = True

    def filled(self, output: str, load: str = "", batch: int = 0) -> dict[str, str]:
        names = {"{output}": output, "{load}": load, "{batch}": str(batch)}
        fill = lambda text: reduce(lambda t, name: t.replace(name, names[name]), names, text)
        return {key: fill(text) for key, text in self.options.items()}


@dataclass
class OrderSinks:
    """Locations of the job's outputs under one root folder."""

    root: str
    currency_tables: Mapping[str, str] = field(default_factory=lambda: dict(DEFAULT_CURRENCY_TABLES))
    # Payment tables written before this layout.  They stay as they are: a table
    # is its earlier rows, or what :meth:`rewrite` made of them, plus every load written here.
    earlier: Mapping[str, str] = field(default_factory=dict)
    tables_to: Destination = Destination()
    # Text files hold bare messages; any other format holds each with the message_id it comes from.
    stock_to: Destination = Destination("text")
    # False keeps order id, building number and ZIP as the text they came as.
    typed: bool = True
    # True stores payment rows with the message_id they come from, for audits.
    traced: bool = False
    # True gives payment rows the time of their order as a last column; it is null in rows written without it.
    timed: bool = False
    # True keeps every message as it was received, next to what became of it.
    archived: bool = False

    @property
    def table_schema(self) -> T.StructType:
        schema = PAYMENT_TABLE_SCHEMA if self.typed else TEXT_PAYMENT_TABLE_SCHEMA
        return T.StructType([*schema.fields, ORDER_TIME]) if self.timed else schema

    @property
    def tables(self) -> list[str]:
        return list(dict.fromkeys(self.currency_tables.values()))

    def stored_schema(self, output: str) -> T.StructType:
        """Columns of an output as it is written."""
        fixed = {REJECTS: REJECT_SCHEMA, TAKEN: TAKEN_SCHEMA, ARCHIVE: MESSAGE_SCHEMA}
        if output in fixed:
            return fixed[output]
        if output == STOCK:
            return STOCK_SCHEMA if self.stock_to.format == "text" else T.StructType([MESSAGE_ID, *STOCK_SCHEMA.fields])
        return T.StructType([MESSAGE_ID, *self.table_schema.fields]) if self.traced else self.table_schema

    def destination(self, output: str) -> Destination:
        if output in (REJECTS, TAKEN, ARCHIVE):
            return Destination()
        return self.stock_to if output == STOCK else self.tables_to

    def ledger(self, spark: SparkSession) -> Ledger:
        return Ledger(spark, self.root)

    def create(self, spark: SparkSession) -> None:
        """Create every output with its declared schema, empty ones included."""
        there = {p.output for p in self.ledger(spark).current().parts}
        missing = [o for o in (*self.tables, STOCK, REJECTS) if o not in there and self.destination(o).in_folders]
        parts = [self._put(o, spark.createDataFrame([], self.stored_schema(o)), CREATED_LOAD) for o in missing]
        if parts:
            self.ledger(spark).commit(lambda now: replace(now, parts=(*now.parts, *parts)))

    def _put(self, output: str, rows: DataFrame, load_id: str, batch: int = 0) -> Part | None:
        """Write rows that don't count yet, or send them off."""
        to, spark = self.destination(output), rows.sparkSession
        writer = rows.select(*self.stored_schema(output).names).write.format(to.format).options(**to.filled(output, load_id, batch))
        if not to.in_folders:
            writer.mode("append").save()
            return None
        folder = f"{output}/load={load_id}/{uuid.uuid4().hex}"
        writer.save(f"{self.root.rstrip('/')}/{folder}")
        return self.ledger(spark).part(output, load_id, folder)

    def is_done(self, spark: SparkSession, load_id: str, batch: int) -> bool:
        return self.ledger(spark).current().done.get(load_id, -1) >= batch

    def write(
        self, outputs: Mapping[str, DataFrame], load_id: str, batch: int | None = None, after_write: AfterWrite | None = None
    ) -> None:
        """Write rows of several outputs, which then count together.

        They take the place of what the load held in these outputs.  With a
        ``batch`` number they are added to it, unless that batch counts already.
        """
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(f"load id {load_id!r} may hold only letters, digits, '_', '.' and '-'")
        spark = next(iter(outputs.values())).sparkSession
        ledger, label = self.ledger(spark), load_id if batch is None else f"{load_id}-{batch:012d}"
        before = ledger.current()
        if batch is not None and before.done.get(load_id, -1) >= batch:
            return
        sent = [o for o in outputs if not self.destination(o).in_folders]
        if batch is None and sent and load_id in before.done:
            raise ValueError(f"load {load_id!r} has been sent to {sent}; what was sent can't be replaced")
        parts = []
        for output, rows in outputs.items():
            parts.append(self._put(output, rows, load_id, batch or 0))
            if after_write is not None:
                after_write(output, label)

        def book(now: Version) -> Version:
            old = [p for p in now.parts if batch is None and p.load == load_id and p.output in outputs]
            done = {load_id: batch or 0} if REJECTS in outputs else {}
            return replace(now.swapped(old, filter(None, parts)), done=now.done | done)

        ledger.commit(book)
        if after_write is not None:
            after_write("ledger", label)

    def write_table(self, table: str, rows: DataFrame, load_id: str) -> None:
        self.write({table: rows}, load_id)

    def write_stock(self, messages: DataFrame, load_id: str) -> None:
        self.write({STOCK: messages}, load_id)

    def write_rejects(self, rejected: DataFrame, load_id: str) -> None:
        self.write({REJECTS: rejected}, load_id)

    def rejects_of(self, spark: SparkSession, load_id: str) -> tuple[Version, list[Part]]:
        """The ledger's version and, in it, the parts of a load's rejects."""
        now = self.ledger(spark).current()
        if load_id not in now.done:
            raise ValueError(f"nothing was written by load {load_id!r}")
        return now, [p for p in now.parts if p.output == REJECTS and p.load == load_id]

    def replace_rejects(self, old: list[Part], outputs: Mapping[str, DataFrame], load_id: str, attempt: int) -> None:
        """Book what became of the rejects ``old`` of a load, and keep only those in ``outputs``."""
        spark = outputs[REJECTS].sparkSession
        # Sent under a name of its own, as the load's batches have sent under theirs.
        name = lambda output: load_id if self.destination(output).in_folders else f"{load_id}-replay"
        parts = [self._put(output, rows, name(output), attempt) for output, rows in outputs.items()]
        self.ledger(spark).commit(lambda now: now.swapped(old, filter(None, parts)))

    def compact(self, spark: SparkSession, file_bytes: int = FILE_BYTES, after_write: AfterWrite | None = None) -> None:
        """Merge small files of each output into fewer of about ``file_bytes``, without changing a row.

        Files are merged within their load, so a load can still be replaced.  A
        folder whose files are large enough on average stays as it is.  Streams
        may go on meanwhile, and a compaction that stops can be run again.
        """
        now = self.ledger(spark).current()
        groups: dict[tuple[str, str], list[Part]] = {}
        for part in now.parts:
            if part.size < part.files * file_bytes / 2:
                groups.setdefault((part.output, part.load), []).append(part)
        for (output, load_id), parts in groups.items():
            files = max(1, math.ceil(sum(p.size for p in parts) / file_bytes))
            if sum(p.files for p in parts) <= files:
                continue
            merged = self._put(output, self.rows_of(spark, output, parts).coalesce(files), load_id)
            if after_write is not None:
                after_write(output, load_id)
            self.ledger(spark).commit(lambda now, old=parts, new=merged: now.swapped(old, [new]))

    def rewrite(self, spark: SparkSession, changes: Mapping[str, Callable[[DataFrame], DataFrame]], earlier: bool = True) -> list[str]:
        """Put what ``changes`` make of an output's rows in their place, in all outputs at once.

        Rows stay in their load, and streams may go on meanwhile.  ``earlier``
        includes the rows of tables written before this layout.  Returns the
        folders and tables that hold the rows from before.  Nobody reads them
        any more, but they stay until the owner of the storage deletes them.
        """
        now, old, new, left = self.ledger(spark).current(), [], [], []
        for output, change in changes.items():
            if not self.destination(output).in_folders:
                raise ValueError(f"{output!r} was sent to another writer, so it can't be rewritten here")
            loads: dict[str, list[Part]] = {}
            for part in now.parts:
                if part.output == output and part.load != CREATED_LOAD:
                    loads.setdefault(part.load, []).append(part)
            for load_id, parts in loads.items():
                new.append(self._put(output, change(self.rows_of(spark, output, parts)), load_id))
                old += parts
            if earlier and output in self.earlier and EARLIER_LOAD not in loads:
                stored = spark.read.schema(self.stored_schema(output)).parquet(self.earlier[output])
                new.append(self._put(output, change(stored), EARLIER_LOAD))
                left.append(self.earlier[output])

        def book(latest: Version) -> Version:
            after = latest.swapped(old, new)
            first = [p.output for p in after.parts if p.load == EARLIER_LOAD]
            if len(first) > len(set(first)):
                raise RuntimeError("another run has rewritten the earlier rows in the meantime; start again")
            return after

        self.ledger(spark).commit(book)
        return [*(f"{self.root.rstrip('/')}/{p.folder}" for p in old), *left]

    def rows_of(self, spark: SparkSession, output: str, parts: list[Part]) -> DataFrame:
        """The rows of some parts of an output, as they are written."""
        schema = self.stored_schema(output)
        if not parts:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).format(self.destination(output).format).load([f"{self.root.rstrip('/')}/{p.folder}" for p in parts])

    # Readers: the declared schema.
    def _read(self, spark: SparkSession, output: str) -> DataFrame:
        to = self.destination(output)
        if to.in_folders:
            return self.rows_of(spark, output, [p for p in self.ledger(spark).current().parts if p.output == output])
        return spark.read.format(to.format).options(**to.filled(output)).load().select(*self.stored_schema(output).names)

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        loads = self._read(spark, table).select(*self.table_schema.names)
        rewritten = any(p.output == table and p.load == EARLIER_LOAD for p in self.ledger(spark).current().parts)
        if table not in self.earlier or rewritten:
            return loads
        stored = spark.read.schema(self.table_schema).parquet(self.earlier[table])
        return stored.unionByName(loads)

    def read_tables(self, spark: SparkSession) -> DataFrame:
        frames = [self.read_table(spark, t).select(F.lit(t).alias("table_name"), "*") for t in self.tables]
        return reduce(DataFrame.unionByName, frames)

    def read_payment_sources(self, spark: SparkSession) -> DataFrame:
        """``message_id`` and ``table_name`` of every payment row written here; needs ``traced``."""
        return reduce(DataFrame.unionByName, [self._read(spark, t).select("message_id", F.lit(t).alias("table_name")) for t in self.tables])

    def read_stock(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, STOCK)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, REJECTS)

    def read_archive(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, ARCHIVE)

    def read_taken(self, spark: SparkSession) -> DataFrame:
        """``message_id`` and ``publish_time`` of the messages that streams with a limited memory have taken in."""
        return self._read(spark, TAKEN)
