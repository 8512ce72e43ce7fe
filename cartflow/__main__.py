"""Command line: run the order job as a backfill or as a stream, replay rejects, merge small files.

    python -m cartflow backfill  --input BASE --output OUT --staging DIR --load-id ID
    python -m cartflow stream    --source DIR --output OUT --checkpoint DIR
                                       [--max-files N] [--every "1 minute" | --available-now] [--remember "2 days"]
    python -m cartflow replay    --output OUT --staging DIR --load-id ID --rules written
    python -m cartflow compact   --output OUT

BASE holds ``order_messages.parquet``; DIR for a stream is the folder where
message files land.  OUT receives the three payment tables, the stock-update
messages and the rejects.  ID names what a backfill loads, such as 2026-03;
running it again with the same ID takes the place of the earlier run.  For the
rejects of a stream, ID is its query id.
``--rules written`` runs the job as its written requirements have it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cartflow.plans.job import HISTORICAL_RULES, WRITTEN_RULES, replay_rejects, run_backfill
from cartflow.plans.sinks import OrderSinks
from cartflow.schemas import CURRENCY_TABLES_WITH_USA, DEFAULT_CURRENCY_TABLES
from cartflow.sources.tables import read_messages
from cartflow.streaming.order_stream import start_order_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    backfill = sub.add_parser("backfill", help="run the job over a whole message table as one load")
    backfill.add_argument("--input", required=True)
    backfill.add_argument("--output", required=True)
    backfill.add_argument("--staging", required=True)
    backfill.add_argument("--load-id", required=True)
    stream = sub.add_parser("stream", help="run the job continuously over a landing folder")
    stream.add_argument("--source", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--max-files", type=int)
    stream.add_argument("--every", default="1 minute")
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument("--remember")
    replay = sub.add_parser("replay", help="judge the messages that a load set aside again")
    replay.add_argument("--output", required=True)
    replay.add_argument("--staging", required=True)
    replay.add_argument("--load-id", required=True)
    compact = sub.add_parser("compact", help="merge small files of all outputs")
    compact.add_argument("--output", required=True)
    for command in (backfill, stream):
        command.add_argument("--on-error", choices=["quarantine", "fail"], default="quarantine")
    for command in (backfill, stream, replay, compact):
        command.add_argument("--rules", choices=["historical", "written"], default="historical")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cartflow-{args.command}").getOrCreate()
    written = args.rules == "written"
    rules = WRITTEN_RULES if written else HISTORICAL_RULES
    sinks = OrderSinks(args.output, CURRENCY_TABLES_WITH_USA if written else DEFAULT_CURRENCY_TABLES)
    if args.command == "backfill":
        messages = read_messages(spark, args.input)
        run_backfill(spark, messages, sinks, args.load_id, args.staging, on_error=args.on_error, rules=rules)
    elif args.command == "replay":
        replay_rejects(spark, sinks, args.load_id, args.staging, rules)
    elif args.command == "compact":
        sinks.compact(spark)
    else:
        query = start_order_stream(
            spark,
            args.source,
            sinks,
            args.checkpoint,
            max_files_per_trigger=args.max_files,
            available_now=args.available_now,
            processing_time=args.every,
            on_error=args.on_error,
            rules=rules,
            remember=args.remember,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
