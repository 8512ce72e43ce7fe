"""Physical plans: one JSON parse, JVM-only expressions, few shuffles, pushdown."""

from __future__ import annotations

from cartflow.operators.messages import dedupe_redeliveries
from cartflow.plans import queries as q
from cartflow.plans.job import prepare
from cartflow.sources.tables import read_messages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_parsed_once(plan: str) -> None:
    # One reading of every order, and one for the JSON types of the few suspicious ones.
    assert plan.count("from_json(StructField(order_id,StringType") == 1
    assert plan.count("from_json") == 2


def test_job_parses_each_payload_once(spark, small_base):
    plan = plan_of(prepare(dedupe_redeliveries(read_messages(spark, small_base))))
    assert_parsed_once(plan)
    assert "Python" not in plan
    assert plan.count("Exchange") == 1


def test_filters_keep_single_parse(spark, small_base):
    plan = plan_of(q.filter_usd(spark, small_base))
    assert_parsed_once(plan)
    # One keyed shuffle (the redelivery dedupe); a small single-split input may
    # add one round-robin spread before parsing.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Exchange") - plan.count("Exchange hashpartitioning") <= 1


def test_dedupe_shuffles_pruned_rows_without_sort(spark, small_base, tmp_path):
    # A copy of the tables whose message table has many files, as large inputs do.
    read_messages(spark, small_base).repartition(16).write.parquet(str(tmp_path / "order_messages.parquet"))
    spark.read.parquet(f"{small_base}/stock_counts.parquet").write.parquet(str(tmp_path / "stock_counts.parquet"))
    plan = plan_of(q.item_demand(spark, str(tmp_path)))
    assert "SortAggregate" not in plan
    keyed = [line.split("functions")[0] for line in plan.splitlines() if "HashAggregate(keys=[" in line]
    assert keyed and not any("payload" in keys for keys in keyed)
    assert_parsed_once(plan)


def test_no_python_in_any_batch_query(spark, small_base):
    for name in ["enrich_orders", "reject_quarantine", "item_demand", "customer_order_sessions",
                 "top_customers_by_spend", "stock_level_daily", "order_outcome_counts", "extra_key_inventory"]:
        plan = plan_of(getattr(q, name)(spark, small_base))
        assert "Python" not in plan and "python" not in plan, name


def test_catalog_join_is_broadcast(spark, small_base):
    plan = plan_of(q.unknown_item_ids(spark, small_base))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_address_rules_run_once_per_row(spark, small_base):
    plan = plan_of(q.address_mode_disagreement(spark, small_base))
    assert plan.count("regexp_extract") == 3


def test_daily_stock_reads_messages_once(spark, small_base):
    # The query parses messages into a small stored table; its plan holds only that.
    assert "from_json" not in plan_of(q.stock_level_daily(spark, small_base))


def test_top_k_limits_before_shuffle(spark, small_base):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(q.top_customers_by_spend(spark, small_base))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in plan


def test_column_pruning_reaches_scan(spark, small_base):
    plan = plan_of(q.payment_history_union(spark, small_base).select("customer_ip"))
    assert "ReadSchema: struct<customer_ip:string>" in plan
