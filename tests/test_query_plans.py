"""Tests for physical plan properties that determine scalability on a large cluster."""

import inspect
import re

import pytest
from pyspark.sql.functions import lit, xxhash64

from poolsight import cli
from poolsight.functions.frames import union_with_label
from poolsight.jobs import incremental
from poolsight.jobs.series import DemandSeries
from poolsight.operators.activity import filter_to_locked_titles, filter_to_subscribers
from poolsight.operators.concurrency import peak_concurrent_keys
from poolsight.operators.cube import demand_cube
from poolsight.operators.deliveries import changed_deliveries
from poolsight.operators.demand import DEMAND_COL, compute_title_demand
from poolsight.operators.entitlement import (
    find_unentitled_accounts,
    get_entitlement_status,
)
from poolsight.operators.quality import audit_catalog_join
from poolsight.plans import capacity, demand
from poolsight.session import session_config
from poolsight.settings import DEFAULTS
from poolsight.sources.files import checkpointed
from poolsight.streaming.closed_days import preaggregate_batch
from poolsight.streaming.live_requests import validated_requests
from tests.support import (
    make_input_df,
    collect_sorted_rows,
    make_subscription,
    make_title,
)

QUERIES = {
    name: function
    for name, function in cli.discover_commands().items()
    if "store" not in inspect.signature(function).parameters
}

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_CLUSTER_SIMULATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_and_row_wise_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_daily_demand_scans_logs_once_with_column_pruning_and_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(demand.daily_demand(spark, sample_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        read_schemas.count(
            "customer_id:bigint,content_id:bigint,viewed_at:timestamp_ntz"
        )
        == 2
    )
    assert read_schemas.count("customer_id:bigint,requested_on:string") == 1
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(viewed_at,2020-04-03", plan
            )
        )
        == 2
    )
    assert re.search(r"PushedFilters: .*In\(service_id", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(is_locked,1\)", plan)


def test_activity_masks_are_shuffled_once_with_broadcast_disabled(
    spark, sample_dir, plan_of
):
    with session_config(spark, LARGE_CLUSTER_SIMULATION_CONF):
        plan = plan_of(demand.daily_demand(spark, sample_dir))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert (
        sum("views_a" in columns or "bit_or" in columns for columns in exchange_inputs)
        == 1
    )


def test_peak_concurrency_reuses_exchange(spark, sample_dir, plan_of):
    peaks_df = capacity.peak_concurrent_keys(spark, sample_dir)
    peaks_df.collect()
    assert re.search(
        r"ReusedExchange.*\nOutput \[4\]: \[customer_id#\d+L, day#", plan_of(peaks_df)
    )


def test_hot_join_key_triggers_skew_join_optimization(spark, plan_of):
    skewed_id_expr = "IF(id % 3 = 0, 1, id)"
    log_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        f"{skewed_id_expr} AS customer_id",
        f"{skewed_id_expr} AS content_id",
        "md5(string(id)) AS device_id",
        "md5(string(id % 997)) AS content_type",
        "TIMESTAMP_NTZ'2020-04-03' + INTERVAL '0.7654321' SECOND * id AS viewed_at",
        "DATE'2020-04-03' AS date",
    )
    views_df = log_df.withColumn("customer_id", xxhash64("device_id"))
    date_exprs = ("string(date) AS requested_on", "date AS loaded_on")
    requests_df = log_df.selectExpr("*", *date_exprs)
    all_logs_df = union_with_label(
        {"views_a": views_df.selectExpr("*", *date_exprs)}, "source"
    )
    subscriptions_df = make_input_df(
        spark, "subscriptions", [make_subscription(1, 60)] * 100
    )
    titles_df = make_input_df(spark, "titles", [make_title(1, 1)] * 2)
    joined_dfs = [
        filter_to_subscribers(log_df, subscriptions_df),
        find_unentitled_accounts(log_df, subscriptions_df),
        validated_requests(
            requests_df,
            checkpointed(get_entitlement_status(subscriptions_df)),
            DEFAULTS.rules,
        ),
        preaggregate_batch(all_logs_df, titles_df, lit(None).cast("string")).drop(
            "set_aside"
        ),
        filter_to_locked_titles(views_df, titles_df),
        compute_title_demand(views_df, titles_df),
        audit_catalog_join({"views_a": views_df}, titles_df),
        peak_concurrent_keys(views_df, titles_df, DEFAULTS.study),
        demand_cube(
            union_with_label({"views_a": views_df}, "source"), titles_df, DEFAULTS.study
        ),
    ]
    with session_config(spark, LARGE_CLUSTER_SIMULATION_CONF):
        for df in joined_dfs:
            df.toArrow()
            assert "skew=true" in plan_of(df)


@pytest.fixture
def delivery_size_plans(monkeypatch, plan_of):
    """Capture the query plans a job uses to count the rows in each delivery."""
    plans = []

    def changed_deliveries_spy(sizes_df, recorded_df):
        plans.append(plan_of(sizes_df))
        return changed_deliveries(sizes_df, recorded_df)

    monkeypatch.setattr(incremental, "changed_deliveries", changed_deliveries_spy)
    return plans


def count_aggregates_in_last_stage(plan):
    return plan.partition("Exchange")[0].count("HashAggregate")


def test_backfill_aggregates_delivery_counts_before_single_partition_stage(
    spark, awkward_dir, store, delivery_size_plans
):
    incremental.daily_demand_backfill(spark, awkward_dir, store=store)
    [plan] = delivery_size_plans
    assert "HashAggregate" in plan and "uploaded_views_a" in plan
    assert count_aggregates_in_last_stage(plan) == 0


def test_incremental_run_aggregates_delivery_counts_before_single_partition_stage(
    spark, awkward_dir, store, delivery_size_plans
):
    for _ in range(2):
        incremental.daily_demand_incremental(spark, awkward_dir, store=store)
    assert all("HashAggregate" in plan for plan in delivery_size_plans)
    assert [count_aggregates_in_last_stage(plan) for plan in delivery_size_plans] == [
        0,
        0,
    ]


def get_last_shuffle_partitioning(plan):
    return re.findall(r"\) Exchange\nInput .*\nArguments: (\w+)", plan)[-1]


def test_demand_series_aggregates_new_days_before_single_partition_stage(
    spark, store, monkeypatch, plan_of
):
    series = DemandSeries(store, "demand", buckets=2)
    plans, original_write = [], series.table.write

    def write_spy(df, version):
        plans.append(plan_of(df))
        original_write(df, version)

    monkeypatch.setattr(series.table, "write", write_spy)
    for run, day_mask in ((1, 0b01), (2, 0b11)):
        customers_df = spark.range(3 * run).selectExpr("id AS customer_id")
        series.fold(
            customers_df.selectExpr("*", "0 AS block", f"{day_mask}L AS days"), run
        )
    assert collect_sorted_rows(
        series.table.read(), "first_run", "first_keys", DEMAND_COL
    ) == [(1, 3, 6), (2, 6, 6)]
    assert [get_last_shuffle_partitioning(plan) for plan in plans] == [
        "SinglePartition"
    ] * 2


def test_daily_demand_aggregates_before_single_partition_stage(
    spark, awkward_dir, plan_of
):
    assert (
        get_last_shuffle_partitioning(plan_of(demand.daily_demand(spark, awkward_dir)))
        == "SinglePartition"
    )


def test_cube_partition_count_scales_linearly_with_input_size(spark, plan_of):
    titles_df = make_input_df(spark, "titles", [make_title(1, 1)])
    cores = spark.sparkContext.defaultParallelism
    for million_rows in (2 * cores, 4 * cores):
        views_df = spark.range(million_rows * 1_000_000).selectExpr(
            "id AS customer_id",
            "id % 2 AS content_id",
            "string(id % 5) AS content_type",
            "DATE'2020-04-03' AS date",
        )
        plan = plan_of(
            demand_cube(
                union_with_label({"views_a": views_df}, "source"),
                titles_df,
                DEFAULTS.study,
            )
        )
        customer_shuffles = re.findall(
            r"hashpartitioning\(customer_id#\d+L, (\d+)\), (\w+)", plan
        )
        assert customer_shuffles == [(str(million_rows), "REPARTITION_BY_NUM")]
