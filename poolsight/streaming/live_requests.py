"""Streaming validation of key requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from poolsight.functions.days import with_event_date
from poolsight.operators import entitlement
from poolsight.settings import DEFAULTS, Rules, Settings
from poolsight.sources.files import Scratch
from poolsight.sources.schemas import REQUEST_LOG, SCHEMAS
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder
from poolsight.streaming.runner import run_stream

VALIDATED_TABLE = "validated_requests"


def validated_requests(
    requests_df: DataFrame, entitlements_df: DataFrame, rules: Rules
) -> DataFrame:
    """Add `outcome` and `status` to every request, and the parsed `date` to accepted ones."""
    outcome = when(isnull("date"), "bad_date").otherwise(
        entitlement.classify_request(rules)
    )
    is_accepted = f"outcome = '{entitlement.ACCEPTED}'"
    classified_df = (
        with_event_date(requests_df)
        .join(entitlements_df, "customer_id", "left")
        .withColumn("outcome", outcome)
    )
    return classified_df.selectExpr(
        *SCHEMAS[REQUEST_LOG].names,
        "outcome",
        f"IF({is_accepted}, 'accepted', 'quarantined') AS status",
        f"IF({is_accepted}, date, NULL) AS date",
    )


def stream_request_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Append requests to `accepted_requests` or `quarantined_requests`; return counts by outcome.

    Both are views over `validated_requests`, so a single exactly-once write routes each row.
    Accepted rows are partitioned by date, so queries that filter on date can prune partitions.
    """
    store = store or Store(spark)
    folder = TableFolder(spark, data_dir)
    with Scratch(spark) as scratch:
        # Materialize entitlements once for all batches; this also lets a skewed join be split.
        entitlements_df = scratch.table(
            entitlement.get_entitlement_status(folder["subscriptions"], settings.rules)
        )
        requests_df = folder.stream(REQUEST_LOG, settings.feed.max_files)
        # Rebalance so that a small date partition gets one file and a large one several tasks.
        validated_df = validated_requests(
            requests_df, entitlements_df, settings.rules
        ).hint("rebalance", "date")
        writer = store.stream_writer(VALIDATED_TABLE, validated_df).partitionBy(
            "status", "date"
        )
        for status, extra_col in (("accepted", "date"), ("quarantined", "outcome")):
            columns = [*SCHEMAS[REQUEST_LOG].names, extra_col]
            store.save_view(
                f"{status}_requests", VALIDATED_TABLE, columns, f"status = '{status}'"
            )
        run_stream(VALIDATED_TABLE, writer, store, settings)
    return (
        store.streamed(VALIDATED_TABLE)
        .groupBy("loaded_on", "outcome")
        .agg(
            expr("count(*) AS requests"),
            expr("count(DISTINCT customer_id) AS customers"),
        )
    )
