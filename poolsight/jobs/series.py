"""Incrementally maintain the daily demand series from activity batches, including late data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from poolsight.functions.days import with_calendar_labels
from poolsight.functions.masks import merged_masks, find_new_bits, explode_mask
from poolsight.operators.demand import DEMAND_COL, to_single_partition
from poolsight.sources.ledger import Ledger, compute_bucket_id
from poolsight.sources.schemas import BIGINT, DATE, INT, STRING, build_schema
from poolsight.sources.store import Store
from poolsight.sources.upserts import VersionedTable

log = logging.getLogger(__name__)

# Audit columns: the run that inserted a date, its demand after that run, and the last run to update it.
RUN_COLUMNS = {"first_run": INT, "first_keys": BIGINT, "last_changed_run": INT}

_CALENDAR_COLUMNS = dict(
    day_of_week_num=INT, day_of_week_name=STRING, month_num=INT, month_name=STRING
)
_MASK_KEYS = ("customer_id", "block")


class DemandSeries:
    """A daily demand table called `name`, backed by a state table of (customer, date) pairs.

    Distinct counts are not additive across batches, so the state table tracks which customers were
    counted on each date. It is bucketed by date block and customer. Each batch looks up its own
    customers, and only new (customer, date) pairs are stored and added to the counts.

    Args:
        buckets: Number of buckets per date block.
        extra_counts: Additional count columns, each mapped to the bitmask column whose customers
            it counts. Each bitmask must be a subset of `days`.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        buckets: int,
        extra_counts: Mapping[str, str] | None = None,
    ) -> None:
        self._name = name
        self._counts = {DEMAND_COL: "days", **(extra_counts or {})}
        self._masks = list(self._counts.values())
        count_types = dict.fromkeys(self._counts, BIGINT)
        mask_types = dict.fromkeys(self._masks, BIGINT)
        self.table = VersionedTable(
            store,
            name,
            build_schema(date=DATE, **count_types, **_CALENDAR_COLUMNS, **RUN_COLUMNS),
        )
        bucket_id = col("block") * buckets + compute_bucket_id("customer_id", buckets)
        self._ledger = Ledger(
            store,
            name,
            build_schema(customer_id=BIGINT, block=INT, **mask_types),
            _MASK_KEYS,
            bucket_id,
        )

    def fold(self, masks: DataFrame, run_id: int) -> None:
        """Merge a batch of activity bitmasks into the series. Idempotent for a given `run_id`."""
        batch_df = masks.select(*_MASK_KEYS, *self._masks)
        with self._ledger.lookup(batch_df, run_id) as (existing_df, buckets):
            added_df = self._ledger.add(
                find_new_bits(batch_df, existing_df, _MASK_KEYS, self._masks),
                run_id,
                buckets,
                lambda df: merged_masks(df, _MASK_KEYS, self._masks),
            )
        self.table.write(
            self._with_added(self.table.read(run_id - 1), added_df, run_id), run_id
        )
        log.info("%s: run %d is stored", self._name, run_id)

    def _with_added(
        self, series_df: DataFrame, added_df: DataFrame, run_id: int
    ) -> DataFrame:
        """Add new (customer, date) pairs to the counts. A count is null until its mask has the date."""
        delta_exprs = [
            expr(
                f"sum(IF(getbit({mask_col}, slot) = 1, nvl2(customer_id, 1, 0), NULL)) AS {count_col}"
            )
            for count_col, mask_col in self._counts.items()
        ]
        delta_df = (
            explode_mask(added_df, " | ".join(self._masks))
            .groupBy("date")
            .agg(*delta_exprs)
            .selectExpr(
                "*",
                f"{run_id} AS first_run",
                f"{DEMAND_COL} AS first_keys",
                f"IF({DEMAND_COL} > 0, {run_id}, NULL) AS last_changed_run",
            )
        )
        by_date = to_single_partition(
            series_df.select(*delta_df.columns).union(delta_df)
        ).groupBy("date")
        return with_calendar_labels(
            by_date.agg(
                *(F.sum(count_col).alias(count_col) for count_col in self._counts),
                expr("min(first_run) AS first_run"),
                expr("min_by(first_keys, first_run) AS first_keys"),
                expr(
                    "greatest(max(last_changed_run), min(first_run)) AS last_changed_run"
                ),
            )
        )
