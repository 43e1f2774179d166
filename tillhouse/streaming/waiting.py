"""Retry rows that were rejected because of late-arriving dimensions.

Streams are not synchronized, so a payment can arrive before its order, or an order before its user.
Such a row is stored as a reject and retried in the micro-batch that delivers the missing dimension row.
The commit that loads it, or rejects it for another reason, also writes a tombstone for its old reject.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.lookups import lookup_join
from tillhouse.plans.dimensional.rules import rejected_events, rejected_order_docs
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_USERS,
    FCT_PRODUCT_SALES,
)
from tillhouse.session import materialize, materialize_with_count
from tillhouse.sources.feeds import Feed, IncrementalBatch
from tillhouse.storage.table import Cursors, Table
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RejectRetryFeed:
    """A feed that extends each incremental batch with the rejects of `table` that are ready to retry.

    A reject is ready once its key appears in the dimension that `awaited` maps its reason to.
    """

    feed: Feed
    table: Table
    awaited: Mapping[str, Table]
    restore: Callable[[DataFrame], DataFrame]

    def after(self, cursors: Cursors) -> IncrementalBatch:
        batch = self.feed.after(cursors)
        reject_key = self.table.spec.reject_key
        current_versions = {
            reason: dimension.version for reason, dimension in self.awaited.items()
        }
        next_cursors = {**batch.cursors, "awaited_versions": current_versions}
        previous_versions = cursors.get("awaited_versions", {})
        retry_key_dfs = [
            self._released(reason, previous_versions.get(reason, 0)).select(*reject_key)
            for reason in self.awaited
        ]
        retry_keys_df, retry_count = materialize_with_count(
            reduce(DataFrame.union, retry_key_dfs).distinct()
        )
        if not retry_count:
            return IncrementalBatch(batch.rows, batch.count, next_cursors)
        retry_df = materialize(
            self.restore(
                lookup_join(
                    self.table.rejects_for(retry_keys_df, reject_key),
                    retry_keys_df,
                    reject_key,
                    "left_semi",
                )
            )
        )
        return IncrementalBatch(
            batch.rows.select(*retry_df.columns).union(retry_df),
            batch.count + retry_count,
            next_cursors,
            retry_keys_df,
        )

    def _released(self, reason: str, since_version: int) -> DataFrame:
        dimension = self.awaited[reason]
        join_keys = dimension.spec.key[:1]
        changes_df = dimension.changes(since_version)
        if "version" in changes_df.columns:
            changes_df = changes_df.where("version = 1")
        rejects_df = self.table.rejects_for(changes_df, join_keys).where(
            col("reason") == reason
        )
        return lookup_join(
            rejects_df, changes_df.select(*join_keys), join_keys, "left_semi"
        )


def with_order_retries(warehouse: Warehouse, orders: Feed) -> Feed:
    dimensions_by_reason = {
        "restaurant": warehouse.table(DM_RESTAURANTS),
        "user": warehouse.table(DM_USERS),
    }
    return RejectRetryFeed(
        orders, warehouse.table(DM_ORDERS), dimensions_by_reason, rejected_order_docs
    )


def with_payment_retries(warehouse: Warehouse, transactions: Feed) -> Feed:
    dimensions_by_reason = {
        "order": warehouse.table(DM_ORDERS),
        "product": warehouse.table(DM_PRODUCTS),
    }
    return RejectRetryFeed(
        transactions,
        warehouse.table(FCT_PRODUCT_SALES),
        dimensions_by_reason,
        rejected_events,
    )
