"""Load the entire warehouse with a single streaming query."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.dimensional import loads
from tillhouse.plans.refresh import build_staged_feeds
from tillhouse.plans.staging.documents import STG_ORDERS, STG_RESTAURANTS, STG_USERS
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import IncrementalBatch, MicroBatch, TableFeed
from tillhouse.sources.polls import loadable_changes
from tillhouse.storage.table import Cursors, Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.loads import (
    load_settlement,
    stage_document_batch,
    stage_event_batch,
)
from tillhouse.streaming.runner import columnar_parts, merge_streams, start_stream
from tillhouse.streaming.waiting import with_order_retries


@dataclass(frozen=True)
class AllStatesFeed:
    """A feed of all polled states in a micro-batch, not just the latest ones written to `staging`.

    Reading staging would miss a product that is added and removed within one batch. The dimension
    still advances its staging cursor, so that a later batch refresh doesn't reapply the same changes.
    """

    batch: MicroBatch
    staging: Table

    def after(self, cursors: Cursors) -> IncrementalBatch:
        changes = self.batch.view(loadable_changes).after(cursors)
        return replace(
            changes, cursors={**changes.cursors, **TableFeed(self.staging).caught_up}
        )


def start_warehouse(
    warehouse: Warehouse,
    restaurant_docs: DataFrame,
    user_docs: DataFrame,
    order_docs: DataFrame,
    events: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch into staging, all dimensions, the facts and the mart.

    Lookups use the dimensions as of processing time, which determines the versions that rows reference.
    Orders and payments are retried when their missing dimension rows arrive, so amounts don't depend
    on micro-batch boundaries.
    """

    def process_batch(batch: MicroBatch) -> None:
        with columnar_parts(batch) as stream_batches:
            _load_micro_batch(warehouse, batch, stream_batches)

    merged_df = merge_streams(
        restaurants=restaurant_docs, users=user_docs, orders=order_docs, events=events
    )
    return start_stream(warehouse, "warehouse", merged_df, process_batch, interval)


def _load_micro_batch(
    warehouse: Warehouse, batch: MicroBatch, stream_batches: list[MicroBatch]
) -> None:
    restaurants, users, orders, events = stream_batches
    document_batches = {
        STG_USERS: users,
        STG_RESTAURANTS: restaurants,
        STG_ORDERS: orders,
    }
    if not any(batch.is_in(warehouse.table(spec)) for spec in document_batches):
        # Documents staged outside this stream, such as from an export, predate this batch, so load them first.
        loads.load_dimensions(warehouse, build_staged_feeds(warehouse))

    staging_tasks = [
        partial(stage_document_batch, warehouse, spec, docs)
        for spec, docs in document_batches.items()
    ]
    run_concurrently(
        warehouse.spark, *staging_tasks, lambda: stage_event_batch(warehouse, events)
    )

    document_feeds = [
        AllStatesFeed(docs, warehouse.table(spec))
        for spec, docs in document_batches.items()
    ]
    feeds = loads.StarFeeds(*document_feeds, build_staged_feeds(warehouse).transactions)
    loads.load_base_dimensions(warehouse, feeds)
    run_concurrently(
        warehouse.spark,
        lambda: loads.load_products(warehouse, feeds.restaurants),
        lambda: loads.load_orders(
            warehouse, with_order_retries(warehouse, feeds.orders)
        ),
    )
    load_settlement(warehouse, feeds.transactions)
