"""Streaming warehouse loads, which run the batch loads on micro-batches instead of cursor-based reads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.sieve import Sieve
from tillhouse.plans.dimensional.loads import (
    PRODUCT_GRAIN,
    load_orders,
    load_restaurants,
    load_sales,
    load_timestamps,
)
from tillhouse.plans.dimensional.payments import transactions
from tillhouse.plans.dimensional.rules import filter_finished
from tillhouse.plans.settlement.mart import update_mart
from tillhouse.plans.staging.bonus_system import stage_events
from tillhouse.plans.staging.documents import stage_documents
from tillhouse.sources.feeds import Feed, LatestStateFeed, MicroBatch
from tillhouse.sources.polls import loadable_changes
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import columnar_parts, merge_streams, start_stream
from tillhouse.streaming.waiting import with_payment_retries


def start_event_staging(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stage each event exactly once, even with duplicate or out-of-order delivery."""
    return start_stream(
        warehouse,
        "event_staging",
        events,
        partial(stage_event_batch, warehouse),
        interval,
    )


def start_document_staging(
    warehouse: Warehouse, spec: TableSpec, docs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stage the latest polled state of each document, even if states arrive out of order."""
    return start_stream(
        warehouse,
        spec.name,
        docs,
        partial(stage_document_batch, warehouse, spec),
        interval,
    )


def start_restaurant_versions(
    warehouse: Warehouse, docs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the restaurant dimension. Documents must arrive in the order they were polled."""
    changes_df = loadable_changes(docs).drop("menu")
    return start_stream(
        warehouse,
        "restaurant_versions",
        changes_df,
        partial(load_restaurants, warehouse),
        interval,
    )


def start_sales(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append sales facts, deduplicating lines with no time limit. Events must arrive in id order."""
    process_batch = partial(load_sales, warehouse, unique=PRODUCT_GRAIN)
    return start_stream(
        warehouse, "sales", transactions(events), process_batch, interval
    )


def start_settlement(
    warehouse: Warehouse,
    order_docs: DataFrame,
    events: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain orders, facts and the mart. A payment that precedes its order is retried when the order arrives."""

    def process_batch(batch: MicroBatch) -> None:
        with columnar_parts(batch) as (order_batch, transaction_batch):
            load_timestamps(warehouse, order_batch)
            load_orders(warehouse, order_batch)
            load_settlement(warehouse, transaction_batch)

    finished_df = filter_finished(loadable_changes(order_docs))
    orders_df = finished_df.select(
        "_id", "polled_ts", "final_status", "restaurant", "user", "date"
    )
    merged_df = merge_streams(orders=orders_df, events=transactions(events))
    return start_stream(warehouse, "settlement", merged_df, process_batch, interval)


def stage_event_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    def deduplicate_events(events: DataFrame) -> DataFrame:
        return Sieve.of_repeats(events.select("id")).apply(
            lambda df: df.dropDuplicates(["id"]), events
        )

    stage_events(warehouse, batch.view(deduplicate_events))


def stage_document_batch(
    warehouse: Warehouse, spec: TableSpec, batch: MicroBatch
) -> None:
    stage_documents(
        warehouse,
        spec,
        LatestStateFeed(batch.view(loadable_changes)),
        newer_by="polled_ts",
    )


def load_settlement(warehouse: Warehouse, feed: Feed) -> None:
    """Load new transactions and rejects that are ready to retry, then update the mart for the affected days."""
    load_sales(warehouse, with_payment_retries(warehouse, feed), unique=PRODUCT_GRAIN)
    update_mart(warehouse)
