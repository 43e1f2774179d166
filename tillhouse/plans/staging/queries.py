"""Staging loads that run from a source folder into a scratch warehouse. Each returns what it stored."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.staging.bonus_system import (
    STG_BONUS_USERS,
    STG_EVENTS,
    STG_RANKS,
    stage_bonus_system,
    stage_bonus_users,
    stage_events,
    stage_rank_pages,
    stage_ranks,
)
from tillhouse.plans.staging.documents import (
    STG_ORDERS,
    STG_RESTAURANTS,
    STG_USERS,
    stage_documents,
    stage_late_changes,
)
from tillhouse.session import create_summary_df
from tillhouse.sources.cursors import ID_CURSOR
from tillhouse.sources.feeds import CollectionFeed, CursorFeed
from tillhouse.sources.folder import Sources
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ENVELOPE_COLUMNS = ["id", "object_id", "object_value", "update_ts", "last_run"]


def stg_ranks_full(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all source ranks into the previously staged ranks."""
    sources = Sources(spark, folder)
    warehouse = _seed_warehouse_with_ranks(sources)
    stage_ranks(warehouse, sources.bonus_ranks)
    return warehouse.read(STG_RANKS)


def stg_ranks_incremental(
    spark: SparkSession, folder: str, page_size: int = 1
) -> DataFrame:
    """Load the ranks after the saved cursor into the previously staged ranks, one page at a time."""
    sources = Sources(spark, folder)
    warehouse = _seed_warehouse_with_ranks(sources)
    stage_rank_pages(
        warehouse,
        sources.bonus_ranks,
        page_size,
        sources.saved_position("bonus_ranks", ID_CURSOR),
    )
    return warehouse.read(STG_RANKS)


def stg_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the order-system users that have a bonus account."""
    warehouse = Warehouse.scratch(spark)
    stage_bonus_users(warehouse, Sources(spark, folder).bonus_users)
    return warehouse.read(STG_BONUS_USERS)


def stg_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the event log in two incremental runs."""
    warehouse = Warehouse.scratch(spark)
    for snapshot in Sources(spark, folder).as_they_grew():
        stage_events(warehouse, CursorFeed("outbox", snapshot.outbox))
    return warehouse.read(STG_EVENTS)


def stg_bonus_system(
    spark: SparkSession, folder: str, warehouse_root: str | None = None
) -> DataFrame:
    """Stage the whole bonus system from its saved state and return the metrics of each load."""
    sources = Sources(spark, folder)
    warehouse = _seed_warehouse_with_ranks(sources, warehouse_root)
    event_feed = CursorFeed(
        "outbox", sources.outbox, start=sources.saved_position("outbox", ID_CURSOR)
    )
    reports = stage_bonus_system(
        warehouse, sources.bonus_ranks, sources.bonus_users, event_feed
    )
    rows = []
    for name, spec in {
        "ranks": STG_RANKS,
        "users": STG_BONUS_USERS,
        "events": STG_EVENTS,
    }.items():
        table = warehouse.table(spec)
        cursor = event_feed.position(table.cursors) if spec is STG_EVENTS else None
        rows.append(
            (
                name,
                reports[name].rows_read,
                reports[name].rows_rejected,
                table.count(),
                cursor,
            )
        )
    schema = "load_name string, rows_read bigint, rows_rejected bigint, rows_stored bigint, last_loaded_id bigint"
    return create_summary_df(spark, rows, schema)


def stg_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Stage restaurant documents in two incremental runs using a timestamp cursor."""
    warehouse = _stage_in_two_runs(
        Sources(spark, folder), "restaurant_docs", STG_RESTAURANTS
    )
    return warehouse.read(STG_RESTAURANTS).select(ENVELOPE_COLUMNS)


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stage user documents in two incremental runs using a timestamp cursor."""
    warehouse = _stage_in_two_runs(Sources(spark, folder), "user_docs", STG_USERS)
    return warehouse.read(STG_USERS).select(ENVELOPE_COLUMNS)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage order documents of every status in two incremental runs using a timestamp cursor."""
    warehouse = _stage_in_two_runs(Sources(spark, folder), "order_docs", STG_ORDERS)
    return warehouse.read(STG_ORDERS).select(ENVELOPE_COLUMNS)


def stg_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the orders whose latest state was missed by two runs using a timestamp cursor."""
    sources = Sources(spark, folder)
    warehouse = _stage_in_two_runs(sources, "order_docs", STG_ORDERS)
    previous_version = warehouse.table(STG_ORDERS).version
    stage_late_changes(warehouse, STG_ORDERS, sources.order_docs)
    return (
        warehouse.table(STG_ORDERS)
        .changes(previous_version)
        .select("object_id", "update_ts", "polled_ts")
    )


def _seed_warehouse_with_ranks(sources: Sources, root: str | None = None) -> Warehouse:
    """Open a warehouse and seed it with the previously staged ranks if its ranks table was never written."""
    warehouse = Warehouse.at(sources.spark, root)
    ranks_table = warehouse.table(STG_RANKS)
    if not ranks_table.version:
        ranks_table.overwrite(sources.staged_ranks)
    return warehouse


def _stage_in_two_runs(sources: Sources, feed_name: str, spec: TableSpec) -> Warehouse:
    warehouse = Warehouse.scratch(sources.spark)
    for snapshot in sources.as_they_grew():
        report = stage_documents(
            warehouse,
            spec,
            CollectionFeed(feed_name, snapshot.document_feeds[feed_name]),
        )
        log.info("%s: read %d documents", spec.name, report.rows_read)
    return warehouse
