"""Run the streaming jobs by replaying a source folder, restarting the query before each micro-batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.json_text import parse_document
from tillhouse.plans.dimensional.loads import (
    StarFeeds,
    load_dimensions,
    load_products,
    load_restaurants,
    load_users,
)
from tillhouse.plans.dimensional.tables import DM_RESTAURANTS, FCT_PRODUCT_SALES
from tillhouse.plans.settlement.mart import SETTLEMENT_REPORT
from tillhouse.plans.staging.bonus_system import STG_EVENTS
from tillhouse.plans.staging.documents import STG_ORDERS
from tillhouse.session import run_concurrently
from tillhouse.sources.cursors import ID_CURSOR, POLLED_TS_CURSOR, Cursor
from tillhouse.sources.folder import Sources
from tillhouse.sources.replay import replay
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.warehouse import start_warehouse


def stream_stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the event log into staging and return the staged events."""
    warehouse = Warehouse.scratch(spark)
    replay(
        [(Sources(spark, source_dir).outbox, ID_CURSOR)],
        partial(loads.start_event_staging, warehouse),
    )
    return warehouse.read(STG_EVENTS)


def stream_stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream orders into staging and return the latest polled state of each."""
    warehouse = Warehouse.scratch(spark)
    replay(
        [(Sources(spark, source_dir).order_docs, POLLED_TS_CURSOR)],
        partial(loads.start_document_staging, warehouse, STG_ORDERS),
    )
    status = parse_document("object_value", "final_status string")["final_status"]
    return (
        warehouse.read(STG_ORDERS)
        .drop("last_run", "line_count")
        .withColumn("final_status", status)
    )


def stream_restaurant_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the restaurant dimension from a stream."""
    warehouse = Warehouse.scratch(spark)
    restaurants_df = Sources(spark, source_dir).restaurant_docs.drop("menu")
    replay(
        [(restaurants_df, POLLED_TS_CURSOR)],
        partial(loads.start_restaurant_versions, warehouse),
    )
    return warehouse.read(DM_RESTAURANTS).drop("id", "is_current")


def stream_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales facts from the event stream, with all dimensions preloaded."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    load_dimensions(warehouse, StarFeeds.polled(sources))
    replay([(sources.outbox, ID_CURSOR)], partial(loads.start_sales, warehouse))
    return warehouse.read(FCT_PRODUCT_SALES).drop(
        "order_sk", "product_sk", "order_month"
    )


def stream_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the settlement mart from the order and event streams, with users, restaurants and products preloaded."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    feeds = StarFeeds.polled(sources)
    run_concurrently(
        spark,
        lambda: load_users(warehouse, feeds.users),
        lambda: load_restaurants(warehouse, feeds.restaurants),
    )
    load_products(warehouse, feeds.restaurants)
    replay(
        [_read_order_headers(sources), (sources.outbox, ID_CURSOR)],
        partial(loads.start_settlement, warehouse),
    )
    return warehouse.read(SETTLEMENT_REPORT)


def stream_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all four sources into a warehouse and return its settlement mart."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    document_sources = [
        (docs, POLLED_TS_CURSOR)
        for docs in (sources.restaurant_docs, sources.user_docs, sources.order_docs)
    ]
    replay(
        [*document_sources, (sources.outbox, ID_CURSOR)],
        partial(start_warehouse, warehouse),
    )
    return warehouse.read(SETTLEMENT_REPORT)


def stream_order_payment_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match order closings to their payments within a two-hour tolerance."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        [_read_order_headers(sources), (sources.outbox, ID_CURSOR)],
        partial(monitors.start_payment_matching, warehouse),
    )
    return warehouse.read(monitors.PAYMENT_MATCHES)


def stream_event_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events and malformed payloads per event type and 15-minute window."""
    warehouse = Warehouse.scratch(spark)
    replay(
        [(Sources(spark, source_dir).outbox, ID_CURSOR)],
        partial(monitors.start_event_windows, warehouse),
    )
    return warehouse.read(monitors.EVENT_WINDOWS)


def stream_overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders that did not reach a final status within two hours."""
    warehouse = Warehouse.scratch(spark)
    replay(
        [_read_order_headers(Sources(spark, source_dir))],
        partial(monitors.start_overdue_alerts, warehouse),
    )
    return warehouse.read(monitors.ORDER_PROGRESS).where("alert IS NOT NULL")


def stream_bonus_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each bonus account's balance from the event stream."""
    warehouse = Warehouse.scratch(spark)
    replay(
        [(Sources(spark, source_dir).outbox, ID_CURSOR)],
        partial(monitors.start_bonus_balances, warehouse),
    )
    return warehouse.read(monitors.BONUS_BALANCES)


def _read_order_headers(sources: Sources) -> tuple[DataFrame, Cursor]:
    """Return the order documents and their cursor, dropping the large columns that only staging needs."""
    return sources.order_docs.drop("order_items", "statuses", "note"), POLLED_TS_CURSOR
