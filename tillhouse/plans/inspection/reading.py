"""Inspect what the loads read from a source folder and how they store it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merge import new_keys
from tillhouse.operators.paging import get_next_page
from tillhouse.plans.catalogue.products import get_items_with_id
from tillhouse.plans.dimensional.rules import ITEM_ORDER
from tillhouse.plans.extraction.monitoring import get_cursor_status
from tillhouse.plans.extraction.queries import PAGE_SIZE
from tillhouse.plans.refresh import SourceFeeds, stage_sources
from tillhouse.plans.staging import documents
from tillhouse.session import create_summary_df
from tillhouse.sources.cursors import ID_CURSOR, POLLED_TS_CURSOR, UPDATE_TS_CURSOR
from tillhouse.sources.feeds import CollectionFeed, CursorFeed
from tillhouse.sources.folder import SECOND_INCREMENT_START, Sources
from tillhouse.sources.polls import (
    get_current_states,
    get_current_states_after,
    split_by_poll_time,
)
from tillhouse.sources.replay import replay
from tillhouse.storage import merges
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.loads import start_document_staging

FIRST_LISTINGS = TableSpec(
    "dds/first_listings",
    """product_id string, restaurant_id string, product_name string, product_price decimal(19,5),
       polled_ts timestamp_ntz""",
    key=("product_id",),
)
UNFINISHED_ORDERS = TableSpec(
    "stg/unfinished_orders",
    "order_key string, final_status string, update_ts timestamp_ntz",
    key=("order_key",),
)


def scan_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bonus accounts, as read by a full reload."""
    return Sources(spark, folder).bonus_users


def scan_after_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events that the next event load would read."""
    sources = Sources(spark, folder)
    return (
        CursorFeed(
            "outbox", sources.outbox, start=sources.saved_position("outbox", ID_CURSOR)
        )
        .after({})
        .rows
    )


def scan_id_page(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of events that the next event load would read."""
    sources = Sources(spark, folder)
    return get_next_page(
        sources.outbox,
        "id",
        ID_CURSOR.literal(sources.saved_position("outbox", ID_CURSOR)),
        page_size,
    )


def ordered_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurants that the next restaurant load would read, in processing order."""
    sources = Sources(spark, folder)
    cursor = UPDATE_TS_CURSOR.literal(
        sources.saved_position("restaurant_docs", UPDATE_TS_CURSOR)
    )
    changed_restaurants = get_current_states_after(sources.restaurant_docs, cursor)
    return changed_restaurants.selectExpr(
        "update_ts", "_id AS object_id", "name"
    ).orderBy("update_ts", "object_id")


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each staging cursor after an initial refresh."""
    feeds = SourceFeeds.by_cursor(Sources(spark, folder))
    statuses = get_cursor_status(
        spark, [feeds.users, feeds.restaurants, feeds.orders, feeds.events], {}
    )
    return statuses.select("workflow_key", "next_id", "next_ts")


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows read, written and quarantined by each staging load in an initial refresh."""
    reports = stage_sources(
        Warehouse.scratch(spark), SourceFeeds.by_cursor(Sources(spark, folder))
    )
    rows = [
        (name, report.rows_read, report.rows_written, report.rows_rejected)
        for name, report in reports.items()
    ]
    return create_summary_df(
        spark,
        rows,
        "load_name string, rows_read bigint, rows_written bigint, rows_rejected bigint",
    )


def dedupe_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest polled state of each user, which is the input to staging."""
    return get_current_states(Sources(spark, folder).user_docs)


def stage_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurants staged by a load that resumes from the saved cursor."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    start_cursor = sources.saved_position("restaurant_docs", UPDATE_TS_CURSOR)
    feed = CollectionFeed(
        "restaurant_docs", sources.restaurant_docs, start=start_cursor
    )
    documents.stage_documents(warehouse, documents.STG_RESTAURANTS, feed)
    return warehouse.read(documents.STG_RESTAURANTS).select(
        "id", "object_id", "object_value", "update_ts"
    )


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user states staged by a stream, which captures the late-arriving changes a cursor would miss."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(start_document_staging, warehouse, documents.STG_USERS)
    replay([(Sources(spark, folder).user_docs, POLLED_TS_CURSOR)], start_query)
    return warehouse.read(documents.STG_USERS).select(
        "object_id", "update_ts", "polled_ts"
    )


def truncate_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-progress orders, overwriting the table after each increment to remove finished ones."""
    table = Warehouse.scratch(spark).table(UNFINISHED_ORDERS)
    for sources in Sources(spark, folder).as_they_grew():
        orders = get_current_states(sources.order_docs).withColumnRenamed(
            "_id", "order_key"
        )
        table.overwrite(
            orders.where("final_status IN ('OPEN', 'COOKING', 'DELIVERING')")
        )
    return table.read()


def anti_join_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user IDs that appear in the second increment but not in the first."""
    first_batch, second_batch = split_by_poll_time(
        Sources(spark, folder).user_docs, SECOND_INCREMENT_START
    )
    return new_keys(
        second_batch.select("_id").distinct(),
        first_batch.select("_id").distinct(),
        ["_id"],
    ).toDF("user_id")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurant and price of each product's first listing, loaded in two insert-only batches."""
    table = Warehouse.scratch(spark).table(FIRST_LISTINGS)
    for batch in split_by_poll_time(
        Sources(spark, folder).restaurant_docs, SECOND_INCREMENT_START
    ):
        merges.insert_if_absent(table, get_items_with_id(batch), ITEM_ORDER)
    return table.read()
