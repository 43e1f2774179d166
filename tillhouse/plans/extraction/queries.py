"""Incremental scans and feed monitoring for a source folder. Cursors start from the folder's saved settings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.paging import get_next_page
from tillhouse.plans.dimensional.payments import TRANSACTION_EVENT_TYPE
from tillhouse.plans.extraction.backlog import drain_backlog, page_log_spec
from tillhouse.plans.extraction.monitoring import (
    get_cursor_status,
    compute_freshness,
    find_missed_changes,
)
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.cursors import ID_CURSOR, UPDATE_TS_CURSOR
from tillhouse.sources.feeds import CollectionFeed, CursorFeed
from tillhouse.sources.folder import Sources
from tillhouse.sources.polls import get_current_states_after
from tillhouse.storage.warehouse import Warehouse

PAGE_SIZE = 10_000


def scan_events_of_type(
    spark: SparkSession,
    folder: str,
    event_type: str | None = TRANSACTION_EVENT_TYPE,
    cursor: int | None = None,
    page_size: int | None = PAGE_SIZE,
) -> DataFrame:
    """Return the next page of events of `event_type`. `cursor` defaults to the sales load's saved position."""
    sources = Sources(spark, folder)
    if cursor is None:
        cursor = sources.saved_position("product_sales", ID_CURSOR)
    events = (
        sources.outbox
        if event_type is None
        else sources.outbox.where(col("event_type") == event_type)
    )
    return get_next_page(events, "id", ID_CURSOR.literal(cursor), page_size)


def scan_documents_since(
    spark: SparkSession,
    folder: str,
    cursor: str | None = None,
    page_size: int | None = PAGE_SIZE,
) -> DataFrame:
    """Return the next page of changed orders, including all ties at the page boundary."""
    sources = Sources(spark, folder)
    start_cursor = UPDATE_TS_CURSOR.literal(
        cursor or sources.saved_position("order_docs", UPDATE_TS_CURSOR)
    )
    changed_orders = get_current_states_after(
        sources.order_docs, start_cursor
    ).selectExpr("_id AS object_id", "update_ts", "final_status")
    return get_next_page(
        materialize(changed_orders), "update_ts", start_cursor, page_size
    )


def resume_from_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workflow's saved cursor position, pending row count and next cursor position."""
    sources = Sources(spark, folder)
    feeds = [
        CursorFeed("bonus_ranks", sources.bonus_ranks),
        CursorFeed("outbox", sources.outbox),
        CursorFeed(
            "product_sales",
            sources.outbox.where(col("event_type") == TRANSACTION_EVENT_TYPE),
        ),
        *[CollectionFeed(name, docs) for name, docs in sources.document_feeds.items()],
    ]
    saved_positions = run_concurrently(
        spark,
        *[
            partial(sources.saved_position, feed.workflow_key, feed.cursor)
            for feed in feeds
        ],
    )
    return get_cursor_status(
        spark,
        feeds,
        {
            feed.workflow_key: {feed.cursor.setting: position}
            for feed, position in zip(feeds, saved_positions)
        },
    )


def drain_document_backlog(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the entire order feed and return the page log."""
    warehouse = Warehouse.scratch(spark)
    drain_backlog(warehouse, "order_docs", Sources(spark, folder).order_docs, page_size)
    return warehouse.read(page_log_spec("order_docs"))


def missed_by_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving document changes that a timestamp cursor misses, so they can be backfilled."""
    return find_missed_changes(Sources(spark, folder).document_feeds)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return polling lag statistics for document changes, per feed and day."""
    return compute_freshness(Sources(spark, folder).document_feeds)
