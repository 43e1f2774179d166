"""End-to-end warehouse refresh: load staging from the sources, then the star schema, then the mart."""

from collections.abc import Sequence
from dataclasses import dataclass

from tillhouse.plans.dimensional.loads import (
    PRODUCT_VERSION_GRAIN,
    StarFeeds,
    load_star,
)
from tillhouse.plans.dimensional.payments import transactions
from tillhouse.plans.dimensional.tables import STAR_TABLES
from tillhouse.plans.settlement.mart import RESTATEMENTS, SETTLEMENT_REPORT, update_mart
from tillhouse.plans.staging.bonus_system import STG_EVENTS, stage_events
from tillhouse.plans.staging.documents import (
    STG_ORDERS,
    STG_RESTAURANTS,
    STG_USERS,
    stage_documents,
    build_staged_feed,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import (
    CollectionFeed,
    CursorFeed,
    Feed,
    LoadReport,
    TableFeed,
)
from tillhouse.sources.folder import Sources
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

REFRESHED_TABLES = [
    STG_USERS,
    STG_RESTAURANTS,
    STG_ORDERS,
    STG_EVENTS,
    *STAR_TABLES.values(),
    SETTLEMENT_REPORT,
    RESTATEMENTS,
]

# The fields that the dimensions read from staged JSON.
USER_FIELDS = "login string, name string"
RESTAURANT_FIELDS = (
    "name string, menu array<struct<_id string, name string, price decimal(19,5)>>"
)
ORDER_FIELDS = "date string, final_status string, restaurant struct<id string>, user struct<id string>"


@dataclass(frozen=True)
class SourceFeeds:
    users: CursorFeed
    restaurants: CursorFeed
    orders: CursorFeed
    events: Feed

    @classmethod
    def by_cursor(cls, sources: Sources, page_size: int | None = None) -> "SourceFeeds":
        """Build feeds that read documents by `update_ts` and events by `id`, about `page_size` rows per commit."""
        return cls(
            CollectionFeed("user_docs", sources.user_docs, page_size=page_size),
            CollectionFeed(
                "restaurant_docs", sources.restaurant_docs, page_size=page_size
            ),
            CollectionFeed("order_docs", sources.order_docs, page_size=page_size),
            CursorFeed("outbox", sources.outbox, page_size=page_size),
        )


def stage_sources(
    warehouse: Warehouse, feeds: SourceFeeds, strict: bool = False
) -> dict[str, LoadReport]:
    """Stage all pages of new documents and one page of events concurrently.

    Documents are read in full because a payment whose order or product is on an unread page would be
    rejected and never retried.
    """
    user_report, restaurant_report, order_report, event_report = run_concurrently(
        warehouse.spark,
        lambda: _stage_all_pages(warehouse, STG_USERS, feeds.users),
        lambda: _stage_all_pages(warehouse, STG_RESTAURANTS, feeds.restaurants),
        lambda: _stage_all_pages(warehouse, STG_ORDERS, feeds.orders),
        lambda: stage_events(warehouse, feeds.events, strict),
    )
    return {
        "stg_users": user_report,
        "stg_restaurants": restaurant_report,
        "stg_orders": order_report,
        "stg_bonus_events": event_report,
    }


def _stage_all_pages(
    warehouse: Warehouse, spec: TableSpec, feed: CursorFeed
) -> LoadReport:
    reports = [stage_documents(warehouse, spec, feed)]
    while feed.page_size and reports[-1].rows_read >= feed.page_size:
        reports.append(stage_documents(warehouse, spec, feed))
    return LoadReport(
        sum(report.rows_read for report in reports),
        sum(report.rows_written for report in reports),
    )


def build_staged_feeds(
    warehouse: Warehouse, strict: bool = False, follow_edits: bool = True
) -> StarFeeds:
    """Build the incremental feeds that the star schema loads read from staging."""
    return StarFeeds(
        build_staged_feed(
            warehouse.table(STG_USERS), USER_FIELDS, strict, follow_edits
        ),
        build_staged_feed(
            warehouse.table(STG_RESTAURANTS), RESTAURANT_FIELDS, strict, follow_edits
        ),
        build_staged_feed(
            warehouse.table(STG_ORDERS), ORDER_FIELDS, strict, follow_edits
        ),
        TableFeed(warehouse.table(STG_EVENTS), transactions),
    )


def refresh(
    warehouse: Warehouse,
    feeds: SourceFeeds,
    strict: bool = False,
    follow_edits: bool = True,
    unique: Sequence[str] = PRODUCT_VERSION_GRAIN,
) -> dict[str, LoadReport]:
    """Incrementally load all layers and return a report for each load.

    Every table commits its own cursor with its rows, so an interrupted refresh is safe to rerun.
    `strict` fails on invalid rows instead of quarantining them. Without `follow_edits`, updates to a
    document the dimensions have already read stay in staging. `unique` is the deduplication key for sales.
    """
    return stage_sources(warehouse, feeds, strict) | load_from_staging(
        warehouse, strict, follow_edits, unique
    )


def load_from_staging(
    warehouse: Warehouse,
    strict: bool = False,
    follow_edits: bool = True,
    unique: Sequence[str] = PRODUCT_VERSION_GRAIN,
) -> dict[str, LoadReport]:
    """Load the star schema and mart from staging, however it was populated. This is the second half of `refresh`."""
    warehouse.create(*REFRESHED_TABLES)
    reports = load_star(
        warehouse, build_staged_feeds(warehouse, strict, follow_edits), strict, unique
    )
    return reports | {"settlement_report": update_mart(warehouse)}


def build_replayed_warehouse(sources: Sources) -> Warehouse:
    """Build a scratch warehouse by refreshing it from two successive snapshots of the sources."""
    warehouse = Warehouse.scratch(sources.spark)
    for snapshot in sources.as_they_grew():
        refresh(warehouse, SourceFeeds.by_cursor(snapshot))
    return warehouse
