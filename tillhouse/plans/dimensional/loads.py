"""Incremental dimension and fact loads. Each reads the rows in its feed after the saved cursor."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tillhouse.functions.times import calendar_parts, truncate_to_month
from tillhouse.operators.constraints import (
    first_failed_check,
    raise_on_rejects,
    split_rejects,
)
from tillhouse.operators.merge import assign_ids, get_new_records, new_keys
from tillhouse.operators.sieve import Sieve
from tillhouse.plans.dimensional import rules
from tillhouse.plans.dimensional.menu_edits import get_changed_items, should_diff_menus
from tillhouse.plans.dimensional.payments import (
    LINE_ORDER,
    parse_payment_items,
    transactions,
    find_malformed_items,
)
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    STAR_TABLES,
)
from tillhouse.plans.privacy.scrubbing import Scrubber
from tillhouse.session import (
    limit,
    materialize,
    materialize_with_count,
    run_concurrently,
)
from tillhouse.sources.feeds import CursorFeed, Feed, LoadReport, PollFeed
from tillhouse.sources.folder import Sources
from tillhouse.storage.merges import insert_if_absent, merge_scd2, get_rows_to_insert
from tillhouse.storage.table import Table, TableSpec, WriteResult
from tillhouse.storage.warehouse import Warehouse

# Deduplication keys for sales facts. At version grain, an event resent after a price change is counted twice.
PRODUCT_VERSION_GRAIN = ("order_sk", "product_sk")
PRODUCT_GRAIN = ("order_sk", "product_id")


@dataclass(frozen=True)
class StarFeeds:
    users: Feed
    restaurants: Feed
    orders: Feed
    transactions: Feed

    @classmethod
    def polled(cls, sources: Sources) -> "StarFeeds":
        """Create feeds that read directly from the sources and include every polled snapshot of a document."""
        return cls(
            PollFeed("user_docs", sources.user_docs),
            PollFeed("restaurant_docs", sources.restaurant_docs),
            PollFeed("order_docs", sources.order_docs),
            CursorFeed("product_sales", transactions(sources.outbox)),
        )


def load_users(warehouse: Warehouse, feed: Feed) -> LoadReport:
    """Insert new users, keeping the first record to arrive and ignoring later updates."""
    table = warehouse.table(DM_USERS)
    batch = feed.after(table.cursors)
    if not batch.count:
        return LoadReport()
    changes = Scrubber(warehouse).users(rules.extract_user_changes(batch.rows))
    return batch.report(
        insert_if_absent(table, changes, ["polled_ts", "user_id"], batch.cursors)
    )


def load_restaurants(warehouse: Warehouse, feed: Feed) -> LoadReport:
    """Merge name changes into the SCD2 restaurant dimension."""
    table = warehouse.table(DM_RESTAURANTS)
    batch = feed.after(table.cursors)
    if not batch.count:
        return LoadReport()
    changes = rules.extract_restaurant_changes(batch.rows)
    return batch.report(
        merge_scd2(table, changes, rules.RESTAURANT_HISTORY, batch.cursors)
    )


def load_timestamps(
    warehouse: Warehouse, feed: Feed, strict: bool = False
) -> LoadReport:
    """Append new timestamps of finished orders. Unparseable dates are quarantined, or raise if `strict`."""
    table = warehouse.table(DM_TIMESTAMPS)
    batch = feed.after(table.cursors)
    if not batch.count:
        return LoadReport()
    validated = rules.finished_orders(batch.rows).withColumn(
        "reason", first_failed_check(unreadable_date="order_ts IS NULL")
    )
    valid_orders, invalid_orders = split_rejects(validated)
    rejects = invalid_orders.select(
        "order_key", "polled_ts", "reason", "date_text"
    ).distinct()
    if strict:
        raise_on_rejects(rejects, DM_TIMESTAMPS.name)
    timestamps = valid_orders.selectExpr("order_ts AS ts").distinct()
    new_timestamps = assign_ids(
        new_keys(timestamps, table.read_for(timestamps, ["ts"], batch.count), ["ts"]),
        ["ts"],
        table.last_id,
    )
    return batch.report(
        table.append(
            new_timestamps.withColumns(calendar_parts(col("ts"))),
            batch.cursors,
            rejects,
        )
    )


def load_products(warehouse: Warehouse, feed: Feed) -> LoadReport:
    """Merge name and price changes into the SCD2 product dimension. Delisting does not close a version."""
    table = warehouse.table(DM_PRODUCTS)
    batch = feed.after(table.cursors)
    if not batch.count:
        return LoadReport()
    restaurants = warehouse.table(DM_RESTAURANTS).read_for(
        rules.extract_menus(batch.rows), ["restaurant_id"], batch.count
    )
    owners = rules.lookup_menu_owners(batch.rows, restaurants)
    unmatched_filter = Sieve.of(
        owners.where("owner IS NULL").selectExpr("restaurant_id AS _id", "polled_ts")
    )
    _, rejects = split_rejects(
        rules.join_menu_owners(unmatched_filter.suspects(batch.rows), owners)
    )
    if should_diff_menus(owners, batch.count):
        changes = get_changed_items(batch.rows, owners)
    else:
        resolved_menus, _ = split_rejects(rules.join_menu_owners(batch.rows, owners))
        changes = rules.extract_product_changes(resolved_menus)
    item_count = (
        rules.menu_items(rules.extract_menus(batch.rows)).count()
        if table.is_large
        else 0
    )
    return batch.report(
        merge_scd2(
            table, changes, rules.PRODUCT_HISTORY, batch.cursors, rejects, item_count
        )
    )


def load_orders(warehouse: Warehouse, feed: Feed, strict: bool = False) -> LoadReport:
    """Append each order's first finished snapshot whose dimension lookups succeed.

    If `strict`, raise when a finished order has a null restaurant or user id.
    """
    table = warehouse.table(DM_ORDERS)
    batch = feed.after(table.cursors)
    if not batch.count:
        return LoadReport()
    new_orders, rejects = _resolve_orders(
        warehouse, table, rules.finished_orders(batch.rows), batch.count
    )
    if strict:
        raise_on_rejects(
            rejects.where("restaurant_id IS NULL OR user_id IS NULL"), DM_ORDERS.name
        )
    return batch.report(
        table.append(new_orders, batch.cursors, rejects, retired=batch.retired)
    )


def load_sales(
    warehouse: Warehouse,
    feed: Feed,
    strict: bool = False,
    unique: Sequence[str] = PRODUCT_VERSION_GRAIN,
) -> LoadReport:
    """Append new sales facts from a transaction feed, keeping the first sale per `unique` key.

    If `strict`, raise on a malformed payload or amount.
    """
    table = warehouse.table(FCT_PRODUCT_SALES)
    batch = feed.after(table.cursors)
    if not batch.count:
        return LoadReport()
    new_sales, rejects = _resolve_sales(
        warehouse, table, batch.rows, unique, strict, batch.count
    )
    return batch.report(
        table.append(new_sales, batch.cursors, rejects, retired=batch.retired)
    )


def load_base_dimensions(
    warehouse: Warehouse, feeds: StarFeeds, strict: bool = False
) -> dict[str, LoadReport]:
    """Concurrently load the three dimensions that have no foreign keys."""
    users_report, restaurants_report, timestamps_report = run_concurrently(
        warehouse.spark,
        lambda: load_users(warehouse, feeds.users),
        lambda: load_restaurants(warehouse, feeds.restaurants),
        lambda: load_timestamps(warehouse, feeds.orders, strict),
    )
    return {
        "dm_users": users_report,
        "dm_restaurants": restaurants_report,
        "dm_timestamps": timestamps_report,
    }


def load_dimensions(
    warehouse: Warehouse, feeds: StarFeeds, strict: bool = False
) -> dict[str, LoadReport]:
    """Load all five dimensions in dependency order."""
    reports = load_base_dimensions(warehouse, feeds, strict)
    products_report, orders_report = run_concurrently(
        warehouse.spark,
        lambda: load_products(warehouse, feeds.restaurants),
        lambda: load_orders(warehouse, feeds.orders, strict),
    )
    return reports | {"dm_products": products_report, "dm_orders": orders_report}


def replace_dimensions(warehouse: Warehouse, source_warehouse: Warehouse) -> None:
    """Overwrite the dimensions and cursors with those of `source_warehouse`. The target fact table must be empty."""
    if warehouse.table(FCT_PRODUCT_SALES).count():
        raise ValueError(
            "Stored facts refer to the surrogate ids of the present dimensions."
        )

    def copy_dimension(spec: TableSpec) -> None:
        source = source_warehouse.table(spec)
        warehouse.table(spec).overwrite(
            source.read(),
            source.cursors,
            source.rejects() if spec.reject_schema else None,
        )

    dimensions = [
        spec for spec in STAR_TABLES.values() if spec is not FCT_PRODUCT_SALES
    ]
    run_concurrently(
        warehouse.spark, *[partial(copy_dimension, spec) for spec in dimensions]
    )


def load_star(
    warehouse: Warehouse,
    feeds: StarFeeds,
    strict: bool = False,
    unique: Sequence[str] = PRODUCT_VERSION_GRAIN,
) -> dict[str, LoadReport]:
    """Load the dimensions and then the facts. On restart, loads that already completed are no-ops."""
    warehouse.create(*STAR_TABLES.values())
    reports = load_dimensions(warehouse, feeds, strict)
    return reports | {
        "fct_product_sales": load_sales(warehouse, feeds.transactions, strict, unique)
    }


def retry_rejected_orders(warehouse: Warehouse) -> WriteResult:
    """Reprocess rejected orders, retaining rejects only for orders that are still not loaded."""
    table = warehouse.table(DM_ORDERS)
    pending = table.rejects().drop("reason")
    pending = new_keys(pending, table.read_for(pending, ["order_key"]), ["order_key"])
    recovered, rejects = _resolve_orders(warehouse, table, pending)
    return table.append(
        recovered,
        rejects=new_keys(rejects, recovered, ["order_key"]),
        forget_rejects=True,
    )


def retry_rejected_sales(warehouse: Warehouse) -> WriteResult:
    """Reprocess events that have a stored reject, skipping lines that are already loaded."""
    table = warehouse.table(FCT_PRODUCT_SALES)
    recovered, rejects = _resolve_sales(
        warehouse, table, rules.rejected_events(table.rejects()), PRODUCT_GRAIN
    )
    return table.append(recovered, rejects=rejects, forget_rejects=True)


def _resolve_orders(
    warehouse: Warehouse, table: Table, orders: DataFrame, batch_size: int = 0
) -> tuple[DataFrame, DataFrame]:
    validated = rules.validate_orders(
        orders,
        warehouse.table(DM_RESTAURANTS).read_for(orders, ["restaurant_id"], batch_size),
        warehouse.table(DM_USERS).read_for(orders, ["user_id"], batch_size),
        warehouse.table(DM_TIMESTAMPS).read_for(
            orders.selectExpr("order_ts AS ts"), ["ts"], batch_size
        ),
    )
    validated, row_count = materialize_with_count(validated)
    resolved, rejects = split_rejects(validated)
    new_orders = get_rows_to_insert(
        table, resolved, ["polled_ts", "order_key"], row_count
    )
    orders_with_dates = new_orders.withColumns(
        {
            "order_date": to_date("order_ts"),
            "order_month": truncate_to_month("order_ts"),
        }
    )
    return orders_with_dates, rejects.distinct()


def _resolve_sales(
    warehouse: Warehouse,
    table: Table,
    events: DataFrame,
    unique: Sequence[str],
    strict: bool = False,
    batch_size: int = 0,
) -> tuple[DataFrame, DataFrame]:
    orders = warehouse.table(DM_ORDERS)
    products = warehouse.table(DM_PRODUCTS)
    items = parse_payment_items(events).drop("event_ts", "bonus_user_id")
    if strict or orders.dwarfs(batch_size) or products.dwarfs(batch_size):
        items = materialize(items)
    if strict:
        raise_on_rejects(find_malformed_items(items), FCT_PRODUCT_SALES.name)
    dimensions = orders.read_for(items, ["order_key"], batch_size), products.read_for(
        items, ["product_id"], batch_size
    )
    validated, row_count = materialize_with_count(
        rules.validate_payments(items, *dimensions)
    )
    resolved, rejected = split_rejects(validated)
    new_sales = get_new_records(
        resolved,
        table.read_for(resolved, ["order_sk"], row_count),
        unique,
        LINE_ORDER,
        row_count,
    )
    if row_count > limit(warehouse.spark, "rowsToSift"):
        events = Sieve.of(rejected.selectExpr("event_id AS id").distinct()).suspects(
            events
        )
    return new_sales, rules.build_payment_rejects(rejected, events)
