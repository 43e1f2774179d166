"""Dimension and fact loads, run from a source folder into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.constraints import split_rejects
from tillhouse.plans.dimensional import loads, rules
from tillhouse.plans.dimensional.loads import StarFeeds
from tillhouse.plans.dimensional.payments import (
    parse_payment_items,
    extract_payment_lines,
    transactions,
)
from tillhouse.plans.dimensional.recovery import get_retry_outcomes, stop_before_commit
from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    STAR_TABLES,
)
from tillhouse.session import create_empty_df, create_summary_df, run_concurrently
from tillhouse.sources.feeds import PollFeed
from tillhouse.sources.folder import Sources
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse


def dm_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the insert-only user dimension in two increments."""
    warehouse = Warehouse.scratch(spark)
    for sources in Sources(spark, folder).as_they_grew():
        loads.load_users(warehouse, PollFeed("user_docs", sources.user_docs))
    return warehouse.read(DM_USERS)


def dm_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Load the SCD2 restaurant dimension in two increments, tracking name changes."""
    warehouse = Warehouse.scratch(spark)
    for sources in Sources(spark, folder).as_they_grew():
        loads.load_restaurants(
            warehouse, PollFeed("restaurant_docs", sources.restaurant_docs)
        )
    return warehouse.read(DM_RESTAURANTS).drop("is_current")


def dm_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Load the timestamps of finished orders and their calendar attributes in two increments."""
    warehouse = Warehouse.scratch(spark)
    for sources in Sources(spark, folder).as_they_grew():
        loads.load_timestamps(warehouse, PollFeed("order_docs", sources.order_docs))
    return warehouse.read(DM_TIMESTAMPS)


def dm_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load all restaurants, then the SCD2 product dimension in two increments, tracking name and price changes."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    loads.load_restaurants(
        warehouse, PollFeed("restaurant_docs", sources.restaurant_docs)
    )
    for snapshot in sources.as_they_grew():
        loads.load_products(
            warehouse, PollFeed("restaurant_docs", snapshot.restaurant_docs)
        )
    return warehouse.read(DM_PRODUCTS).drop("restaurant_sk", "is_current")


def dm_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base dimensions, then the insert-only dimension of finished orders in two increments."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    loads.load_base_dimensions(warehouse, StarFeeds.polled(sources))
    for snapshot in sources.as_they_grew():
        loads.load_orders(warehouse, PollFeed("order_docs", snapshot.order_docs))
    return warehouse.read(DM_ORDERS).drop(
        "restaurant_sk", "user_sk", "timestamp_sk", "order_date", "order_month"
    )


def fct_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load all dimensions, then the sales facts (one per order and product) in two increments."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    loads.load_dimensions(warehouse, StarFeeds.polled(sources))
    for snapshot in sources.as_they_grew():
        loads.load_sales(warehouse, StarFeeds.polled(snapshot).transactions)
    return warehouse.read(FCT_PRODUCT_SALES).drop(
        "order_sk", "product_sk", "order_month"
    )


def load_dimensional_layer(
    spark: SparkSession, folder: str, warehouse_root: str | None = None
) -> DataFrame:
    """Load the full star schema twice and report row counts. The second run must be a no-op."""
    warehouse = Warehouse.at(spark, warehouse_root)
    feeds = StarFeeds.polled(Sources(spark, folder))
    rows = []
    for run in (1, 2):
        for name, report in loads.load_star(warehouse, feeds).items():
            rows.append(
                (
                    run,
                    name,
                    report.rows_read,
                    warehouse.table(STAR_TABLES[name]).count(),
                )
            )
    return create_summary_df(
        spark, rows, "run int, table_name string, rows_read bigint, rows_stored bigint"
    )


def restart_safe_load(spark: SparkSession, folder: str) -> DataFrame:
    """Abort a fact load before commit, restart it on rebuilt dimensions and return the facts.

    The aborted attempt references older product versions, so any fact left behind would duplicate a sale.
    """
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    rebuilt_warehouse = Warehouse.scratch(spark)
    feeds = StarFeeds.polled(sources)

    def simulate_aborted_load() -> None:
        loads.load_dimensions(warehouse, StarFeeds.polled(sources.before()))
        stop_before_commit(
            warehouse,
            lambda failing_warehouse: loads.load_sales(
                failing_warehouse, feeds.transactions
            ),
        )

    run_concurrently(
        spark,
        simulate_aborted_load,
        lambda: loads.load_dimensions(rebuilt_warehouse, feeds),
    )
    loads.replace_dimensions(warehouse, rebuilt_warehouse)
    loads.load_sales(warehouse, feeds.transactions)
    return warehouse.read(FCT_PRODUCT_SALES).drop(
        "order_sk", "product_sk", "order_month"
    )


def explode_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Explode transactions into one typed row per parseable payment item, with exact decimal amounts."""
    return extract_payment_lines(Sources(spark, folder).outbox)


def split_unresolved_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the finished order snapshots that the order load rejects, each with its first failed lookup."""
    _, rejects = split_rejects(DerivedStar(Sources(spark, folder)).judged_orders)
    return _store_rejects(rejects.distinct(), DM_ORDERS).drop(
        "order_status", "order_ts"
    )


def split_unresolved_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events and payment items that the fact load rejects, each with a reason."""
    sources = Sources(spark, folder)
    events = transactions(sources.outbox)
    star = DerivedStar(sources)
    orders, products = star.side_by_side(lambda: star.orders, lambda: star.products)
    _, rejected = split_rejects(
        rules.validate_payments(parse_payment_items(events), orders, products)
    )
    return _store_rejects(
        rules.build_payment_rejects(rejected, events), FCT_PRODUCT_SALES
    ).drop("event_ts", "event_value")


def retry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the first increment's rejected orders after loading late restaurants and users, and report outcomes."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    initial_feeds, feeds = (
        StarFeeds.polled(snapshot) for snapshot in sources.as_they_grew()
    )
    loads.load_base_dimensions(warehouse, initial_feeds)
    loads.load_orders(warehouse, initial_feeds.orders)
    orders_before_retry = warehouse.table(DM_ORDERS)

    loads.load_base_dimensions(warehouse, feeds)
    run_concurrently(
        spark,
        lambda: loads.load_products(warehouse, feeds.restaurants),
        lambda: loads.retry_rejected_orders(warehouse),
    )
    loads.load_sales(warehouse, feeds.transactions)
    return get_retry_outcomes(warehouse, orders_before_retry)


def _store_rejects(rejects: DataFrame, spec: TableSpec) -> DataFrame:
    """Store rejects with their target table so they can be retried, and return the stored rows."""
    table = Warehouse.scratch(rejects.sparkSession).table(spec)
    table.append(create_empty_df(table.spark, spec.schema), rejects=rejects)
    return table.rejects()
