"""Order jobs that run on a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.time_joins import join_version_as_of
from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.plans.orders.current import (
    get_closed_orders,
    current_orders,
    daily_revenue,
    compute_milestones,
    find_products_ordered_together,
    compute_revenue_trend,
)
from tillhouse.plans.orders.sketches import (
    DAILY_CUSTOMERS,
    estimate_cost_quantiles,
    estimate_distinct_customers,
    daily_customer_sketches,
    find_heavy_hitters,
)
from tillhouse.sources.folder import SECOND_INCREMENT_START, Sources
from tillhouse.sources.polls import split_by_poll_time
from tillhouse.storage.merges import insert_if_absent
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

ORDER_KEYS = TableSpec(
    "dds/order_keys",
    "order_key string, first_polled_ts timestamp_ntz, batch int, id bigint",
    key=("order_key",),
)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys in two batches and return each order's final id alongside its id after the first batch."""
    key_map = Warehouse.scratch(spark).table(ORDER_KEYS)
    snapshots = {}
    for batch_id, docs in enumerate(
        split_by_poll_time(Sources(spark, folder).order_docs, SECOND_INCREMENT_START),
        start=1,
    ):
        keys = docs.selectExpr(
            "_id AS order_key", "polled_ts AS first_polled_ts"
        ).withColumn("batch", lit(batch_id))
        insert_if_absent(key_map, keys, ["first_polled_ts", "order_key"])
        snapshots[batch_id] = key_map.read()
    return snapshots[2].join(
        snapshots[1].selectExpr("order_key", "id AS id_after_batch_1"),
        "order_key",
        "left",
    )


def lookup_version_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to the restaurant version that was valid when it was placed."""
    sources = Sources(spark, folder)
    orders = current_orders(sources.order_docs).select(
        "order_key", "restaurant_id", "order_ts"
    )
    restaurants = DerivedStar(sources).restaurants
    versions = restaurants.select(
        "restaurant_id", "version", "restaurant_name", "active_from", "active_to"
    )
    return join_version_as_of(
        orders, versions, ["restaurant_id"], "order_ts", "valid"
    ).selectExpr(
        *orders.columns, "valid.version AS restaurant_version", "valid.restaurant_name"
    )


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each order reached each status, and how long it took to finish."""
    return compute_milestones(Sources(spark, folder).order_docs)


def restaurant_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's gap-filled daily revenue, with a rolling 7-day total and week-over-week growth."""
    return compute_revenue_trend(daily_revenue(Sources(spark, folder).order_docs))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets of products that are frequently ordered together at each restaurant."""
    return find_products_ordered_together(Sources(spark, folder).order_docs)


def approx_restaurant_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers, cubed by restaurant and month, from stored daily sketches."""
    sketch_table = Warehouse.scratch(spark).table(DAILY_CUSTOMERS)
    orders = get_closed_orders(
        Sources(spark, folder).order_docs, "restaurant_id", "user_id", "order_ts"
    )
    sketch_table.upsert(daily_customer_sketches(orders))
    return estimate_distinct_customers(sketch_table.read())


def approx_order_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 cost of each restaurant's closed orders."""
    return estimate_cost_quantiles(
        get_closed_orders(Sources(spark, folder).order_docs, "restaurant_id", "cost")
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot restaurant, user and product keys in the order feed, to detect skew before a load."""
    key_exprs = {
        "restaurant": "restaurant.id",
        "user": "`user`.id",
        "product": "explode(order_items.id)",
    }
    return find_heavy_hitters(Sources(spark, folder).order_docs, key_exprs)
