"""Queries that show the dimension lookups and mart aggregations for a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tillhouse.functions.money import processing_fee, reward, total
from tillhouse.operators.history import get_latest_versions, get_open_versions
from tillhouse.operators.lookups import lookup_join
from tillhouse.plans.dimensional import rules
from tillhouse.plans.dimensional.loads import load_users
from tillhouse.plans.dimensional.payments import extract_payment_lines
from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.plans.dimensional.tables import DM_USERS
from tillhouse.plans.orders.current import current_orders
from tillhouse.plans.settlement.mart import DAY_KEY, aggregate_daily_sales
from tillhouse.sources.feeds import PollFeed
from tillhouse.sources.folder import Sources
from tillhouse.sources.polls import loadable_changes
from tillhouse.storage.warehouse import Warehouse


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open SCD2 version of each product, which its next change is compared against."""
    products = get_open_versions(DerivedStar(Sources(spark, folder)).products)
    return products.select(
        "product_id", "version", "product_name", "product_price", "active_from"
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each restaurant, which new orders reference."""
    restaurants = get_latest_versions(
        DerivedStar(Sources(spark, folder)).restaurants, ["restaurant_id"]
    )
    return restaurants.select(
        "restaurant_id", "version", "restaurant_name", "active_from", "active_to"
    )


def lookup_surrogate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its user's surrogate key from a freshly loaded dimension, or null if unmatched."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_users(warehouse, PollFeed("user_docs", sources.user_docs))
    users = warehouse.read(DM_USERS).selectExpr(
        "user_id", "id AS user_sk", "user_login"
    )
    return lookup_join(current_orders(sources.order_docs), users, ["user_id"]).select(
        "order_key", *users.columns
    )


def lookup_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment line with its product's latest version, or null if the product is unknown."""
    sources = Sources(spark, folder)
    lines = rules.with_latest_product(
        extract_payment_lines(sources.outbox), DerivedStar(sources).products
    )
    return lines.select("event_id", "position", "product_id", "product_version")


def split_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """Return each menu with its resolved restaurant version, or the reason the product load skips it."""
    sources = Sources(spark, folder)
    validated = rules.validate_menus(
        loadable_changes(sources.restaurant_docs), DerivedStar(sources).restaurants
    )
    return validated.select(
        "restaurant_id", "polled_ts", "restaurant_version", "reason"
    )


def filter_closed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded orders that are closed. The mart settles those that have a sale."""
    closed_orders = rules.filter_closed(DerivedStar(Sources(spark, folder)).orders)
    return closed_orders.select("order_key", "restaurant_id", "user_id", "order_ts")


def sum_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the sales facts per restaurant and day, including cancelled orders."""
    return aggregate_daily_sales(DerivedStar(Sources(spark, folder)).sales).drop(
        "version", "orders_count"
    )


def count_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct orders with a sales fact per restaurant and day, including cancelled orders."""
    return aggregate_daily_sales(DerivedStar(Sources(spark, folder)).sales).select(
        *DAY_KEY, "orders_count"
    )


def settlement_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each settled order's contribution to the daily fee and reward."""
    sales_total = total("total_sum")
    bonus_total = total("bonus_payment")
    closed_sales = rules.filter_closed(DerivedStar(Sources(spark, folder)).sales)
    return closed_sales.groupBy(
        "order_key", "restaurant_id", to_date("order_ts").alias("settlement_date")
    ).agg(
        sales_total.alias("total_sum"),
        processing_fee(sales_total).alias("fee"),
        reward(sales_total, bonus_total).alias("reward"),
    )
