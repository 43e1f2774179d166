"""Menu and product jobs, run on a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import history
from tillhouse.operators.dedupe import keep_last
from tillhouse.plans.catalogue.products import (
    get_current_items,
    build_history_by_change_time,
    get_items_with_id,
    compute_listing_periods,
    find_similar_restaurants,
    build_price_timeline,
)
from tillhouse.plans.dimensional.rules import ITEM_DEFAULTS, ITEM_ORDER
from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.sources.folder import SECOND_INCREMENT_START, Sources
from tillhouse.sources.polls import split_by_poll_time
from tillhouse.storage.merges import upsert_latest_rows
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

PRICE_LIST = TableSpec(
    "cdm/price_list",
    """restaurant_id string, product_id string, product_name string, product_price decimal(19,5), category string,
       update_ts timestamp_ntz""",
    key=("restaurant_id", "product_id"),
)
PRODUCTS_BY_CHANGE_TIME = TableSpec(
    "dds/products_by_change_time",
    """product_id string, active_from timestamp_ntz, active_to timestamp_ntz,
       product_name string, product_price decimal(19,5)""",
    key=("product_id", "active_from"),
)


def explode_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each restaurant's current menu into a product catalogue."""
    items = get_current_items(Sources(spark, folder).restaurant_docs).fillna(
        ITEM_DEFAULTS
    )
    return items.select(
        "restaurant_id",
        "position",
        "update_ts",
        "product_id",
        "product_name",
        "product_price",
    )


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the price list by restaurant and product in two batches; the last write wins."""
    prices = Warehouse.scratch(spark).table(PRICE_LIST)
    for batch in split_by_poll_time(
        Sources(spark, folder).restaurant_docs, SECOND_INCREMENT_START
    ):
        upsert_latest_rows(prices, get_items_with_id(batch), ["polled_ts", "position"])
    return prices.read()


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that the second batch of menus would add, rename or reprice."""
    items = get_items_with_id(Sources(spark, folder).restaurant_docs)
    items = items.withColumnsRenamed({"product_name": "name", "product_price": "price"})
    batches = split_by_poll_time(items, SECOND_INCREMENT_START)
    existing, incoming = (
        keep_last(batch, ["product_id"], ITEM_ORDER) for batch in batches
    )
    return history.detect_changes(existing, incoming, ["product_id"], ["name", "price"])


def scd2_rebuild_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the product history in a separate table, ordering late-arriving changes by event time."""
    table = Warehouse.scratch(spark).table(PRODUCTS_BY_CHANGE_TIME)
    table.overwrite(
        build_history_by_change_time(Sources(spark, folder).restaurant_docs)
    )
    return table.read()


def scd2_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find restaurant and product versions with inverted, empty or overlapping intervals caused by late changes."""
    star = DerivedStar(Sources(spark, folder))
    version_cols = ["version", "active_from", "active_to"]
    restaurants = star.restaurants.selectExpr(
        "'restaurant' AS dimension", "restaurant_id AS business_key", *version_cols
    )
    products = star.products.selectExpr(
        "'product' AS dimension", "product_id AS business_key", *version_cols
    )
    violations = history.find_interval_violations(
        restaurants.unionByName(products), ["dimension", "business_key"]
    )
    return violations.select(
        "dimension", "business_key", "version", "fault", "active_from", "active_to"
    )


def menu_listing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods each product was on a menu, which the product dimension does not track."""
    return compute_listing_periods(Sources(spark, folder).restaurant_docs)


def product_restaurant_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Combine product price history and restaurant name history into one timeline."""
    star = DerivedStar(Sources(spark, folder))
    return build_price_timeline(star.products, star.restaurants)


def similar_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Find restaurants with near-duplicate menus, which are likely chain branches or duplicate listings."""
    return find_similar_restaurants(Sources(spark, folder).restaurant_docs)
