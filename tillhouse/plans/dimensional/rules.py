"""Extraction rules for each dimension, and lookups that resolve references to other dimensions.

The `validate_` functions keep invalid rows and set a reject `reason` on those that can't be loaded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, nullif

from tillhouse.functions.times import truncate_to_month, parse_timestamp_ntz
from tillhouse.operators.constraints import first_failed_check
from tillhouse.operators.history import Scd2Config, get_latest_versions
from tillhouse.operators.lookups import broadcast_if_small, lookup_join
from tillhouse.operators.time_joins import join_version_as_of

# Matches orders in a terminal status.
IS_FINISHED = "final_status IN ('CLOSED', 'CANCELLED')"

# Default values for missing menu item fields.
ITEM_DEFAULTS = {"product_id": "", "product_name": "", "product_price": 0}

# Deduplication key for menus.
MENU_KEY = ["restaurant_id", "polled_ts"]

# Sort columns that put menu items in arrival order.
ITEM_ORDER = ["polled_ts", "restaurant_id", "position"]

RESTAURANT_HISTORY = Scd2Config(
    ["restaurant_id"], ["restaurant_name"], ["polled_ts", "restaurant_id"], "update_ts"
)
PRODUCT_HISTORY = Scd2Config(
    ["product_id"], ["product_name", "product_price"], ITEM_ORDER, "update_ts"
)


def extract_user_changes(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "_id AS user_id",
        "coalesce(login, '') AS user_login",
        "coalesce(name, '') AS user_name",
        "polled_ts",
    )


def extract_restaurant_changes(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "_id AS restaurant_id",
        "coalesce(name, '') AS restaurant_name",
        "update_ts",
        "polled_ts",
    ).distinct()


def extract_menus(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("_id AS restaurant_id", "polled_ts", "update_ts", "menu")


def menu_items(menus: DataFrame) -> DataFrame:
    """Explode `menu` into one row per item, without filling nulls. Null items are dropped, leaving `position` gaps."""
    parent_columns = menus.drop("menu").columns
    return (
        menus.selectExpr(*parent_columns, "posexplode(menu) AS (position, item)")
        .where("item IS NOT NULL")
        .select(*parent_columns, "position", "item.*")
        .withColumnsRenamed(
            {"_id": "product_id", "name": "product_name", "price": "product_price"}
        )
    )


def extract_product_changes(menus: DataFrame) -> DataFrame:
    """Return menu items, filling nulls from `ITEM_DEFAULTS` for the columns that are present."""
    items = menu_items(menus).drop("category")
    return items.fillna(
        {name: value for name, value in ITEM_DEFAULTS.items() if name in items.columns}
    )


def extract_order_states(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the main order fields and `extra_exprs`. `order_ts` is null if the date can't be parsed."""
    return docs.selectExpr(
        "_id AS order_key",
        "polled_ts",
        "final_status AS order_status",
        "restaurant.id AS restaurant_id",
        "`user`.id AS user_id",
        "date AS date_text",
        *extra_exprs,
    ).withColumn("order_ts", parse_timestamp_ntz("date_text"))


def filter_finished(docs: DataFrame) -> DataFrame:
    return docs.where(IS_FINISHED)


def filter_dated(docs: DataFrame) -> DataFrame:
    return docs.where("date <> ''")


def filter_closed(orders: DataFrame) -> DataFrame:
    """Keep the orders or order lines eligible for settlement. Cancelled orders keep their facts but earn no revenue."""
    return orders.where("order_status = 'CLOSED'")


def finished_orders(docs: DataFrame) -> DataFrame:
    """Return the order states eligible for the time and order dimensions."""
    return extract_order_states(filter_dated(filter_finished(docs)))


def validate_menus(docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Join each menu to the restaurant version valid at its `update_ts`, flagging menus with no match."""
    return join_menu_owners(docs, lookup_menu_owners(docs, restaurants))


def lookup_menu_owners(docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Look up each menu's restaurant version as `owner`, or null if there is no match.

    The `menu` column is dropped first because the as-of join sorts and materializes its rows.
    """
    versions = restaurants.select(
        "restaurant_id", "id", "version", "active_from", "active_to"
    )
    return join_version_as_of(
        extract_menus(docs).drop("menu"),
        versions,
        ["restaurant_id"],
        "update_ts",
        "owner",
    ).drop("update_ts")


def join_menu_owners(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Validate menus like `validate_menus`, using `owners` precomputed by `lookup_menu_owners`."""
    return validate_owners(
        extract_menus(docs)
        .dropDuplicates(MENU_KEY)
        .join(owners.dropDuplicates(MENU_KEY), MENU_KEY)
    )


def validate_owners(df: DataFrame) -> DataFrame:
    """Replace `owner` with foreign keys to that restaurant version, flagging rows with no owner."""
    return df.withColumns(
        {
            "restaurant_sk": col("owner.id"),
            "restaurant_version": col("owner.version"),
            "reason": first_failed_check(restaurant="owner IS NULL"),
        }
    ).drop("owner")


def validate_orders(
    orders: DataFrame,
    restaurants: DataFrame,
    users: DataFrame,
    timestamps: DataFrame | None = None,
) -> DataFrame:
    """Look up each finished order's latest restaurant version, user and timestamp.

    `reason` names the first lookup that fails. Without `timestamps`, any non-null `order_ts` is accepted.
    """
    latest_restaurants = get_latest_versions(restaurants, ["restaurant_id"])
    restaurant_keys = latest_restaurants.selectExpr(
        "restaurant_id", "id AS restaurant_sk", "version AS restaurant_version"
    )
    # To reduce shuffle size, null out `date_text` where it can be rebuilt from `order_ts` after the joins.
    formatted_ts = col("order_ts").cast("string")
    orders = orders.withColumn("date_text", nullif("date_text", formatted_ts))
    orders = lookup_join(orders, broadcast_if_small(restaurant_keys), ["restaurant_id"])
    orders = lookup_join(
        orders,
        users.selectExpr("user_id", "id AS user_sk", "true AS _known_user"),
        ["user_id"],
    )
    if timestamps is not None:
        orders = lookup_join(
            orders,
            timestamps.selectExpr("ts AS order_ts", "id AS timestamp_sk"),
            ["order_ts"],
        )
    reason = first_failed_check(
        restaurant="restaurant_version IS NULL",
        user="_known_user IS NULL",
        timestamp="order_ts IS NULL" if timestamps is None else "timestamp_sk IS NULL",
    )
    return orders.withColumns(
        {"date_text": coalesce("date_text", formatted_ts), "reason": reason}
    ).drop("_known_user")


def with_latest_product(
    lines: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each line to the latest version of its product, regardless of when the sale took place."""
    latest_products = get_latest_versions(products, ["product_id"])
    product_keys = latest_products.selectExpr(
        "product_id", "id AS product_sk", "version AS product_version"
    )
    return lookup_join(lines, product_keys, ["product_id"], how)


def validate_payments(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Look up the order and product of each payment item, flagging invalid items.

    Joining orders last keeps each order's items adjacent, so partial aggregation by order reduces shuffle size.
    """
    items = with_latest_product(items, products)
    order_month = truncate_to_month("order_ts").alias("order_month")
    items = lookup_join(
        items,
        orders.select("order_key", expr("id AS order_sk"), "order_status", order_month),
        ["order_key"],
    )
    reason = first_failed_check(
        malformed="NOT well_formed",
        order="order_status IS NULL",
        bad_item="NOT readable",
        product="product_version IS NULL",
    )
    # Drop events that match an order but have no items: they are neither sales nor rejects.
    items = items.where("position IS NOT NULL OR order_status IS NULL")
    return items.withColumn("reason", reason)


def build_payment_rejects(rejected_items: DataFrame, events: DataFrame) -> DataFrame:
    """Build reject records: one at position -1 for an event-level failure, otherwise one per failed item.

    Only the first reject of each event stores the payload.
    """
    is_event_failure = "reason IN ('malformed', 'order')"
    rejects = rejected_items.where(
        f"NOT {is_event_failure} OR coalesce(position, 0) = 0"
    ).selectExpr(
        "event_id",
        f"if({is_event_failure}, -1, position) AS position",
        "reason",
        "order_key",
        "if(reason = 'product', product_id, NULL) AS product_id",
    )
    with_first_position = rejects.withColumn(
        "_first", F.min("position").over(Window.partitionBy("event_id"))
    )
    joined = with_first_position.join(
        events.selectExpr("id AS event_id", "event_ts", "event_value"), "event_id"
    )
    return joined.withColumn(
        "event_value", expr("if(position = _first, event_value, NULL)")
    ).drop("_first")


def rejected_events(rejects: DataFrame) -> DataFrame:
    """Reconstruct the distinct transaction events from fact table rejects."""
    return (
        rejects.where("event_value IS NOT NULL")
        .selectExpr("event_id AS id", "event_ts", "event_value")
        .distinct()
    )


def rejected_order_docs(rejects: DataFrame) -> DataFrame:
    """Convert order dimension rejects back to the source document structure."""
    return rejects.selectExpr(
        "order_key AS _id",
        "polled_ts",
        "order_status AS final_status",
        "struct(restaurant_id AS id) AS restaurant",
        "struct(user_id AS id) AS `user`",
        "date_text AS date",
    )


def with_orders(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich sales with the order's status, restaurant, user and timestamp for reporting."""
    order_columns = [
        "order_key",
        "order_status",
        "restaurant_id",
        "restaurant_version",
        "user_id",
        "order_ts",
    ]
    return lookup_join(sales, orders.select(*order_columns), ["order_key"], "inner")


def compute_order_totals(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the stored orders that have facts, with their total amounts. Facts are aggregated before the join."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_sum", "bonus_payment", "bonus_grant")
    ]
    return orders.join(facts.groupBy(col("order_sk").alias("id")).agg(*sum_exprs), "id")
