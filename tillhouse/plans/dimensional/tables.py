"""Dimension and fact table definitions.

`id` is a row's surrogate key, and columns ending in `_sk` are foreign keys to one. Business keys are
stored alongside them, which is cheap in Parquet and saves most reports a join. Orders and facts
are partitioned by order month, so recomputing a day's settlement reads only that month's partition.
"""

from tillhouse.operators.constraints import not_null, unique
from tillhouse.storage.table import TableSpec

VALIDITY_SCHEMA = (
    "active_from timestamp_ntz, active_to timestamp_ntz, is_current boolean"
)

DM_USERS = TableSpec(
    "dds/dm_users",
    "id bigint, user_id string, user_login string, user_name string",
    key=("user_id",),
    rules=(*unique("user_id"), *not_null("id", "user_id", "user_login", "user_name")),
)
DM_RESTAURANTS = TableSpec(
    "dds/dm_restaurants",
    f"id bigint, restaurant_id string, version int, restaurant_name string, {VALIDITY_SCHEMA}",
    key=("restaurant_id", "version"),
)
DM_TIMESTAMPS = TableSpec(
    "dds/dm_timestamps",
    "id bigint, ts timestamp_ntz, year int, month int, day int, date date, time string",
    key=("ts",),
    reject_schema="order_key string, polled_ts timestamp_ntz, reason string, date_text string",
)
DM_PRODUCTS = TableSpec(
    "dds/dm_products",
    f"""id bigint, product_id string, version int, product_name string, product_price decimal(19,5),
        restaurant_sk bigint, restaurant_id string, restaurant_version int, {VALIDITY_SCHEMA}""",
    key=("product_id", "version"),
    reject_schema="""restaurant_id string, polled_ts timestamp_ntz, reason string, update_ts timestamp_ntz,
        menu array<struct<_id string, name string, price decimal(19,5)>>""",
)
DM_ORDERS = TableSpec(
    "dds/dm_orders",
    """id bigint, order_key string, order_status string, restaurant_sk bigint, user_sk bigint, timestamp_sk bigint,
       restaurant_id string, restaurant_version int, user_id string, order_ts timestamp_ntz,
       order_date date, order_month date""",
    key=("order_key",),
    partition_by=("order_month",),
    reject_key=("order_key", "polled_ts"),
    reject_schema="""order_key string, polled_ts timestamp_ntz, reason string, restaurant_id string, user_id string,
        date_text string, order_status string, order_ts timestamp_ntz""",
)
FCT_PRODUCT_SALES = TableSpec(
    "dds/fct_product_sales",
    """order_sk bigint, product_sk bigint, order_key string, product_id string, product_version int, count int,
       price decimal(19,5), total_sum decimal(19,5), bonus_payment decimal(19,5), bonus_grant decimal(19,5),
       order_month date""",
    key=("order_sk", "product_sk"),
    partition_by=("order_month",),
    reject_key=("event_id",),
    reject_schema="""event_id bigint, position int, reason string, order_key string, product_id string,
        event_ts timestamp_ntz, event_value string""",
)

STAR_TABLES = {
    "dm_users": DM_USERS,
    "dm_restaurants": DM_RESTAURANTS,
    "dm_timestamps": DM_TIMESTAMPS,
    "dm_products": DM_PRODUCTS,
    "dm_orders": DM_ORDERS,
    "fct_product_sales": FCT_PRODUCT_SALES,
}
