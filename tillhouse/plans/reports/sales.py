"""Sales reports on a stored or derived star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr, to_date

from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.dedupe import top_n_per_key
from tillhouse.operators.lookups import lookup_join
from tillhouse.plans.dimensional.rules import filter_closed
from tillhouse.plans.dimensional.star import Star
from tillhouse.session import materialize
from tillhouse.storage.table import TableSpec, WriteResult
from tillhouse.storage.warehouse import Warehouse

WIDE_SALES = TableSpec(
    "cdm/wide_sales",
    """order_key string, product_id string, order_date date, order_status string, restaurant_id string,
       restaurant_name string, user_id string, user_login string, product_name string, count int,
       total_sum decimal(19,5), bonus_payment decimal(19,5), bonus_grant decimal(19,5)""",
    key=("order_key", "product_id"),
)

RESTAURANT_MONTH_KEY = ["restaurant_id", "month"]


def publish_wide_sales(warehouse: Warehouse, star: Star) -> WriteResult:
    """Overwrite the dashboard table with sales facts joined to their product, restaurant and user dimensions."""
    sales_df = _with_product_names(star.versioned_sales, star)
    restaurants_df = star.restaurants.selectExpr(
        "restaurant_id", "version AS restaurant_version", "restaurant_name"
    )
    sales_df = lookup_join(
        sales_df, restaurants_df, ["restaurant_id", "restaurant_version"], "inner"
    )
    sales_df = lookup_join(
        sales_df, star.users.select("user_id", "user_login"), ["user_id"], "inner"
    )
    return warehouse.table(WIDE_SALES).overwrite(
        sales_df.withColumn("order_date", to_date("order_ts"))
    )


def rank_best_sellers(star: Star, places: int = 5) -> DataFrame:
    """Return the top `places` products by settled revenue per restaurant and month, with their revenue share."""
    product_sales_df = materialize(
        filter_closed(star.versioned_sales)
        .groupBy(
            "restaurant_id", truncate_to_month("order_ts").alias("month"), "product_id"
        )
        .agg(
            F.max("product_version").alias("product_version"),
            F.sum("count").alias("units"),
            total("total_sum").alias("revenue"),
        )
    )
    month_totals_df = product_sales_df.groupBy(*RESTAURANT_MONTH_KEY).agg(
        total("revenue").alias("month_revenue")
    )
    ranked_df = top_n_per_key(
        product_sales_df, RESTAURANT_MONTH_KEY, [desc("revenue"), "product_id"], places
    ).join(month_totals_df, RESTAURANT_MONTH_KEY)
    return _with_product_names(ranked_df, star).selectExpr(
        *RESTAURANT_MONTH_KEY,
        "place",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "try_divide(double(revenue), double(month_revenue)) AS revenue_share",
    )


def summarize_cancellations(star: Star) -> DataFrame:
    """Aggregate cancelled orders and their paid but unsettled amounts per restaurant and month."""
    month = truncate_to_month("order_ts").alias("month")
    cancelled_payments_df = (
        star.sales.where("order_status = 'CANCELLED'")
        .groupBy("restaurant_id", month)
        .agg(
            count_distinct("order_key").alias("cancelled_paid_count"),
            total("total_sum").alias("cancelled_total_sum"),
            total("bonus_payment").alias("cancelled_bonus_payment"),
        )
    )
    counts_df = star.orders.groupBy("restaurant_id", month).agg(
        expr("count(1) AS orders_count"),
        expr("count_if(order_status = 'CANCELLED') AS cancelled_count"),
    )
    rates_df = counts_df.withColumn(
        "cancellation_rate", expr("cancelled_count / orders_count")
    )
    return rates_df.join(cancelled_payments_df, RESTAURANT_MONTH_KEY, "left").fillna(0)


def _with_product_names(df: DataFrame, star: Star) -> DataFrame:
    names_df = star.products.selectExpr(
        "product_id", "version AS product_version", "product_name"
    )
    return lookup_join(df, names_df, ["product_id", "product_version"], "inner")
