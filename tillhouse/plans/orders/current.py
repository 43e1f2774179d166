"""The latest polled state of each order, and reports derived from it alone."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    least,
    sequence,
    to_date,
    try_divide,
)

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.times import seconds_between
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.plans.dimensional.rules import filter_closed, extract_order_states

# Maps each milestone column to the order status whose first occurrence it records.
MILESTONES = {
    "opened_ts": "OPEN",
    "cooking_ts": "COOKING",
    "delivering_ts": "DELIVERING",
    "closed_ts": "CLOSED",
    "cancelled_ts": "CANCELLED",
}


def current_orders(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the latest `extract_order_states` row for each order. `extra_exprs` are evaluated before the shuffle."""
    return keep_last(
        extract_order_states(docs, "cost", *extra_exprs), ["order_key"], ["polled_ts"]
    )


def get_closed_orders(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Return the currently closed orders that have no nulls in `required_cols`."""
    return filter_closed(current_orders(docs)).dropna(subset=list(required_cols))


def compute_milestones(docs: DataFrame) -> DataFrame:
    """Compute when each order first reached each status, and the time from opening to its first terminal status."""
    milestone_exprs = [
        f"array_min(filter(statuses, step -> step.status = '{status}').status_ts) AS {column}"
        for column, status in MILESTONES.items()
    ]
    duration = seconds_between(col("opened_ts"), least("closed_ts", "cancelled_ts"))
    orders = current_orders(docs, *milestone_exprs).withColumnRenamed(
        "order_status", "final_status"
    )
    return orders.select(
        "order_key",
        "restaurant_id",
        "final_status",
        *MILESTONES,
        duration.alias("seconds_to_finish"),
    )


def daily_revenue(docs: DataFrame) -> DataFrame:
    """Aggregate the count and revenue of closed orders per restaurant and day, omitting days without any."""
    orders = get_closed_orders(docs, "restaurant_id", "order_ts")
    by_day = orders.groupBy("restaurant_id", to_date("order_ts").alias("order_date"))
    return by_day.agg(expr("count(1) AS orders_count"), total("cost").alias("revenue"))


def compute_revenue_trend(daily_df: DataFrame) -> DataFrame:
    """Fill date gaps in `daily_revenue` output and add rolling 7-day revenue and week-over-week growth.

    Each row also generates the missing dates up to the next row, so all windows share one shuffle.
    """
    window = Window.partitionBy("restaurant_id").orderBy("order_date")
    gap_filled = (
        daily_df.withColumn(
            "until", coalesce(lead("order_date").over(window) - 1, "order_date")
        )
        .withColumn("day", explode(sequence("order_date", "until")))
        .selectExpr(
            "restaurant_id",
            "day AS order_date",
            "if(day = order_date, orders_count, 0) AS orders_count",
            "if(day = order_date, revenue, 0) AS revenue",
        )
    )
    rolling_df = gap_filled.withColumn(
        "revenue_7d", F.sum("revenue").over(window.rowsBetween(-6, 0)).cast(TOTAL_TYPE)
    )
    revenue_7d = col("revenue_7d").cast("double")
    return rolling_df.withColumn(
        "growth", try_divide(revenue_7d, lag(revenue_7d, 7).over(window)) - 1
    )


def find_products_ordered_together(
    docs: DataFrame,
    min_baskets: int = 5,
    min_support: Decimal = Decimal("0.02"),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more products in each restaurant's closed orders."""
    baskets = filter_closed(current_orders(docs, "order_items.id AS items")).where(
        "restaurant_id IS NOT NULL"
    )
    itemsets = find_frequent_itemsets(
        baskets, "restaurant_id", min_baskets, min_support, max_size
    ).where("size(items) > 1")
    return itemsets.selectExpr(
        "restaurant_id", "array_join(items, ',') AS product_ids", "baskets", "support"
    )
