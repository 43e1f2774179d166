"""Monthly statements, payouts and outlier detection on the settlement mart.

The mart has one row per restaurant and day, so the size of a per-restaurant window partition is
bounded by the number of days, regardless of order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from tillhouse.functions.money import PAYOUT_TYPE, TOTAL_TYPE
from tillhouse.functions.times import truncate_to_month

STATEMENT_MEASURES = [
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
]


def cube_by_restaurant_and_month(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate at each `level`: 'restaurant_month', 'restaurant', 'month' and 'all'."""
    level = lit(["restaurant_month", "restaurant", "month", "all"])[
        grouping_id().cast("int")
    ]
    cube_df = df.cube("restaurant_id", "month").agg(*measures, level.alias("level"))
    return cube_df.select("level", *cube_df.columns[:-1])


def build_monthly_statements(mart_df: DataFrame) -> DataFrame:
    """Aggregate the mart by restaurant and month, with subtotals and a grand total."""
    daily_df = mart_df.withColumn("month", truncate_to_month("settlement_date"))
    return cube_by_restaurant_and_month(
        daily_df, *[F.sum(name).alias(name) for name in STATEMENT_MEASURES]
    )


def compute_payouts(mart_df: DataFrame) -> DataFrame:
    """Compute daily payouts, carrying negative rewards forward as debt.

    A restaurant's cumulative payout is the running maximum of its cumulative rewards, floored at zero.
    Its debt is the cumulative payout minus the cumulative rewards.
    """
    date_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        mart_df.selectExpr(
            "restaurant_id", "settlement_date", "restaurant_reward_sum AS reward"
        )
        .withColumn(
            "earned", F.sum("reward").over(cumulative_window).cast("decimal(37,7)")
        )
        .withColumn("paid", greatest(F.max("earned").over(cumulative_window), lit(0)))
        .withColumn("debt_after", expr("paid - earned").cast(PAYOUT_TYPE))
        .select(
            "restaurant_id",
            "settlement_date",
            "reward",
            lag("debt_after", 1, 0).over(date_window).alias("debt_before"),
            (col("paid") - lag("paid", 1, 0).over(date_window))
            .cast(PAYOUT_TYPE)
            .alias("payout"),
            "debt_after",
        )
    )


def find_outlier_days(
    mart_df: DataFrame, min_days: int = 14, mad_threshold: int = 5
) -> DataFrame:
    """Find days whose total is more than `mad_threshold` median absolute deviations from the restaurant's median."""
    window = Window.partitionBy("restaurant_id")

    def with_median(df: DataFrame, output_col: str, input_col: str) -> DataFrame:
        # Spark's percentile functions convert to double; selecting the middle row preserves decimal precision.
        is_median = row_number().over(window.orderBy(input_col)) == expr(
            "(days + 1) DIV 2"
        )
        return df.withColumn(output_col, when(is_median, col(input_col))).withColumn(
            output_col, F.max(output_col).over(window)
        )

    return (
        mart_df.select("restaurant_id", "settlement_date", "orders_total_sum")
        .withColumn("days", count("settlement_date").over(window))
        .where(col("days") >= min_days)
        .transform(with_median, "median_total", "orders_total_sum")
        .withColumn(
            "deviation", expr("abs(orders_total_sum - median_total)").cast(TOTAL_TYPE)
        )
        .transform(with_median, "median_deviation", "deviation")
        .where(
            f"median_deviation > 0 AND deviation > {mad_threshold} * median_deviation"
        )
        .drop("days", "deviation")
    )
