"""Bonus ranks earned by spending, and ranks in effect at payment time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnull, lit, when

from tillhouse.functions.json_text import json_integer, with_json_object
from tillhouse.functions.money import TOTAL_TYPE, percent_of, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.sequences import Sequences, lead_value
from tillhouse.operators.time_joins import as_of_join
from tillhouse.plans.dimensional.rules import filter_closed

CASH_PAID_EXPR = "total_sum - bonus_payment"


def assign_ranks_by_spending(
    accounts: DataFrame, ranks: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each account's highest rank by closed-order spending, and the amount needed to reach the next."""
    thresholds = ranks.selectExpr(
        "min_payment_threshold AS threshold", "id", "name", "0 AS _all"
    ).dropna(subset="threshold")
    rank_ranges = (
        Sequences.of(thresholds, ["_all"], ["threshold", "id"])
        .scan(next=lead_value("threshold"))
        .rows
    )
    sales_by_user = filter_closed(sales).groupBy(col("user_id").alias("order_user_id"))
    account_totals = lookup_join(
        accounts,
        sales_by_user.agg(total(expr(CASH_PAID_EXPR)).alias("paid_sum")),
        ["order_user_id"],
    )
    account_totals = account_totals.fillna({"paid_sum": 0}).withColumn("_all", lit(0))
    next_threshold = when(
        isnull("rung"), thresholds.agg(F.min("threshold")).scalar()
    ).otherwise(col("rung.next"))
    return as_of_join(
        account_totals,
        rank_ranges,
        ["_all"],
        "paid_sum",
        "threshold",
        ["threshold", "id"],
        "rung",
    ).select(
        col("id").alias("bonus_user_id"),
        "order_user_id",
        "paid_sum",
        col("rung.id").alias("rank_id"),
        col("rung.name").alias("rank_name"),
        (next_threshold - col("paid_sum")).cast(TOTAL_TYPE).alias("to_next_rank"),
    )


def extract_rank_awards(events: DataFrame) -> DataFrame:
    """Extract the account, awarded rank and timestamp from rank change events."""
    rank_changes = events.where("event_type = 'rank_change' AND event_ts IS NOT NULL")
    return (
        with_json_object(
            rank_changes, "payload", "event_value", "user_id variant, rank_id variant"
        )
        .select(
            "id",
            "event_ts",
            json_integer(col("payload.user_id")).alias("bonus_user_id"),
            json_integer(col("payload.rank_id")).alias("rank_id"),
        )
        .dropna()
    )


def aggregate_grants_by_rank(
    deduplicated_lines: DataFrame, awards: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Aggregate bonuses granted and bonuses due at the rank's percentage, by month and rank at payment time."""
    lines = deduplicated_lines.selectExpr(
        "bonus_user_id",
        "event_ts",
        "event_id",
        f"{CASH_PAID_EXPR} AS paid",
        "bonus_grant",
    )
    lines_with_rank = as_of_join(
        lines,
        awards,
        ["bonus_user_id"],
        "event_ts",
        "event_ts",
        ["event_ts", "id"],
        "award",
    )
    monthly_totals = lines_with_rank.groupBy(
        truncate_to_month("event_ts").alias("month"),
        col("award.rank_id").alias("rank_id"),
    ).agg(
        expr("count(1) AS line_count"),
        count_distinct("bonus_user_id").alias("accounts"),
        total("paid").alias("paid_sum"),
        total("bonus_grant").alias("granted_sum"),
    )
    rank_lookup = ranks.selectExpr(
        "id AS rank_id", "name AS rank_name", "bonus_percent"
    )
    return monthly_totals.join(rank_lookup, "rank_id", "left").select(
        "month",
        "rank_id",
        "rank_name",
        "line_count",
        "accounts",
        "paid_sum",
        "granted_sum",
        percent_of(col("paid_sum"), col("bonus_percent")).alias("due_sum"),
    )
