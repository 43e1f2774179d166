"""Bonus accounts: their ledger and their links to the order system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.json_text import json_amount, json_integer, with_json_object
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.operators.sequences import Sequences, sum_before


def build_ledger_entries(deduplicated_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Return each event's balance change (`delta`): bonuses granted minus bonuses spent, or a manual adjustment.

    `deduplicated_lines` are the payment lines with resent ones already removed.
    """
    payments = deduplicated_lines.groupBy("event_id", "bonus_user_id", "event_ts").agg(
        total(expr("bonus_grant - bonus_payment")).alias("delta")
    )
    adjustment_events = events.where(
        "event_type = 'bonus_adjustment' AND event_ts IS NOT NULL"
    )
    adjustments = with_json_object(
        adjustment_events, "payload", "event_value", "user_id variant, amount variant"
    ).select(
        col("id").alias("event_id"),
        json_integer(col("payload.user_id")).alias("bonus_user_id"),
        "event_ts",
        json_amount(col("payload.amount")).cast(TOTAL_TYPE).alias("delta"),
    )
    return payments.unionByName(adjustments).where(
        "bonus_user_id IS NOT NULL AND delta IS NOT NULL"
    )


def compute_running_balances(entries: DataFrame) -> DataFrame:
    """Add the account's running `balance` after each ledger entry."""
    opening_balances = Sequences.of(
        entries, ["bonus_user_id"], ["event_ts", "event_id"]
    ).scan(balance=sum_before("delta"))
    return opening_balances.rows.withColumn(
        "balance", expr("coalesce(balance, 0) + delta").cast(TOTAL_TYPE)
    )


def compute_account_coverage(accounts: DataFrame, user_docs: DataFrame) -> DataFrame:
    """Return the bonus account count and `link_status` for every user id in either system."""
    account_links = accounts.where("order_user_id IS NOT NULL").selectExpr(
        "order_user_id AS user_id", "id", "false AS known"
    )
    users = user_docs.selectExpr(
        "_id AS user_id", "bigint(NULL) AS id", "true AS known"
    )
    status_expr = """CASE WHEN NOT bool_or(known) THEN 'no_user' WHEN count(id) = 0 THEN 'no_account'
                     WHEN count(id) = 1 THEN 'linked' ELSE 'several_accounts' END"""
    grouped_by_user = account_links.unionByName(users).groupBy("user_id")
    return grouped_by_user.agg(
        count("id").alias("accounts"),
        F.min("id").alias("first_account_id"),
        expr(status_expr).alias("link_status"),
    )
