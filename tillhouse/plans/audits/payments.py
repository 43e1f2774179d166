"""Audits that reconcile payment lines against orders, menus, each other and the settlement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    to_date,
    to_json,
    unhex,
)

from tillhouse.functions.money import TOTAL_TYPE, reward, total
from tillhouse.operators.constraints import first_failed_check
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.time_joins import as_of_join
from tillhouse.plans.dimensional.payments import MEASURES, first_lines
from tillhouse.plans.dimensional.rules import ITEM_ORDER, filter_finished
from tillhouse.session import materialize


def find_order_discrepancies(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders that differ between the order and bonus systems, with the discrepancy type in `finding`."""
    paid_totals = (
        first_lines(lines)
        .groupBy("order_key")
        .agg(total("total_sum").alias("paid_total"))
    )
    is_closed = "order_status <=> 'CLOSED'"
    finding = first_failed_check(
        no_order="polled_ts IS NULL",
        unpaid=f"{is_closed} AND paid_total IS NULL",
        not_closed=f"NOT {is_closed} AND paid_total IS NOT NULL",
        amount_differs=f"{is_closed} AND NOT cost <=> paid_total",
    )
    return (
        orders.join(paid_totals, "order_key", "full")
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
        .select(
            "order_key",
            "finding",
            "restaurant_id",
            "order_status",
            "cost",
            "paid_total",
        )
        .withColumnsRenamed({"order_status": "final_status", "cost": "order_cost"})
    )


def compute_control_totals(
    lines: DataFrame, orders: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Sum all payment lines by event date and `outcome`: either settled or the reason for exclusion.

    `lines` is read twice, so pass it materialized.
    """
    sale_key = ["order_key", "product_id"]
    occurrences = lines.groupBy(*sale_key).agg(
        expr("min(struct(event_id, position)) AS first"), expr("count(1) AS times")
    )
    lines = lookup_join(lines, occurrences.where("times > 1"), sale_key)
    lines = lookup_join(
        lines, orders.select("order_key", "order_status"), ["order_key"]
    )
    lines = lookup_join(
        lines, product_ids.selectExpr("product_id", "true AS known"), ["product_id"]
    )
    unsettled_reason = first_failed_check(
        unknown_order="order_status IS NULL",
        unknown_product="known IS NULL",
        repeat="first < struct(event_id, position)",
        cancelled="order_status = 'CANCELLED'",
    )
    outcome = coalesce(unsettled_reason, lit("settled"))
    return lines.groupBy(
        to_date("event_ts").alias("event_date"), outcome.alias("outcome")
    ).agg(
        expr("count(1) AS line_count"),
        total("total_sum").alias("total_sum"),
        total("bonus_payment").alias("bonus_payment"),
    )


def find_repeat_transactions(lines: DataFrame) -> DataFrame:
    """Return each event after an order's first, comparing its lines and total with those of the first event."""
    # collect_list is bounded by the size of a single payload, and only the hash is passed downstream.
    content_hash = sha2(
        to_json(sort_array(collect_list(struct("product_id", *MEASURES)))), 256
    )
    events = lines.where("order_key IS NOT NULL").groupBy("event_id", "order_key")
    events = materialize(
        events.agg(
            unhex(content_hash).alias("content"), total("total_sum").alias("total")
        )
    )
    first_events = events.groupBy("order_key").agg(
        expr("min(struct(event_id, content, total)) AS first"),
        expr("count(1) AS times"),
    )
    return (
        lookup_join(events, first_events.where("times > 1"), ["order_key"], "inner")
        .where("event_id > first.event_id")
        .selectExpr(
            "event_id",
            "order_key",
            "first.event_id AS first_event_id",
            "content = first.content AS same_lines",
            f"CAST(total - first.total AS {TOTAL_TYPE}) AS total_difference",
        )
    )


def find_mispriced_lines(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Return payment lines whose price differs from the menu price as of the payment time."""
    priced_items = menu_items.where("product_price IS NOT NULL")
    price_key = ["product_id", "update_ts"]
    price_history = keep_last(priced_items, price_key, ITEM_ORDER).select(
        *price_key, "product_price"
    )
    charges = lines.select(
        "event_id", "position", "event_ts", "order_key", "product_id", "count", "price"
    )
    return (
        as_of_join(
            charges,
            price_history,
            ["product_id"],
            "event_ts",
            "update_ts",
            ["update_ts"],
            "menu",
        )
        .where("price <> menu.product_price")
        .selectExpr(
            "event_id",
            "position",
            "order_key",
            "product_id",
            "price AS charged_price",
            "menu.product_price AS menu_price",
            "(price - menu.product_price) * count AS overcharge",
        )
    )


def find_final_status_changes(
    sales: DataFrame, orders: DataFrame, order_docs: DataFrame
) -> DataFrame:
    """Return orders whose final status is stale in the insert-only dimension, with the payout correction."""
    latest_statuses = keep_last(
        filter_finished(order_docs), ["_id"], ["polled_ts"]
    ).selectExpr("_id AS order_key", "final_status")
    rewards = sales.groupBy("order_key").agg(
        reward(total("total_sum"), total("bonus_payment")).alias("reward")
    )
    return (
        orders.join(latest_statuses, "order_key")
        .where("final_status <> order_status")
        .join(rewards, "order_key", "left")
        .fillna({"reward": 0})
        .selectExpr(
            "order_key",
            "restaurant_id",
            "to_date(order_ts) AS settlement_date",
            "order_status AS loaded_status",
            "final_status AS current_status",
            "if(final_status = 'CLOSED', reward, -reward) AS reward_correction",
        )
    )
