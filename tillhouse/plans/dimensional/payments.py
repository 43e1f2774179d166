"""Parse payment lines from the JSON payloads of the bonus system's transaction events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.json_text import (
    evaluate_once,
    json_amount,
    json_integer,
    json_quantity,
    with_json_object,
)
from tillhouse.operators.dedupe import keep_first
from tillhouse.session import repartition_if_small
from tillhouse.sources.cursors import INITIAL_ID

TRANSACTION_EVENT_TYPE = "bonus_transaction"

# Measures use the variant type because producers send them as either numbers or strings.
TRANSACTION_PAYLOAD_SCHEMA = """
    user_id variant, order_id string,
    product_payments array<struct<
        product_id string, quantity variant, price variant, product_cost variant,
        bonus_payment variant, bonus_grant variant
    >>
"""

MEASURES = ["count", "price", "total_sum", "bonus_payment", "bonus_grant"]
LINE_ORDER = ["event_id", "position"]


def transactions(events: DataFrame) -> DataFrame:
    """Return the transaction events that are valid for staging."""
    valid_events = events.where(
        f"id > {INITIAL_ID} AND event_ts IS NOT NULL AND event_value IS NOT NULL"
    )
    return valid_events.where(col("event_type") == TRANSACTION_EVENT_TYPE)


def parse_payment_items(events: DataFrame) -> DataFrame:
    """Explode transaction `events` into payment items. An event with no items yields one row with a null `position`.

    `well_formed` is true if the payload is a JSON object. `readable` is true if the item is an
    object whose measures are all numbers, numeric strings or missing. Missing measures default to 0.
    """
    items = (
        with_json_object(
            repartition_if_small(events),
            "payload",
            "event_value",
            TRANSACTION_PAYLOAD_SCHEMA,
        )
        .withColumn("bonus_user_id", json_integer(col("payload.user_id")))
        .selectExpr(
            "id AS event_id",
            "event_ts",
            "payload IS NOT NULL AS well_formed",
            "payload.order_id AS order_key",
            "bonus_user_id",
            "posexplode_outer(payload.product_payments) AS (position, item)",
        )
    )
    measures = evaluate_once(
        count=json_quantity(col("item.quantity")),
        price=json_amount(col("item.price")),
        total_sum=json_amount(col("item.product_cost")),
        bonus_payment=json_amount(col("item.bonus_payment")),
        bonus_grant=json_amount(col("item.bonus_grant")),
    )
    flagged_items = items.selectExpr(
        "*",
        "coalesce(item.product_id, '') AS product_id",
        "item IS NOT NULL AS readable",
    )
    readable_expr = " AND ".join(
        ["readable", *[f"`{measure}` IS NOT NULL" for measure in MEASURES]]
    )
    return (
        flagged_items.select("*", measures)
        .withColumn("readable", expr(readable_expr))
        .drop("item")
    )


def find_malformed_items(items: DataFrame) -> DataFrame:
    """Return the `parse_payment_items` rows that failed to parse, with a `reason`. Foreign keys are not checked."""
    malformed = items.where(
        "NOT well_formed OR (position IS NOT NULL AND NOT readable)"
    )
    return malformed.withColumn(
        "reason", expr("if(well_formed, 'bad_item', 'malformed')")
    )


def extract_payment_lines(events: DataFrame) -> DataFrame:
    """Extract all parseable payment items from an event log, including duplicate products and resent events."""
    valid_items = parse_payment_items(transactions(events)).where("readable")
    return valid_items.select(
        *LINE_ORDER, "event_ts", "order_key", "bonus_user_id", "product_id", *MEASURES
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by order and product, keeping the first. Later lines are dropped, not summed."""
    return keep_first(
        lines.where("order_key IS NOT NULL"), ["order_key", "product_id"], LINE_ORDER
    )
