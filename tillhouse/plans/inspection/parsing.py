"""Inspect how the loads filter and parse the documents and payloads in a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions import times
from tillhouse.functions.json_text import with_json_object
from tillhouse.plans.dimensional import rules
from tillhouse.plans.dimensional.payments import (
    MEASURES,
    first_lines,
    parse_payment_items,
    extract_payment_lines,
    transactions,
)
from tillhouse.plans.exports.lines import conform_orders
from tillhouse.plans.staging.documents import to_envelopes
from tillhouse.sources.exports import WRAPPED_ID, unwrap_id
from tillhouse.sources.folder import Sources
from tillhouse.sources.polls import get_current_states


def json_canonicalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's current state, serialized as JSON for staging."""
    return to_envelopes(get_current_states(Sources(spark, folder).user_docs)).select(
        "object_id", "object_value"
    )


def json_extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ID, login and name from each well-formed exported user, defaulting missing values to ''."""
    lines = Sources(spark, folder).doc_export.where("collection_name = 'users'")
    users = with_json_object(
        lines, "doc", "json_text", f"_id {WRAPPED_ID}, login string, name string"
    )
    fields = [unwrap_id(col("doc._id")).alias("user_id"), "doc.login", "doc.name"]
    return users.where("doc IS NOT NULL").select("line_id", *fields).fillna("")


def json_required_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported orders rejected for a missing restaurant or user ID."""
    validated = conform_orders(Sources(spark, folder).doc_export)
    return validated.where("problem IN ('no_restaurant', 'no_user')").select(
        "line_id", "problem"
    )


def filter_final_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order states with a terminal status."""
    finished_docs = rules.filter_finished(Sources(spark, folder).order_docs)
    return rules.extract_order_states(finished_docs).select(
        "order_key", "polled_ts", "order_status"
    )


def filter_dated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order states with a non-empty date, whether or not it can be parsed."""
    dated_docs = rules.filter_dated(Sources(spark, folder).order_docs)
    return rules.extract_order_states(dated_docs).select(
        "order_key", "polled_ts", "date_text"
    )


def parse_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct order date string with its parsed timestamp, or null if parsing fails."""
    date_strings = (
        Sources(spark, folder).order_docs.selectExpr("date AS date_text").distinct()
    )
    return date_strings.withColumn("order_ts", times.parse_timestamp_ntz("date_text"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and time parts that settlement would use for each finished order state."""
    finished_orders = rules.finished_orders(Sources(spark, folder).order_docs).select(
        "order_key", "polled_ts", "order_ts"
    )
    return finished_orders.withColumns(times.calendar_parts(col("order_ts")))


def coerce_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed measures of each payment item. A null shows which measure makes the item invalid."""
    items = parse_payment_items(transactions(Sources(spark, folder).outbox))
    return items.where("position IS NOT NULL").select(
        "event_id", "position", "product_id", *MEASURES, "readable"
    )


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate payment lines across repeated products and resent events, keeping the first occurrence."""
    return first_lines(extract_payment_lines(Sources(spark, folder).outbox))
