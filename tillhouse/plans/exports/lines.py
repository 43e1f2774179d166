"""Transformations on export lines, which have the columns `line_id`, `collection_name` and `json_text`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, unhex

from tillhouse.functions.json_text import json_amount, with_json_object
from tillhouse.functions.open_json import canonicalize_document
from tillhouse.operators.constraints import first_failed_check, raise_on_rejects
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.lookups import lookup_join
from tillhouse.session import materialize, repartition_if_small
from tillhouse.sources.exports import WRAPPED_ID, WRAPPED_TIME, unwrap_id, unwrap_time
from tillhouse.sources.polls import get_current_states

EXPORTED_ORDER_SCHEMA = f"""
    _id {WRAPPED_ID}, update_ts {WRAPPED_TIME}, restaurant struct<id {WRAPPED_ID}>, user struct<id {WRAPPED_ID}>,
    cost variant, final_status string
"""

# Maps each `problem` code to the column whose null value triggers it. Checks run in this order.
REQUIRED_COLUMNS = {
    "bad_id": "order_key",
    "bad_update_ts": "update_ts",
    "no_restaurant": "restaurant_id",
    "no_user": "user_id",
    "bad_cost": "cost",
}


def conform_orders(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse exported orders into typed rows.

    An invalid line keeps only its `line_id` and first `problem`, or raises an error if `strict` is set.
    """
    columns = {
        "order_key": unwrap_id(col("doc._id")),
        "update_ts": unwrap_time(col("doc.update_ts")),
        "restaurant_id": unwrap_id(col("doc.restaurant.id")),
        "user_id": unwrap_id(col("doc.user.id")),
        "cost": json_amount(col("doc.cost")),
        "final_status": expr("coalesce(doc.final_status, '')"),
    }
    null_checks = {
        problem: f"{column} IS NULL" for problem, column in REQUIRED_COLUMNS.items()
    }
    validated = (
        with_json_object(
            lines.where("collection_name = 'orders'"),
            "doc",
            "json_text",
            EXPORTED_ORDER_SCHEMA,
        )
        .withColumns(columns)
        .withColumn(
            "problem", first_failed_check(malformed="doc IS NULL", **null_checks)
        )
    )
    if strict:
        raise_on_rejects(
            validated.where("problem IS NOT NULL"), "exported orders", "problem"
        )
    output_exprs = [f"if(problem IS NULL, {name}, NULL) AS {name}" for name in columns]
    return validated.selectExpr("line_id", "problem", *output_exprs)


def canonicalize_lines(lines: DataFrame) -> DataFrame:
    """Canonicalize each line that holds a JSON object.

    `first_line_id` identifies the first line in the same collection with identical canonical JSON.
    """
    canonicalized = repartition_if_small(lines).select(
        "line_id", "collection_name", canonicalize_document("json_text").alias("doc")
    )
    digest = unhex(sha2("doc.canonical_json", 256)).alias("digest")
    documents = materialize(
        canonicalized.select("line_id", "collection_name", "doc.*", digest)
    ).where("digest IS NOT NULL")
    content_key = ["collection_name", "digest"]
    first_occurrences = documents.groupBy(content_key).agg(
        F.min("line_id").alias("first"), expr("count(1) AS copies")
    )
    return lookup_join(
        documents, first_occurrences.where("copies > 1"), content_key
    ).selectExpr(
        "line_id",
        "collection_name",
        "object_id",
        "canonical_json",
        "coalesce(first, line_id) AS first_line_id",
    )


def find_snapshot_differences(
    lines: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Return documents missing from the export or their collection's feed, or whose `name` or `update_ts` differs."""
    document_key = ["collection_name", "object_id"]
    schema = f"_id {WRAPPED_ID}, update_ts {WRAPPED_TIME}, name string"
    parsed = with_json_object(
        lines.where(col("collection_name").isin(*feeds)), "doc", "json_text", schema
    ).select(
        "collection_name",
        unwrap_id(col("doc._id")).alias("object_id"),
        "line_id",
        col("doc.name").alias("export_name"),
        unwrap_time(col("doc.update_ts")).alias("export_update_ts"),
    )
    export_states = keep_last(
        parsed.where("object_id IS NOT NULL"), document_key, ["line_id"]
    )
    feed_states = [
        get_current_states(docs)
        .selectExpr(
            "_id AS object_id",
            "polled_ts",
            "name AS feed_name",
            "update_ts AS feed_update_ts",
        )
        .withColumn("collection_name", lit(collection))
        for collection, docs in feeds.items()
    ]
    difference = first_failed_check(
        only_feed="line_id IS NULL",
        only_export="polled_ts IS NULL",
        changed="NOT (feed_name <=> export_name AND feed_update_ts <=> export_update_ts)",
    )
    return (
        reduce(DataFrame.unionByName, feed_states)
        .join(export_states, document_key, "full")
        .select(
            *document_key,
            difference.alias("difference"),
            "feed_name",
            "export_name",
            "feed_update_ts",
            "export_update_ts",
        )
        .where("difference IS NOT NULL")
    )
