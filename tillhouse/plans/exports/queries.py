"""Entry points that run the export jobs on a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.open_json import count_paths
from tillhouse.plans.exports.lines import (
    canonicalize_lines,
    conform_orders,
    find_snapshot_differences,
)
from tillhouse.session import repartition_if_small
from tillhouse.sources.folder import Sources


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Parse exported orders into typed rows, reporting the first validation failure of each invalid line."""
    return conform_orders(Sources(spark, folder).doc_export)


def normalize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Convert exported documents of any schema to canonical JSON, so equal documents serialize identically."""
    return canonicalize_lines(Sources(spark, folder).doc_export)


def json_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile field paths and JSON types per exported collection to detect schema drift before it breaks a load."""
    return count_paths(
        repartition_if_small(Sources(spark, folder).doc_export),
        "collection_name",
        "json_text",
    )


def source_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the export with the restaurant and user feeds to find deletes and updates that polling missed."""
    sources = Sources(spark, folder)
    feeds = {"restaurants": sources.restaurant_docs, "users": sources.user_docs}
    return find_snapshot_differences(sources.doc_export, feeds)
