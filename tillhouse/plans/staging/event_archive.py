"""Compact the small batches from frequent event loads into a table partitioned by event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from tillhouse.operators.merge import upsert
from tillhouse.sources import schemas
from tillhouse.sources.feeds import LoadReport, TableFeed
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

EVENTS_BY_DAY = TableSpec(
    "stg/bonus_events_by_day",
    f"{schemas.OUTBOX_SCHEMA}, event_date date",
    key=("id",),
    partition_by=("event_date",),
)


def compact_events(warehouse: Warehouse, source_spec: TableSpec) -> LoadReport:
    """Compact the batches written since the last compaction in a single commit.

    Late-arriving events go to their event date's partition, and events without a timestamp to the null
    partition. The rebalance hint yields one file for a small partition and splits a large one across tasks.
    """
    archive = warehouse.table(EVENTS_BY_DAY)
    batch = TableFeed(warehouse.table(source_spec), view=_with_event_date).after(
        archive.cursors
    )
    if not batch.count:
        return LoadReport()
    rebalanced_df = batch.rows.hint("rebalance", "event_date")
    return batch.report(
        archive.upsert(
            rebalanced_df.sortWithinPartitions("event_date", "id"), batch.cursors
        )
    )


def read_all_events(warehouse: Warehouse, source_spec: TableSpec) -> DataFrame:
    """Return the compacted events merged with those pending compaction, with one row per event id."""
    archive = warehouse.table(EVENTS_BY_DAY)
    pending_batch = TableFeed(
        warehouse.table(source_spec), view=_with_event_date
    ).after(archive.cursors)
    return upsert(archive.read(), pending_batch.rows, ["id"])


def build_day_manifest(archive_df: DataFrame) -> DataFrame:
    """Summarize each date partition of the compacted table for reconciliation against the source."""
    return archive_df.groupBy("event_date").agg(
        expr("count(1) AS events"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        expr("coalesce(sum(octet_length(event_value)), 0) AS payload_bytes"),
    )


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", to_date("event_ts"))
