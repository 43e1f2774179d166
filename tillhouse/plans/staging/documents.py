"""Staging loads for the order system, storing the latest version of each document in full as JSON text.

A row's `id` is stable across updates. `last_run` is the run that last wrote it. `polled_ts` is set if
the version came from a poll, and `line_count` if it came from an export.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit

from tillhouse.functions.json_text import (
    to_document_json,
    parse_document,
    with_json_object,
)
from tillhouse.functions.open_json import canonicalize_document
from tillhouse.operators.constraints import first_failed_check, split_rejects
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.merge import assign_ids
from tillhouse.plans.privacy.scrubbing import Scrubber
from tillhouse.session import (
    materialize_with_count,
    repartition_if_small,
    run_concurrently,
)
from tillhouse.sources.exports import (
    WRAPPED_ID,
    WRAPPED_TIME,
    read_lines,
    unwrap_id,
    unwrap_time,
)
from tillhouse.sources.feeds import (
    CursorFeed,
    Feed,
    IncrementalBatch,
    LatestPollFeed,
    LoadReport,
    CachedParseFeed,
    TableFeed,
)
from tillhouse.sources.polls import loadable_changes
from tillhouse.storage.table import Table, TableSpec
from tillhouse.storage.warehouse import Warehouse


def staged_collection_spec(collection: str) -> TableSpec:
    return TableSpec(
        f"stg/documents/{collection}",
        """id bigint, object_id string, object_value string, update_ts timestamp_ntz, last_run int,
           polled_ts timestamp_ntz, line_count bigint""",
        key=("object_id",),
        reject_schema="json_text string, reason string",
    )


STG_RESTAURANTS = staged_collection_spec("restaurants")
STG_USERS = staged_collection_spec("users")
STG_ORDERS = staged_collection_spec("orders")


def to_envelopes(docs_df: DataFrame) -> DataFrame:
    """Wrap typed documents in staging envelopes: key, timestamps and the full document as JSON with sorted keys."""
    return docs_df.select(
        col("_id").alias("object_id"),
        to_document_json(docs_df.drop("polled_ts").schema).alias("object_value"),
        *[name for name in ("update_ts", "polled_ts") if name in docs_df.columns],
    )


def stage_documents(
    warehouse: Warehouse, spec: TableSpec, feed: Feed, newer_by: str | None = None
) -> LoadReport:
    """Upsert documents from a deduplicated feed, either typed or already wrapped by `to_envelopes`.

    Incoming rows overwrite staged rows. If `newer_by` names a timestamp column, they do so only when
    newer in that column, falling back to `update_ts` when the staged value is null because the row wasn't polled.
    """
    table = warehouse.table(spec)
    batch = feed.after(table.cursors)
    if not batch.count:
        table.save_cursors({})
        return LoadReport()
    keys_df, docs_df = _keys_and_envelopes(batch)
    upsert_df = Scrubber(warehouse).documents(
        _prepare_upsert_rows(table, keys_df, docs_df, newer_by, batch.count), spec
    )
    return batch.report(table.upsert(upsert_df, batch.cursors))


def stage_late_changes(
    warehouse: Warehouse, spec: TableSpec, docs_df: DataFrame
) -> LoadReport:
    """Stage late-arriving changes that a timestamp cursor missed.

    These are documents polled since the last call that are newer than their staged version.
    """
    return stage_documents(
        warehouse, spec, LatestPollFeed("late_changes", docs_df), newer_by="polled_ts"
    )


def stage_exports(
    warehouse: Warehouse, folders: Mapping[str, str]
) -> dict[str, LoadReport]:
    """Bootstrap staging from one folder of JSON Lines files per collection.

    Each document's latest line is staged unless staging already has the same or a newer version. Lines
    that are not JSON objects, or lack a valid id or update timestamp, are quarantined.
    """
    loads = [
        partial(_stage_export, warehouse, collection, folder)
        for collection, folder in folders.items()
    ]
    return dict(zip(folders, run_concurrently(warehouse.spark, *loads)))


def build_staged_feed(
    table: Table, schema: str, strict: bool = False, follow_edits: bool = True
) -> Feed:
    """Build a feed of the documents staged or updated since the last run, in the format of a polled feed.

    Only the fields in `schema` are parsed from the JSON. Documents arrive in `update_ts` order.
    Without `follow_edits` the cursor is the staging id, so each document is read only once.
    """

    def to_polled_format(staged_df: DataFrame) -> DataFrame:
        envelope_cols = [
            expr("object_id AS _id"),
            "update_ts",
            expr("update_ts AS polled_ts"),
        ]
        return staged_df.select(
            *envelope_cols,
            inline(array(parse_document("object_value", schema, strict))),
        )

    return CachedParseFeed(
        TableFeed(table) if follow_edits else CursorFeed(table.spec.name, table.read()),
        to_polled_format,
    )


def _stage_export(warehouse: Warehouse, collection: str, folder: str) -> LoadReport:
    lines_df = repartition_if_small(read_lines(warehouse.spark, folder))
    checked_df, lines_read = materialize_with_count(
        with_json_object(
            lines_df, "doc", "json_text", f"_id {WRAPPED_ID}, update_ts {WRAPPED_TIME}"
        )
        .withColumns(
            {
                "object_id": unwrap_id(col("doc._id")),
                "update_ts": unwrap_time(col("doc.update_ts")),
            }
        )
        .withColumn(
            "reason",
            first_failed_check(
                malformed="doc IS NULL",
                bad_id="object_id IS NULL",
                bad_update_ts="update_ts IS NULL",
            ),
        )
        .drop("doc")
    )
    valid_df, rejects_df = split_rejects(checked_df)
    docs_df = (
        loadable_changes(valid_df)
        .groupBy("object_id")
        .agg(
            expr("max(struct(update_ts, json_text)) AS newest"),
            expr("count(1) AS line_count"),
        )
        .withColumn(
            "object_value", canonicalize_document("newest.json_text")["canonical_json"]
        )
        .select("object_id", "object_value", "newest.update_ts", "line_count")
    )
    table = warehouse.table(staged_collection_spec(collection))
    scrubber = Scrubber(warehouse)
    new_rejects_df = scrubber.unusable_lines(
        rejects_df.select("json_text", "reason")
    ).subtract(table.rejects())
    upsert_df = scrubber.documents(
        _prepare_upsert_rows(table, docs_df.drop("object_value"), docs_df, "update_ts"),
        table.spec,
    )
    result = table.upsert(upsert_df, rejects=new_rejects_df)
    return LoadReport(lines_read, result.rows, result.rejects)


def _keys_and_envelopes(batch: IncrementalBatch) -> tuple[DataFrame, DataFrame]:
    """Return the batch's keys with timestamps, and their envelopes, which may also include other documents."""
    if batch.picked:
        docs_df = keep_last(
            to_envelopes(batch.picked.candidates()), ["object_id"], ["polled_ts"]
        )
        return batch.picked.headers.withColumnRenamed("_id", "object_id"), docs_df
    docs_df = (
        batch.rows if "object_value" in batch.rows.columns else to_envelopes(batch.rows)
    )
    return docs_df.drop("object_value"), docs_df


def _prepare_upsert_rows(
    table: Table,
    keys_df: DataFrame,
    docs_df: DataFrame,
    newer_by: str | None,
    batch_size: int = 0,
) -> DataFrame:
    """Build the rows to upsert, reusing stored ids and assigning new ones.

    Ids are assigned using only keys and timestamps, to avoid sorting the JSON payload or building it twice.
    """
    stored_df = table.read_for(keys_df, ["object_id"], batch_size)
    stored_df = stored_df.selectExpr(
        "object_id", "id", "struct(update_ts, polled_ts) AS stored"
    )
    keys_df = keys_df.join(stored_df, "object_id", "left")
    if newer_by:
        keys_df = keys_df.where(
            f"coalesce({newer_by} > stored.{newer_by}, update_ts > stored.update_ts, true)"
        )
    ids_df = assign_ids(keys_df, ["update_ts", "object_id"], table.last_id).select(
        "object_id", "id"
    )
    missing_cols = {
        name: lit(None)
        for name in ("polled_ts", "line_count")
        if name not in docs_df.columns
    }
    return docs_df.join(ids_df, "object_id").withColumns(
        {"last_run": lit(table.version + 1), **missing_cols}
    )
