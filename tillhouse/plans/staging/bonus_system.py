"""Staging loads for the bonus system's ranks, accounts and event log."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.constraints import (
    DataQualityError,
    enforce_rules,
    non_negative,
    not_null,
    quarantine,
    raise_on_rejects,
    unique,
)
from tillhouse.operators.merge import new_keys
from tillhouse.session import run_concurrently
from tillhouse.sources import schemas
from tillhouse.sources.cursors import INITIAL_ID
from tillhouse.sources.feeds import CursorFeed, Feed, IncrementalBatch, LoadReport
from tillhouse.storage.table import Table, TableSpec
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STG_RANKS = TableSpec("stg/bonus_ranks", schemas.BONUS_RANKS_SCHEMA, key=("id",))
STG_BONUS_USERS = TableSpec(
    "stg/bonus_users",
    "order_user_id string",
    key=("order_user_id",),
    reject_schema=f"{schemas.BONUS_USERS_SCHEMA}, reason string",
)
STG_EVENTS = TableSpec(
    "stg/bonus_events",
    schemas.OUTBOX_SCHEMA,
    key=("id",),
    reject_schema=f"{schemas.OUTBOX_SCHEMA}, reason string",
)

RANK_RULES = (
    *unique("id"),
    *not_null("id", "name", "bonus_percent", "min_payment_threshold"),
    *non_negative("bonus_percent", "min_payment_threshold"),
)
EVENT_RULES = not_null("event_ts", "event_type", "event_value")


def stage_ranks(
    warehouse: Warehouse, ranks_df: DataFrame, strict: bool = False
) -> LoadReport:
    """Upsert all ranks, retaining those deleted from the source.

    Any rule violation rejects the whole batch, or raises if `strict`.
    """
    if strict:
        enforce_rules(ranks_df, RANK_RULES, STG_RANKS.name)
    return _upsert_ranks(
        warehouse.table(STG_RANKS), IncrementalBatch(ranks_df, ranks_df.count(), {})
    )


def stage_rank_pages(
    warehouse: Warehouse, ranks_df: DataFrame, page_size: int, start: int = INITIAL_ID
) -> list[LoadReport]:
    """Upsert the ranks after the saved cursor one page at a time, until a page is empty or rejected."""
    feed = CursorFeed("bonus_ranks", ranks_df, start=start, page_size=page_size)
    reports = []
    while not reports or reports[-1].rows_written:
        table = warehouse.table(STG_RANKS)
        reports.append(_upsert_ranks(table, feed.after(table.cursors)))
    return reports


def _upsert_ranks(table: Table, batch: IncrementalBatch) -> LoadReport:
    if not batch.count:
        return LoadReport()
    try:
        enforce_rules(batch.rows, RANK_RULES, STG_RANKS.name)
    except DataQualityError as error:
        log.warning("Batch refused by %s", error)
        _, rejects_df = quarantine(batch.rows, RANK_RULES)
        return LoadReport(
            batch.count, rows_rejected=rejects_df.count(), violations=error.problems
        )
    return batch.report(table.upsert(batch.rows, batch.cursors))


def stage_bonus_users(
    warehouse: Warehouse, accounts_df: DataFrame, strict: bool = False
) -> LoadReport:
    """Overwrite the staged order system user ids. Quarantine accounts without one, or raise if `strict`."""
    valid_df, rejects_df = quarantine(accounts_df, not_null("order_user_id"))
    if strict:
        raise_on_rejects(rejects_df, STG_BONUS_USERS.name)
    result = warehouse.table(STG_BONUS_USERS).overwrite(
        valid_df.select("order_user_id").distinct(), rejects=rejects_df
    )
    return LoadReport(accounts_df.count(), result.rows, result.rejects)


def stage_events(warehouse: Warehouse, feed: Feed, strict: bool = False) -> LoadReport:
    """Upsert new events with raw payloads. Quarantine those with a null required field, or raise if `strict`."""
    table = warehouse.table(STG_EVENTS)
    batch = feed.after(table.cursors)
    if not batch.count:
        return LoadReport()
    valid_df, rejects_df = quarantine(batch.rows, EVENT_RULES)
    if strict:
        raise_on_rejects(rejects_df, STG_EVENTS.name)
    new_rejects_df = new_keys(rejects_df, table.rejects(), ["id"])
    return batch.report(
        table.upsert(
            _drop_already_staged(table, valid_df), batch.cursors, new_rejects_df
        )
    )


def _drop_already_staged(table: Table, events_df: DataFrame) -> DataFrame:
    """Drop events that are already staged with identical values.

    Rewriting them would make the fact load reprocess them, possibly after a price change.
    """
    maybe_staged_df = events_df.where(col("id") <= table.last_id)
    if not table.version or maybe_staged_df.isEmpty():
        return events_df
    unmatched_df = maybe_staged_df.join(
        table.read_for(maybe_staged_df, ["id"]), events_df.columns, "left_anti"
    )
    return events_df.where(col("id") > table.last_id).unionByName(unmatched_df)


def stage_bonus_system(
    warehouse: Warehouse,
    ranks_df: DataFrame,
    accounts_df: DataFrame,
    event_feed: Feed,
    strict: bool = False,
) -> dict[str, LoadReport]:
    """Stage ranks and accounts concurrently, then the events that reference them."""
    rank_report, user_report = run_concurrently(
        warehouse.spark,
        lambda: stage_ranks(warehouse, ranks_df, strict),
        lambda: stage_bonus_users(warehouse, accounts_df, strict),
    )
    return {
        "ranks": rank_report,
        "users": user_report,
        "events": stage_events(warehouse, event_feed, strict),
    }
