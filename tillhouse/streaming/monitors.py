"""Streaming monitors for both source systems: event volume, overdue orders, payment matches and bonus balances."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.json_text import with_json_object
from tillhouse.functions.money import total
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.constraints import first_failed_check
from tillhouse.operators.merge import new_keys, upsert
from tillhouse.operators.time_joins import time_tolerance_join
from tillhouse.plans.bonuses.accounts import build_ledger_entries
from tillhouse.plans.dimensional.payments import (
    TRANSACTION_EVENT_TYPE,
    first_lines,
    extract_payment_lines,
)
from tillhouse.plans.dimensional.rules import IS_FINISHED
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.feeds import MicroBatch, TableFeed
from tillhouse.storage.table import Table, TableSpec
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import merge_streams, split_merged_batch, start_stream

EVENT_WINDOWS = TableSpec(
    "live/event_windows",
    "window_start timestamp_ntz, event_type string, events bigint, malformed bigint, max_id bigint",
    key=("window_start", "event_type"),
)
ORDER_PROGRESS = TableSpec(
    "live/order_progress",
    "order_key string, first_ts timestamp_ntz, finished_ts timestamp_ntz, alert string",
    key=("order_key",),
)
PENDING_ORDERS = replace(ORDER_PROGRESS, name="live/pending_orders")
CLOSINGS = TableSpec(
    "live/closings",
    "order_key string, closed_ts timestamp_ntz",
    key=("order_key", "closed_ts"),
)
PAYMENTS = TableSpec(
    "live/payments",
    "event_id bigint, order_key string, event_ts timestamp_ntz",
    key=("event_id",),
)
PAYMENT_MATCHES = TableSpec(
    "live/payment_matches",
    "order_key string, closed_ts timestamp_ntz, event_id bigint, event_ts timestamp_ntz",
    key=("order_key", "closed_ts", "event_id"),
)
PROCESSED_ORDER_LINES = TableSpec(
    "live/counted_lines",
    "order_key string, product_id string",
    key=("order_key", "product_id"),
)
BONUS_BALANCES = TableSpec(
    "live/bonus_balances",
    "bonus_user_id bigint, entries bigint, balance decimal(29,5), last_event_ts timestamp_ntz",
    key=("bonus_user_id",),
)

TWO_HOURS_IN_SECONDS = 7200


def start_event_windows(
    warehouse: Warehouse,
    events: DataFrame,
    length: str = "15 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Count events and malformed payloads per event type and event-time window.

    The counts are kept in Spark's state store, which grows by one row per window and type, not per event.
    """
    parsed_df = with_json_object(
        events.where("event_ts IS NOT NULL"),
        "payload",
        "event_value",
        "user_id variant",
    )
    window_counts_df = parsed_df.groupBy(window("event_ts", length), "event_type").agg(
        expr("count(1) AS events"),
        expr("count_if(payload IS NULL) AS malformed"),
        F.max("id").alias("max_id"),
    )

    def process_batch(batch: MicroBatch) -> None:
        # Rows hold totals rather than deltas, so upserting a replayed batch is idempotent and rebuilds the state.
        warehouse.table(EVENT_WINDOWS).upsert(
            batch.rows.withColumn("window_start", col("window.start"))
        )

    return start_stream(
        warehouse,
        "event_windows",
        window_counts_df,
        process_batch,
        interval,
        output_mode="update",
    )


def start_overdue_alerts(
    warehouse: Warehouse,
    order_docs: DataFrame,
    seconds: int = TWO_HOURS_IN_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Set `alert` on orders that take more than `seconds` to finish, and clear it if late data shows otherwise.

    The event-time clock is the maximum `update_ts` seen so far, committed with the table. When it advances,
    only pending orders are checked for expiry. They are tracked in a separate, small table.
    """
    deadline = col("first_ts") + expr(f"INTERVAL {seconds} SECONDS")
    order_states_df = order_docs.where("update_ts IS NOT NULL").selectExpr(
        "_id AS order_key",
        "update_ts AS first_ts",
        f"if({IS_FINISHED}, update_ts, NULL) AS finished_ts",
    )

    def process_batch(batch: MicroBatch) -> None:
        table = warehouse.table(ORDER_PROGRESS)
        if batch.is_in(table):
            return
        previous_max_ts = timestamp_ntz_literal(
            table.cursors.get("clock", {}).get("update_ts")
        )
        max_ts = batch.rows.agg(
            greatest(F.max("first_ts"), previous_max_ts).cast("string")
        ).first()[0]
        is_overdue = isnull("finished_ts") & (timestamp_ntz_literal(max_ts) > deadline)
        overdue_df = _refresh_pending_orders(warehouse, table).where(is_overdue)
        progress_df = (
            batch.rows.unionByName(
                _read_matching_rows(table, batch.rows)
                .unionByName(overdue_df)
                .drop("alert")
            )
            .groupBy("order_key")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.min("finished_ts").alias("finished_ts"),
            )
            .withColumn(
                "alert",
                first_failed_check(
                    finished_late=col("finished_ts") > deadline, unfinished=is_overdue
                ),
            )
        )
        table.upsert(progress_df, {**batch.cursors, "clock": {"update_ts": max_ts}})

    return start_stream(
        warehouse, "overdue_alerts", order_states_df, process_batch, interval
    )


def start_payment_matching(
    warehouse: Warehouse,
    order_docs: DataFrame,
    events: DataFrame,
    seconds: int = TWO_HOURS_IN_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Join order closings to their payments within `seconds` and append the matches, regardless of arrival order."""
    closings_df = order_docs.where("final_status = 'CLOSED'").selectExpr(
        "_id AS order_key", "update_ts AS closed_ts"
    )
    payments_df = (
        events.where(col("event_type") == TRANSACTION_EVENT_TYPE)
        .transform(with_json_object, "payload", "event_value", "order_id string")
        .selectExpr("id AS event_id", "payload.order_id AS order_key", "event_ts")
    )

    def match_payments(closed_df: DataFrame, paid_df: DataFrame) -> DataFrame:
        return time_tolerance_join(
            closed_df, paid_df, ["order_key"], "closed_ts", "event_ts", seconds
        )

    def process_batch(batch: MicroBatch) -> None:
        matches_table, closings_table, payments_table = map(
            warehouse.table, (PAYMENT_MATCHES, CLOSINGS, PAYMENTS)
        )
        closing_batch, payment_batch = split_merged_batch(batch)
        new_closings_df, new_payments_df = run_concurrently(
            warehouse.spark,
            lambda: _filter_new_rows(closings_table, closing_batch.rows.distinct()),
            lambda: _filter_new_rows(payments_table, payment_batch.rows.distinct()),
        )
        # Commit matches first, so that a restart before that commit still treats this batch's rows as new.
        if not batch.is_in(matches_table):
            new_closing_matches_df = match_payments(
                new_closings_df,
                payments_table.read_for(new_closings_df, ["order_key"]).unionByName(
                    new_payments_df
                ),
            )
            old_closing_matches_df = match_payments(
                closings_table.read_for(new_payments_df, ["order_key"]), new_payments_df
            )
            matches_table.append(
                new_closing_matches_df.unionByName(old_closing_matches_df),
                batch.cursors,
            )
        run_concurrently(
            warehouse.spark,
            lambda: _append_idempotently(closings_table, new_closings_df, batch),
            lambda: _append_idempotently(payments_table, new_payments_df, batch),
        )

    merged_df = merge_streams(
        closing=closings_df.dropna(), payment=payments_df.dropna()
    )
    return start_stream(
        warehouse, "payment_matching", merged_df, process_batch, interval
    )


def start_bonus_balances(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply ledger entries to account balances, skipping duplicate lines. Events must arrive in id order."""

    def process_batch(batch: MicroBatch) -> None:
        balances_table = warehouse.table(BONUS_BALANCES)
        processed_lines_table = warehouse.table(PROCESSED_ORDER_LINES)
        new_lines_df = _filter_new_rows(
            processed_lines_table, first_lines(extract_payment_lines(batch.rows))
        )
        # Commit balances first, so that a restart before that commit still treats this batch's lines as new.
        if not batch.is_in(balances_table):
            deltas_df = build_ledger_entries(new_lines_df, batch.rows).selectExpr(
                "bonus_user_id",
                "1L AS entries",
                "delta AS balance",
                "event_ts AS last_event_ts",
            )
            by_account = deltas_df.unionByName(
                _read_matching_rows(balances_table, deltas_df)
            ).groupBy("bonus_user_id")
            updated_df = by_account.agg(
                F.sum("entries").alias("entries"),
                total("balance").alias("balance"),
                F.max("last_event_ts").alias("last_event_ts"),
            )
            balances_table.upsert(updated_df, batch.cursors)
        _append_idempotently(processed_lines_table, new_lines_df, batch)

    return start_stream(warehouse, "bonus_balances", events, process_batch, interval)


def _refresh_pending_orders(warehouse: Warehouse, progress_table: Table) -> DataFrame:
    """Apply the latest changes from `progress_table` and return the orders that are neither finished nor overdue."""
    pending_table = warehouse.table(PENDING_ORDERS)
    changes = TableFeed(progress_table).after(pending_table.cursors)
    if changes.count:
        orders_df = upsert(pending_table.read(), changes.rows, ["order_key"])
        pending_table.overwrite(
            orders_df.where("alert IS NULL AND finished_ts IS NULL"), changes.cursors
        )
    return pending_table.read()


def _read_matching_rows(table: Table, df: DataFrame) -> DataFrame:
    join_keys = list(table.spec.key)
    return table.read_for(df, join_keys).join(
        df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def _filter_new_rows(table: Table, df: DataFrame) -> DataFrame:
    return materialize(new_keys(df, table.read_for(df, table.spec.key), table.spec.key))


def _append_idempotently(table: Table, df: DataFrame, batch: MicroBatch) -> None:
    if not batch.is_in(table):
        table.append(df, batch.cursors)
