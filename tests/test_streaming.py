"""Streaming tests for late, out-of-order and duplicate data, and for recovery from failures within a micro-batch."""

import json
from dataclasses import replace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    SOURCE_SCHEMAS,
    EXPECTED_MART,
    make_arrow_table,
    day,
    item,
    order,
    make_payment_event,
    restaurant,
    worked_example,
)
from tests.support import collect_sorted
from tillhouse.plans.dimensional.loads import StarFeeds, load_dimensions
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    FCT_PRODUCT_SALES,
)
from tillhouse.plans.refresh import SourceFeeds, load_from_staging, refresh
from tillhouse.plans.settlement.mart import SETTLEMENT_REPORT
from tillhouse.plans.staging.bonus_system import STG_EVENTS
from tillhouse.plans.staging.documents import STG_ORDERS
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.warehouse import start_warehouse

EXPECTED_UNRESOLVED = [("o6", "user"), (2, "product"), (6, "order")]


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes input files for each source stream and runs a streaming job.

    If `fail_on_table` is set, the job first fails just before committing to that table and is then restarted.
    """

    def run_job(start_query, fail_on_table=None, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, SOURCE_SCHEMAS[name]),
                tmp_path / name / f"{uuid4()}.parquet",
            )
        streams = [
            spark.readStream.schema(SOURCE_SCHEMAS[name]).parquet(str(tmp_path / name))
            for name in tables
        ]

        def inject_failure(table_name):
            if table_name == fail_on_table.name:
                raise InterruptedError(table_name)

        if fail_on_table:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query(
                    replace(warehouse, before_commit=inject_failure), *streams
                ).awaitTermination()
        start_query(warehouse, *streams).awaitTermination()

    return run_job


def state(key, hours, status):
    return order(key, day(1, hours), "r1", "u1", "2022-10-01", status)


def collect_pending_rejects(warehouse):
    order_rejects = warehouse.table(DM_ORDERS).rejects()
    sales_rejects = warehouse.table(FCT_PRODUCT_SALES).rejects()
    return collect_sorted(order_rejects, "order_key", "reason") + collect_sorted(
        sales_rejects, "event_id", "reason"
    )


def test_event_staging_deduplicates_out_of_order_events(warehouse, deliver):
    older = (-1, day(1), "a", "{}")
    newer = (9, day(9), "a", "{}")
    invalid = (5, None, "a", "{}")
    deliver(loads.start_event_staging, outbox=[newer, newer, invalid])
    deliver(loads.start_event_staging, STG_EVENTS, outbox=[older, newer, invalid])
    assert collect_sorted(warehouse.read(STG_EVENTS)) == [older, newer]
    assert collect_sorted(warehouse.table(STG_EVENTS).rejects(), "id") == [(5,)]


def test_document_staging_keeps_latest_polled_state_and_preserves_ids(
    warehouse, deliver
):
    def start_query(target_warehouse, docs):
        return loads.start_document_staging(target_warehouse, STG_ORDERS, docs)

    deliver(start_query, order_docs=[state("a", 5, "CLOSED"), state("b", 5, "CLOSED")])
    ids = collect_sorted(warehouse.read(STG_ORDERS), "object_id", "id")
    deliver(
        start_query,
        order_docs=[
            state("a", 1, "OPEN"),
            state("b", 1, "OPEN") | {"polled_ts": day(9)},
        ],
    )
    assert collect_sorted(warehouse.read(STG_ORDERS), "object_id", "update_ts") == [
        ("a", day(1, 5)),
        ("b", day(1, 1)),
    ]
    assert collect_sorted(warehouse.read(STG_ORDERS), "object_id", "id") == ids


def test_restaurant_versions_continue_across_restarts(warehouse, deliver):
    docs = [
        restaurant("r1", day(day_number), name)
        for day_number, name in enumerate("AABA", start=1)
    ]
    deliver(loads.start_restaurant_versions, restaurant_docs=docs[:1])
    deliver(loads.start_restaurant_versions, DM_RESTAURANTS, restaurant_docs=docs[1:])
    assert collect_sorted(
        warehouse.read(DM_RESTAURANTS), "version", "restaurant_name"
    ) == [(1, "A"), (2, "B"), (3, "A")]


def test_unmatched_payments_are_retried_when_orders_arrive(
    warehouse, deliver, sources_of, any_size
):
    tables = worked_example()
    orders = tables.pop("order_docs")
    events = tables.pop("outbox")
    load_dimensions(warehouse, StarFeeds.polled(sources_of(**tables)))
    deliver(loads.start_settlement, order_docs=orders[:1], outbox=events)
    duplicate_payment = make_payment_event(7, "o2", item("p1", 999))
    deliver(
        loads.start_settlement,
        SETTLEMENT_REPORT,
        order_docs=orders[1:],
        outbox=[duplicate_payment],
    )
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    assert collect_pending_rejects(warehouse) == EXPECTED_UNRESOLVED


def test_warehouse_handles_late_arriving_dimensions(warehouse, deliver):
    tables = worked_example()
    for batch_sources in (["outbox", "order_docs"], ["restaurant_docs"], ["user_docs"]):
        deliver(
            start_warehouse,
            **{
                name: rows if name in batch_sources else []
                for name, rows in tables.items()
            },
        )
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    assert collect_pending_rejects(warehouse) == EXPECTED_UNRESOLVED


def test_stream_loads_delisted_product_sales_and_batch_refresh_can_resume(
    warehouse, deliver, sources_of
):
    tables = worked_example()
    tables["restaurant_docs"].append(restaurant("r1", day(2), "Борщ", p1="110"))
    deliver(start_warehouse, DM_PRODUCTS, **tables)
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    assert collect_sorted(warehouse.read(DM_PRODUCTS), "product_id", "version") == [
        ("p1", 1),
        ("p1", 2),
        ("p2", 1),
        ("p3", 1),
    ]
    assert not any(report.rows_read for report in load_from_staging(warehouse).values())

    tables["restaurant_docs"].append(restaurant("r1", day(5), "Борщ", p1="120"))
    refresh(warehouse, SourceFeeds.by_cursor(sources_of(**tables)))
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART


def test_late_event_updates_its_event_time_window(warehouse, deliver):
    deliver(
        monitors.start_event_windows,
        outbox=[(1, day(1), None, "{}"), (2, day(30, 0.25), "a", "{}")],
    )
    late_event = (3, day(1, 0.24), None, "[]")
    null_ts_event = (4, None, "a", "{}")
    deliver(
        monitors.start_event_windows,
        monitors.EVENT_WINDOWS,
        outbox=[late_event, null_ts_event],
    )
    assert collect_sorted(warehouse.read(monitors.EVENT_WINDOWS)) == [
        (day(1), None, 2, 1, 3),
        (day(30, 0.25), "a", 1, 0, 2),
    ]


def test_overdue_alerts_fire_on_event_time_and_are_retracted_by_late_updates(
    warehouse, deliver
):
    def collect_alerts_after(*states):
        deliver(monitors.start_overdue_alerts, order_docs=list(states))
        return collect_sorted(
            warehouse.read(monitors.ORDER_PROGRESS).where("alert IS NOT NULL"),
            "order_key",
            "alert",
        )

    assert (
        collect_alerts_after(
            state("a", 0, "OPEN"), state("b", 0, "OPEN"), state("c", 2, "OPEN")
        )
        == []
    )
    assert collect_alerts_after(state("c", 3, "CLOSED")) == [
        ("a", "unfinished"),
        ("b", "unfinished"),
    ]
    assert collect_alerts_after(
        state("a", 2, "CANCELLED"), state("b", 2.5, "CLOSED")
    ) == [("b", "finished_late")]
    assert warehouse.read(monitors.PENDING_ORDERS).isEmpty()


def test_orders_and_payments_match_once_regardless_of_arrival_order(warehouse, deliver):
    start_query = monitors.start_payment_matching
    closed_orders = [state("a", 3, "CLOSED"), state("b", 3, "CLOSED")]
    deliver(
        start_query,
        order_docs=closed_orders[:1],
        outbox=[make_payment_event(1, "b", at=day(1, 1))],
    )
    deliver(
        start_query,
        monitors.PAYMENTS,
        order_docs=closed_orders,
        outbox=[make_payment_event(n, "a", at=day(1, n)) for n in (5, 6)],
    )
    assert collect_sorted(
        warehouse.read(monitors.PAYMENT_MATCHES), "order_key", "event_id"
    ) == [("a", 5), ("b", 1)]


def test_bonus_balances_ignore_duplicate_lines_after_failure_between_commits(
    warehouse, deliver
):
    debit = (3, day(1), "bonus_adjustment", json.dumps({"user_id": 7, "amount": "-20"}))
    deliver(
        monitors.start_bonus_balances,
        monitors.PROCESSED_ORDER_LINES,
        outbox=[make_payment_event(1, "o1", item("p1", 100, 2, 5))],
    )
    deliver(
        monitors.start_bonus_balances,
        outbox=[
            make_payment_event(2, "o1", item("p1", 100, 2, 5), item("p2", 9, 0, 1)),
            debit,
        ],
    )
    assert collect_sorted(warehouse.read(monitors.BONUS_BALANCES)) == [
        (7, 3, -16, day(4))
    ]
