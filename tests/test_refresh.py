"""End-to-end warehouse refresh tests, from source to mart, checked against hand-calculated results."""

from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest

from tests.samples import (
    EXPECTED_MART,
    day,
    document,
    item,
    order,
    make_payment_event,
    restaurant,
    worked_example,
)
from tests.support import collect_sorted, side_by_side
from tillhouse.operators.constraints import DataQualityError
from tillhouse.plans.audits.warehouse import (
    count_integrity_violations,
    find_duplicate_sales,
)
from tillhouse.plans.dimensional import loads
from tillhouse.plans.dimensional.recovery import stop_before_commit
from tillhouse.plans.dimensional.star import DerivedStar, StoredStar
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    STAR_TABLES,
)
from tillhouse.plans.refresh import REFRESHED_TABLES, SourceFeeds, refresh
from tillhouse.plans.reports.sales import rank_best_sellers, summarize_cancellations
from tillhouse.plans.settlement.mart import (
    RESTATEMENTS,
    SETTLEMENT_REPORT,
    backfill_mart,
    recompute_mart,
    update_mart,
)


@pytest.fixture
def refresh_with(warehouse, sources_of):
    """Return a function that appends rows to the worked example's sources and refreshes the warehouse."""
    tables = worked_example()

    def append_and_refresh(follow_edits=True, **new_rows_by_table):
        for name, rows in new_rows_by_table.items():
            tables[name] += rows
        return refresh(
            warehouse,
            SourceFeeds.by_cursor(sources_of(**tables)),
            follow_edits=follow_edits,
        )

    return append_and_refresh


def collect_mart_totals(warehouse):
    mart_df = warehouse.read(SETTLEMENT_REPORT)
    return collect_sorted(
        mart_df,
        "restaurant_name",
        "day(settlement_date)",
        "orders_count",
        "orders_total_sum",
    )


def test_refresh_matches_worked_example(warehouse, refresh_with, sources_of):
    refresh_with()
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    assert [warehouse.table(spec).count() for spec in STAR_TABLES.values()] == [
        2,
        2,
        5,
        3,
        5,
        5,
    ]
    assert collect_sorted(warehouse.read(DM_USERS), "user_id", "user_login") == [
        ("u1", "first"),
        ("u2", ""),
    ]
    assert collect_sorted(
        warehouse.table(DM_ORDERS).rejects(), "order_key", "reason"
    ) == [("o6", "user")]
    rejected_sales_df = warehouse.table(FCT_PRODUCT_SALES).rejects()
    assert collect_sorted(rejected_sales_df, "event_id", "position", "reason") == [
        (2, 1, "product"),
        (6, -1, "order"),
    ]
    assert count_integrity_violations(warehouse).where("violations > 0").isEmpty()

    assert not any(report.rows_read for report in refresh_with().values())
    for star in (StoredStar(warehouse), DerivedStar(sources_of(**worked_example()))):
        assert recompute_mart(warehouse, star).rows == 0
        assert collect_sorted(
            rank_best_sellers(star, places=1), "product_name", "revenue"
        ) == [("Dish p1", 300), ("Dish p3", 300)]
        assert collect_sorted(
            summarize_cancellations(star), "orders_count", "cancelled_total_sum"
        ) == [(2, 0), (3, 300)]


def test_updates_propagate_to_dimensions_and_restate_only_affected_days(
    warehouse, refresh_with
):
    refresh_with()
    initial_version = warehouse.table(RESTATEMENTS).version
    refresh_with(
        restaurant_docs=[restaurant("r1", day(5), "Renamed", p1="110")],
        user_docs=[document("u1", day(5), login="changed")],
        order_docs=[
            order("o5", day(5), "r1", "u1", "2022-10-03 10:00:00"),
            order("o9", day(5), "r1", "u1", "2022-10-02 15:00:00"),
            order("o4", day(5), "r2", "u1", "2022-10-03 09:00:00", "CANCELLED"),
        ],
        outbox=[
            make_payment_event(7, "o5", item("p2", 40)),
            make_payment_event(8, "o9", item("p1", 110)),
        ],
    )
    assert collect_mart_totals(warehouse) == [
        ("Grill", 3, 1, 300),
        ("Renamed", 2, 3, Decimal("430.5")),
        ("Renamed", 3, 1, 40),
    ]
    products = collect_sorted(
        warehouse.read(DM_PRODUCTS), "id", "product_id", "version", "is_current"
    )
    assert [row[1:] for row in products] == [
        ("p1", 1, False),
        ("p2", 1, True),
        ("p3", 1, True),
        ("p1", 2, True),
    ]
    assert collect_sorted(warehouse.read(DM_USERS), "user_login") == [("",), ("first",)]
    restatements_df = warehouse.table(RESTATEMENTS).changes(initial_version)
    assert collect_sorted(
        restatements_df, "change", "old_orders_count", "reward_delta"
    ) == [
        ("insert", None, 30),
        ("update", 2, Decimal("82.5")),
    ]


def test_resent_event_is_double_counted_only_after_product_change(
    warehouse, refresh_with
):
    refresh_with()
    resent_events = [
        make_payment_event(7, "o2", item("p1", 100)),
        make_payment_event(8, "o4", item("p3", 300, 300)),
    ]
    refresh_with(
        restaurant_docs=[restaurant("r2", day(5), "Grill", p3="310")],
        outbox=resent_events,
    )
    assert collect_mart_totals(warehouse) == [
        ("Grill", 3, 1, 600),
        ("Борщ", 2, 2, Decimal("320.5")),
    ]
    assert collect_sorted(
        find_duplicate_sales(StoredStar(warehouse).sales),
        "order_key",
        "facts",
        "overpaid",
    ) == [("o4", 2, -75)]


def test_initially_open_order_is_never_loaded_when_follow_edits_is_disabled(
    warehouse, refresh_with
):
    refresh_with(follow_edits=False)
    closed_orders = [
        order(key, day(5), "r1", "u1", "2022-10-03 10:00:00") for key in ("o5", "o9")
    ]
    refresh_with(follow_edits=False, order_docs=closed_orders)
    assert collect_sorted(
        warehouse.read(DM_ORDERS).where("order_key IN ('o5', 'o9')"), "order_key"
    ) == [("o9",)]


def test_retry_recovers_rejects_with_late_arriving_dimensions(warehouse, refresh_with):
    refresh_with(order_docs=[order("lost", day(4), "r9", "u1", "2022-10-03")])
    updated_restaurant = restaurant("r1", day(5), "Борщ", p1="105", p9="50")
    refresh_with(
        user_docs=[document("u9", day(5))], restaurant_docs=[updated_restaurant]
    )
    for expected_counts in ([1, 2], [0, 0]):
        assert [
            loads.retry_rejected_orders(warehouse).rows,
            loads.retry_rejected_sales(warehouse).rows,
        ] == expected_counts
    update_mart(warehouse)
    assert collect_mart_totals(warehouse) == [
        ("Grill", 3, 1, 300),
        ("Борщ", 2, 2, Decimal("370.5")),
        ("Борщ", 3, 1, 100),
    ]
    assert collect_sorted(
        warehouse.table(DM_ORDERS).rejects(), "order_key", "reason"
    ) == [("lost", "restaurant")]
    assert warehouse.table(FCT_PRODUCT_SALES).rejects().isEmpty()


def test_refresh_interrupted_at_every_commit_matches_clean_run(warehouse, sources_of):
    feeds = SourceFeeds.by_cursor(sources_of(**worked_example()))
    interrupted_tables = set()

    def interrupt_first_commit(table_name):
        if table_name not in interrupted_tables:
            interrupted_tables.add(table_name)
            raise InterruptedError(table_name)

    def refresh_with_retries():
        while True:
            try:
                return refresh(
                    replace(warehouse, before_commit=interrupt_first_commit), feeds
                )
            except InterruptedError:
                continue

    clean_warehouse = replace(warehouse, root=f"{warehouse.root}-clean")
    for future in side_by_side(
        {
            "stopped": refresh_with_retries,
            "clean": partial(refresh, clean_warehouse, feeds),
        }
    ).values():
        future.result()
    assert interrupted_tables == {spec.name for spec in REFRESHED_TABLES}
    for spec in REFRESHED_TABLES:
        assert collect_sorted(warehouse.read(spec)) == collect_sorted(
            clean_warehouse.read(spec)
        )
        if spec.reject_schema:
            assert collect_sorted(warehouse.table(spec).rejects()) == collect_sorted(
                clean_warehouse.table(spec).rejects()
            )


def test_price_change_before_restart_does_not_duplicate_sales(warehouse, sources_of):
    tables = worked_example()
    feeds = loads.StarFeeds.polled(sources_of(**tables))
    loads.load_dimensions(warehouse, feeds)
    assert stop_before_commit(
        warehouse,
        lambda failing_warehouse: loads.load_sales(
            failing_warehouse, feeds.transactions
        ),
    )
    assert warehouse.read(FCT_PRODUCT_SALES).isEmpty()
    tables["restaurant_docs"].append(restaurant("r1", day(5), "Борщ", p1="110"))
    loads.load_star(warehouse, loads.StarFeeds.polled(sources_of(**tables)))
    update_mart(warehouse)
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    with pytest.raises(ValueError, match="surrogate ids"):
        loads.replace_dimensions(warehouse, warehouse)


@pytest.mark.parametrize(
    "load, spec, feed, bad_rows",
    [
        (
            loads.load_timestamps,
            DM_TIMESTAMPS,
            "orders",
            {"order_docs": [order("o1", day(4), "r1", "u1", "soon")]},
        ),
        (
            loads.load_orders,
            DM_ORDERS,
            "orders",
            {"order_docs": [order("o1", day(4), "r1", None, "2022-10-03")]},
        ),
        (
            loads.load_sales,
            FCT_PRODUCT_SALES,
            "transactions",
            {"outbox": [(1, day(4), "bonus_transaction", "[]")]},
        ),
        (
            loads.load_sales,
            FCT_PRODUCT_SALES,
            "transactions",
            {"outbox": [make_payment_event(1, "unknown", item("p1", "free"))]},
        ),
    ],
)
def test_strict_load_failure_leaves_table_and_cursor_unchanged(
    warehouse, sources_of, load, spec, feed, bad_rows
):
    with pytest.raises(DataQualityError):
        load(
            warehouse,
            getattr(loads.StarFeeds.polled(sources_of(**bad_rows)), feed),
            strict=True,
        )
    assert warehouse.table(spec).version == 0


def test_backfill_rewrites_only_its_date_range_and_persists_across_loads(
    warehouse, refresh_with
):
    def collect_fees_and_rewards():
        mart_df = warehouse.read(SETTLEMENT_REPORT)
        return collect_sorted(
            mart_df, "restaurant_id", "order_processing_fee", "restaurant_reward_sum"
        )

    refresh_with()
    files_before = set(warehouse.read(SETTLEMENT_REPORT).inputFiles())
    backfill = partial(
        backfill_mart,
        star=StoredStar(warehouse),
        first_day=day(3).date(),
        last_day=day(3).date(),
    )
    assert stop_before_commit(warehouse, partial(backfill, fee_rate=Decimal("0.5")))
    assert [backfill(warehouse, fee_rate=Decimal("0.1")).rows for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_fees_and_rewards() == [
        ("r1", Decimal("80.125"), Decimal("230.375")),
        ("r2", 30, -30),
    ]
    assert files_before < set(warehouse.read(SETTLEMENT_REPORT).inputFiles())

    refresh_with(outbox=[make_payment_event(7, "o8", item("p3", 100))])
    assert collect_fees_and_rewards()[1] == ("r2", 40, 60)
    assert recompute_mart(warehouse, StoredStar(warehouse)).rows == 0
