"""Test report and audit queries on small synthetic sources against hand-calculated expected rows."""

import json
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tests.samples import (
    day,
    document,
    item,
    order,
    make_payment_event,
    restaurant,
    worked_example,
    write_sources,
)
from tests.support import collect_sorted, side_by_side
from tillhouse.named_queries import named_queries

CASES = {}
OCTOBER = date(2022, 10, 1)
NOVEMBER = date(2022, 11, 1)
FIRST_TIME = datetime(2022, 1, 1)
OPEN_END = datetime(2099, 12, 31)


def case(query_name):
    """Register a test case: a function that returns source tables and the sorted rows expected from the query."""
    return lambda case_fn: CASES.setdefault(case_fn.__name__, (query_name, case_fn))


def on(day_number):
    return day(day_number).date()


def make_sales_sources(*sales):
    """Build source tables with one closed, paid order by u1 per (restaurant, date, total, bonus payment) tuple."""
    return worked_example() | {
        "order_docs": [
            order(f"o{n}", day(4), key, "u1", str(dt))
            for n, (key, dt, *_) in enumerate(sales)
        ],
        "outbox": [
            make_payment_event(n, f"o{n}", item("p1", *amounts))
            for n, (_, _, *amounts) in enumerate(sales)
        ],
    }


def event(event_id, event_ts, event_type, **payload):
    return event_id, event_ts, event_type, json.dumps(payload)


def rank(rank_id, threshold, percent=0):
    return (
        rank_id,
        f"Rank {rank_id}",
        Decimal(percent),
        None if threshold is None else Decimal(threshold),
    )


@case("payout_carry_forward")
def a_debt_is_carried_over_gaps_until_it_is_paid():
    tables = make_sales_sources(
        ("r1", on(1), 100, 100),
        ("r1", on(9), 20, 0),
        ("r1", on(20), 40, 0),
        ("r1", on(21), 8, 8),
        ("r2", on(2), 4, 0),
    )
    return tables, [
        ("r1", on(1), -25, 0, 0, 25),
        ("r1", on(9), 15, 25, 0, 10),
        ("r1", on(20), 30, 10, 20, 0),
        ("r1", on(21), -2, 0, 0, 2),
        ("r2", on(2), 3, 0, 3, 0),
    ]


@case("settlement_outliers")
def outliers_lie_strictly_beyond_five_lower_median_deviations():
    # Using the lower median (7th of 14), r1 has median 100 and MAD 2. r2 has too few days, and r3's MAD is 0.
    totals = [89, 90, 98, 99, 99, 100, 100, 101, 102, 103, 103, 104, 110, 111]
    daily_totals = {"r1": totals, "r2": totals[:13], "r3": [5] * 13 + [999]}
    sales = [
        (key, on(n), total, 0)
        for key, values in daily_totals.items()
        for n, total in enumerate(values, start=1)
    ]
    return make_sales_sources(*sales), [
        ("r1", on(1), 89, 100, 2),
        ("r1", on(14), 111, 100, 2),
    ]


@case("settlement_rollup")
def statements_add_up_at_every_level_with_negative_rewards():
    return make_sales_sources(
        ("r1", on(31), 100, 0), ("r1", NOVEMBER, 40, 40), ("r2", on(1), 8, 1)
    ), [
        ("all", None, None, 3, 148, 41, 37, 70),
        ("month", None, OCTOBER, 2, 108, 1, 27, 80),
        ("month", None, NOVEMBER, 1, 40, 40, 10, -10),
        ("restaurant", "r1", None, 2, 140, 40, 35, 65),
        ("restaurant", "r2", None, 1, 8, 1, 2, 5),
        ("restaurant_month", "r1", OCTOBER, 1, 100, 0, 25, 75),
        ("restaurant_month", "r1", NOVEMBER, 1, 40, 40, 10, -10),
        ("restaurant_month", "r2", OCTOBER, 1, 8, 1, 2, 5),
    ]


@case("settlement_control_totals")
def every_line_gets_its_first_outcome():
    tables = worked_example()
    tables["outbox"] += [
        make_payment_event(
            7, "o3", item("p3", 7), item("p9", 2), item("p9", 3), at=day(5)
        )
    ]
    return tables, [
        (on(4), "cancelled", 1, 300, 0),
        (on(4), "repeat", 1, 100, 0),
        (on(4), "settled", 4, Decimal("620.5"), 310),
        (on(4), "unknown_order", 1, 100, 0),
        (on(4), "unknown_product", 1, 50, 0),
        (on(5), "repeat", 1, 7, 0),
        (on(5), "unknown_product", 2, 5, 0),
    ]


@case("refresh_drift")
def an_order_polled_behind_the_cursor_is_underpaid():
    tables = make_sales_sources(
        ("r1", on(2), 100, 0), ("r1", on(2), 40, 10), ("r2", on(2), 8, 0)
    )
    tables["order_docs"][1]["polled_ts"] = datetime(2024, 3, 5)
    return tables, [("r1", on(2), 1, 75, 2, 95, 20)]


@case("earned_ranks")
def tied_thresholds_go_to_the_highest_id():
    tables = make_sales_sources(("r1", on(2), 100, 20)) | {
        "bonus_users": [(1, "u1"), (2, "u1"), (3, "u2"), (4, None)],
        "bonus_ranks": [
            rank(1, 10),
            rank(3, 80),
            rank(2, 80),
            rank(4, "80.00001"),
            rank(5, None),
        ],
    }
    earned_rank = ("u1", 80, 3, "Rank 3", Decimal("0.00001"))
    return tables, [
        (1, *earned_rank),
        (2, *earned_rank),
        (3, "u2", 0, None, None, 10),
        (4, None, 0, None, None, 10),
    ]


@case("earned_ranks")
def a_ladder_may_have_any_number_of_ranks():
    ranks = [rank(n, Decimal(n) / 200) for n in range(10_001)]
    tables = make_sales_sources(("r1", on(2), 100, 20)) | {
        "bonus_users": [(1, "u1"), (2, "u2")],
        "bonus_ranks": ranks,
    }
    return tables, [
        (1, "u1", 80, 10_000, "Rank 10000", None),
        (2, "u2", 0, 0, "Rank 0", Decimal("0.005")),
    ]


@case("bonus_by_rank")
def a_rank_holds_from_the_moment_of_its_award():
    changes = [(10, day(2), 9), (11, day(2), 1), (12, day(3), 9)]
    rank_events = [
        event(event_id, ts, "rank_change", user_id=7, rank_id=rank_id)
        for event_id, ts, rank_id in changes
    ]
    payments = [
        make_payment_event(n, f"o{n}", item("p1", 10 * n, 1, n), at=day(n))
        for n in (1, 2, 3)
    ]
    return {"outbox": rank_events + payments, "bonus_ranks": [rank(1, 0, "2.5")]}, [
        (OCTOBER, None, None, 1, 1, 9, 1, None),
        (OCTOBER, 1, "Rank 1", 1, 1, 19, 2, Decimal("0.475")),
        (OCTOBER, 9, None, 1, 1, 29, 3, None),
    ]


@case("bonus_ledger")
def a_balance_runs_in_event_time_and_ignores_resent_lines():
    events = [
        make_payment_event(1, "o1", item("p1", 100, 2, 5), at=day(3)),
        make_payment_event(2, "o1", item("p1", 100, 2, 5), at=day(4)),
        event(3, day(2), "bonus_adjustment", user_id=7, amount="-10"),
        event(4, day(2), "bonus_adjustment", user_id=7, amount="lots"),
        event(5, day(2), "bonus_adjustment", user_id="7", amount=1),
        make_payment_event(
            6, "o1", item("p1", 100, 2, 5), item("p2", 9, 0, 1), at=day(3)
        ),
    ]
    return {"outbox": events}, [
        (1, 7, day(3), 3, -7),
        (3, 7, day(2), -10, -10),
        (6, 7, day(3), 1, -6),
    ]


@case("bonus_user_coverage")
def users_and_accounts_are_matched_exactly():
    users = [document(key, day(n)) for n, key in enumerate("aabc", start=1)]
    return {
        "user_docs": users,
        "bonus_users": [(1, "a"), (3, "b"), (2, "b"), (4, "C"), (5, None)],
    }, [
        ("C", 1, 4, "no_user"),
        ("a", 1, 1, "linked"),
        ("b", 2, 2, "several_accounts"),
        ("c", 0, None, "no_account"),
    ]


@case("order_payment_reconciliation")
def each_disagreement_is_named():
    states = [
        ("agreed", "CLOSED", 5),
        ("dearer", "CLOSED", 6),
        ("open", "closed", 5),
        ("unpaid", "CLOSED", 5),
    ]
    orders = [
        order(key, day(2), "r1", "u1", "", status, cost=Decimal(cost))
        for key, status, cost in states
    ]
    orders += [
        order("agreed", day(1), "r1", "u1", "", "OPEN"),
        order("free", day(1), "r1", "u1", ""),
    ]
    paid_ids = ["agreed", "agreed", "dearer", "free", "ghost", "open"]
    return {
        "order_docs": orders,
        "outbox": [
            make_payment_event(n, key, item("p1", 5)) for n, key in enumerate(paid_ids)
        ],
    }, [
        ("dearer", "amount_differs", "r1", "CLOSED", 6, 5),
        ("free", "amount_differs", "r1", "CLOSED", None, 5),
        ("ghost", "no_order", None, None, None, 5),
        ("open", "not_closed", "r1", "closed", 5, 5),
        ("unpaid", "unpaid", "r1", "CLOSED", 5, None),
    ]


@case("resent_payment_events")
def lines_are_compared_as_a_multiset():
    item_a, item_b = item("p1", 5), item("p2", 7)
    events = [
        make_payment_event(1, "o1"),
        make_payment_event(2, "o1", item_a, item_b),
        make_payment_event(3, "o1", item_b, item("p1", "5.0")),
    ]
    events += [
        make_payment_event(4, "o1", item_a, item_a, item_b),
        make_payment_event(5, "o2", item_a),
    ]
    return {"outbox": events}, [(3, "o1", 2, True, 0), (4, "o1", 2, False, 5)]


@case("charged_price_audit")
def a_price_holds_from_the_moment_of_its_change():
    menus = [
        restaurant("r1", day(2), "Grill", p1="10"),
        restaurant("r1", day(4), "Grill", p1="12"),
    ]
    charges = [(1, 99), (3, 10), (4, 10), (5, 12)]
    events = [
        make_payment_event(n, "o1", item("p1", price) | {"quantity": 3}, at=day(n))
        for n, price in charges
    ]
    return {"restaurant_docs": menus, "outbox": events}, [
        (4, 0, "o1", "p1", 10, 12, -6)
    ]


@case("stale_order_dimension")
def a_flipped_order_corrects_its_reward():
    tables = worked_example()
    status_changes = {
        "o1": "CANCELLED",
        "o2": "OPEN",
        "o3": "CLOSED",
        "o8": "CANCELLED",
    }
    tables["order_docs"] += [
        order(key, day(9), "r9", "u9", "", status)
        for key, status in status_changes.items()
    ]
    return tables, [
        ("o1", "r1", on(2), "CLOSED", "CANCELLED", Decimal("-155.375")),
        ("o3", "r2", on(2), "CANCELLED", "CLOSED", 225),
        ("o8", "r2", on(3), "CLOSED", "CANCELLED", 0),
    ]


@case("missed_by_cursor")
def a_change_at_or_below_the_cursor_is_missed():
    docs = [
        document("a", day(5)),
        document("b", day(1), day(5)),
        document("c", None, day(5)),
    ]
    docs += [document("b", day(5), day(6))] * 2 + [document("b", day(7))]
    return {"user_docs": docs}, [
        ("user_docs", "b", day(6), day(5), day(5), True),
        ("user_docs", "c", day(5), None, FIRST_TIME, False),
    ]


@case("source_freshness")
def lags_are_taken_at_their_ranks():
    docs = [
        document(key, day(2, -hours), day(2))
        for key, hours in zip("abcdd", [-1, 0.25, 0.5, 2, 2])
    ]
    return {
        "user_docs": [*docs, document("e", None, day(2)), document("e", None, day(3))]
    }, [
        ("user_docs", on(2), 5, 1, 2, 900, 7200, 7200),
        ("user_docs", on(3), 1, 1, 0, None, None, None),
    ]


@case("source_snapshot_diff")
def the_last_usable_export_line_is_compared():
    def make_line(key, name):
        return json.dumps(
            {
                "_id": {"$oid": key},
                "name": name,
                "update_ts": {"$date": "2022-10-01T00:00:00Z"},
            }
        )

    lines = [
        make_line("same", "Old"),
        make_line("same", "Щи"),
        make_line("same", "Cut")[:-1],
        make_line("edited", "щи"),
        make_line("new", "N"),
    ]
    users = [document(key, day(1), name="Щи") for key in ("same", "edited", "deleted")]
    return {
        "user_docs": users,
        "doc_export": [(n, "users", text) for n, text in enumerate(lines)],
    }, [
        ("users", "deleted", "only_feed", "Щи", None, day(1), None),
        ("users", "edited", "changed", "Щи", "щи", day(1), day(1)),
        ("users", "new", "only_export", None, "N", None, day(1)),
    ]


@case("cohort_retention")
def weeks_start_on_monday():
    purchases = [
        ("u1", 3, Decimal(5)),
        ("u2", 9, None),
        ("u1", 17, Decimal(1)),
        ("u1", 18, Decimal(2)),
        ("u3", 10, None),
    ]
    orders = [
        order(f"o{n}", day(n), "r1", user, str(on(n)), cost=cost)
        for user, n, cost in purchases
    ]
    return {"order_docs": orders}, [
        (on(3), 0, 2, 2, 1, 5),
        (on(3), 2, 2, 1, 0.5, 3),
        (on(10), 0, 1, 1, 1, 0),
    ]


@case("restaurant_revenue_trend")
def empty_days_are_filled_and_growth_needs_a_base():
    costs = {1: 0, 2: 4, 9: 6}
    orders = [
        order(f"o{n}", day(n), "r1", "u1", str(on(n)), cost=Decimal(cost))
        for n, cost in costs.items()
    ]
    return {"order_docs": orders}, [
        ("r1", on(1), 1, 0, 0, None),
        ("r1", on(2), 1, 4, 4, None),
        *[("r1", on(n), 0, 0, 4, None) for n in range(3, 9)],
        ("r1", on(9), 1, 6, 6, 0.5),
    ]


@case("order_lifecycle")
def an_order_finishes_at_its_earliest_final_status():
    history = [
        ("CLOSED", day(1, 3)),
        ("OPEN", None),
        ("OPEN", day(1, 1)),
        ("OPEN", day(1)),
        ("CANCELLED", day(1, 2)),
    ]
    statuses = [{"status": status, "status_ts": ts} for status, ts in history]
    orders = [
        order("a", day(2), "r1", "u1", "", statuses=statuses),
        order("b", day(2), None, "u1", "", None),
    ]
    return {"order_docs": orders}, [
        ("a", "r1", "CLOSED", day(1), None, None, day(1, 3), day(1, 2), 7200),
        ("b", *[None] * 8),
    ]


@case("menu_listing_periods")
def an_empty_menu_ends_a_listing_and_a_null_one_does_not():
    docs = [
        restaurant("r1", day(1), "", p1="1"),
        document("r1", day(2)),
        restaurant("r1", day(3), "", p1="2"),
    ]
    docs += [restaurant("r1", day(4), ""), *[restaurant("r1", day(5), "", p1="2")] * 2]
    return {"restaurant_docs": docs}, [
        ("r1", "p1", day(1), day(4), 2),
        ("r1", "p1", day(5), None, 1),
    ]


@case("scd2_rebuild_by_event_time")
def a_late_change_takes_its_place_in_time():
    changes = [(1, 1, "5"), (3, 3, "5"), (4, 4, "5"), (2, 8, "9"), (2, 9, "6")]
    docs = [
        restaurant("r1", day(update_day), "", day(poll_day), p1=price)
        for update_day, poll_day, price in changes
    ]
    return {"restaurant_docs": docs}, [
        ("p1", day(1), day(2), "Dish p1", 5),
        ("p1", day(2), day(3), "Dish p1", 6),
        ("p1", day(3), OPEN_END, "Dish p1", 5),
    ]


@case("resume_from_cursor")
def unreadable_and_absent_cursors_start_from_the_beginning():
    saved_cursors = {
        "outbox": {"last_loaded_id": 2},
        "product_sales": {"last_loaded_id": "2"},
        "order_docs": {"last_loaded_ts": "2022-10-04T00:00:00"},
        "restaurant_docs": {"last_loaded_ts": "soon"},
        "retired": {"last_loaded_id": 1},
    }
    settings = [
        (n, key, json.dumps(value))
        for n, (key, value) in enumerate(saved_cursors.items())
    ]
    return worked_example() | {"wf_settings": settings}, [
        ("bonus_ranks", -1, None, 0, -1, None),
        ("order_docs", None, day(4), 0, None, day(4)),
        ("outbox", 2, None, 4, 6, None),
        ("product_sales", -1, None, 5, 6, None),
        ("restaurant_docs", None, FIRST_TIME, 2, None, day(1)),
        ("user_docs", None, FIRST_TIME, 2, None, day(1)),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_case(name):
        query_name, case_fn = CASES[name]
        tables, expected = case_fn()
        return (
            collect_sorted(
                named_queries()[query_name](
                    spark, write_sources(spark, base_dir / name, **tables).folder
                )
            ),
            expected,
        )

    return side_by_side({name: partial(run_case, name) for name in CASES})


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual == expected
