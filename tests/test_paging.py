import random

import pytest
from pyspark.sql.functions import lit

from tests.samples import day, document, make_df
from tests.support import collect_sorted
from tillhouse.operators.paging import get_next_page, find_page_boundaries
from tillhouse.plans.dimensional.recovery import stop_before_commit
from tillhouse.plans.extraction.backlog import drain_backlog, page_log_spec
from tillhouse.sources import schemas


def test_page_includes_all_rows_tied_at_boundary(spark, any_size):
    df = make_df(spark, [(value,) for value in (1, 2, 3, 3, 3, 4, None)], "value int")
    assert collect_sorted(get_next_page(df, "value", lit(1), 2)) == [
        (2, 3),
        (3, 3),
        (3, 3),
        (3, 3),
    ]
    assert collect_sorted(get_next_page(df, "value", lit(0), 2)) == [(1, 2), (2, 2)]
    assert collect_sorted(get_next_page(df, "value", lit(3))) == [(4, 4)]
    assert collect_sorted(get_next_page(df, "value", lit(3), 2**40)) == [(4, 4)]
    assert collect_sorted(get_next_page(df, "value", lit(4), 2)) == []


@pytest.mark.parametrize("size, block_rows", [(1, 12), (5, 15), (7, 1000), (1000, 10)])
def test_page_boundaries_match_sequential_paging(spark, size, block_rows):
    rng = random.Random(size)
    values = [
        value
        for value in range(150)
        for _ in range(rng.choice([1] * 12 + [2, 3, 4, 40]))
    ]
    expected, remaining = [], values
    while remaining:
        boundary = remaining[:size][-1]
        expected.append((boundary,))
        remaining = [value for value in remaining if value > boundary]
    assert (
        collect_sorted(
            find_page_boundaries(
                make_df(spark, zip(values), "value int"), "value", size, block_rows
            )
        )
        == expected
    )


def test_interrupted_backlog_load_resumes_after_last_logged_page(spark, warehouse):
    docs = [
        document(f"u{n % 3}", day(update_day), day(20, n))
        for n, update_day in enumerate([1, 2, 2, 2, 3, 4, 5])
    ]
    feed_df = make_df(spark, docs + docs[:2], schemas.USER_DOCS_SCHEMA)
    drain_backlog(warehouse, "users", feed_df, page_size=2, max_pages=1)
    assert stop_before_commit(
        warehouse,
        lambda failing_warehouse: drain_backlog(
            failing_warehouse, "users", feed_df, page_size=2
        ),
    )
    assert drain_backlog(warehouse, "users", feed_df, page_size=2).rows == 2
    assert drain_backlog(warehouse, "users", feed_df, page_size=2).rows == 0
    page_log_df = warehouse.read(page_log_spec("users"))
    assert collect_sorted(page_log_df.drop("cursor_before")) == [
        (1, day(2), 4, 3),
        (2, day(4), 2, 2),
        (3, day(5), 1, 1),
    ]
    assert collect_sorted(page_log_df.where("page > 1"), "cursor_before") == [
        (day(2),),
        (day(4),),
    ]
