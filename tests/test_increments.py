"""Tests that incremental loads lose no rows across pages and polls, and scan only the affected data."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from tests.samples import (
    day,
    document,
    make_df,
    item,
    order,
    make_payment_event,
    restaurant,
    worked_example,
)
from tests.support import get_query_plan, collect_sorted, side_by_side
from tillhouse.operators.merge import build_key_filter
from tillhouse.plans.dimensional.loads import StarFeeds, load_dimensions, load_star
from tillhouse.plans.dimensional.tables import DM_ORDERS, FCT_PRODUCT_SALES, STAR_TABLES
from tillhouse.plans.refresh import SourceFeeds, refresh
from tillhouse.plans.settlement.mart import SETTLEMENT_REPORT, AffectedDays
from tillhouse.plans.staging.documents import (
    STG_USERS,
    stage_exports,
    stage_late_changes,
)
from tillhouse.sources import schemas
from tillhouse.sources.feeds import MicroBatch
from tillhouse.sources.folder import Sources
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.loads import stage_document_batch


def test_paged_refresh_produces_same_mart_as_unpaged(spark, sample_folder):
    sources = Sources(spark, str(Path(sample_folder).with_name("sf0.001")))

    def refresh_all_pages(page_size):
        warehouse = Warehouse.scratch(spark)
        feeds = SourceFeeds.by_cursor(sources, page_size)
        while refresh(warehouse, feeds)["stg_bonus_events"].rows_read == page_size:
            pass
        return collect_sorted(warehouse.read(SETTLEMENT_REPORT))

    futures = side_by_side(
        {size: partial(refresh_all_pages, size) for size in (None, 200, 350)}
    )
    assert (
        futures[None].result() == futures[200].result() == futures[350].result() != []
    )


@pytest.mark.parametrize(
    "visible", [slice(0, 1), slice(1, 2)], ids=["in order", "out of order"]
)
def test_partially_visible_poll_loses_no_rows(spark, sources_of, visible):
    tables = {
        "user_docs": [document(key, day(1), login=key) for key in ("u1", "u2", "u3")],
        "restaurant_docs": [
            restaurant(f"r{n}", day(1), "Grill", **{f"p{n}": n}) for n in (1, 2, 3)
        ],
        "order_docs": [
            order(f"o{n}", day(1), f"r{n}", f"u{n}", f"2022-10-0{n}") for n in (1, 2, 3)
        ],
    }
    partial_sources = sources_of(
        **{name: rows[visible] for name, rows in tables.items()}
    )
    full_sources = sources_of(**tables)

    def load_and_collect(*source_snapshots):
        warehouse = Warehouse.scratch(spark)
        for sources in source_snapshots:
            reports = load_dimensions(warehouse, StarFeeds.polled(sources))
            reports["catch-up"] = stage_late_changes(
                warehouse, STG_USERS, sources.user_docs
            )
        assert not any(report.rows_read for report in reports.values())
        generated_columns = [
            "id",
            "restaurant_sk",
            "user_sk",
            "timestamp_sk",
            "last_run",
        ]
        return [
            collect_sorted(warehouse.read(spec).drop(*generated_columns))
            for spec in (*STAR_TABLES.values(), STG_USERS)
        ]

    futures = side_by_side(
        {
            "cut": partial(
                load_and_collect, partial_sources, full_sources, full_sources
            ),
            "at once": partial(load_and_collect, full_sources, full_sources),
        }
    )
    assert futures["cut"].result() == futures["at once"].result()
    assert list(map(len, futures["cut"].result())) == [3, 3, 3, 3, 3, 0, 3]


def test_stale_poll_does_not_overwrite_newer_export(spark, warehouse, tmp_path):
    line_template = '{"_id": {"$oid": "%s"}, "update_ts": {"$date": "2022-10-20T00:00:00Z"}, "name": "Exported"}'
    (tmp_path / "users.jsonl").write_text(
        "\n".join(line_template % key for key in ("u1", "u2"))
    )
    polled_docs = [
        document("u1", day(1), day(30), name="Older"),
        document("u2", day(21), name="Newer"),
    ]
    docs_df = make_df(spark, polled_docs, schemas.USER_DOCS_SCHEMA)
    streaming_warehouse = replace(warehouse, root=f"{warehouse.root}-streamed")
    for target in (warehouse, streaming_warehouse):
        stage_exports(target, {"users": str(tmp_path / "users.jsonl")})
    stage_late_changes(warehouse, STG_USERS, docs_df)
    stage_document_batch(
        streaming_warehouse, STG_USERS, MicroBatch("users", docs_df, 0)
    )
    for target in (warehouse, streaming_warehouse):
        assert collect_sorted(
            target.read(STG_USERS), "get_json_object(object_value, '$.name')"
        ) == [("Exported",), ("Newer",)]


def test_late_payment_prunes_order_and_fact_partitions_to_its_month(
    warehouse, sources_of, configure
):
    tables = worked_example()
    tables["order_docs"] = [
        order(f"o{n}", day(4), "r1", "u1", f"2022-{n:02d}-02") for n in range(1, 11)
    ]
    tables["outbox"] = [
        make_payment_event(n, f"o{n}", item("p1", 100)) for n in range(1, 11)
    ]
    load_star(warehouse, StarFeeds.polled(sources_of(**tables)))
    tables["outbox"].append(make_payment_event(11, "o3", item("p2", 20)))
    load_star(warehouse, StarFeeds.polled(sources_of(**tables)))

    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.tillhouse.rowsToShuffle": "0",
        }
    )
    fact_table = warehouse.table(FCT_PRODUCT_SALES)
    affected_days = AffectedDays(
        warehouse.table(DM_ORDERS), fact_table.changes(since=1)
    )
    # Corrupt the other months' files so that any read of those partitions fails.
    for path in Path(warehouse.root).rglob("order_month=*/*.parquet"):
        if path.parent.name != "order_month=2022-03-01":
            path.write_text("not Parquet")
    orders_df = affected_days.orders()
    sales_df = affected_days.facts(fact_table, orders_df)
    assert collect_sorted(sales_df, "order_key", "product_id") == [
        ("o3", "p1"),
        ("o3", "p2"),
    ]
    scans = [
        line
        for line in (get_query_plan(orders_df) + get_query_plan(sales_df)).splitlines()
        if "FileScan" in line
    ]
    assert all(
        "2022-03-01" in scan.partition("PartitionFilters")[2].partition("]")[0]
        for scan in scans
    )


def test_outlier_keys_do_not_cause_full_table_scan(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    spark.range(10_000).write.parquet(str(tmp_path / "numbers"))
    stored_df = spark.read.parquet(str(tmp_path / "numbers"))
    filtered_df = build_key_filter(stored_df.where("id = 5 OR id >= 9900"), ["id"])(
        stored_df
    )
    pushed_filters = get_query_plan(filtered_df).partition("PushedFilters")[2]
    assert (
        filtered_df.count() == 101
        and "LessThanOrEqual(id,5)" in pushed_filters
        and "GreaterThanOrEqual(id,9900)" in pushed_filters
    )


def test_payload_is_stored_once_for_multiple_rejected_items(warehouse, sources_of):
    tables = worked_example() | {
        "outbox": [
            make_payment_event(1, "o1", item("p1", 1), item("x", 1), item("y", 1))
        ]
    }
    load_star(warehouse, StarFeeds.polled(sources_of(**tables)))
    rejects_df = warehouse.table(FCT_PRODUCT_SALES).rejects()
    assert collect_sorted(rejects_df, "position", "event_value IS NOT NULL") == [
        (1, True),
        (2, False),
    ]
