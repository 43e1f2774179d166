"""Tests for staging loads. The malformed export lines are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.samples import day, document, make_df, worked_example
from tests.support import collect_sorted
from tillhouse.operators.constraints import DataQualityError
from tillhouse.plans.dimensional.recovery import stop_before_commit
from tillhouse.plans.exports.lines import canonicalize_lines, conform_orders
from tillhouse.plans.staging import queries
from tillhouse.plans.staging.bonus_system import (
    STG_BONUS_USERS,
    STG_EVENTS,
    STG_RANKS,
    stage_bonus_users,
    stage_events,
    stage_rank_pages,
    stage_ranks,
)
from tillhouse.plans.staging.documents import STG_USERS, stage_documents, stage_exports
from tillhouse.plans.staging.event_archive import (
    EVENTS_BY_DAY,
    read_all_events,
    compact_events,
    build_day_manifest,
)
from tillhouse.sources import schemas
from tillhouse.sources.exports import list_export_folders
from tillhouse.sources.feeds import CollectionFeed, CursorFeed, LoadReport
from tillhouse.sources.folder import Sources


def ranks(spark, **bonus_percents):
    rows = [
        (ord(name), name, Decimal(percent), Decimal(0))
        for name, percent in bonus_percents.items()
    ]
    return make_df(spark, rows, schemas.BONUS_RANKS_SCHEMA)


def test_invalid_rank_rejects_entire_batch(spark, warehouse):
    stage_ranks(warehouse, ranks(spark, a=1, b=2))
    rejected_report = stage_ranks(warehouse, ranks(spark, a=5, c=-1))
    assert rejected_report == LoadReport(2, 0, 1, {"bonus_percent non_negative": 1})
    stage_ranks(warehouse, ranks(spark, b=3))
    assert collect_sorted(warehouse.read(STG_RANKS), "name", "bonus_percent") == [
        ("a", 1),
        ("b", 3),
    ]


def test_rank_paging_stops_and_resumes_at_rejected_page(spark, warehouse):
    stage_rank_pages(warehouse, ranks(spark, a=1, b=1, c=-1, d=1, e=1), page_size=2)
    assert collect_sorted(warehouse.read(STG_RANKS), "name") == [("a",), ("b",)]
    reports = stage_rank_pages(warehouse, ranks(spark, a=9, c=1, d=1, e=1), page_size=2)
    assert [report.rows_written for report in reports] == [2, 1, 0]
    assert collect_sorted(warehouse.read(STG_RANKS), "bonus_percent") == [(1,)] * 5


def test_bonus_users_are_overwritten_unless_load_fails(spark, warehouse):
    accounts_df = make_df(
        spark, [(1, "u1"), (2, "u1"), (3, None), (4, "")], schemas.BONUS_USERS_SCHEMA
    )
    assert stage_bonus_users(warehouse, accounts_df) == LoadReport(4, 2, 1)
    with pytest.raises(DataQualityError):
        stage_bonus_users(warehouse, accounts_df.where("id > 2"), strict=True)
    assert collect_sorted(warehouse.read(STG_BONUS_USERS)) == [("",), ("u1",)]
    stage_bonus_users(warehouse, accounts_df.limit(0))
    assert collect_sorted(warehouse.read(STG_BONUS_USERS)) == []


def test_event_with_null_timestamp_advances_cursor_unless_strict(spark, warehouse):
    feed = CursorFeed(
        "outbox",
        make_df(
            spark,
            [(1, day(1), "a", "{cut"), (5, None, "a", "{}")],
            schemas.OUTBOX_SCHEMA,
        ),
    )
    with pytest.raises(DataQualityError, match="event_ts not_null"):
        stage_events(warehouse, feed, strict=True)
    assert warehouse.table(STG_EVENTS).cursors == {}
    assert [stage_events(warehouse, feed) for _ in range(2)] == [
        LoadReport(2, 1, 1),
        LoadReport(),
    ]
    assert warehouse.table(STG_EVENTS).cursors == {"outbox": {"last_loaded_id": 5}}
    assert collect_sorted(warehouse.table(STG_EVENTS).rejects(), "id", "reason") == [
        (5, "event_ts not_null")
    ]


def test_bonus_system_starts_from_saved_cursor_then_tracks_its_own(
    spark, warehouse, sources_of
):
    folder = sources_of(
        **worked_example(), wf_settings=[(1, "outbox", '{"last_loaded_id": 4}')]
    ).folder
    reports = [
        queries.stg_bonus_system(spark, folder, warehouse.root).where(
            "load_name = 'events'"
        )
        for _ in range(2)
    ]
    assert [collect_sorted(report) for report in reports] == [
        [("events", 2, 0, 2, 6)],
        [("events", 0, 0, 2, 6)],
    ]


def test_document_paging_includes_ties_preserves_ids_and_misses_late_changes(
    spark, warehouse
):
    def stage_next_page(docs):
        feed = CollectionFeed(
            "users", make_df(spark, docs, schemas.USER_DOCS_SCHEMA), page_size=2
        )
        return stage_documents(warehouse, STG_USERS, feed).rows_read

    tied_ts = day(2).replace(microsecond=250)
    docs = [document(key, tied_ts) for key in "cba"] + [document("d", day(3))]
    assert stage_next_page(docs) == 3
    initial_ids = collect_sorted(warehouse.read(STG_USERS), "id", "object_id")
    docs += [document("late", tied_ts, day(9)), document("a", day(4))]
    docs += [document("b", day(5)), document("b", day(1), day(9))]
    assert [stage_next_page(docs), stage_next_page(docs)] == [2, 0]
    staged_rows = collect_sorted(
        warehouse.read(STG_USERS), "id", "object_id", "update_ts", "last_run"
    )
    assert [row[:2] for row in staged_rows[:3]] == initial_ids
    assert [row[1:] for row in staged_rows] == [
        ("a", day(4), 2),
        ("b", tied_ts, 1),
        ("c", tied_ts, 1),
        ("d", day(3), 2),
    ]


@pytest.mark.parametrize(
    "query, feed",
    [(queries.stg_orders, "order_docs"), (queries.stg_restaurants, "restaurant_docs")],
)
def test_staged_json_contains_full_document_with_sorted_keys(
    spark, sources_of, query, feed
):
    def to_staged_format(value):
        if isinstance(value, dict):
            return [
                (key, to_staged_format(value[key]))
                for key in sorted(value)
                if key != "polled_ts"
            ]
        if isinstance(value, list):
            return [to_staged_format(item) for item in value]
        return f"{value:%F %T}" if isinstance(value, datetime) else value

    sources = sources_of(**generate_edge_case_tables(seed=2))
    source_docs = [
        to_staged_format(doc)
        for doc in sources.document_feeds[feed].toArrow().to_pylist()
    ]
    staged_rows = query(spark, sources.folder).collect()
    assert staged_rows and len({row.id for row in staged_rows}) == len(staged_rows)
    assert all(
        json.loads(row.object_value, parse_float=Decimal, object_pairs_hook=list)
        in source_docs
        for row in staged_rows
    )


def test_export_staging_is_idempotent_and_quarantines_invalid_lines(
    spark, warehouse, tmp_path
):
    def make_export_line(object_id, update_ts, **fields):
        return json.dumps(
            {"update_ts": {"$date": update_ts}, "_id": {"$oid": object_id}, **fields}
        )

    latest_line = make_export_line(
        "u1", "2024-01-02T00:00:00.5Z", extra={"b": 1, "a": "щи"}
    )
    invalid_lines = {
        "": "malformed",
        latest_line[:-3]: "malformed",
        make_export_line(5, "2024-01-01T00:00:00Z"): "bad_id",
    }
    invalid_lines[make_export_line("u3", "2024-01-01T00:00:00")] = "bad_update_ts"
    lines = [
        make_export_line("u1", "2024-01-01T00:00:00Z"),
        latest_line,
        latest_line,
        make_export_line("u2", "2022-01-01T00:00:00Z"),
        *invalid_lines,
    ]
    (tmp_path / "export/users").mkdir(parents=True)
    (tmp_path / "export/users/part.jsonl").write_text("\n".join(lines))
    folders = list_export_folders(spark, str(tmp_path / "export"))

    assert [stage_exports(warehouse, folders)["users"] for _ in range(2)] == [
        LoadReport(8, 1, 4),
        LoadReport(8),
    ]
    table = warehouse.table(STG_USERS)
    expected_json = (
        '{"_id":"u1","extra":{"a":"щи","b":1},"update_ts":"2024-01-02 00:00:00"}'
    )
    assert collect_sorted(table.read(), "object_value", "line_count") == [
        (expected_json, 3)
    ]
    assert collect_sorted(table.read(), "update_ts") == [
        (datetime(2024, 1, 2, microsecond=500_000),)
    ]
    assert dict(collect_sorted(table.rejects())) == invalid_lines


def test_duplicate_export_lines_reference_first_occurrence_in_collection(spark):
    json_lines = [
        '{"_id": {"$oid": "x"}, "n": 1}',
        '{"n":1.0,"_id":"\\u0078"}',
        '{"_id": "x", "n": 1, "m": null}',
    ]
    user_rows = [
        (n, "users", text) for n, text in enumerate([*json_lines, '{"_id": 1}', "["])
    ]
    lines_df = make_df(
        spark, [*user_rows, (9, "orders", json_lines[0])], schemas.DOC_EXPORT_SCHEMA
    )
    actual = collect_sorted(
        canonicalize_lines(lines_df), "line_id", "object_id", "first_line_id"
    )
    assert actual == [(0, "x", 0), (1, "x", 0), (2, "x", 2), (3, None, 3), (9, "x", 9)]
    with pytest.raises(DataQualityError, match="bad_update_ts"):
        conform_orders(lines_df, strict=True)


def test_compaction_stores_each_event_once_in_its_date_partition(spark, warehouse):
    events = [
        (1, day(1), "a", "щи"),
        (2, None, "a", None),
        (3, day(2), None, "{}"),
        (4, day(1, 23), "late", "x"),
    ]
    for batch in (events[:1], events[1:3]):
        warehouse.table(STG_EVENTS).append(make_df(spark, batch, schemas.OUTBOX_SCHEMA))
    assert stop_before_commit(
        warehouse,
        lambda failing_warehouse: compact_events(failing_warehouse, STG_EVENTS),
    )
    assert warehouse.read(EVENTS_BY_DAY).isEmpty()
    compact_events(warehouse, STG_EVENTS)
    warehouse.table(STG_EVENTS).append(
        make_df(spark, events[3:], schemas.OUTBOX_SCHEMA)
    )
    assert (
        collect_sorted(read_all_events(warehouse, STG_EVENTS).drop("event_date"))
        == events
    )
    assert [compact_events(warehouse, STG_EVENTS).rows_written for _ in range(2)] == [
        1,
        0,
    ]
    for resent_event in events[:2]:
        warehouse.table(STG_EVENTS).upsert(
            make_df(spark, [resent_event], schemas.OUTBOX_SCHEMA)
        )
        compact_events(warehouse, STG_EVENTS)

    archived_df = warehouse.read(EVENTS_BY_DAY)
    assert collect_sorted(archived_df.drop("event_date")) == events
    assert collect_sorted(build_day_manifest(archived_df)) == [
        (None, 1, 2, 2, 0),
        (day(1).date(), 2, 1, 4, 5),
        (day(2).date(), 1, 3, 3, 2),
    ]
    assert all("/event_date=" in path for path in archived_df.inputFiles())


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_sources_support_non_parquet_formats(spark, sources_of, tmp_path, file_format):
    parquet_sources = sources_of(**generate_edge_case_tables(seed=2))
    converted_sources = Sources(spark, str(tmp_path), file_format=file_format)
    for table in ("order_docs", "outbox", "bonus_ranks"):
        df = getattr(parquet_sources, table)
        writer = df.write.format(file_format).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        )
        writer.save(f"{tmp_path}/{table}.{file_format}")
        assert (
            getattr(converted_sources, table).toArrow().to_pylist()
            == df.toArrow().to_pylist()
        )
