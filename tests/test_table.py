"""Tests for table storage: atomic commits, merges and constraints."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.samples import day, make_df
from tests.support import collect_sorted
from tillhouse.operators.constraints import (
    DataQualityError,
    conform_to_schema,
    count_violations,
    non_negative,
    not_null,
    unique,
)
from tillhouse.operators.history import Scd2Config
from tillhouse.plans.dimensional.recovery import stop_before_commit
from tillhouse.plans.dimensional.tables import VALIDITY_SCHEMA
from tillhouse.storage import files, merges
from tillhouse.storage.table import ConcurrentWriteError, TableSpec
from tillhouse.storage.warehouse import Warehouse

PAIRS_SPEC = TableSpec(
    "pairs",
    "key string, value int",
    key=("key",),
    reject_schema="key string, value int",
)
WRITES_SCHEMA = "key string, value int, arrival int, at timestamp_ntz"

batches = st.lists(
    st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from([1, 2, None]))),
    min_size=2,
    max_size=3,
)
RECURRING_VALUE_BATCHES = [
    [("b", 1), ("a", 1), ("a", 1), ("a", 2)],
    [("a", 2), ("c", None), ("a", 1), ("b", None)],
    [("c", None)],
]


def pairs(spark, *rows):
    return make_df(spark, rows, PAIRS_SPEC.schema)


def make_batch_dfs(spark, batches):
    arrival_seq = iter(range(10**6))
    return [
        make_df(
            spark,
            [(*row, n, day(1, n)) for row, n in zip(batch, arrival_seq)],
            WRITES_SCHEMA,
        )
        for batch in batches
    ]


def test_interrupted_write_leaves_rows_rejects_and_cursor_unchanged(spark, warehouse):
    warehouse.table(PAIRS_SPEC).append(pairs(spark, ("a", 1)), {"load": {"at": 1}})

    def write(target_warehouse):
        target_warehouse.table(PAIRS_SPEC).upsert(
            pairs(spark, ("a", 2)), {"load": {"at": 2}}, pairs(spark, ("bad", 0))
        )

    assert stop_before_commit(warehouse, write)
    table = warehouse.table(PAIRS_SPEC)
    assert (
        collect_sorted(table.read()),
        collect_sorted(table.rejects()),
        table.cursors,
    ) == ([("a", 1)], [], {"load": {"at": 1}})
    assert len(table.unused_folders()) == 2
    write(warehouse)
    table = warehouse.table(PAIRS_SPEC)
    assert (collect_sorted(table.read()), collect_sorted(table.rejects())) == (
        [("a", 2)],
        [("bad", 0)],
    )


def test_concurrent_write_fails_and_open_reader_keeps_its_snapshot(spark, warehouse):
    warehouse.table(PAIRS_SPEC).append(pairs(spark, ("a", 1)))
    stale_table = warehouse.table(PAIRS_SPEC)
    warehouse.table(PAIRS_SPEC).overwrite(pairs(spark, ("b", 2)))
    assert collect_sorted(stale_table.read()) == [("a", 1)]
    with pytest.raises(ConcurrentWriteError):
        stale_table.append(pairs(spark, ("c", 3)))
    assert collect_sorted(warehouse.read(PAIRS_SPEC)) == [("b", 2)]


@pytest.mark.parametrize("base_rows", [1, 100])
def test_compaction_preserves_rows_and_change_feed(
    spark, warehouse, monkeypatch, base_rows
):
    monkeypatch.setattr("tillhouse.storage.table.MAX_FOLDERS", 4)
    table = warehouse.table(PAIRS_SPEC)
    unchanged_rows = sorted((f"k{n}", 0) for n in range(base_rows))
    table.append(pairs(spark, (None, 0), *unchanged_rows))
    for value in range(1, 5):
        table.upsert(pairs(spark, (None, value), (f"a{value % 2}", value)))
        table.append(
            pairs(spark, (f"b{value}", 0)), rejects=pairs(spark, ("bad", value))
        )
    changed_rows = [
        (None, 4),
        ("a0", 4),
        ("a1", 3),
        ("b1", 0),
        ("b2", 0),
        ("b3", 0),
        ("b4", 0),
    ]
    assert table.unused_folders()
    assert collect_sorted(table.read()) == changed_rows + unchanged_rows
    table.compact()
    assert collect_sorted(table.read()) == changed_rows + unchanged_rows
    assert collect_sorted(table.changes(since=1)) == changed_rows
    assert collect_sorted(table.rejects(), "value") == [(1,), (2,), (3,), (4,)]
    assert table.count() == base_rows + 7


def test_auto_compaction_has_logarithmic_write_amplification_and_skips_bulk_load(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.table.MAX_FOLDERS", 4)
    table = warehouse.table(PAIRS_SPEC)
    table.append(pairs(spark, *[(f"bulk{n}", 0) for n in range(10)]))
    for load_id in range(1, 34):
        table.append(pairs(spark, (f"k{load_id}", load_id)))
    writes_per_key = Counter(pq.read_table(f"{table.path}/data")["key"].to_pylist())
    assert writes_per_key["bulk0"] == 1 and 2 < max(writes_per_key.values()) <= 1 + 5
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 1 + 6
    assert table.read().distinct().count() == table.count() == 43


def test_opening_table_fails_when_stored_schema_lacks_declared_column(warehouse):
    warehouse.create(PAIRS_SPEC)
    with pytest.raises(ValueError, match="without month"):
        warehouse.table(replace(PAIRS_SPEC, schema=f"{PAIRS_SPEC.schema}, month date"))


def test_opening_table_finds_latest_commit_with_few_file_checks(warehouse, monkeypatch):
    table = warehouse.table(PAIRS_SPEC)
    original_exists = files.exists
    checked_paths = []
    monkeypatch.setattr(
        files,
        "exists",
        lambda spark, path: checked_paths.append(path) or original_exists(spark, path),
    )
    for version in range(1, 70):
        table.save_cursors({"load": {"at": version}})
        checked_paths.clear()
        assert (
            warehouse.table(PAIRS_SPEC).cursors == {"load": {"at": version}}
            and len(checked_paths) <= 14
        )


def test_retired_rejects_stay_removed_after_compaction_unless_rejected_again(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.table.MAX_FOLDERS", 3)
    table = warehouse.table(
        replace(
            PAIRS_SPEC, reject_schema="key string, reason string", reject_key=("key",)
        )
    )
    expected = {}
    for rejected_keys, retired_keys in [
        ("abcdefghijklmnop", ""),
        ("", "ab"),
        ("c", "c"),
        ("a", "d"),
        ("", "ce"),
        ("q", ""),
    ]:
        rejects = {key: f"at {table.version}" for key in rejected_keys}
        expected = {
            key: reason for key, reason in expected.items() if key not in retired_keys
        } | rejects
        retired_df = pairs(spark, *[(key, 0) for key in retired_keys])
        rejects_df = make_df(spark, rejects.items(), table.spec.reject_schema)
        write_result = table.append(
            retired_df.limit(0), rejects=rejects_df, retired=retired_df
        )
        assert (write_result.rejects, collect_sorted(table.rejects())) == (
            len(rejects),
            sorted(expected.items()),
        )
    table.compact()
    assert collect_sorted(table.rejects()) == sorted(expected.items())


@given(batches)
@example(RECURRING_VALUE_BATCHES)
def test_upsert_keeps_latest_row_regardless_of_batching(spark, batches):
    table = Warehouse.scratch(spark).table(PAIRS_SPEC)
    for batch_df in make_batch_dfs(spark, batches):
        merges.upsert_latest_rows(table, batch_df, ["arrival"])
    assert collect_sorted(table.read()) == sorted(
        dict(row for batch in batches for row in batch).items()
    )


@given(batches)
@example(RECURRING_VALUE_BATCHES)
def test_insert_if_absent_keeps_first_row_and_assigns_increasing_ids(spark, batches):
    table = Warehouse.scratch(spark).table(
        replace(PAIRS_SPEC, schema=f"id bigint, {PAIRS_SPEC.schema}")
    )
    for batch_df in make_batch_dfs(spark, batches):
        merges.insert_if_absent(table, batch_df, ["arrival"])
    expected = {}
    for key, value in (row for batch in batches for row in batch):
        expected.setdefault(key, value)
    stored_rows = collect_sorted(table.read())
    assert [row[1:] for row in stored_rows] == list(expected.items())
    assert len({row[0] for row in stored_rows if row[0] > 0}) == len(stored_rows)


@given(batches)
@example(RECURRING_VALUE_BATCHES)
def test_scd2_merge_is_independent_of_batching_and_keeps_ids_stable(spark, batches):
    spec = TableSpec(
        "history",
        f"id bigint, key string, version int, value int, {VALIDITY_SCHEMA}",
        key=("key", "version"),
    )
    table = Warehouse.scratch(spark).table(spec)
    seen_ids = set()
    for batch_df in make_batch_dfs(spark, batches):
        merges.merge_scd2(
            table, batch_df, Scd2Config(["key"], ["value"], ["arrival"], "at")
        )
        seen_ids |= set(collect_sorted(table.read(), "id", "key", "version"))
    expected, current_by_key = [], {}
    for arrival, (key, value) in enumerate(row for batch in batches for row in batch):
        prev_row = current_by_key.get(key)
        if prev_row is None or prev_row[2] != value:
            current_by_key[key] = [
                key,
                prev_row[1] + 1 if prev_row else 1,
                value,
                day(1, arrival),
                None,
            ]
            expected.append(current_by_key[key])
            if prev_row:
                prev_row[4] = day(1, arrival)
    stored_rows = collect_sorted(
        table.read(),
        "id",
        "key",
        "version",
        "value",
        "active_from",
        "if(is_current, NULL, active_to)",
    )
    assert [list(row[1:]) for row in stored_rows] == expected
    assert len(seen_ids) == len(stored_rows)


def test_composite_keys_containing_null_never_conflict(spark, warehouse):
    table = warehouse.table(PAIRS_SPEC)
    for batch_df in make_batch_dfs(
        spark, [[("a", 1), ("a", 1), ("a", None)], [("a", 1), ("a", None), ("a", 2)]]
    ):
        merges.insert_ignoring_conflicts(table, batch_df, ["key", "value"], ["arrival"])
    assert collect_sorted(table.read()) == [
        ("a", None),
        ("a", None),
        ("a", 1),
        ("a", 2),
    ]


def test_constraint_violations_are_counted_and_block_writes(spark, warehouse):
    rules = (*unique("key"), *not_null("key"), *non_negative("value"))
    invalid_df = pairs(spark, ("a", -1), ("a", None), (None, 0), (None, 0))
    assert collect_sorted(count_violations(invalid_df, rules)) == [
        ("key", "not_null", 4, 2),
        ("key", "unique", 4, 1),
        ("value", "non_negative", 4, 1),
    ]
    with pytest.raises(DataQualityError, match="key unique"):
        warehouse.table(replace(PAIRS_SPEC, rules=rules)).append(invalid_df)
    assert warehouse.table(PAIRS_SPEC).version == 0


def test_unique_constraint_is_enforced_across_writes(spark, warehouse, any_size):
    table = warehouse.table(replace(PAIRS_SPEC, rules=unique("key", "value")))
    table.append(pairs(spark, ("a", 1), ("b", None)))
    with pytest.raises(DataQualityError, match="key unique"):
        table.append(pairs(spark, ("a", 2)))
    with pytest.raises(DataQualityError, match="value unique"):
        table.upsert(pairs(spark, ("b", 1)))
    table.upsert(pairs(spark, ("a", 1), ("c", None)))
    assert collect_sorted(table.read()) == [("a", 1), ("b", None), ("c", None)]


def test_read_for_matches_null_keys_at_any_size(spark, warehouse, any_size):
    table = warehouse.table(PAIRS_SPEC)
    table.append(pairs(spark, (None, 1), ("", 2), ("щ", 3)))
    batch_df = pairs(spark, (None, 0), ("", 0), ("щ", 0))
    assert collect_sorted(table.read_for(batch_df, ["key"])) == [
        (None, 1),
        ("", 2),
        ("щ", 3),
    ]


def test_conform_to_schema_casts_fills_defaults_and_fails_on_invalid_casts(spark):
    schema = "id bigint, amount decimal(19,5)"
    raw_df = make_df(spark, [("7", "x")], "id string, extra string")
    assert collect_sorted(conform_to_schema(raw_df, schema, {"amount": 0})) == [
        (7, Decimal(0))
    ]
    with pytest.raises(SparkRuntimeException, match="id can't hold seven"):
        conform_to_schema(
            make_df(spark, [("seven",)], "id string"), schema, {"amount": 0}
        ).collect()
