"""Test ordered scans, SCD2 history and temporal joins against plain Python, with and without splitting hot keys."""

import random
from datetime import datetime, timedelta

import pytest

from tests.samples import day, make_df
from tests.support import collect_sorted
from tillhouse.operators.history import (
    Scd2Config,
    build_scd2_history,
    detect_changes,
    find_interval_violations,
)
from tillhouse.operators.sequences import (
    Sequences,
    lead_value,
    max_before,
    previous,
    sum_before,
)
from tillhouse.operators.time_joins import (
    as_of_join,
    overlap_join,
    join_version_as_of,
    time_tolerance_join,
)

pytestmark = pytest.mark.usefixtures("any_size")

OPEN_END = datetime(2099, 12, 31)
NAME_TRACKING = Scd2Config(["key"], ["name"], ["arrival"], "at")
CHANGES_SCHEMA = "key string, arrival int, name string, at timestamp_ntz"
INTERVALS_SCHEMA = (
    "key string, version int, active_from timestamp_ntz, active_to timestamp_ntz"
)
POINTS_SCHEMA = "key string, number int, at timestamp_ntz"


def random_time(rng):
    return day(1) + timedelta(
        seconds=rng.randint(-6, 6) * rng.choice([0.5, 3600, 86400 * 400, 86400 * 9000])
    )


def random_history(rng):
    """Generate SCD2 versions in which each interval ends where the next one starts.

    Start times are not in chronological order, and some fall after OPEN_END.
    """
    versions = []
    for key, count in {"hot": 40, "b": 4, "c": 1}.items():
        starts = [random_time(rng) for _ in range(count)]
        versions += [
            (key, version, *interval)
            for version, interval in enumerate(
                zip(starts, [*starts[1:], OPEN_END]), start=1
            )
        ]
    return versions


def random_points(rng):
    keys = ["hot", "hot", "b", "c", "unknown", None]
    return [
        (
            rng.choice(keys),
            point_id,
            rng.choice([*[random_time(rng)] * 8, OPEN_END, None]),
        )
        for point_id in range(150)
    ]


def test_scan_computes_window_functions_across_all_rows_per_key(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, f"k{n}"]), n, rng.randint(-9, 9))
        for n in range(200)
    ]
    scanned = Sequences.of(
        make_df(spark, rows, "key string, n int, value int"), ["key"], ["n"]
    ).scan(
        before=previous("value"),
        after=lead_value("value"),
        total=sum_before("value"),
        top=max_before("value"),
    )
    expected = []
    for key, n, _ in rows:
        preceding = [
            value for other_key, m, value in rows if other_key == key and m < n
        ]
        following = [
            value for other_key, m, value in rows if other_key == key and m > n
        ]
        preceding_stats = (
            (preceding[-1], sum(preceding), max(preceding))
            if preceding
            else (None, None, None)
        )
        expected.append((n, following[0] if following else None, *preceding_stats))
    assert (
        collect_sorted(scanned.rows, "n", "after", "before", "total", "top") == expected
    )


def test_scd2_history_creates_version_when_tracked_value_changes(spark):
    changes = [
        ("k", n, name, day(n))
        for n, name in enumerate(["A", "A", None, None, "", "A"], start=1)
    ]
    history_df = build_scd2_history(
        make_df(spark, changes, CHANGES_SCHEMA), NAME_TRACKING
    )
    assert collect_sorted(
        history_df, "version", "name", "active_from", "active_to", "is_current"
    ) == [
        (1, "A", day(1), day(3), False),
        (2, None, day(3), day(5), False),
        (3, "", day(5), day(6), False),
        (4, "A", day(6), OPEN_END, True),
    ]


def test_change_detection_is_null_safe(spark):
    stored_df = make_df(
        spark,
        [("same", None), ("filled", None), ("gone", "x")],
        "key string, name string",
    )
    incoming_df = make_df(
        spark,
        [("same", None), ("filled", ""), ("added", None)],
        "key string, name string",
    )
    changes_df = detect_changes(stored_df, incoming_df, ["key"], ["name"])
    assert collect_sorted(changes_df) == [
        ("added", "new", None, None),
        ("filled", "changed", None, ""),
    ]


def test_join_version_as_of_selects_highest_valid_version(spark):
    rng = random.Random(2)
    versions = random_history(rng)
    points = random_points(rng)
    history_df = make_df(spark, versions, INTERVALS_SCHEMA)
    joined_df = join_version_as_of(
        make_df(spark, points, POINTS_SCHEMA), history_df, ["key"], "at", "hit"
    )
    assert collect_sorted(joined_df, "number", "hit.version") == [
        (
            point_id,
            max(
                (
                    v
                    for k, v, start, end in versions
                    if k == key and ts and start <= ts < end
                ),
                default=None,
            ),
        )
        for key, point_id, ts in points
    ]


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    lookup_rows = [
        ("k", 1, day(2)),
        ("k", 2, day(2)),
        ("k", 3, day(4)),
        ("k", 4, None),
        (None, 5, day(1)),
    ]
    lookup_df = make_df(spark, lookup_rows, POINTS_SCHEMA)
    points = [
        ("k", 1, day(1)),
        ("k", 2, day(2)),
        ("k", 3, day(5)),
        ("k", 4, None),
        (None, 5, day(5)),
    ]
    joined_df = as_of_join(
        make_df(spark, points, POINTS_SCHEMA),
        lookup_df,
        ["key"],
        "at",
        "at",
        ["at", "number"],
        "hit",
    )
    assert collect_sorted(joined_df, "number", "hit.number") == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, None),
        (5, None),
    ]


def test_overlap_join_returns_each_overlapping_pair_once(spark):
    rng = random.Random(3)
    left = random_history(rng)
    right = random_history(rng)
    right_df = make_df(spark, right, INTERVALS_SCHEMA).withColumnRenamed(
        "version", "other"
    )
    joined_df = overlap_join(make_df(spark, left, INTERVALS_SCHEMA), right_df, ["key"])
    assert collect_sorted(
        joined_df, "key", "version", "other", "valid_from", "valid_to"
    ) == sorted(
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in left
        for b in right
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    )


def test_interval_violations_include_overlaps_between_any_two_versions(spark):
    versions = random_history(random.Random(4))

    def classify_violation(key, version, start, end):
        if start >= end:
            return "empty" if start == end else "inverted"
        other_intervals = [
            row[2:] for row in versions if row[0] == key and row[1] != version
        ]
        return (
            "overlap"
            if any(
                max(other_start, start) < min(other_end, end)
                for other_start, other_end in other_intervals
            )
            else None
        )

    violations_df = find_interval_violations(
        make_df(spark, versions, INTERVALS_SCHEMA), ["key"]
    )
    expected = sorted(
        (*row[:2], classify_violation(*row))
        for row in versions
        if classify_violation(*row)
    )
    assert collect_sorted(violations_df, "key", "version", "fault") == expected


def test_time_tolerance_join_returns_each_matching_pair_once(spark):
    rng = random.Random(5)
    left = random_points(rng)
    right = random_points(rng)
    right_df = make_df(spark, right, POINTS_SCHEMA).toDF("key", "other", "other_at")
    joined_df = time_tolerance_join(
        make_df(spark, left, POINTS_SCHEMA), right_df, ["key"], "at", "other_at", 7200
    )
    assert collect_sorted(joined_df, "number", "other") == sorted(
        (a[1], b[1])
        for a in left
        for b in right
        if None not in a + b and a[0] == b[0] and abs(a[2] - b[2]) <= timedelta(hours=2)
    )
