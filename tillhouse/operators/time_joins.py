"""Temporal joins whose cost scales with the output size rather than the per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tillhouse.functions.times import (
    seconds_between,
    time_bucket,
    timestamp_ntz_literal,
)
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.history import OPEN_END_TS
from tillhouse.operators.lookups import join_in_tiles, lookup_join
from tillhouse.operators.sequences import Sequences, find_hot_keys, max_before
from tillhouse.session import limit, materialize

# Bin sizes in seconds, from one second to more than the full timestamp range.
BIN_SIZES = [16**power for power in range(11)]


def as_of_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    start_col: str,
    rank_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col`: the key's highest lookup row by `rank_by` with `start_col <= time_col`.

    The struct is null if there is no match or the row's key or time is null. Both inputs are
    unioned and ordered by time per key, and a running maximum forward-fills the best match.
    """
    fields = [
        *rank_by,
        *[column for column in lookup_df.columns if column not in (*key, *rank_by)],
    ]
    candidates = lookup_df.dropna(subset=[*key, start_col]).select(
        *key,
        col(start_col).alias("_time"),
        struct(*fields).alias("_offer"),
        F.hash(*rank_by).alias("_tie"),
    )
    # The hash only lets range partitioning split rows with equal timestamps; their order doesn't affect the result.
    probe_rows = df.withColumns({"_time": col(time_col), "_tie": F.hash(*df.columns)})
    combined = probe_rows.unionByName(candidates, allowMissingColumns=True).withColumn(
        "_asks", isnull("_offer")
    )
    forward_filled = Sequences.of(combined, key, ["_time", "_asks", "_tie"]).scan(
        **{output_col: max_before("_offer")}
    )
    return forward_filled.rows.where("_asks").select(*df.columns, output_col)


def join_version_as_of(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col`: the key's highest version with `active_from <= time_col < active_to`, or null.

    Each version ends where the next one starts, so the highest version that has started is also the
    highest one active at that time, even if intervals overlap.
    """
    joined = as_of_join(
        df, history, key, time_col, "active_from", ["version"], output_col
    )
    resolved = joined.withColumn(
        output_col, when(col(time_col) < col(output_col)["active_to"], col(output_col))
    )
    past_open_end = history.where(col("active_to") > timestamp_ntz_literal(OPEN_END_TS))
    if past_open_end.isEmpty():
        return resolved
    # A closed version can end later than the latest version only if a change is dated after OPEN_END_TS.
    needs_fallback = coalesce(
        isnull(output_col) & (col(time_col) >= timestamp_ntz_literal(OPEN_END_TS)),
        lit(False),
    )
    versions = past_open_end.select(
        *key,
        "active_from",
        "active_to",
        struct(*resolved.schema[output_col].dataType.names).alias(output_col),
    )
    instants = (
        resolved.where(needs_fallback)
        .select(*key, col(time_col).alias("active_from"))
        .distinct()
    )
    instants = instants.withColumn(
        "active_to", expr("active_from + INTERVAL 1 MICROSECOND")
    )
    active_versions = overlap_join(instants, versions, key).select(
        *key, col("valid_from").alias(time_col), output_col
    )
    latest_versions = keep_last(
        active_versions, [*key, time_col], [f"{output_col}.version"]
    )
    return resolved.where(~needs_fallback).unionByName(
        lookup_join(
            resolved.where(needs_fallback).drop(output_col),
            latest_versions,
            [*key, time_col],
        )
    )


def overlap_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join overlapping versions of two histories, returning each intersection as `[valid_from, valid_to)`.

    If the right side has few versions per key, an equi-join on the key is efficient enough.
    Otherwise, a binned range join compares only intervals that share a time bin.
    """
    left = _prepare_intervals(left, "_left")
    right = _prepare_intervals(right, "_right")
    overlap_start = greatest("_left_from", "_right_from")
    if _has_hot_keys(right, key):
        pairs = _binned_range_join(left, right, key).where(
            time_bucket(overlap_start, col("_length")) == col("_cell")
        )
    else:
        pairs = lookup_join(left, right, key, "inner")
    return (
        pairs.withColumns(
            {"valid_from": overlap_start, "valid_to": least("_left_to", "_right_to")}
        )
        .where("valid_from < valid_to")
        .drop(
            "_left_from",
            "_left_to",
            "_right_from",
            "_right_to",
            "_length",
            "_cell",
            "_left_hosts",
        )
    )


def time_tolerance_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join rows on `key` that are at most `tolerance_seconds` apart, binning by time if `left` has hot keys."""
    tolerance = expr(f"INTERVAL {tolerance_seconds} SECONDS")
    earliest = col(right_time_col) - tolerance
    latest = col(right_time_col) + tolerance
    if _has_hot_keys(left, key):
        bin_size = max(2 * tolerance_seconds, 1)
        left = left.withColumn("_cell", time_bucket(col(left_time_col), bin_size))
        right = right.withColumn(
            "_cell",
            explode(
                sequence(time_bucket(earliest, bin_size), time_bucket(latest, bin_size))
            ),
        )
        pairs = join_in_tiles(left, right, [*key, "_cell"]).drop("_cell")
    else:
        pairs = lookup_join(right, left, key, "inner")
    return pairs.where(col(left_time_col).between(earliest, latest))


def _has_hot_keys(df: DataFrame, key: Sequence[str]) -> bool:
    return not find_hot_keys(
        df, key, limit(df.sparkSession, "partnersPerKey")
    ).isEmpty()


def _prepare_intervals(history: DataFrame, prefix: str) -> DataFrame:
    renames = {"active_from": f"{prefix}_from", "active_to": f"{prefix}_to"}
    return history.where("active_from < active_to").withColumnsRenamed(renames)


def _binned_range_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each interval pair at the smallest bin size that fits both; `_left_hosts` is true if `left` sets the size."""
    left_sets_bin_size = explode(
        expr("if(_step = 0, array(true, false), array(false))")
    )
    left = (
        _explode_to_bins(left, "_left")
        .withColumn("_left_hosts", left_sets_bin_size)
        .drop("_step")
    )
    right = (
        _explode_to_bins(right, "_right")
        .withColumn("_left_hosts", col("_step") > 0)
        .drop("_step")
    )
    return join_in_tiles(
        materialize(left), materialize(right), [*key, "_length", "_cell", "_left_hosts"]
    )


def _explode_to_bins(intervals: DataFrame, prefix: str) -> DataFrame:
    """Explode each interval into its one or two bins at every bin size that fits it; `_step` 0 is the smallest."""
    start = col(f"{prefix}_from")
    end = col(f"{prefix}_to")
    bin_sizes = F.filter(
        lit(BIN_SIZES), lambda bin_size: bin_size > seconds_between(start, end)
    )
    bins = sequence(
        time_bucket(start, col("_length")), time_bucket(end, col("_length"))
    )
    return intervals.select(
        "*", posexplode(bin_sizes).alias("_step", "_length")
    ).withColumn("_cell", explode(bins))
