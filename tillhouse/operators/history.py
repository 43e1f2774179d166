"""SCD Type 2 history tables: one row per version of a key, valid in `[active_from, active_to)`."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.sequences import (
    Sequences,
    lead_value,
    max_before,
    previous,
    sum_before,
)

# Sentinel `active_to` for a version that has not been superseded.
OPEN_END_TS = "2099-12-31 00:00:00"


@dataclass(frozen=True)
class Scd2Config:
    """Configuration for deriving SCD2 versions from change records.

    A key's first change opens a version, as does any change whose `tracked` columns differ from the
    previous one in `order`, using null-safe equality. The `time` column becomes `active_from`. It is not
    checked for monotonicity, so a late-arriving change can produce an empty or inverted interval.
    """

    key: Sequence[str]
    tracked: Sequence[str]
    order: Sequence[str]
    time: str


def build_scd2_history(changes_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Return the changes that open a version, adding `version`, `active_from`, `active_to` and `is_current`."""
    return _number_versions(
        changes_df.withColumns({"active_from": col(config.time), "_step": lit(1)}),
        config,
    )


def merge_scd2_history(
    existing_df: DataFrame, changes_df: DataFrame, config: Scd2Config
) -> DataFrame:
    """Return the rows to upsert on (key, version) to apply `changes_df` to `existing_df`.

    These are the new versions and the existing versions they close. The upserted table equals
    `build_scd2_history` over all merged changes, regardless of batch boundaries. Every open version in
    `existing_df` is shuffled, so pre-filter a very large table to roughly the changed keys.
    """
    # The existing open version sorts first within its key, and its version number seeds the running count.
    current_df = (
        get_open_versions(existing_df)
        .withColumnRenamed("version", "_step")
        .withColumn("_new", lit(False))
    )
    new_df = changes_df.withColumns(
        {"active_from": col(config.time), "_step": lit(1), "_new": lit(True)}
    )
    combined_df = current_df.drop("active_to", "is_current").unionByName(
        new_df, allowMissingColumns=True
    )
    versions_df = _number_versions(
        combined_df, replace(config, order=["_new", *config.order])
    )
    return versions_df.where("_new OR NOT is_current").drop("_new")


def _number_versions(changes_df: DataFrame, config: Scd2Config) -> DataFrame:
    state = struct(*config.tracked)
    versions = (
        Sequences.of(changes_df, config.key, config.order)
        .scan(_state_before=previous(state))
        .where(~state.eqNullSafe(col("_state_before")))
        .scan(
            _versions_before=sum_before("_step"), _next_from=lead_value("active_from")
        )
    )
    return versions.rows.withColumns(
        {
            "version": expr("int(coalesce(_versions_before, 0) + _step)"),
            "active_to": coalesce("_next_from", timestamp_ntz_literal(OPEN_END_TS)),
            "is_current": isnull("_next_from"),
        }
    ).drop("_step", "_state_before", "_versions_before", "_next_from")


def get_open_versions(history_df: DataFrame) -> DataFrame:
    """Return the open version of each key, which is the one that arrived last."""
    return history_df.where("is_current")


def get_latest_versions(history_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's version with the latest `active_from`. After a late-arriving change, this is not the open one."""
    return keep_last(history_df, key, ["active_from", "version"])


def detect_changes(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return keys that are 'new' or 'changed' in `incoming_df`, with `old_` and `new_` values of each tracked column.

    Keys must be unique in both inputs. Tracked columns are compared with null-safe equality.
    """
    old_df = existing_df.select(*key, struct(*tracked_cols).alias("old"))
    new_df = incoming_df.select(*key, struct(*tracked_cols).alias("new"))
    return (
        new_df.join(old_df, list(key), "left")
        .where("NOT old <=> new")
        .select(
            *key,
            expr("if(old IS NULL, 'new', 'changed') AS change"),
            *[
                col(side)[name].alias(f"{side}_{name}")
                for name in tracked_cols
                for side in ("old", "new")
            ],
        )
    )


def find_interval_violations(history_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return invalid versions with a `fault`: 'inverted', 'empty', or 'overlap' with another version of the key.

    With intervals sorted by start, one overlaps another if an earlier interval ends after its start
    or the next one starts before its end. This avoids a self-join.
    """
    degenerate_df = history_df.where("active_from >= active_to").withColumn(
        "fault", expr("if(active_from > active_to, 'inverted', 'empty')")
    )
    intervals = Sequences.of(
        history_df.where("active_from < active_to"), key, ["active_from", "version"]
    ).scan(_reached=max_before("active_to"), _next_from=lead_value("active_from"))
    overlapping_df = intervals.rows.where(
        "_reached > active_from OR _next_from < active_to"
    ).drop("_reached", "_next_from")
    return degenerate_df.unionByName(overlapping_df.withColumn("fault", lit("overlap")))
