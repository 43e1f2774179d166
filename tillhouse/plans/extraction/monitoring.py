"""Feed monitoring: pending rows, late-arriving data and changes missed by a timestamp cursor."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, to_date

from tillhouse.functions.times import seconds_between, timestamp_ntz_literal
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.sequences import Sequences, max_before, sum_before
from tillhouse.session import materialize, create_summary_df, run_concurrently
from tillhouse.sources.cursors import INITIAL_TIMESTAMP
from tillhouse.sources.feeds import CursorFeed
from tillhouse.storage.table import Cursors

POLL_SECONDS = 900


def get_cursor_status(
    spark: SparkSession, feeds: Sequence[CursorFeed], cursors: Cursors
) -> DataFrame:
    """Return each feed's current cursor position, pending row count and next cursor position."""

    def get_feed_status(feed: CursorFeed) -> tuple:
        position = feed.position(cursors)
        pending = feed.after(cursors)
        next_position = feed.position(pending.cursors)
        if feed.cursor.is_time:
            return feed.workflow_key, None, position, pending.count, None, next_position
        return feed.workflow_key, position, None, pending.count, next_position, None

    schema = """workflow_key string, cursor_id bigint, cursor_ts string,
                pending_rows bigint, next_id bigint, next_ts string"""
    statuses = create_summary_df(
        spark,
        run_concurrently(spark, *[partial(get_feed_status, feed) for feed in feeds]),
        schema,
    )
    return statuses.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in ("cursor_ts", "next_ts")}
    )


def find_missed_changes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the polled states skipped by an `update_ts` cursor that advances after every poll.

    `superseded` flags those that no longer matter because a later state of the same document is read.
    """
    states = _union_polled_states(feeds)
    polls = states.groupBy("feed", "polled_ts").agg(F.max("update_ts").alias("newest"))
    cursors = (
        Sequences.of(polls, ["feed"], ["polled_ts"])
        .scan(reached=max_before("newest"))
        .rows
    )
    cursors = cursors.select(
        "feed",
        "polled_ts",
        greatest("reached", timestamp_ntz_literal(INITIAL_TIMESTAMP)).alias(
            "cursor_ts"
        ),
    )
    states_with_cursor = lookup_join(
        states, materialize(cursors), ["feed", "polled_ts"], "inner"
    )
    document_key = ["feed", "object_id"]
    last_read = (
        states_with_cursor.where("update_ts > cursor_ts")
        .groupBy(document_key)
        .agg(F.max("polled_ts").alias("last_read"))
    )
    missed_states = states_with_cursor.where(
        "update_ts IS NULL OR update_ts <= cursor_ts"
    ).distinct()
    return lookup_join(missed_states, last_read, document_key).selectExpr(
        *document_key,
        "polled_ts",
        "update_ts",
        "cursor_ts",
        "coalesce(last_read > polled_ts, false) AS superseded",
    )


def compute_freshness(
    feeds: Mapping[str, DataFrame], late_after_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Compute update-to-poll lag statistics per feed and day. Percentiles are exact and derived from a histogram."""
    group_key = ["feed", "poll_date"]
    lag = seconds_between(col("update_ts"), col("polled_ts"))
    lag_counts = (
        _union_polled_states(feeds)
        .distinct()
        .groupBy("feed", to_date("polled_ts").alias("poll_date"), lag.alias("lag"))
        .agg(expr("count(1) AS states"), count("update_ts").alias("lags"))
    )
    histogram = Sequences.of(lag_counts, group_key, ["lag"])
    totals = histogram.rows.groupBy(*group_key).agg(F.sum("lags").alias("all_lags"))
    cumulative_counts = lookup_join(
        histogram.scan(smaller=sum_before("lags")).rows, totals, group_key, "inner"
    )

    def percentile_expr(percent: int) -> str:
        return f"min(lag) FILTER (WHERE 100 * (coalesce(smaller, 0) + lags) >= {percent} * all_lags)"

    return cumulative_counts.groupBy(*group_key).agg(
        F.sum("states").alias("states"),
        expr("sum(states - lags) AS unstamped"),
        expr(f"sum(if(lag > {late_after_seconds}, lags, 0)) AS late"),
        expr(f"{percentile_expr(50)} AS median_lag"),
        expr(f"{percentile_expr(95)} AS p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def _union_polled_states(feeds: Mapping[str, DataFrame]) -> DataFrame:
    feed_states = [
        docs.select(
            lit(name).alias("feed"),
            col("_id").alias("object_id"),
            "polled_ts",
            "update_ts",
        )
        for name, docs in feeds.items()
    ]
    return reduce(DataFrame.unionByName, feed_states)
