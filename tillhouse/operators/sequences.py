"""Ordered window functions that stay parallel under key skew.

A regular window sends all rows of a key to one task, which works for all but a few hot keys.
`Sequences` detects those keys first, range-partitions their rows into slices by key and sort order,
and evaluates each slice independently. State carried between slices, such as a running total,
comes from one summary row per key and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tillhouse.session import limit, materialize, materialize_with_count

# A hot key must hold more than 1 / MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function over other rows with the same key; evaluates to null if its frame is empty.

    `over` evaluates it within a window, `summarize` reduces a slice to a partial aggregate,
    and `combine` merges the result from a row's own slice with the result from the other slices.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column | str) -> WindowFunction:
    """Return `value` from the previous row (lag). It must not be null; wrap nullable columns in a struct."""
    return WindowFunction(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def lead_value(value: Column | str) -> WindowFunction:
    """Return `value` from the next row (lead). It must not be null; wrap nullable columns in a struct."""
    return WindowFunction(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def sum_before(value: Column | str) -> WindowFunction:
    """Return the running sum of `value`, excluding the current row."""
    return _aggregate_before(
        F.sum, value, lambda local, carry: coalesce(local + carry, local, carry)
    )


def max_before(value: Column | str) -> WindowFunction:
    """Return the running maximum of `value`, excluding the current row."""
    return _aggregate_before(F.max, value, greatest)


def _aggregate_before(
    agg_func: Callable, value: Column | str, combine: Callable
) -> WindowFunction:
    return WindowFunction(
        value,
        lambda column, window: agg_func(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, _: agg_func(column),
        combine,
    )


def find_hot_keys(df: DataFrame, key: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys that have more than `threshold` rows."""
    return (
        df.groupBy(*key)
        .agg(expr("count(1) AS _rows"))
        .where(f"_rows > {threshold}")
        .drop("_rows")
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `key` and sorted by `order`. Rows of a key that tie on `order` must be interchangeable."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Materialize `df` and range-partition the rows of keys that are too large for one task."""
        df, row_count = materialize_with_count(df)
        unsliced = cls(tuple(key), tuple(order_by), df)
        skew_threshold = max(
            limit(df.sparkSession, "rowsPerKey"), row_count // MAX_HOT_KEYS
        )
        if row_count <= skew_threshold:
            return unsliced
        hot_keys, hot_key_count = materialize_with_count(
            find_hot_keys(df, key, skew_threshold).select(struct(*key).alias("_hot"))
        )
        if not hot_key_count:
            return unsliced
        is_hot = struct(*key) == col("_hot")
        hot_rows = df.join(broadcast(hot_keys), is_hot, "left_semi").repartitionByRange(
            *key, *order_by
        )
        return replace(
            unsliced,
            ordinary=df.join(broadcast(hot_keys), is_hot, "left_anti"),
            sliced=materialize(hot_rows.withColumn("_slice", spark_partition_id())),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def scan(self, **window_funcs: WindowFunction) -> "Sequences":
        """Add one column per window function, named after its keyword."""
        sliced = None if self.sliced is None else self._scan_slices(window_funcs)
        return replace(
            self,
            ordinary=self._scan_within(self.ordinary, self.key, window_funcs),
            sliced=sliced,
        )

    def where(self, condition: Column | str) -> "Sequences":
        """Filter by `condition`, so that later scans see only matching rows."""
        sliced = (
            None if self.sliced is None else materialize(self.sliced.where(condition))
        )
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def _scan_within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        window_funcs: dict[str, WindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )

    def _scan_slices(self, window_funcs: dict[str, WindowFunction]) -> DataFrame:
        partition_cols = (*self.key, "_slice")
        sort_key = struct(*self.order)
        summaries = self.sliced.groupBy(*partition_cols).agg(
            *[
                func.summarize(func.value, sort_key).alias(name)
                for name, func in window_funcs.items()
            ]
        )
        slice_window = Window.partitionBy(*self.key).orderBy("_slice")
        carry_values = summaries.select(
            struct(*partition_cols).alias("_scope"),
            struct(
                *[
                    func.over(name, slice_window).alias(name)
                    for name, func in window_funcs.items()
                ]
            ).alias("_carried"),
        )
        combined_cols = {
            name: func.combine(col(name), col("_carried")[name])
            for name, func in window_funcs.items()
        }
        # Safe to broadcast: slices are ranges, so there are at most (hot keys + slices) summary rows.
        return (
            self._scan_within(self.sliced, partition_cols, window_funcs)
            .join(
                broadcast(carry_values),
                struct(*partition_cols) == col("_scope"),
                "left",
            )
            .withColumns(combined_cols)
            .drop("_scope", "_carried")
        )
