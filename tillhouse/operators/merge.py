"""Merge operators: upserts, insert-only loads, key pruning and surrogate id assignment."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
)

from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.sieve import Sieve
from tillhouse.session import limit, materialize_with_count

# Maximum number of key ranges pushed down to a scan, and the number of bins used to find the gaps between them.
KEY_RANGES, KEY_CELLS = 16, 100_000

# Each task reserves 2**33 ids, so a table reaches this limit after about half a billion tasks.
MAX_START_ID = 2**62


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `batch` into `stored`, matching on `key` with null-safe equality."""
    batch_keys = batch.select(*[col(name).alias(f"_written_{name}") for name in key])
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `_written_{name}`" for name in key)
    )
    return stored.join(batch_keys, join_condition, "left_anti").unionByName(batch)


def new_keys(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `batch` whose key is not in `stored`."""
    return batch.join(stored.select(*key), list(key), "left_anti")


def get_new_records(
    batch: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    size: int = 0,
) -> DataFrame:
    """Return the earliest record for each key not in `stored`, for appending to an insert-only table.

    Pass the row count as `size` if the batch is materialized and its key types match the table's. For a large
    batch, keys are compared first so that full rows are shuffled only for potential duplicates.
    """
    duplicate_filter = Sieve()
    if size > limit(batch.sparkSession, "rowsToSift"):
        duplicate_filter = Sieve.of_repeats(
            batch.select(*key).union(stored.select(*key))
        )
    return duplicate_filter.apply(
        lambda df: new_keys(
            keep_first(df, key, order_by), duplicate_filter.suspects(stored), key
        ),
        batch,
    )


def drop_unique_conflicts(
    batch: DataFrame, stored: DataFrame, unique: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop batch rows that would violate a unique constraint. As in SQL, keys containing a null never conflict."""
    key_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in unique))
    new_records = get_new_records(
        batch.where(key_not_null), stored.where(key_not_null), unique, order_by
    )
    return batch.where(~key_not_null).unionByName(new_records)


def build_key_filter(
    batch: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free pre-filter that drops most rows of a large table that don't match `batch` on `key`.

    Range predicates on the batch's keys enable file skipping. A size-bounded, broadcast Bloom filter
    then removes most remaining non-matching rows ahead of the join. The Bloom filter is skipped
    if there are too many keys. Matching is null-safe, and the key types must match the table's.
    """
    keys, key_count = materialize_with_count(batch.select(*key).distinct())
    range_predicate = _key_range_predicate(keys)
    bloom_filter = Sieve.of(keys, key_count).materialized()
    return lambda stored: bloom_filter.suspects(stored.where(range_predicate))


def _key_range_predicate(keys: DataFrame) -> Column:
    """Build a range predicate on the first column, excluding its widest gaps so outliers don't force a full scan."""
    name, dtype = keys.dtypes[0]
    key_col = col(name)
    numeric_key = expr(
        {
            "string": f"double(conv(rpad(hex(`{name}`), 16, '0'), 16, 10))",
            "date": f"double(unix_date(`{name}`))",
            "timestamp_ntz": f"double(bigint(`{name}` - TIMESTAMP_NTZ '1970-01-01'))",
        }.get(dtype, f"double(`{name}`)")
    )
    min_key, max_key = (
        keys.agg(agg_func(numeric_key)).scalar() for agg_func in (F.min, F.max)
    )
    bin_id = floor(
        (numeric_key - min_key) / greatest(max_key - min_key, lit(1)) * KEY_CELLS
    )
    bins = (
        keys.select(key_col, bin_id.alias("cell"))
        .groupBy("cell")
        .agg(F.min(key_col), F.max(key_col))
    )
    bin_stats = (
        bins.toDF("cell", "first", "last")
        .selectExpr("cell", "string(first)", "string(last)")
        .toArrow()
    )
    bin_ids, bin_mins, bin_maxes = (
        bin_stats.drop_null().sort_by("cell").to_pydict().values()
    )
    split_points = sorted(
        range(1, len(bin_ids)), key=lambda i: bin_ids[i - 1] - bin_ids[i]
    )[: KEY_RANGES - 1]
    boundaries = sorted({0, *split_points, len(bin_ids)})
    ranges = [
        key_col.between(lit(bin_mins[a]).cast(dtype), lit(bin_maxes[b - 1]).cast(dtype))
        for a, b in pairwise(boundaries)
    ]
    return reduce(
        or_, ranges, key_col.isNull() if len(bin_ids) < len(bin_stats) else lit(False)
    )


def assign_ids(df: DataFrame, order_by: Sequence[str], last_id: int) -> DataFrame:
    """Assign surrogate ids above `last_id` to rows without an `id`, increasing by `order_by` but not consecutive.

    Rows are range-partitioned and each task numbers its own partition, which avoids a single-partition
    sort. `order_by` must uniquely identify a row so that a retried task produces the same ids.
    Partition boundaries are resampled for each action, so write the result once and read it back.
    """
    if last_id > MAX_START_ID:
        raise OverflowError(
            "The surrogate ids are used up; rebuild the table to number it afresh."
        )
    new_id = monotonically_increasing_id() + (last_id + 1)
    return df.orderBy(*order_by).withColumn(
        "id", coalesce("id", new_id) if "id" in df.columns else new_id
    )
