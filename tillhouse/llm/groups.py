"""Per-group aggregates, ranks and join helpers that tolerate heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, pmod, xxhash64

from tillhouse.session import limit, materialize_with_count

# Number of salt buckets per group. Fixed so that ranks don't depend on the cluster.
NUM_SALTS = 1024

# Per-row overhead of a broadcast hash table, on top of eight bytes per numeric column.
ROW_OVERHEAD_BYTES = 48


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add group aggregates to each row. Each is given as `name=(function, column)`, using sum, min or max.

    Groups are salted by the `salt_by` column. One partial aggregate per salt bucket is combined across the
    group, and the results are joined back on key and salt. `df` is read twice, so materialize it first.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    agg_df = salted_df.groupBy(key, "_salt").agg(
        *[func(col).alias(name) for name, (func, col) in aggregates.items()]
    )
    window = Window.partitionBy(key)
    agg_df = agg_df.withColumns(
        {name: func(F.col(name)).over(window) for name, (func, _) in aggregates.items()}
    )
    return salted_df.join(agg_df, [key, "_salt"]).drop("_salt")


def with_group_rank(df: DataFrame, key: str, id_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based `rank` within each `key`, in a deterministic but arbitrary order.

    Each salt bucket is ranked independently and offset by the total size of the preceding buckets.
    `df` is read twice, so materialize it first.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(*id_cols), lit(NUM_SALTS)))
    sizes_df = salted_df.groupBy(key, "_salt").agg(count("*").alias("_size"))
    bucket_offset = F.sum("_size").over(
        Window.partitionBy(key).orderBy("_salt")
    ) - F.col("_size")
    row_number = F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*id_cols))
    joined_df = salted_df.join(
        sizes_df.select(key, "_salt", bucket_offset.alias("rank")), [key, "_salt"]
    )
    return joined_df.withColumn("rank", F.col("rank") + row_number - 1).drop("_salt")


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of numeric columns and add a broadcast hint if it fits the broadcast limit."""
    materialized_df, num_rows = materialize_with_count(df)
    size_bytes = num_rows * (ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    return (
        broadcast(materialized_df)
        if size_bytes <= limit(df.sparkSession, "broadcastBytes")
        else materialized_df
    )
