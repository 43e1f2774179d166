"""Skew-tolerant equi-joins that spread a hot key over many tasks."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, explode, expr, lit, pmod, xxhash64

from tillhouse.session import limit, materialize, shuffle_partitions

TILE_ROWS = 500

# Per-row and per-field memory overhead in a broadcast hash table, excluding string data.
ROW_BYTES, FIELD_BYTES = 48, 8


def lookup_join(
    df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `dim_df` so that adaptive query execution (AQE) can split a hot key over many tasks.

    Spark splits a skewed join only if both sides were shuffled specifically for that join and nothing
    downstream relies on its partitioning. A dimension just deduplicated on the join key doesn't qualify.
    Also joining on the key's hash makes the partitioning unique to the join, and gives it a numeric
    leading sort key. Spark can still broadcast a dimension that is small enough.

    `how` must be inner or any left join type. Join keys come first in the result, as in a join on column names.
    """
    dim_keys = [f"_sought_{name}" for name in on]
    # Storing the hash as a column would add eight incompressible bytes to every shuffled row. The seed
    # prevents a later lookup on the same key from reusing this join's partitioning.
    seed = lit(crc32(repr((df.columns, dim_df.columns, how)).encode()))
    join_conditions = [
        xxhash64(seed, *on) == xxhash64(seed, *dim_keys),
        *[col(a) == col(b) for a, b in zip(on, dim_keys)],
    ]
    reordered_df = df.select(
        *on, *[f"`{name}`" for name in df.columns if name not in on]
    )
    return reordered_df.join(
        dim_df.withColumnsRenamed(dict(zip(on, dim_keys))), join_conditions, how
    ).drop(*dim_keys)


def broadcast_if_small(dim_df: DataFrame) -> DataFrame:
    """Materialize a dimension of numeric, datetime and string columns, and broadcast it if its measured size allows."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in dim_df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join(
        [f"{ROW_BYTES + FIELD_BYTES * len(dim_df.columns)}L", *string_sizes]
    )
    observation = Observation()
    stored_df = materialize(
        dim_df.observe(observation, expr(f"coalesce(sum({row_bytes}), 0) AS bytes"))
    )
    return (
        broadcast(stored_df)
        if observation.get["bytes"] <= limit(stored_df.sparkSession, "broadcastBytes")
        else stored_df
    )


def join_in_tiles(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides, where the output far exceeds the input.

    AQE sizes tasks by their input and would assign such a key to a single task. Instead, each side of a
    key is salted into buckets, and each pair of left and right buckets forms a tile that any task can
    process. Both inputs are read twice, so materialize them first.
    """
    num_partitions = shuffle_partitions(left_df.sparkSession)
    keys_df = left_df.select(*on, lit(True).alias("_left")).unionByName(
        right_df.select(*on, lit(False).alias("_left"))
    )
    bucket_counts_df = keys_df.groupBy(*on).agg(
        expr(f"least(ceil(count_if(_left) / {TILE_ROWS}), {num_partitions}) AS _lefts"),
        expr(
            f"least(ceil(count_if(NOT _left) / {TILE_ROWS}), {num_partitions}) AS _rights"
        ),
    )
    bucket_counts_df = bucket_counts_df.where("_lefts > 0 AND _rights > 0")

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted_df = lookup_join(df, bucket_counts_df, on, "inner").withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        return salted_df.withColumn(
            other_salt_col, explode(expr(f"sequence(0L, {other_salt_col} - 1)"))
        )

    salted_keys = [*on, "_lefts", "_rights"]
    salted_left_df = salt_and_replicate(left_df, "_lefts", "_rights").repartition(
        num_partitions, *salted_keys
    )
    return salted_left_df.join(
        salt_and_replicate(right_df, "_rights", "_lefts").hint("merge"), salted_keys
    ).drop("_lefts", "_rights")
