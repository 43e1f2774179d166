"""Deduplicate rows by key, based on arrival order.

Spark plans a filter on `row_number` as a group limit on both sides of the shuffle. Each input task
therefore shuffles only its top rows per key, and a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest row for each key."""
    return top_n_per_key(df, key, order_by, 1, "_arrival").drop("_arrival")


def keep_last(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key."""
    return keep_first(df, key, [desc(name) for name in order_by])
