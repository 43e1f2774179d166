"""Keyset pagination: read the rows after a cursor, one bounded page at a time.

A page holds the first `page_size` rows after the cursor, plus any rows tied with the last of them.
The next page starts strictly after that value, so a tied row that was left out would never be read.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.sequences import Sequences, sum_before
from tillhouse.session import limit, materialize

# Pickle the applyInPandas functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rows each task processes when tracing page boundaries.
BLOCK_ROWS = 500_000


def get_next_page(
    df: DataFrame, cursor_col: str, cursor: Column, page_size: int | None = None
) -> DataFrame:
    """Return the page after `cursor` (unbounded without `page_size`), with its maximum value as `next_cursor`."""
    pending = df.where(col(cursor_col) > cursor)
    boundary = find_page_boundary(pending, cursor_col, page_size).scalar()
    return pending.where(col(cursor_col) <= boundary).withColumn(
        "next_cursor", boundary
    )


def find_page_boundary(
    pending: DataFrame, cursor_col: str, page_size: int | None
) -> DataFrame:
    """Return one row with the upper boundary (`edge`) of the first page. Only the cursor column is sorted.

    For a small page, one task per core emits its lowest `page_size` values. If that would be too many
    to merge in a single task, a distributed running count locates the boundary instead.
    """
    spark = pending.sparkSession
    values = pending.select(col(cursor_col).alias("edge"))
    parallelism = spark.sparkContext.defaultParallelism
    if page_size is not None and page_size * parallelism > limit(
        spark, "valuesToMerge"
    ):
        values = _compute_tie_offsets(pending, cursor_col).where(
            col("before") < page_size
        )
    elif page_size is not None:
        values = values.coalesce(parallelism).orderBy("edge").limit(page_size)
    return values.agg(F.max("edge").alias("edge"))


def find_page_boundaries(
    pending: DataFrame, cursor_col: str, page_size: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the upper boundary (`edge`) of every page of `pending`, without reading it page by page.

    With rows numbered in order, a group of tied rows covers the row numbers `(before, upto]`. If a page
    ends with that group, the next page ends with the group covering row `upto + page_size`. The boundaries
    are the groups on this chain of jumps, plus the last group.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one row.")
    offsets = _compute_tie_offsets(pending, cursor_col)
    groups = materialize(
        offsets.selectExpr(
            "edge", "before", "before + count AS upto", f"upto + {page_size} AS jump"
        )
    )
    row_count = groups.agg(F.max("upto")).first()[0] or 0
    fan_in = max(2, block_rows // page_size)
    boundary_offsets = _trace_boundary_chain(
        groups.drop("edge"), page_size, fan_in * page_size, fan_in, row_count
    )
    last_group = groups.where(col("upto") == row_count)
    boundary_groups = groups.where(col("upto") < row_count).join(
        boundary_offsets, "before", "left_semi"
    )
    return boundary_groups.unionByName(last_group).select("edge")


def _compute_tie_offsets(pending: DataFrame, cursor_col: str) -> DataFrame:
    """Return each distinct cursor value (`edge`) with its row `count` and the number of preceding rows (`before`)."""
    value_counts = (
        pending.groupBy(col(cursor_col).alias("edge"))
        .count()
        .withColumn("_all", lit(0))
    )
    return (
        Sequences.of(value_counts, ["_all"], ["edge"])
        .scan(before=sum_before("count"))
        .rows.fillna({"before": 0})
    )


def _trace_boundary_chain(
    groups: DataFrame, page_size: int, block_span: int, fan_in: int, row_count: int
) -> DataFrame:
    """Return the offset (`before`) of each group on the boundary chain starting at row number `page_size`.

    Groups are partitioned into blocks of `block_span` row numbers. The chain can enter a block only in its
    first `page_size` rows, so each task computes the exit point for just those groups. This yields the same
    problem, `fan_in` times smaller, and solving it recursively gives each block's actual entry point.
    """
    block = expr(f"before DIV {block_span}")
    blocks = groups.withColumn("block", block)
    if row_count <= block_span:
        flagged_blocks = blocks.withColumn(
            "entry", expr(f"before < {page_size} AND {page_size} <= upto")
        )
    else:
        block_exits = blocks.groupBy("block").applyInPandas(
            lambda pdf: _compute_block_exits(pdf, page_size),
            "before bigint, upto bigint, jump bigint",
        )
        entry_points = _trace_boundary_chain(
            materialize(block_exits), page_size, block_span * fan_in, fan_in, row_count
        )
        flagged_blocks = blocks.join(
            entry_points.withColumn("entry", lit(True)), "before", "left"
        ).fillna({"entry": False})
    return flagged_blocks.groupBy("block").applyInPandas(
        _traverse_block, "before bigint"
    )


def _compute_block_exits(block: pd.DataFrame, page_size: int) -> pd.DataFrame:
    block = block.sort_values("upto")
    upto = block["upto"].to_numpy()
    jump = block["jump"].to_numpy()
    entry_points = block[block["before"] < block["before"].iloc[0] + page_size]
    targets = entry_points["jump"].to_numpy().copy()
    while (in_block := targets <= upto[-1]).any():
        targets[in_block] = jump[np.searchsorted(upto, targets[in_block])]
    return entry_points[["before", "upto"]].assign(jump=targets)


def _traverse_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("upto")
    next_index = np.searchsorted(block["upto"].to_numpy(), block["jump"].to_numpy())
    index = block["entry"].to_numpy().argmax() if block["entry"].any() else len(block)
    visited = []
    while index < len(block):
        visited.append(index)
        index = next_index[index]
    return block.iloc[visited][["before"]]
