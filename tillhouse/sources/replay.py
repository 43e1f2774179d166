"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, transform
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import new_scratch_folder, run_concurrently
from tillhouse.sources.cursors import Cursor


def replay(
    tables: Sequence[tuple[DataFrame, Cursor]],
    start_query: Callable[..., StreamingQuery],
    steps: int = 3,
) -> None:
    """Replay each table in cursor order, in `steps` batches of roughly equal size.

    After each step's batches are written, `start_query` is called with one file stream per table and must
    return a query that stops once it has caught up. Every step after the first is therefore also a restart.
    """
    spark = tables[0][0].sparkSession
    landing_paths = [new_scratch_folder(spark) for _ in tables]
    batches_by_table = run_concurrently(
        spark, *[partial(portions, rows, cursor, steps) for rows, cursor in tables]
    )
    for batches in zip(*batches_by_table):
        run_concurrently(
            spark,
            *[
                partial(_write_to_landing, rows, landing)
                for rows, landing in zip(batches, landing_paths)
            ]
        )
        streams = [
            spark.readStream.schema(rows.schema).parquet(landing)
            for rows, landing in zip(batches, landing_paths)
        ]
        start_query(*streams).awaitTermination()


def portions(rows: DataFrame, cursor: Cursor, steps: int) -> list[DataFrame]:
    """Split `rows` into `steps` consecutive ranges of the cursor column with roughly equal row counts."""
    column = col(cursor.column)
    quantiles = percentile_approx(
        column, [step / steps for step in range(1, steps + 1)], 1000
    )
    bounds = (
        rows.agg(transform(quantiles, cursor.position)).first()[0]
        or [cursor.first] * steps
    )
    predicates: list[Column] = [
        lit(False),
        *[column <= cursor.literal(bound) for bound in bounds[:-1]],
        lit(True),
    ]
    return [
        rows.where(~previous & current)
        for previous, current in zip(predicates, predicates[1:])
    ]


def _write_to_landing(rows: DataFrame, landing: str) -> None:
    rows.write.parquet(landing, "append", compression="zstd")
