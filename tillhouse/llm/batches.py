"""Run NumPy and Arrow code inside Spark tasks, on size-bounded slices of rows to limit worker memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.arrays import listed, spans
from tillhouse.session import get_shared_folder, shuffle_partitions, struct_type
from tillhouse.storage import files

# Intermediate arrays are tens of times larger than their input, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2 << 20


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing existing columns with the same names.

    `func` takes one Arrow array per input and returns one array of the same length per output column.
    Only the inputs are sent to Python. The first input determines the slice size.
    """
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(struct_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _iter_slices(batch.flatten()):
                yield _to_record_batch(func(*columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    result_col = unused_column_name(df)
    columns = {name: col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns(columns)
        .drop(result_col)
    )


def map_slices(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to the columns of each slice of `df`. The columns it returns may have any length."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(struct_type(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _iter_slices(batch.columns, slice_bytes):
                yield _to_record_batch(func(*columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Call `func` with each group's key and an iterator over its rows' non-key values; it yields output columns.

    Unlike `applyInArrow`, this batches small groups together and never loads a whole large group into memory.
    """
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(struct_type(schema))
    num_key_cols = len(key)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(listed, batch.columns)))
        for group_key, group_rows in groupby(rows, lambda row: row[:num_key_cols]):
            for columns in func(group_key, (row[num_key_cols:] for row in group_rows)):
                yield _to_record_batch(columns, arrow_schema)

    partitioned_df = df.select(*key, *df.drop(*key).columns).repartition(
        shuffle_partitions(df.sparkSession), *key
    )
    return partitioned_df.sortWithinPartitions(*key).mapInArrow(process_groups, schema)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def _iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    # Count each row as at least 512 bytes to bound arrays that have a fixed size per row.
    for span in spans(_byte_lengths(columns[0]).clip(min=512), slice_bytes):
        yield [column[span] for column in columns]


def _byte_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.full(len(column), column.type.byte_width)
    return pc.binary_length(column).fill_null(0).to_numpy()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors so they don't need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = f"{get_shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, buffer.getvalue(), zip_path)
    spark.sparkContext.addPyFile(zip_path)
