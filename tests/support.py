"""Helpers for running queries and comparing their results."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout, suppress
from io import StringIO
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow as pa

from tillhouse.plain_sql import load_definitions, build_statement
from tillhouse.session import get_shared_folder

# Force small test inputs through the code paths for large tables and hot keys.
LARGE_SCALE_CONF = {
    "spark.tillhouse.rowsPerKey": "2",
    "spark.tillhouse.partnersPerKey": "0",
    "spark.tillhouse.rowsToShuffle": "0",
    "spark.tillhouse.timesIncrement": "0",
    "spark.tillhouse.rowsToSift": "0",
    "spark.tillhouse.valuesToMerge": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def load_source_database(folder):
    database = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        database.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return database


def run_reference_sql(name, folder, definitions=None) -> pa.Table:
    """Run the named reference SQL query against a source folder in DuckDB."""
    return (
        load_source_database(folder)
        .sql(build_statement(name, definitions or load_definitions()))
        .to_arrow_table()
    )


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the table's rows as a multiset, rounding doubles to 11 significant digits."""

    def normalize(value):
        return float(f"{value:.10e}") if isinstance(value, float) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table, allowed_extra_columns=()):
    """Assert equal column names, types and rows, ignoring `allowed_extra_columns` present only in `actual`."""
    actual = actual.drop_columns(
        list(
            set(allowed_extra_columns)
            & set(actual.column_names) - set(expected.column_names)
        )
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}, {len(missing)} missing: {missing[:3]}"


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def side_by_side(jobs):
    """Run small Spark jobs concurrently and return their completed futures, keyed by name."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def traffic(spark):
    """Measure the bytes `shuffled` and `checkpointed` inside the block from the new files left on disk."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    locations = {
        "shuffled": (list(block_manager.localDirsString()), "/shuffle_"),
        "checkpointed": ([urlparse(get_shared_folder(spark)).path], "/rdd-"),
    }

    def get_file_sizes(roots, path_substring):
        paths = [
            f"{folder}/{name}"
            for root in roots
            for folder, _, names in os.walk(root)
            for name in names
        ]
        sizes = {}
        for path in filter(lambda path: path_substring in path, paths):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
        return sizes

    sizes_before = {
        name: get_file_sizes(*location) for name, location in locations.items()
    }
    metrics = SimpleNamespace()
    yield metrics
    for name, location in locations.items():
        setattr(
            metrics,
            name,
            sum(
                size
                for path, size in get_file_sizes(*location).items()
                if path not in sizes_before[name]
            ),
        )
