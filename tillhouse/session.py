"""Spark session setup and helpers for shared storage, materialization and concurrent execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.storage import files

# JSON allows duplicate keys, and Spark has no per-call option to accept them.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SESSION_DEFAULTS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split partitions skewed by a hot restaurant or product key, even at the cost of an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets Spark clean up the checkpoints of finished micro-batches in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the runtime of small loads.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Size thresholds at which operators switch strategy. Override with "spark.tillhouse.<name>".
LIMITS = {
    # Above this, a key's rows are scanned in slices instead of by one window task.
    "rowsPerKey": 200_000,
    # Above this, a temporal join matches on the key and a time bucket instead of on the key alone.
    "partnersPerKey": 256,
    # Above this, finding a page boundary avoids merging every task's lowest values in a single task.
    "valuesToMerge": 10_000_000,
    # Above this, a stored table is pre-filtered to the batch's keys before the join.
    "rowsToShuffle": 5_000_000,
    # Pre-filtering takes several passes over the batch, so the table must also exceed this multiple of its size.
    "timesIncrement": 4,
    # Above this, rows are pre-filtered by key so that only potential conflicts are shuffled.
    "rowsToSift": 100_000,
    # Above this, a batch's menus are compared with each other before their items are shuffled.
    "menusToCompare": 10_000,
    # Above this, a batch's keys are not broadcast, and the full table is joined.
    "broadcastBytes": 64 << 20,
}

# Spark's minimum split size: a file scan gets at most one task per this many bytes.
MIN_SPLIT_BYTES = 4 << 20


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the defaults that the jobs are tuned for."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def apply_required_settings(spark: SparkSession) -> None:
    """Apply `REQUIRED_SETTINGS` to an existing session. Called when opening sources or a warehouse."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a threshold in `LIMITS`."""
    return int(spark.conf.get(f"spark.tillhouse.{name}", str(LIMITS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return a partition count to set explicitly for steps that are expensive relative to their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, expr("count(1) AS rows")))
    return materialized_df, observation.get["rows"]


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, which later reads can prune."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    with shuffles_released(spark):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each enclosed write finishes, instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive parsing; leave a large one unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if (
        0 < len(paths) < cores
        and sum(files.size(spark, path) for path in paths) < cores * MIN_SPLIT_BYTES
    ):
        return df.repartition(cores)
    return df


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order.

    If one fails, the others finish before the error is raised, so no writer is left running.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@cache
def struct_type(schema: str) -> StructType:
    """Parse a DDL schema string and cache the result."""
    return StructType.fromDDL(schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as load counts."""
    if not rows:
        return create_empty_df(spark, schema)
    struct = struct_type(schema)
    return spark.createDataFrame(
        pa.table([list(values) for values in zip(*rows)], names=struct.names), struct
    )
