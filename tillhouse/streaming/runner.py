"""Helpers for running a load on every micro-batch of one or more streams.

Rows can arrive weeks late and must still be processed, so no job sets a watermark. Job state is
stored in warehouse tables rather than in executor memory. Each table commits the batch id with its
rows and skips batches it has already committed, which gives exactly-once semantics across restarts.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import materialize, get_shared_folder
from tillhouse.sources.feeds import MicroBatch
from tillhouse.storage.files import temporary_folder
from tillhouse.storage.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    The query triggers every `interval`. Without an interval, it processes all available data and stops.
    The checkpoint is stored in the warehouse because its batch ids must stay in sync with the tables'.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(
                MicroBatch(f"streams/{name}", df, batch_id)
            )
        )
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .outputMode(output_mode)
        .trigger(**trigger)
        .start()
    )


def merge_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, with one struct column each, so that a single query is the tables' only writer."""
    tagged_dfs = [
        stream_df.select(struct("*").alias(name)) for name, stream_df in streams.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def split_merged_batch(batch: MicroBatch) -> list[MicroBatch]:
    """Materialize a merged micro-batch and split it into one batch per stream, in the order they were merged."""
    merged_df = materialize(batch.rows)
    return [
        replace(batch, rows=merged_df.where(isnotnull(name)).select(f"{name}.*"))
        for name in merged_df.columns
    ]


@contextmanager
def columnar_parts(batch: MicroBatch) -> Iterator[list[MicroBatch]]:
    """Split a large micro-batch like `split_merged_batch`, but through temporary Parquet files.

    This lets each load read only its own stream and columns. The files are deleted when the context exits.
    """
    spark = batch.rows.sparkSession
    stream_names = batch.rows.columns
    tagged_df = batch.rows.withColumn(
        "_part", coalesce(*[when(isnotnull(name), name) for name in stream_names])
    )
    with temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        tagged_df.write.parquet(temp_dir, "append", compression="zstd")
        parquet_df = spark.read.schema(tagged_df.schema).parquet(temp_dir)
        # Spark sizes scan tasks from the total size of the input files, so each stream reads only its own.
        files_by_stream = dict(
            parquet_df.groupBy("_part")
            .agg(collect_set("_metadata.file_name"))
            .collect()
        )

        def read_stream_batch(name: str) -> MicroBatch:
            paths = [
                f"{temp_dir}/{file_name}" for file_name in files_by_stream.get(name, [])
            ]
            df = (
                spark.read.schema(tagged_df.schema).parquet(*paths)
                if paths
                else parquet_df.limit(0)
            )
            return replace(
                batch, rows=df.where(col("_part") == name).select(f"{name}.*")
            )

        yield [read_stream_batch(name) for name in stream_names]
