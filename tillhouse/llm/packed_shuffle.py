"""Shuffle large volumes of small integer records as compressed blocks instead of individual rows.

Three word ids take about 40 bytes as an uncompressed Spark row, but only about 5 bytes in a block.
Records are passed as 2D arrays of shape (num_fields, num_records).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm.batches import map_groups

# A higher fan-out would make blocks too small to compress, so larger shard counts use multiple shuffle stages.
FAN_OUT = 1024
CHUNK_RECORDS = 1 << 20

BLOCKS_SCHEMA = "shard bigint, block binary"


@dataclass(frozen=True)
class PackedShuffle:
    """Routes each record to the shard given by `shard_of`. Each stage partitions into ranges of `span` shards."""

    shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]
    span: int

    @classmethod
    def to(
        cls, num_shards: int, partitioner: Callable[[np.ndarray], np.ndarray]
    ) -> "PackedShuffle":
        span = 1
        while span * FAN_OUT < num_shards:
            span *= FAN_OUT
        return cls(num_shards, partitioner, span)

    def send(self, records: np.ndarray) -> list:
        """Partition and compress records into `BLOCKS_SCHEMA` columns inside a task. Fields must be non-negative."""
        targets = self.shard_of(records) // self.span
        min_target = int(targets.min(initial=self.shards))
        order = np.argsort((targets - min_target).astype(np.uint16), kind="stable")
        sizes = np.bincount(targets - min_target)
        widths = [
            max(1, (int(field.max(initial=0)).bit_length() + 7) // 8)
            for field in records
        ]
        # Each byte position in a field has its own distribution, so compress each byte plane separately.
        fields = (field.take(order) for field in records)
        planes = [
            (field >> 8 * byte).astype(np.uint8)
            for field, width in zip(fields, widths)
            for byte in range(width)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        header = bytes([len(widths), *widths])
        partitions = np.split(np.array(planes), sizes[sizes > 0].cumsum(), axis=1)[:-1]
        return [
            min_target + np.flatnonzero(sizes),
            [header + _compress(partition, compressor) for partition in partitions],
        ]

    def receive(
        self,
        blocks_df: DataFrame,
        process_shard: Callable[[int, Iterator[np.ndarray]], Iterable[Sequence]],
        schema: str,
    ) -> DataFrame:
        """Call `process_shard(shard_id, chunks)` once per shard, including empty ones. It must yield output columns."""
        if self.span > 1:
            next_stage = replace(self, span=self.span // FAN_OUT)
            repartitioned_df = map_groups(
                blocks_df,
                ["shard"],
                lambda _, rows: map(next_stage.send, _iter_chunks(rows)),
                BLOCKS_SCHEMA,
            )
            return next_stage.receive(repartitioned_df, process_shard, schema)
        blocks_df = blocks_df.union(
            blocks_df.sparkSession.range(self.shards).selectExpr("id", "X''")
        )
        return map_groups(
            blocks_df,
            ["shard"],
            lambda key, rows: process_shard(key[0], _iter_chunks(rows)),
            schema,
        )


def _compress(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    stream = compressor.compressobj(size=planes.size)
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def _decompress(block: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    """Decode a block into records. The layout is the field count, each field's byte width, then the byte planes."""
    widths = np.frombuffer(block, np.uint8, block[0], 1)
    payload = block[1 + block[0] :]
    planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
        widths.sum(), -1
    )
    records = np.zeros((len(widths), planes.shape[1]), "<i8")
    records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)[
        np.arange(8) < widths[:, None]
    ] = planes
    return records


def _iter_chunks(rows: Iterator[tuple]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    buffer = []
    num_records = 0
    for (block,) in rows:
        if block:
            buffer.append(_decompress(block, decompressor))
            num_records += buffer[-1].shape[1]
        if num_records >= CHUNK_RECORDS:
            chunk = np.hstack(buffer)
            buffer = []
            num_records = 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)
