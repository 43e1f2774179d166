"""Pack tokenized documents into fixed-length training sequences with little padding.

The three steps are `split_into_pieces`, `pack_pieces` and `assemble_sequences`. Only documents longer than
the context window are split. The packing plan is computed from the histogram of piece lengths (see
`packing_plan`), and each piece's position is looked up by its rank among pieces of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.batches import map_slices, sanitize_text, with_arrow_columns
from tillhouse.llm.groups import with_group_rank
from tillhouse.llm.packing_plan import plan_packing
from tillhouse.llm.tokenizing import ID_TYPE, SpanEncoder, read_tokenizer
from tillhouse.session import materialize


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer: str,
    window_size: int,
    eos_id: int,
    key: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the token ids into full windows plus a remainder.

    Each piece has its document's `key`, `start` (token offset in the document), `length`, `ids` (little-endian
    32-bit integers as binary) and `doc_tokens`. Null or empty text produces one piece containing only `eos_id`.
    Duplicate rows and rows with a null key are treated as ordinary documents. Other columns are ignored.
    """
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(
        SpanEncoder(read_tokenizer(tokenizer))
    )

    def tokenize_and_split(texts: pa.Array, keys: pa.Array) -> list:
        encoded = encoder_bc.value.encode(texts)
        ids = np.insert(encoded.ids, encoded.offsets[1:], eos_id)
        doc_lengths = np.diff(encoded.offsets) + 1
        piece_counts = -(-doc_lengths // window_size)
        doc_indices = lengths_to_segment_ids(piece_counts)
        starts = concat_ranges(0, piece_counts) * window_size
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window_size)
        return [
            keys.take(doc_indices),
            starts,
            lengths,
            to_binary_array(ids, lengths_to_offsets(lengths)),
            doc_lengths[doc_indices],
        ]

    key_type = docs_df.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_slices(
        docs_df.select(sanitize_text(text_column), key), tokenize_and_split, schema
    )


def pack_pieces(
    pieces_df: DataFrame, window_size: int, max_depth: int = 24, key: str = "doc_id"
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    The solver combines up to `max_depth` pieces per sequence; greedily packed sequences may have more. Pieces
    of equal length are ordered deterministically using `key` and `start`, so the result does not depend on
    partitioning. All columns are shuffled once, so drop `ids` first if only the layout is needed.
    Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    nested_df = materialize(pieces_df.select("length", struct("*").alias("piece")))
    histogram = np.zeros(window_size + 1, np.int64)
    valid_length = when(col("length").between(1, window_size), col("length"))
    for length, count in nested_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces don't have a length from 1 to {window_size}."
            )
        histogram[length] = count
    plan_bc = pieces_df.sparkSession.sparkContext.broadcast(
        plan_packing(histogram, max_depth)
    )

    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> tuple:
        return plan_bc.value.place(lengths.to_numpy(), ranks.to_numpy())

    ranked_df = with_group_rank(nested_df, "length", [f"piece.`{key}`", "piece.start"])
    packed_df = with_arrow_columns(
        ranked_df,
        assign_positions,
        "sequence_id bigint, offset bigint",
        col("length"),
        col("rank"),
    )
    piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return packed_df.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_df: DataFrame, window_size: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its ordered piece `lengths` and concatenated `ids`, padded to `window_size`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        window_size * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", col("pieces.length").alias("lengths"), padded_ids.alias("ids")
    )
