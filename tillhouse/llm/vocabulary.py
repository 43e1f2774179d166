"""Build a corpus vocabulary and encode texts as word ids assigned in descending order of frequency.

Frequent words get small ids, which compress well. Words with equal counts have consecutive ids, so a
word's count can be looked up by id in a table with one entry per distinct count. That table has at most
sqrt(2 N) entries for N tokens, so every task can look up any count without loading the vocabulary.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tillhouse.llm.batches import (
    SLICE_BYTES,
    map_slices,
    unused_column_name,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.llm.groups import with_group_rank
from tillhouse.llm.string_table import MAX_STRING_BYTES, MISSING, StringTable
from tillhouse.llm.words import flatten_words, split_lowercase_words
from tillhouse.operators.lookups import lookup_join
from tillhouse.session import materialize_as_parquet

# The end-of-text id (also used as start padding), the out-of-vocabulary id, and the first regular word id.
END, UNKNOWN, FIRST_WORD = 0, 1, 2

# Short words within this frequency rank are broadcast. All other words are looked up with a join.
MAX_COMMON_WORDS = 1 << 19


@dataclass(frozen=True)
class TokenCounts:
    """Run-length encoded counts: every id from `first_ids[i]` up to the next entry has the count `counts[i]`."""

    first_ids: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to pack a text's ids into the binary `word_ids` column."""
        return np.dtype("<i4" if FIRST_WORD + self.distinct < 2**31 else "<i8")

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._of_common.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= len(self._of_common))
        counts[rare_indices] = self._search(ids[rare_indices])
        return counts

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one (Laplace) smoothing, including for the unknown word."""
        return (counts + 1) / (self.total + self.distinct + 1)

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    @cached_property
    def _of_common(self) -> np.ndarray:
        return self._search(
            np.arange(min(MAX_COMMON_WORDS, FIRST_WORD + self.distinct))
        )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table mapping each `word` to its `id`, together with the word counts."""

    words: DataFrame
    counts: TokenCounts


def build_vocabulary(docs: DataFrame, text: str = "text") -> Vocabulary:
    """Build a vocabulary from the full, ASCII-lowercased texts, counting one end-of-text token per row."""

    def count_words(texts: pa.Array) -> list:
        words = split_lowercase_words(texts)
        # The empty string never occurs as a word, so it serves as the sentinel for the end-of-text count.
        tokens = pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)])
        return [tokens, np.append(np.bincount(words.codes), len(texts))]

    partial_counts_df = map_slices(
        docs.select(sanitize_text(text)),
        count_words,
        "word string, count bigint",
        4 * SLICE_BYTES,
    )
    totals_df = materialize_as_parquet(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    histogram = (
        totals_df.groupBy(expr("word = '' AS is_end"), "count")
        .agg(count("*").alias("words"))
        .toArrow()
    )
    is_end, counts, sizes = (
        column.to_numpy()
        for column in histogram.sort_by([("count", "descending")]).columns
    )
    end_count = counts[is_end].sum()
    total = int(counts @ sizes)
    distinct = int(sizes.sum())
    counts, first_ids = (
        counts[~is_end],
        FIRST_WORD + lengths_to_offsets(sizes[~is_end])[:-1],
    )

    def assign_ids(word_counts: pa.Array, ranks: pa.Array) -> list:
        return [
            first_ids[np.searchsorted(-counts, -word_counts.to_numpy())]
            + ranks.to_numpy()
        ]

    ranked_df = with_group_rank(totals_df.where("word <> ''"), "count", ["word"])
    words_df = materialize_as_parquet(
        with_arrow_columns(
            ranked_df, assign_ids, "id bigint", col("count"), col("rank")
        ).select("word", "id")
    )
    return Vocabulary(
        words_df,
        TokenCounts(
            np.r_[END, UNKNOWN, first_ids], np.r_[end_count, 0, counts], total, distinct
        ),
    )


def encode_words(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace the text with packed `word_ids`, add a unique `row_key`, and materialize the result in shared storage.

    Words are compared as strings. The top `common_words` would be hot join keys, so they use a broadcast
    lookup; the rest are joined and collected into one list per text. The cutoff doesn't affect the result.
    Null texts have no words, and existing columns with the output names are overwritten.
    """
    is_common = expr(
        f"id < {common_words} AND octet_length(word) <= {MAX_STRING_BYTES}"
    )
    broadcast_words = docs.sparkSession.sparkContext.broadcast(
        _CommonWords(vocabulary.words.where(is_common).toArrow())
    )
    id_type = vocabulary.counts.id_type

    def extract_rare_words(texts: pa.Array, keys: pa.Array) -> list:
        words, offsets = flatten_words(pc.ascii_lower(texts))
        rare_indices = np.flatnonzero(broadcast_words.value.ids.get(words) == MISSING)
        return [
            keys.take(np.searchsorted(offsets, rare_indices, "right") - 1),
            words.take(rare_indices),
        ]

    def encode_batch(texts: pa.Array, rare_lists: pa.Array) -> list:
        words, offsets = flatten_words(pc.ascii_lower(texts))
        ids, (rare_words, rare_ids) = (
            broadcast_words.value.ids.get(words),
            rare_lists.flatten().flatten(),
        )
        rare_indices = np.flatnonzero(ids == MISSING)
        ids[rare_indices] = (
            rare_ids.take(pc.index_in(words.take(rare_indices), rare_words))
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        return [to_binary_array(ids.astype(id_type), offsets)]

    # Hash collisions are harmless: colliding texts just share a rare-word list.
    keyed_df = docs.withColumn("row_key", xxhash64(text))
    rare_col = unused_column_name(docs)
    rare_words_df = map_slices(
        keyed_df.select(sanitize_text(text), "row_key"),
        extract_rare_words,
        "row_key bigint, word string",
    )
    matched_df = rare_words_df.join(vocabulary.words.where(~is_common), "word")
    rare_lists_df = matched_df.groupBy("row_key").agg(
        collect_set(struct("word", "id")).alias(rare_col)
    )
    encoded_df = with_arrow_columns(
        lookup_join(keyed_df, rare_lists_df, ["row_key"]),
        encode_batch,
        "word_ids binary",
        sanitize_text(text),
        col(rare_col),
    )
    return materialize_as_parquet(
        encoded_df.drop(text, rare_col).withColumn(
            "row_key", monotonically_increasing_id()
        )
    )


@dataclass(frozen=True)
class _CommonWords:
    table: pa.Table

    @cached_property
    def ids(self) -> StringTable:
        ids = StringTable(2 * len(self.table))
        by_frequency = self.table.sort_by("id")
        ids.put(by_frequency["word"].combine_chunks(), by_frequency["id"].to_numpy())
        return ids
