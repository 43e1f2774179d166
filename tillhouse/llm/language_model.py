"""Train a smoothed trigram model on a full corpus and use it to score texts.

    vocabulary = build_vocabulary(training)
    model = train(encode_words(training, vocabulary), vocabulary)
    scores = score(encode_words(docs, vocabulary), model)

N-grams are not pruned, so the model grows with the corpus and is never broadcast. It is stored as a folder
of Elias-Fano tries (see `ngram_trie`), sharded by the last two words. Scoring shuffles each token's trigram
to its shard, where the task memory-maps the trie file.

Each order is smoothed using the next lower order as its Dirichlet prior (MacKay and Peto, 1995):

    P(w | v)    = (c(v w)   + s(v)   P(w))     / (c(v)   + s(v))
    P(w | u v)  = (c(u v w) + s(u v) P(w | v)) / (c(u v) + s(u v))

The trigram probability factors into P(w | v), the back-off weight s(u v) / (c(u v) + s(u v)), and a gain
that is 1 for unseen trigrams. The weight depends only on the bigram ending at the previous token, so it is
applied to that token instead, and each token needs a lookup in only one shard.

To avoid skew, hot n-grams (those frequent enough to overload a shard) are counted up front and stored in a
small trie that is broadcast to all tasks. The trigrams of a hot bigram are distributed across all shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    fast_argsort,
    segment_sums,
)
from tillhouse.llm.batches import map_slices, with_arrow_columns
from tillhouse.llm.ngram_trie import Level, Trie
from tillhouse.llm.packed_shuffle import BLOCKS_SCHEMA, CHUNK_RECORDS, PackedShuffle
from tillhouse.llm.succinct import PackedIntegers
from tillhouse.llm.vocabulary import END, FIRST_WORD, TokenCounts, Vocabulary
from tillhouse.session import new_scratch_folder, shuffles_released

# Log10 values are quantized to this many steps per unit. Integer sums keep scores independent of sharding.
QUANTIZATION_STEPS = 128

SHARD_TOKENS = 1 << 20

# Minimum fraction of all tokens for an n-gram to count as hot. This bounds the number of hot n-grams.
MIN_HOT_FRACTION = 2**-20

# Placeholder for the first word in rows that hold bigram counts.
_WILDCARD = -1


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior strength: `least` pseudo-counts plus `relative` times the context count expected by chance."""

    least: float = 10.0
    relative: float = 1.0

    def strength(self, expected_counts: np.ndarray) -> np.ndarray:
        return self.least + self.relative * expected_counts


@dataclass(frozen=True)
class LanguageModel:
    """The shard folder and the small state shared by all tasks. Hot n-grams only contain ids below `hot_ids`."""

    folder: str
    shards: int
    counts: TokenCounts
    smoothing: Smoothing
    hot_ids: int
    hot: Trie | None = None

    @property
    def slice_bytes(self) -> int:
        return CHUNK_RECORDS * self.counts.id_type.itemsize

    def tokens(self, word_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened word ids with `END` appended to each text, and the token count of each text."""
        data, offsets = get_bytes_and_offsets(word_ids)
        offsets //= self.counts.id_type.itemsize
        return (
            np.insert(data.view(self.counts.id_type), offsets[1:], END),
            np.diff(offsets) + 1,
        )

    def path(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id // 1000}/{shard_id}.trie"

    def find_hot(
        self, first: np.ndarray, previous: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the bigram and trigram node indices in the hot trie, or -1 where not found."""
        nodes = np.full((2, len(last)), -1, np.int32)
        candidates = np.flatnonzero(np.maximum(previous, last) < self.hot_ids)
        nodes[:, candidates] = self.hot.find(
            first[candidates], previous[candidates], last[candidates]
        )
        return nodes

    def shard_of(self, records: np.ndarray) -> np.ndarray:
        """Hash-partition by the last two words, salting hot bigrams by first word and hot trigrams by row key."""
        first, previous, last = records[:3]
        is_hot_bigram, is_hot_trigram = self.find_hot(first, previous, last) >= 0
        return _hash_to_buckets(
            self.shards,
            previous,
            last,
            np.where(is_hot_trigram, records[-1], first * is_hot_bigram),
        )

    def bigram_steps(
        self, counts: np.ndarray | int, previous: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the quantized log probability of `last` given `previous`, for bigrams seen `counts` times."""
        context_counts = self.counts.of(previous)
        strength = self.smoothing.strength(context_counts)
        return _quantize_log10(
            (counts + strength * self.counts.add_one(self.counts.of(last)))
            / (context_counts + strength)
        )

    def pair_strength(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self.smoothing.strength(
            self.counts.of(left_ids)
            / max(self.counts.total, 1)
            * self.counts.of(right_ids)
        )

    def token_steps(
        self,
        shard_trie: Trie,
        first: np.ndarray,
        previous: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        """Return each token's quantized contribution to the log probability of its text."""
        steps = self.bigram_steps(0, previous, last)
        gains = np.zeros(len(last), np.int64)
        lookups = [
            (shard_trie, shard_trie.find(first, previous, last)),
            (self.hot, self.find_hot(first, previous, last)),
        ]
        for trie, (bigram_nodes, trigram_nodes) in lookups:
            hits = np.flatnonzero(bigram_nodes >= 0)
            steps[hits] = (
                trie.probabilities[bigram_nodes[hits]]
                + trie.backoffs[bigram_nodes[hits]]
            )
            hits = np.flatnonzero(trigram_nodes >= 0)
            gains[hits] = trie.gains[trigram_nodes[hits]]
        return steps + gains


def train(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    smoothing: Smoothing = Smoothing(),
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train the model on the `encode_words` output for the same texts that `vocabulary` was built from.

    Shards are written to `folder`, which must be new and accessible to pyarrow on the executors. It defaults
    to a shared scratch folder. `shard_tokens` controls task size and does not affect scores. Duplicate rows
    are all counted, and a model trained on empty input assigns probability 1 to every token.
    """
    spark = encoded_df.sparkSession
    counts = vocabulary.counts
    min_hot_count = max(shard_tokens // 4, int(counts.total * MIN_HOT_FRACTION), 1)
    rare_ids = counts.first_ids[FIRST_WORD:][counts.counts[FIRST_WORD:] < min_hot_count]
    hot_id_limit = int(rare_ids.min(initial=FIRST_WORD + counts.distinct))
    num_shards = max(
        -(-counts.total // shard_tokens), spark.sparkContext.defaultParallelism
    )
    model = LanguageModel(
        folder or new_scratch_folder(spark), num_shards, counts, smoothing, hot_id_limit
    )
    word_ids_df = encoded_df.select("word_ids")
    model = _with_hot_trie(model, word_ids_df, min_hot_count)
    model_bc = spark.sparkContext.broadcast(model)
    trigram_shuffle = PackedShuffle.to(
        num_shards, lambda records: model_bc.value.shard_of(records)
    )

    def emit_cold_trigrams(word_ids: pa.Array) -> list:
        records = _build_trigrams(model_bc.value.tokens(word_ids)[0])
        return trigram_shuffle.send(
            records.compress(model_bc.value.find_hot(*records)[1] < 0, axis=1)
        )

    def write_shard(shard_id: int, chunks: Iterator[np.ndarray]) -> Iterator[list]:
        records = np.hstack([np.zeros((3, 0), np.int64), *chunks])
        _build_trie(model_bc.value, records, None, records[1] != END).save(
            model_bc.value.path(shard_id)
        )
        yield [[shard_id]]

    shards_df = trigram_shuffle.receive(
        map_slices(word_ids_df, emit_cold_trigrams, BLOCKS_SCHEMA, model.slice_bytes),
        write_shard,
        "shard bigint",
    )
    with shuffles_released(spark):
        shards_df.write.format("noop").mode("append").save()
    return model


def score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the `word_ids` and `row_key` columns from `encode_words` with scores for each full text.

    `n_tokens` counts the words plus the end token, and `n_known` counts those seen in training. `base_score`
    is the log10 probability under an add-one unigram model, and `score` is the log10 probability under
    `model`. Null or empty text is scored as just the end token. All rows are preserved, including
    duplicates, and existing columns with the output names are overwritten.
    """
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)
    num_reducers = -(-model.shards // 2)
    trigram_shuffle = PackedShuffle.to(
        model.shards, lambda records: model_bc.value.shard_of(records)
    )
    score_shuffle = PackedShuffle.to(
        num_reducers, lambda records: _hash_to_buckets(num_reducers, records[0])
    )

    def emit_trigrams(word_ids: pa.Array, row_keys: pa.Array) -> list:
        tokens, lengths = model_bc.value.tokens(word_ids)
        return trigram_shuffle.send(
            np.vstack(
                [_build_trigrams(tokens), np.repeat(row_keys.to_numpy(), lengths)]
            )
        )

    def score_trigrams(shard_id: int, chunks: Iterator[np.ndarray]) -> Iterator[list]:
        trie = Trie.open(model_bc.value.path(shard_id))
        for first, previous, last, row_keys in chunks:
            # Lookups are much faster in approximate trie order and in batches that fit in the CPU cache.
            steps = np.empty_like(row_keys)
            order = fast_argsort(previous << 18 | last.clip(max=(1 << 18) - 1))
            for batch in np.array_split(order, 1 + (len(order) >> 15)):
                steps[batch] = model_bc.value.token_steps(
                    trie, first[batch], previous[batch], last[batch]
                )
            starts = find_run_starts(row_keys)
            steps = np.add.reduceat(steps, starts)
            yield score_shuffle.send(
                np.array([row_keys[starts], abs(steps), steps < 0])
            )

    def sum_partial_scores(_: int, chunks: Iterator[np.ndarray]) -> Iterator[list]:
        for row_keys, magnitudes, is_negative in chunks:
            encoded_keys = pa.array(row_keys).dictionary_encode()
            yield [
                encoded_keys.dictionary,
                np.bincount(
                    encoded_keys.indices, np.where(is_negative, -magnitudes, magnitudes)
                ),
            ]

    def score_unigrams(word_ids: pa.Array) -> list:
        tokens, lengths = model_bc.value.tokens(word_ids)
        counts = model_bc.value.counts.of(tokens)
        offsets = lengths_to_offsets(lengths)
        log_probs = np.log10(model_bc.value.counts.add_one(counts))
        return [
            lengths,
            segment_sums(counts > 0, offsets),
            np.add.reduceat(log_probs, offsets[:-1]),
        ]

    trigram_blocks_df = map_slices(
        encoded_df.select("word_ids", "row_key"),
        emit_trigrams,
        BLOCKS_SCHEMA,
        model.slice_bytes,
    )
    partial_scores_df = score_shuffle.receive(
        trigram_shuffle.receive(trigram_blocks_df, score_trigrams, BLOCKS_SCHEMA),
        sum_partial_scores,
        "row_key bigint, steps bigint",
    )
    scores_df = partial_scores_df.groupBy("row_key").agg(
        (F.sum("steps") / QUANTIZATION_STEPS).alias("score")
    )
    schema = "n_tokens bigint, n_known bigint, base_score double"
    base_scores_df = with_arrow_columns(
        encoded_df, score_unigrams, schema, col("word_ids")
    )
    return (
        base_scores_df.drop("word_ids", "score")
        .join(scores_df, "row_key")
        .drop("row_key")
    )


def _build_trigrams(tokens: np.ndarray) -> np.ndarray:
    """Return the (first, previous, last) trigram ending at each token, left-padding each text with `END`."""
    previous = np.roll(tokens, 1)
    return np.array(
        [np.where(previous == END, END, np.roll(tokens, 2)), previous, tokens]
    )


def _hash_to_buckets(num_buckets: int, *fields: np.ndarray) -> np.ndarray:
    """Assign each record to a bucket using multiplicative hashing."""
    hashes = np.zeros(len(fields[0]), np.uint64)
    for field in fields:
        hashes ^= hashes >> 32 ^ field.astype(np.uint64)
        hashes *= GOLDEN_GAMMA
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def _with_hot_trie(
    model: LanguageModel, word_ids_df: DataFrame, min_hot_count: int
) -> LanguageModel:
    """Count n-grams of frequent words and return the model with a trie of those seen at least `min_hot_count` times."""
    key_columns = ["first", "previous", "last"]

    def count_ngrams(word_ids: pa.Array) -> list:
        records = _build_trigrams(model.tokens(word_ids)[0])
        bigrams = records.compress(np.maximum(*records[1:]) < model.hot_ids, axis=1)
        trigrams = bigrams[:, (bigrams[0] < model.hot_ids) & (bigrams[1] != END)]
        bigrams[0] = _WILDCARD
        grouped_ngrams = pa.table(
            list(np.hstack([bigrams, trigrams])), key_columns
        ).group_by(key_columns, use_threads=False)
        return [
            column.combine_chunks()
            for column in grouped_ngrams.aggregate([([], "count_all")]).columns
        ]

    partial_counts_df = map_slices(
        word_ids_df,
        count_ngrams,
        "first bigint, previous bigint, last bigint, count bigint",
    )
    hot_ngrams = (
        partial_counts_df.groupBy(*key_columns)
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_hot_count)
        .toArrow()
    )
    *words, counts = (column.to_numpy() for column in hot_ngrams.columns)
    trie = _build_trie(
        model,
        np.array(words),
        counts * (words[0] == _WILDCARD),
        counts * (words[0] != _WILDCARD),
    )
    return replace(model, hot=trie, hot_ids=int(np.max(words[1:], initial=-1)) + 1)


def _build_trie(
    model: LanguageModel,
    records: np.ndarray,
    bigram_weights: np.ndarray | None,
    trigram_weights: np.ndarray,
) -> Trie:
    """Build a trie from records, each adding its weights to its bigram count (1 if None) and trigram count."""
    first, previous, last = records
    roots, context_words, context_indices = _build_trie_level(
        np.zeros_like(previous), previous
    )
    bigram_parents, last_words, bigram_indices = _build_trie_level(
        context_indices, last
    )
    previous_words = context_words[bigram_parents]

    counts = np.bincount(bigram_indices, bigram_weights)
    log_probs = model.bigram_steps(counts, previous_words, last_words)
    strengths = model.pair_strength(previous_words, last_words)
    backoffs = _quantize_log10(strengths / (counts + strengths)) * (last_words != END)
    if model.hot is not None:
        # A shard sees only some occurrences of a hot bigram, so use the global values from the hot trie.
        hot_nodes, _ = model.find_hot(
            np.full_like(last_words, END), previous_words, last_words
        )
        log_probs[hot_nodes >= 0] = model.hot.probabilities[hot_nodes[hot_nodes >= 0]]
        backoffs[hot_nodes >= 0] = model.hot.backoffs[hot_nodes[hot_nodes >= 0]]

    nonzero_indices = np.flatnonzero(trigram_weights)
    trigram_parents, first_words, trigram_indices = _build_trie_level(
        bigram_indices[nonzero_indices], first[nonzero_indices]
    )
    priors = (
        model.pair_strength(first_words, previous_words[trigram_parents])
        * (10.0 ** (log_probs / QUANTIZATION_STEPS))[trigram_parents]
    )
    gains = _quantize_log10(
        1 + np.bincount(trigram_indices, trigram_weights[nonzero_indices]) / priors
    )
    return Trie(
        Level.of(roots, context_words, 1),
        Level.of(bigram_parents, last_words, len(context_words)),
        Level.of(trigram_parents, first_words, len(last_words)),
        *map(PackedIntegers.of, (log_probs, backoffs, gains)),
    )


def _build_trie_level(
    parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parents and words of the sorted distinct pairs, and each input pair's index into them."""
    radix = int(words.max(initial=0)) + 1
    pairs = parents * radix + words
    inverse_indices = np.empty(len(words), np.int64)
    order = fast_argsort(pairs)
    starts = find_run_starts(pairs := pairs.take(order))
    inverse_indices[order] = lengths_to_segment_ids(np.diff(starts, append=len(pairs)))
    return *np.divmod(pairs[starts], radix), inverse_indices


def _quantize_log10(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factors) * QUANTIZATION_STEPS).astype(np.int64)
