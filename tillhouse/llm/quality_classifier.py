"""Score document quality with a k-nearest-neighbours (kNN) classifier in a latent space.

Each text is a bag of hashed terms: words, word shapes (such as "Aa," or "A!!") and shape bigrams.
Terms are weighted by TF-IDF and projected onto the top singular vectors of the labelled sample,
as in latent semantic analysis. The sample's vectors are broadcast and compared with every document
by blocked matrix multiplication, so the neighbour search is exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    factorize_pairs,
    to_string_array,
)
from tillhouse.llm.batches import map_slices, sanitize_text, with_arrow_columns
from tillhouse.llm.examples import sample_labelled_docs
from tillhouse.llm.words import hash_strings, split_words

# Words, shapes and shape bigrams use separate hash buckets so that rare words don't collide with shapes.
WORD_BUCKETS, SHAPE_BUCKETS = 512, 512
NUM_TERMS = WORD_BUCKETS + 2 * SHAPE_BUCKETS

BLOCK_ROWS = 128

# Maps uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
_SHAPE_LOOKUP = np.arange(256, dtype=np.uint8)
_SHAPE_LOOKUP[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_LOOKUP[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_LOOKUP[ord("a") : ord("z") + 1] = _SHAPE_LOOKUP[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """A fitted kNN model: IDF weights, the latent basis, and each training example's unit vector and label."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize((compute_term_weights(texts) * self.idf) @ self.basis)

    def scores(self, texts: pa.Array) -> np.ndarray:
        queries = self.embed(texts)
        blocks = np.split(queries, range(BLOCK_ROWS, len(queries), BLOCK_ROWS))
        return np.concatenate([self._vote(block @ self.vectors.T) for block in blocks])

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.zeros(len(similarities))
        k = min(self.neighbours, len(self.labels))
        min_similarity = np.partition(similarities, -k, axis=1)[:, [-k]].clip(min=1e-6)
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= min_similarity), len(self.labels)
        )
        weights = similarities[rows, cols]
        totals = np.bincount(rows, weights, len(similarities))
        return np.bincount(
            rows, weights * self.labels[cols], len(similarities)
        ) / np.where(totals > 0, totals, 1)


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    num_components: int = 64,
    num_neighbours: int = 7,
    key: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on at most `max_examples` labelled documents (see `sample_labelled_docs`).

    Only this sample is collected to the driver, at 3 kB per example.
    """

    def featurize_batch(texts: pa.Array, keys: pa.Array, labels: pa.Array) -> list:
        weights = _l2_normalize(compute_term_weights(texts)).astype(np.float16)
        return [
            keys,
            labels,
            to_binary_array(weights, np.arange(len(texts) + 1) * NUM_TERMS),
        ]

    sample_df = sample_labelled_docs(
        docs_df, labels_df, label_col, max_examples, key, text_col
    )
    examples = (
        map_slices(sample_df, featurize_batch, "key bigint, label int, weights binary")
        .toArrow()
        .sort_by("key")
    )
    weights = (
        get_bytes_and_offsets(examples["weights"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, NUM_TERMS)
    )
    idf = (
        1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    ).astype(np.float32)
    tfidf = _l2_normalize(weights * idf)
    basis = _top_singular_vectors(tfidf, num_components)
    return QualityModel(
        idf,
        basis,
        _l2_normalize(tfidf @ basis),
        examples["label"].to_numpy(),
        num_neighbours,
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`: the mean label of the full text's nearest neighbours, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. The score is 0 for null, empty and blank texts, for texts
    with no similar example, and for all texts if the model has no examples. Preserves all rows, including
    duplicates, and overwrites any existing `score` column. Does not shuffle.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs_df,
        lambda texts: [model_bc.value.scores(texts)],
        "score double",
        sanitize_text(text_col),
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's count in each text.

    A word's shape is hashed as a different term if the bigram ending at that word occurred earlier in the
    text. This distinguishes repetitive text from prose with the same vocabulary.
    """
    words = split_words(texts)
    prev_codes = np.roll(words.codes, 1)
    prev_codes[words.offsets[:-1][words.lengths > 0]] = len(words.distinct)
    bigram_ids = factorize_pairs(words.owners, factorize_pairs(prev_codes, words.codes))
    is_repeat = np.diff(np.maximum.accumulate(bigram_ids), prepend=-1) == 0
    vocab_shapes = np.append(_shape_hashes(words.distinct), np.uint64(0))
    word_shapes = vocab_shapes[words.codes]
    term_ids = [
        (hash_strings(pc.ascii_lower(words.distinct)) % WORD_BUCKETS)[words.codes],
        WORD_BUCKETS + mix64(word_shapes + is_repeat) % SHAPE_BUCKETS,
        WORD_BUCKETS
        + SHAPE_BUCKETS
        + mix64(vocab_shapes[prev_codes] * GOLDEN_GAMMA + word_shapes) % SHAPE_BUCKETS,
    ]
    flat_idx = np.array(term_ids).view(np.int64) + words.owners * NUM_TERMS
    return np.sqrt(
        np.bincount(flat_idx.ravel(), minlength=len(texts) * NUM_TERMS),
        dtype=np.float32,
    ).reshape(-1, NUM_TERMS)


def _shape_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    char_classes = _SHAPE_LOOKUP[data]
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    shapes = to_string_array(
        char_classes[run_starts], np.searchsorted(run_starts, offsets)
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Compute the top right singular vectors by randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    projected = matrix @ basis
    _, rotation = np.linalg.eigh(projected.T @ projected)
    return basis @ rotation[:, ::-1][:, : min(num_components, len(matrix))]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
