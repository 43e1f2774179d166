"""Score toxicity with a k-nearest-neighbours vote over labelled examples, using TF-IDF cosine similarity.

Abuse is a few words in an otherwise ordinary text, so neighbours over the full vocabulary would only
share a text's language and topic. Features are therefore limited to words and stems that are far more
frequent in toxic examples; other words only contribute to the vector norm. The neighbour search is
exact in that space (see `block_max`). Neighbour labels are weighted by similarity, and Platt scaling
calibrates the vote into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, struct

from tillhouse.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    to_string_array,
)
from tillhouse.llm.batches import map_slices, sanitize_text, with_arrow_columns
from tillhouse.llm.block_max import BlockMaxIndex, SparseRows
from tillhouse.llm.examples import sample_labelled_docs
from tillhouse.llm.set_sketch import build_shingle_sets, sketch_sets
from tillhouse.llm.words import TokenizedTexts, split_words
from tillhouse.session import materialize

STEM_LENGTHS = range(4, 9)

# Term selection thresholds: document frequency in toxic examples, lift over the rate in clean examples,
# and the likelihood-ratio statistic. About one term in 100,000 reaches this significance by chance.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 20
MIN_SIGNIFICANCE = 18

# Longer words are represented only by their stems, which bounds the size of the vocabulary in bytes.
MAX_WORD_LENGTH = 64

# Smoothing weight of a non-toxic pseudo-neighbour, so that low similarity yields a low vote.
DOUBT = 1.0

# Per-word weight in a dimension no other text shares. It dampens an isolated term in a long text.
OWN_WEIGHT = 2.0

# LSH band count and registers per band. Examples are near-duplicates if their sketches match in any of these leading bands.
COPY_BANDS, COPY_BAND_WIDTH = 6, 4

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class TermSpace:
    """The selected terms and their inverse document frequencies. Stems have a trailing "*"."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return each text's L2-normalized TF-IDF vector, restricted to the selected terms."""
        words = _tokenize(texts)
        flat_indices = []
        width = len(self.terms) + 1
        for forms in _iter_word_forms(words.distinct):
            term_ids = (
                pc.index_in(forms, self.terms).fill_null(-1).to_numpy()[words.codes]
            )
            flat_indices.append(
                words.owners[term_ids >= 0] * width + term_ids[term_ids >= 0]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_ids, term_ids = np.divmod(flat_indices, width)
        weights = counts * self.idf[term_ids]
        weights /= np.sqrt(
            np.bincount(text_ids, weights**2, len(texts))
            + OWN_WEIGHT**2 * words.lengths
        )[text_ids]
        return SparseRows(
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
            term_ids,
            weights,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples, their keys and labels, and the Platt coefficients that map votes to log odds."""

    space: TermSpace
    index: BlockMaxIndex
    keys: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def votes(self, nearest: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the smoothed fraction of toxic neighbours, weighted by cosine similarity."""
        return (cosines * np.append(self.labels, 0)[nearest]).sum(axis=1) / (
            cosines.sum(axis=1) + DOUBT
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity score, and its nearest neighbours as evidence."""
        nearest, cosines = self.index.search(self.space.vectors(texts), self.neighbours)
        is_match = nearest >= 0
        fields = [
            self.keys[nearest[is_match]],
            self.labels[nearest[is_match]],
            cosines[is_match],
        ]
        neighbours = pa.StructArray.from_arrays(fields, ["example", "label", "cosine"])
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(is_match.sum(axis=1)), neighbours
        )
        return (
            _logistic(self.slope * self.votes(nearest, cosines) + self.intercept),
            evidence,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 4096,
    neighbours: int = 15,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_examples` labelled documents (see `sample_labelled_docs`).

    Term counting and selection run in Spark. The model stores the examples' weights for the `max_terms`
    most significant terms, and is calibrated on leave-one-out votes.
    """
    sample_df = _deduplicate_sample(
        sample_labelled_docs(docs, labels, label, max_examples, key, text)
    )
    space = _select_terms(sample_df, max_terms)

    def vectorize(texts: pa.Array, keys: pa.Array, marks: pa.Array) -> list:
        rows = space.vectors(texts)
        return [
            keys,
            marks,
            *[
                pa.ListArray.from_arrays(rows.offsets, values)
                for values in (rows.terms, rows.weights)
            ],
        ]

    vectors_df = map_slices(
        sample_df,
        vectorize,
        "key bigint, label int, terms array<bigint>, weights array<double>",
    )
    # Cluster examples into blocks by their highest-weighted term to tighten the block-max bounds.
    top_term = expr(
        "get(terms, CAST(array_position(weights, array_max(weights)) - 1 AS INT))"
    )
    table = vectors_df.withColumn("heaviest", top_term).toArrow()
    table = table.sort_by([("heaviest", "ascending"), ("key", "ascending")])
    lengths = pc.list_value_length(table["terms"]).to_numpy()
    examples = SparseRows(
        lengths_to_offsets(lengths),
        *[pc.list_flatten(table[n]).to_numpy() for n in ("terms", "weights")],
    )
    index = BlockMaxIndex(examples, len(space.terms))
    model = ToxicityModel(
        space, index, table["key"].to_numpy(), table["label"].to_numpy(), neighbours
    )

    nearest, cosines = index.search(examples, neighbours + 1)
    is_excluded = nearest == np.arange(len(examples))[:, None]
    is_excluded[:, -1] |= ~is_excluded.any(axis=1)
    slope, intercept = _fit_platt_scaling(
        model.votes(nearest, np.where(is_excluded, 0, cosines)), model.labels
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `evidence`, its nearest examples.

    Ties between neighbours are broken deterministically. A text with none of the model's terms, such as
    a null or empty one, has no evidence and scores the toxic rate of such examples, or 0.5 if the model
    has no examples. All rows are preserved, including duplicates, and existing columns with the output
    names are overwritten. Does not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = (
        "score double, evidence array<struct<example bigint, label int, cosine double>>"
    )
    return with_arrow_columns(
        docs,
        lambda texts: broadcast_model.value.judge(texts),
        schema,
        sanitize_text(text),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns regardless of their names."""
    wrapped_df = docs.select(col(text).alias("text"), struct("*").alias("document"))
    return (
        score_toxicity(wrapped_df, model)
        .where(col("score") < threshold)
        .select("document.*")
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_bytes_and_offsets(texts)
    return split_words(to_string_array(_PUNCTUATION_TO_SPACE[data], offsets))


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the lowercased words, then their stems of each length, with null where a word has no such form."""
    lower = pc.utf8_lower(words).cast(pa.string())
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.less_equal(lengths, MAX_WORD_LENGTH), lower, None)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lower, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label. Otherwise every word of a heavily duplicated text looks significant."""

    def compute_bands(texts: pa.Array) -> list:
        registers = sketch_sets(*build_shingle_sets(texts, 5)).reshape(
            len(texts), -1, COPY_BAND_WIDTH
        )
        return [
            [[band.tobytes() for band in sketch[:COPY_BANDS]] for sketch in registers]
        ]

    banded_df = with_arrow_columns(
        sample_df, compute_bands, "bands array<binary>", col("text")
    )
    min_key = F.min("key").over(Window.partitionBy("label", "band"))
    buckets_df = banded_df.select(
        "key", "label", explode("bands").alias("band")
    ).withColumn("first", min_key)
    deduped_df = sample_df.join(
        broadcast(buckets_df.where("key > first").select("key")), "key", "left_anti"
    )
    return materialize(deduped_df.select(*sample_df.columns))


def _count_terms(texts: pa.Array, marks: pa.Array) -> list:
    """Return each term's document frequency and summed square-root term frequency, for clean and toxic texts."""
    words = _tokenize(texts)
    labels = marks.to_numpy()
    parts = []
    for forms in _iter_word_forms(words.distinct):
        encoded = forms.dictionary_encode()
        width, term_ids = (
            len(encoded.dictionary),
            encoded.indices.fill_null(-1).to_numpy()[words.codes],
        )
        flat_indices, counts = np.unique(
            (words.owners * width + term_ids)[term_ids >= 0], return_counts=True
        )
        text_ids, term_ids = np.divmod(flat_indices, max(width, 1))
        sums = [
            np.bincount(labels[text_ids] * width + term_ids, weights, 2 * width)
            for weights in (None, np.sqrt(counts))
        ]
        parts.append(
            (encoded.dictionary, np.concatenate(sums).reshape(4, width).astype(float))
        )
    terms, stats = zip(*parts)
    return [pa.concat_arrays(terms), *np.hstack(stats)]


def _select_terms(sample_df: DataFrame, max_terms: int) -> TermSpace:
    stat_cols = ["clean_texts", "toxic_texts", "clean", "toxic"]
    schema = ", ".join(["term string", *[f"{name} double" for name in stat_cols]])
    counts_df = map_slices(sample_df.select("text", "label"), _count_terms, schema)
    counts_df = materialize(
        counts_df.groupBy("term").agg(*[F.sum(name).alias(name) for name in stat_cols])
    )
    clean_total, toxic_total = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return TermSpace(pa.array([], pa.string()), np.zeros(0))
    toxic_share = toxic_total / (clean_total + toxic_total)
    significance = expr(
        f"2 * (toxic * ln(toxic / ({toxic_share}D * (toxic + clean)))"
        f" + if(clean > 0, clean * ln(clean / ({1 - toxic_share}D * (toxic + clean))), 0))"
    )
    selected = (
        counts_df.where(
            f"toxic_texts >= {MIN_TOXIC_TEXTS} AND toxic / {toxic_total}D >= {MIN_LIFT} * clean / {clean_total}D"
        )
        .where(significance >= MIN_SIGNIFICANCE)
        .orderBy(significance.desc(), "term")
        .limit(max_terms)
        .selectExpr(
            "term", f"1 + ln({sample_df.count()}D / (clean_texts + toxic_texts)) AS idf"
        )
        .toArrow()
        .sort_by("term")
    )
    return TermSpace(selected["term"].combine_chunks(), selected["idf"].to_numpy())


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of smoothed labels on votes by Newton's method, returning (slope, intercept)."""
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        fitted = _logistic(design @ coefs)
        hessian = (design.T * (fitted * (1 - fitted))) @ design + ridge * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (fitted - targets) + ridge * coefs)
    return tuple(coefs.tolist())


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
