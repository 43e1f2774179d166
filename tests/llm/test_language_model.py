"""Test the sharded trigram model against a dictionary-based reference implementation."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    docs,
    sort_rows,
    split_text_lowercase,
    edge_case_rows,
    generate_prose,
)
from tests.support import collect_sorted
from tillhouse.llm.language_model import (
    QUANTIZATION_STEPS,
    Smoothing,
    _build_trigrams,
    score,
    train,
)
from tillhouse.llm.succinct import EliasFano, PackedIntegers, deserialize, serialize
from tillhouse.llm.vocabulary import build_vocabulary, encode_words

TRAINING_ROWS = edge_case_rows() + [
    (100 + n, f"{generate_prose(n, 30)} {'over and over ' * 80}") for n in range(60)
]
UNSEEN_ROWS = [
    (500, generate_prose(500)),
    (501, "never seen over and never over and over"),
    (502, None),
    (503, "OVER and"),
]
SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


class ReferenceModel:
    """Direct implementation of the trigram formulas, using None for start padding and the end-of-text token."""

    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in self.trigrams(text)]
        self.words = Counter(ngram[2] for ngram in ngrams)
        self.pairs = Counter(ngram[1:] for ngram in ngrams)
        self.triples = Counter(ngrams)
        self.total = len(ngrams)

    @staticmethod
    def trigrams(text):
        tokens = [None, None, *split_text_lowercase(text), None]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, word):
        return (self.words[word] + 1) / (self.total + len(self.words) + 1)

    def probability(self, u, v, w):
        prior = Smoothing().strength(self.words[v])
        bigram = (self.pairs[v, w] + prior * self.unigram(w)) / (self.words[v] + prior)
        prior = Smoothing().strength(self.words[u] * self.words[v] / self.total)
        return (
            bigram
            if v is None
            else (self.triples[u, v, w] + prior * bigram) / (self.pairs[u, v] + prior)
        )

    def scores(self, text):
        ngrams = self.trigrams(text)
        unigram_score = sum(log10(self.unigram(g[2])) for g in ngrams)
        trigram_score = sum(log10(self.probability(*g)) for g in ngrams)
        return (
            len(ngrams),
            sum(ngram[2] in self.words for ngram in ngrams),
            unigram_score,
            trigram_score,
        )


def train_test_model(spark, common_words, **sharding_options):
    vocabulary = build_vocabulary(docs(spark, TRAINING_ROWS, "word", "count"))
    docs_df = docs(
        spark, TRAINING_ROWS + UNSEEN_ROWS, "row_key", "word_ids", "score", "id"
    )
    encoded_df = encode_words(docs_df, vocabulary, common_words=common_words)
    return encoded_df, train(
        encoded_df.where("coalesce(doc_id, 0) < 500"), vocabulary, **sharding_options
    )


@pytest.fixture(scope="module")
def scores(spark):
    return collect_sorted(score(*train_test_model(spark, 10**6)), *SCORE_COLUMNS)


def test_scores_match_reference_within_quantization_error(scores):
    reference = ReferenceModel(text for _, text in TRAINING_ROWS)
    expected = sort_rows(
        (doc_id, *reference.scores(text))
        for doc_id, text in TRAINING_ROWS + UNSEEN_ROWS
    )
    assert [row[:3] for row in scores] == [row[:3] for row in expected]
    for (_, n_tokens, _, unigram_score, trigram_score), expected_row in zip(
        scores, expected
    ):
        assert unigram_score == pytest.approx(expected_row[3], rel=1e-10)
        assert trigram_score == pytest.approx(
            expected_row[4], abs=1.5 * n_tokens / QUANTIZATION_STEPS
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(text for _, text in TRAINING_ROWS)
    for context in [
        (None, None),
        (None, "word"),
        ("over", "and"),
        ("never", "over"),
        ("over", "never"),
    ]:
        assert sum(
            reference.probability(*context, word)
            for word in [*reference.words, "never"]
        ) == pytest.approx(1)


def test_sharding_preserves_scores_and_avoids_skew_from_hot_ngrams(
    spark, scores, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.packed_shuffle.FAN_OUT", 4)
    encoded_df, model = train_test_model(spark, 20, shard_tokens=1000)
    assert model.shards > 4**2 and model.hot.gains.count
    assert collect_sorted(score(encoded_df, model), *SCORE_COLUMNS) == scores
    encoded_table = encoded_df.select("row_key", "word_ids").toArrow()
    tokens, lengths = model.tokens(encoded_table["word_ids"].combine_chunks())
    records = np.vstack(
        [
            _build_trigrams(tokens),
            np.repeat(encoded_table["row_key"].to_numpy(), lengths),
        ]
    )
    assert np.bincount(model.shard_of(records)).max() < 2000


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_df = docs(spark, [])
    vocabulary = build_vocabulary(empty_df)
    model = train(encoded_df := encode_words(empty_df, vocabulary), vocabulary)
    assert score(encoded_df, model).isEmpty()
    assert collect_sorted(
        score(encode_words(docs(spark, [(1, "a b")]), vocabulary), model),
        *SCORE_COLUMNS,
    ) == [(1, 3, 0, 0, 0)]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1).map(sorted))
def test_elias_fano_round_trips_and_finds_successors(values):
    values = np.array(values)
    sequence = EliasFano.from_parts(
        deserialize(serialize(EliasFano.of(values).parts()))
    )
    probes = np.concatenate([values, values + 1, values // 2, [2**55]])
    assert (sequence[np.arange(len(values))] == values).all()
    assert (sequence.successor(probes) == np.searchsorted(values, probes)).all()
    assert (PackedIntegers.of(7 - values)[np.arange(len(values))] == 7 - values).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.random.default_rng(0).integers(0, 64, 10_000).cumsum()
    assert 8 * len(serialize(EliasFano.of(values).parts())) < 7.2 * len(values)
