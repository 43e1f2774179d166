"""Test the quality and toxicity classifiers: exact k-NN search, held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    INSULTS,
    replace_random_words,
    docs,
    edge_case_rows,
    generate_prose,
)
from tests.samples import make_df
from tests.support import collect_sorted
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.block_max import BlockMaxIndex, SparseRows
from tillhouse.llm.quality_classifier import fit_quality, score_quality
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_LABELS = [(None, 1, 1), (0, None, None), (1, 7, -1), (10**9, 1, 1)]
TRAINING, ALL = 400, 600


def is_junk(key):
    return key % 4 == 0


def is_toxic(key):
    return key % 8 == 1


def make_document_text(key):
    text = generate_prose(key, random.Random(key).randint(40, 300))
    if is_junk(key):
        return [
            " | ".join(text.split()),
            "!! ".join(text.upper().split()),
            f"{text[:30]} " * 20,
        ][key % 3]
    return (
        replace_random_words(text, 2 + len(text) // 300, key, INSULTS)
        if is_toxic(key)
        else text
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return docs(
        spark,
        [(doc_id, make_document_text(doc_id)) for doc_id in [*range(ALL), 5]],
        "key",
        "label",
        "score",
    )


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [
        (doc_id, int(not is_junk(doc_id)), int(is_toxic(doc_id)))
        for doc_id in range(TRAINING)
    ]
    return make_df(spark, label_rows + label_rows[:3] + EDGE_CASE_LABELS, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def quality(corpus, labels):
    return fit_quality(corpus, labels, max_examples=300)


@pytest.fixture(scope="module")
def toxicity(corpus, labels):
    return fit_toxicity(corpus, labels)


def held_out(scored_df):
    return collect_sorted(scored_df.where(f"doc_id >= {TRAINING}"), "doc_id", "score")


def test_quality_model_learns_from_capped_sample(corpus, quality):
    assert len(quality.labels) == 300
    assert all(
        (score >= 0.5) != is_junk(doc_id)
        for doc_id, score in held_out(score_quality(corpus, quality))
    )


def test_quality_scores_match_brute_force_knn(quality):
    texts = pa.array(
        [
            f"{make_document_text(4 * n)[:300]} {generate_prose(n, 80)}"
            for n in range(200)
        ]
    )
    similarities = quality.embed(texts) @ quality.vectors.T
    nearest = np.argsort(-similarities)[:, : quality.neighbours]
    expected = np.average(
        quality.labels[nearest], 1, np.take_along_axis(similarities, nearest, 1)
    )
    assert ((0 < expected) & (expected < 1)).any()
    assert quality.scores(texts) == pytest.approx(expected, abs=1e-5)


def test_toxicity_scores_are_accurate_calibrated_and_include_evidence(corpus, toxicity):
    scored_df = score_toxicity(corpus, toxicity)
    scores = held_out(scored_df)
    assert all((score >= 0.7) == is_toxic(doc_id) for doc_id, score in scores)
    assert (
        np.mean([(score - is_toxic(doc_id)) ** 2 for doc_id, score in scores]) < 0.005
    )
    evidence = scored_df.where(f"doc_id = {TRAINING + 1}").first().evidence
    assert len(evidence) == toxicity.neighbours
    assert all(
        neighbour.example < TRAINING and is_toxic(neighbour.example) and neighbour.label
        for neighbour in evidence
    )


def test_toxicity_terms_exclude_benign_words_from_near_duplicate_toxic_texts(spark):
    toxic_text = replace_random_words(
        f"{generate_prose('copied', 300)} innocent bystander", 6, 0, INSULTS
    )
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(200)] + [
        (doc_id, replace_random_words(toxic_text, 1, doc_id))
        for doc_id in range(200, 300)
    ]
    labels_df = make_df(
        spark,
        [(doc_id, 1, int(doc_id >= 200 or is_toxic(doc_id))) for doc_id, _ in rows],
        LABELS_SCHEMA,
    )
    terms = fit_toxicity(docs(spark, rows), labels_df).space.terms.to_pylist()
    assert "blargh" in terms and "innocent" not in terms


def test_edge_case_rows_are_scored(spark, quality, toxicity):
    docs_df = docs(spark, edge_case_rows(), "score", "evidence", "document")
    quality_scores = collect_sorted(score_quality(docs_df, quality), "doc_id", "score")
    toxicity_scores = collect_sorted(
        score_toxicity(docs_df, toxicity), "doc_id", "score"
    )
    assert len(quality_scores) == len(toxicity_scores) == len(edge_case_rows())
    assert all(0 <= score <= 1 for _, score in quality_scores) and quality_scores[
        1:4
    ] == [(0, 0), (1, 0), (2, 0)]
    assert all(0 < score < 0.05 for _, score in toxicity_scores)
    assert collect_sorted(drop_toxic(docs_df, toxicity, 0.7)) == collect_sorted(docs_df)
    assert (
        score_quality(docs(spark, []), quality).isEmpty()
        and score_toxicity(docs(spark, []), toxicity).isEmpty()
    )


@pytest.mark.parametrize(
    "marks, good, toxic", [([], 0, 0.5), ([(1, 1, 0), (2, 1, 0)], 1, 0.25)]
)
def test_empty_or_single_class_training_set_yields_constant_score(
    spark, marks, good, toxic
):
    train_df = docs(spark, [(1, generate_prose(1)), (2, None)])
    labels_df = make_df(spark, marks, LABELS_SCHEMA)
    test_df = docs(spark, [(3, generate_prose(3))])
    assert (
        score_quality(test_df, fit_quality(train_df, labels_df)).first().score == good
    )
    assert score_toxicity(
        test_df, fit_toxicity(train_df, labels_df)
    ).first().score == pytest.approx(toxic, abs=0.01)


def sparse(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
        terms,
        matrix[rows, terms].astype(float),
    )


def test_block_max_search_is_exact_with_ties_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    examples, queries = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.04) for n in (1001, 300)
    )
    examples = examples[np.argsort(examples.argmax(axis=1))]
    index = BlockMaxIndex(sparse(examples), 40, block_size=8)
    visited_blocks = []
    block_products = index.block_products
    monkeypatch.setattr(
        index,
        "block_products",
        lambda rows, blocks: visited_blocks.extend(blocks)
        or block_products(rows, blocks),
    )
    monkeypatch.setattr("tillhouse.llm.block_max.ENTRIES_AT_ONCE", 10_000)
    nearest, scores = index.search(sparse(queries), 5)

    exact_scores = queries @ examples.T
    expected_nearest = np.argsort(-exact_scores, kind="stable")[:, :5]
    assert (scores == np.take_along_axis(exact_scores, expected_nearest, 1)).all()
    assert (nearest == np.where(scores > 0, expected_nearest, -1)).all()
    assert len(visited_blocks) < len(queries) * index.blocks / 4
