"""Test SetSketch estimates and check near-duplicate groups against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    replace_random_words,
    docs,
    sort_rows,
    split_text_lowercase,
    edge_case_rows,
    generate_prose,
)
from tests.support import collect_sorted
from tillhouse.llm import near_duplicates
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tillhouse.llm.set_sketch import estimate_jaccard, sketch_sets


def build_sketches(*sets):
    return sketch_sets(
        np.concatenate(sets).astype(np.uint64), np.cumsum([0, *map(len, sets)])
    )


def corpus():
    """Build rows with clusters straddling the threshold, a transitive chain, a shared passage, duplicates and edge cases."""
    texts = [
        replace_random_words(generate_prose(cluster, 200), n % 7, 100 * cluster + n)
        for cluster in range(4)
        for n in range(25)
    ]
    chain = [generate_prose("chain", 200)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], 3, step))
    texts += (
        chain[::2]
        + chain[1::2]
        + [
            f"{generate_prose('passage', 150)} {generate_prose(n + 50, 25)}"
            for n in range(25)
        ]
    )
    texts += ["two WORDS", "", "É a b", "é a b"]
    # The shorter text shares 17 of the longer text's 20 three-word shingles, exactly the 85% threshold.
    texts += [" ".join(f"w{n}" for n in range(length)) for length in (22, 19)]
    return edge_case_rows() + list(enumerate(texts, 100))


def expected_near_duplicates(rows, config):
    def build_shingles(text):
        words = split_text_lowercase(text)
        width = config.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(a & b) >= config.percent * (len(a) + len(b) - len(a & b)):
            low, high = sorted([roots[id_a], roots[id_b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sort_rows(
        (doc_id, len(shingles), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, shingles in shingle_sets
    )


def test_union_sketch_is_elementwise_max_and_independent_of_batching():
    small, large, union, empty = build_sketches(
        np.arange(3), np.arange(2, 9000), np.arange(9000), np.arange(0)
    )
    assert (np.maximum(small, large) == union).all() and not empty.any()
    assert (build_sketches(np.arange(3))[0] == small).all()


@pytest.mark.parametrize(
    "size, other_size, shared",
    [(20, 17, 17), (1000, 1000, 900), (500, 2000, 250), (50, 50, 0)],
)
def test_jaccard_estimate_is_unbiased_with_low_variance(size, other_size, shared):
    errors = []
    for start in range(0, 10**6, 10**4):
        sketches = build_sketches(
            start + np.arange(size), start + size - shared + np.arange(other_size)
        )
        errors.append(
            estimate_jaccard(sketches[0], size, sketches[1:], other_size)[0]
            - shared / (size + other_size - shared)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(3, 85), SimilarityConfig(block_weight=5000)]
)
def test_groups_match_all_pairs_reference(spark, likeness, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.near_duplicates.CROWDED_BLOCKS", 1)
    docs_df = docs(spark, corpus(), "node", "size", "kept", "registers")
    assert collect_sorted(
        mark_near_duplicates(docs_df, likeness)
    ) == expected_near_duplicates(corpus(), likeness)


def test_rows_with_same_id_are_one_document_with_broadcast_disabled(spark, configure):
    configure(
        {
            "spark.tillhouse.broadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [
        (1, generate_prose(1)),
        (2, generate_prose(2)),
        (3, generate_prose(1)),
        (3, generate_prose(2)),
        (4, replace_random_words(generate_prose(2), 1, 0)),
        (5, generate_prose(5)),
    ]
    docs_df = docs(
        spark, [*rows, (None, generate_prose(5)), (6, None)], "dropped", "kept"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "dropped") == [
        (None, "own"),
        (1, "own"),
        (5, "own"),
        (6, "own"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(docs(spark, [])).isEmpty()


def test_large_group_is_tiled_without_intra_group_comparisons(spark):
    members_df = spark.range(3001).selectExpr(
        "0L AS bucket", "id AS node", "least(id, 1) AS clan", "1L AS weight"
    )
    tiles_df = (
        near_duplicates._replicate_to_tiles(members_df, 100)
        .groupBy("low", "high")
        .count()
    )
    sizes = [size for (size,) in collect_sorted(tiles_df, "count")]
    # The single node outside the group gets its own tile, plus one for each of the group's 30 blocks.
    assert len(sizes) == 1 + 30 and sum(sizes) == 3000 + 31 and max(sizes) < 150


def test_texts_sharing_only_a_passage_are_pruned_from_oversized_bucket(spark):
    config = SimilarityConfig(block_weight=2000)
    texts = [
        f"{generate_prose('passage', 100)} {generate_prose(n, 60)}" for n in range(50)
    ]
    docs_df = docs(
        spark, enumerate([*texts, replace_random_words(texts[7], 1, 0)])
    ).selectExpr("doc_id AS node", "text")
    members_df = docs_df.selectExpr(
        "0L AS bucket", "node", "node AS clan", "node AS component", "1000L AS weight"
    )
    features_df = near_duplicates._compute_shingle_features(
        docs_df, config, ["size", "shingles"]
    )
    assert collect_sorted(
        near_duplicates._prune_isolated_members(members_df, features_df, config), "node"
    ) == [(7,), (50,)]
