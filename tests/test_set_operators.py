"""Tests for connected components, frequent itemsets and set similarity against brute-force results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

from tests.samples import make_df
from tests.support import to_row_multiset, collect_sorted, run_reference_sql
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.plans.catalogue.queries import similar_menus


def test_connected_components_labels_chains_hubs_and_cycles_with_min_node(spark):
    shuffled_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(300, 500)),
        *[(600, leaf) for leaf in range(500, 600)],
    ]
    edges += [(700, 701), (701, 702), (702, 700), (702, 700), (800, 800), (801, None)]
    components = [range(300), range(300, 500), range(500, 601), range(700, 703)]
    expected = [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    assert (
        collect_sorted(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )


def test_frequent_itemsets_meet_min_support_per_group(spark):
    rng = random.Random(2)
    baskets = [
        (rng.choice("aaaab"), rng.choices([*"ppqqrstu", "", None], k=rng.randrange(8)))
        for _ in range(200)
    ]
    baskets += [("a", None), ("a", [f"rare{n}" for n in range(400)])]
    cleaned_baskets = [
        (shop, sorted(set(items) - {None}))
        for shop, items in baskets
        if set(items or []) - {None}
    ]
    basket_counts = Counter(shop for shop, _ in cleaned_baskets)
    itemset_counts = Counter(
        (shop, itemset)
        for shop, items in cleaned_baskets[:-1]
        for size in range(1, 5)
        for itemset in combinations(items, size)
    )
    itemsets_df = find_frequent_itemsets(
        make_df(spark, baskets, "shop string, items array<string>"),
        "shop",
        3,
        Decimal("0.04"),
        4,
    )
    assert collect_sorted(itemsets_df) == sorted(
        (shop, list(itemset), count, count / basket_counts[shop])
        for (shop, itemset), count in itemset_counts.items()
        if count >= 3 and 25 * count >= basket_counts[shop]
    )


def test_similar_pairs_have_exact_jaccard_scores_and_high_recall(spark):
    rng = random.Random(3)
    item_pools = [rng.sample(range(60), 12) for _ in range(8)]
    sets = [
        {
            "everywhere",
            *map(str, rng.sample(rng.choice(item_pools), rng.randint(8, 12))),
        }
        for _ in range(150)
    ]
    rows = [(n, [*items, *items, None]) for n, items in enumerate(sets)] + [
        (900, []),
        (901, []),
        (902, None),
    ]
    scored_pairs = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    ]
    expected = {pair for pair in scored_pairs if pair[3] >= 0.7}
    actual = collect_sorted(
        find_similar_pairs(make_df(spark, rows, "id int, items array<string>"), 0.7)
    )
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)


def test_similar_menus_match_reference_sql(spark, sample_folder):
    assert to_row_multiset(
        similar_menus(spark, sample_folder).toArrow()
    ) == to_row_multiset(run_reference_sql("all_similar_menus", sample_folder))
