"""Test exact deduplication against a pure-Python reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import count, expr

from tests.llm.texts import docs, sort_rows, edge_case_rows, generate_prose, split_text
from tests.support import get_query_plan, collect_sorted
from tillhouse.llm.exact_duplicates import (
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    mark_exact_duplicates,
    text_digest,
)

ROWS = [
    *edge_case_rows(),
    *enumerate(["a b", "ab", " ab", "a b", "A b", "é é", "éé\n\n"], 100),
    (None, "ab "),
    *[(200 + n, generate_prose(n % 150, 5)) for n in range(200)],
]


def expected_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[sha256("".join(split_text(text)).encode()).hexdigest()].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), not rank, digest)
        for digest, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("filter_bytes", ["64000000", "100"])
def test_duplicate_groups_are_independent_of_filter_size(
    spark, configure, filter_bytes
):
    configure({"spark.tillhouse.broadcastBytes": filter_bytes})
    docs_df = docs(spark, ROWS, "digest", "word", "kept", "document", "suspect")
    expected = expected_exact_duplicates(ROWS)
    assert collect_sorted(mark_exact_duplicates(docs_df)) == sort_rows(expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "digest") == sort_rows(
        (row[0], "own") for row in expected if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(docs(spark, [])).isEmpty()
        and drop_exact_duplicates(docs(spark, [])).isEmpty()
    )


def test_candidate_filter_flags_all_duplicates_with_few_false_positives(spark):
    # Duplicates are either adjacent within one partition or split across two partitions.
    value = expr(
        "CASE WHEN id < 200 THEN id DIV 2 WHEN id >= 19900 THEN id - 19000 ELSE id END"
    )
    digests_df = spark.range(20_000, numPartitions=5).select(
        text_digest(value.cast("string")).alias("digest")
    )
    candidates_df = (
        _flag_duplicate_candidates(digests_df, digests_df, 20_000)
        .where("suspect")
        .groupBy("digest")
        .count()
    )
    group_size_counts = dict(
        collect_sorted(candidates_df.groupBy("count").agg(count("*")))
    )
    assert group_size_counts[2] == 200 and group_size_counts.get(1, 0) < 60


def test_plans_avoid_python_udfs_cartesian_joins_and_single_partitions(spark):
    plans = get_query_plan(mark_exact_duplicates(docs(spark, ROWS))) + get_query_plan(
        drop_exact_duplicates(docs(spark, ROWS))
    )
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "SinglePartition")
    )
