"""Test incremental token counts against full retokenization of each revision."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from tests.llm.texts import docs, sort_rows, edge_case_rows, generate_prose
from tests.samples import make_df
from tests.support import collect_sorted
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.token_counts import (
    SegmentTree,
    _serialize_trees,
    _load_or_build_trees,
    apply_edits,
    count_tokens,
)
from tillhouse.llm.tokenizing import SpanEncoder, read_tokenizer

EDITS_TYPE = "array<struct<start int, length int, insert string>>"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "s",
    "ll",
    "the",
    " word",
    "é",
    "🙂",
    "1",
    ".",
    "<|endoftext|>",
]


def make_token_counter(tokenizer_name):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def apply_random_edits(rng, text):
    """Return random non-overlapping edits and the edited text."""
    offsets = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 4)))
    inserts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 150])))
        for _ in offsets[::2]
    ]
    lengths = [
        min(stop - start, rng.choice([0, 1, 2, 10**6]))
        for start, stop in zip(offsets[::2], offsets[1::2])
    ]
    edits = list(zip(offsets[::2], lengths, inserts))
    for start, length, insert in reversed(edits):
        text = text[:start] + insert + text[start + length :]
    return edits, text


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_incremental_counts_match_full_retokenization_after_three_revisions(
    spark, name
):
    rng = random.Random(0)
    token_count = make_token_counter(name)
    rows = []
    expected = []
    for doc_id in range(600):
        original = text = "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 2, 40, 200]))
        )
        history = []
        for _ in range(3):
            edits, text = apply_random_edits(rng, text)
            history.append(edits)
        rows.append((doc_id, original, history))
        expected.append((doc_id, text, token_count(text)))
    df = count_tokens(
        make_df(
            spark, rows, f"doc_id int, text string, history array<{EDITS_TYPE}>"
        ).coalesce(1),
        name,
    )
    for revision in range(3):
        df = apply_edits(df.withColumn("edits", col("history")[revision]), name)
    assert collect_sorted(df, "doc_id", "text", "n_tokens") == expected


def test_counts_edge_case_rows_and_reencodes_only_around_edits(spark):
    token_count = make_token_counter(BYTE_TOKENIZER)
    counted_df = count_tokens(
        docs(spark, edge_case_rows(), "n_tokens", "token_tree"), BYTE_TOKENIZER
    )
    assert collect_sorted(counted_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, token_count(text)) for doc_id, text in edge_case_rows()
    )

    edit = expr("array(named_struct('start', 90000, 'length', 3, 'insert', 'new'))")
    edited_row = apply_edits(
        counted_df.where("length(text) > 100000").withColumn("edits", edit),
        BYTE_TOKENIZER,
    ).first()
    assert (
        edited_row.n_tokens == token_count(edited_row.text)
        and 3 < edited_row.chars_reencoded < 150
    )
    empty_df = count_tokens(docs(spark, []), BYTE_TOKENIZER)
    assert apply_edits(empty_df.withColumn("edits", edit), BYTE_TOKENIZER).isEmpty()


def test_stored_tree_is_reused_only_for_matching_text_and_tokenizer(spark):
    text, other_text = "the the the the\n\n", "q7z!k9@x#j1$v%b^w"
    counted_df = count_tokens(
        make_df(spark, [(text, [(0, 0, "A ")])], f"text string, edits {EDITS_TYPE}"),
        BYTE_TOKENIZER,
    )
    for df, tokenizer_name, old_text in [
        (counted_df.withColumn("text", lit(other_text)), BYTE_TOKENIZER, other_text),
        (counted_df, WORD_TOKENIZER, text),
        (counted_df.withColumn("token_tree", lit(b"odd")), BYTE_TOKENIZER, text),
    ]:
        token_count = make_token_counter(tokenizer_name)
        assert collect_sorted(
            apply_edits(df, tokenizer_name), "n_tokens_before", "n_tokens"
        ) == [(token_count(old_text), token_count(f"A {old_text}"))]


def test_matching_stored_tree_is_not_rebuilt():
    encoder = SpanEncoder(read_tokenizer(BYTE_TOKENIZER))
    sentinel_tree = SegmentTree.over(np.array([[3, 99]]))
    serialized = _serialize_trees(encoder, ["één"], [sentinel_tree])
    assert [
        tree.tokens
        for tree in _load_or_build_trees(
            encoder, pa.array(["één", "one"]), serialized * 2
        )
    ] == [99, 1]


def test_clamps_invalid_edits_and_builds_missing_trees(spark):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 3, "x")], "one two"),
        (None, [(5, 5, "new")], "new"),
        ("one two", [(-2, 3, None), (99, None, "!")], "ne two!"),
        ("one two", [(3, 0, "A"), (3, -1, "B")], "oneAB two"),
        ("one two", [(2, 4, "Y"), (0, 4, "X")], "XYo"),
        (generate_prose(0), [(0, 10**6, "")], ""),
    ]
    df = make_df(spark, cases, f"text string, edits {EDITS_TYPE}, wanted string")
    token_count = make_token_counter(BYTE_TOKENIZER)
    null_trees_df = df.withColumn("token_tree", lit(None).cast("binary"))
    for input_df in (count_tokens(df, BYTE_TOKENIZER), null_trees_df, df):
        edited_df = apply_edits(input_df.coalesce(1), BYTE_TOKENIZER)
        assert collect_sorted(edited_df, "wanted", "text", "n_tokens") == sorted(
            (new_text, new_text, token_count(new_text)) for *_, new_text in cases
        )
