"""Test the BPE prefix encoder and decoder against the tokenizers library."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.texts import docs, sort_rows, edge_case_rows
from tests.samples import make_df
from tests.support import get_query_plan, collect_sorted
from tillhouse.llm.bpe import MergeVocabulary, PrefixEncoder, decode, encode, round_trip
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import SpanEncoder, read_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r  　\u0085 \x1c'sta1.é́Σ",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
    "the",
]
text_lists = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


def load_reference_tokenizer(name=BYTE_TOKENIZER):
    return Tokenizer.from_str(read_tokenizer(name))


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "kind, name",
    [
        (PrefixEncoder, BYTE_TOKENIZER),
        (SpanEncoder, BYTE_TOKENIZER),
        (SpanEncoder, WORD_TOKENIZER),
    ],
)
def test_span_encoding_matches_full_text_encoding_with_small_cache(
    kind, name, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.tokenizing.REMEMBERED_SPANS", 16)
    encoder = kind(read_tokenizer(name))
    reference = load_reference_tokenizer(name)

    @settings(max_examples=400)
    @given(text_lists)
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            ids.tolist() for ids in np.split(encoded.ids, encoded.offsets[1:])[:-1]
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoding_matches_bpe_with_overlapping_and_unreachable_merges(seed):
    rng = random.Random(seed)
    ids = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([token for token in ids if len(token) < 5], k=2)
        if left + right not in ids:
            ids[left + right] = len(ids)
            merges.append((left, right))
    vocabulary = MergeVocabulary(ids, merges)
    reference = BPE(ids, merges)
    for _ in range(200):
        word = "".join(rng.choices("aab", k=rng.randint(1, 30)))
        assert vocabulary.encode(word) == [
            token.id for token in reference.tokenize(word)
        ]


def test_edge_case_rows_round_trip(spark):
    docs_df = docs(spark, edge_case_rows(), "ids", "n_tokens", "decoded")
    decoded_df = decode(encode(docs_df, BYTE_TOKENIZER), BYTE_TOKENIZER)
    reference = load_reference_tokenizer()
    encoded = [
        (doc_id, text or "", reference.encode(text or "").ids)
        for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, text, packed(ids), len(ids), "own") for doc_id, text, ids in encoded
    ]
    assert collect_sorted(
        decoded_df, "doc_id", "decoded", "ids", "n_tokens", "`odd.name`"
    ) == sort_rows(expected)
    assert get_query_plan(decoded_df).count("Exchange") == get_query_plan(
        docs_df
    ).count("Exchange")
    assert collect_sorted(round_trip(docs_df, BYTE_TOKENIZER)) == collect_sorted(
        decoded_df
    )
    assert decode(encode(docs(spark, []), BYTE_TOKENIZER), BYTE_TOKENIZER).isEmpty()


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(0)
    reference = load_reference_tokenizer()
    id_lists = [
        [],
        [50256, 10**6],
        list(range(50257)),
        *[rng.choices(range(400), k=8) for _ in range(300)],
    ]
    encoded_df = make_df(
        spark, [(-1, None), *enumerate(map(packed, id_lists))], "n int, ids binary"
    )
    expected = [
        (-1, ""),
        *enumerate(
            reference.decode(ids, skip_special_tokens=False) for ids in id_lists
        ),
    ]
    assert (
        collect_sorted(decode(encoded_df, BYTE_TOKENIZER), "n", "decoded") == expected
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted(
        decode(encode(invalid_df, BYTE_TOKENIZER), BYTE_TOKENIZER), "decoded"
    ) == [("a�b",)]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        PrefixEncoder(read_tokenizer(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="white space"):
        SpanEncoder(json.dumps({"pre_tokenizer": None}))
