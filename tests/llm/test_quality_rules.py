"""Test quality metrics against a pure-Python reference, and compression-ratio thresholds on synthetic text."""

import base64
import random
from collections import Counter

from tests.llm.texts import docs, sort_rows, edge_case_rows, generate_prose, split_text
from tests.support import collect_sorted
from tillhouse.llm.quality_rules import drop_low_quality, evaluate_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text):
    words = split_text(text)
    lines = [line for line in (text or "").split("\n") if split_text(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_borderline_texts(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=n)) for n in range(60)] + [
        generate_prose(0, n_words) for n_words in (7, 7, 19, 20)
    ]
    texts += [
        f"{generate_prose(1, 15)} {generate_prose(2, gap_length)} {generate_prose(1, 15)}"
        for gap_length in (69, 70)
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    quality_df = evaluate_quality(docs(spark, rows, "kept", "n_words"))
    assert collect_sorted(quality_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_prose_passes_and_low_quality_text_gets_rejection_reason(spark):
    noise = (
        base64.b85encode(random.Random(0).randbytes(8000)).decode().replace("A", " ")
    )
    template = " ".join(f"item {n} costs $$$ only!" for n in range(400))
    expected_reasons = {
        **{
            generate_prose(n_words, n_words): None
            for n_words in (20, 60, 300, 3000, 30_000)
        },
        "": "too_short",
        "buy now " * 50: "repeated_words",
        template: "repetitive",
        noise: "incompressible",
        f"{template} {noise}": "odd_chunks",
    }
    docs_df = docs(spark, enumerate(expected_reasons), "kept", "reason", "document")
    assert collect_sorted(evaluate_quality(docs_df), "doc_id", "reason") == list(
        enumerate(expected_reasons.values())
    )
    assert collect_sorted(drop_low_quality(docs_df)) == collect_sorted(
        docs_df.where("doc_id < 5")
    )


def test_detects_repetitive_separators_between_varied_words(spark):
    def join_with_symbols(words):
        return " ".join(word + 3 * rng.choice("~^+=@") for word in words)

    rng = random.Random(0)
    keywords = ["".join(rng.choices("etaoinshrdlu", k=7)) for _ in range(4000)]
    texts = [
        join(keywords[:count])
        for join in (" / ".join, join_with_symbols)
        for count in (40, 400, 4000)
    ]
    assert set(
        collect_sorted(evaluate_quality(docs(spark, enumerate(texts))), "reason")
    ) == {("repetitive_separators",)}


def test_separator_ratio_is_independent_of_adjacent_rows(spark):
    text = f" {generate_prose(0, 300)} x "
    quality_df = evaluate_quality(
        docs(spark, [(1, text), (2, "!"), (3, None), (4, "x")] * 9)
    )
    assert (
        quality_df.where("doc_id = 1").select("separator_ratio").distinct().count() == 1
    )


def test_multibyte_prose_is_not_flagged_as_repetitive(spark):
    to_cyrillic = {ord("a") + offset: 0x430 + offset for offset in range(26)}
    texts = [
        generate_prose(n_words, n_words).lower() for n_words in (20, 300, 3000, 30_000)
    ]
    texts.append(" ".join(f"item {n} is on sale only today" for n in range(400)))
    quality_df = evaluate_quality(
        docs(spark, enumerate(text.translate(to_cyrillic) for text in texts))
    )
    assert collect_sorted(quality_df, "doc_id", "reason") == list(
        enumerate([None] * 4 + ["repetitive"])
    )


def test_empty_input_or_null_text_returns_no_rows(spark):
    assert (
        drop_low_quality(docs(spark, [])).isEmpty()
        and drop_low_quality(docs(spark, [(1, None)])).isEmpty()
    )
