"""Test packing plans and the round trip between documents and packed sequences."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import docs, sort_rows, edge_case_rows, generate_prose
from tests.support import collect_sorted
from tillhouse.llm.arrays import lengths_to_segment_ids, concat_ranges
from tillhouse.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillhouse.llm.packing_plan import (
    non_negative_least_squares,
    plan_packing,
    least_squares_patterns,
)
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.tokenizing import read_tokenizer

WINDOW, END, PAD = 256, 2, 60_000


def length_histogram(lengths, window):
    return np.bincount(np.array(lengths, int), minlength=window + 1)


def lognormal_lengths(count):
    return np.random.default_rng(0).lognormal(6.3, 0.9, count).astype(int) % 4096 + 1


@pytest.mark.parametrize(
    "lengths, window, padding",
    [
        ([1] * 1000, 10, 0),
        ([10] * 7, 10, 0),
        ([6] * 10, 10, 0.4),
        ([5, 3, 2] * 50, 10, 0.02),
        (lognormal_lengths(500), 4096, 0.02),
        (lognormal_lengths(200_000), 4096, 0.002),
    ],
)
def test_plan_places_every_piece_once_without_gaps(lengths, window, padding):
    histogram = length_histogram(lengths, window)
    lengths = lengths_to_segment_ids(histogram)
    sequence_ids, offsets = plan_packing(histogram, 24).place(
        lengths, concat_ranges(0, histogram)
    )
    token_counts = np.bincount(sequence_ids, lengths).astype(int)
    order = np.lexsort((offsets, sequence_ids))
    assert 0 < token_counts.min() and token_counts.max() <= window
    end_offsets = (
        (token_counts.cumsum() - token_counts)[sequence_ids] + offsets + lengths
    )
    assert (end_offsets[order] == lengths[order].cumsum()).all()
    assert 1 - token_counts.mean() / window <= padding


def test_least_squares_packs_nearly_all_pieces_of_large_corpus():
    remaining = length_histogram(lognormal_lengths(10**6), 4096) * 30_000
    total = remaining.sum()
    assert all(
        sum(length * n for length, n in pattern.items()) == 4096
        for pattern, _ in least_squares_patterns(remaining, 24)
    )
    assert remaining.min() >= 0 and remaining.sum() < 0.02 * total


def test_solver_enforces_non_negativity():
    # Without the constraint, the columns (1, 1) and (1, 0) would fit (1, 3) with coefficients 3 and -2.
    rows = np.array([[0, 0], [1, 1]])
    values = np.array([[1, 1], [1, 0]])
    assert non_negative_least_squares(rows, values, np.array([1, 3])) == pytest.approx(
        [2, 0], abs=1e-3
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = edge_case_rows() + [(100 + n, generate_prose(n, n)) for n in range(150)]
    pieces_df = split_into_pieces(
        docs(spark, rows, "start", "length", "rank", "offset"),
        WORD_TOKENIZER,
        WINDOW,
        END,
    )
    packed_df = pack_pieces(pieces_df, WINDOW)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, WINDOW, PAD).collect()
    }
    token_ids = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        token_ids[n][sum(row.lengths) :] == [PAD] * (WINDOW - sum(row.lengths))
        for n, row in sequences.items()
    )

    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, n, len(ids), ids[n : n + WINDOW])
        for doc_id, ids in encoded
        for n in range(0, len(ids), WINDOW)
    ]
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            token_ids[p.sequence_id][p.offset :][: p.length],
        )
        for p in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert collect_sorted(
        pack_pieces(pieces_df.repartition(7), WINDOW)
    ) == collect_sorted(packed_df)


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        split_into_pieces(docs(spark, []), WORD_TOKENIZER, WINDOW, END), WINDOW
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 256"):
        pack_pieces(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 257L AS length"), WINDOW
        )
