"""Plan sequence packing from a histogram of piece lengths (based on Krell et al., 2021).

Enumerate the depth-limited combinations of lengths that fill a context window exactly, solve for
their repeat counts with non-negative least squares (NNLS), round the counts, and pack the remainder
greedily. The cost depends on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

SOLVER_ITERATIONS = 400

# ({piece length: copies per window}, number of windows that use the pattern).
Pattern = tuple[dict[int, int], int]


@dataclass(frozen=True)
class PackingPlan:
    """Slots sorted by piece length. Each holds `copies` pieces per sequence across consecutive sequences."""

    first_of_length: np.ndarray
    first_piece: np.ndarray
    copies: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence index and offset, given its rank among pieces of the same length."""
        piece_ids = self.first_of_length[lengths] + ranks
        slots = np.searchsorted(self.first_piece, piece_ids, "right") - 1
        sequence_idx, copy_idx = np.divmod(
            piece_ids - self.first_piece[slots], self.copies[slots]
        )
        return (
            self.first_sequence[slots] + sequence_idx,
            self.offset[slots] + copy_idx * lengths,
        )


def plan_packing(histogram: np.ndarray, max_depth: int) -> PackingPlan:
    """Build a plan that packs `histogram[length]` pieces per length into windows of `len(histogram) - 1` tokens."""
    remaining = histogram.copy()
    slots, num_sequences = [], 0
    for pattern, repeats in [
        *least_squares_patterns(remaining, max_depth),
        *greedy_patterns(remaining),
    ]:
        offset = 0
        for length, copies in pattern.items():
            slots.append((length, copies * repeats, copies, num_sequences, offset))
            offset += length * copies
        num_sequences += repeats
    _, piece_counts, *layout = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    return PackingPlan(
        lengths_to_offsets(histogram), lengths_to_offsets(piece_counts), *layout
    )


def least_squares_patterns(remaining: np.ndarray, max_depth: int) -> Iterator[Pattern]:
    """Yield the rounded NNLS patterns, capped by the available pieces. Decrements `remaining` in place."""
    lengths, copies = _enumerate_patterns(remaining > 0, max_depth)
    solution = non_negative_least_squares(lengths, copies, remaining)
    for pattern_idx in np.argsort(-solution, kind="stable")[
        : np.count_nonzero(solution > 0.5)
    ]:
        pattern = {
            length: count
            for length, count in zip(lengths[:, pattern_idx], copies[:, pattern_idx])
            if count
        }
        if repeats := _apply_pattern(remaining, pattern, round(solution[pattern_idx])):
            yield pattern, repeats


def greedy_patterns(remaining: np.ndarray) -> Iterator[Pattern]:
    """Consume `remaining` in place, longest first, preferring an exact fit when one or two pieces complete a window."""
    while remaining.any():
        pattern = Counter()
        available = remaining.copy()
        capacity = len(remaining) - 1
        while len(candidates := np.flatnonzero(available[: capacity + 1])):
            gaps = capacity - candidates
            exact_fits = candidates[
                (gaps == 0) | (available[gaps] > (gaps == candidates))
            ]
            length = exact_fits[-1] if pattern and len(exact_fits) else candidates[-1]
            count = min(available[length], max(1, capacity // length - 2))
            pattern[length] += count
            available[length] -= count
            capacity -= length * count
        yield pattern, _apply_pattern(remaining, pattern, remaining.max())


def non_negative_least_squares(
    rows: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Minimize |A x - target| over x >= 0, where column j of A holds `values[:, j]` in `rows[:, j]`.

    Uses accelerated projected gradient descent. Because A is non-negative, the row sums of its
    Gram matrix bound the curvature and give a safe step size for each variable.
    """
    values = values.astype(float)

    def compute_gradient(x: np.ndarray, rhs: np.ndarray | int) -> np.ndarray:
        residual = np.bincount(rows.ravel(), (values * x).ravel(), len(target)) - rhs
        return (values * residual[rows]).sum(axis=0)

    curvature = compute_gradient(np.ones(rows.shape[1]), 0)
    solution = lookahead = np.zeros(rows.shape[1])
    for step in range(SOLVER_ITERATIONS):
        previous = solution
        solution = np.maximum(
            lookahead - compute_gradient(lookahead, target) / curvature, 0
        )
        lookahead = solution + step / (step + 3) * (solution - previous)
    return solution


def _enumerate_patterns(
    has_length: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and copies of all exact-fit patterns with up to `max_depth` pieces of one or two lengths."""
    window_size = len(has_length) - 1
    lengths = np.flatnonzero(has_length)
    patterns = []
    for n_long in range(1, max_depth + 1):
        patterns += [
            (length, length, n_long, 0)
            for length in lengths[lengths * n_long == window_size].tolist()
        ]
        long_lens = lengths[lengths * n_long < window_size]
        for n_short in range(1, max_depth - n_long + 1):
            short_lens, remainder = np.divmod(window_size - long_lens * n_long, n_short)
            fits = (remainder == 0) & (short_lens < long_lens) & has_length[short_lens]
            patterns += [
                (*pair, n_long, n_short)
                for pair in zip(long_lens[fits].tolist(), short_lens[fits].tolist())
            ]
    table = np.ascontiguousarray(np.array(patterns, np.int64).reshape(-1, 4).T)
    return table[:2], table[2:]


def _apply_pattern(
    remaining: np.ndarray, pattern: dict[int, int], max_repeats: int
) -> int:
    """Subtract a pattern's pieces from `remaining` up to `max_repeats` times and return the actual repeat count."""
    repeats = min(
        max_repeats,
        *(remaining[length] // copies for length, copies in pattern.items()),
    )
    for length, copies in pattern.items():
        remaining[length] -= repeats * copies
    return repeats
