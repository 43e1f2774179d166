"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    spans,
    segment_sums,
)

# Limits the size of a search's intermediate arrays, measured in index entries.
ENTRIES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format, with positive weights and each row's terms in ascending order."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(np.diff(self.offsets))

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[:-1][rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """Posting lists split into blocks at the same example ids, with the maximum weight stored per block.

    Multiplying a query's weights by those maxima gives an upper bound on its dot product with any example in a
    block. Search visits blocks in descending order of bound and stops at the first that can't improve the top k.
    """

    def __init__(self, examples: SparseRows, num_terms: int, block_size: int = 64):
        self.block_size = block_size
        self.blocks = max(1, -(-len(examples) // block_size))
        block_ids, block_positions = np.divmod(examples.owners, block_size)
        list_ids = examples.terms * self.blocks + block_ids
        order = np.argsort(list_ids, kind="stable")
        self._members = block_positions[order]
        self._weights = examples.weights[order]
        self._first_posting = lengths_to_offsets(
            np.bincount(list_ids, minlength=num_terms * self.blocks)
        )
        starts = find_run_starts(list_ids[order])
        list_terms, self._list_blocks = np.divmod(list_ids[order][starts], self.blocks)
        self._list_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_list = lengths_to_offsets(
            np.bincount(list_terms, minlength=num_terms)
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top `k` examples by positive dot product.

        Ties go to the lower id. Unfilled slots are padded with id -1 and score 0.
        """
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        term_costs = np.diff(self._first_list) + self.block_size
        for span in spans(
            segment_sums(term_costs[queries.terms], queries.offsets) + self.blocks,
            ENTRIES_AT_ONCE,
        ):
            self._search_into(queries.take(span), top_ids[span], top_scores[span])
        return top_ids, top_scores

    def _search_into(
        self, queries: SparseRows, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> None:
        bounds = self._bounds(queries)
        active = np.arange(len(queries))
        while len(active):
            block_ids = bounds[active].argmax(axis=1)
            max_bounds = bounds[active, block_ids]
            can_improve = (max_bounds > 0) & (max_bounds >= top_scores[active, -1])
            active = active[can_improve]
            block_ids = block_ids[can_improve]
            bounds[active, block_ids] = 0
            candidates = np.hstack(
                [
                    top_ids[active],
                    block_ids[:, None] * self.block_size + np.arange(self.block_size),
                ]
            )
            scores = np.hstack(
                [
                    top_scores[active],
                    self.block_products(queries.take(active), block_ids),
                ]
            )
            top_k = np.lexsort((candidates, -scores))[:, : top_ids.shape[1]]
            top_ids[active] = np.take_along_axis(candidates, top_k, 1)
            top_scores[active] = np.take_along_axis(scores, top_k, 1)

    def block_products(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute the exact dot products between each query and the examples in its given block."""
        list_ids = queries.terms * self.blocks + block_ids[queries.owners]
        return _accumulate_scores(
            queries,
            list_ids,
            self._first_posting,
            self._members,
            self._weights,
            self.block_size,
        )

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        return _accumulate_scores(
            queries,
            queries.terms,
            self._first_list,
            self._list_blocks,
            self._list_maxima,
            self.blocks,
        )


def _accumulate_scores(
    queries: SparseRows,
    list_ids: np.ndarray,
    offsets: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return one dense row per query: the weighted sum of the sparse lists for its terms.

    Bounds and dot products are summed in the same term order, so rounding never puts a bound below a dot product.
    """
    lengths = offsets[list_ids + 1] - offsets[list_ids]
    indices = concat_ranges(offsets[list_ids], lengths)
    output_indices = np.repeat(queries.owners * width, lengths) + columns[indices]
    scores = np.bincount(
        output_indices,
        np.repeat(queries.weights, lengths) * values[indices],
        len(queries) * width,
    )
    return scores.reshape(len(queries), width)
