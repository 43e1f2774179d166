"""Build word shingle sets and their SetSketches (Ertl, "SetSketch", 2021).

Each set element generates a stream of exponentially spaced values that are assigned to registers, and each
register stores a truncated logarithm of its minimum value. The sketch of a union is the element-wise maximum
of the sketches, and the fraction of matching registers approximates the Jaccard similarity of two sets.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from tillhouse.llm.words import hash_strings, split_lowercase_words

NUM_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

# The logarithm base, and the per-register rate of an element's exponential values.
BASE = 1.001
RATE = 20

# Spacings are summed as fixed-point integers so that rounding doesn't depend on the sampling batch size.
_TICKS = 2**32
_NEVER = np.iinfo(np.int64).max


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes as a flat array with per-text offsets.

    ASCII letters are lowercased. A text under `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = split_lowercase_words(texts)
    word_hashes = np.append(
        hash_strings(words.distinct)[words.codes], np.zeros(shingle_size, np.uint64)
    )
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_lengths = np.repeat(words.lengths, counts)
    shingles = word_hashes[starts]
    for position in range(1, shingle_size):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[starts + position] * (
            position < text_lengths
        )
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    unique_idx = find_run_starts(shingles, lengths_to_segment_ids(counts))
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set's registers are all 0."""
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), _NEVER)
    seeds = mix64(elements)
    set_ids = lengths_to_segment_ids(np.diff(offsets))
    totals = np.zeros(len(elements), np.int64)
    num_drawn = 0
    draws_per_pass = len(elements) // 8 + NUM_REGISTERS
    while len(seeds):
        batch_size = -(-draws_per_pass // len(seeds))
        bits = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        uniform = ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52
        values = totals + (np.log(uniform) * -_TICKS).astype(np.int64).cumsum(axis=0)
        register_idx = set_ids * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.reshape(-1), register_idx.ravel(), values.ravel())
        # Stop sampling an element once its values can no longer lower any register minimum in its set.
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        totals = values[-1][active]
        num_drawn = num_drawn + batch_size
    registers = np.floor(
        1 - np.log((minima + 0.5) / (_TICKS * NUM_REGISTERS * RATE)) / np.log(BASE)
    )
    return registers.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return maximum likelihood Jaccard estimates between one sketch and several others, given the set sizes.

    The counts of greater, equal and smaller registers follow a multinomial distribution. With `BASE` close
    to 1, the likelihood is maximized at the root of a quadratic.
    """
    n_greater = _count_true_per_row(sketch > other_sketches)
    n_smaller = _count_true_per_row(sketch < other_sketches)
    size_frac = size / (size + other_sizes)
    other_frac = 1 - size_frac
    le_term = size_frac**2 * (NUM_REGISTERS - n_greater)
    ge_term = other_frac**2 * (NUM_REGISTERS - n_smaller)
    sqrt_discriminant = np.sqrt(
        (le_term - ge_term) ** 2
        + 4 * n_greater * n_smaller * (size_frac * other_frac) ** 2
    )
    return (le_term + ge_term - sqrt_discriminant) / (
        2 * NUM_REGISTERS * size_frac * other_frac
    )


def _count_true_per_row(flags: np.ndarray) -> np.ndarray:
    return np.bitwise_count(flags.view(np.uint64)).sum(axis=1, dtype=np.int64)
