"""Split a batch of texts into words on ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    get_bytes_and_offsets,
    listed,
    lengths_to_segment_ids,
    to_string_array,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, dictionary-encoded as indices into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.lengths)


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the start offset of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    data, byte_offsets = get_bytes_and_offsets(word_lists.flatten())
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
    offsets = word_lists.offsets.to_numpy()
    return to_string_array(
        data, np.delete(byte_offsets, empty_indices)
    ), offsets - np.searchsorted(empty_indices, offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Like `split_words`, but lowercase ASCII letters first."""
    return split_words(pc.ascii_lower(texts))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, listed(values.cast(pa.large_binary()))),
        np.uint64,
        len(values),
    )
