"""Tokenize texts span by span, caching the token ids of each distinct span.

A span is a word with its leading whitespace, or the punctuation after a word. Tokenizers that pre-tokenize
at these boundaries never merge across spans, so a text's ids are the concatenation of its spans' ids.
Ids use the training file format: little-endian unsigned 32-bit integers packed into one binary value.
"""

import json
import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    get_bytes_and_offsets,
    listed,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
)
from tillhouse.llm.string_table import MISSING, StringTable

ID_TYPE = np.dtype("<u4")

# Span cache limits, about 100 MB per worker. The cache is reset when either is exceeded.
REMEMBERED_SPANS = 1_450_000
REMEMBERED_IDS = 10_000_000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BEFORE_WIDE_SPACE_END = [0x80, 0x81, 0x9A, 0xC2]

# Two adjacent bytes may form a span boundary if the end flags of the first share a bit with the start flags of the second.
_SPAN_END_FLAGS = bytes(
    (byte > 0x20) | 2 * bytes([byte]).isalpha() for byte in range(256)
)
_SPAN_START_FLAGS = bytes(
    bytes([byte]).isspace() | 2 * (byte in b"!,.:;?") for byte in range(256)
)


def read_tokenizer(name: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against $TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_text(encoding="utf-8")


@dataclass(frozen=True)
class EncodedBatch:
    """The `spans` and token `ids` of a batch, with offsets to each text's first span and each span's first id."""

    spans: pa.Array
    ids: np.ndarray
    first_span: np.ndarray
    first_id: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in `ids`."""
        return self.first_id[self.first_span]


class SpanEncoder:
    """Encodes spans with the tokenizers library and caches the results.

    Broadcast the encoder: only the definition is serialized, and each worker reuses its cache across tasks.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        added_tokens = pa.array(
            [token["content"] for token in config.get("added_tokens", [])], pa.string()
        )
        if not _splits_at_spaces(config["pre_tokenizer"] or {}) or len(
            _split_spans(added_tokens)[0]
        ) > len(added_tokens):
            raise ValueError(
                "Only byte-level tokenizers that split at white space and punctuation are supported."
            )
        self.definition = definition
        self.fingerprint = xxhash.xxh3_64_intdigest(definition.encode())
        # Maps each span to its location in the id pool: offset in the high 32 bits, length in the low 32 bits.
        self._known = StringTable(0)
        self._pool = array("I")

    def encode(self, texts: pa.Array) -> EncodedBatch:
        if not self._known.room or len(self._pool) > REMEMBERED_IDS:
            self._known, self._pool = StringTable(REMEMBERED_SPANS), array("I")
        spans, first_span = _split_spans(texts)
        locations = self._known.get(spans)
        cache_misses = np.flatnonzero(locations == MISSING)
        new_spans = spans.take(cache_misses).dictionary_encode()
        locations[cache_misses] = self._learn(new_spans.dictionary)[
            new_spans.indices.to_numpy()
        ]
        lengths = locations & 0xFFFFFFFF
        ids = np.frombuffer(self._pool, np.uint32)[
            concat_ranges(locations >> 32, lengths)
        ]
        return EncodedBatch(
            spans,
            ids.astype(ID_TYPE, copy=False),
            first_span,
            lengths_to_offsets(lengths),
        )

    def encode_new(self, spans: list[str]) -> Iterable[list[int]]:
        """Yield the token ids of each uncached span. Small batches let the library reuse its memory."""
        for start in range(0, len(spans), 128):
            batch = spans[start : start + 128]
            ids_by_span = self._encode_words(
                [span for span in batch if span[0] == " " and span[1:].isalpha()]
            )
            remaining = [span for span in batch if span not in ids_by_span]
            ids_by_span.update(zip(remaining, self._library_ids(remaining)))
            yield from map(ids_by_span.get, batch)

    def _encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Encode words as one text to amortize call overhead. Return {} unless end-of-word tokens delimit them."""
        ids = self._library_ids(["".join(words)])[0] if self._word_ends else []
        ends = list(compress(count(1), map(self._word_ends.__contains__, ids)))
        if len(ends) != len(words):
            return {}
        return {
            word: ids[start:end] for word, start, end in zip(words, [0, *ends], ends)
        }

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _learn(self, spans: pa.Array) -> np.ndarray:
        offsets = [len(self._pool)]
        for ids in self.encode_new(listed(spans)):
            self._pool.fromlist(ids)
            offsets.append(len(self._pool))
        locations = np.array(offsets)[:-1] << 32 | np.diff(offsets)
        self._known.put(spans, locations)
        return locations

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ends(self) -> set[int]:
        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        return {
            token_id
            for token, token_id in self._library.get_vocab().items()
            if suffix and token.endswith(suffix)
        }


def _splits_at_spaces(pre_tokenizer: dict) -> bool:
    *earlier, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    drops_spaces = any(step.get("behavior") == "Removed" for step in earlier)
    return (
        last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and (last["use_regex"] or drops_spaces)
    )


def _split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before ASCII whitespace that follows known non-whitespace, and between an ASCII letter and punctuation."""
    data, offsets = get_bytes_and_offsets(texts)
    ends, starts = (
        np.frombuffer(data.tobytes().translate(flags), np.uint8)
        for flags in (_SPAN_END_FLAGS, _SPAN_START_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends[:-1] & starts[1:]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 0x7F)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _BEFORE_WIDE_SPACE_END
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
