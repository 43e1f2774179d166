"""Byte-level BPE encoding and decoding, using dynamic programming over prefixes instead of iterative merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenation returns the same pair (van Antwerpen and Neubeck, 2024). So of
all tokens that end a prefix, only one is compatible with the last token of the preceding text.
An Aho-Corasick automaton finds the tokens that are suffixes of each prefix, the compatible one is
stored, and the encoding is recovered by backtracking. Runtime is linear in the length of a pre-token.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import to_binary_array, get_bytes_and_offsets, listed
from tillhouse.llm.batches import sanitize_text, with_arrow_columns
from tillhouse.llm.tokenizing import ID_TYPE, SpanEncoder, read_tokenizer

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_ENCODED_SCHEMA = "ids binary, n_tokens bigint"


def encode(df: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add `ids` (little-endian 32-bit integers packed as binary) and `n_tokens` to each row, without a shuffle.

    The ids match the tokenizers library with `add_special_tokens=False`; a special token that appears
    literally in a text gets its own id. Null and empty texts produce no ids, and long texts are never
    truncated. All rows are preserved, including duplicates. Existing columns with these names are replaced.
    """
    encoder = df.sparkSession.sparkContext.broadcast(
        PrefixEncoder(read_tokenizer(tokenizer))
    )
    return with_arrow_columns(
        df,
        lambda texts: _encode_batch(encoder.value, texts),
        _ENCODED_SCHEMA,
        sanitize_text(text_col),
    )


def decode(df: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Decode each row's token ids into a `decoded` column, replacing any existing column with that name.

    Special tokens are included and unknown ids are skipped. Invalid UTF-8 is replaced with
    U+FFFD. Null or empty ids decode to an empty string.
    """
    decode_table = df.sparkSession.sparkContext.broadcast(
        _build_decode_table(read_tokenizer(tokenizer))
    )
    packed_ids = coalesce(ids, lit(b""))
    return with_arrow_columns(
        df,
        lambda column: [_decode_batch(decode_table.value, column)],
        "decoded string",
        packed_ids,
    )


def round_trip(df: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two."""
    definition = read_tokenizer(tokenizer)
    codec = df.sparkSession.sparkContext.broadcast(
        (PrefixEncoder(definition), _build_decode_table(definition))
    )

    def encode_and_decode(texts: pa.Array) -> list:
        encoder, decode_table = codec.value
        ids, counts = _encode_batch(encoder, texts)
        return [ids, counts, _decode_batch(decode_table, ids)]

    return with_arrow_columns(
        df,
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, decoded string",
        sanitize_text(text_col),
    )


class PrefixEncoder(SpanEncoder):
    """Encodes new spans with the prefix algorithm. The tokenizers library is only used for pre-tokenization."""

    def __init__(self, definition: str):
        super().__init__(definition)
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        ]
        has_match_flags = any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        is_plain = (
            config["pre_tokenizer"]["type"] == "ByteLevel" and not config["normalizer"]
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or has_match_flags
            or not is_plain
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        self._special = {token["content"]: token["id"] for token in added_tokens}

    def encode_new(self, spans: list[str]) -> Iterator[list[int]]:
        longest_first = sorted(self._special, key=len, reverse=True)
        split_on_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for span in spans:
            ids = []
            for part in split_on_special(span):
                if part in self._special:
                    ids.append(self._special[part])
                else:
                    for pre_token, _ in pre_tokenize(part):
                        ids += self._vocabulary.encode(pre_token)
            yield ids

    @cached_property
    def _vocabulary(self) -> "MergeVocabulary":
        model = json.loads(self.definition)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return MergeVocabulary(model["vocab"], merges)


class MergeVocabulary:
    """The tokens reachable through a list of BPE merges, with a compatibility check for adjacent tokens."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]]):
        self._merge_rank: dict[tuple[int, int], int] = {}
        # Maps each token to (merge rank, left part, right part). Single symbols rank before all merges.
        self._origin = {
            token: (-1, token, token)
            for symbol, token in ids.items()
            if len(symbol) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            # A merge is unreachable if earlier merges prevent its parts from being adjacent.
            if (
                pair[0] in self._origin
                and pair[1] in self._origin
                and self._stay_apart(*pair)
            ):
                self._merge_rank[pair] = rank
                self._origin[ids[left + right]] = (rank, *pair)
        self._suffixes = ahocorasick.Automaton()
        for text, token in ids.items():
            if token in self._origin:
                self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(1 << 17)(self._stay_apart)

    def encode(self, pre_token: str) -> list[int]:
        last_token = [None] * len(pre_token)
        backpointers = [-1] * len(pre_token)
        is_compatible = self._compatible
        for end, (token, length) in self._suffixes.iter(pre_token):
            if last_token[end] is None and (
                end < length or is_compatible(last_token[end - length], token)
            ):
                last_token[end], backpointers[end] = token, end - length
        ids, end = [], len(pre_token) - 1
        while end >= 0:
            ids.append(last_token[end])
            end = backpointers[end]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens while they are being formed.

        Merges are undone in reverse order. Each pair at the boundary must not merge before `rank_limit`, the
        rank at which one of the two merges into a larger token. Merges of equal rank apply left to right.
        """
        rank_limit = no_merge = float("inf")
        while self._merge_rank.get((left, right), no_merge) >= rank_limit:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


def _encode_batch(encoder: PrefixEncoder, texts: pa.Array) -> list:
    encoded = encoder.encode(texts)
    return [to_binary_array(encoded.ids, encoded.offsets), np.diff(encoded.offsets)]


def _decode_batch(decode_table: pa.Array, ids: pa.Array) -> list[str]:
    data, offsets = get_bytes_and_offsets(ids)
    token_bytes, token_offsets = get_bytes_and_offsets(
        decode_table.take(data.view(ID_TYPE).clip(max=len(decode_table) - 1))
    )
    texts = to_binary_array(token_bytes, token_offsets[offsets // ID_TYPE.itemsize])
    return [text.decode(errors="replace") for text in listed(texts)]


def _build_decode_table(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    config = json.loads(definition)
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin_1 = {256 + i: byte for i, byte in enumerate(non_printable)}
    id_to_text = {
        token: text.translate(to_latin_1)
        for text, token in config["model"]["vocab"].items()
    }
    id_to_text |= {
        token["id"]: token["content"].encode().decode("latin-1")
        for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_text.get(i, "").encode("latin-1") for i in range(max(id_to_text) + 2)],
        pa.large_binary(),
    )
