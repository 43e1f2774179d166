"""Succinct integer sequences that are read in place from memory or a memory-mapped file."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A packed sequence's header holds its length, bit width and base value.
_HEADER_WORDS = 3
_WORD_TYPE = np.dtype("<u8")


@dataclass(frozen=True)
class PackedIntegers:
    """Bit-packed integers, stored as offsets from the base value `least` at the minimum fixed bit width."""

    count: int
    width: int
    least: int
    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "PackedIntegers":
        base = int(values.min(initial=0))
        offsets = values.astype("<i8") - base
        width = int(offsets.max(initial=0)).bit_length()
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=width,
            bitorder="little",
        )
        return cls._of_bits(len(values), width, base, bits)

    @classmethod
    def of_flags(cls, flags: np.ndarray) -> "PackedIntegers":
        return cls._of_bits(len(flags), 1, 0, flags)

    @classmethod
    def _of_bits(
        cls, count: int, width: int, base: int, bits: np.ndarray
    ) -> "PackedIntegers":
        words = np.zeros(_required_words(count, width), _WORD_TYPE)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(count, width, base, words)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = np.multiply(positions, self.width, dtype=np.int64)
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        combined = (
            self.words.take(word_idx) >> shift
            | self.words[1:].take(word_idx) << 64 - shift
        )
        return (combined.view(np.int64) & (1 << self.width) - 1) + self.least

    def flags(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.count, bitorder="little"
        ).view(bool)


def serialize(sequences: Iterable[PackedIntegers]) -> bytes:
    return b"".join(
        np.array([s.count, s.width, s.least], "<i8").tobytes() + s.words.tobytes()
        for s in sequences
    )


def deserialize(buffer) -> Iterator[PackedIntegers]:
    """Yield zero-copy views of the sequences in a buffer written by `serialize`."""
    remaining = np.frombuffer(buffer, _WORD_TYPE)
    while len(remaining):
        count, width, base = remaining[:_HEADER_WORDS].view("<i8").tolist()
        end = _HEADER_WORDS + _required_words(count, width)
        yield PackedIntegers(count, width, base, remaining[_HEADER_WORDS:end])
        remaining = remaining[end:]


def _required_words(count: int, width: int) -> int:
    """Return the number of 64-bit words to allocate, including a padding word because every read accesses two."""
    return count * width // 64 + 2


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of a non-empty, non-decreasing sequence of non-negative integers.

    Uses about 2 + log2(mean gap) bits per value. The low bits are bit-packed and the high bits are
    unary-coded: the value at index i sets bit i + (value >> low_width) of `highs`.
    """

    lows: PackedIntegers
    highs: PackedIntegers
    low_width: int

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        one_positions = (values >> low_width) + np.arange(len(values))
        unary = np.zeros(one_positions[-1] + 2, bool)
        unary[one_positions] = True
        return cls(
            PackedIntegers.of(values & (1 << low_width) - 1),
            PackedIntegers.of_flags(unary),
            low_width,
        )

    @classmethod
    def from_parts(cls, parts: Iterator[PackedIntegers]) -> "EliasFano":
        return cls(next(parts), next(parts), int(next(parts)[0]))

    def parts(self) -> list[PackedIntegers]:
        return [self.lows, self.highs, PackedIntegers.of(np.array([self.low_width]))]

    def __len__(self) -> int:
        return self.lows.count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._high_parts.take(positions) << self.low_width | self.lows[positions]

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the sequence length if there is none."""
        high_bits = np.minimum(values >> self.low_width, len(self._first_with_high) - 2)
        low_bits = values & (1 << self.low_width) - 1
        positions = self._first_with_high.take(high_bits)
        right = self._first_with_high[1:].take(high_bits)
        # The first element with these high bits is usually the result. Otherwise, binary search the bucket.
        pending = np.flatnonzero(
            (positions < right) & (self.lows[positions] < low_bits)
        )
        left = positions[pending]
        right = right[pending]
        low_bits = low_bits[pending]
        while len(pending):
            positions[pending] = right
            active = np.flatnonzero(right - left > 1)
            pending = pending[active]
            left = left[active]
            right = right[active]
            low_bits = low_bits[active]
            middle = left + right >> 1
            too_small = self.lows[middle] < low_bits
            left = left + (middle - left) * too_small
            right = middle + (right - middle) * too_small
        return positions

    # The two select indexes are rebuilt lazily, since that is cheaper than storing them.
    @cached_property
    def _high_parts(self) -> np.ndarray:
        return np.flatnonzero(self.highs.flags()) - np.arange(len(self))

    @cached_property
    def _first_with_high(self) -> np.ndarray:
        zero_positions = np.flatnonzero(~self.highs.flags())
        return np.concatenate(
            [[0], zero_positions - np.arange(len(zero_positions)), [len(self)]]
        )
