"""A vectorized hash table that maps short strings to integers.

It uses a third of the memory of a dict, and lookups create no per-string Python objects.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    MIX_MULTIPLIER_2,
    get_bytes_and_offsets,
)

# A key is three 64-bit words: the string's bytes, zero padding, and a final byte holding length + 1.
MAX_STRING_BYTES = 23
MISSING = -1

# Probe in batches small enough to keep the working arrays in the CPU cache.
_PROBE_BATCH_SIZE = 1 << 14

_MASKS = (np.tri(MAX_STRING_BYTES + 2, MAX_STRING_BYTES + 1, -1, np.uint8) * 0xFF).view(
    "<u8"
)


class StringTable:
    """Hash table with quadratic probing and full key comparison. Strings over `MAX_STRING_BYTES` are never stored."""

    def __init__(self, capacity: int):
        self.room = capacity
        self._bits = (capacity * 10 // 7 + 1).bit_length()
        self._slots = np.zeros((1 << self._bits, 4), np.uint64)

    def get(self, strings: pa.Array) -> np.ndarray:
        """Return the value stored for each string, or `MISSING` if it is absent."""
        values = np.full(len(strings), MISSING)
        for start in range(0, len(strings), _PROBE_BATCH_SIZE):
            keys, slots = self._locate(strings[start : start + _PROBE_BATCH_SIZE])
            pending = np.arange(start, start + len(slots))
            step = 1
            while len(pending):
                entries = self._slots.take(slots, axis=0, mode="wrap")
                is_match = (
                    (entries[:, 0] == keys[:, 0])
                    & (entries[:, 1] == keys[:, 1])
                    & (entries[:, 2] == keys[:, 2])
                )
                values[pending] = np.where(
                    is_match, entries[:, 3].view(np.int64), MISSING
                )
                collisions = np.flatnonzero(~is_match & (entries[:, 2] != 0))
                pending = pending[collisions]
                keys = keys.take(collisions, axis=0)
                slots = slots[collisions] + step
                step = step + 1
        return values

    def put(self, strings: pa.Array, values: np.ndarray) -> None:
        """Insert strings up to the remaining capacity (`room`). They must be distinct and not already present."""
        keys, slots = self._locate(strings)
        pending = np.flatnonzero(keys[:, 2] >> 56 <= MAX_STRING_BYTES + 1)[: self.room]
        self.room -= len(pending)
        entries = np.column_stack([keys, values.astype(np.uint64)])
        step = 1
        while len(pending):
            target_slots = slots[pending] % len(self._slots)
            free_idx = np.flatnonzero(self._slots[target_slots, 2] == 0)
            insert_idx = free_idx[
                np.unique(target_slots[free_idx], return_index=True)[1]
            ]
            self._slots[target_slots[insert_idx]] = entries[pending[insert_idx]]
            pending = np.delete(pending, insert_idx)
            slots[pending] += step
            step += 1

    def _locate(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's key and initial probe slot."""
        data, offsets = get_bytes_and_offsets(strings)
        lengths = np.minimum(np.diff(offsets), MAX_STRING_BYTES + 1)
        byte_windows = np.ndarray(
            len(data) + 1, "V24", np.append(data, np.zeros(24, np.uint8)), strides=(1,)
        )
        keys = byte_windows[offsets[:-1]].view("<u8").reshape(-1, 3)
        keys &= _MASKS.take(lengths, axis=0)
        keys[:, 2] |= (lengths + 1 << 56).view(np.uint64)
        hashes = (
            keys[:, 0] * GOLDEN_GAMMA
            + keys[:, 1] * MIX_MULTIPLIER_1
            + keys[:, 2] * MIX_MULTIPLIER_2
        )
        return keys, ((hashes ^ hashes >> 32) * GOLDEN_GAMMA >> 64 - self._bits).view(
            np.int64
        )
