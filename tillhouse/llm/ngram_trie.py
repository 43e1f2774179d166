"""A trigram trie whose levels are Elias-Fano sequences (based on Pibiri and Venturini, 2017).

Trigrams are keyed in (previous, last, first) word order, so a single traversal finds both the bigram and
the trigram that extends it. Nodes store quantized log values.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from tillhouse.llm.arrays import lengths_to_offsets, find_run_starts
from tillhouse.llm.succinct import EliasFano, PackedIntegers, deserialize, serialize


@dataclass(frozen=True)
class Level:
    """One trie level: the children of all nodes in the level above, sorted by parent and word.

    The children of node p range from `pointers[p]` to `pointers[p + 1]` (exclusive). Child c has the label
    `labels[c + 1]`: its word id plus one, offset by the last label before its parent's range. This keeps the
    labels monotonic across the level, so a word lookup is a successor search relative to its context.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, words: np.ndarray, num_parents: int) -> "Level":
        """Build a level from sorted, distinct (parent, word) pairs."""
        deltas = np.where(
            np.diff(parents, prepend=-1) > 0, words + 1, np.diff(words, prepend=0)
        )
        pointers = lengths_to_offsets(np.bincount(parents, minlength=num_parents))
        return cls(EliasFano.of(pointers), EliasFano.of(lengths_to_offsets(deltas)))

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word) pair, or -1 if it is not found or the parent is -1.

        Sorted input is fastest: consecutive duplicates are looked up once, and the level is read sequentially.
        """
        starts = find_run_starts(parents, words)
        children = np.full(len(starts), -1)
        valid_runs = np.flatnonzero(parents[starts] >= 0)
        parent_starts = find_run_starts(parents[starts[valid_runs]])
        contexts = parents[starts[valid_runs[parent_starts]]]
        group_sizes = np.diff(parent_starts, append=len(valid_runs))
        target_labels = (
            np.repeat(self.labels[self.pointers[contexts]] + 1, group_sizes)
            + words[starts[valid_runs]]
        )
        positions = np.minimum(
            self.labels.successor(target_labels),
            np.repeat(self.pointers[contexts + 1], group_sizes),
        )
        children[valid_runs] = np.where(
            self.labels[positions] == target_labels, positions - 1, -1
        )
        return np.repeat(children, np.diff(starts, append=len(parents)))


@dataclass(frozen=True)
class Trie:
    """Stores a log probability and log back-off weight per bigram, and a log gain over back-off per trigram."""

    contexts: Level
    bigrams: Level
    trigrams: Level
    probabilities: PackedIntegers
    backoffs: PackedIntegers
    gains: PackedIntegers

    def find(
        self, first: np.ndarray, previous: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram and trigram node indices, or -1 where not found."""
        bigram_nodes = self.bigrams.find(
            self.contexts.find(np.zeros_like(previous), previous), last
        )
        return bigram_nodes, self.trigrams.find(bigram_nodes, first)

    def save(self, uri: str) -> None:
        """Write to a unique temporary file and rename it, so retried or failed tasks leave no partial file at `uri`."""
        filesystem, path = _locate(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(serialize(self._parts()))
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Load a trie, memory-mapping it from a mounted filesystem or downloading it from remote storage."""
        filesystem, path = _locate(uri)
        with filesystem.open_input_file(path) as file:
            parts = deserialize(file.read_buffer())
        levels = [
            Level(EliasFano.from_parts(parts), EliasFano.from_parts(parts))
            for _ in range(3)
        ]
        return cls(*levels, *parts)

    def _parts(self) -> Iterator[PackedIntegers]:
        for level in (self.contexts, self.bigrams, self.trigrams):
            yield from [*level.pointers.parts(), *level.labels.parts()]
        yield from (self.probabilities, self.backoffs, self.gains)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
