"""Update token counts incrementally after edits, without re-tokenizing the whole document.

Each document has a segment tree. A leaf covers a short run of whole pre-tokens, and each node stores
the character and token counts of its subtree. Edits are located by character offset. Only the
affected leaves are re-encoded, and only their ancestors' sums are updated.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.llm.arrays import listed
from tillhouse.llm.batches import sanitize_text, with_arrow_columns
from tillhouse.llm.tokenizing import SpanEncoder, read_tokenizer

SPANS_PER_LEAF = 8

_NODE_TYPE = np.dtype("<i4")
_CHARS, _TOKENS = 0, 1
_FINGERPRINT_BYTES = 8


def count_tokens(
    docs_df: DataFrame, tokenizer: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `token_tree`. The tree is used by `apply_edits` and can be stored with the text.

    Counts match the `tokenizers` library with no special tokens added. Null and empty texts have 0 tokens,
    and long texts are never truncated. Preserves all rows, including duplicates, and overwrites existing
    columns with the same names. Does not shuffle.
    """
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(
        SpanEncoder(read_tokenizer(tokenizer))
    )

    def count_batch(texts: pa.Array) -> list:
        trees = _build_trees(encoder_bc.value, texts)
        return [
            [tree.tokens for tree in trees],
            _serialize_trees(encoder_bc.value, listed(texts), trees),
        ]

    return with_arrow_columns(
        docs_df,
        count_batch,
        "n_tokens bigint, token_tree binary",
        sanitize_text(text_col),
    )


def apply_edits(
    docs_df: DataFrame, tokenizer: str, text_col: str = "text", edits_col: str = "edits"
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or a previous call, and update `n_tokens` and `token_tree`.

    `edits_col` holds an array of (`start`, `length`, `insert`) structs. Each replaces `length` code points
    at the 0-based offset `start` in the original text. Edits are applied in `start` order, with ties in
    array order. Each range is clipped to the text bounds and to the end of the previous edit. Null arrays,
    null edits and edits with a null `start` are ignored. A null `length` is treated as 0, and a null `insert`
    as an empty string. A null text becomes an empty string.

    Also adds `n_tokens_before` (the previous count) and `chars_reencoded` (characters re-tokenized for the edits).
    If the tree is missing, null, or was built for a different text or tokenizer, it is rebuilt first, so new
    documents need no separate pass and externally modified texts are still counted correctly.
    """
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(
        SpanEncoder(read_tokenizer(tokenizer))
    )

    def edit_batch(
        texts: pa.Array, serialized_trees: pa.Array, edit_lists: pa.Array
    ) -> list:
        trees = _load_or_build_trees(
            encoder_bc.value, texts, serialized_trees.to_pylist()
        )
        old_counts = [tree.tokens for tree in trees]
        revisions = list(map(_Revision, listed(texts), trees, edit_lists.to_pylist()))
        region_texts = [
            region.text for revision in revisions for region in revision.regions
        ]
        span_sizes = iter(
            _measure_spans(encoder_bc.value, pa.array(region_texts, pa.large_string()))
        )
        trees = [
            revision.updated_tree([next(span_sizes) for _ in revision.regions])
            for revision in revisions
        ]
        new_texts = [revision.new_text() for revision in revisions]
        return [
            new_texts,
            [tree.tokens for tree in trees],
            _serialize_trees(encoder_bc.value, new_texts, trees),
            old_counts,
            [
                sum(len(region.text) for region in revision.regions)
                for revision in revisions
            ],
        ]

    schema = f"`{text_col}` string, n_tokens bigint, token_tree binary, n_tokens_before bigint, chars_reencoded bigint"
    tree_expr = col("token_tree") if "token_tree" in docs_df.columns else lit(b"")
    return with_arrow_columns(
        docs_df, edit_batch, schema, sanitize_text(text_col), tree_expr, col(edits_col)
    )


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root and the second half of the array holds the leaves."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _NODE_TYPE)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, _NODE_TYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self.nodes.tobytes()

    @property
    def chars(self) -> int:
        return self.nodes.item(1, _CHARS)

    @property
    def tokens(self) -> int:
        return self.nodes.item(1, _TOKENS)

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[self.width :]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and start and stop offsets of the leaf containing `position`, clamped to the text."""
        position = max(0, min(position, self.chars - 1))
        node, start = 1, 0
        while node < self.width:
            node *= 2
            middle = start + self.nodes.item(node, _CHARS)
            if position >= middle:
                node, start = node + 1, middle
        return node - self.width, start, start + self.nodes.item(node, _CHARS)

    def assign(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute their ancestors' sums."""
        low = self.width + first_leaf
        high = self.width + first_leaf + len(leaves)
        self.nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.nodes[low:high] = (
                self.nodes[2 * low : 2 * high : 2]
                + self.nodes[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """A run of consecutive leaves, with its range in the original text, its edits, and the resulting text."""

    first_leaf: int
    start: int
    last_leaf: int = 0
    stop: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)
    text: str = ""


class _Revision:
    """One document's edits, grouped into the regions that must be re-encoded."""

    def __init__(
        self, old_text: str, tree: SegmentTree, edits: list[dict | None] | None
    ):
        self.old = old_text
        self.tree = tree
        self.regions = []
        valid_edits = [
            edit for edit in edits or [] if edit and edit["start"] is not None
        ]
        stop = 0
        for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
            start = min(max(edit["start"], stop), len(old_text))
            stop = min(max(edit["start"] + (edit["length"] or 0), start), len(old_text))
            # Include one unedited character on each side so that the region's edges remain pre-token boundaries.
            first_leaf, region_start, _ = tree.locate(start - 1)
            if not self.regions or first_leaf > self.regions[-1].last_leaf:
                self.regions.append(_EditRegion(first_leaf, region_start))
            region = self.regions[-1]
            region.last_leaf, _, region.stop = tree.locate(stop)
            region.edits.append((start, stop, edit["insert"] or ""))
        for region in self.regions:
            region.text = _apply_replacements(
                old_text, region.start, region.stop, region.edits
            )

    def new_text(self) -> str:
        return _apply_replacements(
            self.old,
            0,
            len(self.old),
            [(region.start, region.stop, region.text) for region in self.regions],
        )

    def updated_tree(self, region_span_sizes: list[np.ndarray]) -> SegmentTree:
        """Distribute each region's new spans across its leaves, rebuilding the tree with more leaves on overflow."""
        tree = self.tree
        for region, span_sizes in reversed(list(zip(self.regions, region_span_sizes))):
            num_leaves = region.last_leaf - region.first_leaf + 1
            if len(span_sizes) <= 2 * SPANS_PER_LEAF * num_leaves:
                tree.assign(region.first_leaf, _build_leaves(span_sizes, num_leaves))
            else:
                before = tree.leaves[: region.first_leaf]
                after = tree.leaves[region.last_leaf + 1 :]
                tree = SegmentTree.over(
                    np.concatenate(
                        [before, _build_leaves(span_sizes), after[after[:, _CHARS] > 0]]
                    )
                )
        return tree


def _apply_replacements(
    text: str, start: int, stop: int, replacements: Iterable[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_stop, replacement in replacements:
        parts += [text[start:edit_start], replacement]
        start = edit_stop
    return "".join([*parts, text[start:stop]])


def _load_or_build_trees(
    encoder: SpanEncoder, texts: pa.Array, serialized_trees: list[bytes | None]
) -> list[SegmentTree]:
    """Deserialize each text's tree if its fingerprint matches; otherwise build a new one."""
    trees = [
        (
            SegmentTree.from_bytes(tree[_FINGERPRINT_BYTES:])
            if tree and tree.startswith(_fingerprint(encoder, text))
            else None
        )
        for text, tree in zip(listed(texts), serialized_trees)
    ]
    rebuild_idx = np.flatnonzero([tree is None for tree in trees])
    for i, tree in zip(rebuild_idx, _build_trees(encoder, texts.take(rebuild_idx))):
        trees[i] = tree
    return trees


def _build_trees(encoder: SpanEncoder, texts: pa.Array) -> list[SegmentTree]:
    return [
        SegmentTree.over(_build_leaves(span_sizes))
        for span_sizes in _measure_spans(encoder, texts)
    ]


def _serialize_trees(
    encoder: SpanEncoder, texts: list[str], trees: list[SegmentTree]
) -> list[bytes]:
    return [
        _fingerprint(encoder, text) + tree.to_bytes()
        for text, tree in zip(texts, trees)
    ]


def _fingerprint(encoder: SpanEncoder, text: str) -> bytes:
    """Return a hash of the text and tokenizer, used to detect stale trees."""
    return xxhash.xxh3_64_digest(text.encode(), encoder.fingerprint)


def _measure_spans(encoder: SpanEncoder, texts: pa.Array) -> list[np.ndarray]:
    """Return the character and token counts of each span, as one array per text."""
    encoded = encoder.encode(texts)
    span_sizes = np.column_stack(
        [pc.utf8_length(encoded.spans).to_numpy(), np.diff(encoded.first_id)]
    )
    return np.split(span_sizes, encoded.first_span[1:])[:-1]


def _build_leaves(span_sizes: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Sum span sizes over `num_leaves` nearly equal runs. By default, each run has at most `SPANS_PER_LEAF` spans."""
    num_leaves = num_leaves or max(1, -(-len(span_sizes) // SPANS_PER_LEAF))
    prefix_sums = np.zeros((len(span_sizes) + 1, 2), np.int64)
    np.cumsum(span_sizes, axis=0, out=prefix_sums[1:])
    boundary_sums = prefix_sums[
        np.arange(num_leaves + 1) * len(span_sizes) // num_leaves
    ]
    return boundary_sums[1:] - boundary_sums[:-1]
