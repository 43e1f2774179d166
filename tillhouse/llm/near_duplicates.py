"""Cluster near-duplicate documents using SetSketch LSH banding, joint estimation and exact verification.

1. Sketch every text and keep one representative for each distinct shingle set.
2. Split the registers into bands. Sets that match on a band share a bucket.
3. Compare each set with a single pivot, the most common pivot across its buckets. This connects a
   near-duplicate cluster of any size with a linear number of comparisons.
4. If a bucket still spans several components, compare their members too, so bucket size is never capped.
   Buckets inflated by a shared passage are first pruned using an exact upper bound on each set's overlap.

Comparisons run inside tasks, on tiles of bounded size: first the likelihood estimate from the registers,
then the exact overlap of the full sets. Only edges that merge components are emitted as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    nullif,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    listed,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tillhouse.llm.batches import (
    map_groups,
    map_slices,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.llm.groups import materialize_with_broadcast_hint, with_group_aggregates
from tillhouse.llm.set_sketch import (
    REGISTER_TYPE,
    NUM_REGISTERS,
    estimate_jaccard,
    build_shingle_sets,
    sketch_sets,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.lookups import lookup_join
from tillhouse.session import materialize, materialize_with_count

# A set's weight is its shingle count plus this overhead, so block weight also bounds the sets per block.
SET_BASE_WEIGHT = 1000

# Beyond this many blocks in a bucket, counting its shingles is cheaper than comparing its sets.
CROWDED_BLOCKS = 8

_TILE_COLUMNS = ["bucket", "band", "low", "high"]
_MEMBER_COLUMNS = ["block", "node", "clan", "component"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    The band width is the largest for which a pair exactly at the threshold is missed with probability at
    most `miss_rate`. `block_weight` bounds the size of a block (half a tile) and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 5e-6
    block_weight: int = 1_000_000

    @cached_property
    def band_width(self) -> int:
        def miss_probability(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (NUM_REGISTERS // width)

        return max(
            (
                width
                for width in range(1, NUM_REGISTERS + 1)
                if miss_probability(width) <= self.miss_rate
            ),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """Minimum Jaccard estimate worth verifying, set six standard errors below the threshold."""
        threshold = self.percent / 100
        return (
            threshold
            - 6 * (threshold * (1 - threshold) / NUM_REGISTERS) ** 0.5
            - 1 / NUM_REGISTERS
        )


def mark_near_duplicates(
    docs_df: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer `key`, `n_shingles`, `component_id` (the component's minimum key) and `kept`.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated. Rows that
    share a key are treated as one document and are kept or dropped together. A row with a null key never
    matches, has a null component and is kept. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs_df.select(
        col(key).cast("bigint").alias("node"), sanitize_text(text_column).alias("text")
    )
    sketches_df = materialize(
        _compute_shingle_features(
            texts_df, likeness, ["size", "fingerprint", "registers"]
        )
    )
    is_matchable = expr("size > 0 AND node IS NOT NULL")
    distinct_sets_df = materialize(
        keep_first(sketches_df.where(is_matchable), ["fingerprint"], ["node"]).drop(
            "fingerprint"
        )
    )
    roots_df = _find_components(distinct_sets_df, texts_df, likeness).withColumnRenamed(
        "node", "first"
    )
    fingerprints_df = sketches_df.drop("registers")
    with_representative_df = with_group_aggregates(
        fingerprints_df.where(is_matchable),
        "fingerprint",
        "node",
        first=(F.min, col("node")),
    )
    components_df = lookup_join(
        with_representative_df, roots_df, ["first"]
    ).unionByName(fingerprints_df.where(~is_matchable), allowMissingColumns=True)
    return _merge_components_by_key(
        components_df.selectExpr("node", "size", "coalesce(root, first, node) AS root")
    ).select(
        col("node").alias(key),
        col("size").alias("n_shingles"),
        col("root").alias("component_id"),
        expr("node <=> root AS kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, preserving all input columns regardless of name."""
    duplicates_df = materialize_with_broadcast_hint(
        mark_near_duplicates(docs_df, likeness, key, text_column)
        .where("NOT kept")
        .select(key)
        .toDF("dropped")
    )
    return docs_df.join(
        duplicates_df, docs_df[key] == duplicates_df["dropped"], "left_anti"
    )


def _compute_shingle_features(
    texts_df: DataFrame, likeness: SimilarityConfig, feature_names: list[str]
) -> DataFrame:
    """Replace `text` with the requested shingle set features: any of size, fingerprint, registers and shingles."""

    def compute_features(texts: pa.Array) -> list:
        elements, offsets = build_shingle_sets(texts, likeness.shingle_words)
        shingles = to_binary_array(elements, offsets)
        features = {
            "size": np.diff(offsets),
            "fingerprint": list(map(xxhash.xxh3_128_digest, listed(shingles))),
            "registers": to_binary_array(
                sketch_sets(elements, offsets), np.arange(len(offsets)) * NUM_REGISTERS
            ),
            "shingles": shingles,
        }
        return [features[name] for name in feature_names]

    schema = ", ".join(
        f"{name} {'bigint' if name == 'size' else 'binary'}" for name in feature_names
    )
    return with_arrow_columns(texts_df, compute_features, schema, col("text")).drop(
        "text"
    )


def _merge_components_by_key(components_df: DataFrame) -> DataFrame:
    """Merge components that share a key, which only happens when the input has duplicate keys."""
    components_df = materialize(components_df)
    conflicts_df = (
        components_df.groupBy("node")
        .agg(F.min("root").alias("least"), F.max("root").alias("most"))
        .where("least < most")
    )
    conflicts_df, num_conflicts = materialize_with_count(conflicts_df)
    if not num_conflicts:
        return components_df
    merged_df = connected_components(
        lookup_join(components_df, conflicts_df, ["node"], "inner").select(
            "root", "least"
        )
    ).toDF("root", "least")
    return lookup_join(components_df, merged_df, ["root"]).selectExpr(
        "node", "size", "coalesce(least, root) AS root"
    )


def _find_components(
    sets_df: DataFrame, texts_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a node with a smaller id."""
    members = materialize(_find_candidate_buckets(sets_df, likeness))
    pivots_df = members.groupBy("node").agg(
        mode(nullif("pivot", "node"), deterministic=True).alias("bucket"),
        F.max("weight").alias("weight"),
    )
    pivots_df = materialize_with_broadcast_hint(pivots_df)
    candidates_df = texts_df.join(pivots_df, "node", "left_semi").distinct()
    candidates_df = materialize(
        _compute_shingle_features(
            candidates_df, likeness, ["size", "registers", "shingles"]
        )
    )

    # Sets assigned to a pivot share a `clan` value, so they are compared with the pivot but not with each other.
    pivot_groups_df = pivots_df.selectExpr(
        "node", "weight", "stack(2, bucket, 0L, node, 1L) AS (bucket, clan)"
    )
    pivot_groups_df = pivot_groups_df.where("bucket IS NOT NULL").withColumns(
        {"band": lit(0), "component": col("node")}
    )
    roots_df = connected_components(
        _find_verified_edges(pivot_groups_df, candidates_df, likeness)
    )

    component_members_df = lookup_join(members, roots_df, ["node"]).withColumn(
        "component", coalesce("root", "node")
    )
    component_members_df = materialize(
        component_members_df.withColumn("clan", col("component")).drop("pivot", "root")
    )
    new_edges_df, num_new_edges = materialize_with_count(
        _find_verified_edges(
            _prune_isolated_members(component_members_df, candidates_df, likeness),
            candidates_df,
            likeness,
        )
    )
    return (
        connected_components(roots_df.union(new_edges_df))
        if num_new_edges
        else roots_df
    )


def _find_candidate_buckets(
    sets_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members of LSH buckets with at least two sets, using each bucket's minimum node as its `pivot`."""
    band_bytes = likeness.band_width * REGISTER_TYPE.itemsize
    bands_df = sets_df.withColumn(
        "band", explode(lit(list(range(NUM_REGISTERS // likeness.band_width))))
    ).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        f"size + {SET_BASE_WEIGHT} AS weight",
    )
    bucket_bounds_df = bands_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return lookup_join(
        bands_df,
        materialize_with_broadcast_hint(
            bucket_bounds_df.where("pivot < last").drop("last")
        ),
        ["bucket"],
        "inner",
    )


def _prune_isolated_members(
    members: DataFrame, candidates_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune oversized buckets in linear time by removing sets that cannot match another component there.

    A set's overlap with the union of the other components is an upper bound on its overlap with any set in them.
    """
    oversized_buckets_df = _plan_blocks(members, likeness.block_weight).where(
        col("mixed_blocks") > CROWDED_BLOCKS
    )
    oversized_buckets_df, num_oversized = materialize_with_count(
        oversized_buckets_df.select("bucket")
    )
    if not num_oversized:
        return members

    def explode_shingles(shingles: pa.Array, *set_columns: pa.Array) -> list:
        data, offsets = get_bytes_and_offsets(shingles)
        return [
            data.view(np.int64),
            *[
                column.take(lengths_to_segment_ids(np.diff(offsets) // 8))
                for column in set_columns
            ],
        ]

    oversized_members_df, other_members_df = (
        lookup_join(members, oversized_buckets_df, ["bucket"], how)
        for how in ("left_semi", "left_anti")
    )
    sets_df = candidates_df.join(
        oversized_members_df.select("node", "component").distinct(), "node"
    )
    schema = "shingle bigint, node bigint, size bigint, component bigint"
    shingles_df = materialize(
        map_slices(
            sets_df.select("shingles", "node", "size", "component"),
            explode_shingles,
            schema,
        )
    )
    shared_shingles_df = (
        shingles_df.groupBy("shingle")
        .agg(expr("min(component) < max(component) AS bridges"))
        .where("bridges")
    )
    overlaps_df = (
        lookup_join(shingles_df, shared_shingles_df, ["shingle"], "left_semi")
        .groupBy("node", "size")
        .count()
    )
    matchable_df = overlaps_df.where(f"100 * count >= {likeness.percent} * size")
    return other_members_df.unionByName(
        oversized_members_df.join(matchable_df, "node", "left_semi")
    )


def _find_verified_edges(
    members: DataFrame, candidates_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect all similar sets across the `clan` groups of each bucket."""
    sketches_df = lookup_join(
        _replicate_to_tiles(members, likeness.block_weight),
        candidates_df.drop("shingles"),
        ["node"],
        "inner",
    )
    sketches_df = sketches_df.select(
        *_TILE_COLUMNS, *_MEMBER_COLUMNS, "size", "registers"
    )
    schema = ", ".join(f"{name} bigint" for name in _TILE_COLUMNS + _MEMBER_COLUMNS)
    screened_df = map_groups(
        sketches_df, _TILE_COLUMNS, partial(_screen_candidates, likeness), schema
    )
    full_sets_df = lookup_join(
        candidates_df, materialize_with_broadcast_hint(screened_df), ["node"], "inner"
    )
    full_sets_df = full_sets_df.select(
        *_TILE_COLUMNS, *_MEMBER_COLUMNS, "size", "registers", "shingles"
    )
    return map_groups(
        full_sets_df,
        _TILE_COLUMNS,
        partial(_verify_candidates, likeness),
        "node bigint, root bigint",
    )


def _plan_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Compute the number of blocks for each bucket that has more than one `clan` group.

    The largest group gets dedicated blocks if it exceeds `block_weight`. These are never paired with each
    other, which avoids a quadratic cost for skewed groups.
    """
    group_weights_df = members.groupBy("bucket", "clan").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats_df = group_weights_df.groupBy("bucket").agg(
        F.count("*").alias("clans"),
        F.sum("weight").alias("total"),
        expr(f"max(if(weight > {block_weight}, struct(weight, clan), NULL)) AS huge"),
    )
    return bucket_stats_df.where("clans > 1").selectExpr(
        "bucket",
        "huge.clan AS huge_clan",
        f"ceil((total - coalesce(huge.weight, 0)) / {block_weight}) AS mixed_blocks",
        f"ceil(coalesce(huge.weight, 0) / {block_weight}) AS huge_blocks",
    )


def _replicate_to_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to every tile containing its block. A tile is a pair of blocks, `low` and `high`."""
    block_expr = "if(clan <=> huge_clan, mixed_blocks + pmod(hash(node), huge_blocks), pmod(hash(node), mixed_blocks))"
    partners_expr = (
        "sequence(0L, mixed_blocks + if(clan <=> huge_clan, 0, huge_blocks) - 1)"
    )
    with_block_df = lookup_join(
        members, _plan_blocks(members, block_weight), ["bucket"], "inner"
    ).withColumn("block", expr(block_expr))
    replicated_df = with_block_df.withColumn("partner", explode(expr(partners_expr)))
    return replicated_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


class _Tile:
    """The members of a pair of blocks within a bucket. A block may be paired with itself."""

    def __init__(
        self, likeness: SimilarityConfig, tile: tuple, members: Iterator[tuple]
    ):
        self.likeness = likeness
        _, self.band, self.low, self.high = tile
        self.columns = list(zip(*sorted(members, key=lambda member: member[:2])))
        self.blocks, self.nodes, self.clans, self.components, self.sizes = np.array(
            self.columns[:5]
        )
        self.registers = np.frombuffer(
            b"".join(self.columns[5]), REGISTER_TYPE
        ).reshape(-1, NUM_REGISTERS)

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (member index, indices of later candidate matches), skipping pairs that share an earlier band."""
        width = self.likeness.band_width
        right_indices = np.flatnonzero(self.blocks == self.high)
        for left in np.flatnonzero(self.blocks[:-1] == self.low):
            is_eligible = (self.clans[right_indices] != self.clans[left]) & (
                self.components[right_indices] != self.components[left]
            )
            matches = right_indices[is_eligible & (right_indices > left)]
            left_registers = self.registers[left]
            estimates = estimate_jaccard(
                left_registers,
                self.sizes[left],
                self.registers[matches],
                self.sizes[matches],
            )
            if len(matches := matches[estimates >= self.likeness.least_estimate]):
                earlier_bands_equal = (self.registers[matches] == left_registers)[
                    :, : self.band * width
                ].reshape(len(matches), self.band, width)
                if len(
                    matches := matches[~earlier_bands_equal.all(axis=2).any(axis=1)]
                ):
                    yield left, matches


def _screen_candidates(
    likeness: SimilarityConfig, tile: tuple, members: Iterator[tuple]
) -> Iterator[list]:
    """Yield the members with a candidate match in the tile, so that only their shingles need to be fetched."""
    tile_data = _Tile(likeness, tile, members)
    has_candidate = np.zeros(len(tile_data.nodes), bool)
    for left, matches in tile_data.candidates():
        has_candidate[left] = has_candidate[matches] = True
    if count := np.count_nonzero(has_candidate):
        member_columns = [
            column[has_candidate]
            for column in (
                tile_data.blocks,
                tile_data.nodes,
                tile_data.clans,
                tile_data.components,
            )
        ]
        yield [np.full(count, value) for value in tile] + member_columns


def _verify_candidates(
    likeness: SimilarityConfig, tile: tuple, members: Iterator[tuple]
) -> Iterator[np.ndarray]:
    """Yield a spanning forest of the candidate pairs whose exact Jaccard similarity meets the threshold."""
    tile_data = _Tile(likeness, tile, members)
    sizes = tile_data.sizes
    components = tile_data.components
    offsets = lengths_to_offsets(tile_data.sizes)
    shingle_ids = (
        pa.array(np.frombuffer(b"".join(tile_data.columns[6]), np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    last_seen_in = np.full(len(shingle_ids), -1, np.int32)
    edges = []
    for left, matches in tile_data.candidates():
        last_seen_in[shingle_ids[offsets[left] : offsets[left + 1]]] = left
        overlaps = segment_sums(
            last_seen_in[shingle_ids[concat_ranges(offsets[matches], sizes[matches])]]
            == left,
            lengths_to_offsets(sizes[matches]),
        )
        for right in matches[
            100 * overlaps
            >= likeness.percent * (sizes[left] + sizes[matches] - overlaps)
        ]:
            if components[right] != components[left]:
                components[components == components[right]] = components[left]
                edges.append(tile_data.nodes[[left, right]])
    if edges:
        yield np.array(edges).T
