"""Set similarity join: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    first,
    sha2,
    size,
    to_json,
    unhex,
)

from tillhouse.operators.lookups import join_in_tiles, lookup_join
from tillhouse.operators.sequences import find_hot_keys
from tillhouse.session import materialize, shuffle_partitions

HASHES_PER_BAND = 5


def find_similar_pairs(
    df: DataFrame, threshold: float, false_negative_rate: float = 0.001
) -> DataFrame:
    """Return the `id` pairs `a < b` whose `items` have a Jaccard `similarity` of at least `threshold`.

    `shared` and `similarity` are exact. Identical sets are always found and are deduplicated before comparison.
    A pair at the threshold is missed with probability `false_negative_rate`, more similar pairs less often.
    """
    id_to_set = materialize(
        df.selectExpr("id", "sort_array(array_distinct(array_compact(items))) AS items")
        .where("size(items) > 0")
        .withColumn("set_id", unhex(sha2(to_json("items"), 256)))
    )
    sets = materialize(
        id_to_set.groupBy("set_id").agg(
            first("items").alias("items"), expr("count(1) AS copies")
        )
    )
    similar_pairs = _compute_jaccard(
        _find_lsh_candidates(sets, threshold, false_negative_rate), sets
    ).where(col("similarity") >= threshold)
    identical_pairs = sets.where("copies > 1").selectExpr(
        "set_id AS set_a",
        "set_id AS set_b",
        "size(items) AS shared",
        "1d AS similarity",
    )
    return _expand_to_id_pairs(similar_pairs.unionByName(identical_pairs), id_to_set)


def _find_lsh_candidates(
    sets: DataFrame, threshold: float, false_negative_rate: float
) -> DataFrame:
    """Return pairs of distinct sets that share an LSH bucket and whose size ratio is at least `threshold`.

    Each pair is emitted once, for the first band in which it collides.
    """
    collision_prob = min(threshold**HASHES_PER_BAND, 1 - false_negative_rate)
    num_bands = math.ceil(math.log(false_negative_rate) / math.log(1 - collision_prob))
    min_hashes = [
        f"array_min(transform(codes, code -> xxhash64(code, band, {n})))"
        for n in range(HASHES_PER_BAND)
    ]
    signature = expr(
        f"transform(sequence(1, {num_bands}), band -> xxhash64({', '.join(min_hashes)}))"
    )
    signatures = materialize(
        sets.selectExpr("set_id", "transform(items, item -> xxhash64(item)) AS codes")
        .repartition(shuffle_partitions(sets.sparkSession), "set_id")
        .select("set_id", size("codes").alias("size"), signature.alias("signature"))
    )
    buckets = signatures.selectExpr("*", "posexplode(signature) AS (band, bucket)")
    buckets = buckets.selectExpr(
        "bucket", "set_id", "size", "slice(signature, 1, band) AS earlier"
    )
    collisions = materialize(
        lookup_join(
            buckets, find_hot_keys(buckets, ["bucket"], 1), ["bucket"], "left_semi"
        )
    )
    left, right = (
        collisions.toDF("bucket", f"set_{side}", f"size_{side}", f"earlier_{side}")
        for side in "ab"
    )
    return (
        join_in_tiles(left, right, ["bucket"])
        .where("set_a < set_b")
        .where(expr("least(size_a, size_b) / greatest(size_a, size_b)") >= threshold)
        .where("NOT arrays_overlap(earlier_a, earlier_b)")
        .select("set_a", "set_b")
    )


def _compute_jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = lookup_join(
        pairs, sets.selectExpr("set_id AS set_a", "items AS a"), ["set_a"]
    )
    pairs = lookup_join(
        pairs, sets.selectExpr("set_id AS set_b", "items AS b"), ["set_b"]
    )
    overlaps = pairs.withColumn("shared", size(array_intersect("a", "b")))
    return overlaps.selectExpr(
        "set_a",
        "set_b",
        "shared",
        "shared / (size(a) + size(b) - shared) AS similarity",
    )


def _expand_to_id_pairs(set_pairs: DataFrame, id_to_set: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into pairs of the original ids."""
    left_matches = lookup_join(
        id_to_set.selectExpr("id AS one", "set_id AS set_a"),
        set_pairs,
        ["set_a"],
        "inner",
    )
    pairs = join_in_tiles(
        materialize(left_matches),
        id_to_set.selectExpr("id AS other", "set_id AS set_b"),
        ["set_b"],
    )
    return pairs.where("set_a <> set_b OR one < other").selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "shared", "similarity"
    )
