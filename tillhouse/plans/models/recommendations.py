"""Recommend unvisited restaurants based on where similar users order.

Users are clustered by label propagation over all visits. Each restaurant starts as its own group. Two
steps then alternate: each user joins the group they order from most, with orders weighted by inverse
restaurant popularity, and each restaurant joins the most common group among its customers. A restaurant's
score is the share of the user's group who order there. Overall popularity acts as a fallback global
group containing all users, so every restaurant has a score for every user.

The top k is exact without scoring every pair: for a user who has visited n restaurants, the
top k unvisited ones are among the first n + k of their groups' rankings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    log,
)

from tillhouse.operators.dedupe import keep_first, top_n_per_key
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.sequences import Sequences, sum_before
from tillhouse.session import materialize, shuffle_partitions

NUM_ITERATIONS = 4

# Smoothing prior added to each group's size, so that small groups don't produce overconfident scores.
PRIOR_MEMBERS = 5

# Ranks are generated in chunks of this size, so that no task or array grows with a user's visit count.
RANKS_PER_CHUNK = 1000

VISIT_KEY = ["user_id", "restaurant_id"]
GLOBAL_GROUP_EXPR = "struct(string(NULL) AS label) AS taste"


def count_visits(orders: DataFrame) -> DataFrame:
    """Count `orders` per user and restaurant."""
    return orders.groupBy(*VISIT_KEY).agg(expr("count(1) AS orders"))


def recommend(visits: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each user's `top_k` unvisited restaurants, with their `place` and `score`."""
    members = materialize(
        cluster_users(visits).selectExpr("user_id", "struct(label) AS taste")
    )
    group_sizes = members.groupBy("taste").agg(expr("count(1) AS members"))
    customer_counts = (
        lookup_join(visits, members, ["user_id"], "inner")
        .groupBy("taste", "restaurant_id")
        .count()
    )
    affinities = lookup_join(
        customer_counts, group_sizes, ["taste"], "inner"
    ).selectExpr(
        "taste", "restaurant_id", f"count / (members + {PRIOR_MEMBERS}) AS score"
    )
    global_members = _assign_global_group(visits)
    popularity = _score_popularity(visits)
    return _top_unvisited(
        visits,
        members.unionByName(global_members),
        affinities.unionByName(popularity),
        top_k,
    )


def cluster_users(visits: DataFrame) -> DataFrame:
    """Assign each user a group `label` by label propagation. Integer weights keep rounding errors out of ties."""
    num_users = visits.agg(count_distinct("user_id")).scalar()
    customer_counts = visits.groupBy("restaurant_id").agg(expr("count(1) AS customers"))
    weight = col("orders") * ceil(1000 * log((num_users + 1) / col("customers")))
    edges = materialize(
        lookup_join(visits, customer_counts, ["restaurant_id"], "inner").select(
            *VISIT_KEY, weight.alias("weight")
        )
    )

    def select_top_labels(
        labelled_edges: DataFrame, node_col: str, weight_agg: Column
    ) -> DataFrame:
        label_weights = labelled_edges.groupBy(node_col, "label").agg(
            weight_agg.alias("strength")
        )
        return keep_first(label_weights, [node_col], [desc("strength"), "label"]).drop(
            "strength"
        )

    user_labels = select_top_labels(
        edges.withColumn("label", col("restaurant_id")), "user_id", F.sum("weight")
    )
    for _ in range(NUM_ITERATIONS - 1):
        restaurant_labels = select_top_labels(
            lookup_join(edges, user_labels, ["user_id"], "inner"),
            "restaurant_id",
            count("*"),
        )
        labelled_edges = lookup_join(
            edges, materialize(restaurant_labels), ["restaurant_id"], "inner"
        )
        user_labels = select_top_labels(labelled_edges, "user_id", F.sum("weight"))
    return user_labels


def recommend_popular(visits: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the popularity baseline: each user's unvisited restaurants with the most customers."""
    return _top_unvisited(
        visits, _assign_global_group(visits), _score_popularity(visits), top_k
    )


def hits(recommended: DataFrame, test_orders: DataFrame) -> int:
    """Count the users who later ordered from a restaurant recommended to them."""
    return (
        recommended.join(test_orders.select(*VISIT_KEY).distinct(), VISIT_KEY)
        .select("user_id")
        .distinct()
        .count()
    )


def get_candidate_ranks(visits: DataFrame, members: DataFrame, top_k: int) -> DataFrame:
    """Generate each candidate `rank` per user and group, repartitioning to avoid skew from very active users."""
    depths = visits.groupBy("user_id").agg(expr(f"count(1) + {top_k} AS depth"))
    return (
        members.join(depths, "user_id")
        .withColumn(
            "first", explode(expr(f"sequence(0L, depth - 1, {RANKS_PER_CHUNK}L)"))
        )
        .repartition(shuffle_partitions(visits.sparkSession), "user_id", "first")
        .selectExpr(
            "user_id",
            "taste",
            f"explode(sequence(first, least(first + {RANKS_PER_CHUNK}, depth) - 1)) AS rank",
        )
    )


def _assign_global_group(visits: DataFrame) -> DataFrame:
    return visits.select("user_id").distinct().selectExpr("user_id", GLOBAL_GROUP_EXPR)


def _score_popularity(visits: DataFrame) -> DataFrame:
    """Score restaurants by customer count. Scores are negative, so they rank below any affinity."""
    return (
        visits.groupBy("restaurant_id")
        .count()
        .selectExpr(GLOBAL_GROUP_EXPR, "restaurant_id", "-1 / count AS score")
    )


def _top_unvisited(
    visits: DataFrame, members: DataFrame, affinities: DataFrame, top_k: int
) -> DataFrame:
    rankings = Sequences.of(
        affinities.withColumn("loss", -col("score")),
        ["taste"],
        ["loss", "restaurant_id"],
    )
    rankings = rankings.scan(rank=sum_before(lit(1))).rows.fillna({"rank": 0})
    candidates = get_candidate_ranks(visits, members, top_k)
    scored = (
        lookup_join(candidates, rankings, ["taste", "rank"], "inner")
        .groupBy(*VISIT_KEY)
        .agg(F.max("score").alias("score"))
    )
    ranked = top_n_per_key(
        scored.join(visits, VISIT_KEY, "left_anti"),
        ["user_id"],
        [desc("score"), "restaurant_id"],
        top_k,
    )
    return ranked.select("user_id", "place", "restaurant_id", "score")
