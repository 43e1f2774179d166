"""Frequent itemset mining with a per-group minimum support threshold."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, greatest, lit

from tillhouse.operators.lookups import lookup_join
from tillhouse.session import materialize, materialize_with_count


def find_frequent_itemsets(
    baskets_df: DataFrame,
    group_col: str,
    min_baskets: int,
    min_support: Decimal,
    max_size: int,
) -> DataFrame:
    """Return each group's frequent itemsets as sorted `items`, with their `baskets` count and `support`.

    Itemsets grow by one item per iteration. Each basket is projected to a frequent prefix and the
    remaining items that are frequent with that prefix, which avoids enumerating every combination in a
    large basket. Identical baskets are aggregated into one weighted row at each step.
    """
    itemsets_df = baskets_df.selectExpr(
        group_col, "sort_array(array_distinct(array_compact(items))) AS rest"
    )
    projected_df = materialize(
        itemsets_df.where("size(rest) > 0")
        .groupBy(group_col, "rest")
        .agg(expr("count(1) AS weight"))
    )
    totals_df = projected_df.groupBy(group_col).agg(
        F.sum("weight").alias("all_baskets")
    )
    projected_df = projected_df.withColumn("prefix", F.slice("rest", 1, 0))
    is_frequent = col("baskets") >= greatest(
        lit(min_baskets), col("all_baskets") * lit(min_support)
    )
    levels = []
    while True:
        counts = projected_df.withColumn("item", explode("rest")).groupBy(
            group_col, "prefix", "item"
        )
        counts = lookup_join(
            counts.agg(F.sum("weight").alias("baskets")),
            totals_df,
            [group_col],
            "inner",
        )
        frequent_df, num_frequent = materialize_with_count(counts.where(is_frequent))
        levels.append(frequent_df)
        if len(levels) == max_size or not num_frequent:
            break
        projected_df = materialize(
            _extend_prefixes(projected_df, frequent_df, group_col)
        )
    return reduce(DataFrame.unionByName, levels).selectExpr(
        group_col,
        "array_append(prefix, item) AS items",
        "baskets",
        "baskets / all_baskets AS support",
    )


def _extend_prefixes(
    projected_df: DataFrame, frequent_df: DataFrame, group_col: str
) -> DataFrame:
    # The collected list is bounded: a prefix has at most (average basket size / minimum support) frequent items.
    extensions_df = (
        frequent_df.groupBy(group_col, "prefix")
        .agg(collect_list("item").alias("allowed"))
        .where("size(allowed) > 1")
    )
    return (
        lookup_join(projected_df, extensions_df, [group_col, "prefix"], "inner")
        .selectExpr(
            group_col, "prefix", "weight", "array_intersect(rest, allowed) AS rest"
        )
        .selectExpr("*", "posexplode(rest) AS (place, item)")
        .where("place + 1 < size(rest)")
        .withColumn("prefix", expr("array_append(prefix, item)"))
        .withColumn("rest", expr("slice(rest, place + 2, size(rest))"))
        .groupBy(group_col, "prefix", "rest")
        .agg(F.sum("weight").alias("weight"))
    )
