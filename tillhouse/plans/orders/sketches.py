"""Approximate aggregations using bounded-size sketches, which each task builds before the shuffle."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    when,
    xxhash64,
)

from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.lookups import lookup_join
from tillhouse.plans.settlement.finance import cube_by_restaurant_and_month
from tillhouse.session import materialize, run_concurrently
from tillhouse.storage.table import TableSpec

DAILY_CUSTOMERS = TableSpec(
    "cdm/daily_customer_sketches",
    "restaurant_id string, order_date date, customers binary",
    key=("restaurant_id", "order_date"),
)

# 2**14 registers: at most 8 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this limit have at most 15 digits, so they round-trip through a double exactly.
EXACT_DOUBLE_LIMIT = 10**10


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per restaurant and day. Ids are hashed because it skips empty strings."""
    by_day = orders.groupBy("restaurant_id", to_date("order_ts").alias("order_date"))
    return by_day.agg(
        hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("customers")
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users per restaurant and month, per restaurant, per month and overall."""
    by_month = sketches.groupBy(
        "restaurant_id", truncate_to_month("order_date").alias("month")
    )
    monthly = by_month.agg(hll_union_agg("customers").alias("customers"))
    return cube_by_restaurant_and_month(
        monthly, hll_sketch_estimate(hll_union_agg("customers")).alias("users_estimate")
    )


def estimate_cost_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate `QUANTILES` per restaurant. Each is an actual order cost with a rank error of at most `1 / accuracy`."""
    costs = materialize(orders.select("restaurant_id", "cost"))
    estimates = costs.groupBy("restaurant_id").agg(
        expr("count(1) AS orders_count"),
        percentile_approx(
            col("cost").cast("double"), list(QUANTILES.values()), accuracy
        ).alias("near"),
    )
    # The sketch uses doubles, which lose precision on large values, so map those estimates back to the exact cost.
    large_costs = lookup_join(
        costs.where(F.abs("cost") >= EXACT_DOUBLE_LIMIT),
        estimates,
        ["restaurant_id"],
        "inner",
    )
    approx_cols = {name: col("near")[index] for index, name in enumerate(QUANTILES)}
    cost = col("cost")
    exact_costs = large_costs.groupBy("restaurant_id").agg(
        *[
            F.min(when(cost.cast("double") == value, cost)).alias(name)
            for name, value in approx_cols.items()
        ]
    )
    quantiles = [
        coalesce(name, value.try_cast(AMOUNT_TYPE)).alias(name)
        for name, value in approx_cols.items()
    ]
    return estimates.join(exact_costs, "restaurant_id", "left").select(
        "restaurant_id", "orders_count", *quantiles
    )


def find_heavy_hitters(
    rows: DataFrame, key_exprs: Mapping[str, str], share: float = 0.005
) -> DataFrame:
    """For each key expression, find the values that account for at least `share` of its occurrences.

    A frequent-items sketch yields a bounded candidate list with no false negatives. A second
    scan counts only the candidates, so the long tail of keys is never shuffled.
    """
    scans = [
        partial(_heavy_hitters_for_key, rows, kind, key, share)
        for kind, key in key_exprs.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, *scans))


def _heavy_hitters_for_key(
    rows: DataFrame, kind: str, key: str, share: float
) -> DataFrame:
    values = rows.selectExpr(f"{key} AS value").dropna()
    candidates = values.freqItems(["value"], share / 2).first()[0]
    candidate_or_null = when(col("value").isin(candidates), col("value"))
    counts = materialize(values.groupBy(candidate_or_null.alias("key_value")).count())
    return counts.select(
        lit(kind).alias("kind"),
        "key_value",
        col("count").alias("count_estimate"),
        counts.agg(F.sum("count")).scalar().alias("total"),
    ).where(
        f"key_value IS NOT NULL AND count_estimate >= total * CAST({share} AS decimal(12,10))"
    )
