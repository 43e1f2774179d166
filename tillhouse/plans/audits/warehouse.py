"""Audits of a stored warehouse: integrity constraints and drift caused by incremental loads."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, lit, min_by, to_date

from tillhouse.functions.money import PAYOUT_TYPE, reward, total
from tillhouse.operators.sequences import find_hot_keys
from tillhouse.operators.sieve import Sieve
from tillhouse.plans.dimensional.rules import filter_closed, with_orders
from tillhouse.plans.dimensional.star import StoredStar
from tillhouse.plans.dimensional.tables import STAR_TABLES
from tillhouse.plans.settlement.mart import DAY_KEY
from tillhouse.storage.warehouse import Warehouse

RESTAURANT_VERSION = {
    "restaurant_sk": "id",
    "restaurant_id": "restaurant_id",
    "restaurant_version": "version",
}

# Table -> referenced dimension -> {foreign key column: dimension column}.
FOREIGN_KEYS = {
    "dm_products": {"dm_restaurants": RESTAURANT_VERSION},
    "dm_orders": {
        "dm_restaurants": RESTAURANT_VERSION,
        "dm_users": {"user_sk": "id", "user_id": "user_id"},
        "dm_timestamps": {"timestamp_sk": "id", "order_ts": "ts"},
    },
    "fct_product_sales": {
        "dm_orders": {"order_sk": "id", "order_key": "order_key"},
        "dm_products": {
            "product_sk": "id",
            "product_id": "product_id",
            "product_version": "version",
        },
    },
}


def count_integrity_violations(warehouse: Warehouse) -> DataFrame:
    """Count `violations` of the star schema's integrity constraints per table and rule."""
    # Read referencing tables first, so a concurrent load can't cause false foreign key violations.
    tables = {
        name: warehouse.read(spec) for name, spec in reversed(STAR_TABLES.items())
    }
    violations = {}
    for name, df in tables.items():
        violations[name, "unique key"] = (
            df.groupBy(*STAR_TABLES[name].key).count().where("count > 1")
        )
        if "id" in df.columns:
            violations[name, "unique id"] = df.groupBy("id").count().where("count > 1")
        if "is_current" in df.columns:
            open_version_counts = df.groupBy(STAR_TABLES[name].key[0]).agg(
                count_if("is_current").alias("open")
            )
            violations[name, "one open version"] = open_version_counts.where(
                "open <> 1"
            )
        for dimension, columns in FOREIGN_KEYS.get(name, {}).items():
            dimension_keys = tables[dimension].select(*columns.values()).toDF(*columns)
            references = df.groupBy(*columns).agg(expr("count(1) AS referring"))
            violations[name, f"refers to {dimension}"] = references.join(
                dimension_keys, list(columns), "left_anti"
            )
    counts = [
        df.agg(
            lit(name).alias("table_name"), lit(rule).alias("rule"), _violation_count(df)
        )
        for (name, rule), df in violations.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _violation_count(violations: DataFrame) -> Column:
    """Build the violation count. Orphaned foreign keys are pre-aggregated, so their row counts are summed."""
    return expr(
        "coalesce(sum(referring), 0)"
        if "referring" in violations.columns
        else "count(1)"
    ).alias("violations")


def find_duplicate_sale_candidates(star: StoredStar) -> DataFrame:
    """Return a superset of the sales of orders with a duplicate product. For other facts, only keys are shuffled."""
    duplicate_filter = Sieve.of(
        find_hot_keys(star.facts, ["order_key", "product_id"], 1).select("order_key")
    )
    return with_orders(
        duplicate_filter.suspects(star.facts), duplicate_filter.suspects(star.orders)
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return settled sales that are counted more than once because they were resent after their product changed.

    `overpaid` is the total reward minus the reward for the sale with the earliest product version.
    """
    actual_reward = reward(total("total_sum"), total("bonus_payment"))
    expected_reward = reward(
        min_by("total_sum", "product_version"),
        min_by("bonus_payment", "product_version"),
    )
    return (
        filter_closed(sales)
        .groupBy(
            "order_key",
            "product_id",
            "restaurant_id",
            to_date("order_ts").alias("settlement_date"),
        )
        .agg(
            expr("count(1) AS facts"),
            (actual_reward - expected_reward).cast(PAYOUT_TYPE).alias("overpaid"),
        )
        .where("facts > 1")
    )


def detect_mart_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the restaurant-days on which the `stored` mart differs from one `recomputed` from the full sources."""
    marts = [
        mart.selectExpr(
            *DAY_KEY,
            f"orders_count AS {prefix}_orders",
            f"restaurant_reward_sum AS {prefix}_reward",
        )
        for prefix, mart in {"stored": stored, "complete": recomputed}.items()
    ]
    return (
        marts[0]
        .join(marts[1], DAY_KEY, "full")
        .fillna(0)
        .where("stored_orders <> complete_orders OR stored_reward <> complete_reward")
        .withColumn(
            "underpaid", expr("complete_reward - stored_reward").cast(PAYOUT_TYPE)
        )
    )
