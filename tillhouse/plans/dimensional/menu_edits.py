"""Diff consecutive menu snapshots of a restaurant to drop unchanged items.

Each snapshot contains the full menu, although an update changes few items. An item identical to its
product's previous listing creates no new SCD2 version, so dropping it does not affect the product history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, first, lag, when

from tillhouse.functions.json_text import evaluate_once
from tillhouse.operators.constraints import split_rejects
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.sieve import Sieve
from tillhouse.plans.dimensional.rules import (
    MENU_KEY,
    validate_owners,
    extract_menus,
    extract_product_changes,
)
from tillhouse.session import limit, materialize

# With fewer snapshots per restaurant, too few items repeat to justify the cost of diffing.
MIN_STATES = 3

_HAS_UNIQUE_ITEM_IDS = (
    "size(array_distinct(transform(menu, item -> coalesce(item._id, '')))) = size(menu)"
)

# Compare positions from both ends of the array, so items shifted by an insert or delete don't appear changed.
_CHANGED_ITEMS_EXPR = """transform(menu, (item, place) -> if(
    item <=> get(before, place) OR item <=> get(before, place + size(before) - size(menu)), NULL, item
))"""


def should_diff_menus(owners: DataFrame, snapshot_count: int) -> bool:
    """Return whether the batch has enough repeated menus to diff and each restaurant's snapshots fit in one task."""
    if snapshot_count <= limit(owners.sparkSession, "menusToCompare"):
        return False
    restaurant_count, max_snapshots = (
        owners.groupBy("restaurant_id")
        .count()
        .selectExpr("count(1)", "max(count)")
        .first()
    )
    return snapshot_count >= MIN_STATES * restaurant_count and max_snapshots <= limit(
        owners.sparkSession, "rowsPerKey"
    )


def get_changed_items(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the `extract_product_changes` rows that may create a new version, for menus with a resolved owner.

    The result may contain duplicates.
    """
    # A single shuffle by restaurant covers deduplication, matching menus to owners and the window.
    menus_and_owners = (
        extract_menus(docs)
        .unionByName(owners, allowMissingColumns=True)
        .repartition("restaurant_id")
    )
    snapshots = menus_and_owners.groupBy(MENU_KEY).agg(
        *[first(name, True).alias(name) for name in ("update_ts", "menu", "owner")]
    )
    has_unique_ids = expr(_HAS_UNIQUE_ITEM_IDS)
    window = Window.partitionBy("restaurant_id").orderBy("polled_ts")
    with_previous = _filter_resolved(snapshots).withColumn(
        "before", lag(when(has_unique_ids, col("menu"))).over(window)
    )
    menu_diff = evaluate_once(
        menu=when(has_unique_ids, expr(_CHANGED_ITEMS_EXPR)).otherwise(col("menu"))
    )
    changes = materialize(
        extract_product_changes(
            with_previous.select(
                *with_previous.drop("menu", "before").columns, menu_diff
            )
        )
    )

    # Keep all rows of products sold by multiple restaurants: another's listing can fall between two identical ones.
    product_flags = changes.groupBy("product_id").agg(
        expr("min(restaurant_id) < max(restaurant_id) AS several")
    )
    shared_items = Sieve.of(
        product_flags.where("several").select("product_id")
    ).suspects(extract_product_changes(extract_menus(docs)))
    return changes.unionByName(
        lookup_join(
            shared_items,
            _filter_resolved(owners.dropDuplicates(MENU_KEY)),
            MENU_KEY,
            "inner",
        )
    )


def _filter_resolved(df: DataFrame) -> DataFrame:
    return split_rejects(validate_owners(df))[0]
