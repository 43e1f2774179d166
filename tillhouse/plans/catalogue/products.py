"""Current and historical views of the products on restaurant menus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.history import OPEN_END_TS, Scd2Config, build_scd2_history
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.sequences import Sequences, lead_value, previous, sum_before
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.operators.time_joins import overlap_join
from tillhouse.plans.dimensional.rules import (
    ITEM_DEFAULTS,
    ITEM_ORDER,
    menu_items,
    extract_menus,
)
from tillhouse.sources.polls import get_current_states


def get_items_with_id(docs: DataFrame) -> DataFrame:
    """Return menu items with a non-null product id from all restaurant snapshots."""
    return menu_items(extract_menus(docs)).where("product_id IS NOT NULL")


def get_current_items(docs: DataFrame) -> DataFrame:
    """Return the items on each restaurant's current menu."""
    return menu_items(extract_menus(get_current_states(docs)))


def build_history_by_change_time(docs: DataFrame) -> DataFrame:
    """Build the SCD2 product history by event time rather than arrival time, so no intervals overlap."""
    items = get_items_with_id(
        docs.where(col("update_ts") < timestamp_ntz_literal(OPEN_END_TS))
    ).fillna(ITEM_DEFAULTS)
    tracked_cols = ["product_name", "product_price"]
    changes = keep_last(items, ["product_id", "update_ts"], ITEM_ORDER).select(
        "product_id", "update_ts", *tracked_cols
    )
    history = build_scd2_history(
        changes, Scd2Config(["product_id"], tracked_cols, ["update_ts"], "update_ts")
    )
    return history.select("product_id", "active_from", "active_to", *tracked_cols)


def compute_listing_periods(docs: DataFrame) -> DataFrame:
    """Return each continuous period a product was on a restaurant's menu. Rows with a null menu are ignored.

    Diffing consecutive menu snapshots yields only additions and removals. These alternate for
    each product, so a period starts at an addition and ends at the product's next change.
    """
    menus = docs.where("menu IS NOT NULL").selectExpr(
        "_id AS restaurant_id", "polled_ts", "menu._id AS ids"
    )
    snapshots = Sequences.of(menus.distinct(), ["restaurant_id"], ["polled_ts"])
    changes = Sequences.of(
        _detect_listing_changes(snapshots), ["restaurant_id", "product_id"], ["state"]
    )
    changes_with_next = changes.scan(goes=lead_value(struct("polled_ts", "state")))
    snapshot_counts = snapshots.rows.groupBy("restaurant_id").agg(
        expr("count(1) AS all_states")
    )
    return lookup_join(
        changes_with_next.rows.where("comes"),
        snapshot_counts,
        ["restaurant_id"],
        "inner",
    ).selectExpr(
        "restaurant_id",
        "product_id",
        "polled_ts AS listed_from",
        "goes.polled_ts AS listed_to",
        "coalesce(goes.state, all_states) - state AS states",
    )


def _detect_listing_changes(snapshots: Sequences) -> DataFrame:
    """Return a row per product added to (`comes` is true) or removed from a menu. `state` is the snapshot index."""
    return (
        snapshots.scan(ids_before=previous("ids"), state=sum_before(lit(1)))
        .rows.fillna({"state": 0})
        .withColumn("ids_before", coalesce("ids_before", array()))
        .selectExpr(
            "restaurant_id",
            "polled_ts",
            "state",
            "stack(2, true, array_except(ids, ids_before), false, array_except(ids_before, ids)) AS (comes, moved)",
        )
        .withColumn("product_id", explode("moved"))
        .where("product_id IS NOT NULL")
        .drop("moved")
    )


def build_price_timeline(products: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Join product versions to their restaurant's versions on overlapping validity intervals."""
    join_cols = ["restaurant_id", "active_from", "active_to"]
    return overlap_join(
        products.selectExpr(
            *join_cols,
            "product_id",
            "version AS product_version",
            "product_name",
            "product_price"
        ),
        restaurants.selectExpr(
            *join_cols, "version AS restaurant_version", "restaurant_name"
        ),
        ["restaurant_id"],
    ).select(
        "product_id",
        "product_version",
        "restaurant_version",
        "restaurant_id",
        "restaurant_name",
        "product_name",
        "product_price",
        "valid_from",
        "valid_to",
    )


def find_similar_restaurants(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find restaurant pairs whose current menus have a dish name similarity of at least `threshold`."""
    dishes = get_current_states(docs).selectExpr(
        "_id AS id",
        "array_remove(transform(menu.name, name -> lower(trim(name))), '') AS items",
    )
    return find_similar_pairs(dishes, threshold).toDF(
        "restaurant_a", "restaurant_b", "shared_dishes", "similarity"
    )
