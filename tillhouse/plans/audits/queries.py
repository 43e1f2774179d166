"""Entry points that run the audits on a source folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.constraints import (
    count_violations,
    non_negative,
    not_null,
    unique,
)
from tillhouse.plans.audits.payments import (
    compute_control_totals,
    find_order_discrepancies,
    find_final_status_changes,
    find_repeat_transactions,
    find_mispriced_lines,
)
from tillhouse.plans.audits.warehouse import (
    count_integrity_violations,
    detect_mart_drift,
    find_duplicate_sales,
    find_duplicate_sale_candidates,
)
from tillhouse.plans.catalogue.products import get_items_with_id
from tillhouse.plans.dimensional.payments import extract_payment_lines
from tillhouse.plans.dimensional.star import DerivedStar, StoredStar
from tillhouse.plans.orders.current import current_orders
from tillhouse.plans.refresh import build_replayed_warehouse
from tillhouse.plans.settlement.mart import SETTLEMENT_REPORT, compute_daily_settlement
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.folder import Sources

SOURCE_RULES = {
    "order_docs": (
        *not_null("update_ts", "restaurant.id", "user.id"),
        *unique("_id"),
        *non_negative("cost"),
    ),
    "outbox": (*not_null("event_ts", "event_type", "event_value"), *unique("id")),
    "bonus_users": unique("order_user_id"),
    "bonus_ranks": (
        *not_null("name"),
        *non_negative("bonus_percent", "min_payment_threshold"),
    ),
}


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source table rows that violate each data quality rule."""
    sources = Sources(spark, source_dir)
    violation_counts = [
        count_violations(getattr(sources, name), rules).select(
            lit(name).alias("table_name"), "*"
        )
        for name, rules in SOURCE_RULES.items()
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that differ between the order system and the bonus system."""
    sources = Sources(spark, source_dir)
    return find_order_discrepancies(
        current_orders(sources.order_docs), extract_payment_lines(sources.outbox)
    )


def settlement_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily payment line totals, split into settled amounts and unsettled amounts by reason."""
    sources = Sources(spark, source_dir)
    lines = extract_payment_lines(sources.outbox).drop(
        "bonus_user_id", "count", "price", "bonus_grant"
    )
    star = DerivedStar(sources)
    inputs = star.side_by_side(
        lambda: materialize(lines), lambda: star.orders, lambda: star.product_ids
    )
    return compute_control_totals(*inputs)


def resent_payment_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transactions after each order's first: harmless duplicates, corrections and additions."""
    return find_repeat_transactions(
        extract_payment_lines(Sources(spark, source_dir).outbox)
    )


def charged_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment lines whose charged price differs from the menu price at the time."""
    sources = Sources(spark, source_dir)
    return find_mispriced_lines(
        extract_payment_lines(sources.outbox),
        get_items_with_id(sources.restaurant_docs),
    )


def stale_order_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that switched between closed and cancelled after loading, with the payout correction."""
    sources = Sources(spark, source_dir)
    star = DerivedStar(sources)
    return find_final_status_changes(star.sales, star.orders, sources.order_docs)


def star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count unique key, foreign key and SCD2 violations in a warehouse refreshed twice; all should be 0."""
    return count_integrity_violations(
        build_replayed_warehouse(Sources(spark, source_dir))
    )


def double_counted_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales that are double-counted after two refreshes, with the amount overpaid."""
    return find_duplicate_sales(
        find_duplicate_sale_candidates(
            StoredStar(build_replayed_warehouse(Sources(spark, source_dir)))
        )
    )


def refresh_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return restaurant settlements that differ between two incremental refreshes and a full-history recompute."""
    sources = Sources(spark, source_dir)
    star = DerivedStar(sources)
    warehouse, recomputed = run_concurrently(
        spark,
        lambda: build_replayed_warehouse(sources),
        lambda: compute_daily_settlement(star.sales, star.restaurants),
    )
    return detect_mart_drift(warehouse.read(SETTLEMENT_REPORT), recomputed)
