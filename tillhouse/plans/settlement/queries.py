"""Entry points that run the settlement jobs on a source folder."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensional.loads import StarFeeds, load_dimensions, load_sales
from tillhouse.plans.dimensional.recovery import WriteAborted, stop
from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.plans.refresh import build_replayed_warehouse
from tillhouse.plans.settlement.finance import (
    build_monthly_statements,
    find_outlier_days,
    compute_payouts,
)
from tillhouse.plans.settlement.mart import (
    RESTATEMENTS,
    SETTLEMENT_REPORT,
    backfill_mart,
    compute_daily_settlement,
    recompute_mart,
    update_mart,
)
from tillhouse.session import materialize, new_scratch_folder
from tillhouse.sources.folder import Sources
from tillhouse.storage.database_table import DatabaseTable
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the full mart and return the daily amount owed to each restaurant."""
    warehouse = Warehouse.scratch(spark)
    recompute_mart(warehouse, DerivedStar(Sources(spark, folder)))
    return warehouse.read(SETTLEMENT_REPORT)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart after two incremental loads of staging, dimensions and facts."""
    return build_replayed_warehouse(Sources(spark, folder)).read(SETTLEMENT_REPORT)


def settlement_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load events in two incremental batches and return the mart restatements caused by the second."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    initial_feeds, latest_feeds = (
        StarFeeds.polled(snapshot) for snapshot in sources.as_they_grew()
    )
    load_dimensions(warehouse, latest_feeds)
    load_sales(warehouse, initial_feeds.transactions)
    update_mart(warehouse)
    initial_version = warehouse.table(RESTATEMENTS).version
    load_sales(warehouse, latest_feeds.transactions)
    update_mart(warehouse)
    return (
        warehouse.table(RESTATEMENTS)
        .changes(initial_version)
        .drop("published_facts_version")
    )


def settlement_backfill(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 2, 29),
    fee_rate: Decimal = Decimal("0.20"),
) -> DataFrame:
    """Return the stored mart after backfilling a date range with a different fee rate."""
    star = DerivedStar(Sources(spark, folder))
    warehouse = Warehouse.scratch(spark)
    recompute_mart(warehouse, star)
    backfill_mart(warehouse, star, first_day, last_day, fee_rate)
    return warehouse.read(SETTLEMENT_REPORT)


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly statements per restaurant, with subtotals and a grand total."""
    return build_monthly_statements(_build_mart(spark, folder))


def payout_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's daily payout, net of debt carried forward from earlier days."""
    return compute_payouts(_build_mart(spark, folder))


def settlement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's outlier settlement days for review before payout."""
    return find_outlier_days(_build_mart(spark, folder))


def _build_mart(spark: SparkSession, folder: str) -> DataFrame:
    star = DerivedStar(Sources(spark, folder))
    return compute_daily_settlement(star.sales, star.restaurants)
