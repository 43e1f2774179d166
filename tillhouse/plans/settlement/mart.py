"""Compute the daily settlement and keep the stored mart up to date. Mart rows are never deleted."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit, to_date

from tillhouse.functions.money import PAYOUT_TYPE, processing_fee, reward, total
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.lookups import lookup_join
from tillhouse.plans.dimensional.rules import filter_closed, compute_order_totals
from tillhouse.plans.dimensional.star import Star
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_RESTAURANTS,
    FCT_PRODUCT_SALES,
)
from tillhouse.plans.settlement.fees import FeeSchedule
from tillhouse.session import materialize
from tillhouse.sources.feeds import LoadReport, TableFeed
from tillhouse.storage.table import Table, TableSpec, WriteResult
from tillhouse.storage.warehouse import Warehouse

DAY_KEY = ["restaurant_id", "settlement_date"]
STANDARD_FEES = FeeSchedule()

# The order dimension columns required for settlement.
ORDER_COLUMNS = [
    "id",
    "order_status",
    "restaurant_id",
    "restaurant_version",
    "order_date",
]

SETTLEMENT_REPORT = TableSpec(
    "cdm/settlement_report",
    """restaurant_id string, restaurant_name string, settlement_date date, orders_count bigint,
       orders_total_sum decimal(29,5), orders_bonus_payment_sum decimal(29,5), orders_bonus_granted_sum decimal(29,5),
       order_processing_fee decimal(32,7), restaurant_reward_sum decimal(33,7)""",
    key=tuple(DAY_KEY),
)
RESTATEMENTS = TableSpec(
    "cdm/settlement_restatements",
    """published_facts_version int, restaurant_id string, settlement_date date, change string,
       old_orders_count bigint, new_orders_count bigint,
       old_reward decimal(33,7), new_reward decimal(33,7), reward_delta decimal(33,7)""",
    key=("published_facts_version", *DAY_KEY),
)


def aggregate_daily_sales(sales_df: DataFrame) -> DataFrame:
    """Count distinct orders and sum their line items per restaurant and order date.

    Both steps partially aggregate before the shuffle, so a high-volume restaurant contributes one row
    per day and task.
    """
    return _aggregate_by_day(sales_df, to_date("order_ts"), count_distinct("order_key"))


def aggregate_daily_facts(facts_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate stored facts and orders like `aggregate_daily_sales`.

    Facts are summed per order first, which avoids a distinct count.
    """
    return _aggregate_by_day(
        compute_order_totals(facts_df, orders), col("order_date"), count("*")
    )


def _aggregate_by_day(
    sales_df: DataFrame, date_col: Column, orders_count: Column
) -> DataFrame:
    return sales_df.groupBy("restaurant_id", date_col.alias("settlement_date")).agg(
        F.max("restaurant_version").alias("version"),
        orders_count.alias("orders_count"),
        total("total_sum").alias("orders_total_sum"),
        total("bonus_payment").alias("orders_bonus_payment_sum"),
        total("bonus_grant").alias("orders_bonus_granted_sum"),
    )


def compute_daily_settlement(
    sales_df: DataFrame, restaurants_df: DataFrame, fees: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Compute the mart rows for the closed orders in `sales_df`.

    A restaurant renamed during a day still gets one row, using the latest version its orders reference.
    """
    return _build_settlement_rows(
        aggregate_daily_sales(filter_closed(sales_df)), restaurants_df, fees
    )


def _build_settlement_rows(
    daily_df: DataFrame, restaurants_df: DataFrame, fees: FeeSchedule
) -> DataFrame:
    names_df = restaurants_df.select("restaurant_id", "version", "restaurant_name")
    sales_total = col("orders_total_sum")
    bonus_payment_total = col("orders_bonus_payment_sum")
    fee_rate = fees.rate_on(col("settlement_date"))
    return daily_df.join(names_df, ["restaurant_id", "version"]).select(
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        "orders_count",
        sales_total,
        bonus_payment_total,
        "orders_bonus_granted_sum",
        processing_fee(sales_total, fee_rate)
        .cast("decimal(32,7)")
        .alias("order_processing_fee"),
        reward(sales_total, bonus_payment_total, fee_rate).alias(
            "restaurant_reward_sum"
        ),
    )


def recompute_mart(warehouse: Warehouse, star: Star) -> WriteResult:
    """Recompute the full settlement history and upsert new or changed rows."""
    mart = warehouse.table(SETTLEMENT_REPORT)
    return _recompute_settlement(
        mart, star.sales, star.restaurants, FeeSchedule.saved_in(mart.cursors)
    )


def backfill_mart(
    warehouse: Warehouse, star: Star, first_day: date, last_day: date, fee_rate: Decimal
) -> WriteResult:
    """Recompute a date range with a new fee rate, which is saved for later updates. No other rows are rewritten."""
    mart = warehouse.table(SETTLEMENT_REPORT)
    fees = FeeSchedule.saved_in(mart.cursors).with_period(first_day, last_day, fee_rate)
    start_ts = timestamp_ntz_literal(first_day.isoformat())
    end_ts = timestamp_ntz_literal((last_day + timedelta(days=1)).isoformat())
    sales_df = star.sales.where(
        (col("order_ts") >= start_ts) & (col("order_ts") < end_ts)
    )
    return _recompute_settlement(mart, sales_df, star.restaurants, fees)


def update_mart(warehouse: Warehouse) -> LoadReport:
    """Recompute only the restaurant-days with new facts since the last update, and log the restatements.

    Each affected day is recomputed from all its facts, so an order paid across two batches counts once.
    The log is keyed by the mart's cursor on the fact table, so retrying an interrupted update doesn't
    duplicate its entries.
    """
    mart = warehouse.table(SETTLEMENT_REPORT)
    fact_table = warehouse.table(FCT_PRODUCT_SALES)
    feed = TableFeed(fact_table)
    batch = feed.after(mart.cursors)
    if not batch.count:
        return LoadReport()
    if batch.count == fact_table.count():
        sales_df = fact_table.read()
        orders_df = warehouse.read(DM_ORDERS)
        restaurants_df = warehouse.read(DM_RESTAURANTS)
    else:
        affected_days = AffectedDays(
            warehouse.table(DM_ORDERS), batch.rows, batch.count
        )
        orders_df = materialize(affected_days.orders().select(*ORDER_COLUMNS))
        sales_df = affected_days.facts(fact_table, orders_df)
        restaurants_df = warehouse.table(DM_RESTAURANTS).read_for(
            orders_df, ["restaurant_id"], batch.count
        )
    daily_df = aggregate_daily_facts(sales_df, filter_closed(orders_df))
    settlement_df = materialize(
        _build_settlement_rows(
            daily_df, restaurants_df, FeeSchedule.saved_in(mart.cursors)
        )
    )
    restatements_df = compute_restatements(
        mart.read_for(settlement_df, DAY_KEY, batch.count), settlement_df
    )
    restatements_df = restatements_df.withColumn(
        "published_facts_version", lit(feed.position(mart.cursors))
    )
    warehouse.table(RESTATEMENTS).upsert(restatements_df)
    return batch.report(mart.upsert(settlement_df, batch.cursors))


def compute_restatements(
    published_df: DataFrame, settlement_df: DataFrame
) -> DataFrame:
    """Compare each recomputed day in `settlement_df` with the published mart, returning old and new values."""
    old_df = published_df.selectExpr(
        *DAY_KEY,
        "orders_count AS old_orders_count",
        "restaurant_reward_sum AS old_reward",
    )
    return settlement_df.join(old_df, DAY_KEY, "left").selectExpr(
        *DAY_KEY,
        "if(old_orders_count IS NULL, 'insert', 'update') AS change",
        "old_orders_count",
        "orders_count AS new_orders_count",
        "old_reward",
        "restaurant_reward_sum AS new_reward",
        f"CAST(restaurant_reward_sum - coalesce(old_reward, 0) AS {PAYOUT_TYPE}) AS reward_delta",
    )


class AffectedDays:
    """The restaurant-days with new facts for closed orders. Reads are pruned to the months of the new facts."""

    def __init__(self, orders: Table, new_facts_df: DataFrame, size: int = 0):
        self._orders, self._size = orders, size
        months = new_facts_df.agg(
            collect_set(col("order_month").cast("string"))
        ).first()[0]
        self._in_months = col("order_month").isin(
            [lit(month).cast("date") for month in months]
        )
        ids_df = (
            new_facts_df.where(self._in_months).selectExpr("order_sk AS id").distinct()
        )
        affected_orders_df = filter_closed(
            orders.read_for(ids_df, ["id"], size).where(self._in_months)
        ).join(ids_df, "id", "left_semi")
        self._days = affected_orders_df.select("order_date", "restaurant_id").distinct()

    def orders(self) -> DataFrame:
        """Return all closed orders for the affected restaurant-days."""
        candidates_df = self._orders.read_for(
            self._days, self._days.columns, self._size
        ).where(self._in_months)
        return lookup_join(
            filter_closed(candidates_df), self._days, self._days.columns, "left_semi"
        )

    def facts(self, fact_table: Table, orders: DataFrame) -> DataFrame:
        """Return all facts for `orders`. The result may also include facts for other orders."""
        return fact_table.read_for(
            orders.selectExpr("id AS order_sk"), ["order_sk"], self._size
        ).where(self._in_months)


def _recompute_settlement(
    mart: Table, sales_df: DataFrame, restaurants_df: DataFrame, fees: FeeSchedule
) -> WriteResult:
    settlement_df = compute_daily_settlement(sales_df, restaurants_df, fees)
    return mart.upsert(
        settlement_df.join(mart.read(), settlement_df.columns, "left_anti"),
        fees.to_save,
    )
