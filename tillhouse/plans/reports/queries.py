"""Entry points that run the sales reports on a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.plans.reports.sales import (
    WIDE_SALES,
    rank_best_sellers,
    summarize_cancellations,
    publish_wide_sales,
)
from tillhouse.sources.folder import Sources
from tillhouse.storage.warehouse import Warehouse


def join_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the denormalized sales table for dashboards and return its rows."""
    warehouse = Warehouse.scratch(spark)
    publish_wide_sales(warehouse, DerivedStar(Sources(spark, folder)))
    return warehouse.read(WIDE_SALES)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue per restaurant and month."""
    return rank_best_sellers(DerivedStar(Sources(spark, folder)))


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cancellation rate and the amounts paid for cancelled orders per restaurant and month."""
    return summarize_cancellations(DerivedStar(Sources(spark, folder)))
