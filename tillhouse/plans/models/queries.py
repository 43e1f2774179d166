"""Jobs that train models on a source folder and evaluate them on held-out data.

Evaluation metrics are stored in `MODEL_REPORTS`, in the warehouse at `warehouse_root` or a scratch one by default.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.plans.catalogue.products import get_current_items
from tillhouse.plans.models import cancellation, categories, recommendations, segments
from tillhouse.plans.models.forecast import compute_forecast_rmse, forecast_revenue
from tillhouse.plans.orders.current import get_closed_orders, daily_revenue
from tillhouse.session import materialize, create_summary_df, run_concurrently
from tillhouse.sources.folder import SECOND_INCREMENT_START, Sources
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_REPORTS = TableSpec(
    "models/reports",
    "model string, figure string, value double",
    key=("model", "figure"),
)


def forecast_restaurant_revenue(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 3, 18),
    warehouse_root: str | None = None,
) -> DataFrame:
    """Forecast two weeks of daily revenue per restaurant, for planning payout cash flow."""
    daily_df = materialize(daily_revenue(Sources(spark, folder).order_docs))
    forecasts = materialize(forecast_revenue(daily_df, first_day))
    _report_metrics(
        Warehouse.at(spark, warehouse_root),
        "revenue_forecast",
        compute_forecast_rmse(forecasts),
    )
    return forecasts


def predict_order_cancellation(
    spark: SparkSession,
    folder: str,
    train_before: str = SECOND_INCREMENT_START,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Train and save a cancellation model on orders before `train_before`, then score the remaining orders."""
    orders = materialize(
        cancellation.build_labelled_orders(Sources(spark, folder).order_docs)
    )
    train_df, test_df = _split_by_time(orders, train_before)
    warehouse = Warehouse.at(spark, warehouse_root)
    model_table = warehouse.table(cancellation.CANCELLATION_MODEL)
    model_table.overwrite(cancellation.train(train_df))
    predictions = materialize(
        cancellation.score(model_table.read(), test_df).select(
            "order_key", "cancelled", "probability"
        )
    )
    _report_metrics(warehouse, "cancellation", cancellation.quality(predictions))
    return predictions


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments for bonus campaigns, assigning them from the stored centroids."""
    rfm_df = segments.compute_rfm_features(
        get_closed_orders(Sources(spark, folder).order_docs, "user_id", "order_ts")
    )
    model_table = Warehouse.scratch(spark).table(segments.SEGMENT_MODEL)
    model_table.overwrite(segments.train(rfm_df))
    return segments.assign(model_table.read(), rfm_df)


def recommend_restaurants(
    spark: SparkSession,
    folder: str,
    train_before: str = SECOND_INCREMENT_START,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Recommend five unvisited restaurants to each customer."""
    orders = get_closed_orders(
        Sources(spark, folder).order_docs, "restaurant_id", "user_id", "order_ts"
    )
    train_df, test_df = _split_by_time(
        materialize(orders.select("restaurant_id", "user_id", "order_ts")), train_before
    )
    visits = materialize(recommendations.count_visits(train_df))
    recommended, baseline_hits = run_concurrently(
        spark,
        lambda: materialize(recommendations.recommend(visits)),
        lambda: recommendations.hits(
            recommendations.recommend_popular(visits), test_df
        ),
    )
    metrics = {
        "hits": recommendations.hits(recommended, test_df),
        "baseline_hits": baseline_hits,
    }
    _report_metrics(Warehouse.at(spark, warehouse_root), "recommendations", metrics)
    return recommended


def fill_menu_categories(
    spark: SparkSession, folder: str, warehouse_root: str | None = None
) -> DataFrame:
    """Predict a category for every named item on a current menu."""
    items = get_current_items(Sources(spark, folder).restaurant_docs).where(
        "product_name IS NOT NULL"
    )
    items = items.select("restaurant_id", "position", "product_name", "category")
    predictions = materialize(categories.predict_categories(items))
    _report_metrics(
        Warehouse.at(spark, warehouse_root),
        "menu_categories",
        {"accuracy": categories.accuracy(predictions)},
    )
    return predictions


def _split_by_time(orders: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("order_ts") < timestamp_ntz_literal(cutoff)
    return orders.where(is_before_cutoff), orders.where(~is_before_cutoff)


def _report_metrics(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    rows = [
        (model_name, name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    warehouse.table(MODEL_REPORTS).upsert(
        create_summary_df(warehouse.spark, rows, MODEL_REPORTS.schema)
    )
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name} {value}" for name, value in metrics.items()),
    )
