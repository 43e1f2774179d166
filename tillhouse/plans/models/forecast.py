"""Forecast each restaurant's daily revenue.

Weekly revenue is an exponentially weighted average of the restaurant's past weeks. It is allocated to
weekdays by the restaurant's own seasonality, shrunk towards that of all restaurants when it has few orders.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    try_divide,
)

# The weight of a week relative to the one after it.
WEEKLY_DECAY = 0.8

# The order count at which a restaurant's own weekday profile gets 50% of the weight.
SHRINKAGE_PRIOR_ORDERS = 1000


def forecast_revenue(
    daily_df: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast `horizon_days` days from `first_day` for each restaurant with earlier orders, using only earlier revenue.

    Alongside `forecast`, `actual` is the observed revenue and `baseline` is the seasonal naive forecast:
    the revenue on the same weekday of the last training week.
    """
    start = lit(first_day)
    profiles = _build_weekday_profiles(
        daily_df.withColumn("ahead", datediff("order_date", start)), horizon_days
    )
    own_day, pooled_day = (
        F.expr(f"double({name}[ahead % 7])") for name in ("own", "pooled")
    )
    own_week, pooled_week = (
        F.expr(f"aggregate({name}, 0d, (sum, day) -> sum + day)")
        for name in ("own", "pooled")
    )
    pooled_estimate = own_week * coalesce(
        try_divide(pooled_day, pooled_week), lit(1 / 7)
    )
    own_weight = F.expr(f"orders / (orders + {SHRINKAGE_PRIOR_ORDERS})")
    sum_of_weights = (1 - F.pow(WEEKLY_DECAY, "weeks")) / (1 - WEEKLY_DECAY)
    forecast = (
        own_weight * own_day + (1 - own_weight) * pooled_estimate
    ) / sum_of_weights
    return profiles.withColumn(
        "ahead", explode(F.expr(f"sequence(0, {horizon_days - 1})"))
    ).select(
        "restaurant_id",
        date_add(start, "ahead").alias("forecast_date"),
        F.expr("coalesce(seen[ahead], 0) AS actual"),
        F.expr("coalesce(seen[ahead % 7 - 7], 0) AS baseline"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def _build_weekday_profiles(daily_df: DataFrame, horizon_days: int) -> DataFrame:
    """Sum weighted historical revenue by weekday, per restaurant (`own`) and across all restaurants (`pooled`).

    `ahead` is the offset in days from the first forecast day, which has weekday index 0. `seen` maps
    offsets to observed revenue, from a week before that day to the end of the horizon.
    """
    weeks_ago = F.expr("if(ahead < 0, (-1 - ahead) DIV 7, NULL)")
    # Decimal weights keep the sums independent of the order in which tasks finish.
    weighted = daily_df.withColumn(
        "weighted", col("revenue") * F.pow(WEEKLY_DECAY, weeks_ago).cast("decimal(7,6)")
    )
    weekday_sums = array(
        *[
            F.expr(f"sum(if(ahead < 0 AND pmod(ahead, 7) = {day}, weighted, 0))")
            for day in range(7)
        ]
    )
    observed_entries = f"collect_list((ahead, revenue)) FILTER (WHERE ahead BETWEEN -7 AND {horizon_days})"
    profiles = weighted.groupBy("restaurant_id").agg(
        weekday_sums.alias("own"),
        F.max(weeks_ago + 1).alias("weeks"),
        F.expr("sum(orders_count) FILTER (WHERE ahead < 0) AS orders"),
        F.expr(f"map_from_entries({observed_entries}) AS seen"),
    )
    return profiles.where("orders > 0").withColumn(
        "pooled", weighted.agg(weekday_sums).scalar()
    )


def compute_forecast_rmse(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the root mean squared error of the forecast, the baseline and an all-zero forecast."""
    predictions = {
        "forecast_rmse": "forecast",
        "baseline_rmse": "baseline",
        "zero_rmse": "0",
    }
    rmse_exprs = [
        F.expr(f"sqrt(avg(power(double(actual) - {expr}, 2))) AS {name}")
        for name, expr in predictions.items()
    ]
    return forecasts.agg(*rmse_exprs).first().asDict()
