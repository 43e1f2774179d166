"""Predict the probability that a newly placed order will be cancelled.

The model is a logistic regression on the order's hour, cost and size and on the historical cancellation
rates of its restaurant and user. It is stored as one table of weights and scored with a column expression.
"""

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    pmod,
    xxhash64,
)

from tillhouse.operators.lookups import lookup_join
from tillhouse.plans.orders.current import current_orders
from tillhouse.session import materialize, create_summary_df
from tillhouse.storage.table import TableSpec

CANCELLATION_MODEL = TableSpec(
    "models/cancellation",
    "part string, name string, weight double",
    key=("part", "name"),
)

ORDER_FEATURES = {
    "log_cost": "ln(1 + greatest(double(cost), 0))",
    "no_cost": "double(coalesce(cost, 0) <= 0)",
    "log_items": "ln(1 + coalesce(items, 0))",
    **{
        f"from_hour_{hour}": f"double(hour(order_ts) IN ({hour}, {hour + 1}))"
        for hour in range(0, 24, 2)
    },
}
HISTORY_FEATURES = {"restaurant_risk": "restaurant_id", "user_risk": "user_id"}
FEATURES = [*ORDER_FEATURES, *HISTORY_FEATURES]

# Smoothing prior: each restaurant's or user's history is blended with this many orders at the base rate.
PRIOR_ORDERS = 30
NUM_FOLDS = 5
SCORE_STEPS = 10_000


def build_labelled_orders(order_docs: DataFrame) -> DataFrame:
    """Return finished orders with the attributes known at order time and a `cancelled` label."""
    orders = current_orders(order_docs, "array_size(order_items.quantity) AS items")
    return orders.where(
        "order_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NOT NULL"
    ).selectExpr(
        "order_key",
        "order_ts",
        "restaurant_id",
        "user_id",
        "cost",
        "items",
        "order_status = 'CANCELLED' AS cancelled",
    )


def train(orders: DataFrame) -> DataFrame:
    """Fit the model and return its coefficients and restaurant and user risks as `CANCELLATION_MODEL` rows."""
    num_orders, num_cancelled = orders.agg(
        expr("count(1)"), count_if("cancelled")
    ).first()
    base_rate = (num_cancelled + 1) / (num_orders + 2)
    with_folds = orders.withColumn("fold", pmod(xxhash64("order_key"), NUM_FOLDS))
    train_df = with_folds.withColumns(_order_features())
    risk_dfs = []
    for feature, key in HISTORY_FEATURES.items():
        out_of_fold, risks = _target_encode(with_folds, key, feature, base_rate)
        train_df = lookup_join(train_df, out_of_fold, [key, "fold"])
        risk_dfs.append(risks)

    coefficients = {"intercept": math.log(base_rate / (1 - base_rate))}
    if 0 < num_cancelled < num_orders:
        train_df = materialize(
            train_df.selectExpr("double(cancelled) AS label", *FEATURES).fillna(0)
        )
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            train_df
        )
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(vectors)
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
        }
    weights = [("coefficient", name, weight) for name, weight in coefficients.items()]
    return reduce(
        DataFrame.unionByName,
        risk_dfs,
        create_summary_df(orders.sparkSession, weights, CANCELLATION_MODEL.schema),
    )


def score(model: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each order's cancellation `probability`. Unseen restaurants and users default to average risk."""
    coefficients = dict(
        model.where("part = 'coefficient'").select("name", "weight").collect()
    )
    features_df = orders.withColumns(_order_features())
    for feature, key in HISTORY_FEATURES.items():
        risks = model.where(col("part") == feature).selectExpr(
            f"name AS {key}", f"weight AS {feature}"
        )
        features_df = lookup_join(features_df, risks, [key])
    intercept = coefficients.pop("intercept")
    log_odds = sum(
        (col(name) * weight for name, weight in sorted(coefficients.items())),
        lit(intercept),
    )
    return features_df.fillna(0, FEATURES).select(
        *orders.columns, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and the predicted and actual cancellation rates from a fixed-size histogram."""
    bins = predictions.groupBy(
        expr(f"round(probability * {SCORE_STEPS}) / {SCORE_STEPS}")
    )
    histogram = sorted(
        bins.agg(count_if("cancelled"), count_if(~col("cancelled"))).collect()
    )
    num_cancelled = num_closed = concordant_pairs = probability_sum = 0
    for probability, bin_cancelled, bin_closed in histogram:
        concordant_pairs += bin_cancelled * (num_closed + bin_closed / 2)
        probability_sum += probability * (bin_cancelled + bin_closed)
        num_cancelled = num_cancelled + bin_cancelled
        num_closed = num_closed + bin_closed
    num_orders = num_cancelled + num_closed
    return {
        "area_under_roc": (
            concordant_pairs / (num_cancelled * num_closed)
            if num_cancelled and num_closed
            else None
        ),
        "mean_probability": probability_sum / num_orders if num_orders else None,
        "cancelled_share": num_cancelled / num_orders if num_orders else None,
    }


def _order_features() -> dict[str, Column]:
    return {name: expr(sql_expr) for name, sql_expr in ORDER_FEATURES.items()}


def _target_encode(
    df: DataFrame, key: str, feature: str, base_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Encode each key as the smoothed log ratio of its cancellation rate to the base rate, out-of-fold and overall.

    Training on the out-of-fold encoding keeps an order's own label from leaking into its features.
    """
    folds = df.where(isnotnull(key)).groupBy(key, "fold")
    folds = materialize(
        folds.agg(expr("count(1) AS orders"), count_if("cancelled").alias("cancelled"))
    )
    totals = folds.groupBy(key).agg(
        F.sum("orders").alias("all_orders"), F.sum("cancelled").alias("all_cancelled")
    )

    def compute_risk(cancelled_expr: str, orders_expr: str) -> Column:
        return log(
            (expr(cancelled_expr) / base_rate + PRIOR_ORDERS)
            / (expr(orders_expr) + PRIOR_ORDERS)
        )

    out_of_fold_risk = compute_risk("all_cancelled - cancelled", "all_orders - orders")
    overall = totals.select(
        lit(feature), key, compute_risk("all_cancelled", "all_orders")
    ).toDF("part", "name", "weight")
    return (
        folds.join(totals, key).select(key, "fold", out_of_fold_risk.alias(feature)),
        overall,
    )
