"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    datediff,
    expr,
    lit,
    stddev_pop,
    struct,
    to_date,
)

from tillhouse.functions.money import total
from tillhouse.session import materialize, create_summary_df, run_concurrently
from tillhouse.storage.table import TableSpec

SEGMENT_MODEL = TableSpec(
    "models/segments",
    "segment int, centre array<double>, means array<double>, scales array<double>",
    key=("segment",),
)

FEATURES = [
    "ln(1 + recency_days)",
    "ln(1 + orders_count)",
    "ln(1 + greatest(double(spend), 0))",
]

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each user's recency in days, order count and spend. Recency is relative to the latest order overall."""
    users = orders.groupBy("user_id").agg(
        to_date(F.max("order_ts")).alias("last_day"),
        expr("count(1) AS orders_count"),
        total("cost").alias("spend"),
    )
    users = materialize(users)
    as_of_date = lit(users.agg(F.max("last_day")).first()[0]).cast("date")
    return users.select(
        "user_id",
        datediff(as_of_date, "last_day").alias("recency_days"),
        "orders_count",
        "spend",
    )


def train(rfm_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Fit k-means and return the centroids and feature scaling as `SEGMENT_MODEL` rows, numbered by ascending spend."""
    spark = rfm_df.sparkSession
    feature_stats = [
        array(*map(agg_fn, map(expr, FEATURES))) for agg_fn in (avg, stddev_pop)
    ]
    num_users, means, stddevs = rfm_df.agg(expr("count(1)"), *feature_stats).first()
    if not num_users:
        return create_summary_df(spark, [], SEGMENT_MODEL.schema)
    scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
    vectors = rfm_df.select(
        array_to_vector(_standardize_features(means, scales)).alias("features")
    )
    if num_users <= num_segments:
        raw_centroids = [row.features.toArray() for row in vectors.collect()]
    else:
        fit_tasks = [
            partial(
                KMeans(k=num_segments, seed=seed, maxIter=40, tol=5e-3).fit, vectors
            )
            for seed in SEEDS
        ]
        raw_centroids = min(
            run_concurrently(spark, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        ).clusterCenters()
    centroids = sorted(
        (centroid.tolist() for centroid in raw_centroids),
        key=lambda centroid: centroid[::-1],
    )
    return create_summary_df(
        spark,
        [(*segment, means, scales) for segment in enumerate(centroids)],
        SEGMENT_MODEL.schema,
    )


def assign(model: DataFrame, rfm_df: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centroid, including for users not seen in training."""
    centroids = model.collect()
    if not centroids:
        return rfm_df.withColumn("segment", lit(None).cast("int"))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    candidates = [
        struct(
            squared_distance(row.centre).alias("distance"),
            lit(row.segment).alias("segment"),
        )
        for row in centroids
    ]
    scaled_df = rfm_df.withColumn(
        "point", _standardize_features(centroids[0].means, centroids[0].scales)
    )
    return scaled_df.withColumn(
        "segment", array_min(array(*candidates))["segment"]
    ).drop("point")


def _standardize_features(means: list[float], scales: list[float]) -> Column:
    return array(
        *[
            (expr(feature) - mean) * scale
            for feature, mean, scale in zip(FEATURES, means, scales)
        ]
    )
