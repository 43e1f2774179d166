"""Test sketches against exact counts and models against held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.odd_rows import generate_edge_case_tables
from tests.samples import day, make_df, order, restaurant, write_sources
from tests.support import collect_sorted, side_by_side, run_reference_sql
from tillhouse.named_queries import named_queries
from tillhouse.plans.models import cancellation, recommendations
from tillhouse.plans.models.forecast import forecast_revenue
from tillhouse.plans.models.queries import MODEL_REPORTS
from tillhouse.plans.orders.current import daily_revenue
from tillhouse.plans.orders.sketches import estimate_cost_quantiles
from tillhouse.sources.folder import Sources
from tillhouse.storage.warehouse import Warehouse

REPORTING_QUERIES = [
    "recommend_restaurants",
    "predict_order_cancellation",
    "fill_menu_categories",
    "forecast_restaurant_revenue",
]
ESTIMATE_QUERIES = [
    *REPORTING_QUERIES,
    "segment_users",
    "approx_hot_keys",
    "approx_order_cost_quantiles",
    "approx_restaurant_users",
]
CUTOFF = datetime(2024, 3, 1)


class EstimateCase:
    """Results of all estimate queries on one source folder. Only the sample dataset has enough signal to test model quality."""

    def __init__(self, spark, folder, has_patterns):
        self.folder = folder
        self.has_patterns = has_patterns
        self._reports = {name: Warehouse.scratch(spark) for name in REPORTING_QUERIES}
        self.orders = run_reference_sql("current_orders", folder).to_pandas()
        self.closed = self.orders[self.orders.final_status == "CLOSED"]
        self._results = side_by_side(
            {name: partial(self._run, spark, name) for name in ESTIMATE_QUERIES}
        )

    def _run(self, spark, name):
        options = (
            {"warehouse_root": self._reports[name].root}
            if name in REPORTING_QUERIES
            else {}
        )
        return (
            named_queries()[name](spark, self.folder, **options).toArrow().to_pandas()
        )

    def report(self, name):
        return dict(
            collect_sorted(self._reports[name].read(MODEL_REPORTS), "figure", "value")
        )

    def __getitem__(self, name):
        return self._results[name].result()


@pytest.fixture(scope="module", params=["sample", "odd", "single"])
def case(request, spark, sample_folder, tmp_path_factory):
    if request.param == "sample":
        return EstimateCase(spark, sample_folder, has_patterns=True)
    single_row_tables = {
        "order_docs": [order("o1", day(1), "", "", "2024-03-05", cost=Decimal(5))],
        "restaurant_docs": [restaurant("r1", day(1), "Grill", p1="1")],
    }
    tables = (
        generate_edge_case_tables(seed=4)
        if request.param == "odd"
        else single_row_tables
    )
    sources = write_sources(
        spark, tmp_path_factory.mktemp("case") / "sources", **tables
    )
    return EstimateCase(spark, sources.folder, has_patterns=False)


def test_hot_keys_are_exactly_those_meeting_frequency_threshold(case):
    docs = pq.read_table(f"{case.folder}/order_docs.parquet").to_pylist()
    structs_by_kind = {
        kind: [doc[kind] for doc in docs] for kind in ("restaurant", "user")
    }
    structs_by_kind["product"] = [
        product for doc in docs for product in doc["order_items"] or []
    ]
    expected = set()
    for kind, structs in structs_by_kind.items():
        counts = Counter(
            struct["id"] for struct in structs if struct and struct["id"] is not None
        )
        total = counts.total()
        expected |= {
            (kind, key, count, total)
            for key, count in counts.items()
            if 200 * count >= total
        }
    assert set(case["approx_hot_keys"].itertuples(index=False, name=None)) == expected


def test_cost_quantiles_are_observed_values_within_rank_tolerance(case):
    costs = (
        case.closed.dropna(subset=["cost"]).groupby("restaurant_id").cost.apply(sorted)
    )
    estimates = case["approx_order_cost_quantiles"]
    assert sorted(estimates.restaurant_id) == list(costs.index)
    for row in estimates.itertuples():
        restaurant_costs = costs[row.restaurant_id]
        assert (
            row.orders_count == len(restaurant_costs) and row.p50 <= row.p90 <= row.p99
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, cost in enumerate(restaurant_costs, start=1)
                if cost == estimate
            ]
            assert (
                min(abs(rank - quantile * len(restaurant_costs)) for rank in ranks)
                <= 0.01 * len(restaurant_costs) + 1
            )


def test_cost_quantiles_preserve_decimals_beyond_double_precision(spark):
    cost = Decimal("99999999999999.99999")
    orders_df = make_df(
        spark, [("r1", cost)], "restaurant_id string, cost decimal(19,5)"
    )
    assert collect_sorted(estimate_cost_quantiles(orders_df)) == [
        ("r1", 1, cost, cost, cost)
    ]


def test_approx_distinct_users_are_within_tolerance_at_every_level(case):
    exact = run_reference_sql("exact_restaurant_users", case.folder).to_pandas()
    joined = exact.merge(case["approx_restaurant_users"], how="outer")
    assert len(joined) == len(exact)
    assert ((joined.users_estimate - joined.users).abs() <= 0.03 * joined.users).all()


def test_forecast_outperforms_seasonal_naive_and_zero_baselines(case):
    forecasts = case["forecast_restaurant_revenue"]
    daily = (
        run_reference_sql("daily_revenue", case.folder)
        .to_pandas()
        .set_index(["restaurant_id", "order_date"])
        .revenue
    )
    march = partial(date, 2024, 3)
    train_restaurants = {
        key for key, order_date in daily.index if order_date < march(18)
    }
    assert sorted(
        forecasts.drop(columns="forecast").itertuples(index=False, name=None)
    ) == [
        (
            key,
            march(18 + n),
            daily.get((key, march(18 + n)), 0),
            daily.get((key, march(11 + n % 7)), 0),
        )
        for key in sorted(train_restaurants)
        for n in range(14)
    ]
    assert forecasts.forecast.between(0, math.inf, inclusive="left").all()
    if case.has_patterns:
        actual = forecasts.actual.astype(float)
        mse_values = [
            ((actual - predicted) ** 2).mean()
            for predicted in (forecasts.forecast, forecasts.baseline.astype(float), 0)
        ]
        assert mse_values[0] < min(mse_values[1:])
        reported_metrics = case.report("forecast_restaurant_revenue").values()
        assert all(
            pytest.approx(mse**0.5) in list(reported_metrics) for mse in mse_values[:2]
        )
        assert forecasts.forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_forecast_does_not_leak_future_data(spark, sample_folder):
    daily_df = daily_revenue(Sources(spark, sample_folder).order_docs)
    full_data_forecast_df = forecast_revenue(daily_df, date(2024, 3, 18))
    train_only_forecast_df = forecast_revenue(
        daily_df.where("order_date < '2024-03-18'"), date(2024, 3, 18)
    )
    assert collect_sorted(full_data_forecast_df.drop("actual")) == collect_sorted(
        train_only_forecast_df.drop("actual")
    )


def test_cancellations_are_ranked_above_other_orders(case):
    predictions = case["predict_order_cancellation"]
    holdout = case.orders[
        case.orders.final_status.isin(["CLOSED", "CANCELLED"])
        & (case.orders.order_ts >= CUTOFF)
    ]
    labels = zip(holdout.order_key, holdout.final_status == "CANCELLED")
    assert sorted(zip(predictions.order_key, predictions.cancelled)) == sorted(labels)
    assert predictions.probability.between(0, 1).all()
    if case.has_patterns:
        cancelled, closed = (
            predictions.probability[mask].to_numpy()
            for mask in (predictions.cancelled, ~predictions.cancelled)
        )
        assert (cancelled[:, None] > closed).mean() >= 0.62
        assert predictions.probability.mean() == pytest.approx(
            predictions.cancelled.mean(), abs=0.03
        )
        auc = (
            (cancelled[:, None] > closed).mean() + (cancelled[:, None] >= closed).mean()
        ) / 2
        assert case.report("predict_order_cancellation")[
            "area_under_roc"
        ] == pytest.approx(auc, abs=0.005)


def test_reported_auc_gives_ties_half_weight(spark):
    rows = [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1)]
    predictions_df = make_df(spark, rows, "cancelled boolean, probability double")
    expected_metrics = {
        "area_under_roc": 0.875,
        "mean_probability": 0.45,
        "cancelled_share": 0.5,
    }
    assert cancellation.quality(predictions_df) == pytest.approx(expected_metrics)


def test_segments_have_low_within_cluster_variance(case):
    users = case["segment_users"].set_index("user_id").sort_index()
    orders_by_user = case.closed.dropna(subset=["user_id", "order_ts"]).groupby(
        "user_id"
    )
    last_order_date = orders_by_user.order_ts.max().dt.normalize()
    assert (
        users.recency_days.to_dict()
        == (last_order_date.max() - last_order_date).dt.days.to_dict()
    )
    assert users.orders_count.to_dict() == orders_by_user.size().to_dict()
    assert users.spend.to_dict() == orders_by_user.cost.sum().to_dict()
    assert users.segment.between(0, 3).all()
    if case.has_patterns:
        features = np.log1p(
            users[["recency_days", "orders_count", "spend"]].to_numpy(float).clip(0)
        )
        features = (features - features.mean(0)) / features.std(0)
        centroids = np.array(
            [features[users.segment == segment].mean(0) for segment in range(4)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
        assert (
            squared_distances[range(len(features)), users.segment].sum()
            <= 0.4 * (features**2).sum()
        )
        assert (squared_distances.argmin(1) == users.segment).mean() >= 0.98


def test_recommendations_exclude_visited_restaurants_and_outperform_popularity_baseline(
    case,
):
    train_visits = defaultdict(set)
    holdout_visits = defaultdict(set)
    for row in case.closed.dropna(
        subset=["restaurant_id", "user_id", "order_ts"]
    ).itertuples():
        (train_visits if row.order_ts < CUTOFF else holdout_visits)[row.user_id].add(
            row.restaurant_id
        )
    customer_counts = Counter(key for keys in train_visits.values() for key in keys)
    popularity_ranking = sorted(
        customer_counts, key=lambda key: (-customer_counts[key], key)
    )
    recommended = case["recommend_restaurants"].sort_values("place")
    assert set(recommended.user_id) <= set(train_visits)
    hits = baseline_hits = 0
    for user_id, visited in train_visits.items():
        user_recs = recommended[recommended.user_id == user_id]
        unvisited = [key for key in popularity_ranking if key not in visited]
        assert (
            list(user_recs.place) == [1, 2, 3, 4, 5][: len(unvisited)]
            and user_recs.score.is_monotonic_decreasing
        )
        assert user_recs.restaurant_id.is_unique and set(
            user_recs.restaurant_id
        ) <= set(unvisited)
        hits += not holdout_visits[user_id].isdisjoint(user_recs.restaurant_id)
        baseline_hits += not holdout_visits[user_id].isdisjoint(unvisited[:5])
    assert hits > baseline_hits or not case.has_patterns
    assert case.report("recommend_restaurants") == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_long_tail_visits_outweigh_top_restaurants_in_user_clustering(spark):
    long_tail_visits = [
        (f"u{user}", f"small{index}", 1 + (index == 0))
        for user in range(3)
        for index in range(30)
    ]
    top_restaurant_visits = [
        (f"fan{index}{user}", f"big{index}", 1)
        for user in range(3)
        for index in range(5)
    ]
    target_user_visits = [("me", f"big{index}", 3) for index in range(5)] + [
        ("me", f"small{index}", 1) for index in range(20)
    ]
    visits_df = make_df(
        spark,
        long_tail_visits + top_restaurant_visits + target_user_visits,
        "user_id string, restaurant_id string, orders bigint",
    )
    clusters = dict(collect_sorted(recommendations.cluster_users(visits_df)))
    assert clusters["me"] == clusters["u0"] != clusters["fan00"]


def test_candidate_ranks_for_skewed_user_are_spread_across_partitions(spark):
    visits_df = spark.range(100_000).selectExpr(
        "'busy' AS user_id", "string(id) AS restaurant_id"
    )
    candidate_ranks_df = recommendations.get_candidate_ranks(
        visits_df, spark.sql("SELECT 'busy' AS user_id, 0 AS taste"), 5
    )
    partition_sizes = [
        size
        for (size,) in collect_sorted(
            candidate_ranks_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 100_005 > 4 * max(partition_sizes)


def test_categories_are_predicted_from_product_names_only(case):
    items = case["fill_menu_categories"]
    named_items = (
        run_reference_sql("current_menu_items", case.folder)
        .to_pandas()
        .dropna(subset=["product_name"])
    )
    assert len(items) == len(named_items) == len(items.merge(named_items))
    assert (items.role == "unlabelled").equals(items.category.isna())
    assert (items.role == "test").equals(
        items.category.notna() & (items.position % 5 == 4)
    )
    assert set(items.predicted_category) <= (
        set(items.category[items.role == "train"]) or {None}
    )
    assert (
        items.groupby(items.product_name.str.strip(" ").str.lower())
        .predicted_category.nunique()
        .max()
        <= 1
    )
    if case.has_patterns:
        accuracy = (items.category == items.predicted_category)[
            items.role == "test"
        ].mean()
        assert accuracy >= 0.85
        assert case.report("fill_menu_categories") == {
            "accuracy": pytest.approx(accuracy)
        }
