"""Tests that query plans and partitioning keep jobs parallel on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import get_query_plan, collect_sorted
from tillhouse.operators.lookups import join_in_tiles, lookup_join
from tillhouse.operators.merge import assign_ids
from tillhouse.operators.paging import find_page_boundary
from tillhouse.operators.sequences import Sequences, sum_before
from tillhouse.plans.dimensional.payments import first_lines, extract_payment_lines
from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.plans.orders.current import daily_revenue
from tillhouse.plans.settlement.mart import compute_daily_settlement
from tillhouse.session import get_shared_folder
from tillhouse.sources.feeds import CursorFeed
from tillhouse.sources.folder import Sources
from tillhouse.storage.table import TableSpec

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def cluster_like(configure):
    """Simulate cluster scale by disabling automatic broadcast joins and sizing tasks to a few thousand rows."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.tillhouse.rowsPerKey": "5000",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id AS n", "if(id % 3 = 0, -1, id % 1000) AS key"
    )


def largest_task_share(df):
    partition_ids = df.select(spark_partition_id(), "*").toArrow().column(0).to_pandas()
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_join_splits_hot_key_with_aggregated_dimension(skewed):
    dimension_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(dimension_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, dimension_df, ["key"])) < 0.1


def test_running_sum_splits_hot_key(skewed):
    running_sum_df = (
        Sequences.of(skewed, ["key"], ["n"]).scan(before=sum_before(lit(1))).rows
    )
    assert largest_task_share(running_sum_df) < 0.15
    assert running_sum_df.where("key = -1 AND coalesce(before, 0) <> n / 3").isEmpty()


def test_large_page_boundary_avoids_single_task_merge(skewed, configure):
    configure({"spark.tillhouse.valuesToMerge": "5000"})
    boundary_df = find_page_boundary(skewed, "n", 45_000)
    assert "TakeOrdered" not in get_query_plan(boundary_df) and collect_sorted(
        boundary_df
    ) == [(44_999,)]


def test_tiled_join_splits_key_skewed_on_both_sides(spark):
    left_df, right_df = (
        spark.range(2000).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    partition_sizes = collect_sorted(
        join_in_tiles(left_df, right_df, ["key"]).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert (
        sum(size for (size,) in partition_sizes) == 2000**2 > 4 * partition_sizes[-1][0]
    )


def test_ids_increase_monotonically_across_partitions(skewed):
    with_ids_df = assign_ids(skewed, ["key", "n"], last_id=100)
    assert largest_task_share(with_ids_df) < 0.1
    ids = [row[-1] for row in collect_sorted(with_ids_df, "key", "n", "id")]
    assert ids[0] > 100 and ids == sorted(set(ids))


def test_large_table_is_filtered_to_batch_keys_before_shuffle(
    skewed, warehouse, configure
):
    configure({"spark.tillhouse.rowsToShuffle": "1000"})
    table = warehouse.table(TableSpec("numbers", "n bigint, key bigint", key=("n",)))
    table.append(skewed)
    table.upsert(skewed.where("n % 2 = 0").withColumn("key", lit(0)))
    batch_df = skewed.where("n IN (7, 10)")
    assert collect_sorted(table.read_for(batch_df, ["n"])) == [(7, 7), (10, 0)]
    shuffle_subplans = get_query_plan(table.read_for(batch_df, ["n"])).split(
        "Exchange hashpartitioning"
    )[1:]
    assert all(
        plan.index("BroadcastHashJoin") < plan.index("FileScan")
        for plan in shuffle_subplans
    )

    configure({"spark.tillhouse.broadcastBytes": "10"})
    plan = get_query_plan(table.read_for(batch_df, ["n"]))
    assert "Broadcast" not in plan and "GreaterThanOrEqual(n,7)" in plan


def test_both_increment_bounds_are_pushed_down_to_scan(spark, sample_folder):
    increment = CursorFeed(
        "outbox", Sources(spark, sample_folder).outbox, start=5, page_size=10
    ).after({})
    pushed_filters = get_query_plan(increment.rows).partition("PushedFilters")[2]
    assert (
        "GreaterThan(id,5)" in pushed_filters
        and "LessThanOrEqual(id," in pushed_filters
    )


def test_reports_prune_columns_and_deduplicate_before_shuffle(spark, sample_folder):
    plan = get_query_plan(daily_revenue(Sources(spark, sample_folder).order_docs))
    assert "row_number(), 1, Partial" in plan
    assert not any(
        column in plan.partition("ReadSchema")[2]
        for column in ("note", "statuses", "order_items", "user")
    )


def test_payload_is_parsed_once_in_jvm(spark, sample_folder):
    plan = get_query_plan(
        first_lines(extract_payment_lines(Sources(spark, sample_folder).outbox))
    )
    assert (
        sum("parseJson" in line for line in plan.splitlines()) == 1
        and "Python" not in plan
    )


def test_settlement_avoids_broadcast_cross_join_and_single_partition(
    spark, sample_folder
):
    star = DerivedStar(Sources(spark, sample_folder))
    plan = get_query_plan(compute_daily_settlement(star.sales, star.restaurants))
    assert not any(
        operator in plan
        for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
