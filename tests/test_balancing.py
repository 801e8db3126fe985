"""Tests that joins and rankings stay correct and balanced across tasks under data skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from leafmill.operators.ranking import preview, sample_rows, slice_rows, top_k
from leafmill.runtime.balancing import lookup_join, spread
from tests.comparing import get_physical_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return 8,000 rows in which half share one hot key and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 != 1, col("id") % 300)
    return spark.range(8000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, frame, as_if_large, how):
    lookup_df = frame(
        "key long, name string", [(0, "hot"), (0, "twice"), (7, "cold"), (None, "none")]
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted(lookup_join(skewed, lookup_df, "key", how)) == collect_sorted(
        expected_df
    )


def test_hot_key_is_split_across_partitions(spark, skewed, as_if_large, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    totals_df = skewed.groupBy("key").agg(count("*").alias("total"))

    def get_max_partition_rows(joined_df):
        return (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_partition_rows(skewed.join(totals_df, "key")) > 4000
    assert get_max_partition_rows(lookup_join(skewed, totals_df, "key")) < 3000


def test_only_small_inputs_are_repartitioned_or_broadcast(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    assert "Exchange" in get_physical_plan(spread(small_df))
    assert "Exchange" not in get_physical_plan(spread(large_df))
    assert "Exchange" not in get_physical_plan(
        spread(small_df.mapInArrow(lambda batches: batches, "id long"))
    )
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(large_df, small_df, "id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(large_df, spark.range(10**9), "id")
    )


def test_top_k_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(
        top_k(skewed.withColumn("value", F.hash("key")), ["key"], ["value"], 3)
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_top_k_above_window_group_limit_threshold(spark):
    df = spark.range(9000, numPartitions=3).withColumn("group", col("id") % 2)
    top_df = top_k(df, ["group"], [desc("id")], 1200)
    assert collect_sorted(top_df, "id", "rank") == [
        (n, (8999 - n) // 2 + 1) for n in range(6600, 9000)
    ]


def test_slice_rows_and_preview_return_indexed_rows(spark):
    df = spark.range(100, numPartitions=4)
    assert collect_sorted(slice_rows(df, ["id"], 41, 60)) == [
        (n, n) for n in range(41, 60)
    ]
    assert collect_sorted(preview(df, [desc("id")], 2)) == [(0, 99), (1, 98)]


def test_keyed_sample_is_independent_of_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return collect_sorted(
            sample_rows(spark.range(0, 50_000, 1, num_partitions), 0.02, seed, ["id"])
        )

    assert collect_sample(1, 80) == collect_sample(7, 80) != collect_sample(7, 81)
    assert len(collect_sample(1, 80)) == pytest.approx(1000, abs=150)
    assert sample_rows(spark.range(50_000), 0.02, 80).count() == pytest.approx(
        1000, abs=150
    )
