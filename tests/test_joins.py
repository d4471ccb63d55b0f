"""Tests for side table joins across table sizes and join key skew."""

import re

import pytest
from pyspark.sql.functions import col, count, length, spark_partition_id

from flatworth.operators.joins import BROADCAST_BYTES_SETTING, SideTable, find_hot_keys
from flatworth.session import create_local_df
from flatworth.sources.sinks import stage_table
from tests.support import assert_same_rows, final_plan


@pytest.mark.parametrize(
    ("spare_bytes", "operator"), [(0, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_broadcast_threshold_changes_join_strategy_but_not_results(
    spark, configure, spare_bytes, operator
):
    side_table = SideTable.store(
        create_local_df(
            spark, [(1, ["x" * 5000]), (2, None)], "k bigint, v array<string>"
        ),
        "k",
    )
    assert side_table.size > 5000
    configure(BROADCAST_BYTES_SETTING, side_table.size + spare_bytes)
    df = create_local_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string"
    )
    joined = side_table.attach(df, "found").selectExpr(
        "v", "found IS NOT NULL", "length(found.v[0])"
    )
    assert operator in final_plan(joined)
    assert_same_rows(
        joined,
        [("a", True, 5000), ("b", True, None), ("c", False, None), ("d", False, None)],
    )
    assert side_table.attach(df, "found", how="inner").count() == 2


@pytest.mark.parametrize("hot", ["7", "-1", "NULL"])
def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large, hot):
    df = spark.range(0, 24_000, 1, 64).selectExpr(
        f"int(if(id % 2 = 0, {hot}, id)) AS k"
    )
    assert len(find_hot_keys(df, [col("k")])) == 1
    joined = SideTable.store(
        spark.range(100).selectExpr("id AS k", "id * 2 AS v"), "k"
    ).attach(df, "found")
    partition_counts = (
        joined.groupBy(spark_partition_id()).agg(count("*"), count("found")).collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 24_000
        and max(row[1] for row in partition_counts) < 2 * 24_000 / 8
    )
    assert sum(row[2] for row in partition_counts) == 50 + 12_000 * (hot == "7")


def test_derived_join_key_is_shuffled_without_source_column(spark, as_if_large):
    df = stage_table(
        spark.range(50).selectExpr("id", "repeat('x', int(id)) AS body"), "bodies"
    )
    side_table = SideTable.store(
        spark.range(10).selectExpr("id AS k", "id * 2 AS v"), "k"
    )
    joined = side_table.attach(df, "found", on=[length("body")]).select("id", "found.v")
    assert_same_rows(joined, [(i, 2 * i if i < 10 else None) for i in range(50)])
    assert not re.search(r"(Exchange|Sort).*body", final_plan(joined))
