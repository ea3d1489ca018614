"""Tests for running aggregates and interval merging over groups that span many partitions."""

import random
from itertools import pairwise

from pyspark.sql import Window
from pyspark.sql import functions as F

from seismolake.operators import ordered
from seismolake.operators.spells import merge_intervals
from tests.rows import table, collect_sorted_tuples


def test_running_aggregates_match_window_functions(spark, many_tasks):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id % 50 END AS team",
        "pmod(hash(id), 100) - 50 AS value",
        "nullif(pmod(hash(id, 1), 4) * id, 0) AS sparse",
    )
    result_df = ordered.with_running_aggregates(
        df,
        ["team"],
        ["id"],
        place=ordered.row_number(),
        from_end=ordered.row_number(from_end=True),
        total=ordered.running_sum(F.col("value")),
        before=ordered.max_before(F.col("sparse")),
        after=ordered.min_after(F.col("sparse")),
    )
    window = Window.partitionBy("team").orderBy("id")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.row_number().over(Window.partitionBy("team").orderBy(F.desc("id"))),
        F.sum("value").over(window),
        F.max("sparse").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("sparse").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)
    assert (
        result_df.where("team = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_float_running_sum_is_monotonic_across_partition_boundaries(spark, many_tasks):
    df = spark.range(4000).selectExpr(
        "id", "pow(10, pmod(hash(id), 2200) / 100) AS value"
    )
    result_df = ordered.with_running_aggregates(
        df, [], ["id"], total=ordered.running_sum(F.col("value"))
    )
    assert all(
        prev[1] <= curr[1]
        for prev, curr in pairwise(collect_sorted_tuples(result_df, "id", "total"))
    )


def test_merge_intervals_matches_sequential_merge(spark, many_tasks):
    rng = random.Random(3)
    starts = sorted(rng.choices(range(-1500, 1500), k=200))
    intervals = [(start, start + rng.choice([0, 0, 0, 3, 40])) for start in starts]
    expected = [intervals[0]]
    for first, last in intervals:
        if first - expected[-1][1] > 10:
            expected.append((first, last))
        expected[-1] = (expected[-1][0], max(expected[-1][1], last))
    rows = [{"cell": 1, "first": first, "last": last} for first, last in intervals]
    intervals_df = table(spark, "cell INT, first BIGINT, last BIGINT", rows)
    assert (
        collect_sorted_tuples(
            merge_intervals(intervals_df, ["cell"], F.lit(10)), "first", "last"
        )
        == expected
    )
