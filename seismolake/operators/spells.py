"""Sessionization: merge timestamps and intervals into sessions separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.times import floor_div


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    """Merge each key's ``first``..``last`` intervals that are at most ``max_gap`` apart.

    Times are integers, and ``max_gap`` may depend on the keys. The output can be merged again with
    new intervals, which is how streaming jobs extend sessions.

    Intervals that start in the same bucket of width ``max_gap`` always share a session, so they are
    pre-aggregated before the shuffle. Even a hot key's window has at most one row per bucket.
    """
    bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    bucket = floor_div(F.col("first"), F.greatest(max_gap, F.lit(1)))
    buckets = intervals.groupBy(*keys, bucket.alias("_slot")).agg(*bounds)

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_after_pause", F.col("first") - max_previous_end > max_gap)
        .withColumn("_spell", F.count_if("_after_pause").over(key_window))
        .groupBy(*keys, "_spell")
        .agg(*bounds)
        .drop("_spell")
    )
