"""Running aggregates over ordered groups of any size.

A standard window processes an entire group in one task. This module first range-partitions the rows
evenly, so a large group spans many partitions. Each partition evaluates its own window, and only
one small partial aggregate per partition boundary is exchanged to carry the values across.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.operators.columns import join_null_safe
from seismolake.session import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over preceding or following rows. ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_row: bool = False
    looks_ahead: bool = False


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of a non-null value, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda local_sum, carry: local_sum + F.zeroifnull(carry), True
    )


def row_number(from_end: bool = False) -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))._replace(looks_ahead=from_end)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows, equivalent to ``lag`` for an increasing value."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows, equivalent to ``lead`` for an increasing value."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` per group of ``keys``, sorted ascending by ``order_by``."""
    # Range boundaries come from sampling, so checkpoint to keep them stable across multiple reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    carry_specs = {f"_carried_{name}": spec for name, spec in aggregates.items()}
    # Only a partition's first and last groups can cross a boundary: at most two rows per partition.
    key = F.struct(*keys)
    boundary_keys = partitioned.groupBy("_slice").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    boundary_rows = partitioned.join(F.broadcast(boundary_keys), "_slice").where(
        (key == F.col("_first")) | (key == F.col("_last"))
    )
    partial_aggs = boundary_rows.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in carry_specs.items())
    )
    carry_cols = {
        name: _aggregate_over_window(
            spec._replace(value=F.col(name), includes_row=False), keys, ["_slice"]
        )
        for name, spec in carry_specs.items()
    }
    n_partitions = F.count("*").over(Window.partitionBy(*keys))
    carries = partial_aggs.withColumns({**carry_cols, "_slices": n_partitions})
    carries = F.broadcast(carries.where(F.col("_slices") > 1).drop("_slices"))
    output_cols = {
        name: spec.merge(
            _aggregate_over_window(spec, [*keys, "_slice"], order_by),
            F.col(f"_carried_{name}"),
        )
        for name, spec in aggregates.items()
    }
    joined = join_null_safe(partitioned, carries, [*keys, "_slice"], "left")
    return joined.withColumns(output_cols).drop("_slice", *carry_specs)


def _aggregate_over_window(
    spec: RunningAggregate, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    direction = F.desc if spec.looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    frame = window.rowsBetween(
        Window.unboundedPreceding, 0 if spec.includes_row else -1
    )
    return spec.aggregate(spec.value).over(frame)
