"""Probe-target match predicates that work on both Spark columns and NumPy arrays.

A *point* maps ``x``, ``y``, ``z``, ``time``, ``reach``, ``from_ms``, ``until_ms`` and any other
compared columns to their values. A *bounding box* is two points holding each column's min and max.
"""

import math
from collections.abc import Callable, Iterator
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from seismolake.functions.geo import AXES

# Spark equivalents of the NumPy functions that rules may call.
SPARK_OPS = SimpleNamespace(abs=F.abs, log1p=F.log1p, maximum=F.greatest)

# Called with ``numpy`` or ``SPARK_OPS``, a probe point and a target point.
Rule = Callable[[Any, Any, Any], Any]

_REQUIRED_POINT_FIELDS = (*AXES, "time", "reach", "from_ms", "until_ms")
_PAIRS_PER_STEP = 2**16
_MIN_PAIRS_FOR_PRUNING = 2**15


class BoundingBox(NamedTuple):
    low: Any
    high: Any


class PairRules(NamedTuple):
    """An optional filter and metrics for pairs that are close in space and time.

    ``where`` compares one column across both sides. ``cost`` selects a probe's best target, and
    ``weight`` is summed over its matching targets. If neither is set, ``where`` must be an
    inequality, so that it holds for two entire bounding boxes whenever it holds at their corners.
    The only probe field ``cost`` may read is ``time``, and the cost order of any two targets may
    change at most once as that time increases.
    """

    where: Rule | None = None
    cost: Rule | None = None
    weight: Rule | None = None

    def may_match(self, ops, probes: BoundingBox, targets: BoundingBox):
        """Test whether two bounding boxes may contain a matching pair, with no false negatives."""
        gaps = (
            ops.maximum(
                probes.low[axis] - targets.high[axis],
                targets.low[axis] - probes.high[axis],
            )
            for axis in AXES
        )
        in_range = (
            (probes.high["time"] >= targets.low["from_ms"])
            & (probes.low["time"] <= targets.high["until_ms"])
            & _within_radius((ops.maximum(gap, gap * 0) for gap in gaps), targets.high)
        )
        if not self.where:
            return in_range
        low_passes, high_passes = self._corners(ops, probes, targets)
        return in_range & (low_passes | high_passes)

    def are_settled(self, probes: BoundingBox, targets: BoundingBox) -> Column:
        """Test whether all pairs match and no per-pair cost or weight needs to be computed."""
        if self.cost or self.weight:
            return F.lit(False)
        in_range = _all_within_period(probes, targets) & _all_within_radius(
            SPARK_OPS, probes, targets
        )
        if not self.where:
            return in_range
        low_passes, high_passes = self._corners(SPARK_OPS, probes, targets)
        return in_range & low_passes & high_passes

    def compare_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-probe match aggregates for each row's ``probes`` and ``targets`` lists."""
        for batch in batches:
            for probes, targets, per in zip(
                batch["probes"], batch["targets"], batch["per"]
            ):
                yield self._compare(probes.values, targets.values, per)

    def compare_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield match aggregates for each probe against the targets in its ``cell``.

        Rows must be sorted by cell, with probes first and then targets by ``per`` and ``best``.
        """
        for batch in _rebatch_by_cell(batches):
            is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
            is_cell_start = _changes(batch["cell"])
            starts = np.flatnonzero(
                is_cell_start | _changes(batch["is_probe"]) | _changes(batch["per"])
            )
            sizes = np.diff(starts, append=len(batch))
            first_in_cell = np.flatnonzero(is_cell_start[starts])[
                is_cell_start[starts].cumsum() - 1
            ]
            has_pairs = is_probe[starts[first_in_cell]] & ~is_probe[starts]
            groups = np.column_stack(
                [starts[first_in_cell], sizes[first_in_cell], starts, sizes]
            )[has_pairs]
            pair_counts = groups[:, 1] * groups[:, 3]
            rows = batch.to_struct_array()
            is_small = pair_counts <= _MIN_PAIRS_FOR_PRUNING
            for probe_start, n_probes, target_start, n_targets in groups[
                ~is_small
            ].tolist():
                sides = rows.slice(probe_start, n_probes), rows.slice(
                    target_start, n_targets
                )
                yield self._compare(*sides, batch["per"][target_start])
            if is_small.any():
                points, _ = _to_numpy(batch["point"], batch["point"][:0])
                splits = (
                    np.flatnonzero(
                        np.diff(pair_counts[is_small].cumsum() // _PAIRS_PER_STEP)
                    )
                    + 1
                )
                for chunk in np.split(groups[is_small], splits):
                    yield self._compare_small(batch, points, chunk)

    def _compare_small(
        self, batch: pa.RecordBatch, points: dict, groups: np.ndarray
    ) -> pa.RecordBatch:
        """Compare all pairs within many small groups in one vectorised pass.

        Each row of ``groups`` holds the probe start, probe count, target start and target count.
        """
        probe_idx = _concat_ranges(groups[:, 0], groups[:, 1])
        target_starts, target_counts = np.repeat(groups[:, 2:], groups[:, 1], axis=0).T
        target_idx = _concat_ranges(target_starts, target_counts)
        offsets = (
            points[axis][probe_idx].repeat(target_counts) - points[axis][target_idx]
            for axis in AXES
        )
        candidates = np.flatnonzero(
            _within_radius(offsets, {"reach": points["reach"][target_idx]})
        )
        probe_of_pair, target_idx = (
            np.arange(len(probe_idx)).repeat(target_counts)[candidates],
            target_idx[candidates],
        )
        pair_points = [
            _select_points(points, indices)
            for indices in (probe_idx[probe_of_pair], target_idx)
        ]
        is_match = self._match_but_for_place(np, *pair_points)
        probe_of_pair, target_idx = probe_of_pair[is_match], target_idx[is_match]
        with np.errstate(all="ignore"):
            costs, weights = (
                (
                    rule(np, *pair_points)[is_match].astype(float)
                    if rule
                    else np.zeros(len(probe_of_pair))
                )
                for rule in (self.cost, self.weight)
            )
        starts = np.flatnonzero(np.diff(probe_of_pair, prepend=-1))
        best_idx = np.lexsort((costs, probe_of_pair))[starts] if self.cost else starts
        columns = {
            "key": batch["key"].take(probe_idx[probe_of_pair[starts]]),
            "per": batch["per"].take(target_idx[best_idx]),
            "matches": np.diff(starts, append=len(probe_of_pair)),
            "cost": costs[best_idx],
            "best": batch["best"].take(target_idx[best_idx]),
            "total": np.add.reduceat(weights, starts),
        }
        return pa.record_batch(columns)

    def _compare(
        self, probes: pa.StructArray, targets: pa.StructArray, per: pa.Scalar
    ) -> pa.RecordBatch:
        """Aggregate matches per probe, using bounding boxes to prune candidate targets.

        Probes are bisected until few enough pairs remain to compare directly. A target that matches
        an entire box is counted for all its probes at once, and remains a candidate only if it
        could be the best match or weights are needed. Targets must be sorted by ``best``, so the
        first one with the lowest cost is the best match.
        """
        probe_points, target_points = _to_numpy(
            probes.field("point"), targets.field("point")
        )
        match_counts, best_idx = np.zeros((2, len(probes)), np.int64)
        best_cost, total_weight = np.zeros((2, len(probes)))
        scratch = np.empty(2 * max(_PAIRS_PER_STEP, len(targets)))
        stack = [(np.arange(len(probes)), np.arange(len(targets)))]
        while stack:
            probe_idx, target_idx = stack.pop()
            probe = {
                name: values[probe_idx, None] for name, values in probe_points.items()
            }
            target = {
                name: values[target_idx] for name, values in target_points.items()
            }
            box = BoundingBox(
                *(
                    {name: agg(probe[name]) for name in probe}
                    for agg in (np.min, np.max)
                )
            )
            is_candidate = self.may_match(np, box, BoundingBox(target, target))
            coverage = self._covers(box, target)
            if not self.weight:
                is_dominated = self._outdone(
                    box, target, np.all(list(coverage.values()), axis=0)
                )
                match_counts[probe_idx] += np.count_nonzero(is_dominated)
                is_candidate &= ~is_dominated
            target_idx = target_idx[is_candidate]
            if not target_idx.size:
                continue
            if (
                len(probe_idx) > 1
                and len(probe_idx) * len(target_idx) > _PAIRS_PER_STEP
            ):
                split_col = min(
                    coverage, key=lambda name: coverage[name][is_candidate].sum()
                )
                stack += [
                    (half, target_idx)
                    for half in _bisect_members(probe_idx, probe[split_col].ravel())
                ]
                continue
            target = {name: values[is_candidate] for name, values in target.items()}
            is_match = self._match_but_for_place(np, probe, target)
            is_match &= _within_radius_in_place(probe, target, scratch)
            match_counts[probe_idx] += is_match.sum(axis=1)
            best_idx[probe_idx] = target_idx[is_match.argmax(axis=1)]
            if self.cost:
                costs = np.where(is_match, self.cost(np, probe, target), np.inf)
                best_cost[probe_idx], best_idx[probe_idx] = (
                    costs.min(axis=1),
                    target_idx[costs.argmin(axis=1)],
                )
            if self.weight:
                with np.errstate(all="ignore"):
                    total_weight[probe_idx] = np.sum(
                        self.weight(np, probe, target), axis=1, where=is_match
                    )
        columns = {
            "key": probes.field("key"),
            "per": pa.repeat(per, len(probes)),
            "matches": match_counts,
            "cost": best_cost,
            "best": targets.field("best").take(best_idx),
            "total": total_weight,
        }
        return pa.record_batch(columns).filter(match_counts > 0)

    def _covers(self, box: BoundingBox, target: dict) -> dict[str, np.ndarray]:
        """Map each predicate's column to a mask of the targets that pass it for the entire box."""
        target_boxes = BoundingBox(target, target)
        widest_axis = max(AXES, key=lambda axis: box.high[axis] - box.low[axis])
        coverage = {
            "time": _all_within_period(box, target_boxes),
            widest_axis: _all_within_radius(np, box, target_boxes),
        }
        if self.where:
            corners_pass = np.logical_and(*self._corners(np, box, target_boxes))
            for name in target.keys() - _REQUIRED_POINT_FIELDS or ["time"]:
                is_outside = (target[name] <= box.low[name]) | (
                    target[name] >= box.high[name]
                )
                coverage[name] = coverage.get(name, True) & is_outside & corners_pass
        return coverage

    def _outdone(
        self, box: BoundingBox, target: dict, covers_box: np.ndarray
    ) -> np.ndarray:
        """Flag covering targets that another covering target dominates for all probes in a box."""
        indices = np.arange(len(covers_box))
        is_dominated = np.zeros_like(covers_box)
        if not self.cost:
            return covers_box & (indices > covers_box.argmax())
        costs = np.array([self.cost(np, corner, target) for corner in box])
        for best_idx in np.where(covers_box, costs, np.inf).argmin(axis=1):
            best_costs = costs[:, best_idx, None]
            is_dominated |= np.where(
                indices > best_idx, costs >= best_costs, costs > best_costs
            ).all(axis=0)
        return covers_box & is_dominated

    def _match_but_for_place(self, ops, probe, target):
        in_period = (probe["time"] >= target["from_ms"]) & (
            probe["time"] <= target["until_ms"]
        )
        return in_period & self.where(ops, probe, target) if self.where else in_period

    def _corners(self, ops, probes: BoundingBox, targets: BoundingBox) -> tuple:
        return self.where(ops, probes.low, targets.high), self.where(
            ops, probes.high, targets.low
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no cell is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        if last_cell_start := np.flatnonzero(_changes(batch["cell"]))[-1]:
            yield pa.concat_batches([*buffer, batch[:last_cell_start]])
            buffer = []
        buffer.append(batch[last_cell_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _changes(values: pa.Array) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, using null-safe equality."""
    if pa.types.is_struct(values.type):
        return np.any([_changes(field) for field in values.flatten()], axis=0)
    is_null = values.is_null()
    differs = pc.coalesce(
        *(pc.not_equal(array[1:], array[:-1]) for array in (values, is_null))
    )
    return np.append(True, differs.to_numpy(zero_copy_only=False))


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(
        starts + counts - counts.cumsum(), counts
    )


def _select_points(points: dict, indices: np.ndarray) -> dict:
    return {name: values[indices] for name, values in points.items()}


def _bisect_members(members: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Split ``members`` near the median value, keeping ties together unless all values tie."""
    order = values.argsort()
    splits = np.flatnonzero(np.diff(values[order])) + 1
    middle = len(members) // 2
    return np.split(
        members[order],
        [splits[np.abs(splits - middle).argmin()] if splits.size else middle],
    )


def _all_within_period(probes: BoundingBox, targets: BoundingBox):
    return (probes.low["time"] >= targets.high["from_ms"]) & (
        probes.high["time"] <= targets.low["until_ms"]
    )


def _all_within_radius(ops, probes: BoundingBox, targets: BoundingBox):
    max_offsets = (
        ops.maximum(
            probes.high[axis] - targets.low[axis], targets.high[axis] - probes.low[axis]
        )
        for axis in AXES
    )
    return _within_radius(max_offsets, targets.low)


def _within_radius(offsets, target):
    x, y, z = offsets
    return x * x + y * y + z * z <= target["reach"] * target["reach"]


def _within_radius_in_place(
    probe: dict, target: dict, scratch: np.ndarray
) -> np.ndarray:
    """Evaluate :func:`_within_radius` for a matrix of pairs, reusing the ``scratch`` buffer.

    Allocating temporary arrays would triple the cost.
    """
    shape = (2, len(probe["time"]), len(target["time"]))
    squared_distance, offset = scratch[: math.prod(shape)].reshape(shape)
    squared_distance.fill(0)
    for axis in AXES:
        np.subtract(probe[axis], target[axis], out=offset)
        squared_distance += np.square(offset, out=offset)
    return squared_distance <= np.square(target["reach"])


def _to_numpy(probes: pa.StructArray, targets: pa.StructArray) -> tuple[dict, dict]:
    """Convert both sides' points to NumPy, encoding strings as order-preserving dense ranks."""
    combined = pa.concat_arrays([probes, targets])
    columns = {
        field.name: (
            pc.rank(values, tiebreaker="dense") if _is_text(field.type) else values
        )
        for field, values in zip(combined.type, combined.flatten())
    }
    return tuple(
        {name: values.to_numpy()[side] for name, values in columns.items()}
        for side in (slice(len(probes)), slice(len(probes), None))
    )


def _is_text(data_type: pa.DataType) -> bool:
    return pa.types.is_string(data_type) or pa.types.is_large_string(data_type)
