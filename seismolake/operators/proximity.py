"""Exact spatiotemporal neighbourhood aggregates that avoid enumerating pairs in dense clusters.

Each *target* has a search radius and a time window. For each *probe*, the matching targets are
counted and the best one is selected. The two sides are joined on a grid: a probe is assigned to one
cell, and a target is replicated to every cell that its radius and time window overlap.

The rows of a normal cell are shuffled once and compared in one task, producing one row per probe.
If one side is large, it is salted into slices and the other side is replicated to each slice.

A cell that is dense on both sides is sorted along a space-filling curve and split into tiles of
bounded size, and the target tiles are indexed in a bounding-box tree. Each probe tile traverses
that tree. Boxes that cannot match are pruned, and boxes that match the entire tile contribute their
precomputed aggregates. Only the remaining tiles are compared point by point; this work is
distributed across all tasks and produces one row per probe.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seismolake.functions.geo import AXES, chord_km
from seismolake.functions.times import floor_div
from seismolake.operators.events import EVENT_KEY
from seismolake.operators.ordered import row_number, with_running_aggregates
from seismolake.operators.pair_rules import SPARK_OPS, BoundingBox, PairRules
from seismolake.session import materialize, stored

_CELL_KEY = ["cell_x", "cell_y", "cell_z", "cell_t"]
_TREE_KEY = [*_CELL_KEY, "per"]
# Pads a target's radius during cell assignment, so floating-point error cannot drop a match.
_MARGIN_KM = 1e-6


@dataclass(frozen=True)
class Grid:
    """Partitioning settings, which affect performance but never the result.

    Cells of about six times the radius and twice the time window work well. A task compares up to
    about ``crowd`` probes with as many targets at a time. A cell that exceeds this on both sides is
    split into tiles of ``tile`` events, indexed by a tree with ``fan_out`` children per node.
    """

    cell_km: float
    cell_ms: int
    crowd: int = 32768
    tile: int = 4096
    fan_out: int = 256


@dataclass(frozen=True)
class Neighbourhood:
    """The match conditions and per-probe aggregates of a proximity join.

    Column expressions are evaluated on the target, and its time window is inclusive at both ends.
    Cost ties are broken by the lowest ``best``. If ``per`` is set, a probe gets one result for each
    of its values. ``compared`` lists the non-null columns that ``rules`` read besides ``time``.
    Probes are identified by the ``key`` columns; probes with the same key are aggregated together.
    """

    radius_km: Column
    from_ms: Column
    until_ms: Column
    grid: Grid
    rules: PairRules = PairRules()
    compared: Sequence[str] = ()
    best: Column | int = 0
    per: Column | int = 0
    key: Sequence[str] = tuple(EVENT_KEY)

    def summarise(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return ``matches``, ``best``, its ``cost`` and ``total`` for each probe with a match.

        Both inputs need the event key, ``x``, ``y``, ``z`` and ``time``. They are read more than
        once, so they should be materialised first.
        """
        members = self._place(probes).unionByName(
            self._file(targets), allowMissingColumns=True
        )
        count_cols = ("n_probes", "n_targets")
        threshold = self.grid.crowd
        cell_counts = members.groupBy(*_CELL_KEY).agg(
            F.count_if("is_probe").alias("n_probes"),
            F.count_if(~F.col("is_probe")).alias("n_targets"),
        )
        hot_cells = stored(cell_counts.where(F.greatest(*count_cols) > threshold))
        is_dense = F.least(*count_cols) > threshold
        max_targets_expr = F.max(F.when(is_dense, F.col("n_targets")))
        n_hot_cells, max_targets = hot_cells.agg(F.count("*"), max_targets_expr).first()
        if n_hot_cells:
            with_counts = members.join(hot_cells, _CELL_KEY, "left").fillna(
                1, list(count_cols)
            )
            partial_aggs = self._compare(
                self._slice(with_counts.where(~is_dense & (F.least(*count_cols) > 0)))
            )
        else:
            partial_aggs = self._compare(members.withColumn("slice", F.lit(0)))
        if max_targets is not None:
            tiles = self._cut_tiles(
                members.join(hot_cells.where(is_dense), _CELL_KEY, "left_semi")
            )
            partial_aggs = partial_aggs.unionByName(
                self._search_tiles(tiles, max_targets, partial_aggs.schema)
            )
        return (
            partial_aggs.groupBy("key", "per")
            .agg(
                F.sum("matches").alias("matches"),
                F.min(F.struct("cost", "best")).alias("winner"),
                F.sum("total").alias("total"),
            )
            .select("key.*", "per", "matches", "winner.*", "total")
        )

    def _point(self) -> Column:
        return F.struct(
            *AXES,
            "time",
            chord_km(self.radius_km).alias("reach"),
            self.from_ms.alias("from_ms"),
            self.until_ms.alias("until_ms"),
            *self.compared,
        ).alias("point")

    def _place(self, probes: DataFrame) -> DataFrame:
        """Assign each probe to the grid cell that contains it."""
        cell_indices = [F.floor(F.col(axis) / self.grid.cell_km) for axis in AXES]
        cell_indices.append(floor_div(F.col("time"), self.grid.cell_ms))
        return probes.select(
            *(index.alias(name) for index, name in zip(cell_indices, _CELL_KEY)),
            F.lit(True).alias("is_probe"),
            F.xxhash64(*EVENT_KEY).alias("salt"),
            F.struct(*self.key).alias("key"),
            self._point(),
        )

    def _file(self, targets: DataFrame) -> DataFrame:
        """Replicate each target to every grid cell that its radius and time window overlap."""
        target_cells = targets.select(
            F.lit(False).alias("is_probe"),
            F.xxhash64(*EVENT_KEY).alias("salt"),
            self._point(),
            F.lit(self.best).alias("best"),
            F.lit(self.per).alias("per"),
        )
        point, grid = F.col("point"), self.grid
        radius = point["reach"] + _MARGIN_KM
        cell_ranges = [
            [
                F.floor(bound / grid.cell_km)
                for bound in (point[axis] - radius, point[axis] + radius)
            ]
            for axis in AXES
        ]
        cell_ranges.append(
            [floor_div(point[bound], grid.cell_ms) for bound in ("from_ms", "until_ms")]
        )
        for name, cell_range in zip(_CELL_KEY, cell_ranges):
            target_cells = target_cells.withColumn(
                name, F.explode(F.sequence(*cell_range))
            )
        return target_cells

    def _slice(self, members: DataFrame) -> DataFrame:
        """Salt each cell's larger side into slices and replicate the smaller side to each slice."""
        n_slices = F.ceil(F.greatest("n_probes", "n_targets") / self.grid.crowd)
        is_larger_side = F.col("is_probe") == (F.col("n_probes") > F.col("n_targets"))
        salted_slice = F.array(F.pmod("salt", n_slices))
        all_slices = F.sequence(F.lit(0), n_slices - 1)
        return members.withColumn(
            "slice",
            F.explode(F.when(is_larger_side, salted_slice).otherwise(all_slices)),
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        """Aggregate matches per probe within each ``slice`` of a non-dense cell."""
        slice_key = [*_CELL_KEY, "slice"]
        # Spark sorts by a prefix of the first column, so put a hash of the full key first.
        sorted_df = (
            members.select(*slice_key, "is_probe", "key", "point", "per", "best")
            .repartition(*slice_key)
            .withColumn("hash", F.xxhash64(*slice_key))
            .sortWithinPartitions("hash", *slice_key, F.desc("is_probe"), "per", "best")
            .select(
                F.struct(*slice_key).alias("cell"),
                "is_probe",
                "key",
                "point",
                "per",
                "best",
            )
        )
        output_template = sorted_df.selectExpr(
            "key", "per", "0L AS matches", "0D AS cost", "best", "0D AS total"
        )
        sorted_df = sorted_df.select(
            [
                F.col(field.name).cast(field.dataType)
                for field in sorted_df.schema.toNullable()
            ]
        )
        return sorted_df.mapInArrow(
            self.rules.compare_cells, output_template.schema.toNullable()
        )

    def _cut_tiles(self, events: DataFrame) -> DataFrame:
        """Return one row per probe or target tile, with its ``members`` and their bounding box."""
        group_keys = [*_TREE_KEY, "is_probe"]
        ranked = with_running_aggregates(
            events.withColumn("curve", self._curve()),
            group_keys,
            ["curve", "salt"],
            rank=row_number(),
        )
        member = F.struct("best", "rank", "key", "point")
        tile_id = floor_div(F.col("rank") - 1, self.grid.tile).alias("node")
        return materialize(
            ranked.groupBy(*group_keys, tile_id).agg(
                F.sort_array(F.collect_list(member)).alias("members"),
                *self._box("point", "point", F.count("*")),
            )
        )

    def _curve(self) -> Column:
        """Build a Z-order key by interleaving the bits of the space and time coordinates."""
        n_bits = 15
        cell_sizes = {axis: self.grid.cell_km for axis in AXES} | {
            "time": self.grid.cell_ms
        }
        terms = (
            f"shiftleft(shiftright(floor(point.{name} * {2 ** (n_bits - 2) / size!r}D), {bit}) & 1, "
            f"{bit * len(cell_sizes) + dim})"
            for dim, (name, size) in enumerate(cell_sizes.items())
            for bit in range(n_bits)
        )
        return F.expr(" | ".join(terms))

    def _box(self, low_col: str, high_col: str, match_count: Column) -> list[Column]:
        fields = (*AXES, "time", "reach", "from_ms", "until_ms", *self.compared)
        return [
            F.struct(
                *(F.min(f"{low_col}.{name}").alias(name) for name in fields)
            ).alias("low"),
            F.struct(
                *(F.max(f"{high_col}.{name}").alias(name) for name in fields)
            ).alias("high"),
            match_count.alias("matches"),
            F.min("best").alias("best"),
        ]

    def _search_tiles(
        self, tiles: DataFrame, max_targets: int, schema: StructType
    ) -> DataFrame:
        """Aggregate matches per probe in dense cells, with the same schema as :meth:`_compare`."""
        probe_tile_key = [*_CELL_KEY, "probe_tile"]
        probes = tiles.where("is_probe").selectExpr(
            *_CELL_KEY,
            "node AS probe_tile",
            "members AS probes",
            "struct(low, high) AS probe_box",
        )
        targets = tiles.where("NOT is_probe").withColumnRenamed("members", "targets")
        full_matches, candidates = self._descend(
            probes.drop("probes"), targets.drop("targets"), max_targets
        )
        full_match_aggs = (
            full_matches.groupBy(*probe_tile_key, "per")
            .agg(F.sum("matches").alias("matches"), F.min("best").alias("best"))
            .join(probes.hint("merge"), probe_tile_key)
            .withColumns(
                {
                    "key": F.explode("probes.key"),
                    "cost": F.lit(0.0),
                    "total": F.lit(0.0),
                }
            )
        )
        # All tile pairs cost about the same, so round-robin repartitioning balances the tasks.
        pairwise_aggs = (
            candidates.join(probes.hint("merge"), probe_tile_key)
            .join(targets.hint("merge"), [*_TREE_KEY, "node"])
            .select("probes", "targets", "per")
            .repartition(2 * tiles.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(self.rules.compare_tiles, schema)
        )
        return pairwise_aggs.unionByName(full_match_aggs.select(pairwise_aggs.columns))

    def _descend(
        self, probes: DataFrame, targets: DataFrame, max_targets: int
    ) -> tuple[DataFrame, DataFrame]:
        """Build the bounding-box tree and traverse it for each probe tile.

        Returns the fully matching boxes and the target tiles that still need pairwise comparison.
        """
        parent = floor_div(F.col("node"), self.grid.fan_out)
        levels = [targets]
        while self.grid.tile * self.grid.fan_out ** len(levels) < max_targets:
            nodes = levels[0].groupBy(*_TREE_KEY, parent.alias("node"))
            levels.insert(
                0, materialize(nodes.agg(*self._box("low", "high", F.sum("matches"))))
            )

        probe_box = BoundingBox(F.col("probe_box.low"), F.col("probe_box.high"))
        target_box = BoundingBox(F.col("low"), F.col("high"))
        is_full_match = self.rules.are_settled(probe_box, target_box)
        full_matches = []
        frontier = probes
        join_keys = _CELL_KEY
        for boxes in levels:
            pairs = frontier.withColumnRenamed("node", "parent").join(
                boxes.withColumn("parent", parent), join_keys
            )
            pairs = materialize(
                pairs.where(self.rules.may_match(SPARK_OPS, probe_box, target_box))
            )
            full_matches.append(
                pairs.where(is_full_match).select(
                    *_TREE_KEY, "probe_tile", "matches", "best"
                )
            )
            frontier = pairs.where(~is_full_match).select(
                *probes.columns, "per", "node"
            )
            join_keys = [*_TREE_KEY, "parent"]
        return reduce(DataFrame.unionByName, full_matches), frontier.drop("probe_box")
