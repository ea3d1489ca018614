"""Forecast next-day event counts per grid cell with a self-exciting (Hawkes) model.

The expected count per cell and hour is a weighted sum of *terms*:

- Background terms: the long-term activity share of the cell, that of its neighbours, and a uniform
  global share. Each is scaled by the recent number of active cells per hour to track changes in
  the feed's coverage.
- Trigger terms: earlier events in the cell and its eight neighbours, grouped by lag band. Each
  event is weighted by its productivity, which grows exponentially with magnitude as in the ETAS
  model (Ogata, 1988).

The weights form a nonparametric decay kernel and are fitted by expectation-maximisation (Marsan and
Lengliné, 2008). Several candidate productivity exponents are fitted at once, and the one with the
highest likelihood is selected. Events are pre-aggregated by cell and hour, and empty hours need no
row, so the cost is bounded by the grid and no pairwise event join is needed. Events triggered in
the same hour as their parent are part of that hour's count and are absorbed by its terms.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seismolake.functions.geo import has_valid_coordinates
from seismolake.functions.records import has_magnitude
from seismolake.functions.times import HOUR_MS, floor_div
from seismolake.operators.events import get_current_events
from seismolake.session import materialize, stored

DAY_HOURS = 24
# Lag bands in hours, as half-open [start, stop) intervals. The last band is effectively
# unbounded.
DELAY_BANDS = tuple(pairwise((1, 2, 4, 8, 16, 32, 64, 169, 10**9)))
# Candidate exponents. An event's productivity is proportional to 10 ** (exponent * magnitude).
PRODUCTIVITY_EXPONENTS = (0.4, 0.6, 0.8, 1.0, 1.2)
# The baseline forecast is a cell's daily mean over this many days.
BASELINE_RATE_DAYS = 7

_CELL_KEY = ["cell_x", "cell_y"]
_GLOBE_CELLS = 360 * 180
_TRIGGER_TERMS = {
    f"{source}_from_{start}h": (source, start, stop)
    for source in ("own", "adjacent")
    for start, stop in DELAY_BANDS
}
_BACKGROUND_TERMS = ("usual_here", "usual_nearby", "anywhere")
TERMS = (*_BACKGROUND_TERMS, *_TRIGGER_TERMS)
# Shape of one cell-hour's values: a row per candidate with the event count, productivity and terms.
_HOUR_SHAPE = (len(PRODUCTIVITY_EXPONENTS), 2 + len(TERMS))
_HOURS_PER_STEP = 2**14
# Offset in hours between cells on a shared timeline. It exceeds any timestamp plus lag.
_CELL_SPACING = 2**43


class HistoryWindow(NamedTuple):
    """Counts, cell shares and activity levels for the hours in [``start``, ``origin``)."""

    counts: DataFrame
    shares: DataFrame
    levels: DataFrame
    start: int
    origin: int


def compute_hourly_counts(records: DataFrame) -> DataFrame:
    """Aggregate and materialize ``events`` and ``productivity`` by one-degree cell and hour.

    ``productivity`` has one value per candidate exponent. Events dated before 1970 or after the
    poll that reported them are excluded.
    """
    sums = (
        F.sum(F.pow(10.0, F.col("mag") * exponent))
        for exponent in PRODUCTIVITY_EXPONENTS
    )
    events = get_current_events(
        records, "time", "generated", "mag", "lon", "lat"
    ).where(
        has_valid_coordinates()
        & has_magnitude()
        & F.col("time").between(0, F.col("generated"))
    )
    return materialize(
        events.groupBy(
            _wrap_longitude(F.floor("lon")).alias("cell_x"),
            F.least(F.floor("lat"), F.lit(89)).cast("int").alias("cell_y"),
            floor_div(F.col("time"), HOUR_MS).alias("hour"),
        ).agg(
            F.count("*").alias("events"),
            F.array(*sums).alias("productivity"),
        )
    )


def build_history_window(counts: DataFrame, held_out_hours: int = 0) -> HistoryWindow:
    """Build the history through the latest event's hour, excluding the last ``held_out_hours``."""
    start, last = counts.agg(
        F.zeroifnull(F.min("hour")), F.zeroifnull(F.max("hour"))
    ).first()
    origin = max(last + 1 - held_out_hours, start)
    train_df = counts.where(F.col("hour") < origin)
    levels = materialize(_compute_activity_levels(train_df, start, origin))
    return HistoryWindow(
        train_df, materialize(_compute_cell_shares(train_df)), levels, start, origin
    )


def fit(
    history: HistoryWindow, max_steps: int = 300, tolerance: float = 2e-3
) -> DataFrame:
    """Return each ``term``'s fitted ``weight`` and attributed ``events``, and the best ``exponent``.

    Each EM step attributes the observed counts to the terms in proportion to their contribution to
    the expected count, then rescales each weight to match its term's attributed count. The fit
    converges when a step changes the attribution by at most a ``tolerance`` fraction of the events.
    A term's ``productivity`` is the total productivity of the events attributed to it.
    """
    design = stored(_build_design_matrix(history))
    exposure = _compute_exposure(history)
    attributed = np.ones_like(exposure)
    for _ in range(max_steps):
        weights = _safe_divide(attributed, exposure)
        sums, productivity_sums = np.hsplit(
            _compute_expectation_sums(design, weights), [1 + len(TERMS)]
        )
        best_idx = np.argmax(sums[:, 0] - (weights * exposure).sum(axis=1))
        previous = attributed
        attributed = weights * sums[:, 1:]
        if np.all(
            np.abs(attributed - previous).sum(axis=1)
            <= tolerance * attributed.sum(axis=1)
        ):
            break
    else:
        raise RuntimeError(
            f"The forecast model has not converged after {max_steps} steps"
        )
    model = {
        "term": TERMS,
        "weight": _safe_divide(attributed, exposure)[best_idx],
        "events": attributed[best_idx],
        "productivity": (weights * productivity_sums)[best_idx],
        "exponent": [PRODUCTIVITY_EXPONENTS[best_idx]] * len(TERMS),
    }
    return design.sparkSession.createDataFrame(pa.table(model))


def forecast(
    history: HistoryWindow, model: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Forecast background and triggered event counts for the 24 hours starting at the origin.

    Returns one row per cell that has been active, neighbours an active cell, or is in ``cells``.
    ``secondary_events`` is the expected same-day offspring of the background and triggered events,
    and ``expected_events`` is the sum of all three.
    """
    terms = model.collect()
    weights = {row.term: row.weight for row in terms}
    exposures = _trigger_exposure_columns(history.origin, history.origin + DAY_HOURS)
    trigger_rate = sum(exposure * weights[term] for term, exposure in exposures.items())
    productivity = F.col("productivity")[
        PRODUCTIVITY_EXPONENTS.index(terms[0].exponent)
    ]
    counts = history.counts.withColumn("productivity", productivity)
    triggered = (
        _spread_to_neighbours(counts)
        .groupBy(*_CELL_KEY)
        .agg(F.sum(trigger_rate).alias("triggered_events"))
    )
    forecast_cells = history.shares.join(triggered, _CELL_KEY, "full")
    if cells is not None:
        forecast_cells = forecast_cells.join(cells.select(_CELL_KEY), _CELL_KEY, "full")

    level = history.levels.where(F.col("hour") == history.origin).first().level
    shares = (F.col("share"), F.col("nearby_share"), 1 / _GLOBE_CELLS)
    background = (
        sum(s * weights[t] for s, t in zip(shares, _BACKGROUND_TERMS))
        * level
        * DAY_HOURS
    )
    background_offspring, triggered_offspring = _expected_same_day_offspring(terms)
    secondary = (
        background * background_offspring
        + F.col("triggered_events") * triggered_offspring
    )
    return forecast_cells.fillna(0.0).select(
        *_CELL_KEY,
        F.timestamp_millis(F.lit(history.origin * HOUR_MS)).alias("forecast_start"),
        background.alias("background_events"),
        "triggered_events",
        secondary.alias("secondary_events"),
        (background + F.col("triggered_events") + secondary).alias("expected_events"),
    )


def backtest(counts: DataFrame) -> DataFrame:
    """Hold out the last 24 hours and compare their forecast with the ``observed_events``.

    ``skill`` is a cell's Poisson log-likelihood gain over the baseline ``plain_rate_events``, its
    recent daily mean smoothed with a pseudocount of 0.5.
    """
    history = build_history_window(counts, held_out_hours=DAY_HOURS)
    is_held_out = F.col("hour") >= history.origin
    recent_counts = (
        counts.where(F.col("hour") >= history.origin - BASELINE_RATE_DAYS * DAY_HOURS)
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum(F.when(is_held_out, F.col("events"))).alias("later"),
            F.sum(F.when(~is_held_out, F.col("events"))).alias("earlier"),
        )
    )
    predictions = forecast(history, fit(history), recent_counts)
    expected = F.col("expected_events")
    observed = F.zeroifnull("later")
    baseline = (F.zeroifnull("earlier") + 0.5) / BASELINE_RATE_DAYS
    skill = observed * F.log(F.greatest(expected, F.lit(1e-9)) / baseline) - (
        expected - baseline
    )
    return predictions.join(recent_counts, _CELL_KEY, "left").select(
        *predictions.columns,
        observed.alias("observed_events"),
        baseline.alias("plain_rate_events"),
        skill.alias("skill"),
    )


def _expected_same_day_offspring(terms: list[Row]) -> tuple[float, float]:
    """Return the expected same-day offspring per background event and per triggered event.

    All generations are included. The two groups differ in magnitude, so same-day triggering is
    split between them by productivity.
    """
    background = [row for row in terms if row.term in _BACKGROUND_TERMS]
    triggered = [row for row in terms if row.term in _TRIGGER_TERMS]
    same_day_events = sum(
        row.events * np.clip(1 - np.arange(start, stop) / DAY_HOURS, 0, 1).mean()
        for row in triggered
        for _, start, stop in [_TRIGGER_TERMS[row.term]]
        if start < DAY_HOURS
    )

    def branching_ratio(group: list[Row]) -> float:
        events = sum(row.events for row in group)
        group_total, total = (
            sum(row.productivity for row in rows) for rows in (group, terms)
        )
        return same_day_events * group_total / total / events if events else 0.0

    cluster_size = 1 / (1 - branching_ratio(triggered))
    return float(branching_ratio(background) * cluster_size), float(
        branching_ratio(triggered) * cluster_size
    )


def _wrap_longitude(lon: Column) -> Column:
    return (F.pmod(lon + 180, F.lit(360)) - 180).cast("int")


def _explode_neighbour_cells(df: DataFrame) -> DataFrame:
    """Explode each row over its 3x3 cell neighbourhood, flagging the source cell as ``is_own``."""
    offsets = F.explode(F.lit([-1, 0, 1]))
    neighbours = df.withColumn("east", offsets).withColumn("north", offsets)
    neighbour_cols = {
        "cell_x": _wrap_longitude(F.col("cell_x") + F.col("east")),
        "cell_y": F.col("cell_y") + F.col("north"),
        "is_own": (F.col("east") == 0) & (F.col("north") == 0),
    }
    return neighbours.withColumns(neighbour_cols).where(
        F.col("cell_y").between(-90, 89)
    )


def _spread_to_neighbours(df: DataFrame, value_col: str = "productivity") -> DataFrame:
    """Explode each row over its neighbourhood, with ``value_col`` as ``own`` or ``adjacent``."""
    source_cols = {
        "own": F.when(F.col("is_own"), F.col(value_col)).otherwise(0.0),
        "adjacent": F.when(F.col("is_own"), 0.0).otherwise(F.col(value_col)),
    }
    return _explode_neighbour_cells(df).withColumns(source_cols)


def _compute_cell_shares(counts: DataFrame) -> DataFrame:
    """Compute each cell's ``share`` of active days, which aftershocks inflate far less than counts.

    ``nearby_share`` is the mean share of the neighbouring cells. ``other_days`` is the
    leave-one-day-out share, which prevents target leakage during training.
    """
    active_days = F.count_distinct(floor_div(F.col("hour"), DAY_HOURS))
    days_per_cell = counts.groupBy(*_CELL_KEY).agg(active_days.alias("days"))
    return (
        _spread_to_neighbours(days_per_cell, "days")
        .groupBy(*_CELL_KEY)
        .agg(F.sum("own").alias("own"), F.sum("adjacent").alias("adjacent"))
        .withColumn("all_days", days_per_cell.agg(F.sum("days")).scalar())
        .selectExpr(
            *_CELL_KEY,
            "own / all_days AS share",
            "adjacent / 8 / all_days AS nearby_share",
            "(own - 1) / all_days AS other_days",
        )
    )


def _compute_activity_levels(counts: DataFrame, start: int, origin: int) -> DataFrame:
    """Compute each hour's mean active cell count over the prior 24 hours, with add-one smoothing."""
    hours = counts.sparkSession.range(start, origin + 1).toDF("hour")
    next_hours = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + DAY_HOURS))
    active_cells = (
        counts.groupBy("hour").count().select(next_hours.alias("hour"), "count")
    )
    return (
        active_cells.where(F.col("hour") <= origin)
        .unionByName(hours.withColumn("count", F.lit(1)))
        .groupBy("hour")
        .agg((F.sum("count") / DAY_HOURS).alias("level"))
    )


def _explode_candidates(counts: DataFrame) -> DataFrame:
    """Explode ``productivity`` into one row per ``candidate`` exponent."""
    candidates = F.posexplode("productivity").alias("candidate", "productivity")
    return counts.select(*_CELL_KEY, "hour", "events", candidates)


def _sum_by_candidate(df: DataFrame, columns: list[Column]) -> np.ndarray:
    sums = np.zeros((len(PRODUCTIVITY_EXPONENTS), len(columns)))
    totals = df.groupBy("candidate").agg(
        *(F.zeroifnull(F.sum(column)) for column in columns)
    )
    for candidate, *candidate_sums in totals.collect():
        sums[candidate] = candidate_sums
    return sums


def _build_design_matrix(history: HistoryWindow) -> DataFrame:
    """Build one row per non-empty cell-hour, with ``values`` as a packed matrix of doubles."""
    hour_struct = F.struct("hour", "events", "level", "productivity")
    timelines = (
        history.counts.join(history.levels.hint("shuffle_hash"), "hour")
        .groupBy(*_CELL_KEY)
        .agg(F.collect_list(hour_struct).alias("hours"))
    )
    source_aggs = (
        F.flatten(F.collect_list(F.when(condition, F.col("hours")))).alias(source)
        for source, condition in (
            ("own", F.col("is_own")),
            ("adjacent", ~F.col("is_own")),
        )
    )
    return (
        _explode_neighbour_cells(timelines)
        .repartition(*_CELL_KEY)
        .groupBy(*_CELL_KEY)
        .agg(*source_aggs)
        .where(F.size("own") > 0)
        .join(F.broadcast(history.shares), _CELL_KEY)
        .mapInArrow(_build_design_batches, "values BINARY")
    )


def _build_design_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_ids = batch["own"].value_lengths().to_numpy().cumsum() // _HOURS_PER_STEP
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            yield _compute_cell_terms(batch[start:stop])


def _compute_cell_terms(cells: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the packed ``values`` for every hour in each cell's ``own`` timeline."""
    hours, cell_idx, time_keys, productivity = _build_timeline(cells["own"])
    level = hours.field("level").to_numpy()
    shares = (
        cells[name].to_numpy()[cell_idx] for name in ("other_days", "nearby_share")
    )
    background = [*(share * level for share in shares), level / _GLOBE_CELLS]
    triggers = np.hstack(
        [_sum_by_lag_band(cells[source], time_keys) for source in ("own", "adjacent")]
    )
    base_values = np.stack(
        np.broadcast_arrays(hours.field("events"), productivity, *background), axis=1
    )
    values = np.hstack([base_values, triggers]).transpose(2, 0, 1)
    buffers = [None, pa.py_buffer(values.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(values[0].nbytes), len(values), buffers)
    return pa.record_batch({"values": packed.cast(pa.binary())})


def _build_timeline(
    cells: pa.ListArray,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return hours, cell indices, time keys and per-candidate productivity in (cell, hour) order."""
    hours = cells.flatten()
    cell_idx = np.arange(len(cells)).repeat(cells.value_lengths())
    time_keys = cell_idx * _CELL_SPACING + hours.field("hour").to_numpy()
    order = time_keys.argsort()
    hours = hours.take(order)
    productivity = hours.field("productivity").flatten().to_numpy()
    return (
        hours,
        cell_idx,
        time_keys[order],
        productivity.reshape(-1, len(PRODUCTIVITY_EXPONENTS)).T,
    )


def _sum_by_lag_band(sources: pa.ListArray, time_keys: np.ndarray) -> np.ndarray:
    """Sum earlier source productivity into an array indexed by (candidate, lag band, time key)."""
    _, cell_idx, source_keys, productivity = _build_timeline(sources)
    edges = source_keys.searchsorted(
        time_keys[:, None] - np.unique(DELAY_BANDS)[::-1], "right"
    )
    padded = np.pad(productivity, [(0, 0), (0, 1)])
    sums = np.array([np.add.reduceat(row, edges[:, 1:].ravel()) for row in padded])
    sums = np.roll(sums.reshape(len(padded), len(time_keys), -1), 1, axis=2)
    # The last band covers all of a cell's older history, so use a cumulative sum.
    cumulative = pd.DataFrame(productivity.T).groupby(cell_idx).cumsum().to_numpy().T
    sums[:, :, 0] = np.pad(cumulative, [(0, 0), (1, 0)])[:, edges[:, 1]]
    return np.where(np.diff(edges) > 0, sums, 0.0)[:, :, ::-1].swapaxes(1, 2)


def _compute_expectation_sums(design: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the E-step sums per candidate: event log rates and each term divided by the rate.

    The term sums are returned twice: weighted by event count, then by productivity.
    """
    partial_sums = design.mapInArrow(
        partial(_compute_partial_expectation_sums, weights),
        "place BIGINT, total DOUBLE",
    )
    sums = np.zeros((len(weights), 1 + 2 * len(TERMS)))
    for flat_idx, total in partial_sums.groupBy("place").sum("total").collect():
        sums.flat[flat_idx] = total
    return sums


def _compute_partial_expectation_sums(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(weights), 1 + 2 * len(TERMS)))
    hour_dtype = np.dtype((float, _HOUR_SHAPE))
    for batch in filter(len, batches):
        packed = batch["values"].cast(pa.binary(hour_dtype.itemsize))
        values = np.frombuffer(packed.buffers()[1], hour_dtype, len(packed)).swapaxes(
            0, 1
        )
        observed = values[:, :, :2]
        terms = values[:, :, 2:]
        rates = terms @ weights[:, :, None]
        log_rates = np.log(rates, out=np.zeros_like(rates), where=rates > 0)
        sums[:, 0] += (observed[:, :, 0] * log_rates[:, :, 0]).sum(axis=1)
        sums[:, 1:] += (_safe_divide(observed, rates).swapaxes(1, 2) @ terms).reshape(
            len(weights), -1
        )
    yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})


def _compute_exposure(history: HistoryWindow) -> np.ndarray:
    """Sum each term over all cells and hours in the history, including those without events."""
    past_levels = history.levels.where(F.col("hour") < history.origin)
    total_level = past_levels.agg(F.sum("level")).first()[0]
    exposures = _trigger_exposure_columns(history.start, history.origin)
    triggers = _sum_by_candidate(
        _spread_to_neighbours(_explode_candidates(history.counts)),
        list(exposures.values()),
    )
    return np.hstack(
        [np.full((len(triggers), len(_BACKGROUND_TERMS)), total_level or 0.0), triggers]
    )


def _trigger_exposure_columns(start_hour: int, end_hour: int) -> dict[str, Column]:
    """Return a row's total contribution to each trigger term over [``start_hour``, ``end_hour``)."""
    return {
        term: F.expr(
            f"{source} * greatest(0, "
            f"least(hour + {stop}, {end_hour}) - greatest(hour + {start}, {start_hour}))"
        )
        for term, (source, start, stop) in _TRIGGER_TERMS.items()
    }


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
