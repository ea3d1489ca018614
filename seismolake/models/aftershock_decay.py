"""Estimate the aftershock decay exponent p of the Omori-Utsu law, rate ~ (t + c)^-p."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.records import has_magnitude
from seismolake.functions.times import DAY_MS
from seismolake.operators.events import EVENT_KEY, get_located_events
from seismolake.operators.pair_rules import PairRules
from seismolake.operators.proximity import Grid, Neighbourhood
from seismolake.session import stored

# The constant c in days, and the search range for p.
TIME_OFFSET = 0.01
DECAY_RANGE = (0.2, 3.0)
_BISECTIONS = 50


def fit_decay(
    records: DataFrame,
    min_mag: float = 5.0,
    max_km: float = 50.0,
    max_days: int = 7,
    min_aftershocks: int = 10,
) -> DataFrame:
    """Fit the maximum-likelihood ``decay`` for each mainshock with enough smaller aftershocks.

    The aftershock count and mean log delay are sufficient statistics, so they are aggregated
    during the neighbourhood search and each fit needs just one row.
    """
    events = stored(get_located_events(records).where(has_magnitude()))
    time = F.col("time")
    max_ms = max_days * DAY_MS
    offset_ms = TIME_OFFSET * DAY_MS
    neighbourhood = Neighbourhood(
        radius_km=F.lit(max_km),
        from_ms=time - max_ms,
        until_ms=time - 1,
        grid=Grid(6 * max_km, 2 * max_ms),
        rules=PairRules(
            where=lambda ops, mainshock, aftershock: aftershock["mag"]
            < mainshock["mag"],
            weight=lambda ops, mainshock, aftershock: ops.log1p(
                (aftershock["time"] - mainshock["time"]) / offset_ms
            ),
        ),
        compared=["mag"],
    )
    large_events = events.where(F.col("mag") >= min_mag)
    mainshocks = (
        large_events.join(neighbourhood.summarise(large_events, events), EVENT_KEY)
        .withColumnRenamed("matches", "followers")
        .where(F.col("followers") >= min_aftershocks)
        .withColumn("catalogue_end", events.agg(F.max("time")).scalar())
    )
    observed_days = F.least((F.col("catalogue_end") - time) / DAY_MS, F.lit(max_days))
    decay = F.pandas_udf(_solve_decay_mle, "double")(
        F.col("total") / F.col("followers"), F.log1p(observed_days / TIME_OFFSET)
    )
    return mainshocks.select(*EVENT_KEY, "followers", decay.alias("decay"))


def _solve_decay_mle(mean: pd.Series, span: pd.Series) -> pd.Series:
    """Solve for p by bisection so the expected u = ln(1 + t / c) equals the observed ``mean``.

    On [0, ``span``], u has a density proportional to exp((1 - p) u), whose mean decreases with p.
    """
    low, high = (np.full(len(mean), bound) for bound in DECAY_RANGE)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        is_below_root = (
            _truncated_exponential_mean((1 - mid) * span.to_numpy())
            > (mean / span).to_numpy()
        )
        low = np.where(is_below_root, mid, low)
        high = np.where(is_below_root, high, mid)
    return pd.Series((low + high) / 2).round(12)


def _truncated_exponential_mean(rate: np.ndarray) -> np.ndarray:
    """Return the mean of a density proportional to exp(rate * x) on [0, 1]."""
    is_near_zero = np.abs(rate) < 1e-3
    safe_rate = np.where(is_near_zero, 1.0, rate)
    return np.where(
        is_near_zero, 0.5 + rate / 12, -1 / np.expm1(-safe_rate) - 1 / safe_rate
    )
