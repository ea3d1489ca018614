"""Least-squares regression of felt intensity: cdi = a + b * mag + c * ln(1 + depth)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.records import has_magnitude
from seismolake.operators.events import EVENT_KEY, get_current_events

INTENSITY_RANGE = (1.0, 10.0)
# Features whose squared correlation is this close to 1 are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def intensity_inputs(records: DataFrame) -> DataFrame:
    """Build model inputs for events with a magnitude and depth, clipping negative depths to 0."""
    events = get_current_events(records, "cdi", "mag", "depth")
    return events.where(has_magnitude() & F.isnotnull("depth")).select(
        *EVENT_KEY,
        "cdi",
        "mag",
        F.log1p(F.greatest("depth", F.lit(0.0))).alias("log_depth"),
    )


def fit(events: DataFrame) -> DataFrame:
    """Return one row of fitted coefficients, which are null if there is no unique solution.

    Aggregates the central moments of magnitude (m), log depth (d) and intensity (y) in a single
    pass, then solves the normal equations in closed form.
    """
    moments = events.where(F.isnotnull("cdi")).selectExpr(
        "count(*) AS training_events",
        "avg(mag) AS mean_m",
        "avg(log_depth) AS mean_d",
        "avg(cdi) AS mean_y",
        "var_pop(mag) AS mm",
        "var_pop(log_depth) AS dd",
        "var_pop(cdi) AS yy",
        "covar_pop(mag, log_depth) AS md",
        "covar_pop(mag, cdi) AS my",
        "covar_pop(log_depth, cdi) AS dy",
        "min(mag) < max(mag) AND min(log_depth) < max(log_depth) AS inputs_vary",
    )
    is_solvable = (
        f"inputs_vary AND mm * dd - md * md > {_COLLINEARITY_TOLERANCE} * mm * dd"
    )
    slopes = moments.selectExpr(
        "*",
        f"if({is_solvable}, mm * dd - md * md, NULL) AS determinant",
        "(my * dd - dy * md) / determinant AS per_mag",
        "(dy * mm - my * md) / determinant AS per_log_depth",
    )
    return slopes.selectExpr(
        "mean_y - per_mag * mean_m - per_log_depth * mean_d AS intercept",
        "per_mag",
        "per_log_depth",
        "training_events",
        "sqrt(abs(yy - per_mag * my - per_log_depth * dy)) AS residual_error",
    )


def predict(events: DataFrame, model: DataFrame) -> DataFrame:
    """Return each event's ``predicted_cdi``, clipped to the range of the intensity scale."""
    intercept, mag_coef, log_depth_coef = (
        F.lit(value).cast("double")
        for value in model.select("intercept", "per_mag", "per_log_depth").first()
    )
    fitted = intercept + mag_coef * F.col("mag") + log_depth_coef * F.col("log_depth")
    lower, upper = INTENSITY_RANGE
    clipped = (
        F.when(fitted < lower, lower).when(fitted > upper, upper).otherwise(fitted)
    )
    return events.select(*EVENT_KEY, "cdi", clipped.alias("predicted_cdi"))
