"""Feature expressions that stay finite for missing or out-of-range report values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location quality measures, as (default, upper bound). Nulls are imputed with the default, a
# typical value, and implausibly large values are clipped to the upper bound.
QUALITY_MEASURES = {
    "nst": (20.0, 1000.0),
    "gap": (120.0, 360.0),
    "dmin": (0.1, 180.0),
    "rms": (0.25, 100.0),
}


def impute_and_clip(
    col_name: str, default: float, lower: float, upper: float
) -> Column:
    """Impute nulls with ``default`` and clip the column to [``lower``, ``upper``]."""
    return F.least(
        F.greatest(F.coalesce(col_name, F.lit(default)), F.lit(lower)), F.lit(upper)
    )


def is_missing(col_name: str) -> Column:
    return F.isnull(col_name).cast("double")


def log_depth() -> Column:
    return F.log1p(impute_and_clip("depth", 10.0, 0.0, 800.0))


def quality_measure(col_name: str) -> Column:
    default, upper = QUALITY_MEASURES[col_name]
    return impute_and_clip(col_name, default, 0.0, upper)


def quality_features() -> list[Column]:
    """Return a log-transformed value and a missing-value indicator for each quality measure."""
    return [
        feature
        for col_name in QUALITY_MEASURES
        for feature in (F.log1p(quality_measure(col_name)), is_missing(col_name))
    ]
