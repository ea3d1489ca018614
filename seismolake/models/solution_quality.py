"""Detect events whose location quality metrics are outliers within their network."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.operators.events import EVENT_KEY, get_current_events
from seismolake.operators.skew import salted_join

QUALITY_METRICS = ("nst", "gap", "rms")
# Chi-squared critical value for three degrees of freedom at p = 0.001.
OUTLIER_THRESHOLD = 16.27
# Log-scale variances below this are floating-point noise, so the covariance is treated as singular.
_MIN_VARIANCE = 1e-12


def build_quality_vectors(records: DataFrame) -> DataFrame:
    """Log-transform station count, azimuthal gap and RMS residual where all three are positive."""
    events = get_current_events(records, *QUALITY_METRICS).where(
        "nst > 0 AND gap > 0 AND rms > 0"
    )
    return events.select(
        *EVENT_KEY, *(F.ln(name).alias(name) for name in QUALITY_METRICS)
    )


def fit(vectors: DataFrame, min_events: int = 30) -> DataFrame:
    """Compute the mean and sample covariance for each network with at least ``min_events``."""
    covariances = (
        F.covar_samp(metric_a, metric_b).alias(f"cov_{metric_a}_{metric_b}")
        for metric_a, metric_b in combinations_with_replacement(QUALITY_METRICS, 2)
    )
    means = (F.avg(name).alias(f"mean_{name}") for name in QUALITY_METRICS)
    network_stats = vectors.groupBy("net").agg(
        F.count("*").alias("events"), *means, *covariances
    )
    return network_stats.where(F.col("events") >= min_events)


def score(vectors: DataFrame, model: DataFrame) -> DataFrame:
    """Score events by squared Mahalanobis distance, or null if the network covariance is singular.

    The covariance is factored by regressing each metric on the preceding ones (LDL decomposition).
    The distance is then the sum of three squared residuals, each divided by its variance.
    """

    def variance_or_null(col_name: str) -> str:
        return f"if({col_name} > {_MIN_VARIANCE}, {col_name}, NULL)"

    factors = model.selectExpr(
        "*",
        f"{variance_or_null('cov_nst_nst')} AS nst_variance",
        "cov_nst_gap / nst_variance AS gap_per_nst",
        "cov_nst_rms / nst_variance AS rms_per_nst",
        "cov_gap_gap - gap_per_nst * cov_nst_gap AS gap_rest",
        f"{variance_or_null('gap_rest')} AS gap_variance",
        "(cov_gap_rms - gap_per_nst * cov_nst_rms) / gap_variance AS rms_per_gap",
        "cov_rms_rms - rms_per_nst * cov_nst_rms - pow(rms_per_gap, 2) * gap_variance AS rms_rest",
        f"{variance_or_null('rms_rest')} AS rms_variance",
    )
    nst = F.col("nst") - F.col("mean_nst")
    gap = F.col("gap") - F.col("mean_gap") - F.col("gap_per_nst") * nst
    rms = (
        F.col("rms")
        - F.col("mean_rms")
        - F.col("rms_per_nst") * nst
        - F.col("rms_per_gap") * gap
    )
    squared_distance = sum(
        residual * residual / F.col(f"{name}_variance")
        for name, residual in zip(QUALITY_METRICS, (nst, gap, rms))
    )
    return (
        salted_join(vectors, factors, ["net"], "code")
        .select(*EVENT_KEY, squared_distance.alias("score"))
        .withColumn("is_outlier", F.col("score") > OUTLIER_THRESHOLD)
    )
