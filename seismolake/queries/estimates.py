"""Sketch and ML queries. If given, ``model_path`` is a new directory to save the model to."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from seismolake.analytics import sketches
from seismolake.models import (
    aftershock_decay,
    blast_classifier,
    felt_intensity,
    forecast,
    magnitude_revision,
    solution_quality,
    source_zones,
)
from seismolake.operators.events import extract_warehouse_reports
from seismolake.queries import shared_sql as sql
from seismolake.queries.workspace import Workspace
from seismolake.session import materialize, write_and_read
from seismolake.sources.tables import read_table

logger = logging.getLogger(__name__)

# Time-based train/test split: models train on earlier data and are evaluated on later data.
TRAINING_CUTOFF_MS = round(datetime(2026, 1, 4, tzinfo=UTC).timestamp() * 1000)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per ingest date and estimate daily and cumulative distinct event counts."""
    workspace = Workspace(spark, data_dir)
    daily_sketches = workspace.store(
        sketches.daily_event_sketches(workspace.input("lake_records")), "sketches"
    )
    return sketches.distinct_events_to_date(daily_sketches)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the revision-to-poll lag for each ingest date."""
    return sketches.lag_quantiles(read_table(spark, data_dir, "lake_records"))


def approx_frequent_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the localities that account for at least 0.5% of all reports."""
    return sketches.frequent_localities(read_table(spark, data_dir, "lake_records"))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of warehouse events and probe it with the lake's events."""
    workspace = Workspace(spark, data_dir)
    bloom_filter = sketches.build_bloom_filter(
        extract_warehouse_reports(workspace.old_warehouse_rows())
    )
    return sketches.probe_bloom_filter(
        workspace.input("lake_records"), workspace.store(bloom_filter, "filter")
    )


def event_type_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a blast vs. earthquake classifier, then score the held-out events."""
    workspace = Workspace(spark, data_dir)
    report = blast_classifier.train_and_score(
        workspace.input("lake_records"),
        TRAINING_CUTOFF_MS,
        workspace.model_path(model_path),
    )
    logger.info(
        "Area under the ROC curve on held-out events: %s", report.area_under_roc
    )
    return report.scores


def magnitude_revision_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a model that corrects automatic magnitudes; predict on held-out events."""
    workspace = Workspace(spark, data_dir)
    report = magnitude_revision.train_and_predict(
        workspace.input("lake_records"),
        TRAINING_CUTOFF_MS,
        workspace.model_path(model_path),
    )
    logger.info(
        "Held-out error: %s, automatic: %s", report.model_error, report.automatic_error
    )
    return report.predictions


# Omits ``predicted_mag``, which depends on the model.
HELD_OUT_MAGNITUDES_SQL = f"""
WITH {sql.REPORTS_CTE},
usable AS (FROM reports WHERE updated IS NOT NULL AND {sql.HAS_MAG}),
automatic AS (
    FROM usable WHERE status = 'automatic' QUALIFY row_number() OVER (
        PARTITION BY net, code ORDER BY {sql.report_order_by("ASC NULLS FIRST")}) = 1
),
reviewed AS (
    FROM usable WHERE status = 'reviewed' QUALIFY row_number() OVER (
        PARTITION BY net, code ORDER BY {sql.report_order_by("DESC NULLS LAST")}) = 1
)
SELECT net, code, automatic.mag AS first_mag, reviewed.mag AS reviewed_mag
FROM automatic LEFT JOIN reviewed USING (net, code) WHERE automatic.updated >= {TRAINING_CUTOFF_MS}
"""


def felt_intensity_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Regress felt intensity on magnitude and depth, save the model, and predict per event."""
    workspace = Workspace(spark, data_dir)
    events = materialize(
        felt_intensity.intensity_inputs(workspace.input("lake_records"))
    )
    model = write_and_read(felt_intensity.fit(events), workspace.model_path(model_path))
    return felt_intensity.predict(events, model)


FELT_INTENSITY_MODEL_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE},
inputs AS (
    SELECT net, code, cdi, mag, ln(1 + greatest(depth, 0)) AS d FROM current_events
    WHERE {sql.HAS_MAG} AND depth IS NOT NULL
),
felt AS (SELECT *, d - mag * regr_slope(d, mag) OVER () AS rest FROM inputs WHERE cdi IS NOT NULL),
by_depth AS (SELECT regr_slope(cdi, rest) AS c FROM felt),
fit AS (
    SELECT regr_intercept(cdi - c * d, mag) AS a, regr_slope(cdi - c * d, mag) AS b, min(c) AS c
    FROM felt, by_depth
)
SELECT net, code, cdi,
       CASE WHEN isfinite(a) THEN least(greatest(a + b * mag + c * d, 1), 10) END AS predicted_cdi
FROM inputs, fit
"""


def source_zone_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster epicentres into 40 source zones, save the centroids, and assign events to zones."""
    workspace = Workspace(spark, data_dir)
    events = materialize(source_zones.get_epicentres(workspace.input("lake_records")))
    model = write_and_read(source_zones.fit(events), workspace.model_path(model_path))
    return source_zones.assign_clusters(events, model)


def solution_outliers(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a solution quality baseline per network, then compute event outlier scores."""
    workspace = Workspace(spark, data_dir)
    vectors = materialize(
        solution_quality.build_quality_vectors(workspace.input("lake_records"))
    )
    model = write_and_read(
        solution_quality.fit(vectors), workspace.model_path(model_path)
    )
    return solution_quality.score(vectors, model)


SOLUTION_OUTLIERS_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE},
centred AS (
    SELECT net, code, ln(nst) - avg(ln(nst)) OVER network AS x,
           ln(gap) - avg(ln(gap)) OVER network AS y, ln(rms) - avg(ln(rms)) OVER network AS z
    FROM current_events WHERE nst > 0 AND gap > 0 AND rms > 0
    WINDOW network AS (PARTITION BY net) QUALIFY count(*) OVER network >= 30
),
spread AS (
    SELECT net, var_samp(x) AS xx, var_samp(y) AS yy, var_samp(z) AS zz, covar_samp(x, y) AS xy,
           covar_samp(x, z) AS xz, covar_samp(y, z) AS yz,
           xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz) AS det
    FROM centred GROUP BY net
)
SELECT net, code, CASE WHEN det > 1e-15 THEN (
           x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
           + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy)
           + 2 * y * z * (xy * xz - xx * yz)) / det END AS score,
       score > 16.27 AS is_outlier
FROM centred JOIN spread USING (net)
"""


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the aftershock decay rate for each large mainshock."""
    return aftershock_decay.fit_decay(read_table(spark, data_dir, "lake_records"))


# Omits ``decay``, which has no closed-form solution.
SHOCK_FOLLOWERS_SQL = f"""
WITH {sql.LOCATED_EVENTS_CTE}
SELECT m.net, m.code, count(*) AS followers
FROM sized m JOIN sized e ON m.mag >= 5 AND e.time > m.time AND e.time <= m.time + 604800000
WHERE e.mag < m.mag AND {sql.distance_km("e", "m")} <= 50 GROUP BY ALL HAVING count(*) >= 10
"""


def aftershock_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a self-exciting model, then forecast next-day event counts per grid cell."""
    workspace = Workspace(spark, data_dir)
    history = forecast.build_history_window(
        forecast.compute_hourly_counts(workspace.input("lake_records"))
    )
    model = write_and_read(forecast.fit(history), workspace.model_path(model_path))
    return forecast.forecast(history, model)


def aftershock_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day from prior days and compare with the actual counts per grid cell."""
    return forecast.backtest(
        forecast.compute_hourly_counts(read_table(spark, data_dir, "lake_records"))
    )
