"""Predict an event's reviewed magnitude from its first automatic report.

Errors in automatic magnitudes depend on the network and on station coverage around the event. A
ridge regression predicts the correction that seismologists apply during review.
"""

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.records import has_magnitude
from seismolake.models.features import log_depth, quality_features, quality_measure
from seismolake.operators.events import (
    EVENT_KEY,
    extract_event_reports,
    report_sort_key,
    unpack_report,
)
from seismolake.session import materialize

# Hash networks and magnitude types to keep the model size fixed and handle unseen categories.
_BUCKETS = 512


class RevisionReport(NamedTuple):
    """Predictions for the held-out events, with the model and baseline RMSE where available."""

    predictions: DataFrame
    model_error: float | None
    automatic_error: float | None


def get_first_reports(records: DataFrame) -> DataFrame:
    """Return features of each event's first automatic report and its latest reviewed magnitude."""
    status = F.col("status")
    automatic = F.when(status == "automatic", report_sort_key())
    reviewed = F.when(status == "reviewed", F.struct("updated", "generated", "mag"))
    report_pairs = (
        extract_event_reports(records)
        .where(
            F.isnotnull("updated")
            & has_magnitude()
            & status.isin("automatic", "reviewed")
        )
        .groupBy(*EVENT_KEY)
        .agg(F.min(automatic).alias("first"), F.max(reviewed).alias("last"))
        .where(F.isnotnull("first"))
        .select(*unpack_report("first"), "last")
    )
    numeric_features = F.array(
        "mag", log_depth(), quality_measure("gap"), *quality_features()
    )
    return report_pairs.select(
        *EVENT_KEY,
        "updated",
        F.lower("magtype").alias("magtype"),
        array_to_vector(numeric_features).alias("measures"),
        F.col("mag").alias("first_mag"),
        F.col("last.mag").alias("reviewed_mag"),
        F.col("last.updated").alias("reviewed_at"),
    )


def predict(reports: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each report's ``predicted_mag``, or its automatic magnitude if there is no model."""
    scored_df = (
        model.transform(reports)
        if model
        else reports.withColumn("prediction", F.lit(0.0))
    )
    predicted_mag = (F.col("first_mag") + F.col("prediction")).alias("predicted_mag")
    return scored_df.select(*EVENT_KEY, "first_mag", "reviewed_mag", predicted_mag)


def train_and_predict(
    records: DataFrame, cutoff_ms: int, model_path: str
) -> RevisionReport:
    """Train on data available before ``cutoff_ms``, save the model, and predict later events."""
    reports = materialize(get_first_reports(records))
    train_df = reports.where(
        (F.col("updated") < cutoff_ms) & (F.col("reviewed_at") < cutoff_ms)
    )
    model = None
    if not train_df.isEmpty():
        stages = [
            FeatureHasher(
                inputCols=["net", "magtype"], outputCol="names", numFeatures=_BUCKETS
            ),
            VectorAssembler(inputCols=["measures", "names"], outputCol="features"),
            LinearRegression(regParam=1e-3, solver="normal"),
        ]
        labelled_df = train_df.withColumn(
            "label", F.col("reviewed_mag") - F.col("first_mag")
        )
        model = Pipeline(stages=stages).fit(labelled_df)
        model.save(model_path)
    predictions = predict(reports.where(F.col("updated") >= cutoff_ms), model)
    errors = predictions.agg(_rmse("predicted_mag"), _rmse("first_mag")).first()
    return RevisionReport(predictions, *errors)


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_col) - F.col("reviewed_mag")) ** 2))
