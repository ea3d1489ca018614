"""Classify events as quarry blasts and explosions or as earthquakes.

Blasts are shallow, have moderate magnitudes, and occur during working hours. A logistic regression
is trained on events whose type has been reviewed by a seismologist.
"""

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.records import known_magnitude
from seismolake.functions.times import DAY_MS
from seismolake.models import features
from seismolake.operators.events import EVENT_KEY, get_current_events
from seismolake.session import materialize

BLAST_TYPES = ("quarry blast", "explosion")


class BlastReport(NamedTuple):
    """Scores for the held-out events and their ROC AUC, which is None if undefined."""

    scores: DataFrame
    area_under_roc: float | None


def labelled_events(records: DataFrame) -> DataFrame:
    """Build ``features`` and ``label`` for timestamped events. Unreviewed events are unlabelled."""
    fields = (
        "time",
        "status",
        "type",
        "mag",
        "lon",
        "depth",
        *features.QUALITY_MEASURES,
    )
    events = get_current_events(records, *fields).withColumn("mag", known_magnitude())
    label = F.when(F.col("type").isin(*BLAST_TYPES), 1).when(
        F.col("type") == "earthquake", 0
    )
    solar_angle = F.pmod("time", F.lit(DAY_MS)) * (math.tau / DAY_MS) + F.radians("lon")
    mag = F.coalesce("mag", F.lit(1.5))
    feature_array = F.array(
        features.log_depth(),
        features.impute_and_clip("depth", 5.0, -5.0, 5.0),
        features.is_missing("depth"),
        F.zeroifnull(F.sin(solar_angle)),
        F.zeroifnull(F.cos(solar_angle)),
        mag,
        mag * mag,
        features.is_missing("mag"),
        *features.quality_features(),
    )
    return events.where(F.isnotnull("time")).select(
        *EVENT_KEY,
        "time",
        F.when(F.col("status") == "reviewed", label).alias("label"),
        array_to_vector(feature_array).alias("features"),
    )


def score(events: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Return each event's ``blast_score`` in [0, 1], defaulting to 0.5 if there is no model."""
    if model is None:
        return events.select(*EVENT_KEY, "label", F.lit(0.5).alias("blast_score"))
    blast_score = vector_to_array(F.col("probability"))[1].alias("blast_score")
    return model.transform(events).select(*EVENT_KEY, "label", blast_score)


def train_and_score(records: DataFrame, cutoff_ms: int, model_path: str) -> BlastReport:
    """Train on events before ``cutoff_ms``, save the model, and score the remaining events."""
    events = materialize(labelled_events(records))
    train_df = events.where((F.col("time") < cutoff_ms) & F.isnotnull("label"))
    model = None
    if _has_both_labels(train_df):
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df).save(
            model_path
        )
        # Reload the model: a freshly fitted one references the session, which is not serializable.
        model = LogisticRegressionModel.load(model_path)
    scores = score(events.where(F.col("time") >= cutoff_ms), model)
    test_df = scores.where(F.isnotnull("label"))
    if not _has_both_labels(test_df):
        return BlastReport(scores, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="blast_score")
    return BlastReport(scores, evaluator.evaluate(test_df))


def _has_both_labels(events: DataFrame) -> bool:
    return bool(events.agg(F.min("label") < F.max("label")).first()[0])
