"""Tests that validate models against NumPy references, known parameters and held-out events."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from seismolake.functions.times import DAY_MS, HOUR_MS
from seismolake.models import (
    aftershock_decay,
    blast_classifier,
    felt_intensity,
    forecast,
    magnitude_revision,
    solution_quality,
    source_zones,
)
from seismolake.queries.estimates import TRAINING_CUTOFF_MS
from seismolake.session import materialize
from seismolake.sources.tables import read_table
from tests.rows import make_record, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    return read_table(spark, data_dir, "lake_records")


def test_blast_classifier_separates_classes_without_label_leakage(lake, tmp_path):
    report = blast_classifier.train_and_score(
        lake, TRAINING_CUTOFF_MS, f"{tmp_path}/one"
    )
    scores = report.scores.toPandas()
    blast_scores, quake_scores = (
        scores.blast_score[scores.label == label].to_numpy() for label in (1, 0)
    )
    assert (blast_scores[:, None] > quake_scores).mean() == pytest.approx(
        report.area_under_roc, abs=0.005
    )
    assert report.area_under_roc >= 0.9 and scores.blast_score.between(0, 1).all()

    is_held_out = F.col("properties.time") >= TRAINING_CUTOFF_MS
    event_type = F.when(is_held_out, "explosion").otherwise(F.col("properties.type"))
    relabelled_df = lake.withColumn(
        "properties", F.col("properties").withField("type", event_type)
    )
    relabelled_report = blast_classifier.train_and_score(
        relabelled_df, TRAINING_CUTOFF_MS, f"{tmp_path}/two"
    )
    assert sorted(relabelled_report.scores.toPandas().blast_score) == pytest.approx(
        sorted(scores.blast_score)
    )


def test_saved_revision_model_outperforms_automatic_magnitude(spark, lake, tmp_path):
    report = magnitude_revision.train_and_predict(
        lake, TRAINING_CUTOFF_MS, f"{tmp_path}/model"
    )
    assert report.model_error <= 0.9 * report.automatic_error
    missing_features_df = magnitude_revision.get_first_reports(
        records(spark, [make_record("1", [], status="automatic")])
    )
    predictions_df = magnitude_revision.predict(
        missing_features_df, PipelineModel.load(f"{tmp_path}/model")
    )
    assert predictions_df.first().predicted_mag == pytest.approx(2.5, abs=1)


def test_felt_intensity_matches_least_squares_fit(lake):
    events_df = felt_intensity.intensity_inputs(lake)
    felt_events = events_df.dropna().toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(felt_events)), felt_events.mag, felt_events.log_depth]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, felt_events.cdi)
    expected = (*coefficients, len(felt_events), math.sqrt(rss / len(felt_events)))
    assert tuple(felt_intensity.fit(events_df).first()) == pytest.approx(expected)


@pytest.mark.parametrize("depths", [[7.3] * 6, [1.1, 9.7] * 3, []])
def test_rank_deficient_fit_predicts_null(spark, depths):
    felt_reports = [
        make_record(str(n), (0, 0, depth), mag=n % 2 + 0.1, cdi=n)
        for n, depth in enumerate(depths)
    ]
    events_df = felt_intensity.intensity_inputs(
        records(spark, [*felt_reports, make_record("unfelt")])
    )
    predictions_df = felt_intensity.predict(events_df, felt_intensity.fit(events_df))
    assert set(collect_sorted_tuples(predictions_df, "predicted_cdi")) == {(None,)}


def test_outlier_scores_match_squared_mahalanobis_distance_unless_singular(spark):
    metrics = np.random.default_rng(2).integers(1, 90, (30, 3)).tolist()
    metrics_by_network = {
        "sound": metrics,
        "small": metrics[:29],
        "constant": [(7, gap, rms) for _, gap, rms in metrics],
        "dependent": [(nst, gap, nst * gap) for nst, gap, _ in metrics],
    }
    reports = [
        make_record(f"{n:02}", net=net, nst=nst, gap=gap, rms=rms)
        for net, values in metrics_by_network.items()
        for n, (nst, gap, rms) in enumerate(values)
    ]
    vectors_df = solution_quality.build_quality_vectors(records(spark, reports))
    scored_rows = collect_sorted_tuples(
        solution_quality.score(vectors_df, solution_quality.fit(vectors_df))
    )
    centred = np.log(metrics) - np.log(metrics).mean(axis=0)
    expected = np.sum(centred @ np.linalg.inv(np.cov(centred.T)) * centred, axis=1)
    assert [row[2:] for row in scored_rows[:60]] == [(None, None)] * 60
    assert [row[2] for row in scored_rows[60:]] == pytest.approx(expected)


def _unit_vectors(lon, lat) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_zones_are_compact_and_events_are_assigned_to_nearest_centroid(lake):
    events_df = materialize(source_zones.get_epicentres(lake))
    assignments_df = source_zones.assign_clusters(
        events_df, source_zones.fit(events_df)
    )
    zoned_events = assignments_df.join(events_df, ["net", "code"]).toPandas()
    points = _unit_vectors(zoned_events.lon, zoned_events.lat)
    centroids = _unit_vectors(zoned_events.centre_lon, zoned_events.centre_lat)
    assert (
        len(zoned_events) == events_df.count()
        and zoned_events.zone_no.between(0, 39).all()
    )
    max_similarity = (points @ np.unique(centroids, axis=0).T).max(axis=1)
    assert np.sum(points * centroids, axis=1) == pytest.approx(
        max_similarity, abs=1e-12
    )
    assert np.sum((points - centroids) ** 2) <= 0.03 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


def test_zone_can_span_antimeridian(spark):
    positions = [(179.0, 0.0), (-179.0, 0.0), (0.0, 50.0)]
    events_df = source_zones.get_epicentres(
        records(spark, [make_record(str(p), p) for p in positions])
    )
    centroids = collect_sorted_tuples(
        source_zones.fit(events_df, zones=2).selectExpr("abs(centre_lon)", "centre_lat")
    )
    assert np.array(centroids) == pytest.approx(np.array([(0, 50), (180, 0)]))


def test_decay_exponent_matches_bounded_maximum_likelihood_estimate(spark):
    rng = np.random.default_rng(4)
    delays_ms = {
        "a": np.ceil(0.01 * DAY_MS * np.expm1(rng.uniform(0, math.log(301), 200))),
        "b": np.arange(1, 13),
        "c": 3 * DAY_MS - np.arange(12),
        "too few": np.arange(1, 10),
    }
    reports = []
    for index, (code, delays) in enumerate(delays_ms.items()):
        position = (index * 10, 0)
        reports.append(make_record(code, position, time=0, mag=6.0))
        reports += [
            make_record(f"{code}{n}", position, time=int(t))
            for n, t in enumerate(delays)
        ]

    def grid_search_exponent(code: str) -> float:
        p = np.linspace(0.2, 3, 280_002)
        normaliser = (3.01 ** (1 - p) - 0.01 ** (1 - p)) / (1 - p)
        return p[
            np.argmax(
                -p * np.log(delays_ms[code] / DAY_MS + 0.01).mean() - np.log(normaliser)
            )
        ]

    assert collect_sorted_tuples(
        aftershock_decay.fit_decay(records(spark, reports)), "code", "decay"
    ) == [(code, pytest.approx(grid_search_exponent(code), abs=1e-5)) for code in "abc"]


def test_forecast_predicts_aftershocks_in_cell_with_recent_mainshock(spark):
    # Synthetic catalogue: background events in 20 cells, plus a daily mainshock with aftershocks.
    rng = np.random.default_rng(6)
    end_ms = 20 * DAY_MS
    quakes = [
        (cell, rng.integers(end_ms), 1.0) for cell in range(20) for _ in range(40)
    ]
    for cell in range(19):
        mainshock_ms = (cell + 1) * DAY_MS - HOUR_MS // 2
        quakes.append((cell, mainshock_ms, 6.0))
        quakes += [
            (cell, mainshock_ms + t, 1.0) for t in rng.exponential(5 * HOUR_MS, 60)
        ]
    reports = [
        make_record(
            str(n), (cell * 5, 0), generated=end_ms - 1, time=int(time), mag=mag
        )
        for n, (cell, time, mag) in enumerate([*quakes, (0, end_ms - 1, 1.0)])
    ]
    cells = forecast.backtest(
        forecast.compute_hourly_counts(records(spark, reports))
    ).toPandas()
    cells = cells[(cells.cell_y == 0) & (cells.cell_x % 5 == 0)].set_index("cell_x")
    mainshock_cell = cells.loc[90]
    other_cells = cells.drop(90)
    assert mainshock_cell.expected_events == pytest.approx(
        mainshock_cell.observed_events, rel=0.2
    )
    assert (
        other_cells.expected_events - other_cells.secondary_events
    ).mean() == pytest.approx(2, rel=0.25)
    # The daily mainshock can occur in any cell; about 48 of its 60 aftershocks fall within the day.
    assert other_cells.secondary_events.mean() == pytest.approx(48 / 20, rel=0.25)


def test_forecast_outperforms_per_cell_baseline_on_held_out_day(lake):
    cells = forecast.backtest(forecast.compute_hourly_counts(lake)).toPandas()
    component_sum = (
        cells.background_events + cells.triggered_events + cells.secondary_events
    )
    assert cells.expected_events.to_numpy() == pytest.approx(component_sum.to_numpy())
    assert cells.expected_events.sum() == pytest.approx(
        cells.observed_events.sum(), rel=0.25
    )
    assert cells.skill.sum() > 0


def test_trigger_terms_sum_each_delay_band_without_window_functions(spark, capsys):
    rng = np.random.default_rng(2)
    cell, hour, mag = (rng.integers(limit, size=300) for limit in (4, 400, 9))
    reports = [
        make_record(
            str(n), (cell[n], 0), time=int(hour[n]) * HOUR_MS, mag=float(mag[n])
        )
        for n in range(300)
    ]
    design_df = forecast._build_design_matrix(
        forecast.build_history_window(
            forecast.compute_hourly_counts(records(spark, reports))
        )
    )
    design_df.explain()
    assert "Window" not in capsys.readouterr().out
    productivity = 10 ** (mag * forecast.PRODUCTIVITY_EXPONENTS[-1])
    expected = [
        [
            productivity[
                (abs(cell - x) == distance) & (t - hour >= start) & (t - hour < stop)
            ].sum()
            for distance in (0, 1)
            for start, stop in forecast.DELAY_BANDS
        ]
        for x, t in set(zip(cell, hour))
    ]
    actual = [
        np.frombuffer(row["values"])[-len(expected[0]) :] for row in design_df.collect()
    ]
    assert np.sort(actual, axis=0) == pytest.approx(
        np.sort(expected, axis=0), rel=1e-12
    )
