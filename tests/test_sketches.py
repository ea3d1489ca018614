"""Tests that compare sketches to exact results at cardinalities that force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from seismolake.analytics import sketches
from seismolake.queries import estimates
from seismolake.queries.shared_sql import INGEST_DATE
from tests.comparison import connect_duckdb
from tests.rows import collect_sorted_tuples

N_ROWS = 240_000


@pytest.fixture(scope="module")
def reports(spark):
    """Generate three days of 80,000 reports and 40,000 events each; half recur the next day."""
    return spark.range(N_ROWS).selectExpr(
        "id AS generated",
        "array(0D) AS geometry_coordinates",
        "'2026' AS partition_0",
        "'01' AS partition_1",
        "concat('0', id div 80000 + 1) AS partition_2",
        """named_struct(
            'net', 'aa',
            'code', string(id % 40000 + id div 80000 * 20000),
            'updated', id - bigint(pow(pmod(hash(id), 2000) - 100, 3)),
            'place', CASE WHEN id % 3 = 0 THEN concat(id, ' km N OF  Big of Towns ')
                          WHEN id % 600 IN (1, 2, 4) THEN 'Just Enough'
                          WHEN id % 600 IN (5, 7) THEN 'Too Few' ELSE string(id) END
        ) AS properties""",
    )


def test_estimates_daily_and_cumulative_distinct_events(reports):
    estimates_df = sketches.distinct_events_to_date(
        sketches.daily_event_sketches(reports)
    )
    for day, (date, record_count, daily_events, cumulative_events) in enumerate(
        collect_sorted_tuples(estimates_df)
    ):
        assert (date, record_count) == (20260101 + day, 80_000)
        assert (daily_events, cumulative_events) == pytest.approx(
            (40_000, 40_000 + day * 20_000), rel=0.05
        )
    assert day == 2


def test_lag_quantile_rank_error_is_within_one_percent(reports):
    lags_df = reports.selectExpr("int(partition_2)", "generated - properties.updated")
    lag_rows = collect_sorted_tuples(lags_df)
    quantiles = collect_sorted_tuples(sketches.lag_quantiles(reports))
    assert len(quantiles) == 9
    for date, pct, record_count, lag in quantiles:
        exact_lags = [value for day, value in lag_rows if day == date % 100]
        assert record_count == len(exact_lags) and lag in exact_lags
        assert bisect_right(exact_lags, lag) >= (pct - 1) / 100 * record_count
        assert bisect_left(exact_lags, lag) <= (pct + 1) / 100 * record_count


def test_finds_all_frequent_localities_with_counts_within_tolerance(reports):
    tolerance = {"abs": 0.001 * N_ROWS}
    assert collect_sorted_tuples(sketches.frequent_localities(reports)) == [
        ("big of towns", pytest.approx(N_ROWS / 3, **tolerance), N_ROWS),
        ("just enough", pytest.approx(0.005 * N_ROWS, **tolerance), N_ROWS),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(reports):
    loaded_df = reports.where("partition_2 = '01'").select("properties.*")
    bloom_filter_df = sketches.build_bloom_filter(loaded_df)
    probe_results = collect_sorted_tuples(
        sketches.probe_bloom_filter(reports, bloom_filter_df), "code", "maybe_loaded"
    )
    confusion_matrix = Counter(
        (int(code) < 40_000, maybe_loaded) for code, maybe_loaded in probe_results
    )
    assert (
        confusion_matrix[True, True]
        == confusion_matrix[False, True] + confusion_matrix[False, False]
        == 40_000
    )
    assert confusion_matrix[False, True] < 0.005 * 40_000
    assert bloom_filter_df.count() < 40_000 / 2


def test_estimates_are_accurate_on_sample_data_with_skewed_dates(spark, data_dir):
    conn = connect_duckdb(data_dir)
    conn.execute(f"""
        CREATE TABLE dated AS
        SELECT {INGEST_DATE} AS day, properties.net || ' ' || properties.code AS event,
               generated - properties.updated AS lag
        FROM lake_records
    """)
    for date, _, *estimated_counts in collect_sorted_tuples(
        estimates.approx_distinct_events(spark, data_dir)
    ):
        counts_sql = "count(DISTINCT event) FILTER (day = $1), count(DISTINCT event) FILTER (day <= $1)"
        exact_counts = conn.execute(
            f"SELECT {counts_sql} FROM dated", [date]
        ).fetchone()
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    for date, pct, _, lag in collect_sorted_tuples(
        estimates.approx_lag_quantiles(spark, data_dir)
    ):
        ranks_sql = "100 * avg((lag <= $2)::INTEGER), 100 * avg((lag < $2)::INTEGER)"
        query = f"SELECT {ranks_sql} FROM dated WHERE day IS NOT DISTINCT FROM $1"
        pct_at_or_below, pct_below = conn.execute(query, [date, lag]).fetchone()
        assert pct_at_or_below >= pct - 1 and pct_below <= pct + 1
