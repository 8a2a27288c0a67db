"""Tests for the models, using brute-force references, invariants and holdout data."""

import datetime
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from ridetally.models import queries
from ridetally.models.duckdb_sql import FORECAST_TEST_DAYS
from ridetally.models.forecast import HalfLives, backtest, forecast_ahead
from ridetally.models.gap_filling import interpolate_by_weekday
from ridetally.models.level_shifts import find_optimal_breakpoints, segment_by_level
from ridetally.models.profiles import WEEKDAYS, cluster_profiles
from ridetally.operators.kmeans import kmeans
from ridetally.schemas import FACT_KEY, FACT_SCHEMA, SERIES_KEY
from ridetally.sources.tables import read_facts
from tests.support import assert_same_rows, day, frame, collect_sorted_rows, run_sql


def load_series(data_dir: str) -> dict[tuple, list[tuple]]:
    """Return the non-null (date, ridership) pairs for each site and mode, sorted by date."""
    series = defaultdict(list)
    facts = run_sql("FROM daily_ridership WHERE ridership NOTNULL", data_dir)
    for site, mode, date, value in collect_sorted_rows(
        facts, *SERIES_KEY, "date", "ridership"
    ):
        series[site, mode].append((date, value))
    return series


def hazen(values: list[Fraction], p: Fraction) -> Fraction:
    index = min(max(len(values) * p - Fraction(1, 2), 0), len(values) - 1)
    lower = int(index)
    return values[lower] + (values[min(lower + 1, len(values) - 1)] - values[lower]) * (
        index % 1
    )


def test_outlier_trim_matches_iterative_iqr_filter(spark, data_dir):
    groups = defaultdict(list)
    for key, values in load_series(data_dir).items():
        for date, value in values:
            groups[*key, "Weekend" if date.weekday() > 4 else "Weekday"].append(
                Fraction(value)
            )

    expected = []
    for key, values in sorted(groups.items()):
        passes = [[], sorted(values)]
        while passes[-1] != passes[-2]:
            q1, q3 = hazen(passes[-1], Fraction(1, 4)), hazen(
                passes[-1], Fraction(3, 4)
            )
            margin = (q3 - q1) * Fraction(3, 2)
            passes.append(
                [value for value in passes[-1] if q1 - margin <= value <= q3 + margin]
            )
        inliers = passes[-1]
        mean = pytest.approx(float(sum(inliers) / len(inliers)), rel=1e-12)
        counts = len(passes) - 3, len(inliers), len(values) - len(inliers)
        expected.append((*key, *counts, inliers[0], inliers[-1], mean))
    assert (
        collect_sorted_rows(queries.iterative_outlier_trim(spark, data_dir)) == expected
    )


def test_trend_models_match_least_squares(spark, data_dir):
    expected = []
    for key, values in sorted(load_series(data_dir).items()):
        if len(values) < 28:
            continue
        start = values[0][0]
        design = np.array(
            [[1, (d - start).days / 365.25, d.weekday() > 4] for d, _ in values]
        )
        design = design if len(set(design[:, 2])) == 2 else design[:, :2]
        ridership = np.array([float(value) for _, value in values])
        coefficients = np.linalg.lstsq(design, ridership)[0]
        rmse = np.sqrt(np.mean((ridership - design @ coefficients) ** 2))
        rmse, intercept, slope, *weekend_effect = (
            pytest.approx(x, 1e-8, 1e-4) for x in [rmse, *coefficients]
        )
        expected.append(
            (
                *key,
                len(values),
                intercept,
                slope,
                weekend_effect[0] if weekend_effect else None,
                rmse,
            )
        )
    assert collect_sorted_rows(queries.site_trend_models(spark, data_dir)) == expected


def test_monthly_index_reproduces_site_and_month_totals(spark, data_dir):
    fit = queries.monthly_index_fit(spark, data_dir).toArrow()
    monthly_totals = run_sql(
        """SELECT transport_type, site_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
            count(*) AS days, CAST(sum(ridership) AS DECIMAL(22,2)) AS total_ridership
        FROM daily_ridership WHERE ridership > 0 GROUP BY ALL""",
        data_dir,
    )
    assert_same_rows(fit.select(monthly_totals.schema.names), monthly_totals)

    fit = fit.to_pandas().astype({"total_ridership": float})
    assert (fit.site_level > 0).all() and (fit.month_index > 0).all()
    assert np.allclose(
        fit.fitted, fit.days * fit.site_level * fit.month_index, rtol=1e-12
    )
    for group_col, factor_col in [
        ("site_id", "site_level"),
        ("month_start", "month_index"),
    ]:
        groups = fit.groupby(["transport_type", group_col])
        assert (groups[factor_col].nunique() == 1).all()
        assert np.allclose(
            groups.fitted.sum(), groups.total_ridership.sum(), rtol=0.005, atol=0
        )
    months = fit.drop_duplicates(["transport_type", "month_start"])
    assert np.allclose(months.groupby("transport_type").month_index.mean(), 1)


def test_backtest_covers_last_four_weeks_of_series_with_enough_history(spark, data_dir):
    result = queries.forecast_daily_ridership(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast"), run_sql(FORECAST_TEST_DAYS, data_dir)
    )
    assert all(0 <= forecast < np.inf for forecast in result["forecast"].to_pylist())


def test_forecast_outperforms_mean_baseline_on_holdout(spark, sample_dir):
    result_df = queries.forecast_daily_ridership(spark, sample_dir)
    errors = [
        F.sum(F.abs(col(name) - col("actual"))) for name in ("forecast", "baseline")
    ]
    forecast_error, baseline_error = result_df.select(*errors).first()
    assert forecast_error <= 0.8 * baseline_error


def test_holdout_values_do_not_leak_into_forecast(spark, awkward_dir):
    facts_df = read_facts(spark, awkward_dir).dropna()
    age_days = datediff(F.max("date").over(Window.partitionBy(*SERIES_KEY)), "date")
    modified_df = facts_df.withColumn(
        "ridership", when(age_days < 28, 123).otherwise(col("ridership"))
    )
    columns = [*FACT_KEY, "forecast"]
    assert collect_sorted_rows(backtest(modified_df), *columns) == collect_sorted_rows(
        backtest(facts_df), *columns
    )


def test_forecast_ahead_continues_weekly_pattern_on_service_days():
    dates = [day("2024-01-01") + datetime.timedelta(n) for n in range(7 * 34)]
    pattern = [(1, d, "bus", 100.0 + d.weekday()) for d in dates]
    pattern += [(2, d, "ferry", 10.0 * d.weekday()) for d in dates if d.weekday() > 4]
    history = [
        (0, site, d, value, mode, 2024)
        for site, d, mode, value in pattern
        if d < dates[-28]
    ]
    forecast_df = forecast_ahead(frame(FACT_SCHEMA, history))
    assert collect_sorted_rows(forecast_df, *FACT_KEY, "forecast") == [
        row for row in pattern if row[1] >= dates[-28]
    ]


def make_daily_series(values):
    """Build a fact DataFrame with a single daily series starting on a Monday."""
    dates = (day("2024-01-01") + datetime.timedelta(n) for n in range(len(values)))
    return frame(
        FACT_SCHEMA,
        [(0, 1, d, value, "bus", d.year) for d, value in zip(dates, values)],
    )


def test_half_lives_control_weight_of_older_values():
    facts_df = make_daily_series([10] * 700 + [50] * 300)
    assert set(collect_sorted_rows(forecast_ahead(facts_df), "forecast")) == {(50,)}
    assert set(
        collect_sorted_rows(
            forecast_ahead(facts_df, 28, HalfLives(1e6, 1e6)), "forecast"
        )
    ) == {(10,)}


def test_forecast_covers_every_series_with_non_null_values(spark, data_dir):
    series_keys_df = (
        queries.forecast_next_weeks(spark, data_dir)
        .dropna()
        .select(*SERIES_KEY)
        .distinct()
    )
    assert collect_sorted_rows(series_keys_df) == sorted(load_series(data_dir))


def test_missing_days_are_linearly_interpolated_by_weekday():
    values = [100, *[None] * 20, 160]
    filled_df = interpolate_by_weekday(
        make_daily_series([*values, 7]).where("date != '2024-01-08'")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(filled_df, "date", "ridership", "estimated")
    ] == [
        *[(100, False), (120, True), (140, True), (160, False)],
        (7, False),
    ]


def test_segmentation_detects_level_shifts_and_ignores_spikes():
    values = [100] * 40 + [None] + [20] * 30 + [90] * 25 + [190] + [90] * 24
    segments_df = (
        segment_by_level(make_daily_series(values))
        .groupBy("segment_no", "level")
        .count()
    )
    assert collect_sorted_rows(segments_df) == [(1, 100, 40), (2, 20, 30), (3, 92, 50)]


@pytest.mark.parametrize("seed", range(20))
def test_optimal_breakpoints_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 40, 5).repeat(rng.integers(1, 8, 5)) * 10**10
    values += rng.integers(0, 10**10, len(values))

    def enumerate_splits(start):
        yield [start]
        for next_start in range(start + 3, len(values) - 2):
            yield from ([start, *rest] for rest in enumerate_splits(next_start))

    def compute_cost(starts):
        penalty = 2 * values.var() * np.log(len(values))
        return sum(
            len(segment) * segment.var() + penalty
            for segment in np.split(values, starts[1:])
        )

    assert find_optimal_breakpoints(values, 3) == min(
        enumerate_splits(0), key=compute_cost
    )


def test_level_shifts_preserve_all_non_null_rows(spark, data_dir):
    result = queries.ridership_level_shifts(spark, data_dir).toArrow()
    columns = [*SERIES_KEY, "date", "ridership"]
    assert collect_sorted_rows(result, *columns) == collect_sorted_rows(
        read_facts(spark, data_dir).dropna(), *columns
    )
    assert result["level"].null_count == result["segment_no"].null_count == 0


def assert_valid_clustering(
    points: np.ndarray, clusters: np.ndarray, distances: np.ndarray, k: int
):
    assert set(clusters) == set(range(min(k, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in set(clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(points)), clusters], atol=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.99


def test_weekly_profiles_are_clustered(spark, data_dir):
    expected = {}
    for key, values in load_series(data_dir).items():
        by_weekday = [
            [float(value) for d, value in values if d.weekday() == n] for n in range(7)
        ]
        if (
            all(by_weekday)
            and (means := np.array([np.mean(v) for v in by_weekday])).sum() > 0
        ):
            expected[key] = means / means.mean()

    result = (
        queries.cluster_weekly_profiles(spark, data_dir)
        .toPandas()
        .set_index(SERIES_KEY)
    )
    assert sorted(result.index) == sorted(expected)
    if expected:
        points = result[WEEKDAYS].to_numpy()
        assert np.allclose(points, [expected[key] for key in result.index])
        assert_valid_clustering(
            points, result.cluster.to_numpy(), result.distance.to_numpy(), 4
        )


def test_clusters_explain_most_variance_regardless_of_partitioning(spark, sample_dir):
    facts_df = read_facts(spark, sample_dir)
    result_df = cluster_profiles(facts_df, 4)
    result_pdf = result_df.toPandas()
    total_sum_of_squares = (
        ((result_pdf[WEEKDAYS] - result_pdf[WEEKDAYS].mean()) ** 2).to_numpy().sum()
    )
    assert (result_pdf.distance**2).sum() <= 0.4 * total_sum_of_squares
    assert collect_sorted_rows(
        cluster_profiles(facts_df.repartition(7), 4)
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize(
    "values",
    [
        [5] * 9,
        [1, 1, 2, 2, 3],
        [0] * 200 + [1, 2, 3],
        [n * n % 101 for n in range(300)],
    ],
)
def test_kmeans_uses_as_many_clusters_as_distinct_points_allow(values):
    points_df = frame(
        "point array<double>", [([float(value), 1.0],) for value in values]
    )
    result = kmeans(points_df, 4).toPandas()
    clusters = result.cluster.to_numpy()
    distances = result.distance.to_numpy()
    assert_valid_clustering(np.stack(result.point), clusters, distances, 4)
