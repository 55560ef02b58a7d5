"""Evaluate models on held-out days and on synthetic series with known ground truth."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazegraph.crosscheck import get_statement, prepend_views
from hazegraph.functions.times import valid_time
from hazegraph.operators.decoding import flatten_coordinates
from hazegraph.plans.models import forecast, virtual_sensor, warning
from hazegraph.plans.models.cycle_clusters import cluster_cycles
from hazegraph.plans.models.faults import score_sensors
from hazegraph.plans.models.source_factors import POLLUTANTS, estimate_source_shares
from hazegraph.schemas import TABLE_SCHEMAS
from hazegraph.sources.tables import read_history
from tests.support.compare import (
    assert_rows,
    assert_frames_equal,
    run_sql,
    to_sorted_tuples,
)
from tests.support.inputs import utc_at, make_history_rows, measurement, snapshot

SPLIT_DATE = date(2024, 3, 7)
HOURLY_SQL = """
    (SELECT country, location, hour_start, avg(value) FILTER (parameter = 'pm10') AS pm10,
            avg(value) FILTER (parameter = 'pm25') AS pm25
     FROM readings WHERE unit = 'ug/m3' GROUP BY ALL)
"""


@pytest.fixture
def history(spark, sample_dir):
    return read_history(spark, sample_dir)


@pytest.fixture
def exact(sample_dir):
    return lambda sql: run_sql(prepend_views(sql), sample_dir)


@pytest.fixture
def made_up(frame):
    return lambda rows: flatten_coordinates(
        frame(make_history_rows(rows), TABLE_SCHEMAS["station_snapshots"])
    )


def with_pm25_tripled_from(history, start_time: datetime):
    def triple_pm25(x):
        should_triple = (x["parameter"] == "pm25") & (
            valid_time(x["lastUpdated"]) >= start_time
        )
        return x.withField("value", x["value"] * F.when(should_triple, 3).otherwise(1))

    return history.withColumn("measurements", F.transform("measurements", triple_pm25))


def read_reported_losses(folder: str) -> list[float]:
    return pd.read_parquet(f"{folder}/report").loc[0, ["model", "baseline"]].tolist()


def test_forecast_beats_persistence_baseline(history, exact, folder):
    result = forecast.train_and_forecast(history, SPLIT_DATE, folder)
    expected = exact(f"""
        SELECT country, location, a.hour_start, a.pm25 AS actual, b.pm25 AS baseline
        FROM {HOURLY_SQL} a JOIN {HOURLY_SQL} b USING (country, location)
        WHERE a.hour_start = b.hour_start + INTERVAL 6 HOUR AND a.hour_start >= '{SPLIT_DATE}'
          AND actual IS NOT NULL AND baseline IS NOT NULL
    """)
    assert_frames_equal(result.drop("predicted"), expected)

    scored = result.toPandas()
    mae_scores = [
        (scored[name] - scored.actual).abs().mean()
        for name in ("predicted", "baseline")
    ]
    assert scored.predicted.between(0, 1e6).all()
    assert mae_scores[0] <= 0.9 * mae_scores[1]
    assert read_reported_losses(folder) == pytest.approx(mae_scores)


def test_forecast_features_do_not_leak_future_data(history):
    def build_features(snapshots):
        examples = forecast.build_forecast_examples(snapshots).where(
            F.col("hour_start") < utc_at(6)
        )
        return examples.drop("actual", "label")

    assert_rows(
        build_features(with_pm25_tripled_from(history, utc_at(0))),
        to_sorted_tuples(build_features(history)),
    )


def test_warning_beats_base_rate(history, exact, folder):
    result = warning.train_and_warn(history, SPLIT_DATE, folder)
    examples_sql = """
        SELECT country, city, day, round(avg(value), 6) > 25 AS exceeded FROM pm25_readings
        WHERE city IS NOT NULL GROUP BY country, city, day
        QUALIFY lag(day) OVER (PARTITION BY country, city ORDER BY day) = day - 1
    """
    assert_frames_equal(
        result.drop("probability"),
        exact(f"FROM ({examples_sql}) WHERE day >= '{SPLIT_DATE}'"),
    )

    base_rate = np.mean(
        exact(f"FROM ({examples_sql}) WHERE day < '{SPLIT_DATE}'")[
            "exceeded"
        ].to_pylist()
    )
    scored = result.toPandas()
    brier_scores = [
        ((p - scored.exceeded) ** 2).mean() for p in (scored.probability, base_rate)
    ]
    assert scored.probability.between(0, 1).all()
    assert brier_scores[0] <= 0.85 * brier_scores[1]
    assert read_reported_losses(folder) == pytest.approx(brier_scores)


def test_warning_features_do_not_leak_future_data(history):
    def build_features(snapshots):
        examples = warning.build_warning_examples(snapshots).where(
            F.col("day") <= utc_at(0).date()
        )
        return examples.drop("exceeded", "label")

    assert_rows(
        build_features(with_pm25_tripled_from(history, utc_at(0))),
        to_sorted_tuples(build_features(history)),
    )


def test_virtual_sensor_beats_median_baseline_without_target_leakage(
    history, exact, folder
):
    result = virtual_sensor.train_and_estimate(history, SPLIT_DATE, f"{folder}/true")
    sql_prefix = f"SELECT * RENAME (pm25 AS actual) FROM {HOURLY_SQL} WHERE pm10 IS NOT NULL AND hour_start"
    assert_frames_equal(
        result.drop("predicted"), exact(f"{sql_prefix} >= '{SPLIT_DATE}'")
    )

    median = np.median(exact(f"{sql_prefix} < '{SPLIT_DATE}'")["actual"].drop_null())
    scored = result.toPandas()
    mae_scores = [
        (pred - scored.actual).abs().mean() for pred in (scored.predicted, median)
    ]
    assert scored.predicted.between(0, 1e6).all()
    assert mae_scores[0] <= 0.6 * mae_scores[1]
    assert read_reported_losses(f"{folder}/true") == pytest.approx(mae_scores, rel=0.01)

    perturbed_history = with_pm25_tripled_from(history, utc_at(6 * 24))
    perturbed_result = virtual_sensor.train_and_estimate(
        perturbed_history, SPLIT_DATE, f"{folder}/altered"
    )
    assert_rows(
        perturbed_result.drop("actual"), to_sorted_tuples(result.drop("actual"))
    )


def test_cycle_clusters_explain_profile_variance(history, exact, folder):
    result = cluster_cycles(history, f"{folder}/centres")
    profiles = exact("""
        SELECT country, city, max(level) / avg(level) AS peak_ratio,
               list(level ORDER BY local_hour) AS medians
        FROM (SELECT country, city, median(value) AS level,
                     hour(measured_at + to_hours(floor(longitude / 15 + 0.5)::INT)) AS local_hour
              FROM pm25_readings WHERE city IS NOT NULL AND on_globe GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 AND avg(level) > 0
    """)
    assert_frames_equal(result.drop("cluster"), profiles.drop_columns("medians"))

    cities = profiles.to_pandas().merge(
        result.select("country", "city", "cluster").toPandas()
    )
    normalised = pd.DataFrame([medians / medians.mean() for medians in cities.medians])
    squared_residuals = (
        normalised - normalised.groupby(cities.cluster).transform("mean")
    ) ** 2
    assert (
        squared_residuals.to_numpy().sum()
        <= 0.7 * ((normalised - normalised.mean()) ** 2).to_numpy().sum()
    )
    centroid_rows = pd.read_parquet(f"{folder}/centres")
    centroids = centroid_rows.pivot(
        index="cluster", columns="local_hour", values="ratio"
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(centroids, normalised.groupby(cities.cluster).mean())


def test_classifies_injected_faults_without_false_positives(made_up, folder):
    rng = np.random.default_rng(1)
    hours = np.arange(24 * 8)
    shared_signal = np.exp(0.6 * np.sin(hours / 30) + 0.2 * np.sin(hours * np.pi / 12))
    series = {
        name: rng.uniform(5, 50) * shared_signal * rng.lognormal(0, 0.05, len(hours))
        for name in [
            "drift",
            "noise",
            "spike",
            "stuck",
            "dropout",
            *map(str, range(25)),
        ]
    }
    last_day = slice(-24, None)
    series["drift"][last_day] *= np.linspace(1.5, 3, 24)
    series["noise"][last_day] *= np.resize([0.75, 1.25], 24)
    series["spike"][-12] *= 12
    series["stuck"][last_day] = series["stuck"][last_day].mean()
    series["dropout"][-24::2] = -999
    rows = [
        snapshot(measurement(hour, value), location=name)
        | {"received_at": utc_at(hour + 0.5)}
        for name, values in series.items()
        for hour, value in enumerate(values.tolist())
    ]

    scored = score_sensors(made_up(rows), f"{folder}/health")
    assert scored.count() == 30 * 8
    faulty = scored.where(F.col("fault").isNotNull()).select("location", "day", "fault")
    assert_rows(faulty, [(name, date(2024, 3, 8), name) for name in list(series)[:5]])


def test_flags_missing_hours_as_dropout_unless_sensor_is_new_or_low_frequency(
    made_up, folder
):
    # For each sensor, map the poll hour to the hour of the measurement it reports.
    reported_hours = {
        "fading": {poll: min(poll, 50) for poll in range(96)},
        "new": {poll: poll for poll in range(45, 96)},
        "slow": {poll: poll - poll % 6 for poll in range(96)},
        "steady": {poll: poll for poll in range(96)},
    }
    rows = [
        snapshot(measurement(hour, 99.0 + hour / 99), location=name)
        | {"received_at": utc_at(poll)}
        for name, hours in reported_hours.items()
        for poll, hour in hours.items()
    ]
    faulty = score_sensors(made_up(rows), f"{folder}/health").where(
        F.col("fault").isNotNull()
    )
    expected = [
        ("fading", date(2024, 3, day), n, "dropout") for day, n in [(3, 3), (4, 0)]
    ]
    assert_rows(faulty.select("location", "day", "n_hours", "fault"), expected)


def test_scores_every_sensor_day_in_sample(history, exact, folder):
    expected = exact("""
        SELECT DISTINCT *, true AS scored
        FROM (SELECT country, location, parameter, unit,
                     unnest([measured_at, received_at])::DATE AS day FROM history_measurements)
        WHERE country || location || parameter || unit || day IS NOT NULL
    """)
    scored = score_sensors(history, f"{folder}/health").withColumn(
        "scored", F.col("fault_score") >= 0
    )
    assert_frames_equal(scored.select(*expected.column_names), expected)


def test_source_shares_cover_all_station_hours_per_city(history, exact, folder):
    hour_counts = exact(f"""
        SELECT country, city, count(DISTINCT (location, epoch_us(measured_at) // 3600000000))
        FROM ({get_statement("readings_normalise")}) WHERE city IS NOT NULL GROUP BY ALL
    """)
    shares = estimate_source_shares(history, f"{folder}/profiles")
    assert_rows(
        shares.select("country", "city", "n_samples"), to_sorted_tuples(hour_counts) * 3
    )


def test_recovers_synthetic_source_shares(made_up, folder):
    rng = np.random.default_rng(2)
    sources = {
        "dust": [6, 9, 0, 0, 0, 0, 0],
        "traffic": [0, 0, 5, 0, 0, 90, 1],
        "industry": [0, 0, 0, 7, 2, 0, 0],
    }
    profiles = np.array(list(sources.values()))
    # Axes are (city, hour, source). Each city is named after its dominant source.
    strengths = rng.uniform(0, 1, (3, 200, 3)) * (1 + 3 * np.eye(3))[:, None]
    concentrations = strengths @ profiles
    rows = []
    for name, hourly_values in zip(sources, concentrations.tolist()):
        for hour, values in enumerate(hourly_values):
            measurements = [
                measurement(hour, *reading) for reading in zip(values, POLLUTANTS)
            ]
            del measurements[rng.integers(len(measurements))]
            rows.append(snapshot(*measurements, city=name, location=name))
    contributions = strengths.sum(axis=1) * (
        profiles / np.median(concentrations, axis=(0, 1))
    ).sum(axis=1)
    expected_shares = dict(
        zip(sources, contributions.diagonal() / contributions.sum(axis=1))
    )

    # A single hour of heavy smog with only a PM2.5 reading should still be attributed to dust.
    rows.append(snapshot(measurement(0, 900.0), city="smog", location="smog"))
    sources["smog"], expected_shares["smog"] = sources["dust"], 1.0

    shares = estimate_source_shares(made_up(rows), f"{folder}/profiles").toPandas()
    assert set(shares.city) == set(sources)
    assert np.allclose(shares.groupby("city").share.sum(), 1)
    for dominant in shares.loc[shares.groupby("city").share.idxmax()].itertuples():
        assert sources[dominant.city][POLLUTANTS.index(dominant.marker)] > 0
        assert dominant.share == pytest.approx(expected_shares[dominant.city], abs=0.04)
