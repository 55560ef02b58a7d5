"""Unsupervised fault detection that scores each sensor-day against a healthy baseline.

Each sensor-day has one feature (*symptom*) per fault type, independent of the sensor's unit and
typical level. Most days are healthy, so a symptom's median and spread across all sensors of a
parameter give a baseline without labels. Scores are one-sided robust z-scores against it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour, hour_start, utc_day
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.decoding import explode_measurements
from hazegraph.operators.keyed import all_not_null, last_per_key, join_lookup
from hazegraph.operators.readings import (
    repartition_by_station_day,
    estimate_partition_count,
    timed_measurements,
)
from hazegraph.schemas import READING_KEY, SERIES_KEY
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

# Minimum spread per fault type, in case its symptom has no variance on healthy days.
FAULTS = {"drift": 0.05, "noise": 0.02, "spike": 0.1, "stuck": 0.1, "dropout": 0.05}

FAULT_SCORE_THRESHOLD = 5.0

# These symptoms are daily averages, so they are noisier and less reliable on days with fewer hours.
_AVERAGED_SYMPTOMS = ("drift", "noise", "stuck")

_MIN_PEERS = 3
_PARAMETER_KEY = ("parameter", "unit")


def compute_daily_symptoms(history: DataFrame) -> DataFrame:
    """Compute fault symptoms for each day a sensor had readings or appeared in the feed.

    drift: deviation from the sensor's usual offset to the median level of its country's sensors.
    noise: median absolute change between consecutive hours.
    spike: largest rise above both adjacent hours.
    stuck: fraction of hour-to-hour changes that are zero.
    dropout: fraction of expected hours with no valid value.

    A symptom is null if the day's `n_hours` is too low to compute it.
    """
    sensor_days = materialize(_aggregate_sensor_days(history))
    level = F.col("level")
    sensor_window = Window.partitionBy(*SERIES_KEY)
    # Weather affects all of a country's sensors, so drift is measured on the residual.
    region_key = ["country", "parameter", "day"]
    regional_medians = sensor_days.groupBy(*region_key).agg(
        F.when(F.count(level) >= _MIN_PEERS, F.percentile_approx(level, 0.5)).alias(
            "weather"
        )
    )
    residual = level - F.col("weather")
    drift = F.abs(residual - F.median(residual).over(sensor_window))

    # Expect the sensor's highest daily reporting rate, from its first appearance to the feed's end.
    day_start = F.unix_date("day") * 24
    feed_end = sensor_days.agg(F.max("listed_until")).scalar()
    start_hour = F.greatest(day_start, F.min("listed_from").over(sensor_window))
    prorated_hours = (
        F.max("n_hours").over(sensor_window)
        * (F.least(day_start + 24, feed_end) - start_hour)
        / 24
    )
    expected_hours = F.greatest(F.floor(prorated_hours), "n_hours")
    dropout = 1 - F.try_divide("usable_hours", expected_hours)

    joined = join_lookup(sensor_days, regional_medians, region_key, "inner")
    symptoms = joined.withColumns({"drift": drift, "dropout": dropout})
    return symptoms.select(*SERIES_KEY, "day", "n_hours", *FAULTS)


def _aggregate_sensor_days(history: DataFrame) -> DataFrame:
    """Aggregate statistics per sensor-day, including the first and last hour seen in the feed."""
    level = F.col("level")
    measurements = timed_measurements(history, SERIES_KEY)
    hour_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    prev_level = F.lag(level).over(hour_window)
    next_level = F.lead(level).over(hour_window)
    daily_stats = (
        _hourly_levels(measurements)
        .withColumns(
            {
                "step": F.abs(level - prev_level),
                "jump": level - F.greatest(prev_level, next_level),
            }
        )
        .groupBy(*SERIES_KEY, utc_day(hour_start(F.col("hour"))).alias("day"))
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.median(level).alias("level"),
            F.median("step").alias("noise"),
            F.max("jump").alias("spike"),
            F.avg((F.col("step") == 0).cast("int")).alias("stuck"),
            F.sum("usable").alias("usable_hours"),
        )
    )
    received_hour = epoch_hour("received_at")
    feed_presence = (
        explode_measurements(history)
        .filter(all_not_null(*SERIES_KEY))
        .groupBy(*SERIES_KEY, utc_day("received_at").alias("day"))
        .agg(
            F.min(received_hour).alias("listed_from"),
            F.max(received_hour).alias("listed_until"),
        )
    )
    return daily_stats.join(feed_presence, [*SERIES_KEY, "day"], "full").fillna(
        0, ["n_hours", "usable_hours"]
    )


def _hourly_levels(measurements: DataFrame) -> DataFrame:
    """Compute each sensor-hour's valid fraction and log `level` relative to the sensor's median."""
    arrival_order = ("snapshot_id", "position")
    is_valid = is_finite_non_negative(F.col("value"))
    sensor_median = F.median(F.nullif(F.col("mean"), F.lit(0.0))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    repartitioned = repartition_by_station_day(
        measurements.select(*READING_KEY, *arrival_order, "value")
    )
    return (
        last_per_key(repartitioned, (*READING_KEY, "day"), arrival_order)
        .groupBy(*SERIES_KEY, "day", epoch_hour("measured_at").alias("hour"))
        .agg(
            F.avg(F.when(is_valid, F.col("value"))).alias("mean"),
            F.avg(is_valid.cast("int")).alias("usable"),
        )
        .drop("day")
        # Keep each sensor's rows adjacent so that the repeated keys compress well in the shuffle.
        .sortWithinPartitions(F.xxhash64(*SERIES_KEY))
        .repartition(estimate_partition_count(measurements), *SERIES_KEY)
        .withColumn(
            "level", F.log(0.1 + F.col("mean") / F.coalesce(sensor_median, F.lit(1.0)))
        )
    )


def fit_health_baseline(symptoms: DataFrame) -> DataFrame:
    """Estimate each symptom's baseline `centre` and `spread` per parameter and unit."""

    def estimate_baseline(fault: str) -> Column:
        quartiles = F.percentile_approx(fault, [0.5, 0.75])
        # A normal distribution's upper quartile is 0.6745 standard deviations above its median.
        spread = F.greatest(
            (quartiles[1] - quartiles[0]) / 0.6745, F.lit(FAULTS[fault])
        )
        return F.struct(quartiles[0].alias("centre"), spread.alias("spread"))

    return symptoms.groupBy(*_PARAMETER_KEY).agg(
        *[estimate_baseline(fault).alias(f"{fault}_norm") for fault in FAULTS]
    )


def score_days(symptoms: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score each sensor-day for every fault type.

    `fault_score` is the highest score; `fault` names its fault type if it reaches the threshold.
    """

    def compute_score(fault: str) -> Column:
        stats = F.col(f"{fault}_norm")
        z_score = F.greatest(
            (F.col(fault) - stats["centre"]) / stats["spread"], F.lit(0.0)
        )
        return (
            z_score * F.sqrt(F.col("n_hours") / 24)
            if fault in _AVERAGED_SYMPTOMS
            else z_score
        )

    scores = {f"{fault}_score": compute_score(fault) for fault in FAULTS}
    max_score = F.col("fault_score")
    top_fault = F.coalesce(
        *[F.when(F.col(f"{fault}_score") == max_score, fault) for fault in FAULTS]
    )
    return (
        join_lookup(symptoms, baseline, _PARAMETER_KEY, "inner")
        .withColumns(scores)
        .withColumn("fault_score", F.greatest(*scores))
        .withColumn("fault", F.when(max_score >= FAULT_SCORE_THRESHOLD, top_fault))
        .select(*SERIES_KEY, "day", "n_hours", *scores, "fault_score", "fault")
    )


def score_sensors(history: DataFrame, baseline_path: str) -> DataFrame:
    """Fit a baseline on the history, write it as a table, and score the history against it."""
    symptoms = materialize(compute_daily_symptoms(history))
    return score_days(
        symptoms, write_table(fit_health_baseline(symptoms), baseline_path)
    )


@query
def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor-day for drift, noise, spikes, stuck values and dropouts."""
    return score_sensors(
        read_history(spark, data_dir), new_folder(spark, "sensor-health")
    )
