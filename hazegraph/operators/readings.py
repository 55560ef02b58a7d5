"""Deduplicate measurements, which the feed resends and corrects, into readings.

A *reading* is the latest version of a measurement for one station, parameter, unit and timestamp,
provided that its value is valid. If the latest version is invalid, the reading is dropped; there
is no fallback to an earlier version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegraph.functions.times import epoch_hour, utc_day, valid_time
from hazegraph.functions.values import MASS_UNIT, is_finite_non_negative
from hazegraph.operators.decoding import explode_measurements
from hazegraph.operators.keyed import (
    all_not_null,
    last_per_key,
    with_column_evaluated_once,
)
from hazegraph.schemas import READING_KEY, SENSOR_KEY, SERIES_KEY, STATION_KEY


def all_measurements(snapshots: DataFrame, parameters: Sequence[str] = ()) -> DataFrame:
    """Explode the measurements, optionally filter by `parameters`, and add `measured_at`.

    `measured_at` is null unless `last_updated` is a valid timestamp.
    """
    parsed_time = valid_time(F.col("last_updated"))
    if len(parameters) == 1:
        measurements = explode_measurements(snapshots)
        measured_at = parsed_time
    else:
        # Measurements in a snapshot usually share a timestamp, so parse the first and reuse it.
        first_timestamp = F.get("measurements", 0)["lastUpdated"]
        shared_time_cols = {
            "_text": first_timestamp,
            "_time": valid_time(first_timestamp),
        }
        measurements = explode_measurements(snapshots.withColumns(shared_time_cols))
        has_shared_time = F.col("last_updated") == F.col("_text")
        measured_at = F.when(has_shared_time, F.col("_time")).otherwise(parsed_time)
    if parameters:
        measurements = measurements.filter(F.col("parameter").isin(*parameters))
    return with_column_evaluated_once(measurements, "measured_at", measured_at).drop(
        "_text", "_time"
    )


def timed_measurements(
    snapshots: DataFrame, having: Sequence[str] = SENSOR_KEY
) -> DataFrame:
    """Return measurements with a valid timestamp and no nulls in `having`, including duplicates."""
    return all_measurements(snapshots).filter(all_not_null(*having, "measured_at"))


def mass_measurements(
    snapshots: DataFrame, parameters: Sequence[str] = ()
) -> DataFrame:
    """Return the `timed_measurements` in ug/m3, optionally filtered by `parameters`."""
    is_mass = all_not_null(*SENSOR_KEY, "measured_at") & (F.col("unit") == MASS_UNIT)
    return all_measurements(snapshots, parameters).filter(is_mass)


def repartition_by_station_day(measurements: DataFrame, *extra_keys: str) -> DataFrame:
    """Add the UTC `day` of `measured_at`, and repartition by station, day and `extra_keys`.

    Measurements from the same snapshot stay adjacent, so they compress well. Any later grouping
    that includes these columns needs no shuffle, and a coarser one benefits from partial
    aggregation before its shuffle.
    """
    with_day = measurements.withColumn("day", utc_day("measured_at"))
    return with_day.repartition(
        estimate_partition_count(measurements), *STATION_KEY, "day", *extra_keys
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Return twice the input partition count, or the default parallelism if that is larger.

    Sizing partitions by bytes would give tasks more rows than they can sort.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_partitions = df.rdd.getNumPartitions()
    return max(parallelism, 2 * input_partitions)


def readings(history: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return readings in any unit, with the extra `carry` columns (snapshot columns or `day`)."""
    return _deduplicate_readings(
        timed_measurements(history, SERIES_KEY), READING_KEY, carry
    )


def mass_readings(
    history: DataFrame, parameters: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the readings in ug/m3, optionally filtered by `parameters`."""
    measurements = mass_measurements(history, parameters)
    return _deduplicate_readings(
        measurements, (*SENSOR_KEY, "measured_at"), carry, together=len(parameters) != 1
    )


def city_readings(
    history: DataFrame, parameters: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the readings in ug/m3 whose snapshot has a non-null `city`."""
    return mass_readings(history, parameters, ("city", *carry)).filter(
        all_not_null("city")
    )


def _deduplicate_readings(
    measurements: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    together: bool = True,
) -> DataFrame:
    """Keep the latest measurement per key, then drop those with an invalid value.

    `together` repartitions by station and day first, to colocate a snapshot's measurements.
    Disable it for a single parameter, so that rows are partially aggregated before the shuffle.
    """
    arrival_order = ("snapshot_id", "position")
    measurements = measurements.select(
        *keys, *arrival_order, "value", *[name for name in carry if name != "day"]
    )
    if together:
        latest = last_per_key(
            repartition_by_station_day(measurements), (*keys, "day"), arrival_order
        )
    else:
        latest = last_per_key(measurements, keys, arrival_order).withColumn(
            "day", utc_day("measured_at")
        )
    return latest.filter(is_finite_non_negative(F.col("value"))).select(
        *keys, "value", *carry
    )


def hourly_means(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `mean` reading per key and `hour` (hours since the Unix epoch)."""
    hour = epoch_hour("measured_at").alias("hour")
    return series.groupBy(*keys, hour).agg(F.avg("value").alias("mean"))


def daily_means(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `mean` reading per key and UTC `day`."""
    day = utc_day("measured_at").alias("day")
    return series.groupBy(*keys, day).agg(F.avg("value").alias("mean"))


def parameter_mean(parameter: str) -> Column:
    """Return the conditional mean for one parameter, avoiding the second aggregation of a pivot."""
    return F.avg(F.when(F.col("parameter") == parameter, F.col("value")))
