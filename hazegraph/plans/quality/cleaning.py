"""Normalise readings to a common unit and interpolate short gaps in hourly series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import hour_start, utc_day
from hazegraph.functions.values import (
    canonical_parameter,
    is_finite_non_negative,
    ugm3_factor,
)
from hazegraph.operators.keyed import all_not_null, last_per_key
from hazegraph.operators.readings import (
    all_measurements,
    repartition_by_station_day,
    hourly_means,
    mass_readings,
)
from hazegraph.schemas import SENSOR_KEY, STATION_KEY
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import new_folder

MAX_FILLED_HOURS = 6

# Validated measurements are partitioned by the station key plus these columns.
REPARTITION_COLUMNS = ("day", "unidentified")


def validate_measurements(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate measurements and add `value_ugm3` and a rejection `reason` (null if valid).

    The latest record per station, pollutant and timestamp is kept. Records with an incomplete key
    are not deduplicated; each is rejected with its own `snapshot_id` and `position`. To group by
    station without another shuffle, pass `REPARTITION_COLUMNS` as `keep` and group by them too.
    """
    dedup_key = (*SENSOR_KEY, "measured_at")
    arrival_order = ("snapshot_id", "position")
    measurements = all_measurements(history).select(
        *STATION_KEY,
        canonical_parameter(F.col("parameter")).alias("parameter"),
        "measured_at",
        F.when(~all_not_null(*dedup_key), F.concat_ws("/", *arrival_order)).alias(
            "unidentified"
        ),
        *arrival_order,
        "city",
        F.col("unit").alias("source_unit"),
        "value",
    )
    conversion_factor = ugm3_factor(F.col("parameter"), F.col("source_unit"))
    rejection_reason = (
        F.when(~all_not_null(*STATION_KEY), "no_station")
        .when(F.col("parameter").isNull(), "no_parameter")
        .when(F.col("measured_at").isNull(), "bad_time")
        .when(conversion_factor.isNull(), "no_conversion")
        .when(~is_finite_non_negative(F.col("value")), "bad_value")
    )
    latest = last_per_key(
        repartition_by_station_day(measurements, "unidentified"),
        (*dedup_key, *REPARTITION_COLUMNS),
        arrival_order,
    )
    latest = latest.drop(*[name for name in REPARTITION_COLUMNS if name not in keep])
    return latest.withColumns(
        {"value_ugm3": F.col("value") * conversion_factor, "reason": rejection_reason}
    )


def normalise_readings(history: DataFrame, folder: str) -> DataFrame:
    """Replace `folder/table=readings`, split by UTC day, and `folder/table=rejects` in one write.

    Returns the readings.
    """
    is_valid = F.col("reason").isNull()
    partition_columns = {
        "table": F.when(is_valid, "readings").otherwise("rejects"),
        "day": F.when(is_valid, utc_day("measured_at")),
    }
    audit_columns = {
        name: F.when(~is_valid, F.col(name))
        for name in ("snapshot_id", "position", "value")
    }
    validated = validate_measurements(history).withColumns(
        {**partition_columns, **audit_columns}
    )
    stored = write_table(validated, folder, list(partition_columns), replace=True)
    valid_readings = stored.filter(F.col("table") == "readings")
    return valid_readings.select(
        *SENSOR_KEY, "measured_at", "city", "source_unit", "value_ugm3"
    )


@query
def readings_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned readings table in ug/m3, one row per station, pollutant and timestamp."""
    return normalise_readings(
        read_history(spark, data_dir), new_folder(spark, "normalised")
    )


def fill_gaps(history: DataFrame, max_gap_hours: int = MAX_FILLED_HOURS) -> DataFrame:
    """Return hourly PM2.5 means per station, linearly interpolating gaps of up to `max_gap_hours`."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    intervals = hourly_means(mass_readings(history, ["pm25"]), STATION_KEY).withColumns(
        {
            "span": F.lead("hour").over(station_window) - F.col("hour"),
            "rise": F.lead("mean").over(station_window) - F.col("mean"),
        }
    )
    hours_to_fill = F.when(
        F.col("span") - 1 <= max_gap_hours, F.col("span") - 1
    ).otherwise(0)
    step = F.col("step")
    interpolated_delta = F.when(
        step > 0, F.col("rise") * step / F.col("span")
    ).otherwise(0.0)
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        *STATION_KEY,
        hour_start(F.col("hour") + step).alias("hour_start"),
        (F.col("mean") + interpolated_delta).alias("value"),
        (step > 0).alias("filled"),
    )


@query
def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly PM2.5 series with short gaps interpolated."""
    return fill_gaps(read_history(spark, data_dir))
