"""Station version history, data completeness and bias relative to peer stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.keyed import all_not_null, last_per_key
from hazegraph.operators.ordered import (
    arrival_block,
    with_running_aggregates,
    find_consecutive_runs,
)
from hazegraph.operators.readings import all_measurements, city_readings, hourly_means
from hazegraph.schemas import (
    FEED_CITY_KEY,
    READING_KEY,
    SENSOR_KEY,
    COORDINATE_KEY,
    STATION_KEY,
)
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

MIN_PEERS = 2
MIN_COMPARED_HOURS = 24

_MASK_HOURS = 63
_MAX_PLAUSIBLE_LEVEL = 1e6


def build_station_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each station's city and coordinates, with validity intervals."""
    station_records = history.filter(all_not_null(*STATION_KEY))
    snapshots = station_records.select(
        *STATION_KEY, "snapshot_id", "received_at", "city", *COORDINATE_KEY
    ).distinct()
    arrival_order = F.struct("snapshot_id", "received_at")
    attributes = F.struct("city", *COORDINATE_KEY)
    runs = materialize(
        find_consecutive_runs(
            snapshots,
            STATION_KEY,
            arrival_block("snapshot_id"),
            arrival_order,
            attributes,
        )
    )

    first_snapshot_id = F.col("first.snapshot_id")
    count_agg = (F.sum, F.lit(1))
    numbered_runs = with_running_aggregates(
        runs,
        STATION_KEY,
        arrival_block(first_snapshot_id),
        [first_snapshot_id],
        before=count_agg,
    )
    versions = numbered_runs.select(
        *STATION_KEY,
        (F.coalesce("before", F.lit(0)) + 1).cast("int").alias("version"),
        "value.*",
        F.col("first.received_at").alias("valid_from"),
        F.col("length").alias("n_snapshots"),
    )
    version_ends = versions.select(
        *STATION_KEY,
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(version_ends, [*STATION_KEY, "version"], "left").select(
        *STATION_KEY,
        "version",
        "city",
        *COORDINATE_KEY,
        "valid_from",
        "valid_to",
        "n_snapshots",
    )


@query
def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each station's city and coordinates, and read it back."""
    versions = build_station_versions(read_history(spark, data_dir))
    return write_table(versions, new_folder(spark, "station-history"))


def sensor_completeness(history: DataFrame) -> DataFrame:
    """Return each sensor's fraction of hours in `history` with a reading, and its longest outage."""
    received_hour = epoch_hour("received_at")
    first_hour, last_hour = (
        history.agg(F.min(received_hour), F.max(received_hour)).fillna(0).first()
    )

    # Keep invalid measurements with a null hour so that their sensor still appears in the output.
    arrival_order = ("snapshot_id", "position")
    measurements = all_measurements(history).filter(all_not_null(*SENSOR_KEY))
    hour_offset = epoch_hour("measured_at") - first_hour
    n_hours = last_hour - first_hour + 1
    is_valid = (
        all_not_null("unit")
        & is_finite_non_negative(F.col("value"))
        & hour_offset.between(0, n_hours - 1)
    )
    latest = last_per_key(
        measurements.select(*READING_KEY, *arrival_order, "value"),
        READING_KEY,
        arrival_order,
    )
    coverage = _summarise_hour_masks(
        latest.select(*SENSOR_KEY, F.when(is_valid, hour_offset).alias("hour"))
    )

    previous_end = F.lag("end").over(Window.partitionBy(*SENSOR_KEY).orderBy("start"))
    final_gap = n_hours - F.coalesce(F.max("end"), F.lit(0))
    return (
        coverage.withColumn(
            "gap_before", F.col("start") - F.coalesce(previous_end, F.lit(0))
        )
        .groupBy(*SENSOR_KEY)
        .agg(
            F.sum("n_covered").alias("n_hours"),
            (F.sum("n_covered") / n_hours).alias("completeness"),
            F.greatest(F.max("gap_before"), F.max("gap"), final_gap).alias(
                "longest_gap_hours"
            ),
        )
    )


def _summarise_hour_masks(sensor_hours: DataFrame) -> DataFrame:
    """Pack each sensor's hours into bitmasks and summarise the coverage of each mask.

    Covered hours range from `start` (inclusive) to `end` (exclusive); `gap` is the longest run of
    missing hours in that range.
    """
    hour = F.col("hour")
    hour_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (hour % _MASK_HOURS).cast("int")
    )
    masks = sensor_hours.groupBy(
        *SENSOR_KEY, (hour - hour % _MASK_HOURS).alias("base")
    ).agg(F.bit_or(hour_bit).alias("mask"))
    trimmed_bits = F.rtrim(F.bin("mask"), F.lit("0"))
    end = F.col("base") + F.length(F.bin("mask"))
    return masks.select(
        *SENSOR_KEY,
        F.coalesce(F.bit_count("mask"), F.lit(0)).alias("n_covered"),
        (end - F.length(trimmed_bits)).alias("start"),
        end.alias("end"),
        F.length(F.array_max(F.split(trimmed_bits, "1"))).alias("gap"),
    )


@query
def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's hourly completeness and longest outage."""
    return sensor_completeness(read_history(spark, data_dir))


def peer_bias(history: DataFrame) -> DataFrame:
    """Compare each station's mean PM2.5 with the other stations in its city over the same hours.

    The peer sum is the city total minus the station's own value, which avoids a pairwise self-join.
    """
    station_key = [*FEED_CITY_KEY, "location"]
    station_hours = materialize(
        hourly_means(city_readings(history, ["pm25"]), station_key)
    )
    # Sum implausibly large means separately so that the others don't lose floating-point precision.
    outlier_value = F.when(
        F.col("mean") > _MAX_PLAUSIBLE_LEVEL, F.col("mean")
    ).otherwise(0.0)
    plausible_value = F.col("mean") - outlier_value
    city_totals = (
        station_hours.groupBy(*FEED_CITY_KEY, "hour")
        .agg(
            F.sum(plausible_value).alias("all_sane"),
            F.sum(outlier_value).alias("all_absurd"),
            (F.count("*") - 1).alias("n_peers"),
        )
        .filter(F.col("n_peers") >= MIN_PEERS)
    )
    peer_sum = (F.col("all_sane") - plausible_value) + (
        F.col("all_absurd") - outlier_value
    )
    return (
        station_hours.join(city_totals, [*FEED_CITY_KEY, "hour"])
        .groupBy(*station_key)
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("mean").alias("own_mean"),
            F.avg(peer_sum / F.col("n_peers")).alias("peer_mean"),
        )
        .filter(F.col("n_hours") >= MIN_COMPARED_HOURS)
        .withColumn("ratio", F.try_divide("own_mean", "peer_mean"))
    )


@query
def station_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each station's mean PM2.5 to its peers' mean, to detect miscalibration."""
    return peer_bias(read_history(spark, data_dir))
