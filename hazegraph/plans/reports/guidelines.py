"""Compare readings with air-quality index bands and guideline limits. Concentrations are in ug/m3."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour, hour_of_day, hour_start, utc_day
from hazegraph.functions.values import round_for_comparison
from hazegraph.operators.readings import (
    city_readings,
    hourly_means,
    mass_readings,
    parameter_mean,
)
from hazegraph.schemas import FEED_CITY_KEY, STATION_KEY
from hazegraph.sources.tables import read_history

# Upper bounds of bands 1 to 5 for hourly means. Ties go to the pollutant listed first.
BAND_LIMITS = {
    "pm25": (10, 20, 25, 50, 75),
    "pm10": (20, 40, 50, 100, 150),
    "no2": (40, 90, 120, 230, 340),
    "o3": (50, 100, 130, 240, 380),
    "so2": (100, 200, 350, 500, 750),
}

DAILY_LIMITS = {"pm25": 15, "pm10": 45, "no2": 25, "so2": 40}
MIN_HOURS_PER_DAY = 18

OZONE_LIMIT = 100
OZONE_WINDOW_HOURS = 8
OZONE_MIN_HOURS = 6

EPISODE_THRESHOLD = 35
EPISODE_MIN_HOURS = 6


def air_quality_index(history: DataFrame) -> DataFrame:
    """Return the worst band across pollutants and the dominant pollutant per city and hour."""

    def compute_band(pollutant: str) -> Column:
        return 1 + sum(
            (F.col(pollutant) > limit).cast("int") for limit in BAND_LIMITS[pollutant]
        )

    bands = (
        city_readings(history, list(BAND_LIMITS))
        .groupBy(
            *FEED_CITY_KEY, hour_start(epoch_hour("measured_at")).alias("hour_start")
        )
        .agg(
            *[
                round_for_comparison(parameter_mean(name)).alias(name)
                for name in BAND_LIMITS
            ]
        )
        .withColumns({name: compute_band(name) for name in BAND_LIMITS})
        .withColumn("band", F.greatest(*BAND_LIMITS))
    )
    dominant = F.coalesce(
        *[F.when(F.col(name) == F.col("band"), name) for name in BAND_LIMITS]
    )
    n_pollutants = sum(F.col(name).isNotNull().cast("int") for name in BAND_LIMITS)
    return bands.withColumns({"dominant": dominant, "n_pollutants": n_pollutants}).drop(
        *BAND_LIMITS
    )


@query
def city_air_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly air-quality band (1 to 6) and dominant pollutant."""
    return air_quality_index(read_history(spark, data_dir))


def exceedance_days(history: DataFrame) -> DataFrame:
    """Count days with sufficient station coverage, and those over the limit, per city and pollutant."""
    # A bitmask with one bit per hour of day counts distinct hours without a second aggregation.
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), hour_of_day(epoch_hour("measured_at"))
    )
    station_days = (
        city_readings(history, list(DAILY_LIMITS), ["day"])
        .groupBy(*FEED_CITY_KEY, "parameter", "location", "day")
        .agg(
            F.avg("value").alias("mean"),
            F.bit_count(F.bit_or(hour_bit)).alias("n_hours"),
        )
        .filter(F.col("n_hours") >= MIN_HOURS_PER_DAY)
    )
    daily_limit = F.coalesce(
        *[
            F.when(F.col("parameter") == name, limit)
            for name, limit in DAILY_LIMITS.items()
        ]
    )
    return (
        station_days.groupBy(*FEED_CITY_KEY, "parameter", "day")
        .agg(F.max("mean").alias("mean"))
        .groupBy(*FEED_CITY_KEY, "parameter")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(round_for_comparison("mean") > daily_limit).alias("n_exceeding"),
            F.max("mean").alias("worst_mean"),
        )
    )


@query
def city_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each city exceeded a daily guideline limit."""
    return exceedance_days(read_history(spark, data_dir))


def ozone_peaks(history: DataFrame) -> DataFrame:
    """Return each station's daily maximum rolling 8-hour ozone mean, dated by the window's end."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    hour = F.col("hour")

    # A window can end on an hour without readings, but only shortly after one with readings.
    last_window_end = F.least(
        hour + OZONE_WINDOW_HOURS - OZONE_MIN_HOURS,
        F.lead(hour).over(station_window) - 1,
    )
    window_ends = (
        hourly_means(mass_readings(history, ["o3"]), STATION_KEY)
        .withColumn("last_end", last_window_end)
        .withColumn("end", F.explode(F.sequence(hour, "last_end")))
        .select(
            *STATION_KEY,
            "end",
            F.when(F.col("end") == hour, F.col("mean")).alias("mean")
        )
    )
    trailing_window = (
        Window.partitionBy(*STATION_KEY)
        .orderBy("end")
        .rangeBetween(1 - OZONE_WINDOW_HOURS, 0)
    )
    return (
        window_ends.withColumns(
            {
                "n_hours": F.count("mean").over(trailing_window),
                "level": F.avg("mean").over(trailing_window),
            }
        )
        .filter(F.col("n_hours") >= OZONE_MIN_HOURS)
        .groupBy(*STATION_KEY, utc_day(hour_start(F.col("end"))).alias("day"))
        .agg(
            F.count("*").cast("int").alias("n_windows"), F.max("level").alias("peak_8h")
        )
        .withColumn("exceeds", round_for_comparison("peak_8h") > OZONE_LIMIT)
    )


@query
def ozone_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily maximum of the rolling 8-hour ozone mean."""
    return ozone_peaks(read_history(spark, data_dir))


def find_pollution_episodes(history: DataFrame) -> DataFrame:
    """Return each city's runs of at least `EPISODE_MIN_HOURS` consecutive hours of high mean PM2.5."""
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    run_id = F.col("hour") - F.row_number().over(
        Window.partitionBy(*FEED_CITY_KEY).orderBy("hour")
    )
    return (
        hourly_means(city_readings(history, ["pm25"]), FEED_CITY_KEY)
        .filter(round_for_comparison("mean") > EPISODE_THRESHOLD)
        .withColumn("run", run_id)
        .groupBy(*FEED_CITY_KEY, "run")
        .agg(
            hour_start(F.min("hour")).alias("started_at"),
            hour_start(F.max("hour") + 1).alias("ended_at"),
            F.count("*").cast("int").alias("n_hours"),
            F.avg("mean").alias("mean_pm25"),
            F.max("mean").alias("peak_pm25"),
        )
        .filter(F.col("n_hours") >= EPISODE_MIN_HOURS)
        .drop("run")
    )


@query
def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six hours or more in which a city's PM2.5 stayed above the episode threshold."""
    return find_pollution_episodes(read_history(spark, data_dir))
