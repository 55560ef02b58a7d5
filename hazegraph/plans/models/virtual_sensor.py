"""Estimate PM2.5 from other pollutants where no PM2.5 sensor is available.

A log-scale linear model predicts the ratio of PM2.5 to PM10. Stations with history from both
sensors also get a per-station bias correction, which is saved alongside the model.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour, hour_start, utc_day
from hazegraph.operators.keyed import all_not_null
from hazegraph.operators.readings import mass_readings, parameter_mean
from hazegraph.plans.models import training
from hazegraph.schemas import STATION_KEY
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

COVARIATE_POLLUTANTS = ("no2", "o3", "so2", "co", "bc")
FEATURES = ("anchor", "own_hour", "nearby_hours", "same_day", *COVARIATE_POLLUTANTS)

# Shrink each station's correction as if it had this many extra hours with zero residual.
_PRIOR_HOURS = 5

# Log-scale deviations are clipped to this bound; larger ones indicate sensor faults, not signal.
_MAX_DEVIATION = 0.7


def build_sensor_examples(history: DataFrame) -> DataFrame:
    """Build one example per station-hour with a PM10 mean. No feature depends on PM2.5 readings."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    log_pm10 = F.log1p("pm10")
    anchor = F.col("anchor")

    def centred_mean(value: Column, radius_hours: int) -> Column:
        return F.avg(value).over(
            station_window.rangeBetween(-radius_hours, radius_hours)
        )

    def clipped_deviation(value: Column, baseline: Column) -> Column:
        deviation = F.coalesce(value - baseline, F.lit(0.0))
        return F.greatest(
            F.lit(-_MAX_DEVIATION), F.least(deviation, F.lit(_MAX_DEVIATION))
        )

    neighbours = F.lag(log_pm10).over(station_window), F.lead(log_pm10).over(
        station_window
    )
    return (
        mass_readings(history, ("pm25", "pm10", *COVARIATE_POLLUTANTS))
        .groupBy(*STATION_KEY, epoch_hour("measured_at").alias("hour"))
        .agg(
            *[
                parameter_mean(name).alias(name)
                for name in ("pm25", "pm10", *COVARIATE_POLLUTANTS)
            ]
        )
        .filter(all_not_null("pm10"))
        .withColumn("anchor", training.median_of_three(log_pm10, *neighbours))
        .select(
            *STATION_KEY,
            hour_start(F.col("hour")).alias("hour_start"),
            "pm10",
            F.col("pm25").alias("actual"),
            anchor,
            clipped_deviation(log_pm10, anchor).alias("own_hour"),
            clipped_deviation(centred_mean(anchor, 2), anchor).alias("nearby_hours"),
            clipped_deviation(centred_mean(anchor, 12), anchor).alias("same_day"),
            *[
                clipped_deviation(F.log1p(name), centred_mean(F.log1p(name), 12)).alias(
                    name
                )
                for name in COVARIATE_POLLUTANTS
            ],
            (F.log1p("pm25") - anchor).alias("label"),
        )
    )


def predict(examples: DataFrame, folder: str) -> DataFrame:
    """Return `predicted` PM2.5 per example, using the model and corrections saved under `folder`."""
    corrections = examples.sparkSession.read.parquet(f"{folder}/corrections")
    scored = training.apply_saved_model(examples, folder).join(
        corrections, list(STATION_KEY), "left"
    )
    log_level = (
        F.col("anchor") + F.col("prediction") + F.coalesce("correction", F.lit(0.0))
    )
    predicted = training.level_from_log(log_level).alias("predicted")
    return scored.select(*STATION_KEY, "hour_start", "pm10", "actual", predicted)


def train_and_estimate(
    history: DataFrame, holdout_start: date, folder: str
) -> DataFrame:
    """Train on data before `holdout_start`, save the model and report, and return holdout estimates."""
    examples = materialize(build_sensor_examples(history))
    is_training = utc_day("hour_start") < holdout_start
    train_examples = examples.filter(is_training & all_not_null("actual"))
    training.train(
        train_examples,
        FEATURES,
        LinearRegression(solver="normal", regParam=1e-3),
        folder,
    )
    correction = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + _PRIOR_HOURS
    )
    scored_by_station = training.apply_saved_model(train_examples, folder).groupBy(
        *STATION_KEY
    )
    write_table(
        scored_by_station.agg(correction.alias("correction")), f"{folder}/corrections"
    )

    estimates = predict(examples.filter(~is_training), folder)
    median = F.lit(
        train_examples.agg(F.percentile_approx("actual", 0.5)).first()[0]
    ).cast("double")
    errors = [
        F.abs(prediction - F.col("actual"))
        for prediction in (F.col("predicted"), median)
    ]
    training.write_evaluation_report(estimates, "mean_absolute_error", *errors, folder)
    return estimates


@query
def pm25_virtual_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 from other pollutants for each holdout station-hour with a PM10 mean."""
    history = read_history(spark, data_dir)
    return train_and_estimate(
        history, training.HOLDOUT_START, new_folder(spark, "virtual-sensor")
    )
