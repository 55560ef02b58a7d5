"""Forecast each station's hourly PM2.5 concentration six hours ahead.

A log-scale linear model predicts the deviation from the trailing 24-hour mean, using recent
concentrations and the station's daily seasonality. Fitting takes a single pass over the examples.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import hour_of_day, hour_start, utc_day
from hazegraph.operators.readings import hourly_means, mass_readings
from hazegraph.plans.models import training
from hazegraph.schemas import STATION_KEY
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

HORIZON_HOURS = 6

_TRAILING_HOURS = (1, 3, 6, 12, 72, 336)
_SEASONALITY_DAYS = 28
FEATURES = (
    *(f"last_{hours}h" for hours in _TRAILING_HOURS),
    "despiked",
    "rhythm_then",
    "recent_rhythm",
    "rhythm",
)


def build_forecast_examples(history: DataFrame) -> DataFrame:
    """Build one example per station-hour that also has a mean six hours earlier.

    Features use only the data available at that earlier hour, the forecast origin.
    """
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    hour_of_day_window = Window.partitionBy(
        *STATION_KEY, hour_of_day(F.col("hour"))
    ).orderBy("hour")
    log_level = F.col("level")
    anchor = F.col("anchor")

    def trailing_mean(value: Column, hours: int) -> Column:
        total, count = _trailing_sum_and_count(value, station_window, hours, 0)
        return total / count

    # Seasonality is the mean deviation for this hour of day, shrunk towards zero for short histories.
    deviation_sum, n_days = _trailing_sum_and_count(
        log_level - anchor, hour_of_day_window, 24 * (_SEASONALITY_DAYS + 1), 24
    )
    despiked = training.median_of_three(
        log_level, *[F.lag(log_level, n).over(station_window) for n in (1, 2)]
    )
    origin_features = F.struct(
        F.col("mean").alias("baseline"),
        anchor,
        *[
            (trailing_mean(log_level, n) - anchor).alias(f"last_{n}h")
            for n in _TRAILING_HOURS
        ],
        (despiked - anchor).alias("despiked"),
        F.col("rhythm").alias("rhythm_then"),
        trailing_mean(F.col("rhythm"), 3).alias("recent_rhythm"),
    )
    origin_window = station_window.rangeBetween(-HORIZON_HOURS, -HORIZON_HOURS)
    return (
        hourly_means(mass_readings(history, ["pm25"]), STATION_KEY)
        .withColumn("level", F.log1p("mean"))
        .withColumn("anchor", trailing_mean(log_level, 24))
        .withColumn("rhythm", deviation_sum / (n_days + 2))
        .withColumn("known", origin_features)
        .withColumn("known", F.first("known").over(origin_window))
        .filter(F.col("known").isNotNull())
        .select(
            *STATION_KEY,
            hour_start(F.col("hour")).alias("hour_start"),
            F.col("mean").alias("actual"),
            "known.*",
            "rhythm",
            (log_level - F.col("known.anchor")).alias("label"),
        )
    )


def _trailing_sum_and_count(
    value: Column, window: Window, start_hours_ago: int, end_hours_ago: int
) -> list[Column]:
    """Return the sum and count from `start_hours_ago` (exclusive) to `end_hours_ago` (inclusive).

    Subtracting running totals makes the cost independent of the window length, whereas Spark would
    recompute a sliding frame for every row.
    """
    start_window, end_window = (
        window.rangeBetween(Window.unboundedPreceding, -n)
        for n in (start_hours_ago, end_hours_ago)
    )
    aggregates = F.sum(value), F.count("*")
    return [
        F.zeroifnull(agg.over(end_window)) - F.zeroifnull(agg.over(start_window))
        for agg in aggregates
    ]


def predict(examples: DataFrame, folder: str) -> DataFrame:
    """Return the `predicted` concentration for each example, using the model saved under `folder`."""
    predicted = training.level_from_log(F.col("anchor") + F.col("prediction")).alias(
        "predicted"
    )
    scored = training.apply_saved_model(examples, folder)
    return scored.select(*STATION_KEY, "hour_start", "actual", "baseline", predicted)


def train_and_forecast(
    history: DataFrame, holdout_start: date, folder: str
) -> DataFrame:
    """Train on data before `holdout_start`, save the model and report, and return holdout forecasts."""
    examples = materialize(build_forecast_examples(history))
    is_training = utc_day("hour_start") < holdout_start
    regression = LinearRegression(solver="normal", regParam=1e-3)
    training.train(examples.filter(is_training), FEATURES, regression, folder)

    forecasts = predict(examples.filter(~is_training), folder)
    errors = [
        F.abs(F.col(name) - F.col("actual")) for name in ("predicted", "baseline")
    ]
    training.write_evaluation_report(forecasts, "mean_absolute_error", *errors, folder)
    return forecasts


@query
def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour PM2.5 forecasts for the holdout period, with actual and baseline values."""
    history = read_history(spark, data_dir)
    return train_and_forecast(
        history, training.HOLDOUT_START, new_folder(spark, "forecast")
    )
