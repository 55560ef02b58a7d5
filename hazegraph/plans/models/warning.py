"""Predict the probability of a next-day PM2.5 exceedance per city using logistic regression."""

import math
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour, hour_of_day, utc_day
from hazegraph.functions.values import round_for_comparison
from hazegraph.operators.readings import city_readings
from hazegraph.plans.models import training
from hazegraph.schemas import FEED_CITY_KEY
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

HIGH_PM25_THRESHOLD = 25

FEATURES = ("whole_day", "evening", "last_hours", "usual")

_BASELINE_DAYS = 28


def build_warning_examples(history: DataFrame) -> DataFrame:
    """Build one example per city-day whose previous day has readings, with features from prior days."""
    log_ratio = F.log1p("value") - math.log1p(HIGH_PM25_THRESHOLD)
    hours_to_midnight = 23 - hour_of_day(epoch_hour("measured_at"))

    def exp_weighted_mean(half_life_hours: float) -> Column:
        weight = 0.5 ** (hours_to_midnight / half_life_hours)
        return F.sum(log_ratio * weight) / F.sum(weight)

    city_days = (
        city_readings(history, ["pm25"])
        .groupBy(*FEED_CITY_KEY, utc_day("measured_at").alias("day"))
        .agg(
            (round_for_comparison(F.avg("value")) > HIGH_PM25_THRESHOLD).alias(
                "exceeded"
            ),
            F.avg(log_ratio).alias("whole_day"),
            exp_weighted_mean(5).alias("evening"),
            exp_weighted_mean(1.5).alias("last_hours"),
        )
    )
    city_window = Window.partitionBy(*FEED_CITY_KEY).orderBy(F.unix_date("day"))
    return (
        city_days.withColumn(
            "usual",
            F.avg("whole_day").over(city_window.rangeBetween(-_BASELINE_DAYS, 0)),
        )
        .withColumn(
            "eve", F.first(F.struct(*FEATURES)).over(city_window.rangeBetween(-1, -1))
        )
        .filter(F.col("eve").isNotNull())
        .select(*FEED_CITY_KEY, "day", "exceeded", "eve.*")
        .withColumn("label", F.col("exceeded").cast("double"))
    )


def predict(examples: DataFrame, folder: str) -> DataFrame:
    """Return the exceedance `probability` per example, using the model saved under `folder`."""
    scored = training.apply_saved_model(examples, folder)
    return scored.select(
        *FEED_CITY_KEY, "day", "exceeded", F.col("prediction").alias("probability")
    )


def train_and_warn(history: DataFrame, holdout_start: date, folder: str) -> DataFrame:
    """Train on data before `holdout_start`, save the model and report, and score the holdout days."""
    examples = materialize(build_warning_examples(history))
    train_examples = examples.filter(F.col("day") < holdout_start)
    regression = GeneralizedLinearRegression(family="binomial", regParam=5e-3, tol=1e-3)
    training.train(
        train_examples, FEATURES, regression, folder, neutral_labels=(0.0, 1.0)
    )

    warnings = predict(examples.filter(F.col("day") >= holdout_start), folder)
    base_rate = F.lit(train_examples.agg(F.avg("label")).first()[0]).cast("double")
    outcome = F.col("exceeded").cast("double")
    losses = [
        (prediction - outcome) ** 2 for prediction in (F.col("probability"), base_rate)
    ]
    training.write_evaluation_report(warnings, "brier_score", *losses, folder)
    return warnings


@query
def exceedance_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead probability of a PM2.5 exceedance for each holdout city-day."""
    history = read_history(spark, data_dir)
    return train_and_warn(history, training.HOLDOUT_START, new_folder(spark, "warning"))
