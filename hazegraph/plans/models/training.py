"""Shared helpers for supervised models: time-based split, persistence and holdout evaluation."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegraph.sinks.files import write_table

# Catalog queries train on data before this date and are evaluated on the rest.
HOLDOUT_START = date(2024, 3, 7)

# Upper bound that keeps predictions finite for any input.
_MAX_LOG_LEVEL = 50.0

_log = logging.getLogger(__name__)


def train(
    examples: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    folder: str,
    neutral_labels: Sequence[float] = (0.0,),
) -> None:
    """Fit `estimator` to the `label` column and save the pipeline under `folder/model`.

    Features are deviations, so zero means no signal. One all-zero example per neutral label is
    added as a prior, so that a model can be fitted even with little or no history.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in features],
        F.explode(F.lit(list(neutral_labels))).alias("label"),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(
        examples.select(prior.columns).union(prior)
    )
    model.save(f"{folder}/model")


def apply_saved_model(examples: DataFrame, folder: str) -> DataFrame:
    """Transform `examples` with the pipeline saved by `train`."""
    return PipelineModel.load(f"{folder}/model").transform(examples)


def level_from_log(log_level: Column) -> Column:
    """Invert `log1p`, clamping the input so that the concentration is finite and non-negative."""
    return F.expm1(F.least(F.greatest(log_level, F.lit(0.0)), F.lit(_MAX_LOG_LEVEL)))


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median, which is robust to a single spike. A null `b` or `c` defaults to `a`."""
    b, c = F.coalesce(b, a), F.coalesce(c, a)
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def write_evaluation_report(
    holdout: DataFrame,
    metric: str,
    model_loss: Column,
    baseline_loss: Column,
    folder: str,
) -> None:
    """Write the mean model and baseline losses to `folder/report` and log them."""
    report = holdout.agg(
        F.lit(metric).alias("metric"),
        F.count(model_loss).alias("n_rows"),
        F.avg(model_loss).alias("model"),
        F.avg(baseline_loss).alias("baseline"),
    )
    _log.info(
        "%s: %s", folder, write_table(report, f"{folder}/report").first().asDict()
    )
