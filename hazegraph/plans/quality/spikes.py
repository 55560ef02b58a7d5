"""Detect spikes: readings far above the median of the same sensor's neighbouring readings.

Each series is split into time blocks, padded with overlapping readings from adjacent blocks so
that every block can be processed independently.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import MICROS_PER_HOUR
from hazegraph.functions.values import round_for_comparison, floor_divide
from hazegraph.operators.readings import readings
from hazegraph.schemas import READING_KEY, SERIES_KEY
from hazegraph.sources.tables import read_history

WINDOW_RADIUS_HOURS = 6
MIN_NEIGHBOURS = 4
SPIKE_RATIO = 5

_WINDOW_RADIUS_MICROS = WINDOW_RADIUS_HOURS * MICROS_PER_HOUR
_BLOCK_MICROS = 48 * MICROS_PER_HOUR
_BLOCK_KEY = ("block", *SERIES_KEY)
_SPIKE_CANDIDATE_SCHEMA = """
    country string, location string, parameter string, unit string, micros bigint, value double,
    block bigint, baseline double, n_neighbours int
"""


def find_spikes(history: DataFrame) -> DataFrame:
    """Return each spike with its `baseline` median and the number of neighbours used to compute it."""
    micros = F.col("micros")
    first_block, primary_block, last_block = (
        floor_divide(micros + offset, _BLOCK_MICROS)
        for offset in (-_WINDOW_RADIUS_MICROS, 0, _WINDOW_RADIUS_MICROS)
    )
    return (
        readings(history)
        .select(*SERIES_KEY, F.unix_micros("measured_at").alias("micros"), "value")
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(F.hash(*_BLOCK_KEY), *_BLOCK_KEY, micros)
        .mapInArrow(
            lambda batches: map(
                _find_spike_candidates, _align_batches_to_blocks(batches)
            ),
            _SPIKE_CANDIDATE_SCHEMA,
        )
        .where(
            (F.col("block") == primary_block)
            & (F.col("n_neighbours") >= MIN_NEIGHBOURS)
        )
        .where(round_for_comparison(F.try_divide("value", "baseline")) > SPIKE_RATIO)
        .withColumn("measured_at", F.timestamp_micros(micros))
        .select(*READING_KEY, "value", "baseline", "n_neighbours")
    )


def _block_numbers(batch: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False)
        for key in _BLOCK_KEY
    ]
    return np.append(0, np.any(key_changes, axis=0).cumsum())


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no block is split across batches."""
    buffer = []
    for batch in batches:
        block_numbers = _block_numbers(batch)
        if last_block_start := block_numbers.searchsorted(block_numbers[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_block_start)])
            buffer = []
        buffer.append(batch.slice(last_block_start))
    if buffer:
        yield pa.concat_batches(buffer)


class _TimeRangeIndexer(BaseIndexer):
    """Indexer for centred, fixed-radius time windows over the sorted timestamps in `index_array`."""

    def get_window_bounds(self, num_values, min_periods, center, closed, step):
        times = self.index_array
        return times.searchsorted(times - _WINDOW_RADIUS_MICROS), times.searchsorted(
            times + _WINDOW_RADIUS_MICROS, "right"
        )


def _find_spike_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return candidate spikes, using rolling order statistics in O(n log n)."""
    # Place all blocks on one time axis, spaced so that no window spans two blocks.
    offset_in_block = (
        batch["micros"].to_numpy() - batch["block"].to_numpy() * _BLOCK_MICROS
    )
    times = offset_in_block + _block_numbers(batch) * (
        _BLOCK_MICROS + 4 * _WINDOW_RADIUS_MICROS
    )
    values = batch["value"].to_numpy()
    window = pd.Series(values).rolling(_TimeRangeIndexer(times), min_periods=1)
    # The window includes the spike itself, which shifts the median up by half a rank; correct for it.
    lower, upper = (window.quantile(q, "lower").to_numpy() for q in (0.5 - 1e-12, 0.5))
    with_stats = batch.append_column("baseline", pa.array((lower + upper) / 2))
    with_stats = with_stats.append_column(
        "n_neighbours", pa.array(window.count().to_numpy(np.int32) - 1)
    )
    return with_stats.filter(values / SPIKE_RATIO > lower)


@query
def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings over five times the median of the sensor's other readings within six hours."""
    return find_spikes(read_history(spark, data_dir))
