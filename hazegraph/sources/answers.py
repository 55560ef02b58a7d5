"""Persistent geocoder response cache. Positions with a final response are not requested again."""

import logging
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.functions.responses import is_settled
from hazegraph.operators.keyed import last_per_key
from hazegraph.operators.ordered import with_row_number
from hazegraph.schemas import COORDINATE_KEY
from hazegraph.sinks.files import empty_dataframe
from hazegraph.sinks.store import Store, Table
from hazegraph.sources.geocoders import ANSWER_SCHEMA, Geocoder
from hazegraph.workspace import materialize

# Five minutes at one request per second. A geocoder can override this with `positions_per_save`.
POSITIONS_PER_SAVE = 300

_ANSWERS_TABLE = Table(
    "answers", COORDINATE_KEY, f"{ANSWER_SCHEMA}, n_requests int, settled boolean"
)

_log = logging.getLogger(__name__)


class AnswerStore:
    """Cache of the latest response per position, with `n_requests` and a `settled` (final) flag.

    Responses are committed to a folder in batches of a few hundred, so an interruption loses at
    most one batch. The cache is itself a geocoder and a drop-in replacement for the one it wraps.
    """

    def __init__(self, spark: SparkSession, folder: str, geocoder: Geocoder) -> None:
        self._spark = spark
        self._store = Store(spark, folder)
        self._geocoder = geocoder

    def __call__(self, positions: DataFrame) -> DataFrame:
        """Geocode each unsettled position once, then return the responses for all `positions`."""
        self._request(self._unsettled(positions))
        return self.read(positions)

    def fill(self, positions: DataFrame, sweeps: int, quota: int | None = None) -> None:
        """Geocode each position until it is settled or has had `sweeps` attempts in total.

        The run stops early after `quota` requests, and the next run resumes from there.
        """
        for attempt in range(1, sweeps + 1):
            pending_df = self._unsettled(positions).filter(
                F.col("n_requests") <= attempt
            )
            n_requested = self._request(pending_df, quota)
            if n_requested == quota:
                return
            quota = quota and quota - n_requested

    def read(self, positions: DataFrame | None = None) -> DataFrame:
        """Return the cached responses for `positions`, or all responses if omitted."""
        if positions is None:
            return self._store.read(_ANSWERS_TABLE)
        return self._store.read(
            _ANSWERS_TABLE,
            lambda df: df.join(positions, [*COORDINATE_KEY], "left_semi"),
        )

    def _unsettled(self, positions: DataFrame) -> DataFrame:
        """Return the unsettled positions, with `n_requests` incremented for the next attempt."""
        joined_df = positions.select(*COORDINATE_KEY).join(
            self.read(positions), list(COORDINATE_KEY), "left"
        )
        n_requests = (F.zeroifnull("n_requests") + 1).alias("n_requests")
        return joined_df.filter(~F.col("settled").eqNullSafe(True)).select(
            *COORDINATE_KEY, n_requests
        )

    def _request(self, pending_df: DataFrame, quota: int | None = None) -> int:
        """Geocode positions in batches, committing each batch, and return the number requested."""
        queue_df = with_row_number(pending_df, [], "turn")
        total = queue_df.count() if quota is None else min(queue_df.count(), quota)
        row_numbers = range(1, total + 1)
        batch_size = getattr(self._geocoder, "positions_per_save", POSITIONS_PER_SAVE)
        for batch in (
            row_numbers[start : start + batch_size]
            for start in range(0, total, batch_size)
        ):
            responses_df = reduce(
                DataFrame.union,
                self._ask(queue_df, batch),
                empty_dataframe(self._spark, ANSWER_SCHEMA),
            )
            latest_df = last_per_key(responses_df, COORDINATE_KEY, ["request_id"])
            updates_df = _filter_by_turn_range(queue_df, batch).join(
                latest_df, list(COORDINATE_KEY), "left"
            )
            self._store.apply(
                lambda txn: txn.upsert(
                    _ANSWERS_TABLE, updates_df.withColumn("settled", is_settled())
                )
            )
        return total

    def _ask(self, queue_df: DataFrame, row_numbers: range) -> list[DataFrame]:
        """Geocode a batch, bisecting on geocoder errors to isolate and skip failing positions."""
        columns = empty_dataframe(self._spark, ANSWER_SCHEMA).columns
        try:
            return [
                materialize(
                    self._geocoder(_filter_by_turn_range(queue_df, row_numbers)).select(
                        columns
                    )
                )
            ]
        except Exception as error:
            if _is_spark_error(error):
                raise
            if len(row_numbers) == 1:
                _log.warning(
                    "A lookup failed: %s", str(error).strip().rpartition("\n")[2]
                )
                return []
        mid = len(row_numbers) // 2
        return self._ask(queue_df, row_numbers[:mid]) + self._ask(
            queue_df, row_numbers[mid:]
        )


def _filter_by_turn_range(queue_df: DataFrame, row_numbers: range) -> DataFrame:
    return queue_df.filter(F.col("turn").between(row_numbers[0], row_numbers[-1])).drop(
        "turn"
    )


def _is_spark_error(error: Exception) -> bool:
    """Return whether the error originated in Spark rather than in the geocoder's code."""
    if isinstance(error, PySparkException) and not isinstance(error, PythonException):
        return error.getCondition() != "USER_RAISED_EXCEPTION"
    return isinstance(error, Py4JError)
