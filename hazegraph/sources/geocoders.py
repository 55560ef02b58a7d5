"""Reverse geocoders.

A geocoder is any callable that takes a DataFrame of distinct, non-null `latitude` and `longitude`
pairs and returns a DataFrame of responses matching `ANSWER_SCHEMA`. A coordinate pair may have zero
or more responses; the one with the highest `request_id` is the latest.
"""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.operators.ordered import arrival_block, with_running_aggregates
from hazegraph.schemas import COORDINATE_KEY
from hazegraph.workspace import materialize

_REPLY_SCHEMA = "status_code int, content_type string, body string"
ANSWER_SCHEMA = f"latitude double, longitude double, {_REPLY_SCHEMA}, request_id bigint"

Geocoder = Callable[[DataFrame], DataFrame]

_THROTTLE_STATUS_CODES = (429, 503)
_MAX_BACKOFF_EXPONENT = 6


class Reply(NamedTuple):
    """The HTTP response to one request. All fields are null if no response was received."""

    status_code: int | None = None
    content_type: str | None = None
    body: str | None = None


@dataclass(frozen=True)
class RecordedGeocoder:
    """Geocoder that looks up recorded responses by exact coordinate match."""

    responses: DataFrame
    positions_per_save: int = 10**8

    def __call__(self, coordinates: DataFrame) -> DataFrame:
        matched = self.responses.join(coordinates, list(COORDINATE_KEY), "left_semi")
        return matched.select(*COORDINATE_KEY, *Reply._fields, "request_id")


class ReplayedGeocoder(RecordedGeocoder):
    """Geocoder that returns each coordinate pair's n-th recorded response, where n is `n_requests`."""

    def __call__(self, coordinates: DataFrame) -> DataFrame:
        block = arrival_block("request_id")
        responses = super().__call__(coordinates)
        with_counts = with_running_aggregates(
            responses, COORDINATE_KEY, block, ["request_id"], earlier=(F.sum, F.lit(1))
        )
        numbered = with_counts.withColumn("n_requests", F.zeroifnull("earlier") + 1)
        return numbered.join(
            coordinates, [*COORDINATE_KEY, "n_requests"], "left_semi"
        ).select(responses.columns)


def http_get(url: str, timeout_seconds: float) -> Reply:
    """Send a GET request. HTTP error statuses are returned as a `Reply` rather than raised."""
    try:
        response = urlopen(
            Request(url, headers={"User-Agent": "hazegraph"}), None, timeout_seconds
        )
    except HTTPError as error:
        response = error
    with response:
        body = response.read().decode(errors="replace")
        return Reply(response.status, response.headers.get("Content-Type"), body)


@dataclass(frozen=True)
class ServiceGeocoder:
    """Rate-limited geocoder that calls a web service at `url?format=json&lat=..&lon=..`.

    Throughput is bounded by the service's limits, not the cluster size. Coordinates are partitioned
    across `in_flight` tasks, each sending one request at a time, at a combined rate of at most
    `per_second` (None for no limit). A throttled task waits an extra `backoff_seconds`, doubled for
    each consecutive throttled response. A request that raises an exception yields an empty `Reply`
    and does not affect other requests.
    """

    url: str
    in_flight: int = 1
    per_second: float | None = 1.0
    timeout_seconds: float = 300.0
    fetch: Callable[[str, float], Reply] = http_get
    backoff_seconds: float = 1.0

    @classmethod
    def limited(cls, url: str, in_flight: int | None = None) -> "ServiceGeocoder":
        """Create a geocoder limited to `in_flight` concurrent requests, or one per second if unset."""
        return cls(url, in_flight, per_second=None) if in_flight else cls(url)

    def __call__(self, coordinates: DataFrame) -> DataFrame:
        partitioned = coordinates.select(*COORDINATE_KEY).repartition(
            self.in_flight, *COORDINATE_KEY
        )
        responses = partitioned.mapInPandas(
            self._ask_all, f"latitude double, longitude double, {_REPLY_SCHEMA}"
        )
        # Materialize eagerly so that a second action or a lost executor does not resend the requests.
        return materialize(
            responses.withColumn("request_id", F.monotonically_increasing_id())
        )

    def _ask_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        request_interval = self.in_flight / self.per_second if self.per_second else 0.0
        throttle_count = 0
        for batch in batches:
            replies = []
            for latitude, longitude in batch.itertuples(index=False):
                next_request_at = time.monotonic() + request_interval
                replies.append(self._ask(latitude, longitude))
                throttle_count = (
                    throttle_count + 1
                    if replies[-1].status_code in _THROTTLE_STATUS_CODES
                    else 0
                )
                backoff = throttle_count and self.backoff_seconds * 2 ** min(
                    throttle_count - 1, _MAX_BACKOFF_EXPONENT
                )
                time.sleep(max(0.0, next_request_at - time.monotonic()) + backoff)
            yield batch.join(pd.DataFrame(replies, batch.index, Reply._fields, object))

    def _ask(self, latitude: float, longitude: float) -> Reply:
        query_string = urlencode({"format": "json", "lat": latitude, "lon": longitude})
        separator = "&" if "?" in self.url else "?"
        try:
            return self.fetch(
                f"{self.url}{separator}{query_string}", self.timeout_seconds
            )
        except Exception as error:
            logging.getLogger(__name__).warning(
                "No reply for %s: %r", query_string, error
            )
            return Reply()


def get_configured_geocoder(spark: SparkSession) -> ServiceGeocoder | None:
    """Return a geocoder for the session's `spark.hazegraph.geocoder.url`, or None if it is unset.

    The default rate limit is one request per second. Setting `spark.hazegraph.geocoder.inFlight`
    replaces it with a limit on concurrent requests.
    """
    url = spark.conf.get("spark.hazegraph.geocoder.url", None)
    in_flight = int(spark.conf.get("spark.hazegraph.geocoder.inFlight", "0"))
    return ServiceGeocoder.limited(url, in_flight) if url else None
