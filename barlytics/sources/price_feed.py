"""Requesting bars from the remote price vendor, in parallel on the executors.

A fetch is a DataFrame of requests, one row per instrument and date range,
planned by Spark from the instrument list and the bars already stored. Requests
are spread over tasks. Every task calls the vendor for its own ones, retries
throttled or failed calls a bounded number of times, and yields each attempt as
one raw response row. ``land_responses`` stores the responses before anything
decodes them, so that no later action sends a request again.

A transport is any function from a request row to a ``Response``.
``HttpTransport`` calls the vendor's HTTP API; ``replay`` answers with the
response that the request row carries.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators.planning import DEFAULT_START
from barlytics.schema import PAYLOAD_SCHEMA

PRICE_COLUMNS = "open,high,low,close,volume"
RETRY_STATUSES = (429, 500, 502, 503, 504)

_FETCHED = ["symbol", "requested_at", "start_date", "resample_freq", "columns_requested", "attempt", "http_status", "body"]
_FETCH_SCHEMA = ", ".join(f"{name} {PAYLOAD_SCHEMA[name].dataType.simpleString()}" for name in _FETCHED)


@dataclass(frozen=True)
class Response:
    """Status and text of an answer, None where none came; ``at`` is its time in
    microseconds since the epoch if it is not the time of the call."""

    status: int | None
    body: str | None
    at: int | None = None


@dataclass(frozen=True)
class HttpTransport:
    """Calls the vendor over HTTP(S).

    ``url_template`` is formatted with ``symbol``, ``start_date``,
    ``end_date``, ``resample_freq`` and ``columns`` (all URL-quoted); ``token`` is sent
    as an ``Authorization: Token`` header and never logged.
    """

    url_template: str
    token: str | None = None
    timeout_seconds: float = 30.0

    def __call__(self, request) -> Response:
        q = urllib.parse.quote
        url = self.url_template.format(
            symbol=q(request.symbol.lower()),
            start_date=q(request.start_date),
            end_date=q(request.end_date),
            resample_freq=q(request.resample_freq),
            columns=q(request.columns_requested),
        )
        headers = {"Content-Type": "application/json"}
        if self.token:
            headers["Authorization"] = f"Token {self.token}"
        call = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(call, timeout=self.timeout_seconds) as resp:
                return Response(resp.status, resp.read().decode("utf-8", errors="replace"))
        except urllib.error.HTTPError as err:
            return Response(err.code, err.read().decode("utf-8", errors="replace"))
        except (urllib.error.URLError, TimeoutError, OSError):
            return Response(None, None)


def replay(request) -> Response:
    """The response recorded in the request's ``recorded_status``, ``recorded_body`` and ``recorded_at``."""
    status, at = (None if pd.isna(value) else int(value) for value in (request.recorded_status, request.recorded_at))
    return Response(status, request.recorded_body, at)


def call_vendor(request, transport: Callable[..., Response], max_attempts: int = 3, backoff_seconds: float = 1.0) -> Iterator[tuple[int, pd.Timestamp, Response]]:
    """Number, time and answer of every attempt: throttled, failed and unanswered calls are repeated after a growing pause."""
    for attempt in range(1, max_attempts + 1):
        now = pd.Timestamp.now(tz="UTC")
        answer = transport(request)
        yield attempt, now if answer.at is None else pd.Timestamp(answer.at, unit="us", tz="UTC"), answer
        if answer.status is not None and answer.status not in RETRY_STATUSES:
            return
        if attempt < max_attempts:
            time.sleep(backoff_seconds * 2 ** (attempt - 1))


def plan_requests(
    instruments: DataFrame,
    next_start: DataFrame | None = None,
    default_start: str | dt.date = DEFAULT_START,
    end: str | dt.date | None = None,
    months: int | None = None,
    resample_freq: str = "120min",
    columns: str = PRICE_COLUMNS,
) -> DataFrame:
    """Requests of the listed instruments: ``symbol, start_date, end_date, resample_freq, columns_requested``.

    ``next_start`` (``symbol, next_start_date``, as from the incremental
    fetch plan) sets where each symbol resumes; others start at
    ``default_start``. Ranges end at ``end``, today by default, and are split
    into pieces of ``months`` if given. A symbol that starts later gets none.
    """
    listed = instruments.where(F.col("delisted_on").isNull()).select("symbol")
    start, last = F.lit(str(default_start)).cast("date"), F.current_date() if end is None else F.lit(str(end)).cast("date")
    if next_start is not None:
        listed = listed.join(next_start.select("symbol", "next_start_date"), "symbol", "left")
        start = F.coalesce(F.col("next_start_date"), start)
    ranges = listed.select("symbol", start.alias("first"), last.alias("last")).where("first <= last")
    if months:
        # Whole months between two days can be one less than the ranges they need; a range too many is empty.
        steps = F.sequence(F.lit(0), F.floor(F.months_between("last", "first") / months).cast("int") + 1)
        begins = ranges.select("symbol", "first", "last", F.explode(steps).alias("step"))
        begin, following = (F.add_months("first", (F.col("step") + k) * months) for k in (0, 1))
        ranges = begins.select("symbol", begin.alias("first"), F.least("last", F.date_sub(following, 1)).alias("last")).where("first <= last")
    return ranges.select(
        "symbol",
        F.col("first").cast("string").alias("start_date"),
        F.col("last").cast("string").alias("end_date"),
        F.lit(resample_freq).alias("resample_freq"),
        F.lit(columns).alias("columns_requested"),
    )


def fetch_responses(
    requests: DataFrame,
    transport: Callable[..., Response],
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Call the vendor for every request on the executors; one row per attempt.

    Throttled (429), failed (5xx) and unanswered calls are retried up to
    ``max_attempts`` with exponential backoff; every attempt is kept, so the
    payload table records retries. ``partitions``, by default the cluster's
    parallelism, is how many requests run at once. ``payload_id`` is a hash of
    the request and its time. Every action on the result sends the requests.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                for attempt, at, answer in call_vendor(request, transport, max_attempts, backoff_seconds):
                    row = (request.symbol, at, request.start_date, request.resample_freq, request.columns_requested, attempt, answer.status, answer.body)
                    yield pd.DataFrame([row], columns=_FETCHED).astype({"attempt": "int32", "http_status": "Int32"})

    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    fetched = requests.repartition(tasks, "symbol", "start_date").mapInPandas(call, _FETCH_SCHEMA)
    payload_id = F.xxhash64("symbol", "start_date", "resample_freq", "requested_at", "attempt")
    return fetched.select(payload_id.alias("payload_id"), *PAYLOAD_SCHEMA.names[1:])


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Send the requests once, store the raw responses as Parquet at ``path``, a new folder, and return them as stored."""
    responses.write.parquet(path)
    return responses.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(path)
