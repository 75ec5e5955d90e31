"""The price vendor as a table that Spark can query.

    open_price_feed(spark, HttpTransport(url, token))
    bars = spark.read.format("price_feed").load()
    bars.where("symbol IN ('AAA', 'BBB') AND ts >= '2024-01-01'")

Filters on ``symbol`` and ``ts`` decide what is requested: only those symbols,
and only those days, each once per symbol. Every action sends its requests anew;
store the bars if several jobs need them. Load the table anew for a query without
filters: Spark would repeat the requests of the last query with some.

Options: ``symbols``, comma-separated, are requested where no filter names any;
``months`` is the length of a request (12); ``requests_per_task`` how many
requests a task sends one after the other (8); ``attempts`` how often a request
is sent if the vendor is busy (3); ``failed`` what happens when a request has no
good answer: ``fail`` (default) or ``skip``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from types import SimpleNamespace

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual
from pyspark.sql.types import StructType

from barlytics.functions.time import WRITTEN_TIME_PATTERN
from barlytics.operators.planning import DEFAULT_START
from barlytics.schema import BAR_SCHEMA, PRICE_FIELDS
from barlytics.sources.price_feed import PRICE_COLUMNS, Response, call_vendor

WIDTH = "120min"


def month_later(day: dt.date, months: int) -> dt.date:
    """The same day ``months`` later, or the last of its month if that is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last = (dt.date(year + (month == 11), (month + 1) % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month + 1, min(day.day, last))


def date_ranges(first: dt.date, last: dt.date, months: int) -> Iterator[tuple[dt.date, dt.date]]:
    """Ranges of ``months`` that together hold every day from ``first`` to ``last`` once."""
    begin, k = first, 0
    while begin <= last:
        k += 1
        following = month_later(first, k * months)
        yield begin, min(last, following - dt.timedelta(days=1))
        begin = following


def written_time(text: object) -> dt.datetime | None:
    """The clock time that a vendor date spells, None if it spells none."""
    found = re.match(WRITTEN_TIME_PATTERN, text, re.ASCII) if isinstance(text, str) else None
    try:
        return dt.datetime.fromisoformat(f"{found[1]} {found[2]}") if found else None
    except ValueError:
        return None


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is no JSON")


def bars_of(body: str | None, first: dt.date, last: dt.date) -> list[tuple] | None:
    """Time and price fields of the body's bars from ``first`` to ``last``; None if the body is not one JSON array."""
    try:
        elements = json.loads(body or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(elements, list):
        return None
    number = lambda value: float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    timed = ((written_time(e.get("date")), e) for e in elements if isinstance(e, dict))
    return [(ts, *(number(e.get(f)) for f in PRICE_FIELDS)) for ts, e in timed if ts and first <= ts.date() <= last]


class FeedReader(DataSourceReader):
    """Turns filters into requests, and answers into bars."""

    def __init__(self, options: dict[str, str], transport: Callable[..., Response]):
        self.transport, self.options = transport, options
        self.symbols: set[str] | None = None
        self.first, self.last = dt.date.fromisoformat(DEFAULT_START), dt.date.max

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the requests. Spark checks every filter again, as requests only know whole days."""
        for f in filters:
            column = getattr(f, "attribute", ())
            value = getattr(f, "value", None)
            if column == ("symbol",) and isinstance(f, (EqualTo, EqualNullSafe, In)):
                named = {v for v in (value if isinstance(f, In) else [value]) if v is not None}
                self.symbols = named if self.symbols is None else self.symbols & named
            elif column == ("ts",) and isinstance(value, (dt.datetime, dt.date)):
                day = value.date() if isinstance(value, dt.datetime) else value
                if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo, EqualNullSafe)):
                    self.first = max(self.first, day)
                if isinstance(f, (LessThan, LessThanOrEqual, EqualTo, EqualNullSafe)):
                    # Nothing of a day lies before its midnight.
                    midnight = isinstance(f, LessThan) and value == dt.datetime.combine(day, dt.time())
                    self.last = min(self.last, day - dt.timedelta(days=midnight))
            yield f

    def partitions(self) -> Sequence[InputPartition]:
        symbols = self.symbols
        if symbols is None:
            symbols = {s.strip() for s in self.options.get("symbols", "").split(",")} - {""}
            if not symbols:
                raise ValueError("the price feed has no list of instruments: filter by symbol, or set the option symbols")
        last = min(self.last, dt.datetime.now(dt.timezone.utc).date())
        ranges = list(date_ranges(self.first, last, int(self.options.get("months", 12))))
        requests = [(symbol, *days) for symbol in sorted(symbols) for days in ranges]
        size = int(self.options.get("requests_per_task", 8))
        return [InputPartition(requests[k : k + size]) for k in range(0, len(requests), size)] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for symbol, first, last in partition.value:
            request = SimpleNamespace(symbol=symbol, start_date=str(first), end_date=str(last), resample_freq=WIDTH, columns_requested=PRICE_COLUMNS)
            *_, (_, _, answer) = call_vendor(request, self.transport, int(self.options.get("attempts", 3)))
            bars = bars_of(answer.body, first, last) if answer.status == 200 else None
            if bars is None and self.options.get("failed", "fail") != "skip":
                raise RuntimeError(f"no good answer for {symbol} from {first} to {last}: status {answer.status}")
            for bar in bars or ():
                yield symbol, *bar


def open_price_feed(spark: SparkSession, transport: Callable[..., Response], name: str = "price_feed") -> None:
    """Make the vendor that ``transport`` calls readable as ``spark.read.format(name)``.

    Switches on the session setting by which Spark hands filters to Python sources.
    """

    class PriceFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return BAR_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return FeedReader(dict(self.options), transport)

    spark.dataSource.register(PriceFeed)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
