"""Vendor requests: planning, retries, landing, and a refresh from request to published bars."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from barlytics.plans.publish import refresh_bars
from barlytics.schema import LANDED_BAR_SCHEMA
from barlytics.sources.feed_table import date_ranges, open_price_feed
from barlytics.sources.price_feed import Response, fetch_responses, land_responses, plan_requests


def listed(spark, *symbols):
    return spark.createDataFrame([(s, None) for s in symbols], "symbol string, delisted_on date")


def test_ranges_resume_and_do_not_overlap(spark):
    resumed = spark.createDataFrame([("AAA", dt.date(2021, 6, 1)), ("BBB", dt.date(2022, 1, 1))], "symbol string, next_start_date date")
    plan = plan_requests(listed(spark, "AAA", "BBB", "CCC"), resumed, "2020-01-31", "2021-12-31", months=12)
    got = sorted((r["symbol"], r["start_date"], r["end_date"]) for r in plan.collect())
    assert got == [("AAA", "2021-06-01", "2021-12-31"), ("CCC", "2020-01-31", "2021-01-30"), ("CCC", "2021-01-31", "2021-12-31")]


@pytest.mark.parametrize("months", [1, 2, 12])
def test_every_day_is_requested_once(spark, months):
    first_days = [dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in (0, 27, 28, 29, 30, 58, 89, 364)]
    for last in (dt.date(2023, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 30)):
        resumed = spark.createDataFrame([(f"S{k}", day) for k, day in enumerate(first_days)], "symbol string, next_start_date date")
        plan = plan_requests(listed(spark, *[f"S{k}" for k in range(len(first_days))]), resumed, end=last, months=months).collect()
        for k, first in enumerate(first_days):
            asked = [(dt.date.fromisoformat(r["start_date"]), dt.date.fromisoformat(r["end_date"])) for r in plan if r["symbol"] == f"S{k}"]
            days = sorted(a + dt.timedelta(days=i) for a, b in asked for i in range((b - a).days + 1))
            assert days == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
            assert sorted(asked) == list(date_ranges(first, last, months))


def test_filters_on_the_feed_decide_what_is_requested(spark, scratch):
    # Made-up answers with one bar a day, a broken one, and a log of the requests.
    def vendor(request):
        first, last = dt.date.fromisoformat(request.start_date), dt.date.fromisoformat(request.end_date)
        with open(f"{scratch}/{request.symbol}-{first}", "x") as log:
            log.write(str(last))
        days = [first + dt.timedelta(days=k) for k in range(-1, (last - first).days + 2)]
        return Response(200, json.dumps([{"date": f"{day}T14:00:00.000Z", "close": 1} for day in days] + [{"date": "N/A"}, 3]) if request.symbol != "BAD" else "[")

    open_price_feed(spark, vendor)
    feed = spark.read.format("price_feed").options(months=1, failed="skip").load()
    bars = feed.where("symbol IN ('AAA', 'BAD') AND ts >= TIMESTAMP_NTZ'2023-01-30 15:00:00' AND ts < TIMESTAMP_NTZ'2023-03-02'")
    got = sorted((r["symbol"], r["ts"].date(), r["close"], r["volume"]) for r in bars.collect())
    assert got == [("AAA", dt.date(2023, 1, 31) + dt.timedelta(days=k), 1.0, None) for k in range(30)]
    assert sorted(os.listdir(scratch)) == [f"{s}-{day}" for s in ("AAA", "BAD") for day in ("2023-01-30", "2023-02-28")]
    with pytest.raises(Exception, match="no good answer"):
        spark.read.format("price_feed").load().where("symbol = 'BAD' AND ts > TIMESTAMP_NTZ'2025-01-01'").collect()
    with pytest.raises(Exception, match="filter by symbol"):
        spark.read.format("price_feed").load().collect()
    assert {r["symbol"] for r in feed.where("symbol = 'CCC' AND ts >= current_date()").collect()} == {"CCC"}


def test_throttled_calls_are_retried_and_sent_once(spark, scratch):
    calls = spark.sparkContext.accumulator(0)

    def busy_at_first(request):
        busy_at_first.calls = getattr(busy_at_first, "calls", {})
        n = busy_at_first.calls[request.symbol] = busy_at_first.calls.get(request.symbol, 0) + 1
        calls.add(1)
        return Response(429, None) if n == 1 else Response(200, "[]")

    fetched = fetch_responses(plan_requests(listed(spark, "AAA", "BBB")), busy_at_first, backoff_seconds=0)
    stored = land_responses(fetched, f"{scratch}/responses")
    for _ in range(2):
        assert sorted((r["symbol"], r["attempt"], r["http_status"]) for r in stored.collect()) == [("AAA", 1, 429), ("AAA", 2, 200), ("BBB", 1, 429), ("BBB", 2, 200)]
    assert calls.value == 4


def test_refresh_adds_only_what_is_missing(spark, scratch):
    fetched_at = dt.datetime(2022, 1, 3, 12)
    landed = spark.createDataFrame([("aaa ", "2021-12-30T14:00:00Z", 1.0, 1.0, 1.0, 1.0, 5.0, fetched_at)], LANDED_BAR_SCHEMA)
    resumed = spark.createDataFrame([("AAA", dt.date(2021, 12, 31))], "symbol string, next_start_date date")
    # Invented vendor answers: an old bar, a repeated one, and an error page.
    body = '[{"date":"2021-12-30T14:00:00Z","close":9},{"date":"2021-12-31T14:00:00Z","close":2},{"date":"2021-12-31T14:00:00Z","close":3}]'

    def vendor(request):
        return Response(200, body if request.symbol == "AAA" else "<html>")

    result = refresh_bars(spark, landed, plan_requests(listed(spark, "AAA", "BBB"), resumed), vendor, scratch)
    got = result.dataset.orderBy("ts").select("symbol", F.col("ts").cast("string"), "close", "Datetime").collect()
    assert [tuple(r) for r in got] == [("AAA", "2021-12-30 14:00:00", 1.0, "2021-12-30"), ("AAA", "2021-12-31 14:00:00", 3.0, "2021-12-31")]
    assert [(r["symbol"], r["reason"]) for r in result.rejects.collect()] == [("BBB", "malformed")]
