import datetime as dt

import pytest
from golden import golden_bars

from barlytics.operators.features import high_volume_ratio
from barlytics.operators.profile import typed_profile
from barlytics.operators.resample import DAY, resample_bars
from barlytics.operators.returns import FIRST_BAR, endpoint_closes, total_return, yearly_return
from barlytics.operators.windows import open_return, running_mean, trailing_mean

TOL = 1e-6


def by_ts(df, col):
    return [r[col] for r in df.orderBy("ts").collect()]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= TOL


@pytest.mark.parametrize("bucket", [None, "month", "year"])
@pytest.mark.parametrize("partitions,shuffle", [(1, False), (7, True)])
def test_running_mean_and_open_return(spark, bucket, partitions, shuffle):
    bars = golden_bars(spark, partitions=partitions, shuffle=shuffle)
    means = by_ts(running_mean(bars, bucket=bucket, scale=6), "moving_average")
    assert all(close(a, b) for a, b in zip(means, [100, 105, 110, 115, 108, 100, 110]))
    rets = by_ts(open_return(bars, bucket=bucket), "open_return")
    assert all(close(a, b) for a, b in zip(rets, [None, 0.1, 0.1, 0.0, -0.2, -0.25, 1.0]))


@pytest.mark.parametrize("bucket", [None, "month"])
def test_trailing_mean_matches_brute_force(spark, bucket):
    bars = golden_bars(spark, partitions=3, shuffle=True)
    got = trailing_mean(bars, n=3, bucket=bucket, scale=6).orderBy("ts").collect()
    closes = [100, 110, 120, 130, 80, 60, 170]
    for i, row in enumerate(got):
        window = closes[max(0, i - 2) : i + 1]
        assert close(row["trailing_mean"], sum(window) / len(window))
        assert row["bars_used"] == len(window)


def test_high_volume_ratio(spark):
    got = by_ts(high_volume_ratio(golden_bars(spark)), "hv_ratio")
    expected = [0.105, 0.056, None, 0.033, 0.2, 0.1, 0.17]
    assert all(close(a, b) for a, b in zip(got, expected))


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_yearly_return_both_anchors(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        bars = golden_bars(spark, partitions=7, shuffle=True)
        day = {r["year"]: r["ytd"] for r in yearly_return(bars).collect()}
        first = {r["year"]: r["ytd"] for r in yearly_return(bars, anchor=FIRST_BAR).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert close(day["2021"], 18.181818) and close(day["2022"], 0) and close(day["2023"], 0)
    assert close(first["2021"], 30) and close(first["2022"], -25) and close(first["2023"], 0)


def test_total_return_and_endpoints(spark):
    bars = golden_bars(spark, partitions=7, shuffle=True)
    ends = endpoint_closes(bars).collect()[0]
    assert ends["first_close"] == 100 and ends["last_close"] == 170
    assert close(total_return(bars).collect()[0]["total_return_percentage"], 70)
    assert close(total_return(bars, keys=()).collect()[0]["total_return_percentage"], 70)


def test_two_symbols_do_not_mix_and_scale_free(spark):
    bars = golden_bars(spark, "AAA").unionByName(golden_bars(spark, "BBB", scale=2.0))
    tr = {r["symbol"]: r["total_return_percentage"] for r in total_return(bars).collect()}
    assert close(tr["AAA"], 70) and close(tr["BBB"], 70)
    rets = open_return(bars).where("symbol = 'BBB'").orderBy("ts").collect()
    assert rets[0]["open_return"] is None and close(rets[1]["open_return"], 0.1)


def test_profile_and_daily_resample(spark):
    prof = {r["field"]: r for r in typed_profile(golden_bars(spark)).collect()}
    c = prof["close"]
    assert c["n"] == 7 and close(c["mean"], 110) and close(c["stddev"], 35.590261)
    assert c["min"] == 60 and c["max"] == 170
    day = resample_bars(golden_bars(spark), DAY).where("ts = timestamp_ntz'2021-12-30 00:00:00'").collect()[0]
    assert (day["open"], day["high"], day["low"], day["close"], day["volume"], day["bars"]) == (100, 112, 95, 110, 3000, 2)


def test_zero_base_and_null_close(spark):
    from barlytics.schema import BAR_SCHEMA

    t = dt.datetime
    rows = [
        ("Z", t(2022, 1, 3, 14), 0.0, 1.0, 0.0, 0.0, 10.0),
        ("Z", t(2022, 1, 4, 14), 5.0, 6.0, 4.0, 5.0, 10.0),
        ("N", t(2022, 1, 3, 14), 1.0, 1.0, 1.0, None, 10.0),
        ("N", t(2022, 1, 4, 14), 1.0, 1.0, 1.0, 3.0, 10.0),
        ("N", t(2022, 1, 5, 14), 1.0, 1.0, 1.0, 5.0, 10.0),
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    tr = {r["symbol"]: r["total_return_percentage"] for r in total_return(bars).collect()}
    assert tr["Z"] is None and tr["N"] is None
    rets = open_return(bars).where("symbol = 'Z'").orderBy("ts").collect()
    assert rets[1]["open_return"] is None
    means = running_mean(bars.where("symbol = 'N'"), scale=6).orderBy("ts").collect()
    assert [m["moving_average"] for m in means] == [None, 3.0, 4.0]


def test_tied_times_share_running_mean(spark):
    from barlytics.schema import BAR_SCHEMA

    t = dt.datetime(2022, 1, 3, 14)
    rows = [("T", t, 1.0, 1.0, 1.0, 10.0, 1.0), ("T", t, 1.0, 1.0, 1.0, 20.0, 1.0), ("T", t + dt.timedelta(hours=2), 1.0, 1.0, 1.0, 30.0, 1.0)]
    got = running_mean(spark.createDataFrame(rows, BAR_SCHEMA), scale=6).orderBy("ts", "close").collect()
    assert [r["moving_average"] for r in got] == [15.0, 15.0, 20.0]
