"""The seven-bar golden series and helpers to turn it into DataFrames.

Every value is invented for these tests. The series covers several bars per
day, year boundaries, a zero volume, a one-day year and a one-bar year.
"""

import datetime as dt

from barlytics.schema import BAR_SCHEMA

GOLDEN = [
    ("2021-12-30T15:00:00.000Z", 100.0, 105.0, 95.0, 100.0, 1000.0),
    ("2021-12-30T17:00:00.000Z", 110.0, 112.0, 100.0, 110.0, 2000.0),
    ("2021-12-31T15:00:00.000Z", 121.0, 125.0, 115.0, 120.0, 0.0),
    ("2021-12-31T19:00:00.000Z", 121.0, 132.0, 120.0, 130.0, 4000.0),
    ("2022-01-03T15:00:00.000Z", 96.8, 100.0, 80.0, 80.0, 500.0),
    ("2022-01-03T17:00:00.000Z", 72.6, 80.0, 60.0, 60.0, 800.0),
    ("2023-01-03T15:00:00.000Z", 145.2, 170.0, 140.0, 170.0, 1000.0),
]


def to_ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")


def golden_bars(spark, symbol="SPY", scale=1.0, partitions=1, shuffle=False):
    rows = [(symbol, to_ts(d), o * scale, h * scale, lo * scale, c * scale, v) for d, o, h, lo, c, v in GOLDEN]
    if shuffle:
        rows = rows[3:] + rows[:3][::-1]
    return spark.createDataFrame(rows, BAR_SCHEMA).repartition(partitions)


def landed_rows(spark, rows):
    """Landed-bar rows (symbol, date, o, h, l, c, v, fetched_at)."""
    from barlytics.schema import LANDED_BAR_SCHEMA

    return spark.createDataFrame(rows, LANDED_BAR_SCHEMA)
