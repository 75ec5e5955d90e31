import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from barlytics.plans import publish
from barlytics.plans.publish import MERGED_BAR_SCHEMA, PUBLISHED_BAR_SCHEMA, merge_payloads_into, publish_bars, read_merged_bars
from barlytics.schema import PAYLOAD_SCHEMA
from barlytics.sources.releases import new_release, read_release
from barlytics.sources.storage import overwrite_parquet, read_parquet

T0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def payload(pid, bars, minutes=0):
    # Vendor responses below are made up for the tests.
    body = "[" + ",".join(f'{{"date":"{d}","open":{c},"high":{c},"low":{c},"close":{c},"volume":1}}' for d, c in bars) + "]"
    return (pid, "SPY", T0 + dt.timedelta(minutes=minutes), "2016-12-31", "120min", "open,high,low,close,volume", 1, 200, body)


def test_overwrite_keeps_only_second_write(spark, scratch):
    path = os.path.join(scratch, "ds")
    schema = T.StructType([T.StructField("x", T.LongType())])
    overwrite_parquet(spark.range(5).toDF("x"), path)
    overwrite_parquet(spark.range(2).toDF("x"), path)
    assert sorted(r["x"] for r in read_parquet(spark, path, schema).collect()) == [0, 1]


def test_merge_rewrites_only_changed_partitions(spark, scratch):
    table = os.path.join(scratch, "bars")
    first = [payload(1, [("2021-01-04T14:00:00.000Z", 1), ("2021-02-01T14:00:00.000Z", 2)])]
    assert sorted(merge_payloads_into(spark, spark.createDataFrame(first, PAYLOAD_SCHEMA), table)) == [("2021", "01"), ("2021", "02")]
    january = os.path.join(table, "year=2021", "month=01")
    january_files = sorted(os.listdir(january))
    # The same payloads again change nothing.
    assert merge_payloads_into(spark, spark.createDataFrame(first, PAYLOAD_SCHEMA), table) == []
    # A later revision of a February bar rewrites February only.
    later = [payload(2, [("2021-02-01T14:00:00.000Z", 5)], minutes=10)]
    assert merge_payloads_into(spark, spark.createDataFrame(later, PAYLOAD_SCHEMA), table) == [("2021", "02")]
    assert sorted(os.listdir(january)) == january_files
    got = {(r["ts"].month, r["close"], r["month"]) for r in read_merged_bars(spark, table).collect()}
    assert got == {(1, 1.0, "01"), (2, 5.0, "02")}
    assert read_merged_bars(spark, table).schema == MERGED_BAR_SCHEMA


def test_publish_bars_rerun_and_empty(spark, scratch):
    rows = [payload(1, [("2021-01-04T14:00:00.000Z", 1), ("2021-01-04T16:00:00.000Z", 2)])]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    out = os.path.join(scratch, "pub")
    first = sorted(tuple(r) for r in publish_bars(spark, df, out).dataset.collect())
    second = sorted(tuple(r) for r in publish_bars(spark, df, out).dataset.collect())
    assert first == second and len(first) == 2
    assert first[0][-3:] == ("2021", "01", "04")
    empty = spark.createDataFrame([payload(2, [])], PAYLOAD_SCHEMA)
    try:
        publish_bars(spark, empty, out)
        raise AssertionError("publishing nothing must fail")
    except RuntimeError:
        pass
    assert read_release(spark, out, "bars", PUBLISHED_BAR_SCHEMA).count() == 2


def test_a_job_that_stops_while_writing_leaves_the_last_release(spark, scratch, monkeypatch):
    out = os.path.join(scratch, "pub")
    publish_bars(spark, spark.createDataFrame([payload(1, [("2021-01-04T14:00:00Z", 1)])], PAYLOAD_SCHEMA), out)
    later = spark.createDataFrame([payload(2, [("2021-01-05T14:00:00Z", 2)], minutes=5)], PAYLOAD_SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(publish, "publish_release", stop)
        with pytest.raises(KeyboardInterrupt):
            publish_bars(spark, later, out)
    assert [r["close"] for r in read_release(spark, out, "bars", PUBLISHED_BAR_SCHEMA).collect()] == [1.0]
    publish_bars(spark, later, out)
    assert [r["close"] for r in read_release(spark, out, "bars", PUBLISHED_BAR_SCHEMA).collect()] == [2.0]


def test_one_fetch_publishes_all_datasets_or_none(spark, scratch):
    out = os.path.join(scratch, "pub")
    schemas = {"bars": PUBLISHED_BAR_SCHEMA, "yearly": publish.YEARLY_SCHEMA, "total_return": publish.TOTAL_SCHEMA}
    bars = [(f"2021-01-{day:02}T14:00:00Z", day) for day in range(1, 26)]
    publish.publish_all_from_one_fetch(spark, spark.createDataFrame([payload(1, bars)], PAYLOAD_SCHEMA), out)
    with pytest.raises(publish.NoBarsDecoded):
        publish.publish_all_from_one_fetch(spark, spark.createDataFrame([payload(2, [], minutes=5)], PAYLOAD_SCHEMA), out)
    assert {name: read_release(spark, out, name, schema).count() for name, schema in schemas.items()} == {"bars": 25, "yearly": 1, "total_return": 1}
    preview = read_release(spark, out, "bars_preview", PUBLISHED_BAR_SCHEMA)
    assert sorted(r["close"] for r in preview.collect()) == list(range(1, 21))


def test_nothing_is_published_before_the_first_release(spark, scratch):
    spark.range(1).write.parquet(f"{new_release(scratch)}/bars")
    with pytest.raises(FileNotFoundError):
        read_release(spark, scratch, "bars", PUBLISHED_BAR_SCHEMA)
