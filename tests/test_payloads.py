import datetime as dt

from barlytics.schema import PAYLOAD_SCHEMA
from barlytics.sources.payloads import is_good_payload, decode_elements, infer_element_schema, merge_fetches, rejected_payloads

T0 = dt.datetime(2024, 1, 2, 0, 0, tzinfo=dt.timezone.utc)


def payload(pid, body, status=200, minutes=0, symbol="spy ", freq="120min"):
    # Vendor responses below are made up for the tests.
    return (pid, symbol, T0 + dt.timedelta(minutes=minutes), "2016-12-31", freq, "open,high,low,close,volume", 1, status, body)


BAR = '{"date":"2021-12-30T14:00:00.000Z","open":1,"high":2.0,"low":0.5,"close":1.5,"volume":100}'


def test_rejects_and_reasons(spark):
    rows = [
        payload(1, "[" + BAR + "]"),
        payload(2, "[]"),
        payload(3, '{"detail": "no"}'),
        payload(4, "[" + BAR[:40]),
        payload(5, None, status=None),
        payload(6, '{"detail":"Ticker not found"}', status=404),
        payload(7, "[" + BAR + "] trailing"),
        payload(8, "<html>502</html>", status=502),
    ]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    reasons = {r["payload_id"]: r["reason"] for r in rejected_payloads(df).collect()}
    assert reasons == {3: "malformed", 4: "malformed", 5: "no_response", 6: "http_error", 7: "malformed", 8: "http_error"}
    assert {r["symbol"] for r in rejected_payloads(df).collect()} == {"SPY"}
    bars = decode_elements(df).collect()
    assert [(b["payload_id"], b["bar_index"]) for b in bars] == [(1, 0)]
    b = bars[0]
    assert b["ts"] == dt.datetime(2021, 12, 30, 14, 0) and b["open"] == 1.0 and b["volume"] == 100.0


def test_written_time_spellings(spark):
    dates = ["2021-12-30T14:00:00.000Z", "2021-12-30T14:00:00+00:00", "2021-12-30 14:00:00", "N/A", "", "2021-02-30 14:00:00", "2021-12-30"]
    body = "[" + ",".join(f'{{"date":"{d}","close":1}}' for d in dates) + ',{"date":null,"close":2}]'
    df = spark.createDataFrame([payload(1, body)], PAYLOAD_SCHEMA)
    got = [r["ts"] for r in decode_elements(df).orderBy("bar_index").collect()]
    t = dt.datetime(2021, 12, 30, 14, 0)
    assert got == [t, t, t, None, None, None, None, None]


def test_merge_prefers_latest_request_then_last_position(spark):
    older = "[" + BAR.replace('"close":1.5', '"close":1') + "]"
    newer = "[" + BAR.replace('"close":1.5', '"close":2') + "," + BAR.replace('"close":1.5', '"close":3') + "]"
    rows = [payload(10, newer, minutes=5), payload(11, older, minutes=1), payload(12, "[" + BAR + "]", minutes=9, freq="1day")]
    merged = merge_fetches(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).collect()
    assert len(merged) == 1
    m = merged[0]
    assert (m["symbol"], m["close"], m["payload_id"], m["bar_index"]) == ("SPY", 3.0, 10, 1)


def test_infer_schema_types(spark):
    body = '[{"date":"2021-12-30","open":1,"close":2.0,"v":1e5,"n":null,"s":"2.0"},{"open":2,"close":null,"n":null}]'
    df = spark.createDataFrame([payload(1, body), payload(2, '{"detail": "x"}')], PAYLOAD_SCHEMA)
    got = {r["field"]: (r["data_type"], r["non_null"]) for r in infer_element_schema(df).collect()}
    assert got == {
        "date": ("string", 1),
        "open": ("bigint", 2),
        "close": ("double", 1),
        "v": ("double", 1),
        "n": ("string", 0),
        "s": ("string", 1),
    }


def test_only_one_whole_array_is_a_good_body(spark):
    # Made-up response bodies.
    bodies = {
        "[]": True,
        '\n [{"date": "2024-01-02", "close": 1}] \r\n': True,
        "[1][2]": False,
        "[1] x]": False,
        "[1, 2": False,
        '{"detail": "no"}': False,
        "<html>[]</html>": False,
        "": False,
        "[1], [2]": False,
    }
    rows = spark.createDataFrame([(b, 200) for b in bodies], "body string, http_status int")
    assert {r["body"]: r["good"] for r in rows.select("body", is_good_payload().alias("good")).collect()} == bodies
