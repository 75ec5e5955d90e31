"""Records with columns from the data, and the bar table's past."""

import datetime as dt
import random
import tracemalloc

import pyarrow as pa

from barlytics.schema import PAYLOAD_SCHEMA
from barlytics.sources.history import bar_history, bars_as_of
from barlytics.sources.records import add_records, long_form, read_records, written_values

T0 = dt.datetime(2024, 1, 2)


def payloads(spark, bodies, minutes=None):
    rows = [(k, "spy ", T0 + dt.timedelta(minutes=(minutes or {}).get(k, k)), "2016-12-31", "120min", "", 1, 200, body) for k, body in bodies.items()]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_a_new_field_becomes_a_column_and_older_records_still_read(spark, scratch):
    # Made-up responses: later ones bring new keys, and values that older columns are too narrow for.
    add_records(payloads(spark, {1: '[{"date": "d", "close": 10, "note": null}, {"close": 2}]', 2: "[", 3: "[]"}), scratch)
    add_records(payloads(spark, {4: '[{"close": 1.50, "Close": 7, "a.b c": true, "payload_id": 1, "n": 12345678901234567}]'}), scratch)
    records, columns = read_records(spark, scratch)
    assert dict(records.dtypes)["close"] == "double" and dict(records.dtypes)["n"] == "bigint" and columns["close"] == "close"
    assert len({c.lower() for c in records.columns}) == len(records.columns) == 9
    cells = sorted(tuple(r) for r in long_form(records, columns).collect())
    assert cells == [
        (1, 0, "close", None, 10.0), (1, 0, "date", "d", None), (1, 1, "close", None, 2.0),
        (4, 0, "Close", None, 7.0), (4, 0, "a.b c", "true", None), (4, 0, "close", None, 1.5), (4, 0, "n", None, 12345678901234567.0), (4, 0, "payload_id", None, 1.0),
    ]
    add_records(payloads(spark, {5: '[{"close": "1.70?"}]'}), scratch)
    texts = {r["payload_id"]: r["text"] for r in long_form(*read_records(spark, scratch)).where("field = 'close' AND bar_index = 0").collect()}
    assert texts == {1: "10", 4: "1.50", 5: "1.70?"}


def test_memory_does_not_grow_with_the_number_of_responses():
    # Made-up responses of 700 records each.
    body = "[" + ",".join(f'{{"date": "d{k}", "close": {k}.50, "note": null}}' for k in range(700)) + "]"

    def peak(responses):
        batch = pa.RecordBatch.from_pydict({"payload_id": range(responses), "body": [body] * responses})
        tracemalloc.start()
        seen = 0
        for out in written_values(iter([batch])):
            assert out["bar_index"][0].as_py() == seen % 700 and out["values"][0].as_py() == [("date", f"d{seen % 700}"), ("close", f"{seen % 700}.50")]
            seen += len(out)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert seen == 700 * responses
        return most

    assert peak(80) < 1.5 * peak(8)


def test_any_past_state_can_be_read(spark):
    # Made-up fetches: some share their request time, some lack a bar or repeat it.
    r = random.Random(2)
    minutes, bodies = {k: r.randrange(12) for k in range(25)}, {}
    for k in minutes:
        bars = [(hour, r.choice(["1", "2", "null"])) for hour in r.choices(range(10, 14), k=4)]
        bodies[k] = "[" + ",".join(f'{{"date": "2024-01-02T{hour}:00:00Z", "close": {close}}}' for hour, close in bars) + "]"
    history = bar_history(payloads(spark, bodies, minutes)).cache()
    for minute in range(-1, 13):
        known = {}
        for _, k in sorted((at, k) for k, at in minutes.items() if at <= minute):
            known |= {bar.split("T")[1][:2]: bar.split('"close": ')[1].strip("}]") for bar in bodies[k].split(",{")}
        rows = bars_as_of(history, T0 + dt.timedelta(minutes=minute)).collect()
        assert len(rows) == len(known)
        assert {str(row["ts"].hour): row["close"] for row in rows} == {hour: None if c == "null" else float(c) for hour, c in known.items()}
