"""Queries without reference SQL, checked against brute-force computations."""

import math
import os

import pytest

from compare import duckdb_result

from barlytics.plans import bar_queries as bq
from barlytics.plans import print_queries as tq


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_close_quantiles_rank_bound(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    closes = bq.current_bars(spark, tables_dir).select("symbol", "close").toPandas()
    got = bq.approx_close_quantiles(spark, tables_dir).toPandas().set_index("symbol")
    for symbol, group in closes.groupby("symbol"):
        values = sorted(v for v in group["close"] if v == v)
        n = len(values)
        row = got.loc[symbol]
        assert row["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            if n == 0:
                assert row[col] != row[col]
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_daily_breadth_within_five_percent(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    prints = spark.read.parquet(f"{tables_dir}/ticks.parquet").select("tick_id", "symbol", "ts").toPandas()
    prints = prints.drop_duplicates("tick_id")
    prints["trade_date"] = prints["ts"].dt.date
    exact = prints.groupby("trade_date").agg(ticks=("tick_id", "size"), symbols=("symbol", "nunique"))
    got = tq.approx_distinct_symbols_per_day(spark, tables_dir).toPandas().set_index("trade_date")
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        assert got.loc[day, "ticks"] == row["ticks"]
        assert abs(got.loc[day, "symbols"] - row["symbols"]) <= 0.05 * row["symbols"]


def test_text_profile_parses_to_typed_profile(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    text = {r["summary"]: r for r in bq.profile_columns(spark, tables_dir).collect()}
    typed = {r["field"]: r for r in bq.profile_columns_typed(spark, tables_dir).collect()}
    assert set(text) == {"count", "mean", "stddev", "min", "max"}
    for field, row in typed.items():
        assert int(text["count"][field]) == row["n"]
        for stat, key in (("mean", "mean"), ("stddev", "stddev"), ("min", "min"), ("max", "max")):
            if row[key] is None:
                assert text[stat][field] is None
            else:
                assert math.isclose(float(text[stat][field]), row[key], rel_tol=1e-9)


def test_activity_of_periods_is_close_to_exact(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = {(r["period"], str(r["period_start"])): r for r in tq.activity_by_period(spark, tables_dir).collect()}
    exact = duckdb_result(
        tables_dir,
        """SELECT period, CAST(date_trunc(period, ts) AS DATE) AS period_start, count(*) AS ticks, count(DISTINCT symbol) AS symbols, list(size ORDER BY size) AS sizes
        FROM (SELECT DISTINCT tick_id, symbol, ts, size FROM ticks), (VALUES ('month'), ('year')) p(period) GROUP BY ALL""",
    )
    assert len(got) == len(exact)
    for r in exact.itertuples():
        found, sizes = got[r.period, str(r.period_start)], [int(s) for s in r.sizes if s == s and s is not None]
        assert found["ticks"] == r.ticks and abs(found["symbols"] - r.symbols) <= 0.05 * r.symbols
        ranks = [k for k, size in enumerate(sizes, 1) if size == found["median_size"]]
        assert min(abs(k - -(-len(sizes) // 2)) for k in ranks) <= 0.02 * len(sizes)
