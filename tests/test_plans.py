"""Plan shape: no Python in the hot path, pushdown, and aggregation strategy."""

import os

import pytest

from barlytics.plans import bar_queries as bq
from barlytics.plans import print_queries as tq


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [bq.current_bars, bq.yearly_return, bq.running_mean, bq.trailing_mean, bq.open_return, tq.resample_ohlcv, tq.ticks_yearly_return, tq.bar_features],
)
def test_no_python_udf(spark, data_root, query):
    text = plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_total_return_does_not_sort(spark, data_root):
    text = plan(bq.total_return(spark, os.path.join(data_root, "sf0.001")))
    # No global sort: no range partitioning and no sort with global=true.
    assert "rangepartitioning" not in text and "], true, 0" not in text


def test_flagship_is_one_hash_aggregate(spark, data_root):
    text = plan(tq.ticks_yearly_return(spark, os.path.join(data_root, "sf0.001")))
    assert "SortAggregate" not in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.0)]" in text


def test_start_date_reaches_the_scan(spark, data_root):
    text = plan(bq.filter_start_date(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(date,2016-12-31)" in text
