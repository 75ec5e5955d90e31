"""Correlations of every pair, without moving the pairs."""

import datetime as dt
import itertools
import random

import numpy as np

from barlytics.operators.correlation import return_correlations
from barlytics.schema import PRINT_SCHEMA


def test_every_pair_is_correlated_and_none_is_shuffled(spark):
    # Made-up prices: one a month, with gaps; one symbol doubles each month and one never moves.
    r, months = random.Random(3), [dt.datetime(2020 + k // 12, k % 12 + 1, 5) for k in range(30)]
    prices = {f"S{k}": {m: r.uniform(5, 50) for m in range(30) if r.random() < 0.9} for k in range(20)}
    prices |= {"doubles": {m: 2.0**m for m in range(30)}, "Ünmoved": {m: 7.0 for m in range(30)}}
    rows = [(k, s, months[m], price, 1, None, [], months[m]) for k, (s, m, price) in enumerate((s, m, p) for s, own in prices.items() for m, p in own.items())]
    found = return_correlations(spark.createDataFrame(rows, PRINT_SCHEMA))
    changes = {s: {m: (own[m] - own[m - 1]) / own[m - 1] for m in own if m - 1 in own} for s, own in prices.items()}
    want = {}
    for a, b in itertools.combinations(sorted(prices), 2):
        both = sorted(changes[a].keys() & changes[b].keys())
        x, y = ([changes[s][m] for m in both] for s in (a, b))
        if len(both) >= 12:
            want[a, b] = (len(both), None if len({*x}) == 1 or len({*y}) == 1 else np.corrcoef(x, y)[0, 1])
    got = found.collect()
    assert len(got) == len(want) > 150 and {(row.symbol_a, row.symbol_b) for row in got} == want.keys()
    for row in got:
        months_in_common, correlation = want[row.symbol_a, row.symbol_b]
        assert row.months == months_in_common and (row.correlation is None) == (correlation is None)
        assert correlation is None or abs(row.correlation - correlation) < 1e-9
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "symbol_b" in line]
