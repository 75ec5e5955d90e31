"""Runs of repeated words against a search over all starts and periods."""

import random

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from barlytics.llm import words
from barlytics.llm.periodic_runs import collapse_runs


def all_runs(text, least):
    text, runs = text.split(), []
    for q in range(1, len(text) // 2 + 1):
        start = 0
        for end in range(q, len(text) + 1):
            if end == len(text) or text[end] != text[end - q]:
                part = text[start:end]
                if len(part) >= max(least, 2 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                    runs.append((start, len(part), q))
                start = end - q + 1
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return runs, " ".join(w for k, w in enumerate(text) if k not in gone)


def texts(seed):
    """Made-up texts over few words, half of them with a part that repeats."""
    r = random.Random(seed)
    out = [None, "", " \n\t ", "one", "é é", "x " * 500, "long" * 40 + " b " + "long" * 40]
    for _ in range(150):
        words = r.choices("abcdefghij"[: r.choice([1, 2, 3, 10])], k=r.randrange(60))
        a, p = r.randrange(len(words) + 1), r.randrange(1, 9)
        out.append("  ".join(words[:a] + (words[a : a + p] * 20)[: r.randrange(60)] + words[a:]))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 12:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return [*out, fibonacci[-1]]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_a_search_over_all_periods(spark, least):
    made = texts(least)
    rows = spark.createDataFrame(list(enumerate(made)), "id long, text string").repartition(2)
    found = dict(rows.select("id", collapse_runs(F.col("text"), least).alias("found")).collect())
    for k, text in enumerate(made):
        assert ([tuple(run) for run in found[k]["runs"]], found[k]["collapsed"]) == all_runs(text or "", least)


def test_word_codes_tell_regular_words_apart():
    # Two words of a's and b's in which a polynomial modulo a power of two sees no difference.
    pair = ["a"]
    for _ in range(11):
        pair = [pair[0] + pair[0].translate({97: 98, 98: 97})]
    one = pair[0]
    part = next(words.slices(pa.array([one, one.translate({97: 98, 98: 97}), one])))
    a, b, c = words.word_codes(part.data, part.bounds[:-1], part.bounds[1:]).tolist()
    assert a == c != b
