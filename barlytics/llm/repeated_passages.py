"""Removing byte passages that an earlier document has already.

Suffixes of all texts are compared by their first LENGTH bytes: a passage is
repeated if the same bytes begin a suffix of a document with a smaller id.
Sorting every suffix would move the corpus fifty times over, so most are
settled in larger units, without losing any. A text that equals an earlier one
goes as a whole. The others take three steps.

1. Each LENGTH-byte string is represented by the smallest hash among its short
   substrings, a value it has wherever it stands. Suffixes whose value occurs
   in one document only are unique.
2. Neighbouring suffixes with one value form a run. A run whose bytes an
   earlier document has as a run too is repeated as a whole.
3. Of the runs left, those that share their value with a run of another
   document are sent to where that value is compared, suffix by suffix. The first document that has a string
   never loses its run in step 2, so no repetition is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.words import Texts, hashes, prefix_sums, slices, spread

LENGTH = 50
SUBSTRING = 20
# Bits kept of a representative value. Values that agree by chance only cost a comparison.
VALUE_BITS = np.uint64((1 << 48) - 1)
RUNS_TYPE = "array<struct<value:bigint,code:bigint,start:int,size:int>>"
PASSAGES_TYPE = "array<struct<value:bigint,start:int,passage:binary>>"
REMOVED_TYPE = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def _runs(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rolling sums, and start, size and value of every run of suffixes of at least LENGTH bytes."""
    rolling, n = part.rolling(), len(part.data)
    if n < LENGTH:
        none = np.zeros(0, dtype=np.int64)
        return rolling, none, none, none.view(np.uint64)
    at = np.arange(n - SUBSTRING + 1)
    lowest, reach, width = hashes(rolling, at, at + SUBSTRING), 1, LENGTH - SUBSTRING + 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    # The suffixes of a text that are long enough, and where a run begins among them.
    first, last = part.bounds[:-1], part.bounds[1:] - LENGTH
    long = last >= first
    change = np.zeros(len(lowest) + 1, dtype=np.int64)
    change[first[long]] += 1
    change[last[long] + 1] -= 1
    room = np.cumsum(change)[:-1] > 0
    new = np.append(True, lowest[1:] != lowest[:-1])
    new[first[long]] = True
    new[1:] |= room[1:] != room[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(lowest)))
    inside = room[starts]
    return rolling, starts[inside], sizes[inside], lowest[starts[inside]] & VALUE_BITS


def _joined(parts: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)


def _lists(values: pa.Array, counts: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(prefix_sums(np.array(counts, dtype=np.int64)), type=pa.int32()), values)


def _values(texts: pa.Array) -> pa.Array:
    """The distinct representative values of each text."""
    found, counts = [], []
    for part in slices(texts):
        _, starts, _, values = _runs(part)
        bounds = np.searchsorted(starts, part.bounds)
        own = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]
        found += own
        counts += map(len, own)
    return _lists(pa.array(_joined(found, np.uint64).view(np.int64)), counts)


def _shared_runs(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """Each text's runs whose value is among its ``shared`` ones, with a hash of all their bytes."""
    columns, counts = [[], [], [], []], []
    for part in slices(texts):
        rolling, starts, sizes, values = _runs(part)
        bounds = np.searchsorted(starts, part.bounds)
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            among = shared[part.first + k].values
            hit = a + np.flatnonzero(np.isin(values[a:b], np.asarray(among).view(np.uint64))) if among is not None and len(among) else np.zeros(0, dtype=np.int64)
            codes = hashes(rolling, starts[hit], starts[hit] + sizes[hit] + LENGTH - 1)
            for column, own in zip(columns, (values[hit].view(np.int64), codes.view(np.int64), starts[hit] - part.bounds[k], sizes[hit])):
                column.append(own)
            counts.append(len(hit))
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return _lists(pa.StructArray.from_arrays([pa.array(_joined(c, np.int64), type=kind) for c, kind in zip(columns, kinds)], names=["value", "code", "start", "size"]), counts)


def _chosen(runs: pa.ListScalar, is_open: bool, *names: str) -> list[np.ndarray]:
    """Fields of the runs that are settled as repeated, or of those still open."""
    if runs.values is None:
        return [np.zeros(0, dtype=np.int64) for _ in names]
    chosen = runs.values.field("open").to_numpy(zero_copy_only=False) == is_open
    return [np.asarray(runs.values.field(name), dtype=np.int64)[chosen] for name in names]


def _open_passages(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Value, start and bytes of each open run."""
    columns, passages, counts = [[], [], []], [], []
    for part in slices(texts):
        for k in range(len(part)):
            values, starts, sizes = _chosen(runs[part.first + k], True, "value", "start", "size")
            lengths = sizes + LENGTH - 1
            for column, own in zip(columns, (values, starts, lengths)):
                column.append(own)
            passages.append(part.data[spread(starts + part.bounds[k], lengths)])
            counts.append(len(starts))
    values, starts, lengths = (_joined(c, np.int64) for c in columns)
    ends = pa.array(prefix_sums(lengths), type=pa.int32())
    binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, ends.buffers()[1], pa.py_buffer(_joined(passages, np.uint8))])
    return _lists(pa.StructArray.from_arrays([pa.array(values), pa.array(starts, type=pa.int32()), binary], names=["value", "start", "passage"]), counts)


def _removed(texts: pa.Array, copies: pa.Array, runs: pa.Array, suffixes: pa.Array) -> pa.Array:
    rows = []
    for text, copy, whole, single in zip(texts, copies, runs, suffixes):
        data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
        starts, sizes = _chosen(whole, False, "start", "size")
        if copy.as_py() and len(data) >= LENGTH:
            starts, sizes = np.array([0]), np.array([len(data) - LENGTH + 1])
        at = np.asarray(single.values if single.is_valid else [], dtype=np.int64)
        change = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(change, np.concatenate([starts, at]), 1)
        np.add.at(change, np.concatenate([starts + sizes - 1, at]) + LENGTH, -1)
        gone = np.cumsum(change)[:-1] > 0
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
        rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int(spans), "kept": data[~gone].tobytes()})
    return pa.array(rows, type=pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _settle(runs: DataFrame) -> DataFrame:
    """Runs that an earlier document has too, and as ``open`` those whose suffixes must be compared singly."""
    same_bytes, same_value = Window.partitionBy("value", "code"), Window.partitionBy("value")
    # Both windows work on this one partitioning.
    judged = runs.repartition("value").withColumn("open", F.min("id").over(same_bytes) == F.col("id"))
    own = F.when(F.col("open"), F.col("id"))
    among = judged.withColumn("low", F.min(own).over(same_value)).withColumn("high", F.max(own).over(same_value))
    return among.where("NOT open OR low < high").select("id", F.when(F.col("open"), F.col("value")).otherwise(0).alias("value"), "start", "size", "open")


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain.

    A byte goes if a LENGTH-byte string that covers it also starts in a
    document with a smaller id. Documents are judged as they came, not by what
    is left of others. Null texts count as empty; rows without an id stay
    whole. Different texts that share an id are documents of their own, in order
    of their digests. Other columns are ignored.
    """

    def per_text(function, kind: str, *columns: str):
        # Spark repeats a deterministic function for every column that uses its result.
        return F.arrow_udf(function, kind).asNondeterministic()(*columns)

    texts, name = docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id"
    digest = F.md5(F.coalesce("text", F.lit("")))
    if not texts.where("id IS NOT NULL").groupBy("id").agg(F.min(digest).alias("least"), F.max(digest).alias("most")).where("least < most").isEmpty():
        texts, name = texts.withColumn("id", F.when(F.col("id").isNotNull(), F.struct("id", digest.alias("digest")))), "id.id"
    originals = texts.where("id IS NOT NULL").groupBy(F.md5("text")).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("original")).distinct()
    # Everything is joined to the texts by id from the left, so that Spark shuffles them once.
    texts = texts.join(originals, "id", "left").withColumn("copy", F.col("id").isNotNull() & F.col("original").isNull())
    own = F.when(F.col("original"), F.col("text"))
    values = texts.select("id", per_text(_values, "array<bigint>", own).alias("values")).select("id", F.explode("values").alias("value"))
    same = Window.partitionBy("value")
    in_others = values.withColumn("low", F.min("id").over(same)).withColumn("high", F.max("id").over(same)).where("low < high")
    shared = in_others.groupBy("id").agg(F.collect_list("value").alias("shared"))
    runs = texts.join(shared, "id", "left").select("id", per_text(_shared_runs, RUNS_TYPE, own, "shared").alias("runs")).select("id", F.inline("runs"))
    settled = _settle(runs).groupBy("id").agg(F.collect_list(F.struct("value", "start", "size", "open")).alias("runs"))
    with_runs = texts.join(settled, "id", "left")
    passages = with_runs.select("id", per_text(_open_passages, PASSAGES_TYPE, own, "runs").alias("passages")).select("id", F.inline("passages"))
    # Built-in functions keep the partitioning by value, which a Python function would hide from the window.
    places = passages.repartition("value").withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("passage") - LENGTH)))
    suffixes = places.select("id", "value", (F.col("start") + F.col("at")).alias("start"), F.xxhash64(F.substring("passage", F.col("at") + 1, LENGTH)).alias("code"))
    repeated = suffixes.withColumn("low", F.min("id").over(Window.partitionBy("value", "code"))).where("low < id").groupBy("id").agg(F.collect_list("start").alias("suffixes"))
    removed = per_text(_removed, REMOVED_TYPE, "text", "copy", "runs", "suffixes")
    return with_runs.join(repeated, "id", "left").select(F.col(name).alias(key), removed.alias("r")).select(key, "r.*")
