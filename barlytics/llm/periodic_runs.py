"""Finding stretches of words that repeat themselves, and cutting each down to one period.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that no neighbouring word extends. Its first two periods begin
suffixes of the text with a common prefix of at least q words, so runs show
where such suffixes stand close together.

The suffixes of each text are sorted by prefix doubling. Then classes of them
are united in order of falling common prefix, as in Kruskal's algorithm: a
class is an ordered set of positions, and two positions that become neighbours
in it at a distance within their common prefix are the seed of a run. Only
suffixes whose first words occur again in their text can take part. Texts are
sorted many at a time, in flat arrays.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.llm.words import SEPARATOR, Texts, mix, prefix_sums, slices, spread, word_codes

MIN_LENGTH = 12
# Up to this size a set is put into another position by position; larger ones are merged as a whole.
SMALL_SET = 32
RUNS_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_windows(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next ``width`` words stand elsewhere in the same text too."""
    code = mix(text.astype(np.uint64))[: max(0, len(words) - width + 1)]
    for k in range(width):
        code = mix(code ^ words[k : k + len(code)])
    order = np.argsort(code)
    again = code[order[1:]] == code[order[:-1]]
    found = np.zeros(len(code), dtype=bool)
    found[order[1:][again]] = True
    found[order[:-1][again]] = True
    return np.flatnonzero(found & (words[: len(code)] != 0))


def common_prefixes(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours among each text's sorted suffixes that share ``width`` words or more: both positions and how many they share.

    Each text must end with ``width`` words of value 0.
    """
    repeated = repeated_windows(words, text, width)
    # Where the next words of a repeated window begin is sorted along, to tell such windows apart.
    at = np.union1d(repeated, repeated + width)
    place = np.full(len(words) + 1, -1, dtype=np.int32)
    place[at] = np.arange(len(at))
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    columns = [text[at], *(padded[at + k] for k in range(width))]
    order = np.lexsort(columns[::-1])
    new = np.append(True, np.logical_or.reduce([c[order[1:]] != c[order[:-1]] for c in columns])) if len(at) else np.zeros(0, dtype=bool)
    # A rank is the place of the first suffix of a group that agrees so far.
    rank = np.empty(len(at), dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    ranks, length = [rank], width
    while len(tied := np.flatnonzero(np.bincount(rank, minlength=len(at))[rank] > 1)):
        following = rank[place[at[tied] + length]]
        order = np.lexsort((following, rank[tied]))
        tied, following = tied[order], following[order]
        group = np.append(True, rank[tied[1:]] != rank[tied[:-1]])
        new = group | np.append(True, following[1:] != following[:-1])
        number = np.arange(len(tied))
        inside = np.maximum.accumulate(np.where(new, number, 0)) - np.maximum.accumulate(np.where(group, number, 0))
        rank = rank.copy()
        rank[tied] += inside.astype(np.int32)
        ranks.append(rank)
        length *= 2
    suffixes = np.empty(len(at), dtype=np.int64)
    suffixes[rank] = np.arange(len(at))
    a, b = suffixes[:-1], suffixes[1:]
    same = ranks[0][a] == ranks[0][b]
    a, b = at[a[same]], at[b[same]]
    shared = np.zeros(len(a), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        left, right = place[a + shared], place[b + shared]
        equal = (left >= 0) & (right >= 0) & (ranks[level][left] == ranks[level][right])
        shared += equal * (width << level)
    for _ in range(width - 1):
        going = padded[a + shared] == padded[b + shared]
        shared += going
    return a, b, shared


def run_seeds(a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Start, period and common prefix of the two positions of every seed."""
    order = np.argsort(-shared, kind="stable")
    numbers, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    sets = [[x] for x in numbers.tolist()]
    parent = list(range(len(sets)))
    seeds = []
    for x, y, common in zip(flat[: len(a)][order].tolist(), flat[len(a) :][order].tolist(), shared[order].tolist()):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        few, many = sets[x], sets[y]
        if len(few) > len(many):
            x, y, few, many = y, x, many, few
        parent[x], sets[x] = y, None
        # Positions next to each other in one of the sets were looked at when they met there.
        before, last = -1, None
        for position in few:
            k = bisect_left(many, position)
            if k != before:
                if last is not None and before < len(many) and many[before] - last <= common:
                    seeds.append((last, many[before] - last, common))
                if k and position - many[k - 1] <= common:
                    seeds.append((many[k - 1], position - many[k - 1], common))
            before, last = k, position
        if before < len(many) and many[before] - last <= common:
            seeds.append((last, many[before] - last, common))
        if len(few) <= SMALL_SET:
            for position in few:
                insort(many, position)
        else:
            many += few
            many.sort()
    return np.array(seeds, dtype=np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, text: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run of ``min_length`` words or more, by first word, then period.

    ``words`` are the codes of all words, none of them 0, ``text`` the number of each one's text.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(words):
        return none, none, none
    # The common prefix is the run without one period, and no shorter than the period.
    width = max(1, -(-min_length // 2))
    texts = int(text[-1]) + 1
    at = np.arange(len(words)) + text * width
    flat, owner = np.zeros(len(words) + texts * width, dtype=np.uint64), np.repeat(np.arange(texts), np.bincount(text, minlength=texts) + width)
    flat[at] = words
    start, period, common = run_seeds(*common_prefixes(flat, owner, width)).T
    # A run begins where the words before its first two periods differ.
    first = (start == 0) | (owner[start - 1] != owner[start]) | (flat[start - 1] != flat[start - 1 + period])
    whole = first & (period + common >= min_length)
    start, period, length = start[whole], period[whole], (period + common)[whole]
    order = np.lexsort((period, start))
    start = start[order]
    return start - owner[start] * width, length[order], period[order]


def _collapse(part: Texts, min_length: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Runs of a slice of texts (start, length, period), how many each text has, the words left and where each text's words end."""
    begins, ends = part.runs(~SEPARATOR[part.data])
    text = part.text_of(begins)
    codes = word_codes(part.data, begins, ends)
    start, length, period = find_runs(np.where(codes == 0, np.uint64(1), codes), text, min_length)
    change = np.zeros(len(begins) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    begins, ends, owner = begins[kept], ends[kept], text[kept]
    # A word is followed by one space, unless it is its text's last.
    spaced = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    sizes = ends - begins + spaced
    flat = part.data[np.minimum(spread(begins, sizes), len(part.data) - 1)]
    flat[(np.cumsum(sizes) - 1)[spaced]] = 32
    of_run = text[start]
    first_word = np.searchsorted(text, np.arange(len(part)))
    counts = np.bincount(of_run, minlength=len(part))
    bounds = prefix_sums(sizes)[np.searchsorted(owner, np.arange(1, len(part) + 1))]
    return [start - first_word[of_run], length, period], counts, flat, bounds


def collapse_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """For each text: ``runs`` (start, length and period in words) and ``collapsed``, its words without their repetitions.

    A run has at least ``min_length`` words and two periods. A word goes if it
    lies in a run after that run's first period; the others are joined by one
    space. Null and blank texts have no runs and an empty ``collapsed``. One
    text is handled as a whole, in memory of about 100 times its size if all
    of it repeats.
    """

    def collapse(texts: pa.Array) -> pa.Array:
        runs, counts, data, ends, size = [[], [], []], [], [], [], 0
        for part in slices(texts):
            found, number, flat, bounds = _collapse(part, min_length)
            for column, values in zip(runs, found):
                column.append(values)
            counts.append(number)
            data.append(flat)
            ends.append(bounds + size)
            size += len(flat)
        joined = lambda parts, kind=np.int64: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
        values = pa.StructArray.from_arrays([pa.array(joined(c)) for c in runs], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(prefix_sums(joined(counts)), type=pa.int32()), values)
        offsets = np.append(0, joined(ends)).astype(np.int32)
        collapsed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(joined(data, np.uint8)))
        return pa.StructArray.from_arrays([lists, collapsed], names=["runs", "collapsed"])

    # Spark repeats a deterministic function for every column that uses its result.
    return F.arrow_udf(collapse, RUNS_TYPE).asNondeterministic()(text)
