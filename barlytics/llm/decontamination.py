"""Finding benchmark items inside documents.

Every window of a document that is as long as an item and starts where the two
share a word shingle gets a SimHash fingerprint. Fingerprints are looked up by
8-bit blocks: if two differ in at most RADIUS bits, some block differs in at
most a few, so looking up the near values of every block misses none. Exact
similarity of the weighted shingles decides.

Windows without a shared shingle have no similarity and are not looked at. An
item of fewer than WIDTH words is a single shingle, its whole sequence, which
a window either is or is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.words import mix, shingle_hashes, slices, spread, word_hashes
from barlytics.workspace import materialize

WIDTH = 5
RADIUS = 23
BLOCKS = 8
# Bytes of item texts looked for in one pass; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16_000_000
MATCH_TYPE = "array<struct<item:bigint,first_word:bigint,similarity:double>>"


def fingerprints(shingles: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of each range of shingles; a repeated shingle weighs as often as it stands there."""
    out = np.zeros((len(begins), BLOCKS), dtype=np.uint8)
    for a in range(0, len(begins), 4096):
        b, n = begins[a : a + 4096], sizes[a : a + 4096]
        bits = np.unpackbits(mix(shingles[spread(b, n)]).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
        sums = np.add.reduceat(bits, np.cumsum(n) - n, axis=0)
        out[a : a + 4096] = np.packbits(2 * sums > n[:, None], axis=1)
    return out


class Items:
    """Benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str]):
        parts = []
        self.short: dict[int, dict[int, list[int]]] = {}
        for part in slices(pa.array(texts, type=pa.string()), lower=True):
            words, owner, _ = word_hashes(part)
            shingles, first = shingle_hashes(words, owner, WIDTH)
            parts.append((shingles, owner[first] + part.first))
            n_words = np.bincount(owner, minlength=len(part))
            for width in range(1, WIDTH):
                whole, first = shingle_hashes(words, owner, width)
                alone = n_words[owner[first]] == width
                for code, item in zip(whole[alone].tolist(), (owner[first][alone] + part.first).tolist()):
                    self.short.setdefault(width, {}).setdefault(code, []).append(item)
        self.ids = np.array(ids, dtype=np.int64)
        self.shingles = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, dtype=np.uint64)
        owner = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        self.begins, self.sizes = np.searchsorted(owner, np.arange(len(ids))), np.bincount(owner, minlength=len(ids))
        order = np.argsort(self.shingles, kind="stable")
        self.sorted, self.item, self.offset = self.shingles[order], owner[order], (np.arange(len(owner)) - self.begins[owner])[order] if len(owner) else owner
        filled = np.flatnonzero(self.sizes)
        self.prints = np.zeros((len(ids), BLOCKS), dtype=np.uint8)
        self.prints[filled] = fingerprints(self.shingles, self.begins[filled], self.sizes[filled])
        # For each block and value: the items whose block lies within RADIUS // BLOCKS bits of it.
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS
        self.near = [[filled[hit] for hit in near[:, self.prints[filled, k]]] for k in range(BLOCKS)]

    def within_radius(self, print_: np.ndarray, size: int) -> np.ndarray:
        """Items of this size whose fingerprint differs in at most RADIUS bits."""
        found = np.unique(np.concatenate([self.near[k][v] for k, v in enumerate(print_)]))
        found = found[self.sizes[found] == size]
        return found[np.bitwise_count(self.prints[found] ^ print_).sum(axis=1, dtype=np.int64) <= RADIUS]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity: shared over all shingles, counted as often as they stand there."""
        own = self.shingles[self.begins[item] : self.begins[item] + self.sizes[item]]
        keys, at = np.unique(np.concatenate([own, window]), return_inverse=True)
        a, b = np.bincount(at[: len(own)], minlength=len(keys)), np.bincount(at[len(own) :], minlength=len(keys))
        return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())

    def find_short(self, words: np.ndarray, owner: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """First word of each short item in each text, by (text, item); the similarity is always 1."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for width, items in self.short.items():
            shingles, first = shingle_hashes(words, owner, width)
            for at in np.flatnonzero(np.isin(shingles, np.array(list(items), dtype=np.uint64))).tolist():
                text = owner[first[at]]
                for item in items[int(shingles[at])]:
                    found.setdefault((int(text), item), (1.0, int(first[at] - np.searchsorted(owner, text))))
        return found

    def find(self, texts: pa.Array, threshold: float) -> list[list[dict]]:
        """For each text the items it holds, each with its best window."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for part in slices(texts, lower=True):
            words, owner, _ = word_hashes(part)
            shingles, first = shingle_hashes(words, owner, WIDTH)
            texts_of = owner[first]
            begins = np.searchsorted(texts_of, np.arange(len(part) + 1))
            low, high = np.searchsorted(self.sorted, shingles), np.searchsorted(self.sorted, shingles, side="right")
            hit = np.flatnonzero(high > low)
            entries = spread(low[hit], high[hit] - low[hit])
            at = np.repeat(hit, high[hit] - low[hit])
            size = self.sizes[self.item[entries]]
            # A window that would leave the text is cut at the text's ends.
            start = np.maximum(at - self.offset[entries], begins[texts_of[at]])
            windows = np.unique(np.stack([start, size]), axis=1)
            start, size = windows
            length = np.minimum(start + size, begins[texts_of[start] + 1]) - start
            best = self.find_short(words, owner)
            for a, n, wide, print_ in zip(start.tolist(), length.tolist(), size.tolist(), fingerprints(shingles, start, length)):
                for item in self.within_radius(print_, wide).tolist():
                    similar, key = self.similarity(item, shingles[a : a + n]), (int(texts_of[a]), item)
                    if similar >= threshold and similar > best.get(key, (0.0, 0))[0]:
                        best[key] = (similar, int(a - begins[texts_of[a]]))
            for (text, item), (similar, word) in sorted(best.items()):
                out[part.first + text].append({"item": int(self.ids[item]), "first_word": word, "similarity": similar})
        return out


def item_finders(benchmark: DataFrame, threshold: float, item_id: str, item_text: str) -> Iterator[Callable[[Column], Column]]:
    """Functions from a text column to the items found in it (MATCH_TYPE), one for each block of the benchmark."""
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    kind = pa.list_(pa.struct([("item", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        known = Items([r["id"] for r in rows], [r["text"] for r in rows])
        yield F.arrow_udf(lambda texts, known=known: pa.array(known.find(texts, threshold), type=kind), MATCH_TYPE)


def find_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The benchmark items that documents hold: one row (key, item_id, first_word, similarity) for each document and item.

    An item is held if some window of its length has a similarity of at least
    ``threshold`` over five-word shingles, ASCII letters in lower case; one of
    fewer words, if just these words stand in the text. Null texts hold none,
    and items without an id or without words are found nowhere. Rows that share
    a key are searched one by one. Other columns are ignored.

    Items are looked for in blocks of BLOCK_BYTES, one block at a time, and only
    matches are stored between blocks.
    """
    found: list[DataFrame] = []
    for finder in item_finders(benchmark, threshold, item_id, item_text):
        if found:
            found[-1] = materialize(found[-1])
        matches = docs.select(key, F.explode(finder(F.col(text))).alias("match"))
        found.append(matches.select(key, F.col("match.item").alias(item_id), "match.first_word", "match.similarity"))
    return reduce(DataFrame.union, found)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item of at least five words; see ``find_items``.

    Shorter items, such as a plain "yes", also stand in texts that never saw
    the benchmark. Null texts stay, and so do all columns and repeated rows.
    """
    words = F.regexp_count(F.col(item_text), F.lit(r"[^\x20\x09-\x0D]+"))
    kept: list[DataFrame] = []
    for finder in item_finders(benchmark.where(words >= WIDTH), threshold, item_id, item_text):
        kept = [(materialize(kept[0]) if kept else docs).where(F.size(finder(F.col(text))) == 0)]
    return kept[0]
