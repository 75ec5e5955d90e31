"""Byte-level BPE encoding and decoding in batched merge rounds.

A slice of texts is handled at once. Character classes tell where words begin
and end; the distinct words are encoded together. Their symbols stand in one
flat array, and each round finds the lowest-ranked pair of every word by
binary search in the sorted pair keys and merges it wherever it stands in
that word. Words with nothing left to merge leave the array.

Ids and decoded texts equal those of the ``tokenizers`` library for the same
file, special tokens written in a text included. Words are told apart by
64-bit hashes.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.llm.words import Texts, slices, spread, word_codes

NEVER = np.int64(1 << 40)
KEPT_WORDS = 400_000
SLICE_IDS = 400_000
LETTER, NUMBER, OTHER, SPACE = range(4)
# Endings that stay with an apostrophe, by their length.
SHORT_ENDINGS = {1: ("s", "t", "m", "d"), 2: ("re", "ve", "ll")}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    codes = [*range(0xD800), *range(0xE000, 0x110000)]
    every, out = "".join(map(chr, codes)), np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            out[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


def word_starts(chars: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """First character of every word; ``segments`` has the first character of each separate text.

    A word is a run of letters, of numbers or of other characters, with one
    leading space if there is one; of other white space before a word, the
    last character stands alone; ``'s`` and its like are words.
    """
    n, kind = len(chars), character_classes()[chars]
    edge = np.zeros(n + 3, dtype=bool)
    edge[segments] = True
    edge[n:] = True
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:n]) + 1
    start[after_space - 1] = True
    start[after_space[chars[after_space - 1] == 32]] = False
    padded = np.append(chars, [0, 0, 0])
    quotes = np.flatnonzero((chars == 39) & start)
    quotes = quotes[~edge[quotes + 1]]
    for length, endings in SHORT_ENDINGS.items():
        same = np.zeros(len(quotes), dtype=bool)
        for ending in endings:
            same |= np.logical_and.reduce([padded[quotes + 1 + k] == ord(c) for k, c in enumerate(ending)])
        if length == 2:
            same &= ~edge[quotes + 2]
        at = quotes[same]
        start[at + 1] = False
        after = at + 1 + length
        start[after[after < n]] = True
    return np.flatnonzero(start)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class Bpe:
    """One vocabulary, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        pieces |= {i: token.encode() for token, i in self.special.items()}
        self.size = max(pieces) + 1
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], dtype=np.int64)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], dtype=np.int64).reshape(-1, 3)
        keys = merges[:, 0] * self.size + merges[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = np.append(keys[order], NEVER), np.append(order, NEVER), np.append(merges[order, 2], 0)
        self.specials = regex.compile(b"|".join(regex.escape(t.encode()) for t in sorted(self.special, key=len, reverse=True))) if self.special else None
        # One more entry, of no bytes, stands for ids that the vocabulary lacks.
        self.starts = np.append(0, np.cumsum([len(pieces.get(i, b"")) for i in range(self.size + 1)]))
        self.bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(self.size)), dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        """Empty the store of words encoded so far."""
        self.known, self.begins, self.sizes = np.array([~np.uint64(0)]), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def split(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, dict[int, int]]:
        """Start and end byte of every word, and the ids of those that are special tokens, by start."""
        raw = texts.data.tobytes()
        special = [(m.start(), m.end(), self.special[m[0].decode()]) for m in self.specials.finditer(raw)] if self.specials else []
        # A special token may not reach from one text into the next.
        special = [(a, b, i) for a, b, i in special if texts.text_of(np.array(a)) == texts.text_of(np.array(b - 1))]
        chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        at = np.flatnonzero((texts.data & 0xC0) != 0x80)
        cuts = np.unique(np.concatenate([texts.bounds[texts.bounds < len(raw)], np.array([x for a, b, _ in special for x in (a, b) if x < len(raw)], dtype=np.int64)]))
        starts = at[word_starts(chars, np.searchsorted(at, cuts))]
        if special:
            inside = np.zeros(len(raw), dtype=bool)
            for a, b, _ in special:
                inside[a + 1 : b] = True
            starts = starts[~inside[starts]]
        return starts, np.append(starts[1:], len(raw))[: len(starts)], {a: i for a, _, i in special}

    def encode_words(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given by their bytes, in one flat array, and how many each word has."""
        symbols = self.byte_ids[data]
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            pair = np.where(word[1:] == word[:-1], symbols[:-1] * self.size + symbols[1:], -1)
            found = np.searchsorted(self.keys, pair)
            rank = np.where(self.keys[found] == pair, self.ranks[found], NEVER)
            rank = np.append(rank, NEVER)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(begins, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), lengths)
            live = lowest < NEVER
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
            hit = live & (rank == lowest)
            at = np.flatnonzero(hit)
            if len(at):
                # In a run such as "aaa" the pairs overlap; every second one merges, from the left.
                run = np.cumsum(np.append(True, np.diff(at) != 1)) - 1
                at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
                symbols[at] = self.merged[found[at]]
                live[at + 1] = False
            symbols, word = symbols[live], word[live]
        if not done_symbols:
            return np.zeros(0, dtype=np.int32), np.zeros(len(lengths), dtype=np.int64)
        owner = np.concatenate(done_words)
        ids = np.concatenate(done_symbols)[np.argsort(owner, kind="stable")].astype(np.int32)
        return ids, np.bincount(owner, minlength=len(lengths))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one flat array, and how many each text has."""
        starts, ends, special = self.split(texts)
        codes, first, number = np.unique(word_codes(texts.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self.forget()
        new = np.flatnonzero(self.known[np.searchsorted(self.known, codes)] != codes)
        if len(new):
            lengths = ends[first[new]] - starts[first[new]]
            ids, sizes = self.encode_words(texts.data[spread(starts[first[new]], lengths)], lengths)
            known = np.concatenate([self.known, codes[new]])
            order = np.argsort(known, kind="stable")
            self.known = known[order]
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.ids = np.concatenate([self.ids, ids])
        found = np.searchsorted(self.known, codes)[number]
        begins, sizes = self.begins[found], self.sizes[found]
        specials = np.searchsorted(starts, list(special)) if special else np.zeros(0, dtype=np.int64)
        sizes[specials] = 1
        flat = self.ids[spread(begins, sizes)]
        ends = np.cumsum(sizes)
        flat[ends[specials] - 1] = list(special.values())
        return flat, np.diff(np.append(0, ends)[np.searchsorted(starts, texts.bounds)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        sizes = self.starts[ids + 1] - self.starts[ids]
        raw = self.bytes[spread(self.starts[ids], sizes)].tobytes()
        bounds = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
        return [raw[a:b].decode("utf-8", errors="replace") for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=4)
def load(path: str) -> Bpe:
    """The vocabulary, read once per Python process."""
    return Bpe(path)


def default_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of each text as an array of ints; a null text counts as empty.

    ``path`` is a vocabulary file that every executor can open.
    """
    path = path or default_path()

    def ids_of(texts: pa.Array) -> pa.Array:
        parts = [load(path).encode(part) for part in slices(texts)]
        ids, counts = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, dtype=np.int64) for k in range(2))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), type=pa.int32()), pa.array(ids, type=pa.int32()))

    # Spark repeats a deterministic function for every column that uses its result.
    return F.arrow_udf(ids_of, "array<int>").asNondeterministic()(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text that each array of token ids stands for, special tokens written out; null gives an empty text."""
    path = path or default_path()

    def texts_of(lists: pa.Array) -> pa.Array:
        counts = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
        ids, ends, out, at = np.asarray(lists.flatten(), dtype=np.int64), np.append(0, np.cumsum(counts)), [], 0
        while at < len(counts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_IDS, side="right")) - 1)
            out += load(path).decode(ids[ends[at] : ends[to]], counts[at:to])
            at = to
        return pa.array(out, type=pa.string())

    return F.arrow_udf(texts_of, "string")(ids)
