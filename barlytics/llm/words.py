"""Words of many texts at once, as flat numpy arrays over their UTF-8 bytes.

A word is a maximal run of characters other than the space and the control
characters U+0009 to U+000D. Texts are taken in slices of bounded size, so
memory does not grow with the Arrow batch; only a single long text makes its
own slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 300_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)

# Bytes of a word up to which its pieces are chained.
LONG_WORD = 64
_PIECE_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over their whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def prefix_sums(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sums of the first 0, 1, ... n values."""
    out = np.zeros(len(values) + 1, dtype=dtype)
    np.cumsum(values, dtype=dtype, out=out[1:])
    return out


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all elements of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Texts:
    """A slice of consecutive texts: their bytes and where each text begins and ends."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of byte flags over each text."""
        sums = prefix_sums(flags)
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position."""
        return np.searchsorted(self.bounds, at, side="right") - 1

    def rolling(self) -> np.ndarray:
        """Prefix sums that ``hashes`` needs; computed once per slice."""
        powers, _ = _powers_to(len(self.data))
        return prefix_sums(_BYTE_CODES[self.data] * powers[: len(self.data)], dtype=np.uint64)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of flagged bytes; runs never cross texts."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hashes(rolling: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    _, inverse = _powers_to(len(rolling) - 1)
    return mix((rolling[ends] - rolling[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, chained over its 8-byte pieces; long ranges go through BLAKE2.

    Unlike ``hashes`` it has no pairs of regular texts that always collide.
    """
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    pieces = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    sizes, code, at = ends - starts, mix((ends - starts).astype(np.uint64)), 0
    left = np.flatnonzero(sizes > 0)
    while len(left) and at < LONG_WORD:
        code[left] = mix(code[left] ^ (pieces[starts[left] + at] & _PIECE_MASKS[np.minimum(sizes[left] - at, 8)]))
        at += 8
        left = left[sizes[left] > at]
    for k in left.tolist():
        code[k] = int.from_bytes(blake2b(data[starts[k] : ends[k]], digest_size=8).digest(), "little")
    return code


def slices(texts: pa.Array, lower: bool = False) -> Iterator[Texts]:
    """The texts in slices of about SLICE_BYTES; null texts are empty."""
    if pa.types.is_large_string(texts.type) or texts.null_count:
        texts = texts.fill_null("").cast(pa.large_string())
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
        part = data[bounds[at] : bounds[to]]
        yield Texts(LOWER[part] if lower else part, bounds[at : to + 1] - bounds[at], at)
        at = to


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first byte of every word."""
    starts, ends = texts.runs(~SEPARATOR[texts.data])
    return hashes(texts.rolling(), starts, ends), texts.text_of(starts), starts


def shingle_hashes(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words inside one text, and the number of its first word."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(owner[width - 1 :] == owner[: len(owner) - width + 1])
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total += words[k : len(total) + k] * _WORD_FACTORS[k]
    return mix(total[first]), first
