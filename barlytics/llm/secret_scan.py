"""Finding credentials in texts, with structural confirmation.

Plain patterns find assigned passwords, access keys and long hex strings.
Beyond them, runs of base64 or hex are decoded and reported only if what they
hold is built like a credential: key encodings whose nested lengths add up
(DER, OpenSSH), and signed tokens whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "jwt", "der", "openssh")
FINDING_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
# Line breaks, also written out as in JSON strings.
BREAK = re.compile(r"\r?\n|(?:\\+r)?\\+n")
# Base64 in one run or in lines of an armoured file. Words on the lines that follow it look the same.
LEAST_ENCODED = 40
ENCODED = re.compile(rf"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)n)|(?<=\\n))([A-Za-z0-9+/]{{{LEAST_ENCODED},}}(?:(?:{BREAK.pattern})[A-Za-z0-9+/]+)*)={{0,2}}")
PADDING = re.compile("={0,2}")
PRIVATE = b"openssh-key-v1\0"
# Fields of a public OpenSSH key, its name included, by how the name begins.
PUBLIC_FIELDS = {b"ssh-ed25519": 2, b"ssh-rsa": 3, b"ssh-dss": 5, b"ecdsa-sha2-": 3, b"sk-ssh-ed25519": 3, b"sk-ecdsa-sha2-": 4}
# Characters that are enough to see what a key begins with.
HEADER = 1000
LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")


def _base64(text: str, alphabet: bytes | None = None) -> bytes:
    """The decoded bytes, or nothing if the text is no base64."""
    text = re.sub(r"[\r\n=]", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=alphabet, validate=True)
    except (binascii.Error, ValueError):
        return b""


def _der_end(data: bytes, at: int, room: int | None = None) -> tuple[int, int] | None:
    """Where the value at ``at`` begins and ends, if its length is well formed and fits into ``room`` bytes (all of ``data`` by default)."""
    if at + 2 > len(data):
        return None
    size, begin = data[at + 1], at + 2
    if size >= 0x80:
        wide = size & 0x7F
        if not 1 <= wide <= 4 or begin + wide > len(data):
            return None
        size, begin = int.from_bytes(data[begin : begin + wide], "big"), begin + wide
    return (begin, begin + size) if begin + size <= (len(data) if room is None else room) else None


def is_der_key(data: bytes) -> bool:
    """A DER sequence that fills the data, holds at least two values, and whose first is a version or a sequence."""
    if data[:1] != b"\x30" or not (outer := _der_end(data, 0)) or outer[1] != len(data):
        return False
    at, tags = outer[0], []
    while at < outer[1]:
        if not (inner := _der_end(data, at)) or inner[1] > outer[1]:
            return False
        tags.append(data[at])
        at = inner[1]
    return len(tags) >= 2 and tags[0] in (0x02, 0x30) and all(t in (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0xA0, 0xA1) for t in tags)


def _fields_end(data: bytes, at: int, number: int) -> int | None:
    """Where ``number`` fields, each after its length in four bytes, end; None if they don't fit into ``data``."""
    for _ in range(number):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at if at <= len(data) else None


def openssh_end(data: bytes) -> int | None:
    """Length of the OpenSSH key that ``data`` begins with, None if it begins with none.

    A public key has a fixed number of fields for its type. A private one has
    three fields, a number of keys, a field for each public key and one for the
    private ones.
    """
    if data.startswith(PRIVATE):
        count = _fields_end(data, len(PRIVATE), 3)
        number = int.from_bytes(data[count : count + 4], "big") if count and count + 4 <= len(data) else 0
        return _fields_end(data, count + 4, number + 1) if 1 <= number <= 64 else None
    name = data[4 : 4 + int.from_bytes(data[:4], "big")] if data[:2] == b"\0\0" else b""
    fields = next((n for kind, n in PUBLIC_FIELDS.items() if name.startswith(kind)), None)
    return _fields_end(data, 0, fields) if fields else None


def is_token_header(part: str) -> bool:
    """A signed token's first part: base64 of a JSON object that names its algorithm."""
    try:
        header = json.loads(_base64(part, b"-_"))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every key in base64. A key begins with a line and ends where its own lengths say."""
    for run in ENCODED.finditer(text):
        breaks = list(BREAK.finditer(text, run.start(1), run.end(1)))
        lines = list(zip([run.start(1), *(b.end() for b in breaks)], [*(b.start() for b in breaks), run.end(1)]))
        joined = "".join(text[a:b] for a, b in lines)
        offsets = list(accumulate((b - a for a, b in lines), initial=0))[:-1]
        free = 0
        for (start, stop), offset in zip(lines, offsets):
            if offset < free or stop - start < LEAST_ENCODED:
                continue
            left = len(joined) - offset
            header = _base64(joined[offset : offset + min(HEADER, left // 4 * 4)])
            outer = _der_end(header, 0, left * 3 // 4) if header[:1] == b"\x30" else None
            kind, length = "der", outer[1] if outer else None
            if outer and not is_der_key(_base64(joined[offset : offset - (-length * 4 // 3)])[:length]):
                continue
            if header.startswith(PRIVATE) or header[:3] == b"\0\0\0":
                kind, length = "openssh", openssh_end(_base64(joined[offset : offset + left - (left % 4 == 1)]))
            if length:
                free = offset - (-length * 4 // 3)
                last = bisect_right(offsets, free - 1) - 1
                yield kind, start, PADDING.match(text, lines[last][0] + free - offsets[last]).end()


def findings(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every finding, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "." in text and "ey" in text:
        found += [("jwt", m.start(), m.end()) for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])]
    found += encoded_keys(text)
    for m in LONG_HEX.finditer(text):
        data = bytes.fromhex(m[0])
        if is_der_key(data):
            found.append(("der", m.start(), m.end()))
        elif openssh_end(data) == len(data):
            found.append(("openssh", m.start(), m.end()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _scan(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in findings(text)] if (text := value.as_py()) else [] for value in texts]
    return pa.array(rows, type=pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def find_secrets(text: Column) -> Column:
    """All findings in each text; null and empty texts have none.

    Spans of different kinds may overlap; those of one pattern do not.
    """
    return F.arrow_udf(_scan, FINDING_TYPE)(text)


def span_list(found: Column) -> Column:
    """Findings as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
