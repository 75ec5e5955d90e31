"""Web archives: WARC records compressed with Zstandard, one frame each.

An archive begins with a skippable frame that holds the compression dictionary,
trained on the archive's own first records. Every record is a frame of its own,
so a damaged one costs no other. Spark's text writer stores the frames, on any
storage and with its own recovery from lost tasks: the separator that it puts
after each is an empty skippable frame, which readers pass over.

Of pages with equal payloads, one is stored in full and the others refer to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
SEPARATOR = b"\x50\x2a\x4d\x18" + bytes(4)
# The first records, up to this many bytes, are held back to train the dictionary.
SAMPLE_BYTES = 2_000_000
DICTIONARY_BYTES = 65_536
# Bytes given to the decompressor, or back to Spark, at a time.
CHUNK = 65_536
BATCH_BYTES = 4_000_000
LEAST_SHARED = 100

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD = pa.schema(
    [
        ("archive", pa.string()),
        ("position", pa.int64()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)
RECORD_TYPE = "archive string, position long, record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"


def _fields(block: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a line that begins with white space continues the one before."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", block).split(b"\r\n")
    pairs = (line.decode(errors="replace").partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def record_bytes(record_id: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that keeps only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = b"" if refers_to else payload or b""
    fields = {
        "WARC-Type": REVISIT if refers_to else RESPONSE,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        # What would end the line is written as a URL writes it.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http) + len(body)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", http, body, b"\r\n\r\n"))


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of an archive: the dictionary, if the first records are enough to train one, then a frame for each."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), first, k=256, d=8) if len(first) > 8 else None
    except zstandard.ZstdError:
        trained = None
    if trained:
        content = trained.as_bytes()
        yield DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
    yield from map(compressor.compress, chain(first, records))


def dictionary_of(archive: memoryview) -> zstandard.ZstdCompressionDict | None:
    """The dictionary in the archive's leading skippable frame, which may itself be compressed; None if there is none."""
    if archive[:4] != DICTIONARY_FRAME:
        return None
    content = bytes(archive[8 : 8 + int.from_bytes(archive[4:8], "little")])
    if content[:4] == FRAME:
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def frames(archive: memoryview) -> Iterator[tuple[int, bytes | None]]:
    """Position and content of every frame; None in place of what cannot be decoded. The next frame is then looked for."""
    decompressor, at = zstandard.ZstdDecompressor(dict_data=dictionary_of(archive)), 0
    while at < len(archive):
        if archive[at + 1 : at + 4] == DICTIONARY_FRAME[1:] and archive[at] >> 4 == 5:
            at += 8 + int.from_bytes(archive[at + 4 : at + 8], "little")
            continue
        start, parts, frame = at, [], decompressor.decompressobj()
        try:
            while not frame.eof and at < len(archive):
                parts.append(frame.decompress(archive[at : at + CHUNK]))
                at = min(at + CHUNK, len(archive)) - len(frame.unused_data)
        except zstandard.ZstdError:
            pass
        if frame.eof:
            yield start, b"".join(parts)
        else:
            yield start, None
            following = [k for k in (_find(archive, mark, start + 1) for mark in (FRAME, SEPARATOR)) if k >= 0]
            at = min(following, default=len(archive))


def _find(archive: memoryview, mark: bytes, start: int) -> int:
    while start < len(archive):
        if (k := bytes(archive[start : start + CHUNK + len(mark) - 1]).find(mark)) >= 0:
            return start + k
        start += CHUNK
    return -1


def parse_record(data: bytes) -> dict:
    """Fields of one record. ``problem`` names the first rule that it breaks, null if it keeps them all."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    fields = _fields(lines)
    if not re.fullmatch(rb"WARC/1\.[01]", version) or not blank:
        return {"problem": "no WARC header"}
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    out = {"record_id": bare("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": bare("warc-target-uri"), "refers_to": bare("warc-refers-to"), "problem": None}
    if missing := [name for name in REQUIRED if not fields.get(name)]:
        return out | {"problem": f"no {missing[0]}"}
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "wrong content-length"}
    payload, size = rest[:-4], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    out["payload_digest"] = digest or None
    if out["record_type"] == REVISIT:
        return out | {"payload_bytes": int(size) if size and size.isdecimal() else None}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if size is not None and size != str(len(payload)):
        return out | {"problem": "wrong payload length"}
    if algorithm == "sha256" and digest != hashlib.sha256(payload).hexdigest():
        return out | {"problem": "wrong payload digest"}
    return out


def _batches(rows: Iterator[tuple[dict, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows, each with its size in bytes, in batches of bounded size."""
    held, size = [], 0
    for row, more in rows:
        held.append(row)
        size += more + 100
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def find_revisits(payloads: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of every row of (``id``, ``digest``, ``size``) whose payload a smaller id has too."""
    shared = payloads.where(F.col("size") >= least)
    first = shared.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return shared.join(first, "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", least: int = LEAST_SHARED) -> None:
    """Write a record for every page to a new folder, one archive for each of Spark's partitions.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest key becomes the response; the others revisit it. Null payloads are
    empty. Pages without a key, and repeated rows of the one with the smallest
    key, are responses. A record's id is ``urn:page:`` and the key. Only whole
    archives pass through a reader's memory, so partitions should stay below a
    few hundred megabytes.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), content.alias("payload"), F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size"))
    # Ids and digests alone look for copies, so the payloads are moved once, evenly.
    revisits = find_revisits(rows.select("id", "digest", "size"), least)
    told = rows.join(revisits, ["id", "digest"], "left")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    named = lambda name: F.concat(F.lit("urn:page:"), F.col(name).cast("string"))
    told = told.select(F.coalesce(named("id"), F.lit("urn:page:")).alias("id"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", named("refers_to").alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(column[k].as_py() for column in batch.columns) for batch in batches for k in range(batch.num_rows))
        made = compressed(record_bytes(*row, date) for row in rows)
        return _batches((({"frame": frame}, len(frame)) for frame in made), pa.schema([("frame", pa.binary())]))

    stored = told.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string"))
    stored.write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives at ``path``, from any writer.

    ``problem`` is null for a sound record. Otherwise it tells what is wrong
    with its frame, headers, lengths or digest, and what could be read of the
    record is there. A revisit has the size and digest of the payload that it
    refers to. Without ``payloads`` they are checked, but not returned.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for k in range(batch.num_rows):
                    name, archive = batch["path"][k].as_py(), memoryview(batch["content"][k].as_buffer()).cast("B")
                    for position, data in frames(archive):
                        row = {"problem": "damaged frame"} if data is None else parse_record(data)
                        if not payloads:
                            row.pop("payload", None)
                        yield row | {"archive": name, "position": position}, len(row.get("payload") or b"")

        return _batches(rows(), RECORD)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, RECORD_TYPE)
