"""Vendor price responses: validation, decoding and merging.

A request to the price vendor lands as one row of the payload table: who was
requested, when, with which bar width, and the raw response. A *good*
response has HTTP status 200 and a body that is one complete JSON array of
bar objects (an empty array is good: the vendor had no bars). Everything
else is set aside with a reason instead of being decoded into all-NULL bars.

Decoding runs on the executors with ``from_json`` and ``posexplode``; the
body is never parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.keys import order_key, unsigned_long
from barlytics.functions.symbols import normalize_symbol
from barlytics.functions.time import parse_written_time
from barlytics.schema import PAYLOAD_ELEMENT_SCHEMA, PRICE_FIELDS

NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"


def _is_complete_array(body: Column) -> Column:
    # Spark's JSON functions stop reading after the first value. Inside an outer
    # array the body must be a single element, and inside an outer object nothing
    # but the closing brace may follow it.
    return F.coalesce(
        body.rlike(r"^\s*\[")
        & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"b":'), body, F.lit("}"))).isNotNull(),
        F.lit(False),
    )


def reject_reason(body: Column | str = "body", http_status: Column | str = "http_status") -> Column:
    """Why a response cannot be decoded, or NULL when it is good.

    ``no_response`` when nothing arrived, ``http_error`` for a status other
    than 200, ``malformed`` for a 200 whose body is not one complete JSON array
    (error objects, HTML, text cut off mid-array).
    """
    b = F.col(body) if isinstance(body, str) else body
    s = F.col(http_status) if isinstance(http_status, str) else http_status
    return (
        F.when(b.isNull(), F.lit(NO_RESPONSE))
        .when(s.isNull() | (s != 200), F.lit(HTTP_ERROR))
        .when(~_is_complete_array(b), F.lit(MALFORMED))
    )


def is_good_payload(body: Column | str = "body", http_status: Column | str = "http_status") -> Column:
    """True for a response that decodes into bars (possibly none)."""
    return reject_reason(body, http_status).isNull()


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response that is not good: ``payload_id, symbol, http_status, reason``."""
    return (
        payloads.select(
            "payload_id",
            normalize_symbol("symbol").alias("symbol"),
            "http_status",
            reject_reason().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def good_payloads(payloads: DataFrame, resample_freq: str | None = None) -> DataFrame:
    """Good responses, optionally of one bar width (``120min``, ``60min``, ``1day``).

    The status and width filters are plain column predicates, so they are
    pushed into the Parquet scan before any body is parsed.
    """
    df = payloads.where(F.col("http_status") == 200)
    if resample_freq is not None:
        df = df.where(F.col("resample_freq") == resample_freq)
    return df.where(is_good_payload())


def decode_elements(payloads: DataFrame, *keep: str, checked: bool = False) -> DataFrame:
    """One row per element of every good response, in any bar width.

    ``checked`` says that all of ``payloads`` are known to be good, so that
    their bodies need no second check.

    Columns: ``payload_id, bar_index, symbol, requested_at, resample_freq,
    date, ts`` and the five price fields. ``bar_index`` is the element's
    0-based position in its array; elements whose date does not parse keep a
    NULL ``ts``. Integers and decimals decode to equal doubles. ``keep`` names
    further payload columns to carry along.
    """
    decoded = (payloads if checked else good_payloads(payloads)).select(
        "payload_id",
        normalize_symbol("symbol").alias("symbol"),
        "requested_at",
        "resample_freq",
        *keep,
        F.posexplode(F.from_json("body", PAYLOAD_ELEMENT_SCHEMA)).alias("bar_index", "e"),
    )
    return decoded.select(
        "payload_id",
        F.col("bar_index").cast("int").alias("bar_index"),
        "symbol",
        "requested_at",
        "resample_freq",
        F.col("e.date").alias("date"),
        parse_written_time("e.date").alias("ts"),
        *[F.col(f"e.{f}").alias(f) for f in PRICE_FIELDS],
        *keep,
    )


def _payload_order(requested_at: Column | str = "requested_at", payload_id: Column | str = "payload_id") -> Column:
    """Orders responses by request time, then by id (later requests win)."""
    ra = F.col(requested_at) if isinstance(requested_at, str) else requested_at
    return order_key((F.unix_micros(ra), 17), (unsigned_long(payload_id), 20))


def check_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Check every body once and store the outcome at ``path``, without the bodies.

    Columns: ``payload_id, symbol, requested_at, resample_freq, http_status,
    reason``; a null reason means that the response is good. Rejects, the
    choice of fetches and the decoding of the chosen ones can all go by it.
    """
    payloads.select("payload_id", normalize_symbol("symbol").alias("symbol"), "requested_at", "resample_freq", "http_status", reject_reason().alias("reason")).write.parquet(path)
    return payloads.sparkSession.read.parquet(path)


def decode_latest_checked(payloads: DataFrame, checked: DataFrame, resample_freq: str = "120min") -> DataFrame:
    """Elements of each symbol's latest good response, by what ``check_payloads`` found; no body is checked again."""
    good = checked.where(F.col("reason").isNull() & (F.col("resample_freq") == resample_freq))
    latest = good.groupBy("symbol").agg(F.max_by("payload_id", _payload_order()).alias("payload_id"))
    # One row per symbol, so the bodies need no shuffle unless there are very many symbols.
    return decode_elements(payloads.join(latest.select("payload_id"), "payload_id", "left_semi"), checked=True)


def latest_payload_ids(payloads: DataFrame, resample_freq: str = "120min") -> DataFrame:
    """Per symbol, the id of its latest good response of one bar width.

    The result has one row per symbol (``symbol, payload_id``), so its size is
    bounded by the instrument universe, not by the number of requests. It is
    a hash aggregate over request metadata with map-side combining.
    """
    return (
        good_payloads(payloads, resample_freq)
        .select(normalize_symbol("symbol").alias("symbol"), "payload_id", _payload_order().alias("_order"))
        .groupBy("symbol")
        .agg(F.max_by("payload_id", "_order").alias("payload_id"))
    )


def decode_latest_fetch(payloads: DataFrame, resample_freq: str = "120min") -> DataFrame:
    """Elements of each symbol's latest good response of one bar width.

    Each fetch replaces the previous one, so only the newest response per
    symbol counts, even when it is an empty array. Only those responses are
    decoded; the join to the per-symbol winners is small on one side, and
    adaptive execution turns it into a broadcast join at run time.
    """
    winners = latest_payload_ids(payloads, resample_freq).select("payload_id")
    chosen = good_payloads(payloads, resample_freq).join(winners, "payload_id", "left_semi")
    return decode_elements(chosen)


def _timed_elements(body: Column) -> Column:
    """The body's elements that have a parsed time, sorted by ``(ts, position)``."""
    elements = F.from_json(body, PAYLOAD_ELEMENT_SCHEMA)
    indexed = F.transform(
        elements,
        lambda e, i: F.struct(
            parse_written_time(e["date"]).alias("ts"),
            i.alias("bar_index"),
            *[e[f].alias(f) for f in PRICE_FIELDS],
        ),
    )
    return F.array_sort(F.filter(indexed, lambda x: x["ts"].isNotNull()))


def fetched_bars(payloads: DataFrame, resample_freq: str = "120min", checked: bool = False) -> DataFrame:
    """The bars of every good response of one bar width, one row per response and bar time.

    Columns: ``symbol, ts``, the five price fields, ``payload_id, requested_at,
    bar_index``. A response that repeats a bar inside itself is resolved without
    a shuffle: its elements are sorted by ``(ts, position)`` inside the row that
    holds the body, and an element is kept only when the next one has another
    time. ``checked`` says that all of ``payloads`` are known to be good.
    """
    good = payloads.where(F.col("resample_freq") == resample_freq) if checked else good_payloads(payloads, resample_freq)
    sorted_rows = good.select(
        normalize_symbol("symbol").alias("symbol"), "payload_id", "requested_at", _timed_elements(F.col("body")).alias("_t")
    )
    exploded = sorted_rows.select("symbol", "payload_id", "requested_at", "_t", F.posexplode("_t").alias("_p", "e"))
    following = F.get(F.col("_t"), F.col("_p") + 1)["ts"]
    last_per_time = exploded.where(following.isNull() | (following != F.col("e.ts")))
    return last_per_time.select("symbol", "e.ts", *[f"e.{f}" for f in PRICE_FIELDS], "payload_id", "requested_at", "e.bar_index")


def merge_fetches(payloads: DataFrame, resample_freq: str = "120min") -> DataFrame:
    """Merge every good response of one bar width into one bar per ``(symbol, ts)``.

    The element from the latest request wins, then the largest payload id,
    then the last position in its array. Columns: ``symbol, ts``, the five
    price fields, ``payload_id, requested_at, bar_index``.

    The choice across responses is a hash aggregate ordered by a packed
    ``(requested_at, payload_id)`` key, so every map task reduces its own
    fetches of a bar before anything is shuffled: the number of versions of a
    bar grows with the number of fetches, the shuffle does not.
    """
    return latest_versions(fetched_bars(payloads, resample_freq))


def latest_versions(bars: DataFrame) -> DataFrame:
    """Per ``(symbol, ts)``, the bar of the latest request, with all its columns."""
    values = [c for c in bars.columns if c not in ("symbol", "ts")]
    return bars.withColumn("_order", _payload_order()).groupBy("symbol", "ts").agg(*[F.max_by(c, "_order").alias(c) for c in values])


def infer_element_schema(payloads: DataFrame) -> DataFrame:
    """Infer the bar schema from the response bodies themselves.

    One row per key seen in any element of a good response (case kept):
    ``field, data_type, non_null``. ``data_type`` is ``string`` when any
    non-null value is a JSON string or when every value is null, else
    ``double`` when any number is written with a fraction or exponent, else
    ``bigint``. ``non_null`` counts elements holding the key with a non-null
    value.

    Each element is read twice inside its row: as a variant (which tells a
    string from a number) and as raw value text (which tells ``2.0`` from
    ``2``). The per-key result is a small hash aggregate.
    """
    elements = good_payloads(payloads).select(F.explode(F.from_json("body", "array<string>")).alias("e"))
    pairs = elements.select(
        F.explode(
            F.map_zip_with(
                F.from_json("e", "map<string,string>"),
                F.parse_json("e").cast("map<string,variant>"),
                lambda k, text, v: F.struct(text.alias("text"), v.alias("v")),
            )
        ).alias("field", "val")
    )
    typed = pairs.select(
        "field",
        F.is_variant_null("val.v").alias("is_null"),
        (F.schema_of_variant("val.v") == "STRING").alias("is_string"),
        F.schema_of_variant("val.v").isin("BOOLEAN", "OBJECT", "ARRAY").alias("is_other"),
        F.col("val.text").rlike("[.eE]").alias("has_fraction"),
    )
    agg = typed.groupBy("field").agg(
        F.count_if(~F.col("is_null")).alias("non_null"),
        F.bool_or(~F.col("is_null") & (F.col("is_string") | F.col("is_other"))).alias("any_string"),
        F.bool_or(~F.col("is_null") & ~F.col("is_string") & F.col("has_fraction")).alias("any_fraction"),
    )
    return agg.select(
        "field",
        F.when(F.col("any_string") | (F.col("non_null") == 0), F.lit("string"))
        .when(F.col("any_fraction"), F.lit("double"))
        .otherwise(F.lit("bigint"))
        .alias("data_type"),
        F.col("non_null").cast("bigint").alias("non_null"),
    )
