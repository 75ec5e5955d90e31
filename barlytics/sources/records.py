"""Vendor records as a table whose columns come from the records themselves.

Every key that a response brings becomes a column. Values are stored as they
were written, and each column's type is noted apart from them: a column that
turns from integers to decimals, or to text, needs no rewriting and loses no
digit. Records stored before a key was known have NULL there.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.sources.payloads import good_payloads, infer_element_schema
from barlytics.sources.storage import read_parquet, try_read_parquet

# From the narrowest to the widest.
TYPES = ("bigint", "double", "string")
POSITION = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("bar_index", T.IntegerType())])
VALUE_SCHEMA = pa.schema([("payload_id", pa.int64()), ("bar_index", pa.int32()), ("values", pa.map_(pa.string(), pa.string()))])
ELEMENTS_PER_BATCH = 2000
COLUMN_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("field", "column", "data_type")])


class Number(str):
    """A number of a response, as it was written."""


def written(value: object) -> str:
    """A JSON value as text: strings without quotes, numbers and what is nested as in the response."""

    def nested(value: object) -> str:
        if isinstance(value, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{nested(v)}" for k, v in value.items()) + "}"
        if isinstance(value, list):
            return "[" + ",".join(map(nested, value)) + "]"
        return value if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)

    return value if isinstance(value, str) else nested(value)


def written_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each element of each body, its position and its values by key; nulls are left out.

    Parsed values take many times the room of the text, so one body is read at a
    time and its elements are handed on as soon as there are enough for a batch.
    """
    read = json.JSONDecoder(parse_float=Number, parse_int=Number).decode
    elements: list[tuple] = []

    def handed_on() -> pa.RecordBatch:
        columns = [pa.array(column, field.type) for column, field in zip(zip(*elements), VALUE_SCHEMA)]
        elements.clear()
        return pa.RecordBatch.from_arrays(columns, schema=VALUE_SCHEMA)

    for batch in batches:
        for payload_id, body in zip(batch["payload_id"], batch["body"]):
            number = payload_id.as_py()
            for k, e in enumerate(read(body.as_py())):
                elements.append((number, k, [(key, written(v)) for key, v in e.items() if v is not None] if isinstance(e, dict) else []))
                if len(elements) == ELEMENTS_PER_BATCH:
                    yield handed_on()
    if elements:
        yield handed_on()


def _columns(spark: SparkSession, path: str) -> dict[str, tuple[str, str]]:
    """Column name and widest type of every known field."""
    stored = try_read_parquet(spark, f"{path}/columns", COLUMN_SCHEMA)
    known: dict[str, tuple[str, str]] = {}
    for field, column, data_type in sorted(stored.distinct().collect()) if stored is not None else []:
        known[field] = (column, max(data_type, known.get(field, ("", "bigint"))[1], key=TYPES.index))
    return known


def _new_name(field: str, taken: set[str]) -> str:
    """The field's own name, changed where storage or Spark, which ignores case, could not tell it apart."""
    plain = re.sub(r"[^\w-]", "_", field) or "_"
    names = (plain if k == 1 else f"{plain}_{k}" for k in range(1, len(taken) + 2))
    return next(name for name in names if name.lower() not in taken)


def add_records(payloads: DataFrame, path: str) -> None:
    """Add the records of every good response to the table at ``path``, with a column for each key that is new.

    The table has one row per element, with its ``payload_id`` and 0-based
    ``bar_index``. Responses are added as often as they are given.
    """
    spark = payloads.sparkSession
    known = _columns(spark, path)
    found = infer_element_schema(payloads).select("field", "data_type").collect()
    taken = {name.lower() for name in (*POSITION.names, *(column for column, _ in known.values()))}
    for field, data_type in sorted(found):
        if field not in known:
            known[field] = (_new_name(field, taken), data_type)
            taken.add(known[field][0].lower())
    rows = [(field, known[field][0], data_type) for field, data_type in found]
    # Columns come first: one without records does no harm, records without their column would be lost.
    spark.createDataFrame(rows, COLUMN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/columns")
    # Spark's own JSON functions drop the last zero of 1.50.
    values = good_payloads(payloads).select("payload_id", "body").mapInArrow(written_values, "payload_id bigint, bar_index int, values map<string,string>")
    columns = [F.try_element_at("values", F.lit(field)).alias(known[field][0]) for field, _ in found]
    values.select("payload_id", "bar_index", *columns).write.mode("append").parquet(f"{path}/records")


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    """The table at ``path`` with the type that all its values fit, and the column of each field."""
    known = _columns(spark, path)
    schema = T.StructType([*POSITION.fields, *(T.StructField(column, T.StringType()) for column, _ in known.values())])
    stored = read_parquet(spark, f"{path}/records", schema)
    typed = [F.col(column).try_cast(data_type).alias(column) for column, data_type in known.values()]
    return stored.select(*POSITION.names, *typed), {field: column for field, (column, _) in known.items()}


def long_form(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per record and field with a value: ``field``, and ``text`` or ``number`` by the column's type."""
    kinds = dict(records.dtypes)
    null = lambda kind: F.lit(None).cast(kind)

    def cell(field: str, column: str):
        text, number = (F.col(column), null("double")) if kinds[column] == "string" else (null("string"), F.col(column).cast("double"))
        return F.struct(F.lit(field).alias("field"), text.alias("text"), number.alias("number"))

    cells = F.array(*[cell(*item) for item in columns.items()]).cast("array<struct<field:string,text:string,number:double>>")
    filled = F.filter(cells, lambda c: c["text"].isNotNull() | c["number"].isNotNull())
    return records.select(*POSITION.names, F.inline(filled))
