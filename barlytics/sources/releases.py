"""Datasets that are replaced as a whole, and readable at every moment.

A job writes each release to a folder of its own and then adds one entry to the
log of releases. Readers go to the folder that the last entry names. A job that
dies while writing leaves no entry, so the release before it stays in place.
Several datasets of one release change together. Old releases are kept; what
removes them is the storage's retention rule.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.sources.storage import read_parquet, try_read_parquet

LOG_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("published_at", T.TimestampType()), T.StructField("folder", T.StringType())])


def new_release(path: str) -> str:
    """A folder under ``path`` for the next release, which nobody reads yet."""
    return f"{path.rstrip('/')}/release-{uuid.uuid4().hex[:12]}"


def _last_entry(spark: SparkSession, path: str):
    log = try_read_parquet(spark, f"{path.rstrip('/')}/releases", LOG_SCHEMA)
    return None if log is None else log.orderBy(F.desc("number"), F.desc("published_at"), "folder").first()


def publish_release(spark: SparkSession, path: str, release: str) -> None:
    """Make ``release``, a finished folder from ``new_release``, the one that readers see."""
    last = _last_entry(spark, path)
    number = last["number"] + 1 if last else 1
    entry = spark.range(1, numPartitions=1).select(F.lit(number).cast("bigint").alias("number"), F.current_timestamp().alias("published_at"), F.lit(release.rsplit("/", 1)[1]).alias("folder"))
    entry.write.mode("append").parquet(f"{path.rstrip('/')}/releases")


def current_release(spark: SparkSession, path: str) -> str | None:
    """Folder of the release that readers see, None before the first."""
    last = _last_entry(spark, path)
    return last and f"{path.rstrip('/')}/{last['folder']}"


def read_release(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """Dataset ``name`` of the current release."""
    release = current_release(spark, path)
    if release is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return read_parquet(spark, f"{release}/{name}", schema)
