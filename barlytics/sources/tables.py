"""Reading the input tables.

Tables are Parquet datasets named ``<name>.parquet`` under one directory.
Batch jobs read them with ``spark.read.parquet`` so that filters and column
selections reach the scan; streaming jobs read the same location with the
declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Files that one micro-batch takes from a landing folder, so that a backlog is worked off in steps.
FILES_PER_BATCH = 200


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files that land under ``path``.

    ``path`` is a landing directory or a glob; each new file becomes part of a
    micro-batch. ``max_files_per_trigger`` bounds the size of one batch so a
    backlog is worked off in steps instead of one huge batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
