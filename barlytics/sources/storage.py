"""Parquet sinks and scans of the published datasets.

Published datasets are plain Parquet directories at any Hadoop-compatible
URI. Three write patterns cover every job:

* ``overwrite_parquet`` replaces a whole dataset (each run publishes a full
  snapshot; running twice leaves only the second write);
* ``merge_into_partitioned`` upserts keyed rows into a partitioned dataset
  and rewrites only the partitions whose rows changed;
* ``write_batch`` lands one streaming micro-batch under its batch id, so a
  batch replayed after a failure overwrites its own output instead of
  doubling it.

Reads always pass the declared schema: partition values such as ``month=01``
would otherwise come back as the integer 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.workspace import materialize


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the dataset at ``path`` with ``df``.

    Callers must not overwrite a path that ``df`` itself reads: Spark deletes
    the old files before the new ones are computed. A partitioned write
    first rebalances rows by the partition columns.
    """
    if partition_by:
        # Cluster rows by partition so each partition folder gets few files;
        # adaptive execution splits a partition that is too large for one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a published dataset with its declared schema, columns in declared order.

    Partition columns would otherwise come last.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def try_read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Scan a dataset that may not exist yet; None when it does not."""
    try:
        df = read_parquet(spark, path, schema)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing an earlier attempt.

    Spark reads ``path`` back as one dataset with a ``batch_id`` partition
    column, and a batch that is re-run after a crash rewrites only its own
    directory, which makes the sink exactly-once.
    """
    overwrite_parquet(df, f"{path.rstrip('/')}/batch_id={int(batch_id)}", partition_by)


def _partition_filter(parts: list[tuple], partition_cols: Sequence[str]):
    cond = None
    for values in parts:
        term = None
        for col, value in zip(partition_cols, values):
            t = F.col(col).eqNullSafe(F.lit(value))
            term = t if term is None else term & t
        cond = term if cond is None else cond | term
    return cond


def merge_into_partitioned(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    schema: T.StructType,
    key: Sequence[str],
    order: Column,
    partition_by: Sequence[str],
) -> list[tuple]:
    """Upsert ``updates``, which has one row per ``key``, into the partitioned dataset at ``path``.

    For every ``key`` the row with the greater ``order`` (a number of at most
    37 digits, from the dataset's own columns) of the stored and the new row is
    kept. Only partitions that hold a changed row are rewritten, with dynamic
    partition overwrite; the others keep their files untouched. Merging the
    same updates twice changes nothing. Returns the rewritten partitions.

    The first merge writes the updates as they are. Later ones checkpoint the
    updates and the merged rows (to the session's checkpoint directory), so the
    write never reads the files it replaces. The set of touched partitions is
    collected to the driver; it is bounded by the partitioning (months of
    history), not by the data volume.
    """
    cols = [f.name for f in schema.fields]
    updates, stored = updates.select(*cols), try_read_parquet(spark, path, schema)
    if stored is None:
        _write_partitions(updates, path, partition_by)
        return [tuple(r) for r in read_parquet(spark, path, schema).select(*partition_by).distinct().collect()]
    rows = materialize(updates.withColumn("_new", F.lit(1)))
    touched = [tuple(r) for r in rows.select(*partition_by).distinct().collect()]
    if not touched:
        return []
    rows = rows.unionByName(stored.where(_partition_filter(touched, partition_by)).withColumn("_new", F.lit(0)))
    # Between equal versions the stored one wins, so a repeated merge finds nothing new.
    place = (order.cast("decimal(38,0)") * 2 - F.col("_new")).cast("decimal(38,0)")
    values = [c for c in cols if c not in key]
    merged = materialize(rows.withColumn("_order", place).groupBy(*key).agg(*[F.max_by(c, "_order").alias(c) for c in (*values, "_new")]))
    rewrite = [tuple(r) for r in merged.where("_new = 1").select(*partition_by).distinct().collect()]
    if rewrite:
        _write_partitions(merged.where(_partition_filter(rewrite, partition_by)).select(*cols), path, partition_by)
    return rewrite


def _write_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that ``rows`` has rows for."""
    writer = rows.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
