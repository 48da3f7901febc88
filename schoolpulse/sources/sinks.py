"""Writers for the stored report tables.

Four write disciplines are used:

* `write_if_absent` - create a table once; an existing table is left as is.
* `write_new` - create a table and fail if it already exists (backfills).
* `overwrite_partitions` - rewrite only the date partitions present in the
  new data (dynamic partition overwrite), the recurring-refresh path.
* `upsert_by_key` - merge new rows into a stored, partitioned table by key;
  only partitions that receive rows are rewritten.

All of them write Parquet under a folder the caller passes.  A merge reads
the affected stored partitions, so the merged result is first materialized
with `checkpoint()` (reliable, in the shared checkpoint folder): the write
that follows never reads the files it is replacing, and a lost executor
recomputes from the checkpoint rather than from replaced files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from schoolpulse.session import storage_root


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table; with a `schema`, one that has no files yet is an empty table.

    A partitioned write without rows leaves no file behind.
    """
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The `rebalance` hint lets adaptive execution split a heavy output
    partition over several tasks and merge light ones, so each date gets a
    few well-sized files instead of one file per task and date.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create the table unless one exists; return the stored table."""
    writer = _balanced(df, partition_by).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path)


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create the table; fail if it already exists."""
    writer = _balanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions that `df` has rows for; others stay untouched."""
    (_balanced(df, partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def upsert_by_key(new_rows: DataFrame, path: str, keys: Sequence[str],
                  partition_by: Sequence[str], prefer: Sequence[str | object] | None = None) -> DataFrame:
    """Merge `new_rows` into the table at `path`, one row per key.

    Rows sharing a key must agree on the partition columns (the key determines
    the partition).  Where stored and new rows share a key, the row with the
    greatest `prefer` ordering is kept (by default any: the rows are copies).
    Only partitions that receive rows are read and rewritten, so a late row
    costs one partition rewrite, not a full-table rewrite.  Re-merging the
    same rows changes nothing.
    """
    spark = new_rows.sparkSession
    cols = new_rows.columns
    if not table_exists(spark, path):
        merged = _one_per_key(new_rows, keys, prefer)
        overwrite_partitions(merged, path, partition_by)
        return read_table(spark, path, new_rows.schema)
    stored = read_table(spark, path).select(*cols)
    touched = new_rows.select(*partition_by).distinct()
    affected = stored.join(touched, list(partition_by), "left_semi")
    merged = cut_lineage(_one_per_key(affected.unionByName(new_rows), keys, prefer))
    overwrite_partitions(merged, path, partition_by)
    return read_table(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and continue from there.

    Used before a write replaces files the plan reads, and to keep long
    incremental lineages short; the folder comes from `spark.checkpoint.dir`.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _one_per_key(df: DataFrame, keys: Sequence[str], prefer) -> DataFrame:
    if not prefer:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(p) if isinstance(p, str) else p for p in prefer])
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def run_folder(root: str, name: str) -> str:
    """A fresh folder for one run of a job under the storage root."""
    import uuid
    return os.path.join(root, "schoolpulse", name, uuid.uuid4().hex)


__all__ = ["table_exists", "read_table", "write_if_absent", "write_new", "overwrite_partitions",
           "upsert_by_key", "run_folder", "cut_lineage", "AnalysisException"]
