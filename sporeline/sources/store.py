"""Append-only and merge-by-key table writes on Parquet folders.

:func:`append_new` adds files to a table divided by day and leaves those
already there alone.  :func:`publish` replaces small tables whole: each write lands in a new, uniquely named snapshot folder and is then
published by writing a small pointer file, so a job that dies midway
leaves the previous snapshot intact and a rerun neither loses nor
duplicates rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "_day"


def _is_local(path: str) -> bool:
    return "://" not in path


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """Folder of the published snapshot of ``table``, or None."""
    pointer = f"{table}/_CURRENT"
    if _is_local(table):
        if not os.path.exists(pointer):
            return None
        with open(pointer) as fh:
            return f"{table}/{fh.read().strip()}"
    rows = spark.read.text(pointer).collect() if _exists(spark, pointer) else []
    return f"{table}/{rows[0][0].strip()}" if rows else None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    snap = latest_snapshot(spark, table)
    return spark.read.parquet(snap) if snap else None


def publish(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table`` and make it current."""
    name = f"snapshot-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{name}")
    if _is_local(table):
        tmp = f"{table}/_CURRENT.{uuid.uuid4().hex}"
        with open(tmp, "w") as fh:
            fh.write(name)
        os.replace(tmp, f"{table}/_CURRENT")
    else:
        spark.createDataFrame([(name,)], "v string").coalesce(1).write.mode("overwrite").text(f"{table}/_CURRENT")
    return f"{table}/{name}"


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows that :func:`append_new` added to ``table``."""
    return spark.read.schema(T.StructType([*schema, T.StructField(DAY, T.DateType())])).parquet(table).drop(DAY)


def append_new(spark: SparkSession, rows: DataFrame, table: str, keys: list[str], at: str) -> DataFrame:
    """Append the rows whose keys ``table`` lacks, and return the table.

    Rows with equal keys must have the same time ``at``.  Only the days of the
    new rows are searched for their keys, and no stored file is written again,
    so a run repeated after a stop adds nothing twice.
    """
    day = F.coalesce(F.to_date(at), F.to_date(F.lit("1900-01-01")))
    fresh = rows.dropDuplicates(keys).withColumn(DAY, day)
    if _exists(spark, table):
        days = [r[0] for r in fresh.select(DAY).distinct().collect()]
        schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField(DAY, T.DateType())])
        held = spark.read.schema(schema).parquet(table).where(F.col(DAY).isin(days))
        same = [F.col(f"new.`{k}`").eqNullSafe(F.col(f"old.`{k}`")) for k in keys]
        fresh = fresh.alias("new").join(held.alias("old"), same, "left_anti")
    fresh.select(*rows.columns, DAY).write.mode("append").partitionBy(DAY).parquet(table)
    return read_appended(spark, table, rows.schema)
