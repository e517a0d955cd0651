"""Stored tables: read by name from a folder, run caller SQL, check presence."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    path = table_path(root, name)
    if "://" not in path and not path.startswith("file:"):
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register each stored table as a temporary view under its own name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, root: str, statement: str,
              tables: list[str], args: dict | None = None) -> DataFrame:
    """Run a caller's SQL statement over the named stored tables.

    Tables are exposed as temporary views, so Catalyst prunes columns,
    pushes filters into the Parquet scans and plans the joins.  Named
    parameters (``:name``) are bound by Spark, never pasted into the text.
    """
    register_views(spark, root, tables)
    return spark.sql(statement, args=args or None)


ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("exists", T.BooleanType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("has_rows", T.BooleanType(), False),
])


def table_row_count(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Whether each named table exists, its row count and whether it has rows.

    Counts run as one union of per-table ``count`` aggregates, so a single
    job answers for every table (Parquet footers make each count cheap).
    """
    parts = []
    for name in names:
        if table_exists(spark, root, name):
            parts.append(
                read_table(spark, root, name)
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"),
                        F.col("rows"), (F.col("rows") > 0).alias("has_rows"))
            )
        else:
            parts.append(spark.createDataFrame([(name, False, None, False)], ROW_COUNT_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
