"""Helpers on whole tables: code for Python tasks, running totals, following rows, connected components."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporeline.session import materialize, ship_code


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def discard(written: DataFrame) -> None:
    """Delete a table that ``materialize`` wrote in this run, once nothing reads it any more."""
    path = written.sparkSession._jvm.org.apache.hadoop.fs.Path(written.written_to)
    path.getFileSystem(written.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def running_total(df: DataFrame, group: str, order: list, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    ``df`` should be narrow: it is written once, sorted into ranges of (group,
    order).  Each range is summed by itself and only the sums of ranges are
    added up in order, so a group may hold any share of the rows.  ``group``
    must not be NULL; rows equal in ``order`` follow each other in any order.
    """
    spark = df.sparkSession
    keys = [c if not isinstance(c, str) else F.col(c) for c in order]
    named = df.select("*", *[k.alias(f"_key{i}") for i, k in enumerate(keys)])
    names = [f"_key{i}" for i in range(len(keys))]
    placed = materialize(spark, named.repartitionByRange(partitions(spark), group, *names)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (placed.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
            .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_range").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(sums, [group, "_range"])
            .withColumn(out, F.col(out) + F.col("_before"))
            .drop("_range", "_before", *names))


def with_next(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the string ``value`` of the next row by the whole number ``key``; the last row gets that of the first.

    Rows are dealt into ranges of ``key``, each with the first row of the next
    range as a guest, so values are shuffled once.  NULL keys come first, and
    rows with equal keys follow each other by ``value``.
    """
    spark = df.sparkSession
    near = F.coalesce(F.col(key).cast("double"), F.lit(-1e300))
    ranges = partitions(spark) * 2
    rows = df.withColumn("_near", near)
    cuts = sorted(set(rows.approxQuantile("_near", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    # Large keys may be equal as doubles; they then share a range, where the key itself orders them.
    dealt = (Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_near", outputCol="_range").transform(rows)
             if cuts else rows.withColumn("_range", F.lit(0.0))).drop("_near")
    by_range = Window.orderBy("_range")
    firsts = dealt.groupBy("_range").agg(F.min(F.struct(key)).alias("_first"))
    before = materialize(spark, firsts.select("_first", F.coalesce(F.lag("_range").over(by_range), F.max("_range").over(Window.partitionBy())).alias("_before")), "firsts")
    guests = (dealt.join(F.broadcast(before), F.struct(key).eqNullSafe(F.col("_first")))
              .groupBy(F.col("_before").alias("_range")).agg(F.min(F.struct(value))[value].alias(value)).withColumn("_guest", F.lit(True)))
    met = dealt.withColumn("_guest", F.lit(False)).unionByName(guests, allowMissingColumns=True)
    following = Window.partitionBy("_range").orderBy("_guest", key, value)
    return met.withColumn(out, F.lead(value).over(following)).where("not _guest").drop("_range", "_guest")


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller and own) neighbours of each node to its least neighbour."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(turned) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = around.join(least, "a")
    if larger:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return tied.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (a, b): node and the least node it reaches.

    Stars are contracted in turn until nothing changes, a logarithmic number
    of times.  Every turn is a partial aggregation and a join, written to the
    shared folder, so neither a hub with very many edges nor a lost executor
    holds it up.  Nodes without an edge to another are not returned.
    """
    spark = edges.sparkSession
    now = materialize(spark, edges.where("a != b").distinct(), "edges")
    state, last = None, None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        if last is not None:
            discard(last)
        state, last = mark, now
        now = materialize(spark, _stars(_stars(now, True), False), "edges")
