"""Profiling and data-quality aggregates.

Each profile is one aggregation (or one unpivot followed by one grouped
aggregation) over the table, so a wide table is scanned once rather than
once per column.  Results are DataFrames, never driver-side dicts.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.functions.ordered import exact_quantiles
from sporeline.functions.text import nan_to_null

log = logging.getLogger(__name__)

CLASS_NAMES = ["class", "edible", "target"]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_double(dt) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _is_numeric(dt) -> bool:
    return isinstance(dt, T.NumericType)


def missing_expr(field: T.StructField) -> Column:
    """NULL, or NaN for floating columns."""
    c = _c(field.name)
    return (c.isNull() | F.isnan(c)) if _is_double(field.dataType) else c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column, most missing first, plus a '__total__' row."""
    fields = df.schema.fields
    n_cols = len(fields)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(missing_expr(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
        for i, f in enumerate(fields)])).alias("_m")).select("_rows", "_m.*")
    per_col = long.select("column_name", "missing",
                          F.coalesce(F.try_divide(F.col("missing"), F.col("_rows")), F.lit(0.0)).alias("share"),
                          F.lit(0).alias("_last"))
    total = long.groupBy().agg(F.sum("missing").alias("missing"), F.first("_rows").alias("_rows")).select(
        F.lit("__total__").alias("column_name"), F.col("missing").cast("bigint").alias("missing"),
        F.coalesce(F.try_divide(F.col("missing"), F.col("_rows") * F.lit(n_cols)), F.lit(0.0)).alias("share"),
        F.lit(1).alias("_last"))
    both = per_col.unionByName(total)
    w = Window.orderBy("_last", F.desc("missing"), "column_name")  # at most columns+1 rows
    return both.select("column_name", "missing", F.col("share").cast("double").alias("share"),
                       F.row_number().over(w).cast("int").alias("rank"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def missingness_map(df: DataFrame, ts_col: str = "created_at", exclude: list[str] | None = None) -> DataFrame:
    """Missing rate per (UTC day, column): one grouped aggregation, then unpivot."""
    skip = set(exclude or []) | {ts_col}
    fields = [f for f in df.schema.fields if f.name not in skip]
    per_day = df.groupBy(utc_day(_c(ts_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(missing_expr(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    return per_day.select("day", "rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), (F.col(f"m{i}") / F.col("rows")).alias("missing_rate"))
        for i, f in enumerate(fields)])).alias("_m")).select("day", "_m.column_name", "rows", "_m.missing_rate")


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Frequency, share and rank of every non-NULL value of every text column."""
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _c(c).alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w_total = Window.partitionBy("column_name")
    w_rank = Window.partitionBy("column_name").orderBy(F.desc("count"), "value")
    # windows run over distinct values per column, which are few
    return counts.select("column_name", "value", "count",
                         (F.col("count") / F.sum("count").over(w_total)).alias("share"),
                         F.row_number().over(w_rank).cast("int").alias("rank"))


def class_balance(df: DataFrame, label: str = "class_encoded") -> DataFrame:
    """Count and share of each class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(label, "count", (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))


def describe(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Per-column summary: type and count; for doubles mean, sample std, min,
    interpolated quartiles and max; for text distinct count, top value and
    its frequency.  Quartiles are exact (see ``exact_quantiles``)."""
    skip = set(exclude or [])
    fields = [f for f in df.schema.fields if f.name not in skip]
    aggs = []
    for i, f in enumerate(fields):
        c = _c(f.name)
        if _is_double(f.dataType):
            x = nan_to_null(c)
            aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.count(c).alias(f"n{i}"), F.count_distinct(c).alias(f"d{i}")]
        else:
            aggs += [F.count(c).alias(f"n{i}")]
    base = df.agg(*aggs)
    text_cols = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    from sporeline.operators.fitted import column_modes
    modes = column_modes(df, text_cols) if text_cols else None
    quart = {}
    for f in fields:
        if _is_double(f.dataType):
            quart[f.name] = exact_quantiles(df, f.name, [0.25, 0.5, 0.75])
    rows = []
    for i, f in enumerate(fields):
        is_d, is_s = _is_double(f.dataType), isinstance(f.dataType, T.StringType)
        q = quart.get(f.name, [None, None, None])
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            (F.col(f"mean{i}") if is_d else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"std{i}") if is_d else F.lit(None).cast("double")).alias("std"),
            (F.col(f"min{i}") if is_d else F.lit(None).cast("double")).alias("min"),
            *[F.lit(v).cast("double").alias(n) for v, n in zip(q, ["q25", "q50", "q75"])],
            (F.col(f"max{i}") if is_d else F.lit(None).cast("double")).alias("max"),
            (F.col(f"d{i}").cast("bigint") if is_s else F.lit(None).cast("bigint")).alias("distinct")))
    summary = base.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")
    if modes is None:
        return summary.withColumn("top", F.lit(None).cast("string")).withColumn("top_freq", F.lit(None).cast("bigint"))
    return summary.join(F.broadcast(modes.withColumnRenamed("column", "column_name")), "column_name", "left") \
        .select(*summary.columns, F.col("mode").alias("top"), F.col("mode_count").cast("bigint").alias("top_freq"))


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; the maximum falls in the last bin."""
    vals = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(_c(c).cast("double")).alias("x")) for c in cols])
    ).alias("_v")).select("_v.*").where(F.col("x").isNotNull())
    ranges = vals.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = vals.join(F.broadcast(ranges), "column_name").select(
        "column_name",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def density_curve(df: DataFrame, cols: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott's bandwidth.

    Values are first counted per distinct value; each distinct value then
    meets the fixed-size grid (an array column, broadcast with the per-column
    statistics) and the weighted kernel rows are summed per grid point with
    map-side partial aggregation, so no value-by-grid pairs are shuffled.
    """
    vals = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(_c(c).cast("double")).alias("x")) for c in cols])
    ).alias("_v")).select("_v.*").where(F.col("x").isNotNull())
    stats = vals.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    # A constant column has no bandwidth and the density NULL.
    stats = stats.withColumn("h", F.nullif(F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)), F.lit(0.0)))
    idx = F.sequence(F.lit(0), F.lit(points - 1))
    grid_x = F.transform(idx, lambda i: F.col("lo") + (F.col("hi") - F.col("lo")) * i / F.lit(points - 1))
    # repeated values are weighed once: the kernel runs per distinct value
    distinct = vals.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("w"))
    joined = distinct.join(F.broadcast(stats.withColumn("gx", grid_x)), "column_name")  # one row per column
    kern = F.transform(F.col("gx"), lambda g: F.exp(-F.pow((g - F.col("x")) / F.col("h"), 2) / 2) * F.col("w"))
    exploded = joined.select("column_name", F.posexplode(kern).alias("grid_index", "k"))
    sums = exploded.groupBy("column_name", "grid_index").agg(F.sum("k").alias("ksum"))
    grid = stats.select("column_name", "n", "h", F.posexplode(grid_x).alias("grid_index", "x"))
    norm = F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, ["column_name", "grid_index"], "left").select(
        "column_name", F.col("grid_index").cast("int").alias("grid_index"), "x",
        (F.coalesce(F.col("ksum"), F.lit(0.0)) / F.col("n") / norm).alias("density"))


def quality_gate(df: DataFrame, min_rows: int = 101, min_cols: int = 6, max_rows: int | None = 100_000,
                 class_names: list[str] | None = None) -> DataFrame:
    """Fitness for training: rows, columns, missing cells and five checks."""
    names = class_names or CLASS_NAMES
    n_cols = len(df.columns)
    has_class = any(c in df.columns for c in names)
    fields = df.schema.fields
    missing = sum((F.count_if(missing_expr(f)) for f in fields), F.lit(0)) if fields else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("rows"), missing.cast("bigint").alias("missing_cells"))
    under = (F.col("rows") <= F.lit(max_rows)) if max_rows is not None else F.lit(True)
    out = row.select(
        "rows", F.lit(n_cols).cast("int").alias("columns"), "missing_cells",
        (F.col("rows") >= F.lit(min_rows)).alias("enough_rows"), F.lit(n_cols >= min_cols).alias("enough_cols"),
        (F.col("rows") > 0).alias("not_empty"), F.lit(has_class).alias("has_class"), under.alias("under_cap"))
    return out.withColumn("passed", F.col("enough_rows") & F.col("enough_cols") & F.col("not_empty")
                          & F.col("has_class") & F.col("under_cap"))


def require_quality(df: DataFrame, min_rows: int, min_cols: int, max_rows: int | None) -> None:
    """Raise when the quality gate fails (one aggregation)."""
    row = quality_gate(df, min_rows, min_cols, max_rows).collect()[0]
    if not row["passed"]:
        raise ValueError(f"quality gate failed: {row.asDict()}")


def sanity_checks(df: DataFrame, features: list[str], min_rows: int = 100, max_null_pct: float = 20.0) -> DataFrame:
    """Rows, feature count, NULL cells and percentage; ``ok`` only warns."""
    cols = len(features)
    # positional names: generated indicator names may differ only by case
    wanted = set(features)
    pos = [f"_{i}" for i in range(len(df.columns))]
    picked = [p for p, c in zip(pos, df.columns) if c in wanted]
    df = df.toDF(*pos)
    nulls = sum((F.count_if(F.col(c).isNull()) for c in picked), F.lit(0)) if picked else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("bigint").alias("nulls"))
    pct = F.lit(100.0) * F.col("nulls") / F.greatest(F.lit(1), F.col("rows") * F.lit(cols))
    return row.select("rows", F.lit(cols).cast("int").alias("cols"), "nulls", pct.alias("null_pct"),
                      ((F.col("rows") >= min_rows) & (pct < max_null_pct)).alias("ok"))


def nonfinite_counts(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Infinite and missing (NULL or NaN) cells per numeric column."""
    skip = set(exclude or [])
    fields = [f for f in df.schema.fields if _is_numeric(f.dataType) and f.name not in skip]
    aggs = []
    for i, f in enumerate(fields):
        c = _c(f.name).cast("double")
        aggs += [F.count_if(F.abs(c) == float("inf")).alias(f"i{i}"), F.count_if(c.isNull() | F.isnan(c)).alias(f"m{i}")]
    row = df.agg(*aggs)
    out = row.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"i{i}").cast("bigint").alias("infinite"),
                 F.col(f"m{i}").cast("bigint").alias("missing")) for i, f in enumerate(fields)])).alias("_n")
    ).select("_n.*").withColumn("warn", (F.col("infinite") + F.col("missing")) > 0)
    return out


def approx_quantile_profile(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max; approximate quartiles (rank error <= n/accuracy)."""
    vals = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(_c(c).cast("double")).alias("x")) for c in cols])
    ).alias("_v")).select("_v.*").where(F.col("x").isNotNull())
    agg = vals.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.min("x").alias("min"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"), F.max("x").alias("max"))
    return agg.select("column_name", "count", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"), "max")
