"""Profiling and data-quality jobs over the raw specimen table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sporeline.operators import clean as C
from sporeline.operators import profile as PR
from sporeline.plans import presets as P
from sporeline.plans.prepare import specimens
from sporeline.sources import tables


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-column summary of the raw specimen table (id excluded)."""
    return PR.describe(specimens(spark, root), exclude=["id"])


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins per measurement."""
    return PR.histogram(specimens(spark, root), P.MEASUREMENTS, 30)


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density per measurement on a 200-point grid."""
    return PR.density_curve(specimens(spark, root), P.MEASUREMENTS, 200)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether the specimen table is fit to train on."""
    return PR.quality_gate(specimens(spark, root), P.MIN_ROWS, P.MIN_COLS, P.MAX_ROWS)


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column, most missing first, with a total row."""
    return PR.missing_counts(specimens(spark, root))


def missingness_map(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate per load day and column."""
    return PR.missingness_map(specimens(spark, root), "created_at", exclude=["id"])


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every value of every text column."""
    return PR.value_counts(specimens(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each encoded label class."""
    return PR.class_balance(C.encode_target(specimens(spark, root)))


def approx_quantile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and exact extremes of each measurement."""
    return PR.approx_quantile_profile(specimens(spark, root), P.MEASUREMENTS)


STORED_TABLES = ["field_specimens", "labelled_records", "prediction_log", "split_members", "cleaned_features"]


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Presence and row count of each stored table."""
    return tables.table_row_count(spark, root, STORED_TABLES)


def habitat_slice(spark: SparkSession, root: str, rare_threshold: int = P.RARE_THRESHOLD) -> DataFrame:
    """After the main cleaning steps, rows and positives per habitat.

    Label encoding, rare-habitat collapse (counted before filtering) and
    the outlier filter, then one grouped aggregation.
    """
    from pyspark.sql import functions as F
    from sporeline.operators import fitted as FT
    df = C.encode_target(specimens(spark, root))
    df = FT.RareCollapser(["habitat"], minCount=rare_threshold).fit(df).transform(df)
    df = FT.ZScoreFilter(P.MEASUREMENTS, keepUndefined=False).fit(df).transform(df)
    return df.groupBy("habitat").agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum("class_encoded").cast("bigint").alias("positives"))
