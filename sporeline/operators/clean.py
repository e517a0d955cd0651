"""Stateless projections and predicates over specimen tables."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.functions.text import POSITIVE_LABELS, nan_to_null

# Sparse specimen columns dropped before modelling (40-95% NULL).
SPARSE_COLUMNS = ["gill_spacing", "stem_surface", "stem_root", "spore_print_color",
                  "veil_type", "veil_color"]

# Names that identify the label column, in order of preference.
TARGET_CANDIDATES = ["class", "edible", "target"]

# Bookkeeping columns that are never features.
NON_FEATURE_COLUMNS = ["id", "created_at", "data_version"]


def drop_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop the listed columns that exist (exact names); absent names are skipped."""
    cols = SPARSE_COLUMNS if cols is None else cols
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(cols) or c not in present])


def resolve_target(df: DataFrame, candidates: list[str] | None = None,
                   use_last_column: bool = False, target: str = "class_encoded") -> DataFrame:
    """Rename the label column to ``class_encoded``.

    The label is ``class_encoded`` if present, else the first present
    candidate name.  With none present this raises, unless the caller opts
    in to treating the last column as the label.
    """
    candidates = TARGET_CANDIDATES if candidates is None else candidates
    if target in df.columns:
        return df
    for name in candidates:
        if name in df.columns:
            return df.withColumnRenamed(name, target)
    if use_last_column:
        return df.withColumnRenamed(df.columns[-1], target)
    raise ValueError(f"no label column among {[target, *candidates]}")


def encode_target_expr(c: str = "class") -> F.Column:
    """1 when the lower-cased (untrimmed) label is a poisonous spelling, else 0."""
    return F.when(F.lower(F.col(c)).isin(POSITIVE_LABELS), 1).otherwise(0).cast("int")


def encode_target(df: DataFrame, input_col: str = "class", output_col: str = "class_encoded") -> DataFrame:
    return df.withColumn(output_col, encode_target_expr(input_col))


def derive_features(df: DataFrame) -> DataFrame:
    """Add cap_to_stem_ratio and stem_volume_proxy when their inputs exist.

    The ratio divides by stem_height + 1e-8, so a zero height gives
    cap_diameter * 1e8 instead of an error; NULL or NaN inputs give NULL.
    """
    cols = set(df.columns)
    out = df
    if {"cap_diameter", "stem_height"} <= cols:
        out = out.withColumn(
            "cap_to_stem_ratio",
            F.try_divide(nan_to_null(F.col("cap_diameter")), nan_to_null(F.col("stem_height")) + F.lit(1e-8)))
    if {"stem_width", "stem_height"} <= cols:
        out = out.withColumn("stem_volume_proxy",
                             nan_to_null(F.col("stem_width")) * nan_to_null(F.col("stem_height")))
    return out


def nan_to_null_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all double) columns."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = doubles if cols is None else set(cols) & doubles
    return df.select(*[nan_to_null(F.col(f"`{c}`")).alias(c) if c in targets else F.col(f"`{c}`")
                       for c in df.columns])


def select_features(df: DataFrame, target: str = "class_encoded",
                    exclude: list[str] | None = None) -> list[str]:
    """Feature columns: everything except the target and bookkeeping columns."""
    skip = set(NON_FEATURE_COLUMNS if exclude is None else exclude) | {target}
    return [c for c in df.columns if c not in skip]


def widen_integers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast integer feature columns to double."""
    ints = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType))}
    return df.select(*[F.col(f"`{c}`").cast("double").alias(c) if c in ints and c in cols else F.col(f"`{c}`")
                       for c in df.columns])


def align_features(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project rows onto the training feature list, in its order.

    Missing features are added as 0, extra columns dropped, existing NULLs
    kept.  Columns in ``keep`` (row keys) are carried in front.
    """
    keep = keep or []
    present = set(df.columns)
    return df.select(
        *[F.col(f"`{k}`") for k in keep],
        *[F.col(f"`{c}`").cast("double").alias(c) if c in present else F.lit(0.0).alias(c) for c in features])


def align_feature_map(features_map: F.Column, features: list[str]) -> F.Column:
    """Ordered array of feature values looked up in a name -> value map.

    A name absent from the map gives 0; a name present with a JSON null
    gives NULL.
    """
    return F.array(*[
        F.when(F.map_contains_key(features_map, F.lit(name)), F.try_element_at(features_map, F.lit(name)))
        .otherwise(F.lit(0.0)) for name in features])


class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input column names",
                      typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class ColumnDropper(Transformer, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that drops columns that exist."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        return drop_columns(df, self.getInputCols())


class TargetEncoder(Transformer, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage writing class_encoded from the first input column.

    Rows without the label column (scoring requests) pass unchanged.
    """

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=["class", "class_encoded"])
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        src, dst = self.getInputCols()
        if src not in df.columns:
            return df
        return encode_target(df, src, dst)


class NanToNull(Transformer, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage turning NaN into NULL in the listed double columns."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        return nan_to_null_columns(df, self.getInputCols())


class FeatureDeriver(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage adding the two derived measurement features."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return derive_features(df)
