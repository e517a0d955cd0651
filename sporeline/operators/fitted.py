"""Fitted transforms: an Estimator learns a small state in one aggregation,
its Model applies the state with plain column expressions.

The state lives in a JSON ``state`` Param, so every Model saves and
loads with ``PipelineModel.save``/``load`` and its ``transform`` triggers
no job (which Structured Streaming requires).  Vocabularies are collected
to the driver, so each fit checks their size against ``maxLevels``.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.functions.keyhash import key_uniform
from sporeline.functions.ordered import exact_quantiles
from sporeline.functions.text import FLAG_FALSE, FLAG_TRUE, SAMPLE_MISSING_TOKENS, nan_to_null, strip_ws

OTHER = "Other"
UNKNOWN = "Unknown"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


class _FitParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input column names",
                      typeConverter=TypeConverters.toListString)
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)
    maxLevels = Param(Params._dummy(), "maxLevels", "largest vocabulary a fit may collect",
                      typeConverter=TypeConverters.toInt)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def getState(self):
        return json.loads(self.getOrDefault(self.state))


class _Base(Estimator, _FitParams, DefaultParamsReadable, DefaultParamsWritable):
    model_class: type

    def __init__(self, inputCols: list[str] | None = None, **kwargs):
        super().__init__()
        self._setDefault(inputCols=[], state="{}", maxLevels=100_000)
        if inputCols is not None:
            self._set(inputCols=inputCols)
        for k, v in kwargs.items():
            if v is not None:
                self._set(**{k: v})

    def present(self, df: DataFrame) -> list[str]:
        return [c for c in self.getInputCols() if c in df.columns]

    def _model(self, state) -> Model:
        m = self.model_class()
        self._copyValues(m)
        m._set(state=json.dumps(state))
        return m

    def _levels(self, values: DataFrame) -> list:
        """Rows of a vocabulary; no more than ``maxLevels`` and one ever reach the Spark driver."""
        most = self.getOrDefault(self.maxLevels)
        rows = values.limit(most + 1).collect()
        if len(rows) > most:
            raise ValueError(f"{type(self).__name__}: more levels than maxLevels={most}")
        return rows


class _BaseModel(Model, _FitParams, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=[], state="{}", maxLevels=100_000)


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace or append columns in one projection, keeping column order."""
    cols = [exprs[c].alias(c) if c in exprs else _c(c) for c in df.columns]
    cols += [e.alias(c) for c, e in exprs.items() if c not in df.columns]
    return df.select(*cols)


def _value_counts(df: DataFrame, cols: list[str], keep_null: bool = True,
                  where: Column | None = None) -> DataFrame:
    """(column, value, count) for every value of every listed column, in one pass.

    The per-row unpivot is followed by a partial (map-side) aggregation, so
    a hot value costs one counter per task, not a skewed shuffle.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _c(c).cast("string").alias("value")) for c in cols])).alias("_kv"))
    stacked = stacked.select("_kv.column", "_kv.value")
    if not keep_null:
        stacked = stacked.where(F.col("value").isNotNull())
    if where is not None:
        stacked = stacked.where(where)
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- T1 flags

def flag_code(c: Column) -> Column:
    """1 / 0 for readable flag spellings (lower-cased, untrimmed), else NULL."""
    low = F.lower(c.cast("string"))
    return F.when(low.isin(FLAG_TRUE), 1).when(low.isin(FLAG_FALSE), 0)


class FlagEncoderModel(_BaseModel):
    """Writes ``<col>_encoded``: readable flags as 0/1, others the fitted mode."""

    def _transform(self, df: DataFrame) -> DataFrame:
        modes = self.getState()
        return _replace(df, {f"{c}_encoded": F.coalesce(flag_code(_c(c)), F.lit(m)).cast("int")
                             for c, m in modes.items() if c in df.columns})


class FlagEncoder(_Base):
    """Fits, per flag column, the mode of the readable values (ties give 0)."""
    model_class = FlagEncoderModel

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        if not cols:
            return self._model({})
        aggs = []
        for c in cols:
            code = flag_code(_c(c))
            aggs += [F.count(F.when(code == 1, 1)).alias(f"{c}__1"), F.count(F.when(code == 0, 1)).alias(f"{c}__0")]
        row = df.agg(*aggs).collect()[0]
        return self._model({c: 1 if row[f"{c}__1"] > row[f"{c}__0"] else 0 for c in cols})


# ---------------------------------------------------------------- T2 sample imputation

def sample_missing(c: Column, tokens: list[str] | None, null_only: bool) -> Column:
    if null_only or not tokens:
        return c.isNull()
    return c.isNull() | strip_ws(c).isin(tokens)


class SampleImputerModel(_BaseModel):
    seed = Param(Params._dummy(), "seed", "seed of the draws", typeConverter=TypeConverters.toInt)
    keyCol = Param(Params._dummy(), "keyCol", "row key the draw depends on", typeConverter=TypeConverters.toString)
    missingTokens = Param(Params._dummy(), "missingTokens", "trimmed tokens that count as missing",
                          typeConverter=TypeConverters.toListString)
    nullOnly = Param(Params._dummy(), "nullOnly", "only NULL counts as missing",
                     typeConverter=TypeConverters.toBoolean)
    draw = Param(Params._dummy(), "draw", "fill missing cells; without it they are NULL",
                 typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(seed=42, keyCol="id", missingTokens=SAMPLE_MISSING_TOKENS, nullOnly=False, draw=True)

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.getState()
        seed, key = self.getOrDefault(self.seed), self.getOrDefault(self.keyCol)
        tokens, null_only = self.getOrDefault(self.missingTokens), self.getOrDefault(self.nullOnly)
        exprs = {}
        for c, (values, ends) in state.items():
            if c not in df.columns:
                continue
            col = _c(c)
            if not self.getOrDefault(self.draw):
                fill = F.lit(None).cast("string")
            elif not values:
                fill = F.lit(UNKNOWN)
            else:
                total = ends[-1]
                pick = F.floor(key_uniform(seed, c, _c(key)) * F.lit(total))
                ends_arr = F.array(*[F.lit(e) for e in ends])
                idx = F.size(F.filter(ends_arr, lambda e: e <= pick))
                fill = F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)
            exprs[c] = F.when(sample_missing(col, tokens, null_only), fill).otherwise(col)
        return _replace(df, exprs)


class SampleImputer(_Base):
    """Fits the observed value counts; fills a missing cell with a draw
    from them, with probability equal to each value's share.

    The draw for a cell depends only on (seed, column, row key), so it is
    reproducible under any partitioning.
    """
    model_class = SampleImputerModel
    seed = SampleImputerModel.seed
    keyCol = SampleImputerModel.keyCol
    missingTokens = SampleImputerModel.missingTokens
    nullOnly = SampleImputerModel.nullOnly

    def __init__(self, inputCols=None, seed=None, keyCol=None, missingTokens=None, nullOnly=None):
        super().__init__(inputCols, seed=seed, keyCol=keyCol, missingTokens=missingTokens, nullOnly=nullOnly)
        self._setDefault(seed=42, keyCol="id", missingTokens=SAMPLE_MISSING_TOKENS, nullOnly=False)

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        tokens, null_only = self.getOrDefault(self.missingTokens), self.getOrDefault(self.nullOnly)
        state = {c: ([], []) for c in cols}
        if cols:
            counts = _value_counts(df, cols, keep_null=False)
            if not null_only and tokens:
                counts = counts.where(~strip_ws(F.col("value")).isin(tokens))
            rows = self._levels(counts)
            by_col: dict[str, list] = {c: [] for c in cols}
            for r in rows:
                by_col[r["column"]].append((r["value"], r["count"]))
            for c, pairs in by_col.items():
                pairs.sort()
                ends, acc = [], 0
                for _, n in pairs:
                    acc += n
                    ends.append(acc)
                state[c] = ([v for v, _ in pairs], ends)
        m = self._model(state)
        return m


# ---------------------------------------------------------------- T3 mode

def column_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mode, mode_count): most frequent non-NULL value, smallest on ties."""
    counts = _value_counts(df, cols, keep_null=False)
    return counts.groupBy("column").agg(
        F.min_by(F.struct("value", "count"), F.struct((-F.col("count")).alias("k"), F.col("value"))).alias("m")
    ).select("column", F.col("m.value").alias("mode"), F.col("m.count").alias("mode_count"))


class ModeImputerModel(_BaseModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        return _replace(df, {c: F.coalesce(_c(c), F.lit(v)) for c, v in self.getState().items()
                             if c in df.columns and v is not None})


class ModeImputer(_Base):
    """Fills NULL text cells with the column's mode (smallest value on ties)."""
    model_class = ModeImputerModel

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        state = {c: None for c in cols}
        if cols:
            for r in column_modes(df, cols).collect():
                state[r["column"]] = r["mode"]
        return self._model(state)


# ---------------------------------------------------------------- T4 / T5 median and mean

class FillModel(_BaseModel):
    """Fills NULL and NaN cells of numeric columns with fitted constants."""

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, v in self.getState().items():
            if c in df.columns:
                x = nan_to_null(_c(c).cast("double"))
                exprs[c] = x if v is None else F.coalesce(x, F.lit(float(v)))
        return _replace(df, exprs)


class MedianImputer(_Base):
    """Fills missing measurements with the median of the observed values.

    ``exact=True`` gives the interpolated median (mean of the two middle
    values for an even count), found from a bounded bracket around an
    approximate quantile.  ``exact=False`` uses ``percentile_approx`` with
    ``accuracy``: an observed value within n/accuracy ranks of the middle.
    """
    model_class = FillModel
    exact = Param(Params._dummy(), "exact", "interpolated exact median", typeConverter=TypeConverters.toBoolean)
    accuracy = Param(Params._dummy(), "accuracy", "percentile_approx accuracy", typeConverter=TypeConverters.toInt)

    def __init__(self, inputCols=None, exact=None, accuracy=None):
        super().__init__(inputCols, exact=exact, accuracy=accuracy)
        self._setDefault(exact=True, accuracy=10_000)

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        state = {}
        if self.getOrDefault(self.exact):
            for c in cols:
                state[c] = exact_quantiles(df, c, [0.5])[0]
        elif cols:
            acc = self.getOrDefault(self.accuracy)
            row = df.agg(*[F.percentile_approx(nan_to_null(_c(c)), 0.5, acc).alias(c) for c in cols]).collect()[0]
            state = {c: row[c] for c in cols}
        m = FillModel()
        m._set(inputCols=cols, state=json.dumps(state))
        return m


class MeanImputer(_Base):
    """Fills missing measurements (NULL or NaN) with the column mean."""
    model_class = FillModel

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        state = {}
        if cols:
            row = df.agg(*[F.avg(nan_to_null(_c(c).cast("double"))).alias(c) for c in cols]).collect()[0]
            state = {c: row[c] for c in cols}
        return self._model(state)


# ---------------------------------------------------------------- T6 rare collapse

class RareCollapserModel(_BaseModel):
    """Keeps the fitted frequent values; anything else becomes 'Other'.

    With ``knownOnly`` only values seen at fit time become 'Other'; NULL and
    unseen values are NULL.
    """
    knownOnly = Param(Params._dummy(), "knownOnly", "make unseen values NULL", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(knownOnly=False)

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (kept, keep_null, rare) in self.getState().items():
            if c not in df.columns:
                continue
            col = _c(c)
            if self.getOrDefault(self.knownOnly):
                exprs[c] = F.when(col.isin(kept), col).when(col.isin([*rare, OTHER]), F.lit(OTHER))
                continue
            null_out = F.lit(None).cast("string") if keep_null else F.lit(OTHER)
            exprs[c] = (F.when(col.isNull(), null_out)
                        .when(col.isin(kept) if kept else F.lit(False), col).otherwise(F.lit(OTHER)))
        return _replace(df, exprs)


class RareCollapser(_Base):
    """Values seen fewer than ``minCount`` times become 'Other'.

    NULL counts as a value: a rare NULL becomes 'Other', a frequent one
    stays NULL.  Values unseen at fit time become 'Other' too when the model
    is applied to new rows, unless it is set to ``knownOnly``.
    """
    model_class = RareCollapserModel
    minCount = Param(Params._dummy(), "minCount", "smallest count kept", typeConverter=TypeConverters.toInt)

    def __init__(self, inputCols=None, minCount=None):
        super().__init__(inputCols, minCount=minCount)
        self._setDefault(minCount=1000)

    def counts(self, df: DataFrame) -> DataFrame:
        return _value_counts(df, self.present(df), keep_null=True)

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        min_count = self.getOrDefault(self.minCount)
        state = {c: [[], False, []] for c in cols}
        if cols:
            for r in self._levels(self.counts(df)):
                frequent = r["count"] >= min_count
                if r["value"] is not None:
                    state[r["column"]][0 if frequent else 2].append(r["value"])
                elif frequent:
                    state[r["column"]][1] = True
            for kept, _, rare in state.values():
                kept.sort()
                rare.sort()
        return self._model(state)


def collapsed_values(df: DataFrame, cols: list[str], min_count: int) -> DataFrame:
    """Report of collapsed values: (column, value, count) with count < min_count."""
    present = [c for c in cols if c in df.columns]
    return _value_counts(df, present, keep_null=True).where(F.col("count") < min_count)


# ---------------------------------------------------------------- T7 one-hot

def indicator_name(col: str, value: str) -> str:
    return f"{col}_{value}"


class OneHotModel(_BaseModel):
    """Replaces each text column by int indicators ``<col>_<value>``.

    Indicators follow the other columns, in column then value order; the
    first (smallest) level is dropped; NULL and unseen values are all zeros.
    """

    def feature_names(self) -> list[str]:
        return [indicator_name(c, v) for c, levels in self.getState().items() for v in levels]

    def column_names(self) -> list[str]:
        """Output columns: the feature names, told apart where they differ only by case.

        Spark resolves names without regard to case, so of such levels the
        lower-case one keeps its name and any other gets the suffix ``_upper``.
        """
        names, taken = self.feature_names(), set()
        lower = {n for n in names if n.lower() == n or n.split("_")[-1].islower()}
        out = {}
        for name in sorted(names, key=lambda n: (n not in lower, n)):
            column = name
            while column.lower() in taken:
                column += "_upper"
            taken.add(column.lower())
            out[name] = column
        return [out[n] for n in names]

    def indicator_exprs(self) -> list[Column]:
        """Indicator expressions over the source text columns (no name lookup
        of generated columns, so names differing only by case are harmless)."""
        return [F.coalesce(_c(c).eqNullSafe(F.lit(v)).cast("double"), F.lit(0.0))
                for c, levels in self.getState().items() for v in levels]

    def hot_name_expr(self, c: str) -> Column:
        """Name of the indicator that is 1 for column ``c``, NULL when all are 0."""
        levels = self.getState().get(c, [])
        if not levels:
            return F.lit(None).cast("string")
        return F.when(_c(c).isin(levels), F.concat(F.lit(f"{c}_"), _c(c)))

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.getState()
        keep = [_c(c) for c in df.columns if c not in state]
        levels = [(c, v) for c, values in state.items() for v in values]
        hot = [(F.coalesce(_c(c).eqNullSafe(F.lit(v)).cast("int"), F.lit(0)) if c in df.columns else F.lit(0)).alias(name)
               for (c, v), name in zip(levels, self.column_names())]
        return df.select(*keep, *hot)


class OneHot(_Base):
    """Fits sorted vocabularies (code-point order) of the text columns."""
    model_class = OneHotModel
    dropFirst = Param(Params._dummy(), "dropFirst", "drop the first level", typeConverter=TypeConverters.toBoolean)

    def __init__(self, inputCols=None, dropFirst=None):
        super().__init__(inputCols, dropFirst=dropFirst)
        self._setDefault(dropFirst=True)

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        state: dict[str, list[str]] = {c: [] for c in cols}
        if cols:
            rows = self._levels(_value_counts(df, cols, keep_null=False).select("column", "value"))
            for r in rows:
                state[r["column"]].append(r["value"])
            drop = 1 if self.getOrDefault(self.dropFirst) else 0
            state = {c: sorted(v)[drop:] for c, v in state.items()}
        return self._model(state)


# ---------------------------------------------------------------- T8 / T9 label codes

NULL_TEXT = "nan"


class LabelIndexerModel(_BaseModel):
    """Maps text to its code; NULL is read as 'nan'; unseen values get 0."""
    outputSuffix = Param(Params._dummy(), "outputSuffix", "suffix of output columns ('' replaces)",
                         typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(outputSuffix="")

    def mapping(self) -> dict[str, dict[str, int]]:
        return {c: {v: i for i, v in enumerate(vals)} for c, vals in self.getState().items()}

    def code_expr(self, c: str, values: list[str], source: Column | None = None) -> Column:
        src = _c(c) if source is None else source
        keys = F.coalesce(src.cast("string"), F.lit(NULL_TEXT))
        if not values:
            return F.lit(0)
        lookup = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
        return F.coalesce(F.try_element_at(lookup, keys), F.lit(0)).cast("int")

    def _transform(self, df: DataFrame) -> DataFrame:
        suffix = self.getOrDefault(self.outputSuffix)
        return _replace(df, {f"{c}{suffix}": self.code_expr(c, vals)
                             for c, vals in self.getState().items() if c in df.columns})


class LabelIndexer(_Base):
    """Codes 0..k-1 for the distinct texts of each column in code-point order.

    NULL is first read as the text 'nan' (merging with a literal 'nan').
    """
    model_class = LabelIndexerModel
    outputSuffix = LabelIndexerModel.outputSuffix

    def __init__(self, inputCols=None, outputSuffix=None):
        super().__init__(inputCols, outputSuffix=outputSuffix)
        self._setDefault(outputSuffix="")

    def _fit(self, df: DataFrame) -> Model:
        cols = self.present(df)
        state: dict[str, list[str]] = {c: [] for c in cols}
        if cols:
            filled = df.select(*[F.coalesce(_c(c).cast("string"), F.lit(NULL_TEXT)).alias(c) for c in cols])
            rows = self._levels(_value_counts(filled, cols).select("column", "value"))
            for r in rows:
                state[r["column"]].append(r["value"])
            state = {c: sorted(v) for c, v in state.items()}
        return self._model(state)


# ---------------------------------------------------------------- T10 scaling and z-scores

def _moments(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    if not cols:
        return {}
    aggs = []
    for c in cols:
        x = nan_to_null(_c(c).cast("double"))
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


class StandardScalerModel(_BaseModel):
    """(x - mean) / population deviation; zero deviation gives 0; NULL stays NULL."""

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (mean, std) in self.getState().items():
            if c not in df.columns:
                continue
            x = nan_to_null(_c(c).cast("double"))
            if mean is None:
                exprs[c] = x
            elif not std:
                exprs[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
            else:
                exprs[c] = (x - F.lit(mean)) / F.lit(std)
        return _replace(df, exprs)


class StandardScaler(_Base):
    """Fits mean and population standard deviation per column."""
    model_class = StandardScalerModel

    def _fit(self, df: DataFrame) -> Model:
        return self._model(_moments(df, self.present(df)))


class ZScoreFilterModel(_BaseModel):
    """Keeps rows with |z| < threshold in every column.

    With ``keepUndefined`` a NULL value (or zero deviation) passes that
    column; without it such rows are dropped.  ``active=False`` turns the
    filter off, which scoring uses so that every request row is scored.
    """
    threshold = Param(Params._dummy(), "threshold", "z threshold", typeConverter=TypeConverters.toFloat)
    keepUndefined = Param(Params._dummy(), "keepUndefined", "keep rows with undefined z",
                          typeConverter=TypeConverters.toBoolean)
    active = Param(Params._dummy(), "active", "apply the filter", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(threshold=2.5, keepUndefined=True, active=True)

    def predicate(self) -> Column:
        t = self.getOrDefault(self.threshold)
        keep_undefined = self.getOrDefault(self.keepUndefined)
        cond = F.lit(True)
        for c, (mean, std) in self.getState().items():
            x = nan_to_null(_c(c).cast("double"))
            if mean is None or not std:
                ok = F.lit(keep_undefined)
            else:
                z = F.abs((x - F.lit(mean)) / F.lit(std))
                ok = F.coalesce(z < F.lit(t), F.lit(keep_undefined))
            cond = cond & ok
        return cond

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.getOrDefault(self.active):
            return df
        return df.where(self.predicate())


class ZScoreFilter(_Base):
    """Fits mean and population deviation of each column over all input rows."""
    model_class = ZScoreFilterModel
    threshold = ZScoreFilterModel.threshold
    keepUndefined = ZScoreFilterModel.keepUndefined
    active = ZScoreFilterModel.active

    def __init__(self, inputCols=None, threshold=None, keepUndefined=None):
        super().__init__(inputCols, threshold=threshold, keepUndefined=keepUndefined)
        self._setDefault(threshold=2.5, keepUndefined=True, active=True)

    def _fit(self, df: DataFrame) -> Model:
        return self._model(_moments(df, self.present(df)))


