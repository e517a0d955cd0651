"""Preparation recipes as ``pyspark.ml`` Pipelines.

Order matters and is part of each recipe: in the main recipe, rare-value
counts follow imputation and precede outlier filtering, while one-hot
vocabularies are taken from the filtered rows.  ``Pipeline.fit`` fits
each stage on the output of the previous ones, which gives exactly that.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from sporeline.operators import clean as C
from sporeline.operators import fitted as FT
from sporeline.plans import presets as P


def onehot_recipe(rare_threshold: int = P.RARE_THRESHOLD, z_thresh: float = P.Z_THRESHOLD,
                  seed: int = P.SEED, drop_cols: list[str] | None = None) -> Pipeline:
    """Main preparation: drop sparse columns, encode label and flags,
    sample-impute, collapse rare values, filter outliers, one-hot encode."""
    return Pipeline(stages=[
        C.ColumnDropper(C.SPARSE_COLUMNS if drop_cols is None else drop_cols),
        C.TargetEncoder(["class", "class_encoded"]),
        FT.FlagEncoder(P.FLAGS),
        FT.SampleImputer(P.SAMPLE_IMPUTED, seed=seed),
        FT.RareCollapser(P.RARE_COLLAPSED, minCount=rare_threshold),
        C.ColumnDropper(["class", *P.FLAGS, "data_version", "created_at"]),
        FT.ZScoreFilter(P.MEASUREMENTS, threshold=z_thresh, keepUndefined=False),
        FT.OneHot(P.ONE_HOT),
    ])


def scaled_recipe(df: DataFrame) -> Pipeline:
    """Database ETL preparation: mode and median imputation, sorted codes,
    standard scaling of every numeric column except the label, then two
    derived features from the scaled measurements."""
    carried = {"id", "data_version", "created_at"}
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in carried]
    numeric = [c for c in P.MEASUREMENTS if c in df.columns]
    features_text = [c for c in text if c != "class"]
    return Pipeline(stages=[
        FT.ModeImputer(text),
        FT.MedianImputer(numeric),
        FT.LabelIndexer(features_text),
        FT.LabelIndexer(["class"]),
        FT.StandardScaler(features_text + numeric),
        C.FeatureDeriver(),
    ])


def baseline_recipe(df: DataFrame) -> Pipeline:
    """Start-up script preparation: sorted label code, mean-filled
    measurements, one-hot of five text columns."""
    return Pipeline(stages=[
        FT.LabelIndexer(["class"], outputSuffix="_code"),
        FT.MeanImputer(P.MEASUREMENTS),
        FT.OneHot(P.BASELINE_ONE_HOT),
    ])


def feature_list(prep: PipelineModel, columns: list[str], exclude: list[str]) -> dict[str, str]:
    """Features of a prepared table, in order, and the column of each.

    Names are the exact ones, ``<column>_<value>``; columns that would differ
    only by case carry a suffix, which is no part of the name.
    """
    hot = next((s for s in prep.stages if isinstance(s, FT.OneHotModel)), None)
    names = dict(zip(hot.column_names(), hot.feature_names())) if hot else {}
    return {names.get(c, c): c for c in columns if c not in exclude}


def scoring_model(model: PipelineModel, impute: bool = False) -> PipelineModel:
    """The fitted recipe for scoring: same state, outlier filter off,
    label handling skipped, so every request row gets a prediction.

    A prediction depends on the features alone: missing and unseen codes have
    all-zero indicators.  With ``impute`` missing codes are drawn as in
    training, which suits held-out rows of the training table.
    """
    settings = {FT.ZScoreFilterModel: {"active": False}}
    if not impute:
        settings |= {FT.SampleImputerModel: {"draw": False}, FT.RareCollapserModel: {"knownOnly": True}}
    stages = []
    for st in model.stages:
        if type(st) in settings:
            st = st.copy()
            st._set(**settings[type(st)])
        stages.append(st)
    return PipelineModel(stages)
