"""Training, scoring and model-quality jobs on the specimen table.

Trained pipelines are registered (see :mod:`sporeline.sources.models`)
under a key derived from the input table and the settings, so the jobs
that only score or evaluate a model load it instead of refitting.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.functions.text import nan_to_null
from sporeline.operators import clean as C
from sporeline.operators import evaluate as EV
from sporeline.operators import fitted as FT
from sporeline.operators import profile as PR
from sporeline.operators import split as SP
from sporeline.operators import train as TR
from sporeline.plans import presets as P
from sporeline.plans import recipes as R
from sporeline.plans.prepare import specimens
from sporeline.session import materialize, work_dir
from sporeline.sources import models as REG

log = logging.getLogger(__name__)
SPEC_VERSION = 4
LABEL = "class_encoded"

SETTINGS = {
    "boosted_trees": P.GBT_SETTINGS,
    "random_forest": P.FOREST_SETTINGS,
    "decision_tree": P.TREE_SETTINGS,
}


# ------------------------------------------------------------------ shared data

def prepared_split(df: DataFrame, test_share=0.2, seed: int = P.SEED) -> tuple[PipelineModel, DataFrame]:
    """Main recipe fitted on all rows; prepared rows, written once, with a stratified split."""
    prep = R.onehot_recipe().fit(df)
    prepared = materialize(df.sparkSession, TR.prepare(prep, df), "prepared")
    split = SP.split_stratified(prepared.select("id", LABEL), LABEL, test_share, seed)
    return prep, prepared.join(split.select("id", "split"), "id")


def split_of_model(model: PipelineModel, df: DataFrame, test_share=0.2, seed: int = P.SEED) -> DataFrame:
    """The prepared split a registered model was trained on, rebuilt from
    the model's own fitted preparation (no refit of the recipe): the
    outlier filter and the split depend only on that state and the keys."""
    prepared = preparation_stages(model).transform(df)
    split = SP.split_stratified(prepared.select("id", LABEL), LABEL, test_share, seed)
    return prepared.join(split.select("id", "split"), "id")


def _ids(data: DataFrame, part: str) -> DataFrame:
    return data.where(F.col("split") == part).select("id")


def trained_on_prepared(spark: SparkSession, root: str, kind: str,
                        refit: bool = False) -> tuple[PipelineModel, dict]:
    """Model of ``kind`` trained on the train part of the prepared split.

    Training jobs refit and register it; scoring and evaluation jobs load
    the registered model (fitting it only when none is registered)."""
    settings = SETTINGS[kind]
    key = REG.model_key(spark, root, ["field_specimens"],
                        {"job": "prepared_split", "kind": kind, "settings": settings, "v": SPEC_VERSION})

    def fit():
        prep, data = prepared_split(specimens(spark, root))
        train = data.where(F.col("split") == "train").drop("split")
        model = TR.fit_on_prepared(prep, train, kind, P.MEASUREMENTS, **settings)
        return model, {"features": _features(model), "kind": kind, "settings": settings}
    return REG.fit_or_load(spark, key, fit, refit=refit)


def preparation_stages(model: PipelineModel) -> PipelineModel:
    """The preparation part of a scoring pipeline (the stages before the fill)."""
    stages = []
    for st in model.stages:
        if isinstance(st, FT.FillModel):
            break
        stages.append(st)
    return PipelineModel(stages)


def _features(model: PipelineModel) -> list[str]:
    return next(s for s in model.stages if isinstance(s, TR.FeatureAssembler)).feature_names()


def _scored_part(spark, root, model: PipelineModel, part: str, data: DataFrame | None = None) -> DataFrame:
    """Score the raw rows of one part of the prepared split (filter off)."""
    df = specimens(spark, root)
    if data is None:
        data = split_of_model(model, df)
    rows = df.join(_ids(data, part), "id", "left_semi")
    scored = TR.score(R.scoring_model(model, impute=True), rows, ["id"])
    return scored.join(C.encode_target(rows).select("id", F.col(LABEL).alias("label")), "id")


def _train_and_score(spark, root, kind) -> DataFrame:
    model, _ = trained_on_prepared(spark, root, kind, refit=True)
    return _scored_part(spark, root, model, "test").select("id", "pred", "p1")


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (300 trees, depth 6) on prepared specimens; test-part scores."""
    return _train_and_score(spark, root, "boosted_trees")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (100 trees, depth 10) on prepared specimens; test-part scores."""
    return _train_and_score(spark, root, "random_forest")


def train_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Single decision tree (depth 12) on prepared specimens; test-part scores."""
    return _train_and_score(spark, root, "decision_tree")


LOGISTIC_HOT = ["cap_shape", "cap_color", "gill_color", "stem_color", "habitat", "season"]


def logistic_on_prepared(df: DataFrame, C_value: float = 1.0) -> tuple[PipelineModel, DataFrame, list, list[float], float]:
    """L2 logistic regression on all prepared rows: preparation, prepared rows, feature spec, coefficients and intercept."""
    prep = R.onehot_recipe().fit(df)
    prepared = TR.prepare(prep, df)
    hot = next(s for s in prep.stages if isinstance(s, FT.OneHotModel)).getState()
    spec = [[c, c, None] for c in [*P.MEASUREMENTS, "does_bruise_or_bleed_encoded", "has_ring_encoded"]]
    spec += [[FT.indicator_name(c, v), c, v] for c in LOGISTIC_HOT for v in hot.get(c, [])]
    vec = TR.in_order(TR.FeatureAssembler(spec).transform(prepared).select("id", "features", F.col(LABEL).cast("double").alias(LABEL)))
    model = TR.classifier("logistic", **TR.logistic_settings(vec.count(), C_value)).fit(vec)
    return prep, prepared, spec, model.coefficients.toArray().tolist(), float(model.intercept)


def train_logistic(spark: SparkSession, root: str, C_value: float = 1.0) -> DataFrame:
    """L2 logistic regression on all prepared rows; one row per coefficient."""
    _, _, spec, coefficients, intercept = logistic_on_prepared(specimens(spark, root), C_value)
    names = [name for name, _, _ in spec] + ["__intercept__"]
    return spark.createDataFrame(list(zip(names, [*coefficients, intercept])), "feature string, coefficient double")


def overfit_frame(spark, root, kind="boosted_trees", data: DataFrame | None = None) -> DataFrame:
    model, _ = trained_on_prepared(spark, root, kind)
    if data is None:
        data = split_of_model(model, specimens(spark, root))
    both = materialize(spark, _scored_part(spark, root, model, "train", data).withColumn("part", F.lit("train"))
                       .unionByName(_scored_part(spark, root, model, "test", data).withColumn("part", F.lit("test"))),
                       "overfit_scores")
    acc = both.groupBy().agg(
        F.avg(F.when(F.col("part") == "train", (F.col("pred") == F.col("label")).cast("double"))).alias("train_accuracy"),
        F.avg(F.when(F.col("part") == "test", (F.col("pred") == F.col("label")).cast("double"))).alias("test_accuracy"))
    return acc.select("train_accuracy", "test_accuracy",
                      (F.col("train_accuracy") - F.col("test_accuracy")).alias("gap"))


def overfit_gap(spark: SparkSession, root: str) -> DataFrame:
    """Train minus test accuracy of the boosted-tree model; warn above 0.10."""
    return overfit_frame(spark, root).withColumn("warn", F.col("gap") > 0.10)


def deployment_gate(spark: SparkSession, root: str) -> DataFrame:
    """Release decision for the boosted-tree model."""
    model, _ = trained_on_prepared(spark, root, "boosted_trees")
    data = split_of_model(model, specimens(spark, root))
    test = materialize(spark, _scored_part(spark, root, model, "test", data), "gate_scores").withColumnRenamed(
        "pred", "prediction")
    m = EV.binary_metrics(test.withColumn("_g", F.lit(1)), ["_g"]).drop("rows")
    conf = test.agg(F.avg(((F.col("p1") > 0.8) | (F.col("p1") < 0.2)).cast("double")).alias("high_conf_share"))
    gap = overfit_frame(spark, root, data=data).select("gap")
    out = m.crossJoin(gap).crossJoin(conf)  # one-row frames
    ready = ((F.col("accuracy") > 0.95) & (F.col("precision") > 0.95) & (F.col("recall") > 0.95)
             & (F.col("gap") < 0.10) & (F.col("high_conf_share") > 0.80))
    return out.select("accuracy", "precision", "recall", "gap", "high_conf_share", ready.alias("ready"))


def feature_importance_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top-k features of the boosted-tree model by normalised importance."""
    model, _ = trained_on_prepared(spark, root, "boosted_trees")
    pairs = TR.feature_importances(model)
    ranked = sorted(enumerate(pairs), key=lambda t: (-t[1][1], t[0]))[:k]
    rows = [(i + 1, name, float(imp)) for i, (_, (name, imp)) in enumerate(ranked)]
    out = spark.createDataFrame(rows, "rank int, feature string, importance double")
    top = rows[0][2] if rows else None
    return out.withColumn("dominance", F.lit(top).cast("double"))


def score_aligned(model: PipelineModel, prep: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Scores of prepared (wide, one-hot) rows: each feature of the model is taken from the column of that name, or is 0."""
    columns = R.feature_list(prep, prepared.columns, ["id"])
    fills = next(s for s in model.stages if isinstance(s, FT.FillModel)).getState()

    def value(feature: str) -> Column:
        if feature not in columns:
            return F.lit(0.0)
        found = F.col(f"`{columns[feature]}`").cast("double")
        return found if fills.get(feature) is None else F.coalesce(nan_to_null(found), F.lit(fills[feature]))
    vec = prepared.select("id", array_to_vector(F.array(*[value(f) for f in _features(model)])).alias("features"))
    p1 = vector_to_array(F.col("probability"))[1]
    return model.stages[-1].transform(vec).select("id", (p1 > 0.5).cast("int").alias("pred"), (1 - p1).alias("proba_0"), p1.alias("proba_1"))


def score_prepared(spark: SparkSession, root: str) -> DataFrame:
    """Score the prepared rows of the test part after aligning them to the model's features."""
    model, _ = trained_on_prepared(spark, root, "boosted_trees")
    df = specimens(spark, root)
    prep, data = prepared_split(df)
    return score_aligned(model, prep, prep.transform(df).join(_ids(data, "test"), "id", "left_semi"))


def request_rows(log: DataFrame) -> DataFrame:
    """Logged requests in the raw specimen shape: boolean flags as t/f."""
    flags = {c: F.when(F.col(c), "t").when(~F.col(c), "f") for c in P.FLAGS}
    return log.select("id", *[flags[c].alias(c) if c in flags else F.col(c) for c in P.REQUEST_FEATURES])


def score_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request scored with the saved preparation and model."""
    from sporeline.sources.tables import read_table
    model, _ = trained_on_prepared(spark, root, "boosted_trees")
    rows = request_rows(read_table(spark, root, "prediction_log"))
    return TR.score(R.scoring_model(model), rows, ["id"]).select("id", "pred", F.col("p1").alias("proba_1"))


# ------------------------------------------------------------------ end-to-end runs

def onehot_pipeline(spark: SparkSession, root: str, fresh: bool = False,
                    refit: bool = False) -> tuple[PipelineModel, dict]:
    """Recipe fitted on the train part of a stratified split of the raw
    specimens, plus boosted trees: the registered scoring pipeline."""
    settings = P.GBT_SETTINGS
    key = REG.model_key(spark, root, ["field_specimens"],
                        {"job": "onehot_end_to_end", "settings": settings, "v": SPEC_VERSION})

    def fit():
        df = C.encode_target(specimens(spark, root))
        split = SP.split_stratified(df.select("id", LABEL), LABEL, 0.2, P.SEED)
        train = specimens(spark, root).join(split.where(F.col("split") == "train").select("id"), "id", "left_semi")
        prep = R.onehot_recipe().fit(train)
        model = TR.fit_model(prep, train, "boosted_trees", P.MEASUREMENTS, **settings)
        return model, {"features": _features(model), "settings": settings}
    if fresh:
        return fit()
    return REG.fit_or_load(spark, key, fit, refit=refit)


def onehot_train_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Split, fit the main recipe on the train part, check, train boosted
    trees, score the test part and report sizes, balance and metrics."""
    df = C.encode_target(specimens(spark, root))
    split = SP.split_stratified(df.select("id", LABEL), LABEL, 0.2, P.SEED)
    raw = specimens(spark, root)
    train = raw.join(split.where(F.col("split") == "train").select("id"), "id", "left_semi")
    test = raw.join(split.where(F.col("split") == "test").select("id"), "id", "left_semi")
    model, meta = onehot_pipeline(spark, root, refit=True)
    prepared_train = preparation_stages(model).transform(train)
    check = PR.sanity_checks(prepared_train, [c for c in prepared_train.columns if c not in ("id", LABEL)]).collect()[0]
    if not check["ok"]:
        log.warning("sanity checks failed: %s", check.asDict())
    scored = materialize(spark, TR.score(R.scoring_model(model, impute=True), test, ["id"]).join(
        C.encode_target(test).select("id", F.col(LABEL).alias("label")), "id"), "end_to_end_scores").withColumnRenamed(
        "pred", "prediction")
    metrics = EV.weighted_metrics(scored.withColumn("_g", F.lit(1)), ["_g"])
    shares = scored.agg(F.avg((F.col("label") == 1).cast("double")).alias("share_1"))
    n_train = prepared_train.agg(F.count(F.lit(1)).alias("n_train"))
    out = n_train.crossJoin(metrics).crossJoin(shares).select(  # one-row frames
        F.col("n_train").cast("bigint"), F.col("rows").alias("n_test"),
        F.lit(len(meta["features"])).cast("int").alias("n_features"),
        "share_1", (1 - F.col("share_1")).alias("share_0"),
        "accuracy", "precision_weighted", "recall_weighted", "f1_weighted")
    out.write.mode("append").parquet(work_dir(spark, "run_metrics", fresh=False) + "/onehot_end_to_end")
    return out


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, reload in a new session and check identical scores."""
    model, meta = onehot_pipeline(spark, root, fresh=True)
    df = C.encode_target(specimens(spark, root))
    split = SP.split_stratified(df.select("id", LABEL), LABEL, 0.2, P.SEED)
    test = specimens(spark, root).join(split.where(F.col("split") == "test").select("id"), "id", "left_semi")
    a = materialize(spark, TR.score(R.scoring_model(model), test, ["id"]), "original_scores")
    judged = a.join(df.select("id", F.col(LABEL).alias("label")), "id").select("label", F.col("pred").alias("prediction"), F.lit(1).alias("_g"))
    meta["metrics"] = EV.weighted_metrics(judged, ["_g"]).drop("_g").first().asDict()
    path = work_dir(spark, "model_save_reload") + "/pipeline"
    REG.save_atomic(spark, model, path, meta)
    other = spark.newSession()
    reloaded, meta2 = REG.load(other, path)
    if meta2 != meta:
        raise AssertionError("saved features or metrics differ from the fitted model's")
    b = TR.score(R.scoring_model(reloaded), test, ["id"]).select(
        "id", F.col("pred").alias("pred_r"), F.col("p1").alias("p1_r"))
    j = a.join(b, "id")
    return j.select("id", F.col("pred_r").alias("pred"), F.col("p1_r").alias("p1"),
                    ((F.col("pred") == F.col("pred_r")) & (F.col("p1") == F.col("p1_r"))).alias("same_as_original"))
