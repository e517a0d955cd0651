"""Feature names, explanations, cross-validation and backtests on small made-up specimens."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sporeline.operators import split as SP
from sporeline.operators import train as TR
from sporeline.plans import explain, modeling, presets as P
from sporeline.plans import recipes as R
from sporeline.plans import tuning

COLUMNS = ["cap_shape", "cap_surface", "cap_color", "gill_attachment", "gill_color", "stem_color", "ring_type", "habitat", "season"]


@pytest.fixture(scope="module")
def specimens(spark):
    """Poisonous when cap_shape is A, mostly; levels a and A differ only by case."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        shape = rng.choice("aAb")
        bad = (shape == "A") != (rng.random() < 0.05)
        rows.append((i, dt.datetime(2024, 1 + i // 140, 5), "p" if bad else "e", *[rng.uniform(1, 9) for _ in P.MEASUREMENTS], rng.choice("tf"), rng.choice("tf"),
                     shape, *[rng.choice("xyZ") for _ in COLUMNS[1:]], "v"))
    schema = "id long, created_at timestamp, class string, " + ", ".join(f"{c} double" for c in P.MEASUREMENTS) + ", " + ", ".join(
        f"{c} string" for c in [*P.FLAGS, *COLUMNS]) + ", data_version string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def prepared(specimens):
    prep = R.onehot_recipe(rare_threshold=20).fit(specimens)
    return prep, TR.prepare(prep, specimens)


def test_prepared_and_raw_rows_get_the_same_score(specimens, prepared):
    prep, rows = prepared
    model = TR.fit_on_prepared(prep, rows, "decision_tree", P.MEASUREMENTS, maxDepth=4, seed=1)
    wide = {r.id: r.proba_1 for r in modeling.score_aligned(model, prep, prep.transform(specimens)).collect()}
    raw = {r.id: r.p1 for r in TR.score(R.scoring_model(model, impute=True), specimens, ["id"]).collect()}
    assert wide and all(raw[i] == p for i, p in wide.items()) and len(set(wide.values())) > 1
    names = R.feature_list(prep, prep.transform(specimens).columns, ["id"])
    assert "cap_shape_a" in names and not any(n.endswith("_upper") for n in names) and set(modeling._features(model)) <= set(names)


def test_contributions_add_up_and_follow_the_features(spark, prepared):
    prep, rows = prepared
    spec = [["cap_diameter", "cap_diameter", None], ["has_ring_encoded", "has_ring_encoded", None], ["cap_shape_a", "cap_shape", "a"], ["cap_shape_b", "cap_shape", "b"],
            ["season_x", "season", "x"]]
    weights, means = [2.0, -1.0, 3.0, 0.5, 9.0], [5.0, 0.25, 0.5, 0.25, 0.3]
    asked = [(1, 6.0, True, "a"), (2, float("nan"), None, None), (3, 5.0, False, "b"), (4, 5.0, False, "unseen"), (5, 6.0, True, "a"), (6, 5.0, False, "A")]
    requests = spark.createDataFrame(asked, "id long, cap_diameter double, has_ring boolean, cap_shape string")
    got = explain.contributions(requests, prep, spec, weights, 0.125, means, ["cap_diameter", "has_ring", "cap_shape"]).collect()
    found = {(r.id, r.feature): r.contribution for r in got}
    shape = lambda level: {"a": 3.0, "b": 0.5}.get(level, 0.0) - 3.0 * 0.5 - 0.5 * 0.25
    for i, size, ring, level in asked:
        assert found[i, "cap_diameter"] == pytest.approx(0.0 if math.isnan(size) else 2 * (size - 5))
        assert found[i, "has_ring"] == pytest.approx(0.0 if ring is None else -(ring - 0.25))
        assert found[i, "cap_shape"] == pytest.approx(shape(level))
    rest = {r.id: r.log_odds - sum(found[r.id, f] for f in ("cap_diameter", "has_ring", "cap_shape")) for r in got}
    assert all(v == pytest.approx(0.125 + 2 * 5 - 0.25 + 1.5 + 0.125) for v in rest.values())


def test_folds_are_even_and_depend_on_keys_alone(spark):
    rows = spark.range(101)
    folds = {r.id: r.fold for r in SP.split_folds(rows, 3).collect()}
    sizes = [list(folds.values()).count(i) for i in range(3)]
    assert sum(sizes) == 101 and max(sizes) - min(sizes) <= 1
    assert {r.id: r.fold for r in SP.split_folds(rows.repartition(7).orderBy(F.desc("id")), 3).collect()} == folds


def test_same_rows_give_the_same_model_in_any_order(specimens, prepared):
    prep, rows = prepared
    scores = []
    for mixed in (rows, rows.repartition(5).orderBy(F.rand(3))):
        model = TR.fit_on_prepared(prep, mixed, "boosted_trees", P.MEASUREMENTS, **{**P.GBT_SETTINGS, "maxIter": 3})
        scores.append({r.id: r.p1 for r in TR.score(R.scoring_model(model), specimens, ["id"]).collect()})
    assert scores[0] == scores[1]


def test_cross_validation_prefers_the_depth_that_the_data_need(spark):
    """The label is the exclusive or of two features, which takes two splits."""
    rows = spark.range(300).withColumn("a", F.col("id") % 2).withColumn("b", F.floor(F.col("id") / 2) % 2)
    vec = TR.FeatureAssembler([["a", "a", None], ["b", "b", None]]).transform(rows).select(
        "id", "features", (F.col("a") != F.col("b")).cast("double").alias("class_encoded"))
    flat, deep = tuning.cross_validate(vec, [{"maxDepth": 1}, {"maxDepth": 3}], 3, dict(numTrees=5, featureSubsetStrategy="all", seed=1))
    assert len(flat) == len(deep) == 3 and min(deep) == 1.0 and max(flat) < 0.8


def test_backtest_never_trains_on_the_month_or_later(specimens):
    settings = dict(numTrees=5, maxDepth=4, seed=1)
    early = specimens.where("created_at < '2024-02-10'")
    full = {(r.month, r.model): r for r in tuning.backtest(specimens, settings).collect()}
    assert set(full) == {(m, k) for m in ("2024-02", "2024-03") for k in ("stale", "fresh")}
    assert [full["2024-03", k].n_train for k in ("stale", "fresh")] == [140, 280] and full["2024-03", "fresh"].n_test == 120
    assert full["2024-02", "stale"][2:] == full["2024-02", "fresh"][2:]
    assert {tuple(r) for r in tuning.backtest(early, settings).collect()} == {tuple(r) for k, r in full.items() if k[0] == "2024-02"}


def test_several_classes_share_one_booster(spark):
    rows = spark.range(300).withColumn("x", (F.col("id") % 3).cast("double"))
    vec = TR.FeatureAssembler([["x", "x", None]]).transform(rows).select("id", "features", (F.col("x") * 2).alias("class_encoded"))
    model = TR.fit_multiclass_boosting(vec, [0, 2, 4], maxIter=8, maxDepth=4, seed=1)
    got = TR.class_probabilities(model, vec, [0, 2, 4], ["id", "class_encoded"]).collect()
    assert len(got) == 300 and all(r.pred_index * 2 == r.class_encoded and sum(r.probs) == pytest.approx(1) for r in got)
