"""Boosted trees on codes; all rows are made up for these tests."""

import re

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Row
from pyspark.sql import functions as F

from sporeline.operators import boosting
from sporeline.operators import train as TR

SETTINGS = dict(maxIter=8, maxDepth=3, stepSize=0.3, subsamplingRate=0.9, featureSubsetStrategy="0.9", seed=5)


@pytest.fixture
def vec(spark):
    """The label depends on a measurement and on one level of a text column."""
    rows = spark.range(900).select("id", (F.col("id") * 37 % 61).cast("double").alias("size"), F.concat(F.lit("v"), F.col("id") % 5).alias("shape"))
    spec = [["size", "size", None], *[[f"shape_{v}", "shape", v] for v in ("v0", "v1", "v2", "v3", "v4")]]
    label = ((F.col("size") > 30) != (F.col("shape") == "v3")).cast("double")
    return TR.FeatureAssembler(spec).transform(rows).select("id", "features", label.alias("class_encoded"))


def test_large_tables_get_the_trees_of_small_ones(vec, monkeypatch):
    """With all rows and features in every tree nothing is drawn, so both ways must find the same trees."""
    settings = {**SETTINGS, "subsamplingRate": 1.0, "featureSubsetStrategy": "all"}
    small = TR.fit_boosting(vec, **settings)
    monkeypatch.setattr(TR, "LARGE", 0)
    large = TR.fit_boosting(vec, **settings)
    assert large.getNumTrees == small.getNumTrees == 8 and large.treeWeights == small.treeWeights and large.numFeatures == 6
    assert large.featureImportances.toArray() == pytest.approx(small.featureImportances.toArray(), abs=0.02)
    scores = [{r.id: r.probability[1] for r in m.transform(vec).collect()} for m in (small, large)]
    assert scores[1] == pytest.approx(scores[0], abs=0.02)


def test_any_order_of_rows_gives_the_same_codes_and_model(vec, monkeypatch):
    monkeypatch.setattr(TR, "LARGE", 0)
    scores = [{r.id: r.probability[1] for r in TR.fit_boosting(rows, **SETTINGS).transform(vec).collect()}
              for rows in (vec, vec.repartition(5).orderBy(F.rand(3)))]
    assert scores[0] == scores[1]
    codes, n = boosting.choose_codes(vec.select(F.expr("transform(array(0, 1), i -> double((id + i) % 2))").alias("values")), 64)
    assert n == 2 and codes.groups == [[0, 1]] and not codes.ordered


def test_several_classes_share_one_large_booster(vec, monkeypatch):
    monkeypatch.setattr(TR, "LARGE", 0)
    three = vec.withColumn("class_encoded", (F.col("id") % 5 % 3 * 2).cast("double"))
    model = TR.fit_multiclass_boosting(three, [0, 2, 4], **{**SETTINGS, "maxDepth": 6})
    got = TR.class_probabilities(model, three, [0, 2, 4], ["id", "class_encoded"]).collect()
    assert len(got) == 900 and all(r.pred_index * 2 == r.class_encoded for r in got)


def test_a_level_counts_the_smaller_of_two_siblings(spark, monkeypatch):
    """Six rows with one code, of which four go left: the left node gets what the right one leaves of their parent."""
    monkeypatch.setattr(boosting, "BLOCK", 4)
    rows = boosting._Rows([Row(n=6, codes=bytes([0, 1, 2, 0, 1, 2]), sign=np.ones(6, dtype=np.int8).tobytes(), key=np.arange(6, dtype=np.uint64).tobytes())], [3])
    rows.draw(True, 0, 1.0)
    tree = boosting.Tree(np.arange(8) == 1, *[np.full(8, n) for n in (0, 2, 3)])
    root = rows.histogram(tree, 0, np.array([1]))
    assert root[0].tolist() == [[2, 2, 2]]
    assert rows.histogram(tree, 1, np.array([3]))[0].tolist() == [[0, 0, 2]]
    found = boosting._level(spark.sparkContext.parallelize([rows], 1), tree, 1, root, np.array([0, 6, 4, 2, 0, 0, 0, 0]))
    assert found[0].tolist() == [[2, 2, 0], [0, 0, 2]] and (found[1] * boosting.UNIT).tolist() == found[0].tolist()


def test_training_rows_are_stored_without_their_zeros(vec):
    rows = boosting._written(vec, TR.classifier("boosted_trees", **SETTINGS))
    assert {len(r["values"]["values"]) for r in rows.collect()} == {1, 2}
    short, n = boosting.choose_codes(rows.select("values"), 64)
    full, m = boosting.choose_codes(vec.select(vector_to_array("features").alias("values")), 64)
    assert n == m == 6 and short.groups == full.groups
    assert [(f, t.tolist()) for f, t in short.ordered] == [(f, t.tolist()) for f, t in full.ordered]


def test_full_and_short_vectors_give_the_same_features(spark):
    rows = spark.createDataFrame([((1, None, None, [1.0, 2.0, 3.0]),), ((0, 3, [2], [5.0]),), ((0, 3, [], []),)], f"values {boosting.VECTOR}")
    assert boosting._values(rows.coalesce(1).toArrow().to_batches()[0]).tolist() == [[1, 2, 3], [0, 0, 5], [0, 0, 0]]


def test_many_indicators_make_code_short_enough_to_compile(spark, capsys):
    """The JVM leaves methods of more than 8,000 bytes uncompiled."""
    rows = spark.createDataFrame([(1, "v7", 2.5), (2, None, 0.5), (3, "unseen", None)], "id int, shape string, size double").na.fill(0.0)
    spec = [["shape_v7", "shape", "v7"], ["size", "size", None], *[[f"shape_v{i}", "shape", f"v{i}"] for i in range(300)], ["none", "absent", "v1"]]
    made = TR.FeatureAssembler(spec).transform(rows)
    got = {r.id: {i: v for i, v in enumerate(r.features.toArray()) if v} for r in made.collect()}
    assert got == {1: {0: 1.0, 1: 2.5, 9: 1.0}, 2: {1: 0.5}, 3: {}} and len(made.first().features) == 303
    made.explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000
