"""Evaluation metrics against hand-worked values and brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sporeline.functions import ordered
from sporeline.operators import evaluate as EV


def scored(spark, labels, preds, scores=None):
    scores = scores or [None] * len(labels)
    rows = [("m", y, p, s) for y, p, s in zip(labels, preds, scores)]
    return spark.createDataFrame(rows, "model_type string, label int, prediction int, score double")


def test_binary_metrics_hand_worked(spark):
    df = scored(spark, [0, 1, 1, 0, 1], [0, 1, 0, 0, 1])
    r = EV.binary_metrics(df, ["model_type"]).collect()[0]
    assert math.isclose(r.accuracy, 0.8) and r.precision == 1.0
    assert math.isclose(r.recall, 2 / 3) and math.isclose(r.f1, 0.8)
    mcc = EV.matthews_corr(df, ["model_type"]).collect()[0].mcc
    assert math.isclose(mcc, 2 / 3)


def test_no_positive_prediction_gives_zero_precision(spark):
    r = EV.binary_metrics(scored(spark, [0, 1, 1], [0, 0, 0]), ["model_type"]).collect()[0]
    assert r.precision == 0.0 and r.f1 == 0.0


def test_weighted_recall_equals_accuracy(spark):
    rnd = random.Random(3)
    labels = [rnd.randint(0, 2) for _ in range(300)]
    preds = [y if rnd.random() < 0.7 else rnd.randint(0, 2) for y in labels]
    r = EV.weighted_metrics(scored(spark, labels, preds), ["model_type"]).collect()[0]
    assert math.isclose(r.recall_weighted, r.accuracy)


def test_calibration_bins_are_right_closed(spark):
    df = scored(spark, [0, 0, 1, 1, 1], [0] * 5, [0.0, 0.1, 0.3, 0.5, 1.0])
    bins = sorted(r.bin for r in EV.calibration_curve(df, ["model_type"]).collect())
    assert bins == [0, 2, 4, 9]
    counts = {r.bin: r.rows for r in EV.calibration_curve(df, ["model_type"]).collect()}
    assert counts[0] == 2


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y != 1]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark, monkeypatch):
    rnd = random.Random(7)
    labels = [rnd.randint(0, 1) for _ in range(400)]
    scores = [round(rnd.random(), 1) if y else round(rnd.random() * 0.8, 1) for y in labels]
    df = scored(spark, labels, [0] * 400, scores)
    monkeypatch.setattr(ordered, "BUCKET_ROWS", 3)  # force several buckets per group
    got = EV.roc_auc(df, ["model_type"]).collect()[0].auc
    assert math.isclose(got, brute_auc(labels, scores), rel_tol=1e-12)


def test_roc_curve_starts_at_origin_and_ends_at_one(spark):
    df = scored(spark, [0, 1, 1, 0], [0] * 4, [0.1, 0.4, 0.35, 0.8])
    pts = sorted((r.fpr, r.tpr) for r in EV.roc_curve(df, ["model_type"]).collect())
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0) and len(pts) == 5


def test_running_totals_match_cumulative_sum(spark):
    rnd = random.Random(11)
    rows = [("g1" if i % 3 else "g2", float(i), rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, x double, v long")
    got = ordered.running_totals(df, ["g"], "x", ["v"], bucket_rows=17).collect()
    expect = {}
    for g in ("g1", "g2"):
        acc = 0
        for _, x, v in sorted(r for r in rows if r[0] == g):
            acc += v
            expect[(g, x)] = acc
    assert {(r.g, r.x): r.cum_v for r in got} == expect


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 4, 2, 3, 10]], "x double")
    q = ordered.exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    assert q == [2.25, 3.5, 4.75]


def test_confusion_matrix_includes_zero_cells(spark):
    df = scored(spark, [1, 1], [1, 1])
    cells = {(r.label, r.prediction): r.n for r in EV.confusion_matrix(df, ["model_type"]).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_null_group_is_its_own_group(spark):
    rows = [("m", None, 1, 1), ("m", None, 0, 0), ("m", "d", 1, 0)]
    df = spark.createDataFrame(rows, "model_type string, habitat string, label int, prediction int")
    out = {r.habitat: r.accuracy for r in EV.weighted_metrics(df, ["model_type", "habitat"]).collect()}
    assert out == {None: 1.0, "d": 0.0}


def test_exact_quantiles_with_one_frequent_value(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_ROWS", 10_000)
    df = spark.range(300_000).select(F.when(F.col("id") % 5 == 0, F.col("id").cast("double")).otherwise(7.0).alias("x"))
    values = sorted(float(i) if i % 5 == 0 else 7.0 for i in range(300_000))
    at = lambda p: values[int(p * 299_999)] + (values[int(p * 299_999) + 1] - values[int(p * 299_999)]) * (p * 299_999 % 1)
    assert ordered.exact_quantiles(df, "x", [0.0, 0.5, 0.9]) == pytest.approx([0.0, 7.0, at(0.9)])
