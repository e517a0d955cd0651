"""Model training and scoring checks (rows built here, plus sf0.01 specimens)."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sporeline.operators import train as TR
from sporeline.plans import modeling
from sporeline.plans import recipes as R
from sporeline.plans.prepare import specimens


def newton_logistic(X, y, C=1.0, iters=50):
    """Minimiser of 0.5*||w||^2 + C*sum(log-loss), intercept unpenalised."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ w))
        grad = reg @ w + C * A.T @ (p - y)
        hess = reg + C * (A.T * (p * (1 - p))) @ A
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_penalised_minimiser(spark):
    rnd = random.Random(4)
    rows = []
    for _ in range(200):
        x = [rnd.gauss(0, 1), rnd.gauss(2, 3), float(rnd.random() < 0.3)]
        z = 0.8 * x[0] - 0.3 * x[1] + 1.2 * x[2] + 0.5
        rows.append((x, float(rnd.random() < 1 / (1 + math.exp(-z)))))
    df = spark.createDataFrame(rows, "x array<double>, class_encoded double").select(
        array_to_vector("x").alias("features"), "class_encoded")
    model = TR.classifier("logistic", **TR.logistic_settings(len(rows))).fit(df)
    got = np.array(list(model.coefficients.toArray()) + [model.intercept])
    X = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    want = newton_logistic(X, y)
    assert np.all(np.abs(got - want) <= np.maximum(1e-3 * np.abs(want), 1e-4))


def test_decision_tree_beats_majority_and_scores_consistently(spark, sf001):
    model, _ = modeling.trained_on_prepared(spark, sf001, "decision_tree")
    df = specimens(spark, sf001)
    _, data = modeling.prepared_split(df)
    scored = modeling._scored_part(spark, sf001, model, "test", data)
    rows = scored.collect()
    acc = sum(r.pred == r.label for r in rows) / len(rows)
    share1 = sum(r.label for r in rows) / len(rows)
    assert acc > max(share1, 1 - share1)
    assert all(0.0 <= r.p1 <= 1.0 and r.pred == int(r.p1 > 0.5) for r in rows)
    one = df.join(scored.select("id").limit(1), "id")
    alone = TR.score(R.scoring_model(model), one, ["id"]).collect()[0]
    batch = {r.id: r.p1 for r in rows}
    assert alone.p1 == batch[alone.id]


def test_reloaded_pipeline_scores_identically(spark, sf001, tmp_path):
    model, _ = modeling.trained_on_prepared(spark, sf001, "decision_tree")
    path = str(tmp_path / "pipe")
    model.write().save(path)
    again = PipelineModel.load(path)
    rows = specimens(spark, sf001).limit(300)
    a = TR.score(R.scoring_model(model), rows, ["id"]).orderBy("id").collect()
    b = TR.score(R.scoring_model(again), rows, ["id"]).orderBy("id").collect()
    assert a == b


def test_large_training_tables_are_dealt_over_more_tasks(spark):
    """Made-up vectors that are tiny in files: no task gets many more rows than allowed."""
    tasks = spark.sparkContext.defaultParallelism
    rows = spark.range(tasks * 2_500).select("id", F.lit(1.0).alias("x"))
    got = TR.in_order(rows, most_rows=1_000)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 3 * tasks and max(sizes) < 1_100 and sum(sizes) == tasks * 2_500
    assert got.rdd.getNumPartitions() == 3 * tasks
