"""Streaming jobs equal their batch counterparts and survive restarts.

The prediction-log rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from sporeline.plans.monitoring import finish_counters, service_counters
from sporeline.streaming import jobs


def make_log(spark, root, n=400, seed=1):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        p = None if i % 37 == 0 else rnd.random()
        label = None if i % 53 == 0 else ("Poisonous" if (p or 0) > 0.5 else "Edible")
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 6))
        rows.append((i, rnd.choice(["xgboost", "logistic_regression"]), label, p, ts))
    df = spark.createDataFrame(rows, "id long, model_type string, prediction_label string, "
                                     "prediction_probability double, created_at timestamp")
    df.coalesce(1).write.parquet(f"{root}/prediction_log.parquet")
    return spark.read.parquet(f"{root}/prediction_log.parquet")


def test_counters_stream_equals_batch_and_restart_adds_nothing(spark, tmp_path):
    root = str(tmp_path / "tables")
    log = make_log(spark, root)
    work = str(tmp_path / "work")
    first = sorted(jobs.scoring_counters_stream(spark, root, work).collect())
    batch = sorted(finish_counters(service_counters(log)).collect())
    assert first == batch
    again = sorted(jobs.scoring_counters_stream(spark, root, work).collect())
    assert again == batch


def test_daily_volume_stream_equals_batch(spark, tmp_path):
    root = str(tmp_path / "tables")
    log = make_log(spark, root, seed=2)
    work = str(tmp_path / "work")
    got = {(r.model_type, r.day): (r.predictions, r.poisonous) for r in
           jobs.daily_prediction_volume_stream(spark, root, work).collect()}
    from pyspark.sql import functions as F
    from sporeline.operators.profile import utc_day
    expect = {(r.model_type, r.day): (r.n, r.k) for r in log.groupBy(
        "model_type", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction_label") == "Poisonous").alias("k")).collect()}
    assert got == expect
