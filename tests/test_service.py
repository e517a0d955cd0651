"""Models in service: as-of labels, alerts, A/B tests and request reconciliation.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sporeline.functions.normal import two_sided_p_value
from sporeline.operators.asof import asof_join
from sporeline.plans import service

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


@pytest.mark.parametrize("hot_rows", [1_000_000, 3])
def test_asof_join_takes_the_version_that_held(spark, hot_rows):
    """Key 7 is frequent; one row has no time, one no key, and one a key without versions."""
    rows = [(i, 7, at(i / 4)) for i in range(40)] + [(100, 8, at(1)), (101, None, at(1)), (102, 7, None), (103, 9, at(-1)), (103, 9, at(-1))]
    versions = [(7, at(2), "b"), (7, at(1), "a"), (7, at(5), None), (9, at(0), "late")]
    left = spark.createDataFrame(rows, "id long, key long, at timestamp").repartition(4)
    right = spark.createDataFrame(versions, "key long, since timestamp, id string")
    got = asof_join(left, right, "key", "at", "since", hot_rows=hot_rows).collect()
    assert len(got) == len(rows)
    for r in got:
        known = [v for v in versions if v[0] == r.key and r["at"] is not None and v[1] <= r["at"].replace(tzinfo=dt.timezone.utc)]
        assert (r.version and r.version.id) == (max(known, key=lambda v: v[1])[2] if known else None)
        assert (r.version is None) == (not known)


def test_labels_as_known_when_predicted(spark):
    changes = [(1, at(0), "e"), (1, at(10), " Poisonous"), (1, at(10), " Poisonous"), (1, at(20), "?"), (2, at(5), "p")]
    log = [(1, 1, at(-1)), (2, 1, at(0)), (3, 1, at(10)), (4, 1, at(99)), (5, 2, at(9)), (6, 3, at(9)), (7, None, at(9)), (8, 1, at(9.9))]
    got = service.labels_at(spark.createDataFrame(log, "id long, record_id long, created_at timestamp"),
                            spark.createDataFrame(changes, "id long, updated_at timestamp, class_label string"), hot_rows=2)
    assert {r.id: (r.label_then, r.label_now, r.corrected) for r in got.collect()} == {
        1: (None, None, False), 2: (0, None, False), 3: (1, None, False), 4: (None, None, False), 5: (1, 1, False), 8: (0, None, False)}
    fixed = spark.createDataFrame(changes[:2], "id long, updated_at timestamp, class_label string")
    got = service.labels_at(spark.createDataFrame(log[:3], "id long, record_id long, created_at timestamp"), fixed)
    assert {r.id: (r.label_then, r.label_now, r.corrected) for r in got.collect()} == {1: (None, 1, False), 2: (0, 1, True), 3: (1, 1, False)}


def predictions(spark, rows):
    return spark.createDataFrame(rows, "model_type string, created_at timestamp, label int, prediction int")


def test_alert_compares_with_the_calendar_week_before(spark):
    day = lambda d, good, bad: [("m", at(24 * d), 1, 1)] * good + [("m", at(24 * d + 23), 1, 0)] * bad
    rows = day(0, 10, 0) + day(1, 1, 1) + day(7, 3, 1) + day(9, 1, 9) + day(30, 0, 1) + [("m", at(0), 1, None), ("n", at(24), 0, 0)]
    got = {(r.model_type, r.day.day + 31 * (r.day.month - 3)): r for r in service.daily_accuracy(predictions(spark, rows)).collect()}
    told = {k: (r.rows, r.accuracy, r.baseline and round(r.baseline, 6), r.alert) for k, r in got.items()}
    assert told == {("m", 1): (10, 1.0, None, False), ("m", 2): (2, 0.5, 1.0, True), ("m", 8): (4, 0.75, round(11 / 12, 6), True),
                    ("m", 10): (10, 0.1, 0.75, True), ("m", 31): (1, 0.0, None, False), ("n", 2): (1, 1.0, None, False)}


def test_pairs_of_models_and_p_values(spark):
    rows = [("b", T0, 1, i % 10 != 0) for i in range(200)] + [("a", T0, 1, i % 10 > 2) for i in range(100)] + [("B", T0, 1, 1)]
    got = {(r.model_a, r.model_b): r for r in service.compare_pairs(predictions(spark, [(m, t, y, int(p)) for m, t, y, p in rows])).collect()}
    assert set(got) == {("B", "a"), ("B", "b"), ("a", "b")}
    r = got["a", "b"]
    q = 250 / 300
    z = 0.2 / math.sqrt(q * (1 - q) * (1 / 100 + 1 / 200))
    assert (r.n_a, r.n_b, r.winner, r.significant) == (100, 200, "b", True)
    assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(z / math.sqrt(2)), abs=1e-6)
    even = service.compare_pairs(predictions(spark, [("x", T0, 1, 1), ("y", T0, 0, 0)])).first()
    assert (even.z, even.p_value, even.significant, even.winner) == (None, None, False, None)


def test_p_values_hold_everywhere(spark):
    zs = [k / 20 for k in range(-160, 161)]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select("z", two_sided_p_value(F.col("z")).alias("p")).collect()
    assert all(abs(r.p - math.erfc(abs(r.z) / math.sqrt(2))) < 2e-7 for r in got)


def test_requested_items_against_logged_ones(spark):
    asked = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (2, 0), (3, 0)], "batch_id long, item_index int")
    logged = [(1, 0, "Edible"), (1, 1, "Edible"), (1, 1, "Poisonous"), (1, 1, None), (2, 0, "Edible"), (2, 0, "Edible"), (9, 0, None),
              (None, 0, "Edible"), (None, 0, "Edible"), (1, None, None), (None, None, None)]
    got = service.reconcile(asked, spark.createDataFrame(logged, "batch_id long, item_index int, prediction_label string"), ["batch_id", "item_index"]).collect()
    assert {(r.batch_id, r.item_index): (r.times_logged, r.status, r.conflict) for r in got} == {
        (1, 0): (1, "logged", False), (1, 1): (3, "repeated", True), (2, 0): (2, "repeated", False), (3, 0): (0, "missing", False),
        (9, 0): (1, "orphan", False), (None, 0): (2, "orphan", False), (1, None): (1, "orphan", False), (None, None): (1, "orphan", False)}
    assert len(got) == 8 and sum(r.times_logged for r in got) == len(logged)
