"""Profiles on small rows built here."""

from __future__ import annotations

import math

from sporeline.operators import profile as PR


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.5,), (3.0,), (None,), (float("nan"),)], "x double")
    bins = {r.bin: r["count"] for r in PR.histogram(df, ["x"], 3).collect()}
    assert bins == {1: 1, 2: 1, 3: 1}


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    bins = {r.bin: r["count"] for r in PR.histogram(df, ["x"], 30).collect()}
    assert bins[1] == 2 and sum(bins.values()) == 2 and len(bins) == 30


def test_missing_counts_nan_and_total(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "?")], "x double, s string")
    got = {r.column_name: (r.missing, r.rank) for r in PR.missing_counts(df).collect()}
    assert got == {"x": (2, 1), "s": (1, 2), "__total__": (3, 3)}


def test_density_integrates_to_at_most_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7]], "x double")
    pts = sorted((r.grid_index, r.x, r.density) for r in PR.density_curve(df, ["x"], 200).collect())
    step = pts[1][1] - pts[0][1]
    assert len(pts) == 200 and sum(p[2] for p in pts) * step <= 1.0
    n, mean = 5, 3.0
    s = math.sqrt(sum((v - mean) ** 2 for v in [1, 2, 2, 3, 7]) / (n - 1))
    h = s * n ** -0.2
    d0 = sum(math.exp(-((1 - v) / h) ** 2 / 2) for v in [1, 2, 2, 3, 7]) / n / (h * math.sqrt(2 * math.pi))
    assert math.isclose(pts[0][2], d0)


def test_quality_gate_flags(spark):
    df = spark.createDataFrame([(1, "p")], "id long, class string")
    r = PR.quality_gate(df, 101, 6, None).collect()[0]
    assert (r.enough_rows, r.enough_cols, r.has_class, r.under_cap, r.passed) == (False, False, True, True, False)


def test_density_of_a_constant_column_is_null(spark):
    rows = PR.density_curve(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"], points=3).collect()
    assert len(rows) == 3 and all(r.density is None for r in rows)
