"""Exact, reproducible splits."""

from __future__ import annotations

from sporeline.functions import ordered
from sporeline.operators import split as SP


def ids(spark, n):
    return spark.range(1, n + 1).withColumnRenamed("id", "id")


def test_three_way_sizes_are_exact(spark):
    out, sizes = SP.split_three_way(ids(spark, 1000))
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 700, "test": 200, "validation": 100} == sizes


def test_random_split_ignores_partitioning_and_order(spark):
    a = {r.id: r.split for r in SP.split_random(ids(spark, 997), 0.3, 42).collect()}
    b = {r.id: r.split for r in SP.split_random(ids(spark, 997).repartition(5).orderBy("id"), 0.3, 42).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 300  # ceil(0.3 * 997)
    c = {r.id: r.split for r in SP.split_random(ids(spark, 997), 0.3, 7).collect()}
    assert c != a and sum(v == "test" for v in c.values()) == 300


def test_threshold_refinement_with_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_ROWS", 5)
    out = SP.split_random(ids(spark, 2000), 0.25, 42)
    assert out.where("split = 'test'").count() == 500


def test_stratified_quotas_largest_remainder():
    assert SP.stratified_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    q = SP.stratified_quotas({0: 433, 1: 567}, 200)
    assert sum(q.values()) == 200 and q == {0: 87, 1: 113}


def test_stratified_split_keeps_class_quotas(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, class_encoded int")
    out = SP.split_stratified(df, "class_encoded", 0.2, 42)
    got = {(r.class_encoded, r.split): r["count"] for r in out.groupBy("class_encoded", "split").count().collect()}
    quotas = SP.stratified_quotas({0: 667, 1: 333}, 200)
    assert got[(0, "test")] == quotas[0] and got[(1, "test")] == quotas[1]


def test_single_class_falls_back_to_random(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)], "id long, class_encoded int")
    assert SP.split_stratified(df, "class_encoded", 0.2, 42).where("split = 'test'").count() == 2


def test_load_split_repeats_membership_and_skips_dangling(spark):
    members = spark.createDataFrame(
        [(1, 10, "e", "train"), (2, 10, "e", "train"), (3, 99, "e", "train"), (4, None, "e", "test")],
        "id long, feature_id long, experiment_id string, split string")
    features = spark.createDataFrame([(10, 1.5)], "id long, x double")
    out = SP.load_split(members, features, "e", "train")
    assert sorted(r.member_id for r in out.collect()) == [1, 2]
