"""Maintained tables: idempotent transfer, record merge, cache, sinks.

Rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sporeline.plans import prepare, stores
from sporeline.plans.monitoring import current_records
from sporeline.sources import store

UTC = dt.timezone.utc


def test_transfer_twice_adds_nothing(spark, tmp_path):
    as_of = dt.datetime(2024, 6, 30, tzinfo=UTC)
    rows = [(1, 7, as_of - dt.timedelta(hours=1)), (2, 7, as_of - dt.timedelta(days=1)),
            (3, None, as_of), (4, 8, as_of + dt.timedelta(seconds=1)), (5, 9, as_of - dt.timedelta(hours=23))]
    log = spark.createDataFrame(rows, "id long, record_id long, created_at timestamp")
    table = str(tmp_path / "analytics")
    first = sorted(r.id for r in stores.run_transfer(spark, log, table, as_of).collect())
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "analytics").rglob("*.parquet")}
    second = sorted(r.id for r in stores.run_transfer(spark, log, table, as_of).collect())
    assert first == second == [1, 3, 5]
    assert files and all(f.stat().st_mtime_ns == t for f, t in files.items())


def test_append_skips_rows_already_stored(spark, tmp_path):
    """Repeated rows, a row without a time, an empty batch, and a later batch that brings one new row."""
    day = dt.datetime(2024, 5, 1, 12)
    table, schema = str(tmp_path / "t"), "id long, at timestamp, v double"
    rows = [(1, day, 1.0), (2, day, 2.0), (2, day, 2.0), (3, None, 3.0)]
    for batch in ([], rows, rows, [*rows[:1], (4, day + dt.timedelta(days=3), 4.0)]):
        got = store.append_new(spark, spark.createDataFrame(batch, schema), table, ["id", "at"], "at")
    assert got.columns == ["id", "at", "v"] and sorted((r.id, r.v) for r in got.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)]


def test_current_records_latest_version_and_count(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(1, t0, "Edible"), (1, t0 + dt.timedelta(days=1), "Poisonous"), (1, t0 + dt.timedelta(days=1), "Poisonous"),
            (2, t0, None)]
    df = spark.createDataFrame(rows, "id long, updated_at timestamp, class_label string")
    got = {r.id: (r.class_label, r.versions) for r in current_records(df).collect()}
    assert got == {1: ("Poisonous", 2), 2: (None, 1)}
    shuffled = current_records(df.union(df).repartition(3))
    assert {r.id: (r.class_label, r.versions) for r in shuffled.collect()} == got


def test_snapshot_publish_replaces_current(spark, tmp_path):
    table = str(tmp_path / "t")
    store.publish(spark, spark.createDataFrame([(1,)], "id long"), table)
    store.publish(spark, spark.createDataFrame([(2,), (3,)], "id long"), table)
    assert sorted(r.id for r in store.read_current(spark, table).collect()) == [2, 3]
