"""Validation, twins across splits, repeated loads and unusual loads.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sporeline.functions.ordered import grouped_quantiles
from sporeline.plans import curation, service

NAN = float("nan")


def test_each_row_is_promoted_or_quarantined(spark, tmp_path):
    rules = {"b": F.col("b").isNull() | F.col("b").rlike(r"\A[a-z]\z"), "a": F.coalesce(F.col("a") >= 0, F.lit(False))}
    rows = [(1, 1.0, "x"), (2, None, "x\n"), (3, -1.0, None), (4, 0.0, "xy"), (5, 2.0, None)]
    told = curation.promote(spark.createDataFrame(rows, "id long, a double, b string"), rules, str(tmp_path))
    assert {r.id: (r.accepted, r.n_failed, r.failed_columns) for r in told.collect()} == {
        1: (True, 0, ""), 2: (False, 2, "a,b"), 3: (False, 1, "a"), 4: (False, 1, "b"), 5: (True, 0, "")}
    stored = spark.read.parquet(f"{tmp_path}/production")
    assert stored.columns == ["id", "a", "b"] and {r.id for r in stored.collect()} == {1, 5}
    assert {r.id: r.failed_columns for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {2: "a,b", 3: "a", 4: "b"}


def test_specimen_rules_judge_text_as_it_is(spark):
    good = {"class": "p", "does_bruise_or_bleed": "t", "has_ring": None, "cap_diameter": 0.0, "stem_height": None, "stem_width": 2.5}
    good |= {c: None if i % 2 else "k" for i, c in enumerate(curation.LETTER_CODES)}
    changes = [{}, {"class": None}, {"class": "P"}, {"has_ring": "T"}, {"season": " s"}, {"season": "s\n"}, {"season": "é"}, {"habitat": ""},
               {"cap_diameter": NAN}, {"stem_width": float("inf")}, {"stem_height": -0.1}]
    schema = ", ".join(f"{c} {'double' if isinstance(v, float) or c == 'stem_height' else 'string'}" for c, v in good.items())
    rows = spark.createDataFrame([tuple((good | c).values()) for c in changes], schema)
    failed = [r[0] for r in rows.select(curation.failed_rules(curation.specimen_rules())).collect()]
    assert failed == [list(c) for c in changes]


def test_leaked_members_have_a_twin_in_training(spark):
    rows = spark.createDataFrame([(1, "a", NAN, 0.0), (2, "a", NAN, -0.0), (3, None, None, 1.0), (4, None, None, 1.0), (5, "", None, 1.0), (6, "b", 1.0, 1.0)],
                                 "id long, x string, y double, z double")
    members = [("e", "train", 1), ("e", "test", 1), ("e", "test", 2), ("e", "test", 2), ("e", "test", 5), ("e", "test", 99), ("e", "validation", None),
               ("f", "train", 3), ("f", "train", 4), ("f", "test", 3), ("f", "validation", 4), ("f", "validation", 6), ("g", "train", 1)]
    got = curation.leaked_members(spark.createDataFrame(members, "experiment_id string, split string, feature_id long"), rows, ["x", "y", "z"])
    assert {(r.experiment_id, r.split): (r.specimens, r.leaked, r.leaked_share) for r in got.collect()} == {
        ("e", "test"): (3, 1, 1 / 3), ("e", "validation"): (0, 0, None), ("f", "test"): (1, 1, 1.0), ("f", "validation"): (2, 1, 0.5)}


def test_copies_are_removed_from_table_and_splits(spark, tmp_path):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 5)
    rows = spark.createDataFrame([(3, "a", NAN, t), (1, "a", NAN, t), (2, "a", NAN, t + dt.timedelta(microseconds=1)), (7, "a", NAN, t), (5, None, 1.0, t)],
                                 "id long, x string, y double, t timestamp")
    members = spark.createDataFrame([(10, 1, "e", "train"), (11, 3, "e", "train"), (12, 7, "e", "test"), (13, 7, "e", "test"), (14, None, "e", "test"), (15, None, "e", "test")],
                                    "id long, feature_id long, experiment_id string, split string")
    got = curation.remove_copies(rows, members, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {(3, 1, 1), (7, 1, 2)}
    clean = spark.read.parquet(f"{tmp_path}/specimens")
    assert {r.id for r in clean.collect()} == {1, 2, 5} and curation.copies(clean).count() == 0
    moved = spark.read.parquet(f"{tmp_path}/split_members").select(*members.columns)
    assert {tuple(r) for r in moved.collect()} == {(10, 1, "e", "train"), (12, 1, "e", "test"), (14, None, "e", "test"), (15, None, "e", "test")}


def test_unusual_values_break_what_earlier_days_showed(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 1, d, 12)
    rows = [(day(1), "a", 1.0), (day(1), None, 3.0), (day(2), "b", 0.5), (day(2), "b", NAN), (day(2), "a", 2.0), (day(4), "b", 0.4), (day(4), " b", 9.0), (day(4), None, 9.0)]
    frame = spark.createDataFrame([(*r, None if r[0] < day(4) else "n") for r in rows], "created_at timestamp, x string, y double, z string")
    got = curation.unusual_values(frame, ["x", "z"], ["y"], str(tmp_path)).collect()
    assert {(r.day.day, r.column_name): (r.rows, r.unexpected, r.new_values) for r in got} == {
        (1, "x"): (2, None, None), (1, "y"): (2, None, None), (1, "z"): (2, None, None), (2, "x"): (3, 2, 1), (2, "y"): (3, 1, 1), (2, "z"): (3, None, None),
        (4, "x"): (3, 1, 1), (4, "y"): (3, 3, 2), (4, "z"): (3, None, None)}


def test_answers_that_called_a_poisonous_record_edible(spark):
    at = lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    changes = spark.createDataFrame([(1, at(0), "e"), (1, at(5), "p"), (2, at(0), "p")], "id long, updated_at timestamp, class_label string")
    answers = [(1, 1, at(1), 1, 0), (2, 1, at(6), 1, 0), (3, 1, at(7), 1, 1), (4, 1, at(2), 1, 1), (5, 2, at(1), 1, 0), (6, 2, at(1), 1, 1), (7, 3, at(1), 0, 0), (8, 2, at(9), 1, None)]
    got = service.wrong_edible_answers(spark.createDataFrame(answers, "id long, record_id long, created_at timestamp, label int, prediction int"), changes)
    assert {tuple(r) for r in got.collect()} == {(1, 2, at(1), at(6), 1, True), (2, 1, at(1), at(1), 1, False)}


def test_latency_runs_to_the_last_item_scored_first(spark):
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    asked = spark.createDataFrame([(1, "a", at(0)), (1, "a", at(0)), (2, "a", at(0)), (3, "a", at(0)), (4, "b", at(0))], "batch_id long, endpoint string, received_at timestamp")
    logged = spark.createDataFrame([(1, 0, at(1)), (1, 1, at(2.5)), (1, 1, at(99)), (2, 0, at(4.5)), (2, None, at(50)), (9, 0, at(1)), (None, 0, at(1))],
                                   "batch_id long, item_index int, created_at timestamp")
    got = {r.endpoint: tuple(r)[2:] for r in service.latency_by_day(asked, logged).collect()}
    assert got["a"][:3] == (3, 1, 3.5) and math.isclose(got["a"][3], 4.4) and got["a"][4] == 4.5 and got["b"] == (1, 1, None, None, None)


def test_quantiles_per_group(spark, monkeypatch):
    monkeypatch.setattr("sporeline.functions.ordered.BUCKET_ROWS", 7)
    rows = [(None if i % 3 else "g", float(i * i % 31)) for i in range(60)] + [("one", 4.0), ("none", None)]
    got = {r.g: (r.half, r.most) for r in grouped_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", {"half": 0.5, "most": 0.9}).collect()}

    def plain(values, p):
        values, at = sorted(values), p * (len(values) - 1)
        low = math.floor(at)
        return values[low] + (values[math.ceil(at)] - values[low]) * (at - low)
    groups = {g: [x for h, x in rows if h == g] for g in (None, "g", "one")}
    assert got.keys() == groups.keys()
    assert all(math.isclose(got[g][i], plain(v, p)) for g, v in groups.items() for i, p in enumerate((0.5, 0.9)))
