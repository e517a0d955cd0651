"""Fitted transforms on small rows built here, including odd rows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel

from sporeline.operators import fitted as FT
from sporeline.plans import recipes


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_collapse_rare_counts_null_as_a_value(spark):
    df = frame(spark, [(1, "a"), (2, "a"), (3, "a"), (4, None), (5, "b")], "id long, c string")
    model = FT.RareCollapser(["c"], minCount=2).fit(df)
    got = [r.c for r in model.transform(df).orderBy("id").collect()]
    assert got == ["a", "a", "a", "Other", "Other"]
    unseen = frame(spark, [(9, "zzz"), (10, "a")], "id long, c string")
    assert [r.c for r in model.transform(unseen).orderBy("id").collect()] == ["Other", "a"]


def test_collapse_rare_keeps_frequent_null(spark):
    df = frame(spark, [(1, None), (2, None), (3, "a")], "id long, c string")
    got = [r.c for r in FT.RareCollapser(["c"], minCount=2).fit(df).transform(df).orderBy("id").collect()]
    assert got == [None, None, "Other"]


def test_one_hot_drops_first_level_and_zeroes_null(spark):
    df = frame(spark, [(1, "b"), (2, "Other"), (3, None), (4, "a")], "id long, c string")
    model = FT.OneHot(["c"]).fit(df)
    out = model.transform(df).orderBy("id")
    assert out.columns == ["id", "c_a", "c_b"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 1), (0, 0), (0, 0), (1, 0)]


def test_flag_mode_tie_gives_zero(spark):
    df = frame(spark, [(1, "t"), (2, "f"), (3, "maybe")], "id long, f string")
    out = FT.FlagEncoder(["f"]).fit(df).transform(df).orderBy("id")
    assert [r.f_encoded for r in out.collect()] == [1, 0, 0]


def test_flag_mode_fills_unreadable(spark):
    df = frame(spark, [(1, "t"), (2, "YES"), (3, "f"), (4, None)], "id long, f string")
    out = FT.FlagEncoder(["f"]).fit(df).transform(df).orderBy("id")
    assert [r.f_encoded for r in out.collect()] == [1, 1, 0, 1]


def test_sample_imputer_unknown_when_nothing_observed(spark):
    df = frame(spark, [(1, None), (2, " ? "), (3, "nan")], "id long, c string")
    out = FT.SampleImputer(["c"], seed=42).fit(df).transform(df)
    assert {r.c for r in out.collect()} == {"Unknown"}


def test_sample_imputer_is_reproducible_and_proportional(spark):
    rows = [(i, "x" if i % 4 else "y") for i in range(4000)] + [(10_000 + i, None) for i in range(4000)]
    df = frame(spark, rows, "id long, c string")
    a = FT.SampleImputer(["c"], seed=42).fit(df).transform(df).where("id >= 10000")
    b = FT.SampleImputer(["c"], seed=42).fit(df.repartition(7)).transform(df.repartition(3)).where("id >= 10000")
    ra = dict((r.id, r.c) for r in a.collect())
    rb = dict((r.id, r.c) for r in b.collect())
    assert ra == rb
    share_y = sum(v == "y" for v in ra.values()) / len(ra)
    assert abs(share_y - 0.25) <= 4 / len(ra) ** 0.5


def test_median_and_mode(spark):
    df = frame(spark, [(1, 1.0, "a"), (2, 2.0, "b"), (3, None, None), (4, 4.0, "d")], "id long, x double, s string")
    med = FT.MedianImputer(["x"]).fit(df).getState()["x"]
    assert med == 2.0
    mode = FT.ModeImputer(["s"]).fit(df).getState()["s"]
    assert mode == "a"


def test_median_even_count_interpolates(spark):
    df = frame(spark, [(i, float(v)) for i, v in enumerate([4, 1, 3, 2])], "id long, x double")
    assert FT.MedianImputer(["x"]).fit(df).getState()["x"] == 2.5


def test_unseen_code_affects_only_its_row(spark):
    train = frame(spark, [(1, "a"), (2, "b")], "id long, c string")
    model = FT.LabelIndexer(["c"]).fit(train)
    new = frame(spark, [(1, "b"), (2, "zzz"), (3, None)], "id long, c string")
    assert [r.c for r in model.transform(new).orderBy("id").collect()] == [1, 0, 0]


def test_standard_scale_population_deviation(spark):
    df = frame(spark, [(1, 1.0, 5.0), (2, 3.0, 5.0), (3, None, None)], "id long, x double, k double")
    out = FT.StandardScaler(["x", "k"]).fit(df).transform(df).orderBy("id").collect()
    assert [(r.x, r.k) for r in out] == [(-1.0, 0.0), (1.0, 0.0), (None, None)]


def test_zscore_keep_undefined_option(spark):
    rows = [(i, float(i % 5)) for i in range(50)] + [(100, 1000.0), (101, None)]
    df = frame(spark, rows, "id long, x double")
    keep = FT.ZScoreFilter(["x"], keepUndefined=True).fit(df).transform(df)
    drop = FT.ZScoreFilter(["x"], keepUndefined=False).fit(df).transform(df)
    assert 101 in {r.id for r in keep.collect()} and 100 not in {r.id for r in keep.collect()}
    assert 101 not in {r.id for r in drop.collect()}


def test_fitted_pipeline_round_trip(spark, tmp_path):
    df = frame(spark, [(1, "a", "t", 1.0), (2, "b", "f", None), (3, None, "x", 3.0)],
               "id long, c string, f string, x double")
    model = Pipeline(stages=[FT.FlagEncoder(["f"]), FT.OneHot(["c"]), FT.MedianImputer(["x"])]).fit(df)
    path = str(tmp_path / "pipe")
    model.write().save(path)
    again = PipelineModel.load(path)
    assert model.transform(df).orderBy("id").collect() == again.transform(df).orderBy("id").collect()


def test_scoring_depends_on_codes_alone(spark):
    rows = [(i, "d" if i % 2 else "A", "s" if i % 3 else None) for i in range(20)] + [(20, "z", "s")]
    train = spark.createDataFrame(rows, "id long, habitat string, ring_type string")
    model = Pipeline(stages=[FT.SampleImputer(["ring_type"]), FT.RareCollapser(["habitat"], minCount=5),
                             FT.OneHot(["habitat", "ring_type"], dropFirst=False)]).fit(train)
    new = spark.createDataFrame([(i, h, None) for i in range(10) for h in ("d", "z", "unseen", None)], train.schema)
    scored = recipes.scoring_model(model).transform(new).drop("id").distinct().collect()
    assert sorted(tuple(r.asDict().items()) for r in scored) == sorted(
        (("habitat_A", 0), ("habitat_Other", o), ("habitat_d", d), ("ring_type_s", 0)) for o, d in ((0, 0), (1, 0), (0, 1)))
