"""Choosing a model before it is released: grid search, and whether retraining pays."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.operators import clean as C
from sporeline.operators import fitted as FT
from sporeline.operators import split as SP
from sporeline.operators import train as TR
from sporeline.operators.profile import utc_day
from sporeline.plans import presets as P
from sporeline.plans import recipes as R
from sporeline.plans.modeling import LABEL, prepared_split
from sporeline.plans.prepare import specimens
from sporeline.session import materialize, work_dir
from sporeline.sources import models as REG

GRID = [{"numTrees": trees, "maxDepth": depth} for trees in (50, 100) for depth in (5, 10)]
FOLDS = 3
#: Forests fitted at a time; each leaves most cores idle on small tables.
AT_ONCE = 4


def accuracy(model, rows: DataFrame) -> float:
    """Share of rows whose label a classifier predicts."""
    return float(model.transform(rows).agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0] or 0.0)


def cross_validate(train: DataFrame, grid: list[dict], folds: int, settings: dict, seed: int = P.SEED) -> list[list[float]]:
    """Accuracy of each setting on each fold, trained on the others; ``train`` has id, features and label."""
    dealt = materialize(train.sparkSession, SP.split_folds(train, folds, seed), "folds")
    parts = [(TR.in_order(dealt.where(F.col("fold") != i)), dealt.where(F.col("fold") == i)) for i in range(folds)]

    def judge(task: tuple[dict, int]) -> float:
        own, (rest, held) = task[0], parts[task[1]]
        return accuracy(TR.classifier("random_forest", **{**settings, **own}).fit(rest), held)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        found = list(pool.map(judge, [(own, i) for own in grid for i in range(folds)]))
    return [found[i * folds: (i + 1) * folds] for i in range(len(grid))]


def forest_grid_search(spark: SparkSession, root: str, grid: list[dict] | None = None) -> DataFrame:
    """Number of trees and depth chosen by cross-validation on the train part; the winner is tested once and saved."""
    grid = grid or GRID
    prep, data = prepared_split(specimens(spark, root))
    fill = FT.MedianImputer(P.MEASUREMENTS, exact=False).fit(data.where("split = 'train'"))
    assembler = TR.assembler_for(prep, [c for c in data.columns if c != "split"], ["id", LABEL])
    vectors = materialize(spark, assembler.transform(fill.transform(data)).select("id", "split", "features", F.col(LABEL).cast("double").alias(LABEL)), "vectors")
    train = vectors.where("split = 'train'").drop("split")
    folds = cross_validate(train, grid, FOLDS, P.FOREST_SETTINGS)
    means = [sum(f) / len(f) for f in folds]
    best = min(range(len(grid)), key=lambda i: (-means[i], grid[i]["numTrees"], grid[i]["maxDepth"]))
    chosen = TR.classifier("random_forest", **{**P.FOREST_SETTINGS, **grid[best]}).fit(TR.in_order(train))
    tested = accuracy(chosen, vectors.where("split = 'test'"))
    REG.save_atomic(spark, PipelineModel([*TR.without_onehot(prep), fill, assembler, chosen]), work_dir(spark, "grid_search"),
                    {"features": assembler.feature_names(), "settings": grid[best], "test_accuracy": tested})
    rows = [(g["numTrees"], g["maxDepth"], m, min(f), i == best, tested if i == best else None) for i, (g, m, f) in enumerate(zip(grid, means, folds))]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, mean_accuracy double, min_accuracy double, selected boolean, test_accuracy double")


def backtest(rows: DataFrame, settings: dict) -> DataFrame:
    """For each month after the first, a forest trained on the first month ('stale') and one on all earlier months ('fresh')."""
    spark = rows.sparkSession
    rows = materialize(spark, rows.withColumn("_month", F.date_format(utc_day(F.col("created_at")), "yyyy-MM")), "months")
    months = [r[0] for r in rows.select("_month").distinct().orderBy("_month").collect()]

    def fit(until: str) -> tuple[PipelineModel, int]:
        train = rows.where(F.col("_month") < until).drop("_month")
        model = TR.fit_model(R.onehot_recipe().fit(train), train, "random_forest", P.MEASUREMENTS, **settings)
        return R.scoring_model(model, impute=True), train.count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        models = dict(zip(months[1:], pool.map(fit, months[1:])))
    found = []
    for month in months[1:]:
        test = C.encode_target(rows.where(F.col("_month") == month).drop("_month"))
        truth = materialize(spark, test.select("id", F.col(LABEL).alias("label")), "truth")
        for name, (model, trained) in (("stale", models[months[1]]), ("fresh", models[month])):
            scored = TR.score(model, test.drop(LABEL), ["id"]).join(truth, "id")
            judged = scored.agg(F.count("*").alias("n"), F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy")).first()
            found.append((month, name, trained, judged["n"], judged["accuracy"]))
    return spark.createDataFrame(found, "month string, model string, n_train long, n_test long, accuracy double")


def retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each month's specimens predicted by a model never retrained and by one retrained on everything before."""
    return backtest(specimens(spark, root), P.FOREST_SETTINGS)
