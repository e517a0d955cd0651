"""Training and scoring with MLlib.

A trained model is one ``PipelineModel``: the fitted preparation stages,
a fill of missing measurements with the training medians, a feature
assembler that builds the vector straight from the prepared columns in
the saved feature order, and the classifier.  Saving and loading it
persists encoders, feature list and model together, and scoring a row
never depends on which other rows are in the batch.
"""

from __future__ import annotations

import json
from itertools import groupby

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.operators import boosting
from sporeline.operators import fitted as FT
from sporeline.session import materialize

LABEL = "class_encoded"
#: Boosted trees are fitted on codes if there are more rows than this.
LARGE = 500_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _indicators(value: Column, levels: list[str]) -> Column:
    """1 at the place of ``value`` among ``levels``, 0 elsewhere.

    The array is cut from zeros around a single 1.  An expression for each level
    would make generated code too long for the JVM to compile.
    """
    n = len(levels)
    place = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in levels]), value.cast("string")), F.lit(0)).cast("int")
    zeros = F.array_repeat(F.lit(0.0), n)
    return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), n + 2 - place, n)


class FeatureAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Builds the ``features`` vector from named numeric columns and
    (text column, level) indicators, in the saved feature order.

    Indicators are computed from the text columns directly, so generated
    names that differ only by case never need to be resolved.
    """
    spec = Param(Params._dummy(), "spec", "JSON list of [name, source column, level or null]",
                 typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)

    def __init__(self, spec: list | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(spec="[]", outputCol="features")
        if spec is not None:
            self._set(spec=json.dumps(spec))
        self._set(outputCol=outputCol)

    def entries(self) -> list:
        return json.loads(self.getOrDefault(self.spec))

    def feature_names(self) -> list[str]:
        return [e[0] for e in self.entries()]

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = set(df.columns)
        parts = [F.array().cast("array<double>")]
        for text, run in groupby(self.entries(), key=lambda e: None if e[2] is None else e[1]):
            run = list(run)
            if text is None:
                parts.append(F.array(*[_c(src).cast("double") if src in cols else F.lit(0.0) for _, src, _ in run]))
            else:
                parts.append(_indicators(_c(text) if text in cols else F.lit(None), [level for *_, level in run]))
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(F.concat(*parts)))


def assembler_for(prep: PipelineModel, prepared_columns: list[str], exclude: list[str]) -> FeatureAssembler:
    """Feature spec of a prepared table: its numeric columns in order, then
    the one-hot indicators of the fitted OneHotModel (if any)."""
    hot = next((s for s in prep.stages if isinstance(s, FT.OneHotModel)), None)
    hot_state = hot.getState() if hot is not None else {}
    spec = [[c, c, None] for c in prepared_columns if c not in exclude and c not in hot_state]
    spec += [[FT.indicator_name(c, v), c, v] for c, levels in hot_state.items() for v in levels]
    return FeatureAssembler(spec)


def without_onehot(prep: PipelineModel) -> list:
    return [s for s in prep.stages if not isinstance(s, FT.OneHotModel)]


def classifier(kind: str, **settings):
    """An MLlib classifier reading ``features`` and ``class_encoded``."""
    common = dict(featuresCol="features", labelCol=LABEL)
    if kind == "boosted_trees":
        return GBTClassifier(lossType="logistic", maxBins=64, **common, **settings)
    if kind == "random_forest":
        return RandomForestClassifier(maxBins=64, cacheNodeIds=True, **common, **settings)
    if kind == "decision_tree":
        return DecisionTreeClassifier(maxBins=64, **common, **settings)
    if kind == "logistic":
        return LogisticRegression(**common, **settings)
    raise ValueError(f"unknown model kind {kind!r}")


def logistic_settings(n_rows: int, C: float = 1.0) -> dict:
    """L2 logistic regression minimising 0.5*||w||^2 + C*sum(log-loss):
    MLlib minimises mean log-loss + regParam/2*||w||^2, so regParam = 1/(C*n).
    The intercept is not penalised; features are not standardised."""
    return dict(regParam=1.0 / (C * max(n_rows, 1)), elasticNetParam=0.0, standardization=False,
                maxIter=1000, tol=1e-10)


def in_order(df: DataFrame, key: str = "id", most_rows: int = 350_000) -> DataFrame:
    """Training rows written in an order that depends on their keys alone.

    MLlib draws its samples by partition and position, so only then do equal
    rows and seeds give equal models.  Small tables get few partitions: every
    level of every tree is a job of its own.  Large ones get so many that no
    task holds much more than ``most_rows`` rows, in equal rounds of tasks.
    """
    spark = df.sparkSession
    rows = df.count()
    parts = max(min(rows // 10_000, 200), rows // 500_000) + 1
    round_rows = most_rows * spark.sparkContext.defaultParallelism
    large = rows > round_rows
    if large:
        parts = -(-rows // round_rows) * spark.sparkContext.defaultParallelism
    written = materialize(spark, df.repartition(parts, key).sortWithinPartitions(key), "training")
    return _one_task_per_file(written) if large else written


def _one_task_per_file(written: DataFrame) -> DataFrame:
    """Read a written table file by file.  Vectors are far smaller in files than in memory, so
    Spark, which goes by file size, would give one task too many of them."""
    own = written.sparkSession.newSession()
    own.conf.set("spark.sql.files.openCostInBytes", own.conf.get("spark.sql.files.maxPartitionBytes"))
    return own.read.schema(written.schema).parquet(written.written_to)


def fit_on_prepared(prep: PipelineModel, prepared: DataFrame, kind: str, fill_cols: list[str],
                    **settings) -> PipelineModel:
    """Fit fill + assembler + classifier on rows already through the
    preparation stages (one-hot stage skipped) and return the full scoring
    pipeline, preparation included."""
    stages = without_onehot(prep)
    fill = FT.MedianImputer([c for c in fill_cols if c in prepared.columns], exact=False).fit(prepared)
    assembler = assembler_for(prep, prepared.columns, ["id", LABEL])
    vec = assembler.transform(fill.transform(prepared)).select("id", "features", F.col(LABEL).cast("double").alias(LABEL))
    if kind == "logistic" and not settings:
        settings = logistic_settings(prepared.count())
    model = fit_boosting(vec, **settings) if kind == "boosted_trees" else classifier(kind, **settings).fit(in_order(vec))
    return PipelineModel([*stages, fill, assembler, model])


def prepare(prep: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows through the preparation stages, one-hot stage skipped."""
    return PipelineModel(without_onehot(prep)).transform(df)


def fit_model(prep: PipelineModel, train: DataFrame, kind: str, fill_cols: list[str],
              **settings) -> PipelineModel:
    """Prepare raw training rows (outlier filter included) and fit on them."""
    return fit_on_prepared(prep, materialize(train.sparkSession, prepare(prep, train), "prepared"), kind, fill_cols, **settings)


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply a scoring pipeline; adds p1 (class-1 probability), p0 and pred."""
    out = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select(*(keep or []), p1.alias("p1")).select(
        *(keep or []), (F.col("p1") > 0.5).cast("int").alias("pred"), F.col("p1"))


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a tree model, in feature order."""
    assembler = next(s for s in model.stages if isinstance(s, FeatureAssembler))
    clf = model.stages[-1]
    imp = clf.featureImportances.toArray().tolist()
    return list(zip(assembler.feature_names(), imp))


def _by_class(vec: DataFrame, classes: list[int]) -> DataFrame:
    """Each row once for every class, which joins the features as indicators."""
    marks = F.array(*[F.when(F.col("_class") == i, 1.0).otherwise(0.0) for i in range(len(classes))])
    return (vec.withColumn("_class", F.explode(F.array(*[F.lit(i) for i in range(len(classes))])))
            .withColumn("features", array_to_vector(F.concat(vector_to_array("features"), marks))))


def fit_boosting(vec: DataFrame, ordered: bool = False, **settings):
    """Boosted trees over two classes; ``vec`` has id, features and label.

    MLlib reads every feature of every row for each level of a tree, so large
    tables are fitted on codes.  ``ordered`` rows are taken in the order they have.
    """
    booster = classifier("boosted_trees", **settings)
    if vec.count() > LARGE:
        return boosting.fit(vec, booster)
    return booster.fit(vec if ordered else in_order(vec))


def fit_multiclass_boosting(vec: DataFrame, classes: list[int], **settings):
    """Boosted trees over several classes; ``vec`` has id, features and label.

    MLlib boosts two classes only.  So each row stands once for every class,
    and one model learns whether that class is the row's own.  All classes
    share its trees, a tenth of the jobs that ten models take.
    """
    booster = classifier("boosted_trees", **settings)
    if vec.count() * len(classes) > LARGE:
        return boosting.fit(vec, booster, classes)
    stacked = _by_class(vec, classes)
    own = F.element_at(F.array(*[F.lit(float(k)) for k in classes]), F.col("_class") + 1)
    return booster.fit(in_order(stacked.withColumn(LABEL, (F.col(LABEL) == own).cast("double")).drop("_class")))


def class_probabilities(model, vec: DataFrame, classes: list[int], keep: list[str]) -> DataFrame:
    """Columns ``keep``, which must include a key, the probability of each class (``probs``) and the likeliest one's index."""
    scored = model.transform(_by_class(vec, classes)).select(*keep, "_class", vector_to_array(F.col("probability"))[1].alias("p"))
    rows = scored.groupBy(*keep).agg(F.array_sort(F.collect_list(F.struct("_class", "p"))).alias("all")).withColumn("all", F.col("all.p"))
    total = F.aggregate("all", F.lit(0.0), lambda a, p: a + p)
    probs = F.transform("all", lambda p: F.when(total > 0, p / total).otherwise(1.0 / len(classes)))
    return rows.select(*keep, probs.alias("probs")).withColumn("pred_index", (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))
