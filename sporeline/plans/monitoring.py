"""Jobs over the prediction log and the labelled-record store.

The prediction log is the largest table.  Ground truth comes from the
labelled-record change log reduced to the current version of each record
(a partial ``max_by`` aggregation, safe for hot ids), joined to the log on
the scored record.  About a tenth of the log scores a single probe record,
so that join key is hot: adaptive execution splits the skewed partition
(or broadcasts the label side when it is small enough), and every metric
after the join is a grouped aggregation with map-side partial results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.operators import evaluate as EV
from sporeline.operators.profile import utc_day
from sporeline.plans import presets as P
from sporeline.session import materialize, work_dir
from sporeline.sources.tables import read_table
from sporeline.functions.text import strip_ws

MODEL_ORDER = ["xgboost", "logistic_regression", "decision_tree", "unknown"]


def logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_records")


def current_records(changes: DataFrame) -> DataFrame:
    """Latest version of each record (greatest updated_at), plus its version count.

    Rows equal in (id, updated_at) are copies, so the latest row is unique.
    ``max_by`` aggregates partially on each task, so an id with many
    versions never gathers them in one place.
    """
    cols = [c for c in changes.columns if c != "id"]
    return changes.groupBy("id").agg(
        F.max_by(F.struct(*cols), "updated_at").alias("_r"),
        F.count_distinct("updated_at").alias("versions")).select("id", "_r.*", "versions")


def truth_label(c) -> F.Column:
    """1 for poisonous spellings, 0 for edible ones (trimmed, lower-cased), else NULL."""
    low = F.lower(strip_ws(c))
    return F.when(low.isin("p", "poison", "poisonous"), 1).when(low.isin("e", "edible"), 0)


def labelled_frame(log: DataFrame, changes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Logged predictions with the current ground truth of the scored record."""
    truth = current_records(changes.select("id", "updated_at", "class_label")).select(
        F.col("id").alias("record_id"), truth_label(F.col("class_label")).alias("label")
    ).where(F.col("label").isNotNull())
    low = F.lower(strip_ws(F.col("prediction_label")))
    p = F.col("prediction_probability")
    prediction = (F.when(low == "poisonous", 1).when(low == "edible", 0)
                  .when(p.isNotNull(), F.when(p > 0.5, 1).otherwise(0)))
    return log.join(truth, "record_id", "inner").select(
        "id", "record_id", "model_type", "created_at", F.col("label").cast("int").alias("label"),
        prediction.cast("int").alias("prediction"), p.alias("score"), *(extra or []))


def labelled_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Logged predictions joined to the current label of the scored record."""
    return labelled_frame(logs(spark, root), records(spark, root))


def _lp(spark, root, extra=None):
    return labelled_frame(logs(spark, root), records(spark, root), extra)


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the poisonous class per model."""
    return EV.binary_metrics(_lp(spark, root), ["model_type"])


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall, F1 per model."""
    return EV.weighted_metrics(_lp(spark, root), ["model_type"]).drop("rows")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and summary rows of precision, recall, F1, support per model."""
    return EV.classification_report(_lp(spark, root), ["model_type"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All four label/prediction counts per model with row shares."""
    return EV.confusion_matrix(_lp(spark, root), ["model_type"])


def matthews_corr(spark: SparkSession, root: str) -> DataFrame:
    """Matthews correlation per model."""
    return EV.matthews_corr(_lp(spark, root), ["model_type"])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per model."""
    return EV.roc_auc(_lp(spark, root), ["model_type"])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points at every distinct score per model."""
    return EV.roc_curve(_lp(spark, root), ["model_type"])


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin reliability table and calibration error per model."""
    return EV.calibration_curve(_lp(spark, root), ["model_type"])


def prediction_stats_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability statistics of logged predictions per model."""
    return EV.prediction_stats(logs(spark, root).withColumnRenamed("prediction_probability", "p"), ["model_type"])


def _stability(spark, root) -> DataFrame:
    stats = EV.prediction_stats(logs(spark, root).withColumnRenamed("prediction_probability", "p"), ["model_type"])
    calib = EV.calibration_error(_lp(spark, root), ["model_type"])
    return EV.stability_checks(stats, calib, ["model_type"])


def stability_gate(spark: SparkSession, root: str) -> DataFrame:
    """Four prediction-stability checks and readiness per model."""
    return _stability(spark, root)


def _models(spark, root) -> DataFrame:
    return logs(spark, root).select("model_type").distinct()


def accuracy_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Pass above 0.8 accuracy, Deploy above 0.9, else Review, per model."""
    acc = EV.binary_metrics(_lp(spark, root), ["model_type"]).select("model_type", "accuracy")
    out = _models(spark, root).join(acc, "model_type", "left").select(
        "model_type", F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))
    return out.select("model_type", "accuracy", (F.col("accuracy") > 0.8).alias("passed"),
                      F.when(F.col("accuracy") > 0.9, "Deploy").otherwise("Review").alias("recommendation"))


def model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per model: metrics, stability, calibration, overall score, bands."""
    # The labelled join feeds three metric families: it is written once.
    lp = materialize(spark, _lp(spark, root), "scorecard")
    metrics = EV.binary_metrics(lp, ["model_type"]).drop("rows")
    auc = EV.roc_auc(lp, ["model_type"]).select("model_type", "auc")
    stats = EV.prediction_stats(logs(spark, root).withColumnRenamed("prediction_probability", "p"), ["model_type"])
    stab = EV.stability_checks(stats, EV.calibration_error(lp, ["model_type"]), ["model_type"]).select(
        "model_type", "stability_score", "calibration_error")
    j = _models(spark, root).join(metrics, "model_type", "left").join(auc, "model_type", "left") \
        .join(stab, "model_type", "left")
    parts = ["accuracy", "precision", "recall", "f1", "auc"]
    present = sum((F.col(c).isNotNull().cast("int") for c in parts), F.lit(0))
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts), F.lit(0.0))
    overall = F.when(present > 0, total / present)
    calq = 1 - F.col("calibration_error")
    out = j.select("model_type", *parts, "stability_score", calq.alias("calibration_quality"), overall.alias("overall"))
    return out.select("*", EV.band(F.col("stability_score")).alias("stability_band"),
                      EV.band(F.col("calibration_quality")).alias("calibration_band"),
                      EV.band(F.col("overall")).alias("overall_band"))


def select_best_model(spark: SparkSession, root: str, candidates: list[str] | None = None) -> DataFrame:
    """The most accurate candidate model; the earlier-listed one wins ties."""
    order = candidates or MODEL_ORDER
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model_type")).cast("int")
    acc = EV.weighted_metrics(_lp(spark, root), ["model_type"]).select("model_type", "accuracy", "rows")
    ranked = acc.select("model_type", pos.alias("position"), "accuracy", "rows").where(F.col("position") > 0)
    return ranked.orderBy(F.desc("accuracy"), "position").limit(1)


def accuracy_by_habitat(spark: SparkSession, root: str) -> DataFrame:
    """Weighted metrics per model and habitat (NULL habitat its own group)."""
    lp = _lp(spark, root, extra=["habitat"])
    return EV.weighted_metrics(lp, ["model_type", "habitat"])


def canary_score_stability(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the probe record's health-check probabilities per model and day."""
    probe = records(spark, root).agg(F.min("id").alias("record_id"))
    rows = logs(spark, root).join(F.broadcast(probe), "record_id")  # one-row side
    p = F.col("prediction_probability")
    out = rows.groupBy("model_type", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(p).alias("n_scored"), F.min(p).alias("min_p"), F.max(p).alias("max_p"),
        F.count_distinct("prediction_label").alias("labels"))
    return out.select("model_type", "day", "n", "n_scored", "min_p", "max_p",
                      (F.col("max_p") - F.col("min_p")).alias("spread"), "labels")


def service_counters(log: DataFrame) -> DataFrame:
    """Total, successful and failed predictions per model."""
    p = F.col("prediction_probability")
    ok = F.col("prediction_label").isNotNull() & p.isNotNull() & (p >= 0) & (p <= 1)
    return log.groupBy("model_type").agg(F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("successful"))


def finish_counters(counts: DataFrame) -> DataFrame:
    """Add the 'ALL' row, failures and success rate to per-model counters."""
    all_row = counts.agg(F.sum("total").alias("total"), F.sum("successful").alias("successful")) \
        .select(F.lit("ALL").alias("model_type"), "total", "successful")
    both = counts.select("model_type", "total", "successful").unionByName(all_row)
    return both.select("model_type", F.col("total").cast("bigint").alias("total"),
                       F.col("successful").cast("bigint").alias("successful"),
                       (F.col("total") - F.col("successful")).cast("bigint").alias("failed"),
                       (F.col("successful") / F.col("total")).alias("success_rate"))


def scoring_service_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total, successful and failed predictions per model and overall."""
    return finish_counters(service_counters(logs(spark, root)))


def daily_metrics_frame(lp: DataFrame) -> DataFrame:
    """Daily accuracy, F1 of class 1 and AUC per model, in long form."""
    day = lp.withColumn("day", utc_day(F.col("created_at")))
    groups = ["model_type", "day"]
    rows = day.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"))
    binm = EV.binary_metrics(day, groups, positive=1).select(*groups, "accuracy", "f1")
    auc = EV.roc_auc(day, groups).select(*groups, "auc")
    j = rows.join(binm, groups, "left").join(auc, groups, "left")
    return j.select(*groups, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("f1_score").alias("metric"), F.col("f1").alias("value")),
        F.struct(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value")))).alias("_m"), "rows").select(
        *groups, "_m.metric", "_m.value", F.col("rows").cast("bigint").alias("rows"))


def daily_model_metrics(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Daily model metrics appended to a history partitioned by day;
    rerunning a day replaces that day's partition."""
    out = daily_metrics_frame(_lp(spark, root))
    target = history or work_dir(spark, "metric_history", fresh=False) + f"/{table_tag(root)}"
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))
    return out


def table_tag(root: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]


def label_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Readable predictions: class name, poisonous probability, model, key, time."""
    p = F.col("prediction_probability")
    pred = F.when(p > 0.5, 1).otherwise(0)
    names = F.array(*[F.lit(n) for n in P.CLASS_NAMES])
    label = F.element_at(names, pred + 1)
    return logs(spark, root).where(p.isNotNull()).select(
        "id", pred.cast("int").alias("pred"), label.alias("label"), p.alias("probability"),
        F.coalesce("model_type", F.lit("unknown")).alias("model_type"), "created_at",
        F.coalesce(label == F.col("prediction_label"), F.lit(False)).alias("agrees"))
