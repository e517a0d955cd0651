"""Jobs that judge the models in service by what became known about the scored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporeline.functions.normal import two_sided_p_value
from sporeline.functions.ordered import grouped_quantiles
from sporeline.operators.asof import asof_join
from sporeline.operators.profile import utc_day
from sporeline.plans.monitoring import labelled_predictions, logs, records, truth_label
from sporeline.session import work_dir
from sporeline.sources import requests as RQ
from sporeline.sources.tables import read_table

ALERT_DROP = 0.05
SIGNIFICANCE = 0.05


def label_history(changes: DataFrame) -> DataFrame:
    """Versions of each record's label: id, since, label and label_now, the label of the latest version.

    A first version without a label begins before all times, so every known
    record has a version at any time.  Replayed versions count once.
    """
    versions = changes.select("id", F.col("updated_at").alias("since"), truth_label(F.col("class_label")).alias("label")).dropDuplicates(["id", "since"])
    latest = versions.withColumn("label_now", F.max_by("label", "since").over(Window.partitionBy("id")))
    unknown = latest.groupBy("id", "label_now").agg(F.lit("0001-01-01").cast("timestamp").alias("since"), F.lit(None).cast("int").alias("label"))
    return latest.unionByName(unknown)


def labels_at(log: DataFrame, changes: DataFrame, **kwargs) -> DataFrame:
    """Scored records with the label known at scoring time and the one known today."""
    rows = log.where("record_id is not null").select("id", "record_id", "created_at")
    history = label_history(changes).withColumnRenamed("id", "record_id")
    met = asof_join(rows, history, "record_id", "created_at", "since", **kwargs).where("version is not null")
    then, now = F.col("version.label").cast("int"), F.col("version.label_now").cast("int")
    return met.select("id", "record_id", "created_at", then.alias("label_then"), now.alias("label_now"),
                      F.coalesce(then != now, F.lit(False)).alias("corrected"))


def point_in_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each prediction on a known record with the label as known then, and now."""
    return labels_at(logs(spark, root), records(spark, root))


def daily_accuracy(predictions: DataFrame, drop: float = ALERT_DROP) -> DataFrame:
    """Accuracy per model and UTC day against that of the seven calendar days before, pooled by row."""
    correct = F.sum((F.col("prediction") == F.col("label")).cast("long"))
    days = (predictions.where("prediction is not null").groupBy("model_type", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count("*").alias("rows"), correct.alias("correct")).withColumn("number", F.unix_date("day")))
    week = Window.partitionBy("model_type").orderBy("number").rangeBetween(-7, -1)
    accuracy, baseline = F.col("correct") / F.col("rows"), F.sum("correct").over(week) / F.sum("rows").over(week)
    return (days.select("model_type", "day", "rows", accuracy.alias("accuracy"), baseline.alias("baseline"))
            .withColumn("alert", F.coalesce(F.col("baseline") - F.col("accuracy") > drop, F.lit(False))))


def performance_alerts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Days on which a model does clearly worse than in its week before; alerts are also written apart."""
    target = target or work_dir(spark, "performance")
    daily_accuracy(labelled_predictions(spark, root)).write.parquet(f"{target}/daily")
    daily = spark.read.parquet(f"{target}/daily")
    daily.where("alert").write.parquet(f"{target}/alerts")
    return daily


def compare_pairs(predictions: DataFrame) -> DataFrame:
    """Two-proportion z-test of accuracy for each pair of models."""
    model = (predictions.where("prediction is not null").groupBy("model_type")
             .agg(F.count("*").alias("n"), F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct")))
    # One row per model, so pairs are few.
    a, b = (model.select(*[F.col(c).alias(f"{c}_{side}") for c in model.columns]) for side in "ab")
    pairs = a.join(b, F.col("model_type_a") < F.col("model_type_b"))
    n_a, n_b = F.col("n_a"), F.col("n_b")
    right = (F.col("correct_a") + F.col("correct_b")) / (n_a + n_b)
    error = F.sqrt(right * (1 - right) * (1 / n_a + 1 / n_b))
    told = (pairs.withColumn("accuracy_a", F.col("correct_a") / n_a).withColumn("accuracy_b", F.col("correct_b") / n_b)
            .withColumn("difference", F.col("accuracy_b") - F.col("accuracy_a"))
            .withColumn("z", F.when((right > 0) & (right < 1), F.col("difference") / error))
            .withColumn("p_value", two_sided_p_value(F.col("z")))
            .withColumn("significant", F.coalesce(F.col("p_value") < SIGNIFICANCE, F.lit(False))))
    better = F.when(F.col("difference") > 0, F.col("model_type_b")).otherwise(F.col("model_type_a"))
    return told.select(F.col("model_type_a").alias("model_a"), F.col("model_type_b").alias("model_b"), "n_a", "n_b", "accuracy_a", "accuracy_b",
                       "difference", "z", "p_value", "significant", F.when(F.col("significant"), better).alias("winner"))


def ab_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether the models in service differ in accuracy on labelled requests, pair by pair."""
    return compare_pairs(labelled_predictions(spark, root))


def reconcile(requested: DataFrame, logged: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer match of requested items with counts of logged ones; rows with a NULL key match nothing."""
    counts = logged.groupBy(*keys).agg(F.count("*").alias("times_logged"), F.count_distinct("prediction_label").alias("labels"))
    asked = requested.select(*keys).distinct().withColumn("requested", F.lit(True))
    times = F.coalesce("times_logged", F.lit(0).cast("long"))
    status = (F.when(F.col("requested").isNull(), "orphan").when(times == 0, "missing")
              .when(times == 1, "logged").otherwise("repeated"))
    return asked.join(counts, keys, "full").select(
        *keys, times.alias("times_logged"), status.alias("status"), F.coalesce(F.col("labels") > 1, F.lit(False)).alias("conflict"))


def request_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Items of stored requests against the log of scored items."""
    items = RQ.json_records(read_table(spark, root, "scoring_batches"))
    return reconcile(items, read_table(spark, root, "request_predictions"), ["batch_id", "item_index"])


def wrong_edible_answers(predictions: DataFrame, changes: DataFrame) -> DataFrame:
    """Per poisonous record the answers that called it edible; needs labelled predictions and the label history."""
    answers = predictions.where("label = 1 and prediction is not null").select("id", "record_id", "created_at", "prediction")
    history = label_history(changes).withColumnRenamed("id", "record_id")
    told = asof_join(answers, history, "record_id", "created_at", "since")
    wrong, when = F.col("prediction") == 0, F.col("created_at")
    return (told.groupBy("record_id").agg(
        F.count_if(wrong).alias("wrong_answers"), F.min(F.when(wrong, when)).alias("first_at"), F.max(F.when(wrong, when)).alias("last_at"),
        F.count_if(wrong & (F.col("version.label") == 1)).alias("after_known"), F.max(F.when(~wrong, when)).alias("_right_at"))
        .where("wrong_answers > 0").withColumn("put_right", F.coalesce(F.col("_right_at") > F.col("last_at"), F.lit(False))).drop("_right_at"))


def unsafe_edible_answers(spark: SparkSession, root: str) -> DataFrame:
    """Poisonous records that requesters were told are edible."""
    return wrong_edible_answers(labelled_predictions(spark, root), records(spark, root))


def latency_by_day(requests: DataFrame, logged: DataFrame) -> DataFrame:
    """Exact latency quantiles per endpoint and day; a request is answered when its last item is scored for the first time."""
    first = logged.where("batch_id is not null and item_index is not null").groupBy("batch_id", "item_index").agg(F.min("created_at").alias("scored_at"))
    done = first.groupBy("batch_id").agg(F.max("scored_at").alias("done_at"))
    asked = requests.select("batch_id", "endpoint", "received_at").dropDuplicates(["batch_id"]).join(done, "batch_id", "left")
    seconds = (F.unix_micros("done_at") - F.unix_micros("received_at")) / 1e6
    waits = asked.select("endpoint", utc_day(F.col("received_at")).alias("day"), seconds.alias("seconds"))
    days = waits.groupBy("endpoint", "day").agg(F.count("*").alias("requests"), F.count_if(F.col("seconds").isNull()).alias("unanswered"),
                                                F.max("seconds").alias("max_seconds"))
    quantiles = grouped_quantiles(waits, ["endpoint", "day"], "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95})
    return days.join(quantiles, ["endpoint", "day"], "left").select("endpoint", "day", "requests", "unanswered", "median_seconds", "p95_seconds", "max_seconds")


def scoring_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long stored requests waited for their scores, per endpoint and day."""
    return latency_by_day(read_table(spark, root, "scoring_batches"), read_table(spark, root, "request_predictions"))
