"""Maintained tables: log transfer, record upsert, lineage and model-metric
comparisons."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.plans.monitoring import current_records, logs, records, truth_label
from sporeline.session import work_dir
from sporeline.sources import store
from sporeline.sources.tables import read_table

AS_OF = datetime(2024, 6, 30, tzinfo=timezone.utc)


def run_transfer(spark: SparkSession, log: DataFrame, table: str, as_of: datetime, window: timedelta = timedelta(days=1)) -> DataFrame:
    """Append log rows with created_at in (as_of - window, as_of] to the
    analytics table, skipping ids already there."""
    lo = as_of - window
    rows = log.where((F.col("created_at") > F.lit(lo)) & (F.col("created_at") <= F.lit(as_of))).drop("record_id")
    return store.append_new(spark, rows, table, ["id"], "created_at")


def recent_log_transfer(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                        table: str | None = None) -> DataFrame:
    """Copy the last day of the prediction log to an analytics table,
    adding only rows not already copied."""
    table = table or work_dir(spark, "analytics") + "/predictions"
    return run_transfer(spark, logs(spark, root), table, as_of)


def labelled_record_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the labelled-record change log into a current-version table."""
    table = table or work_dir(spark, "labelled_current")
    changes = records(spark, root)
    history = store.read_current(spark, table + "/history")
    all_changes = changes if history is None else history.unionByName(changes)
    all_changes = all_changes.dropDuplicates(["id", "updated_at"])
    store.publish(spark, all_changes, table + "/history")
    merged = current_records(store.read_current(spark, table + "/history"))
    store.publish(spark, merged, table + "/current")
    return store.read_current(spark, table + "/current")


def lineage_step_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and step: rows in and out, dropped, seconds, status,
    and whether the experiment's run failed anywhere."""
    lin = read_table(spark, root, "lineage_log")
    latest = lin.groupBy("experiment_id", "processing_step").agg(
        F.max_by(F.struct("input_records", "output_records", "processing_time", "status"),
                 F.struct("created_at", "id")).alias("_r")).select("experiment_id", "processing_step", "_r.*")
    failed = lin.groupBy("experiment_id").agg(F.max((F.col("status") == "failed").cast("int")).alias("_f"))
    return latest.join(failed, "experiment_id").select(
        "experiment_id", "processing_step", F.col("input_records").alias("rows_in"),
        F.col("output_records").alias("rows_out"),
        (F.col("input_records") - F.col("output_records")).alias("rows_dropped"),
        F.col("processing_time").cast("double").alias("seconds"), "status",
        (F.col("_f") == 1).alias("failed_run"))


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Latest value per (model, version, metric) by (recorded_at, metric_id);
    NULL values count as absent."""
    return metrics.groupBy("model_name", "version", "metric").agg(
        F.max_by("value", F.struct("recorded_at", "metric_id")).alias("value")).where(F.col("value").isNotNull())


def compare_versions(metrics: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Compare metric values of version pairs; consecutive versions by default."""
    m = latest_metrics(metrics)
    a = m.select("model_name", F.col("version").alias("version_1"), "metric", F.col("value").alias("value_v1"))
    b = m.select("model_name", F.col("version").alias("version_2"), "metric", F.col("value").alias("value_v2"))
    if pairs is None:
        j = a.join(b, ["model_name", "metric"]).where(F.col("version_2") == F.col("version_1") + 1)
    else:
        j = a.join(pairs, ["model_name", "version_1"]).join(b, ["model_name", "version_2", "metric"])
    diff = F.col("value_v2") - F.col("value_v1")
    pct = (F.when(F.col("value_v1") != 0, 100.0 * diff / F.col("value_v1"))
           .when(diff > 0, F.lit(float("inf"))).when(diff < 0, F.lit(float("-inf"))).otherwise(F.lit(0.0)))
    return j.select("model_name", F.col("version_1").cast("int"), F.col("version_2").cast("int"), "metric",
                    "value_v1", "value_v2", diff.alias("difference"), pct.alias("percent_change"),
                    (diff > 0).alias("improved"))


def compare_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Stored metrics of each pair of consecutive versions of every model."""
    return compare_versions(read_table(spark, root, "model_metrics"))



def label_corrections(spark: SparkSession, root: str) -> DataFrame:
    """How often ground truth is corrected: per labelled record, the number
    of distinct versions and of distinct labels over its change
    log, summarised as records, corrected records and their share.

    Spellings of one class are one label; NULL and unreadable ones are none.  One
    grouped aggregation per record (partial, so a record with many versions
    never gathers them in one place), then one global aggregation.
    """
    changes = records(spark, root).select(
        "id", "updated_at", truth_label(F.col("class_label")).alias("label"))
    per_id = changes.groupBy("id").agg(F.count_distinct("updated_at").alias("versions"),
                                       F.count_distinct("label").alias("labels"))
    return per_id.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("versions") > 1).alias("revised_records"),
        F.count_if(F.col("labels") > 1).alias("corrected_records")).select(
        "records", "revised_records", "corrected_records",
        (F.col("corrected_records") / F.col("records")).alias("corrected_share"))
