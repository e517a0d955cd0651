"""Streaming jobs.

Each job reads a stored table as a file stream, keeps its progress and
state in a checkpoint folder and writes through ``foreachBatch`` with an
idempotent merge keyed on the result's key, so a stop and restart at any
point neither loses nor duplicates rows.  ``run_until_idle`` drives a
query until the available input is processed, which lets a bounded input
(and the tests) run the same code as a long-running stream.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sporeline.operators import train as TR
from sporeline.operators.profile import utc_day
from sporeline.plans import recipes as R
from sporeline.plans.monitoring import finish_counters, service_counters
from sporeline.sources import store


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a file stream (new files are picked up as they land)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    # a single-file table: watch its folder for files of that name
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_until_idle(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``batch``'s keys in ``table`` (new snapshot)."""
    current = store.read_current(spark, table)
    merged = batch if current is None else current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    store.publish(spark, merged, table)


# ------------------------------------------------------------------ daily volume

def daily_volume(stream: DataFrame, lateness: str = "72 hours") -> DataFrame:
    """Per model and UTC day: predictions, poisonous count, positive share,
    mean probability.  The watermark bounds state to days still open."""
    p = F.col("prediction_probability")
    windowed = (stream.withWatermark("created_at", lateness)
                .groupBy("model_type", F.window("created_at", "1 day").alias("w"))
                .agg(F.count(F.lit(1)).alias("predictions"),
                     F.count_if(F.col("prediction_label") == "Poisonous").alias("poisonous"),
                     F.sum(p).alias("p_sum"), F.count(p).alias("p_n")))
    return windowed.select("model_type", utc_day(F.col("w.start")).alias("day"), "predictions", "poisonous",
                           "p_sum", "p_n")


def finish_volume(df: DataFrame) -> DataFrame:
    return df.select("model_type", "day", F.col("predictions").cast("bigint"), F.col("poisonous").cast("bigint"),
                     (F.col("poisonous") / F.col("predictions")).alias("positive_share"),
                     F.when(F.col("p_n") > 0, F.col("p_sum") / F.col("p_n")).alias("mean_probability"))


def daily_prediction_volume_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Stream the prediction log into per-model daily volumes.

    Windows are updated batch by batch (update mode) and merged into the
    result table by (model_type, day); a window's row is final once the
    watermark (72 hours of lateness) passes its end, after which its state
    is dropped.
    """
    stream = table_stream(spark, root, "prediction_log")
    table = f"{work}/daily_volume"

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_batch(spark, table, batch, ["model_type", "day"])

    query = (daily_volume(stream).writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", f"{work}/daily_volume_checkpoint").start())
    run_until_idle(query)
    return finish_volume(store.read_current(spark, table))


# ------------------------------------------------------------------ service counters

def scoring_counters_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Running totals of successful and failed predictions per model.

    Totals live in the stream's checkpointed state; each batch publishes
    the updated per-model totals, and the overall 'ALL' row is derived
    from them when read.
    """
    stream = table_stream(spark, root, "prediction_log")
    table = f"{work}/counters"

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_batch(spark, table, batch, ["model_type"])

    query = (service_counters(stream).writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", f"{work}/counters_checkpoint").start())
    run_until_idle(query)
    return finish_counters(store.read_current(spark, table))


# ------------------------------------------------------------------ stream scoring

def stream_scores(stream: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each arriving record with the loaded pipeline (stateless)."""
    scored = TR.score(R.scoring_model(model), stream, ["id", "updated_at"])
    return scored.select("id", "updated_at", "pred", F.col("p1").alias("proba_1"))


def record_rows(records: DataFrame) -> DataFrame:
    """Labelled records in the raw specimen shape (flags as t/f text)."""
    flags = {c: F.when(F.col(c), "t").when(~F.col(c), "f") for c in ("does_bruise_or_bleed", "has_ring")}
    return records.select(*[flags[c].alias(c) if c in flags else F.col(c) for c in records.columns])


def prediction_stream_scoring(spark: SparkSession, root: str, work: str, model: PipelineModel) -> DataFrame:
    """Score labelled records as they arrive and append the predictions.

    The output table is keyed by (id, updated_at): replays and batches
    re-run after a restart are skipped by the idempotent append.
    """
    stream = record_rows(table_stream(spark, root, "labelled_records"))
    table = f"{work}/stream_predictions"

    def merge(batch: DataFrame, _epoch: int) -> None:
        store.append_new(spark, batch, table, ["id", "updated_at"], "updated_at")

    scores = stream_scores(stream, model)
    query = (scores.writeStream.outputMode("append").foreachBatch(merge)
             .option("checkpointLocation", f"{work}/stream_predictions_checkpoint").start())
    run_until_idle(query)
    return store.read_appended(spark, table, scores.schema)
