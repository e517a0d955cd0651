"""Streaming jobs as (spark, root) entry points: each run uses a fresh
work folder for its checkpoint and output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sporeline.plans.modeling import onehot_pipeline
from sporeline.session import work_dir
from sporeline.streaming import jobs


def daily_prediction_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-model prediction volumes computed as a stream."""
    return jobs.daily_prediction_volume_stream(spark, root, work_dir(spark, "daily_volume_stream"))


def scoring_counters_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-model success and failure totals kept by a stream."""
    return jobs.scoring_counters_stream(spark, root, work_dir(spark, "counters_stream"))


def prediction_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records scored as they stream in, with the registered pipeline."""
    model, _ = onehot_pipeline(spark, root)
    return jobs.prediction_stream_scoring(spark, root, work_dir(spark, "stream_scoring"), model)
