"""A small model registry on the shared work folder.

Fitted pipelines are saved under a key made from the input tables'
location and file statistics plus the training settings, so scoring jobs
load the model a training job registered instead of refitting it, and a
changed input table gets a new key.  Saves go to a unique folder first
and are then renamed into place, so readers never see a partial model.
"""

from __future__ import annotations

import hashlib
import json
import os

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from sporeline.session import work_dir
from sporeline.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _stat(spark: SparkSession, path: str) -> list:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return [path, None]
    summary = fs.getContentSummary(p)
    return [path, int(summary.getLength()), int(fs.getFileStatus(p).getModificationTime())]


def model_key(spark: SparkSession, root: str, tables: list[str], spec: dict) -> str:
    stats = [_stat(spark, table_path(root, t)) for t in tables]
    blob = json.dumps({"stats": stats, "spec": spec}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def registry_path(spark: SparkSession, key: str) -> str:
    return f"{work_dir(spark, 'models', fresh=False)}/{key}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def save_atomic(spark: SparkSession, model: PipelineModel, path: str, extra: dict | None = None) -> None:
    """Save ``model`` (and a JSON sidecar) as a new version under ``path``
    and then point ``path/_CURRENT`` at it, so readers never see a
    partial model and a newer fit replaces an older one."""
    version = f"v-{uuid.uuid4().hex}"
    model.write().save(f"{path}/{version}/model")
    if extra is not None:
        spark.createDataFrame([(json.dumps(extra),)], "meta string").coalesce(1).write.text(
            f"{path}/{version}/meta")
    if "://" not in path:
        tmp = f"{path}/_CURRENT.{uuid.uuid4().hex}"
        with open(tmp, "w") as fh:
            fh.write(version)
        os.replace(tmp, f"{path}/_CURRENT")
    else:
        spark.createDataFrame([(version,)], "v string").coalesce(1).write.mode("overwrite").text(f"{path}/_CURRENT")


def current_version(spark: SparkSession, path: str) -> str | None:
    pointer = f"{path}/_CURRENT"
    if "://" not in path:
        if not os.path.exists(pointer):
            return None
        with open(pointer) as fh:
            return f"{path}/{fh.read().strip()}"
    if not exists(spark, pointer):
        return None
    return f"{path}/{spark.read.text(pointer).collect()[0][0].strip()}"


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load the current version saved under ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model saved under {path}")
    model = PipelineModel.load(f"{version}/model")
    meta = {}
    if exists(spark, f"{version}/meta"):
        meta = json.loads(spark.read.text(f"{version}/meta").collect()[0][0])
    return model, meta


def fit_or_load(spark: SparkSession, key: str, fit: Callable[[], tuple[PipelineModel, dict]],
                refit: bool = False) -> tuple[PipelineModel, dict]:
    """The model registered under ``key``; fitted and registered when absent
    or when ``refit`` asks for a new fit (training jobs always refit)."""
    path = registry_path(spark, key)
    if not refit and current_version(spark, path) is not None:
        return load(spark, path)
    model, meta = fit()
    save_atomic(spark, model, path, meta)
    return model, meta
