"""Session helpers: a configured local session and a shared work folder.

Jobs that write tables (caches, logs, split membership, saved models) need
a folder every executor can reach.  On a cluster that is the folder named
by ``spark.checkpoint.dir``; :func:`work_dir` reads it from the session
and only creates a private folder when the setting is absent, as in a
single-machine test run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sporeline", driver_memory: str = "8g") -> SparkSession:
    """Return a session configured the way the library expects.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time; skew-join splitting protects joins on hot keys (the probe
    record of the prediction log, for example).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="sporeline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for tables written by ``name``.

    With ``fresh`` a new, uniquely named folder is returned, so reruns
    never overwrite each other; without it the same folder is reused
    (for caches and stores that should persist between calls).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    base = _strip_scheme(base).rstrip("/")
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    path = f"{base}/sporeline/{suffix}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_code(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per Spark application, so that it need not be installed there."""
    context = spark.sparkContext
    name = f"sporeline-{context.applicationId}.zip"
    if any(name in included for included in context._python_includes):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="sporeline-code-")) / name
    with zipfile.ZipFile(archive, "w") as packed:
        for source in sorted(package.rglob("*.py")):
            packed.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))


def materialize(spark: SparkSession, df, name: str, compression: str = "snappy"):
    """Write ``df`` to a fresh folder under the work directory and read it
    back: cuts the lineage (a fitted model inside a plan is not re-applied
    by every later action) and survives executor loss, unlike a cache."""
    path = work_dir(spark, name) + "/data"
    df.write.option("compression", compression).parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    written.written_to = path
    return written
