"""As-of join: each row beside the version of its key that held at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A key with more rows than this is dealt into parts of about this size.
HOT_ROWS = 1_000_000


def asof_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, out: str = "version",
              hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``out``: the latest version of the row's ``key`` with ``since`` <= ``at``, as a struct.

    ``out`` is NULL where no version had begun, where the key has none, and
    where the key or time is NULL.  Versions must differ in (key, since).
    Every row appears once.

    Each version holds until the next one of its key, so a row meets exactly
    one of them and nothing is sorted by time across both tables.  The rows of
    a frequent key are dealt into parts, and its few versions are copied to each.
    """
    following = Window.partitionBy(key).orderBy(since)
    held = versions.where(F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_since"), F.lead(since).over(following).alias("_until"), F.struct("*").alias(out))
    # At most one row for every ``hot_rows`` rows, so it is safe to send to every task.
    hot = F.broadcast(rows.groupBy(F.col(key).alias("_hot")).count().where(F.col("count") > hot_rows)
                      .select("_hot", F.ceil(F.col("count") / hot_rows).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = rows.drop(out).join(hot, F.col(key) == F.col("_hot"), "left").withColumn("_part", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns if c != out]), parts))
    copied = (held.join(hot, F.col("_key") == F.col("_hot"), "left")
              .withColumn("_of", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_hot", "_parts"))
    holds = (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    met = dealt.join(copied, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_of")) & holds, "left")
    return met.select(*[F.col(f"`{c}`") for c in rows.columns if c != out], out)
