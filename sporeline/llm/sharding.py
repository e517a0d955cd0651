"""Change the number or size of shards while moving as few bytes as possible.

Shards are the nodes of a flow network: old shards supply their bytes, new
shards take up to their capacity, and a byte costs nothing where old and new
shard are the same and one unit elsewhere.  For these costs the cheapest flow
is known in closed form: each shard first keeps what fits, and only surplus
goes to shards with room.  The flow is solved on the table of shards alone;
documents then follow it in one pass.

NULL and empty texts count as empty; an empty table has no shards to move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporeline.llm.tables import running_total
from sporeline.session import materialize


def cheapest_flow(supply: list[int], capacity: list[int]) -> list[tuple[int, int, int, int]]:
    """Transfers (old shard, new shard, from byte, to byte) that move the fewest bytes.

    Shard i of ``supply`` is also shard i of ``capacity``.  Bytes are counted
    from the start of the old shard; its first bytes stay.
    """
    if sum(capacity) < sum(supply):
        raise ValueError("the new shards are too small")
    kept = [min(s, capacity[i]) if i < len(capacity) else 0 for i, s in enumerate(supply)]
    flow = [(i, i, 0, k) for i, k in enumerate(kept) if k]
    room = [(j, c - (kept[j] if j < len(kept) else 0)) for j, c in enumerate(capacity)]
    room = [r for r in reversed(room) if r[1]]
    for i, s in enumerate(supply):
        at = kept[i]
        while at < s:
            j, left = room.pop()
            take = min(left, s - at)
            flow.append((i, j, at, at + take))
            at += take
            if take < left:
                room.append((j, left - take))
    return flow


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (j < total % shards) for j in range(shards)]


def plan_moves(docs: DataFrame, old_shard: Column, size: Column, shards: int) -> DataFrame:
    """Where each stretch of an old shard goes, for new shards of equal bytes.

    Within an old shard large documents come first and equal texts follow each
    other, so that cuts fall between small documents and seldom part copies.
    Returns one row per transfer: old, upto (the key of its last document),
    shard.  Shard sizes, as many as there are shards, pass through the driver.
    """
    spark = docs.sparkSession
    slim = docs.select(old_shard.alias("old"), size.alias("size"), _key(size).alias("key"))
    placed = materialize(spark, running_total(slim, "old", ["key"], "size", "at"), "placed")
    sizes = {r["old"]: r["size"] for r in placed.groupBy("old").agg(F.sum("size").alias("size")).collect()}
    supply = [sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)]
    flow = cheapest_flow(supply, equal_capacities(sum(supply), shards))
    moves = spark.createDataFrame(flow or [(0, 0, 0, 0)], "old int, shard int, low long, high long")
    middle = F.col("at") + F.floor(F.col("size") / 2)
    return materialize(spark, placed.join(F.broadcast(moves), "old").where((middle >= F.col("low")) & (middle < F.col("high")))
                       .groupBy("old", "shard", "low").agg(F.max("key").alias("upto")), "moves")


def _key(size: Column) -> Column:
    return F.struct((-size).alias("size"), F.xxhash64("text").alias("text"), F.col("doc_id").alias("doc_id"))


def apply_moves(docs: DataFrame, moves: DataFrame, old_shard: Column, size: Column) -> DataFrame:
    """Add ``old_shard`` and ``shard`` to every document; a narrow pass beside the small table of moves."""
    after = F.lag("upto").over(Window.partitionBy("_old").orderBy("low"))
    ranges = moves.withColumnRenamed("old", "_old").withColumn("_after", after)
    here = F.col("_key") <= F.col("upto")
    rest = F.col("_after").isNull() | (F.col("_key") > F.col("_after"))
    return (docs.withColumn("old_shard", old_shard).withColumn("_key", _key(size))
            .join(F.broadcast(ranges.select("_old", "_after", "upto", "shard")), (F.col("old_shard") == F.col("_old")) & here & rest)
            .drop("_old", "_key", "_after", "upto"))


def number_rows(sharded: DataFrame) -> DataFrame:
    """Add ``slot``: the place of each row in its shard, without gaps from 0, in order of doc_id."""
    return running_total(sharded.withColumn("_one", F.lit(1)), "shard", ["doc_id"], "_one", "slot").drop("_one")


def rewrite_affected(sharded: DataFrame, folder: str) -> list[int]:
    """Write the shards that lose or gain documents below ``folder``, one subfolder each.

    Returns their numbers; files of all other shards stay as they are.
    """
    moved = sharded.where("old_shard != shard")
    changed = sorted({r[0] for r in moved.select(F.explode(F.array("old_shard", "shard"))).distinct().collect()})
    (sharded.where(F.col("shard").isin(changed)).repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(16)))
     .write.partitionBy("shard").parquet(folder))
    return changed


def reshard(docs: DataFrame, old_shard: Column, size: Column, shards: int, folder: str) -> DataFrame:
    """All documents as their new shards hold them, with ``old_shard`` and ``shard``.

    Shards that change are written below ``folder``, which must not exist, and
    read back from there; the documents of all others come from ``docs``.
    """
    sharded = apply_moves(docs, plan_moves(docs, old_shard, size, shards), old_shard, size)
    changed = rewrite_affected(sharded, folder)
    written = docs.sparkSession.read.schema(sharded.schema).parquet(folder)
    return written.unionByName(sharded.where(~F.col("shard").isin(changed)))
