"""Merkle manifest of a dataset: one root digest, and for every row the digests that prove it.

Rows are leaves.  In each group they stand in order, and while several nodes
are left, every 16 of them in a row become the digest of their concatenation;
what is left is the digest of the group.  The groups' digests, in order of the
group, are joined in the same way to the root.

Up to 256 nodes in a row are a block, one row of a table.  A block keeps its
levels as strings of hex digests next to each other, so parents are digests of
substrings of fixed width, and the siblings of a node are what stands to its
left and right in such a substring.  The digests of the blocks are the nodes of
the next table, a 256th of the size, until each group is one block.

Digests are SHA-256 in lower-case hex.  NULL counts as a group, the first one,
and as a value that differs from all others.  An empty table has no root and
gives no rows; equal rows are leaves of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.llm.tables import running_total
from sporeline.session import materialize

FANOUT, DIGEST = 16, 64
RUN = FANOUT * DIGEST
#: Two levels of the tree are kept in one row.
BLOCK = FANOUT * FANOUT


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the text of the value; NULL is a dash."""
    told = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(RUN)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """What stands left and right of the node numbered ``at`` among the nodes with the same parent."""
    own = at * DIGEST
    run = own - own % RUN
    return F.struct(F.substring(level, run + 1, own - run).alias("left"),
                    F.substring(level, own + 1 + DIGEST, run + RUN - own - DIGEST).alias("right"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of the numbered nodes (group, no, digest, item).

    ``top`` is the digest of a block, ``levels`` holds those of its levels that
    have parents, and ``whole`` tells whether the block is all of its group.
    """
    counts = nodes.groupBy("group").agg(F.count("*").alias("n"))
    held = (nodes.groupBy("group", F.floor(F.col("no") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("no", "digest", "item"))).alias("members")).join(counts, "group")
            .withColumn("first", F.array_join("members.digest", ""))
            .withColumn("second", F.when(F.col("n") > 1, _parents(F.col("first"))))
            .withColumn("third", F.when(F.col("n") > FANOUT, _parents(F.col("second")))))
    levels = F.when(F.col("n") > FANOUT, F.array("first", "second")).when(F.col("n") > 1, F.array("first")).otherwise(F.array().cast("array<string>"))
    return held.select("group", "block", F.col("members.item").alias("items"), levels.alias("levels"),
                       F.coalesce("third", "second", "first").alias("top"), (F.col("n") <= BLOCK).alias("whole"))


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, from the leaves to the one where every group left is a single block."""
    tiers = []
    while True:
        tiers.append(materialize(nodes.sparkSession, _blocks(nodes), "blocks"))
        parted = tiers[-1].where("not whole")
        if parted.isEmpty():
            return tiers
        nodes = parted.select("group", F.col("block").alias("no"), F.col("top").alias("digest"), F.lit(None).cast("int").alias("item"))


def _tops(tiers: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [t.where("whole").select("group", "top") for t in tiers])


def _paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """For each leaf its item, its path, and ``head`` of its group; ``above`` has group, head and the path of the group's digest."""
    found = None
    for tier in reversed(tiers):
        known = tier.where("whole").select("group", "block").join(above, "group")
        if found is not None:
            known = known.unionByName(found.select("group", F.col("no").alias("block"), "head", "path"))
        found = (tier.join(known, ["group", "block"])
                 .select("group", "block", "head", "levels", F.col("path").alias("_above"), F.posexplode("items").alias("at", "item"))
                 .select("group", (F.col("block") * BLOCK + F.col("at")).alias("no"), "item", "head", F.concat(
                     F.transform("levels", lambda level, i: _siblings(level, F.when(i == 0, F.col("at")).otherwise(F.floor(F.col("at") / FANOUT)).cast("int"))),
                     F.col("_above")).alias("path")))
    return found


def prove(rows: DataFrame, group: str, order: list[str], digest: str, out: str = "proof") -> DataFrame:
    """Add to each row where its digest stands in the tree over all rows.

    ``out`` is a struct of ``subroot``, the digest of the row's group, ``root``
    and ``path``: for each level from the leaf up, the siblings' digests to the
    ``left`` and ``right``.  A column of that name is replaced; all others stay,
    whatever their names.  Rows are ordered by ``order``, then by digest; pass
    narrow rows, as they are written several times.
    """
    spark = rows.sparkSession
    item = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != out])
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"), F.col(digest).alias("digest"),
                         F.struct(*order).alias("order"), item.alias("item"), F.lit(1).alias("one"))
    numbered = running_total(materialize(spark, leaves, "leaves"), "group", ["order", "digest"], "one", "no")
    tiers = _tree(numbered.select("group", "no", "digest", "item"))
    subroots = _tops(tiers).select(F.lit("").alias("all"), F.col("group").alias("of"), F.col("top").alias("digest"), F.lit(1).alias("one"))
    joined = _tree(running_total(subroots, "all", ["of"], "one", "no").select(
        F.col("all").alias("group"), "no", "digest", F.struct("of", "digest").alias("item")))
    root = _tops(joined).select("group", F.col("top").alias("head"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    above = _paths(joined, root).select(F.col("item.of").alias("group"), F.struct(F.col("item.digest").alias("subroot"), F.col("head").alias("root")).alias("head"), "path")
    return _paths(tiers, above).select("item.*", F.struct("head.subroot", "head.root", "path").alias(out))


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; another one than the manifest's shows that the row changed."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
