"""Near copies by fast similarity sketches.

The sketch of a set of word n-grams has a fixed number of coordinates, and two
sets agree in a coordinate as often as their Jaccard similarity says.  It is
filled in rounds: each round throws every n-gram into one bin at random, and a
bin keeps the least n-gram of the first round that reaches it.  A large set
fills all bins in a round or two.  After as many rounds as there are bins,
every round serves one bin with the whole set, so none stays empty.  Estimates
are as concentrated as those of a separate least hash for each coordinate, for
a fraction of the work.

Sketches are cut into bands.  Sets that agree in a band are compared on their
full n-grams, so every link is exact; with the default bands, two sets that are
85 % alike miss each other in all of them about once in a million times.

Only groups are asked for, not all links, which saves comparing copies with
each other: sets reached from one set are not compared again.  Sets whose bands
meet, directly or through others, are dealt into blocks of bounded size.  A
group too large for a block is tied together by one set from each block; only
where a band still holds sets of different groups are these compared again.

NULL and empty texts have empty sets, which link with nothing.  Equal texts are
one set.  Rows without a doc_id have no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.llm import words as W
from sporeline.llm.similarity import Rule, text_sets
from sporeline.llm.tables import components, ship_code
from sporeline.session import materialize

BANDS, BAND_WIDTH = 36, 7
COORDINATES = BANDS * BAND_WIDTH
#: Sets sketched at a time.
SKETCHED = 4096
#: Sets compared in one task have about so many n-grams together.
BLOCK_TOKENS = 250_000

_EMPTY = np.uint64(2**64 - 1)
TIED = "doc_id long, node long, root struct<doc_id:long,node:long>"


def sketch(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sketches of consecutive sets, none empty: ``first[i]:first[i + 1]`` are the tokens of set i."""
    sets = len(first) - 1
    table = np.full((sets, COORDINATES), _EMPTY, dtype=np.uint64)
    owner, open_ = np.repeat(np.arange(sets), np.diff(first)), np.ones(sets, dtype=bool)
    for turn in range(2 * COORDINATES):
        thrown = W.mix(tokens ^ W.mix(np.full(1, turn + 1, dtype=np.uint64)))
        if turn < COORDINATES:
            bins = ((thrown >> np.uint64(32)) * np.uint64(COORDINATES) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - COORDINATES
        # The number of the turn comes first, so a bin keeps what reached it first.
        np.minimum.at(table.reshape(-1), owner * COORDINATES + bins, np.uint64(turn << 32) | thrown & np.uint64(2**32 - 1))
        left = np.flatnonzero(open_)
        open_[left] = (table[left] == _EMPTY).any(axis=1)
        if not open_.any():
            break
        if not open_[left].all():
            stay = open_[owner]
            tokens, owner = tokens[stay], owner[stay]
    return table


def band_keys(table: np.ndarray) -> np.ndarray:
    """One key per sketch and band; equal keys mean that all coordinates of the band agree."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(table), 1))
    bands = table.reshape(len(table), BANDS, BAND_WIDTH)
    for i in range(BAND_WIDTH):
        keys = W.mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys


def _sketched(rule: Rule) -> Callable:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens, first, node in text_sets(batches, rule):
            size = np.diff(first)
            once = np.zeros(len(node), dtype=bool)
            once[np.unique(node, return_index=True)[1]] = True
            # Smaller sets link with equal ones alone, and those are one node.
            wanted = np.flatnonzero(once & (size >= rule.smallest))
            counts = np.zeros(len(node), dtype=np.int64)
            counts[wanted] = BANDS
            keys = [np.zeros(0, dtype=np.uint64)]
            for low in range(0, len(wanted), SKETCHED):
                some = wanted[low: low + SKETCHED]
                own = np.concatenate([tokens[first[i]: first[i + 1]] for i in some])
                keys.append(band_keys(sketch(own, np.append(0, np.cumsum(size[some])))).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(node.view(np.int64)), pa.array(size.astype(np.int64)), lists],
                                             ["doc_id", "node", "size", "keys"])
    return sketched


def _token_sets(rule: Rule) -> Callable:
    def token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens, first, node in text_sets(batches, rule):
            at = np.flatnonzero(part.column("node").to_numpy() == node.view(np.int64))
            held = pa.array([tokens[first[i]: first[i + 1]].tobytes() for i in at], pa.binary())
            yield pa.RecordBatch.from_arrays([*[part.column(c).take(pa.array(at)) for c in ("doc_id", "node", "cluster", "size")], held],
                                             ["doc_id", "node", "cluster", "size", "tokens"])
    return token_sets


class _Holders:
    """Which of some sets hold a token."""

    def __init__(self, codes: np.ndarray, first: np.ndarray, size: np.ndarray, sets: np.ndarray) -> None:
        self.sets, self.size = sets, size[sets]
        own = np.concatenate([codes[first[i]: first[i + 1]] for i in sets])
        self.holder = np.repeat(np.arange(len(sets)), self.size)[np.argsort(own, kind="stable")]
        self.begin = np.append(0, np.cumsum(np.bincount(own, minlength=codes.max() + 1)))

    def alike(self, own: np.ndarray, percent: int) -> np.ndarray:
        """The sets that are similar to the one with the given tokens."""
        times = self.begin[own + 1] - self.begin[own]
        at = np.repeat(self.begin[own] - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
        both = np.bincount(self.holder[at], minlength=len(self.sets))
        return self.sets[both * 100 >= percent * (len(own) + self.size - both)]


def _tie(rule: Rule) -> Callable:
    def tie(block: pd.DataFrame) -> pd.DataFrame:
        """Name for each set of a block the least one that it reaches; sets with the same label are tied from the start."""
        block = block.drop_duplicates("node").sort_values(["doc_id", "node"])
        size = block["size"].to_numpy()
        codes = np.unique(np.frombuffer(b"".join(block["tokens"]), dtype=np.uint64), return_inverse=True)[1]
        first = np.append(0, np.cumsum(size))
        label = np.unique(block["label"].to_numpy(), return_inverse=True)[1]
        by_label, begin = np.argsort(label, kind="stable"), np.append(0, np.cumsum(np.bincount(label)))
        root = np.full(len(block), -1)
        holders = _Holders(codes, first, size, np.arange(len(block)))
        for i in range(len(block)):
            if root[i] >= 0:
                continue
            queue = by_label[begin[label[i]]: begin[label[i] + 1]].tolist()
            root[queue] = i
            while queue:
                # Sets that are reached already need no look again; leave them out once they are the greater part.
                left = np.flatnonzero(root < 0)
                if not len(left):
                    break
                if 2 * len(left) <= len(holders.sets):
                    holders = _Holders(codes, first, size, left)
                own = queue.pop()
                near = holders.alike(codes[first[own]: first[own + 1]], rule.percent)
                for group in np.unique(label[near[root[near] < 0]]):
                    new = by_label[begin[group]: begin[group + 1]]
                    root[new] = i
                    queue.extend(new.tolist())
        ids = block[["doc_id", "node"]].reset_index(drop=True)
        return ids.assign(root=ids.iloc[root].to_dict("records"))
    return tie


def _compare(sets: DataFrame, rule: Rule, name: str) -> DataFrame:
    """Tie the sets of each cluster, in several blocks if they are too many for one; ``name`` decides who meets whom."""
    tokens = sets.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).alias("parts"))
    blocks = int((sets.agg(F.sum("size")).first()[0] or 0) // BLOCK_TOKENS + 1)
    part = F.pmod(F.xxhash64("node", F.lit(name)), F.col("parts"))
    dealt = sets.join(tokens, "cluster").withColumn("block", F.pmod(F.xxhash64("cluster", part), F.lit(blocks)))
    return materialize(sets.sparkSession, dealt.groupBy("block").applyInPandas(_tie(rule), TIED), name)


def _groups(tied: list[DataFrame]) -> DataFrame:
    """Components of all ties: node, and the component named by its least doc_id and set."""
    edges = reduce(DataFrame.unionByName, tied).select(F.struct("doc_id", "node").alias("a"), F.col("root").alias("b"))
    return components(edges).select("node.node", "component")


def _tie_large(sets: DataFrame, tied: DataFrame, rule: Rule) -> list[DataFrame]:
    """Tie groups of different blocks: one set of each group meets those of the others, until hardly any groups are joined."""
    found, before = [tied], sets.count()
    while True:
        heads = sets.join(found[-1].select("root.node").distinct(), "node", "left_semi")
        count = heads.count()
        found.append(_compare(heads, rule, f"tied-{len(found)}"))
        if 2 * count > before:
            return found[1:]
        sets, before = heads, count


def _mixed_bands(sets: DataFrame, met: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of each band key that more than one group shares, labelled by group and paired in parts where they are many."""
    label = F.coalesce(F.col("component.node"), F.col("node"))
    told = met.join(sets.select("node", "size"), "node").join(groups, "node", "left").select("key", "node", "size", label.alias("label"))
    mixed = (told.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.ceil(F.sum("size") / BLOCK_TOKENS).alias("parts"))
             .where("least != most").select("key", "parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    paired = told.join(mixed, "key").withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    paired = paired.select("key", "node", "label", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two"))
    return sets.drop("label").join(paired, "node")


def near_copies(docs: DataFrame, rule: Rule = Rule(words=5, percent=85)) -> DataFrame:
    """Groups of near copies: doc_id, size of its set of n-grams, and component, the least doc_id that it reaches through links."""
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select("doc_id", "text")
    sketched = materialize(spark, texts.mapInArrow(_sketched(rule), "doc_id long, node long, size long, keys array<long>"), "sketches")
    named = sketched.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    keys = sketched.where("doc_id is not null").select("node", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").drop("last")
    met = materialize(spark, keys.join(hubs, "key").distinct(), "met")
    clusters = components(met.select(F.col("hub").alias("a"), F.col("node").alias("b"))).withColumnRenamed("component", "cluster")
    wanted = materialize(spark, named.join(clusters, "node"), "wanted")
    # Texts are dealt by id at every size; a table of wanted sets grows with the documents, so it isn't sent to every task.
    sets = materialize(spark, texts.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(
        _token_sets(rule), "doc_id long, node long, cluster long, size long, tokens binary"), "sets").withColumn("label", F.col("node"))
    tied = [_compare(sets, rule, "tied")]
    groups = _groups(tied)
    sizes = sets.groupBy("cluster").agg(F.sum("size").alias("_all"))
    large = sets.join(sizes.where(F.col("_all") > BLOCK_TOKENS).select("cluster"), "cluster", "left_semi")
    if not large.isEmpty():
        tied += _tie_large(large, tied[0], rule)
        rest = _mixed_bands(large, met.select("key", "node"), _groups(tied))
        tied.append(materialize(spark, rest.groupBy("key", "one", "two").applyInPandas(_tie(rule), TIED), "tied-rest"))
        groups = _groups(tied)
    least = named.where("size > 0").join(groups, "node", "left").select("node", F.coalesce("component.doc_id", "doc_id").alias("component"))
    return (sketched.select("doc_id", "node", "size").join(least, "node", "left")
            .select("doc_id", "size", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component")))
