"""Exact similarity join of documents on sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  Candidates come from token combinations: each set, rare tokens
first, is cut to the prefix that any similar set must meet.  A rare token in
it is a key by itself; frequent tokens, dealt into a few classes, are keys
only in pairs of one class, and the prefix is extended to make up for that.
A passage that very many documents share therefore makes few candidates.

Equal sets are joined once.  A set with more tokens of its own than a similar
set may lack links with nothing and drops out first; own tokens are counted in
a part of the hash space that suffices to rule out most sets.  Sets that share keys, directly or through others,
form a cluster; sets of different clusters cannot link.  Clusters are compared
in blocks of bounded size, which return stars of linked sets and counts of
links, never pairs, so large groups of near copies stay small on the wire.

NULL and empty texts have empty sets, which link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.llm import words as W
from sporeline.llm.tables import components, discard, partitions, ship_code
from sporeline.session import materialize

#: Tokens seen so often among COUNTED tokens in a row count as frequent; at most MOST_FREQUENT of them.
OFTEN, COUNTED, MOST_FREQUENT = 2, 1_000_000, 500_000
#: Tokens that a task checks for other holders at a time.
PROBED = 1_000_000
#: Blocks of a large cluster hold about so many tokens.
BLOCK_TOKENS = 500_000


class Rule(NamedTuple):
    """Words per n-gram, and the least similarity in hundredths."""

    words: int = 5
    percent: int = 80

    def shared(self, size: np.ndarray) -> np.ndarray:
        """The fewest tokens that a set of this size has in common with a similar one."""
        return -(-size * self.percent // 100)

    def probed(self, tokens: np.ndarray) -> np.ndarray:
        """Whether tokens are in the part of the hash space where own tokens are counted.

        It holds two and a half times as many tokens of a set as a similar set may lack.
        """
        return tokens >> np.uint64(32) < np.uint64(min(1.0, 2.5 * (100 - self.percent) / 100) * 2**32)

    @property
    def smallest(self) -> int:
        """The least size of a set that can link with a different one."""
        return next(n for n in range(1, 10_000) if (n + 1) * self.percent <= 100 * n)


def text_sets(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a batch: rows, sorted distinct tokens of all texts, where each text begins, and a hash of each set."""
    for batch in batches:
        for part, data, offsets in W.text_slices(batch):
            words = W.hash_words(data, offsets, W.NON_SPACE)
            tokens, inside = W.ngrams(words, rule.words)
            owner = W.owners(words.first)
            at = np.flatnonzero(inside)
            tokens, texts = [tokens[at]], [owner[at]]
            sizes = np.diff(words.first)
            for n in range(1, rule.words):
                short = np.flatnonzero(sizes == n)
                tokens.append(W.ngrams(words, n)[0][words.first[short]] if len(short) else np.zeros(0, dtype=np.uint64))
                texts.append(short)
            tokens, texts = np.concatenate(tokens), np.concatenate(texts)
            order = np.lexsort((tokens, texts))
            tokens, texts = tokens[order], texts[order]
            new = np.append(True, (tokens[1:] != tokens[:-1]) | (texts[1:] != texts[:-1]))[: len(tokens)]
            tokens, texts = tokens[new], texts[new]
            first = np.searchsorted(texts, np.arange(len(offsets)))
            total = np.zeros(len(tokens) + 1, dtype=np.uint64)
            np.cumsum(W.mix(tokens + np.uint64(1)), out=total[1:])
            yield part, tokens, first, W.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _members(rule: Rule) -> Callable:
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens, first, node in text_sets(batches, rule):
            probed = np.append(0, np.cumsum(rule.probed(tokens)))[first]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(node.view(np.int64)), pa.array(np.diff(first)), pa.array(np.diff(probed))],
                                             ["doc_id", "node", "size", "probed"])
    return members


def _by_token(token: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens and their nodes in order, where each token begins, and for each row whether other nodes hold the token too."""
    order = np.argsort(token)
    token, node = token[order], node[order]
    begin = np.flatnonzero(np.append(True, token[1:] != token[:-1])[: len(token)])
    if not len(begin):
        return token, node, begin, np.zeros(0, dtype=bool)
    several = np.minimum.reduceat(node, begin) != np.maximum.reduceat(node, begin)
    return token, node, begin, np.repeat(several, np.diff(np.append(begin, len(token))))


def _dealt(part: np.ndarray, *columns: np.ndarray) -> dict[int, list[bytes]]:
    """Columns cut by the number of the part that each row belongs to."""
    order = np.argsort(part, kind="stable")
    number, cuts = np.unique(part[order], return_index=True)
    ends = np.append(cuts, len(order))
    return {int(n): [c[order[a:b]].tobytes() for c in columns] for n, a, b in zip(number, ends[:-1], ends[1:])}


def _probes(rule: Rule, ranges: int) -> Callable:
    """Rows for each range of tokens: tokens and the node that holds each, or 0 for several; and for some nodes how many such tokens they have."""
    def packed(held: list[tuple]) -> pa.RecordBatch:
        token, node, begin, several = _by_token(*(np.concatenate(part) for part in zip(*held)))
        known, times = np.unique(node[several], return_counts=True)
        token, node = token[begin], np.where(several, np.uint64(0), node)[begin]
        tokens = _dealt((token >> np.uint64(32)) % np.uint64(ranges), token.astype(np.uint32), node)
        counts = _dealt(known % np.uint64(ranges), known, times)
        rows = [(n, *tokens.get(n, [b""] * 2), *counts.get(n, [b""] * 2)) for n in tokens.keys() | counts.keys()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 4])]
        return pa.RecordBatch.from_arrays(columns, ["range", "tokens", "nodes", "known", "times"])

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, tokens, first, node in text_sets(batches, rule):
            at = rule.probed(tokens)
            if at.any():
                held.append((tokens[at], np.repeat(node, np.diff(first))[at]))
                size += len(held[-1][0])
            if size >= PROBED:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)
    return probes


def _met_tokens(shares: int) -> Callable:
    """How many tokens of one range each node has in common with others: one row for each share of the nodes."""
    def met(rows: pd.DataFrame) -> pd.DataFrame:
        joined = {c: np.frombuffer(b"".join(rows[c]), dtype=kind) for c, kind in (("tokens", np.uint32), ("nodes", np.uint64), ("known", np.uint64), ("times", np.int64))}
        _, node, _, several = _by_token(joined["tokens"], joined["nodes"])
        node, times = np.unique(node[several & (node != 0)], return_counts=True)
        node, times = np.concatenate([node, joined["known"]]), np.concatenate([times, joined["times"]])
        dealt = _dealt(node % np.uint64(shares), node, times)
        return pd.DataFrame([(share, *held) for share, held in dealt.items()], columns=["share", "nodes", "times"])
    return met


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    """Common tokens of each node of one share, over all ranges."""
    node, at = np.unique(np.frombuffer(b"".join(rows["nodes"]), dtype=np.int64), return_inverse=True)
    times = np.frombuffer(b"".join(rows["times"]), dtype=np.int64)
    return pd.DataFrame({"node": node, "met": np.bincount(at, times, minlength=len(node)).astype(np.int64)})


def _open_sets(texts: DataFrame, sizes: DataFrame, rule: Rule) -> DataFrame:
    """Nodes of the sets that may link with others: those with few tokens of their own.

    Tokens met again in a copy of the same text may count more than once, and
    so may tokens that agree in 32 bits; both only keep a set that could go.
    """
    probed = sizes.agg(F.sum("probed")).first()[0] or 0
    ranges, shares = (max(partitions(texts.sparkSession), probed // most + 1) for most in (PROBED, 4 * PROBED))
    probes = texts.mapInArrow(_probes(rule, ranges), "range long, tokens binary, nodes binary, known binary, times binary")
    # A node has common tokens in nearly every range, so ranges tell of many nodes in one row.
    met = (probes.groupBy("range").applyInPandas(_met_tokens(shares), "share long, nodes binary, times binary")
           .groupBy("share").applyInPandas(_summed, "node long, met long"))
    spare = F.floor(F.col("size") * (100 - rule.percent) / 100)
    return (sizes.where(F.col("size") >= rule.smallest).join(met, "node", "left")
            .where(F.col("probed") - F.coalesce("met", F.lit(0)) <= spare).select("node"))


def _often(rule: Rule) -> Callable:
    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            token, count = np.unique(np.concatenate(held), return_counts=True)
            many = count >= OFTEN
            return pa.RecordBatch.from_arrays([pa.array(token[many].view(np.int64)), pa.array(count[many])], ["token", "count"])

        held = []
        for _, tokens, _, _ in text_sets(batches, rule):
            held.append(tokens)
            if sum(map(len, held)) >= COUNTED:
                yield counted(held)
                held = []
        if held:
            yield counted(held)
    return often


def _levels(size: int, rule: Rule) -> Iterator[int]:
    """For each level where a set of this size may meet a similar one, the number of classes of frequent tokens.

    A level holds the sizes from one power of two to the next, and the smaller
    ones that are similar to its least.  A set has about as many pairs as
    tokens that it may lack when there are as many classes as those; every set
    of the level must have a common token to spare for each.
    """
    for bits in range(size.bit_length(), (size * 100 // rule.percent).bit_length() + 1):
        low = 1 << bits - 1
        least = max(rule.smallest, int(rule.shared(np.int64(low))))
        yield min(int(rule.shared(np.int64(least))) - 1, low - int(rule.shared(np.int64(low))) + 1)


def _prefix_keys(tokens: np.ndarray, frequent: np.ndarray, rule: Rule) -> np.ndarray:
    """Keys of one set: the rare tokens of its prefix, and pairs of frequent ones."""
    errors = len(tokens) - int(rule.shared(np.int64(len(tokens))))
    rare = tokens[~frequent]
    if len(rare) > errors:
        return rare[: errors + 1]
    common, keys = tokens[frequent], [rare]
    for classes in _levels(len(tokens), rule):
        if classes < 1:
            keys.append(common[: errors + 1 - len(rare)])
            continue
        # Pairs within a class miss its first token, so the prefix grows by one token for each class.
        kind = (W.mix(common) % np.uint64(classes)).astype(np.int64)
        later = np.ones(len(common), dtype=bool)
        later[np.unique(kind, return_index=True)[1]] = False
        end = int(np.searchsorted(np.cumsum(later), errors + 1 - len(rare))) + 1
        order = np.argsort(kind[:end], kind="stable")
        own, kind = common[:end][order], kind[:end][order]
        # Each token pairs with all that follow it in its class.
        after = np.searchsorted(kind, kind, side="right") - np.arange(len(kind)) - 1
        a = np.repeat(np.arange(len(kind)), after)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
        keys.append(W.mix(own[a] * np.uint64(3) + W.mix(own[b])))
    return np.unique(np.concatenate(keys))


def _keys(rule: Rule, common) -> Callable:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for _, tokens, first, node in text_sets(batches, rule):
            frequent = known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens if len(known) else np.zeros(len(tokens), dtype=bool)
            once = np.zeros(len(node), dtype=bool)
            once[np.unique(node, return_index=True)[1]] = True
            wanted = once & (np.diff(first) >= rule.smallest)
            found = [_prefix_keys(tokens[a:b], frequent[a:b], rule) if own else tokens[:0] for a, b, own in zip(first[:-1], first[1:], wanted)]
            owner = np.repeat(node, [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(owner.view(np.int64))], ["key", "node"])
    return keys


def _wanted_sets(rule: Rule) -> Callable:
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens, first, node in text_sets(batches, rule):
            at = np.flatnonzero(part.column("node").to_numpy() == node.view(np.int64))
            tokens = [tokens[first[i]: first[i + 1]].tobytes() for i in at]
            yield pa.RecordBatch.from_arrays([*[part.column(c).take(pa.array(at)) for c in ("blocks", "doc_id", "node")],
                                              pa.array(np.diff(first)[at]), pa.array(tokens, pa.binary())], ["blocks", "doc_id", "node", "size", "tokens"])
    return wanted


def _compare(rule: Rule) -> Callable:
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Link the sets of one block, or those of one part with those of the other."""
        block = block.drop_duplicates("node").sort_values(["doc_id", "node"])
        node, size, part = (block[c].to_numpy() for c in ("node", "size", "part"))
        token = np.unique(np.frombuffer(b"".join(block["tokens"]), dtype=np.uint64), return_inverse=True)[1]
        holder = np.repeat(np.arange(len(node)), size)
        order = np.argsort(token, kind="stable")
        listed = holder[order]
        begin = np.searchsorted(token[order], np.arange(token.max() + 2 if len(token) else 1))
        first = np.append(0, np.cumsum(size))
        root, links = np.arange(len(node)), np.zeros(len(node), dtype=np.int64)
        within = len(np.unique(part)) == 1
        for i in range(len(node)):
            own = token[first[i]: first[i + 1]]
            times = begin[own + 1] - begin[own]
            at = np.repeat(begin[own] - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
            both = np.bincount(listed[at], minlength=len(node))
            near = both * 100 >= rule.percent * (size[i] + size - both)
            near[i] = False
            if not within:
                near &= part != part[i]
            near = np.flatnonzero(near)
            links[i] = len(near)
            if len(near):
                roots = np.unique(root[np.append(near, i)])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        tied = links > 0
        ids = block[["doc_id", "node"]].reset_index(drop=True)
        return ids.assign(root=ids.iloc[root].to_dict("records"), links=links)[tied]
    return compare


def _band(rule: Rule) -> Column:
    """Number the sizes of sets so that similar sets are in the same band or neighbouring ones."""
    # A little wider than the threshold asks for, so that rounding never parts similar sizes by two bands.
    return F.floor(F.log("size") / (-math.log(min(rule.percent, 99) / 100) * 1.001)).cast("int")


def _clusters(keys: DataFrame, sizes: DataFrame, rule: Rule) -> DataFrame:
    """Components of sets that share keys and may be similar by size: ``node`` and ``component``."""
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    # A set stands in its own band and in the next, so neighbours by size meet in one of them.
    met = keys.join(shared, "key").join(sizes, "node").select("key", "node", _band(rule).alias("band"))
    met = materialize(keys.sparkSession, met.distinct(), "met").withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    hubs = met.groupBy("key", "band").agg(F.min("node").alias("hub"), F.max("node").alias("_last")).where("hub != _last").drop("_last")
    return components(met.join(hubs, ["key", "band"]).select(F.col("hub").alias("a"), F.col("node").alias("b")))


def _blocks(sets: DataFrame, rule: Rule) -> DataFrame:
    """The blocks of each set: ``node`` and ``blocks``, an array of (block, part).

    ``sets`` has node, size and cluster.  Every two sets of a cluster that may
    link meet in one block.  Sets of a large cluster are banded by size, as
    similar sets are in the same band or neighbouring ones, and bands are dealt
    into parts.  Each two parts that may hold similar sets are a block.
    """
    banded = sets.withColumn("band", _band(rule))
    parts = (banded.groupBy("cluster", "band").agg(F.sum("size").alias("_tokens"))
             .withColumn("_all", F.sum("_tokens").over(Window.partitionBy("cluster")))
             .withColumn("_band", F.when(F.col("_all") > BLOCK_TOKENS, F.col("band")).otherwise(-1))
             .withColumn("parts", F.when(F.col("_band") >= 0, F.ceil(F.col("_tokens") / BLOCK_TOKENS)).otherwise(1).cast("int")))
    own = banded.join(parts.select("cluster", "band", "_band", "parts"), ["cluster", "band"])
    own = own.withColumn("band", F.col("_band")).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    near = parts.select("cluster", F.col("_band").alias("_other"), F.col("parts").alias("_others")).distinct()
    met = own.join(near, "cluster").where(F.abs(F.col("band") - F.col("_other")) <= 1)
    met = met.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_others") - 1)))
    here, there = F.struct("band", "part"), F.struct(F.col("_other").alias("band"), F.col("_with").alias("part"))
    block = F.struct("cluster", F.least(here, there).alias("a"), F.greatest(here, there).alias("b"))
    return met.groupBy("node").agg(F.collect_list(F.struct(block.alias("block"), F.xxhash64("band", "part").alias("part"))).alias("blocks"))


def similar_documents(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Links between documents: doc_id, size of its set, component, n_links.

    ``component`` is the least doc_id reachable through links; ``n_links``
    counts the different sets that the document's set links with.
    """
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select("doc_id", "text")
    members = materialize(spark, texts.mapInArrow(_members(rule), "doc_id long, node long, size long, probed long"), "members")
    sizes = members.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("probed").alias("probed"))
    able = materialize(spark, _open_sets(texts, sizes, rule), "able")
    often = texts.mapInArrow(_often(rule), "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    common = np.array([r[0] for r in often.orderBy(F.desc("count"), "token").limit(MOST_FREQUENT).select("token").toLocalIterator()], dtype=np.int64)
    known = spark.sparkContext.broadcast(np.sort(common.view(np.uint64)))
    keys = materialize(spark, texts.mapInArrow(_keys(rule, known), "key long, node long").join(able, "node", "left_semi").select("key", "node"), "keys")
    sizes = sizes.drop("probed")
    clusters = _clusters(keys, sizes.select("node", "size"), rule)
    discard(keys)
    clustered = materialize(spark, sizes.join(clusters.withColumnRenamed("component", "cluster"), "node"), "clustered")
    wanted = materialize(spark, clustered.select("doc_id", "node").join(_blocks(clustered, rule), "node"), "wanted")
    # Texts are dealt by id at every size; a table of wanted sets grows with the documents, so it isn't sent to every task.
    blocks = texts.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "node", "blocks")
    sets = blocks.mapInArrow(_wanted_sets(rule), T.StructType([
        blocks.schema["blocks"], *[T.StructField(c, T.LongType()) for c in ("doc_id", "node", "size")], T.StructField("tokens", T.BinaryType())]))
    met = sets.select("doc_id", "node", "size", "tokens", F.inline("blocks"))
    linked = materialize(spark, met.groupBy("block").applyInPandas(
        _compare(rule), "doc_id long, node long, root struct<doc_id:long,node:long>, links long"), "linked")
    # Sets are named by their least doc_id first, so the least node of a component names it.
    groups = components(linked.select(F.col("root").alias("a"), F.struct("doc_id", "node").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("n_links"))
    told = (sizes.where("size > 0").join(groups.select("node.node", "component"), "node", "left").join(links, "node", "left")
            .select("node", F.coalesce("component.doc_id", "doc_id").alias("component"), "n_links"))
    return (members.select("doc_id", "node", "size").join(told, "node", "left")
            .select("doc_id", "size", F.coalesce("component", "doc_id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Documents without their near copies: of each component the row with the least doc_id stays.

    Rows without an id always stay.  Of rows with equal id and text one stays.
    All columns are kept, whatever their names.
    """
    spark = docs.sparkSession
    extra = similar_documents(docs, rule).where("doc_id != component").select(F.col("doc_id").alias("id")).distinct()
    extra = materialize(spark, extra, "copies")
    kept = docs.join(extra, docs["doc_id"] == extra["id"], "left_anti")
    # Repeated rows are rare: they are found by a short key, and only they are brought together.
    same = F.xxhash64("text")
    again = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("id"), same.alias("same")).count().where("count > 1")
    again = materialize(spark, again.drop("count"), "repeated")
    repeated = (F.col("doc_id") == F.col("id")) & (same == F.col("same"))
    once = (kept.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id"), F.col("text"))
            .join(again, repeated, "left_semi").groupBy("doc_id", F.xxhash64("text")).agg(F.first("row").alias("row")).select("row.*"))
    ids = again.select(F.struct("id", "same").alias("_again"))
    return kept.join(ids, F.struct(kept["doc_id"], F.xxhash64(kept["text"])) == ids["_again"], "left_anti").union(once)
