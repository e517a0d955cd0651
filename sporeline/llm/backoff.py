"""Score documents with a stupid-backoff language model of word pairs.

The score of a word is its share among the words that follow its predecessor,
if the pair was ever seen, and otherwise ``BACKOFF`` times its share of all
words.  The model is one table with the count of every word and every pair.
Where all pairs of a document were seen, the logarithms add up to those of its
pair counts less those of the words between its first and last, less that of
the number of all words.  So the n-grams of all documents are joined to their
counts once; a pair brings along what it is worth if the model lacks it.
The most frequent n-grams, which make up most of any text, are looked up in a
small copy that every task holds; only the others are shuffled to the table.

A document that the model has counted scores well whatever it says.  So
:func:`score_unseen` deals texts into two halves by their hash, which keeps
equal texts together, and scores each half with a model of the other.

A word that the model lacks counts as seen once.  NULL and empty texts have no
words and the score NULL.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.llm import words as W
from sporeline.llm.tables import ship_code
from sporeline.session import materialize

BACKOFF = 0.4
#: N-grams are counted inside a task up to so many at a time.
COUNTED = 8_000_000
#: At most so many of the most frequent words, and as many pairs, go to every task, 16 bytes each.
CARRIED = 500_000
#: The key under which the model has the number of all words.
ALL_WORDS = 0
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs, always odd; those of words are even."""
    return W.mix(first * np.uint64(3) + W.mix(second)) | np.uint64(1)


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back; its shuffle files, larger than the result, go at once."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df.sparkSession, df, name)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For slices of a batch: rows, words, where texts begin, and the positions of words that follow another."""
    for batch in batches:
        for part, data, offsets in W.text_slices(batch):
            words = W.hash_words(data, offsets, W.NON_SPACE)
            words = words._replace(hashes=words.hashes & ~np.uint64(1))
            follows = np.ones(len(words.hashes), dtype=bool)
            follows[words.first[:-1][np.diff(words.first) > 0]] = False
            yield part, words, np.flatnonzero(follows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([_signed(np.append(keys, np.uint64(ALL_WORDS))), pa.array(np.append(times, n_words))], ["key", "count"])

    held, size, n_words = [], 0, 0
    for _, words, at in _grams(batches):
        held += [words.hashes, _key(words.hashes[at - 1], words.hashes[at])]
        size += len(words.hashes) + len(at)
        n_words += len(words.hashes)
        if size >= COUNTED:
            yield counted()
            held, size, n_words = [], 0, 0
    if held:
        yield counted()


def _known(keys: np.ndarray, carried) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams are among the carried ones, and the logarithms of their counts, 0 for others."""
    hashes, logs = carried.value
    place = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    found = hashes[place] == keys
    return found, np.where(found, logs[place], 0.0)


def _single(words: W.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words between the first and last of their text, and of words that are a whole text."""
    lengths = np.diff(words.first)
    last = np.zeros(len(words.hashes), dtype=bool)
    last[words.first[1:][lengths > 0] - 1] = True
    return at[~last[at]], words.first[:-1][lengths == 1]


def _explode(carried, log_total: float) -> Callable:
    """N-grams to look up in the table, and a row for each text with the number of its words and the sum of its carried n-grams.

    ``unseen`` is what counts if the model lacks ``key``, as it does that of a
    text.  ``a`` and ``b`` are the words of the pair that are not carried.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, at in _grams(batches):
            owner, lengths, n = W.owners(words.first), np.diff(words.first), part.num_rows
            between, alone = _single(words, at)
            known, logs = _known(words.hashes, carried)
            pairs = _key(words.hashes[at - 1], words.hashes[at])
            found, pair_logs = _known(pairs, carried)
            sums = (np.bincount(owner[at], pair_logs, n) - np.bincount(owner[between], logs[between], n)
                    + np.bincount(owner[alone], logs[alone], n) - log_total * (lengths > 0))
            at, pairs = at[~found], pairs[~found]
            between, alone = between[~known[between]], alone[~known[alone]]
            singles = np.concatenate([between, alone])
            rest = len(singles) + n
            a, b = (pa.array(np.append(words.hashes[i].view(np.int64), np.zeros(rest, dtype=np.int64)), mask=np.append(known[i], np.ones(rest, dtype=bool)))
                    for i in (at - 1, at))
            backoff = math.log(BACKOFF) - log_total + logs[at - 1] + logs[at]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(np.concatenate([owner[at], owner[singles], np.arange(n)]))),
                _signed(np.concatenate([pairs, words.hashes[singles], W.mix(np.arange(1, n + 1, dtype=np.uint64))])),
                pa.array(np.repeat(np.array([1, -1, 1], dtype=np.int8), [len(at), len(between), len(alone) + n])),
                pa.array(np.concatenate([backoff, np.zeros(len(singles)), sums])), a, b,
                pa.array(np.append(np.zeros(len(at) + len(singles), dtype=np.int64), lengths)),
            ], ["doc_id", "key", "sign", "unseen", "a", "b", "n_words"])
    return explode


def train(docs: DataFrame) -> DataFrame:
    """The model as a table of n-gram hashes and counts."""
    ship_code(docs.sparkSession)
    return _written(docs.select("text").mapInArrow(_count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count")), "model")


def _carried(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and log counts of the most frequent n-grams; a lone 0 without value if there are none."""
    grams = (model.where(F.col("key") != ALL_WORDS)
             .select("key", "count", F.col("key").bitwiseAND(1).alias("pair"), F.floor(F.log2("count") * 8).alias("level")))
    size, least = Counter(), {}
    for pair, level, n in sorted(grams.groupBy("pair", "level").count().collect(), reverse=True):
        size[pair] += n
        if size[pair] <= CARRIED:
            least[pair] = level
    wanted = [(F.col("pair") == pair) & (F.col("level") >= level) for pair, level in least.items()]
    rows = grams.where(reduce(Column.__or__, wanted, F.lit(False))).select("key", "count").toArrow()
    if not rows.num_rows:
        return np.zeros(1, dtype=np.uint64), np.zeros(1)
    key, count = rows.column("key").to_numpy().view(np.uint64), rows.column("count").to_numpy()
    order = np.argsort(key)
    return key[order], np.log(count[order])


def _sums(docs: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, n_words and ``total``, the sum of the log scores of all words."""
    spark = docs.sparkSession
    total = model.where(F.col("key") == ALL_WORDS).first()
    log_total = math.log(max(total["count"], 1)) if total else 0.0
    carried = spark.sparkContext.broadcast(_carried(model))
    grams = docs.select("doc_id", "text").mapInArrow(_explode(carried, log_total), "doc_id long, key long, sign byte, unseen double, a long, b long, n_words long")
    lacking = F.col("count").isNull()
    # Only pairs that the model lacks and whose words are not carried keep a row of their own.
    met = _written(grams.join(model, "key", "left")
                   .groupBy("doc_id", F.when(lacking, F.col("a")).alias("a"), F.when(lacking, F.col("b")).alias("b"))
                   .agg(F.sum("n_words").alias("n_words"), F.count("*").alias("times"),
                        F.sum(F.when(lacking, F.col("unseen")).otherwise(F.col("sign") * F.log("count"))).alias("total")), "sums")
    rare = (met.select("doc_id", "times", F.explode(F.array_compact(F.array("a", "b"))).alias("key")).join(model, "key")
            .select("doc_id", F.lit(0).cast("long").alias("n_words"), (F.col("times") * F.log("count")).alias("total")))
    return _added(met.select("doc_id", "n_words", "total").union(rare))


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))


def _mean(sums: DataFrame) -> DataFrame:
    return sums.select("doc_id", "n_words", (F.col("total") / F.nullif(F.col("n_words"), F.lit(0))).alias("score"))


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, n_words and ``score``, the mean log score of a word; rows that share a doc_id are scored as one."""
    ship_code(docs.sparkSession)
    return _mean(_sums(docs, model))


def score_unseen(docs: DataFrame) -> DataFrame:
    """The scores of :func:`score`, each text under a model of the half of the corpus that it is not in."""
    ship_code(docs.sparkSession)
    halves = [docs.where(F.xxhash64("text").bitwiseAND(1) == half) for half in (0, 1)]
    sums = reduce(DataFrame.union, [_written(_sums(own, train(other)), "half") for own, other in (halves, halves[::-1])])
    return _mean(_added(sums))
