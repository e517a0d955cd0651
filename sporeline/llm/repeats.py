"""Runs: stretches of a text in which the same words come again and again.

A run is a stretch of words with smallest period q, so that words q apart are
the same, which is at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words
long and which no neighbouring word extends.

They are found in the suffix array of the words of many texts at once; words of
different texts differ.  Two suffixes q words apart that agree in exactly q
words are a square at the end of a run.  Both lie in the interval of the array
whose suffixes have q words in common, in different children of it.  So for
each interval the suffixes of all children but the largest look q words ahead
and back, and the inverse array tells whether that suffix is in the interval
too.  A square is then rotated to the left as far as the period holds.

The array comes from prefix doubling.  The names that it gives to stretches of
2^k words are kept: equal names mean equal stretches, which answers how far two
suffixes agree, forwards and backwards, without reading words again.

NULL and empty texts have no words and no runs.  A text is always worked on
whole, in memory proportional to its words times the logarithm of its longest
repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sporeline.llm import words as W
from sporeline.llm.tables import ship_code

LEAST_PERIODS, LEAST_WORDS = 4, 6

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def _starts_of_equal(values: np.ndarray) -> np.ndarray:
    """For each entry of a sorted array, where the entries equal to it begin."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def name_stretches(words: np.ndarray) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4 ... words from each position on, up to a length at which all differ.

    Names are in the order of the stretches and count the smaller ones, so the
    last array is the inverse suffix array.  The end of the words is -1.
    """
    n = len(words)
    order = np.argsort(words)
    names = np.full(n + 1, -1, dtype=np.int64)
    names[order] = _starts_of_equal(words[order])
    levels, length = [names], 1
    while True:
        size = np.bincount(names[:-1], minlength=n)
        open_ = np.flatnonzero(size[names[:-1]] > 1)
        if not len(open_):
            return levels
        key = names[open_] * (n + 1) + names[open_ + length] + 1
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        names = names.copy()
        old = names[open_]
        names[open_] = old + _starts_of_equal(key) - _starts_of_equal(old)
        levels.append(names)
        length *= 2


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are the same."""
    begin = a
    for k in range(len(levels) - 2, -1, -1):
        step = (levels[k][a] == levels[k][b]) * (1 << k)
        a, b = a + step, b + step
    return a - begin


def _children(common: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Children of the intervals: rows of first, end, the interval's first and end, and the words in common.

    ``common[r]`` is how many words entries r - 1 and r of the suffix array
    share; only the entries ``at`` are looked at, which must hold every
    interval wanted as a whole, the entry before and after it included.
    """
    places, depths = at.tolist(), common[at].tolist()
    low, before, end = [0] * len(places), [-1] * len(places), [0] * len(places)
    stack: list[int] = []
    for i, depth in enumerate(depths):
        while stack and depths[stack[-1]] > depth:
            end[stack.pop()] = places[i]
        if stack:
            last = stack[-1]
            before[i] = last
            low[i] = low[last] if depths[last] == depth else places[last]
        stack.append(i)
    depth, low, before, end = (np.array(v, dtype=np.int64) for v in (depths, low, before, end))
    inner = np.flatnonzero(depth > 0)
    left = np.stack([at[before[inner]], at[inner], low[inner], end[inner], depth[inner]], axis=1)
    same = inner[depth[before[inner]] == depth[inner]]
    last = np.setdiff1d(inner, before[same])
    right = np.stack([at[last], end[last], low[last], end[last], depth[last]], axis=1)
    return np.concatenate([left, right])


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares that end where their period does, if enough suffixes share the period."""
    rank = levels[-1]
    n = len(rank) - 1
    array = np.empty(n, dtype=np.int64)
    array[rank[:-1]] = np.arange(n)
    common = np.zeros(n + 1, dtype=np.int64)
    common[1:n] = _agreement(levels, array[:-1], array[1:])
    # The first suffix of a run agrees with the next period in all but one period of the run; only first words with such a suffix matter.
    group = np.cumsum(common == 0)
    deep = np.zeros(group[-1] + 1, dtype=bool)
    deep[group[common >= LEAST_WORDS - 1]] = True
    at = np.flatnonzero(deep[group] | np.append(False, deep[group[:-1]]))
    if not len(at):
        return at, at
    first, end, low, high, depth = _children(common, at).T
    enough = high - low >= LEAST_PERIODS
    first, end, low, high, depth = (v[enough] for v in (first, end, low, high, depth))
    order = np.lexsort((end - first, high, low))
    largest = np.append((low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1]), True)[: len(order)]
    small = order[~largest]
    size = (end - first)[small]
    child = np.repeat(small, size)
    entry = np.repeat(first[small] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum()) if len(small) else small
    suffix, period = array[entry], depth[child]
    found = []
    for other in (suffix + period, suffix - period):
        inside = (other >= 0) & (other < n)
        place = np.where(inside, rank[np.clip(other, 0, n - 1)], -1)
        met = (place >= low[child]) & (place < high[child]) & ((place < first[child]) | (place >= end[child]))
        found.append((np.minimum(suffix, other)[met], period[met]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_periods(words: np.ndarray) -> np.ndarray:
    """All runs in a row of words: start, length and period, by start and then period."""
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    levels = name_stretches(words)
    start, period = _squares(levels)
    end = start + 2 * period
    least = np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    keep = end >= least
    start, period, end, least = start[keep], period[keep], end[keep], least[keep]
    # Rotate to the left by ever smaller powers of two.
    for k in range(len(levels) - 1, -1, -1):
        earlier = np.maximum(start - (1 << k), 0)
        same = (start >= 1 << k) & (levels[k][earlier] == levels[k][earlier + period])
        start = np.where(same, earlier, start)
    keep = end - start >= least
    runs = np.stack([start, end - start, period], axis=1)[keep]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # A multiple of a period holds over the same stretch.
    own = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    return runs[own]


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The given words of each text with a space between."""
    size = end - start + 1
    size[np.append(owner[1:] != owner[:-1], True)[: len(owner)]] -= 1
    total = np.append(0, np.cumsum(size))
    at = np.repeat(start - total[:-1], size) + np.arange(total[-1])
    body = data[np.minimum(at, max(0, len(data) - 1))] if len(data) else data
    body[total[1:][size > end - start] - 1] = ord(" ")
    cuts = total[np.searchsorted(owner, np.arange(texts + 1))]
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(body)]).cast(pa.string())


def _scan(keep: list[str], out: str) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in W.text_slices(batch):
                start, end = W.find_words(data, offsets, W.NON_SPACE)
                hashes, first = W.hash_words(data, offsets, W.NON_SPACE, lower=False)
                owner, texts = W.owners(first), len(offsets) - 1
                runs = find_periods(W.mix(hashes + W.mix(owner.astype(np.uint64) + np.uint64(1))))
                edges = np.zeros(len(start) + 1, dtype=np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges)[:-1] == 0
                text = owner[runs[:, 0]]
                values = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], RUN.names)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)), values)
                found = pa.StructArray.from_arrays([pa.array(np.diff(first).astype(np.int64)), lists, _joined(data, start[kept], end[kept], owner[kept], texts)], FOUND.names)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], found], [*keep, out])
    return scan


def find_runs(docs: DataFrame, keep: list[str], out: str = "repeats") -> DataFrame:
    """Columns ``keep`` of ``docs`` and the struct ``out``: n_words, the runs, and the collapsed text.

    ``runs`` has start (word number), length and period, by start and period.
    ``collapsed`` has the words of the text, one space between them, without
    those that a run contains after its first period.  Texts are read once and
    not shuffled.  ``out`` must not be one of the columns kept.
    """
    ship_code(docs.sparkSession)
    columns = keep if "text" in keep else [*keep, "text"]
    schema = T.StructType([*[docs.schema[c] for c in keep], T.StructField(out, FOUND)])
    return docs.select(*columns).mapInArrow(_scan(keep, out), schema)
