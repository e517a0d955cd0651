"""Find passages of benchmark items in documents by winnowing.

Every run of ``WINDOW`` words is represented by the least hash of the k-grams
in it.  Neighbouring windows mostly share that k-gram, so a document keeps few
fingerprints, and yet any passage of ``WINDOW`` words that it shares with an
item has a fingerprint in common with it.  Hits are extended: each window
around a common fingerprint is compared as a whole, and matching windows that
overlap join into one span.  An item of fewer words than a window is looked up
as one short window.

NULL and empty texts have no words and never match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.llm import words as W
from sporeline.llm.tables import ship_code
from sporeline.session import materialize

WINDOW = 10
GRAM = 5
#: The index of one pass holds about so many windows; larger benchmarks take several passes.
INDEX_WINDOWS = 2_000_000

HITS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.LongType())),
    T.StructField("span_start", T.ArrayType(T.LongType())), T.StructField("span_words", T.ArrayType(T.LongType())),
])


def fingerprints(words: W.Words) -> np.ndarray:
    """For each window of ``WINDOW`` words the least hash of its k-grams."""
    grams, _ = W.ngrams(words, GRAM)
    width = WINDOW - GRAM + 1
    count = max(0, len(words.hashes) - WINDOW + 1)
    least = grams[:count].copy()
    for k in range(1, width):
        np.minimum(least, grams[k: k + count], out=least)
    return least


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in W.text_slices(batch):
            words = W.hash_words(data, offsets, W.ALPHANUMERIC)
            items = part.column("item_id").to_pandas().to_numpy()
            whole, inside = W.ngrams(words, WINDOW)
            owner = W.owners(words.first)
            at = np.flatnonzero(inside)
            found = [(items[owner[at]], whole[at], fingerprints(words)[at], np.full(len(at), WINDOW))]
            sizes = np.diff(words.first)
            for n in range(1, WINDOW):
                short = np.flatnonzero(sizes == n)
                if len(short):
                    own = W.ngrams(words, n)[0][words.first[short]]
                    found.append((items[short], own, own, np.full(len(short), n)))
            item, window, mark, size = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64(), from_pandas=True), pa.array(window.view(np.int64)),
                                              pa.array(mark.view(np.int64)), pa.array(size.astype(np.int32))],
                                             ["item_id", "window", "mark", "size"])


class _Index:
    """Windows of some benchmark items, sorted for look-up; those of items without an id count as hits but name no item."""

    def __init__(self, found: pd.DataFrame) -> None:
        found = found.sort_values(["size", "window", "item_id"])
        self.by_size = {}
        for size, rows in found.groupby("size"):
            windows, first = np.unique(rows["window"].to_numpy().astype(np.int64).view(np.uint64), return_index=True)
            order = np.argsort(rows["window"].to_numpy().astype(np.int64).view(np.uint64), kind="stable")
            items = rows["item_id"].fillna(0).to_numpy().astype(np.int64)[order]
            named = rows["item_id"].notna().to_numpy()[order]
            first = np.searchsorted(rows["window"].to_numpy().astype(np.int64).view(np.uint64)[order], windows)
            self.by_size[int(size)] = (windows, np.append(first, len(items)), items, named)
        whole = found.loc[found["size"] == WINDOW, "mark"].to_numpy().astype(np.int64).view(np.uint64)
        self.marks = np.unique(whole)

    def matches(self, words: W.Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Window size, positions of matching windows, and their rows in the index."""
        for size, (windows, *_) in self.by_size.items():
            grams, inside = W.ngrams(words, size)
            at = np.flatnonzero(inside)
            if size == WINDOW:
                least = fingerprints(words)
                changed = np.flatnonzero(np.append(True, least[1:] != least[:-1])[: len(least)])
                common = _found(self.marks, least[changed])[1]
                at = at[np.repeat(common, np.diff(np.append(changed, len(least))))[at]]
            row, hit = _found(windows, grams[at])
            yield size, at[hit], row[hit]


def _found(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(known, asked), max(0, len(known) - 1))
    return row, known[row] == asked if len(known) else np.zeros(len(asked), dtype=bool)


def _lists(values: np.ndarray, owner: np.ndarray, count: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), pa.array(values.astype(np.int64)))


def _scan(index, out: str, keep: list[str], earlier: bool) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in W.text_slices(batch):
                words = W.hash_words(data, offsets, W.ALPHANUMERIC)
                n, docs = len(words.hashes), len(offsets) - 1
                owner = W.owners(words.first)
                edges = np.zeros(n + 1, dtype=np.int64)
                pairs = [np.zeros((0, 2), dtype=np.int64)]
                for size, at, row in index.value.matches(words):
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    _, first, items, named = index.value.by_size[size]
                    times = first[row + 1] - first[row]
                    entry = np.repeat(first[row] - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
                    pairs.append(np.stack([np.repeat(owner[at], times), items[entry]], axis=1)[named[entry]])
                if earlier:
                    before = part.column(out)
                    old = {f.name: before.field(i) for i, f in enumerate(before.type)}
                    texts = np.repeat(np.arange(docs), old["span_start"].value_lengths().to_numpy())
                    start = words.first[texts] + old["span_start"].flatten().to_numpy()
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + old["span_words"].flatten().to_numpy(), -1)
                    pairs.append(np.stack([np.repeat(np.arange(docs), old["items"].value_lengths().to_numpy()),
                                           old["items"].flatten().to_numpy()], axis=1))
                hit = np.cumsum(edges)[:-1] > 0
                pairs = np.unique(np.concatenate(pairs), axis=0)
                # A span ends where hits end and where its text does.
                new_text = np.zeros(n + 1, dtype=bool)
                new_text[words.first] = True
                start = np.flatnonzero(hit & (~np.append(False, hit[:-1])[:n] | new_text[:-1]))
                end = np.flatnonzero(hit & (~np.append(hit[1:], False)[:n] | new_text[1:])) + 1
                total = np.append(0, np.cumsum(hit))[words.first]
                columns = [pa.array(np.diff(words.first).astype(np.int64)), pa.array(np.diff(total).astype(np.int64)),
                           _lists(pairs[:, 1], pairs[:, 0], docs), _lists(start - words.first[owner[start]], owner[start], docs),
                           _lists(end - start, owner[start], docs)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.StructArray.from_arrays(columns, HITS.names)], [*keep, out])
    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], out: str = "leaks") -> DataFrame:
    """Columns ``keep`` of ``docs`` and the struct ``out``: n_words, n_hit, items, and the spans hit.

    Texts are read once and not shuffled.  What is sent to every task is
    bounded: a benchmark of more than ``INDEX_WINDOWS`` windows is split by
    item, and each part adds its hits to those of the parts before.
    """
    spark = docs.sparkSession
    ship_code(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    windows = materialize(spark, items.mapInArrow(_item_windows, "item_id long, window long, mark long, size int"), "windows")
    parts = max(1, -(-windows.count() // INDEX_WINDOWS))
    columns = keep if "text" in keep else [*keep, "text"]
    found = docs.select(*columns)
    for i in range(parts):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == i)
        index = spark.sparkContext.broadcast(_Index(part.toPandas()))
        names = keep if i == parts - 1 else columns
        schema = T.StructType([*[docs.schema[c] for c in names], T.StructField(out, HITS)])
        found = found.mapInArrow(_scan(index, out, names, i > 0), schema)
    return found
