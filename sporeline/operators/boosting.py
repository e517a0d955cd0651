"""Boosted trees for two classes, grown on compact codes of the training rows.

The steps are those of MLlib's ``GBTClassifier``, whose settings and model this
module uses: each tree fits the residuals of the log loss by variance, on its
own draw of rows, and each node on its own draw of features.  Two things make
large tables affordable.  Indicators that never occur together, such as those of
one text column, share a single code, so a row has a dozen codes instead of
hundreds of features.  And the rows stay in memory as a few large arrays, from
which each level of a tree takes one sum of histograms.

Residuals are rounded to whole multiples of a small unit.  Their sums are
therefore exact, and the model depends neither on the order of the rows nor on
the number of tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sporeline.session import materialize, ship_code, work_dir

#: Points that stand for the values of a feature in one task when thresholds are chosen.
POINTS = 1024
#: Rows handled at a time; with UNIT it keeps a count and a sum of residuals exact in one double.
BLOCK = 1 << 14
UNIT = 2.0 ** -20
_ONE = 2.0 ** 38
#: A task holds at most so many rows, about 40 bytes each.
MOST_ROWS = 4_000_000

#: A vector as it is stored: of kind 1 with all its values, of kind 0 with its size and those that are not zero.
VECTOR = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
NODES = ("treeID int, nodeData struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,gain:double,"
         "leftChild:int,rightChild:int,split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>")


class Splits(NamedTuple):
    """Every split that may be tried: rows go right if the code in ``column`` is in [low, high)."""

    feature: np.ndarray
    threshold: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Codes(NamedTuple):
    """How features become codes: one column for each feature with thresholds, and for each group of indicators."""

    ordered: list[tuple[int, np.ndarray]]
    groups: list[list[int]]

    def widths(self) -> list[int]:
        return [len(t) + 1 for _, t in self.ordered] + [len(g) + 1 for g in self.groups]

    def of(self, values: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(t, values[:, f]) for f, t in self.ordered]
        columns += [(values[:, g] != 0) @ np.arange(1, len(g) + 1) for g in self.groups]
        return np.stack(columns, axis=1).astype(np.uint8) if columns else np.zeros((len(values), 0), dtype=np.uint8)

    def splits(self) -> Splits:
        rows = [(f, t, c, i + 1, len(limits) + 1) for c, (f, limits) in enumerate(self.ordered) for i, t in enumerate(limits)]
        rows += [(f, 0.5, c, i + 1, i + 2) for c, group in enumerate(self.groups, len(self.ordered)) for i, f in enumerate(group)]
        return Splits(*(np.array(part, dtype=kind) for part, kind in zip(zip(*rows), (int, float, int, int, int)))) if rows else Splits(
            *[np.zeros(0, dtype=int)] * 5)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    """The features of each row, from arrays or from vectors, of which most hold only what is not zero."""
    column = batch.column("values")
    if not pa.types.is_struct(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    kind, size, places, values = column.flatten()
    full = kind.to_numpy() == 1
    held = values.value_lengths().to_numpy()
    found = np.zeros((len(held), int(max(held[full].max(initial=0), size.fill_null(0).to_numpy().max(initial=0)))))
    row, flat = np.repeat(np.arange(len(held)), held), values.flatten().to_numpy()
    whole = np.repeat(full, held)
    found[full] = flat[whole].reshape(-1, found.shape[1])
    found[row[~whole], places.flatten().to_numpy()] = flat[~whole]
    return found


def _points(values: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and their weights; of more than ``most``, those that end shares of equal weight."""
    values, at = np.unique(values, return_inverse=True)
    weights = np.bincount(at, weights, minlength=len(values))
    if len(values) <= most:
        return values, weights
    total = np.cumsum(weights)
    ends = np.unique(np.searchsorted(total, total[-1] * np.arange(1, most + 1) / most).clip(max=len(values) - 1))
    return values[ends], np.diff(total[ends], prepend=0)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature its values in this task, and the features that are not zero together with it."""
    points, together = {}, None
    for batch in batches:
        values = _values(batch)
        if not len(values):
            continue
        present = (values != 0).astype(np.float32)
        met = present.T @ present > 0
        together = met if together is None else together | met
        marks = ((values == 0) | (values == 1)).all(axis=0)
        ones = present.sum(axis=0)
        for f in range(values.shape[1]):
            new = (np.array([0.0, 1.0]), np.array([len(values) - ones[f], ones[f]])) if marks[f] else (values[:, f], np.ones(len(values)))
            old = points.get(f, (np.zeros(0), np.zeros(0)))
            points[f] = _points(np.append(old[0], new[0]), np.append(old[1], new[1]), POINTS)
    if points:
        yield pa.RecordBatch.from_arrays([pa.array(list(points)), pa.array([p[0] for p in points.values()]), pa.array([p[1] for p in points.values()]),
                                          pa.array(list(together))], ["feature", "points", "weights", "together"])


def choose_codes(rows: DataFrame, bins: int) -> tuple[Codes, int]:
    """Codes for the features in ``values``, with at most ``bins`` for one feature, and the number of features."""
    points, together = {}, {}
    found = rows.mapInArrow(_profile, "feature long, points array<double>, weights array<double>, together array<boolean>")
    for r in materialize(rows.sparkSession, found, "profile").toLocalIterator():  # an iterator over ``found`` would run one task at a time
        points.setdefault(r.feature, []).append((r.points, r.weights))
        together[r.feature] = np.array(r.together) | together.get(r.feature, False)
    ordered, groups = [], []
    for f in sorted(points):
        values, weights = _points(*(np.concatenate(part) for part in zip(*points[f])), most=len(points[f]) * POINTS)
        values, weights = values[(weights > 0) & ~np.isnan(values)], weights[(weights > 0) & ~np.isnan(values)]
        if set(values) == {0.0, 1.0}:
            group = next((g for g in groups if len(g) < 255 and not together[f][g].any()), None)
            groups.append([f]) if group is None else group.append(f)
        elif len(values) > 1:
            last = np.arange(len(values) - 1)
            if len(values) > bins:
                total = np.cumsum(weights)
                last = np.unique(np.searchsorted(total, total[-1] * np.arange(1, bins) / bins).clip(max=len(values) - 2))
            ordered.append((f, (values[last] + values[last + 1]) / 2))
    return Codes(ordered, groups), len(points)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _coded(codes: Codes, classes: list[int] | None) -> Callable:
    """Batches of rows as codes; with ``classes``, once for each, which has a code too, and labelled whether it is the row's own."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, label, key = codes.of(_values(batch)), batch.column("label").to_numpy(), batch.column("key").to_numpy().view(np.uint64)
            for i, k in enumerate(classes or [1]):
                row = np.column_stack([own, np.full(len(own), i + 1, dtype=np.uint8)]) if classes else own
                parts = [row.T.tobytes(), np.where(label == k, 1, -1).astype(np.int8).tobytes(), _mixed(key + np.uint64(i)).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([len(row)]), *[pa.array([part], pa.binary()) for part in parts]], ["n", "codes", "sign", "key"])
    return coded


def _features_per_node(strategy: str, n: int) -> int:
    named = {"auto": n / 3, "onethird": n / 3, "all": n, "sqrt": math.sqrt(n), "log2": math.log2(max(n, 2))}
    if strategy in named:
        return max(1, math.ceil(named[strategy]))
    return min(n, int(strategy)) if strategy.isdigit() else max(1, math.ceil(float(strategy) * n))


class Tree(NamedTuple):
    """Nodes numbered so that those below node n are 2n and 2n + 1; rows go right if the code in ``column`` is in [low, high)."""

    split: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def steps(self) -> np.ndarray:
        """For each node and code the node that a row goes to, as one array with 256 places a node."""
        node, code = np.arange(len(self.split))[:, None], np.arange(256)
        below = 2 * node + ((code >= self.low[:, None]) & (code < self.high[:, None]))
        return np.where(self.split[:, None].astype(bool), below, node).ravel()


class _Rows:
    """Rows of one task, with the score that the trees so far give them and their residual for the next one."""

    def __init__(self, blocks: list[Row], widths: list[int]):
        self.widths = widths
        self.codes = np.concatenate([np.frombuffer(b.codes, dtype=np.uint8).reshape(len(widths), b.n) for b in blocks], axis=1)
        self.sign = np.concatenate([np.frombuffer(b.sign, dtype=np.int8) for b in blocks])
        self.key = np.concatenate([np.frombuffer(b.key, dtype=np.uint64) for b in blocks])
        self.score, self.packed, self.squares = np.zeros(len(self.sign)), np.zeros(len(self.sign)), None

    def blocks(self) -> Iterator[slice]:
        return (slice(a, min(a + BLOCK, len(self.sign))) for a in range(0, len(self.sign), BLOCK))

    def draw(self, first: bool, seed: int, rate: float) -> _Rows:
        """Give the rows drawn for the next tree one count and their residual."""
        for b in self.blocks():
            rest = self.sign[b] if first else 4 * self.sign[b] / (1 + np.exp(2 * self.sign[b] * self.score[b]))
            self.packed[b] = _ONE + np.rint(rest / UNIT)
            if rate < 1:
                self.packed[b][_mixed(self.key[b] + np.uint64(seed)) >= np.uint64(rate * 2.0 ** 64)] = 0
        return self

    def nodes(self, tree: Tree, levels: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Blocks of rows, and the node that each row reaches."""
        codes, begin, steps = self.codes.ravel(), tree.column * len(self.sign), tree.steps()
        for b in self.blocks():
            node, at = np.ones(b.stop - b.start, dtype=np.int64), np.arange(b.start, b.stop)
            for _ in range(levels):
                node = steps.take((node << 8) + codes.take(begin.take(node) + at))
            yield b, node

    def add(self, tree: Tree, levels: int, value: np.ndarray) -> _Rows:
        """Add a tree's values to the scores, and keep the sums of squared residuals by node."""
        self.squares = np.zeros(len(value))
        for b, node in self.nodes(tree, levels):
            drawn = self.packed[b] > 0
            self.squares += np.bincount(node[drawn], ((self.packed[b][drawn] - _ONE) * UNIT) ** 2, minlength=len(value))
            self.score[b] += value[node]
        return self

    def histogram(self, tree: Tree, level: int, counted: np.ndarray) -> np.ndarray:
        """Counts and sums of residuals by code, for each of the nodes ``counted`` of one level."""
        place = np.full(len(tree.split), -1)
        place[counted] = np.arange(len(counted))
        total = np.zeros((2, len(counted), sum(self.widths)), dtype=np.int64)
        for b, node in self.nodes(tree, level):
            at, packed, codes = place.take(node), self.packed[b], [c[b] for c in self.codes]
            if level:
                rows = np.flatnonzero((at >= 0) & (packed > 0))
                at, packed, codes = at.take(rows), packed.take(rows), [c.take(rows) for c in codes]
            both = np.concatenate([np.bincount(at * w + c, packed, minlength=len(counted) * w).reshape(-1, w) for c, w in zip(codes, self.widths)], axis=1)
            count = np.rint(both / _ONE)
            total[0] += count.astype(np.int64)
            total[1] += (both - count * _ONE).astype(np.int64)
        return total


def _level(state: RDD, tree: Tree, level: int, above: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Histograms of all nodes of a level: of two siblings the smaller one is counted, the other is the rest of their parent's."""
    first = 1 << level
    parents = np.flatnonzero(tree.split[first // 2: first])
    right = 2 * (parents + first // 2) + 1
    counted = np.where(count[right] < count[right - 1], right, right - 1)
    found = sum(state.map(lambda r: r.histogram(tree, level, counted)).collect())
    total = np.zeros((2, first, above.shape[2]), dtype=np.int64)
    total[:, counted - first] = found
    total[:, (counted ^ 1) - first] = above[:, parents] - found
    return total


def _best(histogram: np.ndarray, splits: Splits, begin: np.ndarray, allowed: np.ndarray, fewest: int) -> tuple[np.ndarray, ...]:
    """For each node the best split, its gain, and count and sum on its right side."""
    before = np.concatenate([np.zeros((2, histogram.shape[1], 1)), np.cumsum(histogram, axis=2)], axis=2)
    n, s = (before[:, :, begin[1]] * [[1], [UNIT]])[:, :, None]
    at = begin[splits.column]
    right_n, right = before[:, :, at + splits.high] - before[:, :, at + splits.low]
    right = right * UNIT
    left_n, left = n - right_n, s - right
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (right ** 2 / right_n + left ** 2 / left_n - s ** 2 / n) / n
    gain[~allowed | (right_n < fewest) | (left_n < fewest)] = -1
    best = gain.argmax(axis=1)
    rows = np.arange(len(best))
    return best, gain[rows, best], right_n[rows, best], right[rows, best]


def _grow(rows: RDD, splits: Splits, begin: np.ndarray, n_features: int, booster: GBTClassifier) -> list[tuple]:
    """All nodes of all trees, as rows of NODES."""
    trees, depth, rate = booster.getMaxIter(), booster.getMaxDepth(), booster.getSubsamplingRate()
    per_node = _features_per_node(booster.getFeatureSubsetStrategy(), n_features)
    drawn, size, told = np.random.default_rng(booster.getSeed() % 2 ** 64), 2 << depth, []

    def kept(new: RDD) -> RDD:
        new.persist(StorageLevel.MEMORY_AND_DISK).localCheckpoint()
        return new
    seed = int(drawn.integers(2 ** 63))
    state, root = kept(rows.map(lambda r, seed=seed: r.draw(True, seed, rate))), Tree(*[np.zeros(size, dtype=np.int64)] * 4)
    histogram = sum(state.map(lambda r: r.histogram(root, 0, np.array([1]))).collect())
    for number in range(trees):
        tree = Tree(np.zeros(size, dtype=bool), *[np.zeros(size, dtype=np.int64) for _ in range(3)])
        chosen, gain, count, total = np.zeros(size, dtype=np.int64), np.full(size, -1.0), np.zeros(size), np.zeros(size)
        for level in range(depth):
            first = 1 << level
            if level == 0:
                count[1], total[1] = histogram[:, 0, : begin[1]].sum(axis=1) * [1, UNIT]
            else:
                histogram = _level(state, tree, level, histogram, count)
            tried = drawn.random((first, n_features)).argsort(axis=1).argsort(axis=1) < per_node
            here = slice(first, 2 * first)
            chosen[here], gain[here], right_n, right = _best(histogram, splits, begin, tried[:, splits.feature], booster.getMinInstancesPerNode())
            tree.split[here] = gain[here] > booster.getMinInfoGain()
            if not tree.split[here].any():
                break
            for part, known in zip(tree[1:], (splits.column, splits.low, splits.high)):
                part[here] = known[chosen[here]]
            at = np.flatnonzero(tree.split[here])
            node = at + first
            count[2 * node + 1], total[2 * node + 1] = right_n[at], right[at]
            count[2 * node], total[2 * node] = count[node] - right_n[at], total[node] - right[at]
        value = total / np.maximum(count, 1)
        step, seed = booster.getStepSize() if number else 1.0, int(drawn.integers(2 ** 63))
        after = kept(state.map(lambda r, tree=tree, step=step, value=value, seed=seed: r.add(tree, depth, step * value).draw(False, seed, rate)))
        squares, histogram = map(sum, zip(*after.map(lambda r: (r.squares, r.histogram(root, 0, np.array([1])))).collect()))
        state.unpersist()
        state = after
        for node in np.flatnonzero(tree.split)[::-1]:
            squares[node] = squares[2 * node] + squares[2 * node + 1]
        told += _told(number, tree, splits, chosen, gain, count, total, value, squares)
    state.unpersist()
    return told


def _told(number: int, tree: Tree, splits: Splits, chosen: np.ndarray, gain: np.ndarray, count: np.ndarray, total: np.ndarray,
          value: np.ndarray, squares: np.ndarray) -> Iterator[tuple]:
    """The nodes of one tree, numbered without gaps from the root down."""
    found = [1, *(2 * n + side for n in np.flatnonzero(tree.split).tolist() for side in (0, 1))]
    place = {node: i for i, node in enumerate(found)}
    for n in found:
        stats = [float(count[n]), float(total[n]), float(squares[n])]
        impurity = max(0.0, stats[2] / max(stats[0], 1.0) - float(value[n]) ** 2)
        below, split = (-1.0, -1, -1), (-1, [], -1)
        if tree.split[n]:
            below = float(gain[n]), place[2 * n], place[2 * n + 1]
            split = int(splits.feature[chosen[n]]), [float(splits.threshold[chosen[n]])], -1
        yield number, (place[n], float(value[n]), impurity, stats, int(count[n]), *below, split)


def _as_model(nodes: DataFrame, booster: GBTClassifier, n_features: int) -> GBTClassificationModel:
    """The trees in MLlib's stored form, loaded as its model."""
    spark = nodes.sparkSession
    base = work_dir(spark, "boosted_trees")

    def stored(estimator, name: str, kind: str, **more) -> str:
        estimator.save(f"{base}/{name}")
        told = json.loads(spark.read.text(f"{base}/{name}/metadata").first()[0])
        return json.dumps({**told, "class": f"org.apache.spark.ml.{kind}", **more})
    trees = booster.getMaxIter()
    whole = stored(booster, "settings", "classification.GBTClassificationModel", numFeatures=n_features, numTrees=trees)
    one = stored(DecisionTreeRegressor(maxDepth=booster.getMaxDepth()), "tree", "regression.DecisionTreeRegressionModel")
    nodes.write.parquet(f"{base}/model/data")
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{base}/model/metadata")
    weights = [(i, one, booster.getStepSize() if i else 1.0) for i in range(trees)]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{base}/model/treesMetadata")
    return GBTClassificationModel.load(f"{base}/model")


def _written(vec: DataFrame, booster: GBTClassifier) -> DataFrame:
    """Key, label and features of each row.  A row has few features that are not zero, and only those are written."""
    column = booster.getFeaturesCol()
    size = VectorSizeHint(inputCol=column, size=len(vec.first()[column]), handleInvalid="error")
    short = VectorAssembler(inputCols=[column], outputCol="_short", handleInvalid="keep").transform(size.transform(vec))
    rows = materialize(vec.sparkSession, short.select(
        F.xxhash64("id").alias("key"), F.col(booster.getLabelCol()).cast("double").alias("label"), F.col("_short").alias("values")), "training")
    return vec.sparkSession.read.schema(f"key long, label double, values {VECTOR}").parquet(rows.written_to)


def fit(vec: DataFrame, booster: GBTClassifier, classes: list[int] | None = None) -> GBTClassificationModel:
    """Fit ``booster`` on its features and label columns; ``id`` decides which rows a tree draws.

    With ``classes``, each row stands once for every class, which joins the
    features as indicators, and the model learns whether it is the row's own.
    """
    spark = vec.sparkSession
    ship_code(spark)
    rows = _written(vec, booster)
    codes, n_features = choose_codes(rows.select("values"), booster.getMaxBins())
    coded = rows.mapInArrow(_coded(codes, classes), "n long, codes binary, sign binary, key binary")
    if classes:
        codes = Codes(codes.ordered, [*codes.groups, list(range(n_features, n_features + len(classes)))])
        n_features += len(classes)
    slots = spark.sparkContext.defaultParallelism
    packed = materialize(spark, coded, "coded")
    parts = slots * max(1, -(-(packed.agg(F.sum("n")).first()[0] or 0) // (MOST_ROWS * slots)))
    widths = codes.widths()
    rows = packed.repartition(parts).rdd.mapPartitions(lambda blocks: (_Rows(held, widths) for held in [list(blocks)] if held))
    nodes = _grow(rows, codes.splits(), np.append(0, np.cumsum(widths)), n_features, booster)
    return _as_model(spark.createDataFrame(nodes, NODES), booster, n_features)
