"""Reproducible splits of exact size.

A row's position in the split order is its key hash (seed, 'split', key),
so membership depends only on the seed and the key: never on
partitioning, row order or reruns.  Sizes are exact (ceil of the share in
exact decimal arithmetic); the k rows with the smallest hash are found by
refining a hash histogram (see ``lowest_k_threshold``), so no global sort
or single-task window is needed.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.functions.keyhash import key_hash
from sporeline.functions.ordered import below_threshold, exact_ceil, lowest_k_threshold

SALT = "split"


def _frac(x) -> Fraction:
    return x if isinstance(x, Fraction) else Fraction(str(x))


def _hashed(df: DataFrame, key: str, seed: int) -> DataFrame:
    return df.withColumn("_h", key_hash(seed, SALT, F.col(key)))


def split_random(df: DataFrame, test_share=0.3, seed: int = 42, key: str = "id",
                 labels: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Add ``split``: exactly ceil(test_share*n) rows are 'test'."""
    h = _hashed(df, key, seed)
    n = df.count()
    cut = lowest_k_threshold(h, [], "_h", key, {(): exact_ceil(_frac(test_share), n)})[()]
    return h.withColumn("split", F.when(below_threshold("_h", key, cut), labels[1]).otherwise(labels[0])).drop("_h")


def split_folds(df: DataFrame, folds: int, seed: int = 42, key: str = "id") -> DataFrame:
    """Add ``fold``, 0 to ``folds`` - 1: sizes differ by one row at most and depend on seed and keys alone."""
    h = df.withColumn("_h", key_hash(seed, "fold", F.col(key)))
    n = df.count()
    cuts = [lowest_k_threshold(h, [], "_h", key, {(): n * i // folds})[()] for i in range(1, folds)]
    fold = F.lit(folds - 1)
    for i, cut in reversed(list(enumerate(cuts))):
        fold = F.when(below_threshold("_h", key, cut), i).otherwise(fold)
    return h.withColumn("fold", fold).drop("_h")


def stratified_quotas(counts: dict, n_test: int) -> dict:
    """floor(n_test*n_k/n) per class, remaining rows to the largest
    fractional parts (ties to the smaller class value)."""
    n = sum(counts.values())
    base = {k: (n_test * c) // n for k, c in counts.items()}
    rem = sorted(counts, key=lambda k: (-(Fraction(n_test * counts[k], n) - base[k]), k))
    left = n_test - sum(base.values())
    for k in rem[:left]:
        base[k] += 1
    return base


def split_stratified(df: DataFrame, label: str = "class_encoded", test_share=0.2, seed: int = 42,
                     key: str = "id") -> DataFrame:
    """Add ``split`` keeping each class's share, with exact per-class quotas.

    With fewer than two classes the split is unstratified.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    n_test = exact_ceil(_frac(test_share), n)
    if len(counts) < 2:
        return split_random(df, test_share, seed, key)
    quotas = stratified_quotas(counts, n_test)
    h = _hashed(df, key, seed)
    cuts = lowest_k_threshold(h, [label], "_h", key, {(k,): q for k, q in quotas.items()})
    cond = F.lit(False)
    for (k,), cut in cuts.items():
        match = F.col(label).isNull() if k is None else (F.col(label) == F.lit(k))
        cond = cond | (match & below_threshold("_h", key, cut))
    return h.withColumn("split", F.when(cond, "test").otherwise("train")).drop("_h")


def three_way_sizes(n: int, test_share=0.2, val_share=0.1) -> tuple[int, int, int]:
    """(train, test, validation) sizes in exact arithmetic."""
    t_share, v_share = _frac(test_share), _frac(val_share)
    held = math.ceil((t_share + v_share) * n)
    val = math.ceil(held * v_share / (t_share + v_share)) if (t_share + v_share) else 0
    return n - held, held - val, val


def split_three_way(df: DataFrame, test_share=0.2, val_share=0.1, seed: int = 42,
                    key: str = "id") -> tuple[DataFrame, dict]:
    """Add ``split`` in {train, test, validation}; also return the sizes.

    The held-out rows are the lowest hashes; the lowest of those are
    validation: two cuts on one hash order.
    """
    n = df.count()
    n_train, n_test, n_val = three_way_sizes(n, test_share, val_share)
    h = _hashed(df, key, seed)
    held_cut = lowest_k_threshold(h, [], "_h", key, {(): n_test + n_val})[()]
    val_cut = lowest_k_threshold(h, [], "_h", key, {(): n_val})[()]
    split = (F.when(below_threshold("_h", key, val_cut), "validation")
             .when(below_threshold("_h", key, held_cut), "test").otherwise("train"))
    return h.withColumn("split", split).drop("_h"), {"train": n_train, "test": n_test, "validation": n_val}


def load_split(members: DataFrame, features: DataFrame, experiment_id: str | None = None,
               split: str | None = None, require_rows: bool = False) -> DataFrame:
    """Feature rows of a stored split: membership inner-joined on feature_id = id.

    Repeated membership rows repeat the feature row (not a semi join);
    NULL or dangling feature ids give nothing.  ``require_rows`` raises on
    an empty result, as training does for train and test splits.
    """
    m = members
    if experiment_id is not None:
        m = m.where(F.col("experiment_id") == experiment_id)
    if split is not None:
        m = m.where(F.col("split") == split)
    m = m.select("experiment_id", "split", F.col("id").alias("member_id"), F.col("feature_id").alias("id"))
    out = m.join(features, "id", "inner")
    if require_rows and out.limit(1).count() == 0:
        raise ValueError(f"split {split!r} of experiment {experiment_id!r} is empty")
    return out
