"""Exact order statistics and running totals without a global sort.

An unpartitioned window runs on one task, so these helpers split the
order into buckets first:

* :func:`running_totals` - cumulative sums in key order within groups.
  Cut points come from ``percentile_approx`` (a small, bounded state per
  group); bucket totals are prefix-summed in a tiny table joined back; a
  window partitioned by (group, bucket) finishes the job.  A hot group is
  spread over as many buckets as its size needs.
* :func:`exact_quantiles` - exact, interpolated quantiles from running
  totals over the counts of distinct values; :func:`grouped_quantiles` per group.
* :func:`lowest_k_threshold` - the (hash, key) cut that selects exactly k
  rows with the smallest hash per group, by refining a hash histogram.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.session import materialize

# Rows a single window partition may hold before we bucket further.
BUCKET_ROWS = 200_000
# Most cut points a running total uses (a broadcast array of doubles).
MAX_CUTS = 65_535


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   value_cols: list[str], bucket_rows: int | None = None) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum in ``order_col`` order) per group.

    ``order_col`` must be numeric and unique within each group (aggregate
    first).  Rows are cut into order-preserving buckets by global cut
    points (``percentile_approx``, at most ``MAX_CUTS`` of them, one small
    broadcast array) placed by binary search; bucket totals per group are
    prefix-summed in a small table and joined back; a window partitioned
    by (group, bucket) finishes.  No window ever holds more than about one
    bucket of rows, however large a single group is.
    """
    bucket_rows = bucket_rows or BUCKET_ROWS
    n = df.count()
    k = min(max(math.ceil(n / bucket_rows) - 1, 0), MAX_CUTS)
    if k == 0:
        w = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[F.sum(v).over(w).alias(f"cum_{v}") for v in value_cols])
    probs = [(i + 1) / (k + 1) for i in range(k)]
    cuts = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, max(10_000, 10 * (k + 1)))).collect()[0][0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts if c is not None}), float("inf")]
    tagged = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket", handleInvalid="keep").transform(
        df.withColumn("_order", F.col(order_col).cast("double")))
    totals = tagged.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    # one row per (group, bucket): a small table
    wb = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(wb), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = [F.col(f"t.`{c}`").eqNullSafe(F.col(f"o.`{c}`")) for c in [*group_cols, "_bucket"]]
    out = tagged.alias("t").join(offsets.alias("o"), same, "left").select("t.*", *[f"_o_{v}" for v in value_cols])
    return out.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"cum_{v}") for v in value_cols])


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles with linear interpolation between order statistics.

    Rank r = p*(n-1) (0-based).  The value at a rank is the least one whose
    cumulative count exceeds it, so a value may fill any share of the rows.
    """
    vals = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    counts = materialize(df.sparkSession, vals.groupBy("x").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    n = counts.agg(F.sum("n")).first()[0]
    if not n:
        return [None for _ in probs]
    ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    totals = running_totals(counts, [], "x", ["n"])
    found = dict(zip(ranks, totals.agg(*[F.min(F.when(F.col("cum_n") > r, F.col("x"))).alias(f"r{r}") for r in ranks]).first()))
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo_r, hi_r = math.floor(pos), math.ceil(pos)
        a, b = found[lo_r], found[hi_r]
        out.append(a + (b - a) * (pos - lo_r) if hi_r != lo_r else a)
    return out


def grouped_quantiles(df: DataFrame, group_cols: list[str], col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``col`` per group, one column per entry of ``probs``; see :func:`exact_quantiles`.

    Values are counted first and their running totals bucketed, so a group may
    hold any share of the rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*group_cols, F.col(col).alias("x")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(df.sparkSession, counts, "value_counts")
    size = counts.groupBy(*group_cols).agg(F.sum("n").alias("_size"))
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in group_cols]
    ranked = running_totals(counts, group_cols, "x", ["n"]).alias("t").join(size.alias("s"), same).select("t.*", "_size")
    found = []
    for name, p in probs.items():
        at = F.lit(p) * (F.col("_size") - 1)
        found += [F.min(F.when(F.col("cum_n") > F.floor(at), F.col("x"))).alias(f"_low_{name}"),
                  F.min(F.when(F.col("cum_n") > F.ceil(at), F.col("x"))).alias(f"_high_{name}"), F.first(at - F.floor(at)).alias(f"_part_{name}")]
    between = [(F.col(f"_low_{n}") + (F.col(f"_high_{n}") - F.col(f"_low_{n}")) * F.col(f"_part_{n}")).alias(n) for n in probs]
    return ranked.groupBy(*group_cols).agg(*found).select(*group_cols, *between)


def exact_ceil(share: float | str | Fraction, n: int) -> int:
    """ceil(share * n) in exact arithmetic (0.3 means 3/10, not its binary float)."""
    frac = share if isinstance(share, Fraction) else Fraction(str(share))
    return math.ceil(frac * n)


def lowest_k_threshold(df: DataFrame, group_cols: list[str], hash_col: str, key_col: str,
                       quotas: dict[tuple, int], bits: int = 52) -> dict[tuple, tuple[int, int] | None]:
    """Per group, the (hash, key) pair of the k-th smallest row by (hash, key).

    Rows with (hash, key) <= the returned pair form exactly the k lowest.
    Works by refining a histogram of the hash's top bits: each pass
    counts rows per bucket, keeps the bucket holding the k-th row and
    descends into it; once a bucket is small its rows are ordered exactly.
    Only histograms and one small bucket per group reach the driver.
    """
    result: dict[tuple, tuple[int, int] | None] = {}
    state = {g: (k, 0, 0) for g, k in quotas.items() if k > 0}  # group -> (k left, prefix, bits used)
    for g, k in quotas.items():
        if k <= 0:
            result[g] = None
    step = 16
    while state:
        groups_by_depth: dict[int, list[tuple]] = {}
        for g, (_, _, used) in state.items():
            groups_by_depth.setdefault(used, []).append(g)
        next_state = {}
        for used, groups in groups_by_depth.items():
            shift_prefix = bits - used
            cond = None
            for g in groups:
                _, prefix, _ = state[g]
                c = F.lit(True)
                for col, val in zip(group_cols, g):
                    c = c & (F.col(col) == F.lit(val))
                if used:
                    c = c & (F.shiftrightunsigned(F.col(hash_col), shift_prefix) == F.lit(prefix))
                cond = c if cond is None else (cond | c)
            sub = df.where(cond) if cond is not None else df
            take = min(step, bits - used)
            bucket = F.shiftrightunsigned(F.col(hash_col), bits - used - take).bitwiseAND(
                F.lit((1 << take) - 1))
            hist = (sub.groupBy(*group_cols, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
                    .collect())
            per_group: dict[tuple, list[tuple[int, int]]] = {}
            for row in hist:
                g = tuple(row[c] for c in group_cols)
                per_group.setdefault(g, []).append((row["_b"], row["_n"]))
            for g in groups:
                k_left, prefix, _ = state[g]
                acc = 0
                for b, cnt in sorted(per_group.get(g, [])):
                    if acc + cnt >= k_left:
                        new_prefix = (prefix << take) | b
                        new_used = used + take
                        if cnt <= BUCKET_ROWS or new_used >= bits:
                            c = F.shiftrightunsigned(F.col(hash_col), bits - new_used) == F.lit(new_prefix)
                            for col, val in zip(group_cols, g):
                                c = c & (F.col(col) == F.lit(val))
                            rows = (df.where(c).select(hash_col, key_col)
                                    .orderBy(hash_col, key_col).limit(k_left - acc).collect())
                            last = rows[-1]
                            result[g] = (last[hash_col], last[key_col])
                        else:
                            next_state[g] = (k_left - acc, new_prefix, new_used)
                        break
                    acc += cnt
                else:
                    result[g] = (2 ** bits, 2 ** 63 - 1)  # quota exceeds rows: take all
        state = next_state
    return result


def below_threshold(hash_col: str, key_col: str, cut: tuple[int, int] | None):
    """Predicate: (hash, key) <= cut (lexicographic)."""
    if cut is None:
        return F.lit(False)
    h, k = cut
    return (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(key_col) <= F.lit(k)))
