"""Evaluation metrics over scored rows.

Every metric works on any DataFrame with label, prediction and score
columns plus optional grouping columns (a model name, a day, a habitat),
so one implementation serves model selection, daily histories and
per-segment reports.  Classification metrics derive from one grouped
count of (label, prediction) pairs, which is tiny whatever the input
size; ranking metrics (ROC, AUC) use distributed running sums over the
distinct scores instead of a global sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporeline.functions.ordered import running_totals


def _div0(a: Column, b: Column) -> Column:
    """a / b with 0 for 0/0 (and any zero denominator)."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def njoin(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a NULL group such
    as a missing habitat is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how == "full":
        keyed = [F.coalesce(left[k], renamed[f"_r_{k}"]).alias(k) for k in keys]
    else:
        keyed = [left[k].alias(k) for k in keys] if how != "right" else [renamed[f"_r_{k}"].alias(k) for k in keys]
    rest = [F.col(c) for c in joined.columns if c not in keys and not (c.startswith("_r_") and c[3:] in keys)]
    return joined.select(*keyed, *rest)


def confusion_counts(df: DataFrame, groups: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(groups..., label, prediction, n) over rows with a prediction."""
    return (df.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
            .groupBy(*groups, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_stats(conf: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and class: tp, predicted, support, precision, recall, f1.

    Each confusion cell contributes to its true class (support, tp) and to
    its predicted class (predicted); one aggregation over the small
    confusion table gives all three, with no self-joins.
    """
    cells = conf.select(*groups, F.explode(F.array(
        F.struct(F.col("label").alias("k"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("k"), F.lit(0).cast("bigint").alias("support"),
                 F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp")))).alias("_c")).select(*groups, "_c.*")
    out = cells.groupBy(*groups, "k").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "predicted", "support")])
    p = _div0(F.col("tp"), F.col("predicted"))
    r = _div0(F.col("tp"), F.col("support"))
    return out.select(*groups, "k", "tp", "predicted", "support", p.alias("precision"), r.alias("recall"),
                      _div0(2 * p * r, p + r).alias("f1"))


def weighted_metrics(df: DataFrame, groups: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group."""
    stats = class_stats(confusion_counts(df, groups, label, prediction), groups)
    agg = stats.groupBy(*groups).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("correct"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    return agg.select(*groups, F.col("rows").cast("bigint").alias("rows"),
                      _div0(F.col("correct"), F.col("rows")).alias("accuracy"),
                      _div0(F.col("wp"), F.col("rows")).alias("precision_weighted"),
                      _div0(F.col("wr"), F.col("rows")).alias("recall_weighted"),
                      _div0(F.col("wf"), F.col("rows")).alias("f1_weighted"))


def binary_metrics(df: DataFrame, groups: list[str], label: str = "label", prediction: str = "prediction",
                   positive: int | None = None) -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class per group.

    The positive class is 1 when it appears in label or prediction, else
    the largest label present (or ``positive`` when given).  0/0 gives 0.
    """
    stats = class_stats(confusion_counts(df, groups, label, prediction), groups)
    g = Window.partitionBy(*[F.col(c) for c in groups])  # the few classes of one group
    has1 = F.max(F.when(F.col("k") == 1, 1)).over(g)
    max_label = F.max(F.when(F.col("support") > 0, F.col("k"))).over(g)
    pos = F.lit(positive) if positive is not None else F.when(has1 == 1, F.lit(1)).otherwise(max_label)
    ranked = stats.select("*", F.sum("support").over(g).alias("rows"), F.sum("tp").over(g).alias("correct"),
                          pos.alias("pos"))
    per_group = ranked.groupBy(*groups).agg(
        F.first("rows").alias("rows"), F.first("correct").alias("correct"),
        F.max(F.when(F.col("k") == F.col("pos"), F.struct("precision", "recall", "f1"))).alias("_m"))
    return per_group.select(
        *groups, F.col("rows").cast("bigint").alias("rows"), _div0(F.col("correct"), F.col("rows")).alias("accuracy"),
        *[F.coalesce(F.col(f"_m.{c}"), F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])


def classification_report(df: DataFrame, groups: list[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    stats = class_stats(confusion_counts(df, groups, label, prediction), groups)
    per_class = stats.select(*groups, F.col("k").cast("string").alias("row_label"), "precision", "recall", "f1",
                             F.col("support").cast("bigint").alias("support"))
    agg = stats.groupBy(*groups).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("correct"), F.count(F.lit(1)).alias("k"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _div0(F.col("correct"), F.col("rows"))
    rows = F.col("rows").cast("bigint")
    summary = agg.select(*groups, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row_label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), rows.alias("support")),
        F.struct(F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), rows.alias("support")),
        F.struct(F.lit("weighted avg").alias("row_label"), _div0(F.col("wp"), F.col("rows")).alias("precision"),
                 _div0(F.col("wr"), F.col("rows")).alias("recall"), _div0(F.col("wf"), F.col("rows")).alias("f1"),
                 rows.alias("support")))).alias("_s")).select(*groups, "_s.*")
    return per_class.unionByName(summary)


def confusion_matrix(df: DataFrame, groups: list[str], classes: list[int] = (0, 1),
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts for every (label, prediction) pair of ``classes``, zeros
    included, with row shares n / max(row total, 1)."""
    conf = confusion_counts(df, groups, label, prediction)
    present = conf.select(*groups).distinct()
    pairs = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction")) for a in classes for b in classes])
    grid = present.select(*groups, F.explode(pairs).alias("_p")).select(*groups, "_p.*")
    full = njoin(grid, conf, [*groups, "label", "prediction"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy(*groups, "label")  # four rows per group
    return full.select(*groups, F.col("label").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction"), F.col("n").cast("bigint").alias("n"),
                       (F.col("n") / F.greatest(F.sum("n").over(w), F.lit(1))).alias("row_share"))


def matthews_corr(df: DataFrame, groups: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Matthews correlation in double arithmetic (no integer overflow)."""
    stats = class_stats(confusion_counts(df, groups, label, prediction), groups)

    def d(c: str) -> Column:
        return F.col(c).cast("double")

    agg = stats.groupBy(*groups).agg(
        F.sum(d("support")).alias("s"), F.sum(d("tp")).alias("c"),
        F.sum(d("predicted") * d("support")).alias("pt"),
        F.sum(d("predicted") * d("predicted")).alias("pp"), F.sum(d("support") * d("support")).alias("tt"))
    num = F.col("c") * F.col("s") - F.col("pt")
    den = F.sqrt((F.col("s") * F.col("s") - F.col("pp")) * (F.col("s") * F.col("s") - F.col("tt")))
    return agg.select(*groups, F.when(den == 0, F.lit(0.0)).otherwise(num / den).alias("mcc"))


def score_counts(df: DataFrame, groups: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(groups..., score, pos, neg) per distinct score; rows without score skipped."""
    return (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*groups, F.col(score).alias("score"))
            .agg(F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
                 F.count(F.when(F.col(label) != 1, 1)).alias("neg")))


def roc_auc(df: DataFrame, groups: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group, ties counted half; NULL without both classes."""
    counts = score_counts(df, groups, label, score)
    cum = running_totals(counts, groups, "score", ["neg"])
    part = cum.groupBy(*groups).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg") / 2.0)).alias("_s"))
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_s") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return part.select(*groups, F.col("positives").cast("bigint").alias("positives"),
                       F.col("negatives").cast("bigint").alias("negatives"), auc.alias("auc"))


def roc_curve(df: DataFrame, groups: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the (+inf, 0, 0) start."""
    counts = score_counts(df, groups, label, score)
    cum = running_totals(counts, groups, "score", ["pos", "neg"])
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where(
        (F.col("P") > 0) & (F.col("N") > 0))
    pts = njoin(cum, totals, groups).select(
        *groups, F.col("score").cast("double").alias("threshold"),
        ((F.col("N") - F.col("cum_neg") + F.col("neg")) / F.col("N")).alias("fpr"),
        ((F.col("P") - F.col("cum_pos") + F.col("pos")) / F.col("P")).alias("tpr"))
    start = totals.select(*groups, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"),
                          F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


CALIBRATION_EDGES = [k * 0.1 for k in range(1, 10)]


def calibration_curve(df: DataFrame, groups: list[str], label: str = "label", score: str = "score",
                      edges: list[float] | None = None) -> DataFrame:
    """Per non-empty bin: rows, mean score, positive share; bins are
    right-closed (bin = number of inner edges strictly below the score);
    calibration_error = unweighted mean |share - mean score| over bins."""
    edges = CALIBRATION_EDGES if edges is None else edges
    arr = F.array(*[F.lit(e) for e in edges])
    scored = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    binned = scored.select(*groups, F.col(score).alias("_p"), F.col(label).alias("_y"),
                           F.size(F.filter(arr, lambda e: e < F.col(score))).alias("bin"))
    bins = binned.groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_p").alias("mean_score"),
        F.avg(F.when(F.col("_y") == 1, 1.0).otherwise(0.0)).alias("positive_share"))
    w = Window.partitionBy(*groups)  # at most len(edges)+1 rows per group
    return bins.select(*groups, F.col("bin").cast("int").alias("bin"), F.col("rows").cast("bigint").alias("rows"),
                       "mean_score", "positive_share",
                       F.avg(F.abs(F.col("positive_share") - F.col("mean_score"))).over(w).alias("calibration_error"))


def calibration_error(df: DataFrame, groups: list[str], label: str = "label", score: str = "score") -> DataFrame:
    return calibration_curve(df, groups, label, score).groupBy(*groups).agg(
        F.first("calibration_error").alias("calibration_error"))


def prediction_stats(df: DataFrame, groups: list[str], score: str = "p", high_conf: float = 0.8,
                     balance_target: float = 0.5) -> DataFrame:
    """Mean and population variance of p, confident share, positive rate."""
    p = F.col(score)
    low = float(Decimal(1) - Decimal(str(high_conf)))
    agg = df.where(p.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"), F.var_pop(p).alias("var_p"),
        F.avg(F.when((p > high_conf) | (p < low), 1.0).otherwise(0.0)).alias("high_conf_share"),
        F.avg(F.when(p > 0.5, 1.0).otherwise(0.0)).alias("positive_rate"))
    return agg.select(*groups, "n", "mean_p", "var_p", "high_conf_share", "positive_rate",
                      (F.col("positive_rate") * (1 - F.col("positive_rate"))).alias("positive_rate_var"),
                      F.abs(F.col("positive_rate") - balance_target).alias("balance_gap"))


def stability_checks(stats: DataFrame, calib: DataFrame, groups: list[str]) -> DataFrame:
    """Four stability checks, their passed share and readiness."""
    j = stats.join(calib, groups, "left")
    checks = {
        "balanced": F.col("balance_gap") < 0.30,
        "confident": F.col("high_conf_share") > 0.70,
        "stable_variance": F.col("var_p") < 0.30,
        "reasonable": (F.col("mean_p") > 0.30) & (F.col("mean_p") < 0.70),
    }
    score = sum((F.coalesce(c, F.lit(False)).cast("int") for c in checks.values()), F.lit(0)) / 4.0
    out = j.select(*groups, *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()],
                   score.alias("stability_score"), F.col("calibration_error"))
    return out.withColumn("ready", (F.col("stability_score") > 0.70)
                          & (F.col("calibration_error").isNull() | (F.col("calibration_error") < 0.10)))


def band(c: Column) -> Column:
    return (F.when(c.isNull(), "grey").when(c > 0.8, "green").when(c > 0.6, "yellow").otherwise("red"))
