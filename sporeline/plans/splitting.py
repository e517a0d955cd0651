"""Split jobs: exact seeded splits, stored split membership and its audit,
split export and the database-style ETL that stores a three-way split."""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.operators import clean as C
from sporeline.operators import evaluate as EV
from sporeline.operators import split as SP
from sporeline.operators import train as TR
from sporeline.plans import presets as P
from sporeline.plans import recipes as R
from sporeline.plans.prepare import recipe_scaled_frame, specimens
from sporeline.session import work_dir
from sporeline.sources.tables import read_table

LABEL = "class_encoded"

log = logging.getLogger(__name__)


def split_random(spark: SparkSession, root: str, test_share=0.3, seed: int = P.SEED) -> DataFrame:
    """Seeded train/test split of exact size."""
    return SP.split_random(specimens(spark, root).select("id"), test_share, seed)


def split_stratified(spark: SparkSession, root: str, test_share=0.2, seed: int = P.SEED) -> DataFrame:
    """Seeded stratified split with exact per-class quotas."""
    df = C.encode_target(specimens(spark, root)).select("id", LABEL)
    return SP.split_stratified(df, LABEL, test_share, seed)


def split_three_way(spark: SparkSession, root: str, test_share=0.2, val_share=0.1,
                    seed: int = P.SEED) -> DataFrame:
    """Train/test/validation split of exact sizes (70/20/10 by default); the
    sizes are logged and written beside it."""
    out, sizes = SP.split_three_way(specimens(spark, root).select("id"), test_share, val_share, seed)
    log.info("split sizes: %s", sizes)
    spark.createDataFrame(list(sizes.items()), "split string, rows long").write.parquet(work_dir(spark, "split_sizes") + "/sizes")
    return out


def write_membership(spark: SparkSession, assigned: DataFrame, experiment_id: str, target: str,
                     key: str = "id") -> None:
    """Store (feature_id, split) rows of one experiment, partitioned by
    experiment and split; a rewrite replaces that experiment only."""
    rows = assigned.select(F.col(key).alias("feature_id"), F.lit(experiment_id).alias("experiment_id"), "split",
                           F.current_timestamp().alias("created_at"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("experiment_id", "split").parquet(target))


def split_membership_write(spark: SparkSession, root: str, experiment_id: str = "exp_new_0001",
                           target: str | None = None) -> DataFrame:
    """Store the three-way split of the specimens as membership of an
    experiment, then read it back: rows and distinct ids per split."""
    target = target or work_dir(spark, "split_membership")
    assigned, _ = SP.split_three_way(specimens(spark, root).select("id"))
    write_membership(spark, assigned, experiment_id, target)
    stored = spark.read.parquet(target).where(F.col("experiment_id") == experiment_id)
    return stored.groupBy("experiment_id", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("feature_id").alias("distinct_ids"))


def load_split(spark: SparkSession, root: str, experiment_id: str | None = None,
               split: str | None = None) -> DataFrame:
    """Specimen rows of stored split membership (every pair when not given)."""
    members = read_table(spark, root, "split_members")
    out = SP.load_split(members, specimens(spark, root), experiment_id, split)
    return out.select("experiment_id", "split", "member_id", "id", "cap_diameter", "cap_shape", "class")


def split_membership_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: split sizes, repeated memberships, dangling and NULL
    ids, and specimens placed in more than one split."""
    m = read_table(spark, root, "split_members")
    ids = specimens(spark, root).select(F.col("id").alias("feature_id"))
    sizes = m.groupBy("experiment_id").agg(
        *[F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in ("train", "test", "validation")],
        F.count_distinct("feature_id").alias("distinct_ids"), F.count_if(F.col("feature_id").isNull()).alias("null_ids"))
    pairs = m.where(F.col("feature_id").isNotNull()).groupBy("experiment_id", "feature_id", "split").agg(
        F.count(F.lit(1)).alias("n"))
    repeated = pairs.groupBy("experiment_id").agg(F.sum(F.col("n") - 1).alias("repeated_rows"))
    per_id = pairs.groupBy("experiment_id", "feature_id").agg(F.count(F.lit(1)).alias("splits"))
    multi = per_id.groupBy("experiment_id").agg(F.count_if(F.col("splits") > 1).alias("multi_split_ids"))
    dangling = per_id.join(ids, "feature_id", "left_anti").groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("dangling_ids"))
    out = sizes.join(repeated, "experiment_id", "left").join(dangling, "experiment_id", "left") \
        .join(multi, "experiment_id", "left")
    return out.select("experiment_id", *[F.col(f"{s}_rows").cast("bigint") for s in ("train", "test", "validation")],
                      F.col("distinct_ids").cast("bigint"),
                      F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
                      F.coalesce("dangling_ids", F.lit(0)).cast("bigint").alias("dangling_ids"),
                      F.col("null_ids").cast("bigint"),
                      F.coalesce("multi_split_ids", F.lit(0)).cast("bigint").alias("multi_split_ids"))


def export_splits(spark: SparkSession, df: DataFrame, target: str, test_share=0.3,
                  seed: int = P.SEED) -> tuple[DataFrame, list[str]]:
    """Write X_train, X_test, y_train, y_test of the main recipe's rows.

    X is stored as (id, features array) with the ordered feature names in
    a sidecar, which keeps wide one-hot outputs (and names that differ only
    by case) intact; y is (id, class_encoded).  Returns the shapes.
    """
    prep = R.onehot_recipe().fit(df)
    prepared = TR.prepare(prep, df)
    fill_free = TR.assembler_for(prep, prepared.columns, ["id", LABEL])
    names = fill_free.feature_names()
    vec = fill_free.transform(prepared).select("id", vector_to_array("features").alias("features"), LABEL)
    split = SP.split_random(vec.select("id"), test_share, seed)
    data = vec.join(split, "id")
    for part in ("train", "test"):
        rows = data.where(F.col("split") == part)
        rows.select("id", "features").write.parquet(f"{target}/X_{part}")
        rows.select("id", LABEL).write.parquet(f"{target}/y_{part}")
    spark.createDataFrame([(json.dumps(names),)], "names string").coalesce(1).write \
        .text(f"{target}/feature_names")
    shapes = []
    for out in ("X_train", "X_test", "y_train", "y_test"):
        stored = spark.read.parquet(f"{target}/{out}")
        cols = len(names) if out.startswith("X") else 1
        shapes.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(out).alias("output"), "rows", F.lit(cols).cast("int").alias("columns")))
    res = shapes[0]
    for s in shapes[1:]:
        res = res.unionByName(s)
    return res, names


def split_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the four split outputs of the prepared specimens; their shapes."""
    target = target or work_dir(spark, "split_export")
    shapes, _ = export_splits(spark, specimens(spark, root), target)
    return shapes


def read_export(spark: SparkSession, target: str, part: str) -> DataFrame:
    """(id, features vector, class_encoded) of one exported part."""
    x = spark.read.parquet(f"{target}/X_{part}")
    y = spark.read.parquet(f"{target}/y_{part}")
    return x.join(y, "id").select("id", array_to_vector("features").alias("features"),
                                  F.col(LABEL).cast("double").alias(LABEL))


def scaled_etl_store_split(spark: SparkSession, root: str, experiment_id: str = "exp_scaled_0001",
                           data_version: str | None = None, seed: int = P.SEED,
                           target: str | None = None) -> DataFrame:
    """Scaled preparation stored as a new data version, a three-way split
    and its membership, with lineage rows for each step."""
    target = target or work_dir(spark, "scaled_etl")
    data_version = data_version or datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    raw = specimens(spark, root)
    model, scaled = recipe_scaled_frame(raw)
    model.write().overwrite().save(f"{target}/fitted")
    stored = scaled.drop("data_version").withColumn("data_version", F.lit(data_version))
    stored.write.mode("append").partitionBy("data_version").parquet(f"{target}/cleaned_features")
    cleaned = spark.read.parquet(f"{target}/cleaned_features").where(F.col("data_version") == data_version)
    assigned, sizes = SP.split_three_way(cleaned.select("id"), 0.2, 0.1, seed)
    write_membership(spark, assigned, experiment_id, f"{target}/split_members")
    n_in = raw.count()
    n_stored = cleaned.count()
    lineage = [(experiment_id, "transform", n_in, n_in), (experiment_id, "store_cleaned", n_in, n_stored),
               (experiment_id, "split", n_stored, sum(sizes.values()))]
    spark.createDataFrame(lineage, "experiment_id string, processing_step string, input_records long, "
                                   "output_records long").withColumn("run_id", F.lit(uuid.uuid4().hex)) \
        .withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(f"{target}/lineage")
    members = spark.read.parquet(f"{target}/split_members").where(F.col("experiment_id") == experiment_id)
    return members.select("experiment_id", "feature_id", "split")


def stored_split_train_and_select(spark: SparkSession, root: str) -> DataFrame:
    """For each stored experiment: forest and logistic models trained on its
    train split of the scaled specimens, evaluated on its test split; the
    more accurate is marked best (the forest wins ties).

    The scaled table is written once to the work folder and read back, so
    the six fits and evaluations share it instead of recomputing the
    preparation; each evaluation returns a single metrics row.
    """
    raw = specimens(spark, root)
    _, scaled = recipe_scaled_frame(raw)
    feature_cols = [c for c in scaled.columns if c not in ("id", "class", "data_version", "created_at")]
    base = work_dir(spark, "stored_split_train")
    vec_expr = array_to_vector(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feature_cols]))
    scaled.select("id", vec_expr.alias("features"), F.col("class").alias("label")).write.parquet(f"{base}/scaled")
    table = spark.read.parquet(f"{base}/scaled")
    members = read_table(spark, root, "split_members")
    exps = [r[0] for r in members.select("experiment_id").distinct().orderBy("experiment_id").collect()]
    rows = []
    for exp in exps:
        train = SP.load_split(members, table, exp, "train", require_rows=True)
        test = SP.load_split(members, table, exp, "test", require_rows=True)
        tr = train.select("features", F.col("label").cast("double").alias(LABEL))
        n_train = train.count()
        for pos, kind in enumerate(["random_forest", "logistic"]):
            settings = dict(P.FOREST_SETTINGS) if kind == "random_forest" else {
                **TR.logistic_settings(n_train), "family": "multinomial"}
            m = TR.classifier(kind, **settings).fit(tr)
            m.write().overwrite().save(f"{base}/models/{exp}/{kind}")
            scored = m.transform(test.select("features", "label")).select(
                "label", F.col("prediction").cast("int").alias("prediction"))
            wm = EV.weighted_metrics(scored.withColumn("_g", F.lit(1)), ["_g"]).collect()[0]
            rows.append((exp, kind, pos, wm["rows"], wm["accuracy"], wm["precision_weighted"],
                         wm["recall_weighted"], wm["f1_weighted"]))
    out = spark.createDataFrame(rows, "experiment_id string, model string, _pos int, test_rows long, accuracy double, "
                                      "precision_weighted double, recall_weighted double, f1_weighted double")
    out.drop("_pos").write.parquet(f"{base}/metrics")
    from pyspark.sql import Window
    w = Window.partitionBy("experiment_id").orderBy(F.desc("accuracy"), "_pos")  # two rows per experiment
    return out.withColumn("is_best", F.row_number().over(w) == 1).drop("_pos")
