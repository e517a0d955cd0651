"""Cleaning, encoding and preparation jobs over the raw specimen table."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.functions.text import nan_to_null
from sporeline.operators import clean as C
from sporeline.operators import fitted as FT
from sporeline.operators import profile as PR
from sporeline.plans import presets as P
from sporeline.plans import recipes as R
from sporeline.session import work_dir
from sporeline.sources.tables import read_table

log = logging.getLogger(__name__)

SPECIMENS = "field_specimens"


def specimens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SPECIMENS)


def drop_columns(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Every specimen row without the sparse columns (or a caller's list)."""
    return C.drop_columns(specimens(spark, root), cols)


def resolve_target(spark: SparkSession, root: str) -> DataFrame:
    """Specimen ids with the label column found by name, renamed class_encoded."""
    return C.resolve_target(specimens(spark, root)).select("id", "class_encoded")


def encode_target(spark: SparkSession, root: str) -> DataFrame:
    """1 for poisonous spellings of the label, 0 for everything else."""
    return C.encode_target(specimens(spark, root)).select("id", "class", "class_encoded")


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    """Cap-to-stem ratio and stem volume proxy per specimen."""
    return C.derive_features(specimens(spark, root)).select("id", "cap_to_stem_ratio", "stem_volume_proxy")


def zscore_filter(spark: SparkSession, root: str, threshold: float = P.Z_THRESHOLD,
                  keep_undefined: bool = True) -> DataFrame:
    """Rows whose measurements all lie within ``threshold`` population deviations."""
    df = specimens(spark, root)
    model = FT.ZScoreFilter(P.MEASUREMENTS, threshold=threshold, keepUndefined=keep_undefined).fit(df)
    return model.transform(df).select("id", *[nan_to_null(F.col(c)).alias(c) for c in P.MEASUREMENTS])


def encode_flag(spark: SparkSession, root: str) -> DataFrame:
    """Bruise and ring flags as 0/1, unreadable values filled with the mode."""
    df = specimens(spark, root)
    return FT.FlagEncoder(P.FLAGS).fit(df).transform(df).select(
        "id", "does_bruise_or_bleed_encoded", "has_ring_encoded")


def impute_sample(spark: SparkSession, root: str, seed: int = P.SEED) -> DataFrame:
    """Missing cap surface, gill attachment and ring type filled by seeded draws."""
    df = specimens(spark, root)
    return FT.SampleImputer(P.SAMPLE_IMPUTED, seed=seed).fit(df).transform(df).select("id", *P.SAMPLE_IMPUTED)


MODE_COLUMNS = ["cap_shape", "cap_surface", "gill_spacing", "stem_root", "veil_type", "does_bruise_or_bleed", "habitat"]


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """NULL text cells filled with the column's mode, for every text column
    except the label and the data version."""
    df = specimens(spark, root)
    text = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in ("class", "data_version")]
    out = FT.ModeImputer(text).fit(df).transform(df)
    return out.select("id", *[c for c in MODE_COLUMNS if c in text])


def _fill(spark, root, estimator) -> DataFrame:
    df = specimens(spark, root)
    return estimator.fit(df).transform(df).select("id", *P.MEASUREMENTS)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing measurements filled with the exact interpolated median."""
    return _fill(spark, root, FT.MedianImputer(P.MEASUREMENTS, exact=True))


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Missing measurements filled with an approximate median (one pass)."""
    return _fill(spark, root, FT.MedianImputer(P.MEASUREMENTS, exact=False, accuracy=10_000))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Missing measurements filled with the column mean."""
    return _fill(spark, root, FT.MeanImputer(P.MEASUREMENTS))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Measurements centred and scaled by population deviation; the fitted
    mean and deviation are saved with the model."""
    df = specimens(spark, root)
    model = FT.StandardScaler(P.MEASUREMENTS).fit(df)
    model.write().overwrite().save(work_dir(spark, "standard_scale") + "/scaler")
    return model.transform(df).select("id", *P.MEASUREMENTS)


def collapse_rare(spark: SparkSession, root: str, min_count: int = P.RARE_THRESHOLD) -> DataFrame:
    """Rare category values replaced by 'Other'; the collapsed values are
    written as a report next to the fitted state."""
    df = specimens(spark, root)
    model = FT.RareCollapser(P.RARE_COLLAPSED, minCount=min_count).fit(df)
    out_dir = work_dir(spark, "collapse_rare")
    FT.collapsed_values(df, P.RARE_COLLAPSED, min_count).write.parquet(out_dir + "/collapsed")
    return model.transform(df).select("id", *P.RARE_COLLAPSED)


ONE_HOT_COLUMNS = ["cap_shape", "habitat", "season"]


def one_hot_long(model: FT.OneHotModel, df: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """Long view of one-hot output: (key, column_name, hot indicator name or NULL)."""
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), model.hot_name_expr(c).alias("hot")) for c in cols])).alias("_h")
    ).select(key, "_h.column_name", "_h.hot")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of cap_shape, habitat and season, first level dropped,
    shown as the indicator that is 1 per row and column."""
    df = specimens(spark, root)
    model = FT.OneHot(ONE_HOT_COLUMNS).fit(df)
    return one_hot_long(model, df, ONE_HOT_COLUMNS)


LABEL_COLUMNS = ["class", "cap_shape", "habitat", "has_ring"]


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sorted text codes of class, cap_shape, habitat and has_ring; the
    mapping is saved per column."""
    df = specimens(spark, root)
    model = FT.LabelIndexer(LABEL_COLUMNS).fit(df)
    model.write().overwrite().save(work_dir(spark, "label_encode") + "/mapping")
    state = model.getState()
    return df.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c).cast("string"), F.lit(FT.NULL_TEXT)).alias("value"),
                 model.code_expr(c, state[c]).alias("code")) for c in LABEL_COLUMNS])).alias("_e")
    ).select("id", "_e.column_name", "_e.value", "_e.code")


APPLY_COLUMNS = ["cap_shape", "cap_color", "habitat", "ring_type"]


def apply_label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Codes fitted on the specimens applied to every logged request;
    an unseen value gets 0 on its own row only."""
    model = FT.LabelIndexer(APPLY_COLUMNS).fit(specimens(spark, root))
    logs = read_table(spark, root, "prediction_log")
    return model.transform(logs).select("id", *APPLY_COLUMNS)


# ------------------------------------------------------------------ recipes

def fit_onehot(df: DataFrame, **kwargs) -> PipelineModel:
    return R.onehot_recipe(**kwargs).fit(df)


def recipe_onehot(spark: SparkSession, root: str) -> DataFrame:
    """The main preparation of the specimen table; the fitted state and the
    ordered feature list are saved for scoring."""
    df = specimens(spark, root)
    model = fit_onehot(df)
    out = model.transform(df)
    target = work_dir(spark, "recipe_onehot")
    model.write().overwrite().save(target + "/pipeline")
    features = R.feature_list(model, C.select_features(out), [])
    spark.createDataFrame([(json.dumps(list(features)),)], "features string").coalesce(1) \
        .write.text(target + "/feature_list")
    return out


def widen_integers(spark: SparkSession, root: str) -> DataFrame:
    """The main preparation with its integer features as doubles; key and label keep their types."""
    df = specimens(spark, root)
    out = fit_onehot(df).transform(df)
    return C.widen_integers(out, C.select_features(out))


def recipe_scaled_frame(df: DataFrame) -> tuple[PipelineModel, DataFrame]:
    model = R.scaled_recipe(df).fit(df)
    return model, model.transform(df)


def recipe_scaled(spark: SparkSession, root: str) -> DataFrame:
    """The database ETL preparation; fitted codes and scaler are saved and
    remaining NULL or infinite values are reported as a warning."""
    df = specimens(spark, root)
    model, out = recipe_scaled_frame(df)
    model.write().overwrite().save(work_dir(spark, "recipe_scaled") + "/pipeline")
    bad = [r.asDict() for r in PR.nonfinite_counts(out, exclude=["id"]).where("warn").collect()]
    if bad:
        log.warning("columns with missing or infinite values after the preparation: %s", bad)
    return out.drop("data_version", "created_at")


def nonfinite_check(spark: SparkSession, root: str) -> DataFrame:
    """Infinite and missing cells per numeric column after the scaled recipe."""
    _, out = recipe_scaled_frame(specimens(spark, root))
    return PR.nonfinite_counts(out, exclude=["id"])


def recipe_exploratory_frame(df: DataFrame, seed: int = P.SEED) -> DataFrame:
    """The notebook preparation (see :func:`recipe_exploratory`)."""
    from sporeline.functions.text import header_style_b
    renamed = df.toDF(*[header_style_b(c) for c in df.columns])
    PR.require_quality(renamed, P.MIN_ROWS, P.MIN_COLS, None)
    x = C.drop_columns(renamed)
    x = FT.SampleImputer(P.SAMPLE_IMPUTED, seed=seed, nullOnly=True).fit(x).transform(x)
    codes = FT.LabelIndexer(["class", *P.FLAGS], outputSuffix="_encoded").fit(x)
    x = codes.transform(x)
    x = FT.RareCollapser(P.RARE_COLLAPSED, minCount=P.RARE_THRESHOLD).fit(x).transform(x)
    PR.require_quality(x, P.MIN_ROWS, P.MIN_COLS, None)
    x = FT.ZScoreFilter(P.MEASUREMENTS, threshold=P.Z_THRESHOLD, keepUndefined=True).fit(x).transform(x)
    return C.nan_to_null_columns(x, P.MEASUREMENTS)


def recipe_exploratory(spark: SparkSession, root: str) -> DataFrame:
    """Quality gate, sparse-column drop, sample imputation, sorted codes for
    label and flags, rare collapse, outlier filter keeping undefined values."""
    return recipe_exploratory_frame(specimens(spark, root))


def recipe_baseline_frame(df: DataFrame, numerics_only: bool = False) -> tuple[PipelineModel | None, DataFrame]:
    kept = df.where(F.col("class").isNotNull())
    if numerics_only:
        out = C.encode_target(kept).select("id", *[nan_to_null(F.col(c)).alias(c) for c in P.MEASUREMENTS],
                                           F.col("class_encoded").alias("label"))
        return None, out
    model = R.baseline_recipe(kept).fit(kept)
    out = model.transform(kept).withColumnRenamed("class_code", "label")
    return model, out


def recipe_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Start-up preparation: label code, mean-filled measurements and the
    one-hot text columns (shown in long form as the hot indicator)."""
    df = specimens(spark, root)
    kept = df.where(F.col("class").isNotNull())
    model = R.baseline_recipe(kept).fit(kept)
    label_model, fill_model, hot_model = model.stages
    filled = fill_model.transform(label_model.transform(kept)).withColumnRenamed("class_code", "label")
    hot = [F.struct(F.lit(c).alias("column_name"), hot_model.hot_name_expr(c).alias("hot"))
           for c in P.BASELINE_ONE_HOT]
    return filled.select("id", "label", *P.MEASUREMENTS, F.array(*hot).alias("one_hot"))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Prepared measurements and labels combined by id, keeping ids from
    either side (filtered-out rows appear with NULL features)."""
    df = specimens(spark, root)
    features = fit_onehot(df).transform(df).select("id", *P.MEASUREMENTS)
    labels = C.encode_target(df).select("id", "class_encoded")
    return features.join(labels, "id", "full")


def sanity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows, feature count and NULL percentage of the prepared table; a
    failed check only warns."""
    df = specimens(spark, root)
    out = fit_onehot(df).transform(df)
    return PR.sanity_checks(out, C.select_features(out, exclude=["id"]))


DECIMAL_SCHEMA = T.DecimalType(10, 6)
TEXT_COLUMNS = ["cap_shape", "cap_surface", "cap_color", "does_bruise_or_bleed", "gill_attachment",
                "gill_spacing", "gill_color", "stem_root", "stem_surface", "stem_color", "veil_type",
                "veil_color", "has_ring", "ring_type", "spore_print_color", "habitat", "season"]


def conform_frame(df: DataFrame, run_version: str) -> DataFrame:
    """Rows in the fixed cleaned-features schema."""
    cols = set(df.columns)

    def measure(c):
        if c not in cols:
            return F.lit(None).cast(DECIMAL_SCHEMA).alias(c)
        x = F.col(c).cast("double")
        bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return F.when(bad, F.lit(None)).otherwise(F.round(x, 6).try_cast(DECIMAL_SCHEMA)).cast(
            DECIMAL_SCHEMA).alias(c)

    def text(c, width):
        if c not in cols:
            return F.lit(None).cast("string").alias(c)
        return F.when(F.length(F.col(c)) > width, F.lit(None)).otherwise(F.col(c)).alias(c)

    version = F.coalesce(F.col("data_version"), F.lit(run_version)) if "data_version" in cols else F.lit(run_version)
    created = F.col("created_at") if "created_at" in cols else F.current_timestamp()
    return df.select(
        F.col("id"), *[measure(c) for c in P.MEASUREMENTS], *[text(c, 50) for c in TEXT_COLUMNS],
        text("class", 10), version.alias("data_version"), created.alias("created_at"))


def conform_to_schema(spark: SparkSession, root: str, run_version: str = "run_0001") -> DataFrame:
    """Specimen rows in the fixed cleaned-features schema."""
    return conform_frame(specimens(spark, root), run_version)


# feature list of the main recipe for request alignment
def onehot_feature_list(model: PipelineModel, df: DataFrame) -> list[str]:
    return C.select_features(model.transform(df.limit(0)), exclude=["id"])


def lineage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out of each step of the main recipe, appended to a
    lineage table with a run id and time.

    Only the outlier filter changes the row count, so one pass counts the
    input rows and the rows that pass the fitted filter together.
    """
    import uuid
    df = specimens(spark, root)
    model = fit_onehot(df)
    zfilter = next(s for s in model.stages if isinstance(s, FT.ZScoreFilterModel))
    before = PipelineModelPrefix(model, zfilter).transform(df)
    counts = before.agg(F.count(F.lit(1)).alias("n_in"),
                        F.count(F.when(zfilter.predicate(), 1)).alias("n_out")).collect()[0]
    steps = ["drop_columns", "encode_target_flags", "impute_sample", "collapse_rare", "zscore_filter", "one_hot"]
    n_in, n_out = counts["n_in"], counts["n_out"]
    rows = [(i + 1, step, n_out if i > 4 else n_in, n_out if i >= 4 else n_in) for i, step in enumerate(steps)]
    out = spark.createDataFrame(rows, "step_order int, processing_step string, input_records long, "
                                      "output_records long")
    out.withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("created_at", F.current_timestamp()) \
        .write.mode("append").parquet(work_dir(spark, "lineage", fresh=False) + "/lineage_counts")
    return out


class PipelineModelPrefix:
    """The stages of a fitted pipeline that come before ``stop``."""

    def __init__(self, model: PipelineModel, stop):
        self.stages = []
        for s in model.stages:
            if s is stop:
                break
            self.stages.append(s)

    def transform(self, df: DataFrame) -> DataFrame:
        for s in self.stages:
            df = s.transform(df)
        return df
