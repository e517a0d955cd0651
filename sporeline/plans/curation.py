"""Jobs that keep the stored specimens clean: validation, repeated loads, leaking splits and unusual loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporeline.functions.keyhash import content_key
from sporeline.functions.text import nan_to_null
from sporeline.operators.profile import utc_day
from sporeline.plans import presets as P
from sporeline.plans.prepare import specimens
from sporeline.session import work_dir
from sporeline.sources.tables import read_table
from sporeline.sources.uploads import SPECIMEN_COLUMNS, SPECIMEN_TEXT

LETTER_CODES = [c for c in SPECIMEN_TEXT if c not in ("class", *P.FLAGS)]


# ------------------------------------------------------------------ validation

def specimen_rules() -> dict[str, Column]:
    """What each column of a stored specimen must satisfy, on the text as it is."""
    may_lack = lambda c, rule: F.col(c).isNull() | rule
    rules = {"class": F.coalesce(F.col("class").isin("p", "e"), F.lit(False))}
    rules |= {c: may_lack(c, F.col(c).isin("t", "f")) for c in P.FLAGS}
    # \A and \z take in the whole text, line ends too.
    rules |= {c: may_lack(c, F.col(c).rlike(r"\A[a-z]\z")) for c in LETTER_CODES}
    rules |= {c: may_lack(c, ~F.isnan(c) & (F.col(c) >= 0) & (F.col(c) < float("inf"))) for c in P.MEASUREMENTS}
    return rules


def failed_rules(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks, in alphabetical order."""
    return F.filter(F.array(*[F.when(~rules[c], F.lit(c)) for c in sorted(rules)]), lambda c: c.isNotNull())


def promote(rows: DataFrame, rules: dict[str, Column], target: str) -> DataFrame:
    """Write rows that keep all rules to ``target``/production and the others, with ``failed_columns``, to ``target``/quarantine."""
    judged = rows.withColumn("_failed", failed_rules(rules))
    passed = F.size("_failed") == 0
    judged.where(passed).drop("_failed").write.parquet(f"{target}/production")
    named = judged.where(~passed).withColumn("failed_columns", F.array_join("_failed", ",")).drop("_failed")
    named.write.parquet(f"{target}/quarantine")
    return judged.select("id", passed.alias("accepted"), F.size("_failed").alias("n_failed"), F.array_join("_failed", ",").alias("failed_columns"))


def specimen_validation_promote(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every specimen judged column by column; clean ones go to production, the rest to quarantine."""
    return promote(specimens(spark, root), specimen_rules(), target or work_dir(spark, "validated"))


# ------------------------------------------------------------------ twins

def leaked_members(members: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Test and validation members with the same content as another row in the training split of their experiment.

    Members are counted by content, never paired: with two training rows of a
    content all others of it are leaked, with one all but that row itself.
    """
    held = ["test", "validation"]
    in_split = [F.max(F.col("split") == s).alias(s) for s in ("train", *held)]
    present = members.groupBy("experiment_id").agg(*in_split)
    once = members.groupBy("experiment_id", F.col("feature_id").alias("id")).agg(*in_split)
    known = once.join(rows.select("id", content_key(rows, columns).alias("content")), "id")
    both = [F.count_if(F.col(s) & F.col("train")).alias(f"{s}_both") for s in held]
    contents = known.groupBy("experiment_id", "content").agg(*[F.count_if(s).alias(s) for s in ("train", *held)], *both)
    leaked = lambda s: F.when(F.col("train") > 1, F.col(s)).when(F.col("train") == 1, F.col(s) - F.col(f"{s}_both")).otherwise(0)
    counts = contents.groupBy("experiment_id").agg(*[F.sum(s).alias(f"{s}_rows") for s in held], *[F.sum(leaked(s)).alias(f"{s}_leaked") for s in held])
    told = present.join(counts, "experiment_id", "left").select("experiment_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(s).alias("present"), F.coalesce(f"{s}_rows", F.lit(0)).alias("specimens"),
                 F.coalesce(f"{s}_leaked", F.lit(0)).alias("leaked")) for s in held])).alias("s")).where("s.present")
    return told.select("experiment_id", "s.split", "s.specimens", "s.leaked",
                       F.when(F.col("s.specimens") > 0, F.col("s.leaked") / F.col("s.specimens")).alias("leaked_share"))


def split_content_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Held-out specimens whose exact twin is trained on, per stored experiment and split."""
    return leaked_members(read_table(spark, root, "split_members"), specimens(spark, root), SPECIMEN_COLUMNS)


def copies(rows: DataFrame, key: str = "id") -> DataFrame:
    """Rows that repeat another in all columns but the key: ``key`` and ``kept_id``, the least key of their group."""
    told = rows.select(key, content_key(rows, [c for c in rows.columns if c != key]).alias("content"))
    groups = told.groupBy("content").agg(F.min(key).alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return told.join(groups, "content").where(F.col(key) != F.col("kept_id")).select(key, "kept_id")


def remove_copies(rows: DataFrame, members: DataFrame, target: str) -> DataFrame:
    """Write ``rows`` without copies and ``members`` with kept ids under ``target``; return the removed ids and their memberships."""
    spark = rows.sparkSession
    copies(rows).write.parquet(f"{target}/removed")
    removed = spark.read.parquet(f"{target}/removed")
    rows.join(removed, "id", "left_anti").select(*rows.columns).write.parquet(f"{target}/specimens")
    moved = (members.join(removed.select(F.col("id").alias("feature_id"), "kept_id"), "feature_id", "left")
             .withColumn("feature_id", F.coalesce("kept_id", "feature_id")).select(*members.columns))
    # Of the memberships of a specimen in a split the one with the least id stays.
    first = (moved.where("feature_id is not null").groupBy("experiment_id", "split", "feature_id")
             .agg(F.min(F.struct("id", *[c for c in members.columns if c != "id"])).alias("m")).select("m.*").select(*members.columns))
    first.unionByName(moved.where("feature_id is null")).write.parquet(f"{target}/split_members")
    counts = members.groupBy(F.col("feature_id").alias("id")).agg(F.count("*").alias("memberships"))
    return removed.join(counts, "id", "left").select("id", "kept_id", F.coalesce("memberships", F.lit(0)).alias("memberships"))


def duplicate_load_cleanup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Specimens loaded twice, removed from the table and from stored splits."""
    return remove_copies(specimens(spark, root), read_table(spark, root, "split_members"), target or work_dir(spark, "deduplicated"))


# ------------------------------------------------------------------ expectations

def unusual_values(rows: DataFrame, text: list[str], numeric: list[str], target: str) -> DataFrame:
    """Per day and column, how many values break what all earlier days showed; these values are written to ``target``.

    Text is unexpected on the first day that it is seen, a number outside the
    range of all earlier days.  Only counts per value and ranges per day are
    compared between days.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", utc_day(F.col("created_at")))
    days = rows.groupBy("day").agg(F.count("*").alias("rows"))
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(None).cast("double").alias("number")) for c in text]
    pairs += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), nan_to_null(F.col(c)).alias("number")) for c in numeric]
    values = (rows.select("day", F.explode(F.array(*pairs)).alias("v")).select("day", "v.*").where("value is not null or number is not null")
              .groupBy("day", "column_name", "value", "number").agg(F.count("*").alias("n")))
    values.write.parquet(f"{target}/values")
    values = spark.read.parquet(f"{target}/values")
    earlier = Window.partitionBy("column_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per day and column.
    known = (values.groupBy("day", "column_name").agg(F.min("number").alias("least"), F.max("number").alias("most"))
             .join(days.select("day").crossJoin(spark.createDataFrame([(c,) for c in text + numeric], "column_name string")), ["day", "column_name"], "right")
             .join(values.groupBy("column_name").agg(F.min("day").alias("first_day")), "column_name", "left")
             .select("day", "column_name", (F.col("day") > F.col("first_day")).alias("known"), F.min("least").over(earlier).alias("least"), F.max("most").over(earlier).alias("most")))
    first = values.where("value is not null").groupBy("column_name", "value").agg(F.min("day").alias("day"), F.min_by("n", "day").alias("n"))
    outside = values.join(known.where("known").select("day", "column_name", "least", "most"), ["day", "column_name"]).where("number < least or number > most")
    new = (first.join(known.where("known").select("day", "column_name"), ["day", "column_name"]).select("day", "column_name", "value", "n")
           .unionByName(outside.select("day", "column_name", F.col("number").cast("string").alias("value"), "n")))
    new.write.parquet(f"{target}/unexpected")
    counts = spark.read.parquet(f"{target}/unexpected").groupBy("day", "column_name").agg(F.sum("n").alias("unexpected"), F.count("*").alias("new_values"))
    told = known.join(days, "day").join(counts, ["day", "column_name"], "left")
    return told.select("day", "column_name", "rows", *[F.when(F.col("known"), F.coalesce(c, F.lit(0))).alias(c) for c in ("unexpected", "new_values")])


def load_expectation_check(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each day's specimens against the values and ranges of all days before."""
    return unusual_values(specimens(spark, root), SPECIMEN_TEXT, P.MEASUREMENTS, target or work_dir(spark, "expectations"))
