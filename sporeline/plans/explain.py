"""Why a request got its score: what each feature adds to a linear model's log-odds."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.functions.text import nan_to_null
from sporeline.operators import fitted as FT
from sporeline.plans import presets as P
from sporeline.plans.modeling import logistic_on_prepared
from sporeline.plans.prepare import specimens
from sporeline.sources.tables import read_table

FLAG_CODES = {f"{c}_encoded": c for c in P.FLAGS}


def contributions(requests: DataFrame, prep: PipelineModel, spec: list, coefficients: list[float], intercept: float, means: list[float],
                  features: list[str]) -> DataFrame:
    """One row per request and feature: coefficient times the distance from the training mean, summed over the feature's model columns.

    Requests hold flags as booleans.  A missing number counts as the mean; a
    missing or unseen text has no indicator.  Features that requests lack
    still enter ``log_odds``, without indicators.
    """
    collapse = next(s for s in prep.stages if isinstance(s, FT.RareCollapserModel)).copy()
    known = collapse._set(knownOnly=True).transform(requests)
    numbers: dict[str, Column] = {}
    levels: dict[str, dict[str, float]] = {}
    at_mean = dict.fromkeys(features, 0.0)
    for (_, source, level), weight, mean in zip(spec, coefficients, means):
        feature = FLAG_CODES.get(source, source)
        if feature not in features:
            continue
        at_mean[feature] += weight * mean
        if level is None:
            value = F.col(feature).cast("double") if feature in P.FLAGS else nan_to_null(F.col(feature))
            numbers[feature] = F.coalesce((value - mean) * weight, F.lit(0.0))
        else:
            levels.setdefault(feature, {})[level] = weight

    def contribution(feature: str) -> Column:
        if feature in numbers or feature not in levels:
            return numbers.get(feature, F.lit(0.0))
        weights = F.create_map(*[F.lit(x) for pair in levels[feature].items() for x in pair])
        return F.coalesce(F.try_element_at(weights, F.col(feature)), F.lit(0.0)) - at_mean[feature]
    rows = known.select("id", F.array(*[F.struct(F.lit(f).alias("feature"), contribution(f).alias("contribution")) for f in features]).alias("parts"))
    told = rows.withColumn("log_odds", F.aggregate("parts", F.lit(intercept + sum(at_mean.values())), lambda a, p: a + p["contribution"]))
    return told.select("id", F.inline("parts"), "log_odds").select("id", "feature", "contribution", "log_odds")


def feature_means(prepared: DataFrame, spec: list) -> list[float]:
    """Mean of every model column over the prepared rows."""
    values = [F.col(f"`{c}`").cast("double") if level is None else F.coalesce((F.col(f"`{c}`") == level).cast("double"), F.lit(0.0)) for _, c, level in spec]
    return [float(m or 0.0) for m in prepared.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)]).first()]


def prediction_explanations(spark: SparkSession, root: str) -> DataFrame:
    """What every feature of each logged request did to its score."""
    prep, prepared, spec, coefficients, intercept = logistic_on_prepared(specimens(spark, root))
    features = [*P.MEASUREMENTS, *P.FLAGS, "cap_shape", "cap_color", "gill_color", "stem_color", "habitat"]
    requests = read_table(spark, root, "prediction_log").select("id", *features)
    return contributions(requests, prep, spec, coefficients, intercept, feature_means(prepared, spec), features)
