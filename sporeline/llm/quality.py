"""Document quality by a factorisation machine.

A document is a vector of hashed words, statistics of its structure and
numeric metadata.  The machine weighs every feature and, through low-rank
factors, every pair of features; the sum-of-squares identity gives all pairs
in time linear in the number of features present.

NULL texts count as empty, and empty texts get a score like any other.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.session import materialize

HASHED_WORDS = 1 << 12


def _structure(text: Column) -> dict[str, Column]:
    """Statistics in about the range of 0 to 1."""
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.greatest(F.size("_words"), F.lit(1))
    share = lambda kind: F.length(F.regexp_replace(text, f"[^{kind}]+", "")) / chars
    return {
        "_upper": share(r"\p{Lu}"), "_digits": share(r"\p{N}"), "_symbols": F.least(share(r"\p{S}\p{Po}&&[^.,;:]") * 4, F.lit(1.0)),
        "_lines": F.least(share(r"\n") * 20, F.lit(1.0)), "_length": F.log1p(F.length(text)) / 16,
        "_word_length": F.least(chars / words / 16, F.lit(1.0)), "_distinct": F.size(F.array_distinct("_words")) / words,
    }


def features(docs: DataFrame, metadata: list[str]) -> DataFrame:
    """Add the vector ``_features``.  ``metadata`` names numeric columns, taken on a log scale; NULL is 0."""
    text = F.coalesce("text", F.lit(""))
    told = docs.withColumn("_words", F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " "))
    structure = _structure(text) | {f"_meta_{m}": F.log1p(F.greatest(F.coalesce(m, F.lit(0)), F.lit(0))) / 16 for m in metadata}
    told = told.withColumns(structure)
    hashed = HashingTF(numFeatures=HASHED_WORDS, inputCol="_words", outputCol="_hashed").transform(told)
    scaled = Normalizer(inputCol="_hashed", outputCol="_bag").transform(hashed)
    joined = VectorAssembler(inputCols=["_bag", *structure], outputCol="_features").transform(scaled)
    return joined.drop("_words", "_hashed", "_bag", *structure)


def train(docs: DataFrame, labels: DataFrame, metadata: list[str], sample_rows: int = 20_000, factors: int = 4,
          iterations: int = 80, seed: int = 7) -> FMClassificationModel:
    """Fit the machine on ``labels`` (doc_id, label 0 or 1).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id, so their ids are few enough to send to every task.
    """
    spark = docs.sparkSession
    chosen = (labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("double").alias("_label"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "_label").limit(sample_rows))
    rows = features(docs.join(F.broadcast(chosen), "doc_id"), metadata).select("doc_id", "_label", "_features")
    sample = materialize(spark, rows.repartition(8, "doc_id").sortWithinPartitions("doc_id", "_label"), "sample")
    machine = FMClassifier(featuresCol="_features", labelCol="_label", factorSize=factors, maxIter=iterations, stepSize=0.05,
                           regParam=1e-4, initStd=0.05, seed=seed)
    return machine.fit(sample)


def score(docs: DataFrame, model: FMClassificationModel, metadata: list[str], out: str = "score") -> DataFrame:
    """Add ``out``: the probability that a document has label 1."""
    scored = model.setProbabilityCol("_probability").transform(features(docs, metadata))
    return (scored.withColumn(out, vector_to_array("_probability")[1])
            .drop("_features", "_probability", model.getRawPredictionCol(), model.getPredictionCol()))
