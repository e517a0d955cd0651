"""From raw documents to shards of training text, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before
kept.  All but the last return the columns of the documents table; the last
adds the shard of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.llm import decontaminate, mixing, quality, sharding, similarity
from sporeline.session import materialize
from sporeline.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the stored labels finds more likely bad than good."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = docs.withColumn("_chars", F.length("text"))
    scored = quality.score(rows, quality.train(rows, labels, ["_chars"]), ["_chars"], out="_quality")
    return scored.where("_quality >= 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return similarity.keep_one_of_each(docs, similarity.Rule(words=5, percent=80))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark item."""
    found = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), docs.columns, out="_leaks")
    return found.where("_leaks.n_hit = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as many words as there are, sources weighing 5, 2 and 1 in turn and repeating at most once."""
    return mixing.whole_documents(docs, weights=[5, 2, 1], share=1.0, max_repeats=2)


def reshard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Move documents from 32 shards by text hash to 40 of equal bytes; adds old_shard and shard."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    old = F.pmod(F.xxhash64("text"), F.lit(32)).cast("int")
    return sharding.apply_moves(docs, sharding.plan_moves(docs, old, size, 40), old, size)


STAGES = [
    ("quality", reject_low_quality),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", reshard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
