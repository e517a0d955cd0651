"""Jobs over stored tables: each applies one operator and returns a digest of its result per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.llm import backoff, decontaminate, mixing, quality, sharding, similarity, sketches, tokens, warc
from sporeline.session import work_dir
from sporeline.sources.tables import read_table


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    placed = mixing.place(read_table(spark, root, "documents"), weights=[5, 2, 1], share=1.5, max_repeats=2)
    taken = mixing.mixture(placed).groupBy("source_no", "at").agg(F.sum("words").alias("taken"))
    found = placed.where("words > 0").join(taken, ["source_no", "at"], "left").unionByName(
        placed.where("words = 0").withColumn("taken", F.lit(0).cast("long")))
    return found.select("doc_id", F.col("words").alias("size"), F.col("source_words").alias("source_size"), "target",
                        F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def reshard_documents(spark: SparkSession, root: str, old_shards: int = 32, shards: int = 40) -> DataFrame:
    """Documents moved from 32 shards by text hash to 40 shards of equal bytes, as read back from the new shards."""
    docs = read_table(spark, root, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    old = F.pmod(F.xxhash64("text"), F.lit(old_shards)).cast("int")
    sharded = sharding.reshard(docs, old, size, shards, f"{work_dir(spark, 'shards')}/data")
    slim = sharded.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "old_shard")
    return (sharding.number_rows(slim)
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "old_shard"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; labels of a third of all ids are held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.length("text").alias("chars"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels, ["chars"]), ["chars"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten-word passages of benchmark items, and which items."""
    found = decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"])
    items = F.array_sort(F.transform("leaks.items", lambda i: i.cast("string")))
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more on three-word shingles."""
    found = similarity.similar_documents(read_table(spark, root, "documents"), similarity.Rule(words=3, percent=90))
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), "n_links")


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 % alike; one of each group is kept."""
    found = sketches.near_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("doc_id") == F.col("component")).alias("kept"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as web archives and read back."""
    files = warc.write_archives(read_table(spark, root, "pages"))
    return warc.read_archives(files, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def tokenise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts, offsets and checksums of all documents, read back from the coded corpus."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blocks, frequencies = tokens.write_tokens(read_table(spark, root, "documents"), path)
    return tokens.read_tokens(blocks, frequencies, payload=False).withColumnRenamed("crc32", "ids_crc32")


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """How well a model of one half of the documents predicts the words of each in the other half."""
    return backoff.score_unseen(read_table(spark, root, "documents"))
