"""Mix the sources of a corpus in given proportions.

Words of a source, its documents shuffled, lie on one line that is cut into
blocks of equal length.  Points of the golden-ratio sequence, mapped through
the cumulative targets, name the source of each slot of the training order;
the k-th slot of a source takes its k-th block.  Every stretch of the order
thus holds the sources nearly in their proportions, without a global shuffle.

NULL sources form a source of their own.  Documents without words are never
taken.  An empty corpus gives an empty mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporeline.llm.tables import running_total
from sporeline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = (5 ** 0.5 - 1) / 2
_STEP = 1 << 20
#: The unit interval is cut into so many cells to look up the source of a point.
_CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``words``.  Sources in code-point order, NULL
    last, weigh ``weights`` in turn and divide ``share`` times all words; no
    target exceeds ``max_repeats`` times its source, and the excess goes to the
    others by weight.  One row per source; the table of sources, not that of
    documents, is ordered in one task.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_words"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    by_room = Window.orderBy("_room", "source_no")
    filled = (totals.withColumn("source_no", number).withColumn("weight", weight)
              .withColumn("_most", F.col("source_words") * float(max_repeats))
              .withColumn("_room", F.col("_most") / F.col("weight"))
              .withColumn("_full", F.coalesce(F.sum("_most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("_open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_level", (F.sum("source_words").over(everything) * share - F.col("_full")) / F.col("_open"))
              .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_room"), F.struct("_room", "source_no", "_level")))
                          .over(everything)["_level"]))
    return filled.select("source", "source_no", "source_words", "weight",
                         F.least("_most", F.coalesce(F.col("_level") * F.col("weight"), F.col("_most"))).alias("target"))


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slot of each block: ``source_no``, ``block``, ``slot``."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("target") / block_words)
    slots = int(targets.agg(F.sum(blocks)).first()[0] or 0)
    upto = F.sum("target").over(Window.orderBy("source_no"))
    whole = F.sum("target").over(Window.partitionBy())
    ranges = (targets.where("target > 0")
              .select("source_no", (upto / whole).alias("_high"), ((upto - F.col("target")) / whole).alias("_low"))
              .withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_low") * _CELLS), F.floor(F.col("_high") * _CELLS)))))
    # Split the slot number so that the product keeps its precision for any number of slots.
    point = F.pmod(F.floor(F.col("slot") / _STEP) * (_STEP * _GOLDEN % 1) + F.col("slot") % _STEP * _GOLDEN, F.lit(1.0))
    points = spark.range(slots + slots // 8 + 64).select(F.col("id").alias("slot"), point.alias("_point"))
    owned = (points.withColumn("_cell", F.floor(F.col("_point") * _CELLS)).join(ranges, "_cell")
             .where("_point >= _low and _point < _high").select("source_no", "slot", F.lit(1).alias("_one")))
    return running_total(owned, "source_no", ["slot"], "_one", "block").select("source_no", "block", "slot")


def place(docs: DataFrame, weights: list[float], share: float, max_repeats: int, seed: int = 7) -> DataFrame:
    """Documents with words on the shuffled lines of their sources.

    Returns doc_id, source, words, order_key, at (words before it in its
    source; with source_no it identifies a row), source_words and target.
    """
    spark = docs.sparkSession
    sizes = materialize(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "sizes")
    targets = materialize(spark, source_targets(sizes, weights, share, max_repeats), "targets")
    known = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source").withColumn("order_key", F.xxhash64(F.lit(seed), "doc_id")))
    return running_total(known, "source_no", ["order_key", "doc_id", "words"], "words", "at")


def mixture(placed: DataFrame, block_words: int = 2048) -> DataFrame:
    """The mixed corpus as pieces of documents.

    ``placed`` comes from :func:`place`.  Each piece is ``words`` words of a
    document from word ``first_word`` on; pieces in order of ``slot`` and
    ``piece_at`` make up the training order.  A source that is taken more than
    once repeats from its start.
    """
    spark = placed.sparkSession
    targets = placed.select("source_no", "target").distinct()
    schedule = _schedule(targets, block_words)
    whole = F.round("target").cast("long")
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(whole / F.col("source_words")) - 1, F.lit(0)).cast("int"))
    taken = (placed.where("words > 0 and target >= 1").withColumn("_pass", F.explode(passes))
             .withColumn("_start", F.col("at") + F.col("_pass") * F.col("source_words"))
             .withColumn("_end", F.least(F.col("_start") + F.col("words"), whole)).where("_start < _end"))
    pieces = (taken.withColumn("block", F.explode(F.sequence(F.floor(F.col("_start") / block_words),
                                                            F.floor((F.col("_end") - 1) / block_words))))
              .withColumn("piece_at", F.greatest("_start", F.col("block") * block_words))
              .select("doc_id", "source_no", "at", "block", "piece_at", (F.col("piece_at") - F.col("_start")).alias("first_word"),
                      (F.least("_end", (F.col("block") + 1) * block_words) - F.col("piece_at")).alias("words")))
    # A block that found no slot, as may happen to tiny sources, comes after all others.
    return pieces.join(schedule, ["source_no", "block"], "left").withColumn("slot", F.coalesce("slot", F.lit(2 ** 62) + F.col("block")))


def whole_documents(docs: DataFrame, weights: list[float], share: float, max_repeats: int, seed: int = 7) -> DataFrame:
    """The mixture in whole documents, in training order: each row as often as the mix reaches its first word.

    A document stands where the schedule puts the block that holds its first word.
    """
    placed = place(docs, weights, share, max_repeats, seed).where("words > 0")
    starts = mixture(placed).where("first_word = 0").select("source_no", "at", "slot", "piece_at")
    # Rows that share a document id are told apart by their number, in the same order on both sides.
    one = Window.partitionBy("order_key")
    known = ["doc_id", "source", "words"]
    order = (placed.select("order_key", "source_no", "at", F.row_number().over(one.orderBy(*known, "at")).alias("_place"))
             .join(starts, ["source_no", "at"]).select("order_key", "_place", "slot", "piece_at", "source_no"))
    texts = (docs.select(F.xxhash64(F.lit(seed), "doc_id").alias("order_key"), F.struct(*docs.columns).alias("_row"),
                         "doc_id", "source", word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("_text"))
             .where(F.col("_row.text").rlike(WORD)).withColumn("_row_no", F.row_number().over(one.orderBy(*known, "_text"))).drop(*known, "_text"))
    # A difference, not an equality, so that texts stay where the numbering put them.
    return (texts.join(order, (texts["order_key"] == order["order_key"]) & (F.col("_row_no") - F.col("_place") == 0))
            .orderBy("slot", "piece_at", "source_no").select("_row.*"))
