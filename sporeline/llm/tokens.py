"""Token ids of a corpus, entropy-coded in blocks that decode on their own.

All texts are tokenised in order of doc_id and an end id follows each.  A
static range asymmetric numeral system codes the ids: one frequency table,
counted over the whole corpus, serves every block.  A block interleaves many
coder states, so coding and decoding work on whole vectors; it keeps a
checkpoint of all states every so many steps, from which decoding can start,
and a checksum of its ids.

A coded corpus is a Parquet table with one row per block and a second, small
table of frequencies.  NULL and empty texts have the end id alone; rows without
an id come first.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.llm.tables import discard, partitions, ship_code
from sporeline.llm.words import text_slices
from sporeline.session import materialize

LANES = 1024
#: A block ends with the document that fills it.
BLOCK_IDS = 1 << 20
CHECKPOINT_STEPS = 256
SCALE_BITS = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
#: Pieces of text whose ids a worker remembers, about 200 bytes each.
_REMEMBERED = 1_200_000
#: The pattern that byte-level tokenizers split by never joins a space to what precedes it if a visible character follows.
_CUT = re.compile(r" (?=\S)")


class Table(NamedTuple):
    """Scaled frequencies and their running sums, by id."""

    frequency: np.ndarray
    below: np.ndarray


def frequency_table(counts: np.ndarray) -> Table:
    """Scale counts to a power of two; every id that occurs keeps a share."""
    whole = 1 << SCALE_BITS
    used = counts > 0
    scaled = np.where(used, np.maximum(1, counts * (whole - used.sum()) // max(1, counts.sum())), 0).astype(np.int64)
    scaled[np.argmax(counts)] += whole - scaled.sum()
    return Table(scaled.astype(np.uint64), np.append(0, np.cumsum(scaled)[:-1]).astype(np.uint64))


def encode(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coded words, and for each checkpoint the position in them and all coder states."""
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, np.argmax(table.frequency), dtype=np.int64)
    padded[: len(ids)] = ids
    grid = padded.reshape(steps, LANES)
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words, states, at, total = [], [], [], 0
    for step in range(steps - 1, -1, -1):
        share, below = table.frequency[grid[step]], table.below[grid[step]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        out = state[full].astype(np.uint32)
        words.append(out)
        total += len(out)
        state[full] >>= _WORD
        quotient = state // share
        state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * share) + below
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            at.append(total)
    joined = np.concatenate(words[::-1]) if words else np.zeros(0, dtype=np.uint32)
    return joined, total - np.array(at[::-1], dtype=np.int64), np.array(states[::-1], dtype=np.uint64).reshape(-1, LANES)


def decode(words: np.ndarray, at: int, state: np.ndarray, count: int, table: Table, symbols: np.ndarray) -> np.ndarray:
    """``count`` ids from a checkpoint on.  ``symbols`` maps each scaled slot to its id."""
    steps = -(-count // LANES)
    out = np.empty((steps, LANES), dtype=np.int64)
    state, mask = state.copy(), np.uint64((1 << SCALE_BITS) - 1)
    for step in range(steps):
        slot = state & mask
        ids = symbols[slot.astype(np.int64)]
        out[step] = ids
        state = table.frequency[ids] * (state >> np.uint64(SCALE_BITS)) + slot - table.below[ids]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[at: at + len(low)]
        at += len(low)
    return out.reshape(-1)[:count]


_tokenizers: dict = {}


def _tokenizer(path: str, blob: bytes) -> tuple:
    """The tokenizer, the ids of text pieces seen before, and a pattern of its added tokens, kept for the life of a worker."""
    if path not in _tokenizers:
        from tokenizers import Tokenizer
        made = Tokenizer.from_str(blob.decode())
        added = [re.escape(t.content) for t in made.get_added_tokens_decoder().values()]
        _tokenizers[path] = made, {}, re.compile("|".join(added) or r"(?!)")
    return _tokenizers[path]


def _tokenise(path: str, model, end: int) -> Callable:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, added = _tokenizer(path, model.value)
        range_no, row = TaskContext.get().partitionId(), 0
        tail = np.array([end], dtype=np.uint32).tobytes()
        for batch in batches:
            for part, _, _ in text_slices(batch):
                # Texts are cut before words, where the tokenizer cuts too, and every distinct piece is encoded once.
                # A text that holds one of the tokenizer's added tokens stays whole.
                texts = [[text] if added.search(text) else _CUT.split(text) for text in part.column("text").fill_null("").to_pylist()]
                firsts = tokenizer.encode_batch_fast([pieces[0] for pieces in texts], add_special_tokens=False)
                seen = set().union(*(pieces[1:] for pieces in texts))
                new = list(seen.difference(known))
                if len(known) + len(new) > _REMEMBERED:
                    known.clear()
                    new = list(seen)
                # Remembered without the space that all pieces but the first begin with.
                for piece, found in zip(new, tokenizer.encode_batch_fast([" " + p for p in new], add_special_tokens=False)):
                    known[piece] = array("I", found.ids).tobytes()
                ids = [array("I", first.ids).tobytes() + b"".join(map(known.__getitem__, pieces[1:])) + tail for first, pieces in zip(firsts, texts)]
                rows = np.arange(row, row + len(ids))
                row += len(ids)
                short = [np.frombuffer(i, dtype=np.uint32) for i in ids]
                short = [i.astype(np.uint16).tobytes() if i.max() < 1 << 16 else i.tobytes() for i in short]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), range_no)), pa.array(rows), part.column("doc_id"),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(short, pa.binary())], ["part", "row", "doc_id", "n", "ids"])
    return tokenise


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(raw, dtype=np.uint16 if len(raw) == 2 * n else np.uint32)
            for raw, n in zip(batch.column("ids").to_pylist(), batch.column("n").to_pylist())]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            counts = np.bincount(np.concatenate(_ids(batch)))
            total = np.pad(total, (0, max(0, len(counts) - len(total))))
            total[: len(counts)] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])


BLOCKS = ("part long, row long, doc_ids array<long>, lengths array<long>, n long, words binary, "
          "checkpoint_words array<long>, checkpoint_states binary, checksum long")


def _encode(table) -> Callable:
    def block(docs: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        joined = np.concatenate(ids).astype(np.uint32)
        words, at, states = encode(joined, table.value)
        row = {"part": docs[0][0], "row": docs[0][1], "doc_ids": [d[2] for d in docs], "lengths": [len(i) for i in ids], "n": len(joined),
               "words": words.tobytes(), "checkpoint_words": at.tolist(), "checkpoint_states": states.tobytes(), "checksum": zlib.crc32(joined.tobytes())}
        kinds = {"doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "checkpoint_words": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k)) for k, v in row.items()], list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, ids, size = [], [], 0
        for batch in batches:
            for *doc, own in zip(*(batch.column(c).to_pylist() for c in ("part", "row", "doc_id")), _ids(batch)):
                if docs and (size >= BLOCK_IDS or (docs[-1][0], docs[-1][1] + 1) != (doc[0], doc[1])):
                    yield block(docs, ids)
                    docs, ids, size = [], [], 0
                docs.append(tuple(doc))
                ids.append(own)
                size += len(own)
        if docs:
            yield block(docs, ids)
    return run


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Tokenise and code all texts: the tables of blocks and of frequencies, written to the shared folder."""
    spark = docs.sparkSession
    ship_code(spark)
    with open(tokenizer_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    ids = materialize(spark, ordered.mapInArrow(_tokenise(tokenizer_path, model, end_id), "part long, row long, doc_id long, n long, ids binary"), "ids", "zstd")
    frequencies = materialize(spark, ids.select("n", "ids").mapInArrow(_count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")), "frequencies")
    blocks = materialize(spark, ids.mapInArrow(_encode(spark.sparkContext.broadcast(_table(frequencies))), BLOCKS), "token-blocks", "none")
    discard(ids)
    return blocks, frequencies


def _table(frequencies: DataFrame) -> Table:
    """The frequency table, at most as long as the vocabulary."""
    rows = frequencies.toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["id"]] = rows["count"]
    return frequency_table(counts)


def read_ids(block: dict, table: Table, symbols: np.ndarray) -> np.ndarray:
    """All ids of a block, decoded from its first checkpoint and checked."""
    states = np.frombuffer(block["checkpoint_states"], dtype=np.uint64).reshape(-1, LANES)
    ids = decode(np.frombuffer(block["words"], dtype=np.uint32), block["checkpoint_words"][0], states[0], block["n"], table, symbols).astype(np.uint32)
    if zlib.crc32(ids.tobytes()) != block["checksum"]:
        raise ValueError(f"damaged block {block['part']}/{block['row']}")
    return ids


def _decode(table, payload: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.repeat(np.arange(len(table.value.frequency), dtype=np.int32), table.value.frequency.astype(np.int64))
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = read_ids(block, table.value, symbols)
                ends = np.cumsum(block["lengths"])
                own = np.split(ids, ends[:-1])
                columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(block["before"] + ends - block["lengths"]), pa.array(block["lengths"], pa.int64()),
                           pa.array([zlib.crc32(o.tobytes()) for o in own], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "crc32"]
                if payload:
                    columns, names = [*columns, pa.array([o.tolist() for o in own], pa.list_(pa.int64()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def read_tokens(blocks: DataFrame, frequencies: DataFrame, payload: bool = True) -> DataFrame:
    """Documents of a coded corpus: doc_id, start, n_tokens, crc32 and, with ``payload``, ids.

    ``start`` counts the ids of all documents before; blocks are summed by
    part, and only the sums of parts are added up in one task.
    """
    spark = blocks.sparkSession
    ship_code(spark)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("_n")).select("part", F.coalesce(F.sum("_n").over(before(Window.orderBy("part"))), F.lit(0)).alias("_parts"))
    starts = (blocks.select("part", "row", "n").join(parts, "part")
              .select("part", "row", (F.col("_parts") + F.coalesce(F.sum("n").over(before(Window.partitionBy("part").orderBy("row"))), F.lit(0))).alias("before")))
    schema = "doc_id long, start long, n_tokens long, crc32 long" + ", ids array<long>" * payload
    return blocks.join(starts, ["part", "row"]).mapInArrow(_decode(spark.sparkContext.broadcast(_table(frequencies)), payload), schema)
