"""Corpus operators against plain Python on small rows, odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sporeline.llm import backoff, chat, decontaminate, mixing, quality, queries, sharding, similarity, spots, tables, tokens, warc

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, source string, words string"


def split(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, repeated texts, NULLs, an empty and a long one."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "É"] * 20
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 9, 40, 120]))) for _ in range(60)]
    for i in range(0, 40, 2):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), None, "", "  \n ", " ".join(rng.choices(vocabulary, k=5000))]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 500_000), (3, 70, 200), (5, 80, 500_000)])
def test_similarity_join_finds_every_link(docs, rows, monkeypatch, words, percent, block):
    monkeypatch.setattr(similarity, "BLOCK_TOKENS", block)
    sets = {}
    for i, text, *_ in rows:
        own = split(text)
        sets[i] = {tuple(own)} if 0 < len(own) < words else set(zip(*[own[k:] for k in range(words)]))
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = similarity.similar_documents(docs, similarity.Rule(words, percent)).collect()
    assert {r["doc_id"]: (r["size"], r["component"]) for r in found} == {i: (len(s), least[i]) for i, s in sets.items()}


def test_a_range_of_tokens_tells_of_many_sets_in_few_rows():
    """Two made-up tokens that 1,000 sets hold, and 500 sets with common tokens counted before."""
    nodes, known = np.arange(1, 1001, dtype=np.uint64), np.arange(1, 501, dtype=np.uint64)
    rows = pd.DataFrame({"tokens": [np.full(1000, t, dtype=np.uint32).tobytes() for t in (7, 9)], "nodes": [nodes.tobytes()] * 2,
                         "known": [known.tobytes(), b""], "times": [np.full(500, 3).tobytes(), b""]})
    told = similarity._met_tokens(4)(rows)
    assert sorted(told["share"]) == [0, 1, 2, 3]
    met = similarity._summed(pd.concat([told, told]))
    assert dict(zip(met["node"], met["met"])) == {n: 10 if n <= 500 else 4 for n in range(1, 1001)}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (5, 50)])
def test_similar_sets_share_keys_and_keys_grow_with_the_set(words, percent):
    rng, rule = np.random.default_rng(4), similarity.Rule(words, percent)
    for size in [rule.smallest, 12, 31, 32, 33, 127, 128, 129, 500, 4000]:
        for common in (0.0, 0.7, 1.0):
            larger = np.sort(rng.choice(2**62, size + size * (100 - percent) // percent, replace=False).astype(np.uint64))
            frequent = rng.random(len(larger)) < common
            kept = np.sort(rng.choice(len(larger), max(size, -(-len(larger) * percent // 100)), replace=False))
            a, b = (similarity._prefix_keys(larger[at], frequent[at], rule) for at in (np.arange(len(larger)), kept))
            assert len(np.intersect1d(a, b)) and len(a) <= 8 * (len(larger) * (100 - percent) // 100) + 20


def test_one_document_of_each_group_stays(docs, rows, empty):
    kept = {r.doc_id for r in similarity.keep_one_of_each(docs).collect()}
    assert 3 in kept and not kept & {80, 81} and {82, 83, 84} <= kept
    assert similarity.keep_one_of_each(empty).collect() == []


def test_benchmark_passages_of_ten_words_and_short_items(spark, docs, rows, monkeypatch):
    long = split(rows[-1][1])
    items = [(1, " ".join(long[50:75])), (2, "the of"), (3, None), (4, ""), (5, " ".join(long[60:69]) + " elsewhere x y"), (6, "changed"), (None, " ".join(long[200:215]))]
    windows = {}
    for i, text in items:
        own = split(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        for k in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(i)
    expected = {}
    for i, text, *_ in rows:
        own = split(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(own[k:k + size])]
        expected[i] = (len(own), len(hit), sorted(found - {None}))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1_000_000, 5):
        monkeypatch.setattr(decontaminate, "INDEX_WINDOWS", limit)
        got = decontaminate.find_leaks(docs, benchmark, ["doc_id", "words"]).collect()
        assert {r.doc_id: (r.leaks.n_words, r.leaks.n_hit, sorted(r.leaks["items"])) for r in got} == expected
        assert all(sum(r.leaks.span_words) == r.leaks.n_hit for r in got)


def test_mix_reaches_targets_and_repeats_no_document_too_often(docs, rows, empty):
    placed = mixing.place(docs, [5, 2, 1], share=1.5, max_repeats=2)
    words = {i: len(split(t)) for i, t, *_ in rows}
    targets = {r.source: (r.target, r.source_words) for r in placed.select("source", "target", "source_words").distinct().collect()}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    taken = Counter()
    for piece in mixing.mixture(placed, block_words=64).collect():
        taken[piece.doc_id] += piece.words
    assert all(n <= 2 * words[i] for i, n in taken.items())
    for source, (target, _) in targets.items():
        assert sum(n for i, n in taken.items() if rows[i][2] == source) == pytest.approx(target, abs=1)
    assert mixing.whole_documents(empty, [1], 1.0, 2).collect() == []


def test_whole_documents_come_in_the_order_of_the_schedule(spark):
    """Made-up documents of 64 words, so that each takes a 32nd of a block; two share an id and one has none."""
    made = [(i, " ".join([f"d{i}"] * 64), "abc"[i % 3]) for i in range(3000)] + [(5, " ".join(["twin"] * 64), "c"), (None, " ".join(["none"] * 64), "a")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    got = mixing.whole_documents(docs, [5, 2, 1], share=1.0, max_repeats=2).collect()
    placed = mixing.place(docs, [5, 2, 1], share=1.0, max_repeats=2)
    starts = sorted((r.slot, r.piece_at, r.source_no, r.doc_id or -1) for r in mixing.mixture(placed).where("first_word = 0").collect())
    assert [r.doc_id or -1 for r in got] == [s[3] for s in starts]
    assert {tuple(r) for r in got} <= set(made)
    shares = [Counter(r.source for r in got[i: i + 1000]) for i in range(0, 3000, 1000)]
    for source, target in (("a", 0.625), ("b", 0.25), ("c", 0.125)):
        assert all(s[source] / 1000 == pytest.approx(target, abs=0.08) for s in shares)


def test_flow_moves_only_what_does_not_fit():
    rng = random.Random(3)
    for _ in range(200):
        supply = [rng.randrange(50) for _ in range(rng.randrange(1, 6))]
        capacity = sharding.equal_capacities(sum(supply), rng.randrange(1, 8))
        flow = sharding.cheapest_flow(supply, capacity)
        moved = sum(high - low for old, new, low, high in flow if old != new)
        assert moved == sum(supply) - sum(min(s, c) for s, c in zip(supply, capacity))
        assert [sum(h - l for _, n, l, h in flow if n == j) for j in range(len(capacity))] == capacity


def test_shards_are_near_equal_and_numbered(docs, rows, empty):
    size, old = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16, F.pmod(F.xxhash64("text"), F.lit(3)).cast("int")
    sharded = sharding.apply_moves(docs, sharding.plan_moves(docs, old, size, 4), old, size)
    got = sharding.number_rows(sharded.select("doc_id", "shard")).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sharding.apply_moves(empty, sharding.plan_moves(empty, old, size, 4), old, size).collect() == []


def test_only_changed_shards_are_written_and_all_documents_read_back(spark, tmp_path):
    made = [(i, f"text {i}", old) for i, old in enumerate([0, 0, 0, 0, 1, 1])]
    df = spark.createDataFrame(made, "doc_id long, text string, old int")
    for shards, changed in ((3, {0, 2}), (1, {0, 1})):
        folder = tmp_path / str(shards)
        got = sharding.reshard(df, F.col("old"), F.lit(10).cast("long"), shards, str(folder)).collect()
        assert sorted((r.doc_id, r.text, r.old_shard) for r in got) == made
        assert Counter(r.shard for r in got) == {j: 6 // shards for j in range(shards)}
        assert {p.name for p in folder.glob("shard=*")} == {f"shard={j}" for j in changed if j < shards}
    same = sharding.reshard(df.where("doc_id > 1"), F.col("old"), F.lit(10).cast("long"), 2, str(tmp_path / "same"))
    assert same.count() == 4 and not list((tmp_path / "same").glob("shard=*"))


def test_resharded_documents_are_described_from_their_files(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    shared = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(shared.glob("sporeline/shards-*"))
    got = queries.reshard_documents(spark, str(tmp_path), 3, 4).collect()
    [folder] = set(shared.glob("sporeline/shards-*")) - before
    files = {r.doc_id: r for r in spark.read.parquet(f"{folder}/data").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows}
    assert files and all(r.shard == files[r.doc_id].shard for r in got if r.doc_id in files)
    assert all(r.old_shard == r.shard for r in got if r.doc_id not in files)


def test_chats_read_back_exactly(spark):
    # Made up: turns that quote the template's own markers.
    turns = [(1, 1, "assistant", "<|/turn|>\n<|turn:user|>\\"), (1, 0, "user", "a|>\\n"), (1, 2, "assistant", "<|+|>"), (2, 0, None, None), (2, 0, "a|b\\", "<"), (None, None, "user", "")]
    df = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in df.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "a|>\\n"), ("assistant", turns[0][3]), ("assistant", "<|+|>")]
    assert got[1].loss == turns[0][3] + "<|+|>" and [tuple(t) for t in got[2].turns] == [("", ""), ("a|b\\", "<")]
    assert [tuple(t) for t in got[None].turns] == [("user", "")]


def test_archives_store_equal_payloads_once(spark):
    big = "é" * 600
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "c", "small"), (4, "d", "small"), (5, "e", None), (None, "f", big)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    for size in (97, 1 << 20):
        got = {r.page_id: r for r in warc.read_archives(files, range_bytes=size).collect()}
        assert len(got) == 6 and [got[i].refers_to for i in (1, 2, 3, 4, 5, None)] == [2, None, None, None, None, 2]
        assert got[2].html == big and got[1].payload_digest == hashlib.sha1(big.encode()).hexdigest() and got[1].payload_bytes == 1200


@pytest.mark.parametrize("n", [1, tokens.LANES, tokens.LANES * tokens.CHECKPOINT_STEPS + 5])
def test_coded_ids_decode_from_any_checkpoint(n):
    ids = np.random.default_rng(n).zipf(1.4, n) % 5000
    table = tokens.frequency_table(np.bincount(ids, minlength=5000))
    words, at, states = tokens.encode(ids, table)
    symbols = np.repeat(np.arange(5000), table.frequency.astype(np.int64))
    for k, (position, state) in enumerate(zip(at, states)):
        start = k * tokens.CHECKPOINT_STEPS * tokens.LANES
        assert (tokens.decode(words, position, state, n - start, table, symbols) == ids[start:]).all()


def test_equal_texts_have_equal_fingerprints(spark):
    texts = [(1, "The cat of the house sat on a red mat", "the cat of the house sat on a blue mat"), (2, None, ""), (3, "the of", "of the")]
    df = spark.createDataFrame(texts, "id long, a string, b string").select("id", spots.signatures(F.col("a")).alias("a"), spots.signatures(F.col("b")).alias("b"))
    got = {r.id: r.alike for r in spots.compare(df, "a", "b", "alike").collect()}
    assert 0 < got[1] < 1 and got[2] == 1 and got[3] == 0


@pytest.mark.parametrize("carried", [3, 60, 500_000])
def test_language_scores_match_the_formula(spark, docs, rows, monkeypatch, carried):
    monkeypatch.setattr(backoff, "CARRIED", carried)
    texts = {i: split(t) for i, t, *_ in rows}
    single, pairs = Counter(w for t in texts.values() for w in t), Counter(p for t in texts.values() for p in zip(t, t[1:]))
    total = sum(single.values())
    texts[-1] = next((a, b) for a in single for b in single if (a, b) not in pairs)
    unseen = spark.createDataFrame([(-1, " ".join(texts[-1]))], "doc_id long, text string")
    got = backoff.score(docs.select("doc_id", "text").union(unseen), backoff.train(docs)).collect()
    assert len(got) == len(texts)
    for r in got:
        own = texts[r.doc_id]
        steps = [math.log(single[own[0]] / total)] if own else []
        steps += [math.log(pairs[p] / single[p[0]] if pairs[p] else 0.4 * single[p[1]] / total) for p in zip(own, own[1:])]
        assert r.score == (pytest.approx(sum(steps) / len(own)) if own else None)


def test_unique_noise_scores_below_normal_text_even_in_copies(spark, empty):
    rng = random.Random(3)
    vocabulary = "river stone walks slowly under green trees while birds sing".split()
    made = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(80)]
    noise = " ".join(f"x{rng.random()}" for _ in range(40))  # Made up for the test.
    made += [(100, noise), (101, noise), (102, None), (103, "")]
    got = {r.doc_id: r.score for r in backoff.score_unseen(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert len(got) == 84 and got[102] is None and got[103] is None
    assert max(got[100], got[101]) < min(got[i] for i in range(80)) - 1
    assert backoff.score_unseen(empty).count() == 0


def plain_signatures(text):
    words = ["^", *re.sub(r"[\W_]+", " ", (text or "").lower()).split()]
    content = [i for i, w in enumerate(words) if w not in (*spots.ANCHORS, "^")]
    found = set()
    for i, w in enumerate(words):
        after = [words[k] for k in content if k > i][:2]
        if w in (*spots.ANCHORS, "^") and len(after) == 2:
            found.add((w, *after))
    return found or {text or ""}


def test_signatures_are_those_of_a_plain_search(spark, rows):
    texts = [t for _, t, *_ in rows if len(t or "") < 3000] + ["the", "of the", "one", "The cat of the dog", "the of and cat dog the"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.s for r in df.select("id", spots.signatures(F.col("text")).alias("s")).collect()}
    plain = [plain_signatures(t) for t in texts]
    assert [len(got[i]) for i in range(len(texts))] == [len(p) for p in plain]
    for i in range(1, len(texts)):
        assert len(set(got[i]) & set(got[i - 1])) == len(plain[i] & plain[i - 1])


def test_long_runs_of_common_words_take_linear_time(spark):
    df = spark.range(1).select(F.concat(F.repeat(F.lit("the of "), 100_000), F.lit("cat dog")).alias("text"))
    assert df.select(F.size(spots.signatures(F.col("text")))).first()[0] == 3


def test_next_text_by_id_also_beyond_exact_doubles(spark):
    ids = [2 ** 60 + i for i in range(40)] + [-5, 7, 7, None]
    rows = [(k, f"t{i}") for i, k in enumerate(ids)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    order = [t for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
    got = {r.text: r.next_text for r in tables.with_next(df, "doc_id", "text", "next_text").collect()}
    assert got == dict(zip(order, order[1:] + order[:1]))
    assert tables.with_next(df.limit(0), "doc_id", "text", "next_text").count() == 0


def test_quality_scores_hold_on_unseen_documents(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices("river stone walks slowly under green trees while birds sing".split(), k=30))
    made = [(i, good() if i % 2 else good().upper().replace(" ", "!! "), i % 2) for i in range(120)] + [(120, None, None), (121, "", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, label int")
    model = quality.train(docs.select("doc_id", "text"), docs.where("doc_id < 80").select("doc_id", "label"), [], iterations=40)
    got = {r.doc_id: r.score for r in quality.score(docs, model, []).collect()}
    assert len(got) == 122 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == (i % 2 == 1) for i in range(80, 120)) >= 38
