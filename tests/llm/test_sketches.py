"""Near copies by sketches against brute force, and the sketches against the similarity that they stand for."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from sporeline.llm import sketches
from sporeline.llm.similarity import Rule

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_groups(rows: list[tuple], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(own)} if 0 < len(own) < words else set(zip(*[own[k:] for k in range(words)]))
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {i: (len(s), least[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: chains of edited copies, a shared passage, equal texts, NULL, empty, short and long ones."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 60, 150]))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=rng.choice([5, 9, 12, 60]))) for _ in range(25)]
    for _ in range(6):
        words = rng.choices(vocabulary, k=120)
        for _ in range(12):
            words = list(words)
            for _ in range(rng.choice([1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), None, "", " \t", "É", "é", "one two", "One  two", " ".join(rng.choices(vocabulary, k=9000))]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent", "block"), [(5, 85, 250_000), (5, 85, 600), (5, 90, 2000)])
def test_groups_match_brute_force(spark, rows, monkeypatch, words, percent, block):
    monkeypatch.setattr(sketches, "BLOCK_TOKENS", block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r["size"], r.component) for r in sketches.near_copies(docs, Rule(words, percent)).collect()}
    assert found == plain_groups(rows, words, percent)


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g h i j k l"), (4, "a b c d e f g h i j k l"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component or 0) for r in sketches.near_copies(docs).collect()) == [(0, 0), (0, 0), (4, 4)]
    assert sketches.near_copies(docs.where("doc_id < 0")).collect() == []


@pytest.mark.parametrize(("size", "shared"), [(6, 5), (40, 30), (3000, 2000)])
def test_sketches_agree_as_often_as_sets_are_alike(size, shared):
    rng = np.random.default_rng(size)
    agreed = []
    for _ in range(60):
        drawn = rng.integers(0, 2**63, 2 * size - shared, dtype=np.uint64)
        both = np.concatenate([drawn[:size], drawn[size - shared:]])
        table = sketches.sketch(both, np.array([0, size, 2 * size]))
        agreed.append((table[0] == table[1]).mean())
    assert np.mean(agreed) == pytest.approx(shared / (2 * size - shared), abs=0.03)
