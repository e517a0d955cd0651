"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sporeline.llm import repeats


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch with a period, tried for each period in turn."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + q - start
                if length >= max(6, 4 * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, length, q) for (s, length), q in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_runs_match_a_search_of_every_period(letters):
    rng = random.Random(letters)
    for size in [0, 1, 5, 6, 7, 30, 200, 700]:
        for _ in range(6):
            words = [rng.randrange(letters) for _ in range(size)]
            for _ in range(rng.randrange(3)):
                period = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
                at = rng.randrange(size + 1)
                words[at:at] = (period * 12)[: rng.randint(4 * len(period), 11 * len(period) + 1)]
            got = repeats.find_periods(np.array(words, dtype=np.uint64))
            assert [tuple(r) for r in got.tolist()] == plain_runs(words)


def test_texts_of_a_slice_do_not_mix_and_odd_texts_have_no_runs(spark):
    """Made-up texts; several end or begin with the same run."""
    rng = random.Random(3)
    texts = ["no no no no no no", "no no no no no", "no no", None, "", " \n", "É b É b\tÉ b É b É  B", "x " * 30_000 + "y",
             " ".join(rng.choices("ab", k=3000)), " ".join(f"w{i}" for i in range(40)), "a b " + "c d e f g " * 9 + "c d z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r.doc_id: r.repeats for r in repeats.find_runs(docs, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if i != 7 else [(0, 30_000, 1)]
        dropped = {k for s, length, q in runs for k in range(s + q, s + length)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert repeats.find_runs(docs.where("doc_id < 0"), ["doc_id", "text"]).collect() == []
