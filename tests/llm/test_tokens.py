"""Ids of whole texts against the library's own, written and read back."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from sporeline.llm import tokens


def test_ids_are_those_of_the_library(spark, monkeypatch):
    """Made-up texts: odd spaces, control strings, a long text without spaces, NULL and empty ones."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", "/nowhere"), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")
    from tokenizers import Tokenizer
    rng = random.Random(4)
    texts = ["a  b   c ", " ", "  x", "end<|endoftext|> of text <|endoftext|>", "it's 'so   　 x  y", "é è\tê \n\n z", None, "", "tail  ", "next", "w" * 5000,
             " ".join(rng.choice(["the", "cat's", "12,5", "«É»", "", "\n", "漢字"]) for _ in range(3000))]
    texts += ["".join(rng.choices("ab1' \t é.", k=40)) for _ in range(200)]
    monkeypatch.setattr(tokens, "_REMEMBERED", 500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    blocks, frequencies = tokens.write_tokens(docs, path)
    library, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in tokens.read_tokens(blocks, frequencies, payload=False).collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, got[i]["crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())), repr(text)[:60]
        start += len(ids)
