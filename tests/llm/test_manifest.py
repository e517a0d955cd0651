"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sporeline.llm import manifest

ROWS = "doc_id long, source string, text string, path string, item string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The top of the leaves and, for each, its siblings from the leaf up."""
    proofs, nodes, at = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            run = own // 16 * 16
            proofs[i] += "".join(n for k, n in enumerate(nodes[run:run + 16], run) if k != own)
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
        at = [own // 16 for own in at]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict[int, tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        told = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]]
        groups.setdefault(row[1], []).append((row[0], digest("".join(told))))
    tops = [tree([leaf for _, leaf in leaves]) for leaves in groups.values()]
    root, above = tree([top for top, _ in tops])
    return {i: (leaf, top, root, digest(below + over)) for leaves, (top, proofs), over in zip(groups.values(), tops, above)
            for (i, leaf), below in zip(leaves, proofs)}


def proved(spark, rows):
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    docs = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return manifest.prove(docs, "source", ["doc_id"], "leaf")


@pytest.fixture(scope="module")
def rows():
    """Made up: sources of 1, 2, 16, 17, 256, 257 and 4,100 rows, NULL and empty names, ids beyond 2**53."""
    sizes = {None: 17, "": 1, "a": 256, "B": 257, "é": 2, "hot": 4100, "z": 16, **{f"s{i:03d}": 1 for i in range(20)}}
    out = []
    for source, size in sizes.items():
        out += [(2**60 + len(out) + k, source, None if k % 5 == 0 else f"Text É {k % 3}", "clash", "clash") for k in range(size)]
    return out


def test_roots_and_proofs_match_a_plain_tree(spark, rows):
    found = proved(spark, rows).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof.path"))).withColumn(
        "changed", manifest.fold(F.sha2(F.lit("x"), 256), F.col("proof.path"))).withColumn("path_digest", manifest.path_digest(F.col("proof.path")))
    got = found.select("doc_id", "leaf", "proof.subroot", "proof.root", "path_digest", "folded", "changed", "path", "item").collect()
    want = expected(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.path_digest) for r in got} == want
    assert all(r.folded == r.root != r.changed and r["path"] == r["item"] == "clash" for r in got)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = proved(spark, [(1, None, None, "", "")]).first()
    assert one.leaf == one.proof.subroot == one.proof.root and one.proof.path == []
    assert proved(spark, []).collect() == []


def test_repeated_rows_are_leaves_of_their_own(spark):
    twice = proved(spark, [(1, "a", "t", "", "")] * 2).collect()
    assert len(twice) == 2 and {r.proof.root for r in twice} == {digest(twice[0].leaf * 2)}
