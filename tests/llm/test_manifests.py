"""Merkle manifests against a plain recursive tree.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from payweek.llm.manifests import build_manifest, folded, proofs, row_digest, siblings_digest
from payweek.scratch import RunTables


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def own_digest(*values) -> str:
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the nodes, and for each one its siblings' digests, from below."""
    above = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, spot in enumerate(at):
            run = nodes[spot // 16 * 16:spot // 16 * 16 + 16]
            above[i] += run[:spot % 16] + run[spot % 16 + 1:]
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [x // 16 for x in at]
    return nodes[0], above


def expected(rows):
    by_source = {}
    for doc_id, source, text in rows:
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, own_digest(doc_id, source, text), doc_id))
    order = sorted(by_source, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([x[2] for x in sorted(by_source[s], key=lambda x: x[:3])]) for s in order]
    root, above = tree([x[0] for x in trees])
    out = []
    for s, (subroot, siblings), upper in zip(order, trees, above):
        for (*_, digest, doc_id), own in zip(sorted(by_source[s], key=lambda x: x[:3]), siblings):
            out.append((str(doc_id), digest, subroot, root, sha("".join(own + upper))))
    return sorted(out)


def found(spark, rows, name="manifest"):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    leaves = docs.select("doc_id", "source", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("digest"),
                         F.lit("x").alias("children"), F.lit(1).alias("height"))
    manifest = build_manifest(leaves, RunTables(spark, name))
    shown = proofs(manifest, RunTables(spark, name)).select("*", folded(F.col("leaf.digest"), F.col("path")).alias("back"), siblings_digest(F.col("path")).alias("proof"))
    got = shown.collect()
    assert all(x.back == manifest.root for x in got)
    return manifest, sorted((str(x.leaf.doc_id), x.leaf.digest, x.subroot, manifest.root, x.proof) for x in got)


SIZES = [{"a": 1}, {None: 300, "": 17, "a": 16, "é": 1, "B": 2}, {f"s{i}": 1 + i % 3 for i in range(20)}]


@pytest.mark.parametrize("sizes", SIZES)
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(1000 * i + j * 3 % 1000, source, f"text {j} ß") for i, (source, n) in enumerate(sizes.items()) for j in range(n)]
    assert found(spark, rows)[1] == expected(rows)


def test_repeated_rows_and_nulls_are_leaves(spark):
    rows = [(1, "a", "t")] * 40 + [(None, "a", None)] * 3 + [(None, None, ""), (2, None, "x" * 100_000)]
    assert found(spark, rows)[1] == expected(rows)


def test_some_leaves_and_changed_ones(spark):
    rows = [(i, "ab"[i % 2], f"t{i}") for i in range(80)]
    manifest, everything = found(spark, rows)
    some = proofs(manifest, RunTables(spark, "some"), manifest.rows.where("doc_id in (3, 40, 41)"))
    shown = some.select("leaf.doc_id", siblings_digest(F.col("path")).alias("proof"), folded(F.sha2("leaf.digest", 256), F.col("path")).alias("back"))
    got = shown.collect()
    assert {(str(x.doc_id), x.proof) for x in got} == {(x[0], x[4]) for x in everything if x[0] in ("3", "40", "41")}
    assert len(got) == 3 and all(x.back != manifest.root for x in got)


def test_no_rows(spark):
    manifest, got = found(spark, [])
    assert manifest.root is None and got == []
