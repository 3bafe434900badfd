"""Manifests of small tables against a tree hashed in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paxcast.llm import manifest
from tests.llm.texts import COLUMNS, documents


def tree(nodes: list[str], width: int) -> str:
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i:i + width]).encode()).hexdigest() for i in range(0, len(nodes), width)]
    return nodes[0]


@pytest.mark.parametrize("width, levels", [(2, 10), (2, 2), (3, 1), (4, 2)])
def test_roots_and_proofs(spark, monkeypatch, width, levels):
    monkeypatch.setattr(manifest, "WIDTH", width)
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", width ** levels)
    sizes = {None: 1, "de": 2, "en": 71, "é": 16}
    leaves = [(g, i, sha256(f"{g}{i}".encode()).hexdigest(), "x") for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(leaves[::-1], "lang string, doc_id long, leaf string, root string")
    rows = manifest.with_proofs(frame).withColumn("again", manifest.folded("leaf", "steps")).collect()
    subroots = {g: tree([leaf for h, _, leaf, _ in leaves if h == g], width) for g in sizes}
    assert len(rows) == len(leaves) and {(r.lang, r.subroot) for r in rows} == set(subroots.items())
    assert {r.root for r in rows} == {r.again for r in rows} == {tree([subroots[g] for g in sizes], width)}


def test_odd_documents(spark):
    rows = [(None, None), (None, "x"), (3, "same"), (3, "same"), (4, ""), (5, "é" * 100_000)]
    docs = documents(spark, rows).withColumn("steps", F.lit(1)).withColumn("place", F.lit(2))
    found = manifest.with_proofs(manifest.document_leaves(docs)).withColumn("again", manifest.folded("leaf", "steps"))
    assert found.where("again = root").count() == len(rows) and found.select("root").distinct().count() == 1
    moved = manifest.with_proofs(manifest.document_leaves(docs.repartition(3, "text")))
    assert moved.first().root == found.first().root
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 4, " ").otherwise(F.col("text")))
    assert manifest.with_proofs(manifest.document_leaves(changed)).first().root != found.first().root
    digest = docs.where("doc_id = 4").select(manifest.row_digest("doc_id", "text", F.lit(None))).first()[0]
    assert digest == sha256(b"1:40:-").hexdigest()
    assert manifest.with_proofs(manifest.document_leaves(spark.createDataFrame([], COLUMNS))).count() == 0
