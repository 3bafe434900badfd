"""Near-duplicate groups against a comparison of every pair of texts."""

from __future__ import annotations

import random
import re

from paxcast.llm.components import connected_components
from paxcast.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.texts import COLUMNS, documents, words


def shingles(text: str | None, size: int) -> set[tuple]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def smallest_reachable(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def edited(text: list[str], draw: random.Random, edits: int) -> str:
    out = list(text)
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"new{draw.randrange(10**6)}"
    return " ".join(out)


def case() -> dict[int, str | None]:
    draw = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "one", 5: "one two", 6: "Éa b c d e"}
    for family in range(12):
        base = words(family, 120)
        for copy in range(8):  # few to many edits: some copies are alike only through others
            texts[draw.randrange(100, 10**9)] = edited(base, draw, copy)
    chain = words(99, 200)
    for step in range(12):  # each like the next, the ends unlike each other
        texts[20 + step] = " ".join(words(1000 + step, 4 * step) + chain[4 * step:])
    texts[7] = " ".join(words(7, 30_000))
    texts[8] = texts[7].upper()
    texts[9] = "same " * 500
    texts[10] = "same " * 700
    return texts


def test_groups_equal_comparison_of_all_pairs(spark):
    texts = case()
    for size in (4, 5):
        rows = near_duplicates(documents(spark, texts), size).collect()
        expected = smallest_reachable(texts, size)
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t, size)) for i, t in texts.items()}
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_group_of_copies_in_blocks(spark):
    base, draw = words(1, 150), random.Random(2)
    texts = {i: edited(base, draw, 3 + i % 4) for i in range(700)}
    rows = near_duplicates(documents(spark, texts), 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(texts, 4)


def test_one_document_of_each_group_stays(spark):
    base = " ".join(words(3, 60))
    docs = documents(spark, [(5, base), (2, base), (2, base), (9, " ".join(words(4, 60))), (None, base), (None, None), (7, None)])
    docs = docs.withColumn("kept", docs.text).withColumn("component_id", docs.text)
    out = without_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in out.collect()) == [-1, -1, 2, 7, 9]


def test_rows_that_repeat_an_id_are_linked(spark):
    one, two = " ".join(words(1, 50)), " ".join(words(2, 50))
    rows = near_duplicates(documents(spark, [(4, one), (4, two), (1, one), (8, two)])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(4, 1), (1, 1), (8, 1)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0
    assert without_near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {901: 900}
