"""Near words and their forms against plain comparisons of all pairs."""

from __future__ import annotations

import random

import pytest

from paxcast.llm import spellings
from tests.llm.texts import COLUMNS, documents


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("shortest, group_words", [(6, 1000), (6, 8), (1, 3), (3, 5)])
def test_near_words(spark, shortest, group_words):
    draw = random.Random(shortest)
    # Few letters and shared ends make many near words and crowded states.
    words = sorted({"".join(draw.choices("abé", k=draw.randint(shortest, shortest + 3))) for _ in range(150)})
    found = spellings.near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long"),
                                 shortest, group_words).collect()
    expected = {(a, b, words.index(b)) for a in words for b in words if a != b and one_edit(a, b)}
    assert expected and {tuple(r) for r in found} == expected


def test_forms_lead_to_a_root(spark, monkeypatch):
    monkeypatch.setattr(spellings, "SLICE_CHARS", 50)  # words lie across the ends of slices
    monkeypatch.setattr(spellings, "COUNTED_WORDS", 2)
    counts = {"letter": 150, "lettter": 30, "lettters": 6, "lettør": 5, "letters": 149, "Éclair": 7, "éclair": 7, "short": 99, "unusual": 4}
    texts = [" ".join([w.upper() if w.isascii() else w] * n) for w, n in counts.items()]
    docs = documents(spark, [(i, t) for i, t in enumerate([None, "", "1 2", *texts])]).selectExpr("*", "1 as word", "2 as n")
    rows = {r.word: tuple(r)[1:] for r in spellings.spelling_variants(docs).collect()}
    assert rows == {
        "letter": (None, "letter", 150, 3, None), "letters": (None, "letters", 149, 2, None),
        "lettter": ("letter", "letter", 30, 2, 150), "lettters": ("letters", "letters", 6, 2, 149),
        "lettør": ("letter", "letter", 5, 1, 150), "Éclair": (None, "Éclair", 7, 1, None), "éclair": (None, "éclair", 7, 1, None)}
    chain = {"aaaaaaaa": 125, "aaaaaaab": 25, "aaaaaabb": 5}
    rows = {r.word: r.root for r in spellings.spelling_variants(documents(spark, [(1, " ".join([w] * n)) for w, n in chain.items()])).collect()}
    assert set(rows) == set(chain) and set(rows.values()) == {"aaaaaaaa"}
    assert spellings.spelling_variants(spark.createDataFrame([], COLUMNS)).count() == 0
