"""Exact and near repetition of passages, against planted ones and a search of all runs of 50 words."""

from __future__ import annotations

import pyarrow as pa

from paxcast.llm.repeated_passages import repeated_passages, without_repeated_passages
from tests.llm.texts import documents, words


def planted() -> dict[int, str | None]:
    passages = [words(900 + i, 50 + 12 * i) for i in range(6)]
    texts: dict[int, str | None] = {i: " ".join(words(i, 150)) for i in range(40)}  # clean
    for i in range(60):
        passage = passages[i % 6]
        texts[100 + i] = " ".join(words(2 * i + 5000, 20 + i) + passage + words(2 * i + 5001, 70 - i))
    texts |= {200: None, 201: "", 202: "short", 203: " ".join(words(1, 49)), 204: " ".join(words(77, 60) * 3), 205: " ".join(words(8, 30_000))}
    texts[206] = "X " + texts[205][:3000]
    return texts


def repeated_words(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """Positions inside a run of 50 words that a document with a smaller id holds."""
    seen: dict[tuple, int] = {}
    out: dict[int, set[int]] = {}
    for i in sorted(texts):
        found = (texts[i] or "").lower().split()
        for at in range(len(found) - 49):
            if seen.setdefault(tuple(found[at:at + 50]), i) != i:
                out.setdefault(i, set()).update(range(at, at + 50))
    return out


def test_repeated_passages_equal_a_search_of_all_runs(spark):
    texts = planted()
    rows = repeated_passages(documents(spark, texts)).collect()
    found: dict[int, set[int]] = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    expected = repeated_words(texts)
    assert found.keys() == expected.keys()
    assert found == expected
    assert all(r.kept_doc_id < r.doc_id for r in rows)


def test_repeats_are_found_around_a_notice_that_many_texts_hold(spark):
    notice = words(61, 35)
    texts = {i: " ".join(words(7000 + i, 30) + notice + words(8000 + i, 30)) for i in range(300)}
    for i in range(40):  # two texts share 15 rare words and the notice
        for copy in (100, 200):
            texts[copy + i] = " ".join(words(9000 + copy + i, 20) + words(9500 + i, 15) + notice + words(9800 + copy + i, 20))
    rows = repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.kept_doc_id) for r in rows} == {(200 + i, 20, 50, 100 + i) for i in range(40)}


def test_one_copy_of_each_passage_stays(spark):
    texts = planted()
    docs = documents(spark, [*texts.items(), (None, texts[100]), (100, texts[100])]).withColumnRenamed("source", "first_word")
    out = without_repeated_passages(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    left = {r.doc_id: r.text for r in rows if r.doc_id is not None}
    assert len(rows) == len(texts) + 2 and not repeated_words(left)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert all(left[i] == texts[i] for i in [*range(40), *range(100, 106), 200, 201, 202, 203, 204])
    for number in range(6):
        assert sum(" ".join(words(900 + number, 50 + 12 * number)) in (t or "") for t in left.values()) == 1
