"""Benchmark words in documents against a plain search."""

from __future__ import annotations

import hashlib
import re

from paxcast.llm.decontamination import benchmark_blocks, benchmark_matches, without_benchmark_quotes
from tests.llm.texts import COLUMNS, documents, words

ITEMS = {3: " ".join(words(1, 40)), 20: " ".join(words(2, 13)), 100: "Only, five words; are here!", 7: None, 8: "...", 9: " ".join(words(1, 20)), 11: "Ünï 42"}


def parts(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None) -> tuple:
    found, hit, items = parts(text), set(), set()
    for item, of_item in ITEMS.items():
        window = parts(of_item)
        for start in range(max(1, len(window) - 12) if window else 0):
            run = window[start:start + 13]
            for at in range(len(found) - len(run) + 1):
                if found[at:at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    items.add(str(item))
    return len(found), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(found)


def case() -> list[tuple]:
    first, second = words(1, 40), words(2, 13)
    texts = [None, "", "!?", ITEMS[3], ITEMS[3].upper().replace(" ", ", "), " ".join(words(5, 300)), " ".join(first[:12]),
             " ".join(words(6, 400) + first[5:18]), " ".join(words(6, 100) + first[5:30] + second + words(7, 9)), "only five words are here ünï 42 only five",
             " ".join(words(8, 30_000) + second), " ".join(second * 50), "ünï 4 2", "x ünï  42"]
    return [*enumerate(texts), (None, ITEMS[3]), (3, ITEMS[3])]


def test_matches_equal_a_plain_search(spark):
    docs = documents(spark, case()).selectExpr("*", "1 as n_hit", "'a' as item_id")
    benchmark = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    for block_bytes in (1 << 20, 100):  # one block of items, and several
        rows = benchmark_matches(docs, benchmark, block_bytes).collect()
        assert len(rows) == len(case())
        for r in rows:
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected(r.text)


def test_contaminated_documents_go(spark):
    docs = documents(spark, case()).selectExpr("*", "1 as contaminated")
    out = without_benchmark_quotes(docs, spark.createDataFrame(list(ITEMS.items()), "item_id long, text string"))
    assert out.columns == docs.columns
    assert sorted(r.text or "" for r in out.collect()) == sorted(t or "" for _, t in case() if not expected(t)[-1])


def test_repeated_benchmark_rows_are_held_once(spark):
    rows = [("a", " ".join(words(1, 30)))] * 50 + [("b", " ".join(words(2, 30)))]
    blocks = list(benchmark_blocks(spark.createDataFrame(rows, "item_id string, text string")))
    assert sorted(i for block in blocks for i in block.ids) == ["a", "b"]


def test_one_python_pass_searches_and_sums_up(spark):
    """Each further pass would hold a Python worker of its own in every task."""
    found = benchmark_matches(documents(spark, case()), spark.createDataFrame(list(ITEMS.items()), "item_id long, text string"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(spark.createDataFrame([], COLUMNS), none).count() == 0
    assert not any(r.n_hit for r in benchmark_matches(documents(spark, {1: "a b"}), none).collect())
