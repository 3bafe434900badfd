"""Small documents made up for the tests, some of them odd."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(count)]


def documents(spark, texts: dict[int | None, str | None] | list[tuple]):
    """A documents table of (doc_id, text) pairs."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in pairs], COLUMNS)
