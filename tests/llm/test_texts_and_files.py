"""Round trips of pieces, token files and archives; fingerprints, quality and URL verdicts on small rows."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paxcast.llm import fingerprints, pieces, quality, token_files, url_filter, warc
from tests.llm.texts import COLUMNS, documents, words

TEXTS = [None, "", " ", "a", "  two  spaces ", "Line\nbreak\ttab", "Ünïcödé 漢字 🙂 x\u00a0y\x1cz", "word " * 3000, " ".join(words(1, 20_000)), "don't; <|endoftext|>", "same", "same", "e\u0301 \u0301"]


def test_pieces_round_trip(spark):
    model = pieces.model_bytes()
    docs = documents(spark, list(enumerate(TEXTS))).selectExpr("*", "'x' as piece_ids", "'y' as decoded")
    rows = pieces.with_decoded_text(pieces.with_pieces(docs, model), model).collect()
    assert [r.decoded for r in sorted(rows, key=lambda r: r.doc_id)] == [t or "" for t in TEXTS]
    both = pieces.with_pieces(docs, model, decoded=True).collect()
    assert {r.doc_id: (r.piece_ids, r.decoded) for r in both} == {r.doc_id: (r.piece_ids, r.decoded) for r in rows}
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert all(library.decode(r.piece_ids) == (r.text or "") for r in rows)
    assert pieces.with_pieces(spark.createDataFrame([], COLUMNS), model).count() == 0


def test_ids_equal_the_merges_of_the_model(spark, sf_small):
    model = pieces.model_bytes()
    library, made = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
    spaced = [" " * count + text for count in range(40) for text in ("", "a", "the  end ", "\n\n", "=" * count)]
    texts = [t or "" for t in TEXTS] + spaced + ["ab" * 200, "1234567890" * 9, "<s></s><0x41>"] + words(8, 3000)
    texts += [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    wrong = [t for t in texts if np.frombuffer(made.encode(t), np.int32).tolist() != library.encode(t)]
    assert not wrong


def likelihood_model(scores: dict[str, float]) -> bytes:
    """A model file with these pieces after the unknown one, in the format's own encoding, for the test."""
    def field(number: int, kind: int, value: bytes) -> bytes:
        return bytes([number << 3 | kind]) + (bytes([len(value)]) if kind == 2 else b"") + value

    def piece(text: str, score: float, kind: int) -> bytes:
        return field(1, 2, field(1, 2, text.encode()) + field(2, 5, struct.pack("<f", score)) + field(3, 0, bytes([kind])))

    settings = field(2, 2, field(3, 0, b"\x01")) + field(3, 2, field(4, 0, b"\x00"))
    return piece("<unk>", 0, 2) + b"".join(piece(p, s, 1) for p, s in scores.items()) + settings


def test_segments_of_a_likelihood_model_have_the_best_score():
    letters = "abcdefghijklmnop"
    parts = {w[:n] for w in words(3, 150) for n in (2, 3, 4) if len(w) >= n}
    scores = {pieces.SPACE: -3.25} | {c: -6.5 - i / 7 for i, c in enumerate(letters)} | {p: -7.1 - i / 40 for i, p in enumerate(sorted(parts))}
    model = likelihood_model(scores)
    library, made = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
    total = lambda ids: sum(map(library.get_score, ids))
    for word in words(4, 2000):  # "lll" has two best segmentations, so the scores are compared
        found = made.segment(pieces.SPACE + word)
        assert library.decode(found) == word and total(found) == pytest.approx(total(library.encode(word)))


def test_token_files(spark, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        description = file.read()
    rows = [(len(TEXTS) - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "again")]
    token_files.write_token_files(documents(spark, rows).selectExpr("*", "1 as tokens"), description, f"{scratch_dir}/t")
    found = token_files.token_index(spark, f"{scratch_dir}/t").collect()
    tokenizer, start = Tokenizer.from_str(description), 0
    expected = []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    token_files.write_token_files(spark.createDataFrame([], COLUMNS), description, f"{scratch_dir}/e")
    assert token_files.token_index(spark, f"{scratch_dir}/e").count() == 0


@pytest.mark.parametrize("file", [token_files.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(spark, sf_small, file):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        description = source.read()
    texts = ["x<|endoftext|>y", "It's DON'T ''s 12a3 _a_ \u00d7\u00f7 \u00aa\u00b2\u00b3", "\u0130stanbul \u03a3\u03b1\u03c2 \u017f", "a b\x85c\x1cd", "e\u0301a \u212b \u212a",
             "\u00c0\u00c9\u00d7\u00e9\u00f7\u00e0", "a\tb\x00c"] + [t or "" for t in TEXTS]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    whole = Tokenizer.from_str(description).encode_batch_fast(texts, add_special_tokens=False)
    assert token_files.token_ids([*texts, None], description) == [*[np.array(found.ids, np.uint32).tobytes() for found in whole], b""]


def test_archives_round_trip(spark, scratch_dir):
    long, other = "<p>é</p>" * 200, "<b>x</b>" * 5000
    pages = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", long), (7, "u", long),
             (8, "u", other), (None, "u", other), (9, "u", "\r\n\r\nWARC/1.1\r\n" * 100), (2, "u", other)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    manifest = warc.write_archives(table, f"{scratch_dir}/w", roll_bytes=2000)
    found = sorted(map(tuple, warc.read_archives(manifest, f"{scratch_dir}/w").collect()), key=str)
    last = {t: max(p for p, _, h in pages if p is not None and h == t) for t in (long, other)}
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = html in last and page is not None and page < last[html]
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None))
    assert found == sorted(expected, key=str)
    empty = warc.write_archives(table.limit(0), f"{scratch_dir}/e")
    assert warc.read_archives(empty, f"{scratch_dir}/e").count() == 0


def test_fingerprints(spark):
    base = "\n".join(" ".join(words(i, 40)) for i in range(8))
    turned = "\n".join(reversed(base.split("\n")))
    rows = [(1, base), (2, turned), (3, base), (4, None), (5, ""), (6, " ".join(words(9, 20_000))), (7, "aé🙂b c"), (7, "aé🙂b c"), (None, "no id"), (9, "x")]
    found = fingerprints.compare_with_edits(documents(spark, rows).selectExpr("*", "1 as lanes")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[3].fingerprint and by_id[1].near_next == 1
    assert by_id[4].fingerprint == by_id[5].fingerprint and len({r.fingerprint for r in found}) == 6
    order = [(None, "no id"), *[(i, t or "") for i, t in rows if i and i != 7], (7, "aé🙂b c")]
    order = sorted(order, key=lambda r: (r[0] is not None, r[0] or 0))
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (by_id[i].n_chars, by_id[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert by_id[6].near_next < 0.4 < by_id[6].near_edited < 1
    assert fingerprints.compare_with_edits(spark.createDataFrame([], COLUMNS)).count() == 0


def test_quality_on_held_out_documents(spark, sf_small):
    rows = quality.document_quality(spark, sf_small).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    judged = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, label in judged if label == k] for k in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > 0.95
    odd = quality.with_quality(documents(spark, list(enumerate(TEXTS))).selectExpr("*", "1 as score"), quality.fit_trees(np.zeros((0, 1)), np.zeros(0)))
    assert {r.score for r in odd.collect()} == {0.5}
    learnt = quality.learn_quality(documents(spark, list(enumerate(TEXTS))), spark.createDataFrame([(3, 1), (8, 0), (0, 0), (None, 1), (4, None)], "doc_id long, quality int"))
    assert all(0 <= s <= 1 for s in [r.score for r in quality.with_quality(documents(spark, list(enumerate(TEXTS))), learnt).collect()])


def test_url_rules_and_model(spark):
    cases = {
        None: ("", "", None, None), "no scheme.com/en/": ("", "", None, None), "http://A.Example.COM/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "x://example.com/de": ("example.com", "/de", "com/", "allow"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "x://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"), "x://a.net/en/": ("a.net", "/en/", None, None),
        "x://a.net?/es/": ("a.net", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.url_verdicts(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule) and rows[i].verdict == (verdict or rows[i].verdict)
        assert rows[i].verdict in ("allow", "block")
    kinds = [("casino-pills", "block"), ("library-books", "allow")]
    known = spark.createDataFrame([(f"http://{w}.{kind}.org/{w}", v) for kind, v in kinds for w in words(5, 60)], "url string, verdict string")
    new = spark.createDataFrame([(i, f"http://{w}.{kinds[i % 2][0]}.org/") for i, w in enumerate(words(6, 40))], "page_id long, url string")
    assert all(r.verdict == kinds[r.page_id % 2][1] for r in url_filter.url_verdicts(new, labelled=known).collect())
    assert url_filter.url_verdicts(pages.limit(0)).count() == 0


def test_a_rare_label_is_learned(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLE_ROWS", 20)
    # URLs made up for the test: 4 blocked ones among 2,000.
    known = [(f"https://site{i}.org/news/{i}", "allow") for i in range(2000)] + [(f"https://spam{i}.biz/casino/{i}", "block") for i in range(4)]
    pages = spark.createDataFrame([(1, "https://spam77.biz/casino/77"), (2, "https://site5000.org/news/5000")], "page_id long, url string")
    rows = url_filter.url_verdicts(pages, rules=[("com", "/", "allow")], labelled=spark.createDataFrame(known, "url string, verdict string")).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "block", 2: "allow"}
