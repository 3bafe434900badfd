"""Text to SentencePiece ids and back.

An Aho-Corasick automaton over the pieces reports every piece that ends at a character, shorter
ones through its output links; one pass relaxes the best score of each position from them. Models
that merge pairs get the same pass: there a piece may only follow one that merging would leave
apart from it, which exactly one piece per position does, so the ids are the model's own. No piece
spans two words, so each distinct word is segmented once and then looked up.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from paxcast.llm.tables import schema_with
from paxcast.llm.words import text_chunks
from paxcast.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
KEPT_WORDS = 300_000  # words remembered by a task; beyond that it starts anew


class Followers(dict):
    """Of the pieces asked for, by id, whether merging leaves them apart from the piece before them."""

    def __init__(self, pieces: Pieces, before: str):
        super().__init__()
        self.pieces, self.before = pieces, before

    def __missing__(self, i: int) -> bool:
        self[i] = apart = self.pieces.stays_apart(self.before, self.pieces.names[i])
        return apart


class Pieces(dict):
    """Ids, as packed 32-bit numbers, of the words asked for; built from a model file's content.

    Scores that are all whole numbers are the ranks of a pair-merge model, others log-likelihoods.
    """

    def __init__(self, model: bytes):
        super().__init__()
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        usable = [i for i in ids if not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i) or source.is_byte(i))]
        self.names = {i: source.id_to_piece(i) for i in usable}
        scores = {piece: source.get_score(i) for i, piece in self.names.items()}
        self.merges = scores if all(float(s).is_integer() for s in scores.values()) else None
        # How merging makes each piece's last and first part: the parts from the whole piece down to a character.
        self.endings: dict[str, list[tuple[str, float]]] = {}
        self.beginnings: dict[str, list[tuple[str, float]]] = {}
        if self.merges:
            self._replay_merges()
        self.automaton = ahocorasick.Automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        for i, piece in self.names.items():
            if not self.merges or piece in self.endings:
                score, followers = (0.0, Followers(self, piece)) if self.merges else (scores[piece], None)
                self.automaton.add_word(piece, (len(piece), i, score, followers))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - 10
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in ids if source.is_byte(i)}
        self.parts = [b""] * len(ids)
        for i, piece in self.names.items():
            self.parts[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.parts[i] = bytes([value])

    def _replay_merges(self) -> None:
        """Find the two parts that each piece is merged from; pieces that merging never makes stay out."""
        for piece, score in sorted(self.merges.items(), key=lambda p: (len(p[0]) > 1, -p[1], len(p[0]))):
            if len(piece) == 1:
                self.endings[piece] = self.beginnings[piece] = [(piece, math.inf)]
            for cut in range(len(piece) - 1, 0, -1):
                left, right = piece[:cut], piece[cut:]
                if left in self.endings and right in self.endings and self.stays_apart(left, right, score):
                    self.endings[piece] = [(piece, score), *self.endings[right]]
                    self.beginnings[piece] = [(piece, score), *self.beginnings[left]]
                    break

    def stays_apart(self, left: str, right: str, until: float = -math.inf) -> bool:
        """Whether no merge above the score ``until`` crosses the border between two pieces.

        Merges are undone from the last one back; at each state a merge across the border must not
        come before the one undone. Of equal scores the leftmost merge comes first.
        """
        ending, beginning, i, j = self.endings[left], self.beginnings[right], 0, 0
        while True:
            across = self.merges.get(ending[i][0] + beginning[j][0])
            if across is not None and across > until:
                return False
            if ending[i][1] < beginning[j][1]:
                until, i = ending[i][1], i + 1
            elif beginning[j][1] < math.inf:
                until, j = math.nextafter(beginning[j][1], -math.inf), j + 1
            else:
                return True

    def segment(self, word: str) -> list[int]:
        """Ids of the best segmentation; the byte ids of unknown characters."""
        best, back = [0.0] + [-math.inf] * len(word), [(0, -1, 0.0, None)] * (len(word) + 1)
        for last, piece in self.automaton.iter(word) if self.single.issuperset(word) else self._with_unknown(word):
            size, i, score, _ = piece
            start = last + 1 - size
            total = best[start] + score
            if total > best[last + 1]:
                followers = back[start][3]
                if followers is None or i < 0 or followers[i]:
                    best[last + 1], back[last + 1] = total, piece
        out, end = [], len(word)
        while end:
            size, i, _, _ = back[end]
            out += [i] if i >= 0 else [self.bytes[b] for b in reversed(word[end - 1].encode())]
            end -= size
        return out[::-1]

    def _with_unknown(self, word: str) -> list[tuple[int, tuple]]:
        """The automaton's findings, and one of its own for each character that is no piece."""
        unknown = [(at, (1, -1, self.unknown, None)) for at, character in enumerate(word) if character not in self.single]
        return sorted([*self.automaton.iter(word), *unknown], key=lambda found: found[0])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.forget()
        self[word] = ids = np.array(self.segment(word), np.int32).tobytes()
        return ids

    def forget(self) -> None:
        """Free the memory of the words seen so far."""
        self.clear()
        for _, _, _, followers in self.automaton.values() if self.merges else ():
            followers.clear()

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; a space is put before it, as the models expect."""
        if not text:
            return b""
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = re.findall(f"{SPACE}+[^{SPACE}]*", (" " + text).replace(" ", SPACE))
        else:
            words = [SPACE + w for w in text.replace(SPACE, " ").split(" ")]
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.parts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@cache
def _pieces(model: bytes) -> Pieces:
    """One per Python worker."""
    return Pieces(model)


def model_bytes(folder: str | None = None) -> bytes:
    """The model file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def with_pieces(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """The documents with ``piece_ids`` (array of int) appended, or replaced; none for null and empty texts.

    A literal U+2581 is encoded as the space that it stands for in the model. With ``decoded`` the text
    that the ids spell is appended too, as ``with_decoded_text`` does, without another pass.
    """
    docs = docs.drop("piece_ids", *["decoded"] * decoded)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for chunk in text_chunks(batches, "text"):
            packed = [pieces.encode(t or "") for t in chunk["text"].to_pylist()]
            bounds = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            texts = [pa.array([pieces.decode(np.frombuffer(p, np.int32)) for p in packed], pa.string())] if decoded else []
            yield pa.RecordBatch.from_arrays([*chunk.columns, ids, *texts],
                                             [*chunk.schema.names, "piece_ids", *["decoded"] * decoded])
        pieces.forget()  # the worker waits for other tasks, which need the memory

    schema = schema_with(docs, "piece_ids", ArrayType(IntegerType()))
    return docs.mapInArrow(encode, schema.add("decoded", StringType()) if decoded else schema)


def with_decoded_text(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents with ``decoded``, the text that their ``piece_ids`` spell, appended or replaced."""
    docs = docs.drop("decoded")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, bounds = part["piece_ids"].flatten().to_numpy(), np.cumsum([0, *part["piece_ids"].value_lengths().fill_null(0).to_pylist()])
                texts = [pieces.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return docs.mapInArrow(decode, schema_with(docs, "decoded", StringType()))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piece ids, their number, and the text decoded from them."""
    model = model_bytes()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_decoded_text(with_pieces(docs, model).drop("text"), model).withColumn("n_pieces", F.size("piece_ids"))
