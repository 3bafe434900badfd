"""Spelling variants: words of a corpus that are one edit apart, led to their usual form.

The vocabulary is a minimal acceptor. Composed with a transducer that allows exactly one edit and
then with itself again, it accepts the pairs of words that are near. The pairs are enumerated by
initial states: two words one edit apart share either their first or their last letters, so a task
takes words that share such an end and starts where it has been read.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.llm.tables import saved

LETTERS = "a-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5  # a word's form is at least this many times as frequent

SLICE_CHARS = 1 << 20  # text searched at once
COUNTED_WORDS = 1 << 19  # distinct words that a task holds before it passes their counts on
GROUP_WORDS = 50_000  # words with the same initial state; larger groups are told apart by another letter
TASK_WORDS = 20_000


def lowered(text: str) -> str:
    """The text with A-Z, and only these, in lower case."""
    return text.encode().lower().decode()


def text_slices(text: str) -> Iterator[str]:
    """The text in slices that end where no run of letters goes on."""
    inside, start = re.compile(f"[{LETTERS}]*"), 0
    while start < len(text):
        end = inside.match(text, min(start + SLICE_CHARS, len(text))).end()
        yield text[start:end]
        start = end


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of at least ``min_length`` letters over all texts, and how often each occurs: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, found = re.compile(f"[{LETTERS}]{{{min_length},}}"), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for part in text_slices(lowered(text.as_py() or "")):
                    found.update(run.findall(part))
                    if len(found) > COUNTED_WORDS:
                        yield counted()
                        found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimal automaton of several word lists; each has its own initial state, all share the rest."""

    def __init__(self) -> None:
        self.states: list[tuple[bool, dict[str, int]]] = []
        self._known: dict[tuple, int] = {}

    def _state(self, accepts: bool, edges: dict[str, int]) -> int:
        key = (accepts, *edges.items())
        if key not in self._known:
            self._known[key] = len(self.states)
            self.states.append((accepts, edges))
        return self._known[key]

    def add(self, words: list[str]) -> int:
        """The initial state of a list of distinct words in ascending order."""
        path, last = [[False, {}]], ""
        for word in [*words, ""]:
            shared = len(commonprefix([last, word]))
            while len(path) > shared + 1:  # nothing can be added below any more
                closed = self._state(*path.pop())
                path[-1][1][last[len(path) - 1]] = closed
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] = path[-1][0] or bool(word)
            last = word
        return self._state(path[0][0] or "" in words[:1], path[0][1])

    def _common(self, one: int, other: int) -> Iterator[str]:
        """What both states accept."""
        stack = [(one, other, "")]
        while stack:
            one, other, read = stack.pop()
            (accepts, edges), (also, others) = self.states[one], self.states[other]
            if accepts and also:
                yield read
            if len(edges) > len(others):
                edges, others = others, edges
            stack += [(edges[c], others[c], read + c) for c in edges if c in others]

    def one_edit_pairs(self, start: int) -> Iterator[tuple[str, str]]:
        """Each pair of words from ``start`` that differ by one inserted, deleted or replaced letter, once."""
        stack = [(start, "")]
        while stack:  # no edit so far: both words have read the same
            state, read = stack.pop()
            edges = self.states[state][1]
            for letter, after in edges.items():
                stack.append((after, read + letter))
                for rest in self._common(after, state):
                    if not rest.startswith(letter):  # of equal letters in a row, the last counts as the inserted one
                        yield read + letter + rest, read + rest
            for (letter, after), (other, after_other) in combinations(edges.items(), 2):
                for rest in self._common(after, after_other):
                    yield read + letter + rest, read + other + rest


def _initial_states(vocabulary: DataFrame, min_length: int, group_words: int) -> DataFrame:
    """Rows (state, free, word, n): words of one state are equal but for their ``free`` part.

    Every pair of near words shares a state in which the edit lies in the free part. A crowded state
    passes its words on to the states that have read one letter more, at the front or at the back. Of
    words with two free letters or fewer it keeps a group of its own, as an edit may leave nothing more
    to share; there are few such words.
    """
    known = min_length // 2
    rows = vocabulary.select("word", "n", F.explode(F.array(
        F.struct(F.lit(known).alias("front"), F.lit(0).alias("back")),
        F.struct(F.lit(0).alias("front"), F.lit(known).alias("back")))).alias("at")).select("word", "n", "at.*")
    key = F.concat("front", F.lit(":"), F.substring("word", F.lit(1), F.col("front")), F.lit(":"),
                   F.when(F.col("back") > 0, F.expr("right(word, back)")).otherwise(""))
    free = F.length("word") - F.col("front") - F.col("back")
    ready = []
    while True:
        rows = rows.withColumn("state", key)
        crowded = saved(rows.groupBy("state").count().where(F.col("count") > group_words).select("state"), "crowded")
        if crowded.isEmpty():
            break
        ready.append(rows.join(crowded, "state", "left_anti").select("state", "word", "n", "front", "back"))
        rows = saved(rows.join(crowded, "state", "left_semi").select("state", "word", "n", "front", "back"), "crowded-words")
        ready.append(rows.where(free <= 2).withColumn("state", F.concat("state", F.lit("!"))))
        rows = rows.where(free >= 2)
        rows = saved(rows.withColumn("front", F.col("front") + 1).union(rows.withColumn("back", F.col("back") + 1))
                     .select("word", "n", "front", "back").distinct(), "longer-states")
    for part in ready:
        rows = rows.select("state", "word", "n", "front", "back").union(part)
    return rows.select("state", F.substring("word", F.col("front") + 1, free).alias("free"), "word", "n")


def near_words(vocabulary: DataFrame, min_length: int = MIN_LENGTH, group_words: int = GROUP_WORDS) -> DataFrame:
    """Rows (word, near, near_n), both ways, for words of ``vocabulary`` (word, n) that are one edit apart.

    Words must be distinct and have at least ``min_length`` letters. A pair may come more than once.
    """
    schema = "word string, near string, near_n long"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, state, group = Acceptor(), None, {}

        def found() -> pa.RecordBatch:
            columns = ([], [], [])
            for one, other in acceptor.one_edit_pairs(acceptor.add(list(group))) if len(group) > 1 else []:
                for (word, _), (near, n) in ((group[one], group[other]), (group[other], group[one])):
                    for column, value in zip(columns, (word, near, n), strict=True):
                        column.append(value)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
                                              ["word", "near", "near_n"])

        for batch in batches:
            for key, free, word, n in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if key != state:
                    if len(group) > 1:
                        yield found()
                    state, group = key, {}
                    if len(acceptor.states) > 10 * GROUP_WORDS:
                        acceptor = Acceptor()
                group[free] = (word, n)
        yield found()

    rows = _initial_states(vocabulary, min_length, group_words)
    tasks = max(vocabulary.sparkSession.sparkContext.defaultParallelism, math.ceil(2 * vocabulary.count() / TASK_WORDS))
    return rows.repartition(tasks, "state").sortWithinPartitions("state", "free").mapInArrow(pairs, schema)


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = MIN_RATIO) -> DataFrame:
    """Words of the texts with their usual form: word, form, root, n, n_near, form_n.

    Words are runs of at least ``min_length`` Latin letters, A-Z as a-z, that occur ``min_count`` times
    or more over all texts. ``n_near`` counts the words one edit away. The most frequent of them (the
    first in code-point order among equals) is the word's form if it is ``ratio`` times as frequent;
    else form and form_n are null. ``root`` follows forms to the last one. Null and empty texts have no
    words; other columns are ignored.
    """
    vocabulary = saved(word_counts(docs, min_length).where(F.col("n") >= min_count), "vocabulary")
    # A word has a bounded number of near words: some 60 for each of its letters.
    near = near_words(vocabulary, min_length).groupBy("word").agg(
        F.collect_set(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("near"))
    best = near.select("word", F.size("near").alias("n_near"), F.array_min("near").alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    return forms.join(_roots(forms, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """Rows (word, root) for words that have a form. Each round doubles the steps taken towards the root.

    Every step goes to a word ``ratio`` times as frequent, which bounds their number.
    """
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    least, most = forms.agg(F.min("n"), F.max("n")).first()
    steps = math.ceil(math.log(most / least, ratio)) + 1 if most else 0
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots
