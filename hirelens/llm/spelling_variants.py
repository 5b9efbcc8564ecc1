"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The words are recognised by an automaton; composed with a transducer that makes exactly one edit, and with
the automaton again, it accepts the pairs that are one edit apart.  Two such words share their first or their
last half, so the composition falls apart into independent ones that start in the state behind a
shared half.  Spark deals these initial states to tasks; each task builds one minimal automaton of what can
follow its initial states and enumerates the accepted pairs from there.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.tables import pin

#: Runs of Latin letters, in characters of one or two bytes.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: A word counts with this many characters and occurrences; a more common neighbour is its form if it occurs this many times as often.
CHARACTERS, OCCURRENCES, TIMES = 6, 5, 5
#: One word of this many, chosen by hash, loses a character: made-up typing errors to measure recovery with.
TYPOS = 199


def vocabulary(docs: DataFrame, typos: int | None = None) -> DataFrame:
    """Words with enough characters and occurrences (``n``).

    Case is folded for A to Z only.  With ``typos``, one of so many occurrences, chosen by a hash of document
    and word, loses one character first.
    """
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS})"))
    rows = docs.select("doc_id", F.explode_outer(runs).alias("word")).where(F.length("word") >= CHARACTERS)
    word = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    if typos:
        rows = rows.withColumn("word", word).withColumn("hash", F.crc32(F.concat_ws(":", "doc_id", "word").cast("binary")))
        at = (F.col("hash") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        word = F.when(F.col("hash") % typos == 0, shorter).otherwise(F.col("word"))
    counts = rows.select(word.alias("word")).where(F.length("word") >= CHARACTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= OCCURRENCES)


class Acceptor:
    """A minimal automaton of words added under an initial state each.

    States with the same continuations are one state, also across initial states.  ``arcs[state]`` maps a
    character to the next state; the empty character marks the end of a word.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]
        self._same: dict[tuple, int] = {(): 0}
        self._shared: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str]) -> int:
        """The state that accepts exactly these sorted, distinct words."""
        return self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], low: int, high: int, depth: int) -> int:
        arcs = {}
        if low < high and len(words[low]) == depth:
            arcs[""] = 0
            low += 1
        while low < high:
            char, end = words[low][depth], low + 1
            while end < high and words[end][depth] == char:
                end += 1
            arcs[char] = self._state(words, low, end, depth + 1)
            low = end
        key = tuple(arcs.items())
        if key not in self._same:
            self._same[key] = len(self.arcs)
            self.arcs.append(arcs)
        return self._same[key]

    def _both(self, a: int, b: int) -> list[str]:
        """What both states accept: the composition once its edit is made."""
        if a == b:
            return list(self._accepted(a))
        key = (a, b) if a < b else (b, a)
        if key not in self._shared:
            x, y = self.arcs[a], self.arcs[b]
            self._shared[key] = [c + rest for c in x if c in y for rest in ([""] if c == "" else self._both(x[c], y[c]))]
        return self._shared[key]

    def _accepted(self, state: int) -> Iterator[str]:
        for c, to in self.arcs[state].items():
            yield from [""] if c == "" else (c + rest for rest in self._accepted(to))

    def one_edit(self, state: int, read: str = "") -> Iterator[tuple[str, str]]:
        """Pairs that the composition accepts from an initial state; replaced characters give each pair once,
        an insertion gives the shorter word first."""
        arcs = [(c, to) for c, to in self.arcs[state].items() if c]
        for i, (a, after_a) in enumerate(arcs):
            for b, after_b in arcs[i + 1 :]:
                for rest in self._both(after_a, after_b):
                    yield read + a + rest, read + b + rest
            for rest in self._both(state, after_a):
                if not rest.startswith(a):  # of equal characters in a row, the last counts as inserted
                    yield read + rest, read + a + rest
            yield from self.one_edit(after_a, read + a)


def _initial_states(words: DataFrame) -> DataFrame:
    """Each word's halves that lead to an initial state, with the rest of the word.

    Pairs are looked for under the length of their shorter word, so a word also goes under one less than its own.
    For a shared end, the rest is turned around.
    """
    rows = words.withColumn("own", F.length("word")).withColumn("size", F.explode(F.array("own", F.col("own") - 1)))
    half = F.floor(F.col("size") / 2).cast("int")
    rows = rows.select("word", "n", "own", "size", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends"), half.alias("half"))
    shared = F.when(F.col("ends"), F.col("size") - F.col("half")).otherwise(F.col("half"))
    facing = F.when(F.col("ends"), F.reverse("word")).otherwise(F.col("word"))
    rows = rows.withColumn("shared", shared).withColumn("facing", facing)
    return rows.select(
        "size", "ends", F.substring("facing", F.lit(1), F.col("shared")).alias("start"),
        F.substring("facing", F.col("shared") + 1, F.col("own")).alias("rest"), "n",
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (columns ``word`` and ``n``) that are one edit apart, in both directions: ``word``, ``near``, ``near_n``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, group, rests, pairs = Acceptor(), None, {}, []

        def accepted():
            size, ends, start = group
            for a, b in acceptor.one_edit(acceptor.add(list(rests))):
                if min(len(a), len(b)) + len(start) != size:
                    continue  # both are longer; they also meet under their own length
                one, other = start + a, start + b
                if ends:
                    one, other = one[::-1], other[::-1]
                    if one[: size // 2] == other[: size // 2]:
                        continue  # they also meet behind their shared first half
                yield one, other, rests[b]
                yield other, one, rests[a]

        def table(rows):
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

        for batch in batches:
            for size, ends, start, rest, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (size, ends, start) != group:
                    if len(rests) > 1:
                        pairs.extend(accepted())
                    group, rests = (size, ends, start), {}
                    if len(acceptor.arcs) > 500_000:  # states of finished groups are only kept to be shared
                        acceptor = Acceptor()
                rests[rest] = n
            yield table(pairs)
            pairs = []
        if len(rests) > 1:
            pairs.extend(accepted())
        yield table(pairs)

    key = ["size", "ends", "start"]
    dealt = _initial_states(words).repartition(*key).sortWithinPartitions(*key, "rest")
    return dealt.mapInArrow(work, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each word its form: the most common word one edit away, if that is much more common; and its root.

    ``words`` has distinct words and their occurrences ``n``.  Ties go to the first in code-point order.  The root is
    reached by following forms until a word has none; occurrences grow at each step, so few steps lead there.
    """
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most")
    )
    rows = words.join(near, "word", "left")
    common = -F.col("most.less") >= TIMES * F.col("n")
    rows = pin(
        rows.select(
            "word", F.when(common, F.col("most.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("most.less")).alias("form_n"),
        )
    )
    links = pin(rows.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each pass doubles the steps that a link spans
        further = links.toDF("root", "next")
        longer = pin(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return rows.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which are given typing errors."""
    return spelling_variants(pin(vocabulary(spark.read.parquet(f"{root}/documents.parquet"), TYPOS)))
