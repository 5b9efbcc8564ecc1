"""Toxicity scores from a lexicon that is matched with spelling mistakes allowed.

The lexicon holds word beginnings that labelled toxic documents use and clean
ones don't.  It is kept as a trie, and Levenshtein automata for all its terms run
over the trie at once: a state is the set of trie nodes still in reach with the
edits spent so far, and each state's steps are worked out once, when a word first
needs them.  Every match is then judged by the words around it: alone, next to
other matches, or inside quotation marks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the lexicon and the scale are learned from, and the most terms the lexicon keeps.
SAMPLE, MOST_TERMS = 10_000, 5_000
#: Lengths of the word beginnings considered, and the length from which a term may be misspelled once.
SHORTEST, LONGEST, FUZZY_FROM = 4, 12, 6
#: Words on either side of a match that decide whether it is a quotation or part of abuse.
CONTEXT = 6
#: Least log-likelihood ratio of a term; chance alone rarely reaches it.
EVIDENCE = 15.0

_WORDS = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"“”„«»‹›]")
_REMEMBERED = 1 << 18


def beginnings(text: str) -> set[str]:
    """The distinct word beginnings of a text; a short word stands for itself."""
    words = set(_WORDS.findall(text.lower()))
    return {w[:n] for w in words for n in range(min(SHORTEST, len(w)), min(LONGEST, len(w)) + 1)}


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(beginnings(text or ""))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))],
            names=["term", "toxic", "clean"],
        )


def _likelihood_ratio(toxic: Column, clean: Column, rate: float) -> Column:
    n = toxic + clean
    part = lambda k, share: F.when(k > 0, k * F.log(k / (n * F.lit(share)))).otherwise(0.0)
    return 2 * (part(toxic, rate) + part(clean, 1 - rate))


def learn_terms(sample: DataFrame) -> list[str]:
    """Word beginnings that mark toxic documents in ``sample`` (text, toxic), at most ``MOST_TERMS``."""
    labels = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not labels.get(1) or not labels.get(0):
        return []
    rate = labels[1] / (labels[0] + labels[1])
    counts = sample.mapInArrow(_count_beginnings, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = counts.where("toxic > 2 * clean").withColumn("ratio", _likelihood_ratio(F.col("toxic"), F.col("clean"), rate))
    rows = strong.where(F.col("ratio") >= EVIDENCE).orderBy(F.col("ratio").desc(), "term").limit(MOST_TERMS).collect()
    seen = {r["term"]: r["toxic"] for r in rows}
    # Of beginnings that the same documents use, keep the longest; drop what a kept shorter one covers.
    longer = Counter()
    for term, toxic in seen.items():
        longer[term[:-1]] = max(longer[term[:-1]], toxic)
    full = {t for t, toxic in seen.items() if longer[t] < 0.95 * toxic}
    return sorted(t for t in full if not any(t[:n] in full for n in range(1, len(t))))


class FuzzyLexicon:
    """Tells whether a word begins with a term: 2 exactly, 1 with one edit, 0 not at all."""

    def __init__(self, terms: list[str]):
        self.nodes: list[dict[str, int]] = [{}]
        self.edits = [0]  # the most edits that a term below the node allows
        self.ends: dict[int, int] = {}
        for term in terms:
            at, allowed = 0, int(len(term) >= FUZZY_FROM)
            self.edits[0] = max(self.edits[0], allowed)
            for char in term:
                if char not in self.nodes[at]:
                    self.nodes[at][char] = len(self.nodes)
                    self.nodes.append({})
                    self.edits.append(0)
                at = self.nodes[at][char]
                self.edits[at] = max(self.edits[at], allowed)
            self.ends[at] = allowed
        self.steps: dict[tuple[frozenset, str], tuple[int, frozenset]] = {}
        self.start = self._settled({(0, 0)})[1] if terms else frozenset()
        self.match = lru_cache(_REMEMBERED)(self._match)

    def _settled(self, reached: set[tuple[int, int]]) -> tuple[int, frozenset]:
        """Add nodes reached by leaving out a term's character; tell whether a term is complete."""
        for node, spent in list(reached):
            reached |= {(child, 1) for child in self.nodes[node].values() if spent == 0 and self.edits[child]}
        done = max((2 - spent for node, spent in reached if self.ends.get(node, -1) >= spent), default=0)
        return done, frozenset(reached)

    def _step(self, state: frozenset, char: str) -> tuple[int, frozenset]:
        reached = set()
        for node, spent in state:
            if char in self.nodes[node]:
                reached.add((self.nodes[node][char], spent))
            if spent == 0 and self.edits[node]:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.nodes[node].values() if self.edits[child]}
        return self._settled({(n, s) for n, s in reached if s <= self.edits[n] or s == 0})

    def _match(self, word: str) -> int:
        state, best = self.start, 0
        for char in word:
            key = (state, char)
            if key not in self.steps:
                if len(self.steps) >= _REMEMBERED:
                    self.steps.clear()
                self.steps[key] = self._step(state, char)
            done, state = self.steps[key]
            if done > best:
                best = done
            if best == 2 or not state:
                break
        return best

    def strength(self, text: str) -> tuple[float, float]:
        """Summed weight of a text's exact and of its misspelled matches, each judged by its context."""
        text = text.lower()
        kinds = {w: kind for w in set(_WORDS.findall(text)) if (kind := self.match(w))}
        if not kinds:
            return 0.0, 0.0
        words = [(m.start(), m.end(), kinds.get(m.group(), 0)) for m in _WORDS.finditer(text)]
        hits, total = [i for i, w in enumerate(words) if w[2]], {1: 0.0, 2: 0.0}
        for k, i in enumerate(hits):
            lo, hi = words[max(0, i - CONTEXT)][0], words[min(len(words) - 1, i + CONTEXT)][1]
            before, after = _QUOTES.search(text, lo, words[i][0]), _QUOTES.search(text, words[i][1], hi)
            near = any(abs(j - i) <= CONTEXT for j in hits[max(0, k - 1) : k] + hits[k + 1 : k + 2])
            total[words[i][2]] += 0.25 if before and after else 1.5 if near else 1.0
        return total[2], total[1]


@lru_cache(1)
def _lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    """The lexicon of these terms; a worker process keeps the last one, with what it remembers, for its next tasks."""
    return FuzzyLexicon(terms)


def _grade(exact: float, misspelled: float) -> int:
    """A small number for how strongly a text matches; texts of one grade share a score."""
    step = lambda x: 0 if x == 0 else 1 if x < 1 else 2 if x < 2 else 3
    return 4 * step(exact) + step(misspelled)


class ToxicityModel:
    """A lexicon and, for each grade of match, the share of toxic documents seen in training."""

    def __init__(self, terms: list[str], graded: dict[int, tuple[int, int]]):
        self.terms = terms
        total, toxic = (sum(v[i] for v in graded.values()) for i in (0, 1))
        base = (toxic + 0.5) / (total + 5)
        self.share = {g: (graded.get(g, (0, 0))[1] + base) / (graded.get(g, (0, 0))[0] + 1) for g in range(16)}

    def scorer(self):
        lexicon = _lexicon(tuple(self.terms))

        def score(text: str | None) -> float:
            exact, misspelled = lexicon.strength(text or "")
            # Within a grade, more matches rank higher without leaving it.
            return self.share[_grade(exact, misspelled)] * (1 - 0.001 * math.exp(-exact - 0.5 * misspelled))

        return score


def fit(docs: DataFrame, labels: DataFrame, only: Column | None = None) -> ToxicityModel:
    """Learn from labelled documents: at most ``SAMPLE`` of them, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored); ``only`` is a condition on
    ``doc_id`` that training documents meet.  Without labels of both kinds all texts get one score.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    if only is not None:
        known = known.where(only)
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    terms = learn_terms(sample)

    def grades(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(tuple(terms))
        for batch in batches:
            found = [_grade(*lexicon.strength(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch.column("toxic")], names=["grade", "toxic"])

    graded = sample.mapInArrow(grades, "grade long, toxic int").groupBy("grade").agg(F.count("toxic"), F.sum("toxic"))
    return ToxicityModel(terms, {r[0]: (r[1], r[2]) for r in graded.collect()})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row's whole text; null and empty texts count as texts without a match."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = sent.value.scorer()
        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that score below ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = sent.value.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(t.as_py()) < threshold for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by their checksum, is held out from training."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, fit(docs, labels, only=~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
