"""Bigram language model whose pair counts live in a log-frequency Bloom filter.

A word pair seen ``c`` times is stored once for each power of two up to ``c``; a
lookup probes one power after the other until one is missing, and so finds the
count rounded down.  Word counts are kept exactly.  The probability of a word
``w`` after ``h`` is ``(count(h w) + mu * p(w)) / (count(h) + mu)``, with ``p`` the
smoothed share of ``w`` among all words, so a text's log-probability is a sum of
terms that need only ``w``'s counts and terms that need only ``h``'s.

The model grows with the corpus.  It is cut by word hash into blocks of a bounded
size; each block is broadcast, adds its terms for all texts, and a text's terms
are summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.textbytes import U, mix, text_bytes, text_slices, word_hashes
from hirelens.sources.tables import pin

#: Weight of the share of a word against the counts after one certain word.
MU = 1000.0
#: Filter bits for each stored entry, and probes for each lookup: about one wrong hit in a thousand.
BITS_EACH, PROBES = 14, 9
#: Corpus text behind one segment of the model, and the most bytes of model in one broadcast.
SEGMENT_TEXT, BLOCK_BYTES = 16 << 20, 48 << 20
#: Text in bytes and pairs that a task looks at together, and words whose counts it gathers before it passes them on;
#: they bound memory and have no effect on results.
TEXT_AT_ONCE, KEYS_AT_ONCE, FLUSH_WORDS = 2 << 20, 1 << 18, 4_000_000

_END, _START = (mix(np.array([x], U))[0] for x in (1, 2))


def _word_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words, each text closed by the end mark, and where each text starts."""
    hashes, limits = word_hashes(*text_bytes(texts))
    starts = limits + np.arange(len(limits))
    words = np.full(starts[-1], _END)
    words[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), np.diff(limits))] = hashes
    return words, starts


def _pairs(words: np.ndarray, starts: np.ndarray, cut: int) -> np.ndarray:
    """A key for each word and the one before it; its first ``cut`` bits are the word's, so both share a segment."""
    before = np.roll(words, 1)
    before[starts[:-1]] = _START
    key = mix(before * U(0x9E3779B97F4A7C15) + words)
    return (words >> U(64 - cut) << U(64 - cut)) | (key >> U(cut)) if cut else key


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    if counts is None:
        keys, counts = np.unique(keys, return_counts=True)
        return keys, counts.astype(np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first).astype(np.uint32) if len(keys) else counts


def _gather(cut: int):
    """Word and pair counts of a partition, packed by segment; one segment at a time is merged and passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << cut, dtype=U) << U(64 - cut) if cut else np.empty(0, U)
        held, size = [], 0

        def cut_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, counts = _summed(keys)
            return keys, counts, np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))

        def flush() -> Iterator[pa.RecordBatch]:
            for segment in range(1 << cut):
                columns = [pa.array([segment])]
                for kind in range(2):
                    parts = [(keys[at[segment] : at[segment + 1]], counts[at[segment] : at[segment + 1]]) for keys, counts, at in (h[kind] for h in held)]
                    columns += [pa.array([x.tobytes()], pa.binary()) for x in _summed(*map(np.concatenate, zip(*parts)))]
                yield pa.RecordBatch.from_arrays(columns, names=["segment", "words", "word_counts", "pairs", "pair_counts"])
            held.clear()

        for batch in batches:
            for part in text_slices(batch, most=TEXT_AT_ONCE):
                words, starts = _word_stream(part.column("text"))
                held.append((cut_up(words), cut_up(_pairs(words, starts, cut))))
                size += len(words)
                if size >= FLUSH_WORDS:
                    yield from flush()
                    size = 0
        if held:
            yield from flush()

    return run


def _entries(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and step of the probes for pairs at a level."""
    start = mix(pairs + U(level * 0xD1B54A32D192ED03 % (1 << 64)))
    return start, (start >> U(32)) | U(1)


def _filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A Bloom filter holding each pair once for every power of two up to its count."""
    levels = [pairs[counts >= 1 << j] for j in range(int(counts.max(initial=0)).bit_length())]
    size = max(64, (sum(map(len, levels)) * BITS_EACH + 63) // 64 * 64)
    bits = np.zeros(size, bool)
    for level, keys in enumerate(levels):
        for at in range(0, len(keys), KEYS_AT_ONCE):
            start, step = _entries(keys[at : at + KEYS_AT_ONCE], level)
            for i in range(PROBES):
                bits[((start + U(i) * step) % U(size)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def _merged(rows: pa.Table) -> pa.Table:
    """One segment of the model from the counts of all partitions."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows.column(name)])
    words, word_counts = _summed(read("words", U), read("word_counts", np.uint32))
    pairs, pair_counts = _summed(read("pairs", U), read("pair_counts", np.uint32))
    packed = [words.tobytes(), word_counts.tobytes(), _filter(pairs, pair_counts).tobytes()]
    return pa.table(
        {"segment": [rows.column("segment")[0].as_py()]}
        | dict(zip(("words", "word_counts", "filter"), (pa.array([x], pa.binary()) for x in packed)))
        | {"distinct": [len(words)], "tokens": [int(word_counts.sum(dtype=np.int64))]}
    )


class ModelBlock:
    """Some consecutive segments of the model, with the corpus totals."""

    def __init__(self, cut: int, first: int, last: int, rows: pa.Table, totals: dict):
        self.cut, self.first, self.last, self.totals = cut, first, last, totals
        rows = rows.sort_by("segment")
        views = lambda name, kind: (np.frombuffer(x.as_buffer(), kind) for x in rows.column(name))
        join = lambda name, kind: np.concatenate([np.empty(0, kind), *views(name, kind)])
        self.words, self.word_counts, self.bits = join("words", U), join("word_counts", np.uint32), join("filter", np.uint8)
        self.sizes = np.zeros(self.last - self.first + 1, np.int64)
        self.sizes[rows.column("segment").to_numpy() - first] = [8 * len(x) for x in views("filter", np.uint8)]
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(words, return_inverse=True)
        at = np.searchsorted(self.words, distinct)
        at[at == len(self.words)] = 0
        known = self.words[at] == distinct if len(self.words) else np.zeros(len(at), bool)
        return np.where(known, self.word_counts[at] if len(self.words) else 0, 0)[back]

    def _count_pairs(self, pairs: np.ndarray) -> np.ndarray:
        pairs, back = np.unique(pairs, return_inverse=True)  # frequent pairs take the most probes
        counts, left, level = np.zeros(len(pairs)), np.arange(len(pairs)), 0
        segment = (pairs >> U(64 - self.cut)).astype(np.int64) - self.first if self.cut else np.zeros(len(pairs), np.int64)
        left = left[self.sizes[segment] > 0]
        while len(left):
            start, step = _entries(pairs[left], level)
            size, offset = self.sizes[segment[left]].astype(U), self.offsets[segment[left]]
            for i in range(PROBES):
                place = ((start + U(i) * step) % size).astype(np.int64) + offset
                hit = (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                if not hit.all():
                    left, start, step, size, offset = (x[hit] for x in (left, start, step, size, offset))
            counts[left] = 1 << level
            level += 1
        return counts[back]

    def terms(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text: its tokens, known tokens, and this block's share of the plain and the model's log-probability."""
        words, starts = _word_stream(texts)
        segment = (words >> U(64 - self.cut)).astype(np.int64) if self.cut else np.zeros(len(words), np.int64)
        own = np.flatnonzero((segment >= self.first) & (segment <= self.last))
        count = self._count_words(words[own]).astype(float)
        total = self.totals["tokens"] + 0.5 * (self.totals["distinct"] + 1)
        share = (count + 0.5) / total
        after = self._count_pairs(_pairs(words, starts, self.cut)[own])
        model = np.log10(after + MU * share) - np.where(words[own] == _END, 0.0, np.log10(count + MU))
        text = np.searchsorted(starts, own, side="right") - 1
        add = lambda x: np.bincount(text, x, minlength=len(texts))
        first_word = math.log10(self.totals["texts"] + MU) if self.first == 0 else 0.0
        return [np.diff(starts), add(count > 0).astype(np.int64), add(np.log10(share)), add(model) - first_word]


def train(docs: DataFrame) -> tuple[list[Broadcast], dict]:
    """Count all rows' words and pairs; returns the model's blocks and ``tokens``, ``distinct`` words and ``texts``."""
    size, texts = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    cut = max(0, ((size or 0) // SEGMENT_TEXT).bit_length())
    kinds = "segment long, words binary, word_counts binary, pairs binary, pair_counts binary"
    model = pin(
        docs.select("text")
        .mapInArrow(_gather(cut), kinds)
        .groupBy("segment")
        .applyInArrow(_merged, "segment long, words binary, word_counts binary, filter binary, distinct long, tokens long")
    )
    held = sum(F.octet_length(c) for c in ("words", "word_counts", "filter"))
    row = model.agg(F.sum("distinct"), F.sum("tokens"), F.sum(held)).first()
    totals = {"distinct": row[0] or 0, "tokens": row[1] or 0, "texts": texts}
    each = max(1, (1 << cut) // (1 + (row[2] or 0) // BLOCK_BYTES))
    blocks = []
    for first in range(0, 1 << cut, each):
        last = min(first + each, 1 << cut) - 1
        part = model.where(F.col("segment").between(first, last)).select("segment", "words", "word_counts", "filter")
        blocks.append(docs.sparkSession.sparkContext.broadcast(ModelBlock(cut, first, last, part.toArrow(), totals)))
    return blocks, totals


def score_texts(docs: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) of whole texts.

    A token is a run of characters between blanks, tabs and line ends, A-Z as lower case, and each
    text ends in one more; null and empty texts have just that.  Rows that repeat both id and text
    come out once.  Other columns are ignored.
    """

    def terms(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, most=TEXT_AT_ONCE):
                    columns = [part.column("doc_id"), part.column("same"), *map(pa.array, block.value.terms(part.column("text")))]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "same", "n_tokens", "n_known", "base_score", "score"])

        return run

    rows = docs.select("doc_id", F.xxhash64("text").alias("same"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for block in blocks:
        part = rows.mapInArrow(terms(block), f"doc_id {kind}, same long, n_tokens long, n_known long, base_score double, score double")
        found = part if found is None else found.unionByName(part)
    # A repeated row adds as often to each block, so the mean over blocks stays that of one row.
    whole = lambda name: (F.avg(name) * len(blocks)).alias(name)
    return found.groupBy("doc_id", "same").agg(
        F.max("n_tokens").alias("n_tokens"), F.round(F.avg("n_known") * len(blocks)).cast("long").alias("n_known"), whole("base_score"), whole("score")
    ).drop("same")


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids, by their checksum, is held out from the counts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    blocks, totals = train(docs.where(~held_out))
    return score_texts(docs, blocks).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )
