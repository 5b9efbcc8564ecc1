"""Benchmark decontamination by spaced-seed hashing.

A seed is a hash of some words of a short span; a mask says which.  Words that
the mask skips may differ, so a passage with a replaced word still shares seeds
with its source.  Documents and benchmark items are joined on their seeds, and
the words around each hit are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.textbytes import U, mix, text_bytes, text_slices, word_hashes

#: Which words of a short span make up a seed.  However the words that may differ lie in a window, one of these masks
#: fits between them, so every overlap that passes the comparison is found.
MASKS = ("11111", "111011", "11001011")
#: Words compared around a hit, and the percentage of them that must agree.
WINDOW, AGREE = 20, 80
#: Items with fewer words are everyday phrases and aren't searched for.
LEAST_WORDS = 8
#: Text of the items that one broadcast holds; a larger benchmark is searched for in blocks.
BLOCK_BYTES = 16 << 20

_LETTERS_AND_DIGITS = np.ones(256, bool)
_LETTERS_AND_DIGITS[:128] = [chr(i).isalnum() for i in range(128)]


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed at each word; the last words of an array have none."""
    count = max(0, len(hashes) - len(mask) + 1)
    seeds = np.full(count, U(len(mask)))
    for i, used in enumerate(mask):
        if used == "1":
            seeds = seeds * U(0x9E3779B97F4A7C15) + hashes[i : i + count]
    return mix(seeds)


class SeedIndex:
    """Seeds of a block of benchmark items."""

    def __init__(self, items: pa.Table):
        self.ids = items.column("item_id").to_pylist()
        self.words, self.limits = word_hashes(*text_bytes(items.column("text")), _LETTERS_AND_DIGITS)
        length = np.diff(self.limits)
        self.tables = []
        for mask in MASKS:
            seeds = _seeds(self.words, mask)
            at = np.arange(len(seeds))
            item = np.searchsorted(self.limits, at, side="right") - 1
            keep = (at + len(mask) <= self.limits[item + 1]) & (length[item] >= LEAST_WORDS)
            order = np.argsort(seeds[keep], kind="stable")
            seeds, at, item = seeds[keep][order], at[keep][order], item[keep][order]
            likely = np.zeros(1 << 20, bool)
            likely[(seeds & U((1 << 20) - 1)).astype(np.int64)] = True
            self.tables.append((mask, seeds, at, item, likely))

    def hits(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """(text, item, first word, agreeing words) of each verified overlap, one for each text and item."""
        words, limits = word_hashes(*text_bytes(texts), _LETTERS_AND_DIGITS)
        tried, found = set(), {}
        for mask, seeds, at, item, likely in self.tables:
            own = _seeds(words, mask)
            where = np.flatnonzero(likely[(own & U((1 << 20) - 1)).astype(np.int64)])
            first = np.searchsorted(seeds, own[where], side="left")
            last = np.searchsorted(seeds, own[where], side="right")
            for w, lo, hi in zip(where[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
                text = int(np.searchsorted(limits, w, side="right")) - 1
                if w + len(mask) > limits[text + 1]:
                    continue
                for k in range(lo, hi):
                    start = w - int(at[k] - self.limits[item[k]])  # where the item's first word would stand
                    if (text, int(item[k])) in found or (text, start, int(item[k])) in tried:
                        continue
                    tried.add((text, start, int(item[k])))
                    if agreeing := self._agreeing(words, limits[text], limits[text + 1], start, int(item[k])):
                        found[text, int(item[k])] = (max(start, int(limits[text])) - int(limits[text]), agreeing)
        return [(text, item, *rest) for (text, item), rest in sorted(found.items())]

    def _agreeing(self, words: np.ndarray, lo: int, hi: int, start: int, item: int) -> int:
        source = self.words[self.limits[item] : self.limits[item + 1]]
        same = np.zeros(len(source) + 1, np.int64)
        a, b = max(start, lo), min(start + len(source), hi)
        same[a - start + 1 : b - start + 1] = words[a:b] == source[a - start : b - start]
        total = np.cumsum(same)
        window = min(WINDOW, len(source))
        best = int((total[window:] - total[:-window]).max())
        return int(total[-1]) if 100 * best >= AGREE * window else 0


def seed_indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast the items' seeds in blocks of a bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(SeedIndex(part.toArrow()))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each overlap of a document with a benchmark item.

    ``docs`` has an integer ``doc_id`` and ``text``, ``benchmark`` an integer ``item_id`` and ``text``;
    other columns are ignored.  Returns ``doc_id``, ``item_id``, ``first_word`` (where the passage starts in
    the document, counted from 0) and ``words`` (how many of the item's words agree).  Words are runs of
    letters and digits, A-Z as lower case.  Null and empty texts and items overlap with nothing.
    """
    def search(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    hits = index.value.hits(part.column("text"))
                    ids = part.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
                    rest = [[index.value.ids[h[1]] for h in hits], [h[2] for h in hits], [h[3] for h in hits]]
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(x, pa.int64()) for x in rest)], names=["doc_id", "item_id", "first_word", "words"]
                    )

        return run

    rows, found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), None
    for index in seed_indexes(benchmark):
        part = rows.mapInArrow(search(index), "doc_id long, item_id long, first_word long, words long")
        found = part if found is None else found.unionByName(part)
    return found


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text overlaps with no benchmark item."""
    def clean(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[[h[0] for h in index.value.hits(part.column("text"))]] = False
                    yield part.filter(pa.array(keep))

        return run

    for index in seed_indexes(benchmark):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def run_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and the agreeing words of each."""
    hits = find_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.min("first_word").alias("first_word"),
        F.sum("words").alias("words"),
    )
