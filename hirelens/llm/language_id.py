"""Language identification by nearest centroid.

A text is a unit vector of hashed character n-grams, weighted by TF-IDF.  The
vectors of each language form a few clusters, and a text gets the language of
the centroid with the largest cosine.  A text far from all centroids, measured
by how near the training texts are, is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.ranking import top_k_per_group
from hirelens.llm.textbytes import fold_ascii, text_bytes, text_slices
from hirelens.sources.tables import pin

#: Texts that each language's centroids are fitted on, and centroids for each language.
SAMPLE, CLUSTERS = 1000, 3
DIMENSIONS = 4096
NO_LANGUAGE = "und"

#: ASCII letters in lower case; other ASCII characters separate words; the rest stays.
_FOLD = fold_ascii()
_FOLD[:128] = [c if chr(c).isalpha() else 32 for c in _FOLD[:128].tolist()]


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """For each text the counts of its hashed two- and three-byte sequences; runs of separators count once."""
    data, limits = text_bytes(texts)
    data = _FOLD[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    limits = np.concatenate(([0], np.cumsum(keep)))[limits]
    code = data[keep].astype(np.uint32)
    two = np.zeros(len(code), np.uint32)
    two[:-1] = code[:-1] * np.uint32(2654435761) + code[1:] * np.uint32(2246822519)
    three = two.copy()
    three[:-2] += code[2:] * np.uint32(3266489917)
    two, three = ((x ^ (x >> np.uint32(15))) % np.uint32(DIMENSIONS) for x in (two, three))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, (lo, hi) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist())):
        if hi - lo > 1:
            out[i] = np.bincount(two[lo : hi - 1], minlength=DIMENSIONS)
        if hi - lo > 2:
            out[i] += np.bincount(three[lo : hi - 2], minlength=DIMENSIONS)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means; starts from vectors that are far from each other."""
    chosen = [_unit(vectors.mean(axis=0))]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(10):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([_unit(vectors[nearest == k].mean(axis=0)) if (nearest == k).any() else c for k, c in enumerate(centroids)])
    return centroids


class LanguageModel:
    """Centroids with their languages, n-gram weights, and the least cosine at which a text is accepted."""

    def __init__(self, languages: list[str], centroids: np.ndarray, weights: np.ndarray, least: np.ndarray):
        self.languages, self.centroids, self.weights, self.least = languages, centroids, weights, least

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and acceptance of each text."""
        if not self.languages:
            return [NO_LANGUAGE] * len(texts), [0.0] * len(texts), [False] * len(texts)
        names, scores, accepted = [], [], []
        for at in range(0, len(texts), 256):
            part = texts.slice(at, 256)
            near = _unit(np.sqrt(ngram_counts(part)) * self.weights) @ self.centroids.T
            best = np.argmax(near, axis=1)
            for text, k, cosine in zip(part, best.tolist(), near[np.arange(len(part)), best].tolist()):
                known = any(map(str.isalpha, text.as_py() or ""))
                names.append(self.languages[k] if known else NO_LANGUAGE)
                scores.append(min(1.0, max(0.0, cosine)) if known else 0.0)
                accepted.append(known and cosine >= self.least[k])
        return names, scores, accepted


def fit(docs: DataFrame, only: Column | None = None) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``: at most ``SAMPLE`` for each language, drawn by a hash of the id.

    ``only`` is a condition on ``doc_id`` that training rows meet.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    ids = (known if only is None else known.where(only)).select("doc_id", "lang")
    drawn = top_k_per_group(ids, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], SAMPLE).select("doc_id", F.col("lang").alias("name"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, most=1 << 20):
                vectors = [v.tobytes() for v in ngram_counts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("name"), pa.array(vectors, pa.binary())], names=["name", "counts"])

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for vector in batch.column("counts"):
                found += np.frombuffer(vector.as_py(), np.float32) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([found.tolist()])], names=["n", "found"])

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("name", "text")
    counts = pin(sample.mapInArrow(counted, "name string, counts binary"))
    parts = counts.coalesce(8).mapInArrow(document_counts, "n long, found array<long>").collect()
    total = sum(r["n"] for r in parts)
    weights = np.log1p(total / (1 + sum((np.array(r["found"]) for r in parts), np.zeros(DIMENSIONS)))).astype(np.float32)

    def centred(key: tuple, rows: pa.Table) -> pa.Table:
        vectors = np.array([np.frombuffer(v.as_py(), np.float32) for v in rows.column("counts")])
        vectors = _unit(np.sqrt(vectors) * weights)
        centroids = _clusters(vectors, CLUSTERS).astype(np.float32)
        least = 0.5 * float(np.quantile((vectors @ centroids.T).max(axis=1), 0.01))
        packed = pa.array([c.tobytes() for c in centroids], pa.binary())
        return pa.table({"name": [key[0].as_py()] * len(packed), "centroid": packed, "least": [least] * len(packed)})

    rows = counts.groupBy("name").applyInArrow(centred, "name string, centroid binary, least double").collect()
    rows.sort(key=lambda r: (r["name"], r["centroid"]))
    centroids = np.array([np.frombuffer(r["centroid"], np.float32) for r in rows]).reshape(-1, DIMENSIONS)
    return LanguageModel([r["name"] for r in rows], centroids, weights, np.array([r["least"] for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``accepted`` for each row's whole text.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text if nothing was
    learned.  ``accepted`` is false for texts that lie far from all languages learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, scores, accepted = sent.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                    names=["doc_id", "lang_pred", "score", "accepted"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids, by their checksum, is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, fit(docs, only=~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
