"""A bit filter over 64-bit keys that lets a scan skip most rows a later join would drop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.textbytes import U, mix

#: 8 MB, whatever the number of keys; more keys only make it skip fewer rows.
BITS = 1 << 26


def _places(keys: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.int64).view(U)) % U(BITS)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = np.zeros(BITS // 64, U)
    for batch in batches:
        place = _places(batch.column(0).to_numpy())
        np.bitwise_or.at(words, (place >> U(6)).astype(np.int64), U(1) << (place & U(63)))
    at = np.flatnonzero(words)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(words[at].view(np.int64))], names=["at", "bits"])


def key_filter(keys: DataFrame) -> Broadcast:
    """Broadcast the filter over the only column of ``keys`` (long, not null)."""
    words = keys.mapInArrow(_words, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, U)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(U)
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not in the filter."""
    place = _places(keys)
    return ((bits[(place >> U(6)).astype(np.int64)] >> (place & U(63))) & U(1)).astype(bool)
