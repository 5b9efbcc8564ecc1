"""Hashing the words of Arrow text columns with numpy, without a Python string per word.

Texts are handled as UTF-8 bytes.  A word is a run of bytes that a 256-entry
table calls word bytes; every separator used here is ASCII, so a run never
cuts a character.  A word's hash is a polynomial of random byte values modulo
2**64, read off running sums, and then mixed; it depends on the word alone,
so all tasks agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every bit depends on all input bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=U) * U(_BASE))
_powers = [np.empty(0, U), np.empty(0, U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; kept for pieces of ordinary size."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    tables = []
    for base in (_BASE, _INVERSE):
        t = np.full(n, U(base))
        t[0] = 1
        tables.append(np.multiply.accumulate(t))
    if n <= 2 * _PIECE:
        _powers[:] = tables
    return tables[0], tables[1]


def fold_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves the rest."""
    t = np.arange(256, dtype=np.uint8)
    t[65:91] += 32
    return t


def spaced_word_bytes() -> np.ndarray:
    """Word bytes when words are separated by blanks, tabs and line ends only."""
    t = np.ones(256, bool)
    t[[9, 10, 11, 12, 13, 32]] = False
    return t


FOLD = fold_ascii()
SPACED = spaced_word_bytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and each text's limits in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if data is None or limits[-1] == limits[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[limits[0] : limits[-1]], limits - limits[0]


def word_hashes(
    data: np.ndarray, limits: np.ndarray, word_byte: np.ndarray = SPACED, fold: np.ndarray = FOLD
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the limits of its words among them."""
    values, hashes, starts = _BYTE_VALUE[fold], [], []
    at, n = 0, len(data)
    while at < n:
        end = min(n, at + _PIECE)
        while end < n and word_byte[data[end]]:  # a word stays whole, so that pieces can be hashed alone
            run = word_byte[data[end : end + 4096]]
            end += int(np.argmin(run)) if not run.all() else len(run)
        piece = data[at:end]
        inside = word_byte[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = limits[np.searchsorted(limits, at) : np.searchsorted(limits, end)] - at
        first[cuts] |= inside[cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] |= inside[cuts]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, U)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.empty(0, U), np.zeros(len(limits), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), limits)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text; a longer text comes alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    limits = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(limits, limits[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
