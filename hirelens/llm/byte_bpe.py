"""Byte-level BPE: encode texts by a table of token ranks, and decode the tokens again.

Spark deals the texts to tasks.  In a task a DuckDB query does the merging for all different
words of some megabytes of text at once: the words lie in a table of (word, position, token), and
a recursive query joins neighbouring tokens with the table of merges and contracts each word's
leftmost pair of least rank until no word has one left.  Decoding joins tokens
with their bytes and puts these together in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.textbytes import text_slices

#: Words as the rank files expect them: letters, digits, contractions, other signs, and white space.
WORD = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Text that a task encodes at once, in bytes; it bounds memory and has no effect on results.
AT_ONCE = 2 << 20
#: Words whose tokens a task remembers before it forgets all but the first fifth, which holds most of the common ones.
REMEMBERED = 200_000

#: Each step merges one pair in every word that still has one: the leftmost of least rank.
_MERGE = """
WITH RECURSIVE state(word, place, token, next, step) AS (
    SELECT word, place, token, next, 0 FROM letters
  UNION ALL
    (WITH pairs AS MATERIALIZED (
       SELECT s.*, n.next AS after, m.merged, m.merged::BIGINT * 4294967296 + s.place AS rank
       FROM state s LEFT JOIN state n ON n.place = s.next LEFT JOIN merges m ON m.first = s.token AND m.second = n.token),
     best AS (SELECT word, min(rank) AS rank, arg_min(next, rank) AS gone FROM pairs WHERE rank IS NOT NULL GROUP BY word)
     SELECT word, place, CASE WHEN p.rank = b.rank THEN merged ELSE token END,
            CASE WHEN p.rank = b.rank THEN after ELSE next END, step + 1
     FROM pairs p JOIN best b USING (word) WHERE place != gone)
)
SELECT word, list(token ORDER BY place) AS tokens
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step) GROUP BY word ORDER BY word
"""
#: Bytes from which a word counts as long.  The query takes a step for each merge of its longest word, so
#: unbroken runs of many letters would hold up all others; they are merged one by one with a heap.
LONG = 40


class Codec:
    """The tables of one rank file in a DuckDB database in memory, for one task."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("vocabulary", token=np.array(list(self.ranks.values()), np.int32), bytes=[t.hex() for t in self.ranks])
        self.byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.word = regex.compile(WORD)
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], int] = {}

    def _list_merges(self) -> None:
        """The table of merges; only encoding needs it."""
        rows = [
            (self.ranks[t[:i]], self.ranks[t[i:]], rank)
            for t, rank in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        first, second, merged = (np.array([r[i] for r in rows], np.int32) for i in range(3))
        self._table("merges", first=first, second=second, merged=merged)
        self.pairs = {(a, b): rank for a, b, rank in rows}

    def _table(self, name: str, **columns) -> None:
        rows = pa.table(columns)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The tokens of each text; null and empty ones have none."""
        if not self.pairs:
            self._list_merges()
        split = [self.word.findall(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 5))
        self._learn({word for words in split for word in words if word not in self.known})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def _learn(self, new: set[str]) -> None:
        """Add the tokens of new words, as the bytes of 32-bit numbers, to the known ones."""
        words = []
        for word in new:
            letters = word.encode()
            if letters in self.ranks:
                self.known[word] = np.int32(self.ranks[letters]).tobytes()
            elif len(letters) >= LONG:
                self.known[word] = self._merge_long(letters)
            else:
                words.append((word, letters))
        if words:
            self._merge(words)

    def _merge(self, words: list[tuple[str, bytes]]) -> None:
        number = np.repeat(np.arange(len(words), dtype=np.int32), [len(letters) for _, letters in words])
        place = np.arange(len(number), dtype=np.int32)
        last = np.append(number[1:] != number[:-1], True)
        token = self.byte[np.frombuffer(b"".join(letters for _, letters in words), np.uint8)]
        self._table("letters", word=number, place=place, token=token, next=np.where(last, -1, place + 1).astype(np.int32))
        merged = self.db.sql(_MERGE).to_arrow_table().column("tokens").combine_chunks()
        self.db.execute("DROP TABLE letters")
        tokens, ends = merged.flatten().to_numpy().astype(np.int32).tobytes(), 4 * merged.offsets.to_numpy()
        self.known.update((word, tokens[ends[i] : ends[i + 1]]) for i, (word, _) in enumerate(words))

    def _merge_long(self, letters: bytes) -> bytes:
        """The tokens of one long word: pairs wait in a heap by rank and place, and outdated ones are passed over."""
        token = self.byte[np.frombuffer(letters, np.uint8)].tolist()
        before, after = list(range(-1, len(token) - 1)), [*range(1, len(token)), -1]

        def pair(at: int):
            rank = self.pairs.get((token[at], token[after[at]])) if at >= 0 and after[at] >= 0 else None
            return rank is not None and (rank, at, after[at])

        waiting = [p for p in map(pair, range(len(token))) if p]
        heapq.heapify(waiting)
        while waiting:
            one = heapq.heappop(waiting)
            rank, at, gone = one
            if token[at] < 0 or pair(at) != one:
                continue
            token[at], token[gone], after[at] = rank, -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            for changed in filter(None, (pair(before[at]), pair(at))):
                heapq.heappush(waiting, changed)
        return np.array([t for t in token if t >= 0], np.int32).tobytes()

    def decode(self, tokens: list[np.ndarray]) -> list[bytes]:
        """The bytes that each row of tokens stands for."""
        sizes = np.array([len(t) for t in tokens], np.int64)
        values = np.concatenate(tokens).astype(np.int32) if len(tokens) else np.empty(0, np.int32)
        self._table("tokens", line=np.repeat(np.arange(len(tokens)), sizes), place=np.arange(len(values)), token=values)
        texts = self.db.execute(
            "SELECT line, string_agg(bytes, '' ORDER BY place) FROM tokens JOIN vocabulary USING (token) GROUP BY line"
        ).fetchall()
        found = dict(texts)
        return [bytes.fromhex(found.get(i, "")) for i in range(len(tokens))]


@lru_cache(maxsize=1)
def _codec(lines: bytes) -> Codec:
    """The tables of a rank file with the words met so far, kept for the next tasks of the same Python worker."""
    return Codec(lines)


def _file(ranks: str | None) -> bytes:
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Each document's ``doc_id`` and ``tokens``.

    ``ranks`` is a file with a token in base 64 and its rank in each line; without it the folder named by
    ``TOKENIZER_DIR`` provides one.  Every row of ``docs`` gives one row, repeated ones too; null and empty
    texts have no tokens.  Texts are never cut, and a very long one is encoded alone.
    """
    lines = _file(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in batches:
            for part in text_slices(batch, most=AT_ONCE):
                tokens = codec.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(tokens, pa.list_(pa.int32()))], ["doc_id", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {id_type}, tokens array<int>")


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``tokens`` stand for (none for a null list), and with ``ids_sha256``,
    the SHA-256 of the tokens as little-endian 32-bit numbers, by which tokenised texts can be compared."""
    lines = _file(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lists = part.column("tokens")
                tokens = [np.empty(0, np.int32) if not t.is_valid else t.values.to_numpy(zero_copy_only=False) for t in lists]
                digests = [hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in tokens]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(codec.decode(tokens), pa.binary()), pa.array(digests)],
                    ["doc_id", "tokens", "decoded", "ids_sha256"],
                )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, tokens array<int>, decoded binary, ids_sha256 string"
    return encoded.select("doc_id", "tokens").mapInArrow(work, schema)


def run_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    coded = decode(encode(spark.read.parquet(f"{root}/documents.parquet")))
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
