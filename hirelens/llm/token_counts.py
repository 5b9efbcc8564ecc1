"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word.  Dynamic
programming over the word's characters keeps the best score and, with it, only
the number of pieces.  Equal scores go to the segmentation whose last piece is
longest, as in the tokenizer's own search.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers.
REMEMBERED = 1 << 19


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def piece_counter(pieces: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function that counts a text's pieces; characters outside the vocabulary count as their UTF-8 bytes."""
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        if piece:
            automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    singles = {piece for piece, _ in pieces if len(piece) == 1}
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
    # Where no piece goes on after a word's end, words can be counted one by one.
    across = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
    newline = any("\n" in piece for piece, _ in pieces)
    words = re.compile(r"(?s).+" if across or newline else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def count(word: str) -> int:
        size = len(word)
        best: list[float] = [0.0] + [float("-inf")] * size
        pieces_to = [0] * (size + 1)
        matches = automaton.iter(word)
        end, found = next(matches, (size, None))
        for at in range(size):
            # Longest pieces come first, and a later one must be better, not equal.
            top, number, char = float("-inf"), 0, word[at]
            while end == at:
                length, score = found
                score += best[at + 1 - length]
                if score > top:
                    top, number = score, pieces_to[at + 1 - length] + 1
                end, found = next(matches, (size, None))
            if char not in singles and best[at] + unknown > top:
                top, number = best[at] + unknown, pieces_to[at] + len(char.encode("utf-8", "surrogatepass"))
            best[at + 1], pieces_to[at + 1] = top, number
        return pieces_to[size]

    # Joined words of any length are counted, but only short ones are worth remembering.
    remembered = lru_cache(REMEMBERED)(count)

    def total(text: str) -> int:
        if not text:
            return 0
        return sum([remembered(w) if len(w) < 40 else count(w) for w in words(SPACE + text.replace(" ", SPACE))])

    return total


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chars`` of each row's whole text.

    Other columns are ignored.  Null and empty texts have no tokens; a row without an id keeps its count.
    The model file is read once, here, and its pieces are sent to the executors.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = piece_counter(pieces.value)
        for batch in batches:
            counts = pa.array([total(t.as_py() or "") for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), counts, batch.column("n_chars")], names=["doc_id", "n_tokens", "n_chars"]
            )

    rows = docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_chars long")


def run_token_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary is the folder TOKENIZER_DIR's piece file unless one is given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), model_file)
