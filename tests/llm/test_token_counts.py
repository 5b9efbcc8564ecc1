"""Token counts against the tokenizer library's own unigram search."""

import os
import random

from tokenizers import Tokenizer
from tokenizers.models import Unigram

from hirelens.llm.token_counts import SPACE, count_tokens, piece_counter, read_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_tokenizer(spark):
    pieces = read_pieces(MODEL)
    library = Tokenizer(Unigram(pieces, unk_id=0, byte_fallback=True))
    texts = ["Hello there, thering of it", "a  b   c ", " lead", "tab\there\r\nnew\n\n line", "naïve Çedille 漢字 🙂🙂 end", "x" * 300, "<s> </s>", "  "]
    rng = random.Random(1)
    texts += ["".join(rng.choice("aab teh  in\nößé") for _ in range(rng.randrange(1, 80))) for _ in range(400)]
    rows = spark.createDataFrame([*enumerate(texts), (None, "a"), (-1, None), (-2, "")], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(rows.selectExpr("*", "'x' n_tokens"), MODEL).collect()}
    for i, text in enumerate(texts):
        assert got[i] == len(library.encode(SPACE + text.replace(" ", SPACE)).ids), repr(text)
    assert (got[-1], got[-2]) == (0, 0)


def test_equal_scores_take_the_longest_last_piece():
    pieces = [("<unk>", 0.0), ("a", -1.0), ("b", -1.0), ("aa", -2.0), ("aab", -3.0), (SPACE, -1.0), ("ab", -2.0)]
    library = Tokenizer(Unigram(pieces, unk_id=0))
    count = piece_counter(pieces)
    for text in ("a", "aa", "aab", "aaab", "abab", "baab", "aabaab"):
        assert count(text) == len(library.encode(SPACE + text).ids), text
