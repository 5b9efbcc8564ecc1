"""Byte-level BPE against the reference library, and back again. All texts are made up for the test."""

import base64
import hashlib
import os
import random

import tiktoken

from hirelens.llm import byte_bpe


def _library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.WORD, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_librarys_and_decode_to_the_text(spark):
    draw = random.Random(5)
    texts = [None, "", "aaaaaaaaaaa", " " * 60 + "x", "\x1c\x85᠎  　 a", "<|endoftext|>", "the" * 20_000, "x" * 3000, "a b. " * 200_000]
    texts += ["".join(draw.choice("abcdehinorst  '\n19.,é") for _ in range(draw.randint(1, 700))) for _ in range(200)]
    texts += ["".join(chr(draw.choice([draw.randint(1, 0x300), draw.randint(0x3000, 0xD7FF), draw.randint(0x10000, 0x1FFFF)])) for _ in range(30)) for _ in range(200)]
    rows = [(i, t, "kept out", 7) for i, t in enumerate(texts)] + [(0, "again", "", 1), (None, "again", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, decoded int")
    got = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    library = _library()
    assert len(got) == len(rows)
    want = sorted((str(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _, _ in rows)
    assert sorted((str(r.doc_id), r.tokens, bytes(r.decoded)) for r in got) == want
    digest = next(r.ids_sha256 for r in got if r.doc_id == 2)
    ids = library.encode_ordinary(texts[2])
    assert digest == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
    assert byte_bpe.encode(docs.limit(0)).count() == 0
