"""The word codec against the tokenizers library."""

import hashlib
import random
import time

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermart.llm import bpe

#: Made up for the test: special tokens, contractions, wide spaces, marks, scripts, controls.
ODD = [
    "",
    None,
    "  ",
    "Hello  Wörld's <|endoftext|>x 12 Σας é it's x \u0085 ​ a<|startoftext|><|endoftext|>",
    "ΑΣ ΑΣ. İstanbul ǅ ß é ́x \x1c a\x1cb\x00 can't'll 're '' ''s 漢字かな 😀😀 ½²",
    "<|endoftext| <| I'M WE'LL 　 　",
    "a" * 3000 + " \n\tB,b;B",
    "repeated repeated",
    "repeated repeated",
]


def test_ids_and_text_equal_the_library():
    text = bpe.vocabulary_text()
    codec, library = bpe.WordCodec(text), Tokenizer.from_str(text)
    ids, ends = codec.encode(pa.array(ODD, pa.string()))
    for value, a, b in zip(ODD, ends, ends[1:]):
        expected = library.encode(value or "", add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected
        assert codec.decode(ids[a:b]) == library.decode(expected, skip_special_tokens=False)


def test_random_mixtures_equal_the_library():
    text = bpe.vocabulary_text()
    codec, library = bpe.WordCodec(text), Tokenizer.from_str(text)
    draw = random.Random(3)
    parts = "a b Z É ß İ Σ . , ! ' 's 're < |> <|endoftext|> 1 \u0301 × ǅ ﬁ 漢 😀 ½ ı \x7f \x1c ŉ".split(" ") + [" ", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    for a in range(0, len(texts), 5):  # few at a time, so that most batches hold no special token
        ids, ends = codec.encode(pa.array(texts[a : a + 5]))
        for value, b, c in zip(texts[a : a + 5], ends, ends[1:]):
            assert ids[b:c].tolist() == library.encode(value, add_special_tokens=False).ids


def test_very_long_words_end_within_seconds():
    text = bpe.vocabulary_text()
    codec, library = bpe.WordCodec(text), Tokenizer.from_str(text)
    draw = random.Random(4)
    for word in ("a" * 3001, "".join(draw.choices("abcdeth", k=3000)), "é" * 500):
        assert codec.encode(pa.array([word]))[0].tolist() == library.encode(word, add_special_tokens=False).ids
    started = time.monotonic()
    assert len(codec.encode(pa.array(["ab" * 500_000]))[0]) > 0
    assert time.monotonic() - started < 10


def test_digests_of_a_table(spark, scratch):
    rows = [(i if i % 3 else None, t) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(bpe.token_digests(spark, scratch).collect(), key=str)
    library = Tokenizer.from_str(bpe.vocabulary_text())
    expected = []
    for doc_id, value in rows:
        ids = library.encode(value or "", add_special_tokens=False).ids
        sha = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((doc_id, len(ids), sha, hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert [tuple(r) for r in got] == sorted(expected, key=lambda r: str(bpe_row(r)))


def bpe_row(values: tuple):
    from pyspark.sql import Row

    return Row(doc_id=values[0], n_tokens=values[1], ids_sha256=values[2], decoded_sha256=values[3])
