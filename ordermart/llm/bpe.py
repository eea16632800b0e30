"""Byte-pair encoding and decoding of texts with a public word-level vocabulary.

A word's symbols stand in one contiguous array beside the merge ranks of its neighbours.
The smallest rank is looked for, its boundary deleted and the ranks next to it refreshed,
until no neighbours merge. Words are short, so these scans are cheaper than a queue, and
all new words of one length are scanned together as the rows of a matrix. In a very long
word each scan merges every place of the smallest rank.

A task keeps the ids of the words it has met, so each text is a join of its words' ids.
Words are split at ASCII white space and between an ASCII letter and a mark after it, which
no token crosses. Normalising and splitting a word follow the vocabulary file.

Defined cases: a null or blank text has no ids and decodes to ''; special tokens written
out in a text are encoded as such; rows that repeat are encoded each.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ordermart.llm.common import ranges, read_table, record_batch, words_of

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a task gathers; it then keeps them aside, takes over those it meets again,
#: and forgets the rest when as many have gathered once more.
KEPT_WORDS = 300_000
#: Words with more bytes are merged one by one, all places of a rank at once.
LONG_WORD = 100
WIDE_SPACE = re.compile(r"\s")
NEVER = np.iinfo(np.int32).max

#: Words of printable ASCII and Latin letters, which need no normalising but lower case, and their split.
LATIN_WORD = re.compile(r"[!-~À-ÖØ-öø-įı-ɏ]+").fullmatch
LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-įı-ɏ]+|[0-9]|[^a-zß-öø-įı-ɏ0-9]+").findall


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; the path defaults to the file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class WordCodec:
    """Ids of words and texts under one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids = dict(model["vocab"])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        by = np.argsort(keys, kind="stable")
        self.keys = keys[by]
        self.ranks = np.arange(len(keys), dtype=np.int32)[by]
        self.made = np.array([ids[a + b] for a, b in merges], np.int32)
        library = Tokenizer.from_str(vocabulary)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        letters = byte_letters()
        self.byte_of = {letter: b for b, letter in enumerate(letters)}
        self.inner = np.array([ids[x] for x in letters], np.int32)
        self.last = np.array([ids[x + model["end_of_word_suffix"]] for x in letters], np.int32)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, symbols: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of words of one length, given as rows of symbols: pairs (row numbers, their ids)."""
        rows, out = np.arange(len(symbols)), []
        ranks = self.pair_ranks(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            more = best != NEVER
            if not more.all():
                out.append((rows[~more], symbols[~more]))
                rows, symbols, ranks, at, best = (x[more] for x in (rows, symbols, ranks, at, best))
                if not len(rows):
                    return out
            line = np.arange(len(rows))
            width = symbols.shape[1]
            symbols[line, at] = self.made[best]
            past = np.arange(width - 1) > at[:, None]
            symbols = np.where(past, symbols[:, 1:], symbols[:, :-1])
            ranks = np.where(past[:, : width - 2], ranks[:, 1:], ranks[:, :-1])
            left = at > 0
            right = at < width - 2
            lines, places = np.append(line[left], line[right]), np.append(at[left] - 1, at[right])
            ranks[lines, places] = self.pair_ranks(symbols[lines, places], symbols[lines, places + 1])
        return [*out, (rows, symbols)]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Ids of one long word; each scan merges all places of the smallest rank, from the left."""
        ranks = self.pair_ranks(symbols[:-1], symbols[1:])
        while len(ranks) and (best := ranks.min()) != NEVER:
            at = np.flatnonzero(ranks == best)
            # Places side by side are of one symbol repeated: every other one merges.
            begins = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))) % 2 == 0]
            symbols[at] = self.made[best]
            symbols, ranks = np.delete(symbols, at + 1), np.delete(ranks, at)
            at = at - np.arange(len(at))
            near = np.concatenate([at - 1, at])
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.pair_ranks(symbols[near], symbols[near + 1])
        return symbols

    def pieces(self, word: str) -> list[bytes | str]:
        """The word's pieces, to be merged apart, as bytes; special tokens as strings."""
        out: list[bytes | str] = []
        for i, part in enumerate(self.special_parts.split(word)):
            if i % 2:
                out.append(part)
            elif part:
                out += [bytes(map(self.byte_of.__getitem__, p)) for p, _ in self.split(self.normalise(part))]
        return out

    def learn(self, words: list[bytes]) -> None:
        """Work out and keep the ids of new words."""
        split: dict[bytes, list[bytes | str]] = {}
        for word in words:
            if not (word.isalpha() and word.islower()):  # of bytes: ASCII letters only, so one piece
                text = word.decode()
                if LATIN_WORD(text) and "<|" not in text:
                    split[word] = [p.encode() for p in LATIN_PIECES(text.lower())]
                else:
                    split[word] = self.pieces(text)
        done: dict[bytes | str, bytes] = {t: np.uint32(i).tobytes() for t, i in self.special.items()}
        new = set(words).difference(split).union(*split.values()) - done.keys()
        for length, same in groupby(sorted(new, key=len), len):
            group = list(same)
            step = max(1, 2_000_000 // length)
            for a in range(0, len(group), step):
                some = group[a : a + step]
                letters = np.frombuffer(b"".join(some), np.uint8).reshape(-1, length)
                symbols = self.inner[letters]
                symbols[:, -1] = self.last[letters[:, -1]]
                if length > LONG_WORD:
                    done.update((w, self.merge_long(s).astype("<u4").tobytes()) for w, s in zip(some, symbols))
                    continue
                for rows, merged in self.merge(symbols):
                    raw, size = merged.astype("<u4").tobytes(), 4 * merged.shape[1]
                    done.update(zip(map(some.__getitem__, rows.tolist()), (raw[i : i + size] for i in range(0, len(raw), size))))
        for word in words:
            parts = split.get(word)
            self.known[word] = done[word] if parts is None else b"".join(map(done.__getitem__, parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the ends of each text's ids in it, after a first 0."""
        texts = texts.fill_null("")
        words, ends = words_of(texts, plain=not pc.any(pc.match_substring(texts, "<|")).as_py())
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = [w for w in distinct if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        self.learn([w for w in new if w not in older])
        own = list(map(known.__getitem__, distinct))
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        pool = np.frombuffer(b"".join(own), "<u4")
        number = words.indices.to_numpy()
        taken = sizes[number]
        ids = pool[ranges((np.cumsum(sizes) - sizes)[number], taken)]
        return ids, np.append(0, np.cumsum(taken))[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, with a space between them (the vocabulary has no decoder of its own)."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def codec_for(vocabulary: str) -> WordCodec:
    """The codec that a Python worker keeps, with the words it has met, from task to task."""
    return WordCodec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, schema: str, row) -> DataFrame:
    """Map ``(doc_id, text)`` rows through ``row(doc_id, ids, codec)``, which gives a list of output rows."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    out = docs.sparkSession.createDataFrame([], schema).schema
    fields = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.dataType.simpleString()]) for f in out])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in batches:
            ids, ends = codec.encode(batch["text"])
            ends = ends.tolist()
            made = [r for doc_id, a, b in zip(batch["doc_id"].to_pylist(), ends, ends[1:]) for r in row(doc_id, ids[a:b], codec)]
            yield record_batch(fields, *(zip(*made) if made else [[]] * len(fields)))

    return docs.select("doc_id", "text").mapInArrow(task, out)


def token_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's number of tokens and digests of its ids and of its decoded text."""

    def digests(doc_id, ids: np.ndarray, codec: WordCodec) -> list[tuple]:
        decoded = codec.decode(ids).encode()
        return [(doc_id, len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())]

    docs = read_table(spark, folder, "documents")
    return encode_texts(docs, vocabulary_text(vocabulary_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
