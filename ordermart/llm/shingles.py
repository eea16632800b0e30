"""Word shingles of texts as sorted sets of 64-bit hashes, worked out a batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    h = (h ^ (h >> np.uint64(30))) * MIX[1]
    h = (h ^ (h >> np.uint64(27))) * MIX[2]
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and the ends of each text's words after a first 0.

    Words lie between ASCII white space; ``lower`` puts A-Z in lower case first.
    """
    texts = texts.fill_null("")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = split.values.dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    own = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], np.uint64)
    number, ends = words.indices.to_numpy(), split.offsets.to_numpy().astype(np.int64)
    if b"" in distinct:  # what the split leaves at a text's white edges
        real = number != distinct.index(b"")
        ends = np.append(0, np.cumsum(real))[ends]
        number = number[real]
    return own[number], ends


def shingle_sets(texts: pa.Array, width: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted, and their ends after a first 0.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    words, ends = word_hashes(texts, lower)
    counts = np.diff(ends)
    hashes = np.zeros(len(words), np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    place = np.arange(len(words))
    last = np.repeat(ends[1:], counts)
    for i in range(width):
        hashes = np.where(place + i < last, mixed(hashes + padded[i : i + len(words)] + MIX[0]), hashes)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), counts)
    keep = place - ends[owner] < per_text[owner]
    hashes, owner = hashes[keep], owner[keep]
    sets, sizes = [], []
    for a, b in zip(np.append(0, np.cumsum(per_text)).tolist(), np.cumsum(per_text).tolist()):
        own = np.unique(hashes[a:b])
        sets.append(own)
        sizes.append(len(own))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, np.cumsum(sizes, dtype=np.int64))


def signatures(values: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each set, the minimum of each of ``size`` universal hashes ``(a x + b) mod 2**64 >> 32``.

    Sets must not be empty.
    """
    draw = np.random.default_rng(20240607)
    factors = draw.integers(0, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2**64, size, np.uint64, endpoint=False)
    out = np.empty((len(ends) - 1, size), np.uint32)
    starts = ends[:-1]
    for i, (a, b) in enumerate(zip(factors, shifts)):
        out[:, i] = np.minimum.reduceat(((values * a + b) >> np.uint64(32)).astype(np.uint32), starts)
    return out
