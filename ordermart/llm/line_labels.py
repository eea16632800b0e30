"""Quality rules for documents, with a linear-chain conditional random field over their lines.

Every line with a word gets a few features (share of capitals, symbols, digits, repeated
neighbouring words, length). The field is trained on a bounded sample of labelled documents,
whose lines take the document's label; Viterbi decoding then marks each line of a document
as content or boilerplate. A document stays if it passes the base rules and at least
``LEAST_CONTENT`` of its words stand in content lines.

Defined cases: a null or blank text has no words and fails the base rules; without any
labelled document all lines count as content; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import encoded, read_table, record_batch
from ordermart.llm.shingles import mixed, word_hashes

#: Labelled documents that the field is trained on, half of each label where there are enough.
TRAINING_DOCUMENTS = 3000
#: Lines that training takes as one chain; a longer document gives several.
CHAIN_LINES = 200
LEAST_CONTENT = 0.5
#: Upper edges of the bins of each share; a last feature is always on.
EDGES = np.array([0.01, 0.05, 0.12, 0.25, 0.5])
SHARES = 6
FEATURES = SHARES * (len(EDGES) + 1) + 1

SYMBOLS = b"#*$%&|<>"
GAPS = b" \t\n\x0b\x0c\r"


def flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars)] = 1
    return table


KINDS = {
    "upper": flags(bytes(range(65, 91))),
    "symbol": flags(SYMBOLS),
    "digit": flags(b"0123456789"),
    "mark": flags(b"!?.,;:"),
    "char": 1 - flags(GAPS + bytes(range(0x80, 0xC0))),  # code points outside white space
}


class Lines:
    """The lines with a word of all texts of a batch: their document, words and features."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, "\n")
        owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        hashes, ends = word_hashes(split.values, lower=False)
        words = np.diff(ends)
        bodies = encoded(split.values)
        self.documents = len(texts)
        body = np.frombuffer(b"\n".join([*bodies, b""]), np.uint8)
        starts = np.append(0, np.cumsum([len(b) + 1 for b in bodies]))[:-1]
        counts = {k: np.add.reduceat(t[body], starts, dtype=np.int64) if len(starts) else starts for k, t in KINDS.items()}
        full = words > 0
        self.owner, self.words = owner[full], words[full]
        self.counts = {k: v[full] for k, v in counts.items()}
        self.hashes = hashes
        self.word_owner = np.repeat(owner, words)
        same = np.append(False, (hashes[1:] == hashes[:-1]))
        line = np.repeat(np.arange(len(words)), words)
        again = np.bincount(line[same], minlength=len(words))[full]
        seen: dict[int, set[bytes]] = {}
        self.repeated = np.zeros(len(self.owner), bool)
        for i, (doc, at) in enumerate(zip(self.owner.tolist(), np.flatnonzero(full).tolist())):
            known = seen.setdefault(doc, set())
            self.repeated[i] = bodies[at] in known
            known.add(bodies[at])
        chars = np.maximum(self.counts["char"], 1)
        shares = [self.counts[k] / chars for k in ("upper", "symbol", "digit", "mark")]
        shares += [again / self.words, self.words / 100]
        bins = [np.searchsorted(EDGES, s) + i * (len(EDGES) + 1) for i, s in enumerate(shares)]
        self.features = np.stack([*bins, np.full(len(self.owner), FEATURES - 1)], axis=1)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights=values, minlength=self.documents).astype(np.int64)

    def repeat_words(self, width: int = 5) -> np.ndarray:
        """Per document, the words inside ``width``-word windows found twice or more in it."""
        n = len(self.hashes) - width + 1
        total = np.zeros(self.documents, np.int64)
        if n < 1:
            return total
        window = np.zeros(n, np.uint64)
        for i in range(width):
            window = mixed(window + self.hashes[i : i + n])
        whole = self.word_owner[:n] == self.word_owner[width - 1 :]
        window = mixed(window + self.word_owner[:n].astype(np.uint64))
        order = np.argsort(window)
        order = order[whole[order]]
        equal = window[order][1:] == window[order][:-1]
        found = np.zeros(n, bool)
        found[order[1:][equal]] = found[order[:-1][equal]] = True
        inside = np.zeros(len(self.hashes), bool)
        for i in range(width):
            inside[i : i + n] |= found
        return np.bincount(self.word_owner[inside], minlength=self.documents)


def steps(owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lines sorted by document: the places of all first lines, of all second lines, and so
    on, with the rank of their document among the longest first."""
    sizes = np.unique(owner, return_counts=True)[1]
    starts = np.cumsum(sizes) - sizes
    by = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by], sizes[by]
    for t in range(sizes[0] if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -t, side="left"))
        yield starts[:live] + t, np.arange(live)


def train(features: np.ndarray, owner: np.ndarray, labels: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features per label, and of label changes, by gradient ascent on the likelihood."""
    weights, moves = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    n = len(owner)
    if not n:
        weights[FEATURES - 1, 1] = 1.0  # nothing to learn from: all lines are content
        return weights, moves
    order = [at for at, _ in steps(owner)]
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    truth = np.zeros((n, 2))
    truth[np.arange(n), labels] = 1
    follows = owner[1:] == owner[:-1]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (labels[:-1][follows], labels[1:][follows]), 1)
    for _ in range(rounds):
        score = weights[features].sum(axis=1)
        ahead, behind = score.copy(), np.zeros((n, 2))
        for at, nxt in zip(order, order[1:]):
            ahead[nxt] += np.logaddexp.reduce(ahead[at[: len(nxt)], :, None] + moves, axis=1)
        for at, nxt in zip(order[-2::-1], order[:0:-1]):
            behind[at[: len(nxt)]] = np.logaddexp.reduce(moves + (score[nxt] + behind[nxt])[:, None, :], axis=2)
        both = ahead + behind
        total = np.logaddexp.reduce(both, axis=1)
        gap = truth - np.exp(both - total[:, None])
        slope = np.stack([np.bincount(features.ravel(), np.repeat(gap[:, c], features.shape[1]), FEATURES) for c in (0, 1)], axis=1)
        pair = ahead[:-1, :, None] + moves + (score + behind)[1:, None, :] - total[1:, None, None]
        move_slope = seen_moves - np.exp(pair[follows]).sum(axis=0)
        for value, by, square in ((weights, slope / n - 1e-4 * weights, squares[0]), (moves, move_slope / n - 1e-4 * moves, squares[1])):
            square += by**2
            value += 0.3 * by / np.sqrt(square)
    return weights, moves


def decode(features: np.ndarray, owner: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest labels of all lines, by Viterbi decoding of each document."""
    best = weights[features].sum(axis=1)
    back = np.zeros((len(owner), 2), np.int8)
    order = [at for at, _ in steps(owner)]
    for at, nxt in zip(order, order[1:]):
        options = best[at[: len(nxt)], :, None] + moves
        back[nxt] = options.argmax(axis=1)
        best[nxt] += options.max(axis=1)
    labels = best.argmax(axis=1)
    for at, nxt in zip(order[-2::-1], order[:0:-1]):
        labels[at[: len(nxt)]] = back[nxt, labels[nxt]]
    return labels


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents ``(text, quality)``, half of each label, picked by a hash of the id."""
    quality = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    by = F.xxhash64("doc_id", F.lit(11))
    picked = [quality.where(F.col("quality") == q).orderBy(by).limit(most // 2) for q in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "quality")


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Train the field on a sample of ``docs`` that ``labels (doc_id, quality)`` covers."""
    kinds = pa.schema([("quality", pa.int64()), ("features", pa.binary())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = Lines(batch["text"])
            bounds = np.searchsorted(lines.owner, np.arange(lines.documents + 1))
            parts = [lines.features[a:b].astype(np.uint8).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield record_batch(kinds, batch["quality"].to_pylist(), parts)

    rows = labelled_sample(docs, labels, TRAINING_DOCUMENTS).mapInArrow(task, "quality long, features binary").collect()
    rows = [r for r in sorted(rows) if r.features]
    lines = [(r.quality, np.frombuffer(r.features, np.uint8).astype(np.int64).reshape(-1, SHARES + 1)) for r in rows]
    chains = [(quality, part[a : a + CHAIN_LINES]) for quality, part in lines for a in range(0, len(part), CHAIN_LINES)]
    parts = [part for _, part in chains]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    known = np.repeat([quality for quality, _ in chains], [len(p) for p in parts]).astype(np.int64)
    return train(np.concatenate([*parts, np.zeros((0, SHARES + 1), np.int64)]), owner, known)


def judged(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], carried: str) -> DataFrame:
    """Counts and verdict of each of ``docs``, which has a ``text`` and a column ``carried`` that comes along."""
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_content_words")
    kind = docs.schema[carried].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = Lines(batch["text"])
            content = decode(lines.features, lines.owner, *model)
            words, repeats = lines.per_document(lines.words), lines.repeat_words()
            kept_words = lines.per_document(lines.words * content)
            failed = (words < 10) | (100 * repeats > 20 * words)
            columns = [words, lines.per_document(lines.counts["char"]), lines.per_document(lines.counts["symbol"])]
            columns += [lines.per_document(lines.repeated), repeats, kept_words]
            kept = ~failed & (kept_words >= LEAST_CONTENT * words)
            yield pa.record_batch([batch[carried], *map(pa.array, columns), pa.array(failed), pa.array(kept)], names=[carried, *numbers, "base_failed", "kept"])

    schema = f"{carried} {kind}, " + ", ".join(f"{n} long" for n in numbers) + ", base_failed boolean, kept boolean"
    return docs.select(carried, "text").mapInArrow(task, schema)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    docs = read_table(spark, folder, "documents")
    return judged(docs, fit(docs, read_table(spark, folder, "labels")), "doc_id")


def passing(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``docs`` that stay; the field is trained on ``labelled`` documents and their ``labels``."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return judged(rows, fit(labelled, labels), "row").where("kept").select("row.*")
