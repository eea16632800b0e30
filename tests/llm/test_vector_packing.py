"""Packing under several limits: every token once, all limits kept, nothing to pad."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm import vector_packing as vp
from ordermart.llm.bpe import vocabulary_text


def check(rows: list, examples: dict[int, tuple[list[int], int]], limits: vp.Limits) -> dict[int, int]:
    """Checks rows ``(key, start, length, crc, sequence, offset)``; returns the sequences' lengths."""
    by_example: dict = {}
    by_sequence: dict = {}
    for key, start, length, crc, sequence, offset in rows:
        ids, silent = examples[key]
        assert length > 0 and crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
        by_example.setdefault(key, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length, max(0, start + length - max(start, silent))))
    assert by_example.keys() == examples.keys()
    for key, parts in by_example.items():
        parts.sort()
        assert [s for s, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) == len(examples[key][0])
    lengths = {}
    for sequence, parts in by_sequence.items():
        parts.sort()
        assert [o for o, _, _ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        lengths[sequence] = sum(n for _, n, _ in parts)
        assert lengths[sequence] <= limits.tokens and len(parts) <= limits.segments and sum(x for _, _, x in parts) <= limits.loss_tokens
        assert lengths[sequence] == limits.tokens or lengths[sequence].bit_count() == 1
    return lengths


@pytest.mark.parametrize("limits", [vp.Limits(64, 4, 40), vp.Limits(64, 64, 64), vp.Limits(100, 3, 10), vp.Limits(16, 1, 16)])
def test_limits_hold_and_no_token_is_lost(limits):
    draw = random.Random(1)
    examples = {}
    for i in range(400):
        ids = [draw.randrange(100) for _ in range(draw.choice([1, 2, 5, 20, 63, 64, 65, 300]))]
        examples[i] = (ids, draw.randint(0, len(ids) - 1))
    packer, rows = vp.Packer(limits, 7), []
    for part in (range(0, 150), range(150, 400)):
        pieces = vp.Pieces([np.array(examples[i][0], "<u4") for i in part], [examples[i][1] for i in part])
        rows += packer.add([(i,) for i in part], pieces)
    rows += packer.close()
    check(rows, examples, limits)


def test_choice_has_the_largest_dot_product():
    limits = vp.Limits(100, 8, 50)
    pieces = vp.Pieces([np.zeros(n, "<u4") for n in (30, 40, 45, 90)], [0, 39, 0, 0])
    for room in (limits, vp.Limits(60, 3, 41), vp.Limits(42, 3, 5)):
        score = {}
        for i, n in enumerate((30, 40, 45, 90)):
            loss = n - int(pieces.silent[i])
            if n <= room.tokens and loss <= room.loss_tokens:
                score[i] = n / 100 * room.tokens / 100 + loss / 50 * room.loss_tokens / 50
        assert pieces.choose(room, limits)[0] == max(score, key=score.get)
    assert pieces.choose(vp.Limits(20, 3, 20), limits) == (0, 20)  # none fits whole: one is cut


def test_packs_a_table(spark):
    # Texts made up for the test: missing, empty, repeated and longer than a sequence.
    rows = [(1, None, None), (2, "", ""), (3, "the cat", "ask"), (4, "word " * 700, "say it"), (5, "a b c", None)] + [(i, "x " * (i % 13), "p") for i in range(6, 90)]
    library = Tokenizer.from_str(vocabulary_text())
    ids = lambda text: library.encode(text or "", add_special_tokens=False).ids
    limits = vp.Limits(64, 8, 48)
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").repartition(3)
    got = vp.pack_examples(docs, vocabulary_text(), limits).collect()
    examples = {i: (ids(p) + ids(t) + [1], len(ids(p))) for i, t, p in rows}
    check([(r.doc_id, r.start, r.length, r.ids_crc32, r.sequence_id, r.offset) for r in got], examples, limits)
    assert all(r.doc_tokens == len(examples[r.doc_id][0]) for r in got)
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sum(r.length for r in vp.pack_examples(twice, vocabulary_text()).collect()) == 8
    assert vp.pack_examples(docs.limit(0), vocabulary_text()).collect() == []
