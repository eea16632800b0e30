"""Packing: nothing lost, nothing over the length, few sequences."""

import random

from ordermart.llm import packing
from ordermart.llm.bpe import vocabulary_text


def test_plan_places_every_piece_once():
    draw = random.Random(2)
    for _ in range(200):
        room = draw.choice([10, 64])
        counts = {draw.randint(1, room): draw.randint(1, 30) for _ in range(draw.randint(1, 12))}
        sequences: dict[int, list[tuple[int, int]]] = {}
        for length, first, end, each, offset, sequence in packing.fill_plan(counts, room):
            for i in range(end - first):
                sequences.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= room
        assert sum(map(len, sequences.values())) == sum(counts.values())


def test_fullest_combination_leaves_least_room():
    assert packing.fullest({7: 1, 5: 1, 4: 1, 3: 1}, 14) == {7: 1, 4: 1, 3: 1}
    assert packing.fullest({6: 2}, 11) == {6: 1}


def test_packs_a_table(spark):
    # Texts made up for the test: missing, empty, repeated and longer than a sequence.
    rows = [(1, None), (2, ""), (3, "the cat"), (3, "the cat"), (None, "a b c"), (4, "word " * 100)] + [(i, "x " * (i % 13)) for i in range(5, 60)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_text(), 16).collect()
    assert sum(r.length for r in got if r.doc_id == 4) == 101 and [r.length for r in got if r.doc_id in (1, 2)] == [1, 1]
    total, sequences = sum(r.length for r in got), {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 16
    assert len(sequences) <= -(-total // 16) + 1
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary_text()).collect() == []
