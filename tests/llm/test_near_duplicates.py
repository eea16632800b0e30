"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from ordermart.llm import near_duplicates as nd
from ordermart.llm.components import connected

SCHEMA = "doc_id long, text string, k1 string"


def shingles(text: str | None, width: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_groups(texts: list, width: int, percent: int) -> dict[int, int]:
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and root[i] != root[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def invented_texts() -> list:
    """Made up for the test: a base text with more and more changed words, copies, odd texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(4):
        base = [word() for _ in range(120)]
        for _ in range(40):
            copy = base[:]
            for _ in range(draw.choice([0, 1, 2, 3, 4, 6])):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [*texts, texts[0].upper(), texts[3], "one", "ONE", "one two", "", None, " \n", "é à"]


@pytest.mark.parametrize("part", [12, 1000])
def test_groups_equal_all_pairs(spark, part):
    texts = invented_texts()
    found = nd.near_duplicates(spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA), 3, 0.85, part).toPandas()
    by_group: dict = {}
    for r in found.sort_values("doc_id").itertuples():
        by_group.setdefault(("none", r.doc_id) if r.group != r.group or r.group is None else r.group, []).append(r.doc_id)
    got = {i: min(members) for members in by_group.values() for i in members}
    assert got == expected_groups(texts, 3, 85)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j k"
    rows = [(5, text, "x"), (2, text, "y"), (2, text, "y"), (None, text, "z"), (7, None, None), (8, "", None), (9, "other words", "w")]
    kept = nd.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, kept)) == [(2, text, "y"), (7, None, None), (8, "", None), (9, "other words", "w")]
    assert nd.without_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 200)]
    roots = dict(connected(spark.createDataFrame(links, "a long, b long")).select("node", "root").collect())
    assert all(roots[i] == 0 for i in range(41)) and roots[100] == roots[95] == 90 and roots[200] == 200
