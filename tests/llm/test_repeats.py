"""Repeated-byte removal against a count of every window."""

import random
from collections import Counter

import pytest

from ordermart.llm import repeats

ROW = "doc_id long, text string, n_chars long, row string"


def left_over(texts: list[str | None], length: int) -> list[bytes]:
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = set()
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(c for i, c in enumerate(b) if i not in gone))
    return out


def invented_texts() -> list[str | None]:
    """Made up for the test: shared passages, copies, loops, accents, short and missing texts."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [prose(12) for _ in range(3)]
    texts = [f"{prose(draw.randint(0, 20))} {draw.choice(shared)} {prose(draw.randint(0, 20))}" for _ in range(60)]
    return [*texts, texts[0], texts[0], "so " * 40, "x" * 90, None, "", "short", "é" * 30 + prose(5), prose(400)]


def invented_rules() -> list[str]:
    """Made up for the test: rules of dashes, only one of them just as long as a window."""
    return [f"{chr(97 + i) * 3}{'-' * (30 + i)}{chr(110 + i) * 3}" for i in range(6)]


@pytest.mark.parametrize("texts, most", [(invented_texts(), 2), (invented_texts(), 4000), (invented_rules(), 2)])
def test_removes_every_repeated_window(spark, texts, most):
    rows = [(i if i % 7 else None, t, None, "own") for i, t in enumerate(texts)]
    keyed = repeats.keyed(spark.createDataFrame(rows, ROW))
    found = repeats.with_windows(keyed, 30, anchor=11, most=most).select("body", "windows").collect()
    got = []
    for body, windows in found:
        at, kept = 0, b""
        for a, b in repeats.covered([(w.start, w.windows) for w in windows or ()], 30):
            kept, at = kept + bytes(body[at:a]), b
        got.append(kept + bytes(body[at:]))
    assert sorted(got) == sorted(left_over(texts, 30))


def test_documents_keep_their_columns(spark):
    passage = "été " * 3 + "a passage that several documents hold word for word " * 5
    rows = [(1, f"One. {passage}End.", 9, "a"), (2, f"Two; {passage}Stop.", 9, None), (3, None, None, "c"), (None, "alone", 5, "d")]
    got = {r.doc_id: r for r in repeats.without_repeats(spark.createDataFrame(rows, ROW)).collect()}
    assert got[1].text == "One. End." or got[1].text == "One.End."
    assert got[1].n_chars == len(got[1].text) and got[2].row is None and got[2].text.endswith("Stop.")
    assert got[3].text is None and got[None].text == "alone" and got[None].row == "d"


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], ROW)).collect() == []
