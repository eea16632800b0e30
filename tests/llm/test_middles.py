"""Fill-in-middle forms against plain string slicing, and their way back."""

import hashlib

from ordermart.llm import middles


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text: str) -> tuple:
    hexed = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(hexed[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha(text), sha(text)
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    spm = h4 % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(text), "spm" if spm else "psm", a, b - a, sha(output), sha(text)


def test_forms_and_digests(spark, scratch):
    # Texts made up for the test: missing, empty, with sentinels and halves of them, beyond ASCII, long.
    odd = [None, "", "a", "é", "<P", ">", "x<P>y", "<S><M>", "P><S", "日本語 😀 text", "á\n\n", "word " * 300_000]
    rows = [(i, odd[i % len(odd)], "own") for i in range(200)] + [(None, "no id", "own"), (3, "é", "again"), (3, "é", "again")]
    spark.createDataFrame(rows, "doc_id long, text string, output string").write.parquet(f"{scratch}/documents.parquet")
    got = middles.rearranged_digests(spark, scratch)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted((expected(i, t or "") for i, t, _ in rows), key=str)


def test_texts_come_back(spark):
    rows = [(i, "some words to cut %d" % i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    made = middles.rearranged(docs, rate=100, suffix_first=50, seed=7)
    assert {r.form for r in made.collect()} == {"psm", "spm"}
    assert all(r.output.startswith("<P>" if r.form == "psm" else "<S>") for r in made.collect())
    assert sorted(middles.restored(made).select("doc_id", "restored").collect()) == rows
    assert middles.restored(middles.rearranged(docs.limit(0))).collect() == []


def test_pieces_cut_and_restore():
    table = middles.PieceTable("<", "abcdef")
    table.cut(1, 2)
    table.cut(1, 2)
    order = (3, 0, 2, 1)
    table.arrange(order)
    assert table.text() == "cdef<ab" and table.sha256() == sha("cdef<ab")
    table.restore(order)
    assert table.text() == "<abcdef"
