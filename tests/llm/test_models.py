"""Language, language-model, page and vector operators on data made up for the test."""

import math
import random
import time
from collections import Counter

import numpy as np

from ordermart.llm import html_text, language, nearest


def invented_languages(n: int) -> list[tuple]:
    draw = random.Random(9)
    parts = {"en": ["the", "th", "ing", "er"], "de": ["sch", "ung", "ein", "ü"], "es": ["ción", "os", "ñ", "la"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(25))
    return [(i, text(lang := draw.choice(list(parts))), lang) for i in range(n)]


def test_language_of_unseen_texts(spark):
    rows = invented_languages(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None), (902, "", "en")], docs.schema)
    got = {r.doc_id: r for r in language.identified(docs.unionByName(odd), model, "doc_id").collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (900, 901, 902))
    assert {r.lang_pred for r in language.identified(docs, language.fit(docs.limit(0)), "doc_id").collect()} == {"und"}


def test_rare_languages_are_learned_beside_copies(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 60)
    rows = invented_languages(600)
    rare = [r for r in rows if r[2] == "es"][:40]
    copies = [(1000 + i, "the thing there", "en") for i in range(500)]
    docs = spark.createDataFrame([r for r in rows if r[2] != "es"] + rare[:8] + copies, "doc_id long, text string, lang string")
    sample = language.training_rows(docs)
    assert Counter(r.lang for r in sample) == {"de": 26, "en": 26, "es": 8}
    assert len({(r.lang, *r.buckets) for r in sample}) == 60
    found = language.identified(spark.createDataFrame(rare[8:], docs.schema), language.fit(docs), "doc_id").collect()
    assert sum(r.lang_pred == "es" for r in found) >= 30


def test_main_text_of_pages():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/a'>Menu</a></ul></nav>"
        "<div class='ad'>Buy now and save a lot of money today</div><{0}><h1>Head &amp; line</h1><p>First  part\n<b>bold</b><br>next"
        "<p>Second &lt;part&gt; of it with words<aside>Aside words</aside><div id=comments><p>A reader says this</div></{1}>"
        "<footer>&copy; all rights</footer><script>var a='</p>';</script></body></html>"
    )
    expected = "Head & line\nFirst part bold next\nSecond <part> of it with words"
    assert html_text.main_text(page.replace("{0}", "article").replace("{1}", "article"), {}) == expected
    assert html_text.main_text(page.replace("{0}", "div class=text").replace("{1}", "div"), {}) == expected
    assert [html_text.main_text(p, {}) for p in (None, "", "<p>", "<a><b")] [:3] == ["", "", ""]


def test_main_text_keeps_the_whole_region():
    text = {n: " ".join(f"{n}{i}" for i in range(size)) for n, size in (("a", 20), ("b", 60), ("c", 20))}
    for inner in ("blockquote", "ul", "section"):
        page = f"<body><nav>Menu</nav><div>{text['a']}<{inner}>{text['b']}</{inner}>{text['c']}</div><footer>End</footer></body>"
        assert html_text.main_text(page, {}) == "\n".join(text.values())
    page = f"<body><nav>Menu</nav><article>{text['b']}</article><article>{text['a']} {text['c']}</article></body>"
    assert html_text.main_text(page, {}) == f"{text['b']}\n{text['a']} {text['c']}"


def test_page_wrappers_are_no_furniture():
    text, other = " ".join(f"word{i}" for i in range(40)), " ".join(f"reply{i}" for i in range(60))
    for wrapper in ("div class='has-sidebar'", "div class=no-comments", "form"):
        for inner in ("article", "main", "div"):
            page = f"<body><{wrapper}><div class=sidebar>Read more</div><{inner}>{text}</{inner}></{wrapper.split()[0]}><footer>End</footer></body>"
            assert html_text.main_text(page, {}) == text
    page = f"<body><div class=has-sidebar><article>{text}</article><div id=comments><article>{other}</article></div></div></body>"
    assert html_text.main_text(page, {}) == text


def test_broken_markup_ends_within_seconds():
    """Made up for the test: tags that never close, open elements with stray end tags, an open comment and script."""
    started = time.monotonic()
    for page in ("<a " * 350_000, "<b>" * 20_000 + "</i>" * 20_000 + "<p>x" * 20_000, '<a "' * 250_000 + ">", "<!--" * 250_000, "<script" * 150_000):
        html_text.main_text(page, {})
    assert time.monotonic() - started < 20
    assert html_text.main_text("<p>one two</p>three <!-- four", {}) == "one two\nthree"
    assert html_text.main_text("<p>one two</p><script>three > four", {}) == "one two"


def test_rare_tags_share_a_learned_score(spark, monkeypatch):
    monkeypatch.setattr(html_text, "OWN_SCORES", 4)
    tags = "".join(f"<x-{i}>" for i in range(50))
    scores = html_text.learned_scores(spark.createDataFrame([(f"<body>{tags}<article>Some words</article></body>",)], "html string"))
    assert len(scores) == 5 and scores[html_text.RARE] < -3


def test_nearest_vectors_against_all(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 16)) * draw.uniform(0.5, 2, (600, 1))
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0, 2.0]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest.neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10].tolist()) & set(found[q]))
    assert hits >= 0.9 * 300 and set(found) == set(range(0, 600, 20))
