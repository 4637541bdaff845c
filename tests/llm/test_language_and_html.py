"""Held-out accuracy of languages, main text of made-up pages, and the whole pipeline."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id
from tessera.llm.html_text import _key, blocks, main_text, unimportant_places
from tessera.llm.tables import read_text_table
from tests.conftest import data_root


def test_held_out_documents_get_their_language(spark):
    found = language_id.document_languages(spark, os.path.join(data_root(), "sf0.01"))
    labels = read_text_table(spark, os.path.join(data_root(), "sf0.01"), "documents").select("doc_id", "lang")
    right = found.filter("held_out").join(labels.dropna(), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_spans_and_odd_texts(spark):
    # Made-up training texts in two scripts and three languages.
    rows = [("the house and the garden of the king " * 20, "en"), ("das haus und der garten des königs ist " * 20, "de"),
            ("дом и сад короля стоит у реки " * 20, "ru")]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    mixed = "the garden of the king and the house " * 4 + "und das haus ist der garten des königs " * 2 + "дом короля"
    texts = [(1, mixed), (2, None), (3, ""), (4, "123 ..."), (5, "сад"), (6, "漢字")]
    got = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [s["lang"] for s in got[1]["spans"]] == ["en", "de", "ru"] and got[1]["lang_pred"] == "en"
    assert mixed[got[1]["spans"][2]["start"]:got[1]["spans"][2]["end"]] == "дом короля"
    assert [got[i]["lang_pred"] for i in (2, 3, 4, 5)] == ["und", "und", "und", "ru"]
    assert got[6]["lang_pred"] in model["languages"]
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify(spark.createDataFrame(texts, "doc_id long, text string"), nothing).first()["lang_pred"] == "und"


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header>Top</header><nav><ul><li>Home</ul></nav>"
            "<p>Welcome to our site</p><article><h1>Title {0}</h1><p>One &amp; <b>tw</b>o<br>lines {0}<p>Next<!-- no --> part"
            "<script>var a='</p>';</script><div class=\"comments\"><p>Nice!</p></div></article><div id=ad>Buy</div><footer>End</footer></body></html>")
    rows = [(i, "http://a.example.org/x", page.replace("{0}", str(i))) for i in range(12)]
    rows += [(50, None, None), (51, "http://b.example.org", ""), (52, "x", "plain a < b text"), (53, "http://b.example.org", "<p>open <i>end")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # The greeting is the same on all pages of the host, so it is no part of any article.
    assert got[3] == "Title 3 One & two lines 3 Next part"
    assert (got[50], got[51], got[52], got[53]) == ("", "", "plain a < b text", "open end")


def test_copies_of_a_page_are_no_template(spark):
    # Made-up pages: a host with one page only, and one that is mostly copies of a page.
    page = "<nav>Menu</nav><p>Our slogan</p><article><h1>Title {0}</h1><p>Text {0}</p></article>"
    rows = [("http://one.example.org", page.replace("{0}", "x"))] * 300
    rows += [("http://most.example.org", page.replace("{0}", str(max(0, i - 899)))) for i in range(1000)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string").repartition(8)
    got = {r["page_id"]: r["text"] for r in main_text(df).collect()}
    assert {got[i] for i in range(300)} == {"Our slogan Title x Text x"}
    assert [got[300 + i] for i in range(1000)] == [f"Title {max(0, i - 899)} Text {max(0, i - 899)}" for i in range(1000)]


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<div id=page class=no-banner><p>Te<b>x</b>t</p></div>", "Text"),
    ("<form><div class='widget'><main><p>Te<b>x</b>t</p></main></div><div class=widget>Buy</div></form>", "Text"),
    ("<div class=banner><article>Text<ol class=comments><li><article>Nice!</article></ol></article>"
     "<div class=related><article>More</article></div></div>", "Text"),
    ("<article>Text</article><aside><article>More</article></aside><div class='site-footer'>End</div><i id=ad-1>Buy</i>", "Text"),
])
def test_names_of_elements_around_an_article(page, text):
    assert " ".join(x for _, x in blocks(page)) == text


@pytest.mark.parametrize("page, text", [
    ("<article><p>One <svg class='x' aria-label='a > b'/>two</p><p>three</p></article>", "One two three"),
    ("<p>One <svg viewBox='0 0 1 1'><path d='M0'/><text>no</text></svg>two<svg/> three", "One two three"),
    ("<p>One <math class='ad'/>two</p><p>three <svg-icon name=x></svg-icon>four</p>", "One two three four"),
    ("<article><p>So <math display='block'><mi>x</mi><mo>&lt;</mo><mn>2</mn></math> holds</p></article>", "So x<2 holds"),
    ("<p><math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>0</mn></mtd></mtr></mtable></math></p>", "1 0"),
])
def test_drawings_and_formulas(page, text):
    assert " ".join(x for _, x in blocks(page)) == text


@pytest.mark.parametrize("page, text", [
    ("<p class=\"a\"\">One \"two\" <b title='it's'>three</b> 'four'</p><p id='x'>five</p>", "One \"two\" three 'four' five"),
    ("<p title=\"a > b\" hidden>One</p><a href=/x?a=b&c='>two</a>", "One two"),
    ("<div data-id=\"menu\" aria-role=search>One</div><div id=menu>Home</div>", "One"),
    ("a<!-->b<!--->c<!-- no --!>d<!-- > -->e", "abcde"),
    ("<div role=contentinfo>End</div><div role='complementary'>Side</div><div role=search>Find</div><search>Find</search><p class=search>One</p>", "One"),
    ("<p " + "a=" * 5000 + "'>One", "One"),
])
def test_markup_is_read_as_browsers_do(page, text):
    assert " ".join(x for _, x in blocks(page)) == text


def test_headings_that_pages_share_stay(spark):
    # Made-up recipes: with and without an article element, and on a host with few pages.
    recipe = "<{0}><h1>Dish {1}</h1><p>By Ann</p><h2>Ingredients</h2><p>Rice {1}</p><h2>Method</h2><p>Boil for {1} minutes</p></{0}>"
    extra = "<div class=x1><p>We bake with care</p></div>"
    rows = [(f"http://{host}.example.org", "<body>" + extra + recipe.format(tag, i) + "</body>")
            for host, tag, pages in (("a", "article", 40), ("b", "div", 40), ("c", "article", 9)) for i in range(pages)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text(df).collect()}
    for i, (host, _) in enumerate(rows):
        n = i % 40
        assert got[i] == f"Dish {n} By Ann Ingredients Rice {n} Method Boil for {n} minutes", host


def test_importance_matches_a_direct_count(spark):
    rng = random.Random(3)
    texts = {"h": ["x"], "v": list("abcdefgh"), "w": ["x", "x", "x", "y"]}
    pages = ["".join(f"<div class={c}><p>{rng.choice(t)}</p></div>" for c, t in texts.items()) + f"<p>{i}</p>" for i in range(30)]
    df = spark.createDataFrame([("one", p) for p in pages], "host string, html string")
    found = set(unimportant_places(df, 0.3).first()["places"])
    values = {c: [list(blocks(p))[k][1] for p in pages] for k, c in enumerate(texts)}
    low = {c for c, v in values.items()
           if -sum(v.count(x) / 30 * math.log(v.count(x) / 30) for x in set(v)) / math.log(30) < 0.3}
    assert {"h", "w"} == low and found == {_key(f"div.{c}\np") for c in low}


def test_unlabelled_documents_stay(spark):
    import corpus_pipeline
    rows = [(i, f"Text {i}", None) for i in range(20)] + [(20, None, None), (21, "12 ...", None), (22, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = docs.filter(language_id.held_out("doc_id")).first()["doc_id"]
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == held, "en"))
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert got == {i: "en" if i == held else None for i in [*range(20), 22]}


@pytest.mark.parametrize("tables", ["odd"])
def test_pipeline_keeps_clean_documents(spark, tables):
    import corpus_pipeline
    folder = os.path.join(data_root(), tables)
    tokens = corpus_pipeline.run(spark, folder)
    docs = read_text_table(spark, folder, "documents")
    assert tokens.filter("n_tokens = 0").count() == 0
    assert 0.8 * docs.count() < tokens.count() <= docs.count()


def test_stages_keep_columns_named_like_their_own(spark):
    import corpus_pipeline
    rows = [(i, f"Some text with number {i}\nand a line that stands in every text", "en", 7) for i in range(8)] + [(8, None, "en", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    docs = docs.withColumns({c: F.lit(c) for c in ("score", "spans", "lang_pred", "n_removed", "n_lines", "_rest", "id")})
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_repeated_lines, corpus_pipeline.one_of_each_group):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {(r["score"], r["n_removed"], r["_rest"]) for r in kept.collect()} == {("score", "n_removed", "_rest")}
        assert stage(spark, docs.limit(0), "").count() == 0
