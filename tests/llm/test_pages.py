"""Main text of web pages."""

from __future__ import annotations

import html
import re

from tripflow.llm import jobs
from tripflow.llm.html_content import ContentModel, extract_main_text


def test_articles_of_all_pages(spark, small_dir):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    rows = jobs.article_texts(spark, small_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(r"<article>(.*)</article>", pages[row["page_id"]], re.S)[1]
        blocks = [re.sub("<[^>]+>", "", x.replace("<br>", " ")) for x in re.split(r"</?(?:p|h1)>", article)]
        blocks = [" ".join(html.unescape(x).split()) for x in blocks]
        assert row["text"] == "\n".join(x for x in blocks if x)
        assert row["n_chars"] == len(row["text"])


def test_unusual_markup():
    """Made-up pages: no markup, unclosed elements, lists and tables, marked boilerplate."""
    text = ContentModel({}).text
    assert text("") == ""
    assert text("no tags &amp; all") == "no tags & all"
    assert text("<main><header><h1>T</h1></header><ul><li>one<li>two</ul></main><aside>x</aside>") == "T\none\ntwo"
    assert text("<div class='sidebar'><p>side</p></div><div><h2>Head</h2><p>A long story, told\n in full.</p>"
                "<div class=comments><p>First!</p></div></div>") == "Head\nA long story, told in full."
    assert text("<article><p>cut &lt;off<script>var x = '</p>'") == "cut <off"


def test_hidden_elements_without_end_tags():
    """Made-up pages that leave out </head> or never close a form, a button or a list of options."""
    text = ContentModel({}).text
    assert text("<head><title>x</title><body><article><p>told</p></article>") == "told"
    assert text("<html><head><meta charset=utf-8><title>x</title><style>p {}</style><article>told</article></html>") == "told"
    assert text("<article><div><form><div><input>Name</div></div><p>told</p></article>") == "told"
    assert text("<article><div><select><option>one<option>two</div><p>told</p></article>") == "told"
    assert text("<article><form><p>Name</p><button>Go<button>Stop</button></form><p>told</p></article>") == "told"
    assert text("<body><form><input><article><p>told</p></article></form>") == "told"


def test_names_and_teasers():
    """Made-up pages whose class names only sound like boilerplate, and pages with several articles."""
    text = ContentModel({}).text
    story = "<p>A long story about people and how they live together, told in full.</p>"
    told = "A long story about people and how they live together, told in full."
    assert text(f"<article><h1>T</h1><div class='social-science'>{story}</div></article>") == f"T\n{told}"
    assert text(f"<article><h1>T</h1>{story}<div class='comment-list'>{story}</div></article>") == f"T\n{told}"
    assert text(f"<section><article>{story}</article></section><section><article><p>Next</p></article></section>") == told
    assert text(f"<main><article>{story}<article class=comments><p>Me too</p></article></article></main>") == told


def test_empty_and_odd_tables(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "<p>a</p>" * 50_000, "x"), (2, "", "x")]
    pages = spark.createDataFrame(rows, "page_id int, html string, main_text string")
    found = extract_main_text(pages)
    assert found.columns == pages.columns
    assert sorted(len(r["main_text"]) for r in found.collect()) == [0, 0, 0, 99_999]
    assert extract_main_text(pages.limit(0)).collect() == []
