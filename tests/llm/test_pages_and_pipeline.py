"""Page text, archive revisits and the whole corpus pipeline. All pages and records are made up."""

import datetime

import pytest

import corpus_pipeline
from curbside.llm import html_text, revisits
from tests.conftest import data_dir

LONG = "This is a paragraph of the article and it has the words that are in all of the texts, so the rule keeps it"


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><!-- no --><div class="ad">{LONG}</div>
      <article><h1>Title &amp; more</h1><p><b>{LONG}<br>&nbsp; end<p>Short.</p><script>var t="</p>";</script>
      <form><p>{LONG}</p></form></article><div id="comments"><article><p>{LONG}</p></article></div>
      <aside>{LONG}</aside><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == f"Title & more\n{LONG} end\nShort."


def test_pages_without_marked_article():
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Entry {i}</a></li>" for i in range(5)) + "</ul>"
    page = f"{menu}<h2>Heading</h2><p>{LONG}.</p><p>Brief.</p><p>{LONG}!</p>{menu}<p>Imprint</p>"
    assert html_text.main_text(page) == f"Heading\n{LONG}.\nBrief.\n{LONG}!"


def test_blocks_of_a_marked_article_are_judged_too():
    links = "<ul>" + "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(5)) + "</ul>"
    page = f"<p>{LONG} first.</p><main><h1>Title</h1><p>{LONG}.</p><p>Brief.</p>{links}<p>All rights reserved</p></main>"
    assert html_text.main_text(page) == f"{LONG} first.\nTitle\n{LONG}.\nBrief."


def test_linked_text_of_an_article_stays():
    linked = f'<p>See <a href="/1">this long story about the port of the city</a> and <a href="/2">what came of it</a>, {LONG[:60]}.</p>'
    page = f'<article><h2><a href="/">A headline that is a link</a></h2><p>{LONG}.</p>{linked}</article>'
    text = html_text.main_text(page)
    assert text.startswith("A headline that is a link\n") and "See this long story" in text


@pytest.mark.parametrize("text", ["Сегодня утром в порту города открылась новая выставка, которую посетили сотни жителей и гостей", "今天早上港口城市举办了一个新的展览吸引了数百名居民和游客前来参观展览将持续到下个月底届时还会有音乐会和讲座活动欢迎大家踊跃参加并带上家人朋友一起来感受海洋文化的魅力"])
def test_pages_in_unknown_languages(text):
    menu = "<ul>" + "".join(f"<li><a href=/{i}>{text[i:i + 6]}</a></li>" for i in range(5)) + "</ul>"
    assert html_text.main_text(f"{menu}<p>{text}</p><p>{text}!</p>{menu}") == f"{text}\n{text}!"


@pytest.mark.parametrize("name, stays", [("login-guide", True), ("social-history", True), ("ad-slot", False), ("share-buttons", False), ("newsletter signup", False)])
def test_class_names_within_an_article_count_as_a_whole(name, stays):
    page = f'<article><p>{LONG}.</p><section class="{name}"><p>{LONG}!</p></section></article>'
    assert html_text.main_text(page) == (f"{LONG}.\n{LONG}!" if stays else f"{LONG}.")


@pytest.mark.parametrize("side", ["<aside>{}</aside>", '<div class="sidebar">{}</div>'])
def test_teaser_in_a_sidebar_is_not_the_article(side):
    teaser = side.format(f"<article><h3>Teaser</h3><p>{LONG}</p></article>")
    assert html_text.main_text(f"<h1>Title</h1><p>{LONG}.</p>{teaser}") == f"Title\n{LONG}."
    assert html_text.main_text(f'<div class="has-sidebar"><article><p>{LONG}!</p></article>{teaser}</div>') == f"{LONG}!"


@pytest.mark.parametrize("name", ["button", "select", "object", "video", "canvas", "svg", "noscript"])
def test_text_after_an_unclosed_element_stays(name):
    assert html_text.main_text(f"<p>{LONG}.</p><{name}><p>{LONG}!</p>") == f"{LONG}.\n{LONG}!"
    assert html_text.main_text(f"<p>{LONG}.</p><{name}>no</{name}><p>{LONG}!</p>") == f"{LONG}.\n{LONG}!"


def test_text_between_an_unclosed_button_and_the_next_stays():
    assert html_text.main_text(f"<button><p>{LONG}.</p><button>no</button><p>{LONG}!</p>") == f"{LONG}.\n{LONG}!"


@pytest.mark.parametrize("html", [None, "", " ", "<a", '<div class="x', "<!-- x", "<script>a", "<p " + '"' * 20_001])
def test_broken_pages_are_empty(html):
    assert html_text.main_text(html) == ""


def test_extract_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Hi</p>"), (2, None, None)], "page_id long, text string, html string")
    assert [tuple(r) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [(1, "u", "Hi"), (2, None, "")]


def test_revisits_find_the_latest_earlier_response(spark):
    at = lambda hours: datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hours)
    tag = lambda value, **more: [("ETag", value), *more.items()]
    records = [
        (1, "http://www.a.com/x", at(0), 200, tag('"v1"', Server="one", Expires="old"), "first"),
        (2, "https://A.com/x#part", at(0.1), 304, [("etag", 'W/"v1"'), ("expires", "new"), ("Content-Length", "0")], None),
        (3, "http://a.com/x", at(50), 304, [], None),
        (4, "http://a.com/x", at(60), 200, tag('"v2"'), "second"),
        (5, "http://a.com/x", at(60), 304, tag('"v1"'), None),
        (6, "http://a.com/y", at(99), 304, None, None),
        (7, None, at(99), 304, None, None),
        (8, "http://a.com/x", at(61), 500, [], "error"),
        (9, "http://a.com/x", at(62), 304, tag('"v2"'), None),
    ]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers array<struct<name:string,value:string>>, body string"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(records, schema)).collect()}
    outcomes = {i: (r.response_id, r.outcome, r.body) for i, r in got.items()}
    assert outcomes == {
        2: (1, "resolved", "first"), 3: (1, "resolved", "first"), 5: (4, "changed", None),
        6: (None, "missing", None), 7: (None, "missing", None), 9: (4, "resolved", "second"),
    }
    assert [tuple(h) for h in got[2].headers] == [("Server", "one"), ("etag", 'W/"v1"'), ("expires", "new")]


def test_repeated_and_nameless_revisits_give_a_row_each(spark):
    at = datetime.datetime(2024, 1, 1)
    stored, revisit = (1, "http://a.com/x", at, 200, [], "body"), (2, "http://a.com/x", at, 304, None, None)
    schema = "record_id long, url string, fetched_at timestamp, status int, headers array<struct<name:string,value:string>>, body string"
    records = spark.createDataFrame([stored, stored, revisit, revisit, (None, *revisit[1:]), (None, *stored[1:]), (3, "http://a.com/x", at, 304, None, None)], schema)
    got = [(r.record_id, r.response_id, r.body) for r in revisits.resolve_revisits(records).collect()]
    assert sorted(got, key=str) == [(2, 1, "body"), (2, 1, "body"), (3, 1, "body"), (None, None, None)]
    assert revisits.resolve_revisits(records.where("false")).count() == 0


def test_pipeline_stages_keep_the_document_columns(spark):
    folder = f"{data_dir()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, folder).columns == [*columns, "copies"]
