import time

import numpy as np
import pyarrow as pa
import pytest

from washbay.llm import html, jobs, language, toxicity


def test_languages_of_held_out_documents(spark, sf001):
    rows = jobs.document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_spans_of_mixed_and_odd_texts(spark, odd_docs, no_docs):
    english, russian = "the cat sat on the mat and the dog ran to the house ", "кошка сидит на окне и собака бежит домой "
    docs = spark.createDataFrame([(english * 5, "en"), (russian * 5, "ru")], "text string, lang string")
    model = language.learn(docs)
    mixed = spark.createDataFrame([(1, english * 2 + russian + "the"), (2, "12 !"), (3, None), (4, "日本"), (5, "\u2764\ufe0f 5")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(mixed, model).collect()}
    assert [tuple(s) for s in got[1]["spans"]] == [(0, 26, "en"), (26, 9, "ru")]  # one stray word at the end
    assert got[1]["lang_pred"] == "en" and (got[2]["lang_pred"], got[3]["score"]) == ("und", 0.0)
    assert got[4]["lang_pred"] in ("en", "ru") and got[5]["lang_pred"] == "und"  # an emoji has a mark, but no letter
    assert language.identify(odd_docs, model).count() == odd_docs.count()
    assert language.identify(no_docs, language.learn(no_docs)).count() == 0
    assert {r["lang_pred"] for r in language.identify(odd_docs, language.learn(no_docs)).collect()} == {"und"}


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(4)
    dense = rng.random((500, 12)) * (rng.random((500, 12)) < 0.25)
    dense /= np.maximum(1e-9, np.sqrt((dense**2).sum(1, keepdims=True)))
    example, term = np.nonzero(dense)
    index = toxicity.Examples.build(example, term, dense[example, term], np.arange(500), rng.integers(0, 2, 500), 12)
    for query in dense[:60]:
        terms = np.flatnonzero(query)
        if len(terms):
            _, cosines = index.nearest(terms, query[terms], 7)
            assert np.allclose(np.sort(cosines)[::-1], np.sort(dense @ query)[::-1][:7])


def test_toxicity_of_held_out_and_odd_documents(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.1"
    rows = jobs.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic, clean = [r["predicted"] for r in rows if r["toxic"]], [r["predicted"] for r in rows if not r["toxic"]]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.02
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    scores = [r["score"] for r in toxicity.score(odd_docs, toxicity.learn(odd_docs, labels)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.score(no_docs, toxicity.learn(no_docs, labels.where("false"))).count() == 0


def test_calibrated_chances_rise_with_the_vote():
    votes, chances = toxicity.calibrate(np.array([0.1, 0.1, 0.5, 0.6, 0.9]), np.array([0, 1, 0, 0, 1]), 0.3)
    assert (np.diff(votes) > 0).all() and (np.diff(chances) >= 0).all()
    assert toxicity.term_counts(pa.array(["b A a", None]), pa.array(["a", "b"]))[2].tolist() == [2, 1]


def test_main_text_of_a_made_up_page():
    story = "It was a long day at the harbour, and nobody had seen the ferry since noon, which was odd even for a Sunday in late March."
    page = f"""<html><head><title>x</title><script>if (a<b) x("</p>")</script></head><body class=home>
      <header><a href="/">Home</a> News</header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
      <div id="cookie-notice">We use cookies to give you the best experience on this site, as every other site does.</div>
      <main><h1>Ferry &amp; fog</h1><p>{story}<br>Then&nbsp;it came.<p>Yes.</p><!-- <p>no</p> --><aside>Read also: more of the same, much more of it</aside>
      <form><p>Subscribe now to get all news every day</p></form></main>
      <section class="comments"><p>{story} I disagree with it.</p></section><footer>&copy; the paper</footer></body>"""
    assert html.main_text(page) == f"Ferry & fog\n\n{story} Then it came.\n\nYes."
    assert html.main_text(None) == html.main_text("") == html.main_text("<p>") == ""
    bare = f"<body><ul><li><a href=x>One</a></li><li><a href=y>Two</a></li></ul><p>{story}</p><p>{story}</p><p><a href=z>Next</a></p>"
    assert html.main_text(bare) == f"{story}\n\n{story}"


#: Made-up article for the tests of page layouts.
STORY = "The ferry came late that morning because the fog lay so thick on the water that nobody could see the far shore at all."
ARTICLE = f"<h1>Ferry and fog</h1><p>{STORY}</p><p>Then it came.</p><p>{STORY}</p>"
ARTICLE_TEXT = f"Ferry and fog\n\n{STORY}\n\nThen it came.\n\n{STORY}"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>x</title><meta charset=utf-8><body><article>{ARTICLE}</article>",
        f"<head><title>x</title><article>{ARTICLE}</article>",
        f'<body><article><svg class="icon" />{ARTICLE}<svg><text>no</text><svg></svg>no</svg></article>',
        f"<body><article><button>{ARTICLE}</article>",
    ],
)
def test_elements_without_an_end_tag_hide_nothing_else(page):
    assert html.main_text(page).removeprefix("x\n\n") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="elementor-widget elementor-widget-text-editor"><div>{}</div></div>',
        '<div class="content-sidebar-wrap"><main>{}</main><aside><p>Latest news</p></aside></div>',
        '<div class="site has-sidebar"><div>{}</div></div>',
        '<form id="aspnetForm"><div>{}</div></form>',
        '<div class="sidebar"><article>{}</article></div>',
    ],
)
def test_wrappers_named_like_furniture_keep_the_article(layout):
    menu = "<nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav>"
    assert html.main_text(f"<body>{menu}{layout.format(ARTICLE)}<footer><p>All rights reserved.</p></footer>") == ARTICLE_TEXT


def test_teasers_and_search_boxes_stay_furniture():
    teaser = "<article><h3><a href=x>Another title</a></h3><p>A short excerpt of the other story</p></article>"
    rest = f"<form><p>Search this site</p></form><aside>{teaser}{teaser}</aside>"
    assert html.main_text(f"<body><article>{ARTICLE}</article>{rest}") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "before",
    [
        '<a name="top">',
        '<a name="top"></a><p><a href="/">Home',
        '<div class="main-sidebar"><p>Latest news of the day and much more to read for everybody who likes to read</p></div>',
        '<div class="cookiebar"><p>We use cookies to give you the best experience on this site, as all others do.</p></div>',
        '<div class="siteHeader"><p>The oldest paper of the harbour, printed every day but for Sunday since 1871</p></div>',
        f'<ol class="commentlist"><li class="comment-body"><p>{STORY}</p><li><p>{STORY}</p></ol>',
        f'<ul><li class="comment"><p>{STORY}</p><li class="comment"><p>{STORY}</p></li></ul>',
    ],
)
def test_open_anchors_and_joined_names(before):
    got = html.main_text(f"<body>{before}<div>{ARTICLE}</div></body>")
    assert got.removeprefix("Home\n\n") == ARTICLE_TEXT


def test_an_article_header_keeps_the_title():
    page = f'<body><article><header class="entry-header"><h1>Ferry and fog</h1></header><div class="entry-content"><p>{STORY}</p><p>{STORY}</p></div></article>'
    assert html.main_text(page) == f"Ferry and fog\n\n{STORY}\n\n{STORY}"


@pytest.mark.parametrize("piece", ["<!", "<?", "<script", "<title", "<ul>", "<ul></ol>", "<a \"", "<li>x", "<a href=x>y", "<svg>", "<"])
def test_a_megabyte_of_broken_markup_takes_no_time(piece):
    start = time.process_time()
    html.main_text(f"<p>x</p>{piece * (1_000_000 // len(piece))}")
    assert time.process_time() - start < 5


def test_pages_table(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "x"), (1, "u", f"<article>{ARTICLE}</article>", "x"), (2, None, None, None), (3, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(html.extract(pages).collect(), key=lambda r: r["page_id"])
    assert [tuple(r) for r in got] == [(1, "u", ARTICLE_TEXT)] * 2 + [(2, None, ""), (3, "v", "")]
    assert html.extract(pages.where("false")).collect() == []
