"""Main text of pages against their article element, and of odd markup made up for the tests."""

import os
from html.parser import HTMLParser

import pytest

from cinemetric.llm import page_text

BLOCKS = {"p", "h1", "h2", "h3", "ul", "ol", "li", "br", "div", "blockquote", "pre", "table", "tr", "td", "article"}


class Article(HTMLParser):
    """Text inside the article element, cut at block tags."""

    def __init__(self, page):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(page)
        self.text = " ".join(" ".join(b.split()) for b in self.blocks if b.strip())

    def handle_starttag(self, tag, attrs):
        self.inside = self.inside or tag == "article"
        if tag in BLOCKS:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "article"
        if tag in BLOCKS:
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


@pytest.fixture(scope="module")
def model():
    return page_text.fit_labeller([])


def test_pages_give_their_article(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    got = page_text.run_page_text(spark, sf001).collect()
    assert len(got) == len(pages) >= 100
    same = [r.text == Article(pages[r.page_id] or "").text for r in got]
    assert sum(same) >= 0.99 * len(same)
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("odd", ["<svg/>", "<svg width='1'/>", "<audio-player>", "<audio-player src='a'></audio-player>", "<svg>", "<button>", "<title>", "<math/>", "<select><option>x<option>y</select>", "<script>var a = 1", "<svg><path/></svg>", "<TITLE>x</Title >"])
def test_text_after_odd_tags_is_kept(model, odd):
    page = f"<body><nav><a href='/'>Home</a></nav><article><h1>Head of it</h1><p>One of two.</p>{odd}<p>Two of two, a bit longer.</p></article><footer>end</footer></body>"
    assert page_text.main_texts([page], model, page_text.WordPlaces()) == ["Head of it One of two. Two of two, a bit longer."]


def test_many_unclosed_tags_take_little_time(model):
    page = "<p>" + "<button>" * 50_000 + "words"
    assert [text for text, _ in page_text.leaf_blocks(page)] == ["words"]


def test_rows_without_html(spark, model):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (2, None, "", "x"), (None, "u", "<p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [r.text for r in page_text.extract_text(pages, model).collect()] == [""] * 4
    assert page_text.extract_text(pages.limit(0), model).count() == 0
