"""Main text of pages that plain rules get wrong; all pages are made up."""

from __future__ import annotations

import random
import time

from keelson.llm import wrapper


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(count))


def texts(spark, pages):
    rows = [(i, f"http://news.example/{i}", html) for i, html in enumerate(pages)]
    found = wrapper.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_alignment_finds_the_content_without_telling_names(spark):
    rng = random.Random(1)
    bodies = [[words(rng, 30) for _ in range(rng.randint(2, 5))] for _ in range(15)]
    page = "<html><body><div><b>Daily News</b><div>Home World Sport</div></div><div>{}</div><div>All rights reserved.</div></body></html>"
    assert texts(spark, [page.format("".join(f"<p>{t}</p>" for t in body)) for body in bodies]) == [" ".join(body) for body in bodies]


def test_near_copies_of_one_article_keep_their_paragraphs(spark):
    rng = random.Random(2)
    paragraphs = [words(rng, 25) for _ in range(8)]
    pages = [f"<article>{''.join(f'<p>{t}</p>' for t in paragraphs)}<p>Seen {n} times.</p></article>" for n in range(12)]
    assert texts(spark, pages) == [" ".join([*paragraphs, f"Seen {n} times."]) for n in range(12)]


def test_names_within_an_article_are_read_as_a_whole(spark):
    kept = ["<p class='social-science'>one</p>", "<div class='promotion-history'>two</div>", "<p id='search-results'>three</p>"]
    left_out = ["<div class='ad'>x</div>", "<div class='wide ad-slot'>x</div>", "<aside>x</aside>", "<div id='comments-list'>x</div>"]
    assert texts(spark, [f"<article>{''.join(kept + left_out)}<svg class='i'/><p>four</p></article>", None, ""]) == ["one two three four", "", ""]


def test_adverts_in_deeply_nested_elements_are_left_out(spark):
    assert texts(spark, ["<article>" + "<div>" * 100 + "text<div class='ad'>buy</div>" + "</div>" * 100 + "</article>"]) == ["text"]


def test_long_lists_are_aligned_quickly():
    pages = [wrapper.parse_page("<dl>" + "<dt>a</dt><dd>b</dd>" * n + "</dl>").skeleton for n in (1_600, 1_599)]
    began = time.process_time()
    assert len(wrapper.aligned(*pages)) == len(pages[1])
    assert time.process_time() - began < 1
