"""Main text of small made-up pages whose surroundings are only told by their names."""

from __future__ import annotations

import time

import pytest

from tillroll.llm.html_text import main_blocks

TEXT = "Long article text. " * 9
NAMES = """comment-list comments-area comments-section user-comments comment-body left-sidebar site-footer ad-slot related-posts
share-links cookie-bar newsletter-box""".split()


@pytest.mark.parametrize("name", NAMES)
def test_blocks_named_as_surroundings_go(name):
    block = f"<div class='x {name}'><p>{'Other words. ' * 5}</p></div>"
    for page in (f"<article><p>{TEXT}</p></article>{block}", f"<article><p>{TEXT}</p>{block}</article>", f"{block}<div><p>{TEXT}</p><p>{TEXT}</p></div>"):
        assert set(main_blocks(page)) == {TEXT.strip()}


@pytest.mark.parametrize("name", ["post no-sidebar", "content-comments-off", "entry ad-free", "search-methods"])
def test_what_holds_the_article_stays(name):
    assert main_blocks(f"<article><div class='{name}'><h2>Head</h2><p>{TEXT}</p></div></article>") == ["Head", TEXT.strip()]


def test_quotes_count_only_after_an_equals_sign():
    page = f"""<article><p class="a"">{TEXT}</p><p><a title='it's'>one</a> <a href="x>y" title = 'a>b'>two</a></p></article>"""
    assert main_blocks(page) == [TEXT.strip(), "one two"]


def test_deep_nesting_takes_linear_time():
    began = time.process_time()
    assert main_blocks("<div>" * 50_000 + TEXT + "</b>" * 50_000) == [TEXT.strip()]
    assert time.process_time() - began < 5
