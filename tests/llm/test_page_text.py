"""Main text of pages whose layout gives few hints; all pages are made up."""

from __future__ import annotations

import time

from mercato.llm.page_text import main_text

BODY = "The story goes on, and on, for a while. " * 40


def test_title_and_lead_in_another_box_than_the_body():
    page = f"<body><div><h1>Title</h1><p>The lead, in short.</p></div><div><p>{BODY}</p><p>{BODY}</p></div></body>"
    assert main_text(page) == "\n".join(["Title", "The lead, in short.", BODY.strip(), BODY.strip()])


def test_a_chapter_is_not_hidden_by_a_word_in_its_id():
    page = f"<article><p>{BODY}</p><section id='related-work'><p>Others did it, too.</p></section><div id='related'>More</div></article>"
    assert main_text(page) == f"{BODY.strip()}\nOthers did it, too."


def test_many_unclosed_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        assert main_text("<body>" + "<font>word " * n) == " ".join(["word"] * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 40 * seconds(8000)
