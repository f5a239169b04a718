"""The article of pages with all kinds of things beside it."""

from __future__ import annotations

import tracemalloc

import pytest

from marketloom.llm import queries
from marketloom.llm.html_text import extract_text, main_text

ARTICLE = "<h1>A &amp; B</h1><p>First   <b>bold</b>\n text.<p>Second&nbsp;one<br>goes on.</p><ul><li>Point<li>Next</ul>"
TEXT = "A & B\nFirst bold text.\nSecond one goes on.\nPoint\nNext"


@pytest.mark.parametrize("open_tag,close_tag", [("<article>", "</article>"), ("<div id=content>", "</div>"), ("<main>", "</main>")])
def test_only_the_article_is_kept(open_tag, close_tag):
    page = (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>'
        "<header>Site name</header><nav><ul><li><a href=x>Home</a></ul></nav><!-- <p>gone</p> -->"
        f'<div class="cookie-notice">We use cookies.</div>{open_tag}{ARTICLE}{close_tag}'
        '<aside>Also read this</aside><div class="userComments"><p>A reader says a lot about it here.</p></div>'
        "<form><p>Your name</p><input></form><footer>&copy; site</footer></body></html>"
    )
    assert main_text(page) == TEXT


def test_parts_inside_an_article():
    page = f'<article>{ARTICLE}<div class="ad">Buy!</div><form>Mail<input></form><p>End.</p><section id="comments">No</section></article>'
    assert main_text(page) == TEXT + "\nEnd."


def test_unmarked_page_keeps_its_longest_run():
    links = "<div><a href=a>One</a></div>" * 5
    page = f"<body>{links}<div>{ARTICLE}</div>{links}<div>small print</div></body>"
    assert main_text(page) == TEXT


STORY = [f"Paragraph {i} of the story tells at some length what happened next." for i in range(8)]


def paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("page", ["{story}{cards}", "{cards}{story}", "<main>{story}{cards}</main>", "{story}<ul><li>x</ul>{cards}"])
@pytest.mark.parametrize("n_cards", [1, 4])
def test_teaser_cards_do_not_replace_the_story(page, n_cards):
    cards = '<article><h3><a href="b">Other news</a></h3><p>Read on.</p></article>' * n_cards
    assert main_text(page.format(story=f"<div>{paragraphs(STORY)}</div>", cards=cards)).startswith(STORY[0])
    assert "Read on." not in main_text(page.format(story=f"<div>{paragraphs(STORY)}</div>", cards=cards))


def test_heading_beside_its_article_element():
    assert main_text(f"<main><h1>Title</h1><article>{paragraphs(STORY)}</article></main>") == "\n".join(["Title", *STORY])


@pytest.mark.parametrize("gap", ['<div class="ad">Buy!</div>' * 3, '<ul><li><a href="b">See also</a><li><a>More</a><li><a>News</a></ul>'])
@pytest.mark.parametrize("box", ["<div>{}</div>", "{}", "<div><section>{}</section></div>"])
@pytest.mark.parametrize("cut", [1, 3, 7])
def test_gap_within_the_story(gap, box, cut):
    """Adverts or links in the middle cost neither side; small print after such a gap stays out."""
    story = box.format(paragraphs(STORY[:cut]) + gap + paragraphs(STORY[cut:]))
    assert main_text(f"<body>{story}{gap}<div>All rights kept.</div></body>") == "\n".join(STORY)


def test_odd_pages(spark):
    pages = [(1, None, "x"), (2, "", None), (3, "no markup at all", ""), (4, "<p>open <b>and < never closed", None), (4, "<!-- cut", None)]
    df = spark.createDataFrame(pages, "page_id long, html string, text string")
    assert sorted((r["page_id"], r["text"]) for r in extract_text(df).collect()) == [
        (1, ""), (2, ""), (3, "no markup at all"), (4, ""), (4, "open and < never closed"),
    ]
    assert extract_text(df.where("false")).count() == 0


@pytest.mark.parametrize("unit", ["<div>x", "<a ", '<a "', "<!", "<div>t<nav></nav><p><p>", "<div></b>", "<article><div>text<br>"])
def test_broken_pages_take_little_memory(unit):
    """Made-up pages of tags that never close: twice the page takes twice the memory, not four times."""

    def peak(n):
        tracemalloc.start()
        main_text(unit * n)
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    assert peak(8000) < 3 * peak(4000) + 100_000
    assert peak(8000) < 10_000_000


def test_stored_pages(spark, corpus):
    rows = queries.page_texts(spark, corpus).collect()
    assert all(r["text"] and r["n_chars"] == len(r["text"]) and "©" not in r["text"] for r in rows)
