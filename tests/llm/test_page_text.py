"""Main text of web pages made up for the tests."""

import pytest

from scoutspark.llm import page_text

STORY = ["A headline", "The first paragraph is long enough to stand out & more.", "Short.", "The last paragraph ends the story here."]
BODY = "<h1>A  headline</h1><p>The first <b>paragraph</b> is\nlong enough to <a href='#'>stand out</a> &amp; more.<p>Short.</p>{}<p>The last paragraph<br>ends the story here."
OTHERS = {
    "menu": "<nav><ul><li><a href='/a'>First entry of the menu</a><li><a href='/b'>Second</a></ul></nav>",
    "unmarked menu": "<ul><li><a href='/a'>First entry of the menu</a></li><li><a href='/b'>Second entry</a></li></ul>",
    "header": "<header>A page header with a slogan that goes on for a while</header>",
    "named header": "<div id=header>A page header with a slogan that goes on for a while</div>",
    "footer": "<footer>&copy; the owner of this page, all rights reserved, and so on</footer>",
    "sidebar": "<aside><p>Another story that you may want to read as well</p></aside>",
    "notice": "<div class='cookie-notice'><p>We store cookies to make this page better for you.</p></div>",
    "advert": "<div class=ad>Buy these shoes now, they are the best shoes of all.</div>",
    "form": "<form><label>Your address</label><input name=mail><button>Send it to us now</button></form>",
    "script": "<script>if (a < b) document.write('<p>This is never text</p>');</script>",
    "style": "<style>p > a { color: red }</style>",
    "comment in the markup": "<!-- <p>This is never text either, though it looks like it</p> -->",
    "reader comments": "<section id='comments'><article><p>What a great story, thank you for writing it!</p></article></section>",
}


@pytest.mark.parametrize("other", OTHERS)
@pytest.mark.parametrize("frame", ["<article>{}</article>", "<body class='has-sidebar'><div class=content>{}</div>"])
def test_only_the_story_is_kept(other, frame):
    story = frame.format(BODY.format(""))
    for page in (OTHERS[other] + story, story + OTHERS[other], f"<title>Story</title>{OTHERS[other]}{story}{OTHERS[other]}"):
        assert page_text.main_text(page).split("\n") == STORY
    # A story may have a header and lists of links of its own.
    if other not in ("unmarked menu", "header", "named header"):
        assert page_text.main_text(frame.format(BODY.format(OTHERS[other]))).split("\n") == STORY


def test_odd_pages(spark):
    pages = {
        "": "", "just text": "just text", "<p>": "", "a < b &lt; c": "a < b < c", "<article><p>Be.": "Be.",
        "<p>cut off &am": "cut off &am", "<p>text<!-- open": "text", "<p>text<script>open": "text", "<nav>menu</nav>": "",
        "<p>" + "word " * 300_000: ("word " * 300_000).strip(), "<" * 50_000: "<" * 50_000,
    }
    rows = [(i, "u", page, "t", 1) for i, page in enumerate(pages)] + [(None, None, None, None, None), (0, "u", "", "t", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = page_text.with_main_text(table).collect()
    expected = [(i, "u", text, len(text)) for i, text in enumerate(pages.values())] + [(None, None, "", 0), (0, "u", "", 0)]
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert page_text.with_main_text(table.limit(0)).collect() == []
