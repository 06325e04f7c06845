import pytest

from logtape.llm.articles import extract_articles, main_text

# All pages here are made up for the tests.
SURROUNDED = """<!DOCTYPE html><html><head><title>Name</title><style>p{}</style><script>var t = "</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1><p>Slogan, long, and longer</header><nav><ul><li><a href=a>One</a></ul></nav>
<div class="cookie-notice">We use cookies, many, many, many of them, on all pages.</div>%s
<aside>Aside, with, commas</aside><div id="comments"><article class="comment"><p>Nice, very, very, very, very nice</article></div>
<form><label>Mail</label><textarea>Text</textarea></form><div class="ad">Buy, buy, buy, buy</div><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Head</h1><p>First &amp; best,\n\t<b>bo</b>ld&nbsp;text.<br>Next<p>Last.</article>", "Head First & best, bold text. Next Last."),
    ("<article><p>Les.</p></article>", "Les."),
    ("<main><p>Alone, but long enough.<ul><li>a<li>b</ul></main>", "Alone, but long enough. a b"),
    ("<div class=story><h2>Head</h2><div class=part><p>One, two, three, and so on, as texts do.<p>More.</div>"
     "<div class=part><p>End</div><div><a href=x>Link</a></div></div>", "Head One, two, three, and so on, as texts do. More. End"),
    ("<article><header><h1>Head</h1><span>by Ann</span></header><table><tr><td>a<td>b<tr><td>c</table></article>", "Head a b c"),
])
def test_only_the_article_is_left(body, text):
    assert main_text(SURROUNDED % body) == text


def test_pages_with_little_or_broken_markup():
    assert main_text("") == "" and main_text("<script>x</script>") == "" and main_text("<nav>x</nav>") == ""
    assert main_text("no  tags") == "no tags"
    assert main_text("<article><p>cut off in the mid") == "cut off in the mid"
    assert main_text("<div class=page-comments><article>Only this</article></div>") == "Only this"
    assert main_text("<article><p>" + "word, " * 200_000) == ("word, " * 200_000).strip()
    assert main_text("<article>" + "<div><p>x" * 5_000) == " ".join("x" * 5_000)


def test_every_row_gives_a_row(spark, rows):
    pages = rows([(1, "u", SURROUNDED % "<article>Text ü</article>", "own"), (2, None, None, None), (2, None, None, None), (None, "u", "", "")],
                 "page_id long, url string, html string, text string")
    found = [tuple(r) for r in extract_articles(pages).collect()]
    assert found == [(1, "u", "Text ü", 6), (2, None, "", 0), (2, None, "", 0), (None, "u", "", 0)]
    assert extract_articles(pages.limit(0)).columns == ["page_id", "url", "text", "n_chars"]
    assert extract_articles(pages.limit(0)).count() == 0
