import re
from collections import Counter
from html import unescape

from exeledger.llm.page_text import extracted, main_text

PROSE = "The cat sat on the mat in the house, and it was with the dog for most of the day as before."


def test_parts_around_the_article_go():
    # A made-up page with every kind of part that isn't the article.
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Top</header>
    <nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <script>var t="</p><p>no</p>";</script><!-- <p>gone</p> -->
    <main><article><header><h1>A &amp; B</h1></header><p>{PROSE}<br>Next&nbsp;line <b>bo</b>ld
    <p>Short.</p><form>Mail <input></form><div class='ad'>Buy</div><p>Last</p></article></main>
    <aside>Side</aside><section id="comments"><p>{PROSE}</p></section><footer>&copy; F</footer></body></html>"""
    assert main_text(page) == f"A & B {PROSE} Next line bold Short. Last"


def test_text_rules_decide_without_roles():
    page = f"<div><a href=1>Home page</a></div><p>Title</p><p>{PROSE}</p><p>End.</p><p><a href=2>More and more</a></p>"
    assert main_text(page) == f"Title {PROSE} End."


def test_wrappers_of_the_page_do_not_hide_it():
    menu, foot = "<nav><ul><li>Home</ul></nav>", "<footer>Imprint</footer>"
    for start, end in (("<form action=x>", "</form>"), ("<div class='sidebar-layout'>", "</div>"), ("<form><div id=search>", "</div></form>")):
        assert main_text(f"<body>{start}{menu}<h1>Title</h1><p>{PROSE}</p>{foot}{end}") == f"Title {PROSE}"
        assert main_text(f"{start}{menu}<article><p>Short.</p></article>{foot}{end}") == "Short."
    # A short article in a container that holds little of the page.
    assert main_text(f"<div class=widget><main>Short.</main></div><div><a href=x>{PROSE}</a></div>") == "Short."
    teaser = f"<aside><article>{PROSE}</article></aside>"
    assert main_text(f"<article><p>{PROSE} Whole.</p></article>{teaser}") == f"{PROSE} Whole."
    comments = f"<div id=comments>{f'<p>{PROSE}</p>' * 5}</div>"
    assert main_text(f"<main><p>{PROSE} Whole.</p></main>{comments}") == f"{PROSE} Whole."


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""
    assert main_text("a < b &lt; c") == "a < b < c"
    assert main_text("<p>open <!-- never closed") == "open"
    assert len(main_text("<article>" + "<p>x y" * 20_000)) == 4 * 20_000 - 1


def test_articles_of_whole_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    rows = extracted(pages).collect()
    assert len(rows) == len(html)
    for r in rows:
        article = re.search("<article>(.*)</article>", html[r["page_id"]], re.S)[1]
        plain = re.sub("<[^>]*>", "", re.sub(r"<(/?p|/?h1|br)\b[^>]*>", " ", article))
        assert r["text"] == " ".join(unescape(plain).split()) and r["n_chars"] == len(r["text"])
    assert extracted(pages.limit(0)).count() == 0


def test_pages_whose_elements_have_no_names(spark, sf001):
    """With every name of a part removed, text, length and links still find nearly the same words."""
    words = lost = surplus = same = 0
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    for html in pages:
        bare = re.sub(r"<(/?)(?:article|main|nav|header|footer|aside|form|section|menu)\b", r"<\1div", html, flags=re.I)
        bare = re.sub(r"\s(?:class|id|role)\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", "", bare)
        with_names, without = main_text(html), main_text(bare)
        a, b = Counter(with_names.split()), Counter(without.split())
        words, lost, surplus = words + a.total(), lost + (a - b).total(), surplus + (b - a).total()
        same += with_names == without
    assert lost < 0.01 * words and surplus < 0.01 * words and same > len(pages) / 2
