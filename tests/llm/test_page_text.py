"""Main text of pages with marked and unmarked articles, and of broken pages."""

from __future__ import annotations

from tessera.llm.page_text import extract

# Pages made up for the test.
HEAD = '<!DOCTYPE html><html><head><title>T</title><style>p{x:"</p>"}</style></head><body><nav><a href="/a>b">Home</a></nav>'
FOOT = '<div class="ad big">Buy now</div><footer>&copy; site</footer></body></html>'
WORDS = "some words of the story that go on for quite a while so that it is most of the page "


def texts(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert found.columns == ["page_id", "url", "text"]
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_marked_articles(spark):
    body = ("<article><header>by me</header><h1>A &lt;b&gt; &amp; C</h1><script>if (a < b) {}</script><p>one<b>two</b>\n three<br>four"
            '<!-- no > --><p>five &#x1F600;<aside>see also</aside><form>name <input></form><div class="comments"><p>first!</p></div><ul><li>six<li>seven</ul></article>')
    want = "A <b> & C onetwo three four five 😀 six seven"
    assert texts(spark, [("http://h.example/1", HEAD + body + FOOT), ("http://h.example/2", HEAD + body.replace("</article>", "") + FOOT)] * 3) == [want] * 6


def test_unmarked_articles_are_deduced_from_the_host(spark):
    page = lambda i: HEAD + f'<div class="top">Issue {i}</div><div class="story"><p>{WORDS * (i + 1)}</p></div><div class="low">End {i}</div>' + FOOT
    assert texts(spark, [("https://u@Host.example:80/x", page(i)) for i in range(5)]) == [(WORDS * (i + 1)).strip() for i in range(5)]


def test_unmarked_articles_of_several_parts_are_kept_whole(spark):
    names = ["river", "stone", "cloud", "grass"]
    page = lambda n: HEAD + (f'<div class="top">Issue 7</div><div class="content"><div class="lead"><p>{n} lead</p></div>'
                             f'<div class="body"><p>{n} {WORDS}</p></div></div><div class="low">The end</div>') + FOOT
    assert texts(spark, [("http://h.example/x", page(n)) for n in names]) == [f"{n} lead {n} {WORDS}".strip() for n in names]


def test_what_holds_the_page_excludes_nothing(spark):
    article = '<article><p>one</p><form>name</form><div class="share">send</div><p>two</p></article><aside><article>three</article></aside>'
    pages = []
    for i, (start, end) in enumerate([('<body class="no-sidebar">', ""), ('<body><form id="aspnetForm">', "</form>"), ('<body class="header-fixed"><div class="has-sidebar">', "</div>")]):
        pages += [(f"http://h{i}.example/{k}", HEAD.replace("<body>", start) + article + end + FOOT) for k in range(2)]
    assert texts(spark, pages) == ["one two"] * 6
    story = lambda i: HEAD.replace("<nav>", "<form><nav>") + f'<div class="story"><p>{WORDS * (i + 1)}</p></div></form>' + FOOT
    assert texts(spark, [("http://h.example/x", story(i)) for i in range(3)]) == [(WORDS * (i + 1)).strip() for i in range(3)]


def test_odd_pages(spark):
    pages = [None, "", "plain text only", "<article>", "a < b <p>c</q> d", "<p>" * 20_000 + "x", "<div>" * 3000 + "deep", "<!-- open", "<a title=\"never closed>x", HEAD]
    found = texts(spark, [(None if i % 2 else "odd url", p) for i, p in enumerate(pages)])
    assert found[:5] == ["", "", "plain text only", "", "a < b c d"] and found[5:8] == ["x", "deep", ""]
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
