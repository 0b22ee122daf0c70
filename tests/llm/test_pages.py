"""Main text of web pages; all pages are made up here."""

from __future__ import annotations

from billframe.llm import page_text
from billframe.llm.page_tree import fold, match, parse_page

HEAD = "<!doctype html><html><head><title>Title</title><style>p > b {x:1}</style><script>if (a < b) document.write('</p>')</script></head><body>"


def test_article_without_its_company():
    page = HEAD + """
      <header><h1>The Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div>
      <main class="no-sidebar"><article><header><h1>News  of\tthe day</h1></header>
        <p>First <b>bold</b>ly &amp; &lt;well&gt;<br>done<p class=x>Second
        <div id="ad-7">Buy!</div><form><p>Name <input></form>
        <ul><li>one<li>two</ul><table><tr><td>a<td>b</table><!-- <p>no</p> -->
        <section class="comments"><p>First comment</p></section>
        <footer>Share</footer></article></main>
      <aside>Other news</aside><footer><p>Imprint</p></footer>"""
    assert page_text.extract_text(page, None).split("\n") == ["News of the day", "First boldly & <well> done", "Second", "one", "two", "a", "b"]


def shop_page(i: int, body: str) -> str:
    """A page without telling elements: header, menu and imprint are plain blocks that stay the same."""
    return (
        HEAD + "<div>Corner shop since 1901, open every day of the week</div><div><a href=/a>Apples</a> <a href=/b>Pears</a></div>"
        f"<div><h2>Report {i}</h2>{body}<p>Write to us if you want to know more about this.</p></div><div>All rights reserved by the corner shop</div></body></html>"
    )


def test_template_of_plain_blocks():
    bodies = [f"<p>{' '.join(f'w{i}x{k}' for k in range(30))}</p>" * (1 + i % 3) for i in range(8)]
    pages = [shop_page(i, b) for i, b in enumerate(bodies)]
    template = page_text.induce_template(pages[:6])
    for i in (0, 7):
        assert page_text.extract_text(pages[i], template).split("\n") == [f"Report {i}"] + [bodies[i][3 : bodies[i].index("</p>")]] * (1 + i % 3)


def test_copies_are_no_template():
    pages = [HEAD + f"<nav>{i}</nav><article><h1>Same</h1><p>The same article on every page</p></article>" for i in range(6)]
    assert page_text.extract_text(pages[0], page_text.induce_template(pages)) == "Same\nThe same article on every page"


def test_matching_aligns_across_gaps():
    a, b = (fold([parse_page(x)]) for x in ("<h1>a</h1><p>b</p><p>c</p><ul><li>d</ul>", "<div>x</div><h1>a</h1><ul><li>d</ul>"))
    score, pairs = match(a, b)
    assert score == 4 and [p[0].key for p in pairs] == ["h1", "ul"]


def test_hostile_pages():
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    assert page_text.extract_text(deep, None) == "deep"
    many = "".join(f"<h2>{i}</h2><p>text {i}</p>" for i in range(3000))
    assert page_text.extract_text(many, None).count("\n") == 5999
    for broken in ("<", "<a href=\"x>never closed", "</p></p>", "<script>no end", "<!-- no end", "a < b & c > d", "<p title='a>b'>t</p>"):
        page_text.extract_text(broken, None)
    assert page_text.extract_text("<p title='a>b'>t</p>", None) == "t"


def test_pages_of_a_table(spark):
    body = "<article><p>{}</p></article>"
    rows = [(i, f"https://Host.example/{i}", HEAD + body.format(f"text {i}"), "x", "y", 1) for i in range(20)]
    rows += [(20, None, HEAD + body.format("no address"), "x", "y", 1), (21, "https://host.example/n", None, "x", "y", 1), (None, "nonsense", "", "x", "y", 1)]
    rows += rows[:2]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string, template int")
    got = sorted(((r.page_id, r.text) for r in page_text.extract_pages(pages).collect()), key=str)
    want = [(i, f"text {i}") for i in [*range(20), 0, 1]] + [(20, "no address"), (21, ""), (None, "")]
    assert got == sorted(want, key=str)
    assert page_text.extract_pages(pages.limit(0)).count() == 0
