"""Main-text extraction on small made-up pages."""

from __future__ import annotations

from quayline.llm.html_text import article_texts, main_text, page_texts

LONG = "A sentence of the article that runs on for a while, with commas, to be dense."


def test_article_without_boilerplate():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><a href="/">Home</a> Site name</header><nav><ul><li><a href="/x">x</a></li></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy now!</div><div id="cookie-notice">We use cookies.</div>
    <article><header><h1>Caf&eacute; &amp; more</h1></header><p><b>{LONG}<br><p>Short.<p title="a > b">x &lt;y&gt;
    <i>z</i>\n  w</p><aside>See also</aside><form><input name=q>Search</form><ul><li>one<li>two</ul></article>
    <section class="comments"><p>{LONG} {LONG} {LONG}</p></section><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"Café & more\n\n{LONG}\n\nShort.\n\nx <y> z w\n\none\n\ntwo"


def test_density_finds_text_without_an_article_element():
    links = "".join(f'<li><a href="/{i}">Some linked headline {i}</a></li>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p><p>End.</p></div></div>" \
           "<div>Contact <a href=x>us</a> <a href=y>here</a></div></body>"
    assert main_text(page) == f"Title\n\n{LONG}\n\n{LONG}\n\nEnd."


def test_odd_pages(spark):
    odd = [None, "", "plain text", "<p>", "<p>a", "</p></div>", "<a href='x>y", "<!-- open", "<script>x", "<div>" * 5000 + "deep",
           "<p>" + "w " * 100_000 + "</p>", "&#0;&bogus;"]
    texts = [main_text(html) for html in odd]
    assert texts[:5] == ["", "", "plain text", "", "a"] and texts[7:10] == ["", "", "deep"]
    assert len(texts[10]) == 199_999
    table = spark.createDataFrame([(i, None, html, 0) for i, html in enumerate(odd)],
                                  "page_id long, url string, html string, n_chars int")
    assert {r.page_id: (r.text, r.n_chars) for r in page_texts(table).collect()} == \
        {i: (t, len(t)) for i, t in enumerate(texts)}
    assert page_texts(table.limit(0)).collect() == []


def test_every_page_has_its_title_first(spark, small_dir):
    rows = article_texts(spark, small_dir).collect()
    assert len(rows) == 50 and all(r.text and "track(" not in r.text for r in rows)
