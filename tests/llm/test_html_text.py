"""Article extraction from small pages made up for the test."""

from __future__ import annotations

import time

from marquee.llm import html_text

LONG = "This sentence is part of the story and says a little more about it. " * 4


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="has-sidebar">
    <header><h2>Site</h2></header><nav><ul><li><a href="/x">Menu</a></ul></nav><div class="cookie-notice">We use cookies {LONG}</div>
    <div id=page><article><h1>Head &amp; line</h1><p><b>First&nbsp;one.<br><p>{LONG}<a href="/y">link</a> end<p>1 &lt; 2
    <div class="ad">Buy {LONG}</div><ul><li>one<li>two</ul><form>Name <input></form></article>
    <div class="comments"><p>{LONG}</p></div></div><aside>{LONG}</aside><footer>&copy; site</footer>"""
    want = ["Head & line", "First one.", LONG + "link end", "1 < 2", "one", "two"]
    assert html_text.main_text(page) == "\n".join(want)


def test_text_without_an_article_element():
    page = f"<body><div><a href=1>a</a> <a href=2>b</a></div><div><p>{LONG}</p><p>{LONG}</p><p>short</p></div></body>"
    assert html_text.main_text(page) == "\n".join([LONG.strip(), LONG.strip(), "short"])


def test_headline_beside_the_wrapper_of_the_paragraphs():
    story = f"<h1>A headline of the story</h1><div>{f'<p>{LONG}</p>' * 5}</div>"
    want = "\n".join(["A headline of the story", *[LONG.strip()] * 5])
    links = "<div><a href=1>Other story</a> <a href=2>Another one</a></div>"
    for page in (
        f"<article>{story}</article>",
        f"<main>{story}</main>",
        f"<div>{links}<div>{story}</div></div><div>Our site, all rights reserved</div>",
        f"<main><h1>A headline of the story</h1>{links}<article>{f'<p>{LONG}</p>' * 5}</article></main>",
    ):
        assert html_text.main_text(page) == want


def test_sections_of_unequal_density():
    long, short = "Long part. " * 40, "Short part. " * 17
    sections = f"<section>{f'<p>{long}</p>' * 3}</section><section>{f'<p>{short}</p>' * 3}</section>"
    want = "\n".join([*[long.strip()] * 3, *[short.strip()] * 3])
    for page in (f"<article>{sections}</article>", f"<body><div>{sections}</div></body>", f"<body>{sections}</body>"):
        assert html_text.main_text(page) == want


def test_loose_text_beside_a_dense_part():
    page = f"<div>{LONG}<b>bold</b><div>{f'<p>{LONG}</p>' * 5}</div></div>"
    assert html_text.main_text(page) == "\n".join([LONG + "bold", *[LONG.strip()] * 5])


def test_parts_whose_names_only_contain_a_word_for_asides():
    story = f"""<h2 id="related-work">Related <a class="search-word" id="share" href="/w">work</a></h2><section id="search-algorithms"><p>{LONG}</p></section>
    <p class="share-price">Shares rose.</p><section id="search"><h3 id="menu">Search</h3><p>{LONG}</p></section>
    <div id="social-history"><p>{LONG}</p></div>"""
    asides = f"""<div class="related-posts"><p>{LONG}</p></div><ul class="share-buttons"><li>Share</ul><div id="comments"><p>{LONG}</p></div>
    <div class="ad">{LONG}</div><div id="social-x9"><a href=1>{LONG}</a></div>"""
    text = LONG.strip()
    want = "\n".join(["Related work", text, "Shares rose.", "Search", text, text])
    for page in (f"<article>{story}{asides}</article>", f"<body><div>{story}{asides}</div></body>"):
        assert html_text.main_text(page) == want


def test_formulas_stay_in_their_line():
    formula = """<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation encoding="application/x-tex">x=1</annotation></semantics></math>"""
    assert html_text.main_text(f"<article><p>{LONG}So {formula} holds.</p></article>") == LONG + "So x=1 holds."


def test_odd_pages():
    assert [html_text.main_text(page) for page in (None, "", "<p>", "<!-- x", "<script>x", "<a href='")] == [""] * 5 + ["<a href='"]
    assert html_text.main_text("plain  words") == "plain words"
    began = time.time()
    assert html_text.main_text("<div>" * 3000 + "deep " * 3000 + "<p>x" * 3000)
    assert time.time() - began < 20


def test_column(spark):
    rows = spark.createDataFrame([(1, f"<p>{LONG}"), (1, None)], "page_id long, html string")
    assert [row[0] for row in rows.select(html_text.extract("html")).collect()] == [LONG.strip(), ""]


def test_only_whole_attribute_names_count():
    long = "A sentence of the article that goes on for a while. " * 5
    page = f'<article><p>{long}</p><div data-id="share-widget"><p>Kept.</p></div><div id="share-widget">Gone</div></article>'
    assert html_text.main_text(page) == f"{long.strip()}\nKept."


def test_deeply_nested_pages_take_linear_time():
    depth = 50_000
    start = time.process_time()
    assert html_text.main_text("<div>" * depth + "Deep inside." + "</div>" * depth) == "Deep inside."
    assert time.process_time() - start < 20


def test_short_parts_in_their_own_wrappers():
    story = f"<div>{f'<p>{LONG}</p>' * 5}</div>"
    text = [LONG.strip()] * 5
    for page, want in (
        (f"<body><h1>Head</h1><div>A short lead.</div>{story}<div>Our site</div></body>", ["Head", "A short lead.", *text]),
        (f"<body><div>Our site</div><div><p>A short lead.</p></div>{story}</body>", ["A short lead.", *text]),
        (f"<div>{story}<div>A line between.</div><div><div><p>An end.</p></div></div></div>", [*text, "A line between.", "An end."]),
        (f"<div><h1>Head</h1><div><a href=1>Other story</a></div>{story}</div>", ["Head", *text]),
    ):
        assert html_text.main_text(page) == "\n".join(want)
