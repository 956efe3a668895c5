"""Main text and URL verdicts on pages made up for the test."""

import random

import pytest

from revline.llm import main_text, url_filter

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<div class="top"><p>Home</p><p>News of {day}</p></div><div class="text"><h1>Title {n}</h1><p>First&nbsp;{n} <b>bold</b>
  line<br>goes on &amp; ends.<p>Second {n}<ul><li>one<li>two {n}</ul><div class="comments"><p>I agree {n}</p></div></div>
<div class="end"><p>All rights reserved</p></div><aside>Buy {n}</aside></body></html>"""


def test_template_nodes_go_and_slots_stay(spark):
    rows = [(n, f"https://Site.example/{n}", PAGE.format(n=n, day=n % 2), "x") for n in range(9)]
    rows += [(20, None, None, "x"), (21, "https://site.example/21", "", "x"), (22, "no url", "<p>alone", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")
    text = {r.page_id: r.main_text for r in main_text.extract_main_text(pages).collect()}
    for n in range(9):
        assert text[n] == f"Title {n}\nFirst {n} bold line goes on & ends.\nSecond {n}\none\ntwo {n}"
    assert (text[20], text[21], text[22]) == ("", "", "alone")


def texts_of(spark, bodies):
    pages = spark.createDataFrame([(n, f"http://a.example/{n}", f"<body>{b}</body>") for n, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    return [r.main_text.split("\n") for r in main_text.extract_main_text(pages).orderBy("page_id").collect()]


def test_own_headings_stay_where_other_pages_share_theirs(spark):
    heads = ["Weather report", "Weather report", "El tiempo", *(f"Heading {n}" for n in range(9)), *["Live blog"] * 8]
    texts = texts_of(spark, [f"<article><h1>{h}</h1><p>Text {n} of its own</p></article>" for n, h in enumerate(heads)])
    assert texts == [[h, f"Text {n} of its own"] for n, h in enumerate(heads)]


def test_rare_and_long_notices_go_and_copied_articles_stay(spark):
    """Every tenth page has a notice of its own kind, all have one longer than the article, and one article has 30 copies."""
    long_notice = "<section><p>" + "All offers are subject to change. " * 4 + "</p></section>"
    bodies = [f"<div><h1>Title {n}</h1><p>Text {n} of its own</p></div>{long_notice}"
              + "<section><h4>Closed on Monday</h4></section>" * (n % 10 == 0) for n in range(100)]
    copied = "<div><h1>Copied title</h1><p>" + "This text has many copies. " * 9 + f"</p></div>{long_notice}"
    texts = texts_of(spark, bodies + [f"{copied}<h6>Read {n} times</h6>" for n in range(30)])
    assert texts[:100] == [[f"Title {n}", f"Text {n} of its own"] for n in range(100)]
    assert texts[100:] == [["Copied title", ("This text has many copies. " * 9).strip(), f"Read {n} times"] for n in range(30)]


def test_constant_paragraph_beside_the_articles_own_goes(spark):
    texts = texts_of(spark, [f"<div><p>First {n}</p><p>Second {n}</p><p>Follow us</p></div>" for n in range(8)])
    assert texts == [[f"First {n}", f"Second {n}"] for n in range(8)]


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><p>a</p></body>', "a"),
    ('<body class="home right-sidebar"><div class="no-sidebar"><p>a</p></div></body>', "a"),
    ('<body class="widget"><div id="share"><h1>a</h1><article class="promo"><p>b</p></article></div></body>', "a\nb"),
    ('<main><p>a</p><div class="box sidebar"><p>b</p></div><div role="navigation">c</div></main>', "a"),
    ('<article><p>a</p><div class="comments"><article><p>b</p></article></div></article>', "a"),
])
def test_names_leave_out_whole_tokens_only_and_never_the_article(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<div data-x=it's><p>a</p></div><p>b isn't c</p>", "a\nb isn't c"),
    ("<p title=it's>a</p><p>b</p><p>it's c</p>", "a\nb\nit's c"),
    ("<p title='a > b' id=\"c > d\">e</p><p 'f>g</p><div data-id='menu'>h</div>", "e\ng\nh"),
    ("<p>a</p><p class='b", "a"),
])
def test_quotes_in_tags(page, text):
    assert main_text.main_text(page) == text


def test_deep_and_long_pages(spark):
    """5,000 open elements, and 10,000 headings and paragraphs in changing order."""
    deep = "<div>" * 5000 + "<p>deep {}"
    long = ["".join(f"<{'h2' if (k * k // 7 + n) % 3 else 'p'}>Text {k} of {n}<hr>" for k in range(10_000)) for n in range(2)]
    texts = texts_of(spark, [deep.format(1), deep.format(2), *long])
    assert texts[:2] == [["deep 1"], ["deep 2"]]
    assert texts[2:] == [[f"Text {k} of {n}" for k in range(10_000)] for n in range(2)]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).columns == ["page_id", "url", "html", "main_text"]
    assert main_text.extract_main_text(pages).count() == 0


def plain_match(a, b):
    """Size of the largest match by the recursive definition."""
    if a.key != b.key:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + plain_match(x, y))
    return best[-1][-1] + 1


def test_tree_matching_finds_the_largest_match():
    rng = random.Random(5)

    def page(depth):
        return "".join(f"<{t}>{page(depth - 1) if depth else 'x'}</{t}>" for t in rng.choices(["div", "ul", "section"], k=rng.randint(0, 5)))

    for _ in range(150):
        a, b = (main_text.parse(page(3))[0] for _ in range(2))
        size, pairs = main_text.align(a, b)
        assert size == len(pairs) == plain_match(a, b)
        partner = {id(x): y for x, y in pairs}
        assert len(partner) == len({id(y) for _, y in pairs}) == size
        assert all(x.key == y.key and (x.parent is None or partner[id(x.parent)] is y.parent) for x, y in pairs)


def test_tree_matching_keeps_order():
    a, b = (main_text.parse(p)[0] for p in ("<div><h1>x</h1><p>a</p><ul><li>b</ul></div>", "<div><p>a</p><h1>x</h1><ul><li>b</ul></div>"))
    size, pairs = main_text.align(a, b)
    assert size == len(pairs) == 5


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    listed = spark.createDataFrame(rules, "rule string, verdict string")
    return [tuple(r.judged) for r in url_filter.judge_urls(pages, listed).orderBy("page_id").collect()]


def test_longest_rule_wins(spark):
    rules = [("net/", "block"), ("a.net/en/", "allow"), *((f"site{k}.example/x", "block") for k in range(500))]
    urls = ["http://A.net/en/1?q", "http://b.a.net/de/#t", "https://net", "http://anet/en/", "x.net/", None, "http://www.site7.example/xyz"]
    assert judged(spark, urls + urls[:1], rules) == [
        ("a.net", "/en/1", "a.net/en/", "allow"), ("b.a.net", "/de/", "net/", "block"), ("net", "", None, "allow"),
        ("anet", "/en/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.site7.example", "/xyz", "site7.example/x", "block"), ("a.net", "/en/1", "a.net/en/", "allow")]


@pytest.mark.parametrize("rules", [[], [(None, "block")]])
def test_no_rules(spark, rules):
    assert judged(spark, ["http://a.net/"], rules) == [("a.net", "/", None, "allow")]
