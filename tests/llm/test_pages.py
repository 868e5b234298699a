from edgewise.llm.page_text import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies</div><article class="post"><h1>Tea &amp; toast</h1>
<p><b>First   part<br>and
more<p>a < b &#233;&nbsp;x</p><div class="ad">Buy</div><form><input>Send</form><p></p>
<ul><li>one</li><li>two</li></ul><section id="comments"><p>Nice!</p></section></article>
<aside>Other</aside><footer>&copy; us</footer></body></html>"""


def text_of(spark, rows, **columns):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in main_text(df.selectExpr("*", "'x' as host", "'y' as node")).collect()}


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "odd", ""), (None, "http://a.example/2", "<p>x"), (4, "http://a.example/3", PAGE[: PAGE.index("one")])]
    found = text_of(spark, rows)
    article = "Tea & toast\n\nFirst part and more\n\na < b é x"
    assert found == {1: article + "\n\none\n\ntwo", 2: "", 3: "", None: "x", 4: article}


def test_undeclared_furniture_is_told_by_its_entropy(spark):
    rows = [
        (i, f"http://b.example/{i}", f"<div class=top>Welcome to our site</div><div class=text><p>Story {i}</p><p>{'more ' * i}end</p></div><div>All rights</div>")
        for i in range(8)
    ]
    found = text_of(spark, [*rows, (100, "http://single.example/", "<div>Only page</div>")])
    assert found[3] == "Story 3\n\nmore more more end"
    assert found[100] == "Only page"


def test_wrappers_of_the_whole_page_are_not_judged_by_their_names(spark):
    article = "<article><h1>Tea</h1><p>Steep it well.</p><div class=related><article>Coffee</article></div></article>"
    side = "<nav>Home</nav><div class=sidebar>Popular</div>"
    plain = "<div><h1>Tea</h1><p>Steep it well.</p></div>"
    pages = [
        f'<body class="single has-sidebar">{side}{article}</body>',
        f'<body><div id="page" class="ad-free">{side}{article}</div></body>',
        f"<body><form action=/>{side}{article}</form></body>",
        f'<main><div class="content has-sidebar">{side}{article}</div></main>',
        f'<body class="has-sidebar">{side}{plain}</body>',
        f'<div class="ad-free">{side}{plain}</div>',
        f"<form>{side}{plain}</form>",
        f"{article}<section id=comments><article>{'A long comment. ' * 9}</article></section>",
    ]
    found = text_of(spark, [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)])
    assert found == {i: "Tea\n\nSteep it well." for i in range(len(pages))}


def test_copies_of_a_page_do_not_make_its_text_furniture(spark):
    def page(i):
        return f"<div>Welcome</div><div class=text><p>Story {i}</p></div>"

    rows = [(i, f"http://c.example/{i}", page(max(0, i - 90))) for i in range(100)]
    found = text_of(spark, [*rows, *((200 + i, f"http://d.example/{i}", "<p>Only page</p>") for i in range(5))])
    assert found == {**{i: f"Story {max(0, i - 90)}" for i in range(100)}, **{200 + i: "Only page" for i in range(5)}}


def test_declared_articles_are_weighed_with_the_style_tree(spark):
    furniture = [
        (i, f"http://e.example/{i}", f"<main><div>Follow us every day</div><p>Story {i}</p></main><div>Hot: {i}</div>") for i in range(8)
    ]
    teasers = [
        (10 + i, f"http://f.example/{i}", f"<div><p>Story {i} {'goes on ' * 20}</p></div><article>Read next</article>") for i in range(8)
    ]
    found = text_of(spark, [*furniture, *teasers])
    assert found == {**{i: f"Story {i}" for i in range(8)}, **{10 + i: f"Story {i} {'goes on ' * 20}".strip() for i in range(8)}}


def test_names_of_single_elements_do_not_cut_an_article(spark):
    article = """<article><h2 id="related-work">Related work</h2><h2 id=search>Search</h2><p class="ad-hoc">Made for this.</p>
<section class="notice"><p>Mind the gap.</p></section><section id="social-history"><p>Long ago.</p></section>
<p>Run <code>x <span class="hljs-comment"># all</span></code> and <a class="share-link">read</a> on.</p>
<div class="share-buttons">Share</div><div class="ad">Buy</div><section id="comments"><p>Nice!</p></section></article>"""
    assert text_of(spark, [(1, "http://a.example/", article)]) == {
        1: "Related work\n\nSearch\n\nMade for this.\n\nMind the gap.\n\nLong ago.\n\nRun x # all and read on."
    }


def test_furniture_inside_articles_is_told_by_the_other_pages(spark):
    rows = [
        (i, f"http://g.example/{i}", f"<article><p>Story {i}</p><section class=notice>Use of cookies</section></article>") for i in range(6)
    ]
    assert text_of(spark, rows) == {i: f"Story {i}" for i in range(6)}
    assert text_of(spark, rows[:1]) == {0: "Story 0\n\nUse of cookies"}


def test_no_pages(spark):
    assert text_of(spark, []) == {}
