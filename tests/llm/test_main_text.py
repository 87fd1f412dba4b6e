import html
import random
import re

from pyspark.sql import functions as F

from shelfwise.llm import main_text


def texts(page):
    return [t for t, _ in main_text.page_blocks(page)]


def test_markup():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a>
      <article><header><h1>Big &amp; <i>bold</i></h1></header><script>var t="</p>";</script>
      <p><b>One<br>two &lt;3<p title="a>b">Three&nbsp;four <a class="link" href=x>link</a>.<div class="ad-box">Buy</div>
      <form>Mail</form><section id="comments"><article class="comment">Nice!</article></section></article>
      <aside>Side</aside><div class='cookie notice'>OK?</div><footer>End</footer>"""
    assert texts(page) == ["Big & bold", "One two <3", "Three four link."]
    assert texts(None) == texts("") == texts("<p> </p>") == []
    assert texts("plain a < b text") == ["plain a < b text"]
    assert texts("<nav>menu<article>left open</article>") == ["left open"]


def test_articles_in_dropped_wrappers_stay():
    for wrapper in ('<div class="layout has-sidebar">', '<form action="/">', '<div class="search menu">', "<header>"):
        end = f"</{wrapper[1:].split()[0].rstrip('>')}>"
        assert texts(f"{wrapper}<article>Body</article>{end}<p>After</p>") == ["Body", "After"]
        assert texts(f'{wrapper}<div role="main">Body</div>{end}') == ["Body"]
    for wrapper in ('<div class="comments">', "<aside>", '<div class="ad-box">', '<div class="sidebar">'):
        end = "</aside>" if wrapper == "<aside>" else "</div>"
        assert texts(f"{wrapper}<form><article>Not the article</article></form>{end}<p>After</p>") == ["After"]


def test_repetition_decides_outside_articles(spark):
    notice = "All rights to the words and pictures on these pages are with their owners and may not be copied anywhere"
    rows = [(i, "http://a.example/", f'<div>{notice}</div><p>Lead{i}</p><article>Body{i}</article>') for i in range(3)]
    rows += [(3, "http://a.example/", '<h1 class="main-title">T</h1><div class="content">body</div>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {**{i: f"Lead{i}\n\nBody{i}" for i in range(3)}, 3: "T\n\nbody"}
    assert main_text.page_blocks('<h1 class="main-title">T</h1><div role="main">body</div>') == [("T", False), ("body", True)]


def test_repeated_words_equal_brute_force(spark):
    rng = random.Random(2)
    notice = [f"n{i}" for i in range(20)]
    pages = [[rng.choice("abc") for _ in range(rng.randrange(40))] + notice[:rng.choice((0, 15, 16, 20))]
             + [rng.choice("xyz")] for _ in range(30)] + [[], ["a"] * 30, ["a"] * 30]
    runs = {}
    for page in pages:
        for i in range(len(page) - 15):
            runs.setdefault(tuple(page[i:i + 16]), set()).add(tuple(page))
    rows = [(i, f"http://a.example/{i}", f"<div>{' '.join(page)}</div>") for i, page in enumerate(pages)]
    stored = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_repeated_words) for r in main_text.extract_main_text(stored).collect()}
    for number, page in enumerate(pages):
        want = [any(len(runs[tuple(page[i:i + 16])]) > 1 for i in range(max(0, k - 15), min(k, len(page) - 16) + 1))
                for k in range(len(page))]
        assert found[number] == (" ".join(w for w, common in zip(page, want) if not common), sum(want))


def test_a_passage_on_two_pages_of_a_large_host_goes(spark):
    # Pages i and i + 10 share a passage; the comments only make the host large.
    html = F.expr("""concat('<div>', array_join(transform(sequence(1, 20), k -> concat('w', id % 10, 'x', k)), ' '),
                     '</div><div>own', id, '</div><!--', repeat('x', 1000000), '-->')""")
    pages = spark.range(20).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), html.alias("html"))
    found = {r.page_id: (r.text, r.n_repeated_words) for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: (f"own{i}", 20) for i in range(20)}


def test_unmarked_boilerplate_goes(spark):
    notice = "All rights to the words and pictures on these pages are with their owners and may not be copied anywhere"
    rows = [(i, f"http://a.example/{i}", f"<div>{notice}</div><div>{i} is what only this page says.</div>", "x") for i in range(5)]
    rows += [(9, None, None, "x"), (9, None, None, "x"), (10, "http://b.example/", f"<div>{notice}</div>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect())
    assert found == [*((i, t := f"{i} is what only this page says.", len(t)) for i in range(5)), (9, "", 0), (9, "", 0),
                     (10, notice, len(notice))]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_stored_pages_keep_their_articles(spark, sf_dir):
    want = {}
    for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<b>|<br>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        want[r.page_id] = "\n\n".join(b for b in blocks if b)
    assert {r.page_id: r.text for r in main_text.page_main_text(spark, sf_dir).collect()} == want


def test_elements_that_close_themselves_and_comments_cut_nothing():
    assert texts('<article><svg class="i"/><p>Body one</p></article>') == ["Body one"]
    assert texts("<p>Hello, <!-- -->World<!-- -->!</p>") == ["Hello, World!"]
    assert texts("<article>One <select><option>x</select>two<noscript><p>y</noscript> three<template>z</article>End") == ["One two three", "End"]


def test_class_names_of_articles():
    for names in ("post category-social", "post comments-open", "share-price", "entry related-to-7"):
        assert main_text.page_blocks(f'<article class="{names}">Body</article>') == [("Body", True)]
    for names in ("comment", "comment-body even", "advert", "related"):
        assert texts(f'<article class="{names}">Other</article><p>After</p>') == ["After"]
    assert texts('<article>A<div class="share-price">5 euros</div><div class="share-buttons">Tweet</div></article>') == ["A", "5 euros"]


def test_short_repeated_blocks_outside_articles_go(spark):
    rows = [(i, "http://a.example/", f"<div>Copyright 2020 Example Press</div><p>Own {i}</p>") for i in range(2)]
    rows += [(2, "http://a.example/", "<article>Copyright 2020 Example Press</article>"),
             (3, "http://b.example/", "<div>Copyright 2020 Example Press</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {
        0: "Own 0", 1: "Own 1", 2: "Copyright 2020 Example Press", 3: "Copyright 2020 Example Press"}
