from __future__ import annotations

import html
import os
import re

from tidemark.llm.main_text import Page, page_texts, with_main_text


def test_articles_of_all_pages(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    want = {}
    for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", r.html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", article.replace("<br>", " ")))
        want[r.page_id] = "\n".join(x for x in (" ".join(html.unescape(b).split()) for b in blocks) if x)
    rows = page_texts(spark, data_dir).collect()
    assert {r.page_id: r.text for r in rows} == want
    assert all(r.n_chars == len(r.text) for r in rows)


def test_unclosed_elements_and_asides():
    source = """<!doctype html><head><title>T</title></head><body><header>Site</header><script>"<p>no</p>"</script>
      <ul class=menu><li>Home<li>About</ul><main><header><h1>A &amp; B</h1></header><p>One
      two<br>three<p>Fo<b>ur</b><!-- no --><div id="c1" class="x comments"><p>Nice!</div><table><tr><td>5<td>6 &lt;</table></main>"""
    assert Page(source).text() == "A & B\nOne two three\nFour\n5\n6 <"


def test_names_do_not_drop_the_article():
    for source in ('<article class="post category-social"><p>Long text</article>', "<article class='comments-open'>Long text</article>",
                   '<div class="content no-sidebar">Long text</div>', "<div class=social-layout><h1></h1><main>Long text</main></div>",
                   '<h1>Hi</h1><div class="promo page"><article>Long text<div class="share">Share</div></article></div>',
                   '<article>Long text</article><div id="comments"><article class="x">A much longer comment</article></div>',
                   '<div>Long text</div><div class="sidebar"><article>Teaser</article></div>'):
        assert Page(source).text() == "Long text", source


def test_forms_and_teasers_do_not_hide_the_article():
    story = "<p>A long story about a river.</p><p>It ends at the sea.</p>"
    want = "A long story about a river.\nIt ends at the sea."
    for source in (f"<form method=post><div>{story}</div></form>",
                   f"<form><div class=menu>Home</div><article>{story}</article></form>",
                   f"<form><input name=q><p>Sign up</p></form><article>{story}</article>",
                   f"<article>{story.replace('<p>It', '<div class=search-tips>It').replace('sea.</p>', 'sea.</div>')}</article>",
                   f"<article>{story}<div class=search>Search</div><div class=related-posts>More</div></article>"):
        assert Page(source).text() == want, source
    assert Page(f"<div>{story}<article>Teaser</article></div>").text() == want + "\nTeaser"


def test_headings_that_articles_share_stay(spark):
    page = "<div>Our kitchen</div><article><h2>Ingredients</h2><p>{} eggs</p></article>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(i)) for i in range(4)],
                                  "page_id long, url string, html string")
    assert [r.text for r in with_main_text(pages).orderBy("page_id").collect()] == [f"Ingredients\n{i} eggs" for i in range(4)]


def test_text_on_most_pages_of_a_site_goes_and_shared_articles_stay(spark):
    page = "<div><div>Welcome to our site</div><div><p>{}</p></div></div>"
    rows = [(i, f"http://a.example/{i}", page.format(f"text {i if i > 8 else 'shared'}"), "x") for i in range(20)]
    rows += [(100, None, None, "x"), (101, "http://b.example", "", "x"), (102, "http://a.example/q", "<p" * 20_000, None),
             (103, "http://b.example", page.format("alone"), "x"), (103, "http://b.example", page.format("alone"), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = with_main_text(pages)
    assert sorted(got.columns) == sorted(pages.columns) and got.count() == len(rows)
    texts = {r.page_id: r.text for r in got.collect()}
    assert [texts[i] for i in range(20)] == [f"text {i if i > 8 else 'shared'}" for i in range(20)]
    assert texts[100] == texts[101] == "" and texts[103] == "Welcome to our site\nalone"
    assert with_main_text(pages.filter("page_id < 0")).count() == 0


def test_an_article_copied_to_most_pages_of_a_site_stays(spark):
    page = "<div><div>Welcome to our site</div><div><p>{}</p></div></div>"
    want = [f"text {i if i < 15 else 'copied'}" for i in range(40)]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(x)) for i, x in enumerate(want)],
                                  "page_id long, url string, html string")
    assert [r.text for r in with_main_text(pages).orderBy("page_id").collect()] == want


def test_a_notice_on_all_pages_of_a_small_site_goes(spark):
    rows = [(i, f"http://a.example/{i}", f"<div>Welcome to our site</div><div>text {i}</div>") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in with_main_text(pages).orderBy("page_id").collect()] == ["text 0", "text 1", "text 2"]
