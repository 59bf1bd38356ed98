"""Main text: layouts that the trees have not seen, broken markup, and stored pages."""

import random
import re
import time
from html import unescape

from campaignlens.llm.main_text import element_model, extract_main_text, generated_page, main_blocks, run_main_text


def test_unseen_layouts():
    rng = random.Random(123)
    right = wrong = missed = 0
    for _ in range(200):
        html, wanted = generated_page(rng)
        found = main_blocks([html], element_model())[0]
        right += len(set(found) & set(wanted))
        wrong += len(set(found) - set(wanted))
        missed += len(set(wanted) - set(found))
    assert right / (right + wrong) > 0.95 and right / (right + missed) > 0.95, (right, wrong, missed)


# A page invented for the test, with open elements, references and a script that holds markup.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no";</script></head><body>
<div id="cookie-notice"><p>We use cookies, accept them please.</p></div><nav><ul><li><a href=/a>Home<li><a href=/b>News</ul></nav>
<main><h1>A &amp; B</h1><p><b>First   part<br>goes&nbsp;on.<p>Second <a href="/x">part</a> of it, long enough &lt;here&gt;.
<ul><li>one item<li>another item</ul><form><input name=q><button>Send</button></form></main>
<section class="comments"><h3>Comments</h3><div class="comment"><p>I disagree with all of it, really.</p></div></section>
<footer>&copy; Someone</footer>"""


def test_broken_markup():
    expected = ["A & B", "First part goes on.", "Second part of it, long enough <here>.", "one item", "another item"]
    assert main_blocks([PAGE], element_model()) == [expected]
    for html in (None, "", "<", "<p", "</div></p>", "<!-- open", "<script>x", "<div" * 500):
        assert main_blocks([html], element_model())[0] in ([], ["<"], ["<p"], ["<div" * 500])


def test_only_what_is_hidden_is_dropped():
    rng = random.Random(5)
    for name in ("overflow-hidden", "visually-hidden box", "box"):
        rng.seed(5)
        for _ in range(20):
            html, _ = generated_page(rng)
            boxed = re.sub(r"<p>", f'<p class="{name}" data-none=hidden>', html)
            plain = re.sub(r"<p>", '<p class="x" data-none=hidden>', html)
            assert main_blocks([boxed], element_model()) == main_blocks([plain], element_model())
    page = PAGE.replace("<p>Second", "<p style='color:red; display : none'>Not shown, <b>at all</b>.</p><div hidden><p>Nor this.</div><p>Second")
    page = page.replace("First   part", "<span HIDDEN>no <span>no</span> no</span>First <i hidden>part")
    assert main_blocks([page], element_model()) == main_blocks([PAGE], element_model())


def test_long_broken_pages_take_no_longer():
    begin = time.perf_counter()
    for part in ("<div", "<div ", "<a b='", '<a b="<p \'', "<", "</div", "<div></section>", "<span hidden>", "<p><b style='display:none'>", "<!", "<td>"):
        main_blocks([part * (200_000 // len(part)) + ">"], element_model())
    assert time.perf_counter() - begin < 60


def test_stored_pages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = run_main_text(spark, folder).collect()
    assert len(found) == len(pages)
    for r in found:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"</?b>|<br>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(filter(None, blocks)) and r.n_chars == len(r.text)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, "a"), (2, "u", "", "b"), (2, "u", "<p>x</p>" * 20000, "c")], "page_id long, url string, html string, text string")
    assert extract_main_text(rows).count() == 3
    assert extract_main_text(rows.where("false")).count() == 0
