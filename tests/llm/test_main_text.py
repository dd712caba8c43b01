import random
import time

import numpy as np

from spendlens.llm.main_text import BlockLabeller, _pad, block_vectors, main_text
from spendlens.llm.page_blocks import page_blocks
from spendlens.llm.page_layouts import practice_page

# A made-up page with unclosed elements and every kind of furniture.
PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var t="</p><p>no";</script><body>
<header><a href=/>Site</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice"><p>We use cookies</p><button>Fine</button></div>
<main><article><h1>A &amp; B</h1><p><b>First   line<br>goes
on.<p>Second &lt;para&gt; caf&eacute; with <a href=/x>a link</a> in it.<!-- <p>gone</p> --><ul><li>item one<li>item two</ul>
<section class="comments"><div class="comment"><p>Nice read, thanks</p></div></section></article></main>
<aside class="sidebar"><h3>More</h3><ul><li><a href=/c>Three</a></ul></aside>
<form><input name=q><label>Find</label></form><footer>&copy; Site</footer></body></html>"""
ARTICLE = "A & B\n\nFirst line goes on.\n\nSecond <para> café with a link in it.\n\nitem one\n\nitem two"


def test_pages(spark):
    pages = spark.createDataFrame(
        [(1, "u", PAGE, "x"), (2, None, None, "x"), (None, "v", "", "x"), (4, "w", "<p" * 999, "x"), (5, "w", "<div>" * 3000 + PAGE, "x")],
        "page_id long, url string, html string, text string")
    rows = {r["page_id"]: r for r in main_text(pages).collect()}
    assert rows[1]["text"] == ARTICLE and rows[1]["n_chars"] == len(ARTICLE)
    assert rows[2]["text"] == rows[None]["text"] == "" and len(rows) == 5
    assert main_text(pages.limit(0)).count() == 0


def test_gradients_match_finite_differences():
    rng = random.Random(3)
    pages = [practice_page(rng, "a b c d".split()) for _ in range(3)]
    x, real = _pad([block_vectors([b for b, _ in p]) for p in pages])
    labels = np.zeros_like(real)
    for k, p in enumerate(pages):
        labels[: len(p), k, 0] = [y for _, y in p]
    net = BlockLabeller()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    _, grads = net.gradients(x, real, labels)
    for k, values in net.p.items():
        at = np.unravel_index(np.abs(grads[k]).argmax(), values.shape)
        kept, losses = values[at], []
        for step in (1e-3, -1e-3):
            values[at] = kept + step
            losses.append(net.gradients(x, real, labels)[0])
        values[at] = kept
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[k][at]) < 1e-4


def test_labels_of_new_layouts():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    made = [practice_page(rng, words) for _ in range(1400)]
    vectors = [(block_vectors([b for b, _ in p]), np.array([y for _, y in p])) for p in made]
    found = BlockLabeller().fit(vectors[:1200]).label([v for v, _ in vectors[1200:]])
    right = np.concatenate([f == y for f, (_, y) in zip(found, vectors[1200:])])
    assert right.mean() > 0.97


def test_blocks_keep_what_is_visible():
    def texts(html):
        return [b.text for b in page_blocks(html)]

    # Made-up pages that leave out tags, or hold hidden elements and formulas within a line.
    assert texts("<head><title>t</title><p>text") == texts("<html><head><title>t</title>text") == ["text"]
    assert texts("<head><template><p>x</p></template><link><p>text") == ["text"]
    for hidden in ("<script>x()</script>", "<button><b>x</b></button>", "<noscript><p>x</p><div>y</div></noscript>", "<svg><title>x</title></svg>"):
        assert texts(f"<div><p>Hello {hidden}world</p>next</div>") == ["Hello world", "next"]
    assert texts("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds") == ["so x=2 holds"]
    assert texts("<div>a<button>b</div>c<select><option>d<option>e</select></p>f") == ["a", "c", "f"]
    assert [b.text for b in page_blocks("a<p>b<i>c</i> d</p>e<br>f<style>x{}</style>&#8364;")] == ["a", "bc d", "e f€"]


def test_deep_pages_take_linear_time():
    def seconds(depth):
        html = "".join(f"<div class=c{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}>" for k in range(depth)) + "<p>text</p>" * depth + "</div>" * depth
        start = time.process_time()
        assert len(block_vectors(page_blocks(html))) == depth
        return time.process_time() - start

    seconds(1000)
    assert seconds(16_000) < 12 * max(seconds(4000), 0.02)
