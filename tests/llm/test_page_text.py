"""Main text of pages: parsing, labelling of held-out pages, odd rows."""

from __future__ import annotations

import time

import numpy as np

from enrichkit.llm import block_labeller
from enrichkit.llm.page_text import block_vectors, extract_text, page_blocks, train_labeller


def page(n: int, main: str = "article") -> str:
    """A made-up page whose main text names its number."""
    return (f"<html><head><title>t</title><script>x</script></head><body><nav><ul><li><a href=/>Home {n}</a></ul></nav>"
            f"<{main}><h1>Title {n}</h1><p>One &amp; two <b>words</b>.<p>The story number {n} goes\n on and on.</{main}>"
            f"<div class='comments'><p>Nice one, {n}!</p></div><footer>Copyright {n}</footer></body></html>")


def test_blocks_of_unclosed_markup():
    blocks = page_blocks("<div><p>a<b>b<p>c &lt;d&gt;<br>e<ul><li>f<li>g</ul></div><script>no</script>tail")
    assert [block.text for block in blocks] == ["ab", "c <d> e", "f", "g", "tail"]
    for start in ("<body>", "<p>", ""):
        assert [b.text for b in page_blocks(f"<html><head><title>t</title><meta name=a>{start}Shown<p>too")] == ["Shown", "too"]
    assert page_blocks(None) == page_blocks("") == []


def test_labels_use_context():
    # An item counts when the last item of its sequence is 1: only context tells.
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 2, (6, 1)).astype(np.float32) for _ in range(200)]
    labels = [np.full(6, sequence[-1, 0]) for sequence in sequences]
    weights = block_labeller.train(sequences[:150], labels[:150], hidden=8, epochs=30)
    found = block_labeller.label(weights, sequences[150:])
    assert np.mean([(f > 0.5) == (w > 0.5) for f, w in zip(found, labels[150:])]) > 0.95


def test_other_layouts_than_the_training_pages():
    weights = train_labeller([page(n) for n in range(60)])
    blocks = page_blocks(page(99, "main"))
    kept = [b.text for b, chance in zip(blocks, block_labeller.label(weights, [block_vectors(blocks)])[0]) if chance > 0.5]
    assert kept == ["Title 99", "One & two words.", "The story number 99 goes on and on."]


def test_odd_rows(spark):
    rows = [(n, page(n), "clash") for n in range(60)] + [(60, None, None), (61, "", None), (62, "<nav>only a menu</nav>", None)]
    df = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = {row.page_id: row.text for row in extract_text(df).collect()}
    assert found[5] == "Title 5 One & two words. The story number 5 goes on and on."
    assert found[60] == found[61] == found[62] == ""
    assert extract_text(df.limit(0)).count() == 0


def test_declared_elements_with_class_or_id(spark):
    assert train_labeller([page(n, "article class=post").replace("</article class=post>", "</article>") for n in range(3)])
    # Without an article anywhere there is nothing to learn from, but menus and footers are still told apart.
    df = spark.createDataFrame([("<nav class=top>Menu</nav><div><p>Story</div><footer id=end>Contact</footer>",)], "html string")
    assert [row.text for row in extract_text(df).collect()] == ["Story"]


def test_broken_pages_take_seconds(spark):
    """100,000 unclosed elements of several kinds, and as many end tags that close nothing."""
    n = 100_000
    broken = ["<div class=x>w " * n, "<b>w " * n + "<p>x</p>" * n, "<div>" * n + "</section>w " * n, "<div><i>" * n + "</b></p>" * n]
    start = time.process_time()
    blocks = [len(page_blocks(html)) for html in broken]
    assert time.process_time() - start < 30 and blocks[0] == n
    df = spark.createDataFrame([(broken[0],), (page(1),), (page(1),)], "html string")
    assert len(extract_text(df).collect()) == 3
