"""Pages of plain markup are read by a quick path that gives the standard tokenizer's tree."""

from __future__ import annotations

import random

from backshelf.functions import html as page_reader

# Made up for the test: pieces of markup, some of them broken on purpose.
PIECES = """<tr itemscope itemtype="http://schema.org/Book">|</tr>|<a class="authorName x" href="/a?b=1&amp;c=2">|</a>
<br/>|<br>|<p>|</p>|<P Class="A b">|text &amp; more|&copy|&|<|>|a < b|<!-- <p> -->|<!--->|<!-- a--b -->|<!DOCTYPE html>
<script>|</script>|</SCRIPT >|<style>a</style>|<title>|</title>|<title>x &lt; y</title>|<textarea>|<a b=c>|<a b='c'>
<a href="x&copy=1">|<a href="&notit;">|<span/>|<a a a="1" A="2">|-->|<?x?>|</>|</p x>|<script src="a"/>|</br>|&#x41;|<a-b>""".replace("\n", "|").split("|")


def tree(node):
    if isinstance(node, str):
        return node
    # Text in scripts and styles is never used, so its pieces may differ.
    children = [] if node.tag in page_reader.RAW_TEXT_TAGS else [tree(child) for child in node.children]
    return node.tag, node.attrs, node.classes, children


def test_plain_pages_give_the_standard_tree():
    pick, plain = random.Random(5), 0
    for _ in range(20_000):
        html = "".join(pick.choices(PIECES, k=pick.randint(1, 7)))
        root = page_reader.parse_plain(html)
        if root is not None:
            plain += 1
            assert tree(root) == tree(page_reader.parse_any(html)), html
    assert plain > 2_000


def test_an_ordinary_page_is_plain():
    html = (
        '<!DOCTYPE html><html><head><title>Books &amp; more</title><script>var t = \'<tr class="x"></tr>\';</script></head>'
        '<body><!-- a list --><table><tr itemscope itemtype="http://schema.org/Book"><td><br/>Tides</table></body></html>'
    )
    assert page_reader.parse_plain(html) is not None
