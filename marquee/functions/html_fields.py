"""Field extraction from crawled title pages.

A small lenient HTML tree builder on the standard library's ``html.parser``:
void elements (``br``, ``img``...) need no close tag, a stray close tag
closes up to its matching open element, and entities are decoded. The
fields read from the tree:

* label texts: for every ``span`` whose own text contains a label
  (case-sensitive), in document order, each later sibling text node under the
  same parent, stripped (a whitespace-only node gives '').
* image: the ``data-src`` of the first ``img`` that is a direct child of an
  ``a`` whose ``href`` contains a marker and that has a ``data-src``.

It is a per-page helper; ``operators.catalog_pages`` runs it over Arrow
batches of pages inside Spark tasks.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, dict(attrs), self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        # a stray '<' or '&' arrives as a piece of its own
        if self.cur.children and isinstance(self.cur.children[-1], str):
            data = self.cur.children.pop() + data
        self.cur.children.append(data)

    def handle_comment(self, data):
        # a comment ends the text node before it
        self.cur.children.append(_Node("#comment", {}, self.cur))

    handle_pi = handle_decl = unknown_decl = handle_comment


def parse(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _walk(node: _Node):
    """All nodes below ``node`` in page order, however deep they are nested."""
    waiting = [node]
    while waiting:
        current = waiting.pop()
        if current is not node:
            yield current
        waiting.extend(c for c in reversed(current.children) if isinstance(c, _Node))


def _own_text(node: _Node) -> str:
    return "".join(c for c in node.children if isinstance(c, str))


def label_texts(root: _Node, label: str) -> list[str]:
    out = []
    for node in _walk(root):
        if node.tag == "span" and label in _own_text(node):
            siblings = node.parent.children
            after = siblings[siblings.index(node) + 1:]
            out.extend(s.strip() for s in after if isinstance(s, str))
    return out


def linked_image(root: _Node, marker: str) -> str:
    for node in _walk(root):
        if node.tag == "img" and "data-src" in node.attrs and node.parent is not None:
            parent = node.parent
            if parent.tag == "a" and marker in (parent.attrs.get("href") or ""):
                return node.attrs["data-src"] or ""
    return ""


def page_fields(html: str, labels=("Japanese", "Aired"), marker: str = "pics") -> tuple[list[str], list[str], str]:
    root = parse(html)
    return label_texts(root, labels[0]), label_texts(root, labels[1]), linked_image(root, marker)
