"""A small element tree over the standard-library HTML parser, used inside Spark tasks.

Only what offer extraction needs: elements with attributes and children,
text with script and style skipped, and tolerant handling of unclosed tags.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SKIP_TEXT = {"script", "style"}
_WS = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def descendants(self):
        """Elements below this one in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(c for c in reversed(n.children) if isinstance(c, Node))

    def text(self) -> str | None:
        """Text nodes outside script and style, joined by spaces, whitespace collapsed; None when empty."""
        parts = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(n)
            elif n.tag not in SKIP_TEXT:
                stack.extend(reversed(n.children))
        t = _WS.sub(" ", " ".join(parts)).strip()
        return t or None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.text_ended = False

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        # The parser hands over one text in parts where it holds a stray "<".
        before = self.cur.children[-1:]
        if before and isinstance(before[0], str) and not self.text_ended:
            self.cur.children[-1] += data
        else:
            self.cur.children.append(data)
        self.text_ended = False

    def handle_comment(self, data):
        self.text_ended = True

    def parse_marked_section(self, i, report=1):
        """Marked sections of unknown kinds are comments, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def first(node: Node, pred) -> Node | None:
    for d in node.descendants():
        if pred(d):
            return d
    return None


def by_testid(value: str, tag: str | None = None):
    return lambda n: n.get("data-testid") == value and (tag is None or n.tag == tag)


def has_class(value: str, tag: str | None = None):
    return lambda n: value in n.classes() and (tag is None or n.tag == tag)
