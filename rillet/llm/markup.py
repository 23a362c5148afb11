"""Blocks of text in a web page, and what the page's markup says they are."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Kinds of block: the page's declared article, its main part, page furniture, forms (some pages wrap everything
# in one, articles included), and text that no tag explains.
ARTICLE, MAIN, OPEN, FURNITURE, FORM = "article", "main", "open", "furniture", "form"

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
               "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt",
               "u", "var", "wbr"}
FURNITURE_TAGS = {"aside", "audio", "button", "canvas", "dialog", "footer", "head", "iframe", "menu", "nav",
                  "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
FURNITURE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
                   "navigation", "search", "toolbar"}
# Words in class names and ids that mark furniture; the second set only does so outside an article.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "breadcrumb", "breadcrumbs",
                   "comment", "commentlist", "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
                   "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related",
                   "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
HEADER_NAMES = {"banner", "header", "masthead", "topbar"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class BlockReader(HTMLParser):
    """Collects (part, kind, tag, text) for every block, white space made one blank.

    All blocks of one declared article, or of one main part, have the same part number.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.pieces = [], []
        self.open = [("", OPEN, 0)]
        self.parts = 0

    def kind_of(self, tag: str, attributes: dict[str, str | None]) -> str:
        outer = self.open[-1][1]
        if outer == FURNITURE or tag in FURNITURE_TAGS:
            return FURNITURE
        if tag in ("html", "body"):
            return outer
        if tag == "form":
            return FORM
        role = (attributes.get("role") or "").lower()
        names = {part.lower() for name in ("class", "id") for part in NAME_PARTS.findall(attributes.get(name) or "")}
        hidden = ("hidden" in attributes or attributes.get("aria-hidden") == "true"
                  or "display:none" in (attributes.get("style") or "").replace(" ", "").lower())
        if hidden or role in FURNITURE_ROLES or names & FURNITURE_NAMES:
            return FURNITURE
        if outer != ARTICLE and (tag == "header" or names & HEADER_NAMES):
            return FURNITURE
        if tag == "article" or role == "article" or attributes.get("itemprop") == "articleBody":
            return ARTICLE
        return MAIN if outer in (OPEN, FORM) and (tag == "main" or role == "main") else outer

    def end_block(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            tag, kind, part = self.open[-1]
            self.blocks.append((part, kind, tag, text))
        self.pieces = []

    def leave(self, tag: str, within: tuple[str, ...] = ()):
        """Close the innermost open `tag` and all in it, unless one of `within` was opened since."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag not in INLINE_TAGS or self.open[depth][1] != self.open[depth - 1][1]:
                    self.end_block()
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
            return
        inline = tag in INLINE_TAGS
        if not inline:
            self.end_block()
            # The closing tags of paragraphs and list items may be left out.
            self.leave("p", within=("article", "button", "td", "th", "div", "section"))
            if tag == "li":
                self.leave("li", within=("ul", "ol", "menu"))
        if tag in VOID_TAGS:
            return
        kind = self.kind_of(tag, dict(attrs))
        _, outer, part = self.open[-1]
        if inline and kind != outer:
            self.end_block()
        if kind != outer and kind in (ARTICLE, MAIN):
            self.parts += 1
            part = self.parts
        self.open.append((tag, kind, part))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in ("script", "style"):
            self.leave(tag)

    def handle_endtag(self, tag):
        self.leave(tag)

    def handle_data(self, data):
        if self.open[-1][0] not in ("script", "style"):
            self.pieces.append(data)


def read_parts(html: str) -> list[tuple[int, str, str, str]]:
    """(part, kind, tag, text) of every block in page order; a tag cut off at the very end is dropped."""
    reader = BlockReader()
    reader.feed(CUT_TAG.sub("", html))
    reader.close()
    reader.end_block()
    return reader.blocks


def read_blocks(html: str) -> list[tuple[str, str, str]]:
    """(kind, tag, text) of every block in page order."""
    return [(kind, tag, text) for _, kind, tag, text in read_parts(html)]
