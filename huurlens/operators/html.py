"""A small HTML tree and the per-page field reader.

Real pages are not well-formed XML (unclosed ``<p>``, missing ``</html>``, ``"</p>"``
inside scripts), so Spark's ``xpath`` cannot read them.  One regular expression
splits a page into tags and text (script and style bodies stay raw text, character
references are decoded as ``html.parser`` does); the tree builder adds the few rules
the pages need (void elements, implied ``</p>``, ``</li>`` and cell ends, stray end
tags) and the reader collects every raw field of a page in one pass.

Only raw text comes out of here.  Stripping, number parsing and every business
rule happen afterwards as Spark column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p> (block-level content cannot sit inside a paragraph).
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])
# Elements that stop the search for an open <p> ("button scope" in the HTML rules).
P_SCOPE_STOP = frozenset("applet button caption html marquee object table td template th".split())


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "closed")

    def __init__(self, tag: str, attrs: dict[str, str | None], classes: list[str] | None = None):
        self.tag = tag
        self.attrs = attrs
        self.classes = (attrs.get("class") or "").split() if classes is None else classes
        self.children: list[Node | str] = []
        self.closed = tag in VOID_TAGS

    def elements(self) -> list[Node]:
        """Descendant elements in document order (iterative, safe on deep nesting)."""
        found: list[Node] = []
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if child.__class__ is not str:
                found.append(child)
                waiting += child.children[::-1]
        return found

    def text(self, without: Node | None = None) -> str:
        """All descendant text, scripts, styles and the element ``without`` excluded."""
        out: list[str] = []
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if child.__class__ is str:
                out.append(child)
            elif child.tag not in RAW_TEXT_TAGS and child is not without:
                waiting += child.children[::-1]
        return "".join(out)

    def child_elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def find(self, pred) -> Node | None:
        for el in self.elements():
            if pred(el):
                return el
        return None

    def find_all(self, pred) -> list[Node]:
        return [el for el in self.elements() if pred(el)]

    def markup_has(self, needle: str) -> bool:
        """Whether ``needle`` occurs in the element's text, tag names or attributes."""
        for el in [self, *self.elements()]:
            if needle in el.tag:
                return True
            for k, v in el.attrs.items():
                if needle in k or (v and needle in v):
                    return True
        return needle in self.text()


class _PlacedTexts:
    """Texts between two tags, by the tag before them."""

    def __init__(self):
        self.found: dict[str, list[str]] = {}
        self.place: str | None = None
        self.parts: list[str] = []

    def _next(self, place: str) -> None:
        text = "".join(self.parts)
        if self.place is not None and self.place.partition(".")[0] not in RAW_TEXT_TAGS and text.strip():
            self.found.setdefault(self.place, []).append(text)
        self.place, self.parts = place, []

    def handle_starttag(self, tag, raw):
        name = next((value for key, value in _attrs(raw) if key == "class"), "")
        self._next(f"{tag}.{name}" if name else tag)

    def handle_endtag(self, tag):
        self._next("/" + tag)

    def handle_data(self, data):
        self.parts.append(data)


class _TreeBuilder:
    def __init__(self):
        self.root = Node("#root", {})
        self.stack = [self.root]
        self.paragraphs = 0  # open ones

    def _open_p(self) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                return i
            if tag in P_SCOPE_STOP:
                return -1
        return -1

    def handle_starttag(self, tag, raw):
        attrs = dict(_attrs(raw))
        self.open_element(tag, attrs, attrs.get("class", "").split())

    def open_element(self, tag, attrs, classes):
        stack = self.stack
        if tag in CLOSES_P:
            if self.paragraphs and (i := self._open_p()) > 0:
                self._close_to(i)
        elif tag == "li":
            if stack[-1].tag == "li":
                self._close_to(len(stack) - 1)
        elif tag in ("td", "th"):
            if stack[-1].tag in ("td", "th"):
                self._close_to(len(stack) - 1)
        elif tag == "tr":
            while stack[-1].tag in ("td", "th", "tr"):
                self._close_to(len(stack) - 1)
        node = Node(tag, attrs, classes)
        stack[-1].children.append(node)
        if not node.closed:
            stack.append(node)
            if tag == "p":
                self.paragraphs += 1

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                self._close_to(i)
                return

    def _close_to(self, i: int) -> None:
        for node in self.stack[i:]:
            node.closed = True
            if node.tag == "p":
                self.paragraphs -= 1
        del self.stack[i:]

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# End tags (group 1), comments, declarations, processing instructions and start tags
# (group 2 name, group 3 attributes).
_MARKUP = (
    r"</([A-Za-z][^\s/>]*+)[^>]*>"
    r"|<!--.*?(?:-->|\Z)"
    r"|<![^>]*>"
    r"|<\?[^>]*>"
    r"|<([A-Za-z][^\s/>]*+)"
)
# Quoted values may hold ">".  The last choice, a lone "<", is a tag whose quotes never pair up.
_TOKEN = re.compile(_MARKUP + r"""([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|<(?=[A-Za-z])""", re.S)
# Every ">" ends a tag: for the rest of a page after such a tag, so that each page is read in linear time.
_LOOSE_TOKEN = re.compile(_MARKUP + r"([^>]*)>", re.S)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_END = {tag: re.compile(r"</" + tag + r"\s*>", re.I) for tag in RAW_TEXT_TAGS}


def _attrs(raw: str) -> list[tuple[str, str]]:
    out = []
    for a in _ATTR.finditer(raw):
        value = next((v for v in a.group(2, 3, 4) if v is not None), "")
        out.append((a.group(1).lower(), unescape(value) if "&" in value else value))
    return out


def parse_html(body: str) -> Node:
    """The element tree of ``body``; a truncated tail leaves what was read so far."""
    builder = _TreeBuilder()
    if not _read_plain(body, builder):
        builder = _TreeBuilder()
        _read_markup(body, builder)
    return builder.root


# What a tag does to the tree.
_END, _OPEN, _BLOCK, _VOID, _SKIP, _RAW, _OTHER = range(7)
_PLAIN_END = re.compile(r"/([A-Za-z][^\s/]*+)")
_PLAIN_START = re.compile(r"""([A-Za-z][^\s/]*+)([^"']*+(?:(?:"[^"]*"|'[^']*')[^"']*+)*+)""")
_IMPLYING = frozenset("p li td th tr".split())  # their tags end others, or are ended by others

# Tags that were read before, such as those of a site's template, by their markup.  Nodes share their attributes.
_KNOWN: dict[str, tuple] = {}
_KNOWN_TAGS, _KNOWN_LENGTH = 10_000, 200


def _plain_tag(markup: str) -> tuple | None:
    """What the text between ``<`` and the next ``>`` does, with tag, attributes and classes; None if it may not be a whole tag."""
    known = None
    if m := _PLAIN_START.fullmatch(markup):
        tag, raw = m.group(1).lower(), m.group(2)
        attrs = dict(_attrs(raw))
        if tag in VOID_TAGS:
            does = _OTHER if tag in CLOSES_P else _VOID
        elif tag in _RAW_END:
            does = _RAW
        elif tag in _IMPLYING or raw.rstrip().endswith("/"):
            does = _OTHER
        else:
            does = _BLOCK if tag in CLOSES_P else _OPEN
        known = does, tag, attrs, attrs.get("class", "").split(), raw
    elif m := _PLAIN_END.match(markup):
        known = _END, m.group(1).lower(), None, None, ""
    elif markup.startswith("!--"):
        if len(markup) > 4 and markup.endswith("--"):
            known = _SKIP, "", None, None, ""
    elif markup[:1] in ("!", "?"):
        known = _SKIP, "", None, None, ""
    if known and len(markup) <= _KNOWN_LENGTH:
        if len(_KNOWN) >= _KNOWN_TAGS:
            _KNOWN.clear()
        _KNOWN[markup] = known
    return known


def _read_plain(body: str, builder: _TreeBuilder) -> bool:
    """Build the tree of a page in which every ``<`` starts a tag and every tag ends at the next ``>``.

    Most pages are like that, and cutting them at these characters is much faster than :func:`_read_markup`,
    which reads any page.  False as soon as the page turns out to be another.
    """
    pieces = iter(body.split("<"))
    stack, known_tag = builder.stack, _KNOWN.get
    if text := next(pieces):
        builder.handle_data(unescape(text))
    for piece in pieces:
        markup, end, text = piece.partition(">")
        known = known_tag(markup) or _plain_tag(markup)
        if not end or known is None:
            return False
        does, tag, attrs, classes, raw = known
        if does == _END:
            if stack[-1].tag == tag and tag != "p":
                stack.pop().closed = True
            else:
                builder.handle_endtag(tag)
        elif does == _OPEN or does == _BLOCK and not builder.paragraphs:
            node = Node(tag, attrs, classes)
            stack[-1].children.append(node)
            stack.append(node)
        elif does == _VOID:
            stack[-1].children.append(Node(tag, attrs, classes))
        elif does != _SKIP:
            builder.open_element(tag, attrs, classes)
            if does == _RAW:
                closing = _RAW_END[tag]
                parts = [text]
                for piece in pieces:
                    if m := closing.match("<" + piece):
                        break
                    parts.append(piece)
                else:
                    return False
                if text := "<".join(parts):
                    builder.handle_data(text)
                builder.handle_endtag(tag)
                text = piece[m.end() - 1:]
            elif does == _OTHER and tag not in VOID_TAGS and raw.rstrip().endswith("/"):
                builder.handle_endtag(tag)
        if text:
            stack[-1].children.append(unescape(text) if "&" in text else text)
    return True


def texts_by_place(body: str | None) -> dict[str, list[str]]:
    """The non-blank texts of a page by the tag right before them, such as ``div.address`` or ``/span``.

    Text of scripts and styles, and text that no further tag follows, is left out.
    """
    builder = _PlacedTexts()
    _read_markup(body or "", builder)
    return builder.found


def _read_markup(body: str, builder: _TreeBuilder | _PlacedTexts) -> None:
    """Hand the tags and texts of ``body`` to ``builder`` in their order."""
    pos, n = 0, len(body)
    last = body.rfind(">") + 1  # no tag ends behind it
    token = _TOKEN
    found = token.finditer(body, pos, last)
    while pos < n:
        m = next(found, None)
        if m is None:
            text = body[pos:].partition("<!--")[0]
            if text:
                builder.handle_data(unescape(text))
            break
        start, end = m.span()
        if start > pos:
            text = body[pos:start]
            builder.handle_data(unescape(text) if "&" in text else text)
        pos = end
        kind = m.lastindex
        if kind == 3:
            name, raw = m.group(2, 3)
            tag = name.lower()
            builder.handle_starttag(tag, raw)
            if tag in _RAW_END:
                close = _RAW_END[tag].search(body, pos)
                stop = close.start() if close else n
                if stop > pos:
                    builder.handle_data(body[pos:stop])
                if close:
                    builder.handle_endtag(tag)
                pos = close.end() if close else n
                found = token.finditer(body, pos, last)
            elif "/" in raw and raw.rstrip().endswith("/") and tag not in VOID_TAGS:
                builder.handle_endtag(tag)
        elif kind == 1:
            builder.handle_endtag(m.group(1).lower())
        elif end == start + 1:
            token, pos = _LOOSE_TOKEN, start
            found = token.finditer(body, pos, last)
        elif body.startswith("<!--", start) and not m.group().endswith("-->"):
            break


def _has_class(name: str):
    return lambda el: name in el.classes


# ---------------------------------------------------------------------------------
# Field layouts of labelled values: which element is a row, which child its label.
_ROW_LAYOUTS = {
    "strong": ("li", "strong"),
    "strong_colon": ("li", "strong"),
    "span": ("div", "span"),
    "text": ("div", "span"),
    "td": ("tr", "td"),
    "td_exact": ("tr", "td"),
    "li": ("li", "span"),
}

_STYLE_URL = re.compile(r"url\(")


def _text_after(row: Node, label: Node) -> str:
    out: list[str] = []
    seen = False
    for child in row.children:
        if child is label:
            seen = True
        elif seen:
            out.append(child if isinstance(child, str) else child.text())
    return "".join(out)


def _feature_label(class_name: str) -> str:
    words = class_name.replace("-", " ")
    return words[:1].upper() + words[1:]


def labelled_pairs(block: Node, layout: str) -> list[tuple[str, str]]:
    """(label, value) pairs of a feature block in document order, repeats kept."""
    pairs: list[tuple[str, str]] = []
    if layout == "class":
        for el in block.elements():
            kids = el.child_elements()
            values = [k for k in kids if "kenmerkValue" in k.classes]
            if not values:
                continue
            labels = [k for k in kids if "kenmerkValue" not in k.classes]
            pairs.append((labels[0].text() if labels else "", values[0].text()))
    elif layout == "feature":
        for el in block.elements():
            names = [c[len("object-feature-"):] for c in el.classes
                     if c.startswith("object-feature-") and c != "object-feature-info"]
            if not names:
                continue
            info = next((k for k in el.child_elements() if "object-feature-info" in k.classes), None)
            if info is not None:
                pairs.append((_feature_label(names[0]), info.text()))
    elif layout in _ROW_LAYOUTS:
        row_tag, label_tag = _ROW_LAYOUTS[layout]
        for el in block.elements():
            if el.tag != row_tag:
                continue
            kids = el.child_elements()
            if not kids or kids[0].tag != label_tag:
                continue
            pairs.append((kids[0].text(), _text_after(el, kids[0])))
    return pairs


def class_pairs(block: Node, layout: str) -> list[tuple[str, str]]:
    """(class name, value) for every class of an element holding a value child."""
    out: list[tuple[str, str]] = []
    for el in block.elements():
        kids = el.child_elements()
        if layout == "class":
            value = next((k for k in kids if "kenmerkValue" in k.classes), None)
            names = [c for c in el.classes if c != "kenmerkValue"]
        elif layout == "feature":
            value = next((k for k in kids if "object-feature-info" in k.classes), None)
            names = [c[len("object-feature-"):] for c in el.classes
                     if c.startswith("object-feature-") and c != "object-feature-info"]
        else:
            return out
        if value is None:
            continue
        text = value.text()
        out.extend((name, text) for name in names)
    return out


def gallery_items(gallery: Node) -> list[tuple[str, str]]:
    """(kind, raw value) per gallery element: img src, img data-src or a style holding url()."""
    items: list[tuple[str, str]] = []
    for el in gallery.elements():
        if el.tag == "img" and el.attrs.get("src"):
            items.append(("src", el.attrs["src"]))
        elif el.tag == "img" and el.attrs.get("data-src"):
            items.append(("data-src", el.attrs["data-src"]))
        elif _STYLE_URL.search(el.attrs.get("style", "")):
            items.append(("style", el.attrs["style"]))
    return items


def to_markdown(node: Node) -> str:
    """Markdown-like text of a fragment: headings, paragraphs, lists, emphasis; no links or images."""
    blocks: list[str] = []

    def inline(root: Node) -> str:
        """Text of an element; an explicit stack, as pages nest tags thousands deep."""
        open_nodes: list[tuple[Node, list[str], list]] = [(root, [], list(reversed(root.children)))]
        while True:
            n, parts, rest = open_nodes[-1]
            if rest:
                child = rest.pop()
                if isinstance(child, str):
                    parts.append(re.sub(r"\s+", " ", child))
                elif child.tag == "br":
                    parts.append("\n")
                elif child.tag not in RAW_TEXT_TAGS and child.tag != "img":
                    open_nodes.append((child, [], list(reversed(child.children))))
                continue
            text = "".join(parts)
            mark = {"b": "**", "strong": "**", "i": "_", "em": "_"}.get(n.tag)
            if mark and text.strip():
                text = f"{mark}{text.strip()}{mark}"
            open_nodes.pop()
            if not open_nodes:
                return text
            open_nodes[-1][1].append(text)

    waiting = list(reversed(node.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            if child.strip():
                blocks.append(child.strip())
            continue
        tag = child.tag
        if tag in RAW_TEXT_TAGS or tag == "img":
            continue
        if re.fullmatch(r"h[1-6]", tag):
            blocks.append("#" * int(tag[1]) + " " + inline(child).strip())
        elif tag in ("ul", "ol"):
            items = [li for li in child.child_elements() if li.tag == "li"]
            marks = ["  * "] * len(items) if tag == "ul" else [f"  {i + 1}. " for i in range(len(items))]
            blocks.append("\n".join(m + inline(li).strip() for m, li in zip(marks, items)))
        elif tag in ("div", "section", "article", "main", "blockquote", "table", "tr", "td"):
            waiting += reversed(child.children)
        else:
            blocks.append(inline(child).strip())

    return "\n\n".join(b for b in blocks if b)


class _Page:
    """Elements of one page in document order, with the first element of each class."""

    def __init__(self, root: Node, layout: str | None):
        self.layout = layout or ""
        self.elements = root.elements()
        self.first_class: dict[str, Node] = {}
        for el in self.elements:
            for c in el.classes:
                self.first_class.setdefault(c, el)

    def first(self, cls: str) -> Node | None:
        return self.first_class.get(cls)

    def first_text(self, cls: str) -> str | None:
        el = self.first_class.get(cls)
        return el.text() if el is not None else None

    def inside(self, cls: str) -> list[Node]:
        """Descendants of the first element of a class."""
        el = self.first_class.get(cls)
        return el.elements() if el is not None else []

    def anchors(self) -> list[Node]:
        return [el for el in self.elements if el.tag == "a" and "href" in el.attrs]

    def heading(self) -> Node | None:
        return next((el for el in self.elements if el.tag == "h1" and "title" in el.classes), None)

    def meta(self, name: str) -> str | None:
        """``content`` of the last meta element about ``name``."""
        return next((el.attrs.get("content") for el in reversed(self.elements)
                     if el.tag == "meta" and el.attrs.get("itemprop") == name), None)


def _cards(page: _Page) -> list[dict]:
    cards: list[dict] = []
    for el in page.inside("results"):
        if el.tag != "article" or not el.closed:
            continue
        anchor = el.find(lambda e: e.tag == "a" and "href" in e.attrs)
        h2 = el.find(lambda e: e.tag == "h2")
        label = el.find(_has_class("label"))
        cards.append(
            {
                "pos": len(cards),
                "link": anchor.attrs["href"] if anchor is not None else None,
                "title": h2.text() if h2 is not None else None,
                "status_raw": label.text() if label is not None else None,
                "available_mark": "AVAILABLE" in el.classes,
                "has_verhuurd": el.markup_has("Verhuurd"),
                "text": " ".join(el.text(without=label).split()),
            }
        )
    return cards


def _title(page: _Page) -> str | None:
    h1 = page.heading()
    return h1.text() if h1 is not None else None


def _block_pairs(page: _Page) -> list[dict]:
    block = page.first("kenmerken")
    return [{"label": l, "value": v} for l, v in labelled_pairs(block, page.layout)] if block is not None else []


def _block_classes(page: _Page) -> list[dict]:
    block = page.first("kenmerken")
    return [{"class_name": c, "value": v} for c, v in class_pairs(block, page.layout)] if block is not None else []


def _gallery(page: _Page) -> list[dict]:
    gallery = page.first("gallery")
    return [{"kind": k, "value": v} for k, v in gallery_items(gallery)] if gallery is not None else []


def _description_heading(page: _Page) -> str | None:
    return next((el.text() for el in page.inside("description") if re.fullmatch(r"h[1-6]", el.tag)), None)


def _description_markdown(page: _Page) -> str | None:
    desc = page.first("description")
    return to_markdown(desc) if desc is not None else None


# How each raw field is read from a page.
_READERS = {
    "is_index": lambda page: page.first("results") is not None,
    "cards": _cards,
    "badges": lambda page: [el.text() for el in page.inside("results") if "label" in el.classes],
    "next_hrefs": lambda page: [a.attrs["href"] for a in page.anchors() if "next" in a.classes],
    "volgende_hrefs": lambda page: [a.attrs["href"] for a in page.anchors() if a.text().strip() == "Volgende"],
    "pagination_hrefs": lambda page: [
        el.attrs["href"] for el in page.inside("pagination") if el.tag == "a" and "href" in el.attrs],
    "is_detail": lambda page: page.first("kenmerken") is not None or page.heading() is not None,
    "title": _title,
    "address": lambda page: page.first_text("address"),
    "price_text": lambda page: page.first_text("price"),
    "status_text": lambda page: page.first_text("status"),
    "lat_text": lambda page: page.meta("latitude"),
    "lon_text": lambda page: page.meta("longitude"),
    "pairs": _block_pairs,
    "class_values": _block_classes,
    "has_gallery": lambda page: page.first("gallery") is not None,
    "gallery": _gallery,
    "has_description": lambda page: page.first("description") is not None,
    "paragraphs": lambda page: [el.text() for el in page.inside("description") if el.tag == "p"],
    "heading": _description_heading,
    "description_md": _description_markdown,
}


# Elements that hold other elements; one that the page's end cuts off keeps those that are complete.
CONTAINERS = frozenset("html head body header main nav section article div ul ol dl table tbody thead tr".split())


def drop_cut_off(root: Node) -> None:
    """Remove the element that was being written when the page broke off."""
    node = root
    while node.children and isinstance(last := node.children[-1], Node) and not last.closed:
        if last.tag not in CONTAINERS or any(isinstance(c, str) and c.strip() for c in last.children):
            node.children.pop()
            return
        node = last


def read_page(body: str | None, layout: str | None, whole: bool = False, fields: Sequence[str] | None = None) -> dict:
    """The raw ``fields`` of one page, by default every one the jobs use, read in a single parse.

    With ``whole``, an element that the page's end cuts off counts as missing.
    """
    root = parse_html(body or "")
    if whole:
        drop_cut_off(root)
    page = _Page(root, layout)
    return {name: _READERS[name](page) for name in (_READERS if fields is None else fields)}
