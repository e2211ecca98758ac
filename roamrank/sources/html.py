"""A small forgiving HTML tree builder, and the three page readers.

Executors run these inside ``mapInArrow`` to turn page bodies into rows; the
rest of each job is ordinary Spark.  The builder is forgiving the way browsers
and common parsers are: void tags never open, unknown end tags are ignored,
an open cell or row closes when the next one starts, and script or style text
is kept out of cell text.
"""

from __future__ import annotations

import html as html_lib
import re

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)
RAW_TEXT_TAGS = frozenset(["script", "style"])
_SECTION_TAGS = ("thead", "tbody", "tfoot")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self, *tags: str, outside: str | None = None):
        """Descendant elements in document order, of any of ``tags`` if given; not those inside an ``outside`` element."""
        cells = not tags or "td" in tags or "th" in tags
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if not tags or node.tag in tags:
                yield node
            if node.tag != outside and (cells or not isinstance(node, PlainRow)):
                stack += node.children[::-1]

    def fragments(self):
        """Text nodes under this element in document order, script and style excluded."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node.tag not in RAW_TEXT_TAGS:
                stack += node.children[::-1]

    def text(self) -> str:
        return "".join(self.fragments())

    def stripped_text(self) -> str:
        """Each text fragment stripped, empty ones dropped, joined with no separator."""
        return "".join([f.strip() for f in self.fragments()])

    def collapsed_text(self) -> str:
        """All text with white-space runs collapsed to one space, then trimmed."""
        return " ".join(self.text().split())


class PlainRow(Element):
    """A table row that holds only cells of text, which are read in one step; its elements are built if anyone asks."""

    __slots__ = ("cells",)

    def __init__(self, source: str, parent: Element):
        self.tag, self.attrs, self.parent = "tr", {}, parent
        self.cells = _PLAIN_CELL.findall(source)
        if "&" in source:
            self.cells = [(tag, attrs, html_lib.unescape(text)) for tag, attrs, text in self.cells]

    def __getattr__(self, name: str):
        if name != "children":
            raise AttributeError(name)
        self.children = [Element(tag, _attrs(attrs), self) for tag, attrs, _ in self.cells]
        for cell, (_, _, text) in zip(self.children, self.cells):
            cell.children = [text] if text else []
        return self.children


# One markup token: comment, CDATA, doctype or processing instruction, or a start/end tag
# (attribute values may hold '>' inside quotes).
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|$)|!\[CDATA\[.*?(?:\]\]>|$)|[!?][^>]*>?"
    r"|(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>)",
    re.S,
)
_PLAIN_ATTRS = r"""((?:\s(?:[^<>"'/]|"[^"<>]*")*+)?)"""
_PLAIN_CELL = re.compile(rf"<(td|th){_PLAIN_ATTRS}>([^<]*)</t[dh]>")
_PLAIN_ROW = re.compile(rf"<tr>(?:<(td|th){_PLAIN_ATTRS}>[^<]*</\1>)*+</tr>")
_ATTR = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _attrs(text: str) -> dict:
    out = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name not in out:
            value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4) or ""
            out[name] = html_lib.unescape(value)
    return out


def _read_tag(m: re.Match) -> tuple[str | None, bool, dict, bool]:
    """(tag, whether it ends an element, attributes, whether it closes itself); no tag for other markup."""
    if m.group(2) is None:
        return None, False, {}, False
    raw = m.group(3)
    return m.group(2).lower(), bool(m.group(1)), _attrs(raw) if raw and not m.group(1) else {}, raw.rstrip().endswith("/")


class _Builder:
    def __init__(self):
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.apart = False  # whether markup stands between the last text and the next

    def _close_until(self, tags, stop_at=("table",)):
        """Close the innermost open element in ``tags`` unless a ``stop_at`` element is nearer."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                del self.stack[i:]
                return
            if tag in stop_at:
                return

    def plain_row(self, source):
        self._close_until(("tr",), stop_at=("table",))
        self.stack[-1].children.append(PlainRow(source, self.stack[-1]))

    def start(self, tag, attrs, self_closing=False):
        if tag in ("td", "th"):
            self._close_until(("td", "th"), stop_at=("tr", "table"))
        elif tag == "tr":
            self._close_until(("tr",), stop_at=("table",))
        elif tag in _SECTION_TAGS:
            self._close_until(_SECTION_TAGS, stop_at=("table",))
        parent = self.stack[-1]
        node = Element(tag, attrs, parent)
        parent.children.append(node)
        if tag not in VOID_TAGS and not self_closing:
            self.stack.append(node)

    def end(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
        self.apart = True

    def text(self, data):
        if not data:
            return
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.apart:
            children[-1] += data
        else:
            children.append(data)
        self.apart = False

    def feed(self, page: str):
        pos, n = 0, len(page)
        tags = {}  # a page repeats few different tags, so each is read once
        while pos < n:
            for m in _TOKEN.finditer(page, pos):
                begin, after = m.span()
                if begin > pos:
                    chunk = page[pos:begin]
                    self.text(html_lib.unescape(chunk) if "&" in chunk else chunk)
                pos = after
                markup = m.group()
                row = markup == "<tr>" and _PLAIN_ROW.match(page, begin)
                if row:
                    self.plain_row(row.group())
                    pos = row.end()
                    break
                if markup not in tags:
                    tags[markup] = _read_tag(m)
                tag, ends, attrs, self_closing = tags[markup]
                if tag is None:
                    self.apart = True
                elif ends:
                    self.end(tag)
                else:
                    self.start(tag, attrs, self_closing)
                    if tag in RAW_TEXT_TAGS and not self_closing:
                        close = re.compile(r"</%s\s*>" % tag, re.I).search(page, pos)
                        self.text(page[pos:close.start() if close else n])
                        self.end(tag)
                        pos = close.end() if close else n
                        break
            else:
                self.text(html_lib.unescape(page[pos:]))
                return


def parse(html: str | None) -> Element:
    builder = _Builder()
    if html:
        builder.feed(html)
    return builder.root


def _cells(row: Element) -> list[Element]:
    """The td/th cells that belong to this row (not to a nested table's rows)."""
    return list(row.iter("td", "th", outside="tr"))


def _td_texts(row: Element) -> list[str]:
    if isinstance(row, PlainRow):
        return [text.strip() for tag, _, text in row.cells if tag == "td"]
    return [c.stripped_text() for c in row.iter("td", outside="tr")]


def label_rows(html: str | None) -> list[tuple[int, str, str]]:
    """(row_pos, label, value_text) for every table row with at least two td cells.

    label is the first cell's stripped text lower-cased; value_text the second's.
    """
    out = []
    for row in parse(html).iter("tr"):
        texts = _td_texts(row)
        if len(texts) >= 2:
            out.append((len(out) + 1, texts[0].lower(), texts[1]))
    return out


def _dedupe_headers(names: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}.{k}")
        seen[n] = k + 1
    return out


def _expand(row: Element) -> list[str]:
    """Collapsed text of the row's cells, repeated where a cell spans columns."""
    if isinstance(row, PlainRow) and not any(attrs for _, attrs, _ in row.cells):
        return [" ".join(text.split()) for _, _, text in row.cells]
    out = []
    for c in _cells(row):
        try:
            span = max(1, int(c.attrs.get("colspan", "1") or "1"))
        except ValueError:
            span = 1
        out.extend([c.collapsed_text()] * span)
    return out


def tables(html: str | None, keep: frozenset | None = None):
    """Parse every table of a page.

    Returns (n_tables, rows) where rows are (table_pos, row_pos, headers, cells).
    The header is the table's thead rows, else its leading rows made only of th
    cells; without one the headers are the column numbers.  ``keep`` limits the
    rows returned to some table positions; n_tables always counts all tables.
    """
    all_tables = list(parse(html).iter("table"))
    rows_out = []
    for pos, table in enumerate(all_tables):
        if keep is not None and pos not in keep:
            continue
        head, body = [], []
        for row in table.iter("tr", outside="table"):
            section = row.parent.tag if row.parent is not None else ""
            (head if section == "thead" else body).append(row)
        if not head:
            while body and {c.tag for c in _cells(body[0])} == {"th"}:
                head.append(body.pop(0))
        body_cells = [_expand(r) for r in body]
        if head:
            headers = _dedupe_headers(_expand(head[-1]))
        else:
            width = max((len(c) for c in body_cells), default=0)
            headers = [str(i) for i in range(width)]
        for i, cells in enumerate(body_cells, start=1):
            rows_out.append((pos, i, headers, cells))
    return len(all_tables), rows_out


def visa_sections(html: str | None) -> list[tuple[str, int, list[str]]]:
    """(category, section_pos, countries) of a passport page.

    Each h2 with class pb-4 takes the first later sibling div of class
    countriesList, else the first later sibling of its parent with that class;
    headings with neither are skipped.  Positions count the kept headings,
    repeats included; a repeated category keeps its first position and its
    last list.
    """
    root = parse(html)
    order: list[str] = []
    first_pos: dict[str, int] = {}
    lists: dict[str, list[str]] = {}
    kept = 0
    for h2 in root.iter("h2"):
        if "pb-4" not in h2.classes():
            continue
        box = _next_sibling_list(h2)
        if box is None and h2.parent is not None:
            box = _next_sibling_list(h2.parent)
        if box is None:
            continue
        kept += 1
        title = h2.stripped_text()
        countries = [s.text().strip() for s in box.iter("span") if "country-name" in s.classes()]
        if title not in lists:
            order.append(title)
            first_pos[title] = kept
        lists[title] = countries
    return [(title, first_pos[title], lists[title]) for title in order]


def _next_sibling_list(node: Element) -> Element | None:
    parent = node.parent
    if parent is None:
        return None
    siblings = parent.children
    idx = next(i for i, c in enumerate(siblings) if c is node)
    for c in siblings[idx + 1 :]:
        if isinstance(c, Element) and c.tag == "div" and "countriesList" in c.classes():
            return c
    return None
