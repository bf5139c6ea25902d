"""A slow, simple reference implementation of page extraction, built on `html.parser`."""

import re
from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def elements(self, name):
        for child in self.children:
            if isinstance(child, Node):
                if child.name == name:
                    yield child
                yield from child.elements(name)

    def strings(self):
        for child in self.children:
            yield from child.strings() if isinstance(child, Node) else [child]

    def text(self, separator=""):
        return separator.join(part.strip() for part in self.strings() if part.strip())

    def sole_string(self):
        if len(self.children) != 1:
            return ""
        child = self.children[0]
        return child.sole_string() if isinstance(child, Node) else child

    def later_siblings(self, name):
        siblings = self.parent.children
        next_siblings = siblings[siblings.index(self) + 1 :]
        return [
            node
            for node in next_siblings
            if isinstance(node, Node) and node.name == name
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("page")]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        node = Node(tag, attrs, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        if any(node.name == tag for node in self.open[1:]):
            while self.open.pop().name != tag:
                pass

    def handle_comment(self, data):
        self.in_text = False
        self.open[-1].children.append(Node("comment"))

    def handle_data(self, data):
        if self.open[-1].name in ("script", "style"):
            return
        if self.in_text:
            self.open[-1].children[-1] += data
        else:
            self.open[-1].children.append(data)
        self.in_text = True


def count(text):
    match = re.search(r"([0-9.,]+)\s*(.?)", text or "")
    try:
        value = float(match[1].replace(",", ""))
    except (TypeError, ValueError):
        return None
    for suffixes, multiplier in (("kK", 1e3), ("mM", 1e6), ("bB", 1e9)):
        if match[2] and match[2] in suffixes:
            value *= multiplier
    return int(value) if value < 2**63 else None


def _extract_followers(page):
    def list_items(heading):
        return [
            li for ul in heading.later_siblings("ul")[:1] for li in ul.elements("li")
        ]

    headings = list(page.elements("h3"))
    matches = [h for h in headings if "store data" in h.sole_string().lower()] or [
        h
        for h in headings
        if "store data" in "".join(h.strings()).lower() and list_items(h)
    ]
    return (
        count(list_items(matches[0])[0].text())
        if matches and list_items(matches[0])
        else None
    )


def _extract_reviews(page):
    labels = [
        s for s in page.elements("strong") if "user reviews" in s.sole_string().lower()
    ]
    spans = labels[0].parent.elements("span") if labels else []
    tooltips = [
        s for s in spans if "tooltip" in (s.attributes.get("class") or "").split()
    ]
    parts = tooltips[0].text("|").split("|") if tooltips else []
    return (count(parts[0]), count(parts[1])) if len(parts) > 1 else (None, None)


def _extract_owners(page):
    labels = [td for td in page.elements("td") if td.sole_string() == "Owners"]
    cells = labels[0].later_siblings("td") if labels else []
    return count(cells[0].text().partition(" ± ")[0]) if cells else None


def fields(html):
    """Extract the title, followers, positive reviews, negative reviews and owners from a page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    page = builder.open[0]
    titles = [
        h1.text()
        for h1 in page.elements("h1")
        if h1.attributes.get("itemprop") == "name"
    ]
    return (
        titles[0] if titles else "N/A",
        _extract_followers(page),
        *_extract_reviews(page),
        _extract_owners(page),
    )
