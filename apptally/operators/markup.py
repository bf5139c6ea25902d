"""Parse a single HTML page and extract the raw text of each field.

The extraction rules navigate parents and siblings in often malformed HTML, which no built-in Spark
function supports. All other steps, from filtering pages to parsing numbers, are in `pages`.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex keygen "
    "link menuitem meta nextid param source spacer track wbr".split()
)

_ATTRIBUTE_VALUE_PATTERN = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""
_ATTRIBUTES_PATTERN = rf"[^>=]*+(?:=\s*+(?:{_ATTRIBUTE_VALUE_PATTERN})[^>=]*+)*+"
# Matches, in order: a script block, a style block, a tag (capturing name and attributes), a comment,
# or any other declaration. Tokenizing with this regex is four times as fast as `html.parser`.
_MARKUP_RE = re.compile(
    rf"""<(?:
        [sS](?i:cript)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>(?:[^<]++|<(?!/(?i:script)[\s/>]))*+[^>]*+
      | [sS](?i:tyle)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>(?:[^<]++|<(?!/(?i:style)[\s/>]))*+[^>]*+
      | (/?+[a-zA-Z][^\s/>]*+)(?:(?=>)|({_ATTRIBUTES_PATTERN}))
      | !--.*?(?:--(?=>)|\Z)
      | [!?/][^>]*+
    )>?+""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(rf"([^\s/=]++)(?:\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN}))?")
_ROOT_INDEX = 0
_HIDDEN_TAG = "!"
_CHILDLESS_TAGS = VOID_ELEMENTS | {_HIDDEN_TAG}


class ElementIndex:
    """An index of a page's HTML elements in document order, nested exactly as written.

    An end tag closes the nearest open element with that name and its descendants. Unmatched end tags
    are ignored, and unclosed elements end with the page. Comments, scripts and styles are empty nodes.

    An element is identified by the index of its start tag, with 0 for the document root. `names`,
    `parents` and `ends` (the index of the closing tag) are all looked up by that index.
    """

    def __init__(self, html: str):
        tokens = [None, None, *_MARKUP_RE.split(html)]
        self.names = names = [
            name.lower() if name else _HIDDEN_TAG for name in tokens[0::3]
        ]
        self._attributes = attributes = tokens[1::3]
        self._texts_after = tokens[2::3]
        self.ends = ends = [len(names)] * len(names)
        self.parents = parents = [_ROOT_INDEX] * len(names)
        open_counts: dict[str, int] = defaultdict(int)
        current = _ROOT_INDEX
        for index, name in enumerate(names[1:], start=1):
            if name[0] == "/":
                name, closed_name = name[1:], None
                while closed_name != name and open_counts[name]:
                    closed_name = names[current]
                    open_counts[closed_name] -= 1
                    ends[current] = index
                    current = parents[current]
            elif name in _CHILDLESS_TAGS or (
                attributes[index] and _is_self_closing(attributes[index])
            ):
                parents[index], ends[index] = current, index
            else:
                parents[index], current = current, index
                open_counts[name] += 1

    def find(
        self, name: str, inside: int = _ROOT_INDEX, after: int = _ROOT_INDEX
    ) -> Iterator[int]:
        """Yield the descendants of `inside` with tag `name`, in document order."""
        element = max(inside, after)
        while True:
            try:
                element = self.names.index(name, element + 1, self.ends[inside])
            except ValueError:
                return
            yield element

    def next_sibling(self, element: int, name: str) -> int | None:
        parent = self.parents[element]
        candidates = self.find(
            name, inside=parent, after=max(element, self.ends[element] - 1)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if self.parents[candidate] == parent
            ),
            None,
        )

    def label(self, name: str, predicate: Callable[[str], bool]) -> int | None:
        """Return the first `name` element that wraps only a single text node matching `predicate`."""
        innermost = _ROOT_INDEX
        for element in self.find(name):
            # Skip elements wrapped by the previous candidate, since they have the same text.
            node = element if element > innermost else None
            while isinstance(node, int):
                innermost, node = node, self._only_child(node)
            if node and predicate(unescape(node)):
                return element
        return None

    def _only_child(self, element: int) -> int | str | None:
        children: list[int | str] = []
        index, end = element, self.ends[element]
        while index < end and len(children) < 2:
            if self._texts_after[index]:
                children.append(self._texts_after[index])
            index += 1
            if index < end and self.names[index][0] != "/":
                children.append(index)
                index = self.ends[index]
        return children[0] if len(children) == 1 else None

    def attribute(self, element: int, name: str) -> str:
        matches = _ATTRIBUTE_RE.findall(self._attributes[element] or "")
        value = {key.lower(): value for key, value in matches}.get(name, "")
        return unescape(value[1:-1] if value.startswith(("'", '"')) else value)

    def text_nodes(self, element: int) -> list[str]:
        return [
            unescape(text)
            for text in self._texts_after[element : self.ends[element]]
            if text
        ]

    def text(self, element: int | None, separator: str = "") -> str | None:
        """Join the element's stripped text nodes with `separator`. Return None if `element` is None."""
        if element is None:
            return None
        return separator.join(filter(None, map(str.strip, self.text_nodes(element))))


def _is_self_closing(attributes: str) -> bool:
    """Return True for `<a/>`, but not for `<a href=/x/>`, where the slash is part of the value."""
    return attributes[-1:] == "/" and _ATTRIBUTE_RE.sub(" ", attributes)[-1] == "/"


def title_text(page: ElementIndex) -> str | None:
    """Extract the text of the first `h1` with `itemprop="name"`."""
    headings = (
        h1 for h1 in page.find("h1") if page.attribute(h1, "itemprop") == "name"
    )
    return page.text(next(headings, None))


def _mentions_store_data(text: str) -> bool:
    return "store data" in text.lower()


def _find_mixed_content_headings(page: ElementIndex) -> Iterator[int]:
    """Yield the `h3` elements containing "store data", skipping descendants of those that do not."""
    skip_until = _ROOT_INDEX
    for h3 in page.find("h3"):
        if h3 < skip_until:
            continue
        if _mentions_store_data("".join(page.text_nodes(h3))):
            yield h3
        else:
            skip_until = page.ends[h3]


def followers_text(page: ElementIndex) -> str | None:
    """Extract the first item of the list that follows the "store data" heading.

    A text-only heading takes precedence, even if no list follows it. Mixed-content headings are
    used as a fallback only when there is no text-only heading.
    """
    plain_heading = page.label("h3", _mentions_store_data)
    lists = (
        page.next_sibling(h3, "ul")
        for h3 in (
            [plain_heading] if plain_heading else _find_mixed_content_headings(page)
        )
    )
    return page.text(
        next((li for ul in lists if ul for li in page.find("li", inside=ul)), None)
    )


def reviews_text(page: ElementIndex) -> str | None:
    """Extract the tooltip next to the "user reviews" label as pipe-delimited text nodes."""
    label = page.label("strong", lambda text: "user reviews" in text.lower())
    spans = page.find("span", inside=page.parents[label]) if label else ()
    tooltips = (
        span for span in spans if "tooltip" in page.attribute(span, "class").split()
    )
    return page.text(next(tooltips, None), separator="|")


def owners_text(page: ElementIndex) -> str | None:
    """Extract the table cell that follows the cell whose text is exactly "Owners"."""
    label = page.label("td", lambda text: text == "Owners")
    return page.text(page.next_sibling(label, "td") if label else None)


ExtractionRule = Callable[[ElementIndex], str | None]


def apply_extraction_rules(
    html: bytes | None, rules: list[ExtractionRule]
) -> list[str | None]:
    """Return the text extracted by each rule, or None where it has no match or raises ValueError."""
    if not html:
        return [None] * len(rules)
    page = ElementIndex(html.decode("utf-8", errors="replace"))
    texts = []
    for rule in rules:
        try:
            texts.append(rule(page))
        except ValueError:
            # `unescape` raises on a numeric entity with thousands of digits.
            texts.append(None)
    return texts
