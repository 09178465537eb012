"""Lightweight element lookup for a single HTML page.

Building a DOM tree for a 100 KB report would cost ten times more than the few lookups extraction needs,
so an element is just a span of the page source, and a lookup scans that span for a single tag name.
"""

import re
from html import unescape

# No pattern backtracks and an unclosed tag consumes the remaining input, so malformed HTML parses in linear time.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]*+=\s*+(?:"[^"]*+"|'[^']*+')?+)*+[^>]*+"""
_TAG_RE = re.compile(rf"</?[A-Za-z]{_ATTRIBUTES_PATTERN}>?")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NON_CONTENT_RE = re.compile(
    r"<(?=[!sS])(?:!--.*?(?:-->|\Z)|(?i:(script|style)[\s>].*?(?:</\1\s*>|\Z)))",
    re.DOTALL,
)
_QUOTED_MARKUP_RE = re.compile(r"""=(?:"[^"<]*+<|'[^'<]*+<)""")
_OVERSIZED_CHARREF_RE = re.compile(r"&#\d{100,};?")

_MAX_CACHE_SIZE = 20_000


class _PicklableCache(dict):
    """Bounded memoization cache. Unlike ``functools.cache``, it can be pickled by value and sent to executors."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self.function(key))


@_PicklableCache
def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE_RE.findall(source))
    }


@_PicklableCache
def _compile_tag_pattern(tag: str) -> re.Pattern:
    """Compile a regex matching an end tag, or a start tag's attributes and content up to the next same-name tag."""
    name_pattern = rf"(?i:{tag})(?=[\s/>])"
    return re.compile(
        rf"<(?:{name_pattern}({_ATTRIBUTES_PATTERN})>?([^<]*+(?:<(?!/?{name_pattern})[^<]*+)*+)(</)?|/{name_pattern})"
    )


def _extract_text(html: str) -> str:
    if "<" in html:
        html = _TAG_RE.sub("", html)
    return (unescape(html) if "&" in html else html).strip()


class Element:
    """An HTML page or an element within it. A missing element is falsy and has no text or children."""

    __slots__ = ("attrs", "_html", "_start", "_end", "_scans")

    def __init__(self, attrs: dict[str, str], html: str, start: int, end: int):
        self.attrs = attrs
        self._html = html
        self._start = start
        self._end = end
        self._scans = {}

    @classmethod
    def of_page(cls, html: str) -> "Element":
        """Create a page's root element, ignoring tag-like text in comments, scripts, styles and attribute values."""
        html = _OVERSIZED_CHARREF_RE.sub(
            "\N{REPLACEMENT CHARACTER}", _NON_CONTENT_RE.sub("", html)
        )
        if _QUOTED_MARKUP_RE.search(html):
            html = _TAG_RE.sub(lambda tag: "<" + tag[0][1:].replace("<", "&lt;"), html)
        return cls({}, html, 0, len(html))

    def __bool__(self) -> bool:
        return bool(self._html)

    @property
    def text(self) -> str | None:
        """The inner text, with entities decoded and surrounding whitespace stripped."""
        return (
            _extract_text(self._html[self._start : self._end]) if self._html else None
        )

    def find(self, tag: str, css_class: str | None = None, **attrs: str) -> "Element":
        """Return the first result of :meth:`find_all`, or an empty element if there is none."""
        elements = self.find_all(tag, css_class, **attrs)
        return elements[0] if elements else Element({}, "", 0, 0)

    def find_all(
        self, tag: str, css_class: str | None = None, **attrs: str
    ) -> list["Element"]:
        """Return the descendants matching the tag (or alternatives, as in ``a|b``), CSS class and attribute values."""
        if tag not in self._scans:
            self._scans[tag] = self._scan(tag)
        elements = self._scans[tag]
        if css_class:
            elements = [
                element
                for element in elements
                if css_class in element.attrs.get("class", "").split()
            ]
        for name, value in attrs.items():
            elements = [
                element
                for element in elements
                if element.attrs.get(name.replace("_", "-")) == value
            ]
        return elements

    def texts_by(self, tag: str, attribute: str) -> dict[str, str]:
        """Return the text of each ``tag`` element keyed by ``attribute``, keeping the first for duplicate keys."""
        matches = _compile_tag_pattern[tag].findall(self._html, self._start, self._end)
        if all(closed for _, _, closed in matches):
            texts = {
                _parse_attributes[source].get(attribute): _extract_text(inner)
                for source, inner, _ in reversed(matches)
            }
        else:
            texts = {
                element.attrs.get(attribute): element.text
                for element in reversed(self.find_all(tag))
            }
        texts.pop(None, None)
        return texts

    def _scan(self, tag: str) -> list["Element"]:
        """Collect all ``tag`` elements. Each ends at its end tag or, if unclosed, at the next same-name tag."""
        elements, open_elements = [], []
        for match in _compile_tag_pattern[tag].finditer(
            self._html, self._start, self._end
        ):
            if match[1] is not None:
                elements.append(
                    Element(_parse_attributes[match[1]], self._html, *match.span(2))
                )
                if not match[3]:
                    open_elements.append(elements[-1])
            elif open_elements:
                open_elements.pop()._end = match.start()
        return elements
