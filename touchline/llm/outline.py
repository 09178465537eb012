"""Parse an HTML page into a tree of containers and their text blocks.

Plain paragraphs, headings and list items are blocks of their enclosing container, so the tree does not depend on the
length of the article. Malformed markup is parsed on a best-effort basis.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

NOISE = -2
SUSPECT = -1
PLAIN = 0
MAIN = 1
ARTICLE = 2

# HTML elements, grouped by how they affect text extraction.
_PROSE_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TABLE_PART_TAGS = set("tbody td tfoot th thead tr".split())
_NOISE_TAGS = set("aside dialog footer form header menu nav".split())
_GROUPING_TAGS = set(
    "article center details div dl fieldset figure hgroup main ol section table ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _TABLE_PART_TAGS | _NOISE_TAGS | _GROUPING_TAGS
_EMPTY_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role attribute that indicate an element's purpose.
_NOISE_WORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_MAIN_CONTENT_WORDS = set("article body content entry main post story".split())
# Generic words for a position, shape or item type. They do not change the meaning of a noise word in the same name.
_LAYOUT_WORDS = _MAIN_CONTENT_WORDS | set(
    """area articles author bar block bottom box btn button buttons col column container form global icons inline inner
    item items js left link links list media meta module outer page panel posts primary reader right row secondary
    section site slot stories text thread tools top unit user wrap wrapper""".split()
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\b[^>]*+>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as has-sidebar or tag-social describe the page, not the element.
_STATE_CLASS_RE = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises on parsing an integer with thousands of digits. Eight digits already exceed the largest code point.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Outline(NamedTuple):
    """A parsed page as parallel lists. Per container, parents first: path hash, parent index and role. Per block, in
    page order: text, container index, number of characters outside links, and whether it is the page title.
    """

    paths: list[int]
    parents: list[int]
    roles: list[int]
    blocks: list[str]
    owners: list[int]
    unlinked: list[int]
    titles: list[bool]


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state that its text inherits."""

    tag: str
    block: str
    node: int
    unread: bool
    linked: bool
    within: int


def text_hash(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


def read_outline(html: str) -> Outline:
    """Parse a page into an outline, skipping scripts, styles, form controls and hidden elements."""
    parser, offset = _OutlineParser(), 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > offset:
            parser.text(html[offset : match.start()])
        offset = match.end()
        if match[2]:
            parser.end(match[3].lower())
        elif match[3]:
            parser.start(match[3].lower(), match[4])
    parser.text(html[offset:])
    return parser.finish()


class _OutlineParser:
    def __init__(self):
        self.outline = Outline([0], [0], [PLAIN], [], [], [], [])
        self.stack = [_OpenElement("", "", 0, False, False, PLAIN)]
        self.open_tags = Counter()
        self.labels = []
        self.parts = []
        self.linked = 0

    def finish(self) -> Outline:
        """Hash each container's path from its index among same-label siblings, plus their count for bare tags."""
        self.end_block()
        paths = self.outline.paths
        totals = Counter(self.labels)
        seen = Counter()
        for parent, label in self.labels:
            seen[parent, label] += 1
            sibling_count = "" if " " in label else totals[parent, label]
            paths.append(
                text_hash(
                    f"{label} {seen[parent, label]}/{sibling_count}", paths[parent]
                )
            )
        return self.outline

    def text(self, raw_text: str) -> None:
        if not self.stack[-1].unread:
            self.parts.append(
                unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.linked += len(self.parts[-1]) * self.stack[-1].linked

    def end_block(self) -> None:
        if self.parts and (block := " ".join("".join(self.parts).split())):
            self.outline.blocks.append(block)
            self.outline.owners.append(self.stack[-1].node)
            self.outline.unlinked.append(max(len(block) - self.linked, 0))
            self.outline.titles.append(self.stack[-1].block == "h1")
        self.parts, self.linked = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1].block, ()):
                self.end(self.stack[-1].block)
        if tag in _EMPTY_TAGS or tag in _SKIPPED_TAGS and raw_attributes.endswith("/"):
            self.text(" " * (tag == "br"))
            return
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE_RE.findall(raw_attributes.lower())
        }
        # Ignore a heading's id: it is a link anchor that only repeats the heading text.
        name_attributes = (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
        )
        names = " ".join(
            attributes[name] for name in name_attributes if name in attributes
        )
        names = (
            [
                re.findall("[a-z]+", name)
                for name in _STATE_CLASS_RE.sub("", names).split()
            ]
            if names
            else []
        )
        words = sum(names, [])
        _, block_tag, node, is_skipped, in_link, ancestor_role = self.stack[-1]
        role = (
            PLAIN
            if block_tag == "pre"
            else _classify_element(tag, names, words, ancestor_role)
        )
        is_skipped |= (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
        )
        if tag not in _BLOCK_TAGS:
            is_skipped = is_skipped or role == NOISE
            in_link = in_link or "href" in attributes
        elif role == PLAIN and (
            tag in _PROSE_TAGS
            and not words
            or tag in _TABLE_PART_TAGS
            and ancestor_role > PLAIN
        ):
            block_tag = tag
        else:
            block_tag = tag
            node = self._add_container(node, " ".join([tag, *words]), role)
        self.stack.append(
            _OpenElement(
                tag, block_tag, node, is_skipped, in_link, max(ancestor_role, role)
            )
        )
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag != self.stack[-1].tag and self.stack[-1].tag in _BLOCK_TAGS:
            return
        while self.open_tags[tag]:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _add_container(self, parent: int, label: str, role: int) -> int:
        self.labels.append((parent, label))
        self.outline.parents.append(parent)
        self.outline.roles.append(role)
        return len(self.labels)


def _classify_element(
    tag: str, names: list[list[str]], words: list[str], ancestor_role: int
) -> int:
    """Infer an element's role from its markup. A header inside an article holds the title, so it is not noise.

    An unambiguous name such as ad-slot is ``NOISE``. An ambiguous one such as share-price is only ``SUSPECT``.
    """
    noise_markers = _NOISE_WORDS.intersection(words) | _NOISE_TAGS & {tag}
    if noise_markers and not (noise_markers == {"header"} and ancestor_role > PLAIN):
        unambiguous_names = (
            name for name in names if _NOISE_WORDS >= set(name) - _LAYOUT_WORDS
        )
        return (
            NOISE
            if tag in _NOISE_TAGS
            or not all(map(_NOISE_WORDS.isdisjoint, unambiguous_names))
            else SUSPECT
        )
    if tag == "article":
        return ARTICLE
    return (
        MAIN
        if tag == "main"
        or tag in _GROUPING_TAGS
        and words
        and _MAIN_CONTENT_WORDS.issuperset(words)
        else PLAIN
    )
