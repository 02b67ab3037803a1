"""Parse HTML into a tree of blocks, each with a role inferred from its markup."""

import re
from collections import defaultdict
from collections.abc import Sequence
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Role(IntEnum):
    """Block roles. ``FURNITURE`` is page boilerplate; ``NAMED`` roles come from a class or id."""

    CONTAINER = 0
    GROUP = 1
    PARAGRAPH = 2
    HEADING = 3
    HEADLINE = 4
    ARTICLE = 5
    MAIN = 6
    NAMED_CONTENT = 7
    NAMED_FURNITURE = 8
    FURNITURE = 9
    HEADER = 10


_TAGS_BY_ROLE = {
    Role.CONTAINER: "html body div center td",
    Role.GROUP: "section ul ol dl li dt dd table thead tbody tfoot tr th figure details hgroup",
    Role.PARAGRAPH: "p pre blockquote figcaption caption summary address",
    Role.HEADING: "h2 h3 h4 h5 h6",
    Role.HEADLINE: "h1",
    Role.ARTICLE: "article",
    Role.MAIN: "main",
    Role.NAMED_FURNITURE: "form fieldset",
    Role.FURNITURE: "nav aside footer menu dialog",
    Role.HEADER: "header",
}
_ROLE_BY_TAG = {
    tag: role for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "script style title noscript template svg iframe object select textarea button".split()
)

# Open blocks that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords matched against class names, ids and ARIA roles.
_COMMENT_NAMES = set(
    "comment comments commentlist reply replies respond discussion disqus".split()
)
_HEADER_NAMES = {"header", "hdr"}
_BOILERPLATE_NAMES = _COMMENT_NAMES | set(
    """ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
    banner masthead topbar toolbar nav navbar navigation menu menubar breadcrumb breadcrumbs pager
    pagination footer foot ftr contentinfo copyright legal sidebar side aside complementary rail
    widget related recommended trending share sharing social cookie cookies consent gdpr notice
    alert alertdialog dialog modal popup newsletter subscribe signup login search""".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())

_NAME_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Page(NamedTuple):
    """A parsed page: its blocks (root first) and visible text fragments, in document order.

    ``nodes`` holds (parent index, depth, role) tuples. ``pieces`` holds (node index, text, in link,
    gap) tuples, where gap indicates a preceding block boundary or whitespace.
    """

    nodes: list[tuple[int, int, Role]]
    pieces: list[tuple[int, str, bool, bool]]

    def text_of(self, node_mask: Sequence[bool]) -> str:
        """Return the text of the nodes selected by ``node_mask``, with whitespace collapsed."""
        parts = (
            " " * gap + text * bool(node_mask[node])
            for node, text, _, gap in self.pieces
        )
        return " ".join("".join(parts).split())

    def blocks(self) -> dict[int, str]:
        """Map each node index to its direct text, omitting nodes that have none."""
        parts_by_node = defaultdict(list)
        for node, text, _, gap in self.pieces:
            parts_by_node[node].append(" " * gap + text)
        return {
            node: " ".join("".join(parts).split())
            for node, parts in parts_by_node.items()
        }


def _classify_element(tag: str, attributes: dict) -> Role | None:
    role = _ROLE_BY_TAG.get(tag)
    attribute_text = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    if (
        not attribute_text
        or role in (Role.FURNITURE, Role.MAIN)
        or tag in ("html", "body")
    ):
        return role
    names = {name.lower() for name in _NAME_PATTERN.findall(attribute_text)}
    if role is Role.ARTICLE:
        return Role.NAMED_FURNITURE if names & _COMMENT_NAMES else role
    if attributes.get("role") in ("main", "article"):
        return _ROLE_BY_TAG[attributes["role"]]
    if names & _BOILERPLATE_NAMES:
        return Role.NAMED_FURNITURE
    is_container = role in (Role.CONTAINER, Role.GROUP)
    if is_container and names & _HEADER_NAMES:
        return Role.HEADER
    return Role.NAMED_CONTENT if is_container and names & _CONTENT_NAMES else role


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block: int
    unread: bool
    link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([(0, 0, Role.CONTAINER)], [])
        self.gap = False
        self.stack = [_OpenElement("", 0, 0, False, False)]
        self.places = defaultdict(list)

    def handle_starttag(self, tag, attrs):
        self.gap |= tag in _ROLE_BY_TAG or tag in ("br", "hr")
        if tag in _VOID_TAGS:
            return
        if tag in _ROLE_BY_TAG:
            tags_to_close = ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
            while self.stack[self.stack[-1].block].tag in tags_to_close:
                self._close_from(self.stack[-1].block)
        _, node, block, is_skipped, in_link = self.stack[-1]
        attributes, nodes = dict(attrs), self.page.nodes
        role = _classify_element(tag, attributes)
        if role is not None:
            nodes.append((node, nodes[node][1] + 1, role))
            node = len(nodes) - 1
            block = len(self.stack) if tag in _ROLE_BY_TAG else block
        is_skipped = is_skipped or tag in _SKIPPED_TAGS or "hidden" in attributes
        is_skipped = is_skipped or bool(
            attributes.get("style")
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        self.places[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(tag, node, block, is_skipped, in_link or "href" in attributes)
        )

    def handle_endtag(self, tag):
        self.gap |= tag in _ROLE_BY_TAG or tag == "br"
        if stack_indices := self.places[tag]:
            if (
                tag in _ROLE_BY_TAG
                or tag in _SKIPPED_TAGS
                or tag == "a"
                or stack_indices[-1] > self.stack[-1].block
            ):
                self._close_from(stack_indices[-1])

    def handle_data(self, data):
        current = self.stack[-1]
        if not current.unread:
            if data.strip():
                self.page.pieces.append((current.node, data, current.link, self.gap))
            self.gap = data.isspace()

    def _close_from(self, stack_index: int) -> None:
        while len(self.stack) > stack_index:
            self.places[self.stack.pop().tag].pop()


def parse_page(html: str) -> Page:
    """Parse any text as HTML, inferring missing end tags and ignoring unmatched ones."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections, which browsers treat as comments, and on numeric
    # character references with thousands of digits.
    builder.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<!_[")))
    builder.close()
    return builder.page
