"""Parse HTML into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# Matches a comment, declaration, raw text element or tag. As in a browser, an unterminated one consumes the rest of the
# page, so nothing is scanned twice. The standard library's parser takes quadratic time on such pages.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    rf"|<(script|style|textarea|title)(?=[\s>]){_TAG_BODY}(?<![\"'\s]/)>.*?(?:</\1[^>]*+>?|\Z)"
    rf"|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY})>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])/\Z""")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects strings with thousands of digits.
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by layout behavior.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre search section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Semantic roles and the keywords that identify them in tags, classes, ids and role attributes. The first match wins.
ROLE_KEYWORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo promoted sponsor sponsored",
    "comment": "comment commentlist comments disqus replies reply respond",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toc toolbar topbar",
    "related": "popular recommended related share sharing social tags teaser trending",
    "form": "button form login newsletter search signup subscribe",
    "sidebar": "aside complementary rail side sidebar widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "header logo masthead",
    "byline": "author byline dateline meta",
    "article": "article entry post story",
    "main": "content main",
}
_ROLE_BY_KEYWORD = {
    word: (rank, role)
    for rank, (role, words) in enumerate(ROLE_KEYWORDS.items())
    for word in words.split()
}
_NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop")
# Words that only qualify a role keyword and may be attached as a prefix or suffix, as in "topnav".
_QUALIFIERS = "area bar block box container left list main page reader right section site slot sub top user wrapper"
_QUALIFIER_PATTERN = _QUALIFIERS.replace(" ", "|")
_ROLE_KEYWORD_PATTERN = re.compile(
    f"(?:{_QUALIFIER_PATTERN})??({'|'.join(_ROLE_BY_KEYWORD)})(?:{_QUALIFIER_PATTERN})?"
)
# Classes that describe styling (e.g. "border-bottom") or a post's topic (e.g. "category-social").
_MODIFIER_CLASS = re.compile(
    r"\b(?:align|border|category|has|margin|no|padding|tag|with)-\S+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """An element or text node, stored after its parent in the node list.

    ``part`` is the role inferred from the markup, if any. ``names`` holds the id and class tokens, recognized or not.
    ``closed`` is true if the element has an explicit end tag.
    """

    parent: int
    tag: str
    part: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    closed: bool = False
    names: tuple[str, ...] = ()


def parse_page(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes in document order, decoding entities and collapsing whitespace."""
    builder = _TreeBuilder()
    offset = int(html.startswith("\ufeff"))
    for markup in _MARKUP.finditer(html, offset):
        builder.add_text(html[offset : markup.start()])
        offset = markup.end()
        if tag := (markup["tag"] or "").lower():
            if not markup["closes"]:
                builder.open(
                    tag,
                    {
                        name.lower(): value
                        for name, value in _ATTRIBUTE.findall(markup["attributes"])
                    },
                )
            if markup["closes"] or _SELF_CLOSING.search(markup["attributes"][-2:]):
                builder.close(tag)
    builder.add_text(html[offset:])
    builder.end_run()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: int
    part: str = ""
    in_link: bool = False
    hidden: bool = False
    inline: bool = False


class _TreeBuilder:
    def __init__(self):
        self.nodes, self.stack, self.n_open, self.run = (
            [Node(0, "#page")],
            [_OpenElement("#page", 0)],
            Counter(),
            [],
        )

    def open(self, tag: str, attrs: dict[str, str]) -> None:
        self.nodes[self.stack[-1].block].controls += tag in _FORM_CONTROL_TAGS
        if tag in ("br", "hr"):
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        inline = tag in _INLINE_TAGS or (
            tag not in _BLOCK_TAGS and self.is_within_text()
        )
        while (
            not inline
            and self.stack[-1].hidden
            and _implicitly_closes(tag, self.stack[-1].tag)
        ):
            self.close_through(self.stack[-1].tag)
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        in_code = inline and (self.n_open["pre"] or self.n_open["code"])
        top = self.stack[-1]
        role, names = (
            ("", ())
            if in_code
            else _classify_element(tag, *map(attrs.get, _NAMING_ATTRIBUTES))
        )
        if (
            top.hidden
            or tag in _UNRENDERED_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style") or "")
        ):
            element = _OpenElement(tag, top.block, hidden=True, inline=inline)
        elif inline and role not in ("advert", "notice"):
            element = _OpenElement(
                tag,
                top.block,
                role or top.part,
                top.in_link or "href" in attrs,
                inline=True,
            )
        else:
            self.end_run()
            while not inline and _implicitly_closes(
                tag, block_tag := self.nodes[self.stack[-1].block].tag
            ):
                self.close_through(block_tag)
            self.nodes.append(Node(self.stack[-1].block, tag, role, names=names))
            element = _OpenElement(
                tag, len(self.nodes) - 1, in_link=self.stack[-1].in_link, inline=inline
            )
        self.stack.append(element)
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self.stack[-1].hidden:
            self.end_run()
        if self.n_open[tag] and (tag not in _INLINE_TAGS or self.stack[-1].inline):
            element = self.nodes[self.close_through(tag).block]
            element.closed |= element.tag == tag

    def is_within_text(self) -> bool:
        """Return whether the parser is in running text, where unknown elements are treated as inline, not as blocks."""
        block_tag = self.nodes[self.stack[-1].block].tag
        return (
            block_tag == "p"
            or block_tag in _HEADING_TAGS
            or any(data.strip() for data, _ in self.run[-2:])
        )

    def add_text(self, data: str) -> None:
        if data and not self.stack[-1].hidden:
            self.run.append(
                (unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", data)), self.stack[-1])
            )

    def close_through(self, tag: str) -> _OpenElement:
        block = self.stack[-1].block
        while True:
            element = self.stack.pop()
            self.n_open[element.tag] -= 1
            if element.tag == tag:
                break
        if self.stack[-1].block != block:
            self.end_run()
        return element

    def end_run(self) -> None:
        if fragments := [(data, element) for data, element in self.run if data.strip()]:
            text = " ".join("".join(data for data, _ in self.run).split())
            link_chars = sum(
                len(data.strip()) for data, element in fragments if element.in_link
            )
            self.nodes.append(
                Node(
                    fragments[0][1].block,
                    TEXT,
                    min(element.part for _, element in fragments),
                    text,
                    link_chars,
                )
            )
        self.run = []


def _implicitly_closes(tag: str, open_tag: str) -> bool:
    """Return whether the start tag ``tag`` implicitly closes ``open_tag``."""
    return open_tag in _IMPLIED_END_TAGS.get(tag, ()) or open_tag == "p"


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, anchor: str | None, *lists: str | None
) -> tuple[str, tuple[str, ...]]:
    """Return an element's role and name tokens, given its tag, id (``anchor``) and other naming attributes.

    An article header gets the role ``title``. If one name indicates an article and another a different role, as in
    ``post comments-open``, the article role wins and the other is prepended to the tokens as a model feature.
    """
    id_tokens = _tokenize_name(anchor)
    # Heading and section ids are often slugs of the heading text, such as "related-work".
    if tag in _HEADING_TAGS:
        id_tokens = []
    elif tag == "section":
        id_tokens = [
            token
            for token in id_tokens
            if token not in _QUALIFIERS.split() and token.isalpha()
        ][-1:]
    names = [
        id_tokens,
        *(
            _tokenize_name(name)
            for attr_value in lists
            for name in (attr_value or "").split()
        ),
    ]
    tokens = tuple(
        dict.fromkeys(token for name in names for token in name if token.isalpha())
    )
    role = _infer_role(tag, [*_tokenize_name(tag), *tokens])
    if role != "article" and any(_infer_role(tag, name) == "article" for name in names):
        return "article", (f"or {role}", *tokens)
    return role, tokens


def _infer_role(tag: str, tokens: list[str]) -> str:
    roles = [
        role
        for _, role in sorted(
            _ROLE_BY_KEYWORD[match[1]]
            for match in map(_ROLE_KEYWORD_PATTERN.fullmatch, tokens)
            if match
        )
    ]
    if "article" in roles and roles[0] == "header":
        return "title"
    # An <article> may have its author's name as a class, which does not make it a byline.
    return next((role for role in roles if (tag, role) != ("article", "byline")), "")


def _tokenize_name(name: str | None) -> list[str]:
    return [
        token.lower()
        for token in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", name or ""))
    ]
