"""Split the visible text of an HTML page into blocks and infer each block's role from markup."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Block roles, from least to most likely to be the main text. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises on very long integer strings, and no valid code point needs this many digits.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by parsing behavior.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = set("audio button canvas object select svg template video".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
TEXT_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary ul".split()
)
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "article body center details div fieldset html main section table td th tr".split()
)
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
OPTIONAL_END_TAGS = set("dd dt li td th tr".split())

# Keywords commonly found in class, id and role attributes.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
ARTICLE_KEYWORDS = set("article entry post story".split())
MAIN_KEYWORDS = set("content main".split())
# Names with one of these prefixes, such as has-sidebar, describe a state rather than a role.
MODIFIER_KEYWORDS = set("category has is layout no tag with".split())


class Block(NamedTuple):
    """A block of whitespace-normalized text and its role.

    ``start`` and ``end`` are the page offsets of the enclosing container. Containers with the same
    path of tags and attribute tokens, such as the sections of one article, share a ``kind`` hash.
    """

    text: str
    role: int
    kind: int
    start: int
    end: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    role: int
    kind: int
    container_start: int
    is_hidden: bool
    is_link: bool


def extract_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in page order, tolerating unclosed, unmatched and truncated tags."""
    parser, position = _BlockParser(), 0
    for match in MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.close(tag.lower(), position)
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(page[position:])
    parser.end_block()
    return [
        Block(*fields, start, parser.ends.get(start, len(page)))
        for *fields, start in parser.blocks
    ]


class _BlockParser:
    def __init__(self):
        self.blocks = []
        self.ends = {}
        self._pieces = []
        self._link_chars = 0
        self._open = [_Element("", "", UNMARKED, 0, 0, False, False)]
        self._depths = Counter()

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            if "&" in text:
                text = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open[-1].is_link else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            is_menu = element.role != ARTICLE and 2 * self._link_chars > len(text)
            role = FURNITURE if is_menu else element.role
            self.blocks.append((text, role, element.kind, element.container_start))
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str, position: int) -> None:
        is_block = tag in BLOCK_TAGS
        enclosing_tag = self._open[-1].block_tag
        if is_block:
            self.end_block()
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in OPTIONAL_END_TAGS
            ):
                self.close(enclosing_tag, position - 1)
        elif tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (tag in HIDDEN_TAGS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        tokens, is_hidden = (
            _parse_attributes(attributes) if attributes else (set(), False)
        )
        role = (
            UNMARKED
            if tag in ("html", "body")
            else _infer_role(tag, tokens, parent.role)
        )
        # Drop inline boilerplate without splitting the enclosing block.
        is_hidden |= tag in HIDDEN_TAGS or (
            not is_block and role == FURNITURE != parent.role
        )
        container = parent.kind, parent.container_start
        if tag in CONTAINER_TAGS:
            container = (
                zlib.crc32(" ".join([tag, *sorted(tokens)]).encode(), parent.kind),
                position,
            )
        self._depths[tag] += 1
        self._open.append(
            _Element(
                tag,
                tag if is_block else parent.block_tag,
                role if is_block else parent.role,
                *container,
                parent.is_hidden or is_hidden,
                tag == "a" or (parent.is_link and not is_block),
            )
        )

    def close(self, tag: str, position: int) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._depths[tag] and (
            tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed = self._open.pop()
            self._depths[closed.tag] -= 1
            if closed.tag in CONTAINER_TAGS:
                self.ends[closed.container_start] = position
            if closed.tag == tag:
                break


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return an element's class, id, itemprop and role tokens, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    tokens = set()
    for key in values.keys() & {"class", "id", "itemprop", "role"}:
        for name in values[key].split():
            parts = [part.lower() for part in NAME_TOKEN_PATTERN.findall(name)]
            if parts and parts[0] not in MODIFIER_KEYWORDS:
                tokens.update(parts)
    return tokens, "hidden" in values or bool(
        HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def _infer_role(tag: str, tokens: set[str], parent_role: int) -> int:
    if tag == "main":
        return max(parent_role, MAIN)
    boilerplate_hints = (tokens & BOILERPLATE_KEYWORDS) | ({tag} & BOILERPLATE_TAGS)
    # A header inside an article contains the title, so it is not boilerplate.
    if parent_role == FURNITURE or (
        boilerplate_hints
        and (parent_role != ARTICLE or boilerplate_hints != {"header"})
    ):
        return FURNITURE
    if tag == "article" or (tag in CONTAINER_TAGS and tokens & ARTICLE_KEYWORDS):
        return ARTICLE
    return (
        max(parent_role, MAIN)
        if tag in CONTAINER_TAGS and tokens & MAIN_KEYWORDS
        else parent_role
    )
