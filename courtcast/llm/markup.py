"""Parse an HTML page into text blocks and classify each block from its markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Block-level elements, which delimit text blocks, and void elements, which have no end tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that contain prose, and those that contain site boilerplate.
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)

# Elements whose end tag may be omitted before another element of the same type.
_IMPLICIT_CLOSE_TAGS = frozenset("dd dt li p td th".split())

# Keywords that mark a class, id or role as boilerplate, matched as the whole name, a prefix or a suffix.
_BOILERPLATE_KEYWORDS = (
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsor sponsored
    subscribe widget""".split()
)
_BOILERPLATE_KEYWORD_PATTERN = "|".join(_BOILERPLATE_KEYWORDS)
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?:{_BOILERPLATE_KEYWORD_PATTERN})(?:[-_].*|\d+)?|(?!.*\b(?:has|with|no|tag|category)-).*[-_](?:{_BOILERPLATE_KEYWORD_PATTERN})"
)

# Every alternative can match to the end of the page if unterminated, so no text is scanned twice.
_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        .*?(?:</(?P=raw)[^>]*>?|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+)>?
    | <[!?/][^>]*>?
    | (?P<bracket><)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")

# ``html.unescape`` fails on numeric character references with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A text block. ``furniture`` (boilerplate) and ``article_prose`` are derived from the markup; most
    pages have some blocks with neither flag. ``linked`` means that all of the text is inside links.
    """

    text: str
    furniture: bool
    article_prose: bool
    linked: bool


class _Element(NamedTuple):
    name: str
    block: str = ""
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False


def text_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. Unclosed and unmatched tags are tolerated.
    """
    blocks: list[Block] = []
    fragments: list[tuple[str, _Element]] = []
    stack, open_counts = [_Element("")], Counter()

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            open_counts[(closed := stack.pop()).name] -= 1
            if closed.name == tag:
                break

    for text, _, closing_slash, tag, attributes, bracket in _TOKEN_PATTERN.findall(
        page
    ):
        tag = tag.lower()
        if text or bracket or tag == "br":
            fragments.append((text or bracket or " ", stack[-1]))
        elif tag in _BLOCK_TAGS and fragments:
            blocks += _merge_into_block(fragments)
            fragments = []
        if not tag or tag in _VOID_TAGS:
            continue
        if closing_slash:
            close_element(tag)
        elif tag in _BLOCK_TAGS or not (attributes.endswith("/") and tag != "a"):
            enclosing_block = stack[-1].block
            if tag in _BLOCK_TAGS and (
                enclosing_block == "p" or enclosing_block == tag in _IMPLICIT_CLOSE_TAGS
            ):
                close_element(enclosing_block)
            stack.append(_create_element(tag, attributes, stack[-1]))
            open_counts[tag] += 1
    return blocks + _merge_into_block(fragments)


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
        tag == "header" and parent.in_article
    )
    is_boilerplate = (
        parent.furniture
        or is_boilerplate_tag
        or bool(attributes)
        and _has_boilerplate_attributes(attributes)
    )
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        is_boilerplate and tag not in ("html", "body", "main"),
        parent.in_article or tag == "article",
        parent.in_link or tag == "a",
    )


def _has_boilerplate_attributes(attributes: str) -> bool:
    return any(
        key == "hidden"
        or key in ("class", "id", "role")
        and any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, value.strip("\"'").split()))
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    )


def _merge_into_block(fragments: list[tuple[str, _Element]]) -> list[Block]:
    """Merge text fragments into at most one block, dropping boilerplate that is mixed with other text."""
    text_elements = [element for text, element in fragments if not text.isspace()]
    is_boilerplate = all(element.furniture for element in text_elements)
    text = "".join(
        _unescape_html(text)
        for text, element in fragments
        if is_boilerplate or not element.furniture
    )
    if not (text := " ".join(text.split())):
        return []
    is_article_prose = (
        text_elements[0].in_article and text_elements[0].block in _PROSE_TAGS
    )
    return [
        Block(
            text,
            is_boilerplate,
            is_article_prose,
            all(element.in_link for element in text_elements),
        )
    ]


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
