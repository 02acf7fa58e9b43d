"""A lenient HTML parser that produces an element tree and the visible text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by category.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "script style title textarea noscript iframe noembed noframes".split()
)
NON_TEXT_TAGS = set("button object select svg template".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set("p pre blockquote figcaption".split())
ITEM_TAGS = set("dd dt li td th".split())
LIST_TAGS = set("dl ol table ul".split())
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside body caption center dd details dialog div dl dt fieldset figure footer "
    "form header hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits: that already exceeds Unicode, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` and ``article`` are the nearest ancestor-or-self of each kind."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    in_link: bool = False
    invisible: bool = False
    holds_title: bool = False
    holds_article: bool = False
    holds_blocks: bool = False


@dataclass(eq=False, slots=True)
class Block:
    """The (element, text) runs between two block boundaries, and their joined ``text``."""

    holder: Element
    runs: list[tuple[Element, str]]
    text: str


def parse_html(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements in pre-order from a synthetic root, and visible blocks in page order."""
    current = root = Element("", {})
    root.block = root
    elements, blocks, runs, open_tags = [root], [], [], Counter()

    def close_element(target: Element) -> None:
        nonlocal current
        while current is not target.parent:
            open_tags[current.tag] -= 1
            current = current.parent

    for text, tag, is_end_tag, raw_attrs in _tokenize(html):
        if (text or tag == "br") and not current.invisible:
            decoded = unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
            runs.append((current, decoded + " " * (tag == "br")))
        if tag in BLOCK_TAGS and runs:
            if block_text := join_text_runs(runs):
                blocks.append(Block(runs[-1][0].block, runs, block_text))
            runs = []
        if is_end_tag and open_tags[tag]:
            target = current
            while target.tag != tag:
                target = target.parent
            close_element(target)
        elif tag and not is_end_tag:
            if tag in BLOCK_TAGS and (
                current.block.tag == "p" or {tag, current.block.tag} <= HEADING_TAGS
            ):
                close_element(current.block)
            while (
                target := current if tag == "a" else current.block
            ).tag in IMPLIED_END_TAGS.get(tag, ()):
                close_element(target)
            if tag not in VOID_TAGS and (
                tag in BLOCK_TAGS or not raw_attrs.endswith((" /", '"/'))
            ):
                current = _create_element(tag, raw_attrs, current)
                elements.append(current)
                open_tags[tag] += 1

    for element in reversed(elements[1:]):
        parent = element.parent
        parent.holds_title |= element.holds_title or element.tag in ("h1", "main")
        parent.holds_article |= element.holds_article or element.tag in (
            "article",
            "main",
        )
        parent.holds_blocks |= element.holds_blocks or element.tag in BLOCK_TAGS
    return elements, blocks


def join_text_runs(runs: list[tuple[Element, str]]) -> str:
    """Concatenate the runs, then trim and collapse whitespace."""
    return " ".join("".join([text for _, text in runs]).split())


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_end_tag, raw_attrs)`` for each text span and the tag following it."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        end_slash, tag, raw_attrs = markup.groups("")
        text = html[pos : markup.start()]
        tag = tag.lower()
        pos = markup.end()
        if tag in RAW_TEXT_TAGS and not end_slash:
            end_match = re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE).search(
                html, pos
            )
            tag, pos = "", end_match.end()
        yield text, tag, bool(end_slash), raw_attrs
    yield html[pos:], "html", True, ""


def _create_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    element = Element(tag, attrs, parent)
    element.block = element if tag in BLOCK_TAGS else parent.block
    element.article = element if tag == "article" else parent.article
    element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
    # Treat html and body as visible, since some pages hide them until a script has run.
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_hidden &= tag not in ("html", "body")
    element.invisible = parent.invisible or is_hidden or tag in NON_TEXT_TAGS
    return element
