"""Heuristics that classify HTML elements as content or boilerplate by tag and attributes."""

import re
from functools import lru_cache
from typing import NamedTuple

from gatecast.llm.html_tree import BLOCK_TAGS, ITEM_TAGS, PARAGRAPH_TAGS, Element

# Suspicion levels, by increasing evidence that an element is not the article: none, an ambiguous
# name, a boilerplate name, a comment thread name, and an explicit landmark tag or ARIA role.
PLAIN, DOUBTFUL, FURNITURE, THREAD, LANDMARK = range(5)

LANDMARK_TAGS = set("aside dialog footer menu nav".split())
LANDMARK_ROLES = set(
    "alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Keywords in class names and ids. Ambiguous words also appear on parts of the article itself, and
# layout words carry no signal on their own.
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
COMMENT_THREAD_WORDS = set("comment comments disqus replies reply respond".split())
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs consent cookie cookies footer gdpr masthead menu menubar "
    "modal nav navbar navigation newsletter notice overlay pager pagination popup promo sharing "
    "sidebar signup subscribe toolbar topbar".split()
)
AMBIGUOUS_WORDS = set("header recommended related share side social widget".split())
CONTENT_WORDS = set("article content entry main post story".split())
WRAPPER_WORDS = set("layout wrap wrapper".split())
LAYOUT_WORDS = set(
    "area articles bar block body bottom box buttons column container form global icons inline "
    "inner item left links list outer page panel posts primary reader right secondary section site "
    "slot stories thread tools top unit user".split()
)

# Comment thread headings. A bare "Comments" could also be a section heading in the article.
_COMMENTS_PATTERN = (
    "(comments?|responses?|repl(y|ies)|commentaires?|kommentare?|comentarios?)"
)
THREAD_HEADING_PATTERN = re.compile(
    rf"(\d[\d,.]*|one) ({_COMMENTS_PATTERN}|thoughts?)( (on|to) .*)?|{_COMMENTS_PATTERN}:? ?[(\[]?\d+[)\]]?"
    r"|(reader\S*|user|your|all|no) comments|(leave|add|post|write) a (reply|comment)"
    r"|(?P<bare>comments|commentaires|kommentare|comentarios):?",
    re.IGNORECASE,
)
# Text of the reply link below a comment.
REPLY_LINK_WORDS = set("reply répondre antworten responder".split())
# Byline above a comment: an author name followed by a verb or a relative timestamp.
BYLINE_PATTERN = re.compile(
    r".{1,60} ((says|said|wrote|dit|sagt|schrieb|dice) ?:"
    r"|\d+ (minute|hour|day|week|month|year)s? ago)",
    re.IGNORECASE,
)
# Ad labels, and the opening phrases of cookie and copyright notices.
ADVERT_LABEL_PATTERN = re.compile(
    r"\W{0,3}(advertisement|sponsored( content| links)?|publicité|anzeige|publicidad)\W{0,3}",
    re.IGNORECASE,
)
NOTICE_PATTERN = re.compile(
    r"©|copyright (©|\d{4})|(we|(this|our) (web)?site) uses? cookies", re.IGNORECASE
)
# Home page URL, the usual link target of a site's name or logo.
HOME_URL_PATTERN = re.compile(r"(https?://[^/]+/?|/)(index\.\w+)?|index\.\w+")

_NEGATIVE_WORDS = COMMENT_THREAD_WORDS | BOILERPLATE_WORDS | AMBIGUOUS_WORDS
_KNOWN_WORDS = _NEGATIVE_WORDS | CONTENT_WORDS | WRAPPER_WORDS | LAYOUT_WORDS
_MAX_WORD_LENGTH = max(map(len, _KNOWN_WORDS))
_EXEMPT_TAGS = set("html body main thead tr th".split())
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(has|with|no|is|tag|category)[-_].*|.*[-_](open|closed|allowed|enabled|disabled|free)"
)


class Hint(NamedTuple):
    """An element's highest ``suspicion`` level and the ``name`` that triggered it."""

    suspicion: int = PLAIN
    name: str = ""
    promising: bool = False


def classify_element(element: Element) -> Hint:
    """Classify an element, marking it ``promising`` if its tag or attributes indicate content."""
    tag, attrs = element.tag, element.attributes
    signals = [(PLAIN, "")]
    is_likely_content = tag == "main" or attrs.get("role") == "main"
    for attribute in ("class", "id", "itemprop"):
        for name in attrs.get(attribute, "").split():
            if not _MODIFIER_NAME_PATTERN.fullmatch(name):
                words = _tokenize_name(name)
                suspicion = _classify_name(words, attribute == "id", element)
                is_likely_content |= suspicion < FURNITURE and not words.isdisjoint(
                    CONTENT_WORDS
                )
                signals.append((suspicion, name))
    if tag == "form" or (
        tag == "header" and not (element.article or is_likely_content)
    ):
        signals.append((FURNITURE, tag))
    if tag in BLOCK_TAGS and attrs.get("aria-hidden") == "true":
        signals.append((FURNITURE, "aria-hidden"))
    is_attribution = tag == "footer" and element.parent.tag in ("blockquote", "figure")
    is_landmark = (tag in LANDMARK_TAGS and not is_attribution) or attrs.get(
        "role"
    ) in LANDMARK_ROLES
    # Ignore a landmark that wraps the whole article, since that indicates a missing end tag.
    if is_landmark and not (element.holds_article and element.holds_title):
        signals.append((LANDMARK, tag))
    suspicion, name = max(signals)
    return Hint(suspicion, name if suspicion >= FURNITURE else "", is_likely_content)


@lru_cache(4096)
def _tokenize_name(name: str) -> frozenset[str]:
    """Split a name into lowercase words, including compounds of two keywords like "pagefooter"."""
    words = set()
    for word in map(str.lower, _WORD_PATTERN.findall(name)):
        split_points = (
            ()
            if word in _KNOWN_WORDS
            else range(2, min(len(word), _MAX_WORD_LENGTH + 1))
        )
        splits = ({word[:i], word[i:]} for i in split_points)
        words |= next((parts for parts in splits if parts <= _KNOWN_WORDS), {word})
    return frozenset(words)


def _classify_name(words: frozenset[str], is_id: bool, element: Element) -> int:
    """Return the suspicion level of a tokenized name.

    An id with unknown words is weak evidence, as it is usually a heading slug like "related-work".
    """
    if element.article or words & CONTENT_WORDS - {"main"}:
        words = words - {"header"}
    if words.isdisjoint(_NEGATIVE_WORDS) or element.tag in _EXEMPT_TAGS:
        return PLAIN
    is_in_text = element.block.tag in PARAGRAPH_TAGS or element.block.tag in ITEM_TAGS
    if element.tag not in BLOCK_TAGS and is_in_text and not element.holds_blocks:
        return PLAIN if words.isdisjoint(ADVERT_WORDS) else FURNITURE
    all_words_known = words <= _KNOWN_WORDS
    if is_id and not all_words_known:
        return DOUBTFUL
    if words & COMMENT_THREAD_WORDS:
        return THREAD
    if words & CONTENT_WORDS and words & WRAPPER_WORDS and "sidebar" in words:
        return DOUBTFUL
    is_boilerplate = words & BOILERPLATE_WORDS or (
        all_words_known and words & AMBIGUOUS_WORDS
    )
    return FURNITURE if is_boilerplate else DOUBTFUL
