"""Extract the main text of web pages by scoring their DOM trees.

Each text block is scored by its length and comma count, and the score propagates to its ancestors.
Scores are penalized for link density and for boilerplate hints on enclosing elements. The
highest-scoring container is kept regardless of its surroundings, along with similar siblings and
its title. Within that selection, suspected boilerplate is kept only if it outweighs the remaining
content even after its penalty.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gatecast.llm.columns import null_to_empty
from gatecast.llm.html_hints import (
    ADVERT_LABEL_PATTERN,
    BYLINE_PATTERN,
    DOUBTFUL,
    FURNITURE,
    HOME_URL_PATTERN,
    LANDMARK,
    NOTICE_PATTERN,
    REPLY_LINK_WORDS,
    THREAD,
    THREAD_HEADING_PATTERN,
    Hint,
    classify_element,
)
from gatecast.llm.html_tree import (
    HEADING_TAGS,
    ITEM_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_html,
    join_text_runs,
)

# Fraction of a block's score propagated to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2

# Score multipliers indexed by suspicion level. They apply, respectively, when the element contains
# the title, when it could still be the article, and when the article has been found elsewhere.
TITLED_WEIGHTS = (1, 1, 0.5, 0.5, 0)
OPEN_WEIGHTS = (1, 0.5, 0.2, 0.05, 0)
SETTLED_WEIGHTS = (1, 0.5, 0.02, 0, 0)

# Minimum scores for an article (about one paragraph) and for suspected boilerplate after penalties.
MIN_ARTICLE_SCORE = 3
MIN_SUSPECT_MASS = 1.5

_COMMA_PATTERN = re.compile("[,，、،]")
_COMMENTS_HINT = Hint(THREAD, "comments")
_BOILERPLATE_LABEL_HINT = Hint(FURNITURE, "label")


@dataclass(eq=False, slots=True)
class Node:
    """An element and its scoring statistics.

    ``mass`` is the total score of the subtree, and ``points`` is the score propagated to this node.
    ``suspect`` is the nearest ancestor-or-self that is a landmark, or that looks like boilerplate
    or comments and contains no title. ``first`` and ``last`` are its inclusive block index range.
    """

    element: Element
    parent: "Node | None"
    hint: Hint
    suspect: "Node | None" = None
    first: int | None = None
    last: int | None = None
    weight: float = 1.0
    chars: float = 0.0
    link_chars: float = 0.0
    links: int = 0
    mass: float = 0.0
    points: float = 0.0

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 1.0

    def is_brief(self) -> bool:
        return self.first is None or self.last - self.first < 2

    def is_own_header(self) -> bool:
        """Return whether this is the content's header rather than the site header."""
        is_header = self.hint.name == "header" and self.element.holds_title
        return is_header and self.parent.hint.promising

    def score(self) -> float:
        article = self.element.article
        signal_count = (
            bool(article) + self.hint.promising + (article or self.element).holds_title
        )
        return self.points * 1.5**signal_count * (1 - self.link_density())


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``extract_main_text`` to each row's full ``html``.

    Null or empty pages yield an empty string. Rows are processed independently, with no shuffle
    or deduplication.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        texts = (
            extract_main_text(page.as_py().decode(errors="replace")) for page in batch
        )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(null_to_empty("html").cast("binary")))


def extract_main_text(html: str) -> str:
    """Return a page's article text, one block per line, separated by blank lines.

    Accepts any string, including malformed or deeply nested HTML. Ties go to the first container.
    """
    elements, blocks = parse_html(html)
    nodes = score_tree(elements, blocks)
    best = max(nodes, key=Node.score)
    if best.suspect and _is_negligible(best.suspect):
        best = max((node for node in nodes if not node.suspect), key=Node.score)
    selected = (
        {node.element for node in _select_content_nodes(best, nodes)}
        if best.score() > 0
        else ()
    )
    texts = (
        join_text_runs([run for run in block.runs if run[0] in selected])
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def score_tree(elements: list[Element], blocks: list[Block]) -> list[Node]:
    """Return a scored node for each element, in input order."""
    node_by_element: dict[Element, Node] = {}
    for element in elements:
        node_by_element[element] = Node(
            element, node_by_element.get(element.parent), classify_element(element)
        )
    nodes = list(node_by_element.values())
    block_nodes = [node_by_element[block.holder] for block in blocks]
    block_scores = list(map(_score_block, blocks))
    _assign_block_ranges(nodes, block_nodes)
    _apply_penalties(nodes, block_nodes, blocks, block_scores)

    for block, block_node, score in zip(blocks, block_nodes, block_scores, strict=True):
        for element, text in block.runs:
            weighted_chars = len(text.strip()) * node_by_element[element].weight
            node_by_element[element].chars += weighted_chars
            node_by_element[element].link_chars += weighted_chars * element.in_link
        block_node.mass += score * block_node.weight
        ancestor = _get_container(block_node)
        for ancestor_weight in ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                ancestor.points += score * block_node.weight * ancestor_weight
                ancestor = ancestor.parent
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links + (node.element.tag == "a" and node.chars > 0)
        node.parent.mass += node.mass
    return nodes


def _score_block(block: Block) -> float:
    sizes = [(len(text.strip()), element.in_link) for element, text in block.runs]
    non_link_ratio = sum(size for size, in_link in sizes if not in_link) / sum(
        size for size, _ in sizes
    )
    length = len(block.text)
    comma_count = len(_COMMA_PATTERN.findall(block.text))
    return (min(length / 25, 1) + min(length / 100, 3) + comma_count) * non_link_ratio


def _get_container(node: Node) -> Node:
    is_leaf = (
        node.parent and not node.element.holds_blocks and node.element.tag != "article"
    )
    return node.parent if is_leaf else node


def _is_negligible(suspect: Node) -> bool:
    """Return whether a node is too minor to be the article, such as a notice or a few comments."""
    is_minor = suspect.is_brief() or suspect.hint.suspicion >= THREAD
    return suspect.mass < MIN_SUSPECT_MASS and is_minor


def _assign_block_ranges(nodes: list[Node], block_nodes: list[Node]) -> None:
    """Set each node's block index range and its nearest ``suspect`` ancestor-or-self."""
    indexed_nodes = list(enumerate(block_nodes))
    for bound, ordered_nodes in (
        ("first", indexed_nodes),
        ("last", reversed(indexed_nodes)),
    ):
        for index, node in ordered_nodes:
            while node and getattr(node, bound) is None:
                setattr(node, bound, index)
                node = node.parent
    for node in nodes[1:]:
        is_suspect = node.hint.suspicion >= FURNITURE and not node.element.holds_title
        node.suspect = (
            node if is_suspect or node.hint.suspicion > THREAD else node.parent.suspect
        )


def _apply_penalties(
    nodes: list[Node],
    block_nodes: list[Node],
    blocks: list[Block],
    block_scores: list[float],
) -> None:
    """Set each node's weight to the product of its own and its ancestors' penalties.

    Each hint name is penalized at most once along a path from the root.
    """
    prose_scores, article_scores = [], []
    for block_node, score in zip(block_nodes, block_scores, strict=True):
        container = _get_container(block_node)
        in_content = (
            container.element.holds_title
            or container.element.article
            or container.hint.promising
        )
        prose_scores.append(
            0 if block_node.suspect or block_node.element.tag in HEADING_TAGS else score
        )
        article_scores.append(prose_scores[-1] if in_content else 0)
    cumsums = (
        list(accumulate(scores, initial=0))
        for scores in (block_scores, prose_scores, article_scores)
    )
    total_cumsum, prose_cumsum, article_cumsum = cumsums
    _mark_unlabelled_comment_threads(nodes, block_nodes, blocks, prose_cumsum)
    _mark_byline_threads(block_nodes, blocks, article_cumsum)
    _mark_ads_and_notices(block_nodes, blocks, prose_cumsum)

    penalized_names = {nodes[0]: frozenset()}
    for node in nodes[1:]:
        element, first = node.element, node.first or 0
        if element.tag == "article" and not element.holds_title and node.first:
            subtree_score = total_cumsum[node.last + 1] - total_cumsum[first]
            if article_cumsum[first] >= max(MIN_ARTICLE_SCORE, subtree_score / 2):
                node.hint = _COMMENTS_HINT
        # Comments come after the article, whereas boilerplate can appear anywhere around it.
        if node.hint.suspicion == THREAD:
            preceding_score = (article_cumsum if element.holds_title else prose_cumsum)[
                first
            ]
            article_found = preceding_score >= (
                MIN_ARTICLE_SCORE if element.holds_title else 1
            )
        else:
            article_found = (
                article_cumsum[-1] >= MIN_ARTICLE_SCORE and not element.holds_title
            )
        weights = TITLED_WEIGHTS if element.holds_title else OPEN_WEIGHTS
        multiplier = (SETTLED_WEIGHTS if article_found else weights)[
            node.hint.suspicion
        ]
        node.weight, penalized_names[node] = (
            node.parent.weight,
            penalized_names[node.parent],
        )
        if (
            multiplier < 1
            and node.weight
            and node.hint.name not in penalized_names[node]
        ):
            node.weight *= multiplier
            penalized_names[node] |= {node.hint.name}


def _mark_unlabelled_comment_threads(
    nodes: list[Node],
    block_nodes: list[Node],
    blocks: list[Block],
    prose_cumsum: list[float],
) -> None:
    """Mark comment threads that follow prose, based on their headings and reply links.

    A heading such as "3 Comments" marks the container it starts, or its following siblings. A bare
    "Comments" heading counts only at the end of the page. A reply link marks the container it ends.
    """
    thread_headings = set()
    for index, (block, section) in enumerate(zip(blocks, block_nodes, strict=True)):
        container = _get_container(section)
        if block.text.lower() in REPLY_LINK_WORDS and not container.element.holds_title:
            if (
                0
                < prose_cumsum[container.last + 1]
                <= 2 * prose_cumsum[container.first]
            ):
                container.hint = _COMMENTS_HINT
        heading_match = (
            block.holder.tag not in ITEM_TAGS
            and THREAD_HEADING_PATTERN.fullmatch(block.text)
        )
        if heading_match and prose_cumsum[index] >= 1:
            while section.parent and section.parent.first == index:
                section = section.parent
            has_prose_after = (
                prose_cumsum[-1] - prose_cumsum[section.last + 1] >= MIN_ARTICLE_SCORE
            )
            if (
                section.first < index
                or section.element.holds_title
                or (heading_match["bare"] and has_prose_after)
            ):
                continue
            if section.last > index:
                section.hint = _COMMENTS_HINT
            elif block.holder.tag in HEADING_TAGS and not heading_match["bare"]:
                thread_headings.add(section)
    thread_parents = set()
    for node in nodes if thread_headings else ():
        if node in thread_headings or node.parent in thread_parents:
            node.hint = _COMMENTS_HINT
            thread_parents.add(node.parent)


def _mark_byline_threads(
    block_nodes: list[Node], blocks: list[Block], article_cumsum: list[float]
) -> None:
    """Mark containers after the article as comment threads if every entry starts with a byline."""
    entry_sizes = defaultdict(list)
    for index, (block, entry) in enumerate(zip(blocks, block_nodes, strict=True)):
        if article_cumsum[index] >= MIN_ARTICLE_SCORE and BYLINE_PATTERN.fullmatch(
            block.text
        ):
            while entry.parent and entry.last in (index, entry.parent.last):
                if entry.parent.first < index:
                    break
                entry = entry.parent
            if entry.first == index < entry.last:
                entry_sizes[entry.parent].append(entry.last - index + 1)
    for container, sizes in entry_sizes.items():
        # Allow one extra block for the list's heading.
        is_list = len(sizes) > 1 and sum(sizes) >= container.last - container.first
        if is_list and not (container.element.holds_title or container.element.article):
            container.hint = max(container.hint, _COMMENTS_HINT)


def _mark_ads_and_notices(
    block_nodes: list[Node], blocks: list[Block], prose_cumsum: list[float]
) -> None:
    """Mark short labelled ads, and short notices at the start or end of the page, as boilerplate.

    A paragraph about copyright or cookies within the article body does not count as a notice.
    """
    for index, (block, container) in enumerate(zip(blocks, block_nodes, strict=True)):
        is_advert = ADVERT_LABEL_PATTERN.fullmatch(block.text)
        if (
            not (is_advert or NOTICE_PATTERN.match(block.text))
            or block.holder.tag in HEADING_TAGS | ITEM_TAGS
        ):
            continue
        while (
            container.parent
            and container.parent.first == index
            and container.parent.is_brief()
        ):
            container = container.parent
        prose_before = prose_cumsum[container.first]
        prose_after = prose_cumsum[-1] - prose_cumsum[container.last + 1]
        is_standalone = not (
            container.element.article or container.element.tag in PARAGRAPH_TAGS
        )
        is_notice = is_standalone and min(prose_before, prose_after) < 1
        has_own_container = (
            container.first == index
            and container.is_brief()
            and not container.element.holds_title
        )
        if (
            (is_advert or is_notice)
            and has_own_container
            and 2 * (prose_before + prose_after) > prose_cumsum[-1]
        ):
            container.hint = max(container.hint, _BOILERPLATE_LABEL_HINT)


def _select_content_nodes(best: Node, nodes: list[Node]) -> set[Node]:
    """Select the best container, its qualifying siblings, its title and their content subtrees."""
    ancestors, node = {}, best
    while node:
        ancestors[node.element], node = node, node.parent
    main_node = ancestors.get(best.element.article, best)
    while (
        main_node.parent
        and not main_node.element.article
        and main_node.parent.chars == main_node.chars
    ):
        main_node = main_node.parent
    article_nodes = _expand_to_siblings(main_node, best, nodes)
    candidates = {
        *article_nodes,
        *_find_preceding_title(article_nodes, set(ancestors.values()), nodes),
    }
    roots = frozenset(candidates)
    mass_by_hint_name = Counter()
    for node in nodes:
        if node in roots or node.parent in candidates:
            candidates.add(node)
            mass_by_hint_name[node.hint.name] += node.mass
    mass_threshold = max(sum(node.mass for node in roots) / 2, MIN_SUSPECT_MASS)

    def is_content(node: Node) -> bool:
        if node.hint.suspicion >= FURNITURE:
            is_dominant = (
                node.weight and mass_by_hint_name[node.hint.name] > mass_threshold
            )
            return is_dominant or node.is_own_header()
        if node.element.block.tag in PARAGRAPH_TAGS:
            return True
        max_links, max_link_density = (
            (0, 1 / 3) if node.hint.suspicion == DOUBTFUL else (1, 0.8)
        )
        return node.links <= max_links or node.link_density() <= max_link_density

    selected = set()
    for node in nodes:
        if (node in roots or node.parent in selected) and (
            node.element in ancestors or is_content(node)
        ):
            selected.add(node)
    return selected - _find_orphan_headings(selected, nodes)


def _find_preceding_title(
    article_nodes: list[Node], ancestors: set[Node], nodes: list[Node]
) -> list[Node]:
    """Find the container of the preceding heading, for an article that has no title of its own.

    Headings that are inside boilerplate, link to the home page or are followed by a menu are
    treated as the site name and ignored.
    """
    start = min(
        (node.first for node in article_nodes if node.first is not None), default=0
    )
    headings = [
        node
        for node in nodes
        if node.element.tag in HEADING_TAGS and node.first is not None
    ]
    has_title = any(
        node.element.holds_title or node.element.tag == "h1" for node in article_nodes
    )
    preceding = (heading for heading in headings if heading.last < start)
    candidates = [h for h in preceding if h.element.tag == "h1" or h.last + 1 == start]
    if (
        has_title
        or not candidates
        or any(heading.first == start for heading in headings)
    ):
        return []
    title = container = current = next(
        (h for h in reversed(candidates) if h.element.tag == "h1"), candidates[-1]
    )
    while current not in ancestors:
        if current.hint.suspicion >= FURNITURE and not current.is_own_header():
            return []
        container = current if current.first == title.first else container
        current = current.parent
    for node in nodes:
        href = node.element.block is title.element and node.element.attributes.get(
            "href"
        )
        is_between = (
            node.first is not None and title.last < node.first and node.last < start
        )
        is_menu = node.hint.suspicion == LANDMARK or (
            node.links > 2 and not node.suspect
        )
        if (href and HOME_URL_PATTERN.fullmatch(href)) or (is_between and is_menu):
            return []
    return [container]


def _find_orphan_headings(selected: set[Node], nodes: list[Node]) -> set[Node]:
    """Find subheadings that introduce only a dropped link list, along with their descendants."""
    text_nodes = [node for node in nodes if node.first is not None]
    last_child = {node.parent: node for node in text_nodes if node in selected}
    orphans = set()
    for node in text_nodes:
        if (
            node.links > 1
            and node not in selected
            and (heading := last_child.get(node.parent))
        ):
            if (
                heading.element.tag in HEADING_TAGS - {"h1"}
                and heading.last + 1 == node.first
            ):
                orphans.add(heading)
    for node in nodes if orphans else ():
        if node.parent in orphans:
            orphans.add(node)
    return orphans


def _expand_to_siblings(main_node: Node, best: Node, nodes: list[Node]) -> list[Node]:
    """Return the siblings from the first qualifying one to the last.

    An ``article`` element is self-contained, so it is not expanded.
    """
    if main_node.element.article:
        return [main_node]
    min_score = SIBLING_SCORE_RATIO * best.points * (1 - best.link_density())
    main_element = main_node.element
    siblings = [
        n for n in nodes if n.parent is main_node.parent and n.element.tag != "article"
    ]
    follows_title = any(sibling.element.tag == "h1" for sibling in siblings)

    def qualifies(sibling: Node) -> bool:
        element = sibling.element
        css_class = sibling.element.attributes.get("class")
        same_tag_and_class = (element.tag, css_class) == (
            main_element.tag,
            main_element.attributes.get("class"),
        )
        is_prose = element.tag in PARAGRAPH_TAGS or (
            element.holds_title and element.tag != "main"
        )
        is_prose |= same_tag_and_class and bool(css_class or element.tag == "section")
        is_prose |= (
            element.tag in LIST_TAGS and follows_title and element.parent.tag != "body"
        )
        is_prose &= sibling.link_density() < 0.25
        return sibling is main_node or sibling.score() >= min_score or is_prose

    qualifying = [
        position for position, sibling in enumerate(siblings) if qualifies(sibling)
    ]
    non_boilerplate = [
        p
        for p in qualifying
        if siblings[p] is main_node or siblings[p].hint.suspicion < FURNITURE
    ]
    return [
        siblings[p]
        for p in sorted({*qualifying, *range(non_boilerplate[0], non_boilerplate[-1])})
    ]
