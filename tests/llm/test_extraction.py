"""Test that extraction returns the full article without boilerplate across many page layouts."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm.extraction import (
    ANCESTOR_SCORE_WEIGHTS,
    extract_main_text,
    score_tree,
    with_main_text,
)
from gatecast.llm.html_tree import parse_html
from gatecast.operators.frames import create_local_df
from tests.llm import made_up

# All pages, notices and reader comments are synthetic.
ARTICLE_PARAGRAPHS = [
    made_up.generate_prose(seed, 45, 15).replace(".\n", ", ") for seed in range(6)
]
BOILERPLATE_TEXT = made_up.generate_prose(99, 25, 25)
TITLE = "A title"
ARTICLE = "\n\n".join([TITLE, *ARTICLE_PARAGRAPHS])


def render_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def render_nested_paragraphs(css_class: str, depth: int = 1) -> str:
    opening_tags = f'<div class="{css_class}">' * depth
    closing_tags = "</div>" * depth
    return "".join(
        f"{opening_tags}<p>{block}</p>{closing_tags}" for block in ARTICLE_PARAGRAPHS
    )


STORY = render_paragraphs(ARTICLE_PARAGRAPHS)
OTHERS = render_paragraphs([BOILERPLATE_TEXT] * 8)
BODY = f"<h1>{TITLE}</h1>{STORY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Another page, {i}</a>' for i in range(30))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{BOILERPLATE_TEXT}</p></div>" for _ in range(40)
)
MALFORMED_HTML_TOKENS = (
    '<p> </p> <a> </a> <li> <td> </div> <div <h1> <!-- " > x, &#'.split()
)
MALFORMED_HTML_TOKENS += [
    "<div>",
    "<h2>",
    "</h1>",
    "<ul>",
    "<article>",
    "<footer>",
    "©",
    "Sponsored",
    "Kim says:",
]
MALFORMED_HTML_TOKENS += [LINKS, BODY]

LAYOUTS = {
    "semantic": (
        f"<header><p>{BOILERPLATE_TEXT}</p></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
        f"<aside><p>{BOILERPLATE_TEXT}</p></aside></main><footer><p>{BOILERPLATE_TEXT}</p></footer>"
    ),
    "named": (
        f'<div class="cookie-notice"><p>{BOILERPLATE_TEXT}</p></div><div id="content">{BODY}</div>'
        f'<div class="sideBar"><p>{BOILERPLATE_TEXT}</p></div><div id="comments">{COMMENTS}</div>'
    ),
    "nameless": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div><div>{BOILERPLATE_TEXT}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Printed in 2009</table>",
    "interrupted": (
        f"<div><h1>{TITLE}</h1><div>{render_paragraphs(ARTICLE_PARAGRAPHS[:3])}</div>"
        f'<div class="ad"><p>{BOILERPLATE_TEXT}</p></div><div>{render_paragraphs(ARTICLE_PARAGRAPHS[3:])}</div></div>'
    ),
    "littered": (
        f"<article><h1>{TITLE}</h1><script>let end = '</article>';</script><!-- <p>{BOILERPLATE_TEXT} -->"
        f"{render_paragraphs(ARTICLE_PARAGRAPHS[:2])}<form><p>{BOILERPLATE_TEXT}</p><input></form><p hidden>{BOILERPLATE_TEXT}</p>"
        f'<style>p {{}}</style>{render_paragraphs(ARTICLE_PARAGRAPHS[2:])}{LINKS}<section class="comments">'
        f"{COMMENTS}</section></article>"
    ),
    "inside_a_form": f"<form><div>{LINKS}</div><article>{BODY}</article></form>",
    "unclosed": f"<div>{LINKS}</div><DIV><H1>{TITLE}</H1><P><B>"
    + "<br><P>".join(ARTICLE_PARAGRAPHS),
    "deep": "<div>" * 20_000 + BODY,
    "suspect_wrapper": f'<div class="content-sidebar-wrap">{BODY}</div><div>Printed in 2009</div>',
    "sidebar_in_the_wrapper": (
        f'<div class="sidebar-right"><div>{BODY}</div>'
        f'<div class="sidebar">{render_paragraphs([BOILERPLATE_TEXT] * 30)}</div></div>'
    ),
    "widget": f'<div class="widget Blog">{BODY}</div><div class="widget"><p>{BOILERPLATE_TEXT}</p></div>',
    "open_for_comments": f'<article class="post comments-open">{BODY}</article>',
    "page_wide_form": f'<form><div>{LINKS}</div><div id="content">{BODY}</div></form>',
    "title_outside_the_wrapper": (
        f'<main><h1>{TITLE}</h1><div class="sidebar-right">{render_paragraphs(ARTICLE_PARAGRAPHS)}</div></main>'
    ),
    "page_builder": f"<div><h1>{TITLE}</h1>{render_nested_paragraphs('elementor-widget-container')}</div>",
    "deep_page_builder": f"<h1>{TITLE}</h1>{render_nested_paragraphs('elementor-widget', 4)}",
    "plain_widgets": f"<article><h1>{TITLE}</h1>{render_nested_paragraphs('widget-container')}</article>",
    "ids_from_headings": (
        f'<article><h2 id="social-impact">{TITLE}</h2>{render_paragraphs(ARTICLE_PARAGRAPHS[:3])}'
        f'<section id="related-work"><p>{ARTICLE_PARAGRAPHS[3]}</section><div id="cookie-dough">{ARTICLE_PARAGRAPHS[4]}'
        f'</div><table><tr class="header"><td><span class="comment">{ARTICLE_PARAGRAPHS[5]}</table></article>'
    ),
    "comment_as_an_article": f"<div>{BODY}</div><article>{render_paragraphs([BOILERPLATE_TEXT] * 20)}</article>",
    "nested_comment": f"<article>{BODY}<article><p>{BOILERPLATE_TEXT}</p></article></article>",
    "headed_comments": f"<div>{BODY}</div><div><h3>3 Comments</h3>{render_paragraphs([BOILERPLATE_TEXT] * 99)}</div>",
    "comments_after_a_heading": f"<div>{BODY}<h2>Leave a Reply</h2>{COMMENTS}</div>",
    "reply_links": f"<div>{BODY}</div>"
    + f'<div><p>{BOILERPLATE_TEXT}</p><a href="#">Reply</a></div>' * 20,
    "long_thread": f'<div>{BODY}</div><ol class="comment-list">{COMMENTS * 50}</ol>',
    "own_header": (
        f'<header><h1>The site</h1></header><div class="post"><header><h1>{TITLE}</h1></header>'
        f'{render_paragraphs(ARTICLE_PARAGRAPHS)}<div class="jp-related">Read on: <a href="/">{BOILERPLATE_TEXT}</a></div></div>'
    ),
    "title_over_the_article": f"{LINKS}<div><h1>{TITLE}</h1></div><article>{STORY}</article>",
    "title_over_two_columns": (
        f"<main><header><h1>{TITLE}</h1></header><div><div>{STORY}</div><div>{LINKS}</div></div>"
    ),
    "linked_title": f'<div><h2><a href="/story">{TITLE}</a></h2><div>{STORY}</div></div>',
    "site_name_over_a_title": f"<h1>The site</h1><article><h2>{TITLE}</h2>{STORY}</article>",
    "run_together_names": (
        f'<div class="cookiebanner">{OTHERS}</div><div>{BODY}</div><ol class="commentlist">'
        f'{COMMENTS}</ol><div id="rightsidebar">{OTHERS}</div><div id="pagefooter">{OTHERS}</div>'
    ),
    "marked_for_machines": (
        f'<div aria-hidden="true">{OTHERS}</div><div>{BODY}</div>'
        f'<div itemprop="comment">{OTHERS}</div>'
    ),
    "behind_an_open_dialog": f'<div aria-hidden="true">{BODY}</div><dialog>{OTHERS}</dialog>',
    "labelled_adverts": (
        f"<article><h1>{TITLE}</h1><div>- Advertisement -</div>{render_paragraphs(ARTICLE_PARAGRAPHS[:3])}<div>"
        f'<b>Sponsored</b><p><a href="/">{BOILERPLATE_TEXT}</a></div>{render_paragraphs(ARTICLE_PARAGRAPHS[3:])}</article>'
    ),
    "headed_links": f"<article>{BODY}<div><h3>Read <i>on</i></h3>{LINKS}</div><h3>More</h3>{LINKS}",
    "signed_comments": f"<div>{BODY}</div><ol>"
    + f"<li><div>Kim says:</div><p>{BOILERPLATE_TEXT}" * 30,
    "dated_comments": (
        f"<div>{BODY}</div><div><h3>Have your say</h3>"
        + f"<div><div><p><b>Kim</b> <time>2 days ago</time><p>{BOILERPLATE_TEXT}</div></div>"
        * 30
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    page = f"<!DOCTYPE html><html><head><title>{BOILERPLATE_TEXT}</title></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page) == ARTICLE


def test_normalizes_entities_whitespace_and_inline_markup():
    page = (
        "<article><p> Fish &amp;amp; <i>chi</i>ps,\n\t&#233;&eacute;&#x1F642; &lt;p&gt; a < b<br>"
        '<a href="x>y">see</a> </p><p> </p><ul><li>one<li>two</ul><pre>a\n  b</pre></article>'
    )
    assert (
        extract_main_text(page)
        == "Fish &amp; chips, éé🙂 <p> a < b see\n\none\n\ntwo\n\na b"
    )


def test_decodes_numeric_entities_of_any_length():
    page = f"<p>a &#{'9' * 5000}; b &#{'0' * 5000}65; c &#x{'f' * 5000};</p>"
    assert extract_main_text(page) == "a \ufffd b A c \ufffd"


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<div class="widget">', '<div id="sidebar-left">']
)
def test_extracts_short_untitled_article_from_any_wrapper(wrapper):
    lines = ["It rained all day.", "The river rose.", "Nobody was hurt."]
    assert extract_main_text(
        f"<nav>{LINKS}</nav>{wrapper}{render_paragraphs(lines)}"
    ) == "\n\n".join(lines)


def test_keeps_article_text_that_mentions_comments_and_responses():
    page = (
        f"<article>{BODY}<table><tr><td>2 responses<td>7%</table>"
        f"<section><h2>Comments</h2><p>{BOILERPLATE_TEXT}</section>{render_paragraphs(ARTICLE_PARAGRAPHS)}</article>"
    )
    expected = [
        ARTICLE,
        "2 responses",
        "7%",
        "Comments",
        BOILERPLATE_TEXT,
        *ARTICLE_PARAGRAPHS,
    ]
    assert extract_main_text(page) == "\n\n".join(expected)


@pytest.mark.parametrize(
    "name",
    [
        "<header><h1>The site</h1></header>",
        '<h1><a href="https://example.org/">The site</a></h1>',
        f"<h1>The site</h1>{LINKS}",
        f"<h1>The site</h1><nav>{LINKS}</nav>",
    ],
    ids=["in_furniture", "links_home", "over_links", "over_a_menu"],
)
def test_site_name_is_not_extracted_as_title(name):
    assert extract_main_text(f"{name}<article>{STORY}</article>") == "\n\n".join(
        ARTICLE_PARAGRAPHS
    )


def test_removes_notices_only_outside_article_container():
    cookie_notice = f"We use cookies, {BOILERPLATE_TEXT}"
    copyright_notice = f"Copyright 2009, {BOILERPLATE_TEXT}"
    article_html = f"<h1>{TITLE}</h1>{render_paragraphs(ARTICLE_PARAGRAPHS[:2])}"
    standalone_notices_page = f"<div><p>{cookie_notice}</div><div>{article_html}</div><div><p>{copyright_notice}</div>"
    assert extract_main_text(standalone_notices_page) == "\n\n".join(
        [TITLE, *ARTICLE_PARAGRAPHS[:2]]
    )
    inline_notices_page = (
        f"<div>{article_html}<p>{cookie_notice}<p>{copyright_notice}</div>"
    )
    assert extract_main_text(inline_notices_page) == "\n\n".join(
        [TITLE, *ARTICLE_PARAGRAPHS[:2], cookie_notice, copyright_notice]
    )


def test_keeps_lists_attributions_and_quotes_in_article():
    page = (
        f"{LINKS}<div><h1>{TITLE}</h1><div>{STORY}<div><p>Kim said:<p>{BOILERPLATE_TEXT}</div>"
        f"<div><p>Lee said:<blockquote>No.<footer>The mayor</footer></blockquote></div></div>"
        "<ul><li>Flour<li>Advertisement</ul><table><tr><td>2009<td>14</table></div>"
    )
    trailing_blocks = [
        "Kim said:",
        BOILERPLATE_TEXT,
        "Lee said:",
        "No.",
        "The mayor",
        "Flour",
        "Advertisement",
    ]
    assert extract_main_text(page) == "\n\n".join(
        [ARTICLE, *trailing_blocks, "2009", "14"]
    )


def test_prefers_short_article_over_long_boilerplate():
    page = f'<div><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}</div><div id="sidebar">{render_paragraphs([BOILERPLATE_TEXT] * 30)}'
    assert extract_main_text(page) == f"{TITLE}\n\n{ARTICLE_PARAGRAPHS[0]}"


# Paragraph nodes are (n_letters, n_commas, n_link_chars). Containers are (css_class, children).
CLASS_WEIGHTS = {"": 1, "sidebar": 0.2, "promo": 0.2, "fancy-widget": 0.5}
DOM_TREES = st.recursive(
    st.tuples(st.integers(1, 400), st.integers(0, 5), st.sampled_from([0, 0, 9, 200])),
    lambda children: st.tuples(
        st.sampled_from(list(CLASS_WEIGHTS)), st.lists(children, min_size=1)
    ),
)


def render(tree: tuple) -> str:
    if len(tree) == 3:
        return f'<p>{"x" * tree[0]}{"," * tree[1]}<a href="/">{"y" * tree[2]}</a></p>'
    return f'<div class="{tree[0]}">{"".join(map(render, tree[1]))}</div>'


def recursive_scores(
    tree: tuple, ancestor_classes: frozenset = frozenset()
) -> tuple[list, list]:
    """Return the container scores in document order and the statistics for each paragraph.

    The statistics are the paragraph's depth and its weighted score, text length and link length.
    """
    if len(tree) == 3:
        length = sum(tree)
        weight = math.prod(map(CLASS_WEIGHTS.get, ancestor_classes))
        content_score = (min(length / 25, 1) + min(length / 100, 3) + tree[1]) * (
            1 - tree[2] / length
        )
        return [], [(0, weight * content_score, weight * length, weight * tree[2])]
    child_results = [
        recursive_scores(child, ancestor_classes | {tree[0]}) for child in tree[1]
    ]
    paragraphs = [
        paragraph
        for _, child_paragraphs in child_results
        for paragraph in child_paragraphs
    ]
    content_score = sum(
        score * ANCESTOR_SCORE_WEIGHTS[depth]
        for depth, score, _, _ in paragraphs
        if depth < len(ANCESTOR_SCORE_WEIGHTS)
    )
    link_density = sum(paragraph[3] for paragraph in paragraphs) / sum(
        paragraph[2] for paragraph in paragraphs
    )
    scores = [
        content_score * (1 - link_density),
        *(score for child_scores, _ in child_results for score in child_scores),
    ]
    return scores, [(depth + 1, *stats) for depth, *stats in paragraphs]


@settings(deadline=None, max_examples=300)
@given(DOM_TREES)
def test_scores_match_recursive_reference(tree):
    nodes = score_tree(*parse_html(render(tree)))
    actual = [node.score() for node in nodes if node.element.tag == "div"]
    assert actual == pytest.approx(recursive_scores(tree)[0])


@pytest.mark.parametrize(
    "page",
    [
        *("", " ", f"<nav>{LINKS}</nav>", LINKS, "<script>x", "<!-- x"),
        f'<div class="cookie-notice"><p>{BOILERPLATE_TEXT}</p></div><footer>{render_paragraphs(ARTICLE_PARAGRAPHS)}</footer>',
        f'<div id="comments">{render_paragraphs([BOILERPLATE_TEXT] * 3)}</div>',
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_main_text(page) == ""


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MALFORMED_HTML_TOKENS)))
def test_malformed_html_returns_trimmed_blocks(tokens):
    text = extract_main_text("".join(tokens))
    assert text == "" or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_null_empty_long_and_duplicate_rows(spark):
    expected_by_html = {
        None: "",
        "": "",
        BODY: ARTICLE,
        render_paragraphs(ARTICLE_PARAGRAPHS * 2000): "\n\n".join(
            ARTICLE_PARAGRAPHS * 2000
        ),
    }
    rows = [*enumerate(expected_by_html), (2, BODY), (None, BODY)]
    pages_df = made_up.with_extra_columns(
        create_local_df(spark, rows, "page_id long, html string"), ["text"]
    )
    actual = with_main_text(pages_df).collect()
    assert [row.text for row in actual] == [expected_by_html[html] for _, html in rows]
    assert with_main_text(pages_df.limit(0)).collect() == []
