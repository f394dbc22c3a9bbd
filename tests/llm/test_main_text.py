"""Test main-text extraction on held-out and hand-written pages. All pages are synthetic."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskframe.llm.html_blocks import FEATURES, extract_text_blocks
from riskframe.llm.html_examples import generate_labelled_pages
from riskframe.llm.main_text import example_pages, extract_main_text, fit_block_tree
from riskframe.runtime import create_local_dataframe
from tests.llm.corpus import words

FIRST, SECOND, REMARK = (" ".join(words(Random(size), size)) for size in (70, 45, 30))
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>Short.</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE_TEXT = f"The title\n{FIRST}\nShort.\nMore\n{SECOND}"
MENU_HTML = "<ul><li><a href=/a>Home<li><a href=/b>World news</a><li><a href=/c>About us</a></ul>"
LAYOUTS = {
    "semantic": f"""<head><title>T</title><script>var t="</p>";</script><style>p{{}}</style></head>
        <header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<div class="ad-slot">{REMARK}</div>
        <footer>Filed under x</footer></article><section id="comments"><article><p>{FIRST} {FIRST}</p></article>
        </section></main><aside><p>{REMARK}</p></aside><form><p>{REMARK}<input><button>Go</button></form>""",
    "named": f"""<body class="has-sidebar"><div id="cookieBanner"><p>{REMARK}</p></div><div class=nav>{MENU_HTML}</div>
        <div class="post">{ARTICLE_HTML}<ins class="advert">{REMARK}</ins><p hidden>{REMARK}</p></div>
        <div class="comment-list"><p>{REMARK}</p></div><div id=footer>© x</div>""",
    "nameless": f"""<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><div><a>Ann</a><p>{REMARK}</p></div></div></div>
        <div>All rights reserved</div>""",
    "wrapped": f'<form id="page"><div class="sidebar-layout">{MENU_HTML}<article>{ARTICLE_HTML}</article></div></form>',
    "interrupted": f"""<h1>The title</h1><div class="t"><p>{FIRST}<p>Short.</div><div><a>Buy this now</a></div>
        <div class="t"><h2>More</h2><p>{SECOND}</div>""",
    "only_divs": f"""<div>{MENU_HTML}</div><div><h1>The title</h1><div>{FIRST}</div><div>Short.</div><h2>More</h2>
        <div>{SECOND}</div></div><div><div>{REMARK}</div></div>""",
    "nameless_advert": f"<div>{ARTICLE_HTML}<div>{REMARK}</div></div>",
    "misleading_names": f"""<div class="post comments-open">{ARTICLE_HTML}<ol class="commentlist"><li>{REMARK}</ol></div>
        <div id="usercomments">{f"<p>{FIRST}" * 9}</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>© 2001 someone</table>",
    "links_as_paragraphs": f"<article>{ARTICLE_HTML}<p><a>Read this too</a><p><a>And this one</a></article>",
    "flat": f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(example_pages(spark))


def test_block_features_include_adjacent_block_counts():
    texts, features = extract_text_blocks(
        "<p>a <b>b</b>c\n&amp;&#x41;<br>d<div><a href='>'>ef</a> gh</div><!-- <p>x --> <p> "
    )
    assert texts == ["a bc &A d", "ef gh"]
    assert FEATURES[:2] == ("n_words", "link_density")
    assert features[:, :6].tolist() == [[4, 0, 0, 0, 2, 0.5], [2, 0.5, 4, 0, 0, 0]]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(tree, layout):
    assert tree.main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_block_accuracy_on_held_out_pages(tree):
    is_correct = []
    for html, text in generate_labelled_pages(80, seed=7):
        texts, features = extract_text_blocks(html)
        is_correct += [
            tree.keeps(row) == (block in text.split("\n"))
            for block, row in zip(texts, features)
        ]
    assert sum(is_correct) / len(is_correct) > 0.98


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <a> <li> </div> <div> <svg> <![ <!-- &# ; x " <td> <br/>'.split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    texts, features = extract_text_blocks("".join(fragments))
    assert len(texts) == len(features) and all(
        text and text == " ".join(text.split()) for text in texts
    )


def test_extracts_full_text_for_every_row(spark, tree):
    pages = {
        None: "",
        "": "",
        FIRST: FIRST,
        "<nav>only a menu</nav>&#" + "9" * 5000 + ";": "",
        "<div>" * 5000 + "<article><p>😀 deep": "😀 deep",
        "<article>" + f"<p>{FIRST}" * 5000: "\n".join([FIRST] * 5000),
    }
    df = create_local_dataframe(
        spark,
        [(1, None, html) for html in pages] * 2,
        "page_id long, url string, html string",
    )
    rows = extract_main_text(df.withColumn("text", lit(0)), tree).collect()
    assert Counter(map(tuple, rows)) == Counter(
        [(1, None, text, len(text)) for text in pages.values()] * 2
    )
    assert extract_main_text(df.limit(0), tree).isEmpty()
