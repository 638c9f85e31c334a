import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latebird.llm import jobs
from latebird.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import (
    by_id,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

A, B, C, NOISE = (random_text(seed, 60).replace("a ", "a, ") for seed in range(4))
LINKS = "".join(f'<p><a href="/{n}">{NOISE}</a></p>' for n in range(8))

CASES = {
    "scores find the container": (
        f"<div><p>Hi there</div><div><p>{A}<p>{B}</div>",
        [A, B],
    ),
    "links are discounted": (f"<div>{LINKS}</div><div><p>{A}</p></div>", [A]),
    "siblings continue it": (
        f"<h1>Title</h1><div><p>{A}<p>{B}</div><div><p>{C}</div><div>{LINKS}</div><div>Bye</div>",
        ["Title", A, B, C],
    ),
    "furniture": (
        f"<header>{NOISE}</header><div class='cookie-notice'>{NOISE}</div><article>"
        f"<header><h1>T</h1></header><p>{A}<aside>{NOISE}</aside>"
        f"<div class=ad>{NOISE}</div><form><p>{NOISE}</form>"
        f"<p hidden>{NOISE}<p>{B}<section id=comments><p>{NOISE}</section></article><footer>x",
        ["T", A, B],
    ),
    "scripts and comments": (
        "<p>a<script>'</p>x'</script><!-- y --><style>z</style>b",
        ["ab"],
    ),
    "references and spaces": (
        "<p> 1 &lt;b&gt;\n\t&amp;amp; &#233;&#x20AC; </p>",
        ["1 <b> &amp; é€"],
    ),
    "tags left open": (
        "<article><p><b>one<br><p>t<i>w</b>o</p><ul><li>3<li>4",
        ["one", "two", "3", "4"],
    ),
    "sections of one article": (
        f"<article><h1>T</h1><section><p>{A}<p>{B}</section><section><p>End</section></article>",
        ["T", A, B, "End"],
    ),
    "a form around the page": (f"<form><div id=content><p>{A}</div></form>", [A]),
    "wrappers named like furniture": (
        f"<div class=nav-closed><div class=sidebar-left><div class=sidebar>{NOISE}</div>"
        f"<main><p>{A}<div class=ad>{NOISE}</div><p>{B}</main></div></div><p>Imprint",
        [A, B],
    ),
    "an article named like furniture": (
        f"<article class='post comments-open'><h1>T</h1><p>{A}<div id=comments><p>{NOISE}</div>",
        ["T", A],
    ),
    "a teaser beside the main region": (
        f"<div class=sidebar><article><h1>X</h1><p>{NOISE}<p>{B}</article></div><main><p>{A}",
        [A],
    ),
    "a teaser in real furniture": (
        f"<div class=sidebar><p>{NOISE}<aside><article><h1>X</h1></aside></div><div><p>{A}",
        [A],
    ),
    "comments as articles": (
        f"<div id=comments><article><p>{NOISE}</article></div>",
        [],
    ),
    "no markup": ("just text", ["just text"]),
    "nothing but links": (LINKS, []),
    "deep nesting": ("<div>" * 20_000 + A, [A]),
}


@pytest.mark.parametrize("case", CASES)
def test_main_text(case):
    page, blocks = CASES[case]
    assert main_text(page) == "\n".join(blocks)


TAGS = "p div a b li td tr form article main h1 script svg head body nav br".split()
html_fragments = st.one_of(
    *(
        st.sampled_from(TAGS).map(fmt.format)
        for fmt in ("<{}>", "<{} class=menu>", "</{}>")
    ),
    st.text("x <![&#-/>", max_size=4),
)


@settings(deadline=None, max_examples=500)
@given(st.lists(html_fragments, max_size=30).map("".join))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(page):
    assert all(line and line == line.strip() for line in main_text(page).splitlines())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "<p>x"),
        (1, None, "<p>x"),
        (2, "u", None),
        (3, "u", ""),
        (None, "u", "<p>y"),
    ]
    rows.append((4, "u", f"<p>{A}" * 5000))
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    expected = {
        1: (None, "x"),
        2: ("u", ""),
        3: ("u", ""),
        4: ("u", "\n".join([A] * 5000)),
    }
    assert by_id(extract_main_text(pages)) == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_article_from_each_sample_page(spark, medium_data):
    actual = by_id(jobs.page_texts(spark, medium_data))
    for page in read_table_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (page["url"], text, len(text))
