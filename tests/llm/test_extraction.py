"""Tests for main-text extraction. All pages here are synthetic, and some have deliberately malformed markup."""

import html
import re

import pytest

from tests.compare import assert_rows_equal, get_query_plan
from tests.llm.samples import read_sorted_rows
from tillstar.llm.extraction import extract_main_text, main_text, find_article_range
from tillstar.llm.queries import page_texts
from tillstar.sources.literals import create_literal_df

FIRST, SECOND, OTHER = (" ".join([word] * 40) for word in ("first", "second", "other"))
BODY = f"<h1>Title</h1><p>{FIRST}</p><h2>Next</h2><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n\n{FIRST}\n\nNext\n\n{SECOND}\n\nEnd."
MENU_HTML = "".join(
    f'<li><a href="/{number}">Section number {number}</a>' for number in range(30)
)


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<title>{OTHER}</title><style>{OTHER}</style><script>if (a < b) x = '</p>{OTHER}'</script><!-- c -->{BODY}",
        f"<header><h1>Site</h1></header><nav>{OTHER}</nav><main>{BODY}</main><aside>{OTHER}</aside><footer>{OTHER}",
        f"<div><ul>{MENU_HTML}</ul></div><div>Buy now</div><div>{BODY}</div><div>Copyright by nobody in particular</div>",
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{BODY}<td><p>Weather: fine</table>",
        f'<div id="cookieNotice"><p>{OTHER}</div><div>{BODY}</div><div class="user-comments"><p>{OTHER * 9}</div>',
        f'<article>{BODY}<section id="comments"><article><p>{OTHER}</article></section></article><p>{OTHER}',
        f"<article>{BODY}<form><p>{OTHER}<input><button>Send</button></form><ul>{MENU_HTML}</ul></article>",
        f'<body class="sidebar"><form><div class="content-sidebar-wrap">{BODY}<div class="sidebar">{OTHER}</div>',
        f"<div><article><p>Teaser</p></article></div><div>{BODY}</div>",
        f'<div role="navigation">{OTHER}</div><p hidden>{OTHER}{BODY}<div style="display: none"><p>{OTHER}</div>',
        "<article>"
        + BODY.replace("<h2>", f'<div class="ad-slot"><p>{OTHER}</p></div><h2>')
        + "</article>",
        "<article>"
        + BODY.replace(
            "<h1>Title</h1>", "<header><h1>Title</h1><p>By somebody</p></header>"
        ),
        f"<div><h1>Title</h1><p>{FIRST}</div><div><h2>Next</h2><p>{SECOND}<p>End.</div><div><p>Imprint</div>",
        f"<div><p>{OTHER}</div><div>{BODY}</div><div><h3>Replies</h3>"
        + f"<div><b>Ann</b><p>{OTHER * 3}</div>" * 3,
        "<div>"
        + BODY.replace("</h1>", "</h1></div><div>")
        + "</div><div><p>Imprint</div>",
    ],
    ids=lambda page: page[:24],
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page) == EXPECTED_TEXT


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&nbsp;<b>bo</b>ld<br>line<ul><li>one<li>t<a href=x>w</a>o</ul>x < y"
    assert main_text(page) == "a&b <p> é bold line\n\none\n\ntwo\n\nx < y"


def test_nested_div_between_paragraphs_does_not_truncate_article():
    page = (
        f"<div><p>{FIRST}<p>{FIRST}<div><p>Box</div><p>End.</div><div><p>Imprint</div>"
    )
    assert main_text(page) == f"{FIRST}\n\n{FIRST}\n\nBox\n\nEnd."


def test_article_range_spans_text_density_rise_to_drop():
    lengths = [30, 0, 0, 0, 5, 0, 200, 0, 0, 3, 0, 0, 0, 60]
    assert [
        length for length in lengths[find_article_range(lengths, 3, 86)] if length
    ] == [5, 200, 3]


def test_extracts_articles_from_sample_pages_without_shuffle(spark, medium_tables):
    def parse_article(page: str) -> str:
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_sorted_rows(medium_tables, "pages", "page_id", "url", "html")
    texts_df = page_texts(spark, medium_tables)
    assert_rows_equal(
        texts_df,
        [
            (page_id, url, parse_article(page), len(parse_article(page)))
            for page_id, url, page in pages
        ],
    )
    assert "Exchange" not in get_query_plan(texts_df)


def test_edge_cases_and_empty_table(spark):
    long_text = "\n\n".join([FIRST] * 10_000)
    cases = {
        None: "",
        "": "",
        "<nav>x</nav>": "",
        "</p></div><![x]><p>a<": "a<",
        "<div>" * 5000 + "deep": "deep",
    }
    cases["<p>" + long_text.replace("\n\n", "<p>")] = long_text
    rows = 2 * [(None, None, page, 1, 1) for page in cases]
    pages_df = create_literal_df(
        spark, rows, "page_id long, url string, html string, text int, n_chars int"
    )
    assert_rows_equal(
        extract_main_text(pages_df), 2 * [(None, None, text) for text in cases.values()]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize("depths", [(1, 1, 1), (3, 3, 3), (1, 4, 2)])
@pytest.mark.parametrize(
    "sizes", [(400, 100, 380), (400, 3, 380), (20, 3, 900), (400, 380, 30)]
)
@pytest.mark.parametrize(
    "frame",
    ["{}", f"<div><p>{OTHER}</div><div>{{}}</div><div><p>{OTHER}</div>"],
    ids=len,
)
def test_keeps_all_sections_in_article_container(frame, sizes, depths):
    texts = [
        " ".join([word] * size) for word, size in zip(("head", "body", "tail"), sizes)
    ]
    blocks = [f"<h1>Title</h1><p>{texts[0]}", f"<p>{texts[1]}", f"<p>{texts[2]}"]
    sections = "".join(
        "<div>" * depth + block + "</div>" * depth
        for block, depth in zip(blocks, depths)
    )
    assert main_text(frame.format(sections)) == "\n\n".join(["Title", *texts])
