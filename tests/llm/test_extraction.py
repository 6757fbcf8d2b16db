"""Tests for main text extraction. All pages built here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sievefold.llm import queries
from sievefold.llm.extraction import (
    MIN_REPEAT_TOKENS,
    _extract_main_texts,
    extract_main_text,
)
from tests.llm.corpus import assert_same_rows, generate_text, read_sample_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <nav> <a> <li> <article> <b hidden> </b> < ' x &".split()
)


def extract_single_host_texts(*pages: str) -> list[str]:
    return _extract_main_texts(
        [page.encode() for page in pages], [0] * len(pages), MIN_REPEAT_TOKENS
    )


def make_article_blocks(seed: int) -> list[str]:
    return [
        generate_text(4, seed),
        *(generate_text(30, 10_000 * i + seed) for i in range(1, 4)),
    ]


def make_non_semantic_page(blocks: list[str], seed: int) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    title, *paragraphs = blocks
    return f"""<body><div class=a><div>Home</div><div>All the news of the valley</div></div>
        <div class=b>We store small files on your device to remember you.</div>
        <div class=c><h1>{title}</h1><p>{"<p>".join(paragraphs)}</div>
        <div class=d><h3>Readers say</h3><div class=e><p>{generate_text(12, 90_000 + seed)}</p></div></div>
        <div class=f>Printed in the valley since the year of the flood.</div>"""


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for page_id, url, page in read_sample_rows(
        medium_tables, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium_tables), expected)


def test_removes_repeated_unmarked_boilerplate_in_every_slice_of_large_host(spark):
    rows = [
        (
            seed,
            f"http://big.test/{seed}",
            make_non_semantic_page(make_article_blocks(seed), seed),
        )
        for seed in range(150)
    ]
    rows.append((-1, "http://alone.test/", rows[0][2]))
    extracted_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA), pages_per_slice=20, shard_bytes=40_000
    )
    texts = dict(extracted_df.drop("url").collect())
    assert "small files on your device" in texts.pop(-1)
    assert texts == {seed: "\n".join(make_article_blocks(seed)) for seed in range(150)}


def test_removes_notice_shared_by_only_two_pages_of_large_host(spark):
    render_page = "<div class=x>{}</div><div class=y><p>{}</p></div>".format
    rows = [
        (
            seed,
            "http://big.test/",
            render_page(generate_text(12, 5_000 + seed // 2), generate_text(40, seed)),
        )
        for seed in range(600)
    ]
    extracted_df = extract_main_text(table(spark, rows, PAGE_SCHEMA))
    assert_same_rows(
        extracted_df.drop("url"),
        [(seed, generate_text(40, seed)) for seed in range(600)],
    )


@pytest.mark.parametrize("pages_per_slice", [1, 7, 1_000])
def test_extraction_is_independent_of_slice_size(spark, pages_per_slice):
    def make_articles(num_with_boilerplate: int) -> list[str]:
        boilerplate = "<p>If you liked this story, please tell a friend about us.</p>"
        return [
            f"<article><p>{generate_text(40, seed)}</p>{boilerplate * (seed < num_with_boilerplate)}</article>"
            for seed in range(20)
        ]

    rng = random.Random(1)
    fragments = [
        *HTML_FRAGMENTS,
        "<main>",
        "<div class=x>",
        "<h1>",
        *(generate_text(8, seed) for seed in range(25)),
    ]
    render_columns = (
        "<div class=x>{}</div><nav>n</nav><div class=y><p>{}</p></div>".format
    )
    pages_by_host = {
        "template": [*make_articles(18), *make_articles(18)[-1:] * 30],
        "no-template": [
            *make_articles(17),
            *(f"{make_articles(17)[0]}<!-- {copy} -->" for copy in range(30)),
        ],
        "adverts": [
            f"<div class=x>{generate_text(9, 500 + n // 3)}</div><div class=y><p>{generate_text(40, n)}"
            for n in range(10)
        ],
        "columns": [
            render_columns(
                generate_text(9 if seed else 90, 500 + seed), generate_text(40, seed)
            )
            for seed in range(10)
        ],
        "copies": [
            f"<div><p>{generate_text(30, 1)}{tag}{generate_text(9, 2)}"
            for tag in ("<p>", "<p hidden>", "<p><a>")
        ]
        * 3,
        "soup": [
            "",
            "<nav>n",
            *(" ".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(60)),
        ],
        "alone": [make_non_semantic_page(make_article_blocks(1), 1)],
    }
    rows, expected = [], []
    for host, pages in pages_by_host.items():
        rows += [
            (page_id, f"http://{host}.test/", page)
            for page_id, page in enumerate(pages)
        ]
        expected += [
            (page_id, f"http://{host}.test/", text)
            for page_id, text in enumerate(extract_single_host_texts(*pages))
        ]
    assert_same_rows(
        extract_main_text(
            table(spark, rows, PAGE_SCHEMA), pages_per_slice=pages_per_slice
        ),
        expected,
    )


def test_preserves_duplicate_articles_and_quotations():
    articles = [
        make_article_blocks(1),
        make_article_blocks(1),
        [*make_article_blocks(2), make_article_blocks(3)[1]],
        make_article_blocks(3),
    ]
    pages = [
        make_non_semantic_page(blocks, seed) for seed, blocks in enumerate(articles)
    ]
    assert extract_single_host_texts(*pages, *[pages[3]] * 20)[:5] == [
        "\n".join(blocks) for blocks in [*articles, make_article_blocks(3)]
    ]


def test_removes_template_text_inside_article_element():
    boilerplate = "<p>If you liked this story, please tell a friend about us.</p>"
    texts = [generate_text(40, seed) for seed in range(8)]
    assert (
        extract_single_host_texts(
            *(f"<article><p>{text}</p>{boilerplate}</article>" for text in texts)
        )
        == texts
    )


def test_removes_unique_ad_in_same_container_as_repeated_ads():
    ads = [generate_text(9, 500 + seed // 3) for seed in range(10)]
    texts = [generate_text(40, seed) for seed in range(10)]
    assert (
        extract_single_host_texts(
            *map("<div class=x>{}</div><div class=y><p>{}</p></div>".format, ads, texts)
        )
        == texts
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        (
            "<P>a&amp;b &lt;i&gt;\n&#233;&#x41;&nbsp;1 < 2<p>un<b>bro</b>ken<br>line",
            "a&b <i> éA 1 < 2\nunbroken line",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>c --><p title="a>b">kept<style>p{}',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><aside>s</aside><form><p>f</form><p>kept<footer>f",
            "kept",
        ),
        (
            "<div class='cookie-bar'>c</div><div id=comments><p>c</div><div class=has-sidebar><p>kept",
            "kept",
        ),
        (
            "<p>out<article><header><h1>T</h1></header><p>a <span class=ad>x<span>y</span>z</span>b<article>c",
            "T\na b",
        ),
        (
            "<main><ul><li>a<li>b<ul><li>c</ul></ul><p hidden>h</p></div><tr><td>d<td>e</main>f",
            "a\nb\nc\nd\ne",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><div><p>See <a href=/y>this</a> page</div>",
            "See this page",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_extracts_single_page_using_markup_only(page, text):
    assert extract_single_host_texts(page) == [text]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_handles_malformed_html(fragment_lists):
    assert (
        len(extract_single_host_texts("", *map(" ".join, fragment_lists)))
        == len(fragment_lists) + 1
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(50_000, 1)
    nested_tags = "<div>" * 20_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "<p>a"),
        (3, "http://a.test", nested_tags + long_text),
    ]
    rows += [(4, None, "b")] * 2
    expected = [
        (*row[:2], text)
        for row, text in zip(rows, ["", "", "a", long_text, "b", "b"], strict=True)
    ]
    assert_same_rows(extract_main_text(table(spark, rows, PAGE_SCHEMA)), expected)
    assert_same_rows(
        extract_main_text(table(spark, rows, PAGE_SCHEMA), pages_per_slice=1), expected
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
