"""Tests for main text extraction from synthetic HTML pages, with and without semantic markup."""

from __future__ import annotations

from functools import cache
from hashlib import sha256
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.html_extraction import longest_common_subsequence, extract_main_text
from ordermill.llm.html_lines import extract_text_lines
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import ExecutionTracker, create_df

TAGS = "a article b form h1 header li main nav p script svg td title tr".split()
FRAGMENTS = [
    *"<>/!?[]-&#;x\"'= \x00",
    "<![",
    "<!--",
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]


def page_without_layout_hints(section, *paragraphs):
    """Build a page whose boilerplate can only be detected by comparing it with other pages."""
    content = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>Welcome to {section}</div><p>We use cookies.</p>{content}<div>All rights reserved, {section}</div>"


def assert_texts(spark, cases):
    pages = create_df(
        spark, [case[:2] for case in cases], "url string, html string"
    ).repartition(3)
    assert_same_rows(extract_main_text(pages), cases)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", []),
        ("just  text\n here", ["just text here"]),
        (
            "<p>a &amp; b&#33; &lt;i&gt;&nbsp;c<p>un<b>bro</b>ken<br>on",
            ["a & b! <i> c", "unbroken on"],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p><p>no'</script><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<nav><p>no</nav><header><h1>Site</h1></header><h1>Title</h1><p>yes<footer>no</footer>",
            ["Title", "yes"],
        ),
        (
            "<p>no</p><article><header><h1>Title</h1></header><p>yes<aside>no</aside></article>",
            ["Title", "yes"],
        ),
        (
            "<article><p>yes<div class='inlineAd'>no</div><p class=lead>also</article>",
            ["yes", "also"],
        ),
        (
            "<main><p>yes<section id=comments><article><p>no</article></section></main>",
            ["yes"],
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>yes<form><p>no</form></div></form>",
            ["Title", "yes"],
        ),
        (
            "<div class=with-sidebar><article><p>yes</article><div class=sidebar>no</div></div>",
            ["yes"],
        ),
        (
            "<main><h1>Title</h1><article><p>yes</article><div><p>no</div></main>",
            ["Title", "yes"],
        ),
        (
            "<article><h1>Title</h1><article>no</article><p>yes</article><article>no</article>",
            ["Title", "yes"],
        ),
        (
            "<p>one <svg><path/><title>no</title></svg>line &#"
            + "0" * 5000
            + "65;&#"
            + "9" * 5000,
            ["one line A\ufffd"],
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>yes <select><option>no</select>",
            ["yes"],
        ),
        (
            "<ul><li><a href=/>Home</a><li class=ad>no<li>yes, <a href=/>see</a></ul>",
            ["yes, see"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b><![odd[ x ]]>d",
            ["a", "b", "c", "d"],
        ),
        ("<p>a<![[<x><p>b<![[[odd]]><p>c", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_text_lines_from_single_page(html, expected):
    assert [line.text for line in extract_text_lines(html)] == expected


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
@settings(max_examples=1000, deadline=None, database=None)
def test_handles_malformed_html(html):
    assert all(
        line.text and line.text == line.text.strip()
        for line in extract_text_lines(html)
    )


@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2)
@settings(max_examples=400, deadline=None, database=None)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


def test_removes_boilerplate_per_section_of_large_host(spark, like_a_cluster):
    articles = {
        (section, n): (f"{section} {n}", random_text(n, 9))
        for section in ("news", "shop")
        for n in range(150)
    }
    cases = [
        (
            f"https://big.example/{section}/{n}",
            page_without_layout_hints(section, *paragraphs),
            "\n\n".join(paragraphs),
        )
        for (section, n), paragraphs in articles.items()
    ]
    assert_texts(spark, cases)


def test_duplicate_pages_and_shared_article_paragraphs_are_not_boilerplate(spark):
    def make_article(content):
        return f"<article><p>{content}</p><div>Tell a friend</div><p>Free to copy.</p></article>"

    cases = [
        *(
            (
                f"http://marked.example/{n}",
                make_article(f"Story {n}"),
                f"Story {n}\n\nFree to copy.",
            )
            for n in range(3)
        ),
        *[("http://bare.example/1", page_without_layout_hints("a", "Same"), "Same")]
        * 2,
        (
            "http://bare.example/1?again",
            page_without_layout_hints("a", "Same", "Update"),
            "Same\n\nUpdate",
        ),
        ("http://bare.example/2", page_without_layout_hints("a", "Same"), "Same"),
        ("http://bare.example/3", page_without_layout_hints("a", "Other"), "Other"),
        ("http://bare.example/4", page_without_layout_hints("a"), ""),
    ]
    assert_texts(spark, cases)


def test_neighbour_search_skips_long_runs_of_duplicate_and_empty_pages(
    spark, like_a_cluster
):
    def make_case(url, content):
        return f"http://{url}", page_without_layout_hints("a", content), content

    page_ids = range(100, 300)
    cases = [
        *(make_case(f"tagged.example/1?v={n}", "Same") for n in page_ids),
        *(make_case(f"copied.example/1/{n}", "Same") for n in page_ids),
        *(
            make_case(f"script.example/article.php?id={n}", f"Story {n}")
            for n in page_ids
        ),
        *((f"http://sparse.example/1/{n}", "", "") for n in page_ids),
        make_case("sparse.example/0", "First"),
        *(
            make_case(f"{host}.example/2", "Other")
            for host in ("tagged", "copied", "script", "sparse")
        ),
    ]
    assert_texts(spark, cases)


def test_neighbour_search_matches_brute_force_search_per_host(spark, like_a_cluster):
    rng, pages = Random(3), set()
    for host in range(12):
        texts = [
            tuple(f"Line {n}" for n in range(12) if rng.random() < 0.7)
            for _ in range(2 + host**2)
        ]
        path, lines = "/0", texts[0]
        for step in range(600 if host % 4 == 3 else 60):
            path = (
                f"/{step:010b}" if rng.random() < (0.02, 0.3, 0.9)[host % 3] else path
            )
            lines = (
                rng.choice(texts) if rng.random() < (0.9, 0.1)[host // 2 % 2] else lines
            )
            pages.add(
                (
                    f"{host}.example",
                    path,
                    sha256("\n".join(lines).encode()).digest(),
                    lines,
                )
            )

    cases, pages = [], sorted(pages)
    for index, (host, path, _, lines) in enumerate(pages):
        candidates = [
            (-len(commonprefix([path, other[1]])), rank, direction, other[3])
            for direction, other_pages in enumerate(
                (reversed(pages[:index]), pages[index:])
            )
            for rank, other in enumerate(
                p
                for p in other_pages
                if p[0] == host and p[1] != path and p[3] != lines
            )
        ]
        neighbours = [other_lines for *_, other_lines in sorted(candidates)[:2]]
        content_lines = [
            line
            for line in lines
            if not (
                neighbours and all(line in other_lines for other_lines in neighbours)
            )
        ]
        cases.append(
            (
                f"http://{host}{path}",
                "<p>" + "<p>".join(lines),
                "\n\n".join(content_lines),
            )
        )
    assert_texts(spark, cases)


def test_duplicate_pages_keep_lines_protected_by_their_own_markup(spark):
    cases = [
        (
            "http://a.example/1?marked",
            "<article><p>Notice<p>Story</article>",
            "Notice\n\nStory",
        ),
        ("http://a.example/1?bare", "<p>Notice<p>Story", "Story"),
        ("http://a.example/2", "<p>Notice<p>Other", "Other"),
    ]
    assert_texts(spark, cases)


def test_handles_edge_case_rows(spark):
    page = page_without_layout_hints("a", "Story")
    full_text = "Welcome to a\n\nWe use cookies.\n\nStory\n\nAll rights reserved, a"
    long_article = [f"Line {i}" for i in range(30_000)]
    cases = [
        (None, None, ""),
        (None, page, full_text),
        ("no scheme", page, full_text),
        ("http://alone.example/", page, full_text),
        ("http://long.example/0", None, ""),
        (
            "http://long.example/1",
            page_without_layout_hints("a", *long_article),
            "\n\n".join(long_article),
        ),
        ("http://long.example/2", page, "Story"),
    ]
    assert_texts(spark, cases)
    assert_texts(spark, [])


def test_drops_html_column_without_reparsing(spark):
    urls = [f"http://a.example/{i}" for i in range(3)]
    pages = create_df(
        spark,
        [(url, page_without_layout_hints("a", url)) for url in urls],
        "url string, HTML string",
    )
    extracted = extract_main_text(pages, keep_html=False)
    tracker = ExecutionTracker(spark)
    assert_same_rows(extracted, zip(urls, urls))
    assert "Python" not in tracker.plans()


def test_other_columns_pass_through(spark):
    pages = create_df(
        spark,
        [("http://a.example/", "<p>new", "text")],
        "url string, html string, text string",
    )
    assert_clashing_columns_preserved(
        extract_main_text(with_clashing_columns(pages)), "text"
    )
