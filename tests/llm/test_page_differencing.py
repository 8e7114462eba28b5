import html
import os.path
import random
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import page_differencing, queries
from tagloom.llm.html_lines import extract_lines
from tagloom.llm.page_differencing import (
    common_subsequence,
    extract_main_text,
    line_hashes,
    extract_article,
)
from tagloom.runtime import create_summary_frame
from tests.helpers import read_rows, sorted_rows
from tests.llm.rows import random_text, table

SCHEMA = queries.SCHEMAS["pages"]


def make_unstructured_page(section: str, paragraphs: list[str]) -> str:
    """Build a page without semantic markup, so its boilerplate can only be detected by diffing neighbouring pages."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<title>{paragraphs[0][:20]}</title><div><p>Welcome to our {section} pages</p>{article_html}"
        f"<p>Thanks for reading {section}</p></div><div>{section}: {random_text(0, 80)}</div>"
    )


def test_extracts_article_blocks_from_stored_pages(spark, large_dir):
    expected = []
    for page in read_rows(large_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(
        queries.page_articles(spark, large_dir).drop("n_shared_lines")
    ) == sorted(expected)


def test_removes_boilerplate_shared_with_nearest_url(spark):
    shared_quote = "A passage that many stories quote. " + random_text(0, 50)
    articles = {
        page_id: [
            random_text(page_id, 20),
            shared_quote,
            random_text(page_id + 100, 20),
        ]
        for page_id in range(1, 41)
    }
    sections = {
        page_id: ("news", "shop", "blog", "help")[page_id % 4] for page_id in articles
    }
    rows = [
        (
            page_id,
            f"https://site{page_id % 3}.example/{sections[page_id]}/{page_id}",
            make_unstructured_page(sections[page_id], article),
        )
        for page_id, article in articles.items()
    ]
    _, url, page = rows[0]
    rows += [
        rows[0],
        (1, f"{url}/?utm_source=feed#top", page),
        (1, f"{url}.html", page),
    ]
    expected = sorted(
        (page_id, url, "\n\n".join(articles[page_id]), 3) for page_id, url, _ in rows
    )
    assert sorted_rows(extract_main_text(table(spark, rows, SCHEMA))) == expected


def test_skips_duplicate_page_at_nearest_url(spark):
    article = [random_text(1, 20), random_text(2, 20)]
    other_article = [random_text(3, 20)]
    pages = {"/news/1": other_article, "/news/2": article, "/news/2/print": article}
    rows = [
        (page_id, f"//site{path}", make_unstructured_page("news", paragraphs))
        for page_id, (path, paragraphs) in enumerate(pages.items())
    ]
    _, original, duplicate = (
        row[2] for row in sorted_rows(extract_main_text(table(spark, rows, SCHEMA)))
    )
    assert original == "\n\n".join(article) and original in duplicate


def test_excludes_unmarked_comments_under_shared_heading(spark):
    articles = {page_id: random_text(page_id, 40) for page_id in range(2)}
    pages = (
        f"<div><p>{article}</div><h3>Replies</h3><div><p>{random_text(-page_id - 1, 9)}</div>"
        for page_id, article in articles.items()
    )
    rows = [(page_id, f"//site/{page_id}", page) for page_id, page in enumerate(pages)]
    assert (
        dict(
            sorted_rows(
                extract_main_text(table(spark, rows, SCHEMA)).select("page_id", "text")
            )
        )
        == articles
    )


def test_edge_case_rows_and_empty_table(spark):
    long_page_lines = [f"Line {i}" for i in range(30_000)]
    rows = [
        (1, None, "<p>No address"),
        (2, "no host", "plain"),
        (3, "//a/", None),
        (4, "//a/b", ""),
    ]
    rows += [
        (None, "//a/c", "x"),
        (5, "//b/1", "<p>".join(["top", *long_page_lines])),
        (6, "//b/2", "top<p>other"),
    ]
    texts = {
        row[0]: row[2]
        for row in sorted_rows(extract_main_text(table(spark, rows, SCHEMA)))
    }
    assert texts == {
        1: "No address",
        2: "plain",
        3: "",
        4: "",
        None: "x",
        5: "\n\n".join(long_page_lines),
        6: "other",
    }
    assert extract_main_text(table(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;\n b&nbsp;&#x43;<br>d <b>e</b>f<P>1 < 2 &lt;p&gt;",
            ["a & b C d ef", "1 < 2 <p>"],
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">kept<script>open',
            ["kept"],
        ),
        (
            "<header>Site</header><nav>Menu</nav><main>kept</main><aside>More</aside><footer>End</footer>",
            ["kept"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">kept</div><div id="cookie-bar">Accept</div>',
            ["kept"],
        ),
        (
            '<article><header><h1>Head</h1>by us</header><p class="ad">Buy<p>kept</article>beside',
            ["Head", "kept"],
        ),
        (
            '<article>kept</article><section class="comments"><article>a much longer remark</article>',
            ["kept"],
        ),
        (
            '<p>one <button>Copy</button>two<span hidden>x</span><h2 id="related-work">Work',
            ["one two", "Work"],
        ),
        (
            "<ul><li><a>Home</a> | <a>About</a></ul><p>See <a>this</a>.<form>Search</form>",
            ["See this."],
        ),
        ("<form><main><table><tr><td>a<td>b</table></main></form>", ["a", "b"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER} A"]),
        ("<p>* * *<p>😀", ["* * *", "😀"]),
        (
            "<header><h1>Site</h1></header><main><header><h1>Head</h1></header><p>kept",
            ["Head", "kept"],
        ),
        ("<div>" * 20_000 + "deep" + "<a b='" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_page_without_neighbours_falls_back_to_markup_heuristics(page, blocks):
    assert extract_article(extract_lines(page), [])[0] == "\n\n".join(blocks)


def extract_main_paragraphs(page: str, *neighbour_pages: str) -> list[str]:
    neighbour_hashes = [
        line_hashes(extract_lines(neighbour)) for neighbour in neighbour_pages
    ]
    return extract_article(extract_lines(page), neighbour_hashes)[0].split("\n\n")


CHAPTERS_TEMPLATE = "".join(
    f"<section><h2>{name}</h2><p>{{{i}}}</section>"
    for i, name in enumerate(["Aim", "Ways", "Ends"])
)


@pytest.mark.parametrize("title", ["Site", "{0}"])
@pytest.mark.parametrize(
    ("template", "blocks"),
    [
        (
            '<article class="post comments-open"><h1>{0}</h1><p>{1}</article>',
            ["{0}", "{1}"],
        ),
        (
            '<article class="post comments-open"><p>{0}<div class="comments"><p>{1} {2}</div></article>',
            ["{0}"],
        ),
        (
            '<div class="content-sidebar-wrap"><article><p>{0}</article><div class="sidebar">{1} {2}</div>',
            ["{0}"],
        ),
        (
            '<div class="sidebar-wrap"><h1>{0}</h1><div><p>{1}</div></div><div id="ad-1">{2}</div>',
            ["{0}", "{1}"],
        ),
        ("<form><div><p>{0}<p>{1}</div><form>{2}</form></form>", ["{0}", "{1}"]),
        (
            f"<main>{CHAPTERS_TEMPLATE}<h2>See also</h2><a>{{0}}</a></main>",
            ["Aim", "{0}", "Ways", "{1}", "Ends", "{2}"],
        ),
        (
            '<article><p>{0}<section id="related-work"><h2>Work</h2><p>{1}</section></article>',
            ["{0}", "Work", "{1}"],
        ),
        (
            '<article><p>{0}<section id="related-posts"><h2>More</h2><p>{1}</section></article>',
            ["{0}"],
        ),
        (
            "<article><header><h1>{0}</h1><p>{1}</p></header><p>{2}</article>",
            ["{0}", "{1}", "{2}"],
        ),
        (
            "<article><p>{0}<p>Subscribe to our newsletter today!<p>{1}</article>",
            ["{0}", "{1}"],
        ),
        (
            '<article><p><button>Copy</button>{0}<pre><i class="comment">{1}</i></pre></article>',
            ["{0}", "{1}"],
        ),
        (
            '<article><h2>Aim</h2><div class="ad">{1}</div><p>Subscribe!<p>{0}</article>',
            ["Aim", "{0}"],
        ),
        (
            f"<div><h1>{{0}}</h1><p>{{1}}</div><div>{random_text(0, 900)}</div>",
            ["{0}", "{1}"],
        ),
        ("<div><p>{0}<h2>3 Comments</h2><h3>Ann</h3><p>{1} {2}</div>", ["{0}"]),
    ],
    ids=lambda value: str(value)[:40],
)
def test_article_is_not_dropped_by_markup_or_truncated_at_shared_heading(
    title, template, blocks
):
    paragraphs, neighbour_paragraphs = (
        [random_text(seed + i, 40) for i in range(3)] for seed in (10, 20)
    )
    page = f"<title>{title}</title><body><div>Welcome</div><nav>Home</nav>{template}<div>All rights reserved</div>"
    assert extract_main_paragraphs(
        page.format(*paragraphs), page.format(*neighbour_paragraphs)
    ) == [block.format(*paragraphs) for block in blocks]


def test_article_line_is_boilerplate_only_if_shared_by_all_neighbours():
    line = "A line that some stories quote."
    page, neighbour_a, neighbour_b = (
        f"<article><p>{random_text(seed, 9)}<p>{line}</article>" for seed in range(3)
    )
    assert extract_main_paragraphs(
        page, neighbour_a, f"<article><p>{random_text(5, 9)}</article>"
    ) == [random_text(0, 9), line]
    assert extract_main_paragraphs(page, neighbour_a, neighbour_b) == [
        random_text(0, 9)
    ]


def test_first_neighbour_has_longest_common_path_prefix_within_host(spark):
    rng = random.Random(7)
    urls = {
        (rng.choice("ab"), "".join(rng.choices("xyé/", k=rng.randint(1, 6))))
        for _ in range(200)
    }
    rows = [
        (page_id, host, path, b"any text") for page_id, (host, path) in enumerate(urls)
    ]
    schema = "page_id bigint, host string, path string, html binary"
    actual = page_differencing._find_neighbour_pages(
        create_summary_frame(spark, rows, schema)
    )
    assert actual.count() == len(urls)
    for host, path, neighbours in sorted_rows(actual):
        candidates = [url for url in urls if url[0] == host and url[1] != path]
        prefix_lengths = {
            url: len(os.path.commonprefix([path, url[1]])) for url in candidates
        }
        nearest, *_ = page_differencing.sort_by_path_similarity(
            path, [page | {"hashes": page["path"]} for page in neighbours]
        )
        assert prefix_lengths[host, nearest] == max(prefix_lengths.values())


def test_alignment_skips_common_suffix_of_long_page(monkeypatch):
    compared = []
    original_common_lengths = page_differencing._common_lengths
    monkeypatch.setattr(
        page_differencing,
        "_common_lengths",
        lambda *args: compared.extend(args[1]) or original_common_lengths(*args),
    )
    suffix = list(range(2, 40_000))
    assert (
        len(common_subsequence([0, 1, *suffix], [1, 0, *suffix])) == 39_999
        and len(compared) <= 4
    )


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)
