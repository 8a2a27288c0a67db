import re
from functools import cache
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetally.llm.alignment import find_lcs_indices
from ridetally.llm.html_lines import Role, extract_text_lines
from ridetally.llm.page_differencing import extract_main_text
from ridetally.llm.queries import main_text
from ridetally.sources.tables import read_table
from tests.llm.corpus import PAGE_SCHEMA, prose, with_conflicting_columns
from tests.support import frame, collect_sorted_rows


def page(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(pages, **options):
    rows = [(n, url, html) for n, (url, html) in enumerate(pages)]
    extracted = extract_main_text(frame(PAGE_SCHEMA, rows), **options)
    return [text for _, text in collect_sorted_rows(extracted, "page_id", "text")]


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = find_lcs_indices(np.array(left), np.array(right))
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and (np.diff(indices) > 0).all()
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<P>a <b>b</b>c\n &amp;&nbsp;&#233; &lt;p&gt;", ["a bc & é <p>"]),
        ("<p>0<p>1 < 2<br>x", ["0", "1 < 2", "x"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->kept',
            ["kept"],
        ),
        (
            '<p title="a > b">text</i></div><img alt=it\'s><p>cut <a href="x',
            ["text", "cut"],
        ),
        (
            "<header>h</header><nav>n</nav><form><p>f</form>body<aside>a</aside><footer>f",
            ["body"],
        ),
        ('<p class="top ad-slot">buy<p id=road>read', ["read"]),
        ("read<div hidden>h</div><ol id=comments><li>c", ["read"]),
        (
            "<p>out<article><header><h1>name</h1></header><p><a>link</a></article>",
            ["name", "link"],
        ),
        (
            '<div class="has-sidebar"><p>text<div role="navigation">n</div></div>',
            ["text"],
        ),
        ("<form>search<main><p>text</main></form>", ["text"]),
        (
            "<main><h1>long name</h1><article><p>text</article></main>",
            ["long name", "text"],
        ),
        ('<div class="sidebar-left"><article><p>text</article>links</div>', ["text"]),
        ("<nav>n</nav><div id=comments><article><p>c</article></div>", []),
        (
            "<div><a>Home</a> | <a>Contact</a></div><p>see <a>this</a> page",
            ["see this page"],
        ),
        (
            "<div>" * 50_000 + "deep &#" + "9" * 5000 + ";" + "<a " * 50_000,
            ["deep \ufffd"],
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_content_lines_from_html(html, lines):
    assert [
        text for text, role in extract_text_lines(html) if role != Role.FURNITURE
    ] == lines


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="layout sidebar-left"><article>{}</article><p>Links</p></div><p>Imprint',
        '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar">Links</div></div>',
        '<article class="post comments-open">{}</article><p>Imprint',
        "<nav><ul><li>Home<li>Contact</ul><article>{}</article>",
        "<main>{}</main><article><h3><a>Next story</a></h3></article>",
        "<main>{}<article><h3>Next</h3><p>Soon</p></article></main>",
        '<div>{}</div><div class="sidebar"><article><h1>Next</h1><p>Soon</p></article></div>',
        '<div>{}</div><div id="comments"><article><h1>First!</h1></article></div>',
        '<article>{}<div class="sidebar"><article><p>Soon</p></article></div></article>',
        '<p id="mainNav">Home<div class="hasSidebar bdAdXy">{}</div><p class="userComments">First!',
        "<article>{}<video>Cannot play this</video><div id=disqus_thread>First!</div></article>",
    ],
)
def test_distinguishes_article_from_wrappers_teasers_and_comments(layout):
    lines = extract_text_lines(layout.format("<h1>Title</h1><p>The whole story.</p>"))
    assert [text for text, role in lines if role != Role.FURNITURE] == [
        "Title",
        "The whole story.",
    ]


def test_removes_section_specific_boilerplate_across_blocks():
    articles = [
        f"{prose(n, 8)}\n{prose(-n - 1, 12)}".replace(".\n", ". ") for n in range(60)
    ]
    sections = [("news", "shop", "wiki")[n % 3] for n in range(60)]
    pages = [
        (
            f"http://a.example/{section}/{n}",
            page("Hello", *article.split("\n"), f"More {section}"),
        )
        for n, (section, article) in enumerate(zip(sections, articles))
    ]
    assert extract_texts(pages, block_pages=7) == articles


def test_reference_pages_share_host_and_exclude_duplicates():
    story = page("Menu", "Story", "Menu", "Imprint")
    pages = [
        ("http://a.example/story", story),
        ("http://a.example/story#top", page("Menu", "Story", "Update", "Imprint")),
        ("https://www.A.example/other", page("Menu", "Other", "Imprint")),
        ("http://b.example/story", story),
        ("http://b.example/story/print", story),
    ]
    full_text = "Menu\nStory\nMenu\nImprint"
    assert extract_texts(pages) == [
        "Story\nMenu",
        "Story\nUpdate",
        "Other",
        full_text,
        full_text,
    ]


@pytest.mark.parametrize(
    "url", ["http://a.example/story", "http://a.example/story?utm={}"]
)
def test_removes_boilerplate_from_hundreds_of_captures_or_duplicates(url):
    story = " ".join(prose(1, 100).split())
    pages = [
        (url.format(n), page("Menu", story, f"Seen {n}", "Imprint")) for n in range(600)
    ]
    pages.append(("http://a.example/weather", page("Menu", "Rain", "Imprint")))
    expected = [*(f"{story}\nSeen {n}" for n in range(600)), "Rain"]
    mismatches = sum(
        text != expected_text
        for text, expected_text in zip(extract_texts(pages), expected, strict=True)
    )
    assert mismatches == 0


def test_reference_pages_are_independent_of_block_size(many_tasks):
    # Versions drift, so near-duplication is not transitive. One URL also has unrelated captures.
    lines = [f"line {n:03}" for n in range(300)]
    versions = [page("Menu", *lines[n // 8 :][:60], "Imprint") for n in range(40)]
    pages = [
        (f"http://b.example/story?v={n:02}", html) for n, html in enumerate(versions)
    ]
    pages += [("http://b.example/story", versions[0] + page(n)) for n in range(10)]
    pages += [("http://b.example/story", page("Menu", f"Error {n}")) for n in range(10)]
    pages += [
        (f"http://{host}.example/{n}", versions[0]) for host in "ac" for n in range(15)
    ]
    pages.append(("http://c.example/", page("Menu", "Home", "Imprint")))
    texts = extract_texts(pages, block_pages=5)
    assert texts == extract_texts(pages, block_pages=1000)
    assert texts[0] == "\n".join(lines[:4])
    assert [n for n, text in enumerate(texts) if "Menu" in text] == list(range(60, 75))


def test_removes_boilerplate_from_stubs_and_pages_without_article():
    menu, imprint, story = (" ".join(prose(n, 100).split()) for n in range(3))
    articles = [[], *[[f"Soon {n}"] for n in range(12)], [story]]
    pages = [
        (f"http://a.example/{n:02}", page(menu, *a, imprint))
        for n, a in enumerate(articles)
    ]
    assert extract_texts(pages, block_pages=5) == [
        "".join(article) for article in articles
    ]


def test_preserves_article_when_longer_version_exists():
    articles = {
        "other": ["Other"],
        "story": ["Story"],
        "story/replies": ["Story", "First!"],
    }
    pages = [
        (f"http://a.example/{path}", page("Menu", *lines))
        for path, lines in articles.items()
    ]
    assert extract_texts(pages)[1] == "Story"


def test_use_markup_preserves_article_text_and_removes_dynamic_ads():
    template = "<p class=ad>Ad {0}</p><article><p>Text {0}<p>Quote</p><div>Print</div></article>"
    pages = [(f"http://a.example/{n}", template.format(n)) for n in range(2)]
    assert extract_texts(pages) == ["Text 0\nQuote", "Text 1\nQuote"]
    assert extract_texts(pages, use_markup=False) == ["Ad 0\nText 0", "Ad 1\nText 1"]


def test_handles_edge_case_rows_and_empty_input():
    lines = [f"line {n}" for n in range(30_000)]
    duplicate_row = (4, "http://a.example/2", page("Menu", "Text"))
    rows = [
        (None, None, None),
        (1, "no url", page("Menu")),
        (2, "http://a.example/1", ""),
    ]
    rows += [
        (3, "http://a.example/3", page("Menu", *lines)),
        duplicate_row,
        duplicate_row,
    ]
    extracted = extract_main_text(with_conflicting_columns(frame(PAGE_SCHEMA, rows)))
    assert collect_sorted_rows(extracted, "page_id", "text", "shared_lines") == [
        *[(None, "", 0), (1, "Menu", 0), (2, "", 0)],
        *[(3, "\n".join(lines), 1), (4, "Text", 1), (4, "Text", 1)],
    ]
    assert extract_main_text(frame(PAGE_SCHEMA, [])).count() == 0


def test_query_returns_exact_article_text(spark, sample_dir):
    expected = []
    for page_id, url, html in collect_sorted_rows(
        read_table(spark, sample_dir, "pages")
    ):
        article = html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(
            main_text(spark, sample_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
