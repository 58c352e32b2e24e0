"""Test main-text extraction. The pages, including the malformed ones, are synthetic."""

import html
import math
import re
import time
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm import jobs
from scoreloom.llm.branches import StyleNode, select_content_nodes
from scoreloom.llm.page_structure import Page
from scoreloom.llm.site_style import (
    extract_main_text,
    build_page_outlines,
    build_style_tree,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text

SCHEMA = "page_id long, url string, html string"
BLOCK_CASES = {
    "<p>a  <b>b</b>c\n d<p>e<br>f</p>g": ["a bc d", "e f", "g"],
    "<UL><LI>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": [
        "a",
        "b",
        "c",
        "d",
        "e",
    ],
    "&lt;p&gt; &amp;amp; &#x1F600;&#233; &nosuch; 1 < 2": [
        "<p> &amp; 😀é &nosuch; 1 < 2"
    ],
    '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p> -->a': ["a"],
    "<p title='a > b' data-x=it's>a</p></div></p>b": ["a", "b"],
    "<svg><title>t</title><g>x</g></svg>a<svg/><button>b</button><iframe src=x />c": [
        "ac"
    ],
    '<div hidden><p>x</div><p style="display: none">y</p>a': ["a"],
    "\ufeff<!DOCTYPE html><p>a<script>never closed": ["a"],
    "<p>a<div class=": ["a"],
    "&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;": ["\ufffd A"],
}


def parse_block_texts(markup):
    return [text for _, text in Page(markup).blocks]


@pytest.mark.parametrize("number", range(len(BLOCK_CASES)))
def test_parses_markup_into_text_blocks(number):
    markup, blocks = list(BLOCK_CASES.items())[number]
    assert parse_block_texts(markup) == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' pax", "div", "li", "td", "svg", "script", "!--", "&#"]
        )
    )
)
def test_arbitrary_input_parses_into_normalised_non_empty_blocks(parts):
    assert all(
        text == " ".join(text.split()) != ""
        for text in parse_block_texts("".join(parts))
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a x='", "<!--", "<script>", "</b>", "<p <"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 100_000)
    assert time.process_time() - start_time < 10


def make_non_semantic_page(number):
    """Return the markup and main text of a page with no semantic tags or class names."""
    article = [
        f"Title {number}",
        *(generate_text(100 * number + i, 12) for i in range(1 + number % 3)),
    ]
    article.append("This closing line is part of every article.")
    markup = (
        "<div class=a><div>Home News Sport Weather and lots else</div>"
        f"<div>Day {number}</div></div>"
        f"<div class=b><div class=c><p>{'<p>'.join(article)}</div>"
        f"<div class=d><p>{generate_text(-1, 400)}<p>{generate_text(-2 - number % 2, 20)}</div></div>"
        "All rights reserved."
    )
    return markup, "\n".join(article)


def test_entropy_alone_removes_per_host_boilerplate(frame):
    pages = {i: make_non_semantic_page(i) for i in range(13)}
    urls = {i: f"http{'s' * (i % 2)}://me@News.example/{i}" for i in range(12)}
    urls[12] = "https://other.example/"
    rows = [(i, urls[i], markup) for i, (markup, _) in pages.items()]
    expected = {i: text for i, (_, text) in pages.items()} | {
        12: "\n".join(parse_block_texts(pages[12][0]))
    }
    extracted = extract_main_text(frame(rows, SCHEMA), furniture_weight=1.0)
    assert_rows_equal(extracted.drop("url"), expected.items())


def test_keeps_branch_with_repeated_blocks_when_presentation_varies():
    nodes = [(-1, 0, 0), (0, 1, 500), (0, 0.1, 50), (0, 0.1, 50, 1, 20, 0.9)]
    assert select_content_nodes([StyleNode(*node) for node in nodes], 0.3, 1.0)[1:] == [
        True,
        False,
        True,
    ]


def test_first_node_wins_tie_for_main_branch():
    root = StyleNode(-1, 0, 0)
    unique = StyleNode(0, 1, 100)
    repetitive = StyleNode(0, 0.25, 1600)
    assert select_content_nodes([root, unique, repetitive], 0.5, 1.0)[1:] == [
        True,
        False,
    ]
    assert select_content_nodes([root, repetitive, unique], 0.5, 1.0)[1:] == [
        True,
        True,
    ]


def reference_style_tree(rows):
    def entropy(counts):
        return -sum(n / sum(counts) * math.log(n / sum(counts)) for n in counts)

    nodes = defaultdict(list)
    for _, url, markup in rows:
        for element in Page(markup).elements:
            nodes[url.split("/")[2], element.path].append(element)
    for elements in nodes.values():
        pages = [set(element.blocks) for element in elements]
        words = [
            " ".join(text for text in page if len(text) <= 200).split()
            for page in pages
        ]
        chars = sum(len(text) for page in pages for text in page)
        block_score = word_score = chars
        for text in [text for page in pages for text in page]:
            page_entropy = entropy([1 for page in pages if text in page])
            block_score -= len(text) * (1 - math.exp(-page_entropy))
        for word in [word for page in words for word in page]:
            page_entropy = entropy([1 for page in words if word in page])
            word_score -= len(word) * math.expm1(page_entropy) / len(pages)
        style_entropy = entropy(
            Counter(tuple(element.style) for element in elements).values()
        )
        link_chars = sum(element.link_chars for element in elements)
        importances = style_entropy / math.log(len(pages) + 1), min(
            block_score, word_score
        ) / (chars or 1)
        yield len(pages), math.exp(style_entropy), *importances, chars / len(
            pages
        ), link_chars / len(pages)


def story(number, paragraphs=3):
    """Return the markup and text of a synthetic article."""
    title = f"Story {number}"
    body = [generate_text(100 * number + i, 45) for i in range(paragraphs)]
    return f"<h1>{title}</h1><p>{'<p>'.join(body)}</p>", "\n".join([title, *body])


def make_cluttered_page(number, comments_id="x", ad_class="y", offer_class="z"):
    """Build an article page with a templated inline ad, plus sibling comments and a random ad."""
    markup, text = story(number, 3 + number % 3)
    return (
        f"<div class={ad_class}>{generate_text(-number, 12)}</div><div class=w>{markup}<div class={offer_class}>"
        f"Order your {generate_text(number, 2)} today and enjoy free delivery on everything</div></div>"
        f"<div id={comments_id}><p>Reader {number} wrote: {generate_text(7000 + number, 14)}</div>"
    ), text


def run_extraction(frame, markups, **options):
    rows = [
        (i, f"https://host.example/{i}", markup) for i, markup in enumerate(markups)
    ]
    return [
        row.text
        for row in sorted(extract_main_text(frame(rows, SCHEMA), **options).collect())
    ]


def test_style_tree_importances_match_reference(frame):
    rows = [
        (i, f"https://h{i % 2}.example/", make_non_semantic_page(i)[0])
        for i in range(13)
    ]
    rows += [
        (i, "https://h2.example/", f"<a>Home</a>{make_cluttered_page(i)[0]}")
        for i in range(9)
    ]
    tree = build_style_tree(build_page_outlines(frame(rows + rows[:3], SCHEMA)))
    assert_rows_equal(tree.drop("node"), reference_style_tree(rows))


@pytest.mark.parametrize("names", [("x", "y", "z"), ("disqus_thread", "werbung", "z")])
def test_job_removes_varying_ads_and_comments_regardless_of_class_or_id(
    spark, frame, tmp_path, names
):
    markups, texts = zip(*[make_cluttered_page(number, *names) for number in range(12)])
    rows = [
        (i, f"https://host.example/{i}", markup) for i, markup in enumerate(markups)
    ]
    frame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(
        jobs.page_texts(spark, str(tmp_path))["page_id", "text"], enumerate(texts)
    )


def test_keeps_article_text_with_boilerplate_like_ids_or_repeated_labels(frame):
    def make_page(number):
        (markup, text), parts = story(number), [
            generate_text(900 + 4 * number + i, 20) for i in range(4)
        ]
        return (
            f'<article>{markup}<section id="market-share"><p>{parts[0]}</section>'
            f'<h2 id="related-work">Related work</h2><section id="social-impact">{parts[1]}'
            f'</section><section id=cookies>{parts[2]}</section><div class="share-price">{parts[3]}'
            "</div><table><tr><td>Verified<td>Yes</table><div class=share-buttons>Post</div>"
            "<div class=q>Thank you for reading</div></article>"
        ), "\n".join([text, parts[0], "Related work", *parts[1:], "Verified", "Yes"])

    markups, texts = zip(*map(make_page, range(6)))
    assert run_extraction(frame, markups) == list(texts)


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_article_duplicated_across_most_pages_of_a_host(frame, wrapper):
    articles = [story(max(number, 17)) for number in range(20)]
    markups = [
        f"<div class=a>Home News Sport</div><{wrapper}><p class=date>2024-03-{day}</p>{markup}"
        for day, (markup, _) in enumerate(articles)
    ]
    expected = [f"2024-03-{day}\n{text}" for day, (_, text) in enumerate(articles)]
    assert run_extraction(frame, markups) == expected


def test_section_shared_by_a_few_article_revisions_is_not_boilerplate(frame):
    articles = list(map(story, range(12)))
    shared_text = generate_text(0, 25)
    for number, (markup, text) in enumerate(articles[:4]):
        articles[number] = (
            f"{markup}<section id=results>{shared_text}</section>",
            f"{text}\n{shared_text}",
        )
    markups = [f"<article>{markup}</article>" for markup, _ in articles]
    assert run_extraction(frame, markups) == [text for _, text in articles]


def test_keeps_unique_text_at_node_where_other_pages_have_boilerplate(frame):
    markups = [
        f"<div class=a>{generate_text(max(number, 18), 60)}</div><div class=b>{generate_text(100 + number, 90)}"
        for number in range(20)
    ]
    expected = [generate_text(100 + number, 90) for number in range(19)]
    assert run_extraction(frame, markups) == [
        *expected,
        f"{generate_text(19, 60)}\n{generate_text(119, 90)}",
    ]


def test_handles_edge_case_pages_single_page_hosts_and_duplicate_pages(frame):
    semantic = (
        "<header>Site</header><nav>Menu</nav><div><a href=/>Home</a> <a href=/b>Blog</a></div>"
        "<div id=cookieBar>Accept</div><div class='wrap has-sidebar'><article><header><h1>Title"
        "</h1></header><p>Text</p><div class=ad-slot>Buy</div><ul><li><a href=/>Link</a></ul>"
        "<section id=comments><article>First!</article></section></article><aside>More</aside>"
        "</div><form>Search</form><footer>End</footer>"
    )
    wrapped = (
        "<form><div class=sidebar-wrap><main><p>Text</main><div>Unmarked chatter</div>"
    )
    unmarked = semantic.replace("article>", "div>").replace(
        "<header><h1>Title</h1></header>", ""
    )
    long_text = generate_text(1, 100_000)
    cases = [
        (1, "https://lone.example/", semantic, "Title\nText\nLink"),
        (2, None, semantic, "Title\nText\nLink"),
        (2, "https://wrapped.example/", wrapped, "Text"),
        (2, "https://unmarked.example/", unmarked, "Text"),
        (3, "not a url", None, ""),
        (4, "https://empty.example/", "", ""),
        (5, "https://menu.example/", "<nav>Only a menu</nav>", ""),
        (None, "https://long.example/", long_text, long_text),
        *[(6, "https://same.example/", "<p>Repeated row", "Repeated row")] * 5,
        *[
            (7, "https://copies.example/", f"<!--{i}--><p>One story", "One story")
            for i in range(9)
        ],
    ]
    extracted = extract_main_text(frame([case[:3] for case in cases], SCHEMA))
    assert_rows_equal(
        extracted, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_main_text(frame([], SCHEMA)).isEmpty()


@pytest.fixture(scope="module")
def articles(corpus_dir):
    def extract_article(page_id, url, markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = [
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page_id, url, text, len(text)

    pages = pd.read_parquet(f"{corpus_dir}/pages.parquet").itertuples(index=False)
    return [extract_article(*page) for page in pages]


def test_page_texts_job_returns_exact_article_text(spark, corpus_dir, articles):
    assert_rows_equal(jobs.page_texts(spark, corpus_dir), articles)


def test_style_tree_alone_extracts_nearly_all_articles(spark, corpus_dir, articles):
    texts = extract_main_text(
        jobs.read(spark, corpus_dir, "pages"), furniture_weight=1.0
    )
    matches = set(map(tuple, texts.collect())) & {article[:3] for article in articles}
    print(f"{len(matches)} of {len(articles)} pages")
    assert len(matches) >= 0.97 * len(articles)
