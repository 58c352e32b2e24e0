"""Test main text extraction on common web page layouts, each on its own synthetic host.

In the markup, double square brackets enclose the expected article blocks.
"""

import random
import re

import pytest

from scoreloom.llm.site_style import extract_main_text
from tests.llm.corpora import generate_text

MENU = "<div class=t><a href=/>Home</a> <a href=/n>News</a> <a href=/s>Sport</a></div>"
FOOTER = "<div class=e>Copyright 2024 Example Ltd. All rights reserved.</div>"
SITE_HEADER = "<header><h1>Example</h1></header>"
INGREDIENTS = [
    "200 g flour",
    "2 eggs",
    "1 pinch of salt",
    "100 g sugar",
    "50 g butter",
    "3 apples",
]

# These layouts are extracted correctly even when the host has only one page.
SINGLE_PAGE_LAYOUTS = {
    "page in a form": "<form id=whole>{menu}<div id=content>{h1}{body}</div>{end}</form>",
    "article in a form": "<form>{menu}<article>{h2}{body}</article>{end}</form>",
    "wrapper named after its sidebar": (
        "{menu}<div class=content-sidebar-wrap><div>{h1}{body}</div>"
        "<div class=sidebar>{remark}</div></div>{end}"
    ),
    "wrapper that places its sidebar": (
        "{menu}<div class='layout sidebar-right'><div>{h2}{body}</div>"
        "<div class=sidebar>{remark}</div></div>{end}"
    ),
    "topic as a class": "{menu}<div class='post social-science'>{h1}{body}</div>{end}",
    "state as a class": "<article>{h1}<div class='entry ads-enabled'>{body}</div></article>{end}",
    "site name as h1": "{site}<div class=post>{h2}{body}</div><div class=x>{remark}</div>{end}",
    "teaser as article": "<article>{h2}{body}</article><div><aside><article>{remark}</div>",
    "list of usual entries": "{menu}<article>{h1}<ul>{entries}</ul>{body}</article>{end}",
    "list under a usual heading": (
        "{menu}<div class=r>{h1}<div class=i><h2>[[Ingredients]]</h2><ul>{entries}</ul></div>"
        "<div class=m>{body}</div></div>{end}"
    ),
    "table beside the text": (
        "{menu}<div class=r>{h1}<div class=m>{body}</div>"
        "<table><tr><td>[[Weight]]<td>[[{number} kg]]</table></div>{end}"
    ),
    "code": "<article>{h1}{body}<div><pre>[[import os; print(os.name, {number})]]</pre></div>",
    "comments longer than the article": "<div class=p>{h1}{body}</div><div id=comments>{thread}",
    "comments and no article": "{site}<div class=comments><h2>Comments</h2>{thread}</div>",
}
# These layouts need other pages from the same host to separate content from boilerplate.
MULTI_PAGE_LAYOUTS = {
    "headline before main": "{menu}<div class=hero>{h1}</div><main>{body}</main>{end}",
    "headline in a header": "{menu}<div><header>{h1}</header><div>{body}</div></div>{end}",
    "fixed list in the article": "<article>{h1}{body}<ul><li>Print<li>Mail this</ul></article>",
    "table as layout": "<table><tr><td>{menu}<td>{h1}{body}<td>Our sponsors thank you</table>{end}",
}
LAYOUTS = SINGLE_PAGE_LAYOUTS | MULTI_PAGE_LAYOUTS
HOSTS = [(name, 1) for name in SINGLE_PAGE_LAYOUTS] + [
    (name, n) for name in LAYOUTS for n in (3, 12)
]


def make_annotated_page(layout, page_index):
    title = generate_text(5000 + page_index, 5)
    entries = random.Random(page_index).sample(INGREDIENTS, 3)
    return LAYOUTS[layout].format(
        number=page_index,
        menu=MENU,
        end=FOOTER,
        site=SITE_HEADER,
        h1=f"<h1>[[{title}]]</h1>",
        h2=f"<h2>[[{title}]]</h2>",
        body="".join(
            f"<p>[[{generate_text(100 * page_index + i, 45)}]]</p>" for i in range(3)
        ),
        entries="".join(f"<li>[[{entry}]]" for entry in entries),
        remark=generate_text(7000 + page_index, 14),
        thread="".join(
            f"<div>{generate_text(9000 + 10 * page_index + i, 60)}</div>"
            for i in range(6)
        ),
    )


@pytest.fixture(scope="module")
def extracted(frame):
    rows = [
        (
            100 * host_index + i,
            f"https://{host_index}.example/",
            re.sub(r"\[\[|]]", "", make_annotated_page(layout, i)),
        )
        for host_index, (layout, pages) in enumerate(HOSTS)
        for i in range(pages)
    ]
    texts_df = extract_main_text(frame(rows, "page_id long, url string, html string"))
    return dict(texts_df["page_id", "text"].collect())


@pytest.mark.parametrize("layout, pages", HOSTS)
def test_extracts_exactly_the_article_text(extracted, layout, pages):
    host_index = HOSTS.index((layout, pages))
    for page_index in range(pages):
        expected_blocks = re.findall(
            r"\[\[(.*?)]]", make_annotated_page(layout, page_index)
        )
        assert extracted[100 * host_index + page_index].splitlines() == expected_blocks
