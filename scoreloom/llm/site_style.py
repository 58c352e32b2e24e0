"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, with a node for each DOM path. Parts repeated across
many pages are boilerplate, and parts that vary are content. Node importance is therefore based on
entropy: that of its *styles* (sequences of children), and that of the distribution of its text
blocks and words across pages. Low-importance branches are pruned from every page.

The tree is a DataFrame built by aggregation, so even a heavily skewed host is spread over all tasks.
"""

import zlib
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.branches import StyleNode, select_content_nodes
from scoreloom.llm.page_structure import Element, Page, stable_hash
from scoreloom.llm.tasks import make_text_udf
from scoreloom.operators.joins import skew_join
from scoreloom.operators.selection import latest
from scoreloom.sources.workspace import materialize, eager_shuffle_cleanup

MIN_IMPORTANCE = 0.5
# Importance multiplier for elements whose markup identifies them as boilerplate.
BOILERPLATE_WEIGHT = 0.2
# Longer blocks are prose, where words recur naturally. Shorter ones may be filled-in templates.
PHRASE_CHARS = 200

_FEATURE_TYPE = pa.struct(
    {"feature": pa.int64(), "is_word": pa.bool_(), "chars": pa.int64()}
)
_FLAG_FIELDS = ["has_headline", "is_label", "is_listing", "is_furniture", "in_article"]
_ELEMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ["path", "parent", "family", "style", "link_chars"], pa.int64()
        ),
        **dict.fromkeys(_FLAG_FIELDS, pa.bool_()),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_OUTLINE_TYPE = pa.struct({"story": pa.int64(), "elements": pa.list_(_ELEMENT_TYPE)})
_CONTENT_TYPE = pa.struct(
    {"story": pa.int64(), "places": pa.list_(pa.int32()), "blocks": pa.binary()}
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z\d+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    furniture_weight: float = BOILERPLATE_WEIGHT,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row.

    A branch is kept if its importance is at least ``min_importance`` times that of the page's most
    informative node (the first one on ties). With a ``furniture_weight`` of 1, markup hints such as
    ``article`` or ``sidebar`` tags and names are ignored, and only the style tree is used.

    Character references are decoded, whitespace within a block is collapsed, and retained blocks
    are joined with newlines. Null, empty or boilerplate-only pages produce empty text. A page whose
    URL is null or has no host is treated as its own site. Duplicates and near-duplicates on a host
    count as one page, but each still gets its own text. Other columns are ignored.
    """
    marks = furniture_weight < 1
    with eager_shuffle_cleanup(pages.sparkSession):
        outlines = build_page_outlines(pages, marks)
        tree = build_style_tree(outlines)
        keep_masks = materialize(
            _classify_nodes(outlines, tree, min_importance, furniture_weight)
        )
    # Outlines contain only hashes, since parsing twice is cheaper than materializing all the text.
    content_udf = make_text_udf(
        pages.sparkSession, partial(_parse_contents, marks=marks), _CONTENT_TYPE
    )
    parsed_df = (
        pages.select(
            "page_id", "url", _site_key(), content_udf("html").alias("content")
        )
        .select("page_id", "url", "site", "content.*")
        .withColumn("story", F.xxhash64("site", "story"))
    )
    text = F.arrow_udf(_join_retained_blocks, "string")(
        "blocks", "places", "stays"
    ).alias("text")
    return skew_join(parsed_df, keep_masks.hint("merge"), "story").select(
        "page_id", "url", text
    )


def build_page_outlines(pages: DataFrame, marks: bool = True) -> DataFrame:
    """Materialize ``site``, ``story`` and ``elements`` for one page per near-duplicate group."""
    outline_udf = make_text_udf(
        pages.sparkSession, partial(_parse_outlines, marks=marks), _OUTLINE_TYPE
    )
    outlines = pages.select(
        _site_key(), F.xxhash64("html").alias("page"), outline_udf("html").alias("of")
    )
    story_key = F.xxhash64("site", "of.story").alias("story")
    deduped_df = latest(
        outlines.select("site", story_key, "page", "of.elements"), ["story"], ["page"]
    )
    return materialize(deduped_df.drop("page"))


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance, ``pages`` and mean lengths per ``node``.

    Presentation importance is the entropy of the node's styles, with log base ``pages + 1``. For
    content importance, a feature with entropy ``H`` across pages occurs on ``exp(H)`` of them. A
    block scores the reciprocal of that count, and a word scores one minus the number of other pages
    containing it divided by ``pages``. The lower of the two character-weighted means is used.
    """
    pages, chars = F.col("pages"), F.col("chars")
    style_stats = (
        _explode_elements(outlines)
        .groupBy("node", "style")
        .agg(F.count("*").alias("pages"), F.sum("link_chars").alias("link_chars"))
        .groupBy("node")
        .agg(
            F.sum(pages).alias("pages"),
            (F.log(F.sum(pages)) - F.sum(pages * F.log(pages)) / F.sum(pages)).alias(
                "variety"
            ),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    is_word = F.col("is_word")
    # A feature is counted once per page, so its entropy is the log of its page count.
    content_stats = (
        _explode_features(outlines)
        .groupBy("node", "is_word", "feature")
        .agg(F.count("*").alias("pages"), F.sum(chars).alias("chars"))
        .groupBy("node")
        .agg(
            F.sum(F.when(~is_word, chars)).alias("chars"),
            F.sum(F.when(~is_word, chars / pages)).alias("novel"),
            F.sum(F.when(is_word, chars * (pages - 1.0)).otherwise(0.0)).alias(
                "echoes"
            ),
        )
    )
    content_importance = F.least(
        F.col("novel") / chars, 1 - F.col("echoes") / chars / pages
    )
    return style_stats.join(content_stats, "node", "left").select(
        "node",
        "pages",
        F.exp("variety").alias("styles"),
        (F.col("variety") / F.log1p(pages)).alias("presentation"),
        F.zeroifnull(content_importance).alias("content"),
        (F.zeroifnull(chars) / pages).alias("chars"),
        (F.col("link_chars") / pages).alias("link_chars"),
    )


def _classify_nodes(
    outlines: DataFrame, tree: DataFrame, min_importance: float, furniture_weight: float
) -> DataFrame:
    """Return a per-node keep mask (``stays``) for each ``story``. A group is at most one page."""

    def classify(pages: pa.Array) -> pa.Array:
        page_nodes = ([StyleNode(**node) for node in page.as_py()] for page in pages)
        keep_masks = [
            select_content_nodes(nodes, min_importance, furniture_weight)
            for nodes in page_nodes
        ]
        return pa.array(keep_masks, pa.list_(pa.bool_()))

    unique_prose = (
        _explode_features(outlines)
        .where(~F.col("is_word") & (F.col("chars") > PHRASE_CHARS))
        .groupBy("node", "feature", "chars")
        .agg(F.count("*").alias("pages"), F.min("story").alias("story"))
        .where(F.col("pages") == 1)
        .groupBy("story", "node")
        .agg(F.sum("chars").alias("own_chars"))
    )
    elements = _explode_elements(outlines).select(
        "story", "place", "node", "parent", "family", *_FLAG_FIELDS
    )
    node_stats = (
        skew_join(elements, tree, "node")
        .join(unique_prose, ["story", "node"], "left")
        .fillna(0)
    )
    node = F.struct(*node_stats.drop("story", "place", "node").columns).alias("node")
    nodes = F.sort_array(F.collect_list(F.struct("place", node))).node
    return (
        node_stats.groupBy("story")
        .agg(nodes.alias("nodes"))
        .select(
            "story", F.arrow_udf(classify, "array<boolean>")("nodes").alias("stays")
        )
    )


def _site_key() -> Column:
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    return (
        F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64("html")).alias("site")
    )


def _explode_elements(outlines: DataFrame) -> DataFrame:
    exploded_df = outlines.select(
        "site", "story", F.posexplode("elements").alias("place", "element")
    )
    node = F.xxhash64("site", "element.path").alias("node")
    return exploded_df.select("story", "place", node, "element.*")


def _explode_features(outlines: DataFrame) -> DataFrame:
    return _explode_elements(outlines).select("story", "node", F.inline("features"))


def _parse_outlines(htmls: pa.Array, marks: bool) -> pa.Array:
    pages = (Page(html, marks) for html in htmls.to_pylist())
    return pa.array(
        [(page.story, list(map(_element_to_tuple, page.elements))) for page in pages],
        _OUTLINE_TYPE,
    )


def _element_to_tuple(element: Element) -> tuple:
    blocks = dict.fromkeys(element.blocks)
    word_counts = Counter(
        " ".join(text for text in blocks if len(text) <= PHRASE_CHARS).split()
    )
    return (
        element.path,
        element.parent,
        stable_hash(element.tag if element.tag == "section" else element.kind),
        stable_hash(",".join(element.style)),
        element.link_chars,
        *(getattr(element, flag) for flag in _FLAG_FIELDS),
        [(stable_hash(text), False, len(text)) for text in blocks]
        + [
            (zlib.crc32(word.encode()), True, len(word) * n)
            for word, n in word_counts.items()
        ],
    )


def _parse_contents(htmls: pa.Array, marks: bool) -> pa.Array:
    """Return each page's text blocks, compressed for the shuffle, and their element indices."""

    def serialize_page(page: Page) -> tuple:
        lines = "\n".join(text for _, text in page.blocks).encode()
        return (
            page.story,
            [index for index, _ in page.blocks],
            zlib.compress(lines, level=1),
        )

    return pa.array(
        [serialize_page(Page(html, marks)) for html in htmls.to_pylist()], _CONTENT_TYPE
    )


def _join_retained_blocks(
    blocks: pa.Array, places: pa.Array, verdicts: pa.Array
) -> pa.Array:
    def build_text(
        compressed: bytes, places: list[int], keep_mask: list[bool]
    ) -> bytes:
        lines = zlib.decompress(compressed).split(b"\n")
        return b"\n".join(
            line for line, index in zip(lines, places) if keep_mask[index]
        )

    texts = map(
        build_text, blocks.to_pylist(), places.to_pylist(), verdicts.to_pylist()
    )
    return pa.array(texts, pa.string())
