"""Boilerplate removal for a single page, using node statistics from its site style tree.

A node's *information* is its text length times that text's importance. The node with the most is
the *main content node*, and the smallest subtree containing both it and the headline is the *main
branch*. A subtree is pruned if its importance is low relative to the main content node. Outside the
main branch, importance is also scaled down by the subtree's relative information. This removes
adverts and comments that differ on every page, and also works for sites with only one page.
"""

import math
from dataclasses import dataclass

# The more styles a node has, the less its descendants contribute to its importance.
_ATTENUATION = 0.9
# A node varies if its distinct text across the site is at least this multiple of one page's text.
_MIN_VARIANTS = 1.25
# A node with more text than this is not just a headline and its subtitle.
_HEADLINE_CHARS = 300


@dataclass(slots=True)
class StyleNode:
    """An element of a page. All lengths are site-wide means, except ``own_chars``.

    ``own_chars`` counts the characters of prose unique to this page at this node. Siblings in the
    same ``family`` share a structure, like the sections of an article.
    """

    parent: int
    content: float
    chars: float
    pages: int = 1
    styles: float = 1.0
    presentation: float = 0.0
    link_chars: float = 0.0
    own_chars: int = 0
    family: int | None = None
    has_headline: bool = False
    is_label: bool = False
    is_listing: bool = False
    is_furniture: bool = False
    in_article: bool = False

    @property
    def varies(self) -> bool:
        """Whether the node's text differs across pages. Always false for a single page."""
        return self.content * self.pages >= _MIN_VARIANTS

    @property
    def recurs_by_nature(self) -> bool:
        """Whether the node is a label, or a listing that is neither static nor a menu."""
        return (
            self.is_label
            or self.is_listing
            and self.varies
            and 2 * self.link_chars < self.chars
        )

    def weight(self, furniture_weight: float) -> float:
        """Return a weight that penalises page furniture and, outside articles, link density."""
        penalty = float(self.is_furniture)
        if self.chars and not (self.is_furniture or self.in_article):
            penalty = min(self.link_chars / self.chars, 1.0)
        return 1 - (1 - furniture_weight) * penalty


def select_content_nodes(
    nodes: list[StyleNode], min_importance: float, furniture_weight: float
) -> list[bool]:
    """Return whether to keep each node's direct text. ``nodes`` is one page, parents first.

    Ties for the main content node go to the first node.
    """
    weights = [node.weight(furniture_weight) for node in nodes]
    # Text unique to this page is informative, even at a node where other pages repeat each other.
    scores = [
        max(node.content, min(node.own_chars / (node.chars or 1), 1.0))
        for node in nodes
    ]
    main_node = _find_main_content_node(nodes, scores, weights)
    # Normalise by the main content node, which is itself repeated if all pages carry one article.
    scores = [min(score / (scores[main_node] or 1), 1.0) for score in scores]
    weights = _restore_headline_weights(nodes, scores, weights, min_importance)
    importances = [score * weight for score, weight in zip(scores, weights)]
    information = [
        node.chars * importance for node, importance in zip(nodes, importances)
    ]
    subtree_info = _subtree_sums(nodes, information)
    subtree_chars = _subtree_sums(nodes, [node.chars for node in nodes])

    is_headline = [
        node.has_headline and x >= min_importance for node, x in zip(nodes, importances)
    ]
    main_root = _find_main_branch(nodes, main_node, is_headline)
    on_main_path = _subtree_sums(
        nodes, [x or i == main_node for i, x in enumerate(is_headline)]
    )
    in_main = _descendant_mask(nodes, main_root)
    in_body = _descendant_mask(nodes, main_root or main_node)
    # Same-family siblings of a node that contains the article are the page's layout columns.
    columns = {
        (node.parent, node.family)
        for node, on_path in zip(nodes, on_main_path)
        if on_path
    }

    def is_important(i: int, text_importance: float, info: float) -> bool:
        node = nodes[i]
        decay = _ATTENUATION**node.styles
        importance = max(
            text_importance,
            (1 - decay) * node.presentation * weights[i] + decay * text_importance,
        )
        if not (in_main[i] or node.in_article):
            importance *= min(math.sqrt(info / (subtree_info[main_root] or 1)), 1.0)
        return importance >= min_importance

    # Within the article, nodes that naturally recur or appear on only a few pages are not
    # boilerplate. They inherit the keep/drop decision of the enclosing subtree.
    inherits = [
        (node.recurs_by_nature or 2 * node.pages < nodes[main_node].pages)
        and (
            node.in_article
            or is_body
            and main_node > 0
            and (node.parent, node.family) not in columns
        )
        and weight >= min_importance
        for node, is_body, weight in zip(nodes, in_body, weights)
    ]
    scored_chars = _subtree_sums(
        nodes, [node.chars * (not skip) for node, skip in zip(nodes, inherits)]
    )
    keep_subtree: list[bool] = []
    for i, node in enumerate(nodes):
        info = subtree_info[i]
        passes = not scored_chars[i] or is_important(i, info / subtree_chars[i], info)
        keep_subtree.append(
            bool(on_main_path[i]) or keep_subtree[node.parent] and passes
        )
    return [
        keep and (inherits[i] or is_important(i, importances[i], information[i]))
        for i, keep in enumerate(keep_subtree)
    ]


def _find_main_content_node(
    nodes: list[StyleNode], content_scores: list[float], weights: list[float]
) -> int:
    """Return the index of the node with the most information.

    The content score is squared for nodes without the headline, so length cannot make up for it.
    """
    information = [
        node.chars * weight * (score if node.has_headline else score**2)
        for node, score, weight in zip(nodes, content_scores, weights)
    ]
    return information.index(max(information))


def _restore_headline_weights(
    nodes: list[StyleNode],
    content_scores: list[float],
    weights: list[float],
    min_importance: float,
) -> list[float]:
    """If no headline reaches ``min_importance``, give full weight to short headlines that vary."""
    importances = (score * weight for score, weight in zip(content_scores, weights))
    if any(
        node.has_headline and x >= min_importance for node, x in zip(nodes, importances)
    ):
        return weights
    return [
        (
            1.0
            if node.has_headline and node.varies and node.chars <= _HEADLINE_CHARS
            else weight
        )
        for node, weight in zip(nodes, weights)
    ]


def _find_main_branch(
    nodes: list[StyleNode], main_node: int, is_headline: list[bool]
) -> int:
    """Return the index of the main branch's root, or of the page root if there is no headline.

    The branch is widened to its parent if it has siblings in the same family.
    """
    if not any(is_headline):
        return 0
    anchor_counts = _subtree_sums(
        nodes, [x or i == main_node for i, x in enumerate(is_headline)]
    )
    root = max(i for i, count in enumerate(anchor_counts) if count == anchor_counts[0])
    family_keys = [(node.parent, node.family) for node in nodes]
    return nodes[root].parent if family_keys.count(family_keys[root]) > 1 else root


def _subtree_sums(nodes: list[StyleNode], values: list) -> list:
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _descendant_mask(nodes: list[StyleNode], root: int) -> list[bool]:
    mask = [root == 0]
    for i, node in enumerate(nodes[1:], 1):
        mask.append(i == root or mask[node.parent])
    return mask
