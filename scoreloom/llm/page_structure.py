"""Parse an HTML page into layout elements and the text blocks they contain."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags that always create a layout element. Other block tags need a class, id or role to do so.
_CONTAINER_TAGS = frozenset(
    "article aside details dialog div fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption center dd dl dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p "
    "pre summary tbody tfoot th thead tr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
# Tags whose content is not rendered as page text. Raw text content is not parsed as markup.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LABEL_TAGS = _HEADING_TAGS | {"caption", "td", "th"}
_LISTING_TAGS = frozenset("dd dt li pre".split())
# Tags that are never just a wrapper around the article.
_LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())

# Keywords in tags, roles, classes and ids that mark an element as boilerplate.
# Strong keywords are rarely ambiguous. The others can also describe a section's topic.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement anzeige breadcrumb breadcrumbs comment comments disqus footer "
    "kommentare nav navbar publicidad publicite sidebar werbung".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "aside banner complementary consent contentinfo cookie cookies dialog form masthead menu modal "
    "navigation newsletter notice popup promo related replies share social sponsor sponsored "
    "subscribe".split()
)
# Words that only describe position or presentation.
_PAGE_LEVEL_WORDS = frozenset("global main page site top".split())
_LAYOUT_WORDS = _PAGE_LEVEL_WORDS | frozenset(
    "area article articles bar block bottom box buttons container entry icons left links list "
    "post posts right section slot thread widget wrap wrapper".split()
)

# Unterminated markup matches to the end of the page, which keeps matching time linear.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a state or a topic, such as has-sidebar, not the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|is|no|with|category|tag)-\S*|\S*-(?:enabled|disabled|free)(?!\S))"
)
_MIN_SENTENCE_WORDS = 8
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")


@dataclass(slots=True)
class Element:
    """A layout element. Elements at the same DOM position in different pages share a ``path``."""

    path: int
    parent: int
    tag: str = "body"
    kind: str = "body"
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    # The ``kind`` of each child in order, and the text blocks outside any child element.
    style: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    block_tags: set[str] = field(default_factory=set)
    link_chars: int = 0

    @property
    def is_label(self) -> bool:
        """Whether this is a table cell or heading, whose short text recurs in unrelated articles."""
        is_section_heading = (
            len(self.style) > len(self.blocks) > 0 and self.block_tags <= _LABEL_TAGS
        )
        return self.tag in _LABEL_TAGS or is_section_heading

    @property
    def is_listing(self) -> bool:
        """Whether this is a list or code block, whose entries recur in other listings."""
        return (
            bool(self.block_tags & _LISTING_TAGS)
            and self.block_tags <= _LISTING_TAGS | _LABEL_TAGS
        )

    @property
    def may_be_wrapper(self) -> bool:
        """Whether the tag, id, classes and role could indicate something other than boilerplate."""
        words = set(self.kind.split()) - {self.tag}
        return self.tag not in _LANDMARK_TAGS and not _matches_only_keywords(
            words, _BOILERPLATE_WORDS | _LANDMARK_TAGS
        )


class Page:
    """A parsed page: ``elements`` in pre-order and ``blocks`` as (element index, text) pairs.

    Accepts any string. Unmatched end tags are ignored and missing ones are implied as in a browser.
    If ``marks`` is false, markup hints are not used to flag boilerplate or article elements.
    """

    def __init__(self, html: str, marks: bool = True):
        self.elements = [Element(path=0, parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open blocks: (tag, index of the element that receives the text, is visible).
        self._open = [("", 0, True)]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pending: list[str] = []
        self._in_link = False
        self._headlines: list[str] = []
        self._heading_blocks: set[int] = set()
        self._marks = marks
        self._read(html.removeprefix("\ufeff"))
        content_idx = self._marked_content()
        self._promote_headings()
        if marks:
            self._unmark_wrappers()
            self._spread_furniture(content_idx)

    @property
    def story(self) -> int:
        """A fingerprint shared by near-duplicate pages with the same layout, headline and sentences.

        Near-duplicates may differ in boilerplate and in short blocks, such as a date or a counter.
        """
        texts = [
            text for idx, text in self.blocks if not self.elements[idx].is_furniture
        ]
        sentences = list(filter(_is_sentence, texts))
        layout = [(element.path, element.is_furniture) for element in self.elements]
        return stable_hash(
            "\n".join([repr(layout), *self._headlines, *(sentences or texts)])
        )

    def _read(self, html: str) -> None:
        parts = iter([None, None, None, None, *_MARKUP_PATTERN.split(html)])
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if tag:
                (
                    self._end(tag.lower())
                    if closing
                    else self._start(tag.lower(), attributes)
                )
            if text and self._open[-1][2]:
                self._pending.append(_unescape_html(text) if "&" in text else text)
                if self._in_link:
                    self.elements[self._open[-1][1]].link_chars += len(
                        self._pending[-1].strip()
                    )
        self._finish_block()

    def _sentences(self) -> Iterator[tuple[int, int, str]]:
        """Yield (block index, element index, text) for each prose block."""
        for block_idx, (idx, text) in enumerate(self.blocks):
            if block_idx not in self._heading_blocks and _is_sentence(text):
                yield block_idx, idx, text

    def _promote_headings(self) -> None:
        """Promote the headings before the prose to headlines if the page has no usable ``h1``.

        A heading is usable if it is nested no deeper in boilerplate than the least nested prose.
        """
        depths = [0]
        for element in self.elements[1:]:
            depths.append(depths[element.parent] + element.is_furniture)
        candidates = (
            (depths[idx], block_idx) for block_idx, idx, _ in self._sentences()
        )
        min_depth, first_prose_idx = min(candidates, default=(0, 0))
        if any(
            element.has_headline and depth <= min_depth
            for element, depth in zip(self.elements, depths)
        ):
            return
        for block_idx, (idx, _) in enumerate(self.blocks[:first_prose_idx]):
            if block_idx in self._heading_blocks and depths[idx] <= min_depth:
                self.elements[idx].has_headline = True

    def _unmark_wrappers(self) -> None:
        """Clear ambiguous boilerplate flags on elements containing a headline and most of the prose."""
        ambiguous = {
            idx
            for idx in self._headlined()
            if self.elements[idx].is_furniture and self.elements[idx].may_be_wrapper
        }
        if not ambiguous:
            return
        prose_chars = [0] * len(self.elements)
        for _, idx, text in self._sentences():
            prose_chars[idx] += len(text)
        for idx in range(len(self.elements) - 1, 0, -1):
            if idx in ambiguous or not self.elements[idx].is_furniture:
                prose_chars[self.elements[idx].parent] += prose_chars[idx]
        for idx in ambiguous:
            self.elements[idx].is_furniture = 2 * prose_chars[idx] <= prose_chars[0]

    def _spread_furniture(self, content_idx: int) -> None:
        """Propagate the boilerplate flag to descendants and to elements outside any main content.

        Ancestors of the main content are never boilerplate, even a form or one with a sidebar class.
        """
        idx, ancestors = content_idx, set()
        while idx > 0:
            ancestors.add(idx := self.elements[idx].parent)
        for idx, element in enumerate(self.elements[1:], 1):
            inherited = (
                element.parent in ancestors
                or self.elements[element.parent].is_furniture
            )
            contains_content = idx == content_idx or idx in ancestors
            element.is_furniture = (
                element.is_furniture or inherited
            ) and not contains_content

    def _headlined(self) -> set[int]:
        """Return the indices of the elements that contain a headline at any depth."""
        with_headline = {
            idx for idx, element in enumerate(self.elements) if element.has_headline
        }
        for idx in range(len(self.elements) - 1, 0, -1):
            if idx in with_headline:
                with_headline.add(self.elements[idx].parent)
        return with_headline

    def _marked_content(self) -> int:
        """Return the index of the only ``article`` with a headline, else the only ``main``, else 0."""
        for tag, candidates in [
            ("article", self._headlined()),
            ("main", range(len(self.elements))),
        ]:
            matches = [idx for idx in candidates if self.elements[idx].tag == tag]
            if len(matches) == 1:
                return matches[0]
        return 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._open_block(tag, attributes)
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "hr":
            self._finish_block()
        elif tag in _NON_RENDERED_TAGS and not attributes.endswith("/"):
            self._push(tag, self._open[-1][1], False)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._finish_block()
        if self._open_tags.get(tag):
            while self._pop() != tag:
                pass

    def _open_block(self, tag: str, attributes: str) -> None:
        _, element_idx, is_visible = self._open[-1]
        parent = self.elements[element_idx]
        kind, is_boilerplate, is_hidden = _classify_element(
            tag, attributes, parent.in_article
        )
        parent.style.append(kind)
        if tag in _CONTAINER_TAGS or kind != tag:
            self._siblings[element_idx, kind] += 1
            path = stable_hash(
                f"{parent.path} {kind} {self._siblings[element_idx, kind]}"
            )
            in_article = parent.in_article or tag in ("article", "main")
            flags = [self._marks and flag for flag in (is_boilerplate, in_article)]
            self.elements.append(Element(path, element_idx, tag, kind, *flags))
            element_idx = len(self.elements) - 1
        if tag == "h1":
            self.elements[element_idx].has_headline = True
        self._push(tag, element_idx, is_visible and not is_hidden)

    def _push(self, tag: str, element_idx: int, is_visible: bool) -> None:
        self._open.append((tag, element_idx, is_visible))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        return tag

    def _finish_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                tag, element_idx, _ = self._open[-1]
                if tag in _HEADING_TAGS:
                    self._heading_blocks.add(len(self.blocks))
                if tag == "h1":
                    self._headlines.append(text)
                self.blocks.append((element_idx, text))
                self.elements[element_idx].blocks.append(text)
                self.elements[element_idx].block_tags.add(tag)
                self._in_link = False
            self._pending.clear()


def stable_hash(text: str) -> int:
    """Return a hash that is deterministic across processes and fits a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode()) >> 1


@lru_cache(1 << 12)
def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, bool, bool]:
    """Return (kind, is_boilerplate, is_hidden), ignoring digits in ids, classes and roles."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes_and_roles = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attrs.get('class', '')} {attrs.get('role', '')}"
    ).split()
    id_words, *class_words = (
        list(map(str.lower, _NAME_PART_PATTERN.findall(name)))
        for name in [attrs.get("id", ""), *classes_and_roles]
    )
    kind = " ".join(
        [tag, *id_words, *(word for words in class_words for word in words)]
    )
    is_boilerplate = any(
        _is_boilerplate_class(set(words), in_article) for words in [[tag], *class_words]
    ) or (tag not in _HEADING_TAGS and _is_boilerplate_id(set(id_words), in_article))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return kind, is_boilerplate, is_hidden


def _is_boilerplate_class(words: set[str], in_article: bool) -> bool:
    """Check whether a tag, class or role indicates boilerplate.

    Inside an article the match must be unambiguous, and headers are kept as they hold the headline.
    """
    if in_article:
        return bool(words & _STRONG_BOILERPLATE_WORDS) or _matches_only_keywords(
            words, _BOILERPLATE_WORDS
        )
    return bool(words & _BOILERPLATE_WORDS) or words - _PAGE_LEVEL_WORDS == {"header"}


def _is_boilerplate_id(words: set[str], in_article: bool) -> bool:
    """Check whether an id indicates boilerplate.

    Ids are often generated from section titles, so only keywords and layout words may appear.
    """
    if in_article:
        return _matches_only_keywords(words, _STRONG_BOILERPLATE_WORDS)
    return _matches_only_keywords(
        words, _BOILERPLATE_WORDS
    ) or words - _PAGE_LEVEL_WORDS == {"header"}


def _matches_only_keywords(words: set[str], keywords: frozenset[str]) -> bool:
    return bool(words & keywords) and words <= keywords | _LAYOUT_WORDS


def _is_sentence(text: str) -> bool:
    return text.count(" ") >= _MIN_SENTENCE_WORDS - 1


def _unescape_html(text: str) -> str:
    # Truncate overlong character references, which could exceed Python's int conversion limit.
    return unescape(
        _OVERLONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    )
