"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

An article's paragraphs share a tag path from the root, and that path contains long, heavily punctuated
text. Menus and notices are on paths with little text or punctuation. Each page is scored independently:
text length and punctuation are summed per path and combined into one score. Scores are then smoothed
over the path tree, so that an article's headings and lists benefit from its paragraphs. Blocks on
paths that score above a threshold are kept as content.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import listed
from tillhouse.llm.batches import sanitize_text, with_arrow_columns

# HTML element categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LAYOUT_TAGS = frozenset("article body center div html main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# The subset that marks boilerplate even if the element wraps a title, unlike "sidebar-left" or "widget-container".
STRONG_BOILERPLATE_WORDS = frozenset(
    "consent cookie cookies dialog footer gdpr masthead modal newsletter popup sponsored".split()
)
# Keywords that mark a class as a modifier rather than the element's role, as in "has-sidebar".
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Smoothing decay factors for a score propagating up out of a layout element, and down into any element.
OUTWARD, INWARD = 0.25, 0.95
# Score multipliers for paths inside a declared content element (<article> or <main>) and paths ending in the title.
DECLARED_WEIGHT, TITLE_WEIGHT = 20.0, 4.0

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")


def extract_main_text(
    df: DataFrame, html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add `text` (the content blocks of each full page, joined by newlines) and its length, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and `<br>` ends a block. A
    path is content if its smoothed score is at least `threshold` times the page's highest, so all ties are
    kept. Null and empty pages, and pages without content, produce an empty string. Tags may be unclosed or
    nested to any depth. All rows are preserved, including duplicates. Existing columns with these names
    are replaced. No shuffle is required.
    """

    def extract_batch(pages: pa.Array) -> list:
        texts = [_extract_page_text(html, threshold) for html in listed(pages)]
        return [texts, list(map(len, texts))]

    return with_arrow_columns(
        df, extract_batch, "text string, n_chars bigint", sanitize_text(html_col)
    )


@dataclass(slots=True, eq=False)
class _Path:
    """A path of block elements from the root, with totals for the text blocks at the end of it."""

    parent: "_Path | None" = None
    tag: str = "html"
    declared: frozenset[str] = frozenset()
    blocks: int = 0
    chars: int = 0
    linked_chars: int = 0
    marks: int = 0
    score: float = 0.0

    def unlinked_share(self) -> float:
        return max(0.0, 1 - self.linked_chars / self.chars)

    def fused(self) -> float:
        """Score the path by the geometric mean of text length and punctuation count, both in total and per block."""
        punct_count = self.marks + 1
        mean = (
            self.chars
            * (self.chars / self.blocks)
            * punct_count
            * (punct_count / self.blocks)
        ) ** 0.25
        return mean * self.unlinked_share() * DECLARED_WEIGHT ** len(self.declared)


@dataclass(slots=True)
class _Element:
    tag: str
    path: _Path
    furniture: bool = False
    link: bool = False
    position: int = -1
    doubtful: bool = False


@dataclass
class _Page:
    """Parses a page, tracking its open elements and collecting text blocks by path.

    Elements are identified by source position. `wrappers` collects those that contain a title and may be
    misclassified as boilerplate. Elements in `trusted` are exempt from the boilerplate check.
    """

    trusted: frozenset[int] = frozenset()
    wrappers: set[int] = field(default_factory=set)
    last_title: int = -1
    open: list[_Element] = field(default_factory=lambda: [_Element("", _Path())])
    open_tags: Counter = field(default_factory=Counter)
    paths: dict[tuple, _Path] = field(default_factory=dict)
    blocks: list[tuple[_Path, str]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)

    def read(self, html: str) -> "_Page":
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self.add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self.end(tag.lower())
            elif tag:
                self.start(tag.lower(), attributes, position)
        self.add_text(html[position:])
        self.end_block()
        return self

    def best_body_score(self) -> float:
        return max(
            (
                path.fused()
                for path in self.paths.values()
                if path.blocks and path.tag != "h1"
            ),
            default=0.0,
        )

    def add_text(self, text: str) -> None:
        element = self.open[-1]
        if not element.furniture:
            self.parts.append(unescape(text))
            if element.link:
                element.path.linked_chars += len(self.parts[-1].strip()) + 1

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            path = self.open[-1].path
            path.blocks += 1
            path.chars += len(text)
            path.marks += len(_PUNCTUATION.findall(text))
            self.blocks.append((path, text))
        self.parts.clear()

    def start(self, tag: str, attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.open[-1].path.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        elif tag == "br":
            self.end_block()
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self.open[-1]
        keywords, is_hidden, has_href = _parse_attributes(attributes)
        is_flagged = position not in self.trusted and _is_boilerplate(
            tag, keywords, parent.path
        )
        is_ambiguous = (
            is_flagged
            and (tag in LAYOUT_TAGS or tag == "form")
            and STRONG_BOILERPLATE_WORDS.isdisjoint(keywords)
        )
        # Some pages wrap everything in a form or a misleading class, so <main> counts as content regardless.
        is_boilerplate = is_hidden or (
            tag != "main" and (parent.furniture or is_flagged)
        )
        path = (
            self._path_below(parent.path, tag, keywords)
            if tag in BLOCK_TAGS
            else parent.path
        )
        self.open.append(
            _Element(
                tag,
                path,
                is_boilerplate,
                parent.link or has_href,
                position,
                is_ambiguous,
            )
        )
        self.open_tags[tag] += 1
        if tag == "h1":
            ancestors = takewhile(
                lambda element: element.position > self.last_title, reversed(self.open)
            )
            self.wrappers.update(
                element.position for element in ancestors if element.doubtful
            )
            self.last_title = position

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_count = self.open_tags[tag] - 1
        while 0 <= target_count < self.open_tags[tag]:
            if self.open[-1].tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in BOILERPLATE_TAGS:
                    return
                self.end_block()
            self.open_tags[self.open.pop().tag] -= 1

    def _path_below(self, parent: _Path, tag: str, keywords: frozenset[str]) -> _Path:
        path_key = (parent, tag, keywords if tag in LAYOUT_TAGS else None)
        if path_key not in self.paths:
            self.paths[path_key] = _Path(
                parent, tag, parent.declared | ({tag} & {"article", "main"})
            )
        return self.paths[path_key]


def _extract_page_text(html: str, threshold: float) -> str:
    page = _Page().read(html)
    # If an excluded form or class contains the only title and the highest-scoring text, it is a content wrapper.
    if page.wrappers and not any(path.tag == "h1" for path, _ in page.blocks):
        page = max(
            page, _Page(frozenset(page.wrappers)).read(html), key=_Page.best_body_score
        )
    content_paths = _select_content_paths(
        [page.open[0].path, *page.paths.values()], threshold
    )
    return "\n".join(text for path, text in page.blocks if path in content_paths)


def _select_content_paths(paths: list[_Path], threshold: float) -> set[_Path]:
    """Compute, smooth and threshold path scores. `paths` must list the root first and parents before children."""
    text_paths = [path for path in paths if path.blocks]
    for path in text_paths:
        path.score = path.fused()
    min_score = threshold * max(path.score for path in paths)
    parents = {path.parent for path in paths}
    for path in reversed(paths[1:]):
        is_container = (
            path in parents
            and path.tag in LAYOUT_TAGS
            and "article" not in path.parent.declared
        )
        decay = (
            OUTWARD if is_container or path.declared != path.parent.declared else 1.0
        )
        path.parent.score = max(path.parent.score, path.score * decay)
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * INWARD)
    return {
        path
        for path in text_paths
        if 0
        < min_score
        <= path.score
        * (TITLE_WEIGHT if path.tag == "h1" else min(1.0, 2 * path.unlinked_share()))
    }


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool, bool]:
    """Return an element's class, id and role keywords, whether it is hidden, and whether it has an `href`."""
    if not attributes:
        return frozenset(), False, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    label_words = [
        [word.lower() for word in _NAME_WORD.findall(label)] for label in labels
    ]
    keywords = frozenset(
        word
        for words in label_words
        if MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return keywords, bool(is_hidden), "href" in attrs


def _is_boilerplate(tag: str, keywords: frozenset[str], parent: _Path) -> bool:
    if tag in BOILERPLATE_TAGS or (
        (tag == "header" or "header" in keywords) and not parent.declared
    ):
        return True
    # Page-level classes describe layout, heading ids repeat the heading text, and code classes are for highlighting.
    ignore_keywords = tag in ("html", "body", "h1", "h2", "h3") or parent.tag == "pre"
    return not ignore_keywords and not BOILERPLATE_WORDS.isdisjoint(keywords)
