"""Parse HTML into a tree of block elements with text blocks as leaves, and compute per-node features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Block-level elements, void elements, and elements whose content is not readable text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

# Elements with optional end tags that each start tag implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright foot footer login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

FEATURES = (
    "bias",
    "in furniture",
    "in marked article",
    "outside marked article",
    "in densest container",
    "around densest container",
    "before headline",
    "link share",
    "prose tag",
    "log length",
    "ends a sentence",
)


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``tag`` is empty. The last four fields are aggregated over its subtree."""

    tag: str
    parent: int
    depth: int
    text: str = ""
    furniture: bool = False
    marked: int = 0
    chars: int = 0
    link_chars: int = 0
    holds_title: bool = False
    size: int = 1


class _DomBuilder(HTMLParser):
    """Collects nodes in document order, tolerating missing and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("html", 0, 0)]
        # Stack of open elements as (tag, block node index, is_skipped, is_link).
        self._open = [("", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS:
            while (
                block := self.nodes[self._open[-1][1]].tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
            self.end_block()
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in _VOID_TAGS:
            return
        _, block, is_skipped, is_link = self._open[-1]
        # Ignore attributes on <html> and <body>: they describe page state, not an element's role.
        attributes = {
            name: value or "" for name, value in attrs if tag not in ("html", "body")
        }
        names = _STATE_CLASS_PATTERN.sub(
            "",
            " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            ),
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
            words
        )
        is_skipped = (
            is_skipped
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            is_page_header = (tag == "header" or "header" in words) and not self._is_in(
                "article", "main"
            )
            is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
            markup_priority = (
                2
                if is_article
                else int(tag == "main" or attributes.get("role") == "main")
            )
            is_boilerplate = is_boilerplate or (
                is_page_header and words.isdisjoint(("article", "entry", "post"))
            )
            self.nodes.append(
                Node(
                    tag,
                    block,
                    self.nodes[block].depth + 1,
                    furniture=is_boilerplate,
                    marked=markup_priority,
                )
            )
            block = len(self.nodes) - 1
        self._open.append(
            (
                tag,
                block,
                is_skipped,
                is_link
                or "href" in attributes
                or (is_boilerplate and tag not in _BLOCK_TAGS),
            )
        )
        self._open_tags[tag] += 1

    def _is_in(self, *tags: str) -> bool:
        return any(self._open_tags[tag] for tag in tags)

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        _, _, is_skipped, is_link = self._open[-1]
        if not is_skipped:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * is_link

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    "",
                    block,
                    self.nodes[block].depth + 1,
                    text,
                    chars=len(text),
                    link_chars=link_chars,
                )
            )
        self._parts, self._link_chars = [], 0


class Page:
    """A parsed page with nodes in preorder, so each subtree is the ``size`` consecutive nodes starting at its root."""

    def __init__(self, html: str):
        builder = _DomBuilder()
        # Browsers treat marked sections (<![...]>) as comments, but HTMLParser may reject them.
        builder.feed(html.removeprefix("\ufeff").replace("<![", "<!_["))
        builder.close()
        builder.end_block()
        self.nodes = nodes = builder.nodes
        for node in reversed(nodes[1:]):
            parent = nodes[node.parent]
            node.holds_title |= node.tag == "main" or (
                node.tag == "h1" and node.chars > 0
            )
            parent.holds_title |= node.holds_title
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.size += node.size
        self.parents = np.array([node.parent for node in nodes])
        self.depths = np.array([node.depth for node in nodes])
        self.is_text = np.array([not node.tag for node in nodes])
        self._index = np.arange(len(nodes))
        self._ends = self._index + [node.size for node in nodes]
        self._chars = np.array([node.chars for node in nodes])
        self._prose = self._chars - [node.link_chars for node in nodes]

    def within(self, node_index: int) -> np.ndarray:
        return (self._index >= node_index) & (self._index < self._ends[node_index])

    def around(self, node_index: int) -> np.ndarray:
        return (self._index < node_index) & (self._ends > node_index)

    def count_below(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` in each subtree."""
        prefix_sums = np.append(0, np.cumsum(mask))
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def text(self, mask: np.ndarray) -> str:
        return "\n\n".join(
            self.nodes[index].text for index in np.flatnonzero(mask & self.is_text)
        )

    def furniture(self) -> np.ndarray:
        """Return a boilerplate mask, ignoring flags on wrappers of the title, other text and most non-link text."""
        boilerplate_mask = np.zeros(len(self.nodes), bool)
        block_counts = self.count_below(self.is_text & (self._prose > 0))
        for index, node in enumerate(self.nodes):
            if node.furniture and not boilerplate_mask[index]:
                wraps_content = (
                    node.holds_title
                    and block_counts[index] > 2
                    and 2 * self._prose[index] > self._prose[0]
                )
                boilerplate_mask[index : index + node.size] = not wraps_content
        return boilerplate_mask

    def marked_article(self, boilerplate_mask: np.ndarray) -> int | None:
        """Return the index of the article element with the most non-link text, falling back to main elements.

        Elements that contain a title are weighted 4x.
        """
        candidates = [
            (node.marked, self._prose[index] * (4 if node.holds_title else 1), -index)
            for index, node in enumerate(self.nodes)
            if node.marked and not boilerplate_mask[index]
        ]
        return -max(candidates)[2] if candidates else None

    def _densest_container(self, ignored_mask: np.ndarray, headline_index: int) -> int:
        """Find the element with the most non-link text, counting its own blocks in full and halving per level below."""
        weighted_chars = (self._prose * (self.is_text & ~ignored_mask)).tolist()
        for index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[index]
            weighted_chars[node.parent] += (
                weighted_chars[index] if node.size <= 2 else weighted_chars[index] / 2
            )
        scores = (
            np.array(weighted_chars)
            * (self._ends - self._index > 2)
            * np.where(self.around(headline_index), 2.5, 1)
        )
        return len(scores) - 1 - int(scores[::-1].argmax()) if scores.any() else 0

    def features(self, use_markup: bool = True) -> np.ndarray:
        """Return one row of ``FEATURES`` per node. ``use_markup=False`` ignores boilerplate and article markup."""
        empty_mask = np.zeros(len(self.nodes), bool)
        boilerplate_mask = self.furniture() if use_markup else empty_mask
        article_index = self.marked_article(boilerplate_mask) if use_markup else None
        outside_article = (
            empty_mask if article_index is None else ~self.within(article_index)
        )
        ignored_mask = boilerplate_mask | outside_article
        title_indices = [
            i
            for i, node in enumerate(self.nodes)
            if node.tag == "h1" and self._prose[i] and not ignored_mask[i]
        ]
        headline_index = title_indices[0] if title_indices else 0
        container_index = self._densest_container(ignored_mask, headline_index)
        columns = (
            ~empty_mask,
            boilerplate_mask,
            empty_mask if article_index is None else ~ignored_mask,
            outside_article,
            self.within(container_index) & ~boilerplate_mask,
            self.around(container_index),
            self._ends <= headline_index,
            1 - self._prose / np.maximum(self._chars, 1) - (self._chars == 0),
            [node.tag in _PROSE_TAGS for node in self.nodes],
            np.log10(np.maximum(self._chars, 1) / 40) * self.is_text,
            [node.text.endswith((".", "!", "?", "。")) for node in self.nodes],
        )
        return np.array(columns, np.float32).T
