"""Parse an HTML page into a tree of block elements and extract features for each element."""

import re
from html.parser import HTMLParser

import numpy as np

MAIN_TEXT_ATTRIBUTE = "data-main-text"

_HEADING_TAGS = "h1 h2 h3 h4 h5 h6"
# Block-level tags grouped by role.
_ROLE_TAG_GROUPS = (
    "article",
    "main",
    "nav menu aside footer dialog",
    "header",
    "form fieldset",
    _HEADING_TAGS,
    "p pre blockquote figure figcaption address",
    "ul ol dl li dt dd",
    "table caption thead tbody tfoot tr td th",
    "div section center details summary hgroup hr",
)
# Tokens in class, id and role values that suggest content, boilerplate and comments, respectively.
_HINT_WORD_GROUPS = (
    "article body content entry main post story text",
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies foot footer header masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related share side sidebar social sponsor sponsored subscribe widget",
    "comment comments discussion replies reply respond",
)
_ROLE_INDEX_BY_TAG = {
    tag: role for role, tags in enumerate(_ROLE_TAG_GROUPS) for tag in tags.split()
}
_HINT_INDEX_BY_WORD = {
    word: len(_ROLE_TAG_GROUPS) + i
    for i, words in enumerate(_HINT_WORD_GROUPS)
    for word in words.split()
}
_NUM_FLAGS = len(_ROLE_TAG_GROUPS) + len(_HINT_WORD_GROUPS)
_UNRENDERED_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ATTRIBUTE_PART = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Page(HTMLParser):
    """A parsed page: block elements in document order (root at index 0) and their text blocks.

    Unclosed and unmatched tags are tolerated. Parsing is iterative, so nesting depth is unlimited.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents = [0]
        self.flags = [0]
        self.is_marked = [False]
        self.blocks: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._open_count = dict.fromkeys(_ROLE_INDEX_BY_TAG, 0)
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False
        self._unrendered = None
        # Browsers treat marked sections as comments, but the stdlib parser may raise on them.
        self.feed(html.replace("<![", "<!_["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag, attrs):
        if self._unrendered:
            return
        if tag in _UNRENDERED_TAGS:
            self._unrendered = tag
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self._text.append(" ")
        elif tag in _ROLE_INDEX_BY_TAG:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if tag not in _VOID_TAGS:
                self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        if self._unrendered:
            self._unrendered = None if tag == self._unrendered else self._unrendered
        elif tag == "a":
            self._in_link = False
        elif self._open_count.get(tag):
            self._end_block()
            self._in_link = False
            while self._pop() != tag:
                continue

    def handle_data(self, data):
        if not self._unrendered and not self._open[-1][2]:
            self._text.append(data)
            self._linked += len(data) * self._in_link

    def _push(self, tag: str, attributes: dict) -> None:
        _, parent, is_hidden = self._open[-1]
        flags = 1 << _ROLE_INDEX_BY_TAG[tag]
        if attributes:
            attr_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            for token in map(str.lower, _ATTRIBUTE_PART.findall(attr_text)):
                flags |= (
                    1 << _HINT_INDEX_BY_WORD[token]
                    if token in _HINT_INDEX_BY_WORD
                    else 0
                )
            is_hidden |= "hidden" in attributes
            is_hidden |= bool(_INVISIBLE_STYLE.search(attributes.get("style") or ""))
        self._open.append((tag, len(self.parents), is_hidden))
        self._open_count[tag] += 1
        self.parents.append(parent)
        self.flags.append(flags)
        self.is_marked.append(
            MAIN_TEXT_ATTRIBUTE in attributes or self.is_marked[parent]
        )

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_count[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1][1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0


def extract_node_features(page: Page) -> np.ndarray:
    """Return one feature row per element: subtree densities, depth, sibling statistics and flags.

    Role and hint flags are included for the element itself, its path from the root and its subtree.
    """
    n_nodes = len(page.parents)
    parents = np.array(page.parents)
    chars = [0] * n_nodes
    link_chars = [0] * n_nodes
    punctuation = [0] * n_nodes
    subtree_sizes = [1] * n_nodes
    for node, text, block_link_chars in page.blocks:
        chars[node] += len(text)
        link_chars[node] += block_link_chars
        punctuation[node] += text.count(".") + text.count(",")
    own_chars = list(chars)
    depth = [0] * n_nodes
    path_flags = list(page.flags)
    subtree_flags = list(page.flags)
    edges = list(enumerate(page.parents))[1:]
    for node, parent in edges:
        depth[node] = depth[parent] + 1
        path_flags[node] |= path_flags[parent]
    for node, parent in reversed(edges):
        subtree_flags[parent] |= subtree_flags[node]
        for totals in (chars, link_chars, punctuation, subtree_sizes):
            totals[parent] += totals[node]

    chars = np.array(chars) + 1.0
    page_share = chars / chars[0]
    link_density = link_chars / chars
    # A hint on a page-wide wrapper is a weaker signal than one on a small element.
    hinted_share = [2.0] * n_nodes
    for node, parent in edges:
        is_hinted = page.flags[node] >> len(_ROLE_TAG_GROUPS) + 1
        hinted_share[node] = page_share[node] if is_hinted else hinted_share[parent]
    n_siblings = np.maximum(np.bincount(parents[1:], minlength=n_nodes)[parents], 1)
    numeric_features = [
        chars,
        own_chars,
        chars / subtree_sizes,
        link_density,
        punctuation / chars,
        page_share,
        depth,
        hinted_share,
        n_siblings,
        chars / chars[parents],
        chars[parents] / n_siblings,
        link_density[parents],
        page_share[parents],
        np.full(n_nodes, subtree_flags[0] & 1),
        np.full(n_nodes, subtree_flags[0] & 2),
    ]
    bits = (
        np.array([page.flags, path_flags, subtree_flags]).T[:, :, None]
        >> np.arange(_NUM_FLAGS)
        & 1
    )
    return np.hstack([np.array(numeric_features).T, bits.reshape(n_nodes, -1)]).astype(
        np.float32
    )


def extract_node_labels(page: Page) -> list[bool]:
    """Label elements marked as main text, along with their ancestors and descendants, as true."""
    labels = list(page.is_marked)
    for node in range(len(labels) - 1, 0, -1):
        labels[page.parents[node]] |= labels[node]
    return labels
