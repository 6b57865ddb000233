"""Parse a web page into a sequence of text blocks, each with its DOM path."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role. Tags in none of these sets are inline and do not split a block.
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl figure main ol section table tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that commonly indicate boilerplate rather than article content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe topbar""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")


class DomPath(NamedTuple):
    """A path of tags and classes from the root, shared by all elements with that path.

    ``parent`` and ``declared`` (the enclosing article, or else main, element) are indices into ``Page.places``.
    ``furniture_depth`` counts the likely boilerplate elements on the path and resets at a main element.
    """

    tag: str
    parent: int
    furniture_depth: int
    declared: int | None


class Block(NamedTuple):
    """A block's unescaped, whitespace-normalised text, its link character count, and its DOM path index."""

    text: str
    link_chars: int
    place: int


class Page:
    """A parsed page: its ordered ``blocks``, its DOM paths (``places``, parents first) and ``n_elements`` per path.

    Scripts, styles and comments are skipped. Unclosed and unmatched tags are tolerated, and parsing time
    is linear in the page length regardless of nesting depth.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.places = [DomPath("", 0, 0, None)]
        self.n_elements = Counter([0])
        self._numbers = {}
        self._stack = [0]
        self._n_open = Counter()
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for slash, tag, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), raw_attrs.lower())
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self.places[self._stack[-1]].tag in _BLOCK_TAGS or len(self._stack) == 1:
            self._texts.append(unescape(text))
            self._link_chars += len(self._texts[-1]) * self._in_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(Block(text, self._link_chars, self._stack[-1]))
        self._texts, self._link_chars = [], 0

    def _open(self, tag: str, raw_attrs: str) -> None:
        """Handle a start tag.

        An inline element is pushed onto the stack only if it is boilerplate or is nested in a pushed
        element with the same tag. Its text is then dropped.
        """
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            self._texts.append(" " * (tag in ("br", "hr")))
            return
        attrs = {
            name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        self._in_link |= tag == "a" and "href" in attrs
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self.places[self._stack[-1]].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
            self._push(tag, attrs)
        elif tag != "html" and (
            tag in _WIDGET_TAGS or self._n_open[tag] or _find_boilerplate_names(attrs)
        ):
            self._push(tag, attrs)

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self.places[self._stack[-1]]
        in_article = (
            parent.declared is not None
            and self.places[parent.declared].tag == "article"
        )
        boilerplate_markers = _find_boilerplate_names(attrs) if tag != "body" else set()
        if (
            tag in _BOILERPLATE_TAGS
            or tag in _WIDGET_TAGS
            or (tag == "article" and in_article)
        ):
            boilerplate_markers.add(tag)
        if in_article:
            boilerplate_markers.discard("header")
        is_main = tag == "main" or attrs.get("role") == "main"
        boilerplate_depth = (
            0 if is_main else parent.furniture_depth + bool(boilerplate_markers)
        )
        path_key = (
            self._stack[-1],
            tag,
            attrs.get("class"),
            boilerplate_depth,
            is_main,
        )
        path_index = self._numbers.setdefault(path_key, len(self.places))
        if path_index == len(self.places):
            content_root = (
                path_index
                if (is_main or tag == "article") and not in_article
                else parent.declared
            )
            self.places.append(
                DomPath(tag, self._stack[-1], boilerplate_depth, content_root)
            )
        self._stack.append(path_index)
        self.n_elements[path_index] += 1
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self._end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            current_tag = self.places[self._stack[-1]].tag
            if current_tag in _BLOCK_TAGS and self._texts:
                self._end_block()
            self._stack.pop()
            self._n_open[current_tag] -= 1


def _find_boilerplate_names(attrs: dict[str, str]) -> set[str]:
    """Return the boilerplate markers found in an element's attributes."""
    names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    markers = (
        set(re.findall("[a-z]+", _STATE_CLASS.sub("", names))) & _BOILERPLATE_NAMES
        if names
        else set()
    )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        markers.add("hidden")
    return markers
