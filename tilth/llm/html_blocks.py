"""Parse a web page into text blocks, each with its tag path from the root.

Tags are tokenised with custom regular expressions because Python's HTML parser raises on some malformed markup and
takes quadratic time on unclosed comments and tags.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by role. All other elements are treated as inline and do not appear in paths.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th"
    " thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "article center div fieldset header main section".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, the article itself, or the page's main region.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright dialog discussion foot footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())
# Names with these prefixes describe an element's contents or neighbours rather than the element itself.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# These elements contain raw text: only their own end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Truncated to eight digits, they are still out of range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Path:
    """A tag path, shared by elements that have the same tag and class at every level up to the root.

    ``box`` is the nearest ancestor-or-self that is a layout container rather than text structure.
    ``furniture`` is the nearest ancestor-or-self marked as boilerplate.
    ``article`` is the nearest ancestor-or-self ``<article>``, or else the outermost path with an article-like name.
    ``header`` is the nearest ancestor-or-self ``<header>`` within that article.
    """

    parent: "Path | None" = None
    tag: str = ""
    box: "Path | None" = None
    is_named: bool = False
    furniture: "Path | None" = None
    in_main: bool = False
    article: "Path | None" = None
    header: "Path | None" = None
    children: dict[tuple, "Path"] = field(default_factory=dict)

    @property
    def in_article(self) -> bool:
        return self.article is not None


class Block(NamedTuple):
    path: Path
    text: str
    link_chars: int


def parse_blocks(html: str) -> list[Block]:
    """Return the visible, non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    html, reader, pos = _LONG_CHAR_REFERENCE.sub(r"&#\1", html), _BlockReader(), 0
    while markup := _MARKUP.search(html, pos):
        reader.text(unescape(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            reader.end_tag(tag)
        elif tag:
            attribute_matches = _ATTRIBUTE.findall(markup["attributes"])
            reader.start_tag(
                tag,
                {name.lower(): "".join(value) for name, *value in attribute_matches},
            )
            if markup["attributes"].endswith("/") and tag != "a":
                reader.end_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    reader.text(unescape(html[pos:]))
    reader.end_block()
    wrappers = _find_headline_ancestors(reader.blocks)
    for block in reader.blocks:
        if block.path.furniture in wrappers:
            block.path.furniture = None
    return reader.blocks


def _find_headline_ancestors(blocks: list[Block]) -> set[Path]:
    """Return the ancestors of the page's only article headline if they appear to be misclassified as boilerplate.

    This happens when a wrapper has a name like ``content-sidebar-wrap``.
    """
    headlines = [
        path
        for path, _, _ in blocks
        if path.tag == "h1" and (path.in_article or not path.furniture)
    ]
    ancestors, path = set(), headlines[0] if len(headlines) == 1 else None
    while path:
        if path.tag in BOILERPLATE_TAGS and path.tag != "form":
            return set()
        ancestors.add(path)
        path = path.parent
    wrapped_chars = sum(
        len(text) for path, text, _ in blocks if path.furniture in ancestors
    )
    return (
        ancestors
        if wrapped_chars
        > sum(len(text) for path, text, _ in blocks if not path.furniture)
        else set()
    )


class _OpenElements:
    """A stack of open elements with O(1) tag lookup, even for deeply nested malformed pages."""

    def __init__(self):
        self.paths: list[Path] = []
        self._counts: Counter[str] = Counter()

    def __contains__(self, tag: str) -> bool:
        return self._counts[tag] > 0

    def push(self, path: Path) -> None:
        self.paths.append(path)
        self._counts[path.tag] += 1

    def pop(self) -> Path:
        path = self.paths.pop()
        self._counts[path.tag] -= 1
        if (
            path.tag == "div"
            and path.parent
            and not path.is_named
            and not path.children
        ):
            # Treat an unnamed leaf div as a paragraph rather than a container.
            path.box = path.parent.box
        return path

    def close(self, tag: str) -> None:
        while self.pop().tag != tag:
            pass

    def close_implied_by(self, tag: str) -> None:
        while self.paths and self.paths[-1].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.pop()


class _BlockReader:
    def __init__(self):
        root = Path()
        root.box = root
        self.blocks: list[Block] = []
        self._shown = _OpenElements()
        self._hidden = _OpenElements()
        self._shown.push(root)
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in TEXT_TAGS or tag in CONTAINER_TAGS or tag == "hr"
        if is_block:
            self._hidden.close_implied_by(tag)
        if is_block and not self._hidden.paths:
            self.end_block()
            self._shown.close_implied_by(tag)
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if tag in VOID_TAGS:
            self.text(" " if tag == "br" else "")
        elif is_hidden or self._hidden.paths:
            self._hidden.push(Path(tag=tag))
        elif is_block:
            self._shown.push(self._path_to(tag, attributes))
        elif tag == "a":
            self._in_link = "href" in attributes

    def end_tag(self, tag: str) -> None:
        if tag in self._hidden:
            self._hidden.close(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in self._shown:
            self.end_block()
            self._shown.close(tag)
            self._in_link = False
            while self._hidden.paths:
                self._hidden.pop()

    def text(self, data: str) -> None:
        if not self._hidden.paths:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._shown.paths[-1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _path_to(self, tag: str, attributes: dict[str, str]) -> Path:
        parent = self._shown.paths[-1]
        # Heading and paragraph ids are usually generated from their text, so they do not indicate the element's role.
        hint_attrs = (
            ("class", "role")
            if tag in HEADINGS or tag == "p"
            else ("class", "role", "id", "itemprop")
        )
        names = (
            name for attr in hint_attrs for name in attributes.get(attr, "").split()
        )
        split_names = (
            [word.lower() for word in _NAME_WORD.findall(name)] for name in names
        )
        words = frozenset(
            word
            for name in split_names
            if name and name[0] not in MODIFIER_WORDS
            for word in name
        )

        # Inside an article, unnamed containers and table cells only group text. Outside, each is its own page region.
        is_region = not parent.in_article and (tag in CONTAINER_TAGS or tag == "td")
        is_container = (
            is_region
            or tag in CONTAINER_TAGS
            and (bool(words) or tag not in ("div", "section", "center"))
        )
        name = attributes.get("class", "")
        child_key = (
            tag,
            name,
            words,
            len(parent.children) if is_region and not name else None,
        )
        if child_key not in parent.children:
            is_main = tag == "main" or attributes.get("role") == "main"
            hints = words | {tag}
            in_article = parent.in_article or bool(hints & ARTICLE_WORDS)
            is_page_header = "header" in hints and not (in_article or parent.in_main)
            is_boilerplate = (
                is_page_header
                or tag in BOILERPLATE_TAGS
                or bool(words & BOILERPLATE_WORDS)
            )
            boilerplate_ancestor = parent.furniture
            if (
                tag == "article"
                and boilerplate_ancestor
                and boilerplate_ancestor.tag == "form"
            ):
                # Some sites wrap the whole page in a form.
                boilerplate_ancestor = boilerplate_ancestor.parent.furniture
            path = parent.children[child_key] = Path(
                parent,
                tag,
                is_named=bool(name or words),
                in_main=parent.in_main or bool(hints & MAIN_WORDS),
            )
            if tag == "article" or in_article and not parent.in_article:
                path.article = path
            else:
                path.article, path.header = parent.article, (
                    path if tag == "header" else parent.header
                )
            path.box = path if is_container else parent.box
            if not is_main:
                path.furniture = path if is_boilerplate else boilerplate_ancestor
        return parent.children[child_key]
