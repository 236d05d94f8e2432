"""Parse HTML into blocks of visible text, each annotated with metadata from its markup."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they are rendered.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = set(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
# These elements are implicitly closed by the start tag of a sibling.
SIBLING_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}

# Tags, roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert alertdialog aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply search share sidebar signup social sponsor sponsored subscribe""".split()
)
# Modifier classes such as `has-sidebar` or `tag-social` describe the page, not a section of it.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]"
)
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Headings that mark the rest of their parent element as user comments or related links.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?i)(?:\d+ |reader(?:s'?)? )?(?:comments|replies|responses|kommentare|commentaires"
    r"|comentarios|leave a (?:comment|reply)|related (?:articles|posts|stories))(?: \(\d+\))?:?"
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Element:
    """An HTML element with the state inherited from its ancestors and its block index range."""

    tag: str
    container: "Element | None" = None
    furniture: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    unread: bool = False
    linked: bool = False
    first_block: int = 0
    # The line and column of its start tag.
    position: tuple[int, int] | None = None
    end_block: float = float("inf")
    # Boilerplate markers inherited by children that follow a boilerplate heading.
    later_furniture: frozenset[str] = frozenset()

    def holds(self, block_idx: int) -> bool:
        """Return whether this element contains the page's block at `block_idx`."""
        return self.first_block <= block_idx < self.end_block


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between two block tags, with its innermost block element."""

    text: str
    link_density: float
    element: Element


def parse_blocks(html: str, wrappers: Collection[Element] = ()) -> list[Block]:
    """Return the blocks in document order, tolerating unclosed and stray tags like a browser.

    `wrappers` are elements from a previous parse whose boilerplate markers should be ignored.
    """
    parser = _BlockParser(wrappers)
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: Collection[Element]):
        super().__init__(convert_charrefs=True)
        self._wrappers = {wrapper.position for wrapper in wrappers}
        self.blocks: list[Block] = []
        self._stack = [Element("html")]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self._container().tag == "p":
                self.handle_endtag("p")
            if self._container().tag in SIBLING_TAGS.get(tag, ()):
                self.handle_endtag(self._container().tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._stack.append(self._element(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed = self._stack.pop()
            closed.end_block = len(self.blocks)
            self._open[closed.tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._parts.append(data)
            if self._stack[-1].linked:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        """Flush any text buffered since the last block tag into a new block."""
        if self._parts:
            element = self._container()
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._link_chars / len(text), element))
                if element.tag in HEADINGS - {
                    "h1"
                } and BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                    element.furniture = element.container.later_furniture = frozenset(
                        {"comment"}
                    )
            self._parts, self._link_chars = [], 0

    def _container(self) -> Element:
        current = self._stack[-1]
        return current if current.tag in BLOCK_TAGS else current.container

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._stack[-1]
        region = "main" if attributes.get("role") == "main" else tag
        # In a code block, a class such as `comment` is only for syntax highlighting.
        ignore_markers = self._open["pre"] or self.getpos() in self._wrappers
        markers = (
            set() if ignore_markers else _find_boilerplate_markers(tag, attributes)
        )
        boilerplate = parent.furniture | parent.later_furniture | markers
        regions = parent.regions
        if region == "main" or tag in ("html", "body"):
            boilerplate = frozenset()
        elif region == "article":
            # Some sites wrap whole pages in a form. A nested article is treated as a user comment.
            boilerplate = (
                boilerplate | {"comment"}
                if region in regions
                else boilerplate - {"form"}
            )
        elif tag in HEADINGS and regions:
            boilerplate -= {"header"}
        hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        return Element(
            tag,
            self._container(),
            boilerplate,
            regions | {region} if region in ("article", "main") else regions,
            bool(
                parent.unread
                or hidden
                or tag in IGNORED_TAGS
                or (markers and tag not in BLOCK_TAGS)
            ),
            parent.linked or (tag == "a" and "href" in attributes),
            len(self.blocks),
            self.getpos(),
        )


def _find_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    markers = {tag} & BOILERPLATE_TAGS
    # Skip heading ids because they are generated from the heading text.
    for attribute in ("class", "role") if tag in HEADINGS else ("class", "role", "id"):
        for name in (attributes.get(attribute) or "").split():
            if not MODIFIER_CLASS_PATTERN.search(name):
                markers |= BOILERPLATE_WORDS.intersection(
                    map(str.lower, NAME_PART_PATTERN.findall(name))
                )
    return markers
