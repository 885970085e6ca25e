"""Parse an HTML page into text blocks, each with its position in the DOM tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Page zones inferred from markup. FRAME and FURNITURE are both boilerplate, but a FRAME may still wrap the article.
NEUTRAL, ARTICLE, FRAME, FURNITURE = range(4)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}

_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr html legend li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in tags, roles, classes and ids that indicate an element's purpose.
_ARTICLE_WORDS = frozenset("article body content entry main post story".split())
_PAGE_CHROME_WORDS = frozenset("form header masthead widget".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsored".split()
)
_SIDEBAR_WORDS = frozenset("rail side sidebar".split())
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _SIDEBAR_WORDS
    | frozenset(
        """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr login menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing signup social sponsor subscribe toolbar topbar""".split()
    )
)
_WRAPPER_WORDS = _ARTICLE_WORDS | {"page", "site"}
_PROSE_WORDS = _ARTICLE_WORDS | frozenset(
    "abstract intro lead lede para paragraph quote summary text".split()
)
# Names containing one of these, such as "has-sidebar" or "comments-open", describe the page rather than the element.
_LAYOUT_WORDS = frozenset(
    "and category closed enabled has layout no open tag with without".split()
)
# Headings made up only of these words, such as "Share this", are generic and have no topic.
_CALL_TO_ACTION_WORDS = (
    _BOILERPLATE_WORDS
    | _PAGE_CHROME_WORDS
    | _WRAPPER_WORDS
    | frozenset("a join links our the this to us".split())
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Headings that introduce reader comments or links to other articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments|replies)(?: \(\d+\))?|\d+ (?:comment|responses?)"
    r"|leave a (?:comment|reply)|(?:more|related|popular|recent) (?:articles|posts|stories)",
    re.IGNORECASE,
)

# A short line that starts with a copyright notice.
_COPYRIGHT_PATTERN = re.compile(
    r"(?:©|(?:copyright )?\(c\) \d{4}|copyright (?:©|\d{4})).{0,200}", re.IGNORECASE
)

# Numeric character references with thousands of digits exceed Python's integer string conversion limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{600,};?")


@dataclass(slots=True)
class BlockElement:
    """A block-level element containing ``blocks[first:stop]``. ``parent`` is an index into the element list."""

    tag: str
    classes: str | None
    id: str | None
    parent: int
    depth: int
    first: int
    stop: int | None = None

    @property
    def is_styled_apart(self) -> bool:
        """Whether this is a ``div`` whose class attribute is set but contains no prose keywords."""
        return (
            self.tag == "div"
            and bool(self.classes)
            and _tokenize_name(self.classes).isdisjoint(_PROSE_WORDS)
        )


@dataclass(slots=True)
class TextBlock:
    """Text between two block-level tags. ``steps`` is its DOM distance from the previous block."""

    text: str
    link_share: float
    zone: int
    box: int
    steps: int


@dataclass(slots=True)
class _OpenElement:
    tag: str
    box: int
    zone: int
    linked: bool
    unseen: bool


def parse_blocks(html: str) -> tuple[list[TextBlock], list[BlockElement]]:
    """Return a page's visible text blocks in order, and its block-level elements. Tolerates unclosed and stray tags."""
    blocks, elements = _parse(html, set())
    if anchors := _find_heading_anchors(blocks, elements):
        blocks, elements = _parse(html, anchors)
    _mark_boilerplate_sections(blocks, elements)
    _unmark_heading_only_articles(blocks, elements)
    _mark_copyright_lines(blocks)
    return blocks, elements


def _parse(
    html: str, ignored_ids: set[str]
) -> tuple[list[TextBlock], list[BlockElement]]:
    parser = _BlockParser(ignored_ids)
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.boxes


def _find_heading_anchors(
    blocks: list[TextBlock], elements: list[BlockElement]
) -> set[str]:
    """Return ids such as "market-share" that match boilerplate keywords but are just slugs of their section heading."""
    anchors = set()
    for block in blocks:
        element = elements[block.box]
        if (
            block.zone >= FRAME
            and element.tag in HEADING_TAGS
            and (anchor := elements[element.parent].id)
        ):
            words = _tokenize_name(anchor)
            if words == _tokenize_name(block.text) and words - _CALL_TO_ACTION_WORDS:
                anchors.add(anchor)
    return anchors


def _unmark_heading_only_articles(
    blocks: list[TextBlock], elements: list[BlockElement]
) -> None:
    """Reset ARTICLE blocks to NEUTRAL if they are all headings, since such markup does not locate the body text."""
    article_blocks = [block for block in blocks if block.zone == ARTICLE]
    if all(elements[block.box].tag in HEADING_TAGS for block in article_blocks):
        for block in article_blocks:
            block.zone = NEUTRAL


def _mark_copyright_lines(blocks: list[TextBlock]) -> None:
    """Mark copyright lines as boilerplate, unless the markup places them in the article."""
    for block in blocks:
        if block.zone == NEUTRAL and _COPYRIGHT_PATTERN.fullmatch(block.text):
            block.zone = FURNITURE


def _mark_boilerplate_sections(
    blocks: list[TextBlock], elements: list[BlockElement]
) -> None:
    """Mark a subheading such as "3 comments" and the rest of its parent element as boilerplate."""
    stop = 0
    for index, block in enumerate(blocks):
        element = elements[block.box]
        if (
            element.tag in HEADING_TAGS
            and element.tag != "h1"
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        ):
            stop = max(stop, elements[element.parent].stop or len(blocks))
        if index < stop:
            block.zone = FURNITURE


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _extract_element_keywords(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the tag plus the words in its class, id, role and itemprop, skipping names that describe page layout."""
    keywords = {tag}
    if attributes and tag not in HEADING_TAGS:
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        ).split():
            if (tokens := _tokenize_name(name)).isdisjoint(_LAYOUT_WORDS):
                keywords |= tokens
    return keywords


def _zone(tag: str, role: str | None, keywords: set[str], parent_zone: int) -> int:
    if tag in ("html", "body"):
        return NEUTRAL
    if "main" in (tag, role):
        return ARTICLE
    if parent_zone == FURNITURE:
        return FURNITURE
    if boilerplate_keywords := keywords & _BOILERPLATE_WORDS:
        # A name such as "content-sidebar" may belong to a wrapper around both columns.
        return (
            FRAME
            if boilerplate_keywords <= _SIDEBAR_WORDS and keywords & _WRAPPER_WORDS
            else FURNITURE
        )
    if not keywords.isdisjoint(_PAGE_CHROME_WORDS):
        return FRAME
    return parent_zone if keywords.isdisjoint(_ARTICLE_WORDS) else ARTICLE


class _BlockParser(HTMLParser):
    def __init__(self, ignored_ids: set[str]) -> None:
        super().__init__()
        self._ignored_ids = ignored_ids
        self.blocks: list[TextBlock] = []
        self.boxes = [BlockElement("html", None, None, 0, 0, 0)]
        self._open = [_OpenElement("", 0, NEUTRAL, False, False)]
        self._levels = defaultdict(list)
        self._parts = []
        self._link_characters = 0
        self._zone = None
        self._last_depth = self._lowest_depth = self._articles = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self.boxes[self._open[-1].box].tag == implied_tag:
                    self._close(implied_tag)
        elif tag in ("a", "br"):
            self.handle_endtag(tag)
        if tag in _VOID_TAGS:
            return

        parent, attributes = self._open[-1], dict(attrs)
        if attributes.get("id") in self._ignored_ids:
            del attributes["id"]
        keywords = _extract_element_keywords(tag, attributes)
        element_idx = parent.box
        zone = _zone(tag, attributes.get("role"), keywords, parent.zone)
        if tag in _BLOCK_TAGS:
            element_idx = len(self.boxes)
            depth = self.boxes[parent.box].depth + 1
            class_and_id = attributes.get("class"), attributes.get("id")
            self.boxes.append(
                BlockElement(tag, *class_and_id, parent.box, depth, len(self.blocks))
            )
        if (
            tag in HEADING_TAGS
            and zone == FRAME
            and self._articles
            and not self._levels["form"]
        ):
            zone = ARTICLE
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        # Hide inline adverts here: they do not form their own block, so block labelling cannot remove them later.
        hidden |= tag in ("a", "ins", "span") and not keywords.isdisjoint(_ADVERT_WORDS)
        skip_text = (
            parent.unseen
            or hidden
            or tag in _HIDDEN_TAGS
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        self._articles += zone == ARTICLE
        self._levels[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                element_idx,
                zone,
                parent.linked or (tag == "a" and "href" in attributes),
                skip_text,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif (levels := self._levels[tag]) and (
            tag in _HIDDEN_TAGS or self._open[levels[-1]].box == self._open[-1].box
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unseen:
            self._parts.append(data)
            self._link_characters += len(data.strip()) if current.linked else 0
            if not data.isspace() and (self._zone is None or self._zone >= FRAME):
                self._zone = current.zone

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip marked sections as browsers do. The base implementation raises on malformed ones."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element_idx = self._open[-1].box
            depth = self.boxes[element_idx].depth
            dom_distance = self._last_depth + depth - 2 * self._lowest_depth
            self.blocks.append(
                TextBlock(
                    text,
                    min(self._link_characters / len(text), 1),
                    self._zone,
                    element_idx,
                    dom_distance,
                )
            )
            self._last_depth = self._lowest_depth = depth
        self._parts, self._link_characters, self._zone = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        if not self._levels[tag]:
            return
        for _ in range(len(self._open) - self._levels[tag][-1]):
            closed = self._open.pop()
            self._levels[closed.tag].pop()
            self._articles -= closed.zone == ARTICLE
            if closed.tag in _BLOCK_TAGS:
                self.boxes[closed.box].stop = len(self.blocks)
        self._lowest_depth = min(
            self._lowest_depth, self.boxes[self._open[-1].box].depth
        )
