"""Segment a web page into DOM leaf blocks, tolerating malformed HTML as a browser does."""

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements by rendering behaviour: block-level, void, or not rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Boilerplate indicators: tag names, and words in class, id and role attributes.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Headings that introduce boilerplate sections: comments, related articles and adverts.
BOILERPLATE_HEADING = re.compile(
    r"""(\d+\ )?(readers?'?\ )?(comments?|replies|kommentare|commentaires|comentarios)(\ \(\d+\))?
    |\d+\ responses|(add|leave|post)\ a\ (comment|reply)|advertisement|most\ (read|popular)
    |(more|popular|recent|related)\ (articles|posts|stories)|you\ (may|might)\ also\ like""",
    re.IGNORECASE | re.VERBOSE,
)

# Main-content landmarks, from weakest to strongest: an attribute keyword, <main>, <article>.
HINTED, MAIN, ARTICLE = 1, 2, 3

_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
# With less non-link text than this, a headline is more likely a site name above a tagline.
_MIN_ARTICLE_CHARS = 200
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# References this long are not valid code points, and thousands of digits make the parser raise.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Names such as "has-sidebar" and "tag-social" describe a layout or a topic, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open element and its inherited state. `block` is its own or nearest block-level tag.

    Element ids start at 1. `furniture` and `article` are the ids of the nearest boilerplate and
    article elements, or 0 if there is none. `headline_furniture` is like `furniture` but ignores
    an article's own header, so that its headline is preserved.
    """

    tag: str = ""
    block: str = "body"
    ancestors: frozenset[str] = frozenset()
    number: int = 0
    container: int = 0
    furniture: int = 0
    headline_furniture: int = 0
    landmark: int = 0
    article: int = 0
    is_side_section: bool = False
    is_link: bool = False
    is_shown: bool = True


class Block(NamedTuple):
    """Text between block-level tags, with its dominant element and its link density."""

    text: str
    element: Element
    link_share: float

    @property
    def prose(self) -> float:
        """Number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace normalized."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html or ""))
    # A truncated page may end inside a tag or comment, which must not be emitted as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    wrapper_id = _find_content_wrapper(parser.blocks)
    return [
        (
            block._replace(element=block.element._replace(furniture=0))
            if block.element.furniture == wrapper_id
            else block
        )
        for block in parser.blocks
    ]


def _find_content_wrapper(blocks: list[Block]) -> int | None:
    """Find the element, if any, that looks like boilerplate but wraps the headline and main text.

    Some sites wrap the whole page in a form, or name a wrapper after the sidebar it contains.
    """
    prose_chars = Counter()
    headlines = {}
    max_landmark = 0
    for block in blocks:
        element = block.element
        if BOILERPLATE_TAGS & {*element.ancestors, element.block} <= {"form"}:
            prose_chars[element.furniture] += block.prose
        if element.block == "h1":
            headlines.setdefault(element.furniture, element)
        if not element.furniture:
            max_landmark = max(max_landmark, element.landmark)
    if not headlines or 0 in headlines:
        return None
    candidate_id = max(
        headlines, key=lambda boilerplate_id: prose_chars[boilerplate_id]
    )
    has_enough_prose = prose_chars[candidate_id] >= max(
        prose_chars[0], _MIN_ARTICLE_CHARS
    )
    has_strongest_landmark = (
        not max_landmark or headlines[candidate_id].landmark > max_landmark
    )
    return candidate_id if has_enough_prose and has_strongest_landmark else None


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._elements_begun = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._open[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._open[-1].block)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS and self._open[-1].is_shown:
            self.end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data):
        if self._open[-1].is_shown:
            self._runs.append((data, self._open[-1]))

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` as browsers do; the base class raises on most of its forms."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        """Flush the text buffered since the last block tag as a block, unless it is blank."""
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(data for data, _ in runs).split())):
            run_sizes = [(len(data.strip()), element) for data, element in runs]
            link_chars = sum(size for size, element in run_sizes if element.is_link)
            _, dominant_element = max(run_sizes, key=lambda pair: pair[0])
            if (
                dominant_element.block in _SUBHEADINGS
                and BOILERPLATE_HEADING.fullmatch(text.rstrip(":"))
            ):
                dominant_element = self._open_side_section(dominant_element)
            self.blocks.append(
                Block(
                    text,
                    dominant_element,
                    link_chars / sum(size for size, _ in run_sizes),
                )
            )

    def _open_side_section(self, heading: Element) -> Element:
        """Mark a heading and its container as a side section, unless it has earlier text."""
        if not self.blocks or self.blocks[-1].element.number >= heading.container:
            return heading
        start = bisect_left(
            self._open, heading.container, key=lambda element: element.number
        )
        self._open[start:] = [
            element._replace(is_side_section=True) for element in self._open[start:]
        ]
        return heading._replace(is_side_section=True)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        words = (
            _extract_attribute_words(attributes)
            if tag not in ("html", "body")
            else set()
        )
        content_hint = HINTED if words & CONTENT_WORDS else 0
        landmark = {"article": ARTICLE, "main": MAIN}.get(
            attributes.get("role") or tag, content_hint
        )
        self._elements_begun = element_id = self._elements_begun + 1
        block_context = parent.block, parent.ancestors, parent.number, parent.container
        if tag in BLOCK_TAGS:
            block_context = (
                tag,
                parent.ancestors | {parent.block},
                element_id,
                parent.number,
            )
        boilerplate_ids = (
            (0, 0)
            if landmark == MAIN
            else _resolve_boilerplate(parent, tag, words, element_id)
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        return Element(
            tag,
            *block_context,
            *boilerplate_ids,
            landmark=max(parent.landmark, landmark),
            article=element_id if landmark == ARTICLE else parent.article,
            is_side_section=parent.is_side_section,
            is_link=parent.is_link or tag == "a",
            is_shown=parent.is_shown and tag not in NON_RENDERED_TAGS and not is_hidden,
        )


def _resolve_boilerplate(
    parent: Element, tag: str, words: set[str], element_id: int
) -> tuple[int, int]:
    """Return the boilerplate ids (`furniture`, `headline_furniture`) for a new element."""
    indicators = BOILERPLATE_TAGS & {tag} | BOILERPLATE_WORDS & words
    if not indicators:
        inherited_id = parent.headline_furniture if tag == "h1" else parent.furniture
        return inherited_id, parent.headline_furniture
    in_article = parent.landmark >= MAIN or words & (CONTENT_WORDS - {"main"})
    return element_id, (
        parent.headline_furniture
        if indicators == {"header"} and in_article
        else element_id
    )


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return (
        set(map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))))
        if names
        else set()
    )
