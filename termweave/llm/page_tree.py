"""Lenient HTML parser that builds an element tree and flags hidden and boilerplate elements based on their markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hr li menu "
    "nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Optional end tags: maps a start tag to (tags it implicitly closes, scope tags that prevent this if opened in between).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# Keywords in a class, id or ARIA role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
ARTICLE_KEYWORDS = frozenset(("article", "entry", "post", "story"))
# Modifier classes such as ``has-comments`` describe an element's properties rather than its role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Valid code points have at most seven digits, and Python raises on integer strings with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    is_hidden: bool = False
    is_furniture: bool = False
    in_link: bool = False
    article: "Element | None" = field(default=None, repr=False)
    names: str = ""


class PageTree(HTMLParser):
    """Parsed page with ``elements`` in document order (body first) and ``texts`` as (element, block id, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body")]
        self.texts: list[tuple[Element, int, str]] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block = 0
        self.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close_from(self._depth(*tags_to_close))
        if tag in BLOCK_TAGS and tag != "br":
            self._close_from(self._depth("p"))
        self._block += tag in BLOCK_TAGS

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        names = MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        name_tokens = set(map(str.lower, NAME_TOKEN_PATTERN.findall(names)))
        boilerplate_hints = (BOILERPLATE_KEYWORDS & name_tokens) | (
            BOILERPLATE_TAGS & {tag}
        )
        # An article's header contains its headline, so it is not boilerplate.
        is_boilerplate = bool(
            boilerplate_hints - {"header"}
            if parent.article or ARTICLE_KEYWORDS & name_tokens
            else boilerplate_hints
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag,
            parent,
            parent.is_hidden or is_hidden,
            is_boilerplate,
            in_link,
            parent.article,
            names,
        )
        if tag == "article" and not parent.article:
            element.article = element
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        self._close_from(
            self._depth(*HEADING_TAGS) if tag in HEADING_TAGS else self._depth(tag)
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self.texts.append((self._open[-1], self._block, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()
