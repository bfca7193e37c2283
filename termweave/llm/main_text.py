"""Extract the main content of a web page using composite text density (Sun, Song and Liao 2011).

An element's density is its characters per tag, penalized by its proportion of links. The element with the largest sum
of child densities is the main content block. The minimum density on the path from that block to the body is the
threshold that any additional block must reach. Pages are processed independently, so no shuffle is needed.
"""

import math
from collections import Counter
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.batches import apply_row_udf
from termweave.llm.page_tree import CONTAINER_TAGS, Element, PageTree

# Minimum density sum of an additional content block, as a fraction of the main block's.
MIN_PART_SHARE = 0.3
# Minimum fraction of the page's non-link text for a headline's container to count as an article.
MIN_TITLED_SHARE = 0.3
# Minimum body text for a headline's non-<article> container to count as the story rather than just its header.
MIN_STORY_CHARS = 600
# A list or container with multiple links and at least this fraction of link text is a menu, wherever it appears.
MENU_LINK_SHARE = 0.8
LINK_LIST_TAGS = CONTAINER_TAGS | {"ul", "ol"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the article extracted from each row's ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed to a single space. Malformed markup is
    parsed on a best-effort basis, with no size or depth limit. A null or empty page, or one without an article, yields
    an empty string. Rows are processed independently, and an empty input returns an empty result.
    """
    html = F.coalesce(F.make_valid_utf8(F.col("html").cast("string")), F.lit(""))
    return pages.withColumns(
        apply_row_udf(
            lambda page: {"text": extract_article_text(page)}, "text string", html
        )
    )


def extract_article_text(html: str) -> str:
    tree = PageTree(html)
    content_elements = TextDensities(tree).article()
    fragments = (
        (block_id, text)
        for element, block_id, text in tree.texts
        if element in content_elements
    )
    blocks = (
        "".join(text for _, text in group).split()
        for _, group in groupby(fragments, key=lambda fragment: fragment[0])
    )
    return "\n".join(" ".join(words) for words in blocks if words)


class TextDensities:
    """Computes ``density`` and ``density_sum`` for every visible element that is not marked as boilerplate."""

    def __init__(self, tree: PageTree):
        direct_chars: Counter[Element] = Counter()
        for element, _, text in tree.texts:
            direct_chars[element] += len(text.strip())
        self.elements = _remove_boilerplate(tree.elements, direct_chars)
        self.body = self.elements[0]
        self.chars = _subtree_totals(
            self.elements, {el: direct_chars[el] for el in self.elements}
        )
        self.link_chars = _subtree_totals(
            self.elements, {el: direct_chars[el] * el.in_link for el in self.elements}
        )
        self.links = _subtree_totals(
            self.elements, {el: el.tag == "a" and el.in_link for el in self.elements}
        )
        tag_counts = _subtree_totals(self.elements, dict.fromkeys(self.elements, 1))

        self.density = {
            el: self._composite(
                self.chars[el], tag_counts[el] - 1, self.link_chars[el], self.links[el]
            )
            for el in self.elements
        }
        # Treat an element's direct text as one additional child.
        self.density_sum = {
            el: self._composite(direct_chars[el], 0, direct_chars[el] * el.in_link, 0)
            for el in self.elements
        }
        for element in self.elements[1:]:
            self.density_sum[element.parent] += self.density[element]

    def article(self) -> set[Element]:
        """Return the elements whose text belongs to the article."""
        articles = self._articles()
        densest = self._densest_within(articles)
        main_block = densest[self.body]
        story = self._story()
        # A long comment thread next to the story can be denser than the story itself.
        if story in densest and main_block not in _path_to_root(story):
            main_block = densest[story]
        path = _path_to_root(main_block)
        threshold = min(self.density[element] for element in path)

        content_blocks = {main_block, *articles.intersection(path)}
        visited = {self.body}
        for element in self.elements[1:]:
            if element.parent in visited and self.density[element] >= threshold:
                visited.add(element)
                candidate = densest.get(element, element)
                # Continuations of an article share its markup; comments and notices do not.
                has_similar_markup = (
                    candidate.article
                    if main_block.article
                    else (candidate.tag, candidate.names)
                    == (main_block.tag, main_block.names)
                )
                if (
                    has_similar_markup
                    and self.density_sum[candidate]
                    >= MIN_PART_SHARE * self.density_sum[main_block]
                ):
                    content_blocks.add(candidate.article or candidate)
        if articles.isdisjoint(path):
            content_blocks.update(self._headline(main_block))

        content_elements: set[Element] = set()
        for element in self.elements:
            if (
                element in content_blocks or element.parent in content_elements
            ) and not self._is_menu(element):
                content_elements.add(element)
        return content_elements

    def _composite(
        self, n_chars: int, n_tags: int, n_link_chars: int, n_links: int
    ) -> float:
        """Compute composite text density as defined in the paper, replacing zero denominators with one."""
        if not n_chars:
            return 0.0
        n_tags = max(n_tags, 1)
        page_link_share = self.link_chars[self.body] / self.chars[self.body]
        base = math.log(
            n_chars / max(n_chars - n_link_chars, 1) * max(n_link_chars, 1)
            + page_link_share * n_chars
            + math.e
        )
        return (
            n_chars
            / n_tags
            * math.log(n_chars / max(n_link_chars, 1) * n_tags / max(n_links, 1), base)
        )

    def _articles(self) -> set[Element]:
        """Return non-empty ``<article>`` elements, falling back to containers with a headline and enough body text."""
        explicit_articles = {
            el for el in self.elements if el.article is el and self.chars[el]
        }
        min_chars = MIN_TITLED_SHARE * (
            self.chars[self.body] - self.link_chars[self.body]
        )
        return explicit_articles or {
            el.parent
            for el in self.elements
            if el.tag == "h1"
            and el.parent.tag in CONTAINER_TAGS
            and el.parent is not self.body
            and self.chars[el.parent] - self.link_chars[el.parent] - self.chars[el]
            >= min_chars
        }

    def _story(self) -> Element | None:
        """Return the element that contains the page's only headline and enough body text, or None."""
        headlines = [
            el
            for el in self.elements
            if el.tag == "h1" and self.chars[el] > self.link_chars[el]
        ]
        if len(headlines) != 1:
            return None
        story = headlines[0].article or headlines[0].parent
        body_text_chars = (
            self.chars[story] - self.link_chars[story] - self.chars[headlines[0]]
        )
        return (
            story
            if body_text_chars >= (1 if story.article else MIN_STORY_CHARS)
            else None
        )

    def _densest_within(self, articles: set[Element]) -> dict[Element, Element]:
        """Map each element to the container with the largest density sum in its subtree, if there is one.

        Elements that wrap an article are only layout, so they are excluded as candidates.
        """
        n_articles = _subtree_totals(
            self.elements, {el: el in articles for el in self.elements}
        )
        densest: dict[Element, Element] = {}

        def update_densest(root: Element, candidate: Element) -> None:
            if (
                root not in densest
                or self.density_sum[candidate] >= self.density_sum[densest[root]]
            ):
                densest[root] = candidate

        for element in reversed(self.elements):
            if element.tag in CONTAINER_TAGS and (
                element in articles or not n_articles[element]
            ):
                update_densest(element, element)
            if element.parent and element in densest:
                update_densest(element.parent, densest[element])
        return densest

    def _headline(self, main_block: Element) -> list[Element]:
        """Return the last ``<h1>`` before the main block, unless one follows. Headlines are too short to find by density."""
        last_two = [
            element
            for element in self.elements
            if element.tag == "h1" or element is main_block
        ][-2:]
        return [
            element
            for element in last_two[:-1]
            if last_two[-1] is main_block and not self.link_chars[element]
        ]

    def _is_menu(self, element: Element) -> bool:
        is_mostly_links = (
            self.link_chars[element] >= MENU_LINK_SHARE * self.chars[element]
        )
        return (
            element.tag in LINK_LIST_TAGS
            and self.links[element] > 1
            and is_mostly_links
        )


def _remove_boilerplate(
    elements: list[Element], direct_chars: Counter
) -> list[Element]:
    """Drop hidden elements and boilerplate, except visible wrappers of an ``<h1>`` or ``<main>`` and most of the text."""
    subtree_chars = _subtree_totals(elements, {el: direct_chars[el] for el in elements})
    n_landmarks = _subtree_totals(
        elements, {el: el.tag in ("h1", "main") for el in elements}
    )
    retained = {elements[0]: None}
    for element in elements[1:]:
        is_wrapper = (
            element.tag in CONTAINER_TAGS
            and n_landmarks[element]
            and 2 * subtree_chars[element] > subtree_chars[elements[0]]
        )
        if (
            element.parent in retained
            and not element.is_hidden
            and (is_wrapper or not element.is_furniture)
        ):
            retained[element] = None
    return list(retained)


def _path_to_root(element: Element) -> list[Element]:
    """Return the element and its ancestors, up to the body."""
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _subtree_totals(
    elements: list[Element], values: dict[Element, int]
) -> dict[Element, int]:
    """Sum ``values`` over each element and its descendants."""
    totals = dict(values)
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals
