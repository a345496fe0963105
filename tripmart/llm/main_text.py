"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each element
is scored by its characters per tag, adjusted for links. The element whose children have the
highest density sum is content. The minimum density on its path from the body is the threshold,
and every other branch that meets it contributes its own highest-scoring element. A footer without
links can also pass that threshold, so leading and trailing small print is removed.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.dom import BLOCKS, TEXT_BLOCKS, Element, parse_page
from tripmart.llm.rows import ColumnIsolator, valid_text, with_result

_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
_BYLINE_CHARACTERS, _THREAD_SHARE = 60, 0.8
_SMALL_PRINT_CHARACTERS = 60
_COPYRIGHT_LINE = re.compile(
    r"©|(copyright|\(c\)) ?(©|\(c\)|\d{4})|all rights reserved", re.I
)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TABLE_PARTS = ("table", "tbody", "tr")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each row's full ``html``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed. Character references are decoded, whitespace within a block is collapsed
    to one space, and blocks are joined by newlines in document order; ``<br>`` ends a block.

    A null or empty page, or one without main text, yields an empty string. Malformed markup is
    parsed on a best-effort basis, with no length or depth limit. Ties go to the first element.
    Each input row, including duplicates, produces one output row, and no shuffle is needed.
    """
    isolator = ColumnIsolator(pages, "html")
    extracted_df = with_result(isolator.rows, main_text, "string", valid_text("html"))
    return isolator.restore(extracted_df, text=F.col("result"))


@dataclass(slots=True)
class _ElementStats:
    """Statistics for an element's subtree. Loose characters exclude links and nested blocks."""

    characters: int = 0
    link_characters: int = 0
    loose_characters: int = 0
    tags: int = 0
    links: int = 0
    blocks: int = 0
    has_title: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    body = parse_page(html)
    visible_stats = _compute_element_stats(
        list(body.walk(lambda element: not element.is_furniture()))
    )

    def is_content_candidate(element: Element) -> bool:
        if (stats := visible_stats.get(element)) is None:
            return False
        wraps_page = (
            stats.has_title and 2 * stats.characters > visible_stats[body].characters
        )
        return wraps_page or not (
            element.seems_furniture() or _is_comment_thread(element, visible_stats)
        )

    element_stats = _compute_element_stats(list(body.walk(is_content_candidate)))
    _add_densities(element_stats, element_stats[body])
    return _render_text(
        body, _select_content_elements(body, element_stats), element_stats
    )


def _compute_element_stats(elements: list[Element]) -> dict[Element, _ElementStats]:
    """Aggregate statistics bottom-up over only ``elements``, which must be in document order."""
    element_stats = {element: _ElementStats() for element in elements}
    for element in reversed(elements):
        stats = element_stats[element]
        text_length = sum(
            len(node.strip()) for node in element.content if isinstance(node, str)
        )
        stats.characters += text_length
        stats.link_characters += text_length * element.in_link
        stats.loose_characters += text_length * (not element.in_link)
        stats.blocks += (
            element.tag == "br" or element.tag in BLOCKS and stats.loose_characters > 0
        )
        stats.has_title |= element.tag in ("h1", "main")
        if element.parent is not None:
            parent_stats = element_stats[element.parent]
            parent_stats.characters += stats.characters
            parent_stats.link_characters += stats.link_characters
            parent_stats.loose_characters += stats.loose_characters * (
                element.tag not in BLOCKS
            )
            parent_stats.tags += stats.tags + 1
            parent_stats.links += stats.links + (element.tag == "a")
            parent_stats.blocks += stats.blocks
            parent_stats.has_title |= stats.has_title
    return element_stats


def _add_densities(
    element_stats: dict[Element, _ElementStats], page_stats: _ElementStats
) -> None:
    link_ratio = max(page_stats.link_characters, 1) / max(page_stats.characters, 1)
    for element, stats in element_stats.items():
        stats.density = _composite_density(stats, link_ratio)
        # Treat text outside nested blocks as an additional child paragraph.
        if stats.loose_characters and element.tag not in TEXT_BLOCKS:
            stats.density_sum += _composite_density(
                _ElementStats(stats.loose_characters), link_ratio
            )
        if element.parent is not None and (element.tag in BLOCKS or stats.blocks):
            element_stats[element.parent].density_sum += stats.density


def _composite_density(stats: _ElementStats, page_link_ratio: float) -> float:
    """Return characters per tag with a logarithmic link penalty, avoiding division by zero."""
    if not stats.characters:
        return 0.0
    tags = max(stats.tags, 1)
    non_link_chars = max(stats.characters - stats.link_characters, 1)
    link_penalty = (
        stats.characters / non_link_chars * stats.link_characters
        + page_link_ratio * stats.characters
    )
    inverse_link_ratio = (
        stats.characters / max(stats.link_characters, 1) * tags / max(stats.links, 1)
    )
    return (
        stats.characters
        / tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
    )


def _select_content_elements(
    body: Element, element_stats: dict[Element, _ElementStats]
) -> set[Element]:
    """Return the elements that contain the main text."""

    def score(element: Element) -> float:
        stats = element_stats[element]
        is_container = (
            element.tag in BLOCKS
            and element.tag not in TEXT_BLOCKS
            and stats.blocks > 1
        )
        return (
            stats.density_sum
            if is_container or element.is_article or element is body
            else -1
        )

    best_in_subtree = {}
    for element in reversed(element_stats):
        candidates = [
            best_in_subtree[child]
            for child in element.children
            if child in element_stats
        ]
        best_in_subtree[element] = max([element, *candidates], key=score)
    path = [best_in_subtree[body]]
    while path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(element_stats[element].density for element in path)
    dense = list(
        body.walk(
            lambda node: node in element_stats
            and element_stats[node].density >= threshold
        )
    )
    selected = {
        best_in_subtree[element]
        for element in dense
        if score(best_in_subtree[element]) >= 0
    }
    # If the markup delimits the article, keep it with its headings and exclude other branches.
    if article := next((element for element in path if element.is_article), None):
        return {article, *(element for element in selected if element.is_article)}
    content_root = next(
        (element for element in path if element_stats[element].has_title), path[0]
    )
    headlines = [
        element
        for element in content_root.walk(element_stats.__contains__)
        if element.tag == "h1"
    ]
    protected = set(content_root.walk()) if content_root is not body else {path[0]}
    # A standalone paragraph or list has no container to represent it, so select it directly.
    standalone = (
        node
        for node in dense
        if node.tag in BLOCKS and score(best_in_subtree[node]) < 0
    )
    selected.update(
        headlines[-1:],
        (node for node in standalone if not _is_menu(node, element_stats[node])),
    )
    branches = [
        node
        for node in body.walk(lambda node: node.parent not in selected)
        if node in selected
    ]
    content_elements = set(branches)
    for scan_order in (branches, reversed(branches)):
        for branch in scan_order:
            if branch in protected or not _is_small_print(branch, element_stats):
                break
            content_elements.discard(branch)
    return content_elements


def _is_small_print(
    branch: Element, element_stats: dict[Element, _ElementStats]
) -> bool:
    """Return whether a branch has no heading and little text other than copyright lines."""
    if any(
        element.tag in _HEADINGS for element in branch.walk(element_stats.__contains__)
    ):
        return False
    lines = _render_text(branch, {branch}, element_stats).split("\n")
    text_length = sum(len(line) for line in lines if not _COPYRIGHT_LINE.match(line))
    return text_length <= _SMALL_PRINT_CHARACTERS


def _render_text(
    root: Element, selected: set[Element], element_stats: dict[Element, _ElementStats]
) -> str:
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Element | str | None, bool]] = [(root, False)]
    while stack:
        node, in_content = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if in_content:
                blocks[-1].append(node)
        else:
            if node.tag in BLOCKS or node.tag == "br":
                blocks.append([])
                stack.append((None, in_content))
            if node in element_stats and not (
                in_content and _is_menu(node, element_stats[node])
            ):
                stack.extend(
                    (child, in_content or node in selected)
                    for child in reversed(node.content)
                )
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _is_menu(element: Element, stats: _ElementStats) -> bool:
    mostly_links = stats.link_characters > _MENU_LINK_SHARE * stats.characters
    return stats.links >= _MENU_LINKS and mostly_links and element.tag in BLOCKS - {"p"}


def _is_comment_thread(
    element: Element, element_stats: dict[Element, _ElementStats]
) -> bool:
    """Return whether an element is mostly posts with matching markup and short linked bylines."""

    def is_byline(node: Element) -> bool:
        stats = element_stats.get(node)
        is_short_with_link = (
            stats is not None
            and stats.links > 0
            and stats.characters <= _BYLINE_CHARACTERS
        )
        return is_short_with_link and node.tag not in TEXT_BLOCKS

    if (
        element.is_article
        or element_stats[element].has_title
        or element.tag in _TABLE_PARTS
    ):
        return False
    lengths_by_signature = defaultdict(list)
    for child in element.children:
        stats = element_stats.get(child)
        if stats and not stats.loose_characters and any(map(is_byline, child.children)):
            signature = child.attributes.get("class"), *(
                node.tag for node in child.children
            )
            lengths_by_signature[signature].append(stats.characters)
    post_chars = sum(
        sum(lengths) for lengths in lengths_by_signature.values() if len(lengths) > 1
    )
    return post_chars > _THREAD_SHARE * element_stats[element].characters
