"""Infer a site's template by aligning and merging the DOM trees of its pages.

Trees are aligned by simple tree matching (Yang, 1991). Consecutive siblings with the same label
form one slot, so articles of any length align. Slots with constant text are boilerplate, and the
region with the most variable text is treated as the article.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import xxhash

from lakegauge.llm.dom import CONTAINERS, HEADINGS, TEXT_BLOCKS, Block, parse_html

# A template keeps only its most frequent slots. Sites with more also match text by fingerprint.
MAX_SLOTS = 1000

# Text is constant if it appears on at least this many pages and on half of its parent's pages.
MIN_PAGES = 3

# Share of variable text a block needs for the article search to descend into it: TITLED_SHARE if
# it has the headline, NAMELESS_SHARE if its label is generic, and DOMINANT_SHARE otherwise.
TITLED_SHARE = 0.25
DOMINANT_SHARE = 0.5
NAMELESS_SHARE = 0.7

# Runs of up to this many generic containers are treated as layout rather than list items.
MAX_LAYOUT_LENGTH = 8
GENERIC_TAGS = frozenset(("div", "td", "tr"))

# A container with at least this share of its text in links is treated as a menu.
LINK_DENSITY_THRESHOLD = 0.8

LIST_TAGS = frozenset("ul ol dl figure".split())


@dataclass
class Slot:
    """A tree position found on ``n_pages`` pages, with ``size`` non-link characters in total.

    ``digest`` is the hash of its text, or None once two pages differ. ``blocks`` is only available
    for slots built from a single page.
    """

    label: str
    n_pages: int
    size: int
    digest: int | None
    children: list[Slot]
    blocks: list[Block] = field(default_factory=list)

    @classmethod
    def of(cls, blocks: list[Block]) -> Slot:
        child_blocks = (child for block in blocks for child in block.children)
        children = [cls.of(run) for run in _runs(child_blocks)]
        text = "\0".join(block.own_text() for block in blocks if block.size)
        size = sum(block.size - block.linked for block in blocks)
        digest = xxhash.xxh64_intdigest(text.encode())
        return cls(blocks[0].label, 1, size, digest, children, blocks)

    @classmethod
    def from_lists(cls, values: list) -> Slot:
        return cls(*values[:-1], [cls.from_lists(child) for child in values[-1]])

    def to_lists(self) -> list:
        children = [child.to_lists() for child in self.children]
        return [self.label, self.n_pages, self.size, self.digest, children]

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()


def build_slot_tree(html: str) -> Slot:
    """Parse a page into a slot tree with boilerplate removed."""
    body = parse_html(html)
    _remove_boilerplate(
        body, sum(block.size for block in body.walk()), in_article=False
    )
    return Slot.of([body])


def align_trees(tree: Slot, other: Slot) -> tuple[int, list]:
    """Return the size of the largest ordered, level-by-level matching and the matched children.

    Each match holds the indices of two children, followed by the matches among their own children.
    """
    if not tree.children or not other.children:
        return 1, []
    alignments = {
        (i, j): align_trees(left, right)
        for i, left in enumerate(tree.children)
        for j, right in enumerate(other.children)
        if left.label == right.label
    }
    scores = [[0] * (len(other.children) + 1) for _ in range(len(tree.children) + 1)]
    for i in reversed(range(len(tree.children))):
        for j in reversed(range(len(other.children))):
            match_score = (
                alignments[i, j][0] + scores[i + 1][j + 1]
                if (i, j) in alignments
                else 0
            )
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    matches, i, j = [], 0, 0
    while scores[i][j]:
        if (i, j) in alignments and scores[i][j] == alignments[i, j][0] + scores[i + 1][
            j + 1
        ]:
            matches.append((i, j, alignments[i, j][1]))
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return scores[0][0] + 1, matches


def merge(template: Slot, other: Slot) -> Slot:
    """Merge a page or another template into ``template`` in place and return it."""
    _merge_into_template(
        template, other, align_trees(prune_template(template), prune_template(other))[1]
    )
    return prune_template(template)


def prune_template(template: Slot) -> Slot:
    """Keep the ``MAX_SLOTS`` most frequent slots. No slot is more frequent than its parent."""
    slots = [template]
    for slot in slots:
        slots += slot.children
    if len(slots) > MAX_SLOTS:
        retained_ids = set(
            map(id, sorted(slots, key=lambda slot: -slot.n_pages)[:MAX_SLOTS])
        )
        for slot in slots:
            slot.children = [
                child for child in slot.children if id(child) in retained_ids
            ]
    return template


def iter_slot_fingerprints(
    slot: Slot, path_hash: int = 0
) -> Iterator[tuple[Slot, int, int, int]]:
    """Yield (slot, parent path hash, path hash, fingerprint) for each descendant of a page slot.

    A path hash covers the labels leading to a slot. A fingerprint combines it with the text digest.
    """
    for child in slot.children:
        child_path_hash = xxhash.xxh64_intdigest(child.label.encode(), path_hash) >> 1
        yield child, path_hash, child_path_hash, child_path_hash ^ child.digest >> 1
        yield from iter_slot_fingerprints(child, child_path_hash)


def main_text(html: str, template: Slot | None, marks: Collection[int] = ()) -> str:
    """Extract article text, using any site template and constant-text fingerprints (``marks``)."""
    page = build_slot_tree(html)
    body = page.blocks[0]
    expected_sizes, constant_blocks = {}, set()
    if marks:
        constant_blocks.update(
            b
            for slot, *_, fingerprint in iter_slot_fingerprints(page)
            if fingerprint in marks
            for b in slot.blocks
        )
    if template:
        _classify_blocks(
            page,
            template,
            align_trees(prune_template(page), template)[1],
            expected_sizes,
            constant_blocks,
        )
    weights: dict[Block, float] = {}
    _compute_content_weights(body, expected_sizes, constant_blocks, weights)
    article = _select_article(body, weights)
    # If the article has no variable text, the site's pages are duplicates, so keep constant text.
    excluded = constant_blocks if weights[article] else set()
    return " ".join("".join(_iter_texts(article, excluded)).split())


def _runs(siblings: Iterable[Block]) -> Iterator[list[Block]]:
    for label, group in groupby(siblings, lambda block: block.label):
        run = list(group)
        if label in GENERIC_TAGS and len(run) <= MAX_LAYOUT_LENGTH:
            yield from ([block] for block in run)
        else:
            yield run


def _remove_boilerplate(
    block: Block, page_size: int, in_article: bool
) -> tuple[int, int]:
    """Remove nested boilerplate and menus. Return the remaining total and link character counts."""
    size = block.size
    link_size = block.linked * (block.tag != "p" or not in_article)
    retained = []
    for child in block.children:
        is_header = "header" in child.words and not in_article
        if (child.is_furniture or is_header) and not _wraps_article(child, page_size):
            continue
        child_size, child_link_size = _remove_boilerplate(
            child, page_size, in_article or _is_article(child)
        )
        may_be_menu = (
            child.tag in ("ul", "ol", "div") if in_article else child.tag in CONTAINERS
        )
        if (
            not may_be_menu
            or child_link_size < LINK_DENSITY_THRESHOLD * child_size
            or _has_headline(child)
        ):
            retained.append(child)
            size = size + child_size
            link_size = link_size + child_link_size
    block.keep(retained)
    return size, link_size


def _is_article(block: Block) -> bool:
    return not {"article", "main", "post", "entry", "story"}.isdisjoint(block.words)


def _has_headline(block: Block) -> bool:
    return any(node.tag == "h1" for node in block.walk())


def _wraps_article(block: Block, page_size: int) -> bool:
    """Check whether a block that looks like boilerplate contains the article.

    Some sites wrap the whole page in a form, or name their layout container after its sidebar.
    """
    subtree = list(block.walk())
    is_large = 2 * sum(node.size for node in subtree) > page_size
    return any(
        node.tag == "main" or is_large and node.tag == "h1" for node in subtree
    ) and any(node.tag == "p" for node in subtree)


def _merge_into_template(template: Slot, other: Slot, matches: list) -> None:
    template.n_pages += other.n_pages
    template.size += other.size
    if template.digest != other.digest:
        template.digest = None
    children, template_pos, other_pos = [], 0, 0
    for i, j, child_matches in matches:
        _merge_into_template(template.children[i], other.children[j], child_matches)
        children += (
            other.children[other_pos:j] + template.children[template_pos : i + 1]
        )
        template_pos, other_pos = i + 1, j + 1
    template.children = (
        children + other.children[other_pos:] + template.children[template_pos:]
    )


def _classify_blocks(
    page: Slot,
    template: Slot,
    matches: list,
    expected_sizes: dict,
    constant_blocks: set,
) -> None:
    """Record a page's constant blocks and the expected text size of each matched block."""
    for block in page.blocks:
        share = (block.size - block.linked) / max(page.size, 1)
        expected_sizes[block] = share * template.size / template.n_pages
    for i, j, child_matches in matches:
        page_slot = page.children[i]
        template_slot = template.children[j]
        is_frequent = template_slot.n_pages >= max(MIN_PAGES, template.n_pages / 2)
        if is_frequent and template_slot.digest == page_slot.digest:
            constant_blocks.update(page_slot.blocks)
        _classify_blocks(
            page_slot, template_slot, child_matches, expected_sizes, constant_blocks
        )


def _compute_content_weights(
    block: Block, expected_sizes: dict, constant_blocks: set, weights: dict
) -> float:
    """Populate ``weights`` with the expected amount of variable text in each block's subtree."""
    is_variable = block.size and block not in constant_blocks
    own_weight = (
        expected_sizes.get(block, block.size - block.linked) if is_variable else 0
    )
    weights[block] = own_weight + sum(
        _compute_content_weights(c, expected_sizes, constant_blocks, weights)
        for c in block.children
    )
    return weights[block]


def _select_article(body: Block, weights: dict) -> Block:
    """Return the highest-weight ``<article>``, or the page pruned to its most variable region."""
    article = body
    for tag in ("main", "article"):
        candidate = max(
            (b for b in article.walk() if b.tag == tag), key=weights.get, default=None
        )
        if candidate and (
            _has_headline(candidate) or 4 * weights[candidate] >= weights[article]
        ):
            article = candidate
    region = article
    while region.tag != "article" and (
        container := _find_article_container(region, weights)
    ):
        region.keep(
            _include_related_siblings(
                container, [b for b in region.children if weights[b]]
            )
        )
        region.parts, region = list(region.children), container
    return article


def _find_article_container(region: Block, weights: dict) -> Block | None:
    """Return the direct child that contains the article, or None if no single child does."""
    for child in region.children:
        has_prose = any(node.tag == "p" and weights[node] for node in child.walk())
        if (
            has_prose
            and _has_headline(child)
            and weights[child] >= TITLED_SHARE * weights[region]
        ):
            return child
    candidate = max(region.children, key=weights.get, default=None)
    if candidate is None or candidate.tag in TEXT_BLOCKS | LIST_TAGS:
        return None
    min_share = NAMELESS_SHARE if candidate.label in GENERIC_TAGS else DOMINANT_SHARE
    return candidate if weights[candidate] > min_share * weights[region] else None


def _include_related_siblings(container: Block, siblings: list[Block]) -> list[Block]:
    """Return the article container and siblings that share its non-generic label.

    If the container has no headline, the surrounding prose is included too.
    """
    is_named = container.label not in GENERIC_TAGS
    is_untitled = not _has_headline(container)

    def is_prose(block: Block) -> bool:
        return (
            block.label in TEXT_BLOCKS | LIST_TAGS
            or block.tag in HEADINGS
            or _has_headline(block)
        )

    return [
        block
        for block in siblings
        if block is container
        or (is_named and block.label == container.label)
        or (is_untitled and is_prose(block))
    ]


def _iter_texts(block: Block, excluded: set) -> Iterator[str]:
    yield " "
    for part in block.parts:
        if isinstance(part, Block):
            yield from _iter_texts(part, excluded)
        elif block not in excluded:
            yield part
    yield " "
