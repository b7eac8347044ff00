"""Per-block model features: ancestors, text, neighbours and position relative to the core (most text-dense) region."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from skyledger.llm.webpages.blocks import HEADING_TAGS, Block, Element

# Tags that mark individual units of text and so are not treated as content containers.
_TEXT_TAGS = HEADING_TAGS | frozenset("p pre blockquote li dt dd figcaption".split())


def extract_block_features(blocks: list[Block]) -> list[list[tuple]]:
    """Return a feature list for each block of a single page."""
    if not blocks:
        return []
    tree = _RegionTree(blocks)
    return [tree.features(index) for index in range(len(blocks))]


class _RegionTree:
    """A page as a tree of regions, each an element's range of block indices. Redundant wrappers are collapsed."""

    def __init__(self, blocks: list[Block]):
        regions = _get_block_ranges(blocks)
        edges = [
            (range(index, index + 1), regions[block.element])
            for index, block in enumerate(blocks)
        ]
        edges += [
            (region, regions[element.parent])
            for element, region in regions.items()
            if element.parent
        ]
        self._wider = {child: parent for child, parent in edges if child != parent}
        self._blocks = blocks = _with_inherited_hints(blocks, regions)
        self._weights = [_content_score(block) for block in blocks]
        self._looks = {
            index: (block.element.tag, block.link_share > 0.5)
            for index, block in enumerate(blocks)
        }
        self._n_linked = [0, *accumulate(block.link_share > 0.5 for block in blocks)]
        title_indices = [
            index for index, block in enumerate(blocks) if _is_title(block)
        ]
        self._title = max(
            title_indices,
            key=lambda i: (not blocks[i].hints - {"content", "header"}, i),
            default=-1,
        )

        self._core = core = self._densest()
        self._typical = blocks[max(core, key=self._weights.__getitem__)]
        # Cache each region's lowest common ancestor with the core, as
        # (levels above the core, ancestor, the ancestor's child that contains the region).
        self._meetings, region = {}, core
        while region:
            self._meetings[region], region = (
                len(self._meetings),
                region,
                None,
            ), self._wider.get(region)

    def features(self, index: int) -> list[tuple]:
        """Return the features of one block. Each is a name followed by values that the model weights jointly."""
        block = self._blocks[index]
        reference = self._typical
        leaf = range(index, index + 1)
        tag = block.element.tag
        tags = block.element.tags
        link_bucket = round(2 * block.link_share)
        hints = sorted(block.hints - reference.hints - {"content"})
        has_boilerplate_hint = bool(block.hints - {"content"})
        is_plain = not hints and not link_bucket
        same_path = block.element.path == reference.element.path

        levels_above_core, common_ancestor, branch = self._meeting(leaf)
        branch, in_core = branch or leaf, levels_above_core == 0
        position = min(levels_above_core, 2) * (-1 if index < self._core.start else 1)
        title_location = (
            "absent"
            if self._title < 0
            else (
                "in core"
                if self._title in self._core
                else self._title in common_ancestor
            )
        )
        branch_has_heading, core_has_heading = (
            self._blocks[region.start].element.tag in HEADING_TAGS
            for region in (branch, self._core)
        )
        branch_has_links = self._has_link_blocks(branch)
        container = self._wider.get(leaf, leaf)
        return [
            # Ancestor features
            *(("ancestor", name) for name in sorted(tags - reference.element.tags)),
            *(("hint", hint) for hint in hints),
            *(
                ("name", word)
                for word in sorted(block.element.names - reference.element.names)
            ),
            *(
                ("shared hint", hint, "content" in block.hints)
                for hint in sorted(block.hints & reference.hints)
            ),
            ("tag", tag, position),
            (
                "parent",
                tag,
                block.element.parent and block.element.parent.tag,
                bool(hints),
                link_bucket,
            ),
            ("hinted", bool(hints), position),
            ("intruder", bool(hints), in_core, "article" in tags),
            (
                "doubtful core",
                has_boilerplate_hint,
                bool(reference.hints - {"content"}),
                self._title < 0,
            ),
            (
                "in article",
                "article" in tags,
                "article" in reference.element.tags,
                bool(hints),
            ),
            ("in content", "content" in block.hints, "content" in reference.hints),
            ("same path", same_path, tag in _TEXT_TAGS, position),
            # Text features
            ("plain", is_plain, in_core, same_path, leaf == self._core),
            ("heaviest", block is reference, has_boilerplate_hint, link_bucket),
            ("links", link_bucket, in_core, same_path),
            (
                "length",
                min(len(block.text).bit_length(), 9),
                in_core,
                block is reference,
            ),
            ("sentence", block.text[-1] in ".!?", in_core),
            ("copyright", "©" in block.text, same_path),
            # Position features
            (
                "edge",
                index == 0,
                index == len(self._blocks) - 1,
                in_core,
                has_boilerplate_hint,
            ),
            ("title", title_location, same_path, position),
            ("below title", index > self._title >= 0, tag, link_bucket, bool(hints)),
            (
                "is title",
                index == self._title,
                index < self._title,
                branch_has_links and is_plain,
                in_core,
                core_has_heading,
            ),
            (
                "leads the core",
                index + 1 == self._core.start,
                tag in HEADING_TAGS,
                title_location,
            ),
            (
                "branch",
                min(len(branch), 3),
                branch_has_heading,
                branch_has_links,
                position,
            ),
            (
                "named alike",
                "content" in block.hints & reference.hints,
                bool(hints),
                branch_has_links,
                "section" in tags,
            ),
            (
                "surroundings",
                self._has_link_blocks(common_ancestor),
                len(common_ancestor) == len(self._blocks),
                position,
            ),
            # Neighbour features
            (
                "holder",
                tag,
                min(len(container), 4),
                index == container.start,
                self._looks[container.start][0],
                in_core,
            ),
            ("previous", self._looks.get(index - 1), tag, bool(hints)),
            ("next", self._looks.get(index + 1), tag, bool(hints)),
        ]

    def _densest(self) -> range:
        """Return the top-scoring region, favouring direct containers and the title's parent. Ties go to the first."""
        scores = Counter()
        for index, (block, weight) in enumerate(zip(self._blocks, self._weights)):
            container = range(index, index + 1)
            parent = self._wider.get(container, container)
            if block.element.tag in _TEXT_TAGS or not self._has_link_blocks(parent):
                container = parent
            scores[container] += weight
            scores[self._wider.get(container, container)] += (
                0.55 * weight * (container in self._wider)
            )
        if title_parent := self._wider.get(range(self._title, self._title + 1)):
            scores[title_parent] *= 5
        return max(scores, key=scores.get)

    def _meeting(self, region: range) -> tuple[int, range, range | None]:
        path = []
        while region not in self._meetings:
            path.append(region)
            region = self._wider[region]
        levels_above_core, common_ancestor, branch = self._meetings[region]
        ancestor_info = (
            levels_above_core,
            common_ancestor,
            branch or (path[-1] if path else None),
        )
        self._meetings.update(dict.fromkeys(path, ancestor_info))
        return ancestor_info

    def _has_link_blocks(self, region: range) -> bool:
        return self._n_linked[region.stop] > self._n_linked[region.start]


def _content_score(block: Block) -> float:
    """Score a block by its non-link text length, boosted inside articles and penalized for boilerplate hints."""
    n_content_signals = ("content" in block.hints) + ("article" in block.element.tags)
    return (
        3**n_content_signals
        * 0.003 ** len(block.hints - {"content"})
        * len(block.text)
        * (1.001 - block.link_share)
    )


def _is_title(block: Block) -> bool:
    return block.element.tag == "h1" and block.link_share < 1


def _with_inherited_hints(
    blocks: list[Block], regions: dict[Element, range]
) -> list[Block]:
    """Propagate ancestor hints to blocks. Page-wide wrappers, such as a form, pass on only content and comment hints."""
    cumulative_length = [
        0,
        *accumulate(len(block.text) * (1 - block.link_share) for block in blocks),
    ]
    cumulative_titles = [0, *accumulate(map(_is_title, blocks))]
    inherited = {None: frozenset()}
    for element, region in regions.items():
        hints = element.hints
        if (
            hints
            and cumulative_length[region.stop] - cumulative_length[region.start]
            > cumulative_length[-1] / 2
        ):
            if cumulative_titles[region.stop] > cumulative_titles[region.start] or len(
                region
            ) > max(0.8 * len(blocks), 4):
                hints &= {"content", "comment"}
        inherited[element] = inherited[element.parent] | hints
    return [
        Block(
            block.text,
            block.element,
            block.hints - block.element.hints | inherited[block.element],
            block.link_share,
        )
        for block in blocks
    ]


def _get_block_ranges(blocks: list[Block]) -> dict[Element, range]:
    """Map each element that contains blocks to its range of block indices, with parents ordered before children."""

    def find_first_indices(indices: range) -> dict[Element, int]:
        first_seen = {}
        for index in indices:
            element, unvisited = blocks[index].element, []
            while element and element not in first_seen:
                unvisited.append(element)
                element = element.parent
            first_seen.update(dict.fromkeys(reversed(unvisited), index))
        return first_seen

    first_indices = find_first_indices(range(len(blocks)))
    last_indices = find_first_indices(range(len(blocks))[::-1])
    return {
        element: range(first, last_indices[element] + 1)
        for element, first in first_indices.items()
    }
