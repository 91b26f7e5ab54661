"""CRF input features for web pages: binary features per block and a transition type per adjacent pair."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

import numpy as np

from flowwarden.llm.arrays import lengths_to_offsets
from flowwarden.llm.crf import Sequences
from flowwarden.llm.page_blocks import (
    CONTAINER_TAGS,
    CUES,
    PROSE_TAGS,
    Block,
    Element,
    Page,
)

_LENGTH_THRESHOLDS = (12, 40, 100, 300)
_LINK_DENSITY_THRESHOLDS = (0.01, 0.5, 0.8)
_TEXT_FRACTION_THRESHOLDS = (0.05, 0.2, 0.5, 0.99)
_MAX_DISTANCE = 4
_LEGAL_NOTICE_PATTERN = re.compile(r"©|all rights reserved|\bcookies\b", re.IGNORECASE)

FEATURES = (
    *(f"in:{tag}" for tag in CONTAINER_TAGS + PROSE_TAGS),
    *(f"cue:{cue}" for cue in CUES),
    *(f"length:{level}" for level in range(len(_LENGTH_THRESHOLDS) + 1)),
    *(f"links:{level}" for level in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
    *(f"container_text:{level}" for level in range(len(_TEXT_FRACTION_THRESHOLDS) + 1)),
    *"sentence legal loose clutter in_marked outside_marked headline before_headline".split(),
    *"in_story outside_story in_fullest outside_fullest".split(),
)
N_TRANSITION_TYPES = 4 * (_MAX_DISTANCE + 1)
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}


def _feature_mask(names: Iterable[str]) -> int:
    return sum(_FEATURE_BITS.get(name, 0) for name in names)


_LANDMARK_MASK = _feature_mask(
    f"in:{tag}" for tag in ("aside", "dialog", "footer", "header", "menu", "nav")
)
_BOILERPLATE_CUE_MASK = (
    _feature_mask(f"cue:{cue}" for cue in CUES if cue != "content")
    | _FEATURE_BITS["in:form"]
)
_BOILERPLATE_MASK = _LANDMARK_MASK | _BOILERPLATE_CUE_MASK
_HEADER_MASK = _feature_mask(["in:header", "cue:header"])
_CONTENT_BITS = [
    _FEATURE_BITS[name] for name in ("in:article", "in:main", "cue:content")
]


def describe(pages: list[Page]) -> Sequences:
    """Convert the blocks of each page into a feature sequence for the CRF."""
    rows = [row for page in pages for row in _Layout(page).describe()]
    n_bytes = -(-len(FEATURES) // 8)
    packed = np.frombuffer(
        b"".join(mask.to_bytes(n_bytes, "little") for mask, _ in rows), np.uint8
    )
    features = np.unpackbits(
        packed.reshape(-1, n_bytes), axis=1, count=len(FEATURES), bitorder="little"
    )
    transition_types = np.array(
        [transition_type for _, transition_type in rows], np.intp
    )
    return Sequences(
        features,
        transition_types,
        lengths_to_offsets([len(page.blocks) for page in pages]),
    )


class _Layout:
    """Page layout analysis: headline position, text distribution, and each element's inherited tags and cues."""

    def __init__(self, page: Page):
        self.page, self.blocks = page, page.blocks
        self.prose = [len(block.text) * (1 - block.link_share) for block in self.blocks]
        self.prose_before = [0, *accumulate(self.prose)]
        self.marks = self._inherited_marks(wrappers=())
        self.headline = self._find_headline()
        if wrappers := {
            element for element in page.elements if self._is_wrapper(element)
        }:
            self.marks = self._inherited_marks(wrappers)

        # A block's container is its nearest enclosing non-prose element that spans multiple blocks, or the root.
        self.container = {}
        for element in page.elements:
            is_paragraph = element.tag in PROSE_TAGS or (
                element.end_block - element.first_block < 2 and element.parent
            )
            self.container[element] = (
                self.container[element.parent] if is_paragraph else element
            )
        self.container_prose = Counter()
        for block, text_length in zip(self.blocks, self.prose):
            if self._is_plain(block):
                self.container_prose[self.container[block.element]] += text_length

    def describe(self) -> Iterable[tuple[int, int]]:
        """Yield each block's feature bitmask and the type of its incoming transition."""
        plain_masks = {
            self.marks[block.element] for block in self.blocks if self._is_plain(block)
        }
        content_bit = next(
            (bit for bit in _CONTENT_BITS if any(mask & bit for mask in plain_masks)), 0
        )
        article = self._find_story()
        total_length = self.container_prose.total() or 1
        largest_container = max(
            self.container_prose, key=self.container_prose.get, default=None
        )
        region, kind = (article, "story") if article else (largest_container, "fullest")
        for index, block in enumerate(self.blocks):
            mask, container = self.marks[block.element], self.container[block.element]
            if index == self.headline:
                mask &= ~_HEADER_MASK
            names = [
                f"length:{bisect(_LENGTH_THRESHOLDS, len(block.text))}",
                f"links:{bisect(_LINK_DENSITY_THRESHOLDS, block.link_share)}",
                f"container_text:{bisect(_TEXT_FRACTION_THRESHOLDS, self.container_prose[container] / total_length)}",
                block.text[-1] in ".!?。" and "sentence",
                len(block.text) < _LENGTH_THRESHOLDS[-1]
                and _LEGAL_NOTICE_PATTERN.search(block.text)
                and "legal",
                block.element.tag not in PROSE_TAGS and "loose",
                mask & _BOILERPLATE_MASK and "clutter",
                content_bit
                and ("in_marked" if mask & content_bit else "outside_marked"),
                index == self.headline and "headline",
                index < self.headline and "before_headline",
                region
                and (
                    f"in_{kind}"
                    if region.first_block <= index < region.end_block
                    else f"outside_{kind}"
                ),
            ]
            yield mask | _feature_mask(names), self._step_kind(
                self.blocks[index - 1].element, block.element
            )

    def _inherited_marks(self, wrappers) -> dict[Element, int]:
        masks = {None: 0}
        for element in self.page.elements:
            mask = _feature_mask(
                [f"in:{element.tag}", *(f"cue:{cue}" for cue in element.cues)]
            )
            masks[element] = masks[element.parent] | (
                mask & ~_BOILERPLATE_CUE_MASK if element in wrappers else mask
            )
        return masks

    def _is_wrapper(self, element: Element) -> bool:
        """Detect layout wrappers, such as "sidebar-layout" or a page-wide form, whose cues are uninformative."""
        if not element.cues and element.tag != "form":
            return False
        start = element.first_block
        end = element.end_block
        if end - start == len(self.blocks) > 2:
            return True
        length_after_headline = (
            self.prose_before[end] - self.prose_before[self.headline + 1]
        )
        return (
            start <= self.headline < end
            and "header" not in element.cues
            and length_after_headline > 0
        )

    def _is_plain(self, block: Block) -> bool:
        return (
            not self.marks[block.element] & _BOILERPLATE_MASK
            and block.link_share < _LINK_DENSITY_THRESHOLDS[1]
        )

    def _find_headline(self) -> int:
        """Return the block index of the most likely article headline (not the site heading), or -1."""

        def score_heading(block: Block) -> int:
            mask = self.marks[block.element]
            in_content = any(mask & bit for bit in _CONTENT_BITS)
            is_aside = mask & _LANDMARK_MASK & ~_HEADER_MASK or (
                mask & _HEADER_MASK and not in_content
            )
            title_match = (block.text in self.page.title) + self.page.title.startswith(
                block.text
            )
            in_article = bool(mask & _CONTENT_BITS[0])
            score = (
                3 * (block.element.tag == "h1")
                + 2 * title_match
                + in_content
                + in_article
            )
            return (
                score
                - 2 * bool(mask & _BOILERPLATE_CUE_MASK & ~_HEADER_MASK)
                - 9 * bool(is_aside)
                - 4 * (block.link_share > 0.8)
            )

        scores = [
            (score_heading(block), -i)
            for i, block in enumerate(self.blocks)
            if block.element.tag in ("h1", "h2")
        ]
        best_score, negated_index = max(scores, default=(0, 1))
        return -negated_index if best_score >= 3 else -1

    def _find_story(self) -> Element | None:
        """Return the lowest common ancestor of the headline and next plain-text block, stopping at ``<article>``."""
        if self.headline >= 0:
            ancestor = self.blocks[self.headline].element
            for index in range(self.headline + 1, len(self.blocks)):
                if self._is_plain(self.blocks[index]):
                    while ancestor.end_block <= index and ancestor.tag != "article":
                        ancestor = ancestor.parent
                    return ancestor
        return None

    def _step_kind(self, left: Element, right: Element) -> int:
        """Encode two blocks' capped DOM distance and whether they share a container and boilerplate flags."""
        same_container = self.container[left] is self.container[right]
        same_flags = not (self.marks[left] ^ self.marks[right]) & _BOILERPLATE_MASK
        distance = 0
        while left is not right and distance < _MAX_DISTANCE:
            left, right = (
                (left.parent, right)
                if left.depth > right.depth
                else (left, right.parent)
            )
            distance += 1
        return 4 * distance + 2 * same_container + same_flags
