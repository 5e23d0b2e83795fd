"""Compute the blank lines to insert between a page's text lines after its markup is stripped.

Source line breaks are unreliable because many pages have none, so spacing comes from the tag
structure: small gaps between paragraphs, medium gaps between sections of the same text, and large
gaps between unrelated containers.
"""

from collections import defaultdict
from itertools import accumulate, groupby

from tillbook.llm.markup import CONTAINER_TAGS, Line

PARAGRAPH_GAP = 1
PART_GAP = 3
BOX_GAP = 8

# Block elements that are wrapped in their own container only for styling.
_INSET_TAGS = frozenset("pre blockquote figcaption caption th td".split())


class LineSpacing:
    """Computes the gaps between the lines of a single page."""

    def __init__(self, lines: list[Line]):
        first_index_by_box = {}
        paragraphs = defaultdict(list)
        self._lines, self._paragraphs = lines, paragraphs
        for index, line in enumerate(lines):
            first_index_by_box.setdefault(line.box, index)
            if (
                line.name == "p"
                and line.is_prose
                and not line.wrapper
                and not line.box.is_page
            ):
                paragraphs[line.box].append(index)

        # Lines between two paragraphs of the same container belong to the same text.
        depth_deltas = [0] * (len(lines) + 1)
        for indices in paragraphs.values():
            depth_deltas[indices[0] + 1] += 1
            depth_deltas[indices[-1] + 1] -= 1
        self._enclosed = [depth > 0 for depth in accumulate(depth_deltas)]

        # A container that starts with an h1 and has at most a lead paragraph wraps a text's sections.
        self._frames = {
            box
            for box, index in first_index_by_box.items()
            if lines[index].name == "h1"
            and len(paragraphs[box]) < 2
            and not box.is_page
            if not any(line.is_link for line in lines[index : index + 2])
        }

    def spaced_lines(self) -> list[Line | None]:
        """Return the page's lines without navigation menus, with None for each blank line."""
        result, prev_index = [], None
        for index in self._unlinked():
            if prev_index is not None:
                prev_line = self._lines[prev_index]
                line = self._lines[index]
                gap = self.between(prev_line, line)
                follows_heading = (
                    prev_line.name in ("h1", "h2") and index == prev_index + 1
                )
                either_in_article = prev_line.box.is_article or line.box.is_article
                if (
                    follows_heading and not prev_line.linked or self._enclosed[index]
                ) and not either_in_article:
                    gap = min(gap, PART_GAP)
                result += [None] * gap
            result.append(self._lines[index])
            prev_index = index
        return result

    def between(self, a: Line, b: Line) -> int:
        """Return the number of blank lines between two lines, assuming they are adjacent."""
        if a.home is b.home:
            return PARAGRAPH_GAP
        if a.box.is_article or b.box.is_article:
            return BOX_GAP
        shared_frames = self._frames & {a.box, a.box.box} & {b.box, b.box.box}
        is_same_text = (
            shared_frames
            or self._are_peers(a, b)
            or _is_nested_in(a, b)
            or _is_nested_in(b, a)
        )
        return PART_GAP if is_same_text else BOX_GAP

    def _are_peers(self, a: Line, b: Line) -> bool:
        """Check whether two lines are in similar siblings or a container that wraps each paragraph."""
        element_a, element_b = a.home, b.home
        is_similar = (element_a.box, element_a.name, element_a.look) == (
            element_b.box,
            element_b.name,
            element_b.look,
        )
        if a.wrapper and b.wrapper and a.box is b.box:
            return is_similar or not (a.box.is_page or self._paragraphs[a.box])
        return is_similar and (element_a.name == "section" or bool(element_a.look))

    def _unlinked(self) -> list[int]:
        """Return the indices of lines that are not part of a navigation menu.

        A menu is a bare link in a container or, outside body text, a run of consecutive link lines.
        """
        content_indices, lines = [], self._lines
        for _, group in groupby(
            range(len(lines)), lambda i: (lines[i].is_link, lines[i].box)
        ):
            run = list(group)
            for index in run:
                line = lines[index]
                if line.box.is_article or self._enclosed[index]:
                    is_menu = (
                        line.name in CONTAINER_TAGS and line.name not in _INSET_TAGS
                    )
                else:
                    is_menu = line.name in CONTAINER_TAGS or len(run) > 1
                if not (line.is_link and is_menu):
                    content_indices.append(index)
        return content_indices


def _is_nested_in(inner: Line, outer: Line) -> bool:
    """Check whether `inner` is in a plain subsection or an inset block of `outer`'s container."""
    if inner.name in _INSET_TAGS and outer.home is inner.box:
        return True
    is_plain = (
        inner.name in _INSET_TAGS
        or inner.home.name == "section"
        or not inner.home.style
    )
    parent_box = inner.box.box if inner.name in _INSET_TAGS else inner.home.box
    return is_plain and parent_box is outer.box and not outer.box.is_page
