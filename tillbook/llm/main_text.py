"""Extract a web page's main content using line-block text density.

Stripping the markup leaves one line per block, with blank lines for the tags in between. The amount
of non-link text in a sliding window of lines rises sharply where an article starts and drops to
zero where it ends. The text between these points is extracted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.markup import HEADING_TAGS, Line, extract_text_lines
from tillbook.llm.spacing import LineSpacing
from tillbook.llm.tasks import map_texts

# Minimum effective length of a heading or a line marked up as article content.
MARKED_LENGTH = 80
# Length multipliers for a span that is marked up as main content or as an article, or contains the
# page's headline. They let a short article outrank a longer notice next to it.
_MAIN_WEIGHT = 4
_ARTICLE_WEIGHT = 8
_HEADLINE_WEIGHT = 10


@dataclass(frozen=True)
class LineBlockSettings:
    """Text length is summed over `window_lines` lines. A dense span starts when the sum reaches
    `surge_characters` or, on pages with little text, `surge_share` of the maximum sum.
    """

    window_lines: int = 5
    surge_characters: int = 80
    surge_share: float = 0.5


def extract_articles(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Add or replace the `text` column with the `main_text` of the full, untruncated `html`.

    The text is empty if the html is null or has no article. Rows are processed independently, so
    null or duplicate ids have no effect, and empty input returns no rows.
    """

    def extract(htmls: pa.StringArray) -> list[pa.Array]:
        return [
            pa.array(
                [main_text(html, settings) for html in htmls.to_pylist()], pa.string()
            )
        ]

    return map_texts(pages, extract, "text string", column="html")


def main_text(html: str, settings: LineBlockSettings = LineBlockSettings()) -> str:
    """Return the article's blocks in page order, with whitespace collapsed to single spaces.

    If there are several dense spans, the highest-weighted one is the article, and the first wins
    ties. An advert can split an article in two, so a neighbouring span is also included if the gap
    to it, ignoring the intervening content, is shorter than the window.
    """
    spacing = LineSpacing(extract_text_lines(html))
    lines = spacing.spaced_lines()
    span_bounds = find_dense_spans(
        [_effective_length(line) if line else 0 for line in lines], settings
    )
    spans = [list(filter(None, lines[start:end])) for start, end in span_bounds]
    if not spans:
        return ""
    best_index = max(range(len(spans)), key=lambda index: _span_weight(spans[index]))
    article_spans = [spans[best_index]]
    for earlier_span in reversed(spans[:best_index]):
        if (
            spacing.between(earlier_span[-1], article_spans[-1][0])
            < settings.window_lines
        ):
            article_spans.append(earlier_span)
    article_spans.reverse()
    for later_span in spans[best_index + 1 :]:
        if (
            spacing.between(article_spans[-1][-1], later_span[0])
            < settings.window_lines
        ):
            article_spans.append(later_span)
    return " ".join(line.text for span in article_spans for line in span)


def find_dense_spans(
    lengths: list[int], settings: LineBlockSettings
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) line indices, from where the window sum reaches the threshold to where it is 0."""
    window_size = settings.window_lines
    prefix_sums = [0, *accumulate(lengths + [0] * window_size)]
    window_sums = [
        prefix_sums[start + window_size] - prefix_sums[start]
        for start in range(len(lengths) + 1)
    ]
    threshold = max(
        min(settings.surge_characters, settings.surge_share * max(window_sums)), 1
    )
    span_start = None
    for start, total in enumerate(window_sums):
        if span_start is None and total >= threshold:
            span_start = start
        elif span_start is not None and total == 0:
            yield span_start, start
            span_start = None


def _effective_length(line: Line) -> int:
    """Return the line's contribution to text density, which excludes link text but is never 0."""
    is_marked = line.box.is_article or line.name in HEADING_TAGS
    return max(len(line.text) - line.linked, MARKED_LENGTH if is_marked else 1)


def _span_weight(span: list[Line]) -> int:
    container = span[-1].box
    has_headline = any(line.name == "h1" and not line.is_link for line in span)
    markup_weight = (_MAIN_WEIGHT if container.in_main else 1) * (
        _ARTICLE_WEIGHT if container.is_article else 1
    )
    non_link_length = sum(len(line.text) - line.linked for line in span)
    return non_link_length * markup_weight * (_HEADLINE_WEIGHT if has_headline else 1)
