"""Extract the main text of web pages using the line-block distribution (Chen, 2010).

After stripping markup, line lengths are summed over a sliding window. An article appears as a dense segment, where
the sum reaches a threshold before dropping back to zero. A multi-section article has one dense segment per
section, so everything from the first to the last one within the containing element is kept.
"""

from collections.abc import Iterator, Mapping, Sequence, Set
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.documents import text_or_empty
from tillstar.llm.markup import extract_text_lines

WINDOW_LINES = 3
# Minimum characters in a window for its segment to be dense. If no window reaches it, the page's maximum is used.
SURGE_CHARS = 86
# The segment with the most text is taken as the article. Text under a headline is weighted by this factor.
HEADLINE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, window_lines: int = WINDOW_LINES, surge_chars: int = SURGE_CHARS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. The text is empty, never null, if the HTML is null or has no article. Malformed markup is tolerated.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py(), window_lines, surge_chars)
                for html in batch["text"]
            ]
            yield batch.set_column(2, "text", pa.array(texts, pa.string()))

    html_df = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    return html_df.mapInArrow(extract_batches, html_df.schema.toNullable())


def main_text(
    html: str, window_lines: int = WINDOW_LINES, surge_chars: int = SURGE_CHARS
) -> str:
    lines = extract_text_lines(html, gap=window_lines)
    headlines = {i for i, line in enumerate(lines) if line.is_headline}
    ancestor_depths = {i: line.joint for i, line in enumerate(lines) if line.text}
    article_range = find_article_range(
        [len(line.text) for line in lines],
        window_lines,
        surge_chars,
        headlines,
        ancestor_depths,
    )
    return "\n\n".join(line.text for line in lines[article_range] if line.text)


def find_article_range(
    lengths: Sequence[int],
    window_lines: int,
    surge_chars: int,
    headlines: Set[int] = frozenset(),
    ancestor_depths: Mapping[int, int] | None = None,
) -> slice:
    """Return the slice of lines from the start of the article's first segment to the end of its last.

    A segment starts where the window sum becomes positive, so short lines before the first long one are kept.
    ``ancestor_depths`` maps each non-empty line to its ``joint``. If omitted, all lines share one container.
    """
    prefix_sums = [0, *accumulate([*lengths, *[0] * window_lines])]
    window_sums = [
        prefix_sums[line + window_lines] - prefix_sums[line]
        for line in range(len(lengths))
    ]
    segments = [
        list(lines)
        for has_text, lines in groupby(
            range(len(window_sums)), lambda line: window_sums[line] > 0
        )
        if has_text
    ]
    if not segments:
        return slice(0)
    threshold = min(surge_chars, max(window_sums))
    sizes = [prefix_sums[lines[-1] + 1] - prefix_sums[lines[0]] for lines in segments]
    weights = [
        size
        * (
            HEADLINE_WEIGHT
            if headlines & set(lines)
            else max(window_sums[line] for line in lines) >= threshold
        )
        for size, lines in zip(sizes, segments)
    ]
    has_headline = [bool(headlines & set(lines)) for lines in segments]
    depths = [
        [
            ancestor_depths[line] if ancestor_depths else 0
            for line in lines
            if lengths[line]
        ]
        for lines in segments
    ]
    first = last = weights.index(max(weights))

    def is_adjacent_to_next(segment: int) -> bool:
        return segments[segment + 1][0] - segments[segment][-1] <= 2 * window_lines

    while (
        first > 0
        and not has_headline[first]
        and weights[first - 1]
        and is_adjacent_to_next(first - 1)
    ):
        first -= 1
    while last + 1 < len(segments) and weights[last + 1] and is_adjacent_to_next(last):
        last += 1
    first, last = _expand_to_container(first, last, weights, has_headline, depths)
    return slice(segments[first][0], segments[last][-1] + 1)


def _expand_to_container(
    first: int,
    last: int,
    weights: Sequence[int],
    has_headline: Sequence[bool],
    depths: Sequence[Sequence[int]],
) -> tuple[int, int]:
    """Expand a segment range back to its headline, then to every dense segment in the common container.

    The container is the innermost ancestor with more than one dense segment, since deeper ones only wrap a section.
    """

    def find_dense_segments(min_depth: int) -> list[int]:
        low, high = first, last
        while low > 0 and depths[low][0] >= min_depth:
            low -= 1
        while high + 1 < len(depths) and depths[high + 1][0] >= min_depth:
            high += 1
        return [segment for segment in range(low, high + 1) if weights[segment]]

    def common_ancestor_depth(low: int, high: int) -> int:
        return min(
            [
                depth
                for segment_depths in depths[low : high + 1]
                for depth in segment_depths
            ][1:]
        )

    dense_segments = find_dense_segments(0)
    first = max(
        (
            segment
            for segment in dense_segments
            if segment <= first and has_headline[segment]
        ),
        default=first,
    )
    spans = (
        [(first, last)]
        if first < last
        else [pair for pair in pairwise(dense_segments) if first in pair]
    )
    spans = [
        (low, high) for low, high in spans if low == first or not has_headline[first]
    ]
    if not spans:
        return first, last
    dense_segments = find_dense_segments(
        max(0, *[common_ancestor_depth(*span) for span in spans])
    )
    return first if has_headline[first] else dense_segments[0], dense_segments[-1]
