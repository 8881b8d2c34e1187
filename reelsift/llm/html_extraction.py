"""Main content extraction from web pages, based on line-block text density.

Once the markup is stripped, an article is a dense run of long lines, while menus and notices are
short lines separated by blank lines from layout elements. Summed over a sliding window of lines,
the text length rises sharply where the article starts and drops to zero where it ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.batches import chunked_udf
from reelsift.llm.inputs import sanitize_text
from reelsift.llm.markup import ARTICLE, MAIN, UNMARKED, Line, extract_lines

_MIN_MENU_LINES = 3


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and density thresholds for line-block extraction.

    A window is dense if it has at least ``surge_chars`` characters or, on pages with little text,
    at least ``surge_share`` of the page's largest window sum.
    """

    window_lines: int = 2
    surge_chars: int = 300
    surge_share: float = 0.6

    def main_text(self, html: str) -> str:
        """Extract the text between the empty windows enclosing the first and last dense ones."""
        lines, lengths = _text_density_profile(extract_lines(html), self.window_lines)
        sums = np.convolve([0, *lengths, 0], np.ones(self.window_lines, np.int64))
        if not sums.any():
            return ""
        dense_windows = np.flatnonzero(
            sums >= min(self.surge_chars, self.surge_share * sums.max())
        )
        empty_windows = np.flatnonzero(sums == 0)
        start = empty_windows[empty_windows < dense_windows[0]][-1]
        end = empty_windows[empty_windows > dense_windows[-1]][0] - self.window_lines
        return "\n".join(_trim_menus(lines[start:end]))


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace ``text``, the main content of each full ``html`` page, and its ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. All rows are kept, including duplicates, and no shuffle is
    needed. Null pages and pages with only boilerplate and links produce empty text. Pages may be
    malformed and of any length. Empty input returns no rows.
    """

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(map(config.main_text, chunk.to_pylist()), pa.string())

    extracted = pages.withColumn(
        "text", chunked_udf(extract_chunk, "string")(sanitize_text("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _text_density_profile(
    lines: list[Line], window_lines: int
) -> tuple[list[Line], list[int]]:
    """Return the candidate content lines and the effective length of each.

    Link text is not counted unless an article or main element contains the main text. In that
    case, the rest of the page is blanked and blank lines inside the element are dropped.
    """
    content_zones = (
        zone
        for zone in (ARTICLE, MAIN)
        if _contains_main_text(lines, zone, window_lines)
    )
    zone = next(content_zones, UNMARKED)
    if zone == UNMARKED:
        return lines, [line.n_unlinked for line in lines]
    if zone == MAIN:
        lines = list(_unmark_articles_outside_main(lines))
    compacted = (line for line in lines if line.text or line.zone < zone)
    masked = [
        line if line.zone >= zone else line._replace(text="") for line in compacted
    ]
    return masked, [len(line.text) for line in masked]


def _contains_main_text(lines: list[Line], zone: int, window_lines: int) -> bool:
    """Check whether one element in the zone has as much non-link text as any run outside it."""
    max_inside = max_outside = inside = outside = n_blank = 0
    for line in lines:
        if line.zone >= zone:
            inside, outside = inside + line.n_unlinked, 0
        elif line.zone >= UNMARKED:
            # Blank lines in a main element are ignored, so an empty window only ends unmarked runs.
            n_blank = 0 if line.n_unlinked or line.zone > UNMARKED else n_blank + 1
            inside = 0
            outside = outside + line.n_unlinked if n_blank < window_lines else 0
        max_inside = max(max_inside, inside)
        max_outside = max(max_outside, outside)
    return max_inside >= max(max_outside, 1)


def _unmark_articles_outside_main(lines: list[Line]) -> Iterator[Line]:
    """Yield all lines, resetting the zone to ``UNMARKED`` for those outside a main element."""
    for _, group in groupby(lines, lambda line: line.zone == UNMARKED):
        run = list(group)
        is_main = any(line.zone == MAIN for line in run)
        yield from (line if is_main else line._replace(zone=UNMARKED) for line in run)


def _trim_menus(lines: list[Line]) -> Iterator[str]:
    """Yield line texts, dropping leading and trailing link lists outside an article element."""
    non_empty = (line for line in lines if line.text)
    by_kind = groupby(
        non_empty, lambda line: not line.n_unlinked and line.zone < ARTICLE
    )
    runs = [(is_links, [line.text for line in run]) for is_links, run in by_kind]
    for i, (is_links, texts) in enumerate(runs):
        if not is_links or len(texts) < _MIN_MENU_LINES or 0 < i < len(runs) - 1:
            yield from texts
