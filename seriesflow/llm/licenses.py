"""Detect licence texts and notices in documents using patience alignment. No shuffle is required."""

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.columns import with_fields
from seriesflow.llm.license_templates import CATEGORIES, TEMPLATES, Template
from seriesflow.llm.patience import align
from seriesflow.llm.tasks import as_strings, batch_column

# Maximum ratio of match length to template length, allowing for inserted names, years and numbering.
MAX_SPAN_RATIO = 1.25

_WORD = re.compile(r"[^\W_]+")
_RESULT_SCHEMA = """license string, category string, coverage double,
    matches array<struct<license: string, category: string, coverage: double, start: bigint, stop: bigint>>"""


class Match(NamedTuple):
    """A licence match spanning the zero-based character range [`start`, `stop`)."""

    license: str
    category: str
    coverage: float
    start: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add columns describing the licences detected in each row's full `text`.

    Words are case-insensitive alphanumeric runs. A template matches when at least `min_coverage` of its words,
    including all its keywords, align in order. `matches` is sorted by position. Overlaps are resolved in favour
    of the highest count of aligned minus missing words, with ties broken by name. `license`, `category` and
    `coverage` come from the most restrictive match.

    Unmatched text, including null or empty text, gets empty `matches`, a null licence and a coverage of 0. Rows
    are scanned independently, so ids may be null or duplicated. Other columns are preserved unless an output
    column has the same name. Empty input gives empty output.
    """
    scanner = LicenseScanner(templates, min_coverage)

    def scan_text(text: str) -> tuple:
        matches = scanner.matches(text)
        if not matches:
            return None, None, 0.0, []
        strictest = max(
            matches,
            key=lambda match: (CATEGORIES.index(match.category), match.coverage),
        )
        return strictest.license, strictest.category, strictest.coverage, matches

    def make_batch_fn() -> Callable[[pa.Array], list[tuple]]:
        return lambda texts: [scan_text(text) for text in as_strings(texts)]

    return with_fields(
        docs,
        batch_column(docs.sparkSession, make_batch_fn, F.col("text"), _RESULT_SCHEMA),
    )


class LicenseScanner:
    """A reusable scanner that matches texts against pre-tokenized licence templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self._min_coverage = min_coverage
        self._templates = [
            (template, _words(template.key_words), _words(template.text))
            for template in templates
        ]
        for template, keywords, template_words in self._templates:
            if (
                template.category not in CATEGORIES
                or not template_words
                or not set(keywords) <= set(template_words)
            ):
                raise ValueError(
                    f"{template.license} needs a known category and a text with its key words"
                )

    def matches(self, text: str) -> list[Match]:
        """Return the matches in `text`. It is only tokenized and aligned if it contains a template's keywords."""
        text_contains = cache(text.casefold().__contains__)
        candidate_templates = [
            entry for entry in self._templates if all(map(text_contains, entry[1]))
        ]
        if not candidate_templates:
            return []
        words = _words(text)
        candidate_matches = {
            (
                len(template_words) - 2 * num_aligned,
                last - first,
                first,
                template,
                num_aligned / len(template_words),
            )
            for template, keywords, template_words in candidate_templates
            for first, last, num_aligned in self._alignments(
                words, set(keywords), template_words
            )
        }
        spans = (
            [word.span() for word in _WORD.finditer(text)] if candidate_matches else []
        )
        covered, selected = bytearray(len(words)), []
        for _, extent, first, template, coverage in sorted(candidate_matches):
            last = first + extent
            if not any(covered[first : last + 1]):
                covered[first : last + 1] = b"\1" * (extent + 1)
                selected.append(
                    Match(
                        template.license,
                        template.category,
                        coverage,
                        spans[first][0],
                        spans[last][1],
                    )
                )
        return sorted(selected, key=lambda match: match.start)

    def _alignments(
        self, words: list[str], keywords: set[str], template_words: list[str]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the first word index, last word index and aligned word count of each qualifying alignment.

        Few words are unique in a long text, so it is aligned in sliding windows slightly longer than the
        template. Windows with too few template words to reach the minimum coverage are skipped.
        """
        vocabulary = set(template_words)
        min_aligned = math.ceil(self._min_coverage * len(template_words) - 1e-9)
        stride = max(1, len(template_words) // 8)
        window_size = math.ceil(len(template_words) * MAX_SPAN_RATIO) + stride - 1
        hits = [idx for idx, word in enumerate(words) if word in vocabulary]
        next_start = 0
        for hit_idx, start in enumerate(hits):
            if (
                start < next_start
                or bisect_left(hits, start + window_size) - hit_idx < min_aligned
            ):
                continue
            next_start = start + stride
            window = words[start : start + window_size]
            aligned = (
                [idx for idx, _ in align(window, template_words)]
                if keywords.issubset(window)
                else []
            )
            if len(aligned) >= min_aligned and keywords <= {
                window[idx] for idx in aligned
            }:
                yield start + aligned[0], start + aligned[-1], len(aligned)


def _words(text: str) -> list[str]:
    return list(map(str.casefold, _WORD.findall(text)))
