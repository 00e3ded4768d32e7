"""Rule-based quality filtering: drop lines that fail a rule, then documents that lost too much text.

All rules are row-level column expressions, so there is no shuffle and no Python on the executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.columns import named_struct
from seriesflow.llm.columns import let, with_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
NOISY_PUNCTUATION = r"[!?#*$%&|<>~^=_]"
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
MENU_SEPARATOR = r"\s[|»›·•>/]\s"

# Lowercase navigation and boilerplate phrases. Copyright and license lines are kept for the license scan.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "skip to content",
    "skip to main content",
)
BOILERPLATE_PHRASES = (
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Lengths are in characters.

    A line is rejected by the first rule that matches:

    * `navigation` if it has three or more delimited entries averaging at most `menu_entry_length`,
      or is itself no longer than that and starts with a navigation phrase;
    * `boilerplate` if it is at most `notice_length` long and contains a boilerplate phrase;
    * `punctuation` if no sentence ends within its last `open_tail_length` characters, or if noisy punctuation
      such as `!` or `#` makes up more than three characters and more than `max_mark_share` of the line.

    A document fails the base check if it has fewer than `min_words` words, or more than `max_repeat_percent`
    of them are in repeated trigrams. It is also rejected if failing lines exceed `max_loss` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.25
    menu_entry_length: int = 30
    notice_length: int = 200
    open_tail_length: int = 160
    max_mark_share: float = 0.15
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each document.

    From the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and
    `base_failed`. From cleaning: `n_<rule>_lines` per rule, `clean_text`, `lost_share` and `kept`.

    Rows are evaluated independently, so IDs may be null or duplicated. A null text is treated as empty: all
    counts are 0 and it fails the base check. Blank lines are kept, and texts are never truncated.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    text = F.coalesce("text", F.lit(""))
    with_counts = with_fields(
        docs,
        let(
            F.regexp_extract_all(text, F.lit(WORD), 0),
            lambda words: _compute_text_counts(text, words),
        ),
    )
    labeled_lines = F.transform(
        F.split(text, "\n"),
        lambda line: named_struct(
            {"line": line, "failed": _first_failed_rule(line, thresholds)}
        ),
    )
    cleaned = with_fields(with_counts, let(labeled_lines, _summarize_cleaning))

    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    passes_checks = ~base_failed & (F.col("lost_share") <= thresholds.max_loss)
    return cleaned.withColumns({"base_failed": base_failed, "kept": passes_checks})


def clean_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with their original columns and cleaned `text`."""
    passing_docs = assess_quality(
        docs.select("text", F.struct("*").alias("row")), thresholds
    ).filter("kept")
    return passing_docs.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _first_failed_rule(line: Column, thresholds: QualityThresholds) -> Column:
    length = F.length(line)
    n_entries = F.regexp_count(line, F.lit(MENU_SEPARATOR)) + 1
    is_menu = n_entries >= F.greatest(F.lit(3), length / thresholds.menu_entry_length)
    is_link = (length <= thresholds.menu_entry_length) & line.rlike(
        r"^\W*" + _build_phrase_pattern(thresholds.navigation_phrases)
    )
    is_boilerplate = (length <= thresholds.notice_length) & line.rlike(
        _build_phrase_pattern(thresholds.boilerplate_phrases)
    )
    is_unterminated = ~F.substring(
        line, -thresholds.open_tail_length, thresholds.open_tail_length
    ).rlike(SENTENCE_END)
    is_noisy = F.regexp_count(line, F.lit(NOISY_PUNCTUATION)) > F.greatest(
        F.lit(3), length * thresholds.max_mark_share
    )
    return (
        F.when(~line.rlike(WORD), None)
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_unterminated | is_noisy, "punctuation")
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return rf"(?i)\b(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})\b"


def _summarize_cleaning(lines: Column) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return F.length(F.array_join(selected_lines["line"], ""))

    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failed"] == rule)).cast(
            "bigint"
        )

    passed = F.filter(lines, lambda line: line["failed"].isNull())
    failed = F.filter(lines, lambda line: line["failed"].isNotNull())
    return named_struct(
        {
            **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
            "clean_text": F.array_join(passed["line"], "\n"),
            "lost_share": count_chars(failed)
            / F.greatest(count_chars(lines), F.lit(1)),
        }
    )


def _compute_text_counts(text: Column, words: Column) -> Column:
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }
    return named_struct({name: count.cast("bigint") for name, count in counts.items()})


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into one integer,
    with its hash in the high bits and its position in the low bits. Only trigrams with a duplicate hash are
    compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(3)]

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**32 - 1).cast("int")
        return named_struct({"text": F.concat_ws(" ", *get_trigram(pos)), "at": pos})

    third_words = F.slice(words, 3, F.size(words))
    packed_keys = F.transform(
        third_words, lambda _, pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos
    )
    candidates = _find_duplicates(packed_keys, lambda key: F.shiftright(key, 32))
    duplicates = _find_duplicates(
        F.transform(candidates, decode_trigram), lambda candidate: candidate["text"]
    )
    covered_positions = F.transform(
        duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. The items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
