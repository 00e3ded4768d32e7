"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) index pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence is kept.
    Each gap is then aligned separately, as more words are unique within it. A gap with no anchor falls back
    to matching its common prefix or suffix.
    """
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        lower, upper = gaps.pop()
        text_range = range(lower[0] + 1, upper[0])
        template_range = range(lower[1] + 1, upper[1])
        if not text_range or not template_range:
            continue
        text_unique, template_unique = _unique_words(text, text_range), _unique_words(
            template, template_range
        )
        matches = longest_increasing_subsequence(
            [
                (i, template_unique[word])
                for word, i in text_unique.items()
                if word in template_unique
            ]
        )
        if not matches:
            matches = _matching_run(text, template, text_range, template_range)
            matches = (
                matches
                or _matching_run(
                    text, template, text_range[::-1], template_range[::-1]
                )[::-1]
            )
        if matches:
            pairs += matches
            gaps += zip([lower, *matches], [*matches, upper])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence whose second elements strictly increase, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_words(words: Sequence[str], indices: range) -> dict[str, int]:
    counts = Counter(words[indices.start : indices.stop])
    return {words[i]: i for i in indices if counts[words[i]] == 1}


def _matching_run(
    text: Sequence[str],
    template: Sequence[str],
    text_range: range,
    template_range: range,
) -> list[Pair]:
    run = []
    for text_index, template_index in zip(text_range, template_range):
        if text[text_index] != template[template_index]:
            break
        run.append((text_index, template_index))
    return run
