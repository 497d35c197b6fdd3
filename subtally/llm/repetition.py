"""Quality filters for repetition within a document, computed with a word-level suffix array."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from subtally.llm.batches import MEGABYTE, map_texts
from subtally.llm.words import WHITE_SPACE, coverage_mask, encode_words, group_indices

_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered long, longest_repeat long"
)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of adjacent suffixes.

    The last symbol must be unique. Each prefix-doubling step sorts only the suffixes still tied.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank, rank_levels = np.zeros(size, np.int32), []
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * size
            + rank[suffixes[tied] + (1 << len(rank_levels))]
        )
        rank_levels.append(rank)

    lcp = np.zeros(size - 1, np.int64)
    matching_pairs = np.flatnonzero(symbols[suffixes[:-1]] == symbols[suffixes[1:]])
    left = suffixes[matching_pairs]
    right = suffixes[matching_pairs + 1]
    for level in reversed(range(len(rank_levels))):
        step = (rank_levels[level][left] == rank_levels[level][right]) * (1 << level)
        left, right = left + step, right + step
    lcp[matching_pairs] = left - suffixes[matching_pairs]
    return suffixes, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer repeat.

    The longest repeat starting at a position is given by the deepest LCP interval containing
    that suffix, whose depth is the larger of the suffix's two adjacent LCP values.
    """
    suffixes, lcp = build_suffix_array(symbols)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.append(0, repeat_lengths[:-1]) <= repeat_lengths)
    )
    return starts, repeat_lengths[starts]


def _count_surface_features(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, WHITE_SPACE).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _compute_repetition_metrics(texts: list[bytes], min_repeat: int) -> list:
    word_ids, word_counts, vocabulary = encode_words(texts)
    # Give each text a disjoint alphabet and its own sentinel so they can share one suffix array.
    text_indices = group_indices(word_counts + 1)
    symbols = text_indices << 32 | np.insert(
        word_ids, np.cumsum(word_counts), len(vocabulary)
    )
    starts, lengths = find_maximal_repeats(symbols)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)

    def count_covered_words(min_length: int) -> np.ndarray:
        is_long_enough = lengths >= min_length
        is_covered = coverage_mask(
            starts[is_long_enough], (starts + lengths)[is_long_enough], len(symbols)
        )
        return np.bincount(text_indices[is_covered], minlength=len(texts))

    surface_features = zip(*map(_count_surface_features, texts))
    return [
        word_counts,
        *surface_features,
        count_covered_words(3),
        count_covered_words(min_repeat),
        longest_repeat,
    ]


def evaluate_repetition(
    docs: DataFrame,
    min_words: int = 50,
    min_repeat: int = 8,
    max_covered: float = 0.3,
    max_repeat: int = 200,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, word, symbol and repeat counts, and two quality flags per row.

    ``base_failed`` is true if the text has fewer than ``min_words`` words, or over half of them
    are in repeated trigrams. ``kept`` is true if ``base_failed`` is false, repeats of at least
    ``min_repeat`` words cover at most ``max_covered`` of the text, and no repeat is longer than
    ``max_repeat`` words. Occurrences may overlap, and the first occurrence is also counted.

    Each row is evaluated independently and in full, regardless of its id. A null or empty text
    has counts of 0 and fails. Other columns are ignored.
    """
    metrics_df = map_texts(
        docs,
        lambda texts: _compute_repetition_metrics(texts, min_repeat),
        _METRICS_SCHEMA,
        carry,
        limit=MEGABYTE // 4,
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (2 * col("n_repeat_words") > n_words)
    within_limits = (col("n_covered") <= max_covered * n_words) & (
        col("longest_repeat") <= max_repeat
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )
