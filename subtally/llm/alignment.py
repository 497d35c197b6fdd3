"""Banded edit distance: Ukkonen's algorithm for one pair, vectorised row-wise DP for many."""

import numpy as np

from subtally.llm.words import group_offsets

_MIN_VECTORISED_PAIRS = 32
_FEW_DIAGONALS, _STRIDE = 4, 512


def within_edits(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Symbols must be non-negative. The band widens by one diagonal on each side per edit, so
    near-duplicates are cheap to compare at any length, and memory use is linear.
    """
    if len(left) > len(right):
        left, right = right, left
    n_rows, n_cols = len(left), len(right)
    length_diff = n_cols - n_rows
    if length_diff > limit:
        return False
    if np.count_nonzero(left != right[:n_rows]) + length_diff <= limit:
        return True
    if n_cols - _count_common_symbols(left, right) > limit:
        return False
    left = np.append(left, -1)
    right = np.append(right, -2)
    centre = limit + 1
    furthest = np.full(2 * centre + 1, -n_cols - 2)
    furthest[centre] = -1
    for edits in range(limit + 1):
        # Prune diagonals that cannot reach the target diagonal with the remaining edits.
        low = max(-edits, -n_rows, length_diff - (limit - edits))
        high = min(edits, n_cols, length_diff + (limit - edits))
        diagonals = np.arange(low, high + 1)
        prev = furthest[centre + low - 1 : centre + high + 2]
        frontier = np.maximum(np.maximum(prev[1:-1], prev[2:]) + 1, prev[:-2])
        frontier = np.minimum(frontier, np.minimum(n_rows, n_cols - diagonals))
        _extend_diagonals(left, right, frontier, diagonals)
        furthest[centre + low : centre + high + 1] = frontier
        if furthest[centre + length_diff] >= n_rows:
            return True
    return False


def pairs_within_edits(
    symbols: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for many pairs of the sequences concatenated in ``symbols``.

    ``pairs`` is a (2, n) array of sequence indexes. The bands of all pairs advance in lockstep, so
    pairs of similar length amortise the cost of each step.
    """
    starts = group_offsets(sizes)
    if len(limits) < _MIN_VECTORISED_PAIRS:
        sides = (
            [symbols[starts[i] : starts[i] + sizes[i]] for i in side] for side in pairs
        )
        return np.fromiter(
            map(within_edits, *sides, limits.tolist()), bool, len(limits)
        )
    shorter, longer = np.where(sizes[pairs[0]] <= sizes[pairs[1]], pairs, pairs[::-1])
    n_rows = sizes[shorter]
    length_diff = sizes[longer] - sizes[shorter]
    width = int(limits.max()) + 1
    min_diagonal = -(np.maximum(limits - length_diff, 0) // 2)
    offsets = np.arange(n_rows.max() + width)[:, None]
    padded = np.append(symbols, symbols.dtype.type(0))
    left = padded.take(starts[shorter] + offsets, mode="clip")
    right = padded.take(starts[longer] + min_diagonal + offsets, mode="clip")
    columns = min_diagonal + offsets[:width]
    band = np.where(columns < 0, width, columns).astype(
        np.min_scalar_type(2 * len(offsets))
    )
    is_match = np.zeros(len(limits), bool)
    for row in range(n_rows.max() + 1):
        done = np.flatnonzero((n_rows == row) & (length_diff <= limits))
        is_match[done] = band[(length_diff - min_diagonal)[done], done] <= limits[done]
        deletion_cost = band[1:] + 1
        band += left[row] != right[row : row + width]
        np.minimum(band[:-1], deletion_cost, out=band[:-1])
        for n_inserts in (1 << power for power in range((width - 1).bit_length())):
            np.minimum(
                band[n_inserts:], band[:-n_inserts] + n_inserts, out=band[n_inserts:]
            )
    return is_match


def _count_common_symbols(left: np.ndarray, right: np.ndarray) -> int:
    """Return the multiset intersection size, an upper bound on the matches in any alignment."""
    left, right = np.sort(left), np.sort(right)
    occurrence_index = np.arange(len(left)) - left.searchsorted(left)
    right_counts = right.searchsorted(left, "right") - right.searchsorted(left)
    return np.count_nonzero(occurrence_index < right_counts)


def _extend_diagonals(left, right, frontier: np.ndarray, diagonals: np.ndarray) -> None:
    """Advance each diagonal to its next mismatch; the sequences must end in different sentinels."""
    active = np.flatnonzero(left[frontier] == right[frontier + diagonals])
    while len(active) > _FEW_DIAGONALS:
        frontier[active] += 1
        active = active[
            left[frontier[active]] == right[frontier[active] + diagonals[active]]
        ]
    for index in active.tolist():
        row = int(frontier[index])
        shift = int(diagonals[index])
        while left[row] == right[row + shift]:
            size = min(_STRIDE, len(left) - row, len(right) - row - shift)
            mismatches = (
                left[row : row + size] != right[row + shift : row + shift + size]
            )
            row += int(mismatches.argmax()) or size
        frontier[index] = row
