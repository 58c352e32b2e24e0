"""Find periodic runs in a numeric sequence using minimizers at doubling scales.

Short periods are found by comparing the sequence with itself at each lag. Periods in ``[s, 2 s)``
are found together at *scale* ``s``, using *k-grams* of ``2 s`` consecutive values. Each k-gram
spans a full period, so within a run it recurs only at multiples of the period. A *minimizer* is the
k-gram with the lowest hash in a window. Two windows one period apart contain the same k-grams, so
their minimizers are equal and one period apart, with no equal minimizer in between. Each such pair
seeds a run, which is then extended in both directions by comparing the values directly.
"""

from collections.abc import Iterator

import numpy as np

# Periods below this are scanned directly. Must be a power of two.
FIRST_SCALE = 8

_POSITION_MASK = np.uint64(0xFFFFFFFF)
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_periodic_runs(
    values: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return one (start, end, smallest period) row per run, sorted by start and period.

    ``values`` holds concatenated sequences, longest first, delimited by ``offsets``. Each must end
    in a sentinel that occurs nowhere else. A run spans at least ``min_length`` values and
    ``min_repeats`` periods. ``min_repeats`` must be at least 3.
    """
    candidates = [
        _find_runs_at_lag(values, lag, max(min_length, min_repeats * lag))
        for lag in range(1, FIRST_SCALE)
    ]
    hashes = _mix_hash(values.astype(np.uint64) + _GOLDEN_RATIO_MULTIPLIER)
    scale = 1
    while num_eligible := np.count_nonzero(np.diff(offsets) > min_repeats * scale):
        hashes = hashes[: offsets[num_eligible]]
        hashes = _mix_hash(_mix_hash(hashes[:-scale]) + hashes[scale:])
        if scale >= FIRST_SCALE:
            # Use the widest window that fits into the shortest run twice, one period apart.
            window = (min_repeats - 3) * scale + 1
            spans = _extend_seeds(
                values, *_find_seeds(hashes, find_minimizers(hashes, window), scale)
            )
            candidates.append(np.array(list(spans), np.int64).reshape(-1, 3))
        scale *= 2

    runs = np.unique(np.concatenate(candidates), axis=0)
    start, end, period = runs.T
    runs = runs[end - start >= np.maximum(min_length, min_repeats * period)]
    # Deduplicate by (start, end), since a run is also found at multiples of its smallest period.
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted positions of the window minima, comparing the upper 32 bits of each hash.

    Ties go to the leftmost position. Every window is a suffix of one block plus a prefix of the
    next, so per-block running minima give all window minima in linear time.
    """
    num_windows = max(len(hashes) - window + 1, 0)
    packed = np.full(
        -(-len(hashes) // window) * window, np.iinfo(np.uint64).max, np.uint64
    )
    packed[: len(hashes)] = hashes & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    prefix_min = np.minimum.accumulate(packed.reshape(-1, window), axis=1).ravel()
    suffix_min = np.minimum.accumulate(
        packed[::-1].reshape(-1, window), axis=1
    ).ravel()[::-1]
    window_min = np.minimum(
        suffix_min[:num_windows], prefix_min[window - 1 :][:num_windows]
    )
    positions = (window_min & _POSITION_MASK).view(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _GOLDEN_RATIO_MULTIPLIER
    return product ^ (product >> np.uint64(29))


def _find_runs_at_lag(values: np.ndarray, lag: int, min_length: int) -> np.ndarray:
    is_match = values[lag:] == values[:-lag]
    starts, stops = (
        np.flatnonzero(np.diff(is_match, prepend=False, append=False)).reshape(-1, 2).T
    )
    runs = np.column_stack([starts, stops + lag, np.full(len(starts), lag)])
    return runs[stops + lag - starts >= min_length]


def _find_seeds(
    hashes: np.ndarray, positions: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and periods of minimizers that next recur at a period of this scale."""
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    gaps = np.diff(positions)
    is_seed = (np.diff(hashes[positions]) == 0) & (gaps >= scale) & (gaps < 2 * scale)
    return positions[:-1][is_seed], gaps[is_seed]


def _extend_seeds(
    values: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[tuple]:
    """Extend each seed to its maximal periodic span, skipping seeds that are already covered."""
    covered_until = (0, 0)
    for period, pos in sorted(zip(periods.tolist(), positions.tolist())):
        if (period, pos) > covered_until:
            forward_len = _common_prefix_length(values[pos:], values[pos + period :])
            backward_len = _common_prefix_length(
                values[:pos][::-1], values[: pos + period][::-1]
            )
            covered_until = (period, pos + forward_len)
            yield pos - backward_len, pos + period + forward_len, period


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length. Doubling the step keeps the cost linear in that length."""
    matched, limit = 0, min(len(left), len(right))
    while matched < limit:
        stop = min(2 * matched + 256, limit)
        if (is_mismatch := left[matched:stop] != right[matched:stop]).any():
            return matched + int(is_mismatch.argmax())
        matched = stop
    return limit
