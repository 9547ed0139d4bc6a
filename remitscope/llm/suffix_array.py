"""Vectorised suffix array (SA-IS) and longest common prefix (LCP) construction for one shard.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

import numpy as np

from remitscope.llm.texts import change_mask, uint64_windows

_PENDING = -1
_LEAST_STRIDE, _MOST_STRIDE = 2**10, 2**16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)
    sa = _induced_sort(text, is_s_type, lms[_stable_argsort(text[lms])])
    if len(lms) < 2:
        return sa

    # One induced sort orders the leftmost S-type (LMS) substrings. Break any ties by recursing on
    # the sequence of their ranks, which is at most half as long as the text.
    sorted_lms = sa[is_lms[sa]]
    ranks = _rank_lms_substrings(text, lms, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms[suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in suffix array ``sa``, in text order."""
    size, positions = len(data), np.arange(len(data))
    previous = np.full(size, size)
    previous[sa[1:]] = sa[:-1]

    # An LCP is reducible if the same byte precedes both suffixes: its match ends where the
    # preceding position's match did.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data[previous[1:] - 1]
    )
    words = uint64_windows(data)
    match_end = positions.copy()
    active = np.flatnonzero(~is_reducible)
    pos, prev_pos = active, previous[active]
    while len(active):
        diff_bits = words[pos] ^ words[prev_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_end[active] = pos + step
        matching = np.flatnonzero(step == 8)
        active = active[matching]
        pos = pos[matching] + 8
        prev_pos = prev_pos[matching] + 8
    return np.maximum.accumulate(match_end) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The empty suffix sorts first."""
    starts = np.flatnonzero(change_mask(text))
    symbols = text[starts]
    is_s_run = np.append(symbols[:-1] < symbols[1:], False)
    return np.repeat(is_s_run, np.diff(starts, append=len(text)))


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    # NumPy has a radix sort only for short integers; its unstable sort is the next fastest.
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the sorted LMS suffixes: L-type first, then S-type."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    s_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    run_lengths = np.column_stack([bucket_sizes - s_counts, s_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), run_lengths)

    # Suffix 0 induces nothing, so it is a safe placeholder for slots the first pass leaves unused.
    sa = np.where(is_s_slot, 0, _PENDING)
    symbols = text[sorted_lms]
    shift = bucket_ends - np.cumsum(np.bincount(symbols, minlength=len(bucket_sizes)))
    sa[shift[symbols] + np.arange(len(sorted_lms))] = sorted_lms
    next_free = bucket_ends - bucket_sizes
    sa[next_free[text[-1]]] = len(text) - 1
    next_free[text[-1]] += 1
    _induction_pass(text, sa, next_free, np.append(False, ~is_s_type[:-1]))

    reversed_sa = np.where(is_s_slot, _PENDING, sa)[::-1].copy()
    _induction_pass(
        text, reversed_sa, len(text) - bucket_ends, np.append(False, is_s_type[:-1])
    )
    return reversed_sa[::-1]


def _induction_pass(
    text: np.ndarray, sa: np.ndarray, next_free: np.ndarray, induces: np.ndarray
) -> None:
    """Scan ``sa``, appending the predecessor of each suffix flagged in ``induces`` to its bucket.

    All suffixes before the first pending slot are final, so they can be processed as one batch.
    """
    cursor = 0
    stride = _LEAST_STRIDE
    indices = np.arange(_MOST_STRIDE)
    while cursor < len(sa):
        batch = sa[cursor : cursor + stride]
        stop = batch.argmin()
        if batch[stop] == _PENDING:
            batch = batch[:stop]
        cursor += len(batch)
        stride = min(_LEAST_STRIDE + 3 * len(batch), _MOST_STRIDE)

        induced = batch.compress(induces.take(batch)) - 1
        symbols = text.take(induced)
        sort_idx = _stable_argsort(symbols)
        symbols = symbols.take(sort_idx).astype(np.intp)
        positions = indices[: len(induced)]
        rank_in_bucket = positions - np.maximum.accumulate(
            positions * change_mask(symbols)
        )
        sa[next_free.take(symbols) + rank_in_bucket] = induced.take(sort_idx)
        np.add.at(next_free, symbols, 1)


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    by_position = np.zeros(len(text), np.int32)
    # The last substring reaches the end of the text. Leaving its length at 0 makes its rank unique.
    by_position[lms[:-1]] = np.diff(lms)
    lengths = by_position[sorted_lms]
    is_new_rank = change_mask(lengths)
    tied, offset = np.flatnonzero(~is_new_rank), 0
    while len(tied):
        mismatch = (
            text[sorted_lms[tied] + offset] != text[sorted_lms[tied - 1] + offset]
        )
        is_new_rank[tied[mismatch]] = True
        tied = tied[~mismatch & (offset < lengths[tied])]
        offset += 1
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms]
