"""Verify a task's candidate pairs by exact Jaccard similarity on the full sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd

from remitscope.llm.texts import sizes_to_offsets, expand_ranges


def find_spanning_edges(
    elements: np.ndarray,
    sizes: np.ndarray,
    components: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of similar pairs connecting all ``probes`` to their similar ``targets``.

    The sets are concatenated in ``elements``. Sets with the same label in ``components`` are
    already connected and are not compared, nor are sets that become connected during the search.
    """
    numer, denom = threshold.as_integer_ratio()
    codes, uniques = pd.factorize(elements)
    offsets = sizes_to_offsets(sizes)
    bitmaps = _parity_bitmaps(elements, sizes)
    components = components.copy()
    targets = targets.copy()
    in_probe = np.zeros(len(uniques), np.int32)
    for probe in np.flatnonzero(probes & (sizes > 0)):
        targets[probe] = False
        candidates = np.flatnonzero(targets & (components != components[probe]))
        if not len(candidates):
            continue
        # Two sets are similar if and only if their symmetric difference is at most this large.
        max_diff = (
            (denom - numer) * (sizes[candidates] + sizes[probe]) // (denom + numer)
        )
        passes_filter = (
            np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(axis=1)
            <= max_diff
        )
        candidates = candidates[passes_filter]
        max_diff = max_diff[passes_filter]

        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = 1
        hits = in_probe[codes[expand_ranges(offsets[candidates], sizes[candidates])]]
        in_probe[probe_codes] = 0
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for neighbor in candidates[
            sizes[candidates] + sizes[probe] - 2 * overlap <= max_diff
        ]:
            if components[neighbor] != components[probe]:
                components[components == components[neighbor]] = components[probe]
                yield probe, neighbor


def _parity_bitmaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set in which each element flips one bit, with about four bits per element.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference, and is much faster to compute. See Sandes, Teodoro and Melo, "Bitmap filter" (2020).
    """
    num_words = len(elements) // (16 * len(sizes)) + 1
    word_indices = (
        np.repeat(np.arange(len(sizes)) * num_words, sizes)
        + (elements >> 6).view(np.int64) % num_words
    )
    bitmaps = np.zeros(len(sizes) * num_words, np.uint64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (elements & 63))
    return bitmaps.reshape(-1, num_words)
