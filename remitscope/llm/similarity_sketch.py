"""Build shingle sets and their fast similarity sketches.

See Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). Two sketches match in a bin
with probability equal to the Jaccard similarity of their sets, and the number of matching bins is
at least as concentrated as with independent MinHashes. However, sketching n shingles into t bins
costs about n + t log t hashes instead of n * t.
"""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa

from remitscope.llm.texts import Texts, mix64, sizes_to_offsets

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 40
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# When few shingles remain, batch several passes into one step of about this many hashes.
_STEP_THROWS = 2**15


def shingle_sets(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as concatenated 64-bit hashes, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle,
    or none if it has no words.
    """
    texts = Texts.of(column)
    tokens = replace(texts, data=_LOWER_CASE.take(texts.data)).words()
    padding = np.where(
        tokens.counts > 0, np.maximum(shingle_words - tokens.counts, 0), 0
    )
    padded_hashes = np.insert(tokens.hashes, np.repeat(tokens.offsets[1:], padding), 0)
    tokens = replace(
        tokens, hashes=padded_hashes, offsets=sizes_to_offsets(tokens.counts + padding)
    )
    starts, shingles = tokens.windows(range(shingle_words))
    row_ids = tokens.rows[starts]
    is_first = ~pd.Index(shingles ^ mix64(row_ids)).duplicated()
    return shingles[is_first], np.bincount(row_ids[is_first], minlength=len(column))


def sketch(shingles: np.ndarray, sizes: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values for each concatenated set of the given ``sizes``.

    Each pass assigns every shingle to a bin, which keeps the minimum value from the earliest pass.
    The first ``num_bins`` passes select bins by hash. Later passes visit the bins in order, so none
    stays empty. A set is skipped once all its bins are filled.
    """
    sketches = np.full((len(sizes), num_bins), _EMPTY)
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    passes_done = 0
    while len(row_ids):
        step = min(-(-_STEP_THROWS // len(row_ids)), num_bins - passes_done % num_bins)
        passes = np.arange(passes_done, passes_done + step, dtype=np.uint64)[:, None]
        hashes = mix64(shingles ^ mix64(passes))
        bin_ids = (
            (hashes & 0xFFFFFF) * num_bins >> 24
            if passes_done < num_bins
            else passes - num_bins
        )
        values = passes << _VALUE_BITS | hashes >> 64 - _VALUE_BITS
        flat_indices = row_ids * num_bins + bin_ids.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        has_empty_bin = (sketches.max(axis=1) == _EMPTY)[row_ids]
        row_ids = row_ids[has_empty_bin]
        shingles = shingles[has_empty_bin]
        passes_done = passes_done + step
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into ``num_bands`` equal LSH bands and hash each with its position."""
    bin_hashes = mix64(sketches ^ mix64(np.arange(sketches.shape[1])))
    return bin_hashes.reshape(len(sketches), -1, num_bands).sum(axis=1, dtype=np.uint64)
