"""Vectorised operations on batches of texts, so that tasks avoid per-word Python loops."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Chunks of this size keep a task's intermediate arrays in the CPU cache.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 256

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def ascii_char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    lookup = np.zeros(256, bool)
    lookup[list(characters.encode())] = True
    return lookup.take(data)


def char_class_mask(
    code_points: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a mask of the code points that satisfy a predicate such as ``np.strings.isalpha``."""
    return predicate(
        np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(code_points)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that divide ``texts`` into small chunks without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cumulative_sizes = np.cumsum(np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS))
    starts = np.flatnonzero(change_mask(cumulative_sizes // chunk_bytes)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


@dataclass(frozen=True)
class Tokens:
    """The words or lines of a batch of texts, stored as 64-bit hashes and starting byte offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def windows(self, positions: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of each sliding window within a single text.

        Only the tokens at the given ``positions`` within the window are hashed.
        """
        n_windows = max(len(self.hashes) - positions[-1], 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for position in positions:
            window_hashes *= _GOLDEN_GAMMA
            window_hashes += self.hashes[position : position + n_windows]
        rows = self.rows
        window_starts = np.flatnonzero(rows[:n_windows] == rows[positions[-1] :])
        return window_starts, mix64(window_hashes[window_starts])


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in one UTF-8 byte array, with a newline after each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array. Nulls are treated as empty."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(filled, empty, newline)
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and the offsets of the texts in that array."""
        points = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        return points, self.offsets - np.searchsorted(
            self._continuations(), self.offsets
        )

    def bytes_of_class(
        self, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the bytes whose character satisfies ``predicate``."""
        mask = char_class_mask(self.code_points()[0], predicate)
        continuations = self._continuations()
        next_char_idx = continuations - np.arange(len(continuations))
        return np.insert(mask, next_char_idx, mask[next_char_idx - 1])

    def words(self) -> Tokens:
        """Split the texts into tokens on ASCII whitespace."""
        return self.tokens(~ascii_char_mask(self.data, WHITE_SPACE))

    def tokens(self, token_mask: np.ndarray) -> Tokens:
        """Return one token per run of bytes set in ``token_mask``, which must exclude newlines."""
        starts, ends = find_runs(token_mask)
        n_blocks = (ends - starts + 7) >> 3
        offset_in_token = 8 * expand_ranges(np.zeros_like(n_blocks), n_blocks)
        remaining = np.repeat(ends - starts, n_blocks) - offset_in_token
        content = uint64_windows(self.data)[
            np.repeat(starts, n_blocks) + offset_in_token
        ]
        content &= _LOW_BYTE_MASKS.take(remaining, mode="clip")
        hashes = np.add.reduceat(
            mix64(content ^ mix64(remaining)), sizes_to_offsets(n_blocks)[:-1]
        )
        return Tokens(hashes, starts, np.searchsorted(starts, self.offsets))

    def _continuations(self) -> np.ndarray:
        """Return the positions of the UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)
