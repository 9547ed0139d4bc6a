"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* is its minimizer: the
minimum hash of its substrings of about half that length. Equal windows have equal anchors, so
sharding by anchor puts all copies of a window in the same suffix array. Adjacent windows usually
share an anchor and are shuffled together as one *segment*.

1. Shuffle the documents once, into blocks of a few megabytes, and list each block's anchors.
2. Find the anchors that occur in multiple documents. Only their windows can be duplicates.
3. Route the segments of those anchors to shards, deduplicating within each block. To limit skew,
   split the segments of a hot anchor into single windows and partition them by window hash.
4. In each shard, build suffix arrays over the segments whose anchor still occurs in multiple
   documents. Adjacent suffixes with a common prefix of ``min_bytes`` are equal windows. Mark all
   but those with the smallest ``doc_id`` as duplicates.
5. Remove the marked windows from the texts in each block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, pmod, xxhash64

from remitscope.llm.documents import as_function
from remitscope.llm.parcels import PARCEL_SCHEMA, pack, unpack
from remitscope.llm.suffix_array import permuted_lcp_array, suffix_array
from remitscope.llm.texts import (
    Texts,
    as_binaries,
    as_lists,
    change_mask,
    uint64_windows,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    find_runs,
)

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# Duplicate windows are tracked in one 32-bit mask per segment. If ``like`` points to an identical
# segment in the same block, the segment skips the suffix array and reuses that segment's result.
_SEGMENT_WINDOWS = 32
_MARK = np.dtype([("start", "u4"), ("like", "u4"), ("repeated", "u4")])
_UNDECIDED = np.uint32(2**32 - 1)
_CERTAIN = np.uint32(2**32 - 2)

# Each entry packs an anchor into its upper 48 bits, followed by a flag bit and a 15-bit count.
_ENTRY = np.dtype("u8")
_ANCHOR = np.uint64(2**64 - 2**16)
_FLAG = np.uint64(2**15)
_COUNT = np.uint64(2**15 - 1)

_MIN_BLOCK_BYTES = 4 * 2**20
_SCAN_BYTES = 2**15
_ARRAY_BYTES = 2**20
_NO_DOCUMENT = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int | None = None,
    crowded: int = 10_000,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    half-open byte ranges, and the ``kept`` bytes. Removal may split a character; ``kept_text`` is
    valid UTF-8 with U+FFFD in its place. Duplicates are detected on the original input, and a match
    never crosses a document boundary.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are ignored, and empty input
    produces empty output.

    ``block_bytes`` and ``crowded``, the maximum number of segments one anchor may send to a shard,
    bound task memory and never affect the result. The default block size is 4 MB, rising to 57 MB
    for a 100 TB corpus. A text longer than a block is not split.
    """
    if min_bytes < 8 or crowded >= _COUNT:
        raise ValueError(f"min_bytes must be at least 8, and crowded below {_COUNT}")
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    total_bytes = texts.agg(expr("sum(coalesce(length(text), 0) + 16)")).first()[0] or 1
    # A passage present in every block sends one record per block to the same shard. Scale the block
    # size with the square root of the corpus size to keep that within a shard's normal load.
    block_bytes = block_bytes or max(_MIN_BLOCK_BYTES, math.isqrt(32 * total_bytes))
    steps = _DedupSteps(min_bytes, math.ceil(total_bytes / block_bytes), crowded)
    block_id = pmod(xxhash64("doc_id", "text"), lit(steps.shards)).cast("int")
    blocks = texts.withColumn("block", block_id).groupBy("block")

    def apply_and_shuffle(grouped, step: Callable) -> GroupedData:
        return grouped.applyInArrow(as_function(step), PARCEL_SCHEMA).groupBy(
            "destination"
        )

    anchors = apply_and_shuffle(blocks, steps.list_anchors)
    shared_anchors = apply_and_shuffle(anchors, steps.find_shared)
    segments = apply_and_shuffle(blocks.cogroup(shared_anchors), steps.send_segments)
    marks = apply_and_shuffle(segments, steps.mark_repeats)
    deduped = blocks.cogroup(marks).applyInArrow(as_function(steps.cut), RESULT_SCHEMA)
    return deduped.withColumn("kept_text", make_valid_utf8(col("kept").cast("string")))


def _load_block(rows: pa.Table) -> tuple[pa.Array, Texts]:
    """Return a block's ids and texts, sorted so that offsets agree across steps and retries."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["doc_id"].combine_chunks(), Texts.of(rows["text"].combine_chunks())


def _has_multiple_owners(
    owners: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return a mask of the groups that have more than one distinct owner."""
    sample_owner = np.empty(n_groups, np.int64)
    has_multiple = np.zeros(n_groups, bool)
    sample_owner[group_ids] = owners
    has_multiple[group_ids[owners != sample_owner[group_ids]]] = True
    return has_multiple


def _group_equal_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group by content and return each segment's group id and each group's minimum ``doc_id``."""
    content = np.ascontiguousarray(segments["content"])
    width = content.itemsize
    encoded = as_binaries(content.view(np.uint8), np.arange(len(content) + 1) * width)
    encoded = encoded.dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    min_doc = np.full(len(encoded.dictionary), _NO_DOCUMENT)
    np.minimum.at(min_doc, group_ids, segments["doc_id"])
    return group_ids, min_doc


def _resolve_duplicate_segments(segments: np.ndarray) -> np.ndarray:
    """Leave one canonical copy of each segment undecided and zero the unneeded bytes of the rest.

    Copies in later documents are marked for removal; copies in the same document point to the
    canonical one.
    """
    group_ids, min_doc = _group_equal_segments(segments)
    in_min_doc = segments["doc_id"] == min_doc[group_ids]
    canonical_starts = np.empty(len(min_doc), np.uint32)
    canonical_starts[group_ids[in_min_doc]] = segments["start"][in_min_doc]
    references = np.where(in_min_doc, canonical_starts[group_ids], _CERTAIN)
    is_resolved = references != segments["start"]
    segments["like"] = np.where(is_resolved, references, _UNDECIDED)
    segments["content"]["bytes"][is_resolved] = 0
    return segments


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-shard deduplication steps. The shard count equals the block count."""

    min_bytes: int
    shards: int
    crowded: int

    def list_anchors(self, key: tuple, rows: pa.Table) -> pa.Table:
        """Count each anchor in a block and flag those that occur in multiple texts."""
        ids, texts = _load_block(rows)
        starts, _, anchors = self._find_segments(ids, texts)
        codes, uniques = pd.factorize(anchors)
        text_idx = np.searchsorted(texts.offsets, starts, "right")
        entries = uniques | np.minimum(np.bincount(codes).astype(np.uint64), _COUNT)
        entries[_has_multiple_owners(text_idx, codes, len(uniques))] |= _FLAG
        return pack(entries, self._shard_of(entries), key[0].as_py())

    def find_shared(self, key: tuple, parcels: pa.Table) -> pa.Table:
        """Send each block its anchors that occur in multiple texts, flagging hot anchors."""
        entries, block_ids = unpack(parcels, _ENTRY)
        codes, uniques = pd.factorize(entries & _ANCHOR)
        is_shared = (np.bincount(codes)[codes] > 1) | (entries & _FLAG > 0)
        uniques[np.bincount(codes, entries & _COUNT) > self.crowded] |= _FLAG
        return pack(uniques[codes[is_shared]], block_ids[is_shared], key[0].as_py())

    def send_segments(self, key: tuple, rows: pa.Table, parcels: pa.Table) -> pa.Table:
        """Route the segments of a block's shared anchors to their shards."""
        ids, texts = _load_block(rows)
        starts, n_windows, anchors = self._find_segments(ids, texts)
        entries, _ = unpack(parcels, _ENTRY)
        entry_idx = pd.Index(entries & _ANCHOR).get_indexer(anchors)
        is_shared = entry_idx >= 0
        segments = _resolve_duplicate_segments(
            self._copy_out(ids, texts, starts[is_shared], n_windows[is_shared])
        )

        needs_split = (entries[entry_idx[is_shared]] & _FLAG > 0) & (
            segments["like"] == _UNDECIDED
        )
        split_starts = expand_ranges(
            starts[is_shared][needs_split], n_windows[is_shared][needs_split]
        )
        splits = self._copy_out(ids, texts, split_starts, np.ones_like(split_starts))
        window_hashes = np.zeros(len(splits), np.uint64)
        words = uint64_windows(texts.data)
        for offset in (*range(0, self.min_bytes - 8, 8), self.min_bytes - 8):
            window_hashes = mix64(window_hashes ^ words[split_starts + offset])

        segments = np.concatenate(
            [segments[~needs_split], _resolve_duplicate_segments(splits)]
        )
        shard_keys = np.concatenate([anchors[is_shared][~needs_split], window_hashes])
        segments["lane"] = shard_keys >> 56
        # Resolved segments only pass through a shard, so route them by block id to balance load.
        block_id = key[0].as_py()
        is_resolved = segments["like"] != _UNDECIDED
        return pack(
            segments,
            np.where(is_resolved, block_id, self._shard_of(shard_keys)),
            block_id,
        )

    def mark_repeats(self, key: tuple, parcels: pa.Table) -> pa.Table:
        """Mark windows that also occur under a smaller ``doc_id`` and route the marks to blocks."""
        segments, block_ids = unpack(parcels, self._segment_type())
        n_windows = segments["content"]["windows"].astype(np.int64)
        marks = np.empty(len(segments), _MARK)
        marks["start"], marks["repeated"] = segments["start"], (1 << n_windows) - 1
        marks["like"] = np.minimum(segments["like"], _CERTAIN)

        candidates = np.flatnonzero(segments["like"] == _UNDECIDED)
        group_ids, min_doc = _group_equal_segments(segments[candidates])
        candidates = candidates[segments["doc_id"][candidates] == min_doc[group_ids]]
        marks["repeated"][candidates] = 0
        candidates = candidates[self._contested(segments[candidates])]
        n_buckets = math.ceil(
            (n_windows[candidates] + self.min_bytes).sum() / _ARRAY_BYTES
        )
        bucket_ids = segments["lane"][candidates].astype(np.int64) * n_buckets >> 8
        for bucket_id in np.unique(bucket_ids):
            bucket = candidates[bucket_ids == bucket_id]
            marks["repeated"][bucket] = self._repeated_windows(segments[bucket])
        has_duplicates = marks["repeated"] > 0
        return pack(marks[has_duplicates], block_ids[has_duplicates], key[0].as_py())

    def cut(self, key: tuple, rows: pa.Table, parcels: pa.Table) -> pa.Table:
        """Remove the bytes covered by marked windows from a block's texts."""
        ids, texts = _load_block(rows)
        marks, _ = unpack(parcels, _MARK)
        removed = np.zeros(len(texts.data), bool)
        confirmed = marks[marks["like"] == _CERTAIN]
        refs = marks[marks["like"] != _CERTAIN]
        for bit in range(_SEGMENT_WINDOWS):
            removed[confirmed["start"][confirmed["repeated"] >> bit & 1 > 0] + bit] = (
                True
            )
        n_windows = np.bitwise_count(refs["repeated"])
        dst = expand_ranges(refs["start"], n_windows)
        src = expand_ranges(refs["like"], n_windows)
        # Use two passes: a segment can point to a split segment whose windows point to others.
        for _ in range(2):
            removed[dst] = removed[src]
        _, run_ends = find_runs(removed)
        removed[expand_ranges(run_ends, np.full(len(run_ends), self.min_bytes - 1))] = (
            True
        )

        starts, ends = find_runs(removed)
        span_offsets = np.searchsorted(starts, texts.offsets)
        base = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        removed[texts.offsets[1:] - 1] = True
        offset_shift = sizes_to_offsets(ends - starts)[span_offsets] + np.arange(
            len(texts.offsets)
        )
        return pa.table(
            {
                "doc_id": ids,
                "n_bytes": np.diff(texts.offsets) - 1,
                "spans": as_lists(spans, span_offsets),
                "kept": as_binaries(texts.data[~removed], texts.offsets - offset_shift),
            }
        )

    def _shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 16) % self.shards).astype(np.min_scalar_type(self.shards))

    def _segment_type(self) -> np.dtype:
        content = [
            ("windows", "u1"),
            ("bytes", "u1", self.min_bytes + _SEGMENT_WINDOWS - 1),
        ]
        location = [("doc_id", "i8"), ("start", "u4"), ("lane", "u1")]
        return np.dtype([*location, ("like", "u4"), ("content", content)])

    def _anchors(self, words: np.ndarray) -> np.ndarray:
        """Compute the anchor of each window fully contained in the overlapping 8-byte ``words``."""
        words_per_hash = max(self.min_bytes // 16, 1)
        word_hashes = mix64(words)
        n_hashes = len(words) - 8 * (words_per_hash - 1)
        hashes = word_hashes[:n_hashes]
        for i in range(1, words_per_hash):
            hashes = hashes * np.uint64(31) + word_hashes[8 * i : 8 * i + n_hashes]
        width = 1
        target_width = self.min_bytes - 8 * words_per_hash + 1
        while width < target_width:
            step = min(width, target_width - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes

    def _find_segments(self, ids: pa.Array, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return the start offset, window count and anchor of each segment in a block."""
        sizes = np.diff(texts.offsets)
        n_windows = np.maximum(sizes - self.min_bytes, 0) * ids.is_valid().to_numpy(
            False
        )
        run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
        is_window_start = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
        words = uint64_windows(
            np.append(texts.data, np.zeros(self.min_bytes, np.uint8))
        )
        chunks = []
        for base in range(0, len(is_window_start), _SCAN_BYTES):
            valid = is_window_start[base : base + _SCAN_BYTES]
            anchors = self._anchors(
                words[base : base + len(valid) + self.min_bytes - 8]
            )
            starts = np.flatnonzero(change_mask(anchors) | change_mask(valid))
            lengths = np.diff(starts, append=len(valid)) * valid[starts]
            n_segments = -(-lengths // _SEGMENT_WINDOWS)
            offset_in_run = _SEGMENT_WINDOWS * expand_ranges(
                np.zeros_like(n_segments), n_segments
            )
            starts = np.repeat(starts, n_segments) + offset_in_run
            lengths = np.minimum(
                np.repeat(lengths, n_segments) - offset_in_run, _SEGMENT_WINDOWS
            )
            chunks.append((base + starts, lengths, mix64(anchors[starts]) & _ANCHOR))
        return tuple(map(np.concatenate, zip(*chunks)))

    def _copy_out(
        self, ids: pa.Array, texts: Texts, starts: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        segments = np.zeros(len(starts), self._segment_type())
        text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        segments["doc_id"], segments["start"] = (
            ids.fill_null(0).to_numpy()[text_idx],
            starts,
        )
        content_mask = self._inside(n_windows)
        width = content_mask.shape[1]
        padded = np.append(texts.data, np.zeros(width, np.uint8))
        segments["content"]["windows"] = n_windows
        segments["content"]["bytes"] = (
            sliding_window_view(padded, width)[starts] * content_mask
        )
        return segments

    def _inside(self, n_windows: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each segment's fixed-width buffer."""
        width = self.min_bytes + _SEGMENT_WINDOWS - 1
        return np.tri(_SEGMENT_WINDOWS + 1, width, self.min_bytes - 2, bool)[n_windows]

    def _contested(self, segments: np.ndarray) -> np.ndarray:
        """Return a mask of the segments whose anchor also occurs in another document.

        Only these can contain duplicates. Once the copies of a text are resolved, this usually
        filters out the original too.
        """
        first_windows = segments["content"]["bytes"][:, : self.min_bytes]
        anchors = np.empty(len(segments), np.uint64)
        step = -(-_SCAN_BYTES // self.min_bytes)
        for start in range(0, len(segments), step):
            words = uint64_windows(first_windows[start : start + step].ravel())[:-8]
            anchors[start : start + step] = self._anchors(words)[:: self.min_bytes]
        codes, uniques = pd.factorize(anchors)
        return _has_multiple_owners(segments["doc_id"], codes, len(uniques))[codes]

    def _repeated_windows(self, segments: np.ndarray) -> np.ndarray:
        """Return a bitmask per segment of the windows also found under a smaller ``doc_id``."""
        n_windows = segments["content"]["windows"].astype(np.int64)
        data = segments["content"]["bytes"][self._inside(n_windows)]
        sa = suffix_array(data)
        group_ids = np.empty(len(data), np.int64)
        group_ids[sa] = np.cumsum(permuted_lcp_array(data, sa)[sa] < self.min_bytes)

        # Skip suffixes that start too close to the end of their segment to hold a full window.
        group_ids = group_ids[
            expand_ranges(
                sizes_to_offsets(n_windows + self.min_bytes - 1)[:-1], n_windows
            )
        ]
        doc_ids = np.repeat(segments["doc_id"], n_windows)
        min_doc = np.full(len(data) + 1, _NO_DOCUMENT)
        np.minimum.at(min_doc, group_ids, doc_ids)
        bits = (min_doc[group_ids] < doc_ids) << expand_ranges(
            np.zeros_like(n_windows), n_windows
        )
        return np.add.reduceat(bits, sizes_to_offsets(n_windows)[:-1])
