"""Byte-pair encoding (BPE) and decoding, with token ids matching the ``tokenizers`` library.

Two bytes can only be merged if they are adjacent in some vocabulary token. Words are split between
all other byte pairs, the fragments are encoded independently, and their ids are concatenated.
Fragments repeat far more often than whole texts, so each batch deduplicates them and encodes the
distinct ones together with vectorized operations. Only normalization and pre-tokenization are
delegated to the library, since they depend on its Unicode tables.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from remitscope.llm.documents import limit_arrow_batch_size, sanitized_text
from remitscope.llm.texts import (
    Texts,
    ascii_char_mask,
    as_binaries,
    as_lists,
    change_mask,
    sizes_to_offsets,
    iter_chunk_slices,
    expand_ranges,
)

# Limit the file size because the vocabulary is serialized with every task.
MAX_FILE_BYTES = 64 * 2**20

_NO_MERGE = np.iinfo(np.int32).max
_REMEMBERED_CHUNKS, _REMEMBERED_BYTES = 2**17, 32
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: visible Latin-1 to itself, the rest to U+0100 onwards."""
    extra_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(extra_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Merges:
    """BPE merge rules in rank order.

    ``pairs`` holds each token pair packed as ``left << 32 | right``; ``made`` holds its merged id.
    """

    pairs: pd.Index
    made: np.ndarray
    longest_token: int

    def apply(self, ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Apply merges within consecutive fragments of the given sizes until none is possible."""
        ids = ids.astype(np.int64)
        fragment_ids = np.repeat(np.arange(len(sizes)), sizes)
        offsets = sizes_to_offsets(sizes)
        positions = np.arange(len(ids))
        output = np.full(len(ids), -1)
        ranks = self._ranks(ids, fragment_ids, positions)
        while len(ids):
            merge_idx, is_active = self._due(ranks, fragment_ids)
            output[positions[~is_active]] = ids[~is_active]
            ids[merge_idx] = self.made[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active = np.flatnonzero(is_active)
            ids = ids[active]
            fragment_ids = fragment_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(ids, fragment_ids, stale_idx)
        return as_lists(
            output[output >= 0].astype(np.int32), sizes_to_offsets(output >= 0)[offsets]
        )

    def _ranks(
        self, ids: np.ndarray, fragment_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(ids) - 1)
        ranks = self.pairs.get_indexer(ids[left_idx] << 32 | ids[right_idx])
        is_pair = (fragment_ids[left_idx] == fragment_ids[right_idx]) & (
            left_idx < right_idx
        )
        return np.where(is_pair & (ranks >= 0), ranks, _NO_MERGE)

    def _due(
        self, ranks: np.ndarray, fragment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of pairs ready to merge and a mask of tokens in unfinished fragments.

        A pair is ready when no lower-ranked merge can invalidate it. A merge never spans more than
        the longest token, so the pair only needs the lowest rank within that distance. This lets a
        very long fragment be merged at many positions in a single pass.
        """
        starts = np.flatnonzero(change_mask(fragment_ids))
        sizes = np.diff(starts, append=len(ranks))
        is_active = np.repeat(np.minimum.reduceat(ranks, starts) < _NO_MERGE, sizes)
        block_counts = -(-sizes // self.longest_token)
        block_idx = expand_ranges(np.zeros_like(block_counts), block_counts)
        starts = np.repeat(starts, block_counts) + block_idx * self.longest_token
        block_min = np.minimum.reduceat(ranks, starts)
        right_blocks = np.flatnonzero(block_idx)
        window_min = np.minimum(block_min, _NO_MERGE - 1)
        window_min[right_blocks] = np.minimum(
            window_min[right_blocks], block_min[right_blocks - 1]
        )
        window_min[right_blocks - 1] = np.minimum(
            window_min[right_blocks - 1], block_min[right_blocks]
        )
        is_ready = ranks == np.repeat(window_min, np.diff(starts, append=len(ranks)))

        # Pairs overlap in a run of identical tokens, so merge them left to right.
        merge_idx = np.flatnonzero(is_ready)
        if (is_ready[1:] & (ranks[1:] == ranks[:-1])).any():
            run_starts = np.maximum.accumulate(
                np.arange(len(ranks)) * change_mask(ranks)
            )[merge_idx]
            merge_idx = merge_idx[
                is_ready[run_starts] & ((merge_idx - run_starts) % 2 == 0)
            ]
        return merge_idx, is_active


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE codec. Its *symbols* are the 256 bytes, then their end-of-word variants."""

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    special_tokens: list[str]
    symbol_ids: np.ndarray
    joinable: np.ndarray
    merges: Merges
    spellings: pa.Array
    separator: bytes
    _remembered: dict[bytes, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` for unsupported options."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        _check_supported(spec, tokenizer)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        alphabet = _byte_alphabet()
        symbol_ids = [
            vocab[char + ending] for ending in ("", suffix) for char in alphabet
        ]

        # Two symbols are adjacent in some token if and only if a merge joins them.
        symbols = {
            token: (symbol,) for symbol, token in reversed(list(enumerate(symbol_ids)))
        }
        joinable = np.zeros((512 + len(special_tokens),) * 2, bool)
        pairs = []
        merged_ids = []
        for left, right in spec["model"]["merges"]:
            left_id = vocab[left]
            right_id = vocab[right]
            merged_id = vocab[left + right]
            if (
                merged_id in symbols
                or left_id not in symbols
                or right_id not in symbols
            ):
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            symbols[merged_id] = symbols[left_id] + symbols[right_id]
            joinable[symbols[left_id][-1], symbols[right_id][0]] = True
            pairs.append(left_id << 32 | right_id)
            merged_ids.append(merged_id)
        if not suffix:
            joinable[:, 256:512] = joinable[:, :256]

        char_to_byte = dict(zip(map(ord, alphabet), range(256)))
        id_to_bytes = [None] * (max(tokenizer.get_vocab().values()) + 1)
        for token, token_id in tokenizer.get_vocab().items():
            is_literal = spec["decoder"] is None or token in special_tokens
            token_bytes = (
                token.encode()
                if is_literal
                else token.translate(char_to_byte).encode("latin-1")
            )
            id_to_bytes[token_id] = token_bytes
        return cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            list(special_tokens),
            np.array([*symbol_ids, *special_tokens.values()], np.int32),
            joinable,
            Merges(
                pd.Index(pairs, np.int64),
                np.array(merged_ids),
                max(map(len, symbols.values())),
            ),
            pa.array(id_to_bytes, pa.binary()),
            b" " if spec["decoder"] is None else b"",
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column, without inserting special tokens, padding or truncating.

        Null text encodes to an empty array. Special tokens already in the text map to their own
        ids. An existing ``token_ids`` column is overwritten and all other columns are preserved.
        Empty input produces empty output.
        """
        limit_arrow_batch_size(docs.sparkSession)
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        encode_udf = arrow_udf(self._encode, "array<int>").asNondeterministic()
        return docs.withColumn("token_ids", encode_udf(sanitized_text()))

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens. Null input returns null.

        Unknown ids are skipped. If the tokenizer has no decoder, tokens are joined with spaces.
        """
        return make_valid_utf8(
            arrow_udf(self._decode, "binary")(token_ids).cast("string")
        )

    def round_trip(self) -> Column:
        """Encode and decode ``text`` in one Python worker, giving ``token_ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            decoded = self._decode(ids).cast(pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return arrow_udf(encode_and_decode, "token_ids array<int>, decoded string")(
            sanitized_text()
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for batch_slice in iter_chunk_slices(texts):
            chunks, offsets = _split_chunks(texts[batch_slice])
            distinct = chunks.dictionary_encode()
            ids = self._encode_chunks(
                distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            encoded.append(_concatenate(ids.take(distinct.indices), offsets))
        return pa.concat_arrays(encoded)

    def _encode_chunks(self, chunks: list[bytes]) -> pa.ListArray:
        """Encode chunks using a per-task cache.

        The cache holds the first short chunks seen, which in practice include the frequent ones.
        """
        packed_ids = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        id_lists = self._encode_spelled([self._spell(chunks[i]) for i in cache_misses])
        new_packed_ids = as_binaries(
            id_lists.values.to_numpy(), 4 * id_lists.offsets.to_numpy()
        )
        has_capacity = len(self._remembered) < _REMEMBERED_CHUNKS
        for i, ids in zip(cache_misses, new_packed_ids.to_numpy(zero_copy_only=False)):
            packed_ids[i] = ids
            if has_capacity and len(chunks[i]) <= _REMEMBERED_BYTES:
                self._remembered[chunks[i]] = ids
        offsets = sizes_to_offsets(list(map(len, packed_ids))) // 4
        return as_lists(np.frombuffer(b"".join(packed_ids), np.int32), offsets)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        decoded = pc.binary_join(as_lists(tokens.drop_null(), offsets), self.separator)
        return (
            pc.if_else(id_lists.is_valid(), decoded, None)
            if id_lists.null_count
            else decoded
        )

    @cached_property
    def _spell(self) -> Callable[[bytes], str]:
        """Return a function that pre-tokenizes a chunk into space-terminated byte-level words."""
        placeholders = {
            token: chr(512 + i) for i, token in enumerate(self.special_tokens)
        }
        special_pattern = "|".join(
            map(re.escape, sorted(placeholders, key=len, reverse=True))
        )
        split_special = re.compile(f"({special_pattern or '(?!)'})").split
        normalize = self.normalizer.normalize_str if self.normalizer else str
        split_words = self.pre_tokenizer.pre_tokenize_str

        def pre_tokenize(chunk: bytes) -> str:
            words = []
            for segment in split_special(chunk.decode()):
                if segment in placeholders:
                    words.append(placeholders[segment])
                else:
                    words += [word for word, _ in split_words(normalize(segment))]
            return " ".join([*words, ""])

        return pre_tokenize

    def _encode_spelled(self, pre_tokenized: list[str]) -> pa.ListArray:
        code_points = np.frombuffer("".join(pre_tokenized).encode("utf-32-le"), "<u4")
        symbol_lookup = np.arange(len(self.symbol_ids))
        symbol_lookup[list(map(ord, _byte_alphabet()))] = np.arange(256)
        non_space_idx = np.flatnonzero(code_points != ord(" "))
        symbols = symbol_lookup[code_points[non_space_idx]]
        symbols[(code_points[non_space_idx + 1] == ord(" ")) & (symbols < 256)] += 256

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[symbols[:-1], symbols[1:]]
        boundaries = np.flatnonzero(is_boundary)
        fragments = as_binaries(
            self.symbol_ids[symbols], 4 * boundaries
        ).dictionary_encode()
        sizes = pc.binary_length(fragments.dictionary).to_numpy() // 4
        ids = np.frombuffer(fragments.dictionary.buffers()[2], np.int32, sizes.sum())
        encoded = self.merges.apply(ids, sizes).take(fragments.indices)
        chunk_offsets = np.searchsorted(
            non_space_idx, sizes_to_offsets(list(map(len, pre_tokenized)))
        )
        return _concatenate(encoded, np.searchsorted(boundaries, chunk_offsets))


def _check_supported(spec: dict, tokenizer: Tokenizer) -> None:
    model = spec["model"]
    pre_tokenizer_json = json.dumps(spec["pre_tokenizer"])
    if (
        model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED))
        or "ByteLevel" not in pre_tokenizer_json
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    if spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level decoder is supported")
    for token in spec["added_tokens"]:
        if any(map(token.get, _TOKEN_OPTIONS)) or " " in token["content"]:
            raise ValueError(
                f"the added token {token['content']} is not matched literally"
            )

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    chunks = ["One", " two,", "  3", " \n (four)", " "]
    if pre_tokenize("".join(chunks)) != [
        word for chunk in chunks for word in pre_tokenize(chunk)
    ]:
        raise ValueError("words must end before a space, whatever precedes them")


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a non-whitespace character.

    No word spans such a boundary. Returns the chunks and each text's offset into the chunk array.
    """
    joined = Texts.of(texts)
    is_whitespace = joined.bytes_of_class(np.strings.isspace)
    is_split_space = np.append(
        False, ascii_char_mask(joined.data[1:], " ") & ~is_whitespace[:-1]
    )
    line_breaks = joined.offsets[1:] - 1
    is_boundary = np.append(np.delete(is_split_space, line_breaks), True)
    offsets = joined.offsets - np.arange(len(joined.offsets))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binaries(
        np.delete(joined.data, line_breaks), boundaries
    ), np.searchsorted(boundaries, offsets)


def _concatenate(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return as_lists(lists.values, lists.offsets.to_numpy()[offsets])
