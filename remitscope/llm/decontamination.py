"""Detect benchmark contamination in training documents, allowing for token substitutions.

Texts are lowercased and tokenized into runs of letters and digits. A document overlaps an item if
it contains 16 consecutive tokens of the item with at most 3 substitutions. Shorter items must
appear in full, with at most 2 substitutions for 13-15 tokens, 1 for 10-12 and none for 7-9. Items
under 7 tokens are ignored because they can match by chance.

A spaced seed hashes only the tokens at the 1 positions of its mask. For any allowed placement of
substitutions, one of the two masks avoids them all, so the seed join has no false negatives. See
Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov, Noé and Roytberg, "Multiseed lossless
filtration" (2005).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from remitscope.llm.documents import (
    limit_arrow_batch_size,
    broadcast_if_small,
    temp_column_name,
    stored,
    sanitized_text,
    join_document_results,
)
from remitscope.llm.texts import Texts, Tokens, iter_chunk_slices
from remitscope.operators.lookup import lookup
from remitscope.sources.scratch import Snapshot, scratch_table

SEED_MASKS = ("1110111", "111010000011")
WINDOW_TOKENS = 16
MIN_TOKENS = 7

_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 2**27


def allowed_substitutions(n_tokens: int) -> int:
    """Return the maximum number of substitutions allowed in an overlap of ``n_tokens``."""
    return (n_tokens - MIN_TOKENS) // 3


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id``, ``text``).

    ``start_token`` and ``end_token`` give the overlap's span in the document, and
    ``matched_tokens`` counts its matching tokens. ``text_hash`` distinguishes rows that share a
    ``doc_id``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), sanitized_text().alias("text")
    )
    items = benchmark.select(
        xxhash64("text").alias("item"), "item_id", sanitized_text().alias("text")
    ).distinct()
    item_seeds = stored(
        _extract_seeds(items.drop("item_id")).withColumnRenamed("position", "offset")
    )
    doc_seeds = scratch_table(
        _extract_seeds(texts, _build_seed_bloom_filter(item_seeds))
    )
    # All seed hits of an overlap share an alignment diagonal, so it is verified only once.
    candidates = (
        lookup(doc_seeds, item_seeds, ["seed"])
        .filter("item IS NOT NULL")
        .groupBy(
            col("doc_id").alias("hit_id"), col("text_hash").alias("hit_hash"), "item"
        )
        .agg(collect_set(col("position") - col("offset")).alias("diagonals"))
    )
    item_texts = stored(items.withColumnRenamed("text", "item_text"))
    candidates = broadcast_if_small(stored(lookup(candidates, item_texts, ["item"])))
    return (
        texts.join(candidates, expr("doc_id <=> hit_id AND text_hash = hit_hash"))
        .withColumn("overlaps", _make_verify_udf()("text", "item_text", "diagonals"))
        .select("doc_id", "text_hash", "item_id", inline("overlaps"))
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and the number of overlapping benchmark items (``n_items``).

    ``item_id`` and ``matched_tokens`` describe the longest overlap, with ties broken by smallest
    ``item_id``. Each row is checked on its own untruncated text, even if its id is null or
    duplicated. Null and empty texts never match, and an empty benchmark flags nothing. Items with
    the same id, including null, count once. Other columns are preserved unless their names collide
    with the new ones. Empty input yields empty output.
    """
    temp_col = temp_column_name()
    summary = col(temp_col)
    output_columns = {
        "contaminated": summary.isNotNull(),
        "n_items": coalesce(summary["n_items"], lit(0)),
        "item_id": summary["longest"]["item_id"],
        "matched_tokens": coalesce(-summary["longest"]["shortfall"], lit(0)),
    }
    return (
        join_document_results(
            docs, _aggregate_overlaps_by_document(docs, benchmark), temp_col
        )
        .withColumns(output_columns)
        .drop(temp_col)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving all columns unchanged."""
    temp_col = temp_column_name()
    joined = join_document_results(
        docs, _aggregate_overlaps_by_document(docs, benchmark), temp_col
    )
    return joined.filter(col(temp_col).isNull()).drop(temp_col)


def _aggregate_overlaps_by_document(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    longest = F.min(struct((-col("matched_tokens")).alias("shortfall"), "item_id"))
    return (
        find_overlaps(docs, benchmark)
        .groupBy("doc_id", "text_hash")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"), longest.alias("longest")
        )
    )


def _tokenize(texts: pa.Array) -> Tokens:
    lowercased = Texts.of(pc.utf8_lower(texts))
    return lowercased.tokens(lowercased.bytes_of_class(np.strings.isalnum))


def _extract_seeds(df: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Explode ``text`` into one row per ``seed``, with its token ``position``.

    If the Bloom filter ``wanted`` is given, only seeds that pass it are kept.
    """
    schema = df.drop("text").schema.add("position", "long").add("seed", "long")
    return df.mapInArrow(partial(_seed_batches, wanted=wanted), schema)


def _seed_batches(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        tokens = _tokenize(chunk["text"])
        for mask_index, mask in enumerate(SEED_MASKS):
            starts, seeds = tokens.windows(
                [offset for offset, bit in enumerate(mask) if bit == "1"]
            )
            seeds = seeds.view(np.int64) + mask_index
            for shift in (0, 32) if wanted is not None else ():
                bit = seeds >> shift & 8 * len(wanted) - 1
                hits = np.flatnonzero(
                    wanted.take(bit >> 3) >> (bit & 7).astype(np.uint8) & 1
                )
                starts, seeds = starts[hits], seeds[hits]
            if len(seeds):
                row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
                output = chunk.drop_columns("text").take(row_indices)
                output = output.append_column(
                    "position", pa.array(starts - tokens.offsets[row_indices])
                )
                yield output.append_column("seed", pa.array(seeds))


def _build_seed_bloom_filter(seeds: Snapshot) -> np.ndarray:
    """Build a Bloom filter (at most 16 MB) to prune most non-matching seeds before the join."""
    n_bits = min(
        2 ** (_FILTER_BITS_PER_SEED * (seeds.count + 1)).bit_length(), _MAX_FILTER_BITS
    )
    nonzero_words = (
        seeds.rows.selectExpr("explode(array(seed, shiftright(seed, 32))) AS hash")
        .groupBy(expr(f"(hash & {n_bits - 1}) >> 6 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _make_verify_udf():
    def verify(texts: pa.Array, items: pa.Array, diagonals: pa.Array) -> pa.Array:
        overlaps = []
        for chunk_slice in iter_chunk_slices(texts):
            tokenized = (_tokenize(column[chunk_slice]) for column in (texts, items))
            token_hashes = (
                np.split(tokens.hashes, tokens.offsets[1:-1]) for tokens in tokenized
            )
            for text, item, shifts in zip(
                *token_hashes, diagonals[chunk_slice].to_pylist()
            ):
                overlaps.append(
                    list(
                        filter(
                            None,
                            (
                                _find_overlap_at_shift(text, item, shift)
                                for shift in shifts
                            ),
                        )
                    )
                )
        return pa.array(
            overlaps, pa.list_(pa.struct(dict.fromkeys(fields, pa.int64())))
        )

    fields = ("start_token", "end_token", "matched_tokens")
    overlap_type = ", ".join(f"{field}: bigint" for field in fields)
    return arrow_udf(verify, f"array<struct<{overlap_type}>>").asNondeterministic()


def _find_overlap_at_shift(
    text: np.ndarray, item: np.ndarray, shift: int
) -> tuple[int, int, int] | None:
    """Return the overlap, if any, with ``item`` aligned at token offset ``shift`` in ``text``."""
    window = min(len(item), WINDOW_TOKENS)
    start = max(shift, 0)
    end = min(shift + len(item), len(text))
    if end - start < window:
        return None
    is_equal = text[start:end] == item[start - shift : end - shift]
    kernel = np.ones(window, np.int64)
    window_matches = np.convolve(
        is_equal, kernel, "valid"
    ) >= window - allowed_substitutions(window)
    matched = (
        np.flatnonzero(is_equal & (np.convolve(window_matches, kernel) > 0)) + start
    )
    return (matched[0], matched[-1] + 1, len(matched)) if len(matched) else None
