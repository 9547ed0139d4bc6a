"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch each text once. Link documents with identical shingle sets to the one with the smallest
   id and process only that one further, so each exact duplicate costs a single row.
2. Documents whose sketches match on a whole LSH band share a bucket. The smallest id in a bucket
   is its *pivot*, and all documents in a pivot's buckets form its *candidate group*.
3. Split each candidate group into blocks. A task compares the full sets of one block and the pivot,
   and emits spanning edges for the similar ones. This resolves large clusters in linear time.
4. In multi-block groups, compare the *unmatched* documents, those not yet connected to the pivot,
   with all other blocks, so no candidate pair is lost. Prune only documents that provably have too
   many exclusive shingles to match, such as pages that merely share a template.
5. The connected components of all edges are the near-duplicate groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from remitscope.llm.documents import (
    Fields,
    as_function,
    broadcast_if_small,
    with_text_metrics,
    stored,
    sanitized_text,
)
from remitscope.llm.parcels import PARCEL_SCHEMA, pack, unpack
from remitscope.llm.set_overlap import find_spanning_edges
from remitscope.llm.similarity_sketch import band_keys, shingle_sets, sketch
from remitscope.llm.texts import (
    as_binaries,
    as_lists,
    change_mask,
    mix64,
    sizes_to_offsets,
    iter_chunk_slices,
)
from remitscope.operators.components import connected_components
from remitscope.operators.lookup import lookup, filter_by_keys
from remitscope.sources.scratch import Snapshot, snapshot_from_stored, scratch_table

# Short texts count as this many shingles, which also caps the number of documents per block.
MIN_WEIGHT = 256

# First-pass blocks are compared only with their pivot and are small to balance the load.
# Second-pass blocks are compared with each other and are large to limit the number of block pairs.
_FIRST_BLOCKS_PER_BLOCK = 16

_OWNERS = np.dtype([("shingle", "u8"), ("first", "i8"), ("last", "i8")])


@dataclass(frozen=True)
class SimilarityParams:
    """Settings for matching sets of ``shingle_words``-word shingles at Jaccard >= ``threshold``.

    Every match is verified on the full sets. LSH bands only generate candidates, and miss a pair
    with a probability of about ``miss_chance``. ``block_shingles`` limits the work per task and
    does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_bins: int = 7
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.bands, self.band_bins, self.block_shingles
        if min(counts) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "counts must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def miss_chance(self) -> float:
        """The probability that a pair exactly at the threshold shares no band; 3e-7 by default."""
        return (1 - self.threshold**self.band_bins) ** self.bands

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point rounding cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def describe(self, texts: pa.Array) -> Fields:
        """Compute the size, 128-bit digest and LSH buckets of each text's shingle set."""
        shingles, sizes = shingle_sets(texts, self.shingle_words)
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:, 0])
        np.cumsum(mix64(shingles), out=prefix_sums[1:, 1])
        digests = np.diff(prefix_sums[sizes_to_offsets(sizes)], axis=0)
        row_offsets = np.arange(len(texts) + 1)
        keys = band_keys(
            sketch(shingles, sizes, self.bands * self.band_bins), self.bands
        )
        return {
            "n_shingles": sizes,
            "digest": as_binaries(digests, 16 * row_offsets),
            "buckets": as_lists(keys.view(np.int64).ravel(), self.bands * row_offsets),
        }

    def list_owners(
        self, num_shards: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each batch's distinct shingles with their min and max doc ids, packed by shard."""
        for batch in batches:
            shingles, sizes = shingle_sets(batch["text"], self.shingle_words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
            owners = _merge_owners(
                np.rec.fromarrays([shingles, doc_ids, doc_ids], dtype=_OWNERS)
            )
            yield from pack(owners, owners["shingle"] % num_shards, 0).to_batches()

    def confirm(self, key: tuple, rows: pa.Table) -> pa.Table:
        """Return spanning edges that connect all similar pairs across a task's two blocks."""
        rows = rows.sort_by("doc_id")
        doc_ids, texts = (rows[name].combine_chunks() for name in ("doc_id", "text"))
        chunk_sets = (
            shingle_sets(texts[chunk], self.shingle_words)
            for chunk in iter_chunk_slices(texts)
        )
        block_masks = (rows["block"].to_numpy() == block.as_py() for block in key[1:])
        edges = find_spanning_edges(
            *map(np.concatenate, zip(*chunk_sets)),
            rows["component"].to_numpy(),
            *block_masks,
            self.ratio,
        )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.table(
            {"a": doc_ids.take(endpoints[:, 0]), "b": doc_ids.take(endpoints[:, 1])}
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Null texts and texts without words match nothing. Rows with a null id also match nothing; they
    have no component and are kept. Rows that share an id are treated as one document with the union
    of their edges. Texts are never truncated. Other columns are ignored, and empty input returns
    empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = scratch_table(
        with_text_metrics(texts, similarity.describe, schema).drop("text")
    )
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    eligible = lookup(eligible, stored(_select_pivots(eligible, "digest")), ["digest"])
    exact_edges = eligible.filter("doc_id != pivot").selectExpr(
        "pivot AS a", "doc_id AS b"
    )
    candidates = _build_candidate_groups(
        eligible.filter("pivot IS NULL OR doc_id = pivot")
    )

    num_blocks = _count_blocks(similarity.block_shingles / _FIRST_BLOCKS_PER_BLOCK)
    block_counts = stored(candidates.groupBy("pivot").agg(num_blocks.alias("blocks")))
    candidates = lookup(candidates, block_counts, ["pivot"])
    edges = _confirm(
        texts, _assign_within_blocks(candidates, block_counts.rows), similarity
    )
    components = connected_components(scratch_table(edges.unionByName(exact_edges)))

    if not block_counts.rows.filter("blocks > 1").isEmpty():
        members = _groups_with_unmatched(candidates.filter("blocks > 1"), components)
        if members.count:
            filtered_members = _filter_by_shared_shingles(
                members.rows, texts, sketches, similarity
            )
            cross_edges = stored(
                _confirm(
                    texts,
                    _assign_across_blocks(filtered_members, similarity),
                    similarity,
                )
            )
            if cross_edges.count:
                components = connected_components(
                    components.toDF("a", "b").union(cross_edges.rows)
                )

    min_ids = stored(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    component_ids = lookup(components, min_ids, ["component"]).selectExpr(
        "node AS doc_id", "smallest"
    )
    return (
        sketches.join(component_ids, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all columns unchanged."""
    duplicate_ids = (
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(stored(duplicate_ids))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _select_pivots(rows: DataFrame, key: str) -> DataFrame:
    """Return the smallest id as ``pivot`` for each ``key`` value shared by multiple ids."""
    return (
        rows.groupBy(key)
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
        .filter("pivot < last")
        .drop("last")
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` of each of its buckets, excluding self-pairs."""
    bands = sketches.select("doc_id", "n_shingles", explode("buckets").alias("bucket"))
    pivots = lookup(bands, stored(_select_pivots(bands, "bucket")), ["bucket"])
    members = pivots.selectExpr(
        "coalesce(pivot, doc_id) AS pivot", "doc_id", "n_shingles"
    )
    return scratch_table(members.filter("pivot != doc_id").distinct())


def _count_blocks(block_size: float, condition: str = "true") -> Column:
    """Count the blocks of ``block_size`` shingles needed for a group's rows matching ``condition``."""
    weight = f"if({condition}, greatest(n_shingles, {MIN_WEIGHT}), 0)"
    return expr(f"least(ceil(sum({weight}) / {block_size}D), count_if({condition}))")


def _assign_within_blocks(candidates: DataFrame, sizes: DataFrame) -> Snapshot:
    """Hash each candidate to one block of its group, and replicate the pivot to every block."""
    members = candidates.selectExpr(
        "pivot", "doc_id", "pmod(xxhash64(doc_id, pivot), blocks) block"
    )
    pivots = sizes.selectExpr(
        "pivot", "pivot AS doc_id", "explode(sequence(0, blocks - 1)) block"
    )
    assignments = members.unionByName(pivots)
    return stored(
        assignments.selectExpr(
            "*", "doc_id AS component", "block AS first", "block AS second"
        )
    )


def _groups_with_unmatched(candidates: DataFrame, components: DataFrame) -> Snapshot:
    """Return all members of the candidate groups that contain an unmatched document.

    Each row has its current ``component``; ``stray`` flags those not connected to the pivot.
    """
    members = scratch_table(
        candidates.join(components.toDF("doc_id", "own"), "doc_id", "left")
        .transform(
            lookup, snapshot_from_stored(components.toDF("pivot", "led")), ["pivot"]
        )
        .selectExpr("pivot", "doc_id", "coalesce(own, doc_id) AS component", "led")
        .withColumn("stray", expr("component != coalesce(led, pivot)"))
    )
    return stored(filter_by_keys(members, members.filter("stray").select("pivot")))


def _merge_owners(owners: np.ndarray) -> np.ndarray:
    owners = owners[owners["shingle"].argsort()]
    starts = np.flatnonzero(change_mask(owners["shingle"]))
    merged = owners[starts]
    merged["first"] = np.minimum.reduceat(owners["first"], starts)
    merged["last"] = np.maximum.reduceat(owners["last"], starts)
    return merged


def _count_exclusive_shingles(parcels: pa.Table) -> pa.Table:
    owners = _merge_owners(unpack(parcels, _OWNERS)[0])
    doc_ids, counts = np.unique(
        owners["first"][owners["first"] == owners["last"]], return_counts=True
    )
    return pa.table({"doc_id": doc_ids, "singular": counts})


def _filter_by_shared_shingles(
    members: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityParams,
) -> DataFrame:
    """Keep members that share enough shingles with all others combined to possibly match one.

    At threshold t, similar sets of sizes m and n share at least ``t * max(m, n)`` and at least
    ``t / (1 + t) * (m + n)`` shingles.
    """
    sizes = stored(
        sketches.join(members, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.sum("n_shingles").alias("n_shingles"), F.min("n_shingles").alias("n"))
    )
    num_shards = sizes.rows.agg(_count_blocks(similarity.block_shingles)).first()[0]
    exclusive_counts = (
        texts.join(broadcast_if_small(sizes), "doc_id", "semi")
        .withColumn("text", sanitized_text())
        .mapInArrow(partial(similarity.list_owners, num_shards), PARCEL_SCHEMA)
        .groupBy("destination")
        .applyInArrow(_count_exclusive_shingles, "doc_id bigint, singular bigint")
        .groupBy("doc_id")
        .agg(F.sum("singular").alias("singular"))
    )
    member_stats = scratch_table(
        members.join(sizes.rows.join(exclusive_counts, "doc_id", "left"), "doc_id")
    )
    min_sizes = stored(member_stats.groupBy("pivot").agg(F.min("n").alias("m")))
    numer, denom = similarity.ratio.as_integer_ratio()
    return (
        lookup(member_stats, min_sizes, ["pivot"])
        .withColumn("shared", expr("n_shingles - coalesce(singular, 0)"))
        .filter(
            f"{denom} * shared >= {numer} * n AND {denom + numer} * shared >= {numer} * (m + n)"
        )
    )


def _assign_across_blocks(members: DataFrame, similarity: SimilarityParams) -> Snapshot:
    """Pair each block of unmatched documents with every block in its candidate group."""
    block_counts = members.groupBy("pivot").agg(
        _count_blocks(similarity.block_shingles, "stray").alias("strays"),
        _count_blocks(similarity.block_shingles, "NOT stray").alias("rest"),
    )
    block_expr = (
        "if(stray, 0, strays) + pmod(xxhash64(doc_id), if(stray, strays, rest))"
    )
    return stored(
        lookup(members, stored(block_counts.filter("strays > 0")), ["pivot"])
        .filter("strays > 0")
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other", expr("explode(sequence(0, strays + if(stray, rest, 0) - 1))")
        )
        .selectExpr(
            "pivot",
            "doc_id",
            "block",
            "component",
            "least(block, other) AS first",
            "greatest(block, other) AS second",
        )
    )


def _confirm(
    texts: DataFrame, seats: Snapshot, similarity: SimilarityParams
) -> DataFrame:
    return (
        texts.join(broadcast_if_small(seats), "doc_id")
        .withColumn("text", sanitized_text())
        .groupBy("pivot", "first", "second")
        .applyInArrow(as_function(similarity.confirm), "a bigint, b bigint")
    )
