"""Isolation forests on Spark: sample rows, fit trees in tasks, and score rows in batches.

Splits are drawn uniformly between a feature's min and max, so scores are invariant to shifting
and scaling. Trees are therefore fitted on unscaled features, which keeps them interpretable.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from remitscope.functions.draws import uniform_draw
from remitscope.operators.isolation_trees import (
    AMOUNT,
    NO_SPLIT,
    PAIR,
    Leaves,
    Trees,
    draw_samples,
    expected_depth,
)
from remitscope.operators.lookup import fits_broadcast
from remitscope.sources.scratch import scratch_table, snapshot

SCORING_SHARD_ROWS = 200_000

NODE_DDL = (
    "tree_no int, node_no int, depth int, node_rows int, feature string, split_value double, "
    "members array<bigint>, path_length double"
)
_SHAPE_COLUMNS = ["tree_no", "node_no", "depth", "node_rows", "feature", "split_value"]


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters: tree count, sample size, fraction of rows to flag, and seed."""

    trees: int = 100
    sample_rows: int = 256
    contamination: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_rows < 1 or self.seed < 0:
            raise ValueError(
                "trees and sample_rows must be positive, and the seed not negative"
            )
        if not 0 <= self.contamination <= 1:
            raise ValueError("contamination must lie between 0 and 1")

    @property
    def quantile(self) -> Fraction:
        """The quantile of the training scores above which a row is flagged."""
        return 1 - Fraction(self.contamination).limit_denominator(100_000)

    @property
    def pool_rows(self) -> float:
        """The sample pool size: the rows a fit requires, plus twelve standard deviations."""
        required_rows = self.trees * self.sample_rows
        return required_rows + 12 * math.sqrt(required_rows) + 150

    def sample_places(self, population: int) -> np.ndarray:
        """Return each tree's sample positions among ``population`` randomly ordered rows."""
        return draw_samples(population, self.trees, self.sample_rows, self.seed)


def grow_forests(
    features: DataFrame, params: ForestParams, pair_feature: str = "pair_code"
) -> DataFrame:
    """Train one forest per ``forest_id`` and return its nodes with that id and ``population``.

    Each input row must include its forest's ``seed`` and row count, ``population``. Rows are
    downsampled before the shuffle, so a task receives about 28,000 however large the input is.
    """
    pool = features.select(
        "forest_id", "seed", "population", "arrival_seq", "amount_filled", pair_feature
    ).withColumn("_draw", sample_draw(col("seed")))

    def fit_forest(rows: pa.Table) -> pa.Table:
        forest_id, seed, population = (rows[column][0] for column in range(3))
        points = _points(rows, pair_feature)
        positions = replace(params, seed=seed.as_py()).sample_places(population.as_py())
        trees, sample_indices = fit_trees(
            points, rows["_draw"].to_numpy(), positions, seed.as_py()
        )
        leaves = trees.leaf_of(points[:, sample_indices])
        nodes = _trees_to_nodes(
            trees, leaves, rows["arrival_seq"].to_numpy()[sample_indices], pair_feature
        )
        nodes = nodes.append_column("forest_id", pa.repeat(forest_id, len(nodes)))
        return nodes.append_column("population", pa.repeat(population, len(nodes)))

    return (
        pool.filter(col("_draw") * col("population") < params.pool_rows)
        .withColumns(
            {name: col(name).cast("long") for name in ("forest_id", "population")}
        )
        .groupBy("forest_id")
        .applyInArrow(fit_forest, f"{NODE_DDL}, forest_id bigint, population bigint")
    )


def collect_leaves(nodes: DataFrame) -> Leaves | None:
    """Collect a forest (by default up to 511 nodes per tree) as its leaves, or None if empty."""
    table = nodes.select(*_SHAPE_COLUMNS).toArrow()
    return _nodes_to_trees(table).leaves() if len(table) else None


def score_column(leaves: Leaves | None, pair_feature: str = "pair_code") -> Column:
    """Compute one forest's anomaly score without a shuffle, or null if there is no forest."""
    if leaves is None:
        return lit(None).cast("double")

    @arrow_udf("double")
    def anomaly_score(amounts: pa.Array, pairs: pa.Array) -> pa.Array:
        return pa.array(leaves.scores(np.array([amounts, pairs], dtype=float)))

    return anomaly_score("amount_filled", pair_feature)


def score_by_forest(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each row's ``score`` using the forest for its ``forest_id``, for any number of forests.

    The forests are broadcast if their total size allows it. Otherwise the rows are shuffled.
    """
    forests = snapshot(nodes.select("forest_id", "population", *_SHAPE_COLUMNS))
    if not fits_broadcast(forests):
        return scratch_table(_score_in_shards(features, forests.rows))

    table = forests.rows.toArrow()
    node_forest_ids = table["forest_id"].to_numpy()
    leaves = {
        fid: _nodes_to_trees(table.filter(node_forest_ids == fid)).leaves()
        for fid in np.unique(node_forest_ids)
    }

    @arrow_udf("double")
    def anomaly_score(
        forest_ids: pa.Array, amounts: pa.Array, pairs: pa.Array
    ) -> pa.Array:
        points = np.array([amounts, pairs], dtype=float)
        scores = np.empty(len(forest_ids))
        for forest_id in np.unique(forest_ids):
            mask = forest_ids.to_numpy() == forest_id
            scores[mask] = leaves[forest_id].scores(points[:, mask])
        return pa.array(scores)

    return features.withColumn(
        "score", anomaly_score("forest_id", "amount_filled", "pair_code")
    )


def _score_in_shards(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """Score each forest's rows in shards of bounded size, replicating the forest to each shard."""
    num_shards = ceil(col("population") / SCORING_SHARD_ROWS)
    sharded = features.withColumn("_shard", pmod(xxhash64("arrival_seq"), num_shards))
    replicated_nodes = nodes.select(
        col("forest_id").alias("_forest"),
        explode(sequence(lit(0), num_shards - 1)).alias("_copy"),
        *_SHAPE_COLUMNS,
    )

    def score_shard(rows: pa.Table, forest: pa.Table) -> pa.Table:
        scores = _nodes_to_trees(forest).leaves().scores(_points(rows, "pair_code"))
        return rows.append_column("score", pa.array(scores))

    return (
        sharded.groupBy("forest_id", "_shard")
        .cogroup(replicated_nodes.groupBy("_forest", "_copy"))
        .applyInArrow(
            score_shard,
            StructType([*sharded.schema, StructField("score", DoubleType())]),
        )
        .drop("_shard")
    )


def sample_draw(seed: Column | int) -> Column:
    """Return the per-row uniform random number used to sample a forest's training rows."""
    return uniform_draw("arrival_seq", seed, "forest sample")


def fit_trees(
    points: np.ndarray, draws: np.ndarray, positions: np.ndarray, seed: int
) -> tuple[Trees, np.ndarray]:
    """Fit trees on the points at ``positions`` in draw order; return them and the sample indices.

    The forest is the same whether a task holds the whole population or only its sample pool.
    """
    order = draws.argsort()
    if not np.diff(draws[order]).all():
        order = np.lexsort((*points, draws))
    sample_indices = order[positions]
    rng = np.random.default_rng([seed, int(draws.min() * 2**53)])
    return Trees.grow(points, sample_indices, rng), sample_indices


def _points(rows: pa.Table, pair_feature: str) -> np.ndarray:
    return np.array(
        [rows["amount_filled"].to_numpy(), rows[pair_feature].to_numpy()], dtype=float
    )


def _trees_to_nodes(
    trees: Trees, leaves: np.ndarray, ids: np.ndarray, pair_feature: str
) -> pa.Table:
    """Build a forest's node table, given the sampled row ``ids`` and their assigned ``leaves``."""
    is_leaf = trees.feature == NO_SPLIT
    feature = np.where(trees.feature == AMOUNT, "amount", pair_feature)
    members = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(trees.rows * is_leaf)), pa.int32()),
        ids.ravel()[np.lexsort((ids.ravel(), leaves.ravel()))],
        mask=pa.array(~is_leaf),
    )
    return pa.table(
        {
            "tree_no": trees.tree.astype(np.int32),
            "node_no": trees.node.astype(np.int32),
            "depth": trees.depth.astype(np.int32),
            "node_rows": trees.rows.astype(np.int32),
            "feature": pa.array(feature, mask=is_leaf),
            "split_value": pa.array(trees.split, mask=is_leaf),
            "members": members,
            "path_length": pa.array(
                trees.depth + expected_depth(trees.rows), mask=~is_leaf
            ),
        }
    )


def _nodes_to_trees(nodes: pa.Table) -> Trees:
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("depth", "tree_no", "node_no")]
    )
    tree, node, _, rows, name, split = (
        nodes[column].to_numpy() for column in _SHAPE_COLUMNS
    )
    feature = np.select([np.isnan(split), name == "amount"], [NO_SPLIT, AMOUNT], PAIR)
    return Trees(tree, node, rows, feature, split)
