"""Assign records to weighted shards using rendezvous hashing.

Each (key, shard) pair is scored from a hash of both, and the key goes to the highest-scoring shard.
Scores are independent of other shards, so adding, removing or reweighting a shard only moves
records to or from that shard.
See Schindelhauer and Schomaker, "Weighted distributed hash tables" (2005).
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from remitscope.llm.documents import stored
from remitscope.operators.running import RunningAggregate, running_totals


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for ``key``. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated like any other key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )

    def score_shard(shard: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key.cast("string"), shard["id"]), 12)
        score = shard["weight"] / -log((hash_bits + 0.5) / 2.0**52)
        return struct(score.alias("score"), shard["id"].alias("id"))

    shards_json = json.dumps(
        [{"id": shard, "weight": weight} for shard, weight in weights.items()]
    )
    shards = from_json(lit(shards_json), "array<struct<id: int, weight: double>>")
    return array_max(transform(shards, score_shard))["id"]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number within the shard ordered by ``key``.

    Each shard is numbered in slices rather than by a single task. Rows with the same key, including
    null, get consecutive slots, with ties broken by a hash of their values. Other columns pass
    through, including null, empty or very long values, unless their names collide with the two new
    ones. Empty input returns empty output.
    """
    df = df.drop("slot").withColumn("shard", shard_for_key(col(key), weights))
    row_struct = struct("*")
    keyed = df.select(
        "shard",
        col(key).alias("key"),
        xxhash64(row_struct.cast("string")).alias("tie"),
        lit(1).alias("one"),
        row_struct.alias("row"),
    )
    aggregates = {"slot": RunningAggregate("sum", "one")}
    return running_totals(stored(keyed), ["shard"], ["key", "tie"], aggregates).select(
        "row.*", "slot"
    )


def plan_moves(
    df: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that move during resharding, with their ``from_shard`` and ``to_shard``."""
    shard_cols = {
        "from_shard": shard_for_key(col(key), old_weights),
        "to_shard": shard_for_key(col(key), new_weights),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")


def write_shards(
    df: DataFrame, weights: Mapping[int, float], output_dir: str, key: str = "doc_id"
) -> None:
    """Write one Parquet partition per shard to a new ``output_dir``; large shards use many tasks."""
    sharded = df.withColumn("shard", shard_for_key(col(key), weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
