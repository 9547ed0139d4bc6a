"""Lookup joins that handle tables of any size and skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from remitscope.sources.scratch import Snapshot, checkpoint, snapshot

BROADCAST_BYTES = 32 * 2**20
SHARD_ROWS = 250_000
MAX_PUSHDOWN_VALUES = 256

# Keys beyond this limit each hold under 0.1% of the rows; adaptive query execution splits those.
_MAX_SALTED_KEYS = 1000
_SAMPLES_PER_SHARD = 100


def fits_broadcast(table: Snapshot) -> bool:
    """Return whether ``table`` is small enough to broadcast."""
    return table.bytes <= BROADCAST_BYTES


def lookup(
    rows: DataFrame, table: Snapshot, keys: Sequence[str], skewed: bool = True
) -> DataFrame:
    """Left-join ``table``, which has one or a few rows per key, using null-safe equality.

    Small tables are broadcast. Large tables use a shuffle join with the hot keys salted. Detecting
    hot keys requires a scan of ``rows``; pass ``skewed=False`` to skip it if skew is impossible.
    """
    if fits_broadcast(table):
        return null_safe_left_join(rows, broadcast(table.rows), keys)
    if not skewed:
        # Force a sort-merge join: the measured size rules out broadcast, whatever Spark estimates.
        return null_safe_left_join(rows, table.rows.hint("merge"), keys)

    hot_keys = broadcast(checkpoint(_find_hot_keys(rows, keys)))
    num_shards = coalesce("_shards", lit(1))
    # Hashing the row spreads a key within an input partition; the partition ID spreads duplicates.
    hash_cols = (
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    )
    salt = pmod(xxhash64(spark_partition_id(), *hash_cols), num_shards).cast("int")
    salted = null_safe_left_join(rows, hot_keys, keys).withColumn("_salt", salt)
    exploded = null_safe_left_join(table.rows, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_shards - 1))
    )
    joined = null_safe_left_join(
        salted.drop("_shards"), exploded.drop("_shards"), [*keys, "_salt"]
    )
    return joined.drop("_salt")


def filter_by_keys(
    rows: DataFrame, wanted: DataFrame, unique: bool = False
) -> DataFrame:
    """Return the rows whose keys appear in ``wanted``, which contains only the key columns.

    Set ``unique`` only if each key appears once in ``wanted`` and at most a few times in ``rows``.
    """
    keys = snapshot(
        (wanted if unique else wanted.distinct()).withColumn("_wanted", lit(True))
    )
    return (
        lookup(rows, keys, wanted.columns, skewed=not unique)
        .filter("_wanted")
        .drop("_wanted")
    )


def build_pushdown_filter(wanted: DataFrame, template: str) -> Column:
    """Build a pushdown predicate that skips data matching none of the integers in ``wanted``.

    ``template`` is a SQL predicate that tests a row against the range ``{low}`` to ``{high}``.
    Up to ``MAX_PUSHDOWN_VALUES`` distinct values each get their own range; above that limit, a
    single min-max range is used.
    """
    values = wanted.toDF("value").dropna().distinct()
    ranges = [(value, value) for (value,) in values.take(MAX_PUSHDOWN_VALUES + 1)]
    if len(ranges) > MAX_PUSHDOWN_VALUES:
        ranges = values.agg(F.min("value"), F.max("value")).collect()
    predicates = (
        f"({template.format(low=f'{low}L', high=f'{high}L')})" for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def null_safe_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Defaults to a left join."""
    aliases = {key: f"_table_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys too frequent for a single task, with the number of shards each needs.

    Sampling only affects load balancing, not the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_SHARD / SHARD_ROWS)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * SHARD_ROWS)).cast("int").alias("_shards"))
        .filter("_shards > 1")
        .orderBy(desc("_shards"))
        .limit(_MAX_SALTED_KEYS)
    )
