"""Row numbering, bucketing and top-N without moving a whole table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from remitscope.functions import ColumnOrName
from remitscope.session import has_many_tasks, task_group_key
from remitscope.sources.scratch import checkpoint

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_INDEX_BITS = 33

# For limits up to this threshold, Spark truncates groups per input partition before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def number_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number in the given sort order.

    Range partitions are numbered independently, then offset by the row counts of the preceding
    partitions. The result is backed by a checkpoint, so it is stable across retries.
    """
    # Break ties by input partition ID so that heavily duplicated rows still span many partitions.
    partitioned = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
        .withColumn("position", monotonically_increasing_id())
    )
    partition_id = expr(f"int(position >> {_ROW_INDEX_BITS})")
    counts = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return partitioned.withColumn(
        "position", offset + expr(f"position & {2**_ROW_INDEX_BITS - 1}")
    )


def bucket(value_col: str, edges: ColumnOrName, max_edges: int) -> Column:
    """Count the elements of the ascending array ``edges`` <= ``value_col``, by binary search."""

    def search_step(acc: Column, step: Column) -> Column:
        return acc + when(get(edges, acc + step - 1) <= col(value_col), step).otherwise(
            0
        )

    steps = [2**power for power in reversed(range(max_edges.bit_length()))]
    return aggregate(lit(steps), lit(0), search_step)


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, ranked from 1 in ``rank_col``."""
    entry = struct(struct(*order_by).alias("place"), struct("*").alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(posexplode(sort_array(collect_list(entry))))
        .selectExpr(f"pos + 1 AS {rank_col}", "col.row.*")
    )


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Each input partition contributes at most ``limit`` rows per group, regardless of skew. Spark
    enforces this for small limits; larger limits need an explicit pass. For large inputs, another
    pass prunes the candidates before each group is ranked in a single task.
    """

    def take_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    def prune_candidates(candidates: DataFrame, source_key: Column) -> DataFrame:
        with_source = candidates.withColumn("_source", source_key)
        return take_top_n(with_source, *group_cols, "_source").drop("_source", rank_col)

    is_large_input = has_many_tasks(df)
    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = prune_candidates(df, spark_partition_id())
    if is_large_input:
        df = prune_candidates(df, task_group_key())
    return take_top_n(df, *group_cols)
