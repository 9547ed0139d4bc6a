"""Graph analysis of payments between companies: alert rings and tracing of flagged funds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct

from remitscope.functions.amounts import volume
from remitscope.functions.times import DAY, floor_to
from remitscope.functions.verdicts import is_flagged
from remitscope.operators.components import connected_components
from remitscope.operators.lookup import lookup, filter_by_keys, build_pushdown_filter
from remitscope.operators.payments import timestamped_payments
from remitscope.operators.trailing import TrailingAggregate, trailing_totals
from remitscope.policy import MASSIVE_AMOUNT
from remitscope.sources import tables
from remitscope.sources.scratch import checkpoint, scratch_table, snapshot

_PARTIES = ["sender_id", "receiver_id"]
_TRANSFER_COLUMNS = ["arrival_seq", *_PARTIES, "micros"]


def find_rings(audit: DataFrame) -> DataFrame:
    """Assign companies to rings, the connected components of the flagged payment graph.

    The ring ID is the smallest company ID in the component.
    """
    edges = checkpoint(
        audit.filter(is_flagged())
        .dropna(subset=_PARTIES)
        .groupBy(col("sender_id").alias("a"), col("receiver_id").alias("b"))
        .agg(count("*").alias("alerts"), volume().alias("volume"))
    )
    companies = connected_components(edges)
    sender_totals = edges.groupBy(col("a").alias("node")).agg(
        F.sum("alerts").alias("alerts"), F.sum("volume").alias("volume")
    )
    rings = (
        companies.join(sender_totals, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            count("*").alias("ring_companies"),
            F.sum("alerts").alias("ring_alerts"),
            F.sum("volume").alias("ring_volume"),
        )
    )
    members = lookup(companies, snapshot(rings), ["component"])
    return members.withColumnRenamed("node", "company_id").drop("component")


def alert_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies connected by alerts, so related alerts can be handled as one case."""
    return find_rings(tables.audit(spark, data_dir))


def trace_funds(
    audit: DataFrame,
    max_hops: int = 4,
    max_delay: int = DAY,
    min_origin_amount: float = MASSIVE_AMOUNT,
) -> DataFrame:
    """Find payments that may have forwarded the funds of a large flagged payment.

    A payment follows another if that payment's receiver sends it later, within ``max_delay``
    microseconds. Each reachable message is returned with its minimum ``hops`` and the lowest origin
    offset at that distance. Each hop uses a sliding-window minimum over a company's incoming
    payments, which avoids a pairwise join of incoming and outgoing payments.
    """
    is_origin = (is_flagged() & (col("amount") >= min_origin_amount)).alias("is_origin")
    transfers = timestamped_payments(audit.dropna(subset=_PARTIES)).select(
        *_TRANSFER_COLUMNS, is_origin
    )
    # Sort by time so predicate pushdown can skip the time ranges that a hop does not need.
    transfers = scratch_table(transfers.sortWithinPartitions("micros"))
    origins = transfers.filter("is_origin").selectExpr(
        *_TRANSFER_COLUMNS, "arrival_seq AS origin_seq"
    )
    frontier = snapshot(origins.distinct())
    visited = frontier.rows.withColumn("hops", lit(0))
    for hop in range(1, max_hops + 1):
        if frontier.count == 0:
            break
        next_hop = _next_hop_transfers(
            transfers.select(_TRANSFER_COLUMNS), frontier.rows, visited, max_delay
        )
        frontier = snapshot(next_hop, scratch_table)
        visited = visited.unionByName(frontier.rows.withColumn("hops", lit(hop)))
    return (
        visited.groupBy("arrival_seq")
        .agg(F.min(struct("hops", "origin_seq")).alias("nearest"))
        .select("arrival_seq", "nearest.*")
    )


def _next_hop_transfers(
    transfers: DataFrame, frontier: DataFrame, visited: DataFrame, max_delay: int
) -> DataFrame:
    """Return unvisited transfers one hop from ``frontier``, each with its lowest origin offset."""
    # Funds become available to the receiver one microsecond after the transfer.
    funds = frontier.selectExpr(
        "arrival_seq",
        "receiver_id AS sender_id",
        "micros + 1 AS micros",
        "origin_seq AS funded_by",
    )
    period = floor_to("micros", max_delay)
    periods = explode(array(period, period + max_delay)).alias("period")
    filter_template = f"micros >= {{low}} AND micros < {{high}} + {max_delay}"
    pruned_transfers = transfers.filter(
        build_pushdown_filter(funds.select(periods), filter_template)
    )
    candidates = (
        filter_by_keys(
            pruned_transfers.withColumn("period", period),
            funds.select("sender_id", periods),
        )
        .select(_TRANSFER_COLUMNS)
        .distinct()
        .join(visited, _TRANSFER_COLUMNS, "anti")
    )
    events = snapshot(candidates.unionByName(funds, allowMissingColumns=True))
    aggregates = {"origin_seq": TrailingAggregate("min", "funded_by", max_delay)}
    return (
        trailing_totals(events, ["sender_id"], aggregates)
        .filter("funded_by IS NULL AND origin_seq IS NOT NULL")
        .drop("funded_by")
    )


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the audit table's large flagged payments for up to four hops of at most a day each."""
    return trace_funds(tables.audit(spark, data_dir))
