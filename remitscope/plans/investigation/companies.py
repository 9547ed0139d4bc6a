"""Audit table reports per company and per sender-receiver pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from remitscope.functions.amounts import finite_or_null, volume
from remitscope.functions.verdicts import is_flagged, sum_columns
from remitscope.operators.lookup import lookup
from remitscope.operators.payments import typed
from remitscope.operators.rules import apply_rules
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.sources import tables
from remitscope.sources.scratch import checkpoint, snapshot

# Sentinel age for rows with a null offset, so they count as history for all other rows.
_MAX_LONG = 2**63 - 1


def rank_companies(audit: DataFrame) -> DataFrame:
    """Aggregate each company's sent and received payments and alerts, and rank by alert count."""
    # A self-payment produces one row with both roles, so its alert is not double-counted.
    roles_expr = """
        if(sender_id = receiver_id,
           array(struct(sender_id AS company_id, NULL AS partner, 1 AS sent, 1 AS received)),
           array(struct(sender_id AS company_id, receiver_id AS partner, 1 AS sent, 0 AS received),
                 struct(receiver_id AS company_id, sender_id AS partner, 0 AS sent, 1 AS received)))
    """
    metric_columns = ["sent_rows", "received_rows", "alerts", "alert_volume"]
    companies = checkpoint(
        audit.select("amount", "prediction_ml", inline(expr(roles_expr)))
        .filter("company_id IS NOT NULL")
        .groupBy(
            "company_id", when(is_flagged(), col("partner")).alias("alert_partner")
        )
        .agg(
            F.sum("sent").alias("sent_rows"),
            F.sum("received").alias("received_rows"),
            count_if(is_flagged()).alias("alerts"),
            volume(is_flagged()).alias("alert_volume"),
        )
        .groupBy("company_id")
        .agg(
            *sum_columns(metric_columns),
            count("alert_partner").alias("alert_companies")
        )
    )
    histogram = snapshot(companies.groupBy("alerts").count())
    ranks = running_totals(
        histogram, [], ["alerts"], {"ahead": RunningAggregate("sum", "count", "after")}
    )
    ranks = snapshot(ranks.selectExpr("alerts", "ahead + 1 AS risk_rank"))
    return lookup(companies, ranks, ["alerts"])


def company_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the companies in the audit table by investigation priority."""
    return rank_companies(tables.audit(spark, data_dir))


def attach_sender_history(audit: DataFrame) -> DataFrame:
    """Enrich each flagged message with aggregates over its sender's rows at lower offsets."""
    events = snapshot(
        audit.filter(isnotnull("sender_id") | is_flagged()).select(
            "sender_id",
            coalesce(-1 - col("arrival_seq"), lit(_MAX_LONG)).alias("age"),
            when(is_flagged(), struct("arrival_seq", "receiver_id")).alias("alert"),
            finite_or_null().alias("amount"),
            spark_partition_id().alias("source"),
        )
    ).with_numbers(
        rows="1", alerts="int(alert IS NOT NULL)", amounts="int(amount IS NOT NULL)"
    )

    # Sort newest first, with a message's alert after its duplicates, so only its history follows
    # it. The input partition ID breaks ties to avoid skew from heavily duplicated messages.
    sort_keys = ["age", "alert", "amount", "source"]
    history_aggregates = {
        "earlier_rows": RunningAggregate("sum", "rows", "after"),
        "earlier_alerts": RunningAggregate("sum", "alerts", "after"),
        "earlier_amounts": RunningAggregate("sum", "amounts", "after"),
        "earlier_volume": RunningAggregate("sum", "amount", "after"),
        "earlier_largest": RunningAggregate("max", "amount", "after"),
        "next_age": RunningAggregate("min", "age", "after"),
    }
    with_history = running_totals(events, ["sender_id"], sort_keys, history_aggregates)

    # An alert has a new receiver if it is the first message from its sender to that receiver. The
    # number of such alerts grows with the table, so use a sort-merge join instead of a broadcast.
    first_payment_alerts = (
        audit.groupBy("sender_id", "receiver_id")
        .agg(
            F.min("arrival_seq").alias("first"),
            F.min(when(is_flagged(), col("arrival_seq"))).alias("arrival_seq"),
        )
        .filter("arrival_seq = first")
        .hint("merge")
    )
    return (
        with_history.filter("alert IS NOT NULL AND next_age IS DISTINCT FROM age")
        .select("*", "alert.*", isnotnull("sender_id").alias("known"))
        .join(first_payment_alerts, ["sender_id", "receiver_id", "arrival_seq"], "left")
        .selectExpr(
            "arrival_seq",
            "sender_id",
            "amount",
            "if(known, earlier_rows, 0) AS earlier_rows",
            "if(known, earlier_alerts, 0) AS earlier_alerts",
            "if(known, try_divide(earlier_volume, earlier_amounts), NULL) AS earlier_mean_amount",
            "if(known, earlier_largest, NULL) AS earlier_max_amount",
            "if(known AND receiver_id IS NOT NULL, first IS NOT NULL, NULL) AS new_receiver",
        )
    )


def alert_sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table's alerts enriched with sender history."""
    return attach_sender_history(tables.audit(spark, data_dir))


def find_risky_corridors(audit: DataFrame, currency_pairs: DataFrame) -> DataFrame:
    """Aggregate high-risk route payments per sender-receiver pair, including unflagged counts."""
    corridor_keys = ["sender_id", "receiver_id"]
    corridor_payments = audit.dropna(subset=corridor_keys)
    risky_corridors = snapshot(
        typed(apply_rules(corridor_payments, currency_pairs).filter("high_risk_route"))
        .groupBy(*corridor_keys)
        .agg(
            count("*").alias("risky_rows"),
            volume().alias("risky_volume"),
            count_if(~is_flagged()).alias("unflagged_rows"),
            array_join(sort_array(collect_set("currency_pair")), ",").alias(
                "risky_pairs"
            ),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    totals = (
        lookup(corridor_payments, risky_corridors, corridor_keys)
        .filter("risky_rows > 0")
        .groupBy(*corridor_keys)
        .agg(count("*").alias("total_rows"))
    )
    return totals.join(risky_corridors.rows, corridor_keys)


def high_risk_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender-receiver pairs in the audit table that use high-risk routes."""
    audit = tables.audit(spark, data_dir)
    currency_pairs = tables.currency_pairs(spark, data_dir)
    return find_risky_corridors(audit, currency_pairs)
