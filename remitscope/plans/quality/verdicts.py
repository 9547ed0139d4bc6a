"""Evaluate stored predictions against labels, business rules and the alarm threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
)

from remitscope.functions.amounts import finite_or_null, volume
from remitscope.functions.times import HOUR, floor_to
from remitscope.functions.verdicts import (
    CONFUSION_COLUMNS,
    confusion_counts,
    flagged_pct,
    hit_rate,
    exceeds_alarm_threshold,
    is_flagged,
    sum_columns,
)
from remitscope.operators.ordered import top_rows_per_group
from remitscope.operators.payments import timestamped_payments, typed
from remitscope.operators.rules import apply_rules
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.policy import ALERT_LIST_ROWS
from remitscope.schema import NORMAL
from remitscope.sources import tables
from remitscope.sources.scratch import checkpoint, snapshot

_WEEK_DAYS = 7


def daily_quality(audit: DataFrame) -> DataFrame:
    """Compute the daily confusion matrix, plus daily and rolling 7-day precision and recall."""
    by_day = typed(audit).groupBy("event_date")
    daily_counts = checkpoint(
        by_day.agg(count("*").alias("total_rows"), *confusion_counts())
    )
    window_end_dates = array(
        *(date_add("event_date", offset) for offset in range(_WEEK_DAYS))
    )
    rolling_rates = (
        daily_counts.withColumn("event_date", explode(window_end_dates))
        .groupBy("event_date")
        .agg(
            hit_rate(F.sum("tp"), F.sum("fp")).alias("precision_7d"),
            hit_rate(F.sum("tp"), F.sum("fn")).alias("recall_7d"),
        )
    )
    return daily_counts.join(rolling_rates, "event_date", "left").select(
        "event_date",
        "total_rows",
        *CONFUSION_COLUMNS,
        hit_rate("tp", "fp").alias("precision_rate"),
        hit_rate("tp", "fn").alias("recall_rate"),
        "precision_7d",
        "recall_7d",
    )


def daily_detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quality metrics for the audit table's predictions."""
    return daily_quality(tables.audit(spark, data_dir))


def recall_by_rule(audit: DataFrame, currency_pairs: DataFrame) -> DataFrame:
    """Compute the flagged rate and unflagged volume per violated rule and currency pair."""
    return (
        apply_rules(audit, currency_pairs)
        .groupBy("rule_kind", "currency_pair")
        .agg(
            count("*").alias("total_rows"),
            count_if("is_synthetic_fraud").alias("fraud_rows"),
            count_if(is_flagged()).alias("flagged_rows"),
            flagged_pct().alias("flagged_pct"),
            volume(~is_flagged()).alias("unflagged_volume"),
        )
    )


def detector_recall_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-rule recall for the audit table, to show which violations the detector misses."""
    return recall_by_rule(
        tables.audit(spark, data_dir), tables.currency_pairs(spark, data_dir)
    )


def missed_frauds(audit: DataFrame, limit: int = ALERT_LIST_ROWS) -> DataFrame:
    """Return each currency pair's largest frauds with no flagged delivery, and total missed volume."""
    is_false_negative = (
        expr(f"is_synthetic_fraud AND prediction_ml = {NORMAL}")
        & finite_or_null().isNotNull()
    )
    details = struct("arrival_seq", "sender_id", "amount", "currency_pair")
    false_negatives = checkpoint(
        audit.filter(isnotnull("transaction_id") & (is_false_negative | is_flagged()))
        .groupBy("transaction_id")
        .agg(bool_or(is_flagged()).alias("alerted"), F.max(details).alias("latest"))
        .filter("NOT alerted")
        .select("transaction_id", "latest.*")
    )
    volumes = false_negatives.groupBy(col("currency_pair").alias("pair")).agg(
        F.sum("amount").alias("pair_missed_volume")
    )
    sort_keys = [desc("amount"), desc("arrival_seq")]
    top_frauds = top_rows_per_group(
        false_negatives, ["currency_pair"], sort_keys, limit, "miss_no"
    )
    return top_frauds.join(volumes, expr("currency_pair <=> pair")).select(
        "currency_pair",
        "miss_no",
        "transaction_id",
        "sender_id",
        "amount",
        "pair_missed_volume",
    )


def largest_missed_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest frauds per currency pair that have no alert in the audit table."""
    return missed_frauds(tables.audit(spark, data_dir))


def find_alarm_episodes(audit: DataFrame) -> DataFrame:
    """Group consecutive clock hours whose flagged rate exceeds the alarm threshold into episodes."""
    alarm_hours = snapshot(
        timestamped_payments(audit)
        .groupBy(floor_to("micros", HOUR).alias("hour"))
        .agg(
            count("*").alias("total_rows"),
            count_if(is_flagged()).alias("flagged_rows"),
            volume(is_flagged()).alias("flagged_volume"),
        )
        .filter(exceeds_alarm_threshold())
        .withColumn("length", lit(HOUR))
    )
    # Gaps and islands: the hour minus the cumulative time in alarm is constant within an episode.
    cumulative = running_totals(
        alarm_hours, [], ["hour"], {"time_in_alarm": RunningAggregate("sum", "length")}
    )
    return (
        cumulative.groupBy(expr("hour - time_in_alarm AS episode"))
        .agg(
            timestamp_micros(F.min("hour")).alias("episode_start"),
            timestamp_micros(F.max("hour") + HOUR).alias("episode_end"),
            count("*").alias("alarm_hours"),
            *sum_columns(["total_rows", "flagged_rows", "flagged_volume"]),
            F.max(flagged_pct()).alias("peak_pct"),
        )
        .drop("episode")
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the audit table's flagged rate exceeded the alarm threshold."""
    return find_alarm_episodes(tables.audit(spark, data_dir))
