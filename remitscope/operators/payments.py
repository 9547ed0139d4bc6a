"""Typed views of stored payments, used as the input to reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, min_by, struct, unix_micros

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.times import parse_instant, utc_date
from remitscope.functions.verdicts import is_flagged, severity_order


def typed(payments: DataFrame) -> DataFrame:
    """Replace non-finite amounts with null, and add ``event_time`` and ``event_date``."""
    return payments.withColumns(
        {"amount": finite_or_null(), "event_time": parse_instant("tx_timestamp")}
    ).withColumn("event_date", utc_date("event_time"))


def timestamped_payments(payments: DataFrame) -> DataFrame:
    """Return the ``typed`` payments that have an event time, adding it as epoch ``micros``."""
    # Spark pushes filters below projections, which would parse every timestamp twice. It cannot
    # push this filter below a generator.
    event_time = explode(array(parse_instant("tx_timestamp")))
    derived_cols = {
        "amount": finite_or_null(),
        "event_date": utc_date("event_time"),
        "micros": unix_micros("event_time"),
    }
    with_time = payments.withColumn("event_time", event_time).filter(
        "event_time IS NOT NULL"
    )
    return with_time.withColumns(derived_cols)


def typed_alerts(audit: DataFrame) -> DataFrame:
    """Return the flagged rows of an audit table as ``typed`` payments."""
    return typed(audit.filter(is_flagged()))


def newest_first() -> list[Column]:
    """Return ascending sort keys that order typed rows by descending event time, nulls first.

    Ties are broken by latest arrival. The bitwise complement reverses the sort order of integers.
    """
    return [expr("~unix_micros(event_time)"), expr("~arrival_seq")]


def deduplicate_messages(
    audit: DataFrame, columns: list[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ``arrival_seq`` and, if present, ``origin``.

    ``columns`` come from the duplicate whose verdict sorts first by severity, so an alert is never
    lost. ``extra_aggs`` are computed over all duplicates.
    """
    selected = min_by(struct(*columns), severity_order()).alias("_kept")
    dedup_keys = [name for name in ("origin", "arrival_seq") if name in audit.columns]
    return (
        audit.groupBy(dedup_keys)
        .agg(selected, *extra_aggs)
        .select("*", "_kept.*")
        .drop("_kept")
    )
