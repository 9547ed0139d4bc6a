"""Dashboard KPIs for the audit table. All stored rows are counted, including replayed ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    format_number,
    grouping,
    isnull,
    lit,
    struct,
)

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.formats import to_exact_cents, format_money, format_percent
from remitscope.functions.verdicts import (
    CONFUSION_COLUMNS,
    LABEL_COLUMNS,
    TRAFFIC_COLUMNS,
    confusion_counts,
    flagged_pct,
    exceeds_alarm_threshold,
    is_flagged,
    label_counts,
    severity_order,
    sum_columns,
    traffic_counts,
)
from remitscope.operators.ordered import number_rows
from remitscope.operators.payments import newest_first, typed
from remitscope.policy import ALL_PAIRS_CHOICE
from remitscope.sources import tables
from remitscope.sources.scratch import checkpoint

_COUNT_COLUMNS = [*TRAFFIC_COLUMNS, *LABEL_COLUMNS, *CONFUSION_COLUMNS]


def filter_by_pair(audit: DataFrame, choice: str) -> DataFrame:
    """Apply the currency pair filter ``choice``. The result is valid input for any report."""
    return (
        audit
        if choice == ALL_PAIRS_CHOICE
        else audit.filter(col("currency_pair") == choice)
    )


def _count_aggregates() -> list[Column]:
    return [*traffic_counts(), *label_counts(), *confusion_counts()]


def pair_summary(
    audit: DataFrame, previous_summary: DataFrame | None = None
) -> DataFrame:
    """Compute each pair's counts and latest-row sort key, merged with any ``previous_summary``."""
    first_seen = F.min(struct(*newest_first(), severity_order())).alias("first_seen")
    summary = (
        typed(audit).groupBy("currency_pair").agg(*_count_aggregates(), first_seen)
    )
    if previous_summary is None:
        return summary
    grouped = summary.union(previous_summary).groupBy("currency_pair")
    return grouped.agg(
        *sum_columns(_COUNT_COLUMNS), F.min("first_seen").alias("first_seen")
    )


def headline_figures(audit: DataFrame) -> DataFrame:
    """Compute traffic, alarm and confusion matrix KPIs, overall and per non-null pair, in one scan."""
    return figures_from_summary(
        checkpoint(audit.groupBy("currency_pair").agg(*_count_aggregates()))
    )


def figures_from_summary(summary: DataFrame) -> DataFrame:
    """Derive ``headline_figures`` from the output of ``pair_summary``."""
    by_pair = summary.select("currency_pair", *_COUNT_COLUMNS)
    overall = by_pair.agg(*sum_columns(_COUNT_COLUMNS))
    return (
        by_pair.filter("currency_pair IS NOT NULL")
        .unionByName(overall, allowMissingColumns=True)
        .select(
            isnull("currency_pair").alias("all_pairs"),
            "*",
            flagged_pct().alias("flagged_pct"),
            exceeds_alarm_threshold().alias("alarm"),
        )
    )


def filter_choices(audit: DataFrame) -> DataFrame:
    """Return the currency filter choices: all pairs first, then each pair by most recent row."""
    return choices_from_summary(pair_summary(audit))


def choices_from_summary(summary: DataFrame) -> DataFrame:
    """Derive ``filter_choices`` from the output of ``pair_summary``."""
    pairs = summary.selectExpr("currency_pair AS choice", "first_seen", "total_rows")
    numbered = number_rows(pairs, ["first_seen"]).selectExpr(
        "int(position + 1) AS choice_no", "choice", "total_rows"
    )
    return numbered.union(
        numbered.agg(lit(0), lit(ALL_PAIRS_CHOICE), *sum_columns(["total_rows"]))
    )


def pair_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's currency filter choices, most recently traded pair first."""
    return filter_choices(tables.audit(spark, data_dir))


def tiles(audit: DataFrame, choice: str) -> DataFrame:
    """Return one row with the three KPI tiles formatted as text. Volume is exact to the cent."""
    power, units = to_exact_cents(finite_or_null())
    totals = (
        filter_by_pair(audit, choice)
        .groupBy(power.alias("power"))
        .agg(*traffic_counts(), F.sum(units).alias("units"))
        .agg(
            *sum_columns(TRAFFIC_COLUMNS),
            collect_list(struct("power", "units")).alias("terms"),
        )
    )
    return totals.select(
        lit(choice).alias("choice"),
        format_number("total_rows", 0).alias("total_text"),
        format_money("terms").alias("volume_text"),
        format_percent("flagged_rows", "total_rows").alias("rate_text"),
        exceeds_alarm_threshold().alias("alarm"),
    )


def pair_view_tiles(
    spark: SparkSession, data_dir: str, choice: str = "EUR/USD"
) -> DataFrame:
    """Return the audit table's KPI tiles for one currency filter choice."""
    return tiles(tables.audit(spark, data_dir), choice)


def figure_cube(audit: DataFrame) -> DataFrame:
    """Build a cube of traffic and alarm KPIs by pair, category and day, including totals.

    Rows are pre-aggregated to the finest grain before being expanded into the eight grouping sets.
    """
    dimensions = {
        "by_pair": "currency_pair",
        "by_category": "merchant_category",
        "by_date": "event_date",
    }
    pre_aggregated = typed(audit).groupBy(*dimensions.values()).agg(*traffic_counts())
    grouping_flags = (
        (grouping(column) == 0).alias(flag) for flag, column in dimensions.items()
    )
    return (
        pre_aggregated.cube(*dimensions.values())
        .agg(*grouping_flags, *sum_columns(TRAFFIC_COLUMNS))
        .select(
            *dimensions,
            *dimensions.values(),
            *TRAFFIC_COLUMNS,
            flagged_pct().alias("flagged_pct"),
            exceeds_alarm_threshold().alias("alarm"),
        )
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard KPIs by pair, category and day so drill-downs avoid a table scan."""
    return figure_cube(tables.audit(spark, data_dir))
