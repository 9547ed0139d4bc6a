"""Build dashboard pages for the selected currency pairs from a single audit table snapshot."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from remitscope.config import Settings
from remitscope.functions.verdicts import confusion_counts, is_flagged, verdict_class
from remitscope.operators.ordered import top_rows
from remitscope.plans.dashboard.charts import all_points
from remitscope.plans.dashboard.figures import filter_choices, filter_by_pair, tiles
from remitscope.plans.dashboard.listings import ALERT_COLUMNS, number_newest_first
from remitscope.plans.dashboard.report import Tables
from remitscope.policy import ALERT_LIST_ROWS
from remitscope.session import run_concurrently
from remitscope.sources.scratch import released_scratch
from remitscope.sources.versioned import TableSet


def open_pages(spark: SparkSession, settings: Settings) -> Tables:
    """Publish a page per selected pair from the configured audit table and return the tables.

    ``filter_choices`` covers the whole audit table. The other tables each have a ``choice`` column:
    ``tiles``, ``confusion``, ``chart_points``, ``latest_alerts`` and all ``rows``, newest first.
    """
    audit = settings.require("audit")
    choices = list(dict.fromkeys(settings.pairs))
    target = TableSet(spark, f"{settings.require('report_dir')}/pages")
    with released_scratch(spark):
        audit_df = audit.steady(audit.read(spark))
        builders = (partial(_build_page_tables, audit_df, choice) for choice in choices)
        choices_df, *pages = run_concurrently(
            spark, partial(filter_choices, audit_df), *builders
        )
        page_tables = {
            name: _union_parts([page[name] for page in pages], choices)
            for name in pages[0]
        }
        target.publish({"filter_choices": choices_df, **page_tables})
    return target.read()


def _build_page_tables(audit: DataFrame, choice: str) -> Tables:
    filtered_df = filter_by_pair(audit, choice)
    rows = number_newest_first(filtered_df).withColumn("verdict_class", verdict_class())
    alerts = rows.filter(is_flagged()).select("row_no", *ALERT_COLUMNS)
    return {
        "tiles": tiles(audit, choice).drop("choice"),
        "confusion": filtered_df.agg(*confusion_counts()),
        "chart_points": all_points(filtered_df),
        "latest_alerts": top_rows(alerts, ["row_no"], ALERT_LIST_ROWS, "alert_no"),
        "rows": rows,
    }


def _union_parts(dfs: Sequence[DataFrame], choices: Sequence[str]) -> DataFrame:
    labels = (lit(choice).alias("choice") for choice in choices)
    labelled_dfs = (df.select(label, "*") for df, label in zip(dfs, labels))
    return reduce(DataFrame.union, labelled_dfs)
