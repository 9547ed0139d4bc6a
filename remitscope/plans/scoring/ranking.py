"""Threshold-independent metrics for how well anomaly scores rank known fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from remitscope.functions.verdicts import LABEL_COLUMNS, label_counts, sum_columns
from remitscope.operators.detector import TrainingSet
from remitscope.operators.forest import ForestParams
from remitscope.operators.percentiles import count_values
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.sources import tables

_GROUP_KEYS = ["all_pairs", "currency_pair"]


def compute_ranking_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision, overall and per non-null currency pair.

    Unlabelled rows are ignored. ``roc_auc`` is the probability that a fraud row scores above a
    normal row, with ties counted as half. ``average_precision`` is the mean precision when each
    fraud row's score is used as an inclusive threshold. Each metric is null if a class it requires
    is missing.
    """
    stack_expr = "stack(2, true, string(NULL), false, currency_pair) AS (all_pairs, currency_pair)"
    labelled_df = (
        scored_df.filter("is_synthetic_fraud IS NOT NULL")
        .selectExpr("score", "is_synthetic_fraud", stack_expr)
        .filter("all_pairs OR currency_pair IS NOT NULL")
    )
    running_aggs = {
        "frauds_above": RunningAggregate("sum", "fraud_rows", "after"),
        "rows_above": RunningAggregate("sum", "occurrences", "after"),
    }
    u_statistic = expr("sum(normal_rows * (frauds_above + fraud_rows / 2))")
    precision_sum = expr(
        "sum(fraud_rows * ((frauds_above + fraud_rows) / (rows_above + occurrences)))"
    )
    fraud_count, normal_count = (F.sum(name).cast("double") for name in LABEL_COLUMNS)
    return (
        running_totals(
            count_values(labelled_df, "score", _GROUP_KEYS, *label_counts()),
            _GROUP_KEYS,
            ["score"],
            running_aggs,
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            *sum_columns(LABEL_COLUMNS),
            try_divide(u_statistic, fraud_count * normal_count).alias("roc_auc"),
            try_divide(precision_sum, fraud_count).alias("average_precision"),
        )
    )


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full archive with a single forest and compute its ranking metrics."""
    training_set = TrainingSet.of(tables.payments(spark, data_dir))
    return compute_ranking_metrics(
        training_set.features.withColumn("score", training_set.score(ForestParams()))
    )
