"""Measure the detector's sensitivity to contamination, context size, encoding and seed."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from remitscope.functions.verdicts import (
    confusion_counts,
    flagged_pct,
    is_flagged,
    label_counts,
    predict_anomaly,
)
from remitscope.operators.contexts import HISTORY_COLUMNS, RecordedBatches
from remitscope.operators.detector import (
    TrainingSet,
    predict_recorded_batches,
    judge_table,
)
from remitscope.operators.forest import ForestParams, collect_leaves, score_column
from remitscope.operators.percentiles import percentiles, count_values
from remitscope.operators.rules import plant_anomalies
from remitscope.policy import CONTEXT_ROWS
from remitscope.sources import tables
from remitscope.sources.results import save_table
from remitscope.sources.scratch import checkpoint, create_scratch_folder


def sweep_contamination(
    payments: DataFrame,
    percents: Sequence[int] = (1, 2, 5, 10, 20),
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Compute the threshold, alert count and confusion matrix for each contamination percentage.

    Contamination only affects the threshold, so rows are scored once and counted per distinct score.
    """
    training = TrainingSet.of(payments)
    score = training.score(params)
    score_counts = count_values(
        training.features.withColumn("score", score), "score", [], *label_counts()
    )
    quantiles = {f"top_{percent}": 1 - Fraction(percent, 100) for percent in percents}
    thresholds = percentiles(score_counts, "score", quantiles).first()

    def sum_if(column: str, condition: Column | bool = True) -> Column:
        return zeroifnull(F.sum(when(lit(condition), col(column))))

    def build_metrics(percent: int) -> Column:
        threshold = lit(thresholds[f"top_{percent}"]).cast("double")
        above_threshold = col("score") > threshold
        return struct(
            lit(percent).alias("contamination_pct"),
            sum_if("occurrences").alias("total_rows"),
            sum_if("fraud_rows").alias("fraud_rows"),
            sum_if("normal_rows").alias("normal_rows"),
            threshold.alias("threshold"),
            sum_if("occurrences", above_threshold).alias("flagged_rows"),
            sum_if("fraud_rows", above_threshold).alias("tp"),
            sum_if("normal_rows", above_threshold).alias("fp"),
            sum_if("normal_rows", ~above_threshold).alias("tn"),
            sum_if("fraud_rows", ~above_threshold).alias("fn"),
        )

    return score_counts.rows.select(inline(array(*map(build_metrics, percents))))


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the detector on the archive at 1, 2, 5, 10 and 20 percent contamination."""
    return sweep_contamination(tables.payments(spark, data_dir))


def backtest_context_sizes(
    payments: DataFrame,
    sizes: Sequence[int] = (0, CONTEXT_ROWS, 5000),
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Score every payment with each context size. A size of 0 scores each batch on its own."""
    batches = RecordedBatches(payments.select(*HISTORY_COLUMNS, "is_synthetic_fraud"))
    predictions_by_size = (
        predictions.withColumn("context_size", lit(size))
        for size, predictions in zip(
            sizes, predict_recorded_batches(batches, params, sizes)
        )
    )
    return reduce(DataFrame.unionByName, predictions_by_size).select(
        "context_size",
        "arrival_seq",
        "context_rows",
        "score",
        "threshold",
        "prediction_ml",
        "is_synthetic_fraud",
    )


def context_size_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the archive with contexts of 0, 1000 and 5000 rows, and write each confusion matrix."""
    folder = output_dir or create_scratch_folder(spark, "context-sizes")
    predictions = backtest_context_sizes(tables.payments(spark, data_dir))
    predictions = save_table(predictions, folder, "verdicts_by_context_size")
    confusion_matrices = predictions.groupBy("context_size").agg(*confusion_counts())
    save_table(confusion_matrices, folder, "confusion_by_context_size")
    return predictions.drop("is_synthetic_fraud")


def compare_encodings(
    payments: DataFrame, params: ForestParams = ForestParams()
) -> DataFrame:
    """Score all payments with both ordinal (alphabetical) and frequency encoding of currency pairs.

    Ordinal codes do not reflect rarity, so the forest can miss a rare pair between two common ones.
    """
    training = TrainingSet.of(payments)
    scores = {
        name: training.score(params, f"pair_{name}") for name in ("code", "share")
    }
    thresholds = training.thresholds(list(scores.values()), params)
    scored = training.features.withColumns(
        {f"{name}_score": s for name, s in scores.items()}
    )
    return scored.withColumns(
        {
            f"{name}_prediction": predict_anomaly(f"{name}_score", lit(threshold))
            for name, threshold in zip(scores, thresholds)
        }
    )


def pair_encoding_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the archive with ordinal and frequency encoding, and write the confusion matrices."""
    folder = output_dir or create_scratch_folder(spark, "encodings")
    input_columns = ["currency_pair", "is_synthetic_fraud"]
    output_columns = [
        "arrival_seq",
        "pair_code",
        "pair_share",
        "code_score",
        "share_score",
    ]
    output_columns += ["code_prediction", "share_prediction"]
    predictions = compare_encodings(tables.payments(spark, data_dir)).select(
        *output_columns, *input_columns
    )
    predictions = save_table(predictions, folder, "verdicts_by_encoding")
    unpivot_expr = "stack(2, 'code', code_prediction, 'share', share_prediction)"
    confusion_matrices = (
        predictions.selectExpr(
            *input_columns, f"{unpivot_expr} AS (encoding, prediction_ml)"
        )
        .groupBy("encoding", "currency_pair")
        .agg(*confusion_counts())
    )
    save_table(confusion_matrices, folder, "confusion_by_encoding")
    return predictions.select(output_columns)


def vote_across_seeds(
    payments: DataFrame, num_forests: int = 5, params: ForestParams = ForestParams()
) -> DataFrame:
    """Return each payment's anomaly votes and score range across forests with consecutive seeds."""
    training = TrainingSet.of(payments)
    seeds = range(params.seed, params.seed + num_forests)
    nodes = checkpoint(training.grow(params, seeds))
    scores = [
        score_column(collect_leaves(nodes.filter(f"forest_id = {seed}")))
        for seed in seeds
    ]
    thresholds = lit(training.thresholds(scores, params)).cast("array<double>")
    mean_expr = f"aggregate(scores, 0D, (sum, score) -> sum + score) / {num_forests}"
    return training.features.select(
        "arrival_seq", array(*scores).alias("scores"), thresholds.alias("thresholds")
    ).selectExpr(
        "arrival_seq",
        "size(filter(scores, (score, i) -> score > thresholds[i])) AS votes",
        "array_min(scores) AS min_score",
        f"least(greatest({mean_expr}, min_score), array_max(scores)) AS mean_score",
        "array_max(scores) AS max_score",
        f"votes IN (0, {num_forests}) AS stable",
    )


def verdict_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish the archive's stable alerts from those that depend on the random seed."""
    return vote_across_seeds(tables.payments(spark, data_dir))


def evaluate_injected_anomalies(
    payments: DataFrame,
    currency_pairs: DataFrame,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Inject anomalies, train on the result, and count the flagged rows per anomaly type."""

    def build_metrics(anomaly_type: str) -> Column:
        matches_type = col("planted_kind") == anomaly_type
        return struct(
            lit(anomaly_type).alias("planted_kind"),
            count_if(matches_type).alias("total_rows"),
            count_if(matches_type & is_flagged()).alias("flagged_rows"),
        )

    predictions = judge_table(plant_anomalies(payments, currency_pairs), params)
    metrics = array(*map(build_metrics, ("massive", "exotic", "none")))
    return predictions.select(inline(metrics)).withColumn("flagged_pct", flagged_pct())


def planted_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the detector on injected anomalies, without relying on the archive's labels."""
    payments = tables.payments(spark, data_dir)
    pairs = tables.currency_pairs(spark, data_dir)
    return evaluate_injected_anomalies(payments, pairs)
