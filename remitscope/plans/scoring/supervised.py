"""Supervised baseline on the detector's two features, showing what labelled data could achieve."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    signum,
)

from remitscope.functions.amounts import fill_missing_amount
from remitscope.functions.verdicts import confusion_counts, predict_anomaly
from remitscope.operators.lookup import lookup
from remitscope.sources import tables
from remitscope.sources.results import save_table
from remitscope.sources.scratch import checkpoint, create_scratch_folder, snapshot

_BANDS_PER_DOUBLING = 8

# Prior weight, in rows, for smoothing each pair's fraud rate towards the overall rate.
_PRIOR_ROWS = 5


def _amount_band() -> Column:
    """Bucket the amount on a signed log scale, in steps of about 9%."""
    amount = fill_missing_amount()
    return signum(amount) * floor(log2(1 + F.abs(amount)) * _BANDS_PER_DOUBLING)


def predict_fraud(
    history_df: DataFrame, payments_df: DataFrame, max_depth: int = 4
) -> DataFrame:
    """Add ``fraud_probability`` to ``payments_df`` using a decision tree fitted on labelled history.

    The features are the amount band and the pair's historical fraud rate. ``history_df`` is
    aggregated by band, pair and label in one scan, and the counts are used as sample weights.
    """
    label = col("is_synthetic_fraud").cast("int").alias("label")
    counts_df = checkpoint(
        history_df.filter("is_synthetic_fraud IS NOT NULL")
        .groupBy(_amount_band().alias("band"), "currency_pair", label)
        .agg(count("*").alias("rows"))
    )
    fraud_count = expr("sum(label * rows)")
    row_count = F.sum("rows")
    base_rate = counts_df.agg(fraud_count / row_count).first()[0] or 0.0
    if base_rate in (0, 1):
        return payments_df.withColumn("fraud_probability", lit(base_rate))

    pair_rate = (fraud_count + _PRIOR_ROWS * base_rate) / (row_count + _PRIOR_ROWS)
    pair_rates = snapshot(
        counts_df.groupBy("currency_pair").agg(pair_rate.alias("pair_rate"))
    )

    def add_features(banded_df: DataFrame) -> DataFrame:
        features = array_to_vector(array("band", coalesce("pair_rate", lit(base_rate))))
        return lookup(banded_df, pair_rates, ["currency_pair"]).withColumn(
            "features", features
        )

    model = DecisionTreeClassifier(
        weightCol="rows",
        maxDepth=max_depth,
        maxBins=512,
        minWeightFractionPerNode=0.002,
        seed=0,
    ).fit(add_features(counts_df))
    return model.transform(
        add_features(payments_df.withColumn("band", _amount_band()))
    ).select(
        *payments_df.columns,
        vector_to_array("probability")[1].alias("fraud_probability")
    )


def supervised_fraud_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on audited payments, score the archive, and save predictions and a confusion matrix."""
    history_df = tables.audit(spark, data_dir)
    payments_df = tables.payments(spark, data_dir)
    predictions_df = predict_fraud(history_df, payments_df).select(
        "arrival_seq",
        "is_synthetic_fraud",
        "fraud_probability",
        predict_anomaly("fraud_probability", lit(0.5)).alias("prediction_ml"),
    )
    folder = output_dir or create_scratch_folder(spark, "supervised")
    predictions_df = save_table(predictions_df, folder, "supervised_verdicts")
    save_table(predictions_df.agg(*confusion_counts()), folder, "supervised_confusion")
    return predictions_df
