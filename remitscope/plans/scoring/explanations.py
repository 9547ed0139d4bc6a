"""Attribute each flagged payment's anomaly score to its amount and currency pair."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.verdicts import is_flagged
from remitscope.operators.detector import Detector
from remitscope.operators.forest import score_column
from remitscope.operators.isolation_trees import AMOUNT, PAIR
from remitscope.sources import tables


def explain(payments: DataFrame, detector: Detector) -> DataFrame:
    """Return flagged payments with ``score = base_score + amount_contribution + pair_contribution``.

    ``base_score`` is the score when neither feature is known. The contributions are exact Shapley
    values: each feature's marginal contribution to the score, averaged over both feature orderings.
    A negative contribution means the feature makes the payment less anomalous.
    """
    amount_only = pair_only = base_score = None
    if detector.leaves is not None:
        amount_only = detector.leaves.without(PAIR)
        pair_only = detector.leaves.without(AMOUNT)
        base_score = amount_only.without(AMOUNT).scores(np.zeros((2, 1))).item()
    alerts = detector.judge(payments).filter(is_flagged())
    return alerts.withColumns(
        {
            "amount": finite_or_null(),
            "base_score": lit(base_score).cast("double"),
            "by_amount": score_column(amount_only),
            "by_pair": score_column(pair_only),
        }
    ).selectExpr(
        "arrival_seq",
        "transaction_id",
        "amount",
        "currency_pair",
        "score",
        "threshold",
        "base_score",
        "(by_amount - base_score + score - by_pair) / 2 AS amount_contribution",
        "(by_pair - base_score + score - by_amount) / 2 AS pair_contribution",
        "if(amount_contribution >= pair_contribution, 'amount', 'currency_pair') AS main_reason",
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every payment flagged by a single forest trained on the whole archive."""
    payments = tables.payments(spark, data_dir)
    return explain(payments, Detector.train(payments))
