"""Build the two model features: the amount and the ordinal-encoded currency pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from remitscope.functions.amounts import (
    population_stddev,
    fill_missing_amount,
    mean,
    z_score,
)
from remitscope.operators.lookup import lookup
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.sources.scratch import Snapshot, snapshot

# The code for null and out-of-vocabulary currency pairs.
NO_PAIR_CODE = -1


def pair_vocabulary(payments: DataFrame, group_cols: Sequence[str] = ()) -> Snapshot:
    """Build the vocabulary for encoding and scaling, with one row per group and currency pair.

    ``pair_code`` indexes the group's non-null pairs from 0 in code-point order. ``pair_rows`` and
    ``population`` are the row counts of the pair and its group. ``pair_amount_mean`` and
    ``pair_amount_sd`` are the mean and population standard deviation of the pair's amounts.
    """
    pair_stats = payments.groupBy(*group_cols, "currency_pair").agg(
        count("*").alias("pair_rows"),
        mean(fill_missing_amount()).alias("pair_amount_mean"),
        population_stddev(fill_missing_amount()).alias("pair_amount_sd"),
    )
    ranked = running_totals(
        snapshot(pair_stats).with_numbers(_named="int(currency_pair IS NOT NULL)"),
        group_cols,
        ["currency_pair"],
        {
            "_rank": RunningAggregate("sum", "_named"),
            "population": RunningAggregate("sum", "pair_rows", "group"),
        },
    )
    pair_code = expr(f"if(currency_pair IS NULL, {NO_PAIR_CODE}, int(_rank))")
    return snapshot(ranked.withColumn("pair_code", pair_code).drop("_named", "_rank"))


def with_features(
    payments: DataFrame, vocabulary: Snapshot, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``amount_filled``, ``pair_code`` and the vocabulary's other columns."""
    return lookup(payments, vocabulary, [*group_cols, "currency_pair"]).withColumns(
        {
            "amount_filled": fill_missing_amount(),
            "pair_code": expr(f"coalesce(pair_code, {NO_PAIR_CODE})"),
        }
    )


def fit_scaler(vocabulary: Snapshot, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pool per-pair statistics into each feature's group mean and population standard deviation."""

    def pool_stats(feature: str, pair_mean: str, pair_stddev: str) -> list[Column]:
        is_constant = f"min({pair_mean}) = max({pair_mean}) AND max({pair_stddev}) = 0"
        group_mean = f"{feature}_sum / population"
        sum_squares = (
            f"pair_rows * (pow({pair_stddev}, 2) + pow({pair_mean} - {group_mean}, 2))"
        )
        return [
            expr(
                f"if({is_constant}, min({pair_mean}), max({group_mean})) AS {feature}_mean"
            ),
            expr(
                f"if({is_constant}, 0D, sqrt(sum({sum_squares}) / sum(pair_rows))) AS {feature}_sd"
            ),
        ]

    weighted = vocabulary.with_numbers(
        amounts="pair_rows * pair_amount_mean", codes="pair_rows * double(pair_code)"
    )
    sums = {
        "amount_sum": RunningAggregate("sum", "amounts", "group"),
        "pair_sum": RunningAggregate("sum", "codes", "group"),
    }
    return (
        running_totals(weighted, group_cols, ["currency_pair"], sums)
        .groupBy(*group_cols)
        .agg(
            *pool_stats("amount", "pair_amount_mean", "pair_amount_sd"),
            *pool_stats("pair", "pair_code", "0"),
        )
    )


def standardised_features() -> list[Column]:
    """Return the ``amount_z`` and ``pair_z`` z-scores. Requires the feature and scaler columns."""
    return [
        z_score("amount_filled", "amount_mean", "amount_sd").alias("amount_z"),
        z_score("pair_code", "pair_mean", "pair_sd").alias("pair_z"),
    ]
