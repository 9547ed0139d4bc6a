"""Rule-based detection and synthetic injection of the two known fraud types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, when

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.draws import uniform_draw
from remitscope.operators.lookup import lookup
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.policy import (
    MASSIVE_AMOUNT,
    INJECTED_EXOTIC_AMOUNT_RANGE,
    INJECTED_MASSIVE_AMOUNT_RANGE,
    INJECTED_ANOMALY_RATE,
)
from remitscope.sources.scratch import snapshot_from_stored, snapshot


def apply_rules(
    payments: DataFrame,
    currency_pairs: DataFrame,
    amount_threshold: float = MASSIVE_AMOUNT,
) -> DataFrame:
    """Add the ``massive_amount`` and ``high_risk_route`` flags and the combined ``rule_kind``.

    ``rule_kind`` is ``massive``, ``exotic``, ``both`` or ``none``. Pairs are looked up in
    ``currency_pairs`` by exact match.
    """
    return (
        lookup(payments, snapshot_from_stored(currency_pairs), ["currency_pair"])
        .withColumns(
            {
                "massive_amount": coalesce(
                    finite_or_null() >= amount_threshold, lit(False)
                ),
                "high_risk_route": coalesce("is_high_risk", lit(False)),
            }
        )
        .withColumn(
            "rule_kind",
            when(expr("massive_amount AND high_risk_route"), "both")
            .when(col("massive_amount"), "massive")
            .when(col("high_risk_route"), "exotic")
            .otherwise("none"),
        )
        .drop("is_high_risk")
    )


def plant_anomalies(
    payments: DataFrame,
    currency_pairs: DataFrame,
    rate: float = INJECTED_ANOMALY_RATE,
    seed: int = 42,
) -> DataFrame:
    """Inject synthetic fraud into random payments at ``rate``, labelled in ``planted_kind``.

    Half are ``massive`` (a very large amount on a low-risk pair) and half are ``exotic`` (a normal
    amount on a high-risk pair). A row keeps its pair if ``currency_pairs`` has none in the required
    risk class. The random draws for a row depend only on ``seed`` and its ``arrival_seq``.
    """

    def draw(purpose: str) -> Column:
        return uniform_draw("arrival_seq", seed, f"planted {purpose}")

    def choose_by_kind(massive: Column, exotic: Column) -> Column:
        return when(draw("kind") < rate / 2, massive).when(draw("kind") < rate, exotic)

    def draw_amount(low: float, high: float) -> Column:
        return F.round(low + draw("amount") * (high - low), 2)

    def draw_index(offset: int, count: int) -> Column:
        return offset + floor(draw("pair") * count) if count else lit(None).cast("long")

    num_low_risk, num_high_risk = currency_pairs.selectExpr(
        "count_if(NOT is_high_risk)", "count_if(is_high_risk)"
    ).first()
    pairs = snapshot_from_stored(currency_pairs).with_numbers(one="1")
    indexed_pairs = running_totals(
        pairs,
        [],
        ["is_high_risk", "currency_pair"],
        {"_choice": RunningAggregate("sum", "one")},
    )
    pair_lookup = snapshot(
        indexed_pairs.selectExpr("_choice", "currency_pair AS _planted_pair")
    )
    pair_idx = choose_by_kind(
        draw_index(0, num_low_risk), draw_index(num_low_risk, num_high_risk)
    )
    kind = choose_by_kind(lit("massive"), lit("exotic"))
    amount = choose_by_kind(
        draw_amount(*INJECTED_MASSIVE_AMOUNT_RANGE),
        draw_amount(*INJECTED_EXOTIC_AMOUNT_RANGE),
    )
    return (
        lookup(payments.withColumn("_choice", pair_idx), pair_lookup, ["_choice"])
        .withColumns(
            {
                "planted_kind": coalesce(kind, lit("none")),
                "amount": coalesce(amount, finite_or_null()),
                "currency_pair": coalesce("_planted_pair", "currency_pair"),
                "is_synthetic_fraud": kind.isNotNull() | col("is_synthetic_fraud"),
            }
        )
        .drop("_choice", "_planted_pair")
    )
