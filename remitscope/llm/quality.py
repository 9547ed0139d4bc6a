"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

Each rule has a grid of cutoffs, fixed before any label is seen. Level 0 rejects nothing and each
higher level tightens all rules slightly. The labelled documents are therefore a pure holdout set.
Within each stratum, levels are tested in order with an exact binomial test of the null hypothesis
"this level rejects more than the tolerated share of good documents", stopping at the first
hypothesis that is not rejected. Fixed-sequence testing needs no correction within a stratum; a
Bonferroni correction is applied across strata. See Angelopoulos et al., "Learn then test" (2021).

The guarantee holds for all certified levels simultaneously, so any of them can be used. The level
that misclassifies the fewest labelled documents is selected, with ties resolved to the median one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    grouping,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from remitscope.llm.documents import (
    as_function,
    broadcast_if_small,
    temp_column_name,
    stored,
)
from remitscope.llm.quality_signals import measure_quality
from remitscope.operators.lookup import fits_broadcast

LEVELS = 100

_CALIBRATION_SCHEMA = (
    "pooled boolean, stratum string, level int, good bigint, bad bigint, "
    "good_rejected bigint, bad_rejected bigint, risk_bound double"
)


class Rule(NamedTuple):
    """A SQL metric over the quality signals, where higher is worse, and its range of cutoffs."""

    name: str
    measure: str
    loosest: float
    tightest: float

    def cutoff(self, level: Column) -> Column:
        """Return the metric value above which ``level`` rejects a document; null at level 0."""
        return when(level > 0, self.loosest - (level - 1) * self._step)

    def rejecting_level(self) -> Column:
        """Return the first level that rejects a document, or ``LEVELS + 1`` if none does."""
        levels_passed = floor((self.loosest - expr(self.measure)) / self._step) + 1
        return least(greatest(levels_passed, lit(0)), lit(LEVELS)).cast("int") + 1

    @property
    def _step(self) -> float:
        return (self.loosest - self.tightest) / (LEVELS - 1)


RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 1.0, 0.02),
    Rule("repeated_lines", "n_dup_lines / greatest(n_word_lines, 1)", 1.0, 0.3),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", 1.0, 0.3),
    Rule("capitals", "n_capitals / greatest(n_letters, 1)", 1.0, 0.2),
    Rule("digits", "n_digits / greatest(word_chars, 1)", 1.0, 0.15),
    Rule("non_letters", "1 - n_letters / greatest(word_chars, 1)", 1.0, 0.2),
    Rule("long_words", "word_chars / greatest(n_words, 1)", 30.0, 10.0),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Limits every stratum's false rejection rate to ``false_rejection``, with ``confidence``.

    The rate is measured over distinct texts that pass the base rules, and assumes the labelled ones
    are a random sample. If ``pool_thin_strata`` is set, a stratum with too few labels to certify
    any level falls back to the pooled level, and is then covered only by the pooled guarantee.
    """

    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95
    pool_thin_strata: bool = True
    rules: Sequence[Rule] = RULES

    def rejecting_level(self) -> Column:
        """Return the first level at which any rule rejects a document."""
        return least(lit(LEVELS + 1), *(rule.rejecting_level() for rule in self.rules))


def binomial_cdf(max_events: int, trials: int, rate: float) -> np.ndarray:
    """Return the exact binomial CDF at 0, 1, ... ``max_events`` events in ``trials``."""
    events = np.arange(1, max_events + 1)
    log_ratios = np.log((trials - events + 1) / events) + np.log(rate) - np.log1p(-rate)
    log_pmf = trials * np.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
    return np.exp(np.logaddexp.accumulate(log_pmf))


def clopper_pearson_upper_bound(events: int, trials: int, error: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at significance level ``error``."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_significant = binomial_cdf(events, trials, mid)[-1] <= error
        low, high = (low, mid) if is_significant else (mid, high)
    return high


def calibrate(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the ``level``, statistics and cutoffs per labelled ``stratum``, plus a ``pooled`` row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); all such labels are used.
    ``risk_bound`` is the exact upper confidence bound on the false rejection rate at that level.
    The level is null if there are too few labels for any test to be significant. Other label values
    are ignored, and a text with both labels counts as good.
    """
    if not (0 < policy.false_rejection < 1 and 0 < policy.confidence < 1):
        raise ValueError("false_rejection and confidence must lie between 0 and 1")
    valid_labels = stored(
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    stratum = col(policy.stratum).cast("string").alias("stratum")
    texts = docs.select("doc_id", "text", stratum, xxhash64("text").alias("text_hash"))
    if fits_broadcast(valid_labels):
        signals = measure_quality(texts.join(broadcast(valid_labels.rows), "doc_id"))
    else:
        signals = measure_quality(texts).join(valid_labels.rows, "doc_id")
    histogram = stored(
        signals.filter("NOT base_failed")
        .groupBy("stratum", "text_hash", policy.rejecting_level().alias("level"))
        .agg(F.max("quality").alias("quality"))
        .groupingSets([["level", "stratum"], ["level"]], "level", "stratum")
        .agg(
            (grouping("stratum") == 1).alias("pooled"),
            expr("count_if(quality = 1) AS good"),
            expr("count_if(quality = 0) AS bad"),
        )
    ).rows
    num_families = histogram.select("pooled", "stratum").distinct().count()
    alpha = (1 - policy.confidence) / max(num_families, 1)
    choose_level = as_function(partial(_choose_level, policy.false_rejection, alpha))
    cutoffs = {
        f"{rule.name}_cutoff": rule.cutoff(col("level")) for rule in policy.rules
    }
    calibration = histogram.groupBy("pooled", "stratum").applyInArrow(
        choose_level, _CALIBRATION_SCHEMA
    )
    return calibration.withColumns(cutoffs)


def evaluate_quality(
    docs: DataFrame, calibration: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add the ``measure_quality`` columns, plus ``kept``, ``failed_rules`` and ``guarantee``.

    A document that fails the base rules is never kept. ``guarantee`` says how its cutoffs were
    certified: for its own ``stratum``, only ``pooled``, or ``none``, in which case only the base
    rules apply. Null is treated as its own stratum. Each row is evaluated on its own text,
    regardless of id. Other columns pass through unless their names collide with the new ones.
    Empty input returns empty output.
    """
    levels = stored(
        calibration.filter("level IS NOT NULL").select("pooled", "stratum", "level")
    )
    pooled = levels.rows.filter("pooled").first() if policy.pool_thin_strata else None
    temp_col = temp_column_name()
    stratum_levels = (
        broadcast_if_small(levels)
        .filter("NOT pooled")
        .select(struct("*").alias(temp_col))
    )
    same_stratum = (
        col(policy.stratum).cast("string").eqNullSafe(col(temp_col)["stratum"])
    )
    level = coalesce(col(temp_col)["level"], lit(pooled.level if pooled else 0))
    failed_rules = (
        when(rule.rejecting_level() <= level, rule.name) for rule in policy.rules
    )
    guarantee = when(col(temp_col).isNotNull(), "stratum").otherwise(
        "pooled" if pooled else "none"
    )
    result_cols = {
        "kept": ~col("base_failed") & (policy.rejecting_level() > level),
        "failed_rules": concat_ws(",", *failed_rules),
        "guarantee": guarantee,
    }
    return (
        measure_quality(docs.join(stratum_levels, same_stratum, "left"))
        .withColumns(result_cols)
        .drop(temp_col)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Calibrate on ``labels`` and return the rows that pass, with their columns unchanged."""
    temp_col = temp_column_name()
    rows = docs.select("text", policy.stratum, struct("*").alias(temp_col))
    evaluated = evaluate_quality(rows, calibrate(docs, labels, policy), policy)
    return evaluated.filter("kept").select(f"{temp_col}.*")


def _choose_level(tolerated: float, error: float, histogram: pa.Table) -> pa.Table:
    levels = histogram["level"].to_numpy()
    cum_good, cum_bad = (
        np.cumsum(np.bincount(levels, histogram[label].to_numpy(), LEVELS + 2)).astype(
            np.int64
        )
        for label in ("good", "bad")
    )
    # False rejections never decrease with the level, so the certified levels form a prefix.
    certified = (
        binomial_cdf(cum_good[LEVELS], cum_good[-1], tolerated)[cum_good[:-1]] <= error
    )
    gain = (cum_bad - cum_good)[: max(certified.sum(), 1)]
    best_levels = np.flatnonzero(gain == gain.max())
    level = best_levels[(len(best_levels) - 1) // 2] if gain.max() > 0 else 0
    stats = {
        "level": pa.array([level if certified.any() else None], pa.int32()),
        "good": cum_good[-1:],
        "bad": cum_bad[-1:],
        "good_rejected": [cum_good[level]],
        "bad_rejected": [cum_bad[level]],
        "risk_bound": [
            (
                clopper_pearson_upper_bound(cum_good[level], cum_good[-1], error)
                if level
                else 0.0
            )
        ],
    }
    return pa.table(
        {name: histogram[name][:1] for name in ("pooled", "stratum")} | stats
    )
