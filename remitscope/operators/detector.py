"""Detect anomalous payments with one isolation forest per table or per group."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from remitscope.functions.verdicts import predict_anomaly
from remitscope.operators.contexts import (
    SEGMENT_KEYS,
    HISTORY_COLUMNS,
    RecordedBatches,
    context_summary,
    is_current_batch_row,
    latest_arrivals,
)
from remitscope.operators.features import pair_vocabulary, with_features
from remitscope.operators.forest import (
    ForestParams,
    collect_leaves,
    grow_forests,
    score_by_forest,
    score_column,
)
from remitscope.operators.isolation_trees import Leaves
from remitscope.operators.lookup import lookup, filter_by_keys
from remitscope.operators.percentiles import percentiles, count_values
from remitscope.operators.small_contexts import score_small_contexts
from remitscope.policy import CONTEXT_ROWS
from remitscope.schema import SCORE_DETAILS_SCHEMA
from remitscope.sources.scratch import Snapshot, checkpoint, scratch_table, snapshot

# Groups up to this size are scored in one task. Larger ones are distributed, with the same results.
TASK_GROUP_ROWS = 50_000


@dataclass(frozen=True)
class TrainingSet:
    """A full table of payments with their features, reusable for training several forests."""

    features: DataFrame
    vocabulary: Snapshot

    @classmethod
    def of(cls, payments: DataFrame) -> "TrainingSet":
        """Fit a vocabulary on the payments and encode them. ``arrival_seq`` must be unique."""
        vocabulary = pair_vocabulary(payments)
        share = expr("pair_rows / population")
        return cls(
            with_features(payments, vocabulary).withColumn("pair_share", share),
            vocabulary,
        )

    def grow(
        self,
        params: ForestParams,
        seeds: Sequence[int] = (),
        pair_feature: str = "pair_code",
    ) -> DataFrame:
        """Train one forest per seed and return the nodes, with the seed as ``forest_id``."""
        seeded = self.features.withColumn(
            "seed", explode(lit(list(seeds or [params.seed])))
        )
        with_forest_id = seeded.withColumn("forest_id", col("seed"))
        return grow_forests(with_forest_id, params, pair_feature).drop("population")

    def score(self, params: ForestParams, pair_feature: str = "pair_code") -> Column:
        """Train one forest and return its anomaly score as a column over ``features``."""
        nodes = self.grow(params, pair_feature=pair_feature)
        return score_column(collect_leaves(nodes), pair_feature)

    def thresholds(
        self, scores: Sequence[Column], params: ForestParams
    ) -> list[float | None]:
        """Compute each score column's anomaly threshold as an exact percentile, in one pass."""
        scored = self.features.select(
            posexplode(array(*scores)).alias("forest", "score")
        )
        score_counts = count_values(scored, "score", ["forest"])
        threshold_by_forest = dict(
            percentiles(
                score_counts, "score", {"at": params.quantile}, ["forest"]
            ).collect()
        )
        return [threshold_by_forest.get(forest) for forest in range(len(scores))]


@dataclass(frozen=True)
class Detector:
    """A trained forest with the vocabulary and threshold needed to classify any payment."""

    params: ForestParams
    vocabulary: Snapshot
    nodes: DataFrame
    leaves: Leaves | None
    threshold: float | None

    @classmethod
    def train(
        cls, payments: DataFrame, params: ForestParams = ForestParams()
    ) -> "Detector":
        """Train on all payments. They are scanned three times and never shuffled."""
        training_set = TrainingSet.of(payments)
        nodes = checkpoint(training_set.grow(params).drop("forest_id"))
        leaves = collect_leaves(nodes)
        (threshold,) = training_set.thresholds([score_column(leaves)], params)
        return cls(params, training_set.vocabulary, nodes, leaves, threshold)

    def judge(self, payments: DataFrame) -> DataFrame:
        """Add the feature columns, ``score``, ``threshold`` and ``prediction_ml``."""
        threshold = lit(self.threshold).cast("double")
        return (
            with_features(payments, self.vocabulary)
            .select(*payments.columns, "amount_filled", "pair_code")
            .withColumns({"score": score_column(self.leaves), "threshold": threshold})
            .withColumn("prediction_ml", predict_anomaly())
        )


def judge_table(
    payments: DataFrame, params: ForestParams = ForestParams()
) -> DataFrame:
    """Train on the whole table and return a prediction for every payment."""
    return Detector.train(payments, params).judge(payments)


def predict_batch(
    batch: DataFrame,
    batch_rows: int,
    history: DataFrame,
    params: ForestParams = ForestParams(),
    context_rows: int = CONTEXT_ROWS,
) -> DataFrame:
    """Score one batch of ``batch_rows`` payments, padding its context from earlier ``history``."""
    lookback = latest_arrivals(history, max(context_rows - batch_rows, 0))
    current_batch = batch.withColumn("context_id", col("batch_id"))
    context = current_batch.unionByName(lookback, allowMissingColumns=True)
    if max(batch_rows, context_rows) <= TASK_GROUP_ROWS:
        segment = context.withColumn("stretch", lit(0))
        scored = score_small_contexts(segment, ["stretch"], params, context_rows)
    else:
        training_set = TrainingSet.of(context)
        members = checkpoint(
            training_set.features.withColumn("score", training_set.score(params))
        )
        (threshold,) = replace(training_set, features=members).thresholds(
            [col("score")], params
        )
        context_stats = context.agg(*context_summary()).first().asDict() | {
            "threshold": threshold
        }
        scored = members.filter(is_current_batch_row())
        scored = scored.withColumns(
            {name: lit(value) for name, value in context_stats.items()}
        )
    return _select_predictions(scored, batch.columns)


def judge_batches(
    payments: DataFrame,
    params: ForestParams = ForestParams(),
    context_rows: int = CONTEXT_ROWS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Score all recorded batches in parallel, each against its own context."""
    (predictions,) = predict_recorded_batches(
        RecordedBatches(payments, history), params, [context_rows]
    )
    return predictions


def predict_selected_batches(
    payments: DataFrame,
    batch_ids: DataFrame,
    params: ForestParams = ForestParams(),
    context_rows: int = CONTEXT_ROWS,
) -> DataFrame:
    """Return the ``judge_batches`` predictions only for each ``batch_id`` in ``batch_ids``.

    Other batches are shuffled only if they supply lookback rows to one of these contexts.
    """
    selected_ids = snapshot(
        batch_ids.select("batch_id", lit(True).alias("_chosen")).distinct()
    )
    joined = lookup(payments, selected_ids, ["batch_id"])
    selected = joined.filter("_chosen").drop("_chosen")
    history = joined.filter("_chosen IS NULL").select(HISTORY_COLUMNS)
    lookback_ids = (
        RecordedBatches(selected, history)
        .loans(max(context_rows, 1))
        .select("batch_id")
    )
    return judge_batches(
        selected, params, context_rows, filter_by_keys(history, lookback_ids)
    )


def predict_recorded_batches(
    batches: RecordedBatches, params: ForestParams, context_sizes: Sequence[int]
) -> list[DataFrame]:
    """Return predictions for all batches, as one DataFrame per context size."""
    columns = batches.own_rows.drop("context_id").columns

    @cache
    def predict_large_contexts(size: int) -> DataFrame | None:
        forest_ids = _assign_forest_ids(batches.context_sizes(size))
        if forest_ids.count == 0:
            return None
        members = lookup(batches.contexts(size), forest_ids, ["context_id"])
        return _select_predictions(
            _score_large_groups(members, params).filter(is_current_batch_row()), columns
        )

    def predict(size: int) -> DataFrame:
        segments = batches.stretches(size, TASK_GROUP_ROWS)
        small = _select_predictions(
            score_small_contexts(segments, SEGMENT_KEYS, params, size), columns
        )
        # If the context size fits in one task, any oversized context contains only its own batch.
        large = predict_large_contexts(size if size > TASK_GROUP_ROWS else 0)
        return small if large is None else small.union(large)

    return [predict(size) for size in context_sizes]


def predict_groups(
    payments: DataFrame,
    group_cols: Sequence[str],
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Score each payment with its whole group as the context, for any number or size of groups."""
    forest_ids = _assign_forest_ids(payments.groupBy(*group_cols).count())
    members = lookup(payments, forest_ids, group_cols)
    small_groups = members.filter("forest_id IS NULL").withColumn("context_id", lit(0))
    predictions = _select_predictions(
        score_small_contexts(small_groups, group_cols, params), payments.columns
    )
    if forest_ids.count == 0:
        return predictions
    return predictions.union(
        _select_predictions(_score_large_groups(members, params), payments.columns)
    )


def _select_predictions(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    return scored.select(
        *columns, predict_anomaly().alias("prediction_ml"), *SCORE_DETAILS_SCHEMA.names
    )


def _assign_forest_ids(sizes: DataFrame) -> Snapshot:
    """Assign a ``forest_id`` to each group whose ``count`` is too large for one task."""
    large_groups = sizes.filter(col("count") > TASK_GROUP_ROWS).drop("count")
    return snapshot(large_groups.withColumn("forest_id", monotonically_increasing_id()))


def _score_large_groups(members: DataFrame, params: ForestParams) -> DataFrame:
    """Add score details to the rows of each ``forest_id`` without moving them to one partition."""
    forest_keys = ["forest_id"]
    members = scratch_table(members.filter("forest_id IS NOT NULL"))
    features = with_features(
        members, pair_vocabulary(members, forest_keys), forest_keys
    )
    nodes = grow_forests(features.withColumn("seed", lit(params.seed)), params)
    scored = score_by_forest(features, nodes)
    score_counts = count_values(scored, "score", forest_keys)
    thresholds = percentiles(
        score_counts, "score", {"threshold": params.quantile}, forest_keys
    )
    summaries = members.groupBy(forest_keys).agg(*context_summary())
    return lookup(
        scored, snapshot(summaries.join(thresholds, forest_keys)), forest_keys
    )
