"""Tests for per-batch and per-group scoring and the experiments that use it."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from remitscope.operators.contexts import HISTORY_COLUMNS
from remitscope.operators.detector import judge_batches, judge_table
from remitscope.operators.forest import ForestParams
from remitscope.plans.rules import yardstick
from remitscope.plans.scoring import (
    archive,
    experiments,
    explanations,
    ranking,
    supervised,
)
from remitscope.sources import tables
from remitscope.sources.results import latest_result
from tests.support import brute_force
from tests.support.compare import assert_same_rows, records

CONFUSION_MATRIX_CELLS = {
    (-1, True): "tp",
    (-1, False): "fp",
    (1, False): "tn",
    (1, True): "fn",
}


@pytest.fixture(scope="module")
def payments(spark, awkward_dir):
    return records(tables.payments(spark, awkward_dir), "arrival_seq")


@pytest.fixture(scope="module")
def replayed(spark, awkward_dir):
    return records(
        archive.replay_micro_batch_scoring(spark, awkward_dir), "arrival_seq"
    )


@pytest.fixture(scope="module")
def whole(spark, awkward_dir):
    return records(archive.score_whole_table(spark, awkward_dir), "arrival_seq")


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def read_latest_result(spark, output_dir, name):
    return spark.read.parquet(latest_result(spark, str(output_dir), name))


def confusion(predictions: list[int], payments: list[dict]) -> dict[str, int]:
    counts = Counter(zip(predictions, column(payments, "is_synthetic_fraud")))
    return {name: counts[cell] for cell, name in CONFUSION_MATRIX_CELLS.items()}


def assert_group_predictions(
    train_rows: list[dict], scored: list[dict], size_column: str
) -> None:
    """Check one model's predictions. ``scored`` must correspond to the tail of ``train_rows``."""
    features = brute_force.features(train_rows)
    tail = features[-len(scored) :]
    scores = np.array(column(scored, "score"))
    (threshold,) = set(column(scored, "threshold"))
    assert set(column(scored, size_column)) == {len(train_rows)}
    if "pair_code" in scored[0]:
        assert column(scored, "pair_code") == tail[:, 1].tolist()
    assert (
        column(scored, "prediction_ml") == np.where(scores > threshold, -1, 1).tolist()
    )
    assert len({(*point, score) for point, score in zip(tail, scores)}) == len(
        {*map(tuple, tail)}
    )
    expected = brute_force.forest_scores(features, features)
    assert np.abs(scores - expected[-len(scored) :]).mean() < (
        0.02 if len(scored) > 30 else 0.05
    )
    if len(scored) == len(train_rows):
        assert threshold == pytest.approx(np.percentile(scores, 95))
    else:
        assert threshold == pytest.approx(np.percentile(expected, 95), abs=0.05)


def assert_context_predictions(
    payments: list[dict], scored: list[dict], context_size: int
) -> None:
    assert column(scored, "arrival_seq") == column(payments, "arrival_seq")
    for batch_id, train_rows in brute_force.contexts(payments, context_size).items():
        batch = [
            row
            for row, payment in zip(scored, payments)
            if payment["batch_id"] == batch_id
        ]
        assert_group_predictions(train_rows, batch, "context_rows")


def test_each_batch_is_scored_against_its_own_context(payments, replayed):
    assert_context_predictions(payments, replayed, 1000)


def test_single_row_and_identical_rows_are_not_flagged(replayed):
    initial_rows = [row for row in replayed if row["context_rows"] <= 4]
    assert [row["score"] for row in initial_rows if row["context_rows"] == 1] == [0.5]
    assert column(initial_rows, "prediction_ml") == [1] * 4


def test_later_batches_do_not_affect_earlier_predictions(spark, awkward_dir, replayed):
    early_batches_df = (
        tables.payments(spark, awkward_dir).filter("batch_id < 12").repartition(3)
    )
    scored = records(
        judge_batches(early_batches_df).select(*replayed[0]), "arrival_seq"
    )
    assert scored == [row for row in replayed if row["batch_id"] < 12]


def test_backfill_is_idempotent(spark, awkward_dir, replayed, tmp_path):
    for _ in range(2):
        stored_df = archive.replay_micro_batch_scoring(
            spark, awkward_dir, str(tmp_path)
        )
    assert records(stored_df, "arrival_seq") == replayed


def test_each_category_is_scored_independently(spark, awkward_dir, payments):
    scored = records(archive.score_per_category(spark, awkward_dir), "arrival_seq")
    assert column(scored, "merchant_category") == column(payments, "merchant_category")
    for category in set(column(payments, "merchant_category")):
        train_rows, predictions = (
            [row for row in rows if row["merchant_category"] == category]
            for rows in (payments, scored)
        )
        assert_group_predictions(train_rows, predictions, "group_rows")


@pytest.mark.parametrize(
    "job",
    [
        archive.replay_micro_batch_scoring,
        archive.score_per_category,
        archive.score_whole_table,
    ],
)
def test_oversized_groups_match_single_task_predictions(
    spark, awkward_dir, shrink_limits, job
):
    expected = job(spark, awkward_dir).toArrow()
    shrink_limits()
    assert_same_rows(job(spark, awkward_dir), expected, exact=True)


def test_oversized_contexts_match_single_task_predictions(
    spark, awkward_dir, shrink_limits
):
    payments_df = tables.payments(spark, awkward_dir).select(HISTORY_COLUMNS)
    expected = judge_batches(payments_df, context_rows=1200).drop("amount").toArrow()
    shrink_limits()
    assert_same_rows(
        judge_batches(payments_df, context_rows=1200).drop("amount"), expected
    )


def test_context_sizes(spark, awkward_dir, payments, replayed, tmp_path):
    result_df = experiments.context_size_backtest(spark, awkward_dir, str(tmp_path))
    matrices = records(
        read_latest_result(spark, tmp_path, "confusion_by_context_size"), "context_size"
    )
    scores = {}
    for size, matrix in zip((0, 1000, 5000), matrices, strict=True):
        scored = records(result_df.filter(f"context_size = {size}"), "arrival_seq")
        assert_context_predictions(payments, scored, size)
        cell_counts = confusion(column(scored, "prediction_ml"), payments)
        assert matrix == {"context_size": size, **cell_counts}
        for row in scored:
            key = (row["arrival_seq"], row["context_rows"])
            assert scores.setdefault(key, row["score"]) == row["score"]
    assert all(
        scores[row["arrival_seq"], row["context_rows"]] == row["score"]
        for row in replayed
    )


def test_contamination_sweep(spark, awkward_dir, payments, whole):
    sweep = records(
        experiments.contamination_sweep(spark, awkward_dir), "contamination_pct"
    )
    scores = np.array(column(whole, "score"))
    labels = column(payments, "is_synthetic_fraud")
    for contamination_pct, row in zip((1, 2, 5, 10, 20), sweep, strict=True):
        flagged = scores > row["threshold"]
        assert row == {
            "contamination_pct": contamination_pct,
            "total_rows": len(payments),
            "fraud_rows": labels.count(True),
            "normal_rows": labels.count(False),
            "threshold": pytest.approx(np.percentile(scores, 100 - contamination_pct)),
            "flagged_rows": flagged.sum(),
            **confusion(np.where(flagged, -1, 1).tolist(), payments),
        }


def test_ranking_quality(spark, awkward_dir, payments, whole):
    result = records(ranking.score_ranking_quality(spark, awkward_dir))
    scored = [row | prediction for row, prediction in zip(payments, whole)]
    labelled = [row for row in scored if row["is_synthetic_fraud"] is not None]
    assert len(result) == len({*column(labelled, "currency_pair"), None})
    for metrics in result:
        rows = [
            row
            for row in labelled
            if metrics["currency_pair"] in (None, row["currency_pair"])
        ]
        scores = np.array(column(rows, "score"))
        is_fraud = np.array(column(rows, "is_synthetic_fraud"))
        fraud_scores, normal_scores = scores[is_fraud], scores[~is_fraud]
        concordance = (1 + np.sign(fraud_scores[:, None] - normal_scores)) / 2
        precisions = [is_fraud[scores >= score].mean() for score in fraud_scores]
        assert metrics == {
            "all_pairs": metrics["currency_pair"] is None,
            "currency_pair": metrics["currency_pair"],
            "fraud_rows": len(fraud_scores),
            "normal_rows": len(normal_scores),
            "roc_auc": pytest.approx(concordance.mean()) if concordance.size else None,
            "average_precision": (
                pytest.approx(np.mean(precisions)) if precisions else None
            ),
        }


def test_pair_encodings(spark, awkward_dir, payments, whole, tmp_path):
    result_df = experiments.pair_encoding_comparison(spark, awkward_dir, str(tmp_path))
    scored = records(result_df, "arrival_seq")
    assert column(scored, "code_score") == column(whole, "score")
    assert column(scored, "code_prediction") == column(whole, "prediction_ml")

    pair_counts = Counter(column(payments, "currency_pair"))
    features = brute_force.features(payments)
    features[:, 1] = [
        pair_counts[row["currency_pair"]] / len(payments) for row in payments
    ]
    scores = np.array(column(scored, "share_score"))
    predictions = np.where(scores > np.percentile(scores, 95), -1, 1).tolist()
    assert column(scored, "pair_share") == features[:, 1].tolist()
    assert np.abs(scores - brute_force.forest_scores(features, features)).mean() < 0.02
    assert column(scored, "share_prediction") == predictions

    matrices_df = read_latest_result(spark, tmp_path, "confusion_by_encoding")
    stored = records(matrices_df.filter("encoding = 'share'"))
    assert Counter(column(stored, "currency_pair")) == Counter(pair_counts.keys())
    cell_counts = {
        cell: sum(column(stored, cell)) for cell in CONFUSION_MATRIX_CELLS.values()
    }
    assert cell_counts == confusion(predictions, payments)


def test_stability_aggregates_predictions_across_five_seeds(spark, awkward_dir):
    payments_df = tables.payments(spark, awkward_dir)
    runs = [
        records(judge_table(payments_df, ForestParams(seed=seed)), "arrival_seq")
        for seed in range(42, 47)
    ]
    result = records(experiments.verdict_stability(spark, awkward_dir), "arrival_seq")
    for row, per_seed in zip(result, zip(*runs), strict=True):
        scores = column(per_seed, "score")
        votes = column(per_seed, "prediction_ml").count(-1)
        assert (row["votes"], row["stable"]) == (votes, votes in (0, 5))
        assert row["min_score"] == min(scores) < max(scores) == row["max_score"]
        assert row["mean_score"] == pytest.approx(np.mean(scores))


def test_rescoring_keeps_old_and_new_predictions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    deduplicated = {}
    audit_df = tables.audit(spark, awkward_dir).fillna({"prediction_ml": 9})
    for row in records(audit_df, "prediction_ml"):
        deduplicated.setdefault(row["arrival_seq"], row)
    messages = [deduplicated[offset] for offset in sorted(deduplicated)]
    first, second = (
        records(
            archive.rescore_audit_history(spark, awkward_dir, str(tmp_path)),
            "arrival_seq",
        )
        for _ in range(2)
    )
    assert first == second
    assert column(first, "arrival_seq") == sorted(deduplicated)
    assert column(first, "old_prediction") == [
        None if old == 9 else old for old in column(messages, "prediction_ml")
    ]
    assert all(
        row["changed"] == (row["old_prediction"] != row["new_prediction"])
        for row in first
    )
    scored = [
        row | {"prediction_ml": row["new_prediction"], "rows": len(first)}
        for row in first
    ]
    assert_group_predictions(messages, scored, "rows")


def test_detects_injected_massive_amounts(spark, sample_dir):
    recall_df = experiments.planted_anomaly_recall(spark, sample_dir)
    by_kind = {row.planted_kind: row for row in recall_df.collect()}
    injected_df = yardstick.inject_anomalies(spark, sample_dir)
    counts = dict(injected_df.groupBy("planted_kind").count().collect())
    assert {kind: row.total_rows for kind, row in by_kind.items()} == counts
    assert sum(row.flagged_rows for row in by_kind.values()) <= math.ceil(
        sum(counts.values()) / 20
    )
    assert by_kind["massive"].flagged_pct >= 80 and by_kind["none"].flagged_pct < 5


def test_anomaly_recall_matches_predictions_on_injected_table(spark, awkward_dir):
    scored = records(judge_table(yardstick.inject_anomalies(spark, awkward_dir)))
    recall = experiments.planted_anomaly_recall(spark, awkward_dir).collect()
    assert [row.planted_kind for row in recall] == ["massive", "exotic", "none"]
    for kind, total, flagged, flagged_pct in recall:
        predictions = [
            row["prediction_ml"] for row in scored if row["planted_kind"] == kind
        ]
        assert (total, flagged) == (len(predictions), predictions.count(-1))
        assert flagged_pct == pytest.approx(100 * flagged / total)


def test_classifier_is_accurate_on_held_out_payments(spark, sample_dir, tmp_path):
    rows = records(
        supervised.supervised_fraud_baseline(spark, sample_dir, str(tmp_path))
    )
    fraud_probs, normal_probs = (
        np.array(
            [
                row["fraud_probability"]
                for row in rows
                if row["is_synthetic_fraud"] is label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (1 + np.sign(fraud_probs[:, None] - normal_probs).mean()) / 2
    assert len(rows) == tables.payments(spark, sample_dir).count()
    assert roc_auc >= 0.9
    assert np.mean(np.append(1 - fraud_probs, normal_probs) ** 2) <= 0.02
    stored = records(read_latest_result(spark, tmp_path, "supervised_confusion"))
    assert stored == [confusion(column(rows, "prediction_ml"), rows)]


def test_classifier_handles_edge_case_input(spark, awkward_dir, payments):
    rows = records(
        supervised.supervised_fraud_baseline(spark, awkward_dir), "arrival_seq"
    )
    probability_by_features = {}
    for row, point in zip(rows, brute_force.features(payments), strict=True):
        probability = row["fraud_probability"]
        assert (
            0
            <= probability_by_features.setdefault(tuple(point), probability)
            == probability
            <= 1
        )
        assert row["prediction_ml"] == (-1 if probability > 0.5 else 1)


@pytest.mark.parametrize(("label", "probability"), [(True, 1), (False, 0), (None, 0)])
def test_single_class_training_data_predicts_that_class(
    spark, awkward_dir, label, probability
):
    payments_df = tables.payments(spark, awkward_dir)
    train_df = payments_df.withColumn("is_synthetic_fraud", lit(label).cast("boolean"))
    predictions = records(supervised.predict_fraud(train_df, payments_df))
    assert set(column(predictions, "fraud_probability")) == {probability}


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (archive.replay_micro_batch_scoring, 0),
        (archive.fit_forest_model, 0),
        (archive.score_whole_table, 0),
        (archive.score_per_category, 0),
        (archive.rescore_audit_history, 0),
        (experiments.contamination_sweep, 5),
        (experiments.context_size_backtest, 0),
        (experiments.pair_encoding_comparison, 0),
        (experiments.verdict_stability, 0),
        (experiments.planted_anomaly_recall, 3),
        (explanations.explain_alerts, 0),
        (ranking.score_ranking_quality, 0),
        (supervised.supervised_fraud_baseline, 0),
    ],
)
def test_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows
