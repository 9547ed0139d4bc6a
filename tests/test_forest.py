"""Test the stored isolation forest against the published algorithm, and its scores against its nodes."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from remitscope.operators import isolation_trees
from remitscope.operators.detector import Detector, judge_table
from remitscope.operators.forest import ForestParams
from remitscope.operators.isolation_trees import Trees, draw_samples, expected_depth
from remitscope.plans.scoring import archive, explanations
from remitscope.sources import tables
from tests.support import brute_force
from tests.support.compare import assert_same_rows, records


@pytest.fixture(scope="module")
def payments(spark, awkward_dir):
    return records(tables.payments(spark, awkward_dir), "arrival_seq")


@pytest.fixture(scope="module")
def nodes(spark, awkward_dir):
    return records(archive.fit_forest_model(spark, awkward_dir), "tree_no", "node_no")


@pytest.fixture(scope="module")
def verdicts(spark, awkward_dir):
    return records(archive.score_whole_table(spark, awkward_dir), "arrival_seq")


def test_all_nodes_satisfy_isolation_tree_invariants(payments, nodes):
    points_by_seq = dict(
        zip((row["arrival_seq"] for row in payments), brute_force.features(payments))
    )
    unvisited = {(node["tree_no"], node["node_no"]): node for node in nodes}
    split_fractions, unconstrained_axes = [], []

    def check_subtree(tree_no: int, node_no: int) -> list[int]:
        node = unvisited.pop((tree_no, node_no))
        assert node["depth"] == node_no.bit_length() - 1 <= 8
        if node["feature"] is None:
            members = node["members"]
            assert members == sorted(members) and node["split_value"] is None
            assert (
                node["depth"] == 8
                or len({tuple(points_by_seq[seq]) for seq in members}) == 1
            )
            expected = node["depth"] + brute_force.average_path_length(len(members))
            assert node["path_length"] == pytest.approx(expected)
        else:
            assert node["members"] is None and node["path_length"] is None
            axis = ["amount", "pair_code"].index(node["feature"])
            left = check_subtree(tree_no, 2 * node_no)
            right = check_subtree(tree_no, 2 * node_no + 1)
            assert all(points_by_seq[seq][axis] <= node["split_value"] for seq in left)
            assert all(points_by_seq[seq][axis] > node["split_value"] for seq in right)
            members = left + right
            points = np.array([points_by_seq[seq] for seq in members])
            mins = points.min(axis=0)
            ranges = np.ptp(points, axis=0)
            split_fractions.append((node["split_value"] - mins[axis]) / ranges[axis])
            unconstrained_axes.extend([axis] if ranges.all() else [])
        assert node["node_rows"] == len(members) > 0
        return members

    assert all(len(set(check_subtree(tree_no, 1))) == 256 for tree_no in range(100))
    assert not unvisited
    assert np.quantile(split_fractions, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.04
    )
    assert np.mean(unconstrained_axes) == pytest.approx(
        0.5, abs=2.5 / math.sqrt(len(unconstrained_axes))
    )


def test_scores_match_stored_nodes(nodes, verdicts):
    for row in verdicts[::40]:
        features = {"amount": row["amount_filled"], "pair_code": row["pair_code"]}
        assert row["score"] == pytest.approx(
            brute_force.score_from_nodes(nodes, features), abs=1e-12
        )


def test_scores_match_reference_implementation(payments, verdicts):
    points = brute_force.features(payments)
    scores = np.array([row["score"] for row in verdicts])
    assert [
        [row["amount_filled"], row["pair_code"]] for row in verdicts
    ] == points.tolist()
    assert np.abs(scores - brute_force.forest_scores(points, points)).mean() < 0.02
    scored_points = {(*point, score) for point, score in zip(points, scores)}
    assert len(scored_points) == len({*map(tuple, points)})


def test_top_five_percent_are_flagged(verdicts):
    (threshold,) = {row["threshold"] for row in verdicts}
    assert threshold == pytest.approx(
        np.percentile([row["score"] for row in verdicts], 95)
    )
    assert all(
        row["prediction_ml"] == (-1 if row["score"] > threshold else 1)
        for row in verdicts
    )


def test_predictions_are_independent_of_row_order_and_labels(
    spark, awkward_dir, verdicts
):
    shuffled_df = tables.payments(spark, awkward_dir).repartition(5, "sender_id")
    relabelled_df = shuffled_df.withColumn("is_synthetic_fraud", lit(True))
    assert (
        records(judge_table(relabelled_df).select(*verdicts[0]), "arrival_seq")
        == verdicts
    )


def test_loaded_model_matches_trained_model_predictions(spark, awkward_dir, tmp_path):
    payments_df = tables.payments(spark, awkward_dir).select(
        "arrival_seq", "amount", "currency_pair"
    )
    params = ForestParams(trees=7, sample_rows=50, contamination=0.1, seed=3)
    loaded_model = archive.train_and_save(
        payments_df, str(tmp_path), params
    ).load_detector()
    assert loaded_model.params == params
    assert_same_rows(
        loaded_model.judge(payments_df).drop("amount"),
        judge_table(payments_df, params).drop("amount"),
        True,
    )


def test_sampling_is_uniform_and_independent_when_table_exceeds_pool(spark):
    num_rows = 60_000
    columns = ["id AS arrival_seq", "double(id) AS amount", "'' AS currency_pair"]
    payments_df = spark.range(num_rows).selectExpr(*columns)
    sampled_seqs = (
        Detector.train(payments_df)
        .nodes.select(explode("members"))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.bincount(sampled_seqs * 10 // num_rows) == pytest.approx(
        [2560] * 10, abs=250
    )
    frequency_counts = Counter(Counter(sampled_seqs).values())
    for k in (1, 2, 3):
        prob = (
            math.comb(100, k)
            * (256 / num_rows) ** k
            * (1 - 256 / num_rows) ** (100 - k)
        )
        assert frequency_counts[k] == pytest.approx(
            num_rows * prob, abs=5 * math.sqrt(num_rows * prob)
        )


def test_explanations_match_shapley_values_of_stored_nodes(
    spark, awkward_dir, nodes, verdicts
):
    explanation_rows = records(
        explanations.explain_alerts(spark, awkward_dir), "arrival_seq"
    )
    alerts = [row for row in verdicts if row["prediction_ml"] == -1]
    assert [row["arrival_seq"] for row in explanation_rows] == [
        row["arrival_seq"] for row in alerts
    ]
    base_score = brute_force.score_from_nodes(nodes, {})
    for row, alert in list(zip(explanation_rows, alerts))[::10]:
        amount_only_score = brute_force.score_from_nodes(
            nodes, {"amount": alert["amount_filled"]}
        )
        pair_only_score = brute_force.score_from_nodes(
            nodes, {"pair_code": alert["pair_code"]}
        )
        amount_contribution = (
            (amount_only_score - base_score) + (alert["score"] - pair_only_score)
        ) / 2
        assert row["base_score"] == pytest.approx(base_score)
        assert row["amount_contribution"] == pytest.approx(amount_contribution)
        assert row["pair_contribution"] == pytest.approx(
            alert["score"] - base_score - amount_contribution
        )


def test_explanations_identify_anomalous_feature(spark, sample_dir):
    explanations_df = explanations.explain_alerts(spark, sample_dir)

    def get_main_reasons(condition: str) -> set[str]:
        return {row.main_reason for row in explanations_df.filter(condition).collect()}

    assert get_main_reasons("amount > 500000 AND currency_pair = 'EUR/USD'") == {
        "amount"
    }
    assert get_main_reasons("amount BETWEEN 5000 AND 30000") == {"currency_pair"}


_AMOUNTS = st.one_of(
    st.sampled_from([0.0, 5.0]), st.floats(allow_nan=False, allow_infinity=False)
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_AMOUNTS, st.integers(-1, 3)), min_size=2, max_size=40))
def test_step_function_scores_match_tree_traversal(rows):
    points = np.array(rows, dtype=float).T
    rng = np.random.default_rng(0)
    trees = Trees.grow(points, draw_samples(len(rows), 5, 16, seed=0), rng)
    leaves = trees.leaf_of(np.repeat(points[:, None], 5, axis=1))
    leaf_sizes = trees.rows[leaves]
    path_lengths = trees.depth[leaves] + expected_depth(leaf_sizes)
    expected = 2 ** (
        -path_lengths.mean(axis=0) / brute_force.average_path_length(min(16, len(rows)))
    )
    assert leaf_sizes.all()
    assert trees.leaves().scores(points) == pytest.approx(expected)


@pytest.mark.parametrize(("rows", "pairs"), [(1, 1), (2, 1), (1000, 12), (1000, 400)])
def test_all_scoring_strategies_return_identical_scores(monkeypatch, rows, pairs):
    rng = np.random.default_rng(0)
    points = np.array(
        [rng.lognormal(5, 2, rows).round(), rng.integers(-1, pairs, rows)]
    )
    trees = Trees.grow(points, draw_samples(rows, 100, 256, seed=0), rng)
    points_with_unseen = np.hstack([points, points * 1.5 - 2])
    distinct_results = set()
    for grid_cells in (0, math.inf):
        monkeypatch.setattr(isolation_trees, "_GRID_CELLS", grid_cells)
        distinct_results |= {
            tuple(forest.scores(points_with_unseen))
            for forest in (trees, trees.leaves())
        }
    assert len(distinct_results) == 1


@pytest.mark.parametrize("rows", [1, 2, 300])
def test_identical_rows_are_inliers(spark, rows):
    payments_df = spark.range(rows).selectExpr(
        "id arrival_seq", "0.1D amount", "'A/B' currency_pair"
    )
    for row in judge_table(payments_df).collect():
        assert (row.score, row.prediction_ml) == (pytest.approx(0.5), 1)


@pytest.mark.parametrize("wrong", [{"trees": 0}, {"contamination": 1.5}, {"seed": -1}])
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        ForestParams(**wrong)
