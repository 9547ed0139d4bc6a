"""Brute-force reference implementations of the model, written directly from the definitions."""

import math
import random

import numpy as np


def impute_amount(amount: float | None) -> float:
    return amount if amount is not None and math.isfinite(amount) else 0.0


def features(rows: list[dict], training_rows: list[dict] | None = None) -> np.ndarray:
    """Return the (amount, currency pair code) feature vector for each row."""
    pairs = sorted({row["currency_pair"] for row in training_rows or rows} - {None})
    codes = {pair: code for code, pair in enumerate(pairs)}
    return np.array(
        [
            (impute_amount(row["amount"]), codes.get(row["currency_pair"], -1))
            for row in rows
        ]
    )


def contexts(rows: list[dict], context_size: int) -> dict[int, list[dict]]:
    """Return each batch's context window by simulating a scorer's rolling buffer."""
    history, context_by_batch = [], {}
    for batch_id in sorted({row["batch_id"] for row in rows}):
        batch = [row for row in rows if row["batch_id"] == batch_id]
        history += sorted(batch, key=lambda row: row["arrival_seq"])
        context_by_batch[batch_id] = history[-max(context_size, len(batch)) :]
    return context_by_batch


def average_path_length(n_rows: int) -> float:
    if n_rows <= 2:
        return n_rows - 1.0
    return 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows


def forest_scores(
    training: np.ndarray, points: np.ndarray, n_trees: int = 300
) -> np.ndarray:
    """Score ``points`` with an isolation forest built recursively, one tree at a time."""
    sample_size = min(256, len(training))
    if sample_size == 1:
        return np.full(len(points), 0.5)
    rng = random.Random(1)
    path_lengths = np.zeros(len(points))

    def isolate(sample: np.ndarray, point_indices: np.ndarray, depth: int) -> None:
        low, high = sample.min(axis=0), sample.max(axis=0)
        splittable_features = [
            feature for feature in (0, 1) if low[feature] < high[feature]
        ]
        if depth == math.ceil(math.log2(sample_size)) or not splittable_features:
            path_lengths[point_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(low[feature], math.nextafter(high[feature], -math.inf))
        sample_left = sample[:, feature] <= split
        points_left = points[point_indices, feature] <= split
        isolate(sample[sample_left], point_indices[points_left], depth + 1)
        isolate(sample[~sample_left], point_indices[~points_left], depth + 1)

    for _ in range(n_trees):
        isolate(
            training[rng.sample(range(len(training)), sample_size)],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def score_from_nodes(nodes: list[dict], point: dict[str, float]) -> float:
    """Score ``point`` with a stored forest.

    At a split on a feature missing from ``point``, average both branches weighted by row count.
    """
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def path_length(tree_no: int, node_no: int) -> float:
        node = nodes_by_id[tree_no, node_no]
        if node["feature"] is None:
            return node["path_length"]
        if node["feature"] in point:
            return path_length(
                tree_no, 2 * node_no + int(point[node["feature"]] > node["split_value"])
            )
        children = (2 * node_no, 2 * node_no + 1)
        weighted_sum = sum(
            nodes_by_id[tree_no, child]["node_rows"] * path_length(tree_no, child)
            for child in children
        )
        return weighted_sum / node["node_rows"]

    mean_length = np.mean(
        [path_length(tree_no, 1) for tree_no, node_no in nodes_by_id if node_no == 1]
    )
    return 2 ** (-mean_length / average_path_length(nodes_by_id[0, 1]["node_rows"]))
