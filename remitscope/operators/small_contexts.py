"""Fit and apply one isolation forest per small context, within the task that holds its rows.

A forest is larger than a thousand-row context, so shuffling it would cost more than it saves.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from remitscope.functions.amounts import fill_missing_amount
from remitscope.operators.features import NO_PAIR_CODE
from remitscope.operators.forest import ForestParams, fit_trees, sample_draw
from remitscope.schema import ARRIVAL_ORDER, SCORE_DETAILS_SCHEMA

_EVIDENCE_DTYPE = np.dtype(
    [
        ("pair_code", np.int32),
        ("score", float),
        ("threshold", float),
        ("context_rows", np.int64),
        ("context_first_seq", np.int64),
        ("context_mean_amount", float),
    ]
)


def score_small_contexts(
    payments: DataFrame,
    group_cols: Sequence[str],
    params: ForestParams,
    context_rows: int = 0,
) -> DataFrame:
    """Add the ``SCORE_DETAILS_SCHEMA`` columns to payments. Each group must fit in a single task.

    Within a group, rows with the same ``context_id`` are scored together, padded to
    ``context_rows`` with the rows that arrived just before. Rows with a null ``context_id`` are
    used only as padding.
    """
    index_cache = {}

    def get_sample_indices(size: int) -> np.ndarray:
        # Most contexts are padded to the same size, so cache their sample indices per task.
        if size != context_rows:
            return params.sample_places(size)
        if size not in index_cache:
            index_cache[size] = params.sample_places(size)
        return index_cache[size]

    def score_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ARRIVAL_ORDER])
        has_context = table["context_id"].is_valid()
        context_ids = table["context_id"].drop_null().to_numpy()
        _, first_idx, counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        results = [np.empty(0, _EVIDENCE_DTYPE)]
        for start, count in zip(np.flatnonzero(has_context)[first_idx], counts):
            context = table[
                max(min(start, start + count - context_rows), 0) : start + count
            ]
            results.append(
                _score_context(context, get_sample_indices(len(context)), params)[
                    -count:
                ]
            )
        table = table.filter(has_context)
        details = np.concatenate(results)
        for name in _EVIDENCE_DTYPE.names:
            table = table.append_column(name, pa.array(details[name]))
        return table

    inputs = payments.withColumns(
        {"_amount": fill_missing_amount(), "_draw": sample_draw(params.seed)}
    )
    schema = StructType([*inputs.schema, *SCORE_DETAILS_SCHEMA])
    return (
        inputs.groupBy(*group_cols)
        .applyInArrow(score_group, schema)
        .drop("_amount", "_draw")
    )


def _score_context(
    context: pa.Table, sample_idx: np.ndarray, params: ForestParams
) -> np.ndarray:
    pairs = context["currency_pair"]
    amounts = context["_amount"].to_numpy()
    ranks = (
        pc.rank(pairs, null_placement="at_end", tiebreaker="dense")
        .to_numpy()
        .astype(int)
    )
    pair_codes = np.where(pairs.is_valid(), ranks - 1, NO_PAIR_CODE)
    points = np.array([amounts, pair_codes], dtype=float)
    trees, _ = fit_trees(points, context["_draw"].to_numpy(), sample_idx, params.seed)
    scores = trees.scores(points)
    rank = params.quantile * (len(context) - 1)
    lower, upper = np.sort(scores)[[math.floor(rank), math.ceil(rank)]]

    details = np.empty(len(context), _EVIDENCE_DTYPE)
    details["pair_code"] = pair_codes
    details["score"] = scores
    details["threshold"] = lower + (upper - lower) * float(rank % 1)
    details["context_rows"] = len(context)
    details["context_first_seq"] = context["arrival_seq"][0].as_py()
    details["context_mean_amount"] = amounts.mean()
    return details
