"""Tests for enriching alerts with sender history. All payments are synthetic."""

import math

import pytest

from remitscope.plans.investigation.companies import attach_sender_history
from tests.support.work import counted_work

AUDIT_DDL = "arrival_seq bigint, sender_id string, receiver_id string, amount double, prediction_ml int"


def test_shuffles_once_by_sender_and_once_by_sender_receiver_pair(spark, capsys):
    rows = [
        (seq, f"S{seq % 7}", f"R{seq}", 1.0, 1 if seq % 20 else -1)
        for seq in range(200)
    ]
    with counted_work(spark) as metrics:
        history_df = attach_sender_history(spark.createDataFrame(rows, AUDIT_DDL))
        alerts = history_df.collect()
    assert len(alerts) == 10
    assert len(rows) <= metrics.rows_shuffled <= 2 * (len(rows) + len(alerts))
    history_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("large", [False, True])
def test_history_handles_replays_conflicting_duplicates_and_nulls(
    spark, shrink_limits, large
):
    if large:
        shrink_limits()
    rows = [
        (None, "A", "D", 4.0, -1),
        (-1, "A", "B", 10.0, 1),
        *[(0, "A", "C", 20.0, -1)] * 20,
        *[(0, "A", "C", 20.0, None)] * 10,
        (1, "A", None, 900.0, -1),
        (1, "A", "B", 5.0, -1),
        (1, "A", "B", 7.0, -1),
        (1, "A", "B", math.nan, -1),
        (1, "A", "E", 74.0, 1),
        (2, "A", None, math.inf, -1),
        (3, "A", "D", 1.0, -1),
        (3, "", "D", 2.0, -1),
        (4, None, "B", 1.0, 1),
        (5, None, "B", 2.0, -1),
        *[(6, None, "B", 3.0, -1)] * 2,
    ]
    audit_df = spark.createDataFrame(rows, AUDIT_DDL)
    assert attach_sender_history(audit_df).orderBy(
        "arrival_seq", "sender_id"
    ).collect() == [
        (None, "A", 4, 0, 0, None, None, False),
        (0, "A", 20, 2, 1, 7, 10, True),
        (1, "A", 7, 32, 21, 614 / 32, 20, False),
        (2, "A", None, 37, 25, 1600 / 36, 900, None),
        (3, "", 2, 0, 0, None, None, True),
        (3, "A", 1, 38, 26, 1600 / 36, 900, True),
        (5, None, 2, 0, 0, None, None, None),
        (6, None, 3, 0, 0, None, None, None),
    ]
    assert attach_sender_history(spark.createDataFrame([], AUDIT_DDL)).collect() == []
