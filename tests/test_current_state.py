"""Tests for merging messages into the transaction state table. All payments are synthetic."""

import pytest

from remitscope.plans.audit import current_state
from remitscope.sources import tables, versioned
from tests.support import awkward
from tests.support.handmade import fill_defaults, make_messages_df
from tests.support.work import counted_work


def test_large_merge_scans_state_once_and_reads_changes_without_shuffle(
    spark, tmp_path, shrink_limits
):
    shrink_limits()
    num_stored, num_sent, num_resent = 100, 30, 10
    new_rows = [{"transaction_id": f"new{i}"} for i in range(num_sent - num_resent)]
    rows_by_table = {
        "audited_payments": fill_defaults([{}] * num_stored),
        "payment_messages": fill_defaults([{"amount": 1.0}] * num_resent + new_rows),
    }
    data_dir = awkward.write_tables(tmp_path, rows_by_table)
    table = current_state.state_table(spark, str(tmp_path))
    table.replace(current_state.initial_state(tables.audit(spark, data_dir)), version=0)

    with counted_work(spark) as merge_metrics:
        current_state.merge_into(table, tables.messages(spark, data_dir))
    with counted_work(spark) as read_metrics:
        assert len(table.read().collect()) == num_stored + num_sent - num_resent
    assert num_stored < merge_metrics.rows_read <= num_stored + 3 * num_sent
    assert merge_metrics.rows_shuffled <= num_stored + 3 * num_sent + num_resent
    assert read_metrics.rows_shuffled <= num_stored + num_sent


@pytest.mark.parametrize("large", [False, True])
def test_merge_handles_duplicate_ids_nulls_and_empty_input(
    spark, tmp_path, monkeypatch, shrink_limits, large
):
    if large:
        shrink_limits()
    monkeypatch.setattr(versioned, "MERGED_FOLDERS", 4)
    table = current_state.state_table(spark, str(tmp_path))

    def merge(*messages: tuple) -> list:
        rows = [
            {"transaction_id": tx_id, "amount": amount} for tx_id, amount in messages
        ]
        current_state.merge_into(table, make_messages_df(spark, rows))
        return sorted(
            table.read().select("transaction_id", "amount", "last_action").collect()
        )

    first_state = [("", 3, "inserted"), ("a", 2, "inserted"), ("b", None, "inserted")]
    assert (
        merge(("a", 1.0), ("a", 2.0), ("b", None), ("", 3.0), (None, 4.0))
        == first_state
    )
    second_state = [first_state[0], ("a", None, "updated"), first_state[2]]
    assert merge(("a", None), ("a", None), ("b", None), (None, 5.0)) == second_state
    third_state = [first_state[0], ("a", 6, "updated"), first_state[2]]
    assert merge(("a", 6.0)) == merge() == third_state
