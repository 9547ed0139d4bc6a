"""Boundary tests that run jobs on small inputs and check hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from remitscope.catalog import discover_jobs
from tests.support import awkward
from tests.support.compare import records
from tests.support.handmade import at, fill_defaults, make_timestamp

ALERT = {"prediction_ml": -1}
FRAUD = {"is_synthetic_fraud": True}
RISKY = {"currency_pair": "USD/RUB"}


def make_payment(
    parties: str = "AB", amount: float | None = 100.0, **time_offset: float
) -> dict:
    sender, receiver = parties
    timestamp = at(**time_offset)
    return {
        "sender_id": sender,
        "receiver_id": receiver,
        "amount": amount,
        "tx_timestamp": timestamp,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Run a job with ``rows`` in every payment table and return selected columns as sorted tuples."""

    def run_job(
        job: str, rows: list[dict], columns: str, **table_overrides: list[dict]
    ) -> list[tuple]:
        tables = dict.fromkeys(
            ["payments", "audited_payments", "payment_messages"], fill_defaults(rows)
        )
        tables["currency_pairs"] = [RISKY | {"is_high_risk": True}]
        result_df = discover_jobs()[job](
            spark, awkward.write_tables(tmp_path, tables | table_overrides)
        )
        return sorted(
            tuple(row.values()) for row in records(result_df.select(columns.split()))
        )

    return run_job


def test_split_payments_lists_all_parts_and_ignores_duplicates(run):
    three_parts = [make_payment("AB", 200_000, days=day) for day in (0, 3, 6)]
    duplicates = [make_payment("CD", 300_000) | {"transaction_id": "same"}] * 2
    week_apart = [make_payment("EF", 250_000), make_payment("EF", 250_000, days=7)]
    null_ids = [make_payment("GH", 250_000) | {"transaction_id": None}] * 2
    rows = [
        *three_parts,
        *duplicates,
        *week_apart,
        *null_ids,
        make_payment("AB", 1, days=8),
    ]
    assert run("split_payments", rows, "arrival_seq parts split_volume") == [
        *((seq, 3, 600_000) for seq in (0, 1, 2)),
        *((seq, 2, 500_000) for seq in (7, 8)),
    ]


def test_returned_payments_deduplicates_outbound_to_latest_delivery(run):
    outbound = [
        make_payment("AB", amount) | {"transaction_id": "same"} for amount in (10, 12)
    ]
    returns = [
        make_payment("BA"),
        make_payment("BA", days=1),
        make_payment("BA", days=1, microseconds=1),
    ]
    columns = "arrival_seq outbound_payments outbound_volume"
    assert run("returned_payments", outbound + returns, columns) == [(3, 1, 12)]


def test_topic_health_zero_fills_empty_hours(run):
    rows = [
        {"sent_at": make_timestamp(minutes=59)},
        {"sent_at": make_timestamp(hours=2), "payload": b"{"},
    ]
    columns = "hour_start messages malformed_messages max_delay_seconds"
    assert run("topic_health_by_hour", rows, columns) == [
        (make_timestamp(), 1, 0, 3540),
        (make_timestamp(hours=1), 0, 0, None),
        (make_timestamp(hours=2), 1, 1, None),
    ]


def test_tiles_sum_huge_amounts_with_cent_precision(run):
    rows = [
        make_payment(amount=amount)
        for amount in (2.0**130, 1e308, 0.125, -1e308, math.nan)
    ]
    assert run("pair_view_tiles", rows, "total_text volume_text") == [
        ("5", f"${2**130:,}.12")
    ]


def test_alarm_episodes_span_midnight_and_end_at_empty_or_ten_percent_hours(run):
    rows = [make_payment(hours=hour) | ALERT for hour in (23, 24, 26, 27)] + [
        make_payment(hours=27)
    ] * 9
    assert run("alarm_episodes", rows, "episode_start episode_end alarm_hours") == [
        (make_timestamp(hours=23), make_timestamp(hours=25), 2),
        (make_timestamp(hours=26), make_timestamp(hours=27), 1),
    ]


def test_only_alerts_link_companies_into_rings(run):
    rows = [
        make_payment("CB") | ALERT,
        make_payment("AB") | ALERT,
        make_payment("CD"),
        make_payment("DD") | ALERT,
    ]
    assert run(
        "alert_rings", rows, "company_id ring_id ring_companies ring_alerts"
    ) == [
        *((company, "A", 3, 2) for company in "ABC"),
        ("D", "D", 1, 1),
    ]


def test_sender_history_ends_before_alert_and_its_duplicates(run):
    alert = make_payment("AC", 900) | {"arrival_seq": 3}
    rows = [
        make_payment("AB", 10),
        make_payment("AB", None),
        make_payment("ZC"),
        alert | ALERT,
        alert,
        make_payment("AC", 5000),
    ]
    columns = "arrival_seq earlier_rows earlier_max_amount new_receiver"
    assert run("alert_sender_history", rows, columns) == [(3, 2, 10, True)]


def test_amount_limit_flags_amounts_equal_to_limit(run):
    null_amount = make_payment(amount=None)
    rows = [
        make_payment(amount=5),
        make_payment(amount=9) | FRAUD,
        null_amount | RISKY,
        null_amount | FRAUD,
    ]
    expected = [(5, 1, 2, 0, 1), (9, 1, 1, 1, 1)]
    assert run("amount_limit_curve", rows, "amount_limit tp fp tn fn") == expected


def test_thresholds_are_interpolated(run):
    rows = [make_payment(amount=amount) for amount in (0, 100, math.inf)]
    columns = "amount_rows median_amount threshold rows_above"
    assert run("amount_thresholds_by_pair", rows, columns) == [(2, 50, 95, 1)]


def test_saved_scaler_flags_unseen_pairs(run):
    messages = fill_defaults([make_payment(amount=7) | RISKY])
    rows = [make_payment(amount=1), make_payment(amount=3)]
    columns = "pair_code unseen_pair amount_z pair_z"
    assert run("apply_saved_scaler", rows, columns, payment_messages=messages) == [
        (-1, True, 5, -1)
    ]


def test_lost_ranges_handle_duplicates_and_power_of_two_boundaries(run):
    seq_batch_pairs = [(1023, 1), (1024, 1), (1024, 2), (1026, 3)]
    rows = [{"arrival_seq": seq, "batch_id": batch} for seq, batch in seq_batch_pairs]
    columns = "first_missing last_missing batch_before batch_after"
    assert run("audit_lost_ranges", rows, columns) == [(1025, 1025, 2, 3)]


def test_clipping_removes_outliers_iteratively(run):
    rows = [make_payment(amount=amount) for amount in [1] * 20 + [100, 1e6]]
    columns = "kept_rows rounds kept_mean kept_sd"
    assert run("clipped_amount_baselines", rows, columns) == [(20, 2, 1, 0)]


def test_companies_with_equal_alert_counts_share_rank(run):
    rows = [make_payment("AA") | ALERT, make_payment("BC") | ALERT, make_payment("AD")]
    assert run(
        "company_risk_ranking", rows, "company_id alerts alert_companies risk_rank"
    ) == [
        ("A", 1, 0, 1),
        ("B", 1, 1, 1),
        ("C", 1, 1, 1),
        ("D", 0, 0, 4),
    ]


def test_new_pair_shifts_subsequent_pair_codes(run):
    columns = "batch_id currency_pair pair_code previous_code"
    assert run("context_pair_codes", [RISKY, {"batch_id": 5}], columns) == [
        (0, "USD/RUB", 0, None),
        (5, "EUR/USD", 0, None),
        (5, "USD/RUB", 1, 0),
    ]


def test_feature_scaling_includes_context_rows_from_earlier_batches(run):
    rows = [make_payment(amount=None), make_payment(amount=8) | {"batch_id": 5}]
    expected = [(0, 0, 0), (1, 1, 0)]
    assert (
        run("context_scaled_features", rows, "arrival_seq amount_z pair_z") == expected
    )


def test_trailing_recall_window_covers_seven_days(run):
    rows = [
        make_payment() | ALERT | FRAUD,
        make_payment(days=6) | FRAUD,
        make_payment(days=7) | FRAUD,
    ]
    assert run(
        "daily_detector_quality", rows, "event_date precision_rate recall_7d"
    ) == [
        (date(2025, 3, 3), 1, 1),
        (date(2025, 3, 9), None, 0.5),
        (date(2025, 3, 10), None, 0),
    ]


def test_amount_on_bin_edge_causes_no_drift(run):
    rows = [make_payment(amount=100), make_payment(amount=100.01, days=1) | RISKY]
    columns = "unseen_pair_rows amount_psi"
    actual = run(
        "daily_feature_drift", rows, columns, audited_payments=fill_defaults(rows[:1])
    )
    assert actual == [(0, 0), (1, approx(math.log(3) / 3))]


def test_recall_is_grouped_by_rule(run):
    rows = [
        make_payment(amount=500_000) | ALERT,
        make_payment(amount=499_999.99),
        make_payment(amount=500_000) | RISKY,
    ]
    assert run(
        "detector_recall_by_rule", rows, "rule_kind flagged_pct unflagged_volume"
    ) == [
        ("both", 0, 500_000),
        ("massive", 100, 0),
        ("none", 0, 499_999.99),
    ]


def test_event_maps_to_risky_payment_when_k_is_at_least_97(run):
    event = {"event_id": 5, "user_id": 1, "ts": datetime(2025, 1, 2), "value": 1.5}
    events = [event | {"props": f'{{"k": {k}}}'} for k in (96, 97)]
    columns = "is_synthetic_fraud currency_pair receiver_id amount"
    assert run("events_as_payments", [], columns, events=events) == [
        (False, "EUR/USD", "CMP-10012", 1500),
        (True, "EUR/TRY", "CMP-10012", 1500),
    ]


def test_corridors_are_directional(run):
    rows = [
        RISKY | ALERT,
        RISKY | {"prediction_ml": None},
        make_payment("AB"),
        make_payment("BA"),
    ]
    columns = "sender_id total_rows risky_rows unflagged_rows risky_pairs"
    assert run("high_risk_corridors", rows, columns) == [("A", 3, 2, 1, "USD/RUB")]


def test_missed_frauds_exclude_transactions_flagged_in_any_delivery(run):
    detected = make_payment(amount=900) | FRAUD | {"transaction_id": "same"}
    rows = [
        detected | ALERT,
        detected,
        make_payment(amount=5) | FRAUD,
        make_payment(amount=7) | FRAUD,
    ]
    expected = [(1, 7, 12), (2, 5, 12)]
    assert (
        run("largest_missed_frauds", rows, "miss_no amount pair_missed_volume")
        == expected
    )


def test_row_exactly_at_allowed_lateness_is_not_late(run):
    rows = [make_payment(minutes=10), make_payment(), make_payment() | {"batch_id": 1}]
    expected = [(0, 1), (60, 1), (600, 0), (3600, 0), (86400, 0)]
    assert run("late_arrival_profile", rows, "allowance_seconds late_rows") == expected


def test_context_truncates_oldest_batch(run):
    rows = [{}] * 3 + [{"batch_id": 1}] * 999 + [{"batch_id": 2}] * 1000
    columns = "batch_id context_rows context_first_seq context_batches"
    expected = [(0, 3, 0, 1), (1, 1000, 2, 2), (2, 1000, 1002, 1)]
    assert run("micro_batch_contexts", rows, columns) == expected


def test_event_times_normalize_to_utc_or_null(run):
    timestamps = [
        "2024-03-01T00:30:00.5+01:00",
        "2025-02-29T00:00:00Z",
        "2025-01-01T00:00:00.000Z",
    ]
    rows = [{"tx_timestamp": timestamp} for timestamp in timestamps]
    assert run("normalize_event_times", rows, "arrival_seq iso_text") == [
        (0, "2024-02-29T23:30:00.500000+00:00"),
        (1, None),
        (2, "2025-01-01T00:00:00+00:00"),
    ]


def test_field_profile_uses_last_value_of_duplicate_key(run):
    rows = [
        {"payload": b'{"amount": 1, "amount": "1", "x": {"y": 1}}'},
        {"payload": b"[1]"},
    ]
    expected = [("amount", "string", True), ("x", "object", False)]
    assert (
        run("payload_field_profile", rows, "field_name json_type declared") == expected
    )


def test_backfill_batches_by_row_count_despite_offset_gaps(run):
    rows = [{"msg_offset": 2 * i} for i in range(1201)]
    columns = "batch_no batch_rows first_offset context_first_offset"
    expected = [
        (0, 400, 0, 0),
        (1, 400, 800, 0),
        (2, 400, 1600, 400),
        (3, 1, 2400, 402),
    ]
    assert run("plan_backfill_batches", rows, columns) == expected


def test_huge_amount_does_not_affect_zscores_after_leaving_window(run):
    actual = run(
        "rolling_amount_zscores",
        [make_payment(amount=1e15), *[{}] * 1000],
        "arrival_seq amount_z",
    )
    assert actual[-2:] == [(999, approx(-(999**-0.5))), (1000, 0)]


def test_sender_history_excludes_current_row(run):
    rows = [
        make_payment(amount=1),
        make_payment(amount=3),
        make_payment("ZB", 99),
        make_payment(amount=7),
    ]
    expected = [(0, 0, None), (1, 1, 2), (2, 0, None), (3, 2, 5)]
    assert (
        run("sender_rolling_zscores", rows, "arrival_seq history_amounts amount_z")
        == expected
    )


def test_velocity_includes_ties_and_excludes_window_start(run):
    rows = [
        make_payment(),
        make_payment(hours=1),
        make_payment(hours=1),
        make_payment(hours=24),
    ]
    expected = [(0, 1, 1), (1, 2, 3), (2, 2, 3), (3, 1, 3)]
    assert (
        run("sender_velocity", rows, "arrival_seq payments_1h payments_24h") == expected
    )


def test_fund_tracing_follows_strictly_later_payments_within_one_day(run):
    rows = [
        make_payment("AB", 500_000) | ALERT,
        make_payment("BC"),
        make_payment("BC", days=1),
        make_payment("BC", days=1, seconds=1),
    ]
    actual = run(
        "trace_flagged_funds", [*rows, make_payment("CD", days=2)], "arrival_seq hops"
    )
    assert actual == [(0, 0), (2, 1), (4, 2)]
