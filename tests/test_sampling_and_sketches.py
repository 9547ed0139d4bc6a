"""Sampling and approximate jobs stay within their error bounds and are deterministic."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest

from remitscope.operators.payments import typed
from remitscope.operators.rules import plant_anomalies
from remitscope.plans.audit import repair
from remitscope.plans.dashboard import charts
from remitscope.plans.rules import yardstick
from remitscope.plans.sketches import estimates
from remitscope.sources import tables
from tests.support import awkward
from tests.support.compare import assert_same_rows, records


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write more distinct companies than any sketch can hold, some near the reporting threshold."""
    rng = random.Random(5)
    rows = [awkward.payment(rng) | {"arrival_seq": i} for i in range(60_000)]
    borderline_senders = ["at-limit"] * 300 + ["below-limit"] * 230
    for i, row in enumerate(rows[:45_000]):
        row["sender_id"] = (
            borderline_senders[i] if i < len(borderline_senders) else f"rare-{i}"
        )
    rng.shuffle(rows)
    return awkward.write_tables(tmp_path_factory.mktemp("busy"), {"payments": rows})


@pytest.fixture(scope="module")
def busy_payments(spark, busy_dir):
    return records(typed(tables.payments(spark, busy_dir)).drop("event_time"))


def test_injected_anomalies_match_expected_distributions(
    spark, busy_dir, busy_payments
):
    originals = {row["arrival_seq"]: row for row in busy_payments}
    pairs_df = spark.createDataFrame(
        awkward.LISTED_PAIRS.items(), ["currency_pair", "is_high_risk"]
    )
    by_kind = defaultdict(list)
    for row in records(plant_anomalies(tables.payments(spark, busy_dir), pairs_df)):
        by_kind[row.pop("planted_kind")].append(row)

    assert sum(map(len, by_kind.values())) == len(originals)
    assert all(
        row.items() <= originals[row["arrival_seq"]].items() for row in by_kind["none"]
    )
    for kind, low, high, high_risk in (
        ("massive", 5e5, 5e6, False),
        ("exotic", 5e3, 5e4, True),
    ):
        rows, expected_count = by_kind[kind], len(originals) * 0.025
        amounts = [row["amount"] for row in rows]
        assert len(rows) == pytest.approx(
            expected_count, abs=5 * math.sqrt(expected_count)
        )
        assert all(low <= amount == round(amount, 2) <= high for amount in amounts)
        std_error = (high - low) / math.sqrt(12 * len(rows))
        assert np.mean(amounts) == pytest.approx((low + high) / 2, abs=5 * std_error)
        assert all(row["is_synthetic_fraud"] for row in rows)
        pairs = [
            pair
            for pair, risk_flag in awkward.LISTED_PAIRS.items()
            if risk_flag == high_risk
        ]
        uniform_counts = dict.fromkeys(
            pairs, pytest.approx(len(rows) / len(pairs), rel=0.2)
        )
        assert dict(Counter(row["currency_pair"] for row in rows)) == uniform_counts


def test_injection_preserves_currency_pair_when_lookup_is_empty(spark, busy_dir):
    columns = ["arrival_seq", "transaction_id", "currency_pair"]
    injected_df = yardstick.inject_anomalies(spark, busy_dir)
    assert_same_rows(
        injected_df.select(columns), tables.payments(spark, busy_dir).select(columns)
    )


def test_injection_is_independent_of_row_order(spark, awkward_dir, shrink_limits):
    expected = yardstick.inject_anomalies(spark, awkward_dir).toArrow()
    shrink_limits()
    shuffled_df = tables.payments(spark, awkward_dir).repartition(5, "amount")
    actual_df = plant_anomalies(
        shuffled_df, tables.currency_pairs(spark, awkward_dir).repartition(3)
    )
    assert_same_rows(actual_df.select(expected.column_names), expected, exact=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_chart_keeps_all_alerts_and_samples_normal_rows_uniformly(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    audit_df = tables.audit(spark, data_dir)
    sample_df = charts.chart_point_sample(spark, data_dir)
    assert_same_rows(
        charts.thinned_points(audit_df.repartition(7, "amount")), sample_df, exact=True
    )

    points = {row["arrival_seq"]: row for row in records(sample_df)}
    by_date = defaultdict(list)
    for row in records(
        typed(repair.compact(audit_df)).dropna(subset=["event_time", "amount"])
    ):
        if row["prediction_ml"] == -1:
            point = points.pop(row["arrival_seq"])
            assert (point["verdict_class"], point["weight"]) == ("Fraude", 1)
            assert (point["event_time"], point["amount"]) == (
                row["event_time"],
                row["amount"],
            )
        else:
            by_date[row["event_date"]].append(row)

    assert len(points) == sum(min(len(rows), 200) for rows in by_date.values())
    assert {point["verdict_class"] for point in points.values()} == {"Normal"}
    for rows in by_date.values():
        offsets = points.keys() & {row["arrival_seq"] for row in rows}
        weights = [points[offset]["weight"] for offset in offsets]
        assert weights == [len(rows) / len(weights)] * min(len(rows), 200)
    for sort_key in ("event_time", "amount"):
        halves = (
            sorted(rows, key=itemgetter(sort_key))[: len(rows) // 2]
            for rows in by_date.values()
        )
        sampled_count = sum(
            row["arrival_seq"] in points for half in halves for row in half
        )
        assert sampled_count == pytest.approx(
            len(points) / 2, abs=2.5 * math.sqrt(len(points))
        )


def test_approx_quantiles_are_within_rank_error_bound(
    spark, busy_dir, busy_payments, shrink_limits
):
    shrink_limits()
    groups = defaultdict(list)
    for row in busy_payments:
        if row["amount"] is not None:
            groups[False, row["event_date"]].append(row["amount"])
            groups[True, None].append(row["amount"])
    result = estimates.approx_amount_quantiles(spark, busy_dir).collect()
    assert Counter(row[:3] for row in result) == {
        (*g, p): 1 for g in groups for p in (50, 95, 99)
    }
    for all_days, date, percentile, count, estimate in result:
        amounts = sorted(groups[all_days, date])
        min_rank = max(math.floor((percentile / 100 - 0.001) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * count) + 1, count)
        assert (
            count == len(amounts)
            and amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]
        )


def test_distinct_estimates_are_within_five_percent(
    spark, busy_dir, busy_payments, shrink_limits
):
    shrink_limits()
    by_period = defaultdict(list)
    for row in busy_payments:
        by_period["all", None].append(row)
        if date := row["event_date"]:
            by_period["day", date].append(row)
            by_period["week", date - timedelta(date.weekday())].append(row)
    result = estimates.approx_active_companies(spark, busy_dir).collect()
    for period, start, count, *approx_counts in result:
        rows = by_period.pop((period, start))
        id_columns = ("sender_id", "receiver_id", "transaction_id")
        exact_counts = [
            len({row[name] for row in rows} - {None}) for name in id_columns
        ]
        assert count == len(rows) and approx_counts == pytest.approx(
            exact_counts, rel=0.05
        )
    assert not by_period


def test_finds_all_heavy_hitter_companies(
    spark, busy_dir, busy_payments, shrink_limits
):
    shrink_limits()
    result = estimates.approx_dominant_companies(spark, busy_dir).collect()
    for role in ("sender", "receiver"):
        counts = Counter(row[f"{role}_id"] for row in busy_payments)
        del counts[None]
        total = counts.total()
        reported = {row.company_id: row for row in result if row.company_role == role}
        assert {
            name for name, count in counts.items() if count >= 0.005 * total
        } <= set(reported)
        for name, row in reported.items():
            assert counts[name] >= 0.004 * total and row.role_rows == total
            assert abs(row.estimated_rows - counts[name]) <= 0.001 * total
    assert "at-limit" in {row.company_id for row in result}


def test_empty_tables(spark, empty_dir):
    assert estimates.approx_amount_quantiles(spark, empty_dir).collect() == []
    assert estimates.approx_dominant_companies(spark, empty_dir).collect() == []
    active_df = estimates.approx_active_companies(spark, empty_dir)
    assert active_df.collect() == [("all", None, 0, 0, 0, 0)]
    assert charts.chart_point_sample(spark, empty_dir).collect() == []
    assert yardstick.inject_anomalies(spark, empty_dir).collect() == []
