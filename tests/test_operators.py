"""Test that skew-safe operators match naive implementations and spread hot keys across partitions."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from remitscope.operators.components import connected_components
from remitscope.operators.contexts import RecordedBatches
from remitscope.operators.lookup import lookup
from remitscope.operators.ordered import number_rows, top_rows_per_group
from remitscope.operators.percentiles import percentiles, count_values_near_quantiles
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.operators.trailing import TrailingAggregate, trailing_totals
from remitscope.sources.scratch import snapshot
from tests.support import brute_force
from tests.support.compare import assert_same_rows, records


@pytest.fixture(autouse=True)
def like_huge_tables(shrink_limits):
    shrink_limits()


@pytest.fixture
def skewed(spark):
    """Skewed data: half the rows share a key, half of those a timestamp. Some keys and values are null."""
    return spark.range(1500, numPartitions=8).selectExpr(
        "id AS arrival_seq",
        "if(id % 2 = 0, 'hot', string(nullif(id % 301, 7))) AS key",
        "if(id % 4 = 0, 17, pmod(xxhash64(id), 400) - 200) AS micros",
        "if(id % 11 = 0, NULL, pmod(xxhash64(-id), 20000) / 8 - 300) AS value",
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row["part"] for row in records(df.withColumn("part", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_totals_match_naive_windows(skewed, groups):
    aggregates = {
        f"{func}_{frame}": RunningAggregate(func, "value", frame)
        for func in ("sum", "min", "max")
        for frame in ("before", "after", "group")
    }
    result_df = running_totals(snapshot(skewed), groups, ["arrival_seq"], aggregates)
    rows = records(result_df, "arrival_seq")
    for row in rows[::7]:
        group_rows = [
            other for other in rows if not groups or other["key"] == row["key"]
        ]
        index = group_rows.index(row)
        frames = {
            "before": group_rows[:index],
            "after": group_rows[index + 1 :],
            "group": group_rows,
        }
        for frame, frame_rows in frames.items():
            values = [
                other["value"] for other in frame_rows if other["value"] is not None
            ]
            assert row[f"sum_{frame}"] == sum(values)
            assert row[f"min_{frame}"] == min(values, default=None)
            assert row[f"max_{frame}"] == max(values, default=None)
    assert max_partition_share(result_df) < 1 / 3


def test_trailing_totals_match_brute_force(skewed):
    aggregates = {
        "short_count": TrailingAggregate("sum", "one", 7),
        "long_sum": TrailingAggregate("sum", "value", 50),
        "long_min": TrailingAggregate("min", "value", 50),
    }
    rows = records(
        trailing_totals(snapshot(skewed).with_numbers(one="1"), ["key"], aggregates)
    )
    assert len(rows) == 1500
    for row in rows:
        group_rows = [other for other in rows if other["key"] == row["key"]]
        age_value_pairs = [
            (row["micros"] - other["micros"], other["value"]) for other in group_rows
        ]
        values = [
            value
            for age, value in age_value_pairs
            if 0 <= age < 50 and value is not None
        ]
        assert row["short_count"] == sum(0 <= age < 7 for age, _ in age_value_pairs)
        assert (row["long_sum"], row["long_min"]) == (
            sum(values),
            min(values, default=None),
        )


def test_trailing_totals_reject_shorter_span_for_non_sum_aggregates(skewed):
    aggregates = {
        "short": TrailingAggregate("min", "value", 7),
        "long": TrailingAggregate("sum", "value", 50),
    }
    with pytest.raises(ValueError, match="shorter span"):
        trailing_totals(snapshot(skewed), ["key"], aggregates)


def test_percentiles_are_exact_after_pre_aggregation(skewed):
    quantiles = {
        f"at_{percent}": Fraction(percent, 100) for percent in (0, 50, 95, 100)
    }
    value_counts = count_values_near_quantiles(
        skewed, "value", quantiles.values(), ["key"]
    )
    rows = records(skewed.filter("value IS NOT NULL"))
    result = records(percentiles(value_counts, "value", quantiles, ["key"]))
    assert len(result) == len({row["key"] for row in rows})
    for key, *actual in (row.values() for row in result):
        values = [row["value"] for row in rows if row["key"] == key]
        assert actual == pytest.approx(np.percentile(values, [0, 50, 95, 100]))
    assert value_counts.rows.filter("key = 'hot'").count() < 500


def test_salted_lookup_matches_null_keys_and_distributes_hot_key(skewed):
    lookup_df = (
        skewed.select("key")
        .distinct()
        .selectExpr("key", "concat_ws('-', 'of', key) AS name")
    )
    joined_df = lookup(skewed, snapshot(lookup_df), ["key"])
    assert_same_rows(
        joined_df, skewed.withColumn("name", expr("concat_ws('-', 'of', key)"))
    )
    assert max_partition_share(joined_df) < 0.4


def test_row_numbers_are_consecutive_with_many_ties(skewed):
    numbered_df = number_rows(skewed.filter("key IS NOT NULL"), ["key"])
    rows = records(numbered_df, "position")
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert [row["key"] for row in rows] == sorted(row["key"] for row in rows)
    assert max_partition_share(numbered_df) < 1 / 3


@pytest.mark.parametrize("early_limit", [1000, 1])
def test_top_rows_per_group(skewed, session_conf, early_limit):
    session_conf("spark.sql.optimizer.windowGroupLimitThreshold", early_limit)
    top_df = top_rows_per_group(skewed, ["key"], [desc("arrival_seq")], 3, "place")
    hot_key_rows = records(top_df.filter("key = 'hot'"), "place")
    assert [row["arrival_seq"] for row in hot_key_rows] == [1498, 1496, 1494]


def test_long_chain_and_star_form_two_components(spark):
    edges = [(node, node + 1) for node in range(600)] + [
        (-1, -node) for node in range(1, 600)
    ]
    random.Random(2).shuffle(edges)
    rows = records(connected_components(spark.createDataFrame(edges, "a int, b int")))
    sizes = Counter((row["component"], row["node"] < 0) for row in rows)
    assert sorted(sizes.values()) == [599, 601]
    assert len({component for component, _ in sizes}) == 2


def test_node_ids_differing_after_null_character_are_distinct(spark):
    edges_df = spark.createDataFrame(
        [("a\0b", "x"), ("a\0c", "y")], "a string, b string"
    ).coalesce(1)
    assert (
        len({row["component"] for row in records(connected_components(edges_df))}) == 2
    )


@pytest.mark.parametrize("size", [0, 2, 30, 80])
def test_small_contexts_rebuilt_per_stretch_match_brute_force(spark, size):
    rng, max_context_rows = random.Random(size), 50
    batch_sizes = [
        1,
        2,
        9,
        1,
        2,
        *rng.choices([1, 1, 2, 9, 29, 30, 31, 50, 51, 130], k=80),
    ]
    offsets = iter(rng.sample(range(10**5), sum(batch_sizes)))
    rows = [
        {
            "batch_id": 2 * i,
            "arrival_seq": next(offsets),
            "amount": 1.0,
            "currency_pair": "",
        }
        for i, batch_size in enumerate(batch_sizes)
        for _ in range(batch_size)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    batches = RecordedBatches(
        df.filter("batch_id > 4"), history=df.filter("batch_id <= 4")
    )
    members = records(batches.stretches(size, max_context_rows))

    actual = {}
    for stretch in {row["stretch"] for row in members}:
        stretch_rows = [row for row in members if row["stretch"] == stretch]
        context_ids = {row["context_id"] for row in stretch_rows}
        for batch_id, context in brute_force.contexts(stretch_rows, size).items():
            if batch_id in context_ids:
                actual[batch_id] = [row["arrival_seq"] for row in context]
    assert actual == {
        batch_id: [row["arrival_seq"] for row in context]
        for batch_id, context in brute_force.contexts(rows, size).items()
        if batch_id > 4 and len(context) <= max_context_rows
    }
