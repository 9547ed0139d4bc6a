import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from remitscope.llm import jobs
from remitscope.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    plan_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_texts,
    sorted_rows,
    with_conflicting_columns,
)


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id, row.slot)
    ):
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    weights = {3: 1.0, 10: 2.0, 11: 5.0}
    counts = dict(
        spark.range(80_000).groupBy(shard_for_key(col("id"), weights)).count().collect()
    )
    assert counts == pytest.approx({3: 10_000, 10: 20_000, 11: 50_000}, rel=0.03)


@pytest.mark.parametrize(
    ("after", "end", "shard", "share"),
    [
        (equal_shard_weights(9), "to_shard", 8, 1 / 9),
        (equal_shard_weights(7), "from_shard", 7, 1 / 8),
        (equal_shard_weights(8) | {2: 3.0}, "to_shard", 2, 3 / 10 - 1 / 8),
    ],
)
def test_resharding_only_moves_keys_to_or_from_changed_shard(
    spark, after, end, shard, share
):
    moves = plan_moves(spark.range(50_000), equal_shard_weights(8), after, key="id")
    counts = dict(moves.groupBy(end).count().collect())
    assert counts == pytest.approx({shard: 50_000 * share}, rel=0.05)


def test_edge_case_rows_get_same_contiguous_slots_regardless_of_partitioning(
    spark, shrink_limits
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 8),
        *((key, text) for key in (None, 5) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard slot key tie one row _slice"
    )
    baseline = assign_shards(docs, equal_shard_weights(3)).collect()
    assert len(baseline) == len(rows) and {row.key for row in baseline} == {"mine"}
    assert_contiguous_positions(baseline)
    shrink_limits()
    assert sorted_rows(
        assign_shards(docs.repartition(5), equal_shard_weights(3))
    ) == sorted_rows(baseline)


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    write_shards(docs, equal_shard_weights(3), str(tmp_path / "shards"))
    expected = docs.withColumn(
        "shard", shard_for_key(col("doc_id"), equal_shard_weights(3))
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "shards"))) == sorted_rows(
        expected
    )


def test_accepts_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), equal_shard_weights(2)).count() == 0
    for weights in ({}, {0: 0.0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            shard_for_key(col("doc_id"), weights)


def test_job_assigns_every_document_to_a_shard(spark, sample_dir):
    rows = jobs.document_shards(spark, sample_dir).collect()
    contents = [(doc_id, text.encode()) for doc_id, text in sample_texts(sample_dir)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in contents
    ]
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_positions(rows)
