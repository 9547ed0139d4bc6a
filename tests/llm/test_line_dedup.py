import duckdb
import pytest

from remitscope.llm import jobs
from remitscope.llm.line_dedup import drop_common_lines
from remitscope.sql import sql_for
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)

ROWS = [
    (1, "Shared footer\nshort\nShared footer\nÉcole normale"),
    (2, "own first line\n \tSHARED FOOTER\r\nshort\nécole normale\n"),
    (3, "shared footer"),
    (3, "shared footer"),
    (3, "only in three\nshared footer\nÉCOLE NORMALE"),
    (3, "only in three"),
    (4, None),
    (None, "shared footer\nown first line"),
]


@pytest.mark.parametrize("huge", [False, True])
def test_keeps_duplicate_lines_only_in_first_document(spark, shrink_limits, huge):
    if huge:
        shrink_limits()
    docs = with_conflicting_columns(
        documents(spark, ROWS), "n_lines position line text_hash"
    )
    result = drop_common_lines(docs).select(
        "doc_id", "text", "n_lines", "n_dropped", "line"
    )
    assert sorted_rows(result) == sorted_rows(
        [
            (1, ROWS[0][1], 4, 0, "mine"),
            (2, "own first line\nshort\nécole normale\n", 5, 1, "mine"),
            (3, "", 1, 1, "mine"),
            (3, "", 1, 1, "mine"),
            (3, "only in three", 3, 2, "mine"),
            (3, "only in three", 1, 0, "mine"),
            (4, None, 1, 0, "mine"),
            (None, ROWS[-1][1], 2, 0, "mine"),
        ]
    )


def test_threshold_counts_distinct_documents(spark):
    docs = documents(spark, ROWS)
    row = (
        drop_common_lines(docs, min_documents=3, keep_first=False)
        .filter("doc_id = 1")
        .first()
    )
    assert row.text == "short\nÉcole normale"
    assert drop_common_lines(docs, min_documents=4).filter("n_dropped > 0").count() == 0


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0


def assert_matches_sql(spark, data_dir, file_pattern):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{file_pattern}").create_view("documents")
        expected = connection.sql(sql_for(jobs.common_lines)).fetchall()
    assert sorted_rows(jobs.common_lines(spark, data_dir)) == sorted_rows(expected)


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, "documents.parquet")


def test_edge_case_and_long_texts_match_sql(spark, tmp_path):
    long_texts = [
        "\n".join(f"line number {n}" for n in range(0, 60_000, step)) for step in (2, 1)
    ]
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *long_texts])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(spark, str(tmp_path), "documents.parquet/*.parquet")
