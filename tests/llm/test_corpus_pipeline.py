import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from remitscope.llm.jobs import VOCABULARY_FILE
from remitscope.sources.results import latest_result
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "\nAll rights reserved."
ITEM = prose(900, 20)

# Synthetic corpus: 100 clean texts, followed by one case for each filtering stage.
TEXTS = [prose(seed, 80) + FOOTER for seed in range(100)]
TEXTS += [
    "too short",
    prose(101, 80) + "#" * 70,
    prose(7, 82),
    f"{prose(103, 80)} {ITEM}",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(TEXTS)]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(102)]
    tables = {
        "documents": spark.createDataFrame(docs, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": documents(spark, [(0, ITEM)], "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    rows = sorted(corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect())
    paths = (
        latest_result(spark, str(tmp_path), name) for name, _ in corpus_pipeline.STAGES
    )
    stage_outputs = (spark.read.parquet(path).collect() for path in paths)
    remaining_ids = [
        sorted(row.doc_id for row in output)[100:] for output in stage_outputs
    ]
    assert remaining_ids == [[102, 103], [102, 103], [103], [], []]
    assert [row.text for row in rows] == [
        TEXTS[0],
        *(prose(n, 80) for n in range(1, 100)),
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    for row in rows:
        assert row.token_ids == tokenizer.encode(row.text).ids
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_column_conflicts_and_empty_input(
    spark, data_dir, name, stage
):
    clean = [
        (None, prose(1, 30_000), None, None, None),
        *[(50, prose(2, 60), "en", "web", 1)] * 2,
    ]
    edge_cases = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    conflicting_cols = (
        "row kept level n_lines n_words contaminated text_hash component_id _salt"
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(clean + edge_cases, SCHEMA), conflicting_cols
    )
    result = stage(spark, docs, data_dir)
    added_cols = (
        ["token_ids", "n_tokens", "decoded_sha256"] if name == "bpe_encoding" else []
    )
    assert result.columns == docs.columns + added_cols
    rows = result.collect()
    assert len(rows) == len(clean if name == "quality_rules" else clean + edge_cases)
    assert {row[column] for row in rows for column in conflicting_cols.split()} == {
        "mine"
    }
    assert stage(spark, docs.limit(0), data_dir).collect() == []
