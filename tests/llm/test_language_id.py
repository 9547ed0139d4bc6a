import random
import zlib

import numpy as np
import pytest

from remitscope.llm import jobs
from remitscope.llm.language_id import PairwiseClassifier, LanguageModel
from tests.llm.corpus import documents, sample_rows, with_conflicting_columns

# Synthetic languages with real language codes. Languages in a family share most syllables.
SYLLABLES = {
    "da": "en et er sk ikke og af øj",
    "no": "en et er sk ikke og av øy",
    "sv": "en et er sk inte och av ä",
    "es": "la de que os as ción ñ",
    "pt": "la de que os as ção nh",
    "xx": "日 本 語 の",
}
SCHEMA = "doc_id bigint, text string, lang string"


def generate_text(lang: str, seed: int, count: int = 25) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(count)
    )


TRAINING_ROWS = [
    (seed, generate_text(lang, seed), lang) for lang in SYLLABLES for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(
        spark.createDataFrame(TRAINING_ROWS, SCHEMA), per_language=30
    )


def test_trains_classifiers_only_for_family_pairs_and_related_languages(model):
    assert model.families == {
        "germanic": ["da", "no", "sv"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    assert len(model.duels) == 3 + 3 + 1
    assert {
        PairwiseClassifier(None, "germanic", "romance"),
        PairwiseClassifier("germanic", "da", "no"),
    } < set(model.duels)


def test_distinguishes_related_languages_in_unseen_texts(spark, model):
    unseen = [
        (0, generate_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    rows = model.identify(spark.createDataFrame(unseen, SCHEMA)).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_training_ignores_duplicates_row_order_and_invalid_rows(spark, model):
    invalid_rows = [
        (None, None, "da"),
        (1, "123", "zz"),
        (2, generate_text("es", 999), None),
    ]
    noisy = spark.createDataFrame(
        TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 100 + invalid_rows, SCHEMA
    )
    retrained = LanguageModel.train(
        with_conflicting_columns(noisy, "rank draw side"), per_language=30
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_identify_handles_edge_cases_and_scores_full_text(spark, model):
    long_text = f"{generate_text('es', 1, 3000)} {generate_text('sv', 1, 60_000)}"
    rows = [(1, None), (1, ""), (None, "12 🙂 ½ _"), (2, long_text)]
    result = model.identify(
        with_conflicting_columns(documents(spark, rows), "score lang_pred")
    ).collect()
    assert {row.text: row.lang_pred for row in result if row.score} == {long_text: "sv"}
    assert [row.lang_pred for row in result].count("und") == 3


@pytest.mark.parametrize(("rows", "answer"), [([], "und"), (TRAINING_ROWS[:3], "da")])
def test_training_with_zero_or_one_language(spark, rows, answer):
    trained_model = LanguageModel.train(spark.createDataFrame(rows, SCHEMA))
    assert (
        trained_model.identify(documents(spark, [(1, "word")])).first().lang_pred
        == answer
    )
    assert trained_model.identify(documents(spark, [])).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows(sample_dir)}
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
