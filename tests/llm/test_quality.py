import math
import re
from collections import Counter

import pytest

from remitscope.llm import jobs
from remitscope.llm.quality import (
    RiskPolicy,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    evaluate_quality,
    clopper_pearson_upper_bound,
)
from remitscope.llm.quality_signals import SIGNALS, measure_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_rows,
    sample_texts,
    sorted_rows,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def make_labelled_docs(spark, *groups):
    """Build synthetic 100-word documents and labels from (language, label, symbol counts) groups."""
    rows = [(lang, label, count) for lang, label, counts in groups for count in counts]
    docs = [
        (n, prose(n, 100) + "#" * count, lang)
        for n, (lang, _, count) in enumerate(rows)
    ]
    labels = [(n, label) for n, (_, label, _) in enumerate(rows)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


def test_signals_match_brute_force(spark):
    passage = prose(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \n \na b\na b \n<#>",
        "a b",
        "c a b",
        "c",
        "a a a a",
    ]
    texts += [prose(2, 60_000)]
    texts += [
        prose(3, 49),
        prose(3, 50),
        *(f"{passage} {prose(4, n)} {passage}" for n in (29, 30)),
    ]
    signals_df = measure_quality(
        with_conflicting_columns(documents(spark, enumerate(texts)), "n_words")
    )
    assert sorted_rows(
        signals_df.select("doc_id", *SIGNALS[:5], "base_failed")
    ) == sorted_rows(
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    )


def test_binomial_bounds_are_exact():
    exact = sum(math.comb(300, k) * 0.05**k * 0.95 ** (300 - k) for k in range(8))
    assert binomial_cdf(7, 300, 0.05)[-1] == pytest.approx(exact, rel=1e-10)
    assert clopper_pearson_upper_bound(7, 300, exact) == pytest.approx(0.05, abs=1e-8)
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59), abs=1e-8
    )


@pytest.mark.parametrize("huge", [False, True])
def test_calibrates_cutoff_per_stratum(spark, shrink_limits, huge):
    if huge:
        shrink_limits()
    docs, labels = make_labelled_docs(
        spark,
        ("prose", 1, [0] * 120),
        ("prose", 0, [20] * 10),
        (None, 1, [40] * 120),
        (None, 0, [80] * 10),
        ("rare", 1, [0] * 5),
        ("rare", 0, [90]),
    )
    evaluated_df = evaluate_quality(docs, calibrate(docs, labels), RiskPolicy())
    decisions_df = evaluated_df.select(
        "lang", "n_symbols", "kept", "guarantee"
    ).distinct()
    assert sorted_rows(decisions_df) == sorted_rows(
        [
            ("prose", 0, True, "stratum"),
            ("prose", 20, False, "stratum"),
            (None, 40, True, "stratum"),
            (None, 80, False, "stratum"),
            ("rare", 0, True, "pooled"),
            ("rare", 90, False, "pooled"),
        ]
    )


def test_cutoff_respects_risk_bound_when_classes_overlap(spark):
    docs, labels = make_labelled_docs(
        spark, ("en", 1, [*range(100)] * 4), ("en", 0, [*range(50, 100)] * 10)
    )
    row = calibrate(docs, labels).filter("NOT pooled").first()
    assert (row.good, row.good_rejected, row.bad_rejected) == (400, 8, 20)
    assert 8 / 400 < row.risk_bound <= 0.05 and 0.97 <= row.symbols_cutoff < 0.98


def test_more_strata_need_more_labels(spark):
    en_groups = [("en", 1, [0] * 75), ("en", 0, [50])]
    levels = [
        calibrate(*make_labelled_docs(spark, *en_groups, *other_groups))
        .filter("stratum = 'en'")
        .first()
        .level
        for other_groups in ([], [("de", 1, [0]), ("fr", 1, [0])])
    ]
    assert levels[0] > 0 and levels[1] is None


def test_falls_back_to_base_rules_without_usable_labels(spark):
    good_rows = [
        (1, prose(1, 60), None),
        (1, prose(1, 60), None),
        (None, prose(2, 60) + "#" * 99, "en"),
    ]
    docs = spark.createDataFrame(
        [*good_rows, *((1, text, "en") for text in EDGE_CASE_TEXTS)], DOCS
    )
    docs = with_conflicting_columns(docs, "kept level stratum quality n_words")
    labels = spark.createDataFrame([(1, 0), (1, 1), (1, None), (None, 1)], LABELS)
    expected = (row + ("mine",) * 5 for row in good_rows)
    assert sorted_rows(drop_low_quality(docs, labels)) == sorted_rows(expected)
    assert drop_low_quality(docs.limit(0), labels.limit(0)).collect() == []


def test_job_matches_brute_force_and_rejects_low_quality_documents(spark, sample_dir):
    rows = jobs.document_quality(spark, sample_dir).collect()
    expected = (
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in sample_texts(sample_dir)
    )
    assert sorted_rows(row[:7] for row in rows) == sorted_rows(expected)
    assert not any(row.kept for row in rows if row.base_failed)
    labels = {
        row["doc_id"]: row["quality"] for row in sample_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
