import random
import re
from itertools import combinations

import pytest

from remitscope.llm import jobs
from remitscope.llm.decontamination import (
    MIN_TOKENS,
    SEED_MASKS,
    WINDOW_TOKENS,
    allowed_substitutions,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_rows,
    sample_texts,
    sorted_rows,
    with_conflicting_columns,
    words,
)


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(doc_tokens, item_tokens):
    """Check for overlap by comparing every benchmark item window with every document window."""
    size = min(len(item_tokens), WINDOW_TOKENS)
    return any(
        sum(
            a != b
            for a, b in zip(
                doc_tokens[doc_start : doc_start + size], item_tokens[item_start:]
            )
        )
        <= allowed_substitutions(size)
        for doc_start in range(len(doc_tokens) - size + 1)
        for item_start in range(len(item_tokens) - size + 1)
    )


@pytest.mark.parametrize("size", range(MIN_TOKENS, WINDOW_TOKENS + 1))
def test_seed_masks_cover_all_allowed_substitutions(size):
    for replaced in combinations(range(size), allowed_substitutions(size)):
        window = "".join(
            "0" if position in replaced else "1" for position in range(size)
        )
        assert any(
            re.search(mask.replace("0", "."), window) for mask in SEED_MASKS
        ), window


@pytest.mark.parametrize("huge", [False, True])
def test_fuzzy_overlaps_match_brute_force(spark, shrink_limits, huge):
    if huge:
        shrink_limits()
    rng = random.Random(0)
    items = [words(size, size) for size in (5, 7, 10, 13, 16, 24)]
    texts = []
    for i in range(150):
        # Simulate a leaked benchmark item with random word substitutions.
        leak = [word if rng.random() > 0.18 else "other" for word in rng.choice(items)]
        prefix = words(1000 + i, i % 4)
        suffix = ["end"] * (i % 2)
        texts.append(prefix + leak[i % 5 // 4 :] + suffix)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = documents(spark, enumerate(map(" ".join, items)), "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps(text, item)
    ]
    assert 30 < len(expected) < 120
    actual = find_overlaps(docs, benchmark).select("doc_id", "item_id")
    assert sorted_rows(actual) == sorted_rows(expected)


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = words(1, 20)
    leak = [word.upper() for word in item[:9]] + ["ändert"] + item[10:]
    docs = documents(
        spark, [(1, f"{prose(2, 50_000)}\n«{' — '.join(leak)}» {prose(3, 4)}")]
    )
    actual = find_overlaps(docs, documents(spark, [(8, " ".join(item))], "item_id"))
    assert sorted_rows(actual.drop("text_hash")) == [(1, 8, 50_000, 50_020, 19)]


def test_flags_rows_independently_with_duplicate_or_null_ids(spark):
    item = prose(1, 20)
    clean = [(1, text) for text in EDGE_CASE_TEXTS]
    contaminated = [(1, item), (2, item), (2, item), (None, item)]
    docs = with_conflicting_columns(
        documents(spark, clean + contaminated), "item_id contaminated seed text_hash"
    )
    items = [(4, item), (4, item), (3, item), (5, None), (None, "")]
    benchmark = documents(spark, items, "item_id")
    flagged = flag_contaminated(docs, benchmark)
    actual = flagged.select("doc_id", "text", "contaminated", "n_items", "item_id")
    assert sorted_rows(actual) == sorted_rows(
        [
            *((*row, False, 0, None) for row in clean),
            *((*row, True, 2, 3) for row in contaminated),
        ]
    )
    assert sorted_rows(drop_contaminated(docs, benchmark)) == sorted_rows(
        row + ("mine",) * 4 for row in clean
    )


def test_empty_tables_flag_nothing(spark):
    rows = [(1, prose(1, 20))]
    assert not flag_contaminated(
        documents(spark, rows), documents(spark, [], "item_id")
    ).first()[2]
    assert (
        flag_contaminated(
            documents(spark, []), documents(spark, rows, "item_id")
        ).count()
        == 0
    )


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(tokens(row["text"])) for row in sample_rows(sample_dir, "benchmark")
    ]
    texts = [
        (doc_id, " ".join(tokens(text))) for doc_id, text in sample_texts(sample_dir)
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    result = jobs.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert sorted_rows(result) == sorted_rows(expected)
