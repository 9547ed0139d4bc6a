import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from remitscope.llm import jobs, near_dedup
from remitscope.llm.near_dedup import (
    SimilarityParams,
    drop_near_duplicates,
    group_near_duplicates,
)
from remitscope.llm.similarity_sketch import sketch
from remitscope.llm.texts import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_texts,
    sorted_rows,
    with_conflicting_columns,
    words,
)


def brute_force_near_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingles[doc_id] = {
            b" ".join(tokens[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (a, first), (b, second) in combinations(shingles.items(), 2):
        if first and 5 * min(len(first), len(second)) >= 4 * max(
            len(first), len(second)
        ):
            intersection_size = len(first & second)
            if 100 * intersection_size >= 80 * (
                len(first) + len(second) - intersection_size
            ):
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in shingles
    ]


def test_sketches_fill_all_bins_and_are_independent_per_document():
    shingles = mix64(np.arange(5003))
    sizes = np.array([1, 0, 2, 5000])
    sketches = sketch(shingles, sizes, 64)
    assert (sketches[[0, 2, 3]] < 2**63).all()
    assert np.array_equal(sketches[2], sketch(shingles[2:0:-1], np.array([2]), 64)[0])


@pytest.mark.parametrize("size", [9, 900])
def test_sketch_estimates_jaccard_as_accurately_as_independent_hashes(size):
    shingles = mix64(np.arange(200 * size * 10 // 9)).reshape(200, -1)
    subsets = shingles[:, :size], shingles[:, -size:]
    first, second = (
        sketch(subset.ravel(), np.full(200, size), 256) for subset in subsets
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() < (0.8 * 0.2 / 256) ** 0.5


@pytest.mark.parametrize("block_documents", [2048, 6])
def test_clusters_near_threshold_match_brute_force(spark, block_documents):
    rng, texts = random.Random(0), [words(1, 100)]
    for i in range(90):
        # Synthetic near-duplicates: each differs from an earlier text by a few words.
        text = list(rng.choice(texts[: 1 + i // 4]))
        for position in rng.sample(range(100), rng.randint(4, 8)):
            text[position] = f"w{i}-{position}"
        texts.append(text)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    expected = brute_force_near_dedup(rows, 2)
    assert sum(size > 1 for size in Counter(row[2] for row in expected).values()) > 3
    similarity = SimilarityParams(
        2, block_shingles=block_documents * near_dedup.MIN_WEIGHT
    )
    actual = group_near_duplicates(documents(spark, rows), similarity)
    assert sorted_rows(actual) == sorted_rows(expected)


def test_shared_template_does_not_trigger_cross_block_comparisons(spark, monkeypatch):
    candidate_ids = []
    original_confirm = near_dedup._confirm

    def record_candidates(texts, assignments, similarity):
        candidate_ids.append({row.doc_id for row in assignments.rows.collect()})
        return original_confirm(texts, assignments, similarity)

    monkeypatch.setattr(near_dedup, "_confirm", record_candidates)
    rows = [(doc_id, f"{prose(0, 85)} {prose(doc_id, 15)}") for doc_id in range(1, 200)]
    rows.append((200, f"{rows[-1][1]} and more"))
    actual = group_near_duplicates(
        documents(spark, rows), SimilarityParams(block_shingles=2000)
    )
    assert sorted_rows(actual) == sorted_rows(brute_force_near_dedup(rows, 5))
    assert len(candidate_ids[0]) == 200 and candidate_ids[1] == {199, 200}


def test_large_table_path_handles_edge_cases_and_exact_threshold(spark, shrink_limits):
    shrink_limits()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "a b", "A\tb", "b a", "É", "é"]
    texts += [prose(1, 104), prose(1, 84), prose(2, 104), prose(2, 83)]
    texts += [prose(3, 40_000), prose(3, 39_000)]
    rows = list(enumerate(texts))
    actual = group_near_duplicates(documents(spark, rows))
    assert sorted_rows(actual) == sorted_rows(brute_force_near_dedup(rows, 5))


def test_handles_null_and_duplicate_ids(spark):
    first, second = prose(1, 50), prose(2, 50)
    expected = [(1, first), (1, first), (None, first), (4, None)]
    docs = documents(spark, [*expected, (2, second), (3, first + " more"), (3, second)])
    result = drop_near_duplicates(with_conflicting_columns(docs, "kept pivot digest"))
    assert sorted_rows(result) == sorted_rows(row + ("mine",) * 3 for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_dedup(sample_texts(sample_dir), 2)
    assert sorted_rows(jobs.near_duplicates(spark, sample_dir)) == sorted_rows(expected)
