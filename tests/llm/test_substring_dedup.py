import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitscope.llm import jobs
from remitscope.llm.substring_dedup import remove_repeated_passages
from remitscope.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_texts,
    sorted_rows,
    with_conflicting_columns,
)


def assert_valid_suffix_array(text: bytes) -> None:
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [b"", *(text[start:] for start in order)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert permuted_lcp_array(data, order)[order].tolist() == expected_lcp


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60), st.integers(1, 5))
def test_induced_sorting_matches_naive_sorting(symbols, copies):
    assert_valid_suffix_array(bytes(symbols) * copies)


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    shorter, longer = b"b", b"a"
    while len(longer) < 2000:
        shorter, longer = longer, longer + shorter
    assert_valid_suffix_array(longer)


def brute_force_substring_dedup(rows, min_bytes=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1) if doc_id is not None else ():
            if first_doc_ids[text[start : start + min_bytes]] < doc_id:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans, kept_bytes, start = [], b"", 0
        for is_duplicate, run in groupby(duplicate_mask):
            end = start + len(list(run))
            if is_duplicate:
                spans.append((start, end))
            else:
                kept_bytes += text[start:end]
            start = end
        yield doc_id, len(text), spans, kept_bytes


def cut(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return sorted_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 20_000, "crowded": 3}, {"min_bytes": 9, "crowded": 20}],
)
def test_edge_case_rows_match_brute_force(spark, options):
    rng = random.Random(1)
    source = prose(1, 600) + " größer 日本語" * 9
    starts_per_doc = [[rng.randrange(len(source)) for _ in range(4)] for _ in range(60)]
    spliced = [
        "".join(source[i : i + rng.randint(30, 130)] for i in starts)
        for starts in starts_per_doc
    ]
    texts = [
        *spliced,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(2, 12_000) + source,
        "a" * 49,
        "a" * 50,
    ]
    rows = [(7 * index % 101 - 50, text) for index, text in enumerate(texts)]
    rows += [rows[3], (rows[3][0], source), (None, source), (2**63 - 1, source)]
    docs = with_conflicting_columns(
        documents(spark, rows), "block destination kept spans"
    )
    assert cut(docs, **options) == sorted_rows(
        brute_force_substring_dedup(rows, options.get("min_bytes", 50))
    )


def test_handles_megabytes_of_periodic_text(spark):
    rows = [(1, "ab" * 40), (2, "a" * 2_000_000 + "ab" * 500_000), (3, "a" * 60 + "!")]
    assert cut(documents(spark, rows)) == [
        (1, 80, [], b"ab" * 40),
        (2, 3_000_000, [(2_000_000, 3_000_000)], b"a" * 2_000_000),
        (3, 61, [(0, 60)], b"!"),
    ]


@pytest.mark.parametrize("length", [8, 50, 200])
def test_deduplicates_excerpts_when_source_document_is_duplicated(spark, length):
    source = prose(7, 4000)
    rows = [(5, source), (6, source), (9, source[:7000] + "?" + source[7001:])]
    rows += [
        (1, f"<{source[900 : 900 + length]}>"),
        (2, f"<{source[3000 : 2999 + length]}>"),
    ]
    rows += [
        (20 + start, f"<{source[start : start + length]}>")
        for start in range(5000, 25_000, 997)
    ]
    result = cut(documents(spark, rows), min_bytes=length, block_bytes=50_000)
    assert result == sorted_rows(brute_force_substring_dedup(rows, length))


def test_ignores_repeats_within_a_document_or_spanning_document_boundaries(spark):
    left = prose(3, 30)[:40]
    right = prose(4, 30)[:40]
    repeated = prose(5, 30)
    rows = [
        (1, left),
        (2, right),
        (3, f"{left}\n{right}"),
        (4, left + right),
        (5, repeated * 2),
    ]
    assert all(not spans for _, _, spans, _ in cut(documents(spark, rows)))


def test_splitting_a_multibyte_character_leaves_valid_text(spark):
    prefix = prose(6, 20)
    result = remove_repeated_passages(
        documents(spark, [(1, prefix + "é"), (2, prefix + "è!")])
    )
    row = result.filter("doc_id = 2").first()
    assert (bytes(row.kept), row.kept_text) == (b"\xa8!", "\N{REPLACEMENT CHARACTER}!")


def test_empty_input_returns_no_rows(spark):
    assert cut(documents(spark, [])) == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = (
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_substring_dedup(
            sample_texts(sample_dir)
        )
    )
    assert sorted_rows(jobs.repeated_passages(spark, sample_dir)) == sorted_rows(
        expected
    )
