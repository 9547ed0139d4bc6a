"""Compute quality signals that measure how much a text resembles prose, in a single pass."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from remitscope.llm.documents import Fields, with_text_metrics
from remitscope.llm.texts import (
    WHITE_SPACE,
    Texts,
    Tokens,
    ascii_char_mask,
    mix64,
    char_class_mask,
)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
)


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns and a ``base_failed`` flag for too short or repetitive texts.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_word_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an
    earlier one. ``n_repeat_words`` counts words covered by a trigram that occurs more than once in
    the text. Words and lines are compared by 64-bit hashes.

    Each row is measured independently and without truncation. All counts are 0 for null or empty
    text. Other columns pass through unless their names collide with the new ones. Empty input
    returns empty output.
    """
    signals = with_text_metrics(
        docs, _count, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return signals.withColumn("base_failed", expr(failed_expr))


def _count(column: pa.Array) -> Fields:
    texts = Texts.of(column)
    code_points, char_offsets = texts.code_points()
    is_space = ascii_char_mask(texts.data, WHITE_SPACE)
    words = texts.tokens(~is_space)
    lines = texts.tokens(texts.data != ord("\n"))
    has_word = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words.starts))
        > 0
    )
    is_duplicate = pd.Index(lines.hashes ^ mix64(lines.rows)).duplicated()

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    char_counts = np.diff(char_offsets)
    return {
        "n_words": words.counts,
        "word_chars": char_counts - count_per_text(is_space, texts.offsets),
        "n_symbols": count_per_text(
            ascii_char_mask(texts.data, SYMBOLS), texts.offsets
        ),
        "n_dup_lines": count_per_text(has_word & is_duplicate, lines.offsets),
        "n_repeat_words": count_per_text(_in_repeated_window(words), words.offsets),
        "n_word_lines": count_per_text(has_word, lines.offsets),
        "n_letters": char_counts
        - count_per_text(
            ~char_class_mask(code_points, np.strings.isalpha), char_offsets
        ),
        "n_capitals": count_per_text(
            char_class_mask(code_points, np.strings.isupper), char_offsets
        ),
        "n_digits": count_per_text(
            char_class_mask(code_points, np.strings.isdecimal), char_offsets
        ),
    }


def _in_repeated_window(words: Tokens) -> np.ndarray:
    starts, hashes = words.windows(range(3))
    repeat_starts = starts[
        pd.Index(hashes ^ mix64(words.rows[starts])).duplicated(keep=False)
    ]
    mask = np.zeros(len(words.hashes), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask
