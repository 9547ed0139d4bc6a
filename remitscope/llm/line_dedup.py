"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences.

Uses only built-in Spark functions. Lines are shuffled only as 128-bit hashes. The positions to
drop are then joined back to the documents, and each text is rebuilt within its partition.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from remitscope.llm.documents import (
    temp_column_name,
    stored,
    sanitized_text,
    join_document_results,
)
from remitscope.llm.texts import WHITE_SPACE
from remitscope.operators.lookup import lookup
from remitscope.sources.scratch import scratch_table


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that appear in at least ``min_documents`` distinct documents.

    Texts are split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing
    A to Z; normalized lines shorter than ``min_chars`` are always kept. With ``keep_first``, the
    smallest ``doc_id`` containing a line keeps all its occurrences. ``n_lines`` is the original
    line count and ``n_dropped`` is the number of lines removed.

    All rows are preserved, as are other columns unless their names collide with the two new ones.
    A null text counts as one empty line and stays null. Rows that share an id count as one
    document, rows with a null id are excluded from deduplication, and empty input yields empty
    output. Texts are never truncated, and processing time is linear in the number of lines.
    """
    lines = scratch_table(_hashed_lines(docs, min_chars))
    common_lines = (
        lines.groupBy("line_hash")
        .agg(
            count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_id"),
        )
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    drop_condition = "doc_id > first_id" if keep_first else "first_id IS NOT NULL"
    drop_positions = (
        lookup(lines, stored(common_lines), ["line_hash"])
        .filter(drop_condition)
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("positions"))
    )
    return _reassemble(docs, drop_positions)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = posexplode(split("text", "\n")).alias("position", "line")
    return (
        docs.filter("doc_id IS NOT NULL")
        .select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            sanitized_text().alias("text"),
        )
        .select("doc_id", "text_hash", lines)
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_chars)
        .withColumn(
            "line_hash", unhex(sha2(_lower_ascii(col("line")), 256).substr(1, 32))
        )
        .drop("line")
    )


def _lower_ascii(line: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate``, but the two are equivalent only for ASCII text.
    """
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(line) == octet_length(line), lower(line)).otherwise(translated)


def _reassemble(docs: DataFrame, drop_positions: DataFrame) -> DataFrame:
    result_col = temp_column_name()
    lines_col = temp_column_name()
    positions = col(result_col)["positions"]
    keep_positions = array_except(sequence(lit(0), size(lines_col) - 1), positions)
    deduplicated_text = array_join(
        transform(keep_positions, lambda position: col(lines_col)[position]), "\n"
    )
    output_columns = {
        "text": when(positions.isNull(), col("text")).otherwise(deduplicated_text),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": coalesce(array_size(positions), lit(0)).cast("bigint"),
    }
    return (
        join_document_results(docs, drop_positions, result_col)
        .withColumn(lines_col, split(sanitized_text(), "\n"))
        .withColumns(output_columns)
        .drop(result_col, lines_col)
    )
