"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 !?",
    "ÉCOLE école İstanbul ΟΔΥΣΣΕΥΣ Straße e\N{COMBINING ACUTE ACCENT} 日本語のテキスト 🙂🙂",
    "no\N{NO-BREAK SPACE} break\N{LINE SEPARATOR} here\x00 \x1c \x85 it's I'LL  'd",
    "a" * 3000,
    "ab " * 2000,
]


def words(seed: int, count: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def documents(spark: SparkSession, rows, id_col: str = "doc_id") -> DataFrame:
    """Create a DataFrame with three partitions from (id, text) pairs."""
    rows = [{id_col: row_id, "text": text} for row_id, text in rows]
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)


def with_conflicting_columns(docs: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return docs.withColumns({name: lit("mine") for name in names.split()})


def sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def sample_texts(sample_dir: str) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in sample_rows(sample_dir)]


def sorted_rows(rows) -> list[tuple]:
    """Return rows as a sorted list of tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
