"""Read, build and write WARC 1.1 records (ISO 28500).

Each record is a row with a ``header`` (the text from the version line to the last field) and a
binary content ``block``. Both are preserved exactly as read.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    to_json,
)

from remitscope.llm.documents import BATCH_BYTES, limit_arrow_batch_size
from remitscope.sources.storage import list_folder, rename

CRLF = "\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
        "defect": pa.string(),
    }
)
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)


def field(name: str) -> Column:
    """Extract the first value of a ``header`` field by case-insensitive name, or null if absent."""
    value = regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def digest(content: Column) -> Column:
    """Return the SHA-256 digest of ``content`` as ``sha256:<hex>``."""
    return concat(lit("sha256:"), sha2(content, 256))


def record_id(*parts: Column) -> Column:
    """Derive a deterministic version 8 UUID from ``parts``, so ids are stable across retries."""
    hashed = sha2(to_json(array(*(part.cast("string") for part in parts))), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hashed, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def make_header(fields: Mapping[str, Column], block: Column) -> Column:
    """Build the WARC header for ``block``, adding ``Content-Length`` and omitting null fields.

    Line breaks in values are percent-encoded to prevent header injection.
    """

    def format_field(name: str, value: Column) -> Column:
        for character, escape in (("\r", "%0D"), ("\n", "%0A")):
            value = replace(value, lit(character), lit(escape))
        return concat(lit(f"{name}: "), value)

    fields = {**fields, "Content-Length": octet_length(block).cast("string")}
    return concat_ws(
        CRLF, lit("WARC/1.1"), *(format_field(*item) for item in fields.items())
    )


def write_warc(
    records: DataFrame,
    folder: str,
    compression: str = "gzip",
    max_records_per_file: int = 10_000,
) -> None:
    """Write WARC files of at most ``max_records_per_file`` records to a new ``folder``.

    With ``"gzip"``, files end in ``.warc.gz`` and each record is a separate gzip member, which
    allows indexed random access. With ``"none"``, they end in ``.warc``. Files get these extensions
    only after Spark's text writer has committed each task exactly once. Rows with a null header are
    skipped, and a null block is treated as empty.
    """
    if compression not in _SUFFIXES:
        raise ValueError(f"compression must be one of {', '.join(_SUFFIXES)}")
    spark = records.sparkSession
    header_bytes = concat("header", lit(2 * CRLF)).cast("binary")
    content = concat(header_bytes, coalesce("block", lit(b"")))
    separator = 2 * CRLF
    if compression == "gzip":
        limit_arrow_batch_size(spark)
        content = arrow_udf(_to_truncated_gzip_members, "binary")(content)
        separator = "\0"
    writer = records.filter("header IS NOT NULL").select(content.cast("string")).write
    writer.option("maxRecordsPerFile", max_records_per_file).text(
        folder, "none", lineSep=separator
    )
    for name in list_folder(spark, folder):
        if name.endswith(".txt"):
            path = f"{folder}/{name}"
            rename(spark, path, path.removesuffix(".txt") + _SUFFIXES[compression])


def _to_truncated_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which the text writer adds back.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MB or more, so an empty gzip member is appended to supply the zero.
    """
    terminator, members = (2 * CRLF).encode(), []
    for record in records:
        member = gzip.compress(record.as_py() + terminator, compresslevel=6, mtime=0)
        if member[-1]:
            member += gzip.compress(b"", mtime=0)
        members.append(member[:-1])
    return pa.array(members, pa.binary())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files at ``path``, with ``file`` and ``offset``.

    A task loads the raw file into memory and decompresses it record by record. Corrupt input
    produces a row with a ``defect``: ``stray_bytes`` between records, ``no_length``, ``truncated``,
    or ``unreadable`` for the rest of a broken gzip stream. Parsing resumes at the next version line.
    """
    limit_arrow_batch_size(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "file string, offset bigint, header string, block binary, defect string"
    return files.mapInArrow(_read_files, schema)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream)
            for offset, header, block, defect in _split_records(stream):
                rows.append((path, offset, header, block, defect))
                buffered_bytes += len(header or "") + len(block or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _split_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, str | None, bytes | None, str | None]]:
    offset, skipping = 0, False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if not _VERSION.fullmatch(line):
                if line.strip() and not skipping:
                    skipping = True
                    yield start, None, None, "stray_bytes"
                continue
            header_bytes = bytearray(line)
            while (line := stream.readline()).strip():
                header_bytes += line
            length_match = _LENGTH.search(header_bytes)
            block = _read_up_to(stream, int(length_match[1])) if length_match else b""
            offset, skipping = (
                start + len(header_bytes) + len(line) + len(block),
                not length_match,
            )
            defect = (
                "truncated"
                if length_match and len(block) < int(length_match[1])
                else None
            )
            header = header_bytes.rstrip(b"\r\n").decode(errors="replace")
            yield start, header, block, defect if length_match else "no_length"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None, None, "unreadable"


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
