"""Derive metadata and plain-text records from the responses in a web archive, without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    lower,
    md5,
    struct,
    to_json,
    when,
)

from remitscope.llm.documents import limit_arrow_batch_size
from remitscope.llm.warc import digest, field, make_header, record_id
from remitscope.llm.web_pages import read_response

_PAGE_SCHEMA = (
    "status int, headers array<struct<name: string, value: string>>, payload_start int, "
    "title string, links array<string>, text string"
)
_PAGE_ARROW_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload_start": pa.int32(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
    }
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response, plus a ``conversion`` record if it has text.

    The metadata block is JSON containing the response's original WARC and HTTP headers, its
    digests, and the page title and links. Declared digests are reused and missing ones are
    computed. The conversion block is the visible text in UTF-8. Both records reference the response
    in ``WARC-Refers-To`` and copy its target URI and date. The metadata record references the
    conversion in ``WARC-Concurrent-To``. Ids are derived from the response, so reruns are
    byte-identical and duplicate responses produce duplicate records.

    Rows of other types or with a null header are skipped. A null block is treated as empty, a
    missing response id is derived from the content, and a missing target URI or date is omitted.
    Other columns are ignored, and empty input produces empty output. The result can be passed
    directly to ``write_warc``.
    """
    limit_arrow_batch_size(records.sparkSession)
    responses = (
        records.select("header", coalesce("block", lit(b"")).alias("block"))
        .filter(lower(field("WARC-Type")) == "response")
        .withColumn("page", arrow_udf(_read_pages, _PAGE_SCHEMA)("block"))
    )
    payload = expr("substring(block, page.payload_start + 1)")
    parsed_responses = responses.select(
        coalesce(field("WARC-Record-ID"), record_id(col("header"), md5("block"))).alias(
            "refers_to"
        ),
        field("WARC-Target-URI").alias("target_uri"),
        field("WARC-Date").alias("date"),
        coalesce(field("WARC-Block-Digest"), digest(col("block"))).alias(
            "source_digest"
        ),
        coalesce(field("WARC-Payload-Digest"), digest(payload)).alias(
            "source_payload_digest"
        ),
        col("header").alias("source_header"),
        "page",
    )
    metadata = struct(
        col("source_header").alias("warc_header"),
        col("source_digest").alias("block_digest"),
        col("source_payload_digest").alias("payload_digest"),
        col("page.status").alias("http_status"),
        col("page.headers").alias("http_headers"),
        "page.title",
        "page.links",
    )
    derivative_structs = array(
        _derivative_struct("metadata", "application/json", to_json(metadata)),
        _derivative_struct("conversion", "text/plain; charset=utf-8", col("page.text")),
    )
    derivatives = (
        parsed_responses.withColumn("has_text", col("page.text").isNotNull())
        .select("*", inline(derivative_structs))
        .filter("block IS NOT NULL")
        .withColumn("record_id", record_id(col("warc_type"), col("refers_to")))
        .withColumn("block_digest", digest(col("block")))
    )
    conversion_id = record_id(lit("conversion"), col("refers_to"))
    header_fields = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": when(
            expr("warc_type = 'metadata' AND has_text"), conversion_id
        ),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
    }
    return derivatives.select(
        "record_id",
        "warc_type",
        "refers_to",
        "target_uri",
        "source_payload_digest",
        "block_digest",
        make_header(header_fields, col("block")).alias("header"),
        "block",
    )


def _derivative_struct(warc_type: str, content_type: str, content: Column) -> Column:
    return struct(
        lit(warc_type).alias("warc_type"),
        lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )


def _read_pages(blocks: pa.Array) -> pa.Array:
    return pa.array(
        list(map(read_response, blocks.to_numpy(zero_copy_only=False))),
        _PAGE_ARROW_TYPE,
    )
