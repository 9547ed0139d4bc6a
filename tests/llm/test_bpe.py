import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from remitscope.llm import jobs
from remitscope.llm.bpe import BytePairCodec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_texts,
    sorted_rows,
    with_conflicting_columns,
    words,
)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def adversarial_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        *"aaeths'  \n\t.!1Σİé\x85\xa0\x1f\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        "'ll",
    ]
    mixed = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    planes = (range(0x3000), range(0xE000, 0x20000))
    unicode = ["".join(map(chr, rng.choices(plane, k=30))) for plane in planes * 100]
    repeats = [
        unit * n + "x" for unit in ("a", "!", "ha", "=-") for n in (2, 3, 63, 64, 301)
    ]
    long_words = ["".join(words(1, 8000)), "".join(rng.choices("ao", (9, 1), k=5000))]
    special = ["<|startoftext|>A<|endoftext|> b", "<|ENDOFTEXT|>", "<|endoftext"]
    return [*EDGE_CASE_TEXTS, *mixed, *unicode, *repeats, *long_words, *special]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    codec = BytePairCodec.load(vocabulary(name))
    tokenizer = Tokenizer.from_file(vocabulary(name))
    docs = with_conflicting_columns(
        documents(spark, ((None, text) for text in adversarial_texts())), "token_ids"
    )
    rows = (
        codec.encode(docs)
        .withColumn("decoded", codec.decode(col("token_ids")))
        .collect()
    )
    assert len(rows) == len(adversarial_texts())
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert name == jobs.VOCABULARY_FILE or row.decoded == (row.text or "")


def test_byte_pairs_absent_from_vocabulary_are_not_mergeable():
    path = vocabulary("byte_bpe_50k.json")
    tokens = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    pairs = {pair for token in tokens for pair in zip(token, token[1:])}
    joinable = BytePairCodec.load(path).joinable
    printable = range(33, 127)
    assert all(
        joinable[a, b] == ((chr(a), chr(b)) in pairs)
        for a in printable
        for b in printable
    )
    assert not joinable[ord("a"), ord(" ")]


def test_decode_handles_unknown_ids_and_invalid_utf8(spark):
    codec = BytePairCodec.load(vocabulary("byte_bpe_50k.json"))
    rows = [(None,), ([],), ([64, 10**6, -1, None, 65],), ([127],)]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(
        codec.decode(col("ids"))
    )
    assert [text for (text,) in decoded.collect()] == [
        None,
        "",
        "ab",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_encode_handles_empty_input_and_blank_text(spark):
    codec = jobs.load_codec()
    assert codec.encode(documents(spark, [])).collect() == []
    for text in (None, " "):
        assert codec.encode(documents(spark, [(1, text)])).first().token_ids == []


def test_load_rejects_unsupported_tokenizer_options(tmp_path):
    spec = json.loads(Path(vocabulary("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec.load(str(tmp_path / "random.json"))


def test_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(vocabulary(jobs.VOCABULARY_FILE))
    expected = []
    for doc_id, text in sample_texts(sample_dir):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert sorted_rows(jobs.document_tokens(spark, sample_dir)) == sorted_rows(expected)
