import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plaintscope.llm import bpe, queries
from tests.helpers import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.default_vocabulary(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def test_merges_by_rank_then_position_and_skips_stale_entries():
    a, b, c = b"abc"
    merges = {(b, c): (0, 300), (a, b): (1, 301), (a, a): (2, 302), (a, 300): (3, 303)}
    vocabulary = bpe.Vocabulary([], list(range(256)), merges, {})
    expected = {
        b"": [],
        b"abc": [303],
        b"aaa": [302, a],
        b"aabab": [a, 301, 301],
        b"aabc": [302, 300],
    }
    assert {piece: bpe.merge_piece(piece, vocabulary) for piece in expected} == expected


def test_token_ids_match_tokenizers_library(spark, vocabulary, tokenizer):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0'sStdé文½٣7.!",
        *map(chr, (0x301, 0x2028, 0xFEFF, 0x1F600)),
    ]
    fragments += ["'ll", "  ", "the", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    docs = [
        *plain.EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                "a" * 100_001,
                " " * 5000 + "x",
                generate_text(1, 200_000, "etaoin"),
            ]
        ),
    ]
    encoded = bpe.encode(make_documents_df(spark, docs), vocabulary, round_trip=True)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in docs
    ]
    assert collect_rows(encoded, "doc_id", "token_ids", "decoded_text") == sort_rows(
        expected
    )


def test_decodes_arbitrary_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(1)
    sequences = [rng.choices([*range(90, 300), 50256, 60000], k=12) for _ in range(200)]
    df = spark.createDataFrame(
        list(enumerate([*sequences, None, [], [None, -1, 64]])),
        "n int, token_ids array<int>",
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_rows(bpe.decode(df, vocabulary), "n", "decoded_text") == list(
        enumerate([*expected, "", "", "a"])
    )


def test_preserves_other_columns_and_handles_empty_input(spark, vocabulary):
    docs = plain.with_conflicting_columns(
        make_documents_df(spark, [(1, "Hello world")])
    ).withColumn("token_ids", lit("old"))
    encoded = bpe.encode(docs, vocabulary)
    assert collect_rows(encoded, "token_ids") == [([15496, 995],)]
    plain.assert_conflicting_columns_preserved(encoded)
    assert (
        collect_rows(
            bpe.decode(bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_round_trips_sample_corpus(spark, sample_dir, tokenizer):
    expected = [
        (doc_id, len(ids), plain.sha256(",".join(map(str, ids))), plain.sha256(text))
        for doc_id, text in plain.read_table_rows(
            sample_dir, "documents", "doc_id", "text"
        )
        for ids in [tokenizer.encode(text, add_special_tokens=False).ids]
    ]
    assert collect_rows(queries.token_round_trips(spark, sample_dir)) == sort_rows(
        expected
    )
