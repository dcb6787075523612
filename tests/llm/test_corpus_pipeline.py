import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.helpers import collect_rows, write_tables
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text

LEAK = generate_text("leak", 20)
PASSAGE = generate_text("passage", 90)


def make_corpus_df(spark, docs):
    return make_documents_df(spark, docs).withColumns(
        {"lang": lit("xx"), "n_chars": length("text").cast("long")}
    )


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path, benchmark=pa.table({"item_id": [1], "text": [LEAK]}))


def test_each_stage_transforms_previous_stage_output(spark, folder):
    texts = {
        1: generate_text(1, 200),
        2: generate_text(1, 200),
        3: generate_text(1, 199),
        4: f"{generate_text(4, 200)}:{PASSAGE}",
        5: f"{PASSAGE};{generate_text(5, 200)}",
        6: f"{generate_text(6, 200)} {LEAK}",
        7: "12 34 56",
        8: generate_text(8, 100_000),
    }
    docs_df = plain.with_conflicting_columns(
        make_corpus_df(spark, [*texts.items(), *plain.EDGE_CASE_ROWS])
    )
    columns, outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        outputs.append(docs_df := spark.read.parquet(f"{folder}/{name}"))

    assert [
        [doc_id for (doc_id,) in collect_rows(output_df, "doc_id")]
        for output_df in outputs
    ] == [
        [None, 1, 2, 3, 4, 5, 6, 8, 9005, 9005, 9005],
        [None, 1, 4, 5, 6, 8, 9005, 9005],
        [None, 1, 4, 5, 6, 8, 9005, 9005],
        [None, 1, 4, 5, 8, 9005, 9005],
        [None, 1, 4, 5, 8, 9005, 9005],
    ]
    expected_texts = {
        1: texts[1],
        4: texts[4].replace(PASSAGE, ""),
        5: texts[5].replace(PASSAGE, ""),
        8: texts[8],
    }
    assert collect_rows(outputs[3].filter("doc_id < 9"), "doc_id", "n_chars") == [
        (doc_id, len(text)) for doc_id, text in expected_texts.items()
    ]
    decoded_hashes = collect_rows(
        outputs[4].filter("doc_id < 9"), "doc_id", "decoded_sha256"
    )
    assert decoded_hashes == [
        (doc_id, plain.sha256(text)) for doc_id, text in expected_texts.items()
    ]
    plain.assert_conflicting_columns_preserved(outputs[3])


def test_empty_corpus(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert collect_rows(result_df) == [] and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
