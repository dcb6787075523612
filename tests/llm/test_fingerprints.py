import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from plaintscope.llm.fingerprints import fingerprint_similarity, with_fingerprints
from tests.helpers import collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text


def generalised_jaccard(left, right):
    left, right = (
        Counter(
            {word: 1 + math.log(count) for word, count in Counter(text.split()).items()}
        )
        for text in (left, right)
    )
    return (left & right).total() / (left | right).total()


def estimate_similarities(spark, pairs, n_samples):
    df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "n int, a string, b string",
    )
    df = with_fingerprints(df, {"a": "a", "b": "b"}, n_samples)
    return [
        similarity
        for _, similarity in collect_rows(
            df, "n", fingerprint_similarity(col("a"), col("b"))
        )
    ]


def test_collision_rate_approximates_generalised_jaccard(spark):
    pairs = [
        ("word", "word " * 7),
        ("x " * 50 + "y", "x " + "y " * 50),
        ("x y z", "z y x"),
        (generate_text(1, 300), generate_text(1, 150) + " " + generate_text(2, 150)),
        (generate_text(1, 80), " ".join([generate_text(1, 60)] * 3)),
        (generate_text(1, 50, "abc"), generate_text(1, 50, "xyz")),
    ]
    expected = [generalised_jaccard(*pair) for pair in pairs]
    assert estimate_similarities(spark, pairs, 8192) == pytest.approx(
        expected, abs=0.02
    )


def test_long_text_is_not_truncated(spark):
    pair = generate_text(3, 200_000), generate_text(3, 100_000) + " " + generate_text(
        4, 100_000
    )
    assert estimate_similarities(spark, [pair], 256) == pytest.approx(
        [generalised_jaccard(*pair)], abs=0.1
    )


def test_edge_case_fingerprints_are_independent_of_other_rows(spark):
    fingerprinted_df = with_fingerprints(
        plain.with_conflicting_columns(make_documents_df(spark, plain.EDGE_CASE_ROWS))
    )
    actual = collect_rows(fingerprinted_df, "text", "fingerprint")
    assert len(actual) == len(plain.EDGE_CASE_ROWS) and len(set(actual)) == len(
        {text for _, text in plain.EDGE_CASE_ROWS}
    )
    assert {text for text, fingerprint in actual if fingerprint == "f" * 512} == {
        None,
        "",
        " \t\n",
    }
    combined_df = make_documents_df(
        spark, [(1, generate_text(5, 500) + " row row"), *plain.EDGE_CASE_ROWS]
    ).coalesce(1)
    assert set(actual) < set(
        collect_rows(with_fingerprints(combined_df), "text", "fingerprint")
    )
    plain.assert_conflicting_columns_preserved(fingerprinted_df)


def test_empty_table_and_null_fingerprint(spark):
    assert collect_rows(with_fingerprints(make_documents_df(spark, []))) == []
    assert collect_rows(
        spark.range(1), fingerprint_similarity(lit("00ff"), lit(None).cast("string"))
    ) == [(None,)]
