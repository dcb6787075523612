import random

import numpy as np
import pytest

from plaintscope.llm import queries, wu_manber
from plaintscope.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_brute_force(spark, docs, items, window=10, **options):
    result_df = find_contamination(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, items),
        window,
        **options,
    )
    expected = [
        (*row, bool(row[2])) for row in plain.contamination(docs, items, window)
    ]
    assert collect_rows(result_df.drop("text")) == sort_rows(expected)


@pytest.mark.parametrize(
    "length, n_symbols", [(1, 50), (2, 9), (4, 3), (10, 2), (10, 1000)]
)
def test_wu_manber_finds_all_occurrences(length, n_symbols):
    rng = np.random.default_rng(length)
    text = rng.integers(n_symbols, size=3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.vstack(
        [windows[[0, 127, 128, -1]], rng.integers(n_symbols, size=(30, length))]
    )
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(
        zip(*wu_manber.search(text, wu_manber.build_tables(patterns)))
    ) == list(map(tuple, expected))


def test_edge_case_documents_and_benchmark_items(spark):
    words = generate_text(1, 30).split()
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[:12])),
        (9, "same ROW"),
        (None, "ünïcödé"),
        (1, None),
        (2, "?"),
    ]
    docs = [
        *plain.EDGE_CASE_ROWS,
        (1, ", ".join(words[:10]).upper()),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:18])),
        (4, generate_text(2, 300_000) + " " + " ".join(words[15:])),
    ]
    assert_matches_brute_force(spark, docs, [*items, items[0]])


def test_benchmark_split_into_multiple_blocks(spark):
    rng = random.Random(0)
    docs, items = (
        [
            (row_id, " ".join(rng.choices("abcd", k=rng.randint(3, max_words))))
            for row_id in range(40)
        ]
        for max_words in (60, 12)
    )
    assert_matches_brute_force(spark, docs, items, window=5, block_bytes=250)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = plain.with_conflicting_columns(
        make_documents_df(spark, [(1, "a leaked answer here"), (2, "clean"), (3, None)])
    )
    clean_df = drop_contaminated(
        docs_df,
        plain.with_conflicting_columns(
            make_benchmark_df(spark, [(1, "leaked answer")])
        ),
    )
    assert (
        collect_rows(clean_df, "doc_id", "text") == [(2, "clean"), (3, None)]
        and clean_df.columns == docs_df.columns
    )
    plain.assert_conflicting_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")])
    assert_matches_brute_force(spark, plain.EDGE_CASE_ROWS, [])


def test_sample_corpus(spark, sample_dir):
    docs = plain.read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = plain.read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(matches),
            plain.sha256(",".join(matches)),
            bool(hits),
        )
        for doc_id, n_words, hits, matches in plain.contamination(docs, items)
    ]
    assert collect_rows(queries.benchmark_overlap(spark, sample_dir)) == sort_rows(
        expected
    )
