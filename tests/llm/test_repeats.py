import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import array, transform

from plaintscope.llm import queries, suffix_sort
from plaintscope.llm.repeats import remove_repeats, deduplicate_substrings
from tests.helpers import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text


def assert_matches_brute_force(spark, docs, length, **options):
    result_df = remove_repeats(make_documents_df(spark, docs), length, **options)
    spans = transform("removed_spans", lambda span: array(span.start, span.end))
    assert collect_rows(result_df, "doc_id", spans, "kept_bytes") == sort_rows(
        plain.remove_repeated_spans(docs, length)
    )


@pytest.mark.parametrize("depth", [1, 2, 7, 40])
def test_suffixes_are_sorted_within_their_groups(depth):
    rng = np.random.default_rng(depth)
    data = rng.choice(np.frombuffer(b"aaaaab\xff", np.uint8), 700)
    starts = np.arange(len(data) - depth + 1)
    groups = rng.integers(5, size=len(starts))
    order, lcp_lengths = suffix_sort.sort_suffixes(data, starts, groups, depth)

    keys = [(groups[start], data[start : start + depth].tobytes()) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    expected_lengths = [
        len(os.path.commonprefix([a[1], b[1]])) * (a[0] == b[0])
        for a, b in zip(keys, keys[1:])
    ]
    assert list(lcp_lengths) == [0, *expected_lengths]


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    verification_results = []
    original_verify = suffix_sort._verified_overlaps

    def verify_spy(*args):
        verification_results.append(original_verify(*args))
        return verification_results[-1]

    monkeypatch.setattr(suffix_sort, "_verified_overlaps", verify_spy)
    for seed in range(20):
        data = np.random.default_rng(seed).integers(3, size=40, dtype=np.uint8)
        order, _ = suffix_sort.sort_suffixes(
            data, np.arange(25), np.zeros(25, int), 16, modulus=257
        )
        prefixes = [data[start : start + 16].tobytes() for start in order]
        assert prefixes == sorted(prefixes) and len(set(order)) == 25
    assert any(result is None for result in verification_results)


def test_removes_only_repeats_meeting_minimum_length(spark):
    passage = generate_text(1, 200)
    docs = [
        (1, f"<{passage[:400]}>"),
        (2, f"[[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, passage[500:899]),
    ]
    actual = collect_rows(
        remove_repeats(make_documents_df(spark, docs)), "doc_id", "kept_bytes"
    )
    assert actual == [
        (1, b"<>"),
        (2, b"[[]"),
        (3, docs[2][1].encode()),
        (4, docs[3][1].encode()),
    ]


def test_edge_case_long_and_periodic_texts(spark):
    long_text = generate_text(2, 30_000)
    passage = generate_text(3, 120, "aäb文")
    docs = [
        *plain.EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text[32_500:33_100] + "!" + long_text[-450:]),
        (3, "a" * 100_000),
        (4, "b" * 401),
        (5, "c" * 400),
        (6, "start " + "=-*" * 20_000 + " end"),
        (7, f"{passage} between {passage}"),
        (8, generate_text(4, 100)[:300]),
        (9, generate_text(4, 100)[300:]),
        (10, generate_text(4, 100)),
        *[(11, generate_text(5, 100))] * 2,
        (None, generate_text(6, 100) + passage),
    ]
    assert_matches_brute_force(spark, docs, 400)


@pytest.mark.parametrize("length, max_bucket", [(1, 256), (9, 256), (40, 2)])
def test_skewed_buckets_match_brute_force(spark, length, max_bucket):
    rng = random.Random(length)
    passages = [
        generate_text(seed, 20)[:size]
        for seed, size in enumerate([21, 30, 38, 39, 40, 41, 90])
    ]
    docs = [
        (
            doc_id,
            "".join(
                rng.choice([*passages, generate_text(rng.random(), 2, "ab")])
                for _ in range(4)
            ),
        )
        for doc_id in range(150)
    ]
    docs += [(150, "z" * 300 + "é"), (151, "ü" + "z" * 50)]
    assert_matches_brute_force(spark, docs, length, max_bucket=max_bucket)


def test_deduplication_respects_utf8_boundaries_and_preserves_other_columns(spark):
    passage = generate_text(7, 100)
    docs = [
        (1, f"one é{passage}ä one"),
        (2, f"two ©{passage}ö two"),
        (3, f"{passage}\n"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = deduplicate_substrings(
        plain.with_conflicting_columns(make_documents_df(spark, docs))
    )
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (1, "one  one"),
        (2, "two  two"),
        (4, None),
        (5, ""),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", *plain.INTERNAL_COLUMN_NAMES]
    plain.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert collect_rows(remove_repeats(make_documents_df(spark, []))) == []


def test_sample_corpus(spark, sample_dir):
    docs = plain.read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            plain.sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            docs, plain.remove_repeated_spans(docs, 400)
        )
    ]
    assert collect_rows(queries.repeated_passages(spark, sample_dir)) == sort_rows(
        expected
    )
