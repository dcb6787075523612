import random

import numpy as np
import pytest

from plaintscope.llm import hyperminhash, near_duplicates, queries
from plaintscope.llm.batches import map_groups
from plaintscope.llm.components import connected_components
from plaintscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from plaintscope.sources.scratch import Scratch
from tests.helpers import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text


def make_sketch_pairs(n_pairs, n_shared, n_unique):
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    sketch_ids = np.repeat(np.arange(n_pairs), n_shared + n_unique)
    return [
        hyperminhash.build_sketches(subset.ravel(), sketch_ids, n_pairs)
        for subset in (hashes[:, n_unique:], hashes[:, :-n_unique])
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 3 << 56 | 0b1_0110000001_1 << 39
    registers = hyperminhash.build_sketches(
        np.array([min_hash + (1 << 52), min_hash], np.uint64), np.zeros(2, int), 1
    )
    assert (
        registers[0, 3] == 3 << 10 | 0b0110000001 and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("shared, own", [(6, 1), (60, 10), (3000, 500)])
def test_pairs_at_threshold_have_accurate_estimates_and_share_a_band(shared, own):
    left, right = make_sketch_pairs(300, shared, own)
    estimate, _ = hyperminhash.estimate_jaccard(left, right, shared + own, shared + own)
    assert estimate.mean() == pytest.approx(0.75, abs=0.01)
    width = hyperminhash.band_width(0.75)
    assert (
        (hyperminhash.band_keys(left, width) == hyperminhash.band_keys(right, width))
        .any(axis=1)
        .all()
    )


def test_disjoint_sets_collide_at_expected_rate_and_share_no_band():
    left, right = make_sketch_pairs(4000, 0, 1000)
    collisions = np.count_nonzero((left == right) & (left > 0)) / len(left)
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(1000, 1000), rel=0.15
    )
    left, right = make_sketch_pairs(300, 0, 2)
    assert not (
        hyperminhash.band_keys(left, 5) == hyperminhash.band_keys(right, 5)
    ).any()


def test_connected_components_spanning_multiple_tasks(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 130)],
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    with Scratch(spark, "test") as scratch:
        roots = collect_rows(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"),
                scratch,
                links_per_task=20,
            )
        )
    assert roots == [
        *[(node, 0) for node in range(1, 40)],
        *[(n, 100) for n in (*range(101, 130), 199)],
        (401, 400),
    ]


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 60_000)
    docs = [
        *plain.EDGE_CASE_ROWS,
        (1, " ".join(words[:104])),
        (2, " ".join(words[:79])),
        (3, " ".join(words[110:214])),
        (4, " ".join(words[110:188])),
        *[
            (20 - step, " ".join(words[220 + 10 * step : 320 + 10 * step]))
            for step in range(8)
        ],
        (30, "TWICE  the\tsame row"),
        (31, "É twice"),
        (32, "é twice"),
        (40, long_text),
        (41, long_text[:200_000] + generate_text(3, 30_000)),
        (None, apply_random_edits(long_text, 500, 4)),
    ]
    actual = collect_rows(
        near_duplicate_groups(
            plain.with_conflicting_columns(make_documents_df(spark, docs))
        )
    )
    assert actual == sort_rows(plain.find_near_duplicate_groups(docs))
    assert {(2, 75, 1, False), (4, 74, 4, True), (20, 96, 13, False)} <= set(actual)


def test_large_cluster_with_outliers_matches_reference(spark):
    original = generate_text(5, 120)
    variants = [apply_random_edits(original, i % 7, i) for i in range(200)]
    docs = list(
        enumerate(
            [
                *variants,
                *[
                    apply_random_edits(variant, 2, -i)
                    for i, variant in enumerate(variants)
                ],
            ]
        )
    )
    expected = sort_rows(plain.find_near_duplicate_groups(docs))
    assert (
        collect_rows(
            near_duplicate_groups(make_documents_df(spark, docs), tile_bytes=60_000)
        )
        == expected
    )
    assert (
        len(
            {
                component
                for _, _, component, is_canonical in expected
                if not is_canonical
            }
        )
        > 20
    )


@pytest.mark.parametrize("own_words, n_twins", [(52, 3), (28, 0)])
def test_shared_boilerplate_does_not_inflate_tile_row_count(
    spark, monkeypatch, own_words, n_twins
):
    pages = [
        f"{generate_text('boilerplate', 140)} {generate_text(seed, own_words)}"
        for seed in range(600)
    ]
    docs = list(
        enumerate(
            [
                *pages,
                *[
                    apply_random_edits(page, 2, seed)
                    for seed, page in enumerate(pages[:n_twins])
                ],
            ]
        )
    )
    tile_row_counts = []

    def map_groups_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    actual = collect_rows(
        near_duplicate_groups(make_documents_df(spark, docs), tile_bytes=60_000)
    )
    assert actual == sort_rows(plain.find_near_duplicate_groups(docs))
    assert sum(not is_canonical for *_, is_canonical in actual) == n_twins and sum(
        tile_row_counts
    ) < 2 * len(docs)


def test_shingle_count_filter_keeps_pairs_exactly_at_threshold(spark):
    pages = [
        f"{generate_text('boilerplate', 94)} {generate_text(seed, 70)}"
        for seed in range(60)
    ]
    docs = list(enumerate([*pages, *[" ".join(page.split()[:124]) for page in pages]]))
    actual = collect_rows(
        near_duplicate_groups(make_documents_df(spark, docs), tile_bytes=10_000),
        "doc_id",
        "component_id",
    )
    assert actual == [(doc_id, doc_id % 60) for doc_id in range(120)]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(6, 100)
    docs = [
        (2, text),
        (1, text + " more"),
        (1, text + " more"),
        (1, text + " else"),
        (None, text),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        plain.with_conflicting_columns(make_documents_df(spark, docs))
    )
    assert collect_rows(deduplicated_df, "doc_id") == [(1,), (3,), (4,)]
    assert deduplicated_df.columns == ["doc_id", "text", *plain.INTERNAL_COLUMN_NAMES]
    plain.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert collect_rows(near_duplicate_groups(make_documents_df(spark, []))) == []


def test_sample_corpus(spark, sample_dir):
    expected = plain.find_near_duplicate_groups(
        plain.read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_rows(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == sort_rows(expected)
