import random

import pytest
from pyspark.sql.functions import inline

from plaintscope.llm import queries
from plaintscope.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.helpers import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.plain import alphanumeric_words, make_documents_df


def brute_force_matches(docs, threshold, stride=24):
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        for start in range(0, max(len(words) - stride, 1), stride):
            block = set(words[start : start + 2 * stride])
            for label, wording, excluded_words in TEMPLATES:
                template_words = set(alphanumeric_words(wording))
                if (
                    containment := len(block & template_words) / len(template_words)
                ) >= threshold and block.isdisjoint(excluded_words.split()):
                    yield doc_id, start, label, containment


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def generate_noisy_notices():
        words = " ".join(
            template.wording for template in rng.sample(TEMPLATES, rng.randint(1, 5))
        ).split()
        return " ".join(
            rng.choices([word, "filler " * rng.randrange(9)], [9, 1])[0]
            for word in words
        )

    docs = [(doc_id, generate_noisy_notices()) for doc_id in range(200)]
    matches_df = scan_licenses(make_documents_df(spark, docs), threshold).select(
        "doc_id", inline("matches")
    )
    assert collect_rows(matches_df) == sort_rows(brute_force_matches(docs, threshold))


def test_match_positions_labels_and_edge_cases(spark):
    docs = [
        (1, "Released UNDER the\nMIT-license; also cc by nc, cc by nc."),
        (2, "under the GNU Lesser General Public License"),
        (3, "x " * 300_000 + "Apache License, Version 2.0. All rights reserved."),
        (4, TEMPLATES[1].wording.replace("person", "party")),
        (5, "ücc by nc under the MİT license"),
    ]
    actual = collect_rows(
        scan_licenses(
            plain.with_conflicting_columns(
                make_documents_df(spark, [*docs, *plain.EDGE_CASE_ROWS])
            )
        ).drop("matches")
    )
    assert actual == sort_rows(
        [
            (1, 12, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
            (2, 7, 0, None, None, "", "lgpl", 1.0),
            (
                3,
                300_008,
                1,
                300_000,
                300_000,
                "apache-2",
                "all-rights-reserved,apache-2",
                1.0,
            ),
            (4, 20, 0, None, None, "", "mit", 18 / 19),
            (5, 7, 0, None, None, "", "", 0.0),
            *[
                (doc_id, len(alphanumeric_words(text)), 0, None, None, "", "", 0.0)
                for doc_id, text in plain.EDGE_CASE_ROWS
            ],
        ]
    )


def test_empty_table(spark):
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in plain.read_table_rows(
        sample_dir, "documents", "doc_id", "text"
    ):
        words = alphanumeric_words(text)
        labels_by_position = {
            start: label
            for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_position),
                *position_bounds,
                ",".join(sorted(set(labels_by_position.values()))),
            )
        )
    assert collect_rows(
        queries.license_notices(spark, sample_dir).drop("labels", "score")
    ) == sort_rows(expected)
