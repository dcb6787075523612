"""Synthetic documents and brute-force reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Null and duplicate IDs, duplicate rows, and empty or near-empty texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "?! 42"),
    (9005, "Twice the same row"),
    (9005, "Twice the same row"),
    (9005, "another text under that id"),
    (None, "no id, but ünïcödé 文字 \U0001f600 and a \0 byte"),
    (None, None),
]

# Names the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    *"key id bytes size count node root row words tokens digest payload original 0".split(),
    *"_result _salt _spread _key _spans _rest _row _found _more _place _part _start _position _language _score".split(),
    "with.dot",
]

_ALPHANUMERIC_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_documents_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
        )
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in INTERNAL_COLUMN_NAMES]
    )


def assert_conflicting_columns_preserved(df):
    table = df.toArrow()
    assert table.num_rows and all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def read_table_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(
                Path(folder) / f"{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def alphanumeric_words(text):
    return [
        word.decode()
        for word in _ALPHANUMERIC_WORD.findall((text or "").encode().lower())
    ]


def remove_repeated_spans(rows, length):
    """Yield the document ID, removed byte spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        removal_mask = np.zeros(len(text), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            removal_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, spans.tolist(), np.frombuffer(text, np.uint8)[
            ~removal_mask
        ].tobytes()


def find_near_duplicate_groups(rows):
    """Yield each row's ID, shingle count, minimum ID in its connected component, and whether the two IDs match."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                b" ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def contamination(rows, items, ngram_size=10):
    """Yield the document ID, word count, matched word positions and matched item IDs for each row."""
    ngram_index = {}
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )
