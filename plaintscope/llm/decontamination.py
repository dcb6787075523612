"""Benchmark contamination detection in training documents using word-level Wu-Manber search."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    sort_array,
)

from plaintscope.llm.arrays import concat_ranges
from plaintscope.llm.batches import append_columns
from plaintscope.llm.frames import RollingCheckpoint, utf8
from plaintscope.llm.words import ALPHANUMERIC, split_words
from plaintscope.llm.wu_manber import SearchTables, build_tables, search
from plaintscope.operators.shaping import unique_column_name
from plaintscope.operators.skew import with_running_total
from plaintscope.sources.scratch import Scratch

_MATCHES_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
)
_UNKNOWN_WORD = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add `n_words`, `hit_words`, `item_ids` and `contaminated` columns without shuffling the documents.

    `benchmark` must have `item_id` and `text` columns. Each full text is searched for every n-gram of
    `window` words in the benchmark items. Shorter items are matched whole, and items without words
    are ignored. A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased.
    `hit_words` holds the zero-based positions of the words covered by any match, and `item_ids` holds
    the distinct ids of the matched items as sorted strings.

    A null text has no words. Items with a null id contribute to `hit_words` but not to `item_ids`,
    and duplicate ids are listed once. Rows are searched independently, and existing output columns
    are replaced. The benchmark is broadcast in blocks that exceed `block_bytes` by at most one item,
    and the documents are scanned once per block.
    """
    annotated, matches_col = _with_matches(docs, benchmark, window, text, block_bytes)
    columns = {
        name: col(matches_col)[name] for name in ("n_words", "hit_words", "item_ids")
    }
    return annotated.withColumns(
        {**columns, "contaminated": F.size(columns["hit_words"]) > 0}
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    annotated, matches_col = _with_matches(docs, benchmark, window, text, block_bytes)
    return annotated.filter(F.size(col(matches_col)["hit_words"]) == 0).drop(
        matches_col
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, text: str, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of matches merged across all benchmark blocks. Return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    matches_col = unique_column_name("found", docs)
    new_col = unique_column_name("more", docs)
    with Scratch(docs.sparkSession, "benchmark") as scratch:
        blocks = _iter_benchmark_blocks(benchmark, block_bytes, scratch)
        checkpoint = RollingCheckpoint("searched")
        docs = _search_block(docs, next(blocks), window, text, matches_col)
        for block in blocks:
            docs = _search_block(checkpoint.store(docs), block, window, text, new_col)
            merged = col(matches_col)
            for name in ("hit_words", "item_ids"):
                merged = merged.withField(
                    name,
                    sort_array(array_union(col(matches_col)[name], col(new_col)[name])),
                )
            docs = docs.withColumn(matches_col, merged).drop(new_col)
    return docs, matches_col


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int, scratch: Scratch
) -> Iterator[pa.Table]:
    """Yield deduplicated benchmark items as size-bounded Arrow tables. An empty benchmark yields one empty table."""
    items = benchmark.select(
        col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    size = F.length("text") + coalesce(octet_length("item_id"), lit(0))
    items = with_running_total(items, size, ["item_id", "text"], "end", scratch)
    items = items.withColumn("block", floor((col("end") - size) / block_bytes))
    for block_id in sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]:
        yield items.filter(col("block") == block_id).select("item_id", "text").toArrow()


def _search_block(
    docs: DataFrame, items: pa.Table, window: int, text: str, output_col: str
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(_build_index(items, window))
    return append_columns(
        docs,
        lambda texts: _search_texts(texts, *index.value),
        f"{output_col} {_MATCHES_SCHEMA}",
        utf8(text),
    )


def _build_index(
    items: pa.Table, window: int
) -> tuple[dict[bytes, int], pa.Array, list[tuple]]:
    """Return the word-to-id mapping, the sorted item ids and one search index per pattern length.

    Each search index holds Wu-Manber tables and posting lists that map patterns to items. Short items
    use separate tables because the shortest pattern in a table limits its maximum shift.
    """
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    item_ids = pc.unique(items["item_id"]).sort()
    item_indices = pc.index_in(items["item_id"], item_ids).to_numpy()
    n_words = np.diff(words.offsets)
    lengths = np.minimum(n_words, window)
    search_indexes = []
    for length in np.unique(lengths[lengths > 0]):
        item_rows = np.flatnonzero(lengths == length)
        counts = n_words[item_rows] - length + 1
        windows = sliding_window_view(words.codes, length)[
            concat_ranges(words.offsets[item_rows], counts)
        ]
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        postings = np.unique(
            pattern_ids.ravel() * len(item_ids)
            + np.repeat(item_indices[item_rows], counts)
        )
        posting_offsets = np.searchsorted(
            postings, np.arange(len(patterns) + 1) * len(item_ids)
        )
        search_indexes.append(
            (tuple(build_tables(patterns)), posting_offsets, postings % len(item_ids))
        )
    return (
        {word: word_id for word_id, word in enumerate(words.vocabulary.to_pylist())},
        item_ids,
        search_indexes,
    )


def _search_texts(
    texts: pa.Array,
    word_ids: dict[bytes, int],
    item_ids: pa.Array,
    search_indexes: list[tuple],
) -> tuple:
    words = split_words(texts, ALPHANUMERIC)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    symbols = np.array(
        [word_ids.get(word, _UNKNOWN_WORD) for word in vocabulary], np.int32
    )[words.codes]
    is_hit = np.zeros(len(symbols), bool)
    matched_items = [set() for _ in range(len(texts))]
    for tables, posting_offsets, postings in search_indexes:
        tables = SearchTables(*tables)
        length = tables.patterns.shape[1]
        starts, patterns = search(symbols, tables)
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        within_text = starts + length <= words.offsets[text_indices + 1]
        for offset in range(length):
            is_hit[starts[within_text] + offset] = True
        for text_index, pattern in set(
            zip(text_indices[within_text].tolist(), patterns[within_text].tolist())
        ):
            matched_items[text_index].update(
                postings[
                    posting_offsets[pattern] : posting_offsets[pattern + 1]
                ].tolist()
            )
    matches = [
        (
            end - start,
            np.flatnonzero(is_hit[start:end]).tolist(),
            _lookup_item_ids(item_ids, item_indices),
        )
        for (start, end), item_indices in zip(pairwise(words.offsets), matched_items)
    ]
    return (matches,)


def _lookup_item_ids(item_ids: pa.Array, indices: set[int]) -> list[str]:
    return item_ids.take(sorted(indices)).drop_null().to_pylist() if indices else []
