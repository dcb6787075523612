"""Exact substring deduplication: remove all long repeated byte strings using a distributed suffix sort.

A suffix's first `min_bytes` bytes are repeated if and only if an adjacent suffix in the suffix array
has the same prefix. The array is built in independent buckets:

1. A suffix's anchor (minimizer) is the half-length substring with the smallest hash in its first
   `min_bytes` bytes. Equal prefixes have the same anchor at the same offset, called the lead.
2. Consecutive suffixes that share an anchor form a strip, and strips are bucketed by anchor.
   A strip in a singleton bucket contains no repeats, so its bytes are never copied.
3. Each bucket's suffixes are sorted by `suffix_sort`, and adjacent equal prefixes mark spans to remove.
4. Buckets too large for one task are deduplicated. The remaining strips are split into narrower
   strips, whose suffixes have more bytes in common, and rebucketed by those bytes.

Hashes are used only for bucketing. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from plaintscope.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from plaintscope.llm.batches import append_columns, map_chunks, map_groups
from plaintscope.llm.frames import content_key, look_up, store, utf8
from plaintscope.llm.suffix_sort import sort_suffixes
from plaintscope.operators.shaping import unique_column_name, union_all
from plaintscope.operators.skew import flag_duplicates, with_group_sizes
from plaintscope.sources.scratch import Scratch

# A strip holds `width` consecutive suffixes beginning at `start`; `lead` is the first suffix's anchor offset.
# If the entire strip is duplicated, the bytes from `start` to `end` are removed.
_STRIP_FIELDS = ("start", "end", "width", "lead", "bucket")
_STRIP_SCHEMA = "key binary, " + ", ".join(f"{name} long" for name in _STRIP_FIELDS)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_NARROWING_FACTOR = 16
_SUFFIXES_PER_PASS = 1 << 15
_ANCHOR_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    text: str = "text",
    doc_id: str = "doc_id",
    max_bucket: int = 256,
) -> DataFrame:
    """Add `removed_spans` (maximal repeated byte ranges, end exclusive) and `kept_bytes` (the remaining bytes).

    A byte of the UTF-8 text is removed if it is part of a substring of length `min_bytes` that also
    occurs at another position in any text, overlapping or not. All occurrences are removed, including
    the first, so duplicate rows are all emptied. Null text is treated as empty, and texts shorter than
    `min_bytes` are unchanged. Ids may be null or duplicated: like `max_bucket`, they affect only how the
    work is distributed. Existing columns with either output name are overwritten.
    """
    annotated, spans_col = _with_spans(docs, min_bytes, text, doc_id, max_bucket)
    schema = f"removed_spans {_SPANS_SCHEMA}, kept_bytes binary"
    return append_columns(
        annotated, _remove_byte_spans, schema, utf8(text), col(spans_col)
    ).drop(spans_col)


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    text: str = "text",
    doc_id: str = "doc_id",
    max_bucket: int = 256,
) -> DataFrame:
    """Replace each text with the content retained by `remove_repeats`, leaving other columns unchanged.

    Characters partially covered by a span are removed entirely. Rows left with only whitespace are
    dropped. Texts without repeats, including null and empty texts, are unchanged.
    """
    annotated, spans_col = _with_spans(docs, min_bytes, text, doc_id, max_bucket)
    remainder_col = unique_column_name("rest", annotated)
    cleaned = append_columns(
        annotated,
        _remove_character_spans,
        f"{remainder_col} binary",
        utf8(text),
        col(spans_col),
    )
    is_unchanged = col(spans_col).isNull()
    cleaned = cleaned.withColumn(
        text, when(is_unchanged, col(text)).otherwise(col(remainder_col).cast("string"))
    )
    return cleaned.filter(is_unchanged | col(text).rlike(r"\S")).drop(
        spans_col, remainder_col
    )


def _with_spans(
    docs: DataFrame, length: int, text: str, doc_id: str, max_bucket: int
) -> tuple[DataFrame, str]:
    """Add a column of unmerged repeated spans (null if none), and return the DataFrame and the column name."""
    if length < 1:
        raise ValueError("a repeat must be at least one byte long")
    key_col = unique_column_name("key", docs)
    spans_col = unique_column_name("spans", docs)
    texts = docs.select(
        content_key(text).alias("key"), utf8(text).alias("bytes")
    ).filter(F.length("bytes") >= length)
    # Exact duplicates are sorted only once, so add a span covering their full text separately.
    duplicates = (
        texts.groupBy("key", F.length("bytes").cast("long").alias("end"))
        .count()
        .filter(col("count") > 1)
    )
    with Scratch(docs.sparkSession, "strips") as scratch:
        strips = _find_candidate_strips(texts.dropDuplicates(["key"]), length)
        spans = union_all(
            [
                duplicates.select("key", lit(0).cast("long").alias("start"), "end"),
                *_repeated_spans(strips, length, max_bucket, scratch),
            ]
        )
        spans_by_text = spans.groupBy(col("key").alias(key_col)).agg(
            collect_list(struct("start", "end")).alias(spans_col)
        )
        spans_by_text = store(spans_by_text, Scratch(docs.sparkSession, "repeats"))
    return (
        look_up(
            docs.withColumn(key_col, content_key(text)), spans_by_text, key_col, doc_id
        ).drop(key_col),
        spans_col,
    )


def _find_candidate_strips(texts: DataFrame, length: int) -> DataFrame:
    """Return the strips in non-singleton buckets, with their bytes and bucket `size`."""
    strips = map_chunks(
        texts, partial(_find_strips, length=length), _STRIP_SCHEMA, "bytes"
    )
    candidates = (
        _drop_singleton_buckets(strips)
        .groupBy("key")
        .agg(collect_list(struct(*_STRIP_FIELDS, "size")).alias("strips"))
    )
    extract_bytes = partial(_extract_strip_bytes, length=length)
    return map_chunks(
        texts.join(candidates, "key"),
        extract_bytes,
        f"{_STRIP_SCHEMA}, size long, bytes binary",
        "bytes",
    )


def _drop_singleton_buckets(strips: DataFrame) -> DataFrame:
    """Drop singleton buckets and add the bucket `size`. Runs on all strips, so locations are packed to shuffle once."""
    packed = strips.withColumns(
        {"place": struct("key", "start"), "end": col("end") - col("start")}
    )
    with_sizes = with_group_sizes(
        packed.drop("key", "start"), {"size": ["bucket"]}, "place", repeated_only=True
    )
    return (
        with_sizes.select("place.*", "*")
        .withColumn("end", col("start") + col("end"))
        .drop("place")
    )


def _repeated_spans(
    strips: DataFrame, length: int, max_bucket: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield repeated spans from buckets that fit in one task, iteratively splitting the strips of oversized ones."""
    max_width = _count_anchor_positions(length)
    sort_buckets = partial(_sort_buckets, length=length)
    while True:
        strips = store(strips, scratch)
        fits_in_task = col("size") <= max_bucket
        yield map_groups(
            strips.filter(fits_in_task),
            "bucket",
            sort_buckets,
            "key binary, start long, end long",
            "bytes",
        )
        oversized = strips.filter(~fits_in_task).withColumn(
            "place", struct("key", "start")
        )
        if oversized.isEmpty():
            return
        yield flag_duplicates(oversized, {"twice": ["bytes"]}, "place").filter(
            "twice"
        ).select("key", "start", "end")
        if max_width == 1:
            return
        max_width = -(-max_width // _NARROWING_FACTOR)
        distinct_strips = oversized.groupBy("bytes", "width", "lead").agg(
            F.min("place").alias("place")
        )
        strips = _drop_singleton_buckets(
            _split_strips(distinct_strips, max_width, length)
        )


def _split_strips(strips: DataFrame, max_width: int, length: int) -> DataFrame:
    """Split strips wherever the anchor offset (`lead`) crosses a multiple of `max_width`.

    The new bucket key hashes the bytes that a suffix covers for every possible lead in its part.
    """
    lead, part = col("lead"), col("part")
    last_lead = lead - col("width") + 1
    parts = strips.withColumn(
        "part", explode(sequence(floor(last_lead / max_width), floor(lead / max_width)))
    )
    new_lead = least(lead, (part + 1) * max_width - 1)
    width = new_lead - greatest(last_lead, part * max_width) + 1
    start = col("place.start") + lead - new_lead
    return parts.select(
        "place.key",
        start.alias("start"),
        (start + width + length - 1).alias("end"),
        width.alias("width"),
        new_lead.alias("lead"),
        xxhash64(
            part,
            substring("bytes", lead - part * max_width + 1, length - max_width + 1),
        ).alias("bucket"),
        substring("bytes", lead - new_lead + 1, width + length - 1).alias("bytes"),
    )


def _count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor positions in a string of the given length."""
    return length // 2 + 1


def _find_strips(texts: pa.RecordBatch, length: int) -> tuple:
    data, offsets = flatten_bytes(texts["bytes"])
    powers, inverses = (
        np.cumprod(np.full(_SUFFIXES_PER_PASS + length, base, np.uint64))
        for base in (_ANCHOR_HASH_BASE, pow(_ANCHOR_HASH_BASE, -1, 1 << 64))
    )
    strip_arrays, text_indices = [], []
    for text_index, (text_start, text_end) in enumerate(pairwise(offsets)):
        for segment_start in range(
            text_start, text_end - length + 1, _SUFFIXES_PER_PASS
        ):
            segment = data[
                segment_start : min(
                    segment_start + _SUFFIXES_PER_PASS + length - 1, text_end
                )
            ]
            strips = _collapse_periodic_strips(
                segment, _anchor_strips(segment, length, powers, inverses)
            )
            strips[:2] += segment_start - text_start
            strip_arrays.append(strips)
            text_indices.append(text_index)
    return texts["key"].take(
        np.repeat(text_indices, [strips.shape[1] for strips in strip_arrays])
    ), *np.hstack(strip_arrays)


def _anchor_strips(
    data: np.ndarray, length: int, powers: np.ndarray, inverses: np.ndarray
) -> np.ndarray:
    """Return the strips of a text segment as an array with one row per strip field."""
    n_positions = _count_anchor_positions(length)
    anchor_bytes = length - n_positions + 1
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    hashes = (prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]) * inverses[
        : len(prefix_sums) - anchor_bytes
    ]
    # Pack the position into the low bits so the sliding-window minimum picks the leftmost hash on ties.
    minima = (hashes >> 32 << 32).view(np.int64) | np.arange(len(hashes))
    window_size = 1
    while window_size < n_positions:
        step = min(window_size, n_positions - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    offsets = run_offsets(minima)
    starts, ends = offsets[:-1], offsets[1:]
    anchors = minima[starts] & 0xFFFFFFFF
    return np.array(
        [
            starts,
            ends + length - 1,
            ends - starts,
            anchors - starts,
            hashes.view(np.int64)[anchors],
        ]
    )


def _collapse_periodic_strips(data: np.ndarray, strips: np.ndarray) -> np.ndarray:
    """Collapse runs of identical strips in periodic text (e.g. "-----") to two, extending the second to the end."""
    matches_next = (strips[2:, 1:] == strips[2:, :-1]).all(axis=0)
    if not matches_next.any():
        return strips
    starts, ends, widths = strips[:3]
    keep_mask = np.ones(len(starts), bool)
    for first, last in pairwise(run_offsets(matches_next)):
        segment = data[starts[first] : ends[last]]
        period = widths[first]
        if matches_next[first] and np.array_equal(segment[period:], segment[:-period]):
            ends[first + 1] = ends[last]
            keep_mask[first + 2 : last + 1] = False
    return strips[:, keep_mask]


def _extract_strip_bytes(texts: pa.RecordBatch, length: int) -> tuple:
    data, offsets = flatten_bytes(texts["bytes"])
    strips = texts["strips"].flatten()
    text_indices = pc.list_parent_indices(texts["strips"]).to_numpy()
    starts = offsets[text_indices] + strips.field("start").to_numpy()
    sizes = strips.field("width").to_numpy() + length - 1
    strip_bytes = np.concatenate(
        [data[start : start + size] for start, size in zip(starts, sizes)]
    )
    return (
        texts["key"].take(text_indices),
        *strips.flatten(),
        to_binary_array(strip_bytes, lengths_to_offsets(sizes)),
    )


def _sort_buckets(strips: pa.RecordBatch, length: int) -> tuple:
    """Return the span covered by each strip's repeated suffixes, if any. Identical strips are sorted only once."""
    start, end, width, lead, bucket = (
        strips[name].to_numpy() for name in _STRIP_FIELDS
    )
    encoded = strips["bytes"].dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)

    suffixes = concat_ranges(offsets[:-1], width[first_rows])
    groups = (
        offsets_to_segment_ids(run_offsets(bucket))[first_rows] * length
        + lead[first_rows]
        + offsets[:-1]
    )
    order, lcp_lengths = sort_suffixes(
        data, suffixes, np.repeat(groups, width[first_rows]) - suffixes, length
    )
    match_indices = np.flatnonzero(lcp_lengths == length)
    repeat_starts = np.sort(
        np.concatenate([order[match_indices], order[match_indices - 1], [len(data)]])
    )

    # Strip width is less than the repeat length, so the first and last repeated suffixes form one contiguous span.
    lo = np.searchsorted(repeat_starts, offsets[codes])
    hi = np.searchsorted(repeat_starts, offsets[codes + 1])
    is_duplicate = counts[codes] > 1
    shift = start - offsets[codes]
    has_repeat = is_duplicate | (lo < hi)
    span_start = np.where(is_duplicate, start, repeat_starts[lo] + shift)
    span_end = np.where(is_duplicate, end, repeat_starts[hi - 1] + shift + length)
    return (
        strips["key"].filter(has_repeat),
        span_start[has_repeat],
        span_end[has_repeat],
    )


def _merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _slices_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    return [
        text[before[1] : after[0]]
        for before, after in pairwise([(0, 0), *spans, (len(text), len(text))])
    ]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    merged = [_merge_spans(text_spans) for text_spans in spans.to_pylist()]
    return merged, [
        b"".join(_slices_outside_spans(text, text_spans))
        for text, text_spans in zip(texts.to_pylist(), merged)
    ]


def _remove_character_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    def remove_spans(text: bytes, text_spans: list[dict]) -> str:
        return "".join(
            segment.decode(errors="ignore")
            for segment in _slices_outside_spans(text, _merge_spans(text_spans))
        )

    return (
        [
            text_spans and remove_spans(text, text_spans)
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
    )
