"""Detect license notices with an exact set-similarity join that uses only built-in Spark functions.

Texts are split into overlapping blocks of words, so a notice falls within one block regardless of
line wrapping. A block matches a template if it contains a given fraction of the template's distinct
words. Words are ordered by ascending corpus frequency, and prefix, length and positional filters
prune most comparisons without losing a match (Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection", 2008).
"""

import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from plaintscope.llm.frames import store
from plaintscope.operators.shaping import create_literal_df
from plaintscope.sources.scratch import Scratch

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_STRIDE = 24


class Template(NamedTuple):
    """A license notice template. Blocks containing any word in `unless` are excluded from matching it."""

    label: str
    wording: str
    unless: str = ""


# Exact word sequences that identify a license, mapped to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices and opening lines of common licenses.
TEMPLATES = (
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
    ),
    Template("apache-2", "Apache License, Version 2"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("gpl", "under the GNU General Public License", unless="lesser affero"),
    Template("lgpl", "under the GNU Lesser General Public License"),
    Template("agpl", "under the GNU Affero General Public License"),
    Template("cc-by", "CC BY 4.0", unless="nc nd sa"),
    Template(
        "cc-by",
        "Creative Commons Attribution License",
        unless="noncommercial noderivatives sharealike",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA", unless="nc"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", unless="noncommercial"
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    threshold: float = 0.9,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Scan the full text of each document for license notices and return one row per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    indexed from 0. `n_base` is the number of occurrences of `phrases`, `first_word` and `last_word`
    are their first and last start positions (null if none), and `base_labels` holds their labels.
    `matches` lists each block-template pair whose containment meets `threshold`; `score` is the
    highest such containment (0 if none). `labels` holds both sets of labels, sorted and comma-separated.

    Null text is treated as empty. Each row is scanned independently, even if its id is null or
    duplicated, and other columns are ignored. Only the templates are broadcast, and no text is shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    template_tokens = [_tokenize(template.wording) for template in templates]
    if (
        not templates
        or not phrases
        or not all([*template_tokens, *map(_tokenize, phrases)])
    ):
        raise ValueError(
            "there must be templates and phrases, and each must have a word"
        )
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in _tokenize(f"{template.wording} {template.unless}")
        }
    )
    stride = max(_MIN_STRIDE, *map(len, template_tokens))

    lower_text = translate(
        coalesce(col(text), lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        col(doc_id).alias("id"),
        regexp_extract_all(lower_text, lit(_WORD), 0).alias("words"),
    )
    words = col("words")
    scanned = tokenized.select(
        "id",
        monotonically_increasing_id().alias("row"),
        F.size(words).cast("long").alias("n_words"),
        concat(
            *[
                _find_phrase_matches(words, _tokenize(phrase), label)
                for phrase, label in phrases.items()
            ]
        ).alias("places"),
        _tokens_by_stride(words, vocabulary, stride).alias("strides"),
    )
    scanned = store(scanned, Scratch(docs.sparkSession, "licenses"))

    block_matches = _containment_join(
        _build_token_blocks(scanned, stride), templates, vocabulary, threshold
    )
    match = struct("start_word", "label", "containment")
    matches_by_row = block_matches.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    matches = coalesce("matches", array())
    return scanned.join(matches_by_row, "row", "left").select(
        col("id").alias(doc_id),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _join_distinct_labels(col("places.label")).alias("base_labels"),
        _join_distinct_labels(concat("places.label", matches["label"])).alias("labels"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
        matches.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _find_phrase_matches(words: Column, phrase: list[str], label: str) -> Column:
    """Return the `start` and `label` of each phrase match, searching only texts that contain its longest word."""

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            [get(words, start + offset) == word for offset, word in enumerate(phrase)],
        )

    positions = sequence(lit(0), F.size(words) - 1)
    starts = when(
        array_contains(words, max(phrase, key=len)), F.filter(positions, matches_at)
    )
    return transform(
        coalesce(starts, array()),
        lambda start: struct(start.alias("start"), lit(label).alias("label")),
    )


def _tokens_by_stride(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return the in-vocabulary tokens for every `stride` words. Other words cannot contribute to containment."""

    def filter_to_vocabulary(start: Column) -> Column:
        # `slice` would copy the whole array for each stride.
        stride_words = transform(
            sequence(start, start + stride - 1), lambda position: get(words, position)
        )
        return F.filter(stride_words, lambda word: word.isin(vocabulary))

    return transform(
        sequence(lit(0), greatest(F.size(words) - 1, lit(0)), lit(stride)),
        filter_to_vocabulary,
    )


def _build_token_blocks(scanned: DataFrame, stride: int) -> DataFrame:
    """Return the distinct `tokens` of each pair of adjacent strides. A single-stride text yields one block."""
    strides = col("strides")
    n_blocks = greatest(F.size(strides) - 1, lit(1))
    token_sets = zip_with(
        F.slice(strides, 1, n_blocks),
        F.slice(strides, 2, n_blocks),
        lambda first, second: array_union(first, coalesce(second, first)),
    )
    blocks = scanned.select("row", posexplode(token_sets).alias("number", "tokens"))
    return blocks.select(
        "row", (col("number").cast("long") * stride).alias("start_word"), "tokens"
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[Template],
    vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    """Return one row per block-template pair whose containment meets the threshold."""
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(vocabulary, key=lambda word: token_counts.get(word, 0))
    prefix_index = [
        entry
        for template in templates
        for entry in _prefix_entries(template, token_order, threshold)
    ]
    min_overlap = min(entry["needed"] for entry in prefix_index)

    size = F.size("tokens")
    required_overlap = col("needed")
    ranks = sort_array(
        transform(
            "tokens", lambda token: array_position(lit(token_order), token).cast("int")
        )
    )
    ranked = blocks.filter(size >= min_overlap).withColumn("tokens", ranks)
    prefixes = ranked.select(
        "*",
        posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
            "place", "token"
        ),
    )
    candidates = prefixes.join(
        broadcast(create_literal_df(blocks.sparkSession, prefix_index)), "token"
    )

    length_filter = size >= required_overlap
    positional_filter = size - col("place") >= required_overlap
    overlap = array_intersect("tokens", "template")
    # Deduplicate pairs that join on several tokens by keeping only the row for their rarest shared token.
    is_verified = (get(overlap, 0) == col("token")) & (
        F.size(overlap) >= required_overlap
    )
    matches = candidates.filter(
        length_filter
        & positional_filter
        & is_verified
        & ~arrays_overlap("tokens", "unless")
    )
    return matches.select(
        "row",
        "start_word",
        "label",
        (F.size(overlap) / F.size("template")).alias("containment"),
    )


def _prefix_entries(
    template: Template, token_order: list[str], threshold: float
) -> list[dict]:
    """Return prefix index entries for enough of the template's rarest tokens that any match must contain one."""
    tokens, excluded = (
        sorted({token_order.index(word) + 1 for word in _tokenize(text)})
        for text in template[1:]
    )
    required_overlap = next(
        count for count in range(1, len(tokens) + 1) if count / len(tokens) >= threshold
    )
    entry = {
        "label": template.label,
        "template": tokens,
        "unless": lit(excluded).cast("array<int>"),
        "needed": required_overlap,
    }
    return [
        {"token": token, **entry}
        for token in tokens[: len(tokens) - required_overlap + 1]
    ]
