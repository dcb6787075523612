"""Column expressions for narrative text: presence checks, normalisation, hashing and tokenisation."""

import hashlib
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    size,
    split,
    substring,
    substring_index,
    trim,
    unhex,
    when,
    zip_with,
)

# The publisher masks amounts as {$120.00}, and names, dates and numbers as runs of X.
_MONEY_MASK = r"\{\$[^}]*+\}"
_REDACTION = "xx+"
MONEY_TOKEN = "moneyamt"

_VISIBLE_CHARACTER = r"[^\p{IsWhite_Space}\x1c-\x1f]"
_EMPTY_TEXT_KEY = hashlib.sha256(b"").digest()


def has_narrative(text: Column) -> Column:
    """Return whether the text contains more than whitespace and separator control characters. Null yields false."""
    return text.isNotNull() & text.rlike(_VISIBLE_CHARACTER)


def narrative_length(text: Column) -> Column:
    """Return the untrimmed length in code points, or 0 for null."""
    return coalesce(length(text), lit(0))


def normalize_text(text: Column) -> Column:
    """Normalise a narrative to lowercase a-z words separated by single spaces. Null yields ''.

    Masked amounts are replaced with `MONEY_TOKEN` and redactions are removed, so narratives based
    on the same template match even if their names, dates and amounts differ.
    """
    # No mask can end after the last closing brace. Skip that suffix, or the regex would scan to the
    # end of the text from every unclosed mask.
    suffix = substring_index(text, "}", -1)
    prefix = F.left(text, length(text) - length(suffix))
    with_money_tokens = lower(
        concat(regexp_replace(prefix, _MONEY_MASK, f" {MONEY_TOKEN} "), suffix)
    )
    words = regexp_replace(
        regexp_replace(with_money_tokens, _REDACTION, " "), "[^a-z]+", " "
    )
    return coalesce(trim(words), lit(""))


def text_key(clean_text: Column) -> Column:
    """Return the SHA-256 digest of the cleaned text, a 32-byte key that is shuffled instead of the full text."""
    return unhex(sha2(clean_text, 256))


def is_empty_key(key: Column) -> Column:
    """Return whether the key is the hash of the empty string, which avoids reading the text column."""
    return key == lit(_EMPTY_TEXT_KEY)


def content_words(clean_text: Column, stop_words: Collection[str]) -> Column:
    """Split cleaned text into words, preserving order and dropping single letters and stop words."""
    return F.filter(
        split(clean_text, " "),
        lambda word: (octet_length(word) > 1) & ~word.isin(*stop_words),
    )


def unigrams_and_bigrams(words: Column) -> Column:
    """Return all unigrams followed by all space-joined bigrams."""
    n_bigrams = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda left, right: concat(left, lit(" "), right),
    )
    return concat(words, bigrams)


def preview(text: Column, width: int) -> Column:
    """Truncate text to `width` characters for display, appending ' ...' if truncated."""
    return when(
        length(text) > width, concat(substring(text, 1, width), lit(" ..."))
    ).otherwise(text)
