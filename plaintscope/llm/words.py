"""Tokenize a chunk of texts into words, dictionary-encoded with a per-chunk vocabulary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plaintscope.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    offsets_to_segment_ids,
)

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are included.
NON_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
ALPHANUMERIC = np.array(
    [value > 0x7F or bytes([value]).isalnum() for value in range(256)]
)

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across chunks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def counted(self) -> tuple["Words", np.ndarray]:
        """Return each text's distinct words and their counts within that text."""
        vocab_size = max(len(self.vocabulary), 1)
        text_word_keys, counts = np.unique(
            offsets_to_segment_ids(self.offsets) * vocab_size + self.codes,
            return_counts=True,
        )
        offsets = np.searchsorted(
            text_word_keys, np.arange(len(self.offsets)) * vocab_size
        )
        return Words(self.vocabulary, text_word_keys % vocab_size, offsets), counts

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Keep only the words selected by `vocab_mask`, a boolean mask over the vocabulary."""
        indices = np.flatnonzero(vocab_mask[self.codes])
        return Words(
            self.vocabulary, self.codes[indices], np.searchsorted(indices, self.offsets)
        )


def split_words(texts: pa.Array, alphabet: np.ndarray) -> Words:
    """Tokenize texts into maximal runs of bytes in `alphabet`, lowercasing A-Z. Null texts produce no words."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = alphabet.take(data)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[text_offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = _ASCII_LOWER.take(data[is_word_byte])
    encoded = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def unicode_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits. Input must be valid UTF-8."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(normalized, ALPHANUMERIC)
    return words._replace(vocabulary=words.vocabulary.cast(pa.string()))
