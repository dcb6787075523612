"""Byte-level byte-pair encoding and decoding of documents with a given vocabulary."""

import heapq
import json
import re
from array import array
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from plaintscope.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from plaintscope.llm.batches import append_columns
from plaintscope.llm.frames import valid_text
from plaintscope.sources import filesystem

# Standard byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 48
_TOMBSTONE = -1


class Vocabulary(NamedTuple):
    """BPE lookup tables: token id to bytes, byte to id, merge pair to (rank, id), and special token to id."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[bytes, int]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a `tokenizers` JSON file. Raise `ValueError` for other tokenizer types."""
    filesystem.require_exists(spark, path, "tokenizer")
    spec = json.loads(filesystem.read_marker(spark, path))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = spec["model"]["vocab"]
    byte_decoder = {symbol: value for value, symbol in enumerate(_byte_symbols())}
    specials = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {idx: token for token, idx in specials.items()}
    id_to_bytes |= {
        idx: bytes(map(byte_decoder.get, token))
        for token, idx in ids.items()
        if idx not in id_to_bytes
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    merges = {
        (ids[left], ids[right]): (rank, ids[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    tokens = [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
    return Vocabulary(
        tokens, [ids[symbol] for symbol in byte_decoder], merges, specials
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text into `token_ids`. If `round_trip` is set, also add `decoded_text` in the same pass.

    No special tokens are inserted and there is no truncation or padding. Special token strings in
    the text map to their ids. Null and empty texts produce no tokens, and invalid UTF-8 is encoded
    as U+FFFD. Rows are encoded independently, without a shuffle. Existing output columns are replaced.
    """
    # Python workers reuse broadcast values, so the cache included here persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), {}))

    def encode_chunk(texts: pa.Array) -> tuple:
        local_vocabulary = Vocabulary(*broadcast_state.value[0])
        cache = broadcast_state.value[1]
        ids = _encode_chunk(texts, local_vocabulary, cache)
        return (
            (ids, _decode_chunk(ids, local_vocabulary.tokens)) if round_trip else (ids,)
        )

    schema = (
        "token_ids array<int>, decoded_text string"
        if round_trip
        else "token_ids array<int>"
    )
    return append_columns(docs, encode_chunk, schema, valid_text(text))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text` by concatenating the bytes of all tokens, including special tokens.

    A null array decodes to ''. Null and unknown ids are skipped, and incomplete UTF-8 sequences become U+FFFD.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode_chunk(ids, broadcast_tokens.value)

    return docs.withColumn("decoded_text", decode_ids(token_ids))


def merge_piece(pretoken: bytes, vocabulary: Vocabulary) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Symbols are stored in a doubly linked list and candidate merges in a min-heap. Stale heap entries
    are skipped when popped, so encoding n bytes takes O(n log n) time.
    """
    merges = vocabulary.merges
    symbols = [_TOMBSTONE, *map(vocabulary.byte_ids.__getitem__, pretoken), _TOMBSTONE]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapq.heapify(heap)
    while heap:
        merge, pos = heapq.heappop(heap)
        successor = next_pos[pos]
        if merges.get((symbols[pos], symbols[successor])) != merge:
            continue
        merged_id = merge[1]
        left = prev_pos[pos]
        right = next_pos[successor]
        symbols[pos], symbols[successor] = merged_id, _TOMBSTONE
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get((symbols[left], merged_id)):
            heapq.heappush(heap, (merge, left))
        if merge := merges.get((merged_id, symbols[right])):
            heapq.heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _encode_chunk(
    texts: pa.Array, vocabulary: Vocabulary, cache: dict[bytes, bytes]
) -> pa.Array:
    """Encode each distinct fragment once. `cache` maps short fragments and pre-tokens to their packed token ids."""
    cache_get = cache.get

    def cache_put(key: bytes, packed: bytes) -> bytes:
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            cache[key] = packed
        return packed

    def encode_fragment(fragment: bytes) -> bytes:
        if fragment in vocabulary.specials:
            return array("i", [vocabulary.specials[fragment]]).tobytes()
        parts = [
            cache_get(pretoken)
            or cache_put(
                pretoken, array("i", merge_piece(pretoken, vocabulary)).tobytes()
            )
            for pretoken in map(
                str.encode, _PRETOKEN_PATTERN.findall(fragment.decode())
            )
        ]
        return cache_put(fragment, b"".join(parts))

    data, text_offsets = flatten_bytes(texts)
    boundaries = _fragment_offsets(data, text_offsets, vocabulary.specials)
    fragments = to_binary_array(data, boundaries).dictionary_encode()
    packed = [
        cache_get(frag) or encode_fragment(frag)
        for frag in fragments.dictionary.to_numpy(zero_copy_only=False)
    ]
    if len(cache) > _MAX_CACHE_ENTRIES:
        # Evict the newest entries first, since fragments first seen late tend to be rare.
        while len(cache) > _MAX_CACHE_ENTRIES * 2 // 3:
            cache.popitem()
    ids, offsets = flatten_bytes(
        pa.array(packed, pa.large_binary()).take(fragments.indices)
    )
    return pa.LargeListArray.from_arrays(
        offsets[np.searchsorted(boundaries, text_offsets)] // 4, ids.view(np.int32)
    )


def _fragment_offsets(
    data: np.ndarray, text_offsets: np.ndarray, specials: dict[bytes, int]
) -> np.ndarray:
    """Return safe split offsets: pre-token boundaries detectable from ASCII alone, and special token boundaries."""
    letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    space = data == ord(" ")
    visible = (data > ord(" ")) & (data < 0x7F)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
        | visible[:-1] & (space | (data == ord("\n")))[1:]
    )
    is_split[:-2] |= space[:-1] & visible[1:]
    is_split[text_offsets] = True
    if specials:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
        )
        for start, end in pairwise(text_offsets):
            for match in pattern.finditer(data, start, end):
                is_split[match.start() : match.end()] = False
                is_split[list(match.span())] = True
    return np.flatnonzero(is_split)


def _decode_chunk(ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    flat_ids = ids.flatten().fill_null(_TOMBSTONE).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    data, offsets = flatten_bytes(pa.array(tokens, pa.large_binary()).take(valid_ids))
    text_offsets = offsets[
        lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    ]
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ],
        pa.string(),
    )


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table. Visible Latin-1 bytes map to themselves, and the rest to U+0100 onwards."""
    fallbacks = map(chr, range(0x100, 0x200))
    return [
        symbol if symbol.isprintable() and symbol != " " else next(fallbacks)
        for symbol in map(chr, range(0x100))
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
