"""Near-duplicate detection using HyperMinHash LSH banding, verified against full shingle sets.

1. Each text is sketched, and exact duplicates are collapsed into one node.
2. Nodes that match on a band of registers share a bucket. Each bucket's hub is the member with the
   largest total bucket size across all bands. The other members (spokes) are paired with the hub, so
   a group of n near-duplicates yields about n candidate pairs.
3. A hub-spoke pair becomes an edge if its estimated similarity could meet the threshold and its exact
   similarity does.
4. Two spokes may be similar even if neither is similar to their hub. Spokes that are not yet connected
   are compared in tiles of bounded size, which emit only edges that merge two components.
5. If that would require many tiles, as with pages that share boilerplate, shingles are counted first.
   A spoke with too many exclusive shingles cannot match any other and is pruned before tiling.

No bucket is capped or sampled. For a pair exactly at the default threshold, banding and estimation have
a false-negative rate of about two in a million; the rate is far lower for more similar pairs.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plaintscope.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from plaintscope.llm.batches import append_columns, map_chunks, map_groups
from plaintscope.llm.components import connected_components
from plaintscope.llm.frames import content_key, look_up, store, utf8
from plaintscope.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    band_width,
    estimate_jaccard,
    build_sketches,
)
from plaintscope.llm.words import NON_SPACE, split_words
from plaintscope.operators.shaping import unique_column_name
from plaintscope.operators.skew import with_group_sizes
from plaintscope.sources.scratch import Scratch

_SKETCH_BYTES = 2 * BUCKETS
# Exact verification is skipped only if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5
# Counting a text's shingles shuffles about as much data as replicating the text to this many tiles.
_TILES_PER_COUNT = 4


class Similarity(NamedTuple):
    """Near-duplicate criterion: the Jaccard similarity of two texts' word shingle sets must meet the threshold.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle.
    """

    threshold: float = 0.75
    shingle_words: int = 5

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set of a text."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    ]
                ),
            )
        )

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity of two non-empty sets meets the threshold."""
        overlap = len(left & right)
        return overlap / (len(left) + len(right) - overlap) >= self.threshold

    def may_hold(self, estimate: np.ndarray, n_buckets: np.ndarray) -> np.ndarray:
        """Return whether the true similarity could meet the threshold, given an estimate from `n_buckets` buckets."""
        standard_error = np.sqrt(self.threshold * (1 - self.threshold) / n_buckets)
        return (
            estimate + 1 / n_buckets
            >= self.threshold - _STANDARD_ERRORS * standard_error
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    doc_id: str = "doc_id",
    tile_bytes: int = 1 << 21,
) -> DataFrame:
    """Return one row per document with its id, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component, based on full-text
    similarity, and `kept` indicates whether that is the document's own id. Null texts and texts without
    words have no edges. Rows are identified by their text, so duplicate rows and ids each produce an
    output row. A null id is used as `component_id` only if the component has no other id. Other columns
    are ignored. `tile_bytes` affects only how the work is distributed.
    """
    assignments = _assign_groups(docs, similarity, text, doc_id, tile_bytes)
    is_representative = col("id").eqNullSafe(col("component_id"))
    return assignments.select(
        col("id").alias(doc_id),
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    doc_id: str = "doc_id",
    tile_bytes: int = 1 << 21,
) -> DataFrame:
    """Keep exactly one unmodified row per group from `near_duplicate_groups`: the one with the smallest id.

    Ties between different texts are broken by digest. Duplicate rows are reduced to one.
    """

    def build_row_key(text_key: Column, id_col: str) -> Column:
        return concat(
            text_key, coalesce(col(id_col).cast("string"), lit("")).cast("binary")
        )

    key_col = unique_column_name("row", docs)
    representatives = _assign_groups(docs, similarity, text, doc_id, tile_bytes).filter(
        "survives"
    )
    deduplicated = docs.withColumn(
        key_col, build_row_key(content_key(text), doc_id)
    ).dropDuplicates([key_col])
    return deduplicated.join(
        representatives.select(build_row_key(col("key"), "id").alias(key_col)),
        key_col,
        "left_semi",
    ).drop(key_col)


def _assign_groups(
    docs: DataFrame, similarity: Similarity, text: str, doc_id: str, tile_bytes: int
) -> DataFrame:
    if not 0 < similarity.threshold <= 1 or similarity.shingle_words < 1:
        raise ValueError(
            f"{similarity} needs a threshold above 0 and up to 1, and at least one word"
        )
    texts = docs.select(
        col(doc_id).alias("id"),
        content_key(text).alias("key"),
        utf8(text).alias("text"),
    )
    with Scratch(docs.sparkSession, "sketches") as scratch:
        schema = "n_shingles long, registers binary"
        rows = append_columns(
            texts,
            lambda chunk: _sketch_texts(chunk, similarity.shingle_words),
            schema,
            col("text"),
        )
        rows = store(rows.drop("text"), scratch)
        nodes = store(_build_text_nodes(rows), scratch)
        spokes = store(
            _build_candidate_pairs(nodes, band_width(similarity.threshold), scratch),
            scratch,
        )
        members = store(_with_texts(nodes, spokes, texts), scratch)

        roots = connected_components(
            _verify_hub_edges(spokes, members, similarity), scratch
        )
        spoke_edges = _find_spoke_edges(
            spokes, members, roots, similarity, tile_bytes, scratch
        )
        roots = connected_components(roots.union(spoke_edges), scratch)
        return store(
            _assign_component_ids(rows, nodes, roots, scratch),
            Scratch(docs.sparkSession, "near-duplicates"),
        )


def _build_text_nodes(rows: DataFrame) -> DataFrame:
    """Assign a node id to each distinct text that contains words, keeping its smallest document id."""
    by_text = rows.filter(col("n_shingles") > 0).groupBy(
        "key", "n_shingles", "registers"
    )
    return by_text.agg(F.min("id").alias("id")).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_candidate_pairs(nodes: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Pair each `node` with the `hub` of each of its LSH buckets, and deduplicate the pairs."""

    def explode_bands(chunk: pa.RecordBatch) -> tuple:
        keys = band_keys(_unpack_registers(chunk["registers"]), width)
        return np.repeat(chunk["node"].to_numpy(), keys.shape[1]), keys.ravel()

    entries = map_chunks(
        nodes.select("node", "registers"),
        explode_bands,
        "node long, bucket long",
        "registers",
    )
    entries = with_group_sizes(
        entries, {"size": ["bucket"]}, "node", repeated_only=True
    )
    entries = store(
        entries.withColumn("company", F.sum("size").over(Window.partitionBy("node"))),
        scratch,
    )
    hubs = entries.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("hub")
    )
    pairs = look_up(entries.select("bucket", "node"), hubs, "bucket", "node", "inner")
    return pairs.filter(col("node") != col("hub")).select("hub", "node").distinct()


def _with_texts(nodes: DataFrame, spokes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the sketch and text of every hub and spoke node."""
    paired_nodes = spokes.select(explode(array("hub", "node")).alias("node")).distinct()
    members = nodes.join(paired_nodes, "node").join(
        texts.select("key", "text").dropDuplicates(["key"]), "key"
    )
    size_bytes = length("text") + _SKETCH_BYTES
    return members.select(
        "node", "n_shingles", "registers", "text", size_bytes.alias("weight")
    )


def _verify_hub_edges(
    spokes: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    members = members.drop("weight")
    hubs = members.toDF("hub", "hub_shingles", "hub_registers", "hub_text")
    pairs = look_up(spokes.join(members, "node"), hubs, "hub", "node", "inner")

    def verify_pairs(chunk: pa.RecordBatch) -> list:
        sketches = _unpack_registers(chunk["registers"]), _unpack_registers(
            chunk["hub_registers"]
        )
        sizes = chunk["n_shingles"].to_numpy(), chunk["hub_shingles"].to_numpy()
        chunk = chunk.filter(similarity.may_hold(*estimate_jaccard(*sketches, *sizes)))
        is_similar = np.zeros(len(chunk), bool)
        for start, end in pairwise(run_offsets(chunk["hub"].to_numpy())):
            hub_shingles = similarity.shingles(chunk["hub_text"][start].as_py())
            texts = chunk["text"][start:end].to_pylist()
            is_similar[start:end] = [
                similarity.holds(hub_shingles, similarity.shingles(text))
                for text in texts
            ]
        return chunk.select(["node", "hub"]).filter(is_similar).columns

    return map_chunks(pairs, verify_pairs, "node long, hub long", "text")


def _find_spoke_edges(
    spokes: DataFrame,
    members: DataFrame,
    roots: DataFrame,
    similarity: Similarity,
    tile_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Find edges between spokes that share a hub but are still in different components.

    A tile is a pair of the hub's blocks. Pairs with both blocks in the main component are skipped.
    """
    spokes = spokes.join(members.select("node", "weight"), "node").join(
        roots, "node", "left"
    )
    spokes = store(spokes.withColumn("root", coalesce("root", "node")), scratch)
    n_other_blocks = col("stray_blocks")
    n_main_blocks = col("main_blocks")
    is_main = col("root") == col("main_root")
    skewed_hubs = _plan_block_layouts(spokes, tile_bytes).filter(
        n_other_blocks > _TILES_PER_COUNT
    )
    if not skewed_hubs.isEmpty():
        spokes = store(
            _prune_unmatchable_spokes(
                spokes, skewed_hubs, members, similarity, scratch
            ),
            scratch,
        )
    assignments = look_up(
        spokes,
        _plan_block_layouts(spokes, tile_bytes).filter(n_other_blocks > 0),
        "hub",
        "node",
        "inner",
    ).select(
        "hub",
        "node",
        "root",
        when(is_main, n_other_blocks + pmod(F.hash("node"), n_main_blocks))
        .otherwise(pmod(F.hash("node"), n_other_blocks))
        .alias("own"),
        when(is_main, n_other_blocks)
        .otherwise(n_other_blocks + n_main_blocks)
        .alias("partners"),
    )
    replicated = assignments.join(members, "node").withColumn(
        "other", explode(sequence(lit(0), col("partners") - 1))
    )
    tiles = replicated.select(
        xxhash64("hub", least("own", "other"), greatest("own", "other")).alias("tile"),
        (col("own") <= col("other")).alias("asks"),
        (col("own") >= col("other")).alias("answers"),
        "root",
        "n_shingles",
        "registers",
        "text",
    )
    return map_groups(
        tiles,
        "tile",
        lambda chunk: _join_tiles(chunk, similarity),
        "node long, root long",
        "text",
    )


def _plan_block_layouts(spokes: DataFrame, tile_bytes: int) -> DataFrame:
    """Compute block counts for each hub's spokes, separately for its main (largest) component and the rest."""
    components = spokes.groupBy("hub", "root").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    largest = F.max(struct("weight", "n", "root"))

    def count_blocks(size_bytes: Column, n_spokes: Column) -> Column:
        return least(ceil(2 * size_bytes / tile_bytes), n_spokes)

    return components.groupBy("hub").agg(
        largest["root"].alias("main_root"),
        count_blocks(largest["weight"], largest["n"]).alias("main_blocks"),
        count_blocks(
            F.sum("weight") - largest["weight"], F.sum("n") - largest["n"]
        ).alias("stray_blocks"),
    )


def _prune_unmatchable_spokes(
    spokes: DataFrame,
    hubs: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    scratch: Scratch,
) -> DataFrame:
    """For the given hubs, drop spokes that cannot match any other spoke of the same hub.

    A shingle exclusive to one text contributes to every union with that text but to no intersection,
    so the similarity of a and b is at most (size of a - exclusive to a) / (size of a + exclusive to b).
    """
    flagged = look_up(
        spokes, hubs.select("hub", lit(True).alias("counted")), "hub", "node"
    )
    flagged = store(flagged, scratch)
    to_check = flagged.filter("counted")
    passthrough = flagged.filter(isnull("counted"))
    texts = members.join(to_check.select("node").distinct(), "node").select(
        "node", "text"
    )
    spoke_stats = to_check.join(members.select("node", "n_shingles"), "node")
    spoke_stats = spoke_stats.join(
        _count_exclusive_shingles(texts, similarity.shingle_words), "node", "left"
    )
    spoke_stats = store(spoke_stats.fillna({"private": 0}), scratch)
    min_exclusive = spoke_stats.groupBy("hub").agg(F.min("private").alias("fewest"))
    upper_bound = (col("n_shingles") - col("private")) / (
        col("n_shingles") + col("fewest")
    )
    candidates = look_up(spoke_stats, min_exclusive, "hub", "node", "inner").filter(
        upper_bound >= similarity.threshold
    )
    return passthrough.select(spokes.columns).union(candidates.select(spokes.columns))


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles of each `node` that occur in no other text. Nodes with none are omitted."""

    def count_shingles(chunk: pa.RecordBatch) -> tuple:
        hashes, text_indices = _shingle_hashes(chunk["text"], shingle_words)
        shingles, first_indices, doc_counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        return (
            shingles.view(np.int64),
            chunk["node"].take(text_indices[first_indices]),
            doc_counts,
        )

    counts = map_chunks(
        texts, count_shingles, "shingle long, node long, holders long", "text"
    )
    totals = counts.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    return (
        totals.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )


def _assign_component_ids(
    rows: DataFrame, nodes: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label each row with its component's smallest id, and flag the representative row and its duplicates."""
    nodes = nodes.join(roots, "node", "left").select(
        "key", "id", coalesce("root", "node").alias("root")
    )
    nodes = store(nodes, scratch)
    representatives = nodes.groupBy("root").agg(
        F.min(struct(isnull("id"), "id", "key")).alias("first")
    )
    representative_by_text = look_up(nodes, representatives, "root", "key").select(
        "key", "first"
    )
    is_isolated = col("first").isNull()
    return look_up(rows.drop("registers"), representative_by_text, "key", "id").select(
        "id",
        "key",
        "n_shingles",
        when(is_isolated, col("id")).otherwise(col("first.id")).alias("component_id"),
        (
            is_isolated
            | col("id").eqNullSafe(col("first.id")) & (col("key") == col("first.key"))
        ).alias("survives"),
    )


def _sketch_texts(texts: pa.Array, shingle_words: int) -> tuple:
    """Return the distinct shingle count and packed sketch registers of each text."""
    hashes, text_indices = _shingle_hashes(texts, shingle_words)
    packed = build_sketches(hashes, text_indices, len(texts)).view(np.uint8).ravel()
    return np.bincount(text_indices, minlength=len(texts)), to_binary_array(
        packed, np.arange(len(texts) + 1) * _SKETCH_BYTES
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and the source text index of each hash."""
    words = split_words(texts, NON_SPACE)
    word_hashes = words.hashes()[words.codes]
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(
            hashes
            + word_hashes.take(starts + offset, mode="clip")
            * (starts + offset < text_ends)
        )

    hash_offsets = lengths_to_offsets(counts)
    for start, end in pairwise(hash_offsets):
        hashes[start:end].sort()
    text_indices = offsets_to_segment_ids(hash_offsets)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], text_indices[is_first]


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return flatten_bytes(registers)[0].view(np.uint16).reshape(-1, BUCKETS)


def _join_tiles(chunk: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    """Compare each tile's probe rows (`asks`) with its targets (`answers`), emitting one edge per component merge."""
    registers = _unpack_registers(chunk["registers"])
    sizes = chunk["n_shingles"].to_numpy()
    bands = band_keys(registers, band_width(similarity.threshold))
    roots, is_probe, is_target = (
        np.array(chunk[name]) for name in ("root", "asks", "answers")
    )
    edges, shingle_cache = [], {}

    def get_shingles(row: int) -> set[bytes]:
        if row not in shingle_cache:
            shingle_cache[row] = similarity.shingles(chunk["text"][row].as_py())
        return shingle_cache[row]

    for start, end in pairwise(run_offsets(chunk["tile"].to_numpy())):
        tile = slice(start, end)
        for row in start + np.flatnonzero(is_probe[tile]):
            is_target[row] = False
            candidates = start + np.flatnonzero(
                is_target[tile] & (roots[tile] != roots[row])
            )
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            estimate = estimate_jaccard(
                registers[candidates], registers[row], sizes[candidates], sizes[row]
            )
            for candidate in candidates[similarity.may_hold(*estimate)]:
                if roots[candidate] != roots[row] and similarity.holds(
                    get_shingles(row), get_shingles(candidate)
                ):
                    edges.append((roots[candidate], roots[row]))
                    roots[tile][roots[tile] == roots[candidate]] = roots[row]
        shingle_cache.clear()
    return np.array(edges, np.int64).reshape(-1, 2).T
