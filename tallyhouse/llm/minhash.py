"""Near-duplicate document detection using an inverted index over MinHash signatures.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature, and two
sets are candidates if they collide in enough of these posting lists. A candidate pair must collide
within each set's prefix, its few shortest lists, so only those lists are merged. Long lists, caused
by boilerplate, are skipped, and collisions in them are counted by comparing the pair's signatures
(Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches").

Lists are merged in two passes. The first compares each set only with the heads of its lists, which
connects most of a large group in linear time. The second compares only sets in different groups, so
no link is lost and pairs within a group are never enumerated. Every link is verified against the
full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    lists_to_matrix,
    lengths_to_offsets,
    apply_text_udf,
    splitmix64,
    iter_sorted_groups,
    split_words,
    to_struct_array,
    hash_words,
)
from tallyhouse.llm.columns import (
    select_keyed_texts,
    row_key,
    with_struct_fields,
    join_results,
)
from tallyhouse.llm.components import find_component_roots
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import settle

# Approximate number of sets per block. Posting lists are compared in tiles of two blocks.
BLOCK_SETS = 256

# Size of the parity bitmap, in which each shingle flips one bit. The Hamming distance between two
# bitmaps is a lower bound on the number of shingles in which the sets differ.
PARITY_BITS = 2048

# Sentinel coordinate for lists that group sets by a shared head instead of a signature value.
NO_COORDINATE = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash accuracy settings for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    """Minimum Jaccard similarity of two texts' shingle sets, as a percentage."""

    coordinates: int = 64
    miss_rate: float = 1e-6
    """Maximum probability that a pair at exactly `min_percent` has too few collisions."""

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps false negatives within `miss_rate`."""
        n, p = self.coordinates, self.min_percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)), 1)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct ASCII-lowercased word n-grams. A shorter text is one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents, adding `n_shingles`, `component_id` and `kept` columns.

    `component_id` is the smallest `doc_id` in a connected component of near duplicates, and only
    that document is marked as kept. A null or wordless text has no shingles and matches nothing.
    Rows with the same id share one result, based on one of their texts chosen by content.
    Rows with a null id are kept, with null in the other two columns.
    """
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    sketches = settle(with_struct_fields(texts, _sketch(similarity)).drop("text"))
    members = settle(_assign_set_ids(sketches))
    canonical = members.filter(
        (F.col("doc_id") == F.col("set_id")) & (F.col("n_shingles") > 0)
    )
    sets = sketches.join(canonical, list(row_key()), "left_semi").dropDuplicates(
        list(row_key())
    )
    sets = _with_prefixes(settle(sets.drop("fingerprint")), similarity)

    # Only sets that can still have a match remain, so materialize only their texts.
    texts = settle(
        texts.join(sets, list(row_key()), "left_semi").dropDuplicates(list(row_key()))
    )
    postings = sets.select(
        "doc_id", "signature", F.explode("prefix").alias("coordinate")
    )
    postings = postings.select(
        F.col("signature")[F.col("coordinate")].alias("list"), "coordinate", "doc_id"
    )

    def find_links(entries: DataFrame) -> DataFrame:
        return _verify_pairs(
            _find_candidate_pairs(entries, sets, similarity), texts, similarity
        )

    groups = find_component_roots(find_links(_build_head_entries(postings)))
    groups = find_component_roots(
        groups.unionByName(find_links(_build_cross_group_entries(postings, groups)))
    )

    roots = groups.select(F.col("child").alias("set_id"), "parent")
    results = lookup_join(members, roots, ["set_id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("parent", "set_id").alias("component_id")
    )
    return join_results(
        docs,
        results,
        {"doc_id": F.col("doc_id")},
        lambda result: {
            "n_shingles": result["n_shingles"],
            "component_id": result["component_id"],
            "kept": result["component_id"].eqNullSafe(F.col("doc_id")),
        },
    )


def _sketch(similarity: SimilarityConfig) -> Column:
    """Compute the size, fingerprint, signature and parity bitmap of the shingle set of `text`.

    Each signature value is the full hash of the minimum shingle under that coordinate's
    permutation, salted per coordinate. Unrelated sets therefore share no posting list,
    regardless of corpus size.
    """
    salts = splitmix64(np.arange(1, similarity.coordinates + 1, dtype=np.uint64))
    multipliers = (salts | 1).astype(np.uint32)[:, None]

    def compute_minhashes(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > 128 * len(salts):
            halves = np.array_split(shingles, 2)
            shingles = np.concatenate([compute_minhashes(half) for half in halves])
        return shingles[(multipliers * shingles.astype(np.uint32)).argmin(axis=1)]

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, lower=True)
        sizes = np.zeros(len(texts), np.int64)
        fingerprints = [None] * len(texts)
        signatures = np.zeros((len(texts), len(salts)), np.uint64)
        parities = np.zeros((len(texts), PARITY_BITS // 8), np.uint8)
        for row, hashes in enumerate(RaggedArray(hash_words(words), offsets).rows()):
            if len(hashes):
                shingles = _hash_shingles(hashes, similarity.shingle_words)
                sizes[row], fingerprints[row] = len(shingles), xxhash.xxh3_128_digest(
                    shingles
                )
                signatures[row] = compute_minhashes(shingles)
                flips = np.bincount(
                    shingles.view(np.int64) % PARITY_BITS, minlength=PARITY_BITS
                )
                parities[row] = np.packbits(flips % 2 == 1)
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(fingerprints, pa.binary()),
            signature=_to_list_array(splitmix64(signatures + salts)),
            parity=_to_list_array(parities),
        )

    schema = "n_shingles bigint, fingerprint binary, signature array<bigint>, parity array<bigint>"
    return apply_text_udf(lambda: sketch_batch, schema)


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    count = max(len(words) - width + 1, 1)
    shingles = words[:count]
    for shift in range(1, min(width, len(words))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15) + words[shift : shift + count]
        )
    shingles = np.sort(splitmix64(shingles))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    return RaggedArray(
        longs.ravel(), lengths_to_offsets([longs.shape[1]] * len(longs))
    ).to_lists()


def _assign_set_ids(sketches: DataFrame) -> DataFrame:
    """Return one row per document, with `set_id` as the smallest id with the same shingle set."""
    min_sketch = F.min(F.struct("fingerprint", "version", "n_shingles")).alias("chosen")
    members = sketches.groupBy("doc_id").agg(min_sketch).select("doc_id", "chosen.*")
    set_ids = members.groupBy("fingerprint").agg(F.min("doc_id").alias("set_id"))
    joined = lookup_join(members, set_ids, ["fingerprint"], "left", hot_as_in=sketches)
    return joined.withColumn("set_id", F.coalesce("set_id", "doc_id")).drop(
        "fingerprint"
    )


def _with_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the sets with enough shared posting lists and add their `prefix` of coordinates.

    Lists are ordered by length. Singleton lists come first and need no merging.
    """
    postings = sets.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "list")
    )
    lengths = settle(postings.groupBy("list").count().filter(F.col("count") > 1))
    ordered = F.sort_array(F.collect_list(F.struct("count", "list", "coordinate")))[
        "coordinate"
    ]
    shared = (
        lookup_join(postings, lengths, ["list"])
        .groupBy("doc_id")
        .agg(ordered.alias("lists"))
    )
    n_extra_lists = F.size("lists") - similarity.min_collisions
    prefixes = shared.filter(n_extra_lists >= 0).select(
        "doc_id", F.slice("lists", 1, n_extra_lists + 1).alias("prefix")
    )
    return settle(sets.join(prefixes, "doc_id"))


def _build_head_entries(postings: DataFrame) -> DataFrame:
    """Build distinct entries pairing each set with the head (smallest id) of each prefix list."""
    heads = postings.groupBy("list").agg(F.min("doc_id").alias("head"))
    entries = lookup_join(postings, heads, ["list"]).select(
        F.col("head").alias("list"), "doc_id"
    )
    return entries.distinct().withColumns(
        {
            "coordinate": F.lit(NO_COORDINATE),
            "group": F.col("doc_id"),
            "probes": F.col("doc_id") == F.col("list"),
        }
    )


def _build_cross_group_entries(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Build entries for multi-group lists, marking sets outside the largest group as probes."""
    roots = groups.select(F.col("child").alias("doc_id"), "parent")
    grouped = postings.join(roots, "doc_id", "left").select(
        "list", "coordinate", "doc_id", F.coalesce("parent", "doc_id").alias("group")
    )
    sizes = grouped.groupBy("list", "group").count()
    largest = F.max(F.struct("count", "group"))["group"].alias("largest")
    mixed = (
        sizes.groupBy("list")
        .agg(largest, F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    entries = lookup_join(grouped, mixed.drop("groups"), ["list"], hot_as_in=postings)
    return entries.withColumn("probes", F.col("group") != F.col("largest")).drop(
        "largest"
    )


def _find_candidate_pairs(
    entries: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find candidates by comparing `probes` with entries of other groups in the same `list`.

    Probes fill the first blocks of a list and non-probes fill the rest. A tile pairs a probe block
    with itself or a later block, so a list of any length is distributed across tasks.
    """
    entries = settle(entries)
    is_probe, block = F.col("probes"), F.col("block")
    block_counts = entries.groupBy("list").agg(
        F.ceil(F.count_if(is_probe) / BLOCK_SETS).alias("probing"),
        F.ceil(F.count_if(~is_probe) / BLOCK_SETS).alias("resting"),
    )
    n_probe = F.col("probing")
    n_other = F.col("resting")
    id_hash = F.xxhash64("doc_id")
    bucketed = lookup_join(
        entries, block_counts.filter(n_other > 0), ["list"]
    ).withColumn(
        "block",
        F.when(is_probe, F.pmod(id_hash, n_probe)).otherwise(
            n_probe + F.pmod(id_hash, n_other)
        ),
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_probe, n_probe + n_other).otherwise(n_probe) - 1
    )
    tiled = bucketed.join(sets, "doc_id").withColumn(
        "partner", F.explode(paired_blocks)
    )
    tiled = tiled.withColumns(
        {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
    ).drop("version", "probing", "resting", "partner", "probes")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, tile_key):
            if len(
                pairs := _find_tile_pairs(tile, similarity.min_percent, min_collisions)
            ):
                yield pairs

    tile_key = ["list", "low", "high"]
    min_collisions = similarity.min_collisions
    tiles = tiled.repartition(*tile_key).sortWithinPartitions(*tile_key)
    return settle(tiles.mapInArrow(compare_tiles, "child bigint, parent bigint"))


def _find_tile_pairs(
    tile: pa.RecordBatch, min_percent: int, min_collisions: int
) -> pa.RecordBatch:
    """Return the pairs in a tile that pass the collision, parity and size filters."""
    ids, groups, blocks, sizes = (
        tile[name].to_numpy() for name in ("doc_id", "group", "block", "n_shingles")
    )
    low, high, coordinate = (
        tile[name][0].as_py() for name in ("low", "high", "coordinate")
    )
    signatures = lists_to_matrix(tile["signature"])
    parities = lists_to_matrix(tile["parity"]).view(np.uint64)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    collisions = signatures[left, None] == signatures[right]
    mask = (collisions.sum(axis=2) >= min_collisions) & (
        groups[left, None] != groups[right]
    )
    if low == high:
        mask &= ids[left, None] < ids[right]
    if coordinate > 0:
        # Deduplicate pairs that share several prefix lists by keeping the lowest coordinate.
        prefixes = RaggedArray.of_lists(tile["prefix"])
        in_prefix = np.zeros(signatures.shape, bool)
        in_prefix[prefixes.row_numbers, prefixes.values] = True
        mask &= ~(collisions & in_prefix[left, None] & in_prefix[right])[
            :, :, :coordinate
        ].any(axis=2)

    rows, columns = np.nonzero(mask)
    src, dst = left[rows], right[columns]
    hamming_distance = np.bitwise_count(parities[src] ^ parities[dst]).sum(
        axis=1, dtype=np.int64
    )
    min_diff = np.maximum(hamming_distance, np.abs(sizes[src] - sizes[dst]))
    is_candidate = (100 + min_percent) * min_diff <= (100 - min_percent) * (
        sizes[src] + sizes[dst]
    )
    src = ids[src[is_candidate]]
    dst = ids[dst[is_candidate]]
    return pa.record_batch(
        {"child": np.maximum(src, dst), "parent": np.minimum(src, dst)}
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity, computed on word shingles instead of hashes."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)

        def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
            left = get_shingles(left.as_py())
            right = get_shingles(right.as_py())
            overlap = len(left & right)
            return 100 * overlap >= similarity.min_percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["child_text"], batch["parent_text"]), pa.bool_()
            )
            yield batch.select(["child", "parent"]).filter(mask)

    pairs_with_text = pairs
    for side in ("child", "parent"):
        text = F.col("text").cast("binary").alias(f"{side}_text")
        side_texts = texts.select(F.col("doc_id").alias(side), text)
        pairs_with_text = lookup_join(
            pairs_with_text, side_texts, [side], hot_as_in=pairs
        )
    return pairs_with_text.mapInArrow(verify_batches, "child bigint, parent bigint")
