"""Near-duplicate clustering with Order MinHash (Marcais et al., 2019) and banded alignment.

Texts that share a sketch are grouped into a bucket. Each text is first aligned with the shortest
text in its bucket, which has the least content beyond what they all share. This resolves a group of
duplicates in linear time. Buckets that still contain multiple clusters are then searched
exhaustively, in tiles of bounded size, for edges between those clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from subtally.llm.alignment import pairs_within_edits, within_edits
from subtally.llm.batches import map_texts, row_key, slice_by_size, to_utf8, row_struct
from subtally.llm.forests import contracted_components, find_component_roots
from subtally.llm.words import hash_windows, hash_words, split_by_group, splitmix64
from subtally.operators.joins import skew_safe_join
from subtally.operators.skew import get_shuffle_partitions
from subtally.session import stage

_PARITY_BITS = 2_048
_PAIRS_AT_ONCE, _WORDS_AT_ONCE = 1 << 12, 1 << 18
# Number of words per additional tile slot, so long texts count more toward the tile size.
_WORDS_PER_MINIMUM = 1_000
_HASH_BATCH_SIZE = 1 << 20
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash configuration.

    Each text gets ``sketches`` sketches. A sketch holds the ``minima`` shingles with the smallest
    hashes, in text order, where a shingle is ``shingle`` consecutive words.

    Two texts match if they share a sketch and 1 - word edit distance / longer length is at least
    ``similarity``. The defaults are tuned for a similarity of 0.8: an edit changes at most two
    bigrams, which leaves a Jaccard index of at least 3/7. Such texts share a sketch with a
    probability of about 0.99, rising to over 0.9999 at a similarity of 0.85. Repeated bigrams
    within a text reduce this probability. A lower ``similarity`` requires more sketches.
    """

    shingle: int = 2
    minima: int = 3
    sketches: int = 64
    similarity: float = 0.8
    tile: int = 512
    seed: int = 0


def _hash_with_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each item combined with its number of previous occurrences."""
    order = np.argsort(hashes, kind="stable")
    positions = np.arange(len(hashes), dtype=np.uint64)
    is_run_start = np.diff(hashes[order], prepend=hashes[:1]) != 0
    salted = hashes.copy()
    salted[order] += (
        positions - np.maximum.accumulate(positions * is_run_start)
    ) * _HASH_MULTIPLIER
    return splitmix64(salted).astype(np.uint32)


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash word shingles, padding both ends so one edit cannot change most shingles of a short text."""
    padding = np.zeros(width - 1, np.uint64)
    words = np.concatenate(
        [padding, words if len(words) else np.zeros(1, np.uint64), padding]
    )
    return _hash_with_occurrence(
        hash_windows(words, np.arange(len(words) - width + 1), width)
    )


def _min_hash_positions(
    shingles: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Return the sorted positions of the ``count`` smallest shingle hashes for each permutation."""
    positions = np.empty((len(multipliers), count), np.int64)
    step = max(1, _HASH_BATCH_SIZE // len(shingles))
    for start in range(0, len(multipliers), step):
        hashes = multipliers[start : start + step, None] * shingles
        for min_positions in positions[start : start + step].T:
            min_positions[:] = hashes.argmin(axis=1)
            hashes[np.arange(len(hashes)), min_positions] = 0xFFFFFFFF
    return np.sort(positions)


def _permutation_multipliers(config: OrderMinHash) -> np.ndarray:
    """Return one odd multiplier per sketch, each defining a permutation of the 32-bit hash space."""
    rng = np.random.default_rng(config.seed)
    return rng.integers(1 << 32, size=config.sketches, dtype=np.uint32) | 1


def _compute_sketches(texts: list[bytes], config: OrderMinHash) -> list:
    """Return each text's word count and LSH bucket IDs."""
    (hashes, word_counts), multipliers = hash_words(texts), _permutation_multipliers(
        config
    )
    signatures = np.zeros((len(texts), config.sketches, config.minima), np.uint64)
    for signature, words in zip(signatures, split_by_group(hashes, word_counts)):
        shingles = _hash_shingles(words, config.shingle)
        count = min(config.minima, len(shingles))
        signature[:, :count] = shingles[
            _min_hash_positions(shingles, multipliers, count)
        ]
    sketch_ids = np.arange(config.sketches, dtype=np.uint64)
    buckets = sketch_ids << 32
    for i in range(config.minima):
        buckets = splitmix64(buckets ^ signatures[..., i])
    # Store the sketch ID in the low bits so a bucket has the same index in every text's bucket list.
    buckets = buckets << (config.sketches - 1).bit_length() | sketch_ids
    return [word_counts, list(buckets.view(np.int64))]


def _compute_profiles(texts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield each text's word IDs and a parity bitmap for pruning pairs without false negatives.

    Each word occurrence flips one bit, so the Hamming distance between two bitmaps is a lower bound
    on the number of differing words.
    """
    for words in split_by_group(*hash_words(texts)):
        flip_counts = np.bincount(
            _hash_with_occurrence(words) % _PARITY_BITS, minlength=_PARITY_BITS
        )
        yield words.astype("<u4").tobytes(), np.packbits(flip_counts & 1).tobytes()


def _text_digest() -> Column:
    return unhex(md5(to_utf8())).alias("digest")


def cluster_near_duplicates(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``class_id`` and ``is_representative`` for every row.

    A cluster is a connected component of matching texts, and ``class_id`` is its smallest
    ``doc_id`` (nulls last). Ties on that ID are broken by text, and duplicate rows get the same
    result. Null, empty and whitespace-only texts form one cluster. Other columns are ignored.
    """
    schema = "n_words long, buckets array<long>"
    carry = ["doc_id", row_key(), _text_digest()]
    sketches = stage(
        map_texts(docs, lambda texts: _compute_sketches(texts, config), schema, carry)
    )
    distinct = sketches.select("digest", "n_words", "buckets").distinct()
    texts = stage(distinct.withColumn("node", monotonically_increasing_id()))
    nodes = _join_components(
        texts.select("digest", "node"), _find_text_components(docs, texts, config)
    )

    members = stage(
        skew_safe_join(sketches.select("doc_id", "row_key", "digest"), nodes, "digest")
    )
    sort_key = struct(col("doc_id").isNull().alias("is_last"), "doc_id", "row_key")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    return skew_safe_join(members, representatives, "component").select(
        "doc_id",
        "row_key",
        col("first.doc_id").alias("class_id"),
        (col("row_key") == col("first.row_key")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, preserving all columns."""
    representatives = cluster_near_duplicates(docs, config).where("is_representative")
    representatives = stage(representatives.groupBy("row_key").count())
    rows = docs.select(row_struct(), row_key())
    unique_rows, duplicate_rows = (
        skew_safe_join(
            rows,
            representatives.where(condition).select("row_key"),
            "row_key",
            "left_semi",
        )
        for condition in ("count = 1", "count > 1")
    )
    deduplicated = duplicate_rows.groupBy("row_key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _join_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_safe_join(df, components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_text_components(
    docs: DataFrame, texts: DataFrame, config: OrderMinHash
) -> DataFrame:
    """Return the component of each distinct text that is connected to a smaller node ID."""
    # Rank by length and break ties by content hash, so the result is independent of partitioning.
    rank = shiftleft("n_words", 32) + shiftrightunsigned(xxhash64("digest"), 32)
    entries = texts.select(
        "node", "n_words", rank.alias("rank"), explode("buckets").alias("bucket")
    )
    center = min_by("node", "rank").alias("other")
    buckets = entries.groupBy("bucket").agg(center, F.count("*").alias("n"))
    members = stage(
        skew_safe_join(
            entries.drop("rank"), stage(buckets.where("n > 1").drop("n")), "bucket"
        )
    )

    candidate_nodes = texts.select("digest", "node", "buckets").join(
        members, "node", "left_semi"
    )
    candidate_docs = skew_safe_join(
        docs.select(_text_digest(), to_utf8()), stage(candidate_nodes), "digest"
    )
    schema = "words binary, parities binary"
    carry = ["node", "buckets"]
    profiles = map_texts(
        candidate_docs, lambda texts: zip(*_compute_profiles(texts)), schema, carry
    )
    profiles = stage(profiles.dropDuplicates(["node"]))
    words = profiles.select("node", "words")

    center_pairs = members.select("node", "other").where("node != other").distinct()
    components = contracted_components(
        _filter_similar_pairs(center_pairs, words, config.similarity)
    )
    cross_edges = stage(
        _find_cross_cluster_edges(
            _join_components(members, components), profiles, config
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else contracted_components(components.union(cross_edges))
    )


def _filter_similar_pairs(
    pairs: DataFrame, words: DataFrame, threshold: float
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose edit similarity is at least ``threshold``."""

    def is_similar(left: pa.BinaryScalar, right: pa.BinaryScalar) -> bool:
        left = np.frombuffer(left.as_py(), "<u4")
        right = np.frombuffer(right.as_py(), "<u4")
        return within_edits(
            left, right, int((1 - threshold) * max(len(left), len(right)) + 1e-9)
        )

    def verify_pairs(batches):
        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["words"], batch["other_words"]), pa.bool_()
            )
            yield batch.select(["node", "other"]).filter(mask)

    # Join on ``other`` first: many pairs share it, and its repeated words compress well.
    joined = skew_safe_join(
        skew_safe_join(pairs, words.toDF("other", "other_words"), "other"),
        words,
        "node",
    )
    # Alignment is compute-heavy relative to input size, so repartition explicitly to prevent coalescing.
    repartitioned = joined.repartition(
        get_shuffle_partitions(pairs.sparkSession), "node", "other"
    )
    return stage(repartitioned.mapInArrow(verify_pairs, "node long, other long"))


def _find_cross_cluster_edges(
    members: DataFrame, profiles: DataFrame, config: OrderMinHash
) -> DataFrame:
    """Find enough edges to connect all clusters that have similar texts in the same bucket.

    Every such pair includes a text outside the bucket's largest cluster, so only those texts are
    used as probes against the full bucket. Both sides are split into tiles, and each pair of tiles
    is processed as one group.
    """
    slots = (floor(col("n_words") / _WORDS_PER_MINIMUM) + 1).alias("places")
    members = stage(members.select("bucket", "node", "component", slots))
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("places").alias("count"))
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(F.sum("count") / config.tile).alias("tiles"),
            ceil((F.sum("count") - F.max("count")) / config.tile).alias("probe_tiles"),
        )
        .where("probe_tiles > 0")
    )
    candidates = skew_safe_join(members, stage(mixed_buckets), "bucket")
    is_outsider = col("component") != col("largest")
    candidates = stage(
        skew_safe_join(candidates, profiles, "node").withColumn(
            "is_outsider", is_outsider
        )
    )
    prior_buckets = expr(
        "slice(buckets, 1, array_position(buckets, bucket) - 1) AS earlier"
    )
    payload_cols = prior_buckets, "component", "words", "parities", "is_outsider"

    def assign_tiles(
        df: DataFrame, tile_col: str, other_tile_col: str, is_probe: bool
    ) -> DataFrame:
        return df.select(
            "bucket",
            pmod(xxhash64("node"), col(f"{tile_col}s")).alias(tile_col),
            explode(sequence(lit(0), col(f"{other_tile_col}s") - 1)).alias(
                other_tile_col
            ),
            struct(*payload_cols, lit(is_probe).alias("is_probe")).alias("text"),
        )

    probes = assign_tiles(candidates.where("is_outsider"), "probe_tile", "tile", True)
    tiles = (
        probes.unionByName(assign_tiles(candidates, "tile", "probe_tile", False))
        .groupBy("bucket", "tile", "probe_tile")
        .agg(collect_list("text").alias("texts"))
    )

    def search_tiles(batches):
        for batch in batches:
            for tile in batch["texts"]:
                if len(edges := _search_tile(tile.values, config.similarity)):
                    yield edges

    return tiles.select("texts").mapInArrow(search_tiles, "node long, other long")


def _search_tile(texts: pa.StructArray, threshold: float) -> pa.RecordBatch:
    """Align the pairs that pass the length and parity filters, emitting at most one edge per cluster.

    A pair that shares multiple buckets is aligned only in the first one.
    """
    prior_buckets, *columns = texts.flatten()
    components, words, parities, is_outsider, is_probe = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    prior_buckets = prior_buckets.flatten().to_numpy().reshape(len(texts), -1)
    lengths, words = np.array([len(packed) // 4 for packed in words]), np.frombuffer(
        b"".join(words), "<u4"
    )
    parities = np.frombuffer(b"".join(parities), np.uint64).reshape(len(lengths), -1)

    def max_edits(pairs):
        return ((1 - threshold) * lengths[pairs].max(axis=0) + 1e-9).astype(np.int64)

    def length_diff(pairs):
        return abs(lengths[pairs[0]] - lengths[pairs[1]])

    def prune_pairs(pairs):
        pairs = pairs[:, length_diff(pairs) <= max_edits(pairs)]
        # A substitution accounts for at most two differing words, an insertion or deletion for one.
        hamming_dist = np.bitwise_count(parities[pairs[0]] ^ parities[pairs[1]]).sum(
            1, np.int64
        )
        pairs = pairs[:, hamming_dist + length_diff(pairs) <= 2 * max_edits(pairs)]
        return pairs[
            :, (prior_buckets[pairs[0]] != prior_buckets[pairs[1]]).all(axis=1)
        ]

    # Two texts outside the largest cluster are paired twice, once with each as the probe. Keep one.
    pair_mask = (
        is_probe[:, None]
        & ~is_probe
        & ((components[:, None] > components) | ~is_outsider)
    )
    cross_pairs = np.array(np.nonzero(pair_mask))
    batches = np.array_split(
        cross_pairs, cross_pairs.shape[1] // _PAIRS_AT_ONCE + 1, axis=1
    )
    candidates = np.hstack([prune_pairs(pairs) for pairs in batches])
    candidates = candidates[:, np.argsort(lengths[candidates].max(axis=0))]

    clusters, cluster_idx = np.unique(components, return_inverse=True)
    roots = np.arange(len(clusters))
    for chunk in slice_by_size(lengths[candidates].max(axis=0) + 1, _WORDS_AT_ONCE):
        pairs = candidates[:, chunk]
        pairs = pairs[:, np.not_equal(*roots[cluster_idx[pairs]])]
        matches = pairs[:, pairs_within_edits(words, lengths, pairs, max_edits(pairs))]
        roots = find_component_roots(roots[cluster_idx[matches]], len(clusters))[roots]
    is_merged = clusters[roots] != clusters
    return pa.record_batch(
        {"node": clusters[is_merged], "other": clusters[roots][is_merged]}
    )
