"""Near-duplicate detection using banded locality-sensitive hashing (LSH) of DartMinHash signatures.

Two texts share an edge if the weighted Jaccard similarity of their word shingles reaches a threshold.
A duplicate class is a connected component of the resulting graph.

1. Identical texts are deduplicated into one node. Each band of a node's signature is hashed to a bucket.
   Only nodes that share a bucket become candidates.
2. The best-connected node of each shared bucket is its pivot. All buckets with the same pivot form a
   candidate group, so a text is shuffled once per group rather than once per band.
3. Each group is split into tiles of bounded size, with the pivot replicated to each. A task computes the
   exact similarities in a tile and returns one edge per node, never all pairs.
4. Nodes connected to the pivot are transitively connected and need no comparison with each other, so a
   group of near-duplicates takes linear work. The remaining nodes are compared with the rest of the group,
   tile by tile, unless they have too many unique shingles to reach the threshold. This prunes the many
   texts that only share a passage.

Any two similar nodes that share a bucket therefore end up in the same class. Bucket and group sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.arrays import list_array, random_bits, concat_ranges, is_run_start
from tallycast.llm.components import find_connected_components
from tallycast.llm.darts import (
    Shingles,
    compute_band_keys,
    compute_signatures,
    log_tf_weights,
)
from tallycast.llm.documents import (
    SMALL_BATCH_CONF,
    document_id,
    filter_documents,
    map_texts,
    sliced,
    text_hash,
    sanitize_text,
    scratch_scope_with_shuffle_cleanup,
)
from tallycast.operators.lookup import Lookup
from tallycast.workspace import materialize

_TEXTS_PER_CHUNK = 512
_MATRIX_COLUMNS = 2_048
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With 32 bands of 6 coordinates, a pair at a similarity of 0.8 shares no bucket with probability
    0.00006, and a pair at 0.85 with probability 0.0000003. A tile holds up to two chunks of about
    ``chunk_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_coordinates: int = 6
    chunk_bytes: int = 2 * 1024 * 1024

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            self.n_bands,
            self.band_coordinates,
            self.chunk_bytes,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and all sizes must be positive."
            )


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_hash`` for every input row.

    ``class_id`` is the smallest ID in the class, and ``kept`` flags that document and its duplicate rows.
    Null IDs sort last, and ties are broken by text hash. Case and whitespace are ignored.
    A text shorter than a shingle matches only texts with the same words, so null, empty and blank texts
    form one class. Texts are never truncated. Duplicate rows each count towards ``class_size``.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    digest = F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16).alias("digest")
    with scratch_scope_with_shuffle_cleanup(
        docs.sparkSession, SMALL_BATCH_CONF
    ) as save_result:
        hashed_docs = materialize(
            docs.select(
                document_id(),
                text_hash(),
                digest,
                _lsh_buckets(config).alias("buckets"),
            )
        )
        distinct = hashed_docs.select("digest", "buckets").dropDuplicates(["digest"])
        nodes = materialize(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        node_ids = nodes.select("digest", "node")

        candidate_lookup = Lookup.of(
            node_ids.join(_build_candidate_groups(nodes), "node"), ["digest"]
        )
        texts = candidate_lookup.attach(
            docs.select(digest, sanitize_text().alias("text")), "inner"
        )
        edges = _find_similarity_edges(
            texts.drop("digest").dropDuplicates(["node"]), config
        )

        roots = Lookup(find_connected_components(edges), ["node"]).attach(node_ids)
        class_lookup = Lookup.of(
            roots.select("digest", F.coalesce("root", "node").alias("class")),
            ["digest"],
        )
        return save_result(
            _assign_class_ids(
                materialize(
                    class_lookup.attach(hashed_docs.drop("buckets")).drop("digest")
                )
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per class found by ``find_near_duplicates``, preserving all columns."""
    return filter_documents(docs, find_near_duplicates(docs, config), once=True)


def pairwise_similarities(shingles: Shingles) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of every pair of texts in a tile.

    The n-th occurrence of a shingle is a separate element, weighted by its increment to the shingle's weight.
    The sum of minimum weights then equals the weight of the intersection, which is a matrix product.
    """
    occurrences = concat_ranges(0, shingles.counts)
    elements = random_bits(np.repeat(shingles.hashes, shingles.counts), occurrences)
    sort_order = np.argsort(elements)
    is_first = is_run_start(elements[sort_order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    sort_order = sort_order[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    text_indices = np.repeat(shingles.owners, shingles.counts)[sort_order]
    occurrences = occurrences[sort_order]
    sqrt_weights = np.sqrt(
        log_tf_weights(occurrences + 1) - log_tf_weights(occurrences)
    )

    intersection = np.zeros((shingles.n_texts, shingles.n_texts))
    block_starts = np.flatnonzero(is_run_start(columns // _MATRIX_COLUMNS)).tolist()
    for start, stop in pairwise([*block_starts, len(columns)]):
        matrix = np.zeros((shingles.n_texts, columns[stop - 1] - columns[start] + 1))
        matrix[text_indices[start:stop], columns[start:stop] - columns[start]] = (
            sqrt_weights[start:stop]
        )
        intersection += matrix @ matrix.T
    totals = shingles.total_weights
    np.fill_diagonal(intersection, totals)
    return intersection / (totals[:, None] + totals - intersection)


def _lsh_buckets(config: NearDedupConfig) -> Column:
    n_coordinates = config.n_bands * config.band_coordinates

    def compute_buckets(texts: pa.Array) -> pa.Array:
        keys = compute_band_keys(
            compute_signatures(Shingles.of(texts, config.shingle_words), n_coordinates),
            config.n_bands,
        )
        return list_array(keys.ravel(), np.arange(len(texts) + 1) * config.n_bands)

    # Budget a fixed overhead per row: even the shortest text needs enough DartMinHash darts to fill every coordinate.
    return map_texts(
        "text", compute_buckets, "array<bigint>", row_bytes=64 * n_coordinates
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return each node that shares a bucket, with the pivots of its shared buckets (at most one per band)."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    entries = Lookup.of(shared_buckets, ["bucket"]).attach(entries, "inner")
    entries = materialize(
        entries.withColumn("reach", F.sum("count").over(Window.partitionBy("node")))
    )
    pivots = entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "node"))["node"].alias("pivot")
    )
    members = Lookup.of(pivots, ["bucket"]).attach(
        entries.select("bucket", "node"), "inner"
    )
    return members.groupBy("node").agg(F.collect_set("pivot").alias("pivots"))


def _find_similarity_edges(candidates: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return edges that connect, directly or transitively, every pair of similar nodes in a candidate group."""
    chunk_fraction = F.octet_length("text") / config.chunk_bytes
    load = F.least(F.greatest(chunk_fraction, F.lit(1 / _TEXTS_PER_CHUNK)), F.lit(0.5))
    candidates = materialize(candidates.withColumn("load", load))
    members = candidates.withColumn("pivot", F.explode("pivots")).drop("pivots")

    group_sizes = members.groupBy("pivot").agg(F.ceil(F.sum("load")).alias("n_chunks"))
    large_groups = Lookup.of(group_sizes.filter(F.col("n_chunks") > 1), ["pivot"])
    n_chunks = F.coalesce("n_chunks", F.lit(1))
    all_tiles = F.sequence(F.lit(0), n_chunks - 1)
    assigned_tile = F.array(_chunk_id(n_chunks))
    tiles = F.when(F.col("node") == F.col("pivot"), all_tiles).otherwise(assigned_tile)
    initial_edges = _compare_tiles(
        large_groups.attach(members).withColumn("tile", F.explode(tiles)), config
    )
    if not large_groups.n_bytes:
        return initial_edges

    connectivity = initial_edges.select(
        "pivot", "node", (F.col("other") != F.col("pivot")).alias("is_apart")
    ).distinct()
    large_group_members = materialize(
        large_groups.attach(members, "inner").join(connectivity, ["pivot", "node"])
    )
    if not large_group_members.filter("is_apart").count():
        return initial_edges
    remaining = materialize(
        large_group_members.join(
            _find_isolated_nodes(large_group_members, config), "node", "left_anti"
        )
    )
    return initial_edges.unionByName(
        _compare_tiles(_build_remaining_tiles(remaining), config)
    )


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_chunks)


def _find_isolated_nodes(members: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the nodes with too much weight in unshared shingles to reach the similarity threshold."""

    def compute_weight_fractions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            shingles = Shingles.of(batch["text"], config.shingle_words)
            fraction = shingles.weights / shingles.total_weights[shingles.owners]
            node = batch["node"].take(shingles.owners)
            yield pa.record_batch(
                {
                    "shingle": shingles.hashes.view(np.int64),
                    "node": node,
                    "share": fraction,
                }
            )

    texts = members.select("node", "text").dropDuplicates(["node"])
    by_shingle = texts.mapInArrow(
        compute_weight_fractions, "shingle bigint, node bigint, share double"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.count("*").alias("n"),
        F.min("node").alias("node"),
        F.min("share").alias("share"),
    )
    unshared_weights = (
        by_shingle.filter(F.col("n") == 1)
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return unshared_weights.filter(
        F.col("share") > 1 - config.threshold + _ROUNDING_TOLERANCE
    ).select("node")


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair each chunk of nodes not connected to their pivot with every other chunk in the candidate group."""
    is_unmatched = F.col("is_apart")
    n_unmatched_chunks = F.col("n_apart")
    n_matched_chunks = F.col("n_joined")
    group_sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(is_unmatched, F.col("load")))).alias("n_apart"),
        F.greatest(F.ceil(F.sum(F.when(~is_unmatched, F.col("load")))), F.lit(1)).alias(
            "n_joined"
        ),
    )
    members = Lookup.of(group_sizes.filter(n_unmatched_chunks > 0), ["pivot"]).attach(
        members, "inner"
    )
    chunk = F.when(is_unmatched, _chunk_id(n_unmatched_chunks)).otherwise(
        n_unmatched_chunks + _chunk_id(n_matched_chunks)
    )
    n_partners = F.when(is_unmatched, n_unmatched_chunks + n_matched_chunks).otherwise(
        n_unmatched_chunks
    )
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.least(chunk, "partner") * (
        n_unmatched_chunks + n_matched_chunks
    ) + F.greatest(chunk, "partner")
    return paired.filter(F.col("partner") != chunk).withColumn("tile", tile)


def _compare_tiles(tiles: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Emit an edge from each node to its component's representative within the tile, preferring the pivot."""

    def compute_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
        adjacency = (
            pairwise_similarities(shingles) >= config.threshold - _ROUNDING_TOLERANCE
        )
        nodes = tile["node"].to_numpy()
        representatives = _find_component_representatives(
            adjacency, np.argsort(nodes != tile["pivot"][0].as_py(), kind="stable")
        )
        return pa.table(
            {"pivot": tile["pivot"], "node": nodes, "other": nodes[representatives]}
        )

    grouped = tiles.select("pivot", "tile", "node", "text").groupBy("pivot", "tile")
    return materialize(
        grouped.applyInArrow(compute_edges, "pivot bigint, node bigint, other bigint")
    )


def _find_component_representatives(
    adjacency: np.ndarray, priority_order: np.ndarray
) -> np.ndarray:
    """Return, for each node, the member of its connected component that comes first in ``priority_order``."""
    representatives = np.full(len(adjacency), -1)
    for root in priority_order:
        frontier = [root] if representatives[root] < 0 else []
        while len(frontier):
            representatives[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (representatives < 0)
            )
    return representatives


def _assign_class_ids(members: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    classes = members.groupBy("class").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    # Most rows are in singleton classes, which need no lookup entry.
    joined = Lookup.of(classes.filter(F.col("class_size") > 1), ["class"]).attach(
        members
    )
    min_key = F.coalesce("first", sort_key)
    size = F.coalesce("class_size", F.lit(1)).alias("class_size")
    is_canonical = (sort_key == min_key).alias("kept")
    return joined.select(
        "doc_id", min_key["doc_id"].alias("class_id"), size, is_canonical, "text_hash"
    )
