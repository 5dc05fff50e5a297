"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingles are deduplicated into one *set*, so they add no further cost.
2. The LSH forest assigns sets to nodes. Sets that collide in a node are candidate pairs.
3. Colliding sets are collected into *groups* of neighbours and split into *blocks* of bounded size.
4. Within a *large group* (one with several blocks), sets proven to be mutually similar move to a
   separate group, a *clique*, whose internal links are counted with a single sum.
5. Every other pair of blocks whose groups share a node forms a *tile*, which verifies its pairs
   exactly. Each pair is in only one tile, and a tile returns a count and a spanning edge per set.
6. The connected components of those edges are the clusters.

As a result, a tight group of near-duplicates takes linear work, a loose one is spread across many
tiles, pairs are never materialized and candidates are never capped. Shingles, sets and rows are
identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.llm.arrays import sizes_to_offsets, offsets_to_parent_indices
from raintide.llm.cliques import find_clique_members
from raintide.llm.forest import LshForest, compute_shingle_sets
from raintide.llm.tasks import broadcast_if_small, split_batches
from raintide.llm.words import as_bytes, hash_words
from raintide.operators.graph import connected_components
from raintide.operators.joins import lookup_join, prefilter
from raintide.storage import materialize, scratch_tables

# Number of shared shingles per matrix multiplication within a tile.
_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and partitioning settings for the Jaccard join.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace, and ASCII letters are
            lowercased.
        block_sets, block_shingles: Approximate maximum number of sets and shingles per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()
    block_sets: int = 512
    block_shingles: int = 2**19


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's near-duplicate cluster, keeping only ``doc_id`` from the input.

    ``n_links`` counts the other documents whose similarity to it meets the threshold, including
    exact duplicates. Directly or transitively linked documents form a cluster of ``class_size``
    documents, and ``class_id`` is the smallest ``doc_id`` in the cluster.

    A text shorter than one shingle links only to texts with the same words, so all null, empty and
    blank texts form one cluster. Every row counts as a document, even if its id is null or
    duplicated. Empty input returns no rows.
    """
    return _cluster_documents(documents, similarity).select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) from each ``jaccard_join`` cluster.

    The input columns are preserved. Documents in singleton clusters are not shuffled as long as
    the keys of the other documents are small enough to broadcast.
    """
    duplicates = _cluster_documents(documents, similarity).filter(
        F.col("class_size") > 1
    )
    duplicate_keys = materialize(duplicates.select("row_key", "first_key").distinct())
    representative_keys = duplicate_keys.filter(
        F.col("row_key") == F.col("first_key")
    ).select("row_key")

    rows = documents.select(
        _row_key().alias("row_key"), F.struct("*").alias("document")
    )
    singletons = rows.join(
        broadcast_if_small(duplicate_keys.select("row_key")), "row_key", "left_anti"
    )
    representatives = rows.join(
        broadcast_if_small(representative_keys), "row_key", "left_semi"
    )
    return singletons.union(representatives.dropDuplicates(["row_key"])).select(
        "document.*"
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the join result, plus each row's key and the key of its cluster's representative."""
    rows = documents.select(
        F.col("doc_id").cast("long"),
        _row_key().alias("row_key"),
        F.col("text").cast("string"),
    )
    with scratch_tables(documents.sparkSession) as save:
        sketches = save(_compute_sketches(rows, similarity))
        signatures = sketches.select("set_key", "signature").dropDuplicates(["set_key"])
        nodes = save(similarity.forest.nodes(signatures, similarity.threshold))

        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")
        )
        sets = sketches.groupBy("set_key").agg(
            first_row.alias("first"),
            F.count("*").alias("copies"),
            F.min("shingles").alias("shingles"),
        )
        sets = save(sets)
        blocks = save(_assign_blocks(_assign_anchors(nodes, sets), similarity))
        large_groups = blocks.filter(F.col("group.splits") > 1)
        if not large_groups.isEmpty():
            large_groups = save(
                _get_representative_texts(large_groups, rows).join(
                    large_groups, "row_key"
                )
            )
            clique_members = save(
                find_clique_members(
                    large_groups, similarity.shingle_words, similarity.threshold
                )
            )
            blocks = save(_separate_cliques(blocks, clique_members, similarity))
        tiles = _build_tiles(rows, nodes, blocks)
        verified_links = save(
            _verified(tiles, similarity).union(_build_clique_links(blocks))
        )
        return materialize(
            lookup_join(
                sketches.drop("signature"),
                _assign_clusters(sets, verified_links),
                "set_key",
            ).select(
                "doc_id", "row_key", "class_id", "first_key", "class_size", "n_links"
            )
        )


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = compute_shingle_sets(
                as_bytes(batch["text"]), similarity.shingle_words
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "set_key": hash_words(map(np.ndarray.tobytes, sets)).view(np.int64),
                    "shingles": pa.array(map(len, sets), pa.int64()),
                    "signature": pa.array(
                        similarity.forest.signatures(sets), pa.binary()
                    ),
                }
            )

    schema = "doc_id long, row_key long, set_key long, shingles long, signature binary"
    return rows.mapInArrow(sketch_batches, schema)


def _assign_anchors(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each set that collides with another, with the smallest key in its nodes as ``anchor``.

    Any grouping produces the same links. This one shuffles a small near-duplicate group only once.
    """
    node_stats = nodes.groupBy("node").agg(
        F.min("set_key").alias("anchor"), F.count("*").alias("n")
    )
    return (
        lookup_join(nodes, node_stats.filter(F.col("n") > 1), "node")
        .groupBy("set_key")
        .agg(F.min("anchor").alias("anchor"))
        .join(sets, "set_key")
        .select("set_key", "first.row_key", "copies", "shingles", "anchor")
        .withColumn("is_clique", F.lit(False))
    )


def _block(group: str, number: str) -> Column:
    return F.xxhash64(group, F.pmod(number, f"{group}.splits"))


def _assign_blocks(anchored_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each set's ``group`` struct, including the block count, and a hash-assigned ``block``."""
    required_blocks = F.greatest(
        F.count("*") / similarity.block_sets,
        F.sum("shingles") / similarity.block_shingles,
    )
    group_keys = ["anchor", "is_clique"]
    block_counts = anchored_sets.groupBy(*group_keys).agg(
        F.ceil(required_blocks).alias("splits")
    )
    grouped = lookup_join(anchored_sets, block_counts, group_keys).withColumn(
        "group", F.struct(*group_keys, "splits")
    )
    return grouped.withColumn("block", _block("group", "set_key")).drop(
        "is_clique", "splits"
    )


def _get_representative_texts(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one ``(row_key, text)`` per set representative. May also include other rows."""
    texts = prefilter(rows.select("row_key", "text"), sets.select("row_key"))
    return texts.dropDuplicates(["row_key"])


def _separate_cliques(
    blocks: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Move each large group's clique ``members`` into a separate group and reassign blocks."""
    flagged = blocks.join(
        members.withColumn("is_clique", F.lit(True)), "set_key", "left"
    )
    return _assign_blocks(flagged.fillna({"is_clique": False}), similarity)


def _build_clique_links(blocks: DataFrame) -> DataFrame:
    """Return the rows that ``_verified`` would produce if each clique were a single tile."""
    members = blocks.filter(F.col("group.is_clique"))
    cliques = members.groupBy("anchor").agg(
        F.min("set_key").alias("root"), F.sum("copies").alias("documents")
    )
    link_count = (F.col("documents") - F.col("copies")).alias("links")
    return lookup_join(members, cliques, "anchor").select("set_key", "root", link_count)


def _build_tiles(rows: DataFrame, nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each set's text for every block of every colliding group except its own clique."""
    node_members = nodes.join(blocks.select("set_key", "group"), "set_key")
    node_groups = node_members.groupBy("node").agg(
        F.collect_set("group").alias("groups")
    )
    distinct_groups = F.array_distinct(F.flatten(F.collect_list("groups"))).alias(
        "groups"
    )
    candidate_groups = (
        lookup_join(nodes, node_groups, "node").groupBy("set_key").agg(distinct_groups)
    )

    groups_to_verify = F.filter(
        "groups", lambda other: ~other["is_clique"] | (other != F.col("group"))
    )
    candidates = blocks.join(candidate_groups, "set_key").withColumn(
        "groups", groups_to_verify
    )
    other_block = _block("met", "split")
    low = F.least("block", other_block).alias("low")
    high = F.greatest("block", other_block).alias("high")
    return (
        _get_representative_texts(blocks, rows)
        .join(candidates, "row_key")
        .withColumn("met", F.explode("groups"))
        .withColumn("split", F.explode(F.sequence(F.lit(0), F.col("met.splits") - 1)))
        .select("set_key", "copies", "text", "block", low, high)
    )


def _verified(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify each tile, returning each linked set's link count and its component's smallest key."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_key")
        keys, doc_counts, block, low, high = (
            tile[name].to_numpy()
            for name in ("set_key", "copies", "block", "low", "high")
        )
        sets = compute_shingle_sets(as_bytes(tile["text"]), similarity.shingle_words)
        src, dst = _find_similar_pairs(
            sets, block == low, block == high, similarity.threshold
        )
        link_counts = np.bincount(src, doc_counts[dst], len(sets)).astype(np.int64)
        roots = keys[_label_connected_components(len(sets), src, dst)]
        return pa.table({"set_key": keys, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "set_key long, root long, links long"
    )


def _find_similar_pairs(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of left and right sets that meet the threshold, in both directions."""
    sizes = np.array(list(map(len, sets)))
    rows = offsets_to_parent_indices(sizes_to_offsets(sizes))
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    on_both_sides = (
        np.bincount(columns, left[rows]) * np.bincount(columns, right[rows]) > 0
    )
    is_shared = on_both_sides & (counts > 1)
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    intersection = np.zeros((left.sum(), right.sum()))
    num_shared = is_shared.sum()
    for start in range(0, num_shared, _CHUNK_SIZE):
        in_chunk = (columns >= start) & (columns < start + _CHUNK_SIZE)
        incidence = np.zeros(
            (len(sets), min(_CHUNK_SIZE, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T

    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(left, right)] = (
        intersection / (sizes[left, None] + sizes[right] - intersection) >= threshold
    )
    np.fill_diagonal(adjacency, False)
    return np.nonzero(adjacency | adjacency.T)


def _label_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` sets with the smallest index in its connected component."""
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


def _assign_clusters(sets: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return the cluster and link count of every set."""
    edges = verified_links.select(
        F.col("set_key").alias("node"), F.col("root").alias("other")
    )
    components = connected_components(edges).withColumnRenamed("node", "set_key")
    link_counts = verified_links.groupBy("set_key").agg(F.sum("links").alias("links"))
    members = sets.join(components, "set_key", "left")
    members = members.withColumn("component", F.coalesce("component", "set_key"))
    clusters = members.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup_join(
        members.join(link_counts, "set_key", "left"), clusters, "component"
    ).select(
        "set_key",
        F.col("leader.doc_id").alias("class_id"),
        F.col("leader.row_key").alias("first_key"),
        "class_size",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
