import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from raintide.llm import jaccard_join as join_module
from raintide.llm import queries
from raintide.llm.cliques import close_to_pivot_mask, majority_shingles
from raintide.llm.forest import LshForest
from raintide.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_tuples,
    sort_rows,
)


def brute_force_join(rows: list[tuple]) -> list[tuple]:
    tokenized_texts = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingle_sets = [
        {words[i : i + 5] for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    adjacency = [
        {
            n
            for n, right in enumerate(shingle_sets)
            if 9 * len(left & right) >= 4 * (len(left) + len(right))
        }
        for left in shingle_sets
    ]
    results = []
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = neighbours
        while (
            expanded := set().union(*(adjacency[n] for n in component))
        ) != component:
            component = expanded
        min_doc_id = min({rows[n][0] for n in component} - {None}, default=None)
        results.append((doc_id, min_doc_id, len(component), len(neighbours) - 1))
    return sort_rows(results)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def test_finds_all_pairs_when_large_bucket_is_split_across_tiles(spark, no_broadcasts):
    rows = [
        (n, apply_random_edits(generate_text(0, 130), n, n % 4)) for n in range(120)
    ]
    rows += [(200 + n, make_numbered_words(4 * n, 4 * n + 50)) for n in range(12)]
    rows += [
        (300 + n, generate_text(1, 80) + " " + generate_text(300 + n, 15))
        for n in range(30)
    ]
    rows += [
        (400, make_numbered_words(900, 909)),
        (401, make_numbered_words(900, 908)),
        (402, "WORD"),
        *EDGE_CASE_ROWS,
    ]
    input_df = documents(spark, rows, "set_key", "class_id", "row_key")
    result = jaccard_join(input_df, replace(SimilarityConfig(), block_sets=8))
    assert sort_rows(collect_tuples(result)) == brute_force_join(rows)


def test_clique_members_are_only_tiled_against_non_members(spark, monkeypatch):
    rows = [(n, f"{make_numbered_words(0, 100)} visit{n % 300}") for n in range(330)]
    rows += [(400, make_numbered_words(10, 110)), (401, make_numbered_words(14, 114))]
    tile_row_counts = []
    original_verified = join_module._verified

    def spy_verified(tiles, similarity):
        tile_row_counts.append(tiles.count())
        return original_verified(tiles, similarity)

    monkeypatch.setattr(join_module, "_verified", spy_verified)
    result = jaccard_join(
        documents(spark, rows), replace(SimilarityConfig(), block_sets=10)
    )
    assert sort_rows(collect_tuples(result)) == brute_force_join(rows)
    # Tiling the clique's 30 blocks against each other would shuffle each of its 300 sets 30 times.
    assert tile_row_counts[0] < 3 * 300


def test_sets_close_to_pivot_are_pairwise_similar():
    rng = np.random.default_rng(0)
    sets = [
        np.union1d(rng.permutation(90)[rng.integers(9) :], 1000 * n + np.arange(n % 13))
        for n in range(1, 300)
    ]
    assert majority_shingles(sets).tolist() == list(range(90))
    for pivot, min_count in (
        (majority_shingles(sets), 100),
        (sets[0], 1),
        (np.empty(0), 0),
    ):
        close_sets = [
            set(sets[n]) for n in np.flatnonzero(close_to_pivot_mask(pivot, sets, 0.8))
        ]
        assert min_count <= len(close_sets) < len(sets)
        assert all(
            5 * len(a & b) >= 4 * len(a | b) for a, b in combinations(close_sets, 2)
        )


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    rows = [
        (5, generate_text(1, 200)),
        (3, apply_random_edits(generate_text(1, 200), 0, 1)),
        (None, generate_text(1, 200)),
        *EDGE_CASE_ROWS,
    ]
    result = drop_near_duplicates(documents(spark, rows, "row_key", "document"))
    expected_rows = {rows[1], *EDGE_CASE_ROWS} - {(9002, ""), (9003, " \t\r\n")}
    assert sort_rows(collect_tuples(result)) == sort_rows(
        (*row, "row_key", "document") for row in expected_rows
    )


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    result = queries.near_duplicate_classes(spark, str(data_dir))
    assert sort_rows(collect_tuples(result)) == brute_force_join(rows)


def measure_candidate_recall(forest: LshForest, batch_size: int) -> float:
    """Return the fraction of 500 pairs with Jaccard similarity exactly 0.8 that share a node."""
    shingle_pools = np.random.default_rng(0).integers(
        2**64, size=(500, 50), dtype=np.uint64
    )
    signatures = b"".join(
        forest.signatures([*shingle_pools[:, :45], *shingle_pools[:, 5:]])
    )
    paths = np.frombuffer(signatures, ">u2").reshape(-1, 1 + forest.depth)
    sort_order = np.lexsort(paths.T[::-1])
    nodes_by_set = [set() for _ in range(1000)]
    for batch in np.split(sort_order, range(batch_size, len(sort_order), batch_size)):
        row_indices, nodes = forest.shortened(paths[batch], 0.8)
        for set_index, node in zip(batch[row_indices] // forest.trees, nodes):
            nodes_by_set[set_index].add(node)
    return np.mean([bool(nodes_by_set[n] & nodes_by_set[500 + n]) for n in range(500)])


@pytest.mark.parametrize("stretch", [3, 10**6])
def test_prefix_shortening_stops_at_target_recall(stretch):
    for recall, prefix_length in ((0.5, 8), (0.85, 4), (0.98, 2)):
        forest = LshForest(trees=4, recall=recall, sparse_node=0)
        expected = forest.recall_at(0.8, prefix_length)
        assert measure_candidate_recall(forest, stretch) == pytest.approx(
            expected, abs=0.05
        )


def test_sparse_nodes_use_shorter_prefixes():
    assert measure_candidate_recall(LshForest(trees=4, recall=0.5), 10**6) > 0.83
    assert measure_candidate_recall(LshForest(), 1000) == 1
