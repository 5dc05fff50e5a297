"""Exact top-k inner product search by norm buckets (LEMP: Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is at most the product of the two norms. Once a query has k results, its k-th best
score is a threshold (the ``floor`` column) that sets the cosine a vector of a given norm must reach.

Candidates are sorted by norm and partitioned into size-bounded bands, and queries into blocks. All
queries search the highest-norm band first, and are then routed only to bands that can still reach
their thresholds. Within a band, each bucket is skipped, pruned by norm or pruned by coordinates,
depending on the required cosine. The remaining candidates are scored exactly as integers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide.llm.arrays import sizes_to_offsets
from raintide.llm.prefix_sums import midpoint_bucket, with_prefix_sums
from raintide.llm.tasks import broadcast_if_small
from raintide.storage import materialize

# Maximum size in bytes of a candidate band or a query block.
TILE_SIDE_BYTES = 8 * 2**20

# At or above this cosine, pruning on a few coordinates is faster than a full matrix multiply.
COORDINATE_PRUNING_THRESHOLD = 0.97

_NUM_FOCUS_COORDINATES = 4
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2**14

# A bucket ends where norms fall below this fraction of its largest, subject to min and max sizes.
_BUCKET_NORM_RATIO = 0.9
_BUCKET_SIZES = (64, 1024)

# Prevents rounding errors in norms and angles from pruning a vector that ties with the threshold.
_EPSILON = 1e-6

_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any is null or non-finite."""
    vector = vector.cast("array<double>")
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    side_bytes: int = TILE_SIDE_BYTES,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Ranks start at 1, and ties
    go to the smaller id. ``skip_own`` excludes the candidate with the same id as the query.

    Rows with a null id, vector or component are dropped, and duplicate ids keep only the
    lexicographically greatest vector. Vectors with fewer dimensions are zero-padded. Scores that
    overflow are clamped to the range of a long. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidates_df = _prepare_vectors(candidates).withColumn(
        "shortness", -F.col("length")
    )
    offsets_df, total_bytes = with_prefix_sums(candidates_df, ["shortness", "vec_id"])
    num_bands = max(math.ceil(total_bytes / side_bytes), parallelism)
    banded_df = offsets_df.withColumn(
        "band", midpoint_bucket(F.col("offset"), F.lit(0), total_bytes, num_bands)
    )

    queries_df = materialize(
        _prepare_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    num_blocks = max(
        math.ceil((queries_df.agg(F.sum("size")).first()[0] or 0) / side_bytes), 1
    )
    queries_df = queries_df.withColumn(
        "block", F.pmod(F.hash("query_id"), F.lit(num_blocks))
    )

    def search_tiles(
        routed_queries_df: DataFrame, band_candidates_df: DataFrame
    ) -> DataFrame:
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
            "block"
        )
        left = routed_queries_df.select("block", "band", "query_id", "vector", "floor")
        right = band_candidates_df.select(all_blocks, "band", "vec_id", "vector")
        tiles = left.groupBy("block", "band").cogroup(right.groupBy("block", "band"))
        return tiles.applyInArrow(
            lambda a, b: search_band(a, b, k, skip_own), _MATCH_SCHEMA
        )

    seed_queries_df = queries_df.withColumns(
        {"band": F.lit(0), "floor": F.lit(None).cast("long")}
    )
    seed_matches_df = materialize(
        search_tiles(seed_queries_df, banded_df.filter(F.col("band") == 0))
    )
    thresholds_df = seed_matches_df.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )

    remaining_matches_df = search_tiles(
        *_route_queries(
            queries_df.join(thresholds_df, "query_id", "left"), banded_df, num_bands
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = seed_matches_df.union(remaining_matches_df).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and add the norm (``length``) and size in bytes."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumns(
            {
                "length": F.sqrt(squared_norm),
                "size": 8 * (F.size("vector") + 1).cast("long"),
            }
        )
    )


def _route_queries(
    queries: DataFrame, banded_df: DataFrame, num_bands: int
) -> tuple[DataFrame, DataFrame]:
    """Return each query paired with later bands that can reach its threshold, and their candidates."""
    min_norm = F.try_divide("floor", F.col("length") * (1 + _EPSILON))
    queries = queries.withColumn("least_length", F.coalesce(min_norm, F.lit(0.0)))
    global_min_norm = queries.agg(F.min("least_length")).first()[0]
    eligible_df = banded_df.filter(
        (F.col("band") > 0) & (F.col("length") >= F.lit(global_min_norm))
    )
    max_norms_df = eligible_df.groupBy("band").agg(F.max("length").alias("top"))
    routed_df = (
        queries.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
        )
        .join(broadcast_if_small(max_norms_df), "band")
        .filter(F.col("top") >= F.col("least_length"))
    )
    return routed_df, eligible_df


class _VectorBlock:
    """A matrix of integer row vectors, with precomputed norms and angles to each axis."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.values = values
        self.floats = values.astype(float)
        self.lengths = np.linalg.norm(self.floats, axis=1)
        self.angles = np.arccos(
            (self.floats / np.maximum(self.lengths, 1)[:, None]).clip(-1, 1)
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), width), np.int64)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    return matrix


def search_band(queries: pa.Table, band: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return each query's top ``k`` matches in one band that score at least its ``floor``, if set."""
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(band):
        list_arrays = (table["vector"].combine_chunks() for table in (queries, band))
        width = max(array.value_lengths().to_numpy().max() for array in list_arrays)
        buckets = list(
            _bucket_by_norm(
                band["vec_id"].to_numpy(), _to_matrix(band["vector"], width)
            )
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_vectors = _VectorBlock(
                batch["query_id"].to_numpy(), _to_matrix(batch["vector"], width)
            )
            thresholds = batch["floor"].fill_null(_INT64_INFO.min).to_numpy().copy()
            matches.append(
                _find_top_matches(query_vectors, thresholds, buckets, k, skip_own)
            )
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _bucket_by_norm(ids: np.ndarray, values: np.ndarray) -> Iterator[_VectorBlock]:
    """Yield buckets of vectors with similar norms, in descending norm order within and across them."""
    neg_norms = -np.linalg.norm(values.astype(float), axis=1)
    order = np.argsort(neg_norms, kind="stable")
    neg_norms, start = neg_norms[order], 0
    while start < len(order):
        num_similar = (
            np.searchsorted(neg_norms, _BUCKET_NORM_RATIO * neg_norms[start], "right")
            - start
        )
        bucket_indices = order[start : start + np.clip(num_similar, *_BUCKET_SIZES)]
        yield _VectorBlock(ids[bucket_indices], values[bucket_indices])
        start += len(bucket_indices)


def _find_top_matches(
    queries: _VectorBlock,
    thresholds: np.ndarray,
    buckets: list[_VectorBlock],
    k: int,
    skip_own: bool,
) -> np.ndarray:
    """Return rows of query ids, candidate ids and scores. Tightens ``thresholds`` in place per bucket."""
    top_matches = np.empty((3, 0), np.int64)
    for bucket in buckets:
        max_scores = np.maximum(queries.lengths * bucket.lengths[0], 0.5)
        min_cosines = np.maximum(thresholds, 0) / max_scores - _EPSILON
        if min_cosines.min() > 1:
            break
        use_angle_pruning = min_cosines >= COORDINATE_PRUNING_THRESHOLD
        rows, candidate_indices, scores = np.hstack(
            [
                _prune_by_norm(
                    queries,
                    np.flatnonzero(~use_angle_pruning),
                    min_cosines,
                    bucket,
                    k + skip_own,
                ),
                _prune_by_angles(
                    queries,
                    np.flatnonzero(use_angle_pruning & (min_cosines <= 1)),
                    min_cosines,
                    bucket,
                ),
            ]
        )
        ids = bucket.ids[candidate_indices]
        is_match = (scores >= thresholds[rows]) & ~(
            skip_own & (ids == queries.ids[rows])
        )
        top_matches = np.hstack(
            [top_matches, np.vstack([rows, ids, scores])[:, is_match]]
        )

        top_matches = top_matches[
            :, np.lexsort((top_matches[1], ~top_matches[2], top_matches[0]))
        ]
        ranks = (
            np.arange(top_matches.shape[1])
            - sizes_to_offsets(np.bincount(top_matches[0]))[top_matches[0]]
        )
        thresholds[top_matches[0, ranks == k - 1]] = top_matches[2, ranks == k - 1]
        top_matches = top_matches[:, ranks < k]
    return np.vstack([queries.ids[top_matches[0]], top_matches[1:]])


def _prune_by_norm(
    queries: _VectorBlock,
    rows: np.ndarray,
    min_cosines: np.ndarray,
    bucket: _VectorBlock,
    keep: int,
) -> np.ndarray:
    """Score vectors with a large enough norm and return each query's top ``keep``, including ties."""
    if not len(rows):
        return np.empty((3, 0), np.int64)
    num_eligible = np.count_nonzero(
        bucket.lengths >= min_cosines[rows].min() * bucket.lengths[0]
    )
    scores = _exact(
        lambda a, b: a @ b.T, queries, rows, bucket, np.arange(num_eligible)
    )
    cutoff_index = max(num_eligible - keep, 0)
    row_indices, candidate_indices = np.nonzero(
        scores >= np.partition(scores, cutoff_index)[:, cutoff_index, None]
    )
    return np.vstack(
        [rows[row_indices], candidate_indices, scores[row_indices, candidate_indices]]
    )


def _prune_by_angles(
    queries: _VectorBlock,
    rows: np.ndarray,
    min_cosines: np.ndarray,
    bucket: _VectorBlock,
) -> np.ndarray:
    """Score only the pairs whose coordinates allow the required cosine.

    The angles of two vectors to any axis differ by no more than the angle between them. The axes
    of a query's largest coordinates prune the most candidates.
    """
    max_angles = np.arccos(min_cosines[rows])[:, None]
    is_feasible = np.ones((len(rows), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(queries.floats[rows]))[:, :_NUM_FOCUS_COORDINATES].T:
        is_feasible &= (
            np.abs(bucket.angles.T[axes] - queries.angles[rows, axes, None])
            <= max_angles
        )
    row_indices, candidate_indices = np.nonzero(is_feasible)
    rows = rows[row_indices]
    scores = np.empty(len(row_indices), np.int64)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = _exact(
            np.vecdot, queries, rows[batch], bucket, candidate_indices[batch]
        )
    return np.vstack([rows, candidate_indices, scores])


def _exact(
    multiply,
    left: _VectorBlock,
    rows: np.ndarray,
    right: _VectorBlock,
    places: np.ndarray,
) -> np.ndarray:
    """Compute inner products as longs, clamped on overflow. Doubles are faster and exact below 2**53."""
    float_products = multiply(left.floats[rows], right.floats[places])
    if left.lengths.max() * right.lengths.max() < 2.0**52:
        return float_products.astype(np.int64)
    int_products = multiply(left.values[rows], right.values[places])
    overflows = np.abs(float_products - int_products) > 2.0**63
    return np.where(
        overflows,
        np.where(float_products > 0, _INT64_INFO.max, _INT64_INFO.min),
        int_products,
    )
