import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from raintide.llm import queries, result_sql, vector_search
from tests.comparison import assert_tables_equal
from tests.llm.corpus import connect_duckdb, table, collect_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        products = ((sum(a * b for a, b in zip(query, v)), n) for n, v in candidates)
        scores = [
            (-min(max(s, -(2**63)), 2**63 - 1), n) for s, n in products if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def generate_clustered_vectors(count: int, norm_sigma: float) -> list[tuple]:
    rng = np.random.default_rng(count)
    directions = rng.normal(size=(12, 8))[rng.integers(12, size=count)]
    directions += rng.normal(0, 0.03, directions.shape)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    norms = 200 * rng.lognormal(0, norm_sigma, (count, 1))
    return list(enumerate((directions * norms).astype(int).tolist()))


@pytest.mark.parametrize("spread_of_lengths", [0.0, 1.5])
def test_pruning_skips_most_inner_products_without_losing_recall(
    monkeypatch, spread_of_lengths
):
    computed = []
    original_exact = vector_search._exact
    monkeypatch.setattr(
        vector_search,
        "_exact",
        lambda *args: computed.append(original_exact(*args)) or computed[-1],
    )
    rows = generate_clustered_vectors(6000, spread_of_lengths)
    band = pa.table(list(zip(*rows)), names=["vec_id", "vector"])
    query_table = band.slice(0, 30).rename_columns(["query_id", "vector"])
    query_table = query_table.append_column("floor", pa.nulls(30, pa.int64()))
    actual = zip(
        *vector_search.search_band(query_table, band, 3, True).to_pydict().values()
    )
    assert sorted(actual) == sorted(
        (q, n, s) for q, _, n, s in brute_force_top_k(rows[:30], rows, 3)
    )
    assert sum(scores.size for scores in computed) < 30 * 6000 / 3


def test_partitioned_search_matches_brute_force_with_ties_and_invalid_rows(spark):
    rows = generate_clustered_vectors(300, 0.7)
    rows += [(300 + n, rows[0][1]) for n in range(150)]
    rows += [(500, [0] * 8), (505, []), (510, [3, -4])]
    invalid_rows = [
        (None, [10**4] * 8),
        (515, None),
        (520, [10**4, None]),
        rows[5],
        (510, [2, 9]),
    ]
    input_df = table(spark, rows + invalid_rows, VECTORS_SCHEMA)
    input_df = input_df.withColumns({"score": F.lit(1), "band": F.lit("")})
    query_df = input_df.filter("vec_id % 5 = 0")
    result = vector_search.top_inner_products(
        query_df, input_df, 4, skip_own=True, side_bytes=3000
    )
    assert sorted(collect_tuples(result)) == brute_force_top_k(
        [r for r in rows if r[0] % 5 == 0], rows, 4
    )


def test_handles_fewer_than_k_candidates_and_int64_overflow(spark):
    rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 3, -1]),
        (3, [-(2**62), 0]),
        (4, [2**62, 5]),
    ]
    input_df = table(spark, rows, VECTORS_SCHEMA)
    result = vector_search.top_inner_products(input_df, input_df, 5, skip_own=True)
    assert sorted(collect_tuples(result)) == brute_force_top_k(rows, rows, 5)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert vector_search.top_inner_products(empty_df, empty_df, 5).count() == 0


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    input_df = table(spark, [(vector,) for vector in vectors], "v array<float>")
    result = input_df.select(vector_search.quantise(F.col("v"), 256))
    assert collect_tuples(result) == [([128, -1],), *[(None,)] * 4]


def test_nearest_vectors_matches_reference_sql(spark, data_root):
    expected = (
        connect_duckdb(data_root / "sf0.01")
        .sql(result_sql.NEAREST_VECTORS)
        .to_arrow_table()
    )
    assert_tables_equal(
        queries.nearest_vectors(spark, str(data_root / "sf0.01")).toArrow(), expected
    )
