"""Tests for the generic operators against brute-force Python implementations."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from raintide.functions.rain import to_exact_depth
from raintide.operators import keyed
from raintide.operators.dominance import dominating_totals
from raintide.operators.graph import connected_components
from raintide.operators.runs import quantile_blocks, with_run_numbers
from raintide.operators.windows import fill_gaps, with_blocked_windows, rolling_rain_sum
from tests.builders import values


def test_deduplication_keeps_entire_latest_row_including_nulls(make):
    df = make.table(
        "k int, seq int, a int, b int", [(1, 2, None, 5), (1, 1, 7, 7), (2, 1, 3, 3)]
    )
    assert values(keyed.keep_last_per_key(df, ["k"], ["seq"])) == [
        (1, 2, None, 5),
        (2, 1, 3, 3),
    ]


def test_merge_prefers_updates_unless_ordering_columns_take_precedence(make):
    schema = "k int, seq int, v string"
    existing_df = make.table(
        schema, [(1, 9, "old"), (2, 5, "old"), (3, None, "old"), (4, 1, "old")]
    )
    updates_df = make.table(schema, [(1, 5, None), (2, 5, "new"), (3, 5, "new")])
    assert values(keyed.merge(existing_df, updates_df, ["k"]), "k", "v") == [
        (1, None),
        (2, "new"),
        (3, "new"),
        (4, "old"),
    ]
    assert values(keyed.merge(existing_df, updates_df, ["k"], ["seq"]), "k", "v") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (4, "old"),
    ]


def test_union_batches_aligns_columns_by_name(make):
    batches = [
        make.table("a int, b int", [(1, 2)]),
        make.table("c int, a int", [(3, 4)]),
    ]
    assert values(keyed.union_batches(batches)) == [(1, 2, None), (4, None, 3)]


@pytest.mark.parametrize("block_size", [3, 25, 1000])
def test_rolling_sums_are_independent_of_block_size(make, block_size):
    rng, span = random.Random(1), 10
    depths = [None, None, Decimal("0.1"), Decimal("-0.1"), Decimal("0.0000000001")]
    rows = [
        (n, rng.randrange(2), rng.randrange(-200, 200), rng.choice(depths))
        for n in range(300)
    ]

    def brute_force_sum(key, position):
        in_window = [
            mm
            for _, k, p, mm in rows
            if k == key and position - span < p <= position and mm
        ]
        return sum(in_window) if in_window else None

    input_df = make.table("id int, k int, p long, mm decimal(24,10)", rows)
    summed_df = with_blocked_windows(
        input_df.withColumn("mm", to_exact_depth(F.col("mm").cast("double"))),
        ["k"],
        "p",
        lambda window: {"total": rolling_rain_sum("mm", "p", window, span)},
        block_size=block_size,
        back=span,
    )
    assert values(summed_df, "id", "total.fine") == [
        (n, brute_force_sum(k, p)) for n, k, p, _ in rows
    ]


def test_fills_short_and_long_gaps_with_nulls(make):
    df = make.table(
        "k int, p long, v int", [(1, -2, 7), (1, 0, 8), (1, 25_000, 9), (2, 5, 1)]
    )
    known_values = {-2: 7, 0: 8, 25_000: 9}
    expected = [
        (1, position, known_values.get(position)) for position in range(-2, 25_001)
    ] + [(2, 5, 1)]
    assert values(fill_gaps(df, ["k"], "p")) == expected


@pytest.mark.parametrize("block_size", [1, 40, 10_000])
def test_run_numbers_continue_across_block_boundaries(make, block_size):
    rng = random.Random(2)
    rows, expected = [], []
    for key in range(3):
        positions = sorted(rng.sample(range(1000), 100))
        series = [
            rng.choice([None, 1, 1, 1, 1, 1 + key]) if key else 1 for _ in positions
        ]
        changes = (a != b for a, b in itertools.pairwise(series))
        previous = [None, *((value,) for value in series)]
        rows += [(key, position, value) for position, value in zip(positions, series)]
        expected += zip(
            [key] * 100, positions, itertools.accumulate(changes, initial=1), previous
        )

    df = make.table("k int, p int, v int", rng.sample(rows, len(rows)))
    numbered_df = with_run_numbers(
        df, ["k"], "p", F.floor(F.col("p") / block_size), ["v"]
    )
    assert values(numbered_df, "k", "p", "run_no", "previous") == expected


def test_quantile_blocks_preserve_order_and_balance_skewed_data(make):
    df = make.table("seq long", [(n**5,) for n in range(-1000, 3000)])
    blocks = [
        block for _, block in values(df.withColumn("block", quantile_blocks(df, "seq")))
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < len(blocks) / 4


def test_connected_components_on_path_star_and_cycle_graphs(make):
    path_nodes = random.Random(3).sample(range(500), 500)
    edges = [*itertools.pairwise(path_nodes), *((1999, n) for n in range(1000, 1999))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    expected_groups = [range(500), range(1000, 2000), range(2000, 2003)]
    components_df = connected_components(make.table("node long, other long", edges))
    assert values(components_df) == [
        (node, group[0]) for group in expected_groups for node in group[1:]
    ]


def test_dominating_totals_count_each_pair_once(make):
    rng = random.Random(4)
    y_values = [*range(-9, 9), 10**12, -(10**12)]
    weights = {
        (rng.randrange(-9, 9), rng.choice(y_values)): rng.randint(1, 9)
        for _ in range(200)
    }
    points_df = make.table(
        "x long, y long, w long", [(*point, w) for point, w in weights.items()]
    )
    assert values(dominating_totals(points_df, "x", "y", "w", "total")) == [
        (x, y, sum(w for (a, b), w in weights.items() if a >= x and b >= y))
        for x, y in sorted(weights)
    ]
