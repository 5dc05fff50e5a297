import random
import re

import numpy as np
import pyarrow as pa
import pytest

from raintide.llm import decontamination, queries, result_sql
from raintide.llm.words import SPLIT_ON_PUNCTUATION, split_words
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_duckdb,
    documents,
    table,
    collect_tuples,
    sort_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words_of(item_text)) for item_id, item_text in items
    ):
        width = min(window_size, len(item_words))
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if width
        ]
        for i in range(len(words)) if set(item_words) & set(words) else ():
            if words[i : i + width] in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def generate_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice("aAbcdé7") + rng.choice(" ,_\n") for _ in range(num_words)
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 600])
def test_overlaps_match_brute_force_with_single_or_chunked_broadcast(
    spark, broadcast_bytes
):
    items = [(n, generate_random_text(-n, 3 + n % 5)) for n in range(1, 12)]
    items += [
        (None, "7 7 7"),
        (3, "é é"),
        (12, None),
        (13, "?!"),
        (14, "word"),
        items[0],
    ]
    rows = [(n, generate_random_text(n + 100, n)) for n in range(60)] + EDGE_CASE_ROWS
    input_df = documents(spark, rows, "hit_words", "N_Words")
    result = decontamination.find_overlaps(
        input_df, table(spark, items, ITEMS_SCHEMA), 4, broadcast_bytes
    )
    actual = collect_tuples(result, "doc_id", "n_words", "hit_words", "item_ids")
    assert sort_rows(actual) == sort_rows(
        (n, *brute_force_overlap(text, items, 4)) for n, text in rows
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda _, starts, __: np.zeros(len(starts), np.uint64),
    )
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["x"], "text": ["a b c"]}), 2
    )
    hit_mask, text_indices, _ = index.overlaps(
        split_words([b"b a", b"b c a"], SPLIT_ON_PUNCTUATION)
    )
    assert hit_mask.tolist() == [
        False,
        False,
        True,
        True,
        False,
    ] and text_indices.tolist() == [1]


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = table(spark, [(1, "one two three four")], ITEMS_SCHEMA)
    rows = [
        (1, "Zé: ONE, two three four! And two three-four"),
        (2, "one two"),
        *EDGE_CASE_ROWS,
    ]
    input_df = documents(spark, rows, "hit_words", "document")
    clean_rows = [(*row, "hit_words", "document") for row in rows[1:]]
    assert (
        collect_tuples(decontamination.drop_contaminated(input_df, benchmark_df, 3))
        == clean_rows
    )
    redacted_row = (1, "Zé: ! And ", "hit_words", "document")
    assert collect_tuples(
        decontamination.remove_contaminated_spans(input_df, benchmark_df, 3)
    ) == [redacted_row, *clean_rows]


def test_handles_empty_benchmark_or_corpus(spark):
    empty_df = table(spark, [], ITEMS_SCHEMA)
    single_item_df = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, "a")]), empty_df
        ).count()
        == 1
    )
    assert (
        decontamination.find_overlaps(documents(spark, []), single_item_df).count() == 0
    )


def test_benchmark_overlaps_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = (
        connect_duckdb(data_dir).sql(result_sql.BENCHMARK_OVERLAPS).to_arrow_table()
    )
    assert_tables_equal(
        queries.benchmark_overlaps(spark, str(data_dir)).toArrow(), expected
    )
    assert any(expected["contaminated"].to_pylist())
