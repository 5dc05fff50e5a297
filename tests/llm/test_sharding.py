import zlib

import pytest
from pyspark.sql import functions as F

from raintide.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_tuples,
    sort_rows,
)


def assert_balanced(pdf, num_shards: int) -> None:
    sizes = pdf.groupby("shard")["size"].sum().reindex(range(num_shards), fill_value=0)
    assert sizes.sum() == pdf["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= pdf["size"].max()
    for _, slots in pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shard_boundaries_split_cumulative_size_evenly(spark):
    rows = [(n, "é" * num_chars) for n, num_chars in enumerate([1, 1, 6, 16, 1, 1, 6])]
    input_df = documents(spark, rows[::-1]).repartition(3)
    result = sharding.assign_shards(input_df, 3, group=F.col("doc_id")).orderBy(
        "doc_id"
    )
    assert collect_tuples(result, "size", "shard", "slot") == [
        (10, 0, 0),
        (10, 0, 1),
        (20, 0, 2),
        (40, 1, 0),
        (10, 2, 0),
        (10, 2, 1),
        (20, 2, 2),
    ]


def test_colocates_small_groups_and_splits_skewed_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, generate_text(n % 100, 10)) for n in range(400)] + [
        (400, generate_text(400, 80))
    ]
    rows += [(n, generate_text(-1000, 10)) for n in range(500, 700)]
    pdf = sharding.assign_shards(documents(spark, rows), 12).toPandas()
    assert_balanced(pdf, 12)
    shard_counts = pdf.groupby("text")["shard"].nunique()
    assert shard_counts.pop(generate_text(-1000, 10)) > 2 and set(shard_counts) == {1}


def test_write_shards_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path
):
    input_df = documents(spark, EDGE_CASE_ROWS, "Shard", "rank", "group", "a.b")
    manifest = sharding.write_shards(input_df, 24, str(tmp_path / "shards")).toPandas()
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    actual = collect_tuples(written_df, "doc_id", "text", "rank", "group", "`a.b`")
    assert sort_rows(actual) == sort_rows(
        (*row, "rank", "group", "a.b") for row in EDGE_CASE_ROWS
    )
    assert manifest["n_bytes"].sum() == sum(
        len((t or "").encode()) + 8 for _, t in EDGE_CASE_ROWS
    )
    assert_balanced(written_df.toPandas(), 24)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(documents(spark, []), 4).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0)


def test_shard_assignments_include_record_size_and_checksum(spark, data_root):
    data_dir = data_root / "sf0.01"
    pdf = queries.shard_assignments(spark, str(data_dir)).toPandas()
    assert_balanced(pdf, queries.NUM_SHARDS)
    texts = collect_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert sorted(zip(pdf["doc_id"], pdf["size"], pdf["text_crc32"])) == sorted(
        expected
    )
