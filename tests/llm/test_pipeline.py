"""The texts and email address in this file are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from raintide.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, collect_tuples

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
    "score": pa.string(),
}


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows: list[tuple], labels: dict[int, int]):
        records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        label_columns = [
            pa.array(column, pa.int64()) for column in (labels.keys(), labels.values())
        ]
        tables = {
            "documents": pa.Table.from_pylist(records, pa.schema(COLUMN_TYPES)),
            "labels": pa.table(label_columns, names=["doc_id", "quality"]),
            "benchmark": pa.table({"item_id": [0], "text": [generate_text(777, 20)]}),
        }
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_applies_every_stage_and_keeps_clean_documents(run_on):
    clean_rows = [(n, generate_text(n, 100 + n)) for n in range(60)]
    low_quality_rows = [
        (n, generate_text(n).upper().replace(" ", "!! ")) for n in range(100, 130)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1]),
        (201, clean_rows[1][1] + " Extra."),
        clean_rows[2],
    ]
    contaminated_row = (300, f"{generate_text(300)} {generate_text(777, 20)}")
    pii_row = (400, f"{generate_text(400, 150)} Ask ann@example.com now.")
    labels = dict.fromkeys(range(50), 1) | dict.fromkeys(range(100, 120), 0)

    result = run_on(
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            contaminated_row,
            pii_row,
            *EDGE_CASE_ROWS,
        ],
        labels,
    )
    tokenized_rows = collect_tuples(result, "doc_id", "token_ids")
    assert sorted(n for n, _ in tokenized_rows if n is not None and n < 9000) == [
        *range(60),
        400,
    ]
    masked_text = pii_row[1].replace("ann@example.com", "<EMAIL>")
    tokenizer = bpe.BytePairTokenizer.from_file(queries.TOKENIZER_FILE)
    assert dict(tokenized_rows)[400] == tokenizer.encode([masked_text])[0].as_py()


def test_empty_corpus_returns_no_rows(run_on):
    assert run_on([], {}).count() == 0
