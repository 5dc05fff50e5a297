import hashlib
import json
import os
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from raintide.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table, collect_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 aAsΣİß'1²._́࢘",
    "<|endoftext|>",
    "<|",
    "'ll",
    "the",
]


@cache
def both(name: str) -> tuple[bpe.BytePairTokenizer, Tokenizer]:
    path = Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR]) / name
    return bpe.BytePairTokenizer.from_file(name), Tokenizer.from_file(str(path))


def reference_round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    reference = both(name)[1]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
    ).map("".join)
)
def test_encode_and_decode_match_reference_tokenizer(name, text):
    tokenizer = both(name)[0]
    ids = tokenizer.encode([text])
    assert (ids[0].as_py(), tokenizer.decode(ids)[0]) == reference_round_trip(
        name, text
    )


@pytest.mark.parametrize("word", ["a" * 100_001, "ab" * 999 + "a", "!?" * 500])
def test_long_words_with_tied_ranks_merge_left_to_right(word):
    assert (
        both(TOKENIZER_FILES[0])[0].merge(word.encode())
        == reference_round_trip(TOKENIZER_FILES[0], word)[0]
    )


def test_round_trip_handles_edge_cases_and_column_name_collisions(spark):
    input_df = documents(spark, EDGE_CASE_ROWS, "Token_IDs", "decoded", "a.b")
    result = bpe.round_trip(input_df, both(TOKENIZER_FILES[0])[0])
    assert result.columns == ["doc_id", "text", "a.b", "token_ids", "decoded"]
    assert collect_tuples(result) == [
        (*row, "a.b", *reference_round_trip(TOKENIZER_FILES[0], row[1]))
        for row in EDGE_CASE_ROWS
    ]


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = both(TOKENIZER_FILES[1])[0]
    result = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    assert collect_tuples(result, "decoded") == [
        (text or "",) for _, text in EDGE_CASE_ROWS
    ]
    assert bpe.encode(documents(spark, []), tokenizer).count() == 0


def test_decoding_skips_null_and_unknown_ids(spark):
    input_df = table(
        spark, [(None,), ([],), ([0, None, -4, 10**6, 1],)], "token_ids array<int>"
    )
    assert collect_tuples(
        bpe.decode(input_df, both(TOKENIZER_FILES[0])[0]), "decoded"
    ) == [("",), ("",), ('! "',)]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(both(TOKENIZER_FILES[0])[1].to_str())
    for override in (
        {"normalizer": {"type": "StripAccents"}},
        {"decoder": {"type": "Metaspace"}},
    ):
        with pytest.raises(ValueError, match="unsupported"):
            bpe.BytePairTokenizer(spec | override)


def test_token_digests_query_matches_reference_tokenizer(spark, data_root):
    def build_expected_row(doc_id, text):
        ids, decoded = reference_round_trip(queries.TOKENIZER_FILE, text)
        strings = (" ".join(map(str, ids)), decoded)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in strings),
        )

    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    result = collect_tuples(queries.token_digests(spark, str(data_root / "sf0.001")))
    assert sorted(result) == sorted(
        map(build_expected_row, docs["doc_id"], docs["text"])
    )
