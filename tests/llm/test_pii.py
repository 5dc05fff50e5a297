"""All addresses, numbers and passwords in this file are synthetic test data."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from raintide.llm import pii, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_tuples


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


def by_patterns(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_scanner_matches_reference_regexes():
    fragments = [
        *"@@...--  ++()_aZé🙂\n0019",
        "25",
        "256",
        "0000",
        "555 123",
        "x.y",
        "4111111111111111",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(6000)]
    texts += [
        "".join(rng.choices(["1", ".", "30", ".2", "a"], k=16)) for _ in range(1000)
    ]
    actual = pii.PiiScanner(queries.PATTERN_KINDS).scan(pa.array(texts))
    assert actual == list(map(by_patterns, texts))
    assert {span.kind for spans in actual for span in spans} == set(PII_PATTERNS)


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("get ftp://ann:s3cret@files/x", "login", "ann:s3cret"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("SSN# 123-45-6789.", "ssn", "123-45-6789"),
        ("my Account No. 0012-3456 is", "account", "0012-3456"),
        ("Phone number: (555) 010-0199.", "local_phone", "(555) 010-0199"),
        ("lives at 12 Old Mill Road, near", "street", "12 Old Mill Road"),
        ("7 Elm Street", "street", "7 Elm Street"),
    ],
)
def test_detects_pii_from_context_keywords_and_url_schemes(text, kind, found):
    (spans,) = pii.PiiScanner().scan(pa.array([text]))
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        (kind, found)
    ]


def test_near_misses_do_not_cause_false_positives():
    texts = [
        "see https://example.com/a@b and version 4.0.",
        "IBAN GB83 WEST 1234 5698 7654 31",
        "SSN 000-12-3456, ISSN 123456789, a telephone 5550100 years old",
        "12 miles of open road; the Main Street; 3 Tall Streetlights",
    ]
    assert pii.PiiScanner().scan(pa.array(texts)) == [[]] * len(texts)


def test_scans_long_repetitive_input_in_linear_time():
    texts = [
        "9" * 10**5 + ".1.1.1",
        "a" * 10**5 + "@",
        "+1" * 10**5,
        "@" * 10**5,
        "iban" * 10**5,
    ]
    assert pii.PiiScanner().scan(pa.array(texts)) == [[]] * len(texts)


def test_masking_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    text = "🙂 a@1.2.3.4 or +1 (555) 010-0199, 4111-1111-1111-1111."
    result = pii.mask_personal_data(
        documents(spark, [(1, text), *EDGE_CASE_ROWS], "spans")
    )
    expected_rows = [(1, "🙂 <EMAIL> or <PHONE>, <CARD>."), *EDGE_CASE_ROWS]
    assert collect_tuples(result, "doc_id", "text", "spans") == [
        (*row, "spans") for row in expected_rows
    ]


def test_edge_case_rows_have_no_spans(spark):
    result = pii.find_personal_data(documents(spark, EDGE_CASE_ROWS, "SPANS"))
    assert collect_tuples(result) == [(*row, []) for row in EDGE_CASE_ROWS]
    assert pii.find_personal_data(documents(spark, [])).count() == 0


def test_personal_data_query_matches_reference_regexes(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = dict(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    for doc_id, *counts, digest, serialized_spans in collect_tuples(
        queries.personal_data_spans(spark, str(data_dir))
    ):
        spans = by_patterns(texts.pop(doc_id))
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert serialized_spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert not texts
