"""Detect and mask personally identifiable information (PII) using anchor matching.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, digits and keywords.
A parser for the PII kind then expands each anchor to the match boundaries and validates the match.
The parsers never backtrack, so the runtime is linear in the text length.

Within a kind, candidates are matched left to right and do not overlap. A candidate that fails
validation is discarded without retrying its substrings. Spans of different kinds may overlap.
"""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from raintide.llm.tasks import append_columns
from raintide.llm.words import as_strings

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_HOST_CHARS = _LETTERS | _DIGITS | set("-")
_EMAIL_LOCAL_CHARS = _HOST_CHARS | set("._%+")
_USER_INFO_CHARS = _EMAIL_LOCAL_CHARS | set("~!$&'()*,;=:")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IBAN_CHARS = _DIGITS | set(string.ascii_uppercase)
_KEYWORD_SEPARATORS = frozenset(" \t:.#=")

# Maximum characters to look back for a house number from a suffix such as "Street".
_STREET_SEARCH_WINDOW = 60


class Span(NamedTuple):
    """A PII match covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's position. Text before ``floor`` has already been consumed for this PII kind."""

    start: int
    end: int
    floor: int


class _Candidate(NamedTuple):
    start: int
    end: int
    valid: bool


def _scan_right(text: str, at: int, allowed: frozenset) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_left(text: str, at: int, allowed: frozenset, lower_bound: int) -> int:
    while at > lower_bound and text[at - 1] in allowed:
        at -= 1
    return at


def _scan_groups(
    text: str, at: int, allowed: frozenset, separators: str, most: int | None = None
) -> tuple[list[str], int]:
    """Scan groups of allowed characters delimited by single separators, starting at ``at``.

    Returns the groups, up to ``most`` if given, and the end offset of the last one.
    """
    groups, end = [], at
    while len(groups) != most and (stop := _scan_right(text, at, allowed)) > at:
        groups.append(text[at:stop])
        end, at = stop, stop + 1
        if stop == len(text) or text[stop] not in separators:
            break
    return groups, end


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _parse_email(text: str, anchor: _Anchor) -> _Candidate | None:
    start = _scan_left(text, anchor.start, _EMAIL_LOCAL_CHARS, anchor.floor)
    labels, end = _scan_groups(text, anchor.end, _HOST_CHARS, ".")
    return (
        _Candidate(start, end, True)
        if start < anchor.start and len(labels) > 1
        else None
    )


def _parse_ip(text: str, anchor: _Anchor) -> _Candidate:
    start = _scan_left(text, anchor.start, _DIGITS, anchor.floor)
    octets, end = _scan_groups(text, start, _DIGITS, ".", most=4)
    in_range = all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
    )
    return _Candidate(start, end, len(octets) == 4 and in_range)


def _parse_card(text: str, anchor: _Anchor) -> _Candidate:
    groups, end = _scan_groups(text, anchor.start, _DIGITS, " -")
    digits = "".join(groups)
    return _Candidate(
        anchor.start, end, 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _scan_phone_digits(text: str, at: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    end = _scan_left(
        text, _scan_right(text, at, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, at
    )
    return end, sum(character in _DIGITS for character in text[at:end])


def _parse_phone(text: str, anchor: _Anchor) -> _Candidate:
    end, num_digits = _scan_phone_digits(text, anchor.start + 1)
    return _Candidate(anchor.start, end, 9 <= num_digits <= 15)


def _parse_login(text: str, anchor: _Anchor) -> _Candidate | None:
    end = _scan_right(text, anchor.end, _USER_INFO_CHARS)
    has_scheme = text[anchor.start - 1 : anchor.start].isalnum()
    is_match = has_scheme and end > anchor.end and text.startswith("@", end)
    return _Candidate(anchor.end, end, True) if is_match else None


def _parse_street_address(text: str, anchor: _Anchor) -> _Candidate | None:
    """Parse a house number and one to three capitalised words before a suffix such as "Street"."""
    if (
        not text[anchor.start + 1].isupper()
        or text[anchor.end : anchor.end + 1].isalnum()
    ):
        return None
    words = text[
        max(anchor.floor, anchor.start - _STREET_SEARCH_WINDOW) : anchor.start
    ].split(" ")
    at = anchor.start
    for word in reversed(words[1:][-3:]):
        if not (word.isalpha() and word[0].isupper()):
            return None
        at -= len(word) + 1
        start = _scan_left(text, at, _DIGITS, anchor.floor)
        if start < at:
            at_word_boundary = not text[start - 1 : start].isalnum()
            return _Candidate(start, anchor.end, at - start <= 5 and at_word_boundary)
    return None


def _make_keyword_parser(parse_value: Callable[[str, int], _Candidate]) -> Callable:
    """Build a parser that applies ``parse_value`` after a keyword starting at a word boundary."""

    def parse(text: str, anchor: _Anchor) -> _Candidate | None:
        if text[anchor.start - 1 : anchor.start].isalnum():
            return None
        candidate = parse_value(
            text, _scan_right(text, anchor.end, _KEYWORD_SEPARATORS)
        )
        return candidate if candidate.valid else None

    return parse


def _parse_local_phone(text: str, at: int) -> _Candidate:
    end, num_digits = _scan_phone_digits(text, at)
    return _Candidate(at, end, 7 <= num_digits <= 12)


def _parse_iban(text: str, at: int) -> _Candidate:
    """Parse the longest prefix of groups that passes the ISO 13616 checksum.

    Shorter prefixes are tried because an uppercase word may follow the IBAN.
    """
    groups, end = _scan_groups(text, at, _IBAN_CHARS, " ", most=9)
    while groups:
        iban = "".join(groups)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            number = "".join(
                str(int(character, 36)) for character in iban[4:] + iban[:4]
            )
            if int(number) % 97 == 1:
                return _Candidate(at, end, True)
        end -= len(groups.pop()) + 1
    return _Candidate(at, at, False)


def _parse_ssn(text: str, at: int) -> _Candidate:
    groups, end = _scan_groups(text, at, _DIGITS, " -", most=3)
    digits = "".join(groups)
    valid_area = "001" <= digits[:3] <= "899" and digits[:3] != "666"
    valid_group_and_serial = digits[3:5] != "00" and digits[5:] != "0000"
    return _Candidate(
        at, end, len(digits) == 9 and valid_area and valid_group_and_serial
    )


def _parse_account_number(text: str, at: int) -> _Candidate:
    groups, end = _scan_groups(text, at, _DIGITS, " -")
    return _Candidate(at, end, 6 <= len("".join(groups)) <= 17)


# Maps each PII kind to its lowercase anchors and its parser.
_RULES = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ip),
    "card": (list(string.digits), _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "local_phone": (
        ["tel:", "tel.", "phone", "phone number"],
        _make_keyword_parser(_parse_local_phone),
    ),
    "login": (["://"], _parse_login),
    "street": (
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        _parse_street_address,
    ),
    "iban": (["iban"], _make_keyword_parser(_parse_iban)),
    "ssn": (["ssn", "social security number"], _make_keyword_parser(_parse_ssn)),
    "account": (
        ["account number", "account no", "acct"],
        _make_keyword_parser(_parse_account_number),
    ),
}
PII_KINDS = tuple(_RULES)


class PiiScanner:
    """Aho-Corasick scanner for a subset of ``PII_KINDS``."""

    def __init__(self, kinds: Sequence[str] = PII_KINDS):
        if not kinds or not set(kinds) <= set(PII_KINDS):
            raise ValueError(f"choose kinds from {', '.join(PII_KINDS)}")
        self.kinds = tuple(kinds)
        self.automaton = ahocorasick.Automaton()
        for kind in kinds:
            for anchor in _RULES[kind][0]:
                self.automaton.add_word(anchor, (kind, len(anchor)))
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans in each text, ordered by kind and then by start offset."""
        return list(
            map(self._spans, as_strings(texts), as_strings(pc.ascii_lower(texts)))
        )

    def _spans(self, text: str, lowercase_text: str) -> list[Span]:
        consumed_until = dict.fromkeys(self.kinds, 0)
        spans = []
        for last_index, (kind, length) in self.automaton.iter(lowercase_text):
            start = last_index + 1 - length
            if start < consumed_until[kind]:
                continue
            if candidate := _RULES[kind][1](
                text, _Anchor(start, last_index + 1, consumed_until[kind])
            ):
                consumed_until[kind] = candidate.end
                if candidate.valid:
                    spans.append(Span(kind, candidate.start, candidate.end))
        return sorted(spans, key=lambda span: (self.kinds.index(span.kind), span.start))


def find_personal_data(
    documents: DataFrame, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end)``, ordered by ``kinds`` and then by start.

    Offsets are zero-based code point indices, and the end is exclusive. A null or empty text has
    no spans. Rows are processed independently, so duplicates are preserved.
    """
    scanner = PiiScanner(kinds)
    output_schema = "spans array<struct<kind: string, start: int, end: int>>"
    return append_columns(
        documents, "text string", lambda texts: [scanner.scan(texts)], output_schema
    )


def mask_personal_data(
    documents: DataFrame, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder that uses the first span's kind. Null texts
    and texts without PII are unchanged.
    """
    scanner = PiiScanner(kinds)

    def mask_batch(texts: pa.Array) -> list:
        masked = list(map(_mask_spans, as_strings(texts), scanner.scan(texts)))
        return [pc.if_else(texts.is_valid(), pa.array(masked, pa.string()), None)]

    return append_columns(documents, "text string", mask_batch, "text string")


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
