"""Detect credentials in text by known patterns and high entropy.

Three regexes match password and token assignments, cloud access keys and long hex strings. In
addition, every run of key-like characters is a candidate. A sliding window computes the Shannon
entropy of its substrings in each character class, updating incrementally from the two counts that
change. An allow-list suppresses known false positives. No shuffle is required.
"""

import math
import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spindlewatch.llm.batches import apply_in_slices

SECRET_KINDS = ("assign", "access", "hex", "entropy")

# High-entropy false positives: UUIDs, integrity digests, alphabets and placeholders.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)abcdefgh|01234567|12345678",
    r"(?i)example|placeholder|changeme|dummy",
)


class CharacterClass(NamedTuple):
    """The character set of one kind of key, with its window size and entropy threshold in bits."""

    characters: str
    window: int
    threshold: float


# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 24, 3.1),
    CharacterClass("A-Z0-9", 20, 3.5),
    CharacterClass("a-z0-9", 20, 3.5),
    CharacterClass("A-Za-z0-9+/_-", 20, 3.75),
)

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_KEY_PATTERNS = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}=*"

# Identifiers and paths can have a key's entropy, but have few digit/letter or case transitions.
_CHAR_TRANSITION_PATTERN = (
    r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z](?![a-z]{2}))"
)
_LEAST_SWITCHES, _LEAST_SWITCH_SHARE = 3, 0.12

# Keys without transitions are detected by their uniform letter distribution. These are English
# letter frequencies in percent, a to z, and each letter's log-odds in bits of key versus word.
_LETTER_PERCENTAGES = (
    "8.2 1.5 2.8 4.3 12.7 2.2 2.0 6.1 7.0 0.15 0.77 4.0 2.4 "
    "6.7 7.5 1.9 0.1 6.0 6.3 9.1 2.8 0.98 2.4 0.15 2.0 0.07"
)
_LETTER_LOG_ODDS = {
    letter: math.log2(100 / 26 / float(percentage))
    for letter, percentage in zip(
        ascii_lowercase, _LETTER_PERCENTAGES.split(), strict=True
    )
}
_MIN_LOG_ODDS = 4.0

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


class Span(NamedTuple):
    """A secret's code point offsets, end exclusive. For an assignment, covers only the value."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add ``secrets``: a :class:`Span` per finding, sorted by start, then ``SECRET_KINDS`` order.

    An entropy finding is suppressed if a pattern match covers it or a regex in ``allow_list``
    matches within it. Pattern findings are never suppressed.

    Every row is kept and scanned independently, regardless of length. Null or empty text has no
    findings. An existing ``secrets`` column is replaced and all other columns pass through. Empty
    input gives empty output.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans = [
            find_secrets(text, allow_list) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("secrets", apply_in_slices(scan, _SPANS_SCHEMA, "text"))


def redact_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` finds in ``text`` with ``replacement``.

    The name in an assignment is preserved, and overlapping secrets share one replacement. All rows
    are kept. Other columns and texts without findings, including nulls, are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [
            text and _redact_spans(text, find_secrets(text, allow_list), replacement)
            for text in _prefilter_texts(texts)
        ]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return docs.withColumn("text", apply_in_slices(redact, "string", "text"))


def find_secrets(text: str, allow_list: Sequence[str] = ALLOW_LIST) -> list[Span]:
    """Return the spans of the secrets found in a single text."""
    spans = sorted(
        [*_pattern_spans(text), *_entropy_spans(text, allow_list)],
        key=lambda span: (span.start, SECRET_KINDS.index(span.kind)),
    )
    findings, max_end = [], 0
    for span in spans:
        if span.kind != "entropy" or span.end > max_end:
            findings.append(span)
            max_end = max(max_end, span.end)
    return findings


def window_entropies(data: bytes, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding ``window`` of bytes, in O(1) per step."""
    entropy_terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = [0] * 256, 0.0
    for position, incoming in enumerate(data):
        if position >= window:
            outgoing = data[position - window]
            counts[outgoing] -= 1
            total += (
                entropy_terms[counts[outgoing]] - entropy_terms[counts[outgoing] + 1]
            )
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if position >= window - 1:
            yield (entropy_terms[window] - total) / window


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, with None where a single linear-time regex search finds no candidate."""
    raw = texts.cast(pa.binary())
    has_candidate = pc.match_substring_regex(
        raw, f"{_CANDIDATE_PATTERN}|(?i:{_ASSIGNMENT_PATTERN})"
    )
    # Given a null scalar, PyArrow's if_else corrupts the values of a slice with a non-zero offset.
    filtered = pc.if_else(has_candidate, raw, pa.nulls(len(raw), raw.type)).to_pylist()
    return [text and text.decode(errors="replace") for text in filtered]


def _pattern_spans(text: str) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII):
        if len(match[2]) >= _MIN_VALUE_LENGTH:
            yield Span("assign", *match.span(2))
    for kind, pattern in _KEY_PATTERNS.items():
        for match in re.finditer(pattern, text):
            yield Span(kind, *match.span())


def _entropy_spans(text: str, allow_list: Sequence[str]) -> Iterator[Span]:
    for candidate in re.finditer(_CANDIDATE_PATTERN, text):
        is_random = any(
            _looks_random(candidate[0], char_class) for char_class in CHARACTER_CLASSES
        )
        if is_random and not any(
            re.search(pattern, candidate[0]) for pattern in allow_list
        ):
            yield Span("entropy", *candidate.span())


def _looks_random(candidate: str, char_class: CharacterClass) -> bool:
    return any(
        entropy >= char_class.threshold
        for substring in re.findall(
            f"[{char_class.characters}]{{{char_class.window},}}", candidate
        )
        if _is_non_word(substring, char_class.window)
        for entropy in window_entropies(substring.encode(), char_class.window)
    )


def _is_non_word(substring: str, window: int) -> bool:
    min_transitions = max(
        _LEAST_SWITCHES, _LEAST_SWITCH_SHARE * min(len(substring), 2 * window)
    )
    return len(
        re.findall(_CHAR_TRANSITION_PATTERN, substring)
    ) >= min_transitions or any(
        sum(_LETTER_LOG_ODDS.get(character, 0) for character in alnum_run)
        >= _MIN_LOG_ODDS
        for alnum_run in re.findall(f"[a-z0-9]{{{window},}}", substring.lower())
    )


def _redact_spans(text: str, spans: list[Span], replacement: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
