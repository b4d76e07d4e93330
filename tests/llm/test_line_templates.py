"""Tests for template-based boilerplate removal, using synthetic lines."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from spindlewatch.llm.line_templates import drop_recurring_lines
from spindlewatch.llm.queries import deduplicated_lines
from tests.llm.made_up import EDGE_CASE_ROWS, prose


def extract_templates(line: str) -> set[tuple[tuple, int]]:
    """Return a line's templates, each with the minimum document frequency to count as boilerplate."""
    raw, templates = line.encode().split(), set()
    numeric = [any(byte in b"0123456789" for byte in token) for token in raw]
    masked = [
        "digits" if has_digit else token for token, has_digit in zip(raw, numeric)
    ]
    normalized = masked if 3 * sum(numeric) <= 2 * len(raw) else raw
    if literals := [token for token in normalized if isinstance(token, bytes)]:
        templates.add(
            (
                tuple(normalized),
                2 if len(literals) >= 4 or len(b"".join(literals)) >= 32 else 3,
            )
        )
    for wildcard_segments in [(), *combinations(range(5), 2)]:
        tail_length = len(raw) - 2
        fixed = [
            pos < 0 or pos * 5 // tail_length not in wildcard_segments
            for pos in range(-2, tail_length)
        ]
        num_constants = sum(
            keep and not has_digit for keep, has_digit in zip(fixed, numeric)
        )
        if num_constants >= 4 and 2 * sum(fixed) >= len(raw):
            templates.add(
                (
                    tuple(
                        token if keep else None
                        for token, keep in zip(normalized, fixed)
                    ),
                    3,
                )
            )
        if num_constants and 2 * sum(fixed) > len(raw):
            templates.add(
                (
                    tuple(
                        token if keep else None for token, keep in zip(masked, fixed)
                    ),
                    10,
                )
            )
    return templates


def reference_remove_boilerplate(texts: dict[int, str]) -> dict[int, str]:
    lines = {
        n: [(line, extract_templates(line)) for line in text.split("\n")]
        for n, text in texts.items()
    }
    docs_by_template = defaultdict(set)
    for doc_id, parsed in lines.items():
        for template, _ in set().union(*(templates for _, templates in parsed)):
            docs_by_template[template].add(doc_id)
    first_doc_ids = {template: min(ids) for template, ids in docs_by_template.items()}
    return {
        n: "\n".join(
            line
            for line, templates in parsed
            if all(
                first_doc_ids[t] == n or len(docs_by_template[t]) < min_docs
                for t, min_docs in templates
            )
        )
        for n, parsed in lines.items()
    }


def test_variable_fields_become_wildcards(corpus):
    bylines = [
        "Posted by Ann on Monday at 10:15",
        "Posted by Bo on Friday at 9:00",
        "Posted  by Cy on Sunday at 23:59\r",
    ]
    texts = [
        f"{line}\n\n{prose(n)}\nPage {n} of 9\n{n} 17 4"
        for n, line in enumerate(bylines)
    ]
    rows = sorted(drop_recurring_lines(corpus(texts)).collect())
    assert [row.text for row in rows] == [
        texts[0],
        *(f"\n{prose(n)}\n{n} 17 4" for n in (1, 2)),
    ]
    assert rows[2].dropped_lines == [
        (1, "Posted by <*> on <*> at <*>"),
        (4, "Page <*> of <*>"),
    ]


def test_uses_document_frequency_and_drops_all_copies_without_keep_first(corpus):
    texts = ["Top\nTop\nTop\nMenu", "Top\nMenu", "Menu"]
    rows = sorted(drop_recurring_lines(corpus(texts), keep_first=False).collect())
    assert [row.text for row in rows] == ["Top\nTop\nTop", "Top", ""]


def test_two_document_threshold_applies_only_to_long_duplicate_lines(corpus):
    duplicated = f"{prose(1, 80)}\n{'漢字' * 10}"
    retained = [f"Menu\nPosted by {name} on Monday at noon" for name in ("Ann", "Bo")]
    rows = sorted(
        drop_recurring_lines(
            corpus([f"{duplicated}\n{text}" for text in retained])
        ).collect()
    )
    assert [row.text for row in rows] == [f"{duplicated}\n{retained[0]}", retained[1]]


def test_drops_short_and_digit_heavy_templates_at_ten_documents(corpus):
    retained = [f"{n} 17 4" + f"\nSent to {'z' * n}" * (n > 0) for n in range(10)]
    texts = [
        f"Posted by {name} on {name}day\nUpdated 2024-05-1{n} 10:15:2{n} +0200\n{retained[n]}"
        for n, name in enumerate("ABCDEFGHIJ")
    ]
    rows = sorted(drop_recurring_lines(corpus(texts)).collect())
    assert [row.text for row in rows] == [texts[0], *retained[1:]]
    assert rows[9].dropped_lines == [
        (1, "Posted by <*> on <*>"),
        (2, "Updated <*> <*> <*>"),
    ]


def test_skewed_leaf_matches_reference(spark_at_scale, corpus):
    rng = random.Random(12)
    words = [*"abcdefghijklmnopq", "1", "22"]
    lines = [" ".join(["It", "is", *rng.choices(words, k=5)]) for _ in range(900)]
    texts = {n: "\n".join([*lines[3 * n : 3 * n + 3], prose(n, 9)]) for n in range(300)}
    rows = drop_recurring_lines(
        corpus(list(texts.items()), 4, spark_at_scale)
    ).collect()
    assert {row.doc_id: row.text for row in rows} == reference_remove_boilerplate(texts)
    assert 30 < sum(len(row.dropped_lines) for row in rows) < 600


def test_handles_edge_case_rows_and_empty_input(odd_docs, corpus):
    rows = drop_recurring_lines(odd_docs, min_documents=2).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all((row.dropped_lines, row.drops) == ([], "drops") for row in rows)
    assert drop_recurring_lines(corpus([])).collect() == []


def test_drops_lines_per_row_with_null_or_duplicate_ids(corpus):
    docs = corpus([(None, "Menu\nx"), (4, "y\nMenu"), (4, "Menu\nz"), (3, "Menu")])
    actual = {(row.doc_id, row.text) for row in drop_recurring_lines(docs).collect()}
    assert actual == {(None, "x"), (4, "y"), (4, "z"), (3, "Menu")}


def test_sample_lines_match_reference(spark, sample_dir, sample_texts):
    rows = deduplicated_lines(spark, sample_dir).collect()
    assert {row.doc_id: row.text for row in rows} == reference_remove_boilerplate(
        sample_texts
    )
