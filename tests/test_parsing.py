"""Test strict parsing and CSV splitting against the standard library on synthetic malformed text."""

import csv
from itertools import product

from pyspark.sql.functions import col

from spindlewatch.functions.parsing import parse
from spindlewatch.functions.text import csv_field, csv_fields
from spindlewatch.sources.tables import create_small_dataframe
from tests.by_hand import real_day
from tests.comparison import assert_rows


def generate_single_edit_variants(text: str, characters: str) -> set[str]:
    """Return all strings within one character insertion, replacement or deletion of the text."""
    edits = product(range(len(text) + 1), ["", *characters], (0, 1))
    return {
        text[:pos] + inserted + text[pos + removed :]
        for pos, inserted, removed in edits
    }


def test_parse_accepts_only_valid_full_iso_dates(spark):
    variants = generate_single_edit_variants("2024-02-29", "03-+T \n٣")
    texts = {
        text
        for variant in variants
        for text in generate_single_edit_variants(variant, "0-T ")
    }
    texts |= {"0000-01-01", "0001-01-01", "1582-10-10", "9999-12-31", ""}
    df = create_small_dataframe(spark, zip(texts), "text string")
    parsed_df = df.select("text", parse("text", "date").cast("string"))
    assert_rows(parsed_df, [(text, text if real_day(text) else None) for text in texts])


def test_csv_splitting_matches_python_for_all_short_lines(spark):
    lines = [
        "".join(line)
        for length in range(1, 8)
        for line in product('a,"', repeat=length)
    ]
    line = col("line")
    df = create_small_dataframe(spark, zip(lines), "line string")
    expected = [(text, next(csv.reader([text]))) for text in lines]
    assert_rows(
        df.select(line, csv_fields(line), csv_field(line, 1)),
        [(text, fields, [*fields, ""][1]) for text, fields in expected],
    )
