"""Detect boilerplate lines by template, even when names, dates or numbers differ.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., "Drain", 2017). The
first level is the token count and the next levels are the leading tokens; tokens containing a digit
are masked up front. Within a leaf, the rest of the line is split into a few fields, and each
combination of wildcard fields is a candidate template.

A log parser would then merge each leaf's lines sequentially, which is order-dependent and sends a
hot leaf to a single task. This module counts templates instead: a field is variable if lines from
enough documents match on the other fields. Counting shuffles only hashes; texts are shuffled once.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    getbit,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import apply_in_slices, slice_batches, unique_column_name
from spindlewatch.llm.words import split_on_whitespace
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.workspace import checkpoint

WILDCARD = b"<*>"

_DROPPED_ARROW_TYPE = pa.list_(
    pa.struct({"line_no": pa.int32(), "template": pa.string()})
)
_CLEANED_SCHEMA = (
    "struct<text: string, dropped: array<struct<line_no: int, template: string>>>"
)


@dataclass(frozen=True)
class TemplateTree:
    """Configuration of the template parse tree.

    After the ``leading`` tokens, a line is split evenly into ``fields`` fields. ``open_fields`` of
    them may be wildcards, provided that at least ``min_constants`` constants (tokens without
    digits) and a ``similarity`` fraction of all tokens stay fixed. A line in which over two thirds
    of the tokens contain digits may be data, so it is matched with its digits unmasked.

    A template is weak if it masks the digits of such a line, or if it has fewer constants but
    keeps more than ``similarity`` of the tokens fixed. It still needs at least one constant, since
    purely numeric lines are not boilerplate.

    With no wildcard fields, a line is distinctive if at least ``min_constants`` tokens or
    ``min_bytes`` bytes stay fixed. Shorter lines often match by chance.
    """

    leading: int = 2
    fields: int = 5
    open_fields: int = 2
    min_constants: int = 4
    similarity: float = 0.5
    min_bytes: int = 32

    def __post_init__(self):
        if not 0 < self.open_fields < self.fields or len(self.variants()) > 62:
            raise ValueError("some but not all fields must be open, in at most 61 ways")

    def variants(self) -> list[tuple[int, ...]]:
        """Return the wildcard fields of each template variant. The first variant has none."""
        return [(), *combinations(range(self.fields), self.open_fields)]

    def field_of(
        self, positions: np.ndarray, token_counts: np.ndarray | int
    ) -> np.ndarray:
        """Map token positions to field indices, given each line's length. Leading tokens get -1."""
        remaining = np.maximum(token_counts - self.leading, 1)
        return np.maximum((positions - self.leading) * self.fields // remaining, -1)

    def spell(self, line: bytes, variant: int) -> str:
        """Render one of a line's templates as a string.

        Indices past the last variant wrap around and also mask the digits in data lines.
        """
        tokens = line.split()
        has_digit = np.array(
            [token.translate(None, b"0123456789") != token for token in tokens]
        )
        fields = self.field_of(np.arange(len(tokens)), len(tokens)).tolist()
        force_mask, variant = divmod(variant, len(self.variants()))
        masked = has_digit & (
            bool(force_mask) or _is_prose(has_digit.sum(), len(tokens))
        )
        wildcard_fields = self.variants()[variant]
        template_tokens = (
            WILDCARD if is_masked or field in wildcard_fields else token
            for token, field, is_masked in zip(
                tokens, fields, masked.tolist(), strict=True
            )
        )
        return b" ".join(template_tokens).decode(errors="replace")


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
    report: str = "dropped_lines",
    min_copies: int = 2,
    min_weak: int = 10,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` rows.

    A distinctive line needs only ``min_copies`` rows if they match with no wildcard fields.
    A weak template (few words or mostly digits) needs ``min_weak`` rows.

    With ``keep_first``, the document with the smallest id keeps its lines for that template, so
    heavily duplicated content is not lost entirely. Adds a column named by ``report`` with the
    1-based line number and template of each removed line. Lines are split on line feeds and tokens
    on whitespace.

    No rows are dropped. Blank lines and null or empty texts are unchanged. Duplicate rows are each
    counted and get the same result; rows with a null id are ordered last. An existing ``report``
    column is overwritten and all other columns pass through. Texts and lines may be of any length,
    and empty input gives empty output.
    """
    # Give null ids a surrogate derived from the text to avoid skew on a single key.
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + lit(1 << 62)
    join_keys = {
        unique_column_name(docs, "document"): coalesce(
            col("doc_id").cast("bigint"), surrogate_id
        ),
        unique_column_name(docs, "edition"): F.hash("text"),
    }
    keyed_docs = docs.withColumns(join_keys)
    drops_col = unique_column_name(docs, "drops")
    lines = checkpoint(_parse_lines(keyed_docs.select(*join_keys, "text"), tree))
    thresholds = (
        min(min_copies, min_documents),
        min_documents,
        max(min_weak, min_documents),
    )
    drops_by_doc = checkpoint(
        _find_recurring_lines(lines, tree, thresholds, keep_first)
        .groupBy("document", "edition")
        .agg(sort_array(collect_list(struct("line_no", "variant"))))
        .toDF(*join_keys, drops_col)
    )
    cleaned = apply_in_slices(
        lambda *columns: _remove_lines(*columns, tree),
        _CLEANED_SCHEMA,
        "text",
        drops_col,
    )
    return (
        keyed_docs.join(drops_by_doc.hint("merge"), list(join_keys), "left")
        .withColumn(drops_col, cleaned)
        .withColumns(
            {"text": col(drops_col)["text"], report: col(drops_col)["dropped"]}
        )
        .drop(*join_keys, drops_col)
    )


def _find_recurring_lines(
    lines: DataFrame,
    tree: TemplateTree,
    thresholds: tuple[int, int, int],
    keep_first: bool,
) -> DataFrame:
    """Return the lines to drop, each with its first recurring template variant."""
    min_copies, min_documents, min_weak = thresholds
    frequent_leaves = (
        lines.groupBy("leaf").count().where(col("count") >= min_copies).select("leaf")
    )
    candidates = checkpoint(join_lookup(lines, frequent_leaves, ["leaf"], "left_semi"))
    template_hashes = [
        reduce(
            Column.bitwiseXOR,
            (
                col("fields")[field]
                for field in range(tree.fields)
                if field not in wildcard_fields
            ),
            col("leaf"),
        )
        for wildcard_fields in tree.variants()
    ]
    occurrences = candidates.select(
        "*", posexplode(array(*template_hashes)).alias("variant", "template")
    )
    is_copy = col("distinctive") & (col("variant") == 0)
    is_weak = getbit("weak", "variant") == 1
    threshold = (
        when(is_weak, min_weak).when(is_copy, min_copies).otherwise(min_documents)
    )
    recurring = (
        occurrences.where(getbit("counted", "variant") == 1)
        .groupBy("template")
        .agg(
            count("*").alias("documents"),
            F.min("document").alias("first"),
            F.min(threshold).alias("needed"),
        )
        .where(col("documents") >= col("needed"))
        .drop("needed")
    )
    allowed = occurrences.where(getbit("allowed", "variant") == 1)
    matched = join_lookup(allowed, recurring, ["template"]).where(
        col("documents") >= threshold
    )
    if keep_first:
        matched = matched.where(col("document") != col("first"))
    variant = col("variant") + col("again").cast("int") * len(template_hashes)
    return matched.groupBy("document", "edition", "line_no").agg(
        F.min(variant).alias("variant")
    )


def _parse_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line, with its leaf hash, field hashes and variant bitmasks.

    ``allowed`` marks the variants that keep enough of the line fixed, ``counted`` marks the allowed
    variants not seen earlier in the same text, and ``weak`` marks the weak ones. A data line with
    at least one constant gets a second row with its digits masked, flagged by ``again``.
    """
    return texts.toDF("document", "edition", "text").mapInArrow(
        lambda batches: (
            _parse_batch(batch, tree) for batch in slice_batches(batches, "text")
        ),
        "document bigint, edition int, line_no int, leaf bigint, fields array<bigint>, "
        "allowed bigint, counted bigint, weak bigint, distinctive boolean, again boolean",
    )


def _is_prose(numeric_counts: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    return 3 * numeric_counts <= 2 * token_counts


def _parse_batch(batch: pa.RecordBatch, tree: TemplateTree) -> pa.RecordBatch:
    data, text_bounds = ragged.from_binary(batch["text"])
    words = split_on_whitespace(batch["text"], lower=False)
    newlines = np.flatnonzero(data == 10)
    bounds = np.union1d(words.bounds, np.searchsorted(words.starts, newlines))
    line_starts = bounds[:-1]
    token_counts = np.diff(bounds)
    has_digit = pc.match_substring_regex(words.vocabulary, "[0-9]").to_numpy(False)[
        words.codes
    ]
    numeric_counts = ragged.segment_sums(has_digit, bounds)
    is_prose = _is_prose(numeric_counts, token_counts)

    lines = np.append(
        np.arange(len(token_counts)),
        np.flatnonzero(~is_prose & (numeric_counts < token_counts)),
    )
    force_mask = np.arange(len(lines)) >= len(token_counts)
    line_starts = line_starts[lines]
    token_counts = token_counts[lines]
    token_idx = ragged.ranges(line_starts, token_counts)
    bounds = ragged.bounds_from_lengths(token_counts)
    line_idx, has_digit = ragged.parent_indices(bounds), has_digit[token_idx]
    text_idx = np.searchsorted(words.bounds, line_starts, "right") - 1
    line_nos = newlines.searchsorted(words.starts[line_starts]) - newlines.searchsorted(
        text_bounds[text_idx]
    )

    masked = has_digit & (is_prose[lines] | force_mask)[line_idx]
    positions = token_idx - line_starts[line_idx]
    token_hashes = words.vocabulary_hashes()[words.codes[token_idx]] * ~masked
    token_hashes = ragged.mix64(token_hashes + positions.view(np.uint64)).view(np.int64)

    # In these matrices, column 0 covers the leading tokens and each other column is one field.
    width = tree.fields + 1
    segment_idx = (
        line_idx * width + tree.field_of(positions, token_counts[line_idx]) + 1
    )
    segment_bounds = ragged.bounds_from_lengths(
        np.bincount(segment_idx, minlength=len(token_counts) * width)
    )
    hashes, constant_counts, sizes = (
        values.reshape(-1, width)
        for values in (
            ragged.segment_sums(token_hashes, segment_bounds),
            ragged.segment_sums(~has_digit, segment_bounds),
            np.diff(segment_bounds),
        )
    )
    hashes[:, 0] = ragged.mix64(hashes[:, 0] + token_counts).view(np.int64)

    is_fixed = np.array(
        [
            ~np.isin(np.arange(width) - 1, wildcard_fields)
            for wildcard_fields in tree.variants()
        ]
    ).T
    constant_counts = constant_counts @ is_fixed
    similarity_margin = sizes @ is_fixed - tree.similarity * token_counts[:, None]
    strong = (constant_counts >= tree.min_constants) & (similarity_margin >= 0)
    strong[:, 0] = True
    allowed = strong | (constant_counts > 0) & (similarity_margin > 0)
    weak = ~strong | force_mask[:, None]
    dedup_keys = hashes @ is_fixed + ragged.mix64(text_idx).view(np.int64)[:, None]
    counted = allowed.copy()
    counted[allowed] = ~pd.Index(dedup_keys[allowed]).duplicated()
    distinctive = (ragged.segment_sums(~masked, bounds) >= tree.min_constants) | (
        ragged.segment_sums((words.ends - words.starts)[token_idx] * ~masked, bounds)
        >= tree.min_bytes
    )
    variant_bits = 1 << np.arange(is_fixed.shape[1])
    field_bounds = np.arange(len(token_counts) + 1) * tree.fields
    return pa.record_batch(
        {
            "document": batch["document"].take(text_idx),
            "edition": batch["edition"].take(text_idx),
            "line_no": (line_nos + 1).astype(np.int32),
            "leaf": hashes[:, 0],
            "fields": pa.ListArray.from_arrays(field_bounds, hashes[:, 1:].ravel()),
            "allowed": allowed @ variant_bits,
            "counted": counted @ variant_bits,
            "weak": weak @ variant_bits,
            "distinctive": distinctive,
            "again": force_mask,
        }
    )


def _remove_lines(texts: pa.Array, drops: pa.Array, tree: TemplateTree) -> pa.Array:
    updated_texts = [None] * len(texts)
    reports = [[] for _ in range(len(texts))]
    raw = texts.cast(pa.binary())
    for row, lines_to_drop in enumerate(drops.to_pylist()):
        if lines_to_drop:
            lines = dict(enumerate(raw[row].as_py().split(b"\n"), 1))
            reports[row] = [
                (
                    drop["line_no"],
                    tree.spell(lines.pop(drop["line_no"]), drop["variant"]),
                )
                for drop in lines_to_drop
            ]
            updated_texts[row] = b"\n".join(lines.values())
    cleaned = pc.coalesce(pa.array(updated_texts, pa.binary()), raw).view(pa.string())
    return pa.StructArray.from_arrays(
        [cleaned, pa.array(reports, _DROPPED_ARROW_TYPE)], ["text", "dropped"]
    )
