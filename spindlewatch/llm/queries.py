"""Queries that run each corpus operator on a full table in a data directory and summarize it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from spindlewatch.llm.bpe import TOKEN_ID, load_tokenizer, round_trip
from spindlewatch.llm.licenses import scan_licenses
from spindlewatch.llm.line_templates import drop_recurring_lines
from spindlewatch.llm.neighbours import nearest_neighbours
from spindlewatch.llm.packing import pack_documents
from spindlewatch.llm.secret_scan import scan_secrets
from spindlewatch.llm.simhash import near_duplicate_groups
from spindlewatch.llm.suffix_tree import fit_suffix_tree, score_documents
from spindlewatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from spindlewatch.sources.tables import read_table, ensure_parallelism

# Minimum score to classify a document as toxic. False negatives cost more than false positives.
TOXICITY_THRESHOLD = 0.3

# End-of-document token id in training sequences.
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and the location of each match."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        array_sort(array_distinct(col("license_matches.license"))).alias("licenses"),
        size("license_matches").cast("bigint").alias("n_matches"),
        col("license_matches").alias("matches"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    model = fit_suffix_tree(docs.filter(~_is_held_out(folds=7)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(folds=7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip(read_documents(spark, data_dir), load_tokenizer()).select(
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for testing."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(folds=4))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each piece."""
    return pack_documents(
        read_documents(spark, data_dir), load_tokenizer(), END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and their spans, without exposing the values."""

    def count_by_kind(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != "entropy")
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_by_kind, ("assign", "access", "hex")),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_by_kind("entropy"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with recurring templates from each document and report the dropped lines."""
    return drop_recurring_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        "dropped_lines",
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
