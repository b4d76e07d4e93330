"""Pipeline that cleans a raw corpus and packs it into training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, whatever their names; only ``doc_id`` and ``text`` are
inspected. Texts are processed in full, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, crc32, explode, size

from spindlewatch.llm.batches import SLICE_BYTES, unique_column_name
from spindlewatch.llm.bpe import load_tokenizer
from spindlewatch.llm.line_templates import drop_recurring_lines
from spindlewatch.llm.packing import pack_documents
from spindlewatch.llm.queries import END_ID, TOXICITY_THRESHOLD, toxicity_model
from spindlewatch.llm.secret_scan import redact_secrets
from spindlewatch.llm.simhash import drop_near_duplicates
from spindlewatch.session import build_session, limit_arrow_batches
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.tables import read_table, ensure_parallelism
from spindlewatch.workspace import checkpoint_to_parquet, new_folder, scratch_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Each row is scored on its text alone, with null treated as empty. Nothing is dropped unless
    the labels include both classes.
    """
    return _repartition_docs(docs).filter(
        toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents left blank.

    Documents that were already null or blank are kept, and duplicate rows are treated identically.
    """
    dropped_lines_col = unique_column_name(docs, "dropped_lines")
    keep_col = unique_column_name(docs, "stays")
    cleaned_df = drop_recurring_lines(_repartition_docs(docs), report=dropped_lines_col)
    should_keep = (size(dropped_lines_col) == 0) | col("text").rlike(r"\S")
    # Wrapping the condition in explode blocks predicate pushdown, which would clean each text twice.
    filtered_df = cleaned_df.withColumn(keep_col, explode(array(should_keep))).filter(
        col(keep_col)
    )
    return _update_char_counts(filtered_df.drop(dropped_lines_col, keep_col))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the smallest id in each group.

    Duplicate rows form one group, as do all texts without words. Null ids sort last.
    """
    return drop_near_duplicates(
        _repartition_docs(docs), shingle_words=3, max_distance=2
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. All rows are kept, and null text stays null."""
    limit_arrow_batches(spark, SLICE_BYTES)
    return _update_char_counts(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into segments of 4,096-token sequences. Null text yields only the end id."""
    segments_df = pack_documents(_repartition_docs(docs), load_tokenizer(), END_ID)
    return segments_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each result is checkpointed as Parquet in the shared directory, so losing an executor recomputes
    at most part of one stage. The final result overwrites ``output_dir/sequences``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in cleaning_stages:
            docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), scratch_dir)
        output_dir = output_dir or new_folder(spark, "corpus")
        return write_table(last_stage(spark, docs, sf_dir), output_dir, "sequences")


def _repartition_docs(docs: DataFrame) -> DataFrame:
    """Repartition to use every core, and limit the Arrow batch size.

    Batches are kept small because workers from earlier stages still hold memory.
    """
    limit_arrow_batches(docs.sparkSession, SLICE_BYTES)
    return ensure_parallelism(docs)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, since the text may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="From a raw corpus to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where the table of sequences goes")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
