"""Lookup joins that broadcast based on measured size and salt skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)

from spindlewatch.workspace import checkpoint

# Per-field overhead in a broadcast table, in addition to the field's text length.
_FIELD_BYTES = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key (inner, left, left_semi or left_anti).

    The lookup is checkpointed and measured. It is broadcast if it fits the session's
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are shuffled, and any key with
    more rows than an average partition is salted in proportion to its row count.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return _salted_join(df, lookup, list(join_keys), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a checkpointed table's uncompressed size is within the broadcast threshold."""
    row_bytes = octet_length(struct("*").cast("string")) + _FIELD_BYTES * len(
        df.columns
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_broadcast_threshold(df.sparkSession)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        "(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = checkpoint(df.groupBy(*join_keys).agg(count("*").alias("_rows")))
    total_rows, max_key_rows = key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    rows_per_partition = (total_rows or 0) // num_partitions + 1
    if not total_rows or max_key_rows <= rows_per_partition:
        return df.join(lookup.hint("merge"), join_keys, how)

    # There are always fewer hot keys than partitions, which bounds the broadcast size.
    hot_keys = broadcast(
        key_counts.filter(col("_rows") > rows_per_partition).select(
            *join_keys,
            ceil(col("_rows") / rows_per_partition).cast("int").alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    salted_lookup = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_lookup = salted_lookup.drop("_salts").hint("merge")
    return (
        salted_df.drop("_salts")
        .join(salted_lookup, [*join_keys, "_salt"], how)
        .drop("_salt")
    )
