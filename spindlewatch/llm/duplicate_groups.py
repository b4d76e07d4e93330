"""Group documents by connected components of their fingerprints and keep one per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from spindlewatch.functions.parsing import quoted
from spindlewatch.llm.batches import unique_column_name
from spindlewatch.operators.components import connected_components
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.workspace import checkpoint


def distinct_nodes(members: DataFrame) -> DataFrame:
    """Return one row per ``node``, with its minimum ``doc_id`` and its row count."""
    return checkpoint(
        members.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("rows")
        )
    )


def assign_components(
    members: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add each connected component's minimum node (``component``) and doc id (``component_id``).

    The lookup holds only nodes with duplicates or edges; every other row is a singleton component.
    """
    node_components = checkpoint(
        nodes.join(connected_components(edges).hint("merge"), "node", "left").select(
            "node", "doc_id", "rows", coalesce("component", "node").alias("component")
        )
    )
    component_ids = (
        node_components.groupBy("component")
        .agg(F.min("doc_id").alias("component_id"), F.sum("rows").alias("rows"))
        .filter(col("rows") > 1)
        .drop("rows")
    )
    lookup = join_lookup(
        node_components.select("node", "component"), component_ids, ["component"]
    )
    return join_lookup(members, lookup, ["node"], "left").withColumns(
        {
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "doc_id"),
        }
    )


def row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the smallest :func:`row_key` in each ``component``."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "place")
    min_keys = checkpoint(
        components.groupBy("component").agg(F.min("key").alias(key_col)).select(key_col)
    )
    tiebreaker = to_json(
        struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    # Each task keeps one row per key before the shuffle, and the join reuses that shuffle.
    deduplicated = (
        docs.withColumn(key_col, row_key())
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(col(row_num_col) == 1)
    )
    return deduplicated.join(min_keys.hint("merge"), key_col, "left_semi").drop(
        key_col, row_num_col
    )
