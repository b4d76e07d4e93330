"""Cogroup two DataFrames by key in blocks of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spindlewatch.operators.lookup import join_lookup
from spindlewatch.workspace import checkpoint


def cogroup_in_blocks(
    left: DataFrame,
    right: DataFrame,
    block_sizes: tuple[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to blocks that cover every left/right row pair in a ``cell`` exactly once.

    Both inputs must have ``cell`` and ``id`` columns. Rows are counted per cell, and a side that
    exceeds its entry in ``block_sizes`` is hash-partitioned by ``id``, so a skewed cell cannot
    overload a task.
    """
    sides = {"left": left, "right": right}
    side_counts = [
        df.groupBy("cell").agg(ceil(count("*") / size).alias(f"{side}_parts"))
        for (side, df), size in zip(sides.items(), block_sizes, strict=True)
    ]
    block_counts = checkpoint(side_counts[0].join(side_counts[1], "cell"))
    block_keys = ["cell", "left_part", "right_part"]

    def group_by_block(side: str, other_side: str) -> GroupedData:
        block_id = pmod(xxhash64("id"), col(f"{side}_parts"))
        other_block_ids = sequence(lit(0), col(f"{other_side}_parts") - 1)
        replicated = (
            join_lookup(sides[side], block_counts, ["cell"])
            .withColumn(f"{side}_part", block_id)
            .withColumn(f"{other_side}_part", explode(other_block_ids))
            .drop("left_parts", "right_parts")
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a source.
        return replicated.toDF(*replicated.columns).groupBy(*block_keys)

    return (
        group_by_block("left", "right")
        .cogroup(group_by_block("right", "left"))
        .applyInArrow(func, schema)
    )
