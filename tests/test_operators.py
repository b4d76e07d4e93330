"""Test the large-input code paths of the shared operators against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, floor, lit, repeat, spark_partition_id

from spindlewatch.operators.components import connected_components
from spindlewatch.operators.lookup import fits_broadcast, join_lookup
from spindlewatch.operators.ranking import with_rank, with_exclusive_running_total
from spindlewatch.sources.tables import create_small_dataframe
from tests.comparison import assert_rows


def test_ranks_and_running_totals_span_range_partitions(spark_at_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), rng.randrange(40), n)
        for n in range(300)
    ]
    df = create_small_dataframe(
        spark_at_scale, rows, "kind string, value int, weight int"
    ).repartition(3)
    order = [desc("value")]
    result = with_exclusive_running_total(
        with_rank(df, order, "rank"), order, "weight", "before", ["kind"]
    )
    expected = []
    for kind, value, weight in rows:
        preceding_rows = [other for other in rows if other[1] > value]
        running_total = sum(other[2] for other in preceding_rows if other[0] == kind)
        expected.append((kind, value, weight, len(preceding_rows) + 1, running_total))
    assert_rows(result, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(how, spark_at_scale):
    keys = [0] * 600 + list(range(1200)) + [None] * 5
    df = create_small_dataframe(spark_at_scale, enumerate(keys), "number int, key int")
    lookup_rows = [(key, f"value {key}") for key in (*range(0, 1300, 2), None)]
    lookup_df = create_small_dataframe(
        spark_at_scale, lookup_rows, "key int, value string"
    )
    assert_rows(
        join_lookup(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_hot_key_is_distributed_across_partitions(spark_at_scale):
    spark_at_scale.conf.set("spark.sql.adaptive.enabled", "false")
    spark_at_scale.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = spark_at_scale.range(0, 3200, 1, 16).select(
        floor(col("id") / 9999).alias("key")
    )
    joined_df = join_lookup(skewed_df, spark_at_scale.range(5).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3200
    assert max(partition_sizes.values()) <= 3200 / 4


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    assert fits_broadcast(session.range(100))
    assert not fits_broadcast(
        session.range(2).withColumn("text", repeat(lit("x"), 6000))
    )


def test_connected_components_merge_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    rng = random.Random(2)
    nodes = rng.sample(range(-50, 50), 24)
    chains = [nodes[:17], nodes[17:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(99, 99)]
    rng.shuffle(edges)
    result = connected_components(
        create_small_dataframe(session, edges, "a bigint, b bigint")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(result, expected)
