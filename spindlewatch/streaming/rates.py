"""Streaming failure rates. State is one row of counts per model, or per datacenter and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from spindlewatch.catalog import query
from spindlewatch.functions.dates import delivery_lag, month_label
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.rates import SCALED_REPORT_SUPPORT, MinimumSupport, failed
from spindlewatch.functions.text import UNKNOWN, coalesce_text
from spindlewatch.operators.cleaning import with_valid_day, filter_has_model
from spindlewatch.operators.totals import checkpoint_totals, with_failure_rate
from spindlewatch.plans.reliability.report import rank_models
from spindlewatch.sources.tables import SNAPSHOTS, stream_table
from spindlewatch.streaming.runner import StreamJob, StreamTarget
from spindlewatch.workspace import new_folder

_RANKING_SCHEMA = (
    "model string, drive_days bigint, failures bigint, afr_percent double, afr_rank int, "
    "last_delivery timestamp_ntz"
)


def start_model_ranking(
    snapshots: DataFrame,
    target: StreamTarget,
    min_support: MinimumSupport = SCALED_REPORT_SUPPORT,
) -> StreamJob:
    """Overwrite the ``model_ranking`` table after each micro-batch."""
    ranking_table = target.table(
        snapshots.sparkSession, "model_ranking", _RANKING_SCHEMA
    )
    running_totals = (
        filter_has_model(snapshots)
        .groupBy("model")
        .agg(
            count("*").alias("drive_days"),
            F.sum("failure").alias("failures"),
            F.max("delivered_at").alias("last_delivery"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ranking_table.replace(rank_models(checkpoint_totals(batch_df), min_support))

    streaming_query = target.each_batch(
        running_totals, "model_ranking", process_batch, "complete"
    )
    return StreamJob([streaming_query], ranking_table.read)


def start_weekly_rates(
    snapshots: DataFrame, target: StreamTarget, max_lag_days: int = 7
) -> StreamJob:
    """Upsert weekly failure rates into ``weekly_rates`` and copy late rows to ``late_rows``.

    Lateness is based on each row's delivery time rather than a watermark, so replays and backlog
    processing produce the same results.
    """
    valid_df = with_valid_day(snapshots)
    is_late = delivery_lag() > max_lag_days
    datacenter = coalesce_text("datacenter", UNKNOWN).alias("datacenter")
    counts = valid_df.groupBy(datacenter, trunc("day", "week").alias("week_start")).agg(
        count_if(~is_late).alias("drive_days"),
        count_if(~is_late & failed()).alias("failures"),
        count_if(is_late).alias("too_late_rows"),
    )
    key_cols = ["datacenter", "week_start"]
    metric_cols = ["drive_days", "failures", "afr_percent", "too_late_rows"]
    rates = with_failure_rate(counts).select(*key_cols, *metric_cols)
    job = target.upsert(rates, "weekly_rates", key_cols, month_label(col("week_start")))
    late_rows = snapshots.filter(delivery_lag(parse("date", "date")) > max_lag_days)
    return StreamJob([*job.queries, target.set_aside(late_rows, "late_rows")], job.read)


@query
def stream_model_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank models by failure rate, updating the ranking as snapshots arrive."""
    target = StreamTarget(output or new_folder(spark, "model-ranking"))
    return start_model_ranking(
        stream_table(spark, data_dir, SNAPSHOTS), target
    ).finish()


@query
def stream_weekly_afr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute weekly AFR per datacenter, counting rows over seven days late separately."""
    target = StreamTarget(output or new_folder(spark, "weekly-rates"))
    return start_weekly_rates(stream_table(spark, data_dir, SNAPSHOTS), target).finish()
