"""Streaming top-N URLs per sliding window, maintained in a rankings table.

Each micro-batch (one ``foreachBatch`` call):

1. counts its clicks per ``(window_start, url)`` and writes those partial
   counts under ``counts/``, partitioned by window hour and batch id;
2. re-ranks only the window hours the batch touched: reads their partial
   counts (partition pruning on the hour), sums them and keeps the top N per
   window, then replaces those hours in ``rankings/``.

Late clicks count: a late click only adds a partial count to an older hour,
which is ranked again.  Writes replace whole partitions, so a batch replayed
after a failure gives the same tables.  Copies of a click (same ``seq``) are
dropped by Spark's streaming deduplication, whose state is bounded by a
watermark on arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.operators.ranking import top_n
from tidemark.operators.windows import sliding_count
from tidemark.functions.parse import parse_click_line
from tidemark.streaming.runner import drain, has_data, overwrite_partitions, start

HOUR_MS = 3_600_000


def _rank_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, n: int,
                size_ms: int, slide_ms: int) -> None:
    counts = sliding_count(batch, "url", "timestamp", size_ms, slide_ms, "views") \
        .withColumn("window_hour", F.floor(F.col("window_start") / HOUR_MS).cast("bigint")) \
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    counts = counts.persist()
    try:
        hours = [r[0] for r in counts.select("window_hour").distinct().collect()]
        if not hours:
            return
        overwrite_partitions(counts, f"{out}/counts", ["window_hour", "batch_id"])
        all_counts = spark.read.parquet(f"{out}/counts").where(F.col("window_hour").isin(hours))
        totals = all_counts.groupBy("window_hour", "window_start", "window_end", "url") \
            .agg(F.sum("views").alias("views"))
        ranked = top_n(totals, ["window_start"], "views", "url", n)
        overwrite_partitions(
            ranked.select("window_start", "window_end", "url", "views", "rnk", "window_hour"),
            f"{out}/rankings", ["window_hour"])
    finally:
        counts.unpersist()


def maintain_top_urls(clicks: DataFrame, out: str, checkpoint: str, n: int = 2,
                      size_ms: int = 10_000, slide_ms: int = 5_000,
                      available_now: bool = True):
    """Start the stream that keeps ``out/rankings`` up to date.

    ``clicks`` is a streaming DataFrame with ``seq, ingest_ts, url, timestamp``.
    """
    spark = clicks.sparkSession
    deduped = (clicks.dropDuplicates(["seq"])
               .where(F.col("url").isNotNull() & F.col("timestamp").isNotNull())
               .select("url", "timestamp"))
    writer = deduped.writeStream.foreachBatch(
        lambda b, i: None if b.isEmpty() else _rank_batch(spark, b, i, out, n, size_ms, slide_ms))
    return start(writer, checkpoint, available_now)


def maintain_top_urls_from_lines(lines: DataFrame, out: str, checkpoint: str, n: int = 2,
                                 size_ms: int = 10_000, slide_ms: int = 5_000,
                                 available_now: bool = True):
    """Like :func:`maintain_top_urls`, from raw click lines ``seq, ingest_ts, line``.

    Lines that do not parse are appended to ``out/rejects`` (seq and raw line,
    partitioned by batch id) in the same batch that ranks the accepted clicks.
    """
    spark = lines.sparkSession
    parsed = (lines.dropDuplicates(["seq"])
              .select("seq", "line", parse_click_line("line").alias("click")))

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            rejects = batch.where(F.col("click").isNull()).select(
                "seq", "line", F.lit(batch_id).cast("bigint").alias("batch_id"))
            overwrite_partitions(rejects, f"{out}/rejects", ["batch_id"])
            accepted = batch.where(F.col("click").isNotNull()).select("click.url", "click.timestamp")
            _rank_batch(spark, accepted, batch_id, out, n, size_ms, slide_ms)
        finally:
            batch.unpersist()

    return start(parsed.writeStream.foreachBatch(each), checkpoint, available_now)


RANKINGS_SCHEMA = StructType([
    StructField("window_start", LongType()), StructField("window_end", LongType()),
    StructField("url", StringType()), StructField("views", LongType()),
    StructField("rnk", IntegerType()), StructField("window_hour", LongType())])


def read_rankings(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/rankings"
    if not has_data(path):
        return spark.createDataFrame([], RANKINGS_SCHEMA).drop("window_hour")
    return spark.read.schema(RANKINGS_SCHEMA).parquet(path).drop("window_hour")


def run_top_urls(clicks: DataFrame, out: str, checkpoint: str, n: int = 2) -> DataFrame:
    """Drain the stream and return the rankings table."""
    drain(maintain_top_urls(clicks, out, checkpoint, n))
    return read_rankings(clicks.sparkSession, out)
