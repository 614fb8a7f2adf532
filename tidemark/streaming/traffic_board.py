"""A site dashboard per time window, kept current by a stream and corrected by late clicks.

Each micro-batch reduces its clicks to counts per window, user and URL, adds
these to ``counts`` and rewrites the board of the hours that it touched.  A
window's figures so far are thus on the board before the window is complete,
and a late click corrects them, however late it is.

First-time visitors need each user's earliest click.  ``firsts`` has a row
whenever a batch lowers it, and ``moves`` takes the user out of the old window
and puts them in the new one.

All tables are partitioned by batch or hour, so a replayed batch replaces its
own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.streaming.runner import has_data, overwrite_partitions, start

HOUR_MS = 3_600_000
BOARD_SCHEMA = ("window_start bigint, window_end bigint, pv bigint, uv bigint, pv_per_uv double, new_users bigint, "
                "top_url string, top_views bigint")


def _add_first_visits(spark: SparkSession, clicks: DataFrame, batch_id: int, out: str, size_ms: int) -> None:
    """Note the users whose earliest click is in this batch, and the windows that gain or lose them."""
    firsts = clicks.groupBy("user").agg(F.min("timestamp").alias("first"))
    if has_data(f"{out}/firsts"):
        known = (spark.read.parquet(f"{out}/firsts").where(F.col("batch_id") < batch_id)
                 .groupBy("user").agg(F.min("first").alias("known")))
        firsts = firsts.join(known, "user", "left").where("known IS NULL OR first < known")
    else:
        firsts = firsts.withColumn("known", F.lit(None).cast("bigint"))
    firsts = firsts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    try:
        moves = firsts.select("batch_id", F.explode(F.array(
            F.struct(window_start("first", size_ms).alias("window_start"), F.lit(1).alias("n")),
            F.struct(window_start("known", size_ms).alias("window_start"), F.lit(-1).alias("n")))).alias("move"))
        moves = (moves.select("batch_id", "move.*").where("window_start IS NOT NULL")
                 .groupBy("batch_id", "window_start").agg(F.sum("n").alias("n")).withColumn("hour", _hour()))
        overwrite_partitions(moves, f"{out}/moves", ["hour", "batch_id"])
        overwrite_partitions(firsts.select("user", "first", "batch_id"), f"{out}/firsts", ["batch_id"])
    finally:
        firsts.unpersist()


def _hour():
    return F.floor(F.col("window_start") / HOUR_MS).cast("bigint")


def board(counts: DataFrame, moves: DataFrame, size_ms: int) -> DataFrame:
    """The dashboard from counts (window_start, user, url, n) and first visits (window_start, n)."""
    visitors = counts.groupBy("window_start", "user").agg(F.sum("n").alias("n")).groupBy("window_start").agg(
        F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"))
    urls = counts.where("url IS NOT NULL").groupBy("window_start", "url").agg(F.sum("n").alias("n"))
    top = urls.groupBy("window_start").agg(F.min(F.struct((-F.col("n")).alias("less"), "url")).alias("top"))
    new = moves.groupBy("window_start").agg(F.sum("n").alias("new_users"))
    return visitors.join(top, "window_start", "left").join(new, "window_start", "left").select(
        "window_start", (F.col("window_start") + size_ms).alias("window_end"), "pv", "uv",
        (F.col("pv") / F.col("uv")).alias("pv_per_uv"), F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.col("top.url").alias("top_url"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_views"))


def maintain_board(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, available_now: bool = True):
    """Start the stream that keeps ``out/board`` up to date from clicks (user, url, timestamp)."""
    spark = clicks.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            counts = batch.groupBy(window_start("timestamp", size_ms).alias("window_start"), "user", "url").agg(
                F.count(F.lit(1)).alias("n"))
            overwrite_partitions(counts.withColumns({"hour": _hour(), "batch_id": F.lit(batch_id).cast("bigint")}),
                                 f"{out}/counts", ["hour", "batch_id"])
            _add_first_visits(spark, batch, batch_id, out, size_ms)
        finally:
            batch.unpersist()
        tables = [spark.read.parquet(f"{out}/{name}") for name in ("counts", "moves")]
        # A day has 24 hours, so the list of those touched is short.
        hours = [r["hour"] for r in tables[0].unionByName(tables[1], allowMissingColumns=True)
                 .where(F.col("batch_id") == batch_id).select("hour").distinct().collect()]
        rows = board(*(x.where(F.col("hour").isin(hours)) for x in tables), size_ms)
        overwrite_partitions(rows.withColumn("hour", _hour()), f"{out}/board", ["hour"])

    return start(clicks.writeStream.foreachBatch(each), checkpoint, available_now)


def read_board(spark: SparkSession, out: str) -> DataFrame:
    if not has_data(f"{out}/board"):
        return spark.createDataFrame([], BOARD_SCHEMA)
    return spark.read.schema(BOARD_SCHEMA + ", hour bigint").parquet(f"{out}/board").drop("hour")
