"""Printing results while developing a job: ``show`` for tables, the console sink for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def show(df: DataFrame, label: str | None = None, rows: int = 20) -> None:
    """Print up to ``rows`` rows of a table, under an optional label."""
    if label:
        print(f"-- {label}")
    df.show(rows, truncate=False)


def console_stream(df: DataFrame, checkpoint: str, label: str | None = None,
                   output_mode: str = "append") -> StreamingQuery:
    """Print every micro-batch of a stream to the driver's console."""
    writer = df.writeStream.format("console").outputMode(output_mode) \
        .option("truncate", "false").option("checkpointLocation", checkpoint)
    if label:
        writer = writer.queryName(label)
    return writer.start()
