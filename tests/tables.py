"""Small table folders built by the tests, in the layout the jobs read.

Rows are given in arrival order: ``seq`` is the 1-based position and the
arrival time moves one second per row unless given.  All values are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

from tidemark.sources.tables import SCHEMAS

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def arrival(i: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=i)


def write(spark, folder, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
        .parquet(f"{folder}/{name}.parquet")


def clicks(spark, folder, rows: list[tuple]) -> str:
    """rows: (user, url, timestamp) in arrival order."""
    write(spark, folder, "click_events",
          [(i, arrival(i), u, url, ts) for i, (u, url, ts) in enumerate(rows, start=1)])
    return str(folder)


def logins(spark, folder, rows: list[tuple]) -> str:
    """rows: (user_id, ip_address, event_type, timestamp)."""
    write(spark, folder, "login_events", [(i, *r) for i, r in enumerate(rows, start=1)])
    return str(folder)


def marks(spark, folder, rows: list[tuple]) -> str:
    """rows: (origin, key, timestamp)."""
    write(spark, folder, "keyed_marks", [(i, *r) for i, r in enumerate(rows, start=1)])
    return str(folder)


def lines(spark, folder, texts: list[str]) -> str:
    write(spark, folder, "word_lines", list(enumerate(texts)))
    return str(folder)


def sensors(spark, folder, values: list[str | None], cluster: str = "primary",
            topic: str = "sensor.readings") -> str:
    """One topic record per value, offsets counting up in partition 0."""
    write(spark, folder, "sensor_messages",
          [(topic, 0, i, arrival(i), None, v, cluster) for i, v in enumerate(values)])
    return str(folder)
