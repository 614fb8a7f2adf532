"""Writing to external stores: one client per partition, batched, with retries.

A store sink has two halves:

* a **payload** DataFrame that shapes exactly what the store receives (its
  keys, fields and values), computed with built-in Spark expressions; and
* a **writer** that sends each partition of the payload through one client,
  created and closed once per partition, in batches, retrying a failed batch.

Clients for Redis, Elasticsearch, HBase and Kafka are thin adapters over the
client libraries when those are installed; writes to SQL databases use
Spark's JDBC writer.  Every payload carries a stable id (usually ``seq``), so
a retried batch overwrites instead of duplicating wherever the store
supports keyed writes.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("tidemark.sinks")


class StoreClient:
    """One connection to a store; ``write`` receives a batch of payload rows as dicts."""

    def write(self, rows: list[dict]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


def write_partitions(df: DataFrame, factory: Callable[[], StoreClient], batch_size: int = 1000,
                     retries: int = 5, backoff_s: float = 0.2) -> None:
    """Send every partition of ``df`` through its own client, in batches.

    A failed batch is retried up to ``retries`` times with growing back-off
    before the task fails (Spark then retries the task, which is safe for
    keyed writes).
    """
    def send(client: StoreClient, batch: list[dict]) -> None:
        for attempt in range(retries + 1):
            try:
                client.write(batch)
                return
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(backoff_s * (attempt + 1))

    def run(rows: Iterable) -> None:
        client = factory()
        try:
            batch: list[dict] = []
            for r in rows:
                batch.append(r.asDict())
                if len(batch) >= batch_size:
                    send(client, batch)
                    batch = []
            if batch:
                send(client, batch)
        finally:
            client.close()

    df.foreachPartition(run)


class RedisHashClient(StoreClient):
    """``HSET <hash> <field> <value>`` for rows with ``field`` and ``value`` (needs ``redis``)."""

    def __init__(self, hash_name: str, host: str = "localhost", port: int = 6379):
        import redis
        self.hash_name = hash_name
        self.conn = redis.Redis(host=host, port=port)

    def write(self, rows: list[dict]) -> None:
        pipe = self.conn.pipeline()
        for r in rows:
            pipe.hset(self.hash_name, r["field"], r["value"])
        pipe.execute()

    def close(self) -> None:
        self.conn.close()


class SearchBulkClient(StoreClient):
    """Bulk index rows ``doc_id, doc`` into an index (needs ``elasticsearch``)."""

    def __init__(self, index: str, hosts: list[str]):
        from elasticsearch import Elasticsearch
        self.index = index
        self.es = Elasticsearch(hosts)

    def write(self, rows: list[dict]) -> None:
        import json

        from elasticsearch import helpers
        helpers.bulk(self.es, ({"_index": self.index, "_id": r["doc_id"], "_source": json.loads(r["doc"])}
                               for r in rows))

    def close(self) -> None:
        self.es.close()


class WideColumnClient(StoreClient):
    """Put cells ``row_key, family, qualifier, value`` into a table (needs ``happybase``)."""

    def __init__(self, table: str, host: str = "localhost"):
        import happybase
        self.conn = happybase.Connection(host)
        self.table = self.conn.table(table)

    def write(self, rows: list[dict]) -> None:
        with self.table.batch() as b:
            for r in rows:
                b.put(r["row_key"].encode("utf-8"),
                      {f"{r['family']}:{r['qualifier']}".encode("utf-8"): r["value"].encode("utf-8")})

    def close(self) -> None:
        self.conn.close()


def append_absent(df: DataFrame, key: str, present: Callable[[], DataFrame], append: Callable[[DataFrame], None],
                  retries: int = 5, backoff_s: float = 0.2) -> None:
    """Append the rows whose ``key`` isn't at the destination yet, and try again if that fails.

    ``present()`` reads the keys that the destination has.  A failed attempt may have written
    some of its rows; these aren't written again.
    """
    for attempt in range(retries + 1):
        try:
            append(df.join(present(), key, "left_anti"))
            return
        except Exception:
            if attempt == retries:
                raise
            log.warning("write failed, retry %d", attempt + 1)
            time.sleep(backoff_s * (attempt + 1))


def write_jdbc(df: DataFrame, url: str, table: str, key: str = "seq", properties: dict | None = None,
               batch_size: int = 1000, retries: int = 5) -> None:
    """Append ``df`` to a SQL table with Spark's JDBC writer, each whole-number ``key`` once.

    Statements have at most ``batch_size`` rows.  Values are bound as statement parameters by the
    driver, never spliced into SQL text.  Neither a retry nor a replayed batch repeats a row.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return

    def append(rows: DataFrame) -> None:
        rows.write.mode("append").jdbc(url, table, properties=props)

    append(df.limit(0))  # creates a missing table
    known = f"(SELECT {key} FROM {table} WHERE {key} BETWEEN {int(low)} AND {int(high)}) known"
    append_absent(df, key, lambda: df.sparkSession.read.jdbc(url, known, properties=props), append, retries)


def write_kafka(df: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish rows ``key, value, headers`` to a topic (needs Spark's Kafka connector)."""
    (df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
       .option("topic", topic).option("includeHeaders", "true").save())
