"""Every job with a SQL statement of its result is compared with DuckDB running
that statement over the same tables.

The tables are the small copy with nulls, repeated rows and repeated keys
(``odd``) under ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows

from tidemark.jobs import ( sensors,
                           )


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_missing_offsets_are_listed_for_replay(spark, odd, tmp_path):
    messages = spark.read.parquet(f"{odd}/sensor_messages.parquet")
    messages.where("kafka_offset % 7 NOT IN (2, 3)").coalesce(1).write.parquet(f"{tmp_path}/some")
    (written,) = (tmp_path / "some").glob("*.parquet")
    written.rename(tmp_path / "sensor_messages.parquet")
    audit = sensors.topic_delivery_audit(spark, str(tmp_path), f"{tmp_path}/replay")
    assert_same_rows(audit, str(tmp_path), sensors.TOPIC_DELIVERY_AUDIT_SQL)
    ranges = spark.read.parquet(f"{tmp_path}/replay").collect()
    assert all((r.from_offset % 7, r.to_offset % 7) == (2, 3) for r in ranges)
    assert 2 * len(ranges) == sum(r.missing for r in audit.collect()) > 0
