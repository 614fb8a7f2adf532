"""Parsing raw click lines and sensor values, checked against plain Python rules.

The inputs are made up for the test: random lines built from fields,
delimiters, padding and junk, including the malformed shapes seen in
collected logs.
"""

from __future__ import annotations

import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_click_line, parse_sensor_value
from tidemark.jobs import ingest

INT = re.compile(r"[+-]?[0-9]+")
EDGE = "".join(chr(c) for c in range(0x21))


def java_split(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_click(line: str):
    fields = java_split(line, "," if "," in line else " ")
    if len(fields) < 3:
        return None
    ts = fields[2].strip(EDGE)
    if not INT.fullmatch(ts) or not -2**63 <= int(ts) < 2**63:
        return None
    return fields[0].strip(EDGE), fields[1].strip(EDGE), int(ts)


def expected_sensor(value):
    if value is None:
        return None
    fields = java_split(value, ",")
    if len(fields) < 3 or not INT.fullmatch(fields[1]) or not INT.fullmatch(fields[2]):
        return None
    ts, vc = int(fields[1]), int(fields[2])
    if not -2**63 <= ts < 2**63 or not -2**31 <= vc < 2**31:
        return None
    return fields[0], ts, vc


PIECE = st.sampled_from(["u1", " u1 ", "\tu2", "/item?sku=1", "/a b", "", " ", "1000", "-5", "+7", "12ms",
                         "99999999999999999999", "9223372036854775807", "x|y|1", "\r", "\"q\"", "2147483648"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(PIECE, max_size=5), st.sampled_from([",", " ", ", ", "  "])),
                min_size=1, max_size=30))
def test_click_lines_parse_like_the_rules(spark, specs):
    lines = [sep.join(parts) for parts, sep in specs]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r.p) if r.p is not None else None
           for r in df.select(parse_click_line("line").alias("p")).collect()]
    assert got == [expected_click(x) for x in lines]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.lists(PIECE, max_size=5).map(",".join)), min_size=1, max_size=30))
def test_sensor_values_parse_like_the_rules(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "value string")
    got = [tuple(r.p) if r.p is not None else None
           for r in df.select(parse_sensor_value("value").alias("p")).collect()]
    assert got == [expected_sensor(x) for x in values]


def test_accepted_and_rejected_lines_cover_every_seq(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    accepted = ingest.ingest_click_lines(spark, odd, out_dir=str(tmp_path / "lines"))
    rejects = ingest.click_line_rejects(spark, str(tmp_path / "lines"))
    distinct = spark.read.parquet(os.path.join(odd, "click_lines.parquet")).select("seq").distinct().count()
    assert accepted.count() + rejects.count() == distinct
    assert accepted.join(rejects, "seq").count() == 0
    assert rejects.where(F.col("line").isNull()).count() == 0
