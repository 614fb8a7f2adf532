"""The chunked running-aggregate plan equals a plain running aggregate.

Random keyed rows (with a hot key, nulls and several chunk widths) are run
through :func:`tidemark.plans.prefix.running` and compared with a running
aggregate over the whole key computed in Python.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.plans.prefix import count_of, first_of, last_of, max_of, min_of, running, sum_of

ROW = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                st.one_of(st.none(), st.integers(-50, 50)))


def brute(rows, inclusive):
    out = {}
    for i, (k, v) in enumerate(rows):
        prior = [(j, w) for j, (kk, w) in enumerate(rows) if kk == k and (j < i or (inclusive and j == i))]
        vals = [w for _, w in prior if w is not None]
        out[i] = (len(vals), sum(vals) if vals else None, min(vals) if vals else None,
                  max(vals) if vals else None, prior[0][1] if prior else None,
                  prior[-1][1] if prior else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40), chunk=st.sampled_from([1, 3, 7, 100]),
       inclusive=st.booleans(), keyed=st.booleans())
def test_running_equals_brute_force(spark, rows, chunk, inclusive, keyed):
    data = [(k if keyed else "all", v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v int, pos int") \
        .withColumn("chunk", F.floor(F.col("pos") / chunk))
    v = F.col("v")
    out = running(df, ["k"] if keyed else [], ["pos"], "chunk",
                  [count_of("n", v), sum_of("s", v), min_of("lo", v), max_of("hi", v),
                   first_of("first", v), last_of("last", v)], inclusive=inclusive)
    got = {r.pos: (r.n, r.s, r.lo, r.hi, r.first, r.last) for r in out.collect()}
    assert got == brute([(k, v) for k, v, _ in data], inclusive)
