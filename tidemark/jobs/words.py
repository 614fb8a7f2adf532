"""Word counts over a text file read line by line (``word_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.text import tokens
from tidemark.plans.prefix import count_of, running
from tidemark.session import configure
from tidemark.sources import tables

# Lines per chunk of the running count: a frequent word is spread over chunks.
LINES_PER_CHUNK = 1_000


def count_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Final count of every space-separated token of a table of lines.

    Works on ``word_lines`` or on any text file read with
    :func:`tidemark.sources.text.read_lines`; counts are partial per task
    before the shuffle, so a frequent word costs one row per task.
    """
    return lines.select(F.explode(tokens(value)).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every space-separated token of the text file ``word_lines``."""
    return count_words(tables.read_word_lines(configure(spark), data_dir))


_TOKENS_SQL = """
l AS (SELECT line_id, CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
                            ELSE string_split(rtrim(value, ' '), ' ') END AS a FROM word_lines),
t AS (SELECT line_id, generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS word FROM l)
"""

WORD_COUNT_SQL = "WITH " + _TOKENS_SQL + "SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word"


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: line_id, pos (0-based), word."""
    return lines.select("line_id", F.posexplode(tokens("value")).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each token occurrence, in (line_id, pos) order, the count of that word so far."""
    lines = tables.read_word_lines(configure(spark), data_dir)
    occ = word_occurrences(lines).withColumn(
        "__chunk", F.floor(F.col("line_id") / LINES_PER_CHUNK).cast("bigint"))
    out = running(occ, ["word"], ["line_id", "pos"], "__chunk", [count_of("running_count", F.lit(1))])
    return out.select("line_id", "pos", "word", "running_count")


WORD_COUNT_RUNNING_SQL = "WITH " + _TOKENS_SQL + """
SELECT line_id, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS running_count FROM t
"""
