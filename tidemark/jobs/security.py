"""Alerts about logins, raised by streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.operators.patterns import RUNS, Step, match_steps, runs_in_chunks, step_of
from tidemark.session import configure, job_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming.groups import GROUP, keep_groups, newest_groups, save_groups
from tidemark.streaming.runner import drain

HOUR_MS = 3_600_000

GUESSED_PASSWORD = [Step("failures", "event_type = 'fail'", at_least=3), Step("success", "event_type = 'success'")]

_ALERTS = ("user_id string, success_seq bigint, success_ts bigint, success_ip string, failures bigint, first_fail_ts bigint, "
           "fail_ips bigint")


def _takeovers(runs: DataFrame) -> DataFrame:
    return match_steps(runs, "user_id", "span", GUESSED_PASSWORD).select(
        "user_id", F.col("success.first.seq").alias("success_seq"), F.col("success.first.ts").alias("success_ts"),
        F.col("success.first.value").alias("success_ip"), F.col("failures.n").alias("failures"),
        F.col("failures.first.ts").alias("first_fail_ts"), F.size("failures.seen").cast("bigint").alias("fail_ips"))


def account_takeover_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Logins that succeed directly after three or more failures of the same user.

    Each batch finds the runs of the hours that it touches again and then writes the alerts of
    the users in it, so alerts are there while the stream runs, and late attempts correct them.
    Run it again with the same ``state_dir`` to go on.
    """
    spark = configure(spark)
    folder = state_dir or job_folder(spark, "account_takeover_alerts")
    logins = stream_table(spark, data_dir, "login_events", files_per_trigger).select(
        "seq", "user_id", "ip_address", "timestamp", step_of(GUESSED_PASSWORD).alias("step"))

    def find_runs(rows: DataFrame) -> DataFrame:
        return runs_in_chunks(rows, ["user_id", *GROUP], "timestamp", "seq", "ip_address")

    def raise_alerts(touched: DataFrame, batch_id: int) -> None:
        users = touched.select("group_id").distinct()
        runs = newest_groups(spark, f"{folder}/groups", f"user_id string, {RUNS}").join(users, "group_id", "left_semi")
        alerts = _takeovers(runs).withColumns({"group_id": F.xxhash64("user_id"), "span": F.lit(0).cast("bigint")})
        save_groups(alerts, users.withColumn("span", F.lit(0).cast("bigint")), f"{folder}/alerts", batch_id)

    drain(keep_groups(logins, ["user_id"], window_start("timestamp", HOUR_MS), find_runs, folder, raise_alerts))
    return newest_groups(spark, f"{folder}/alerts", _ALERTS).drop(*GROUP)


ACCOUNT_TAKEOVER_ALERTS_SQL = """
WITH l AS (SELECT DISTINCT ON (seq) * FROM login_events),
o AS (SELECT *, "timestamp" AS ts, coalesce(event_type = 'fail', false) AS f, row_number() OVER w AS n,
             count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER w AS others
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", seq)),
r AS (SELECT user_id, others, count(*)::BIGINT AS failures, min(ts) AS first_fail_ts, max(n) AS last,
             count(DISTINCT ip_address)::BIGINT AS fail_ips FROM o WHERE f GROUP BY ALL)
SELECT o.user_id, o.seq AS success_seq, o.ts AS success_ts, o.ip_address AS success_ip, failures, first_fail_ts, fail_ips
FROM o JOIN r ON r.user_id = o.user_id AND r.last + 1 = o.n WHERE o.event_type = 'success' AND failures >= 3
"""
