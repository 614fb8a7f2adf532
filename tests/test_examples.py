"""Small worked examples with known results, one per job family."""

from __future__ import annotations

from tables import clicks, lines, logins, marks, sensors

from tidemark.jobs import (click_windows, ingest, lateness, marks_logins, sensors as sensor_jobs,
                           window_process, words)


def _order(r):
    return [(v is not None, v) for v in r]


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_order)


def test_word_counts(spark, tmp_path):
    d = lines(spark, tmp_path, ["hello world hello", "hello stream", "hello java"])
    assert dict(rows(words.word_count(spark, d))) == {"hello": 4, "world": 1, "stream": 1, "java": 1}
    running_counts = [r.running_count for r in words.word_count_running(spark, d).orderBy("line_id", "pos").collect()]
    assert running_counts == [1, 1, 2, 3, 1, 4, 1]


def test_tokens_keep_inner_empty_pieces(spark, tmp_path):
    d = lines(spark, tmp_path, ["a  b  ", "   ", ""])
    got = [(r.line_id, r.word) for r in words.word_count_running(spark, d).orderBy("line_id", "pos").collect()]
    assert got == [(0, "a"), (0, ""), (0, "b"), (2, "")]


ROLLING = [("Mary", "./home", 1000), ("Bob", "./cart", 2000), ("Bob", "./cart", 3000),
           ("Bob", "./cart", 2000), ("Bob", "./cart", 2000), ("Bob", "./cart", 2000)]


def test_rolling_sum_keeps_first_ts(spark, tmp_path):
    d = sensors(spark, tmp_path, ["a,10,3", "a,20,1", "b,30,3", "b,40,4"])
    assert rows(sensor_jobs.rolling_sum(spark, d), "kafka_offset", "id", "ts", "vc_sum") == [
        (0, "a", 10, 3), (1, "a", 10, 4), (2, "b", 30, 3), (3, "b", 30, 7)]


CLOSING = [("Alice", "./home", 1000), ("Alice", "./cart", 2000), ("Alice", "./prod?id=100", 10000),
           ("Alice", "./prod?id=200", 8000), ("Alice", "./prod?id=300", 15000),
           ("Alice", "./prod?id=200", 9000)]


def test_window_closes_with_three_and_drops_the_late_row(spark, tmp_path):
    d = clicks(spark, tmp_path, CLOSING)
    assert rows(lateness.late_drop(spark, d)) == [("Alice", 0, 10000, 3), ("Alice", 10000, 20000, 2)]
    assert rows(lateness.window_close_report(spark, d)) == [
        ("Alice", 0, 10000, 3, 9999), ("Alice", 10000, 20000, 2, None)]


LATENESS = [("Alice", u, t) for u, t in [
    ("./home", 1000), ("./home", 2000), ("./home", 10000), ("./home", 9000), ("./cart", 12000),
    ("./prod?id=100", 15000), ("./home", 9000), ("./home", 8000), ("./prod?id=200", 70000),
    ("./home", 8000), ("./prod?id=300", 72000), ("./home", 8000)]]


def test_allowed_lateness_statuses_and_emissions(spark, tmp_path):
    d = clicks(spark, tmp_path, LATENESS)
    got = rows(lateness.late_allowed(spark, d), "seq", "wm_before", "status")
    assert got == [(1, None, "on_time"), (2, -1001, "on_time"), (3, -1, "on_time"), (4, 7999, "on_time"),
                   (5, 7999, "on_time"), (6, 9999, "on_time"), (7, 12999, "refire"), (8, 12999, "refire"),
                   (9, 12999, "on_time"), (10, 67999, "refire"), (11, 67999, "on_time"), (12, 69999, "late")]
    home = [r for r in rows(lateness.url_window_lateness(spark, d)) if r[0] == "./home" and r[1] == 0]
    assert sorted(home, key=lambda r: (r[3] is not None, r[3])) == [
        ("./home", 0, 10000, None, 3), ("./home", 0, 10000, 7, 4), ("./home", 0, 10000, 8, 5),
        ("./home", 0, 10000, 10, 6)]
    assert rows(lateness.late_side_output(spark, d), "seq") == [(12,)]


def test_window_join_and_history_join(spark, tmp_path):
    d = marks(spark, tmp_path / "w", [("feed_a", "a", 1000), ("feed_a", "b", 1000), ("feed_a", "a", 2000),
                                      ("feed_a", "b", 2000), ("feed_b", "a", 3000), ("feed_b", "b", 3000),
                                      ("feed_b", "a", 4000), ("feed_b", "b", 4000), ("feed_b", "a", 5000)])
    assert marks_logins.window_join(spark, d).count() == 8
    h = marks(spark, tmp_path / "h", [("feed_a", "a", 1000), ("feed_a", "b", 2000),
                                      ("feed_b", "a", 3000), ("feed_b", "b", 4000)])
    assert rows(marks_logins.history_join(spark, h), "key", "left_ts", "right_ts") == [
        ("a", 1000, 3000), ("b", 2000, 4000)]


def test_three_failures_in_a_row(spark, tmp_path):
    # Made-up login attempts; a logout breaks the second user's run.
    d = logins(spark, tmp_path, [("mill", "10.1.1.7", "success", 50), ("mill", None, "fail", 60), ("quay", "10.9.0.2", "fail", 61),
                                 ("quay", "10.9.0.2", "fail", 64), ("quay", None, "logout", 65), ("mill", "10.1.1.8", "fail", 66),
                                 ("quay", "10.9.0.3", "fail", 70), ("mill", "10.1.1.7", "fail", 900)])
    assert rows(marks_logins.login_fail_triples(spark, d)) == [("mill", 2, 60, 66, 900)]


def test_four_failures_give_two_matches_and_odd_spellings_break_runs(spark, tmp_path):
    d = logins(spark, tmp_path, [("u", None, "fail", t) for t in (1, 2, 3, 4)]
               + [("v", None, e, t) for e, t in (("fail", 1), ("FAIL", 2), ("fail", 3), ("fail ", 4))])
    assert rows(marks_logins.login_fail_triples(spark, d), "user_id", "first_ts") == [("u", 1), ("u", 2)]


def test_early_firing_ticks(spark, tmp_path):
    d = clicks(spark, tmp_path, [("u", "/a", 1500), ("u", "/a", 3000)])
    got = rows(window_process.window_early_fire(spark, d), "tick", "views")
    assert got == [(2000, 1)] + [(t, 2) for t in range(3000, 10000, 1000)] + [(9999, 2)]


def test_top_n_window_with_one_url_gives_one_row(spark, tmp_path):
    d = clicks(spark, tmp_path, [("u", "/a", 12000)])
    assert rows(click_windows.window_top_urls(spark, d), "window_start", "url", "rnk") == [
        (5000, "/a", 1), (10000, "/a", 1)]


def test_periodic_reports(spark, tmp_path):
    d = clicks(spark, tmp_path, [("u", "/", t) for t in (1000, 11000, 12000, 30000)])
    assert rows(window_process.periodic_pv(spark, d)) == [("u", 11000, 2), ("u", 22000, 3), ("u", 40000, 4)]


def test_sensor_parse_rejects(spark, tmp_path):
    d = sensors(spark, tmp_path, ["s1,1000,7", "s1,x,7", None, "", "s1, 1000,7", '"s2",5,-3,extra'])
    assert rows(ingest.parse_sensor_messages(spark, d), "kafka_offset", "id", "ts", "vc") == [
        (0, "s1", 1000, 7), (5, '"s2"', 5, -3)]


def test_text_file_word_count(spark, tmp_path):
    from tidemark.sources.text import read_lines
    path = tmp_path / "words.txt"
    path.write_text("hello world hello\nhello stream\nhello java\n", encoding="utf-8")
    got = dict(rows(words.count_words(read_lines(spark, str(path)))))
    assert got == {"hello": 4, "world": 1, "stream": 1, "java": 1}
