"""Streaming loads: each landed file once, restarts without loss, stream equals batch.

Post and report lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import or_

from pyspark.sql import functions as F

from epipulse.operators import cases as case_ops
from epipulse.operators import runs as run_ops
from epipulse.operators.digest import post_digest
from epipulse.operators.countries import resolve_column
from epipulse.sources.posts import parse_post_lines, tagged_posts
from epipulse.sources.reports import LAYOUTS, conform_rows
from epipulse.streaming import posts as post_streams
from epipulse.streaming import reports as report_streams
from epipulse.streaming import runs as run_streams
from epipulse.streaming.common import LINE_SCHEMA, held_in_levels, read_merged

LINE = "{t};'{text}';{c};5;{i};[{tags}]"


def _post_file(day: str, name: str, landed: dt.datetime, posts):
    path = f"{day.replace('-', '/')}/{name}.txt"
    return [(path, i, LINE.format(t=1, text=text, c=c, i=pid, tags=tags), landed)
            for i, (text, c, pid, tags) in enumerate(posts)]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _posts_waves():
    on_time = dt.datetime(2020, 6, 2, 3, 0)
    late = dt.datetime(2020, 6, 9, 12, 0)
    wave1 = _post_file("2020-06-01", "a", on_time, [
        ("Stay home", "US", 1, "'Home', 'Safe'"), ("stay  safe", "US", 2, "None"), ("hi", "", 3, ""),
    ]) + _post_file("2020-06-02", "a", on_time, [("x y", "FR", 4, "'a'")])
    wave2 = _post_file("2020-06-01", "late", late, [("home again", "US", 5, "'home'"),
                                                   ("home again", "US", 5, "'home'")])
    return wave1, wave2


def test_post_ingest_once_and_restart(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, k) for k in ("landing", "out", "ckpt"))
    wave1, wave2 = _posts_waves()
    _land(spark, wave1, landing)
    first = post_streams.ingest_new_posts(spark, landing, out, ckpt)
    assert first.posts.count() == len(wave1)
    again = post_streams.ingest_new_posts(spark, landing, out, ckpt)
    assert again.posts.count() == len(wave1)
    _land(spark, wave2, landing)
    final = post_streams.ingest_new_posts(spark, landing, out, ckpt)
    batch = parse_post_lines(spark.createDataFrame(wave1 + wave2, LINE_SCHEMA))
    got = sorted(tuple(r) for r in final.posts.collect())
    want = sorted(tuple(r) for r in batch.collect())
    assert got == want
    assert [r["date"] for r in final.late_dates.collect()] == [dt.date(2020, 6, 1)]


def test_post_counts_and_digest_refresh_equal_batch(spark, scratch):
    f = {k: os.path.join(scratch, k) for k in ("landing", "counts", "ck1", "log", "digest", "rebuilt", "ck2")}
    wave1, wave2 = _posts_waves()
    for wave in (wave1, wave2):
        _land(spark, wave, f["landing"])
        counts = post_streams.post_counts_stream(spark, f["landing"], f["counts"], f["ck1"])
        refresh = post_streams.refresh_digests(spark, f["landing"], f["log"], f["digest"], f["rebuilt"], f["ck2"])
    batch = post_digest(tagged_posts(parse_post_lines(spark.createDataFrame(wave1 + wave2, LINE_SCHEMA))))
    want_counts = sorted((r["date"], r["country"], r["post_count"]) for r in batch.collect())
    assert sorted((r["date"], r["country"], r["post_count"]) for r in counts.collect()) == want_counts
    assert sorted(tuple(r) for r in refresh.digest.collect()) == sorted(tuple(r) for r in batch.collect())
    assert [r["date"] for r in refresh.rebuilt_dates.collect()] == [dt.date(2020, 6, 1)]
    us = [r for r in refresh.digest.collect() if r["country"] == "US"][0]
    assert us["post_count"] == 3 and us["top_hashtags"][0] == "home"


def _report_rows(path, header, data, landed):
    return [(path, 0, header, landed)] + [(path, i + 1, line, landed) for i, line in enumerate(data)]


def test_report_ingest_dedups_across_files_of_a_date(spark, scratch):
    codes = spark.createDataFrame([("US", "USA", "United States", None)],
                                  "code string, alpha3 string, name string, official_name string")
    aliases = spark.createDataFrame([("Others", "XZ")], "name string, code string")
    l0 = ",".join(LAYOUTS[0])
    t1, t2 = dt.datetime(2020, 2, 2), dt.datetime(2020, 2, 9)
    wave1 = (_report_rows("feeds/a/02-01-2020.csv", l0, ["S,US,t,5,0,1", "S,US,t,5,0,1"], t1)
             + _report_rows("feeds/a/02-02-2020.csv", "bad,header", ["S,US,t,9,0,1"], t1))
    wave2 = _report_rows("feeds/b/02-01-2020.csv", l0, ["S,US,t,5,0,1", "T,United States,t,7,1,1"], t2)
    landing, out, ckpt = (os.path.join(scratch, k) for k in ("landing", "out", "ckpt"))
    for wave in (wave1, wave2):
        _land(spark, wave, landing)
        result = report_streams.ingest_new_reports(spark, landing, codes, aliases, out, ckpt)
    result = report_streams.ingest_new_reports(spark, landing, codes, aliases, out, ckpt)
    all_lines = spark.createDataFrame(wave1 + wave2, LINE_SCHEMA)
    batch = case_ops.type_detail(resolve_column(conform_rows(all_lines), codes, aliases))
    assert sorted(tuple(r) for r in result.detail.collect()) == sorted(tuple(r) for r in batch.collect())
    assert result.detail.count() == 2
    totals = {r["country"]: r["confirmed"] for r in result.totals.collect()}
    assert totals == {"US": 12}
    assert [r["path"] for r in result.rejected.collect()] == ["feeds/a/02-02-2020.csv"]


def test_run_state_stream_and_messages_equal_batch(spark, scratch):
    run_updates = spark.createDataFrame(
        [(i, "2020-06-02", 1 + i % 2, s, float(i)) for i, s in enumerate(
            ["SUBMITTED", "SUBMITTED", "RUNNING", "RUNNING", "SUBMITTED", "FAILED", "COMPLETED", "SUBMITTED"])],
        "seq long, date string, etl int, status string, submit_time double",
    ).select(*[F.col(f.name).cast(f.dataType) if f.name in ("seq", "date", "etl", "status", "submit_time")
               else F.lit(None).cast(f.dataType).alias(f.name) for f in run_streams.UPDATE_SCHEMA.fields])
    landing, out, ckpt = (os.path.join(scratch, k) for k in ("landing", "out", "ckpt"))
    for lo, hi in ((0, 3), (4, 7)):
        run_updates.filter(F.col("seq").between(lo, hi)).write.mode("append").parquet(landing)
        state = run_streams.run_state_stream(spark, landing, out, ckpt)
    want = sorted(tuple(r) for r in run_ops.run_state(run_updates).collect())
    assert sorted(tuple(r) for r in state.collect()) == want


def _forget_last_commit(checkpoint: str) -> None:
    """Simulate a crash after the sink wrote its last batch but before the commit was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_change_nothing(spark, scratch):
    wave1, wave2 = _posts_waves()
    f = {k: os.path.join(scratch, k) for k in ("landing", "posts", "ck1", "counts", "ck2", "state", "ck3",
                                                "ulanding")}
    for wave in (wave1, wave2):
        _land(spark, wave, f["landing"])
        post_streams.ingest_new_posts(spark, f["landing"], f["posts"], f["ck1"])
        post_streams.post_counts_stream(spark, f["landing"], f["counts"], f["ck2"])
    for ck in (f["ck1"], f["ck2"]):
        _forget_last_commit(ck)
    posts_after = post_streams.ingest_new_posts(spark, f["landing"], f["posts"], f["ck1"]).posts
    counts_after = post_streams.post_counts_stream(spark, f["landing"], f["counts"], f["ck2"])
    batch = parse_post_lines(spark.createDataFrame(wave1 + wave2, LINE_SCHEMA))
    assert sorted(tuple(r) for r in posts_after.collect()) == sorted(tuple(r) for r in batch.collect())
    want = sorted((r["date"], r["country"], r["post_count"]) for r in post_digest(tagged_posts(batch)).collect())
    assert sorted((r["date"], r["country"], r["post_count"]) for r in counts_after.collect()) == want

    updates = spark.createDataFrame(
        [(i, "2020-06-02", 1, s, float(i)) for i, s in enumerate(["SUBMITTED", "RUNNING", "SUBMITTED", "COMPLETED"])],
        "seq long, date string, etl int, status string, submit_time double",
    ).select(*[F.col(x.name).cast(x.dataType) if x.name in ("seq", "date", "etl", "status", "submit_time")
               else F.lit(None).cast(x.dataType).alias(x.name) for x in run_streams.UPDATE_SCHEMA.fields])
    for lo, hi in ((0, 1), (2, 3)):
        updates.filter(F.col("seq").between(lo, hi)).write.mode("append").parquet(f["ulanding"])
        run_streams.run_state_stream(spark, f["ulanding"], f["state"], f["ck3"])
    _forget_last_commit(f["ck3"])
    state = run_streams.run_state_stream(spark, f["ulanding"], f["state"], f["ck3"])
    assert sorted(tuple(r) for r in state.collect()) == sorted(tuple(r) for r in run_ops.run_state(updates).collect())


def test_run_state_reads_few_files_after_many_batches(spark, scratch):
    statuses = ["SUBMITTED", "RUNNING", "COMPLETED", "SUBMITTED", "FAILED"]
    updates = spark.createDataFrame(
        [(i, f"2020-06-0{1 + i % 2}", 1 + i % 3, statuses[i % 5], float(i)) for i in range(11)],
        "seq long, date string, etl int, status string, submit_time double",
    ).select(*[F.col(x.name).cast(x.dataType) if x.name in ("seq", "date", "etl", "status", "submit_time")
               else F.lit(None).cast(x.dataType).alias(x.name) for x in run_streams.UPDATE_SCHEMA.fields])
    landing, out, ckpt = (os.path.join(scratch, k) for k in ("landing", "out", "ckpt"))
    # The later updates land first, so that batches bring older updates, too.
    rows = updates.collect()
    for part in (rows[6:], rows[:6]):
        for row in part:
            spark.createDataFrame([row], run_streams.UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_streams.run_state_stream(spark, landing, out, ckpt, max_files=1)
        _forget_last_commit(ckpt)
    state = run_streams.run_state_stream(spark, landing, out, ckpt, max_files=1)
    assert sorted(tuple(r) for r in state.collect()) == sorted(tuple(r) for r in run_ops.run_state(updates).collect())
    levels = (11).bit_length()
    assert len(read_merged(spark, os.path.join(out, "run_states"), run_streams.STATE_SCHEMA).inputFiles()) <= levels
    assert len(read_merged(spark, os.path.join(out, "run_updates"), run_streams.LOG_SCHEMA).inputFiles()) <= 2 * levels


def test_levels_hold_every_batch_once(spark):
    """Follows the rule of merging for 50 batches; each level keeps its old rows, as partitions do that get no new ones."""
    levels, stored = {}, []
    for batch in range(50):
        level = (batch + 1 & -(batch + 1)).bit_length() - 1
        levels.setdefault(level, set()).update(range(batch + 1 - 2 ** level, batch + 1))
        stored += [(batch + 1, n, b) for n, held in levels.items() for b in held]
    rows = spark.createDataFrame(stored, "batches int, level int, batch_id long").cache()
    tests = [(F.col("batches") == n) & held_in_levels(n) for n in (1, 2, 3, 7, 8, 31, 32, 49, 50)]
    kept = rows.where(reduce(or_, tests)).collect()
    for n in (1, 2, 3, 7, 8, 31, 32, 49, 50):
        assert sorted(r["batch_id"] for r in kept if r["batches"] == n) == list(range(n))
