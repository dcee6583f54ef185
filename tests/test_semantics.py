"""Edge cases of the operators on small hand-built rows.

All rows here are made up for the tests: invented places, counts, posts and
ledger entries.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from epipulse.functions.numbers import count_int, float_value, safe_percent
from epipulse.operators import cases as case_ops
from epipulse.operators import digest as dg
from epipulse.operators import runs as run_ops
from epipulse.operators.countries import name_resolution, resolve_column
from epipulse.operators.signals import rank_within, week_bounds
from epipulse.sources.posts import parse_post_lines, tagged_posts
from epipulse.sources.reports import LAYOUTS, conform_rows, report_files

D = dt.date
T0 = dt.datetime(2020, 6, 2, 1, 0, 0)


def test_count_cast_is_lenient_and_never_raises(spark):
    texts = ["12", "12.0", "12.9", "-12.9", "12.", ".5", "+7", "null", "", "1e3", "2147483648", " 12",
             "-0.5", None, "abc", "1.5f"]
    want = [12, 12, 12, -12, 12, 0, 7, None, None, None, None, 12, 0, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(count_int(F.col("t"))).collect()]
    assert got == want


def test_float_cast_accepts_decimal_and_exponent_only(spark):
    texts = ["1.5", " -2.25 ", "1e3", ".5", "inf", "NaN", "1.5f", "", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(float_value(F.col("t"))).collect()]
    assert got == [1.5, -2.25, 1000.0, 0.5, None, None, None, None, None]


def test_fatality_ratio_rounds_half_up_from_the_double(spark):
    pairs = [(1, 3), (1, 800), (23, 160), (9799, 361801), (0, 0), (1, 0), (10, 1), (None, 4), (1, None),
             (201, 20000), (1, 8), (9999, 1000)]
    want = ["33.33", "0.13", "14.37", "2.71", "0.00", "0.00", "0.00", "0.00", "0.00", "1.00", "12.50",
            "999.90"]
    df = spark.createDataFrame(pairs, "d bigint, c bigint")
    got = [str(r[0]) for r in df.select(safe_percent(F.col("d"), F.col("c"))).collect()]
    assert got == want
    assert df.select(safe_percent(F.col("d"), F.col("c"))).schema[0].dataType.simpleString() == "decimal(5,2)"


def test_deltas_use_previous_row_and_clamp(spark):
    rows = [("X", D(2020, 1, d), v) for d, v in [(1, 10), (2, 15), (3, None), (4, 20), (6, 18), (7, 25)]]
    daily = spark.createDataFrame(rows, "country string, date date, confirmed bigint").withColumn(
        "deaths", F.lit(0).cast("bigint")).withColumn("recovered", F.lit(0).cast("bigint"))
    raw = case_ops.deltas(daily, ["country"], ["confirmed"]).orderBy("date").collect()
    assert [r["confirmed_change"] for r in raw] == [0, 5, None, None, -2, 7]
    trend = case_ops.case_trend(daily).orderBy("date").collect()
    assert [r["new_cases"] for r in trend] == [0, 5, 0, 0, 0, 7]


def test_post_lines_parse_like_the_pattern(spark):
    # Invented post lines covering the odd shapes the collector writes.
    lines = [
        "1590710400;'Stay home; stay safe';US;10;1;['COVID19', 'StayHome']",
        "1590710401;'x';GB;5;2;[None]",
        "1590710402;'x  y';;5;3;[]",
        "1590710403;'a';b';US;7;4;['x']",
        "abc;'x';FR;n/a;5;['NoneShallPass']",
        "1590710404;\"it's\";US;1;6;['x']",
        "garbage",
        "1;'sep\u0000inside';US;1;7;['y']",
    ]
    df = spark.createDataFrame(
        [("2020/05/29/f.txt", i, line) for i, line in enumerate(lines)], "path string, line_no int, line string"
    )
    got = {r["line_no"]: r for r in parse_post_lines(df).collect()}
    assert got[0]["tweet"] == "Stay home; stay safe" and got[0]["hashtags"] == "'COVID19', 'StayHome'"
    assert got[0]["date"] == D(2020, 5, 29) and got[0]["time"] == 1590710400 and got[0]["id"] == 1
    assert got[2]["country"] == "" and got[2]["hashtags"] == ""
    assert (got[3]["tweet"], got[3]["country"], got[3]["followers"], got[3]["id"]) == ("a", "b'", None, None)
    assert got[4]["time"] is None and got[4]["followers"] is None and got[4]["id"] == 5
    for i in (5, 6):
        assert all(got[i][c] is None for c in ("time", "tweet", "country", "followers", "id", "hashtags"))
    assert got[7]["tweet"] == "sep\u0000inside" and got[7]["id"] == 7
    tagged = {r["line_no"] for r in tagged_posts(parse_post_lines(df)).collect()}
    assert tagged == {0, 2, 3, 7}


def test_top_tokens_tie_break_and_empty_tokens(spark):
    # Counts z=3, b=1, a=1 and nine empty tokens.
    rows = [("US", D(2020, 1, 1), "z  z z b a" + " " * 6, "['x']")]
    posts = spark.createDataFrame(rows, "country string, date date, tweet string, hashtags string")
    d = dg.post_digest(posts).collect()[0]
    assert d["top_words"] == ["z", "a", "b"] and d["top_hashtags"] == ["x"] and d["post_count"] == 1


def test_digest_lists_are_never_null(spark):
    rows = [("US", D(2020, 1, 1), "", ""), ("", D(2020, 1, 1), "Hi", "'a', 'b''")]
    posts = spark.createDataFrame(rows, "country string, date date, tweet string, hashtags string")
    got = {r["country"]: r for r in dg.post_digest(posts).collect()}
    assert got["US"]["top_words"] == [] and got["US"]["top_hashtags"] == []
    assert got[""]["top_words"] == ["hi"] and got[""]["top_hashtags"] == ["a", "b"]


def _report(spark, files):
    rows = []
    for path, header, data in files:
        rows.append((path, 0, header, T0))
        rows += [(path, i + 1, line, T0) for i, line in enumerate(data)]
    return spark.createDataFrame(rows, "path string, line_no int, line string, landed_at timestamp")


def test_layouts_reject_unknown_headers_and_strip_bom_and_cr(spark):
    l0 = ",".join(LAYOUTS[0])
    swapped = "Province/State,Country/Region,Confirmed,Last Update,Deaths,Recovered"
    lines = _report(spark, [
        ("feeds/a/06-01-2020.csv", "﻿" + l0 + "\r", [',"Korea, South",x,1,0,0\r']),
        ("feeds/a/06-02-2020.csv", swapped, [",X,x,1,0,0"]),
        ("feeds/a/06-03-2020.csv", l0 + ",Extra", [",X,x,1,0,0"]),
    ])
    files = {r["path"]: r for r in report_files(lines).collect()}
    assert files["feeds/a/06-01-2020.csv"]["layout"] == 0
    assert files["feeds/a/06-01-2020.csv"]["date"] == D(2020, 6, 1)
    assert not files["feeds/a/06-02-2020.csv"]["accepted"]
    assert files["feeds/a/06-03-2020.csv"]["layout"] is None
    rows = conform_rows(lines).collect()
    assert len(rows) == 1 and rows[0]["country"] == "Korea, South" and rows[0]["recovered"] == "0"


@pytest.fixture()
def country_dims(spark):
    codes = spark.createDataFrame([
        ("NE", "NER", "Niger", "Republic of the Niger"),
        ("NG", "NGA", "Nigeria", "Federal Republic of Nigeria"),
        ("GN", "GIN", "Guinea", "Republic of Guinea"),
        ("GQ", "GNQ", "Equatorial Guinea", "Republic of Equatorial Guinea"),
        ("SD", "SDN", "Sudan", "Republic of the Sudan"),
        ("SS", "SSD", "South Sudan", "Republic of South Sudan"),
        ("DM", "DMA", "Dominica", "Commonwealth of Dominica"),
        ("DO", "DOM", "Dominican Republic", None),
        ("CI", "CIV", "Côte d’Ivoire", "Republic of Côte d’Ivoire"),
        ("NA", "NAM", "Namibia", None),
        ("KR", "KOR", "Korea, Republic of", None),
    ], "code string, alpha3 string, name string, official_name string")
    aliases = spark.createDataFrame(
        [("Korea, South", "KR"), ("South Korea", "KR"), ("Channel Islands", "GBR")], "name string, code string"
    )
    return codes, aliases


def test_country_resolution_tiers(spark, country_dims):
    codes, aliases = country_dims
    names = ["Niger", "Nigeria", "Guinea", "Equatorial Guinea", "Sudan", "South Sudan", "Dominica",
             "Dominican", "Cote d'Ivoire", " COTE D’IVOIRE ", "Namibia", "nam", "Korea, South", "korea, south",
             "Channel Islands", "Atlantis", "", "   ", "ssd", "publi"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "country string")
    got = {r["raw_name"]: (r["code"], r["match"]) for r in name_resolution(df, codes, aliases).collect()}
    assert got["Niger"] == ("NE", "exact") and got["Nigeria"] == ("NG", "exact")
    assert got["Guinea"] == ("GN", "exact") and got["Equatorial Guinea"] == ("GQ", "exact")
    assert got["Sudan"] == ("SD", "exact") and got["South Sudan"] == ("SS", "exact")
    assert got["Dominica"] == ("DM", "exact") and got["Dominican"] == ("DO", "substring")
    assert got["Cote d'Ivoire"] == ("CI", "exact") and got[" COTE D’IVOIRE "] == ("CI", "exact")
    assert got["Namibia"] == ("NA", "exact") and got["nam"] == ("NA", "exact")
    assert got["Korea, South"] == ("KR", "alias") and got["korea, south"] == ("korea, south", "none")
    assert got["Channel Islands"] == ("GBR", "alias")
    assert got["Atlantis"] == ("Atlantis", "none")
    assert got[""] == ("", "none") and got["   "] == ("   ", "none")
    assert got["ssd"] == ("SS", "exact")
    # "publi" starts at position 4 in "Republic of ...": the shorter name wins, then the lower code.
    assert got["publi"][1] == "substring"
    assert None not in got


def test_detail_dedups_after_resolution_and_before_casts(spark, country_dims):
    codes, aliases = country_dims
    l2 = ",".join(LAYOUTS[2])
    lines = _report(spark, [("feeds/a/06-01-2020.csv", l2, [
        "1,CountyA,S,Korea, South,t,1.0,2.0,5,0,1,4,k",
        "1,CountyB,S,Korea, South,t,1.0,2.0,5,0,1,4,k",
        "1,CountyA,S,South Korea,t,1.0,2.0,5,0,1,4,k",
        "1,CountyA,S,South Korea,t,1.0,2.0,5.0,0,1,4,k",
        ",,,Atlantis,,,,,,,,",
    ])])
    lines = lines.withColumn("line", F.regexp_replace("line", "Korea, South", '"Korea, South"'))
    resolved = resolve_column(conform_rows(lines), codes, aliases)
    detail = case_ops.type_detail(resolved).collect()
    kr = [r for r in detail if r["country"] == "KR"]
    assert len(kr) == 3
    assert sorted(r["confirmed"] for r in kr) == [5, 5, 5]
    other = [r for r in detail if r["country"] == "Atlantis"][0]
    assert (other["state"], other["last_update"], other["confirmed"]) == ("null", "null", None)


def test_week_bounds_cross_month_and_year_ends():
    assert week_bounds("2020-06-03") == ("2020-05-27", "2020-06-02")
    assert week_bounds("2021-01-06") == ("2020-12-30", "2021-01-05")


def test_leaderboard_order(spark):
    # Invented totals, falling by country; deaths and posts follow no order.
    saved = [(c, 9000 - 700 * i, 37 * i % 11, 53 * i % 17) for i, c in enumerate(
        ["NO", "SE", "DK", "FI", "IS", "EE", "LV", "LT", "PL", "CZ"])]
    extra = [("PE", 2000, 3, 12), ("ZA", 1, None, 5), ("ZZ", None, 1, 1000), ("AA", 1, None, 5)]
    rows = [(c, D(2020, 10, 29), conf, d, p) for c, conf, d, p in list(reversed(saved)) + extra]
    df = spark.createDataFrame(rows, "country string, date date, confirmed bigint, deaths bigint, post_count int")
    ranked = rank_within(df, n=None).orderBy("rank").collect()
    assert [r["country"] for r in ranked[:10]] == [c for c, *_ in saved]
    assert [r["country"] for r in ranked[10:]] == ["PE", "AA", "ZA", "ZZ"]
    assert rank_within(df).count() == 10


def _updates(spark, rows):
    cols = ["seq", "date", "etl", "status", "cluster_id", "step_id", "submit_time", "app_id",
            "app_starttime", "user", "ui_web_url", "queue", "app_endtime", "app_runtime"]
    full = [dict(zip(cols, [None] * len(cols))) | r for r in rows]
    schema = ("seq bigint, date string, etl int, status string, cluster_id string, step_id string, "
              "submit_time double, app_id string, app_starttime double, user string, ui_web_url string, "
              "queue string, app_endtime double, app_runtime bigint")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def test_run_state_keeps_old_values_and_records_resubmits(spark):
    # An invented ledger: submitted, running, then submitted again without a finish.
    u = _updates(spark, [
        {"seq": 3, "date": "2020-06-02", "etl": 1, "status": "SUBMITTED", "step_id": "s2", "submit_time": 30.0},
        {"seq": 1, "date": "2020-06-02", "etl": 1, "status": "SUBMITTED", "step_id": "s1", "submit_time": 10.0},
        {"seq": 2, "date": "2020-06-02", "etl": 1, "status": "RUNNING", "app_id": "app1"},
        {"seq": 4, "date": "2020-06-03", "etl": 1, "status": "SUBMITTED", "submit_time": 1.0},
        {"seq": 5, "date": "2020-06-03", "etl": 1, "status": "FAILED", "app_runtime": 3},
        {"seq": 6, "date": "2020-06-03", "etl": 1, "status": "SUBMITTED", "submit_time": 2.0},
    ])
    cur = {r["date"]: r for r in run_ops.run_state(u).collect()}
    a = cur["2020-06-02"]
    assert (a["status"], a["app_id"], a["step_id"], a["previous_submits_on"], a["updates"]) == (
        "SUBMITTED", "app1", "s2", [10.0], 3)
    b = cur["2020-06-03"]
    assert (b["status"], b["previous_submits_on"], b["app_runtime"]) == ("SUBMITTED", [], 3)
    hist = {r["seq"]: r for r in run_ops.run_state_history(u).collect()}
    assert hist[2]["previous_submits_on"] == [] and hist[3]["previous_submits_on"] == [10.0]
    assert hist[2]["status"] == "RUNNING" and hist[2]["step_id"] == "s1"


def test_missing_runs_on_empty_ledger(spark):
    empty = run_ops.run_state(_updates(spark, [])).limit(0)
    got = sorted((r["date"], r["etl"], r["reason"]) for r in run_ops.missing_runs(
        spark, empty, "2020-06-02", "2020-06-03").collect())
    assert got == [(D(2020, 6, 2), 1, "absent"), (D(2020, 6, 2), 2, "absent"), (D(2020, 6, 3), 1, "absent"),
                   (D(2020, 6, 3), 2, "absent"), (D(2020, 6, 3), 3, "absent")]


def test_status_message_text(spark):
    # An invented change record of the run ledger.
    img = ('{"date":{"S":"2020-06-02"},"etl":{"N":"1"},"status":{"S":"COMPLETED"},"step_id":{"S":"s-1"},'
           '"app_id":{"S":"app-1"},"app_endtime":{"N":"1591084800.9"},"app_runtime":{"N":"42"}}')
    changes = spark.createDataFrame(
        [("e1", "MODIFY", 7, img), ("e2", "REMOVE", 8, None), ("e3", "MODIFY", 9, img.replace("COMPLETED", "PENDING"))],
        "event_id string, event_name string, seq bigint, new_image string",
    )
    got = run_ops.status_messages(changes).collect()
    assert len(got) == 1
    assert got[0]["message"] == (
        "/md ETL | Data Date | Step ID | App ID | Status | End Time | Time Taken\n"
        "------------- | -------------\n"
        "1 | 2020-06-02 | s-1 | app-1 | :white_check_mark: COMPLETED | 2020-06-02 08:00:00 | 42s"
    )


def test_daily_totals_from_stored_parts_and_union_batches(spark):
    a = spark.createDataFrame([("US", "S1", "2020-06", "05", 1, 0, None)],
                              "country string, state string, month string, day string, confirmed int, deaths int, "
                              "recovered int")
    b = spark.createDataFrame([("US", "2020-06", "05", 2, 1)],
                              "country string, month string, day string, confirmed int, deaths int")
    both = case_ops.union_batches([a, b])
    assert both.count() == 2 and both.filter(F.col("state").isNull()).count() == 1
    got = case_ops.daily_totals(both).collect()[0]
    assert (got["date"], got["confirmed"], got["deaths"], got["recovered"]) == (D(2020, 6, 5), 3, 1, None)
    assert [r[0] for r in case_ops.distinct_keys(both).collect()] == ["US"]


def test_parse_lines_types_groups_by_schema(spark):
    from epipulse.sources.lines import parse_lines

    # Invented key=value lines, one of them malformed and one holding a separator character.
    df = spark.createDataFrame(
        [(1, "id=7;score=2.5;day=2020-06-01;tag=a"), (2, "id=x;score=y;day=z;tag="), (3, "nope"),
         (4, "id=9;score=1e2;day=2020-13-01;tag=\u0000b")],
        "n int, line string",
    )
    got = {r["n"]: r for r in parse_lines(df, r"^id=(.*?);score=(.*?);day=(.*?);tag=(.*)$",
                                         "id int, score double, day date, tag string").collect()}
    assert (got[1]["id"], got[1]["score"], got[1]["day"], got[1]["tag"]) == (7, 2.5, D(2020, 6, 1), "a")
    assert (got[2]["id"], got[2]["score"], got[2]["day"], got[2]["tag"]) == (None, None, None, "")
    assert all(got[3][c] is None for c in ("id", "score", "day", "tag"))
    assert (got[4]["id"], got[4]["score"], got[4]["day"], got[4]["tag"]) == (9, 100.0, None, "\u0000b")
    assert "line" not in parse_lines(df, r"^(.*)$", "all string").columns


def test_malformed_ledger_values_do_not_raise(spark):
    from epipulse.functions.dates import epoch_text

    df = spark.createDataFrame([(1e300,), (float("nan"),), (-1.5,), (0.0,), (None,)], "s double")
    got = [r[0] for r in df.select(epoch_text(F.col("s"))).collect()]
    assert got == [None, None, "1969-12-31 23:59:58", "1970-01-01 00:00:00", None]
    # Invented ledger rows with a malformed date text.
    u = _updates(spark, [{"seq": 1, "date": "2020-13-45", "etl": 1, "status": "COMPLETED", "app_runtime": 4},
                         {"seq": 2, "date": "2020-06-02", "etl": 1, "status": "COMPLETED", "app_runtime": 6}])
    stats = {r["month"]: r["runs"] for r in run_ops.runtime_stats(run_ops.run_state(u)).collect()}
    assert stats == {None: 1, D(2020, 6, 1): 1}
    board = run_ops.run_board(spark, run_ops.run_state(u), "2020-06-02", "2020-06-02").collect()
    assert [(r["job1"], r["job2"], r["job3"]) for r in board] == [("COMPLETED", "absent", None)]


def _count_rule(text):
    """The count rule stated in plain Python: sign, digits, optional dot and digits; truncate."""
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([+-]?)([0-9]*)(?:\.([0-9]*))?", t)
    if not m or not (m.group(2) or m.group(3)):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -2**31 <= value < 2**31 else None


def test_count_cast_matches_plain_rule_on_random_text(spark):
    import random

    rng = random.Random(7)
    pieces = ["", "+", "-", "0", "7", "12", "2147483647", "2147483648", "99999999999", ".", ".5", "e3", " ", "x"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(count_int(F.col("t"))).collect()]
    assert got == [_count_rule(t) for t in texts]


def _percent_rule(d, c):
    """deaths / confirmed * 100 in double, rounded half up from the exact double; 0 when undefined or >= 1000."""
    from decimal import ROUND_HALF_UP, Decimal

    if d is None or c is None or c == 0:
        return Decimal("0.00")
    v = Decimal(d / c * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < 1000 else Decimal("0.00")


def test_percent_matches_exact_rounding_on_random_pairs(spark):
    import random

    rng = random.Random(11)
    pairs = []
    for _ in range(3000):
        c = rng.choice([rng.randint(1, 10**6), 2 ** rng.randint(0, 12) * 5 ** rng.randint(0, 6), 0, None])
        d = None if rng.random() < 0.02 else rng.randint(0, (c or 10) * 2 if rng.random() < 0.1 else (c or 10) // 5 + 1)
        pairs.append((d, c))
    df = spark.createDataFrame(pairs, "d bigint, c bigint")
    got = [r[0] for r in df.select(safe_percent(F.col("d"), F.col("c"))).collect()]
    assert got == [_percent_rule(d, c) for d, c in pairs]
