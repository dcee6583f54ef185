"""Reading landed report and post files straight from folders.

The file contents are made up for the tests.
"""

from __future__ import annotations

import os

from epipulse.sources.files import read_daily_reports, read_dated_dirs
from epipulse.sources.reports import LAYOUTS, report_files


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_daily_reports_read_only_requested_dates(spark, scratch):
    root = os.path.join(scratch, "reports")
    header = ",".join(LAYOUTS[0])
    _write(f"{root}/feeds/a/06-01-2020.csv", "﻿" + header + "\r\n,X,t,1,0,0\r\n,Y,t,2,0,0\r\n")
    _write(f"{root}/feeds/b/06-01-2020.csv", header + "\n,Z,t,3,0,0\n")
    _write(f"{root}/feeds/a/06-02-2020.csv", header + "\n,X,t,4,0,0\n")
    lines = read_daily_reports(spark, root, "2020-06-01", "2020-06-01")
    got = sorted((r["path"], r["line_no"], r["line"]) for r in lines.collect())
    # The text reader drops a leading byte-order mark; the layout check accepts both forms.
    assert got == [
        ("feeds/a/06-01-2020.csv", 0, header + "\r"),
        ("feeds/a/06-01-2020.csv", 1, ",X,t,1,0,0\r"),
        ("feeds/a/06-01-2020.csv", 2, ",Y,t,2,0,0\r"),
        ("feeds/b/06-01-2020.csv", 0, header),
        ("feeds/b/06-01-2020.csv", 1, ",Z,t,3,0,0"),
    ]
    files = {r["path"]: r["layout"] for r in report_files(lines).collect()}
    assert files == {"feeds/a/06-01-2020.csv": 0, "feeds/b/06-01-2020.csv": 0}
    assert read_daily_reports(spark, root, "2020-07-01", "2020-07-02").count() == 0


def test_dated_dirs_include_subfolders_and_skip_other_days(spark, scratch):
    root = os.path.join(scratch, "posts")
    _write(f"{root}/2020/06/01/a.txt", "1;'a';US;1;1;['x']\n2;'b';US;1;2;[None]\n")
    _write(f"{root}/2020/06/01/late/b.txt", "3;'c';FR;1;3;[]\n")
    _write(f"{root}/2020/06/02/a.txt", "4;'d';US;1;4;['y']\n")
    lines = read_dated_dirs(spark, root, "2020-06-01", "2020-06-01")
    got = sorted((r["path"], r["line_no"]) for r in lines.collect())
    assert got == [("2020/06/01/a.txt", 0), ("2020/06/01/a.txt", 1), ("2020/06/01/late/b.txt", 0)]


def test_report_files_read_back_like_the_line_table(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from epipulse.plans.cases import report_lines

    table = report_lines(spark, sf001, "2020-10-20", "2020-10-22")
    by_path = {}
    for r in table.collect():
        by_path.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    root = os.path.join(scratch, "landed")
    for path, lines in by_path.items():
        _write(os.path.join(root, path), "\n".join(line for _, line in sorted(lines)) + "\n")
    files = read_daily_reports(spark, root, "2020-10-20", "2020-10-22")
    # The text reader drops a leading byte-order mark, which the layout check ignores anyway.
    want = sorted((p, n, line.lstrip("﻿") if n == 0 else line) for p, ls in by_path.items() for n, line in ls)
    assert sorted((r["path"], r["line_no"], r["line"]) for r in files.collect()) == want
    def layouts(df):
        return sorted((r["path"], r["layout"]) for r in report_files(df).collect())

    assert layouts(files) == layouts(table.withColumn("landed_at", F.current_timestamp()))


def test_post_folders_read_back_like_the_line_table(spark, sf001, scratch):
    from epipulse.plans.posts import post_lines

    table = post_lines(spark, sf001, "2020-10-22", "2020-10-23")
    by_path = {}
    for r in table.collect():
        by_path.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    root = os.path.join(scratch, "posts")
    for path, lines in by_path.items():
        _write(os.path.join(root, path), "\n".join(line for _, line in sorted(lines)) + "\n")
    files = read_dated_dirs(spark, root, "2020-10-22", "2020-10-23")
    want = sorted((p, n, line) for p, ls in by_path.items() for n, line in ls)
    assert want and sorted((r["path"], r["line_no"], r["line"]) for r in files.collect()) == want
