"""Run-ledger operators: folding partial status updates, audits and messages.

The ledger is keyed by (date, etl).  Each update sets only its own fields, so
the current value of a field is the one from the highest-``seq`` update that
set it; a retry never erases what an earlier attempt recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.functions.dates import epoch_text, is_wednesday, month_start

KEY = ["date", "etl"]
FIELDS = [
    "status", "cluster_id", "step_id", "submit_time", "app_id", "app_starttime", "user",
    "ui_web_url", "queue", "app_endtime", "app_runtime",
]
SUBMITTED, RUNNING, COMPLETED, FAILED = "SUBMITTED", "RUNNING", "COMPLETED", "FAILED"
# Statuses that open or close an attempt; a SUBMITTED directly followed by
# another SUBMITTED among these was abandoned and resubmitted.
_ATTEMPT_MARKS = [SUBMITTED, COMPLETED, FAILED]
LIVE = [SUBMITTED, RUNNING]
# Cluster step states under which a submitted step is still alive.
LIVE_STEP_STATES = ["PENDING", "RUNNING"]
# Jobs run every day, and the weekly job on Wednesdays.
DAILY_JOBS, WEEKLY_JOB = [1, 2], 3


def _mark_resubmits(updates: DataFrame) -> DataFrame:
    """Adds ``resubmit``: the earlier submit (seq, submit_time) this update supersedes.

    Looking backwards over a running frame keeps the window linear in the
    number of updates of a key.
    """
    w = Window.partitionBy(*KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.col("status").isin(_ATTEMPT_MARKS)
    prev_mark = F.last(F.when(mark, F.struct("status", "seq", "submit_time")), ignorenulls=True).over(w)
    return updates.withColumn("_prev", prev_mark).withColumn(
        "resubmit",
        F.when(
            (F.col("status") == SUBMITTED) & (F.col("_prev.status") == SUBMITTED),
            F.struct(F.col("_prev.seq").alias("seq"), F.col("_prev.submit_time").alias("submit_time")),
        ),
    ).drop("_prev")


def _submit_times(items: Column) -> Column:
    return F.transform(F.array_sort(items), lambda x: x.getField("submit_time"))


def run_state(updates: DataFrame) -> DataFrame:
    """Current state per (date, etl), with earlier submit times and the update count."""
    marked = _mark_resubmits(updates)
    latest = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f) for f in FIELDS
    ]
    agg = marked.groupBy(*KEY).agg(
        *latest,
        _submit_times(F.collect_list("resubmit")).alias("previous_submits_on"),
        F.count(F.lit(1)).alias("updates"),
    )
    return agg.select(*KEY, *FIELDS[:4], "previous_submits_on", *FIELDS[4:], "updates")


def run_state_history(updates: DataFrame) -> DataFrame:
    """State of the run after each update (one row per seq)."""
    marked = _mark_resubmits(updates)
    w = Window.partitionBy(*KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.last(F.col(f), ignorenulls=True).over(w).alias(f) for f in FIELDS]
    hist = marked.select(
        "seq", *KEY, *cols,
        _submit_times(F.collect_list("resubmit").over(w)).alias("previous_submits_on"),
        F.count(F.lit(1)).over(w).alias("updates"),
    )
    return hist.select("seq", *KEY, *FIELDS[:4], "previous_submits_on", *FIELDS[4:], "updates")


def expected_runs(spark: SparkSession, start: str, end: str) -> DataFrame:
    """(date, etl) pairs expected in ``[start, end]``: jobs 1 and 2 daily, job 3 on Wednesdays."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    jobs = F.array(*[F.lit(j) for j in DAILY_JOBS], F.when(is_wednesday(F.col("day")), F.lit(WEEKLY_JOB)))
    return days.select("day", F.explode(F.filter(jobs, lambda j: j.isNotNull())).alias("etl")).select(
        F.col("day").alias("day"), F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.col("etl").cast("int").alias("etl"),
    )


def missing_runs(spark: SparkSession, state: DataFrame, start: str, end: str) -> DataFrame:
    """Expected runs that are neither completed nor in flight; reason is 'absent' or the status."""
    exp = expected_runs(spark, start, end)
    cur = state.select(*KEY, "status")
    joined = exp.join(cur, KEY, "left")
    reason = F.when(F.col("status").isNull(), F.lit("absent")).otherwise(F.col("status"))
    return joined.filter(
        F.col("status").isNull() | ~F.col("status").isin(COMPLETED, *LIVE)
    ).select(F.col("day").alias("date"), "etl", reason.alias("reason"))


def dead_runs(spark: SparkSession, state: DataFrame, steps: DataFrame, start: str,
              end: str) -> DataFrame:
    """Expected runs shown in flight whose step the cluster no longer runs."""
    exp = expected_runs(spark, start, end)
    live = state.filter(F.col("status").isin(*LIVE)).select(*KEY, "step_id")
    step = steps.select(F.col("step_id").alias("_step"), F.col("state").alias("_step_state"))
    joined = exp.join(live, KEY).join(step, F.col("step_id") == F.col("_step"), "left")
    dead = F.col("_step_state").isNull() | ~F.col("_step_state").isin(*LIVE_STEP_STATES)
    return joined.filter(dead).select(F.col("day").alias("date"), "etl", F.lit("dead").alias("reason"))


def runs_to_redo(spark: SparkSession, state: DataFrame, steps: DataFrame, start: str,
                 end: str) -> DataFrame:
    """Missing runs plus dead in-flight runs; the two sets never overlap."""
    return missing_runs(spark, state, start, end).unionByName(dead_runs(spark, state, steps, start, end))


def runs_in_status(state: DataFrame, status: str = RUNNING) -> DataFrame:
    """Runs whose current status equals ``status``, with their step, cluster and app ids."""
    return state.filter(F.col("status") == status).select(*KEY, "step_id", "cluster_id", "app_id")


def run_board(spark: SparkSession, state: DataFrame, start: str, end: str) -> DataFrame:
    """One row per date with the status of jobs 1, 2 and 3 ('absent' when expected but unknown)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    per_day = state.filter(F.col("date").between(start, end)).groupBy(
        F.try_to_date(F.col("date")).alias("date")
    ).agg(*[F.max(F.when(F.col("etl") == j, F.col("status"))).alias(f"job{j}") for j in (1, 2, 3)])
    board = days.join(per_day, "date", "left")
    absent = F.lit("absent")
    return board.select(
        "date",
        F.coalesce("job1", absent).alias("job1"),
        F.coalesce("job2", absent).alias("job2"),
        F.when(F.col("job3").isNotNull(), F.col("job3"))
        .when(is_wednesday(F.col("date")), absent).alias("job3"),
    )


def runtime_stats(state: DataFrame) -> DataFrame:
    """Per job and month of data date: runs, completions, failures and runtimes of completions."""
    done = F.col("status") == COMPLETED
    return state.groupBy("etl", month_start(F.try_to_date(F.col("date"))).alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.avg(F.when(done, F.col("app_runtime"))).alias("avg_runtime"),
        F.max(F.when(done, F.col("app_runtime"))).alias("max_runtime"),
    )


def stale_runs(state: DataFrame, reports: DataFrame, posts: DataFrame) -> DataFrame:
    """Completed runs with input files that landed after the run had started.

    Lines are first counted per file.  A file then counts for the case or post
    job of its date and for the weekly jobs of the seven dates after it.
    """
    case_day = F.regexp_replace(F.regexp_extract("path", r"(\d{2}-\d{2}-\d{4})\.csv$", 1), r"(.*)-(\d{4})$", "$2-$1")
    post_day = F.translate(F.regexp_extract("path", r"^(\d{4}/\d{2}/\d{2})/", 1), "/", "-")
    files = reports.select(F.lit(1).alias("job"), case_day.alias("day"), "path", "landed_at").unionByName(
        posts.select(F.lit(2).alias("job"), post_day.alias("day"), "path", "landed_at")
    ).groupBy("job", F.try_to_date("day").alias("day"), "path", "landed_at").agg(F.count(F.lit(1)).alias("lines"))
    read_by = F.concat(
        F.array(F.struct(F.col("job").alias("etl"), F.col("day").alias("date"))),
        F.transform(F.sequence(F.date_add("day", 1), F.date_add("day", 7)),
                    lambda d: F.struct(F.lit(3).alias("etl"), d.alias("date"))))
    needed = files.select("path", "landed_at", "lines", F.explode(read_by).alias("run")).select(
        "path", "landed_at", "lines", "run.etl", F.col("run.date").cast("string").alias("date"))
    done = state.filter((F.col("status") == "COMPLETED") & F.col("app_starttime").isNotNull())
    late = needed.join(done.select(*KEY, "app_starttime"), KEY).filter(
        F.col("landed_at").cast("timestamp").cast("double") > F.col("app_starttime"))
    return late.groupBy(*KEY).agg(
        F.count_distinct("path").alias("late_files"), F.sum("lines").alias("late_lines"),
        F.max("landed_at").alias("last_landed"))


def resubmitted_runs(updates: DataFrame) -> DataFrame:
    """Runs submitted more than once, with submit and failure counts and final status."""
    agg = updates.groupBy(*KEY).agg(
        F.count_if(F.col("status") == SUBMITTED).alias("submits"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("seq"))).alias("final_status"),
    )
    return agg.filter(F.col("submits") > 1)


# ---------------------------------------------------------------- change feed

_IMAGE_TYPE = "map<string, map<string, string>>"


def image_value(image: Column, name: str) -> Column:
    """Stored text of a typed image attribute ({"S": text} or {"N": number text}); NULL if absent."""
    typed = F.try_element_at(image, F.lit(name))
    return F.coalesce(F.try_element_at(typed, F.lit("S")), F.try_element_at(typed, F.lit("N")))


_STATUS_ICONS = {
    "SUBMITTED": ":arrows_counterclockwise: SUBMITTED",
    "RESUBMITTED": ":arrows_counterclockwise: RESUBMITTED",
    "RUNNING": ":recycle: RUNNING",
    "COMPLETED": ":white_check_mark: COMPLETED",
    "FAILED": ":red_circle: FAILED",
}
# Message headers per status group, as shown in the chat channel.
_SUBMIT_HEADER = "/md ETL | Data Date | Cluster ID | Step ID | Status | Submit Time"
_RUNNING_HEADER = "/md ETL | Data Date | Step ID | App ID | Status | User | Queue | Start Time"
_FINISHED_HEADER = "/md ETL | Data Date | Step ID | App ID | Status | End Time | Time Taken"
_RULE = "------------- | -------------"
MESSAGE_STATUSES = list(_STATUS_ICONS)


def status_messages(changes: DataFrame) -> DataFrame:
    """A chat message per change whose new image has a known status (stateless per row)."""
    img = F.from_json(F.col("new_image"), _IMAGE_TYPE)

    def v(name: str) -> Column:
        return F.coalesce(image_value(img, name), F.lit(""))

    def when_text(name: str) -> Column:
        secs = image_value(img, name).try_cast("double")
        return F.coalesce(epoch_text(secs), F.lit(""))

    status = image_value(img, "status")
    icon = F.coalesce(*[F.when(status == s, F.lit(t)) for s, t in _STATUS_ICONS.items()])

    def row(header: str, cells: list[Column]) -> Column:
        return F.concat_ws("\n", F.lit(header), F.lit(_RULE), F.concat_ws(" | ", *cells))

    submitted = row(_SUBMIT_HEADER, [v("etl"), v("date"), v("cluster_id"), v("step_id"), icon,
                                     when_text("submit_time")])
    running = row(_RUNNING_HEADER, [v("etl"), v("date"), v("step_id"), v("app_id"), icon, v("user"),
                                    v("queue"), when_text("app_starttime")])
    finished = row(_FINISHED_HEADER, [v("etl"), v("date"), v("step_id"), v("app_id"), icon,
                                      when_text("app_endtime"),
                                      F.concat(v("app_runtime"), F.lit("s"))])
    message = (
        F.when(status.isin("SUBMITTED", "RESUBMITTED"), submitted)
        .when(status == "RUNNING", running)
        .otherwise(finished)
    )
    kept = changes.filter((F.col("event_name") != "REMOVE") & status.isin(*MESSAGE_STATUSES))
    return kept.select(
        "event_id", "seq", v("etl").alias("etl"), v("date").alias("date"),
        status.alias("status"), message.alias("message"),
    )


def ledger_items(changes: DataFrame) -> DataFrame:
    """Current ledger items from a change feed: latest change per key, removals honoured."""
    keyed = changes.select(
        F.get_json_object("keys", "$.date.S").alias("date"),
        F.get_json_object("keys", "$.etl.N").try_cast("int").alias("etl"),
        "seq", "event_name", "new_image",
    )
    latest = keyed.groupBy("date", "etl").agg(
        F.max_by(F.struct("event_name", "new_image"), F.col("seq")).alias("c")
    )
    present = latest.filter(F.col("c.event_name") != "REMOVE")
    return present.select(
        "date", "etl",
        F.get_json_object("c.new_image", "$.status.S").alias("status"),
        F.col("c.new_image").alias("item"),
    )
