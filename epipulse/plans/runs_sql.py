"""DuckDB SQL that states what the run-ledger jobs return, for checking them."""

_FIELDS = ["status", "cluster_id", "step_id", "submit_time", "app_id", "app_starttime", "user",
           "ui_web_url", "queue", "app_endtime", "app_runtime"]


def _latest(f: str) -> str:
    return f'arg_max("{f}", seq) FILTER (WHERE "{f}" IS NOT NULL) AS "{f}"'


CURRENT_CTE = f"""
marks AS (
  SELECT date, etl, seq, status, submit_time,
         lead(status) OVER (PARTITION BY date, etl ORDER BY seq) AS next_status,
         lead(seq) OVER (PARTITION BY date, etl ORDER BY seq) AS next_seq
  FROM run_updates WHERE status IN ('SUBMITTED', 'COMPLETED', 'FAILED')
),
resubmits AS (
  SELECT date, etl, seq, submit_time, next_seq FROM marks
  WHERE status = 'SUBMITTED' AND next_status = 'SUBMITTED'
),
folded AS (
  SELECT date, etl, {", ".join(_latest(f) for f in _FIELDS)}, CAST(count(*) AS BIGINT) AS updates
  FROM run_updates GROUP BY date, etl
),
current AS (
  SELECT f.date, f.etl, f.status, f.cluster_id, f.step_id, f.submit_time,
         coalesce((SELECT list(r.submit_time ORDER BY r.seq) FROM resubmits r
                   WHERE r.date = f.date AND r.etl = f.etl), CAST([] AS DOUBLE[])) AS previous_submits_on,
         f.app_id, f.app_starttime, f."user", f.ui_web_url, f.queue, f.app_endtime, f.app_runtime, f.updates
  FROM folded f
),
expected AS (
  SELECT CAST(d AS DATE) AS day, strftime(d, '%Y-%m-%d') AS date, CAST(j AS INTEGER) AS etl
  FROM generate_series(DATE '2020-01-22', DATE '2021-03-31', INTERVAL 1 DAY) t(d),
       unnest([1, 2, 3]) u(j)
  WHERE j < 3 OR dayofweek(d) = 3
)"""

RUN_STATE_CURRENT_SQL = "WITH " + CURRENT_CTE + """
SELECT * FROM current"""

_HIST_FIELDS = ", ".join(
    f'last_value("{f}" IGNORE NULLS) OVER w AS "{f}"' for f in _FIELDS
)

RUN_STATE_HISTORY_SQL = "WITH " + CURRENT_CTE + f""",
h AS (
  SELECT seq, date, etl, {_HIST_FIELDS}, CAST(count(*) OVER w AS BIGINT) AS updates
  FROM run_updates
  WINDOW w AS (PARTITION BY date, etl ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT h.seq, h.date, h.etl, h.status, h.cluster_id, h.step_id, h.submit_time,
       coalesce((SELECT list(r.submit_time ORDER BY r.seq) FROM resubmits r
                 WHERE r.date = h.date AND r.etl = h.etl AND r.next_seq <= h.seq),
                CAST([] AS DOUBLE[])) AS previous_submits_on,
       h.app_id, h.app_starttime, h."user", h.ui_web_url, h.queue, h.app_endtime, h.app_runtime, h.updates
FROM h"""

MISSING_RUNS_SQL = "WITH " + CURRENT_CTE + """
SELECT e.day AS date, e.etl, coalesce(c.status, 'absent') AS reason
FROM expected e LEFT JOIN current c ON c.date = e.date AND c.etl = e.etl
WHERE c.status IS NULL OR c.status NOT IN ('COMPLETED', 'SUBMITTED', 'RUNNING')"""

RUNS_TO_REDO_SQL = "WITH " + CURRENT_CTE + """
SELECT e.day AS date, e.etl, coalesce(c.status, 'absent') AS reason
FROM expected e LEFT JOIN current c ON c.date = e.date AND c.etl = e.etl
WHERE c.status IS NULL OR c.status NOT IN ('COMPLETED', 'SUBMITTED', 'RUNNING')
UNION ALL
SELECT e.day, e.etl, 'dead'
FROM expected e JOIN current c ON c.date = e.date AND c.etl = e.etl
LEFT JOIN step_states s ON s.step_id = c.step_id
WHERE c.status IN ('SUBMITTED', 'RUNNING') AND (s.state IS NULL OR s.state NOT IN ('PENDING', 'RUNNING'))"""

RUNS_IN_STATUS_SQL = "WITH " + CURRENT_CTE + """
SELECT date, etl, step_id, cluster_id, app_id FROM current WHERE status = 'RUNNING'"""

RUN_BOARD_SQL = "WITH " + CURRENT_CTE + """
SELECT CAST(d AS DATE) AS date,
       coalesce(c1.status, 'absent') AS job1,
       coalesce(c2.status, 'absent') AS job2,
       CASE WHEN c3.status IS NOT NULL THEN c3.status WHEN dayofweek(d) = 3 THEN 'absent' END AS job3
FROM generate_series(DATE '2020-01-22', DATE '2021-03-31', INTERVAL 1 DAY) t(d)
LEFT JOIN current c1 ON c1.date = strftime(d, '%Y-%m-%d') AND c1.etl = 1
LEFT JOIN current c2 ON c2.date = strftime(d, '%Y-%m-%d') AND c2.etl = 2
LEFT JOIN current c3 ON c3.date = strftime(d, '%Y-%m-%d') AND c3.etl = 3"""

RUN_RUNTIME_STATS_SQL = "WITH " + CURRENT_CTE + """
SELECT etl, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'COMPLETED') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       avg(app_runtime) FILTER (WHERE status = 'COMPLETED') AS avg_runtime,
       max(app_runtime) FILTER (WHERE status = 'COMPLETED') AS max_runtime
FROM current GROUP BY 1, 2"""

RESUBMITTED_RUNS_SQL = "WITH " + CURRENT_CTE + """
SELECT u.date, u.etl, CAST(count(*) FILTER (WHERE u.status = 'SUBMITTED') AS BIGINT) AS submits,
       CAST(count(*) FILTER (WHERE u.status = 'FAILED') AS BIGINT) AS failures,
       any_value(c.status) AS final_status
FROM run_updates u JOIN current c ON c.date = u.date AND c.etl = u.etl
GROUP BY u.date, u.etl HAVING count(*) FILTER (WHERE u.status = 'SUBMITTED') > 1"""


def _v(name: str) -> str:
    return (f"coalesce(json_extract_string(new_image, '$.{name}.S'), "
            f"json_extract_string(new_image, '$.{name}.N'))")


def _t(name: str) -> str:
    return (f"coalesce(strftime(timezone('UTC', to_timestamp(floor(TRY_CAST({_v(name)} AS DOUBLE)))), '%Y-%m-%d %H:%M:%S'), '')")


def _c(name: str) -> str:
    return f"coalesce({_v(name)}, '')"


STATUS_MESSAGES_SQL = f"""
WITH m AS (SELECT *, {_v('status')} AS st FROM ledger_changes WHERE event_name <> 'REMOVE')
SELECT event_id, seq, {_c('etl')} AS etl, {_c('date')} AS date, st AS status,
  CASE
    WHEN st IN ('SUBMITTED', 'RESUBMITTED') THEN
      '/md ETL | Data Date | Cluster ID | Step ID | Status | Submit Time' || chr(10) ||
      '------------- | -------------' || chr(10) ||
      concat_ws(' | ', {_c('etl')}, {_c('date')}, {_c('cluster_id')}, {_c('step_id')},
                ':arrows_counterclockwise: ' || st, {_t('submit_time')})
    WHEN st = 'RUNNING' THEN
      '/md ETL | Data Date | Step ID | App ID | Status | User | Queue | Start Time' || chr(10) ||
      '------------- | -------------' || chr(10) ||
      concat_ws(' | ', {_c('etl')}, {_c('date')}, {_c('step_id')}, {_c('app_id')}, ':recycle: RUNNING',
                {_c('user')}, {_c('queue')}, {_t('app_starttime')})
    ELSE
      '/md ETL | Data Date | Step ID | App ID | Status | End Time | Time Taken' || chr(10) ||
      '------------- | -------------' || chr(10) ||
      concat_ws(' | ', {_c('etl')}, {_c('date')}, {_c('step_id')}, {_c('app_id')},
                CASE WHEN st = 'COMPLETED' THEN ':white_check_mark: COMPLETED' ELSE ':red_circle: FAILED' END,
                {_t('app_endtime')}, {_c('app_runtime')} || 's')
  END AS message
FROM m WHERE st IN ('SUBMITTED', 'RESUBMITTED', 'RUNNING', 'COMPLETED', 'FAILED')"""

LEDGER_CURRENT_FROM_CHANGES_SQL = """
WITH k AS (
  SELECT json_extract_string("keys", '$.date.S') AS date,
         TRY_CAST(json_extract_string("keys", '$.etl.N') AS INTEGER) AS etl,
         seq, event_name, new_image
  FROM ledger_changes
),
latest AS (SELECT date, etl, arg_max({'ev': event_name, 'img': new_image}, seq) AS c FROM k GROUP BY 1, 2)
SELECT date, etl, json_extract_string(c.img, '$.status.S') AS status, c.img AS item
FROM latest WHERE c.ev <> 'REMOVE'"""

STALE_RUNS_SQL = f"""
WITH files AS (
  SELECT 1 AS job, strptime(regexp_extract(path, '([0-9-]{{10}})[.]csv$', 1), '%m-%d-%Y')::DATE AS day, path, landed_at
  FROM report_lines
  UNION ALL
  SELECT 2, strptime(path[1:10], '%Y/%m/%d')::DATE, path, landed_at FROM post_lines
)
SELECT r.date, r.etl, count(DISTINCT f.path) AS late_files, count(*) AS late_lines, max(f.landed_at) AS last_landed
FROM ({RUN_STATE_CURRENT_SQL}) r
JOIN files f ON (r.etl = f.job AND r.date::DATE = f.day)
  OR (r.etl = 3 AND f.day BETWEEN r.date::DATE - 7 AND r.date::DATE - 1)
WHERE r.status = 'COMPLETED' AND epoch(f.landed_at) > r.app_starttime
GROUP BY r.date, r.etl
"""
