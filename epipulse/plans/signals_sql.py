"""DuckDB SQL that states what the weekly join and leaderboards return, for checking them."""

from epipulse.plans.cases_sql import DETAIL_CTE
from epipulse.plans.posts_sql import DIGEST_CTE

_BOTH = "WITH " + DETAIL_CTE + "," + DIGEST_CTE

# The reporting week of 2020-10-28: 2020-10-21 to 2020-10-27.
_WEEK = "BETWEEN DATE '2020-10-21' AND DATE '2020-10-27'"

_WEEKLY_CTE = _BOTH + f""",
weekly AS (
  SELECT d.country, d.date, g.post_count, d.confirmed, d.deaths, d.recovered
  FROM daily d JOIN digest g ON d.country = g.country AND d.date = g.date
  WHERE d.date {_WEEK} AND g.country <> ''
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY confirmed DESC NULLS LAST,
                                    post_count DESC NULLS LAST, country) AS INTEGER) AS rank
  FROM weekly
)"""

WEEKLY_SIGNALS_SQL = _WEEKLY_CTE + """
SELECT country, date, post_count, confirmed, deaths, recovered FROM weekly"""

LEADERBOARD_CONFIRMED_SQL = _WEEKLY_CTE + """
SELECT date, rank, country, confirmed FROM ranked WHERE rank <= 10"""

LEADERBOARD_DEATHS_SQL = _WEEKLY_CTE + """
SELECT date, rank, country, deaths FROM ranked WHERE rank <= 10"""

LEADERBOARD_POSTS_SQL = _WEEKLY_CTE + """
SELECT date, rank, country, post_count FROM ranked WHERE rank <= 10"""

WEEKLY_JOIN_GAPS_SQL = _BOTH + f""",
c AS (SELECT DISTINCT country, date FROM daily WHERE date {_WEEK}),
p AS (SELECT DISTINCT country, date FROM digest WHERE date {_WEEK} AND country <> '')
SELECT country, date, 'cases_only' AS side FROM (SELECT * FROM c EXCEPT SELECT * FROM p)
UNION ALL
SELECT country, date, 'posts_only' AS side FROM (SELECT * FROM p EXCEPT SELECT * FROM c)"""

DAILY_SIGNALS_SQL = _BOTH + """
SELECT t.country, t.date, g.post_count, t.confirmed, t.new_cases, t.new_deaths
FROM trend t JOIN digest g ON t.country = g.country AND t.date = g.date
WHERE g.country <> ''"""

LEADERBOARD_HISTORY_SQL = _BOTH + """,
wednesdays AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2020-01-22', DATE '2021-03-31', INTERVAL 7 DAY) t(d)
),
hist AS (
  SELECT w.as_of, d.country, d.date, g.post_count, d.confirmed, d.deaths
  FROM wednesdays w
  JOIN daily d ON d.date BETWEEN w.as_of - 7 AND w.as_of - 1
  JOIN digest g ON d.country = g.country AND d.date = g.date AND g.country <> ''
)
SELECT as_of, date, rank, country, confirmed, deaths, post_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of, date ORDER BY confirmed DESC NULLS LAST,
                                    post_count DESC NULLS LAST, country) AS INTEGER) AS rank
  FROM hist
) WHERE rank <= 10"""

WEEKLY_HISTORY_SQL = _BOTH + """,
wednesdays AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2020-01-22', DATE '2021-03-31', INTERVAL 7 DAY) t(d)
)
SELECT w.as_of, d.country, d.date, g.post_count, d.confirmed, d.deaths, d.recovered
FROM wednesdays w
JOIN daily d ON d.date BETWEEN w.as_of - 7 AND w.as_of - 1
JOIN digest g ON d.country = g.country AND d.date = g.date AND g.country <> ''"""

SIGNAL_LAG_CORRELATION_SQL = _BOTH + """,
pairs AS (
  SELECT t.country, l.lag, t.new_cases, g.post_count
  FROM trend t, generate_series(-14, 14) l(lag), digest g
  WHERE g.country = t.country AND g.country <> '' AND g.date = t.date + CAST(l.lag AS INTEGER)
)
SELECT country, CAST(lag AS INTEGER) AS lag, count(*) AS pairs,
       CASE WHEN min(new_cases) < max(new_cases) AND min(post_count) < max(post_count)
            THEN round(corr(new_cases, post_count), 6) END AS correlation
FROM pairs GROUP BY country, lag"""


def _landed_in_time(table: str, day: str, form: str) -> str:
    """The lines of files that landed before 08:05 UTC on the day after the next Wednesday."""
    date = f"CAST(try_strptime(regexp_extract(path, '{day}', 1), '{form}') AS DATE)"
    due = f"CAST({date} + CAST((9 - isodow({date})) % 7 + 2 AS INTEGER) AS TIMESTAMP) + INTERVAL 485 MINUTE"
    return f"FROM (SELECT * FROM {table} WHERE landed_at < timezone('UTC', {due}))"


_PUBLISHED_SQL = WEEKLY_HISTORY_SQL.replace(
    "FROM post_lines", _landed_in_time("post_lines", "^([0-9]{4}/[0-9]{2}/[0-9]{2})/", "%Y/%m/%d")
).replace("FROM report_lines", _landed_in_time("report_lines", "([0-9]{2}-[0-9]{2}-[0-9]{4})\\.csv$", "%m-%d-%Y"))

WEEKLY_REVISIONS_SQL = f"""
WITH now AS ({WEEKLY_HISTORY_SQL}), published AS ({_PUBLISHED_SQL})
SELECT n.as_of, n.country, n.date, CASE WHEN p.as_of IS NULL THEN 'added' ELSE 'changed' END AS change,
       n.post_count, n.confirmed, n.deaths, n.recovered, p.post_count AS published_post_count,
       p.confirmed AS published_confirmed, p.deaths AS published_deaths, p.recovered AS published_recovered
FROM now n LEFT JOIN published p ON n.as_of = p.as_of AND n.country = p.country AND n.date = p.date
WHERE p.as_of IS NULL OR (n.post_count, n.confirmed, n.deaths, n.recovered)
      IS DISTINCT FROM (p.post_count, p.confirmed, p.deaths, p.recovered)"""
