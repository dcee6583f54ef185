"""DuckDB SQL that states what the case-report jobs return, for checking them.

Each constant is one self-contained query over tables registered under their
own names (``report_lines``, ``country_codes``, ``country_aliases``).  The
SQL is written independently of the Spark code: CSV fields are split with a
regular expression, names are matched with a theta join, and duplicates are
removed with ``SELECT DISTINCT``.
"""

# Trailing CR removed from a line.
_NO_CR = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"


def _field(i: int) -> str:
    """The i-th (1-based) CSV field, unquoted, '' as NULL."""
    f = f"raw[{i}]"
    return (
        f"nullif(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END, '')"
    )


def _by_layout(old: int | None, new: int | None, newest_only: bool = False, l1: int | None = None) -> str:
    """CASE choosing a field index for layouts 0 (old), 1 (l1 or old) and 2-4 (new)."""
    parts = []
    if old is not None:
        parts.append(f"WHEN layout = 0 THEN {_field(old)}")
    if l1 is not None or old is not None:
        parts.append(f"WHEN layout = 1 THEN {_field(l1 if l1 is not None else old)}")
    if new is not None:
        parts.append(f"WHEN layout {'>= 3' if newest_only else '>= 2'} THEN {_field(new)}")
    return "CASE " + " ".join(parts) + " END" if parts else "CAST(NULL AS VARCHAR)"


_COUNT = (
    "CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN TRY_CAST(regexp_extract(trim({x}), '^[+-]?', 0) || "
    "CASE WHEN regexp_extract(trim({x}), '^[+-]?([0-9]*)', 1) = '' THEN '0' "
    "ELSE regexp_extract(trim({x}), '^[+-]?([0-9]*)', 1) END AS INTEGER) END"
)
_FLOAT = (
    "CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({x}) AS FLOAT) END"
)

_L0 = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
_L2 = ("FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,"
       "Recovered,Active,Combined_Key")

REPORT_FILES_CTE = f"""
header AS (
  SELECT path,
         CASE WHEN starts_with(h, chr(65279)) THEN substr(h, 2) ELSE h END AS header
  FROM (SELECT path, {_NO_CR} AS h FROM report_lines WHERE line_no = 0)
),
files AS (
  SELECT c.path,
         CAST(try_strptime(nullif(regexp_extract(c.path, '([0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}})\\.csv$', 1), ''),
                           '%m-%d-%Y') AS DATE) AS date,
         CAST(CASE h.header
           WHEN '{_L0}' THEN 0
           WHEN '{_L0},Latitude,Longitude' THEN 1
           WHEN '{_L2}' THEN 2
           WHEN '{_L2},Incidence_Rate,Case-Fatality_Ratio' THEN 3
           WHEN '{_L2},Incident_Rate,Case_Fatality_Ratio' THEN 4
         END AS INTEGER) AS layout,
         c.data_lines
  FROM (SELECT path, CAST(count(*) FILTER (WHERE line_no > 0) AS BIGINT) AS data_lines
        FROM report_lines GROUP BY path) c
  LEFT JOIN header h USING (path)
)"""

CONFORMED_CTE = REPORT_FILES_CTE + f""",
split AS (
  SELECT l.path, l.line_no, f.date, f.layout,
         regexp_extract_all({_NO_CR.replace('line', 'l.line')} || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
  FROM report_lines l JOIN files f ON l.path = f.path
  WHERE l.line_no > 0 AND f.layout IS NOT NULL
),
conformed AS (
  SELECT path, line_no, date, layout,
    {_by_layout(None, 1)} AS fips,
    {_by_layout(None, 2)} AS admin2,
    {_by_layout(1, 3)} AS state,
    {_by_layout(2, 4)} AS country,
    {_by_layout(3, 5)} AS last_update,
    CASE WHEN layout = 1 THEN {_field(7)} WHEN layout >= 2 THEN {_field(6)} END AS latitude,
    CASE WHEN layout = 1 THEN {_field(8)} WHEN layout >= 2 THEN {_field(7)} END AS longitude,
    {_by_layout(4, 8)} AS confirmed,
    {_by_layout(5, 9)} AS deaths,
    {_by_layout(6, 10)} AS recovered,
    CASE WHEN layout >= 2 THEN {_field(11)} END AS active,
    CASE WHEN layout >= 2 THEN {_field(12)} END AS combined_key,
    CASE WHEN layout >= 3 THEN {_field(13)} END AS incidence_rate,
    CASE WHEN layout >= 3 THEN {_field(14)} END AS case_fatality_ratio
  FROM split
)"""


def _norm(x: str) -> str:
    return f"replace(replace(strip_accents(lower(trim({x}))), '’', ''''), '‘', '''')"


RESOLUTION_CTE = CONFORMED_CTE + f""",
names AS (
  SELECT country AS raw_name, CAST(count(*) AS BIGINT) AS rows FROM conformed
  WHERE country IS NOT NULL GROUP BY country
),
normed AS (SELECT raw_name, rows, {_norm('raw_name')} AS norm FROM names),
cc AS (
  SELECT code, {_norm('code')} AS c, {_norm('alpha3')} AS a, {_norm('name')} AS n,
         {_norm('official_name')} AS o
  FROM country_codes
),
alias_hit AS (
  SELECT n.raw_name, min(a.code) AS code FROM normed n JOIN country_aliases a ON a.name = n.raw_name
  GROUP BY n.raw_name
),
exact_hit AS (
  SELECT raw_name, min(code) AS code FROM normed JOIN cc ON norm = c OR norm = a OR norm = n OR norm = o
  GROUP BY raw_name
),
cand AS (SELECT code, n AS nm FROM cc UNION ALL SELECT code, o AS nm FROM cc WHERE o IS NOT NULL),
sub_hit AS (
  SELECT raw_name, first(code ORDER BY instr(nm, norm), length(nm), code) AS code
  FROM normed JOIN cand ON norm <> '' AND instr(nm, norm) > 0
  GROUP BY raw_name
),
resolution AS (
  SELECT m.raw_name,
         coalesce(al.code, ex.code, su.code, m.raw_name) AS code,
         CASE WHEN al.code IS NOT NULL THEN 'alias' WHEN ex.code IS NOT NULL THEN 'exact'
              WHEN su.code IS NOT NULL THEN 'substring' ELSE 'none' END AS match,
         m.rows
  FROM normed m
  LEFT JOIN alias_hit al USING (raw_name)
  LEFT JOIN exact_hit ex USING (raw_name)
  LEFT JOIN sub_hit su USING (raw_name)
)"""

DETAIL_CTE = RESOLUTION_CTE + f""",
filled AS (
  SELECT DISTINCT c.date, c.fips, c.admin2, coalesce(c.state, 'null') AS state,
         coalesce(r.code, 'null') AS country, coalesce(c.last_update, 'null') AS last_update,
         c.latitude, c.longitude, c.confirmed, c.deaths, c.recovered, c.active, c.combined_key,
         c.incidence_rate, c.case_fatality_ratio
  FROM conformed c LEFT JOIN resolution r ON c.country = r.raw_name
),
detail AS (
  SELECT date, state, country, last_update,
         {_FLOAT.format(x='latitude')} AS latitude, {_FLOAT.format(x='longitude')} AS longitude,
         {_COUNT.format(x='confirmed')} AS confirmed, {_COUNT.format(x='deaths')} AS deaths,
         {_COUNT.format(x='recovered')} AS recovered, {_COUNT.format(x='active')} AS active,
         {_FLOAT.format(x='incidence_rate')} AS incidence_rate,
         {_FLOAT.format(x='case_fatality_ratio')} AS case_fatality_ratio
  FROM filled
),
daily AS (
  SELECT country, date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
         CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered
  FROM detail GROUP BY country, date
),
trend AS (
  SELECT date, country, confirmed,
    CAST(CASE WHEN dc > 0 THEN dc ELSE 0 END AS BIGINT) AS new_cases, deaths,
    CAST(CASE WHEN dd > 0 THEN dd ELSE 0 END AS BIGINT) AS new_deaths, recovered,
    CAST(CASE WHEN dr > 0 THEN dr ELSE 0 END AS BIGINT) AS new_recovered,
    confirmed - recovered - deaths AS active,
    coalesce(TRY_CAST(CASE WHEN confirmed <> 0 THEN CAST(deaths AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 END
                      AS DECIMAL(5,2)), CAST(0 AS DECIMAL(5,2))) AS case_fatality_ratio
  FROM (
    SELECT *,
      CASE WHEN rn = 1 THEN confirmed - confirmed ELSE confirmed - pc END AS dc,
      CASE WHEN rn = 1 THEN deaths - deaths ELSE deaths - pd END AS dd,
      CASE WHEN rn = 1 THEN recovered - recovered ELSE recovered - pr END AS dr
    FROM (
      SELECT *, row_number() OVER w AS rn, lag(confirmed) OVER w AS pc, lag(deaths) OVER w AS pd,
             lag(recovered) OVER w AS pr
      FROM daily WINDOW w AS (PARTITION BY country ORDER BY date)
    )
  )
)"""

REPORT_LAYOUTS_SQL = "WITH " + REPORT_FILES_CTE + """
SELECT path, date, layout, layout IS NOT NULL AS accepted, data_lines FROM files"""

CONFORM_REPORT_ROWS_SQL = "WITH " + CONFORMED_CTE + """
SELECT path, line_no, date, layout, fips, admin2, state, country, last_update, latitude, longitude,
       confirmed, deaths, recovered, active, combined_key, incidence_rate, case_fatality_ratio
FROM conformed"""

RESOLVE_COUNTRY_NAMES_SQL = "WITH " + RESOLUTION_CTE + """
SELECT raw_name, code, match, rows FROM resolution"""

CASE_DETAIL_SQL = "WITH " + DETAIL_CTE + """
SELECT date, state, country, last_update, latitude, longitude, confirmed, deaths, recovered, active,
       incidence_rate, case_fatality_ratio
FROM detail"""

COUNTRY_DAILY_TOTALS_SQL = "WITH " + DETAIL_CTE + """
SELECT country, date, confirmed, deaths, recovered FROM daily"""

STATE_DAILY_TOTALS_SQL = "WITH " + DETAIL_CTE + """
SELECT state, country, date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered
FROM detail GROUP BY state, country, date"""

CASE_TREND_SQL = "WITH " + DETAIL_CTE + """
SELECT date, country, confirmed, new_cases, deaths, new_deaths, recovered, new_recovered, active,
       case_fatality_ratio
FROM trend"""

GLOBAL_DAILY_TREND_SQL = "WITH " + DETAIL_CTE + """
SELECT date, CAST(count(*) AS BIGINT) AS countries, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(new_recovered) AS BIGINT) AS new_recovered
FROM trend GROUP BY date"""

WEEKLY_NEW_CASES_SQL = "WITH " + DETAIL_CTE + """
SELECT country, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM trend GROUP BY country, date_trunc('week', date)"""

COUNTRY_LATEST_SQL = "WITH " + DETAIL_CTE + """,
last AS (SELECT country, max(date) AS last_date FROM trend GROUP BY country)
SELECT t.country, l.last_date, t.confirmed, t.deaths, t.recovered, t.active, t.case_fatality_ratio,
       (SELECT CAST(coalesce(sum(x.new_cases), 0) AS BIGINT) FROM trend x
        WHERE x.country = t.country AND x.date BETWEEN l.last_date - 6 AND l.last_date) AS new_cases_7d
FROM trend t JOIN last l ON t.country = l.country AND t.date = l.last_date"""

STATE_TREND_SQL = "WITH " + DETAIL_CTE + """,
sd AS (
  SELECT state, country, date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
         CAST(sum(deaths) AS BIGINT) AS deaths
  FROM detail GROUP BY state, country, date
)
SELECT state, country, date, confirmed,
       CAST(CASE WHEN dc > 0 THEN dc ELSE 0 END AS BIGINT) AS new_cases, deaths,
       CAST(CASE WHEN dd > 0 THEN dd ELSE 0 END AS BIGINT) AS new_deaths
FROM (
  SELECT *, CASE WHEN rn = 1 THEN confirmed - confirmed ELSE confirmed - pc END AS dc,
            CASE WHEN rn = 1 THEN deaths - deaths ELSE deaths - pd END AS dd
  FROM (SELECT *, row_number() OVER w AS rn, lag(confirmed) OVER w AS pc, lag(deaths) OVER w AS pd
        FROM sd WINDOW w AS (PARTITION BY state, country ORDER BY date))
)"""

CASE_CORRECTIONS_SQL = "WITH " + DETAIL_CTE + """,
prev AS (
  SELECT country, date, confirmed, deaths, recovered,
         lag(confirmed) OVER w AS pc, lag(deaths) OVER w AS pd, lag(recovered) OVER w AS pr
  FROM daily WINDOW w AS (PARTITION BY country ORDER BY date)
)
SELECT country, date, 'confirmed' AS measure, pc AS previous, confirmed AS value, pc - confirmed AS "drop"
FROM prev WHERE confirmed < pc
UNION ALL
SELECT country, date, 'deaths', pd, deaths, pd - deaths FROM prev WHERE deaths < pd
UNION ALL
SELECT country, date, 'recovered', pr, recovered, pr - recovered FROM prev WHERE recovered < pr"""

FIRST_REPORT_DATES_SQL = "WITH " + DETAIL_CTE + """
SELECT country, min(date) AS first_seen, min(date) FILTER (WHERE confirmed > 0) AS first_case,
       min(date) FILTER (WHERE deaths > 0) AS first_death
FROM daily GROUP BY country"""

MAP_HISTORY_SQL = "WITH " + DETAIL_CTE + """
SELECT country, date, latitude, longitude, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(confirmed) - sum(deaths) - sum(recovered) AS BIGINT) AS active
FROM detail WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY country, date, latitude, longitude"""

MAP_SNAPSHOT_SQL = "WITH " + DETAIL_CTE + """
SELECT country, date, latitude, longitude, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(confirmed) - sum(deaths) - sum(recovered) AS BIGINT) AS active
FROM detail WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date = DATE '2020-10-29'
GROUP BY country, date, latitude, longitude"""

LATE_REPORT_AUDIT_SQL = """
WITH f AS (
  SELECT path,
         CAST(strptime(regexp_extract(path, '([0-9]{2}-[0-9]{2}-[0-9]{4})\\.csv$', 1), '%m-%d-%Y') AS DATE) AS date,
         count(*) FILTER (WHERE line_no > 0) AS data_lines, max(landed_at) AS landed_at
  FROM report_lines GROUP BY path
)
SELECT date, CAST(count(*) AS BIGINT) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines,
       CAST(count(*) FILTER (WHERE landed_at >= timezone('UTC', CAST(date + 1 AS TIMESTAMP) + INTERVAL 8 HOUR + INTERVAL 5 MINUTE)) AS BIGINT)
         AS late_files,
       CAST(coalesce(sum(data_lines) FILTER (WHERE landed_at >= timezone('UTC', CAST(date + 1 AS TIMESTAMP)
                                             + INTERVAL 8 HOUR + INTERVAL 5 MINUTE)), 0) AS BIGINT) AS late_data_lines,
       max(landed_at) AS last_landed
FROM f GROUP BY date"""

COUNTRY_NAME_HISTORY_SQL = "WITH " + RESOLUTION_CTE + """
SELECT c.country AS raw_name, r.code, r.match, min(c.date) AS first_date, max(c.date) AS last_date,
       CAST(count(DISTINCT c.date) AS BIGINT) AS dates, CAST(count(*) AS BIGINT) AS rows
FROM conformed c JOIN resolution r ON r.raw_name = c.country
GROUP BY c.country, r.code, r.match"""

FEED_OVERLAP_DAILY_SQL = "WITH " + DETAIL_CTE + """,
per_date AS (
  SELECT date, CAST(count(DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1)) AS BIGINT) AS feeds,
         CAST(count(DISTINCT path) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS data_rows
  FROM conformed GROUP BY date
),
kept AS (SELECT date, CAST(count(*) AS BIGINT) AS n FROM detail GROUP BY date)
SELECT p.date, p.feeds, p.files, p.data_rows, coalesce(k.n, 0) AS detail_rows,
       p.data_rows - coalesce(k.n, 0) AS removed
FROM per_date p LEFT JOIN kept k USING (date)"""

REPORT_QUALITY_SQL = "WITH " + RESOLUTION_CTE + f""",
bad AS (
  SELECT path,
    CAST(sum(
      CASE WHEN confirmed IS NOT NULL AND ({_COUNT.format(x='confirmed')}) IS NULL THEN 1 ELSE 0 END +
      CASE WHEN deaths IS NOT NULL AND ({_COUNT.format(x='deaths')}) IS NULL THEN 1 ELSE 0 END +
      CASE WHEN recovered IS NOT NULL AND ({_COUNT.format(x='recovered')}) IS NULL THEN 1 ELSE 0 END +
      CASE WHEN active IS NOT NULL AND ({_COUNT.format(x='active')}) IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_counts,
    CAST(count(*) FILTER (WHERE country IN (SELECT raw_name FROM resolution WHERE match = 'none')) AS BIGINT)
      AS unresolved
  FROM conformed GROUP BY path
),
dl AS (
  SELECT path, CAST(count(DISTINCT {_NO_CR}) AS BIGINT) AS distinct_lines
  FROM report_lines WHERE line_no > 0 GROUP BY path
)
SELECT f.path, f.date, f.layout IS NOT NULL AS accepted, f.data_lines,
       CASE WHEN f.layout IS NOT NULL THEN f.data_lines - coalesce(dl.distinct_lines, 0) END AS duplicate_lines,
       CASE WHEN f.layout IS NOT NULL THEN coalesce(b.bad_counts, 0) END AS bad_counts,
       CASE WHEN f.layout IS NOT NULL THEN coalesce(b.unresolved, 0) END AS unresolved
FROM files f LEFT JOIN bad b USING (path) LEFT JOIN dl USING (path)"""

REPORTING_COVERAGE_DAILY_SQL = "WITH " + DETAIL_CTE + """,
present AS (SELECT DISTINCT country, date FROM daily),
dates AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM present))
SELECT d.date, d.prev_date,
       CAST((SELECT count(*) FROM present p WHERE p.date = d.date) AS BIGINT) AS countries,
       CAST((SELECT count(*) FROM present p WHERE p.date = d.date
             AND NOT EXISTS (SELECT 1 FROM present q WHERE q.country = p.country AND q.date = d.prev_date))
            AS BIGINT) AS new_countries,
       CAST((SELECT count(*) FROM present p WHERE p.date = d.prev_date
             AND NOT EXISTS (SELECT 1 FROM present q WHERE q.country = p.country AND q.date = d.date))
            AS BIGINT) AS gone_countries
FROM dates d"""

CASES_PER_100K_SQL = "WITH " + DETAIL_CTE + """,
known AS (
  SELECT country, date, confirmed, confirmed * 100000::DOUBLE / incidence_rate::DOUBLE AS people
  FROM detail WHERE confirmed > 0 AND incidence_rate > 0 AND isfinite(incidence_rate)
)
SELECT country, date, count(*) AS regions, CAST(sum(confirmed) AS BIGINT) AS confirmed, sum(people) AS population,
       sum(confirmed) * 100000::DOUBLE / sum(people) AS cases_per_100k
FROM known GROUP BY country, date"""

COUNTRY_TREND_BY_ALIAS_TIER_SQL = f"""
WITH report_lines AS (
  SELECT path, line_no, line FROM report_lines UNION ALL SELECT path, line_no, line FROM loose_report_lines
), {RESOLUTION_CTE},
tiers AS (
  SELECT c.date, c.fips, c.admin2, coalesce(c.state, 'null') AS state, coalesce(r.code, 'null') AS country,
         coalesce(c.last_update, 'null') AS last_update, c.latitude, c.longitude, c.confirmed, c.deaths, c.recovered,
         c.active, c.combined_key, c.incidence_rate, c.case_fatality_ratio,
         min(list_position(['alias', 'exact', 'substring', 'none'], coalesce(r.match, 'none'))) AS tier
  FROM conformed c LEFT JOIN resolution r ON c.country = r.raw_name GROUP BY ALL
),
daily AS (
  SELECT country, date, ['alias', 'exact', 'substring', 'none'][tier] AS match, count(*) AS rows,
         CAST(sum({_COUNT.format(x='confirmed')}) AS BIGINT) AS confirmed,
         CAST(sum({_COUNT.format(x='deaths')}) AS BIGINT) AS deaths
  FROM tiers GROUP BY country, date, tier
)
SELECT country, date, match, rows, confirmed,
       CAST(greatest(coalesce(confirmed - lag(confirmed) OVER w, 0), 0) AS BIGINT) AS new_cases, deaths,
       CAST(greatest(coalesce(deaths - lag(deaths) OVER w, 0), 0) AS BIGINT) AS new_deaths,
       confirmed / nullif(sum(confirmed) OVER (PARTITION BY date), 0) AS share
FROM daily WINDOW w AS (PARTITION BY country, match ORDER BY date)"""

# Places are compared with all others; great-circle distances by the angle between them.
CASES_NEARBY_SQL = "WITH located AS (" + MAP_HISTORY_SQL + """),
totals AS (
  SELECT latitude, longitude, date, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM located
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
),
changes AS (
  SELECT latitude, longitude, date,
         greatest(coalesce(confirmed - lag(confirmed) OVER w, 0), 0) AS new_cases
  FROM totals WINDOW w AS (PARTITION BY latitude, longitude ORDER BY date)
),
near AS (
  SELECT p.latitude, p.longitude, q.latitude AS lat2, q.longitude AS lon2
  FROM (SELECT DISTINCT latitude, longitude FROM changes) p, (SELECT DISTINCT latitude, longitude FROM changes) q
  WHERE (p.latitude = q.latitude AND p.longitude = q.longitude) OR 6371 * acos(least(1, greatest(-1,
    sin(radians(p.latitude::DOUBLE)) * sin(radians(q.latitude::DOUBLE)) + cos(radians(p.latitude::DOUBLE))
    * cos(radians(q.latitude::DOUBLE)) * cos(radians(p.longitude::DOUBLE - q.longitude::DOUBLE))))) <= 500
)
SELECT c.latitude, c.longitude, c.date,
       CAST(sum(o.new_cases) FILTER (WHERE o.latitude = c.latitude AND o.longitude = c.longitude) AS BIGINT) AS own_7d,
       count(DISTINCT (o.latitude, o.longitude)) AS places, CAST(sum(o.new_cases) AS BIGINT) AS nearby_7d
FROM changes c JOIN near n ON n.latitude = c.latitude AND n.longitude = c.longitude
JOIN changes o ON o.latitude = n.lat2 AND o.longitude = n.lon2 AND o.date BETWEEN c.date - 6 AND c.date
GROUP BY c.latitude, c.longitude, c.date"""
