"""DuckDB SQL that states what the post jobs return, for checking them.

Queries run over ``post_lines`` registered under its own name.  Spark's
``lower`` applies full Unicode rules (a capital sigma at a word end becomes a
final sigma, and a capital dotted I becomes i plus a combining dot), so the
SQL applies those two rules before DuckDB's per-character ``lower``.
"""

# The post line pattern, quoted for a SQL string literal.
_PATTERN = r"(?s)^(.*?);'(.*?)';(.*?);(.*?);(.*?);\[(.*?)\]\z".replace("'", "''")


def _lower(x: str) -> str:
    return (
        f"lower(replace(regexp_replace({x}, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'), "
        f"'İ', 'i' || chr(775)))"
    )


def _group(i: int) -> str:
    return f"CASE WHEN regexp_matches(line, '{_PATTERN}') THEN regexp_extract(line, '{_PATTERN}', {i}) END"


def _whole(x: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"


PARSED_CTE = f"""
parsed AS (
  SELECT path, line_no,
         CAST(try_strptime(nullif(regexp_extract(path, '^([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), ''),
                           '%Y/%m/%d') AS DATE) AS date,
         {_whole(_group(1), 'BIGINT')} AS time, {_group(2)} AS tweet, {_group(3)} AS country,
         {_whole(_group(4), 'INTEGER')} AS followers, {_whole(_group(5), 'BIGINT')} AS id,
         {_group(6)} AS hashtags
  FROM post_lines
),
tagged AS (
  SELECT path, line_no, date, country, tweet, {_lower('hashtags')} AS hashtags
  FROM parsed WHERE hashtags IS NOT NULL AND NOT contains(hashtags, 'None')
),
words AS (
  SELECT path, line_no, date, country, w.word
  FROM tagged, unnest(string_split({_lower('tweet')}, ' ')) AS w(word)
  WHERE w.word <> ''
),
tags AS (
  SELECT path, line_no, date, country, h.hashtag
  FROM tagged, unnest(string_split(regexp_replace(hashtags, '^\\[|\\]$|''', '', 'g'), ', ')) AS h(hashtag)
  WHERE h.hashtag <> ''
)"""


def _top(source: str, token: str, keys: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT {keys}, list({token} ORDER BY rn) AS lst FROM (
    SELECT {keys}, {token}, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, {token}) AS rn
    FROM (SELECT {keys}, {token}, count(*) AS n FROM {source} GROUP BY {keys}, {token})
  ) WHERE rn <= 10 GROUP BY {keys}
)"""


DIGEST_CTE = PARSED_CTE + "," + _top("words", "word", "country, date", "top_w") + "," + _top(
    "tags", "hashtag", "country, date", "top_h"
) + """,
digest AS (
  SELECT c.country, c.date, CAST(c.n AS INTEGER) AS post_count,
         coalesce(w.lst, CAST([] AS VARCHAR[])) AS top_words,
         coalesce(h.lst, CAST([] AS VARCHAR[])) AS top_hashtags
  FROM (SELECT country, date, count(*) AS n FROM tagged GROUP BY country, date) c
  LEFT JOIN top_w w ON w.country = c.country AND w.date = c.date
  LEFT JOIN top_h h ON h.country = c.country AND h.date = c.date
)"""

PARSE_POST_LINES_SQL = "WITH " + PARSED_CTE + """
SELECT path, line_no, date, time, tweet, country, followers, id, hashtags FROM parsed"""

POSTS_IN_RANGE_SQL = "WITH " + PARSED_CTE + """
SELECT path, line_no, date, time, tweet, country, followers, id, hashtags FROM parsed
WHERE date BETWEEN DATE '2020-10-22' AND DATE '2020-10-28'"""

TAGGED_POSTS_SQL = "WITH " + PARSED_CTE + """
SELECT path, line_no, date, country, tweet, hashtags FROM tagged"""

POST_DIGEST_DAILY_SQL = "WITH " + DIGEST_CTE + """
SELECT country, date, post_count, top_words, top_hashtags FROM digest"""

HASHTAG_ROWS_SQL = "WITH " + DIGEST_CTE + """
SELECT country, date, CAST(r.rank AS INTEGER) AS rank, r.hashtag
FROM digest, unnest(top_hashtags) WITH ORDINALITY AS r(hashtag, rank)
WHERE length(country) = 2"""

WORD_COUNTS_DAILY_SQL = "WITH " + PARSED_CTE + """
SELECT date, country, word, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT (path, line_no)) AS BIGINT) AS posts
FROM words GROUP BY date, country, word"""

HASHTAG_COUNTS_DAILY_SQL = "WITH " + PARSED_CTE + """
SELECT date, country, hashtag, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT (path, line_no)) AS BIGINT) AS posts
FROM tags GROUP BY date, country, hashtag"""

GLOBAL_DIGEST_DAILY_SQL = "WITH " + PARSED_CTE + "," + _top("words", "word", "date", "top_w") + "," + _top(
    "tags", "hashtag", "date", "top_h"
) + """
SELECT c.date, CAST(c.n AS BIGINT) AS post_count,
       coalesce(w.lst, CAST([] AS VARCHAR[])) AS top_words,
       coalesce(h.lst, CAST([] AS VARCHAR[])) AS top_hashtags
FROM (SELECT date, count(*) AS n FROM tagged GROUP BY date) c
LEFT JOIN top_w w ON w.date = c.date LEFT JOIN top_h h ON h.date = c.date"""

WEEKLY_HASHTAGS_SQL = "WITH " + PARSED_CTE + """,
wt AS (SELECT country, CAST(date_trunc('week', date) AS DATE) AS week_start, hashtag FROM tags),
""" + _top("wt", "hashtag", "country, week_start", "top_h")[1:] + """
SELECT c.country, c.week_start, CAST(c.n AS BIGINT) AS post_count,
       coalesce(h.lst, CAST([] AS VARCHAR[])) AS top_hashtags
FROM (SELECT country, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n
      FROM tagged GROUP BY 1, 2) c
LEFT JOIN top_h h ON h.country = c.country AND h.week_start = c.week_start"""

HASHTAG_DAYS_SQL = "WITH " + DIGEST_CTE + """,
r AS (SELECT country, date, x.hashtag, x.rank
      FROM digest, unnest(top_hashtags) WITH ORDINALITY AS x(hashtag, rank))
SELECT hashtag, CAST(count(*) AS BIGINT) AS country_days, CAST(count(DISTINCT country) AS BIGINT) AS countries,
       min(date) AS first_date, max(date) AS last_date, CAST(min(rank) AS INTEGER) AS best_rank
FROM r GROUP BY hashtag"""

POST_VOLUME_DAILY_SQL = "WITH " + PARSED_CTE + """
SELECT p.date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE p.tweet IS NULL) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE p.hashtags IS NOT NULL AND NOT contains(p.hashtags, 'None')) AS BIGINT)
         AS tagged,
       CAST(count(DISTINCT p.id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT l.line) AS BIGINT) AS repeated_lines
FROM parsed p JOIN post_lines l USING (path, line_no) GROUP BY p.date"""

LATE_POST_AUDIT_SQL = """
WITH f AS (
  SELECT path,
         CAST(strptime(regexp_extract(path, '^([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS date,
         count(*) AS lines, max(landed_at) AS landed_at
  FROM post_lines GROUP BY path
)
SELECT date, CAST(count(*) AS BIGINT) AS files, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE landed_at >= timezone('UTC', CAST(date + 1 AS TIMESTAMP) + INTERVAL 8 HOUR + INTERVAL 5 MINUTE)) AS BIGINT)
         AS late_files,
       CAST(coalesce(sum(lines) FILTER (WHERE landed_at >= timezone('UTC', CAST(date + 1 AS TIMESTAMP) + INTERVAL 8 HOUR + INTERVAL 5 MINUTE)), 0)
            AS BIGINT) AS late_lines,
       max(landed_at) AS last_landed
FROM f GROUP BY date"""

# Exact distinct counts that the approximate jobs are checked against.
EXACT_DISTINCT_POSTS_SQL = "WITH " + PARSED_CTE + """
SELECT date, country, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT id) AS DOUBLE) AS distinct_posts
FROM parsed WHERE hashtags IS NOT NULL AND NOT contains(hashtags, 'None') GROUP BY date, country"""

EXACT_DISTINCT_WORDS_SQL = "WITH " + PARSED_CTE + """
SELECT t.date, t.country, CAST(count(DISTINCT w.word) AS DOUBLE) AS distinct_words
FROM tagged t LEFT JOIN words w USING (path, line_no) GROUP BY t.date, t.country"""

EXACT_HASHTAG_SHARES_SQL = "WITH " + PARSED_CTE + """
SELECT country, hashtag, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(count(*)) OVER (PARTITION BY country) AS BIGINT) AS total
FROM tags GROUP BY country, hashtag"""

POST_COUNTS_SQL = "WITH " + PARSED_CTE + """
SELECT date, country, CAST(count(*) AS BIGINT) AS post_count FROM tagged GROUP BY date, country"""

POST_COUNTRY_QUALITY_SQL = "WITH " + PARSED_CTE + """,
usage AS (
  SELECT country, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE hashtags IS NOT NULL AND NOT contains(hashtags, 'None')) AS BIGINT) AS tagged,
         min(date) AS first_date, max(date) AS last_date
  FROM parsed WHERE tweet IS NOT NULL GROUP BY country
)
SELECT u.country,
       CASE WHEN u.country = '' THEN 'empty'
            WHEN u.country IN (SELECT code FROM country_codes) THEN 'code'
            WHEN upper(u.country) IN (SELECT code FROM country_codes) THEN 'lower_case_code'
            ELSE 'unknown' END AS kind,
       u.lines, u.tagged, u.first_date, u.last_date
FROM usage u"""

# The same parts over the lines of both post collectors.
EVERYWHERE_CTE = PARSED_CTE.replace(
    "FROM post_lines", "FROM (SELECT * FROM post_lines UNION ALL SELECT * FROM intl_post_lines)")

POST_LANGUAGE_MIX_SQL = "WITH " + EVERYWHERE_CTE + """,
scripts AS (
  SELECT country, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CASE WHEN regexp_matches(letter, '\\p{Latin}') THEN 'latin' WHEN regexp_matches(letter, '\\p{Greek}') THEN 'greek'
              WHEN regexp_matches(letter, '\\p{Cyrillic}') THEN 'cyrillic' ELSE 'other' END AS script
  FROM (SELECT country, date, regexp_extract(word, '\\p{L}') AS letter FROM words)
)
SELECT country, week_start, script, count(*) AS words,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY country, week_start) AS DOUBLE) AS share
FROM scripts GROUP BY country, week_start, script"""

RELATED_HASHTAGS_SQL = "WITH " + PARSED_CTE + """,
numbered AS (SELECT row_number() OVER () AS post, hashtags FROM tagged),
used AS (
  SELECT DISTINCT post, h.hashtag
  FROM numbered, unnest(string_split(regexp_replace(hashtags, '^\\[|\\]$|''', '', 'g'), ', ')) AS h(hashtag)
  WHERE h.hashtag <> ''
),
pairs AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS together
  FROM used a JOIN used b ON a.post = b.post AND a.hashtag <> b.hashtag GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY together DESC, related) AS rank FROM pairs)
SELECT hashtag, CAST(rank AS INTEGER) AS rank, related, together, CAST(together AS DOUBLE) / n AS share
FROM ranked JOIN (SELECT hashtag, count(*) AS n FROM used GROUP BY hashtag) USING (hashtag) WHERE rank <= 10"""

DISTINCTIVE_WORDS_SQL = "WITH " + EVERYWHERE_CTE + """,
seen AS (
  SELECT country, CAST(date_trunc('month', date) AS DATE) AS month, word, count(*) AS a
  FROM words WHERE length(country) = 2 GROUP BY ALL
),
whole AS (SELECT country, month, CAST(sum(a) AS DOUBLE) AS wa FROM seen GROUP BY ALL),
months AS (SELECT month, sum(wa) AS w FROM whole GROUP BY ALL),
both_sides AS (
  SELECT s.country, s.month, s.word, s.a, CAST(t.n - s.a AS BIGINT) AS b, wa, w - wa AS wb
  FROM seen s JOIN (SELECT month, word, sum(a) AS n FROM seen GROUP BY ALL) t USING (month, word)
  JOIN whole USING (country, month) JOIN months USING (month)
),
scored AS (
  SELECT *, round(2 * (a * ln(a / (wa * (a + b) / (wa + wb)))
                       + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (wb * (a + b) / (wa + wb))) END), 6) AS score
  FROM both_sides WHERE wb > 0 AND a * wb > b * wa
)
SELECT country, month, CAST(rank AS INTEGER) AS rank, word, a AS occurrences, b AS elsewhere, score
FROM (SELECT *, row_number() OVER (PARTITION BY country, month ORDER BY score DESC, word) AS rank FROM scored)
WHERE rank <= 10"""
