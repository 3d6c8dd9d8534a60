"""Building blocks of the DuckDB reference SQL that states, independently of
Spark, what several jobs return.  Each job's full statement is a top-level
constant in its own module; these fragments spell the shared parts (date
parsing, the prepared device table, segments, feature tables) once.

The statements read the raw tables as views named ``users``, ``sessions``,
``iaps`` and ``spendevents``.
"""

from __future__ import annotations

_D2 = r"'^\d{1,2}/\d{1,2}/\d{2}$'"
_D4 = r"'^\d{1,2}/\d{1,2}/\d{4}$'"
_TS = r"'^(\d{1,2}/\d{1,2}/(\d{2}|\d{4})) (\d{1,2}):(\d{2})$'"


def date_sql(x: str) -> str:
    """DuckDB expression parsing M/D/YY (20YY) or M/D/YYYY text to a DATE."""
    return (
        f"(CASE WHEN regexp_matches({x}, {_D2}) "
        f"THEN CAST(try_strptime(regexp_replace({x}, '/([0-9]{{2}})$', '/20\\1'), '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_matches({x}, {_D4}) THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)"
    )


def ts_sql(x: str) -> str:
    """DuckDB expression parsing M/D/YY H:MM text to a TIMESTAMP."""
    day = date_sql(f"regexp_extract({x}, {_TS}, 1)")
    hour = f"TRY_CAST(regexp_extract({x}, {_TS}, 3) AS INTEGER)"
    minute = f"TRY_CAST(regexp_extract({x}, {_TS}, 4) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_matches({x}, {_TS}) AND {day} IS NOT NULL AND {hour} <= 23 AND {minute} <= 59 "
        f"THEN CAST({day} AS TIMESTAMP) + to_hours({hour}) + to_minutes({minute}) END)"
    )


PREPARED_USERS = f"""
pu AS (
  SELECT udid, {date_sql('install_date')} AS install_date, coalesce(lang, 'NA') AS lang,
         CASE WHEN country IS NULL OR country IN ('', '_C', '_P', '_U', '15') THEN 'NA' ELSE country END AS country,
         hw_ver, coalesce(os_ver, 'NA') AS os_ver, split_part(hw_ver, ',', 1) AS hw_ever_type
  FROM users)"""

SEGMENTS = PREPARED_USERS + """,
seg AS (
  SELECT DISTINCT pu.*,
         CASE WHEN udid IN (SELECT udid FROM iaps WHERE udid IS NOT NULL) THEN 'Converted'
              WHEN udid IN (SELECT udid FROM spendevents WHERE udid IS NOT NULL) THEN 'Potential'
              ELSE 'No Converted' END AS status
  FROM pu)"""

ACTIVE_SESSIONS = f"""
act AS (
  SELECT udid, {date_sql('date')} AS date FROM sessions
  WHERE udid IS NOT NULL AND {date_sql('date')} IS NOT NULL)"""

FEATURES = SEGMENTS + f""",
sr AS (SELECT udid, count(*) AS sessions_n, min({date_sql('date')}) AS first_date,
              max({date_sql('date')}) AS last_date
       FROM sessions WHERE udid IS NOT NULL GROUP BY udid),
er AS (SELECT udid, CAST(sum(amount) AS BIGINT) AS total_amount, count(*) AS spend_count,
              min({date_sql('date')}) AS spend_first_date, max({date_sql('date')}) AS spend_last_date
       FROM spendevents WHERE udid IS NOT NULL GROUP BY udid),
pr AS (SELECT udid, CAST(sum(rev) AS BIGINT) AS total_rev, count(*) AS iaps_count,
              min({date_sql('date')}) AS iaps_first_date, max({date_sql('date')}) AS iaps_last_date
       FROM iaps WHERE udid IS NOT NULL GROUP BY udid),
feat AS (
  SELECT seg.*, sr.sessions_n, sr.first_date, sr.last_date,
         er.total_amount, er.spend_count, er.spend_first_date, er.spend_last_date,
         CAST(sr.last_date - sr.first_date AS INTEGER) AS sessions_day,
         CAST(er.spend_last_date - er.spend_first_date AS INTEGER) AS spend_day,
         CAST(sr.first_date - seg.install_date AS INTEGER) AS active_day,
         pr.total_rev, pr.iaps_count, pr.iaps_first_date, pr.iaps_last_date,
         CAST(pr.iaps_first_date - sr.first_date AS INTEGER) AS pay_day
  FROM seg LEFT JOIN sr USING (udid) LEFT JOIN er USING (udid) LEFT JOIN pr USING (udid))"""

POTENTIAL_COLUMNS = (
    "udid, install_date, lang, country, hw_ver, os_ver, hw_ever_type, status, sessions_n, first_date, "
    "last_date, total_amount, spend_count, spend_first_date, spend_last_date, sessions_day, spend_day, active_day"
)
CONVERTED_COLUMNS = POTENTIAL_COLUMNS + ", total_rev, iaps_count, iaps_first_date, iaps_last_date, pay_day"

CHAPTER_MEAN = "(SELECT avg(CAST(chapter AS DOUBLE)) FROM spendevents)"


def chapter_label_sql(x: str) -> str:
    """Chapter written rounded to 6 places without trailing zeros or point."""
    return f"regexp_replace(regexp_replace(CAST(CAST(round({x}, 6) AS DECIMAL(38,6)) AS VARCHAR), '0+$', ''), '\\.$', '')"


PREPARED_SPEND = f"""
pe AS (
  SELECT udid, {ts_sql('ts')} AS ts, {date_sql('date')} AS date, story,
         CASE WHEN chapter > 80 THEN {CHAPTER_MEAN} ELSE CAST(chapter AS DOUBLE) END AS chapter,
         spendtype, amount
  FROM spendevents),
pe2 AS (SELECT *, story || '_' || {chapter_label_sql('chapter')} AS story_chapter FROM pe)"""

SEGMENT_EVENTS = SEGMENTS + "," + PREPARED_SPEND + """,
sev AS (
  SELECT seg.status, pe2.udid, pe2.date, pe2.story, pe2.chapter, pe2.spendtype, pe2.amount, pe2.story_chapter
  FROM pe2 JOIN (SELECT DISTINCT udid, status FROM seg WHERE status IN ('Potential', 'Converted')) seg
    ON pe2.udid = seg.udid)"""
