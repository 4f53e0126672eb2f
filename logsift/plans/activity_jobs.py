"""Jobs over the activity logs and the answer key of known insider activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import activity as act
from logsift.operators import sequences as seq
from logsift.sources.tables import read_logs, read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.unified_events(read_logs(spark, data_dir), read_table(spark, data_dir, "answer_keys"))


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.risky_chunks(_events(spark, data_dir))


def answer_key_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flagged (source, id) pairs of the five log kinds."""
    return act.flagged_ids(read_table(spark, data_dir, "answer_keys"))


def flagged_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log kind: answer-key rows, distinct flagged ids, and flagged ids present in that log
    (all five kinds, zero-filled)."""
    return act.flagged_counts_by_source(read_table(spark, data_dir, "answer_keys"),
                                        read_logs(spark, data_dir))


def unified_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled, encoded row per event of the five logs: parsed time, day, hour, action code,
    token and flag."""
    return _events(spark, data_dir)


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that a user did on each day with flagged events, with the object touched, for investigation."""
    return act.incident_timeline(read_logs(spark, data_dir), read_table(spark, data_dir, "gateway_log"),
                                 read_table(spark, data_dir, "answer_keys"))


def action_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user-day's action codes in time order, comma-joined."""
    return seq.action_sequences(_events(spark, data_dir))


def labelled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user-day's (token, flag) pairs in time order."""
    return seq.labelled_sequences(_events(spark, data_dir))


def risky_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: distinct chunks of 32 labelled tokens per user-day with danger."""
    return _chunks(spark, data_dir)


def chunk_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct chunks as flat text rows with their danger, user and day left out."""
    return seq.chunk_text(_chunks(spark, data_dir))


def action_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sliding windows of ten codes per user-day; the window ending at the last code is
    not made."""
    return seq.code_windows(_events(spark, data_dir))


def action_windows_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sliding windows of ten codes per user-day, the last window included."""
    return seq.code_windows(_events(spark, data_dir), include_last=True)


def padded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct windows of five codes per user-day; shorter days give one zero-padded window."""
    return seq.padded_windows(_events(spark, data_dir), 5)


def user_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of 32 (token, flag) pairs over each user's whole history, with danger;
    repeats kept."""
    return seq.all_chunks(_events(spark, data_dir), ["user"])


def user_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sliding windows of ten codes over each user's whole history."""
    return seq.code_windows(_events(spark, data_dir), ["user"])


def all_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chunk of 32 (token, flag) pairs per user-day, repeats kept, with danger."""
    return seq.all_chunks(_events(spark, data_dir))


def sequence_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest, shortest and mean length of the user-day code sequences."""
    return seq.sequence_length_stats(_events(spark, data_dir))


def daily_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum events per user-day."""
    return seq.daily_activity_stats(_events(spark, data_dir))


def running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event, its user-day's codes up to and including its second."""
    return seq.running_history(_events(spark, data_dir))


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How surprising each user-day is after the user's earlier days; needs no answer key."""
    return seq.unusual_days(act.encode_events(act.log_events(read_logs(spark, data_dir))))


def exposure_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and machines that flagged events could have compromised, and from when."""
    return act.exposure_spread(_events(spark, data_dir))


def sort_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled user-day sequences in user, then day order."""
    return seq.sort_sequences(seq.labelled_sequences(_events(spark, data_dir)))


def preview_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty risky chunks by user, day and chunk number; prints the table's schema."""
    return seq.preview(_chunks(spark, data_dir), ["user", "day", "chunk_no"], 20, show_schema=True)


def user_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user-day: events, flagged events, distinct chunks and the highest chunk danger."""
    return seq.user_day_risk(_events(spark, data_dir))


def top_risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most flagged events, ranked."""
    return seq.top_risky_users(_events(spark, data_dir), 10)


def scenario_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answer-key file: rows, flagged events found, users and days covered."""
    keys = read_table(spark, data_dir, "answer_keys")
    events = act.unified_events(read_logs(spark, data_dir), keys)
    return act.scenario_coverage(keys, events)


def orphan_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer-key entries of a known kind whose id is in no row of that kind's log."""
    return act.orphan_answer_keys(read_table(spark, data_dir, "answer_keys"), read_logs(spark, data_dir))


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids found in two or more rows of a log, with copies and whether the copies agree."""
    return act.repeated_events(read_logs(spark, data_dir))


def bad_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of events whose date is missing or not a real month-first time."""
    return act.bad_event_dates(read_logs(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and flagged events per action-hour token."""
    return seq.token_counts(_events(spark, data_dir))


def danger_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct risky chunks per danger value."""
    return seq.danger_histogram(_chunks(spark, data_dir))


def approx_sequence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per user-day."""
    return seq.approx_length_quantiles(_events(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct active users per day (HyperLogLog++)."""
    return seq.approx_distinct_users_per_day(_events(spark, data_dir))


def unknown_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and logon activity values that map to no action code, with counts."""
    return act.unknown_activities(read_logs(spark, data_dir))


def flagged_day_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and flags, in order, of the user-days that hold a flagged event."""
    return seq.flagged_day_sequences(_events(spark, data_dir))


def user_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly activity profile of every user, with the off-hours share."""
    return seq.user_hour_profile(_events(spark, data_dir))


def chunk_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each risky chunk as a zero-padded 32-wide token vector with a binary target."""
    return seq.chunk_vectors(_chunks(spark, data_dir))


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch number of every chunk in each of 20 seeded shuffles into batches of 20."""
    vectors = seq.chunk_vectors(_chunks(spark, data_dir))
    return seq.shuffled_batches(vectors, ["user", "day", "chunk_no"], epochs=20, batch_size=20)


# ------------------------------------------------------------ reference SQL
# Plain SQL statements of what the jobs above compute, written independently
# of the DataFrame code (window functions instead of bucketed positions) and
# used by the tests to check them. Table names are the source table names.

EVENTS_CTE = """
raw AS (
  SELECT 'logon' AS source, id, date, "user", pc, activity FROM logon_log
  UNION ALL SELECT 'device', id, date, "user", pc, activity FROM device_log
  UNION ALL SELECT 'email', id, date, "user", pc, NULL FROM email_log
  UNION ALL SELECT 'file', id, date, "user", pc, NULL FROM file_log
  UNION ALL SELECT 'http', id, date, "user", pc, NULL FROM http_log),
ev AS (SELECT DISTINCT * FROM raw),
enc AS (
  SELECT source, id, date, "user", pc, activity AS word,
    CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(date, '%m/%d/%Y %H:%M:%S') END AS ts,
    CAST(CASE source WHEN 'email' THEN 3 WHEN 'file' THEN 4 WHEN 'http' THEN 5
      WHEN 'device' THEN CASE activity WHEN 'Connect' THEN 1 WHEN 'Disconnect' THEN 2 END
      WHEN 'logon' THEN CASE activity WHEN 'Logon' THEN 6 WHEN 'Logoff' THEN 7 END END AS INTEGER) AS code
  FROM ev),
keys AS (SELECT DISTINCT source, id FROM answer_keys
         WHERE source IN ('logon', 'device', 'email', 'file', 'http')),
lab AS (
  SELECT e.source, e.id, e."user", e.pc, e.ts, CAST(e.ts AS DATE) AS day,
    CAST(hour(e.ts) AS INTEGER) AS hour, e.code AS activity,
    CAST(e.code * 24 + hour(e.ts) AS INTEGER) AS feature,
    CAST(CASE WHEN k.id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM enc e LEFT JOIN keys k ON e.source = k.source AND e.id = k.id),
seqd AS (
  SELECT *, row_number() OVER (PARTITION BY "user", day ORDER BY ts, id, source) AS pos
  FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL),
ch AS (
  SELECT "user", day, CAST((pos - 1) // 32 + 1 AS INTEGER) AS chunk_no,
    list({'feature': feature, 'label': label} ORDER BY pos) AS features,
    CAST(sum(label) AS BIGINT) AS danger
  FROM seqd GROUP BY "user", day, (pos - 1) // 32),
dch AS (
  SELECT "user", day, min(chunk_no) AS chunk_no, features, min(danger) AS danger
  FROM ch GROUP BY "user", day, features),
coded AS (
  SELECT "user", day, activity,
    row_number() OVER (PARTITION BY "user", day ORDER BY ts, id, source) AS pos,
    count(*) OVER (PARTITION BY "user", day) AS len
  FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL AND activity IS NOT NULL)
"""

ANSWER_KEY_ROUTING_SQL = """
SELECT DISTINCT source, id FROM answer_keys
WHERE source IN ('logon', 'device', 'email', 'file', 'http')
"""

FLAGGED_COUNTS_BY_SOURCE_SQL = """
WITH kinds(source) AS (VALUES ('logon'), ('device'), ('email'), ('file'), ('http')),
present AS (
  SELECT 'logon' AS source, id FROM logon_log UNION SELECT 'device', id FROM device_log
  UNION SELECT 'email', id FROM email_log UNION SELECT 'file', id FROM file_log
  UNION SELECT 'http', id FROM http_log),
k AS (SELECT source, count(*) AS key_rows, count(DISTINCT id) AS flagged_ids
      FROM answer_keys GROUP BY source),
m AS (SELECT a.source, count(*) AS matched_ids
      FROM (SELECT DISTINCT source, id FROM answer_keys) a JOIN present p USING (source, id)
      GROUP BY a.source)
SELECT kinds.source, coalesce(k.key_rows, 0)::BIGINT AS key_rows,
  coalesce(k.flagged_ids, 0)::BIGINT AS flagged_ids, coalesce(m.matched_ids, 0)::BIGINT AS matched_ids
FROM kinds LEFT JOIN k USING (source) LEFT JOIN m USING (source)
"""

UNIFIED_ACTIVITY_LOG_SQL = f"""
WITH {EVENTS_CTE}
SELECT source, id, "user", pc, ts, day, hour, activity, feature, label FROM lab
"""

INCIDENT_TIMELINE_SQL = f"""
WITH {EVENTS_CTE}, objects AS (
  SELECT DISTINCT 'logon' AS source, id, activity AS object FROM logon_log
  UNION ALL SELECT DISTINCT 'device', id, activity FROM device_log
  UNION ALL SELECT DISTINCT 'email', id, "to" FROM email_log
  UNION ALL SELECT DISTINCT 'file', id, filename FROM file_log
  UNION ALL SELECT DISTINCT 'http', id, url FROM http_log
), entries AS (
  SELECT source, id, "user", pc, ts, day, label, object FROM lab JOIN objects USING (source, id)
  UNION ALL
  SELECT DISTINCT 'gateway', CAST(log_id AS VARCHAR), "user", NULL, "at", CAST("at" AS DATE), 0, target FROM gateway_log
)
SELECT "user", day, row_number() OVER (PARTITION BY "user", day ORDER BY ts, id, source) AS position,
  ts, source, id, pc, object, label AS flagged
FROM entries WHERE "user" IS NOT NULL AND ts IS NOT NULL
QUALIFY max(label) OVER (PARTITION BY "user", day) = 1
"""

ACTION_SEQUENCES_SQL = f"""
WITH {EVENTS_CTE}
SELECT "user", day,
  coalesce(array_to_string(list(activity ORDER BY ts, id, source)
                           FILTER (WHERE activity IS NOT NULL), ','), '') AS actions
FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL GROUP BY "user", day
"""

LABELLED_SEQUENCES_SQL = f"""
WITH {EVENTS_CTE}
SELECT "user", day, list({{'feature': feature, 'label': label}} ORDER BY ts, id, source) AS time_seq
FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL GROUP BY "user", day
"""

SORT_SEQUENCES_SQL = LABELLED_SEQUENCES_SQL + " ORDER BY \"user\", day"

RISKY_CHUNKS_SQL = f"""
WITH {EVENTS_CTE}
SELECT "user", day, chunk_no, features, danger FROM dch
"""

ALL_CHUNKS_SQL = f"""
WITH {EVENTS_CTE}
SELECT "user", day, chunk_no, features, danger FROM ch
"""

CHUNK_TEXT_EXPORT_SQL = f"""
WITH {EVENTS_CTE}
SELECT '[' || coalesce(array_to_string(list_transform(features,
         lambda x: '{{' || coalesce(CAST(x.feature AS VARCHAR), 'null') || ', ' || CAST(x.label AS VARCHAR) || '}}'),
         ', '), '') || ']' AS features, danger
FROM dch
"""

PREVIEW_CHUNKS_SQL = RISKY_CHUNKS_SQL + " ORDER BY \"user\", day, chunk_no LIMIT 20"

DANGER_HISTOGRAM_SQL = f"""
WITH {EVENTS_CTE}
SELECT danger, count(*) AS chunks FROM dch GROUP BY danger
"""

USER_CHUNKS_SQL = f"""
WITH {EVENTS_CTE},
useq AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY ts, id, source) AS upos
         FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL)
SELECT "user", CAST((upos - 1) // 32 + 1 AS INTEGER) AS chunk_no,
  list({{'feature': feature, 'label': label}} ORDER BY upos) AS features,
  CAST(sum(label) AS BIGINT) AS danger
FROM useq GROUP BY "user", (upos - 1) // 32
"""


def _windows_sql(n: int, group: str, include_last: bool) -> str:
    last = f"len - {n} + {1 if include_last else 0}"
    order_part = "PARTITION BY \"user\"" + (", day" if group == "day" else "")
    keys = "\"user\", day" if group == "day" else "\"user\""
    return f"""
WITH {EVENTS_CTE},
c AS (SELECT {keys}, activity,
        row_number() OVER ({order_part} ORDER BY ts, id, source) AS p,
        count(*) OVER ({order_part}) AS len
      FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL AND activity IS NOT NULL),
w AS (SELECT {keys}, p, len,
        list(activity) OVER ({order_part} ORDER BY p ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS win
      FROM c)
SELECT DISTINCT {keys}, array_to_string(win, ',') AS actions FROM w WHERE p <= {last}
"""


ACTION_WINDOWS_SQL = _windows_sql(10, "day", False)
ACTION_WINDOWS_INCLUSIVE_SQL = _windows_sql(10, "day", True)
USER_WINDOWS_SQL = _windows_sql(10, "user", False)

PADDED_WINDOWS_SQL = f"""
WITH {EVENTS_CTE},
w AS (SELECT "user", day, pos, len,
        list(activity) OVER (PARTITION BY "user", day ORDER BY pos
                             ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS win
      FROM coded)
SELECT DISTINCT "user", day, array_to_string(win, ',') AS actions FROM w WHERE len >= 5 AND pos <= len - 4
UNION ALL
SELECT "user", day, repeat('0,', 5 - count(*)) || array_to_string(list(activity ORDER BY pos), ',')
FROM coded GROUP BY "user", day HAVING count(*) < 5
"""

SEQUENCE_LENGTH_STATS_SQL = f"""
WITH {EVENTS_CTE},
l AS (SELECT count(activity) AS n FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL GROUP BY "user", day)
SELECT CAST(max(n) AS INTEGER) AS max_len, CAST(min(n) AS INTEGER) AS min_len, avg(n) AS mean_len FROM l
"""

DAILY_ACTIVITY_STATS_SQL = f"""
WITH {EVENTS_CTE},
l AS (SELECT count(*) AS n FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL GROUP BY "user", day)
SELECT avg(n) AS mean_events, CAST(min(n) AS BIGINT) AS min_events, CAST(max(n) AS BIGINT) AS max_events FROM l
"""

RUNNING_HISTORY_SQL = f"""
WITH {EVENTS_CTE},
s AS (SELECT * FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL)
SELECT a.source, a.id,
  coalesce(list(b.activity ORDER BY b.ts, b.id, b.source) FILTER (WHERE b.activity IS NOT NULL), []) AS history
FROM s a JOIN s b ON a."user" = b."user" AND a.day = b.day AND b.ts <= a.ts
GROUP BY a.source, a.id
"""

USER_DAY_RISK_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT "user", day, count(*) AS events, CAST(sum(label) AS BIGINT) AS flagged
      FROM seqd GROUP BY "user", day),
c AS (SELECT "user", day, count(*) AS chunks, max(danger) AS max_danger FROM dch GROUP BY "user", day)
SELECT d."user", d.day, d.events, d.flagged, c.chunks, c.max_danger
FROM d JOIN c ON d."user" = c."user" AND d.day = c.day
"""

TOP_RISKY_USERS_SQL = f"""
WITH {EVENTS_CTE},
t AS (SELECT "user", CAST(sum(label) AS BIGINT) AS flagged, count(*) AS events
      FROM lab WHERE "user" IS NOT NULL GROUP BY "user")
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, events DESC, "user") AS INTEGER) AS rank,
  "user", flagged, events
FROM t ORDER BY rank LIMIT 10
"""

SCENARIO_COVERAGE_SQL = f"""
WITH {EVENTS_CTE},
k AS (SELECT * FROM answer_keys WHERE source IN ('logon', 'device', 'email', 'file', 'http')),
r AS (SELECT key_file, count(*) AS key_rows FROM k GROUP BY key_file),
f AS (SELECT DISTINCT k.key_file, l.source, l.id, l."user", l.day
      FROM k JOIN lab l ON k.source = l.source AND k.id = l.id),
c AS (SELECT key_file, count(*) AS flagged_events, count(DISTINCT "user") AS users,
        count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
      FROM f GROUP BY key_file)
SELECT r.key_file, r.key_rows, coalesce(c.flagged_events, 0) AS flagged_events,
  coalesce(c.users, 0) AS users, coalesce(c.days, 0) AS days, c.first_day, c.last_day
FROM r LEFT JOIN c ON r.key_file = c.key_file
"""

ORPHAN_ANSWER_KEYS_SQL = """
WITH present AS (
  SELECT 'logon' AS source, id FROM logon_log UNION SELECT 'device', id FROM device_log
  UNION SELECT 'email', id FROM email_log UNION SELECT 'file', id FROM file_log
  UNION SELECT 'http', id FROM http_log)
SELECT a.source, a.id, count(*) AS key_rows
FROM answer_keys a
WHERE a.source IN ('logon', 'device', 'email', 'file', 'http')
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.source = a.source AND p.id = a.id)
GROUP BY a.source, a.id
"""

REPEATED_EVENTS_SQL = """
WITH r AS (
  SELECT 'logon' AS source, id, count(*) AS copies, count(DISTINCT (id, date, "user", pc, activity)) AS v
    FROM logon_log GROUP BY id
  UNION ALL SELECT 'device', id, count(*), count(DISTINCT (id, date, "user", pc, activity))
    FROM device_log GROUP BY id
  UNION ALL SELECT 'email', id, count(*),
    count(DISTINCT (id, date, "user", pc, "to", cc, bcc, "from", size, attachments, content))
    FROM email_log GROUP BY id
  UNION ALL SELECT 'file', id, count(*), count(DISTINCT (id, date, "user", pc, filename, content))
    FROM file_log GROUP BY id
  UNION ALL SELECT 'http', id, count(*), count(DISTINCT (id, date, "user", pc, url, content))
    FROM http_log GROUP BY id)
SELECT source, id, copies, v = 1 AS identical FROM r WHERE copies >= 2
"""

BAD_EVENT_DATES_SQL = f"""
WITH {EVENTS_CTE}
SELECT source, id, date FROM enc WHERE ts IS NULL
"""

TOKEN_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT feature, count(*) AS events, CAST(sum(label) AS BIGINT) AS flagged
FROM lab WHERE feature IS NOT NULL GROUP BY feature
"""

UNKNOWN_ACTIVITIES_SQL = f"""
WITH {EVENTS_CTE}
SELECT source, word AS activity, count(*) AS events
FROM enc WHERE source IN ('device', 'logon') AND code IS NULL GROUP BY source, word
"""

FLAGGED_DAY_SEQUENCES_SQL = f"""
WITH {EVENTS_CTE}
SELECT "user", day,
  coalesce(array_to_string(list(activity ORDER BY ts, id, source)
                           FILTER (WHERE activity IS NOT NULL), ','), '') AS actions,
  array_to_string(list(label ORDER BY ts, id, source), ',') AS flags,
  CAST(sum(label) AS BIGINT) AS flagged
FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL GROUP BY "user", day HAVING sum(label) > 0
"""

USER_HOUR_PROFILE_SQL = f"""
WITH {EVENTS_CTE},
h AS (SELECT "user", hour, count(*) AS n FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL
      GROUP BY "user", hour)
SELECT "user", sum(n) AS events,
  list_transform(range(24), lambda x: coalesce(map_from_entries(list(struct_pack(k := hour, v := n)))[x], 0)) AS by_hour,
  sum(CASE WHEN hour < 6 OR hour >= 20 THEN n ELSE 0 END) / sum(n) AS off_hours_share
FROM h GROUP BY "user"
"""

CHUNK_FEATURE_VECTORS_SQL = f"""
WITH {EVENTS_CTE}
SELECT "user", day, chunk_no,
  CAST(list_concat(list_transform(range(32 - len(features)), lambda x: 0),
                   list_transform(features, lambda x: coalesce(x.feature, 0))) AS FLOAT[]) AS features,
  CAST(CASE WHEN danger > 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM dch
"""

UNUSUAL_USER_DAYS_SQL = f"""
WITH {EVENTS_CTE},
e AS (SELECT "user", day, feature FROM lab WHERE "user" IS NOT NULL AND feature IS NOT NULL),
scored AS (
  SELECT "user", day,
    (SELECT count(*) FROM e p WHERE p."user" = e."user" AND p.day < e.day) AS past,
    (SELECT count(*) FROM e p WHERE p."user" = e."user" AND p.day < e.day AND p.feature = e.feature) AS alike
  FROM e)
SELECT "user", day, count(*) AS events, max(past) AS past, avg(-ln((1 + alike) / (168 + past))) AS surprise
FROM scored GROUP BY "user", day
"""
