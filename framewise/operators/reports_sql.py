"""Reference SQL (DuckDB dialect) for the camera reports, built on the session CTEs.

Times are UTC: DuckDB views are read with TimeZone set to UTC.
"""

from framewise.operators.sessions_sql import (CAPPED_SESSIONS_CTE, SAMPLED_FRAMES_CTE,
                                              UNTIL_STILL_SESSIONS_CTE)

FILTER_MOVING_SQL = """
SELECT camera_id, frame_id, event_time, frame_rate, movement FROM camera_frames WHERE movement
"""

DEDUPE_CAMERA_FRAMES_SQL = """
SELECT DISTINCT camera_id, frame_id, event_time, frame_rate, movement FROM camera_frames
"""

HOURLY_MOTION_PROFILE_SQL = f"""
WITH {SAMPLED_FRAMES_CTE}
SELECT camera_id, CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS sampled_seconds, count(*) FILTER (WHERE movement) AS moving_seconds,
       count(*) FILTER (WHERE movement) / count(*) AS moving_share
FROM sampled GROUP BY 1, 2
"""

BUSIEST_CAMERAS_SQL = f"""
WITH {SAMPLED_FRAMES_CTE},
per AS (SELECT camera_id, count(*) AS moving_seconds FROM sampled WHERE movement GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY moving_seconds DESC, encode(camera_id) ASC) AS INTEGER)
           AS rank, camera_id, moving_seconds
FROM per ORDER BY rank LIMIT 10
"""

CAMERA_DAILY_ACTIVITY_SQL = f"""
WITH RECURSIVE {SAMPLED_FRAMES_CTE},
{CAPPED_SESSIONS_CTE},
daily AS (
    SELECT camera_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) AS sampled_seconds, count(*) FILTER (WHERE movement) AS moving_seconds
    FROM sampled GROUP BY 1, 2),
sess AS (
    SELECT camera_id, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) AS sessions, sum(duration) AS session_seconds
    FROM capped GROUP BY 1, 2)
SELECT d.camera_id, d.day, d.sampled_seconds, d.moving_seconds,
       coalesce(s.sessions, 0) AS sessions, coalesce(s.session_seconds, 0.0) AS session_seconds
FROM daily d LEFT JOIN sess s ON s.camera_id = d.camera_id AND s.day = d.day
"""

_BOTH_POLICIES = f"""
WITH RECURSIVE {SAMPLED_FRAMES_CTE},
{CAPPED_SESSIONS_CTE},
{UNTIL_STILL_SESSIONS_CTE},
both_policies AS (
    SELECT 'capped' AS policy, * FROM capped
    UNION ALL
    SELECT 'until_still' AS policy, * FROM until_still)"""

SESSION_REASON_MIX_SQL = f"""
{_BOTH_POLICIES}
SELECT camera_id, policy, reason, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY camera_id, policy) AS share,
       avg(duration) AS mean_duration
FROM both_policies GROUP BY camera_id, policy, reason
"""

DURATION_DISTRIBUTION_SQL = f"""
{_BOTH_POLICIES},
policies AS (SELECT * FROM (VALUES ('capped'), ('until_still')) t(policy))
SELECT p.policy, count(b.duration) AS count, sum(b.duration) AS sum, min(b.duration) AS min,
       max(b.duration) AS max, avg(b.duration) AS mean
FROM policies p LEFT JOIN both_policies b ON b.policy = p.policy GROUP BY p.policy
"""

SESSION_COUNTERS_SQL = f"""
WITH RECURSIVE {SAMPLED_FRAMES_CTE},
{CAPPED_SESSIONS_CTE}
SELECT (SELECT count(*) FROM sampled WHERE movement) AS events_received,
       (SELECT coalesce(sum(events_processed), 0) FROM capped) AS events_processed,
       (SELECT count(*) FROM capped) AS sessions_processed
"""

SESSION_GAPS_SQL = f"""
WITH RECURSIVE {SAMPLED_FRAMES_CTE},
{CAPPED_SESSIONS_CTE}
SELECT camera_id, session_id, start_time,
       lag(end_time) OVER w AS previous_end,
       (epoch_us(start_time) - epoch_us(lag(end_time) OVER w)) / 1e6 AS gap_seconds
FROM capped WINDOW w AS (PARTITION BY camera_id ORDER BY start_time)
"""

CAMERA_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT camera_id, event_time FROM camera_frames WHERE event_time IS NOT NULL),
p AS (SELECT camera_id, lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) AS prev,
             event_time FROM t)
SELECT camera_id, prev AS silence_start, event_time AS silence_end,
       (epoch_us(event_time) - epoch_us(prev)) / 1e6 AS seconds
FROM p WHERE epoch_us(event_time) - epoch_us(prev) > 60000000
"""

# Per camera and UTC day: distinct frame times, the seconds they cover, and
# the silences over a minute, each split at midnight between its days.
CAMERA_UPTIME_DAILY_SQL = """
WITH t AS (SELECT DISTINCT camera_id, event_time FROM camera_frames WHERE event_time IS NOT NULL),
daily AS (
    SELECT camera_id, CAST(event_time AS DATE) AS day, count(*) AS frames,
           count(DISTINCT epoch_us(event_time) // 1000000) AS covered_seconds,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM t GROUP BY camera_id, CAST(event_time AS DATE)
),
p AS (SELECT camera_id, epoch_us(lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time)) AS s,
             epoch_us(event_time) AS e FROM t),
sil AS (SELECT camera_id, s, e, (e - s) / 1e6 AS seconds FROM p WHERE e - s > 60000000),
touched AS (
    SELECT camera_id, s, e, seconds, d, s // 86400000000 AS d0,
           least(e, (d + 1) * 86400000000) - greatest(s, d * 86400000000) AS o
    FROM sil, LATERAL generate_series(s // 86400000000, e // 86400000000) AS g(d)
),
silent AS (
    SELECT camera_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
           count(*) FILTER (WHERE d = d0) AS silences, sum(o) / 1e6 AS silent_seconds,
           max(seconds) FILTER (WHERE d = d0) AS longest_silence
    FROM touched WHERE o > 0 GROUP BY camera_id, d
)
SELECT camera_id, day, coalesce(frames, 0) AS frames, coalesce(covered_seconds, 0) AS covered_seconds,
       first_time, last_time, coalesce(silences, 0) AS silences,
       coalesce(silent_seconds, 0.0) AS silent_seconds, longest_silence
FROM daily FULL OUTER JOIN silent USING (camera_id, day)
"""

# Sweep over each site's capped session starts (+1) and ends (-1), starts
# first at equal times; a period runs while two or more are open.
SESSION_OVERLAP_BY_SITE_SQL = f"""
WITH RECURSIVE {SAMPLED_FRAMES_CTE},
{CAPPED_SESSIONS_CTE},
spans AS (
    SELECT regexp_replace(camera_id, '-[0-9]+\\z', '') AS site, camera_id,
           epoch_us(start_time) AS s, epoch_us(end_time) AS e
    FROM capped
),
events AS (
    SELECT site, camera_id, s AS t, 0 AS k, 1 AS d FROM spans
    UNION ALL
    SELECT site, camera_id, e AS t, 1 AS k, -1 AS d FROM spans
),
counted AS (
    SELECT *, sum(d) OVER (PARTITION BY site ORDER BY t, k, camera_id ROWS UNBOUNDED PRECEDING) AS c
    FROM events
),
flagged AS (SELECT *, d = 1 AND c = 2 AS begin FROM counted),
numbered AS (
    SELECT *, sum(CASE WHEN begin THEN 1 ELSE 0 END)
              OVER (PARTITION BY site ORDER BY t, k, camera_id ROWS UNBOUNDED PRECEDING) AS period
    FROM flagged
)
SELECT site, make_timestamp(min(t)) AS start_time, make_timestamp(max(t)) AS end_time,
       (max(t) - min(t)) / 1e6 AS duration, max(c) AS peak_cameras,
       count(*) FILTER (WHERE d = 1) + 1 AS sessions
FROM numbered WHERE c - d >= 2 OR begin
GROUP BY site, period
"""

LABEL_SESSION_FRAMES_SQL = f"""
WITH RECURSIVE {SAMPLED_FRAMES_CTE},
{CAPPED_SESSIONS_CTE.replace("capped AS (", "unused AS (")}
SELECT m.camera_id, s.event_time, s.frame_id,
       sha256(m.camera_id || '|capped|' || CAST(w.start * 1000000 AS VARCHAR)) AS session_id
FROM walk w
JOIN moving m ON m.camera_id = w.camera_id AND m.i = w.i
JOIN (SELECT camera_id, event_time, frame_id,
             row_number() OVER (PARTITION BY camera_id ORDER BY event_time, frame_id) AS i
      FROM sampled WHERE movement) s ON s.camera_id = m.camera_id AND s.i = m.i
"""
