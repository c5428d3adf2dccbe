"""Reference SQL (DuckDB dialect) for sampling and the three session policies.

Each statement reads the stored table `camera_frames` and states the rule
plainly: sampling by row_number, until-still and gap sessions as islands,
capped sessions by a recursive walk over each camera's moving seconds. The
tests run them in DuckDB and compare with the Spark jobs.
"""

# Latest frame per camera and second; ties by frame id, flag, frame rate.
SAMPLED_FRAMES_CTE = """
frames AS (
    SELECT DISTINCT camera_id, frame_id, event_time, frame_rate, movement
    FROM camera_frames WHERE event_time IS NOT NULL
),
sampled AS (
    SELECT camera_id, date_trunc('second', event_time) AS window_start,
           frame_id, event_time, frame_rate, movement
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY camera_id, date_trunc('second', event_time)
            ORDER BY event_time DESC, frame_id DESC,
                     CASE WHEN movement THEN 2 WHEN NOT movement THEN 1 ELSE 0 END DESC,
                     frame_rate DESC NULLS LAST) AS rn
        FROM frames)
    WHERE rn = 1
)"""

SAMPLE_LATEST_SQL = f"""
WITH {SAMPLED_FRAMES_CTE}
SELECT camera_id, window_start, frame_id, event_time, frame_rate, movement FROM sampled
"""

# Capped sessions: walk each camera's sampled moving seconds in order,
# closing before a frame at or past min(last + 60, start + 120).
CAPPED_SESSIONS_CTE = """
moving AS (
    SELECT camera_id, epoch_us(event_time) // 1000000 AS sec,
           row_number() OVER (PARTITION BY camera_id ORDER BY event_time, frame_id) AS i
    FROM sampled WHERE movement
),
walk AS (
    SELECT camera_id, i, sec AS start, sec AS last FROM moving WHERE i = 1
    UNION ALL
    SELECT m.camera_id, m.i,
           CASE WHEN m.sec >= least(w.last + 60, w.start + 120) THEN m.sec ELSE w.start END,
           m.sec
    FROM walk w JOIN moving m ON m.camera_id = w.camera_id AND m.i = w.i + 1
),
capped AS (
    SELECT camera_id,
           sha256(camera_id || '|capped|' || CAST(start * 1000000 AS VARCHAR)) AS session_id,
           CASE WHEN start + 120 <= max(last) + 60 THEN 'max_duration' ELSE 'inactivity' END
               AS reason,
           to_timestamp(start) AS start_time, to_timestamp(max(last)) AS end_time,
           CAST(max(last) - start AS DOUBLE) AS duration, count(*) AS events_processed
    FROM walk GROUP BY camera_id, start
)"""

SESSIONIZE_CAPPED_SQL = f"""
WITH RECURSIVE {SAMPLED_FRAMES_CTE},
{CAPPED_SESSIONS_CTE}
SELECT * FROM capped
"""

# Until-still sessions: runs of moving samples, cut where a still sample
# follows or where 30 or more whole seconds pass.
UNTIL_STILL_SESSIONS_CTE = """
timeline AS (
    SELECT camera_id, event_time, frame_id, coalesce(movement, false) AS mv,
           epoch_us(event_time) // 1000000 AS sec
    FROM sampled
),
neighbours AS (
    SELECT *, lag(sec) OVER w AS psec, lag(mv) OVER w AS pmv,
              lead(sec) OVER w AS nsec, lead(mv) OVER w AS nmv
    FROM timeline WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, frame_id)
),
runs AS (
    SELECT *, sum(CASE WHEN mv AND NOT (coalesce(pmv, false) AND sec - psec < 30)
                       THEN 1 ELSE 0 END)
              OVER (PARTITION BY camera_id ORDER BY event_time, frame_id
                    ROWS UNBOUNDED PRECEDING) AS run
    FROM neighbours
),
until_still AS (
    SELECT camera_id,
           sha256(camera_id || '|until_still|' || CAST(epoch_us(min(event_time)) AS VARCHAR))
               AS session_id,
           max(CASE WHEN nsec IS NULL OR nsec - sec >= 30 THEN 'inactivity'
                    WHEN NOT nmv THEN 'movement_stopped' END) AS reason,
           min(event_time) AS start_time, max(event_time) AS end_time,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration,
           count(*) AS events_processed
    FROM runs WHERE mv GROUP BY camera_id, run
)"""

SESSIONIZE_UNTIL_STILL_SQL = f"""
WITH {SAMPLED_FRAMES_CTE},
{UNTIL_STILL_SESSIONS_CTE}
SELECT * FROM until_still
"""

# Gap sessions: moving samples grouped while consecutive seconds differ by
# less than 60.
GAP_SESSIONS_SQL = f"""
WITH {SAMPLED_FRAMES_CTE},
moving AS (
    SELECT camera_id, epoch_us(event_time) // 1000000 AS sec, event_time, frame_id
    FROM sampled WHERE movement
),
marked AS (
    SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w >= 60
                   THEN 1 ELSE 0 END AS head
    FROM moving WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, frame_id)
),
islands AS (
    SELECT *, sum(head) OVER (PARTITION BY camera_id ORDER BY event_time, frame_id
                              ROWS UNBOUNDED PRECEDING) AS island
    FROM marked
)
SELECT camera_id,
       sha256(camera_id || '|gap|' || CAST(min(sec) * 1000000 AS VARCHAR)) AS session_id,
       to_timestamp(min(sec)) AS start_time, to_timestamp(max(sec)) AS end_time,
       CAST(max(sec) - min(sec) AS DOUBLE) AS duration, count(*) AS events_processed
FROM islands GROUP BY camera_id, island
"""
