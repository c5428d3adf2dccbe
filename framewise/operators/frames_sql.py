"""Reference SQL (DuckDB dialect) for pairing decoded frames with saved backgrounds.

The statements read the stored tables `frame_records` and `backgrounds`:
frames are decoded as in `messages_sql`, then left-joined to the background
with exactly the same camera id. The tests run them in DuckDB and compare
with the Spark jobs.
"""

from framewise.operators.messages_sql import FRAMES_CTE

# Each decoded frame with its background, whether it fits and the first
# reason it cannot be compared with it.
PAIRED_CTE = f"""
{FRAMES_CTE},
paired AS (
    SELECT f.partition, f."offset", f.camera_id, f.error AS frame_error,
           b.camera_id IS NOT NULL AS has_background,
           b.background.height AS background_height,
           b.background.width AS background_width,
           coalesce(f.error IS NULL AND b.camera_id IS NOT NULL
                    AND b.background.nChannels = 1
                    AND b.background.height = f.height AND b.background.width = f.width
                    AND octet_length(b.background.data) = f.height * f.width, false) AS fits
    FROM frames f LEFT JOIN backgrounds b ON b.camera_id = f.camera_id
),
motion_errors AS (
    SELECT *, CASE WHEN frame_error IS NOT NULL THEN frame_error
                   WHEN NOT has_background THEN 'no_background'
                   WHEN NOT fits THEN 'background_size' END AS error
    FROM paired
)"""

ATTACH_BACKGROUND_SQL = f"""
WITH {PAIRED_CTE}
SELECT partition, "offset", camera_id, background_height, background_width, fits
FROM paired
"""

BACKGROUND_COVERAGE_SQL = f"""
WITH {PAIRED_CTE}
SELECT camera_id, count(*) AS frames,
       count_if(error IS NULL) AS usable,
       count_if(coalesce(error = 'bad_frame', false)) AS bad_frame,
       count_if(coalesce(error = 'no_background', false)) AS no_background,
       count_if(coalesce(error = 'background_size', false)) AS background_size,
       bool_or(has_background) AS has_background
FROM motion_errors
GROUP BY camera_id
"""
