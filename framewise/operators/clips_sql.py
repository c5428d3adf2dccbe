"""Reference SQL (DuckDB dialect) for clip frames, the clip catalogue and clip validation."""

CLIP_CATALOG_SQL = """
SELECT path, camera_id, frame_rate,
       CASE WHEN height * width * nChannels > 0
            THEN CAST(floor(length / (height * width * nChannels)) AS BIGINT) END AS frame_count,
       CASE WHEN frame_rate IS NOT NULL AND frame_rate != 0 AND height * width * nChannels > 0
            THEN floor(length / (height * width * nChannels)) / frame_rate END AS duration,
       CASE WHEN frame_rate IS NOT NULL AND frame_rate != 0 THEN 1.0 / frame_rate END
           AS frame_interval
FROM clips
"""

CLIP_VALIDATION_SQL = """
WITH firsts AS (
    SELECT camera_id, content, arg_min(path, (modificationTime, path)) AS first_path
    FROM clips WHERE length > 0 GROUP BY camera_id, content)
SELECT c.path, c.length = 0 AS empty,
       (c.height * c.width * c.nChannels = 0
        OR c.length % nullif(c.height * c.width * c.nChannels, 0) != 0) AS partial_frame,
       (c.frame_rate IS NULL OR c.frame_rate <= 0) AS bad_frame_rate,
       CASE WHEN f.first_path != c.path THEN f.first_path END AS duplicate_of
FROM clips c LEFT JOIN firsts f ON f.camera_id = c.camera_id AND f.content = c.content
"""

# Frame k of a clip is bytes [k * size, (k + 1) * size) of its content, for
# every complete frame; hex digits stand for the bytes, two per byte.
EXTRACT_CLIP_FRAMES_SQL = """
WITH sized AS (
    SELECT *, CAST(height AS BIGINT) * width * nChannels AS size FROM clips
),
counted AS (
    SELECT *, CASE WHEN size > 0 THEN octet_length(content) // size ELSE 0 END AS frames
    FROM sized WHERE content IS NOT NULL
)
SELECT path, camera_id, k AS frame_id,
       CASE WHEN frame_rate IS NOT NULL AND frame_rate != 0
            THEN make_timestamp(epoch_us(clip_start)
                                + CAST(trunc(k / frame_rate * 1000000.0) AS BIGINT)) END
           AS event_time,
       frame_rate, height, width, nChannels,
       unhex(substr(hex(content), 2 * k * size + 1, 2 * size)) AS pixels
FROM counted, LATERAL generate_series(0, frames - 1) AS t(k)
WHERE frames > 0
"""
