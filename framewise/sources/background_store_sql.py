"""Reference SQL (DuckDB dialect) for the background table as the pixel jobs load it."""

BACKGROUND_STORE_SQL = """
SELECT camera_id, captured_at,
       background.height AS height, background.width AS width,
       background.nChannels AS nChannels, background.data AS data,
       coalesce(camera_id IS NOT NULL AND captured_at IS NOT NULL
                AND background.height IS NOT NULL AND background.width IS NOT NULL
                AND background.nChannels IS NOT NULL AND background.data IS NOT NULL
                AND background.nChannels = 1
                AND octet_length(background.data) = CAST(background.height AS BIGINT)
                    * background.width * background.nChannels, false) AS valid
FROM backgrounds
"""
