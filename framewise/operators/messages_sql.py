"""Reference SQL (DuckDB dialect) for decoding frame records and the reports on them.

Each statement reads the stored table `frame_records` and states the
decoding rules with DuckDB's JSON functions: the value must be UTF-8 text of
a JSON object with a numeric timestamp, an integer frame_id and a string
frame_bytes in padded standard base64. The tests run them in DuckDB and
compare with the Spark jobs.
"""

# JSON types as DuckDB's json_type spells the numbers.
_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE')"

# Every record with its camera, parsed document, field types and first failing check.
CHECKED_RECORDS_CTE = f"""
raw AS (
    SELECT partition, "offset", "timestamp", key, value,
           coalesce(try(decode(key)), 'video') AS camera_id,
           try(decode(value)) AS txt
    FROM frame_records
),
obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                   THEN txt::JSON END AS doc
    FROM raw
),
fields AS (
    SELECT *,
           json_type(doc, '$.timestamp') AS ts_t,
           json_type(doc, '$.frame_id') AS fid_t,
           json_type(doc, '$.frame_bytes') AS fb_t,
           json_type(doc, '$.frame_rate') AS fr_t,
           json_type(doc, '$.movement') AS mv_t,
           json_extract_string(doc, '$.frame_bytes') AS fb
    FROM obj
),
checked AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN coalesce(ts_t NOT IN {_NUMBER}, true)
          OR NOT coalesce(fid_t = 'BIGINT' OR (fid_t = 'UBIGINT'
                 AND TRY_CAST(json_extract_string(doc, '$.frame_id') AS UBIGINT)
                     <= 9223372036854775807), false)
          OR coalesce(fb_t <> 'VARCHAR', true) THEN 'missing_field'
        WHEN NOT regexp_full_match(fb, '[A-Za-z0-9+/]*={{0,2}}') OR length(fb) % 4 <> 0
            THEN 'bad_base64'
    END AS reason
    FROM fields
),
decoded AS (
    SELECT partition, "offset", camera_id,
           json_extract(doc, '$.frame_id')::BIGINT AS frame_id,
           make_timestamp(CAST(trunc(json_extract(doc, '$.timestamp')::DOUBLE * 1000000.0)
                               AS BIGINT)) AS event_time,
           CASE WHEN fr_t IN {_NUMBER} THEN json_extract(doc, '$.frame_rate')::DOUBLE END
               AS frame_rate,
           from_base64(fb) AS payload,
           CASE WHEN mv_t = 'BOOLEAN' THEN json_extract(doc, '$.movement')::BOOLEAN
                WHEN mv_t IN {_NUMBER} THEN
                    CASE json_extract(doc, '$.movement')::DOUBLE WHEN 1 THEN true WHEN 0 THEN false END
           END AS movement,
           "timestamp", value
    FROM checked WHERE reason IS NULL
)"""

DECODE_FRAME_RECORDS_SQL = f"""
WITH {CHECKED_RECORDS_CTE}
SELECT partition, "offset", camera_id, frame_id, event_time, frame_rate, payload, movement
FROM decoded
"""

QUARANTINE_RECORDS_SQL = f"""
WITH {CHECKED_RECORDS_CTE}
SELECT partition, "offset", camera_id, reason, "timestamp"
FROM checked WHERE reason IS NOT NULL
"""

# Copies of one message: equal camera and value bytes; the first is the earliest delivered.
COPIES_CTE = f"""
{CHECKED_RECORDS_CTE},
copies AS (
    SELECT *,
           row_number() OVER (PARTITION BY camera_id, value
                              ORDER BY "timestamp", partition, "offset") AS rn,
           count(*) OVER (PARTITION BY camera_id, value) AS n
    FROM decoded
)"""

DEDUPE_FRAME_RECORDS_SQL = f"""
WITH {COPIES_CTE}
SELECT partition, "offset", camera_id, frame_id, event_time, frame_rate, payload, movement
FROM copies WHERE rn = 1
"""

DUPLICATE_FRAME_RECORDS_SQL = f"""
WITH {COPIES_CTE}
SELECT camera_id, frame_id, event_time, n AS copies,
       partition AS first_partition, "offset" AS first_offset
FROM copies WHERE rn = 1 AND n >= 2
"""

MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, count(*) AS messages,
       count_if(mv_t IS NULL) AS movement_absent,
       count_if(coalesce(mv_t = 'NULL', false)) AS movement_null,
       count_if(coalesce(mv_t = 'BOOLEAN', false)) AS movement_boolean,
       count_if(coalesce(mv_t IN {_NUMBER}, false)) AS movement_number,
       count_if(coalesce(mv_t NOT IN ('NULL', 'BOOLEAN', 'UBIGINT', 'BIGINT', 'DOUBLE'), false))
           AS movement_other
FROM checked WHERE doc IS NOT NULL
GROUP BY camera_id
"""

INGEST_LAG_SQL = f"""
WITH {CHECKED_RECORDS_CTE},
lags AS (
    SELECT camera_id, CAST(event_time AS DATE) AS day,
           (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag
    FROM decoded
)
SELECT camera_id, day, count(*) AS records, min(lag) AS min_lag, avg(lag) AS mean_lag,
       max(lag) AS max_lag, count_if(lag > 60) AS late
FROM lags GROUP BY camera_id, day
"""

# Watermark W of a record: the greatest event time among decoded records
# with a strictly earlier broker timestamp; late when W is at or past the
# end of the record's one-second window (no delay).
LATE_FRAME_RECORDS_SQL = f"""
WITH {CHECKED_RECORDS_CTE},
marks AS (
    SELECT partition, "offset", camera_id, event_time, epoch_us(event_time) AS et_us,
           max(epoch_us(event_time)) OVER (
               ORDER BY epoch_us("timestamp")
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w_us
    FROM decoded
)
SELECT partition, "offset", camera_id, event_time, make_timestamp(w_us) AS watermark,
       (w_us - et_us) / 1000000.0 AS behind_seconds
FROM marks
WHERE w_us >= (CAST(floor(et_us / 1000000.0) AS BIGINT) + 1) * 1000000
"""

# Raw frame payload: 6-byte header of big-endian uint16 height, width and
# channels, then height * width * channels pixel bytes.
FRAMES_CTE = f"""
{CHECKED_RECORDS_CTE},
headers AS (
    SELECT partition, "offset", camera_id, payload, octet_length(payload) AS size,
           CASE WHEN octet_length(payload) >= 6 THEN hex(payload) END AS hx
    FROM decoded
),
framed AS (
    SELECT *,
           ('0x' || substr(hx, 1, 4))::INTEGER AS h,
           ('0x' || substr(hx, 5, 4))::INTEGER AS w,
           ('0x' || substr(hx, 9, 4))::INTEGER AS c
    FROM headers
),
frames AS (
    SELECT partition, "offset", camera_id,
           CASE WHEN c = 3 AND size - 6 = h * w * c THEN h END AS height,
           CASE WHEN c = 3 AND size - 6 = h * w * c THEN w END AS width,
           CASE WHEN c = 3 AND size - 6 = h * w * c THEN c END AS nChannels,
           CASE WHEN c = 3 AND size - 6 = h * w * c THEN unhex(substr(hx, 13)) END AS data,
           CASE WHEN coalesce(c = 3 AND size - 6 = h * w * c, false) THEN NULL
                ELSE 'bad_frame' END AS error
    FROM framed
)"""

DECODE_FRAMES_SQL = f"""
WITH {FRAMES_CTE}
SELECT partition, "offset", height, width, nChannels, data, error FROM frames
"""

CAMERA_CATALOG_SQL = f"""
WITH {FRAMES_CTE},
per AS (
    SELECT camera_id, count(*) AS records, count_if(reason IS NOT NULL) AS rejected
    FROM checked GROUP BY camera_id
),
good AS (
    SELECT camera_id, min(event_time) AS first_time, max(event_time) AS last_time,
           min(frame_rate) AS min_rate, max(frame_rate) AS max_rate,
           count(DISTINCT CASE WHEN frame_id = 0 THEN event_time END) AS runs
    FROM decoded GROUP BY camera_id
),
sizes AS (
    SELECT camera_id, height, width,
           row_number() OVER (PARTITION BY camera_id
                              ORDER BY count(*) DESC, height DESC, width DESC) AS rn
    FROM frames WHERE error IS NULL
    GROUP BY camera_id, height, width
)
SELECT per.camera_id, records, rejected, first_time, last_time, min_rate, max_rate,
       coalesce(runs, 0) AS runs, height, width
FROM per
LEFT JOIN good USING (camera_id)
LEFT JOIN (SELECT * FROM sizes WHERE rn = 1) s USING (camera_id)
"""

# The flag consumer: decoded records sampled per camera and second (greatest
# event time, frame id, partition, offset), then capped sessions by the flag.
def _flag_sessions_sql() -> str:
    from framewise.operators.sessions_sql import CAPPED_SESSIONS_CTE

    return f"""
WITH RECURSIVE {CHECKED_RECORDS_CTE},
sampled AS (
    SELECT camera_id, event_time, frame_id, movement
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY camera_id, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT)
            ORDER BY event_time DESC, frame_id DESC, partition DESC, "offset" DESC) AS rn
        FROM decoded)
    WHERE rn = 1
),
{CAPPED_SESSIONS_CTE}
SELECT * FROM capped
"""


FLAG_SESSIONS_BATCH_SQL = _flag_sessions_sql()


def plain_double_sql(x: str) -> str:
    """DuckDB expression writing double `x` as its shortest plain decimal.

    DuckDB already prints the shortest round-trip digits, but with an
    exponent for very large or small values; those are rewritten by moving
    the decimal point. At least one digit follows the point.
    """
    s = f"CAST({x} AS VARCHAR)"
    a = f"ltrim({s}, '-')"
    m = f"split_part({a}, 'e', 1)"
    k = f"CAST(split_part({a}, 'e', 2) AS INTEGER)"
    ip = f"split_part({m}, '.', 1)"
    digits = f"({ip} || CASE WHEN contains({m}, '.') THEN split_part({m}, '.', 2) ELSE '' END)"
    pos = f"(length({ip}) + {k})"
    plain = (f"CASE WHEN {pos} >= length({digits}) "
             f"THEN {digits} || repeat('0', {pos} - length({digits})) || '.0' "
             f"WHEN {pos} <= 0 THEN '0.' || repeat('0', -{pos}) || {digits} "
             f"ELSE substr({digits}, 1, {pos}) || '.' || substr({digits}, {pos} + 1) END")
    return (f"CASE WHEN NOT contains({s}, 'e') THEN {s} "
            f"ELSE CASE WHEN starts_with({s}, '-') THEN '-' ELSE '' END || {plain} END")


DESCRIBE_FRAMES_SQL = f"""
WITH {CHECKED_RECORDS_CTE}
SELECT partition, "offset", CAST(octet_length(payload) AS BIGINT) AS payload_bytes,
       'Received Frame ' || CAST(frame_id AS VARCHAR)
       || ' (fps=' || coalesce({plain_double_sql('frame_rate')}, 'None')
       || ') at ' || {plain_double_sql("json_extract(decode(value)::JSON, '$.timestamp')::DOUBLE")}
       || ' with shape (' || CAST(octet_length(payload) AS VARCHAR) || ',)' AS description
FROM decoded
"""
