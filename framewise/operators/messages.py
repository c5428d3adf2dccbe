"""Frame messages: decoding broker records, quarantine, re-encoding, duplicates.

A record of the frame topic is (key, value, topic, partition, offset,
timestamp, timestampType). The value is UTF-8 JSON with `timestamp` (epoch
seconds), `frame_id`, `frame_rate`, `frame_bytes` (standard base64 of a raw
frame) and an optional `movement` flag spelled true/false or 1/0.

Parsing uses Spark's VARIANT type, so the JSON type of every field is known
(a string "1" is not the number 1) without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.session import cut_lineage, new_output_dir

DEFAULT_CAMERA = "video"
MAX_RECORD_BYTES = 5_242_880

DECODED_COLUMNS = ["partition", "offset", "camera_id", "frame_id", "event_time", "frame_rate",
                   "payload", "movement"]

# JSON types as schema_of_variant spells them.
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
# Standard base64: RFC 4648 alphabet, '=' padding only at the end. `\z` is
# the very end of the text; Java's `$` would also match before a final newline.
_BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"


def camera_of(key: Column) -> Column:
    """Camera id from a record key: UTF-8 with invalid bytes replaced; null means 'video'."""
    return F.coalesce(F.make_valid_utf8(key.cast("string")), F.lit(DEFAULT_CAMERA))


def _kind(v: Column, field: str) -> Column:
    """JSON type of a top-level field: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def parse_records(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record with its parsed fields and the first reason it cannot be decoded.

    Adds camera_id, ts_value (the message's timestamp number), frame_id,
    event_time, frame_rate, payload, movement, movement_kind and reason
    (null for records that decode). Jobs that need no pixels ask for no payload,
    which is then checked but not decoded; they get its length, payload_bytes,
    and its first six bytes, head.
    """
    text = F.col("value").cast("string")
    r = records.select("*", camera_of(F.col("key")).alias("camera_id"),
                       F.when(F.is_valid_utf8(text), text).alias("_text"))
    # Parsing inside a one-element explode materialises the variant once per
    # record: filters on the parsed fields cannot be pushed below a generator,
    # so the JSON is never parsed a second time for a predicate.
    # The parser ignores what follows a value. Parsed as the first of two array
    # elements, a text is only valid if the second one comes next: its own
    # checksum, which it can't hold itself.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    r = r.select("*", F.explode(F.array(F.try_parse_json(
        F.concat(F.lit("["), F.col("_text"), F.lit(","), F.crc32("value").cast("string"), F.lit("]"))))).alias("_pair"))
    whole = (F.try_variant_get("_pair", "$[1]", "bigint") == F.crc32("value")) & F.rtrim(F.col("_text"), F.lit(" \t\r\n")).endswith("}")
    r = r.select("*", F.when(whole, F.variant_get("_pair", "$[0]", "variant")).alias("_v"))
    r = r.select(
        "*",
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("_is_object"),
        _kind(F.col("_v"), "timestamp").alias("_ts_kind"),
        _kind(F.col("_v"), "frame_id").alias("_fid_kind"),
        _kind(F.col("_v"), "frame_bytes").alias("_fb_kind"),
        _kind(F.col("_v"), "frame_rate").alias("_fr_kind"),
        _kind(F.col("_v"), "movement").alias("_mv_kind"),
        F.try_variant_get("_v", "$.frame_bytes", "string").alias("_fb"),
    )
    ts = F.try_variant_get("_v", "$.timestamp", "double")
    fid = F.try_variant_get("_v", "$.frame_id", "bigint")
    fb = F.col("_fb")
    fields_ok = (F.coalesce(F.col("_ts_kind").rlike(_NUMERIC), F.lit(False)) & ts.isNotNull()
                 & F.coalesce(F.col("_fid_kind").rlike(_INTEGER), F.lit(False)) & fid.isNotNull()
                 & F.coalesce(F.col("_fb_kind") == "STRING", F.lit(False)))
    b64_ok = (fb.rlike(_BASE64) & (F.length(fb) % 4 == 0))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_is_object"), F.lit("bad_json"))
              .when(~fields_ok, F.lit("missing_field"))
              .when(~b64_ok, F.lit("bad_base64")))
    # A column of its own: the struct below uses the reason several times, and a
    # generator would check all characters of the payload again for each.
    r = r.select("*", reason.alias("_reason"))
    reason = F.col("_reason")
    mv_num = F.try_variant_get("_v", "$.movement", "double")
    movement = (F.when(F.col("_mv_kind") == "BOOLEAN",
                       F.try_variant_get("_v", "$.movement", "boolean"))
                .when(F.col("_mv_kind").rlike(_NUMERIC),
                      F.when(mv_num == 1, F.lit(True)).when(mv_num == 0, F.lit(False))))
    movement_kind = (F.when(F.col("_mv_kind").isNull(), F.lit("absent"))
                     .when(F.col("_mv_kind") == "VOID", F.lit("null"))
                     .when(F.col("_mv_kind") == "BOOLEAN", F.lit("boolean"))
                     .when(F.col("_mv_kind").rlike(_NUMERIC), F.lit("number"))
                     .otherwise(F.lit("other")))
    frame_rate = F.when(F.col("_fr_kind").rlike(_NUMERIC),
                        F.try_variant_get("_v", "$.frame_rate", "double"))
    micros = (ts * F.lit(1_000_000.0)).try_cast("bigint")
    parsed = F.struct(
        F.col("_is_object").alias("is_object"),
        reason.alias("reason"),
        ts.alias("ts_value"),
        fid.alias("frame_id"),
        F.timestamp_micros(micros).alias("event_time"),
        frame_rate.alias("frame_rate"),
        *([F.when(reason.isNull(), F.unbase64(fb)).alias("payload")] if with_payload else [
            # Four characters stand for three bytes; each `=` at the end for one less.
            F.when(reason.isNull(), F.length(fb) / 4 * 3 - F.length(fb) + F.length(F.rtrim(fb, F.lit("="))))
            .cast("bigint").alias("payload_bytes"),
            F.when(reason.isNull(), F.unbase64(F.substring(fb, 1, 8))).alias("head")]),
        movement.alias("movement"),
        F.when(F.col("_is_object"), movement_kind).alias("movement_kind"),
    )
    # The derived fields are built once in a second generator, so a filter on
    # `reason` reads a materialised value instead of re-running the checks.
    out = (r.select(*records.columns, "camera_id", F.explode(F.array(parsed)).alias("_p"))
           .select(*records.columns, "camera_id", "_p.*"))
    return out


def decode_frame_records(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """Typed frame messages of the records that decode, one row per record."""
    return (parse_records(records, with_payload).where(F.col("reason").isNull())
            .select(*[c for c in DECODED_COLUMNS if with_payload or c != "payload"]))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the first failing check and broker time."""
    return (parse_records(records, with_payload=False).where(F.col("reason").isNotNull())
            .select("partition", "offset", "camera_id", "reason", "timestamp"))


def index_records(records: DataFrame) -> DataFrame:
    """Every record parsed once, into a narrow table without payloads.

    Jobs choose records by this table and then read only the payloads they need,
    with `with_payloads`.
    """
    columns = [c for c in DECODED_COLUMNS if c != "payload"]
    return cut_lineage(parse_records(records, with_payload=False)
                       .select(*columns, "reason", "timestamp", "payload_bytes", "head"))


def with_payloads(chosen: DataFrame, records: DataFrame) -> DataFrame:
    """Chosen rows of an index with the payloads of their records.

    Payloads of other records are not decoded. A small choice is broadcast, so
    the records stay where they are; for a large one Spark filters them by
    partition and offset before they are moved.
    """
    payload = F.unbase64(F.variant_get(F.parse_json(F.col("value").cast("string")), "$.frame_bytes", "string"))
    return (chosen.join(records.select("partition", "offset", "value"), ["partition", "offset"])
            .select(*chosen.columns, payload.alias("payload")))


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded messages without their payload, and quarantined rejects, of the same records.

    The records are parsed once, into a narrow table that both results read.
    """
    parsed = index_records(records)
    return (parsed.where(F.col("reason").isNull()).drop("reason", "timestamp"),
            parsed.where(F.col("reason").isNotNull())
            .select("partition", "offset", "camera_id", "reason", "timestamp"))


# What tells copies of a message: the camera with the digest and length of the value bytes.
COPY_KEY = ["camera_id", "digest", "length"]


def _with_digest(records: DataFrame) -> DataFrame:
    return records.select("*", F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("length"))


def _copies(records: DataFrame) -> DataFrame:
    """Messages sent more than once: their copy key, number of copies, first delivery, id and time.

    Only digests are grouped, combined on the map side, so no value bytes are
    shuffled and a message resent many times never gathers in one task.
    """
    parsed = parse_records(_with_digest(records), with_payload=False).where(F.col("reason").isNull())
    # frame_id and event_time are functions of the value bytes, so any copy's are the group's.
    return (parsed.groupBy(*COPY_KEY)
            .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
                 F.count(F.lit(1)).alias("copies"),
                 F.any_value("frame_id").alias("frame_id"),
                 F.any_value("event_time").alias("event_time"))
            .where(F.col("copies") >= 2))


def first_copies(records: DataFrame) -> DataFrame:
    """The first copy delivered of each decodable message, without its payload.

    Messages are grouped by the digest of their bytes, combined on the map side.
    """
    parsed = parse_records(_with_digest(records), with_payload=False).where(F.col("reason").isNull())
    same = ["frame_id", "event_time", "payload_bytes", "head"]  # functions of the bytes
    return (parsed.groupBy(*COPY_KEY)
            .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
                 *[F.any_value(c).alias(c) for c in same])
            .select("first.partition", "first.offset", "camera_id", *same))


def dedupe_frame_records(records: DataFrame) -> DataFrame:
    """Decoded messages with resent copies removed, keeping the first copy delivered.

    The copy keys of resent messages are written as a table first, so that its
    size is known when the records are joined with it: a small one is broadcast
    and the records stay where they are.
    """
    spark = records.sparkSession
    path = new_output_dir(spark, "resent-messages")
    _copies(records).select(*COPY_KEY, "first").write.parquet(path)
    resent = spark.read.parquet(path)
    keyed = _with_digest(records).withColumn("camera_id", camera_of(F.col("key")))
    first = (keyed.join(resent, COPY_KEY)
             .where(F.col("first").eqNullSafe(F.struct("timestamp", "partition", "offset")))
             .dropDuplicates(COPY_KEY))
    kept = keyed.join(resent, COPY_KEY, "left_anti").select(*records.columns) \
        .unionByName(first.select(*records.columns))
    return decode_frame_records(kept)


def duplicate_frame_records(records: DataFrame) -> DataFrame:
    """Messages sent more than once: equal camera and value bytes on several records."""
    return _copies(records).select("camera_id", "frame_id", "event_time", "copies",
                                   F.col("first.partition").alias("first_partition"),
                                   F.col("first.offset").alias("first_offset"))


def describe_frames(records: DataFrame) -> DataFrame:
    """One line per decoded message with its id, rate, time and payload size."""
    from framewise.functions.text import plain_double

    parsed = parse_records(records, with_payload=False).where(F.col("reason").isNull())
    size = F.col("payload_bytes")
    rate = F.coalesce(plain_double(F.col("frame_rate")), F.lit("None"))
    text = F.format_string("Received Frame %d (fps=%s) at %s with shape (%d,)",
                           F.col("frame_id"), rate, plain_double(F.col("ts_value")), size)
    return parsed.select("partition", "offset", size.alias("payload_bytes"),
                         text.alias("description"))


def encode_messages(frames: DataFrame, id_cols: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Re-encode decoded frames as (key, value) records, the inverse of decoding.

    The timestamp is written as an exact decimal of the event time; frame_bytes
    is base64 with padding and without line breaks; movement is written only
    when it is known.
    """
    ts = (F.unix_micros("event_time").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    b64 = F.translate(F.base64("payload"), "\r\n", "")
    opts = {"ignoreNullFields": "false"}
    base = [ts.alias("timestamp"), F.col("frame_id"), F.col("frame_rate"), b64.alias("frame_bytes")]
    value = (F.when(F.col("movement").isNull(), F.to_json(F.struct(*base), opts))
             .otherwise(F.to_json(F.struct(*base, F.col("movement")), opts)))
    return frames.select(*id_cols, F.encode(F.col("camera_id"), "UTF-8").alias("key"),
                         F.encode(value, "UTF-8").alias("value"))


def message_field_census(records: DataFrame) -> DataFrame:
    """Per camera, how producers spell the optional movement field."""
    parsed = parse_records(records, with_payload=False).where(F.col("is_object"))
    k = F.col("movement_kind")
    return (parsed.groupBy("camera_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(k == "absent").alias("movement_absent"),
                 F.count_if(k == "null").alias("movement_null"),
                 F.count_if(k == "boolean").alias("movement_boolean"),
                 F.count_if(k == "number").alias("movement_number"),
                 F.count_if(k == "other").alias("movement_other")))


def ingest_lag(records: DataFrame) -> DataFrame:
    """Delivery delay from frame time to broker time per camera and UTC day."""
    from framewise.operators.reports import utc_day

    d = decode_frame_records_with_time(records)
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    return (d.withColumn("lag", lag)
            .groupBy("camera_id", utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("lag").alias("min_lag"),
                 F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"),
                 F.count_if(F.col("lag") > 60).alias("late")))


def decode_frame_records_with_time(records: DataFrame) -> DataFrame:
    """Decoded messages without their payload, with the record's broker timestamp."""
    return (parse_records(records, with_payload=False).where(F.col("reason").isNull())
            .select(*[c for c in DECODED_COLUMNS if c != "payload"], "timestamp"))


def late_frame_records(records: DataFrame, delay_seconds: float = 0.0) -> DataFrame:
    """Records whose one-second window the watermark had passed when they arrived.

    W is the greatest event time among decoded records with a strictly
    earlier broker timestamp; a record is late when W - delay is at or after
    the end of its window.

    W is a running maximum over broker time. Records are first reduced to
    one row per distinct broker timestamp, combined on the map side, so a
    burst delivered at one instant never gathers in one task. The running
    maximum over those rows runs per broker second (at most a million
    distinct microseconds each), and the maximum before each second is
    carried within its hour and between hours through per-second and
    per-hour summaries, whose sizes grow with the time span, not the data.
    """
    d = cut_lineage(decode_frame_records_with_time(records).select(
        "partition", "offset", "camera_id", "event_time",
        F.unix_micros("timestamp").alias("ts_us"), F.unix_micros("event_time").alias("et_us")))
    per_ts = (d.groupBy("ts_us").agg(F.max("et_us").alias("m"))
              .withColumn("sec", F.floor(F.col("ts_us") / F.lit(1_000_000)))
              .withColumn("hour", F.floor(F.col("ts_us") / F.lit(3_600_000_000))))
    before = (Window.unboundedPreceding, -1)
    in_sec = per_ts.withColumn(
        "in_sec", F.max("m").over(Window.partitionBy("sec").orderBy("ts_us").rowsBetween(*before)))
    secs = per_ts.groupBy("hour", "sec").agg(F.max("m").alias("sec_max"))
    in_hour = secs.select(
        "sec", F.max("sec_max").over(
            Window.partitionBy("hour").orderBy("sec").rowsBetween(*before)).alias("in_hour"))
    hours = (secs.groupBy("hour").agg(F.max("sec_max").alias("hour_max"))
             .select("hour", F.max("hour_max").over(
                 Window.orderBy("hour").rowsBetween(*before)).alias("before_hour")))
    marks = (in_sec.join(in_hour, "sec").join(hours, "hour")
             .select("ts_us", F.greatest("in_sec", "in_hour", "before_hour").alias("w_us")))
    delay_us = int(round(delay_seconds * 1_000_000))
    mark = F.col("w_us") - F.lit(delay_us)
    window_end = (F.floor(F.col("et_us") / F.lit(1_000_000)) + 1) * F.lit(1_000_000)
    late = d.join(marks, "ts_us").withColumn("mark_us", mark).where(F.col("mark_us") >= window_end)
    return late.select("partition", "offset", "camera_id", "event_time",
                       F.timestamp_micros("mark_us").alias("watermark"),
                       ((F.col("mark_us") - F.col("et_us")) / F.lit(1e6)).alias("behind_seconds"))
