"""Reports over edge-device frames and their sessions.

All of them start from `camera_frames` (camera_id, frame_id, event_time,
frame_rate, movement), sample it to one frame per camera and second, and
summarise samples or sessions per camera, hour or day. Times are bucketed
arithmetically in UTC so that the session time zone does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.ordered import lag_by_bucket, time_bucket
from framewise.operators import sessions as S
from framewise.operators.sampling import sample_camera_frames
from framewise.session import cut_lineage

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts) -> F.Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
                              * F.lit(MICROS_PER_HOUR))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts) -> F.Column:
    """Hour of the day, 0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def filter_moving(frames: DataFrame, flag: str = "movement") -> DataFrame:
    """Rows whose flag is true; false and null are dropped, repeats kept.

    In a consumer this belongs after sampling, never ahead of a streaming
    sessionizer: still frames close sessions and advance event time.
    """
    return frames.where(F.col(flag) == F.lit(True))


def dedupe_camera_frames(frames: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column with nulls equal."""
    return frames.dropDuplicates()


def camera_daily_activity(frames: DataFrame) -> DataFrame:
    """Sampled and moving seconds per camera and UTC day, with capped sessions started."""
    sampled = sample_camera_frames(frames)
    daily = (sampled.groupBy("camera_id", utc_day(F.col("event_time")).alias("day"))
             .agg(F.count(F.lit(1)).alias("sampled_seconds"),
                  F.count_if(F.col("movement") == F.lit(True)).alias("moving_seconds")))
    sess = (S.sessionize_capped(sampled)
            .groupBy("camera_id", utc_day(F.col("start_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("session_seconds")))
    j = daily.join(sess, ["camera_id", "day"], "left")
    return j.select("camera_id", "day", "sampled_seconds", "moving_seconds",
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    F.coalesce("session_seconds", F.lit(0.0)).alias("session_seconds"))


def both_policies(sampled: DataFrame) -> DataFrame:
    """Capped and until-still sessions of the same samples, tagged by policy."""
    capped = S.sessionize_capped(sampled).withColumn("policy", F.lit("capped"))
    still = S.sessionize_until_still(sampled).withColumn("policy", F.lit("until_still"))
    return capped.unionByName(still)


def session_reason_mix(frames: DataFrame) -> DataFrame:
    """Per camera and policy, how many sessions end for each reason, and their share."""
    sess = both_policies(sample_camera_frames(frames))
    per = (sess.groupBy("camera_id", "policy", "reason")
           .agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration").alias("mean_duration")))
    totals = per.groupBy("camera_id", "policy").agg(F.sum("sessions").alias("all_sessions"))
    return (per.join(totals, ["camera_id", "policy"])
            .select("camera_id", "policy", "reason", "sessions",
                    (F.col("sessions") / F.col("all_sessions")).alias("share"),
                    "mean_duration"))


def busiest_cameras(frames: DataFrame, top: int = 10) -> DataFrame:
    """The `top` cameras by seconds of movement, ties by camera id in byte order."""
    sampled = sample_camera_frames(frames)
    per = (sampled.where(F.col("movement") == F.lit(True))
           .groupBy("camera_id").agg(F.count(F.lit(1)).alias("moving_seconds")))
    # orderBy + limit plans a per-partition top-k merged on one task, so only
    # `top` rows per partition ever move.
    best = per.orderBy(F.col("moving_seconds").desc(), F.col("camera_id").asc()).limit(top)
    w = Window.orderBy(F.col("moving_seconds").desc(), F.col("camera_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "camera_id", "moving_seconds")


def hourly_motion_profile(frames: DataFrame) -> DataFrame:
    """Share of sampled seconds with movement per camera and UTC hour of the day."""
    sampled = sample_camera_frames(frames)
    per = (sampled.groupBy("camera_id", utc_hour_of_day(F.col("event_time")).alias("hour_of_day"))
           .agg(F.count(F.lit(1)).alias("sampled_seconds"),
                F.count_if(F.col("movement") == F.lit(True)).alias("moving_seconds")))
    return per.withColumn("moving_share", F.col("moving_seconds") / F.col("sampled_seconds"))


def session_gaps(frames: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Time from each capped session's previous session end to its start."""
    sess = S.sessionize_capped(sample_camera_frames(frames))
    sess = sess.withColumn("_b", time_bucket(F.col("start_time"), bucket_seconds))
    with_prev = lag_by_bucket(sess, "camera_id", "_b", ["start_time"], ["end_time"])
    return with_prev.select(
        "camera_id", "session_id", "start_time", F.col("prev_end_time").alias("previous_end"),
        ((F.unix_micros("start_time") - F.unix_micros("prev_end_time")) / F.lit(1e6))
        .alias("gap_seconds"))


def camera_silences(frames: DataFrame, min_seconds: int = 60,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Periods longer than `min_seconds` in which a camera delivered no frame."""
    times = (frames.where(F.col("event_time").isNotNull())
             .select("camera_id", "event_time").distinct()
             .withColumn("_b", time_bucket(F.col("event_time"), bucket_seconds)))
    with_prev = lag_by_bucket(times, "camera_id", "_b", ["event_time"], ["event_time"])
    gap_us = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    return (with_prev.where(gap_us > F.lit(min_seconds * 1_000_000))
            .select("camera_id", F.col("prev_event_time").alias("silence_start"),
                    F.col("event_time").alias("silence_end"),
                    (gap_us / F.lit(1e6)).alias("seconds")))


def camera_uptime_daily(frames: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Per camera and UTC day: how much of the day frames cover, and the silences.

    Over distinct event times: frames counts them, covered_seconds the whole
    seconds holding at least one, first_time and last_time bound them.
    Silences are those of `camera_silences`; silences counts the ones that
    start that day, longest_silence is the greatest of them, and
    silent_seconds is the part of every silence that falls inside the day,
    so a silence over midnight is split between its days. Days with no frame
    that lie inside a silence get a row with zero frames. Frames are
    combined per second before they are counted per day, so a busy camera is
    spread over its seconds.
    """
    us = F.unix_micros("event_time")
    # One shuffle by (camera, second): each second's distinct times are
    # gathered into a set on the map side and merged after the shuffle. A
    # set holds the distinct times of one camera and second, so it is
    # bounded by the frame rate (and by the million microseconds of a second).
    per_sec = (frames.where(F.col("event_time").isNotNull())
               .groupBy("camera_id", F.floor(us / F.lit(1_000_000)).alias("_sec"))
               .agg(F.size(F.collect_set("event_time")).alias("_n"),
                    F.min("event_time").alias("_first"), F.max("event_time").alias("_last")))
    daily = (per_sec.groupBy("camera_id", utc_day(F.col("_first")).alias("day"))
             .agg(F.sum("_n").cast("bigint").alias("frames"),
                  F.count(F.lit(1)).alias("covered_seconds"),
                  F.min("_first").alias("first_time"), F.max("_last").alias("last_time")))
    sil = camera_silences(frames, min_seconds)
    start_us, end_us = F.unix_micros("silence_start"), F.unix_micros("silence_end")
    first_day = F.floor(start_us / F.lit(MICROS_PER_DAY))
    last_day = F.floor(end_us / F.lit(MICROS_PER_DAY))
    # One row per day a silence touches: at most its length in days.
    days = sil.select("camera_id", "seconds", start_us.alias("_s"), end_us.alias("_e"),
                      first_day.alias("_d0"),
                      F.explode(F.sequence(first_day, last_day)).alias("_d"))
    overlap = (F.least(F.col("_e"), (F.col("_d") + 1) * F.lit(MICROS_PER_DAY))
               - F.greatest(F.col("_s"), F.col("_d") * F.lit(MICROS_PER_DAY)))
    starts_here = F.col("_d") == F.col("_d0")
    silent = (days.withColumn("_o", overlap).where(F.col("_o") > 0)
              .groupBy("camera_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"))
              .agg(F.count_if(starts_here).alias("silences"),
                   (F.sum("_o") / F.lit(1e6)).alias("silent_seconds"),
                   F.max(F.when(starts_here, F.col("seconds"))).alias("longest_silence")))
    j = daily.join(silent, ["camera_id", "day"], "full")
    return j.select("camera_id", "day",
                    F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames"),
                    F.coalesce("covered_seconds", F.lit(0)).cast("bigint").alias("covered_seconds"),
                    "first_time", "last_time",
                    F.coalesce("silences", F.lit(0)).cast("bigint").alias("silences"),
                    F.coalesce("silent_seconds", F.lit(0.0)).alias("silent_seconds"),
                    "longest_silence")


# A camera id's site is the id without its trailing '-<number>'.
SITE_SUFFIX = r"-[0-9]+\z"


def camera_site(camera: F.Column) -> F.Column:
    """Site of a camera: its id without a trailing '-' and digits."""
    return F.regexp_replace(camera, SITE_SUFFIX, "")


def site_overlaps(sessions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Periods in which two or more cameras of one site have a session open at once.

    Sessions are closed intervals [start_time, end_time]. A sweep over each
    site's session starts (+1) and ends (-1), in time order with starts
    before ends at equal times, keeps a running count of open sessions; a
    period runs from the start that lifts the count to two until the end
    that drops it back to one. Sessions of one camera never overlap, so the
    count is a count of cameras. No pairs of sessions are formed: the
    running count is computed per (site, hour bucket), with the count open
    at each bucket's start carried in from a per-bucket summary, and
    periods are numbered the same way.
    """
    s = sessions.select("camera_id", camera_site(F.col("camera_id")).alias("site"),
                        F.unix_micros("start_time").alias("_s"),
                        F.unix_micros("end_time").alias("_e"))
    ev = (s.select("site", "camera_id", F.explode(F.array(
              F.struct(F.col("_s").alias("t"), F.lit(0).alias("k"), F.lit(1).alias("d")),
              F.struct(F.col("_e").alias("t"), F.lit(1).alias("k"), F.lit(-1).alias("d"))))
              .alias("_v"))
          .select("site", "camera_id", "_v.*")
          .withColumn("b", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000))))
    before = Window.partitionBy("site").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    open_at = (ev.groupBy("site", "b").agg(F.sum("d").alias("_tot"))
               .select("site", "b", F.coalesce(F.sum("_tot").over(before), F.lit(0))
                       .alias("_open")))
    w = (Window.partitionBy("site", "b").orderBy("t", "k", "camera_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    c = (ev.join(open_at, ["site", "b"])
         .withColumn("c", F.col("_open") + F.sum("d").over(w))
         .withColumn("begin", (F.col("d") == 1) & (F.col("c") == 2))
         .withColumn("_nb", F.sum(F.col("begin").cast("int")).over(w)))
    # The counted events feed both the per-bucket begin totals and the periods.
    c = cut_lineage(c)
    begins_before = (c.groupBy("site", "b").agg(F.max("_nb").alias("_bt"))
                     .select("site", "b", F.coalesce(F.sum("_bt").over(before), F.lit(0))
                             .alias("_pb")))
    inside = c.where((F.col("c") - F.col("d") >= 2) | F.col("begin"))
    periods = (inside.join(begins_before, ["site", "b"])
               .withColumn("period", F.col("_pb") + F.col("_nb"))
               .groupBy("site", "period")
               .agg(F.min("t").alias("_t0"), F.max("t").alias("_t1"),
                    F.max("c").alias("peak_cameras"),
                    (F.count_if(F.col("d") == 1) + 1).alias("sessions")))
    return periods.select(
        "site", F.timestamp_micros("_t0").alias("start_time"),
        F.timestamp_micros("_t1").alias("end_time"),
        ((F.col("_t1") - F.col("_t0")) / F.lit(1e6)).alias("duration"),
        F.col("peak_cameras").cast("bigint").alias("peak_cameras"),
        F.col("sessions").cast("bigint").alias("sessions"))


def approx_duration_quantiles(frames: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of capped session durations per camera.

    percentile_approx keeps a bounded sketch per camera and returns actual
    durations whose rank is within n / accuracy of the exact rank.
    """
    sess = S.sessionize_capped(sample_camera_frames(frames))
    q = (sess.groupBy("camera_id")
         .agg(F.count(F.lit(1)).alias("sessions"),
              F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("camera_id", "sessions", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_active_cameras(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cameras with a moving sample in each UTC hour (HyperLogLog++)."""
    sampled = sample_camera_frames(frames).where(F.col("movement") == F.lit(True))
    return (sampled.groupBy(utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.approx_count_distinct("camera_id", rsd).cast("double").alias("active_cameras")))


def session_counters(frames: DataFrame) -> DataFrame:
    """The consumer's three counters for the capped policy, in one row.

    Moving samples and sessions are stacked into one input of a single global
    aggregate, so both counts come from one pass without a join.
    """
    sampled = sample_camera_frames(frames)
    received = sampled.select(
        F.when(F.col("movement") == F.lit(True), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        .alias("r"), F.lit(0).cast("bigint").alias("p"), F.lit(0).cast("bigint").alias("s"))
    sess = S.sessionize_capped(sampled).select(
        F.lit(0).cast("bigint").alias("r"), F.col("events_processed").cast("bigint").alias("p"),
        F.lit(1).cast("bigint").alias("s"))
    both = received.unionByName(sess)
    return both.agg(F.coalesce(F.sum("r"), F.lit(0)).alias("events_received"),
                    F.coalesce(F.sum("p"), F.lit(0)).alias("events_processed"),
                    F.coalesce(F.sum("s"), F.lit(0)).alias("sessions_processed"))


def duration_distribution(frames: DataFrame) -> DataFrame:
    """The movement_duration metric per policy: count, sum, min, max and mean."""
    sess = both_policies(sample_camera_frames(frames))
    stats = (sess.groupBy("policy")
             .agg(F.count(F.lit(1)).alias("count"), F.sum("duration").alias("sum"),
                  F.min("duration").alias("min"), F.max("duration").alias("max"),
                  F.avg("duration").alias("mean")))
    spark = frames.sparkSession
    policies = spark.createDataFrame([("capped",), ("until_still",)], "policy string")
    j = policies.join(stats, "policy", "left")
    return j.select("policy", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "sum", "min", "max", "mean")


def format_sessions(sessions: DataFrame, gap: int = 60, cap: int = 120) -> DataFrame:
    """One sentence per capped session naming why it ended, followed by its details as JSON."""
    prefix = (F.when(F.col("reason") == "inactivity",
                     F.lit(f"End session since no movement detected for {gap} seconds. "
                           "Here are the details: "))
              .otherwise(F.lit(f"End session since max duration of {cap} seconds reached. "
                               "Here are the details: ")))
    details = F.to_json(F.struct("session_id", "reason", "start_time", "end_time", "duration",
                                 "events_processed"))
    return sessions.select("camera_id", "session_id", F.concat(prefix, details).alias("message"))


def motion_anomalies(frames: DataFrame, z_limit: float = 3.5, rare_hour_share: float = 0.01,
                     accuracy: int = 1000) -> DataFrame:
    """Motion sessions that are unusual for their camera.

    Sessions are not capped, so an event of many minutes stands out.

    A session is flagged when its duration is far from the camera's own
    typical duration (robust z-score: distance from the median in units of
    1.4826 x the median absolute deviation, both approximate per camera), or
    when it starts in an hour of the day that holds less than
    `rare_hour_share` of the camera's sampled moving seconds. Per-camera
    statistics are small aggregates joined back to the sessions.
    """
    sampled = sample_camera_frames(frames)
    sess = S.gap_sessions(sampled)
    med = sess.groupBy("camera_id").agg(
        F.percentile_approx("duration", 0.5, accuracy).alias("median_duration"),
        F.count(F.lit(1)).alias("camera_sessions"))
    dev = (sess.join(med, "camera_id")
           .withColumn("abs_dev", F.abs(F.col("duration") - F.col("median_duration")))
           .groupBy("camera_id").agg(F.percentile_approx("abs_dev", 0.5, accuracy).alias("mad"),
                                        F.avg("abs_dev").alias("mean_dev")))
    moving = sampled.where(F.col("movement") == F.lit(True))
    hours = (moving.groupBy("camera_id", utc_hour_of_day(F.col("event_time")).alias("hour_of_day"))
             .agg(F.count(F.lit(1)).alias("n")))
    totals = hours.groupBy("camera_id").agg(F.sum("n").alias("total"))
    shares = (hours.join(totals, "camera_id")
              .select("camera_id", "hour_of_day", (F.col("n") / F.col("total")).alias("hour_share")))
    scored = (sess.withColumn("hour_of_day", utc_hour_of_day(F.col("start_time")))
              .join(med, "camera_id").join(dev, "camera_id")
              .join(shares, ["camera_id", "hour_of_day"], "left"))
    # When more than half of the durations are equal, the median deviation is 0
    # and the mean deviation tells the spread instead.
    scale = F.when(F.col("mad") > 0, F.lit(1.4826) * F.col("mad")).otherwise(F.lit(1.2533) * F.col("mean_dev"))
    z = F.when(scale > 0, (F.col("duration") - F.col("median_duration")) / scale) \
        .otherwise(F.when(F.col("duration") == F.col("median_duration"), F.lit(0.0)))
    scored = scored.withColumn("duration_score", z) \
        .withColumn("hour_share", F.coalesce("hour_share", F.lit(0.0)))
    long_short = F.coalesce(F.abs(F.col("duration_score")) > z_limit, F.lit(False))
    rare = F.col("hour_share") < rare_hour_share
    why = F.concat_ws(",", F.when(long_short, F.lit("duration")), F.when(rare, F.lit("rare_hour")))
    return scored.select("camera_id", "session_id", "start_time", "duration", "events_processed",
                         "hour_of_day", "median_duration", "duration_score", "hour_share",
                         (long_short | rare).alias("anomalous"), why.alias("why"))
