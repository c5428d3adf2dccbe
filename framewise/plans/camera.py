"""Queries over the edge-device table `camera_frames`, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.operators import reports as R
from framewise.operators import sessions as S
from framewise.operators.sampling import sample_camera_frames
from framewise.sources.tables import camera_frames


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return camera_frames(spark, folder)


def sample_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest frame per camera and one-second event-time window."""
    return sample_camera_frames(_frames(spark, folder))


def sessionize_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Capped sessions: 60 s inactivity gap, 120 s cap."""
    return S.sessionize_capped(sample_camera_frames(_frames(spark, folder)))


def sessionize_until_still(spark: SparkSession, folder: str) -> DataFrame:
    """Until-still sessions: closed by a still frame or 30 s after the latest movement."""
    return S.sessionize_until_still(sample_camera_frames(_frames(spark, folder)))


def gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Uncapped sessions of moving samples split by 60 s without movement."""
    return S.gap_sessions(sample_camera_frames(_frames(spark, folder)))


def label_session_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every sampled moving frame with its capped session id."""
    return S.label_session_frames(sample_camera_frames(_frames(spark, folder)))


def filter_moving(spark: SparkSession, folder: str) -> DataFrame:
    """Frames whose movement flag is true."""
    return R.filter_moving(_frames(spark, folder))


def dedupe_camera_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of camera_frames."""
    return R.dedupe_camera_frames(_frames(spark, folder))


def camera_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled seconds, moving seconds and capped sessions per camera and day."""
    return R.camera_daily_activity(_frames(spark, folder))


def session_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Close reasons per camera and policy with their shares."""
    return R.session_reason_mix(_frames(spark, folder))


def busiest_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten cameras by seconds of movement."""
    return R.busiest_cameras(_frames(spark, folder))


def hourly_motion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of moving seconds per camera and hour of the day."""
    return R.hourly_motion_profile(_frames(spark, folder))


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time between consecutive capped sessions of each camera."""
    return R.session_gaps(_frames(spark, folder))


def camera_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Periods over a minute without any frame from a camera."""
    return R.camera_silences(_frames(spark, folder))


def camera_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera and UTC day: frames, covered seconds and silences."""
    return R.camera_uptime_daily(_frames(spark, folder))


def session_overlap_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which several cameras of one site have capped sessions open at once."""
    return R.site_overlaps(S.sessionize_capped(sample_camera_frames(_frames(spark, folder))))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of capped session durations per camera."""
    return R.approx_duration_quantiles(_frames(spark, folder))


def approx_active_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of cameras with movement per UTC hour."""
    return R.approx_active_cameras(_frames(spark, folder))


def session_counters(spark: SparkSession, folder: str) -> DataFrame:
    """events_received, events_processed and sessions_processed for the capped policy."""
    return R.session_counters(_frames(spark, folder))


def duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Session duration statistics per policy."""
    return R.duration_distribution(_frames(spark, folder))


def format_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One readable sentence per capped session."""
    return R.format_sessions(S.sessionize_capped(sample_camera_frames(_frames(spark, folder))))


def motion_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Capped sessions unusual for their camera by duration or hour of day."""
    return R.motion_anomalies(_frames(spark, folder))
