"""A plain-Python decoder of frame records, written from the message rules."""

from __future__ import annotations

import base64
import binascii
import json
import re

B64 = re.compile(r"^[A-Za-z0-9+/]*={0,2}$")


def camera(key):
    return "video" if key is None else key.decode("utf-8", errors="replace")


def decode(value):
    """(reason, fields) for one record value; fields is None when rejected."""
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    ts, fid, fb = obj.get("timestamp"), obj.get("frame_id"), obj.get("frame_bytes")
    if (not isinstance(ts, (int, float)) or isinstance(ts, bool)
            or not isinstance(fid, int) or isinstance(fid, bool)
            or not isinstance(fb, str)):
        return "missing_field", None
    if not B64.match(fb) or len(fb) % 4:
        return "bad_base64", None
    try:
        payload = base64.b64decode(fb, validate=True)
    except binascii.Error:
        return "bad_base64", None
    fr = obj.get("frame_rate")
    fr = float(fr) if isinstance(fr, (int, float)) and not isinstance(fr, bool) else None
    mv = obj.get("movement", None)
    if isinstance(mv, bool):
        flag = mv
    elif isinstance(mv, (int, float)) and mv in (0, 1):
        flag = bool(mv)
    else:
        flag = None
    micros = int(float(ts) * 1_000_000.0)
    return None, dict(frame_id=fid, event_us=micros, frame_rate=fr, payload=payload,
                      movement=flag, ts=float(ts))
