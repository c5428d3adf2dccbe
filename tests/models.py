"""Row-by-row models of the session rules, used to check the Spark jobs.

They follow the rules literally, one camera and one frame at a time, so
they are slow but easy to read.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict


def sid(camera, policy, start_us):
    return hashlib.sha256(f"{camera}|{policy}|{start_us}".encode()).hexdigest()


def sample_rows(rows):
    """rows: (camera, frame_id, event_us, frame_rate, movement); latest per camera and second."""
    best = {}
    rank = {True: 2, False: 1, None: 0}
    for cam, fid, t, fr, mv in rows:
        if t is None:
            continue
        k = (cam, t // 1_000_000)
        key = (t, fid, rank[mv], fr is not None, fr if fr is not None else 0.0)
        if k not in best or key > best[k][0]:
            best[k] = (key, (cam, fid, t, fr, mv))
    return [v[1] for v in best.values()]


def _by_camera(sampled):
    per = defaultdict(list)
    for cam, fid, t, fr, mv in sampled:
        per[cam].append((t, fid, bool(mv)))
    for cam in per:
        per[cam].sort()
    return per


def capped(sampled, gap=60, cap=120, policy="capped"):
    out = []
    for cam, frames in _by_camera(sampled).items():
        st = None
        for t, fid, mv in frames:
            sec = t // 1_000_000
            if st is not None:
                start, last, n = st
                if sec >= min(last + gap, start + cap):
                    out.append(_capped_row(cam, start, last, n, gap, cap, policy))
                    st = None
            if mv:
                st = (sec, sec, 1) if st is None else (st[0], sec, st[2] + 1)
        if st is not None:
            out.append(_capped_row(cam, *st, gap, cap, policy))
    return out


def _capped_row(cam, start, last, n, gap, cap, policy):
    reason = "max_duration" if start + cap <= last + gap else "inactivity"
    return (cam, sid(cam, policy, start * 1_000_000), reason, start * 1_000_000,
            last * 1_000_000, float(last - start), n)


def until_still(sampled, gap=30, policy="until_still"):
    out = []
    for cam, frames in _by_camera(sampled).items():
        st = None
        for t, fid, mv in frames:
            sec = t // 1_000_000
            if st is not None and sec >= st[2] + gap:
                out.append(_still_row(cam, st, "inactivity", policy))
                st = None
            if mv:
                st = (t, t, sec, 1) if st is None else (st[0], t, sec, st[3] + 1)
            elif st is not None:
                out.append(_still_row(cam, st, "movement_stopped", policy))
                st = None
        if st is not None:
            out.append(_still_row(cam, st, "inactivity", policy))
    return out


def _still_row(cam, st, reason, policy):
    start, end, _, n = st
    return (cam, sid(cam, policy, start), reason, start, end, (end - start) / 1e6, n)


def gap_only(sampled, gap=60, policy="gap"):
    out = []
    for cam, frames in _by_camera(sampled).items():
        secs = [t // 1_000_000 for t, _, mv in frames if mv]
        i = 0
        while i < len(secs):
            j = i
            while j + 1 < len(secs) and secs[j + 1] - secs[j] < gap:
                j += 1
            s, e = secs[i], secs[j]
            out.append((cam, sid(cam, policy, s * 1_000_000), s * 1_000_000, e * 1_000_000,
                        float(e - s), j - i + 1))
            i = j + 1
    return out
