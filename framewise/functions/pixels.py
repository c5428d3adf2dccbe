"""Integer pixel rules of the motion detector, in NumPy.

These are the per-frame helpers that Spark calls inside Arrow-batched
pandas UDFs: gray conversion, separable blur, background difference,
region extraction, box drawing and 2x downscaling. Arithmetic is fixed
integer so results repeat exactly on every machine.
"""

from __future__ import annotations

import numpy as np

# Gray weights for B, G and R, scaled by 2**15, and the rounding term.
GRAY_WEIGHTS = (3735, 19235, 9798)
GRAY_ROUND = 16384

# 21-tap blur kernel (a Gaussian with sigma 3.5, scaled to sum 256). It is
# applied along rows, then columns, and the total is rounded as
# (sum + 32768) >> 16.
BLUR_KERNEL_21 = (0, 2, 2, 4, 6, 11, 15, 20, 25, 28, 30, 28, 25, 20, 15, 11, 6, 4, 2, 2, 0)


def to_gray(bgr: np.ndarray) -> np.ndarray:
    """BGR uint8 (..., 3) to gray uint8 with the fixed integer weights."""
    b = bgr[..., 0].astype(np.int32)
    g = bgr[..., 1].astype(np.int32)
    r = bgr[..., 2].astype(np.int32)
    wb, wg, wr = GRAY_WEIGHTS
    return ((wb * b + wg * g + wr * r + GRAY_ROUND) >> 15).astype(np.uint8)


def _kernel(ksize: int) -> np.ndarray:
    if ksize == 21:
        return np.array(BLUR_KERNEL_21, dtype=np.int32)
    raise ValueError(f"blur kernel size {ksize} is not supported; use 1 (off) or 21")


def _reflect_index(n: int, r: int) -> np.ndarray:
    """Source index of positions -r .. n+r-1, mirrored without repeating the edge."""
    pos = np.arange(-r, n + r)
    if n == 1:
        return np.zeros_like(pos)
    period = 2 * n - 2
    m = np.mod(pos, period)
    return np.where(m >= n, period - m, m)


def blur(gray: np.ndarray, ksize: int = 21) -> np.ndarray:
    """Separable integer blur of uint8 images shaped (..., h, w)."""
    if ksize == 1:
        return gray
    k = _kernel(ksize)
    r = ksize // 2
    h, w = gray.shape[-2], gray.shape[-1]
    if h == 0 or w == 0:
        return gray
    x = gray.astype(np.int32)
    px = np.take(x, _reflect_index(w, r), axis=-1)
    hs = np.zeros(x.shape, dtype=np.int32)
    for i, kv in enumerate(k):
        if kv:
            hs += kv * px[..., i:i + w]
    py = np.take(hs, _reflect_index(h, r), axis=-2)
    vs = np.zeros(x.shape, dtype=np.int64)
    for i, kv in enumerate(k):
        if kv:
            vs += kv * py[..., i:i + h, :]
    return ((vs + 32768) >> 16).astype(np.uint8)


def changed_mask(gray_blurred: np.ndarray, background: np.ndarray, threshold: int = 25) -> np.ndarray:
    """Pixels whose absolute difference from the background exceeds `threshold`."""
    d = np.abs(gray_blurred.astype(np.int16) - background.astype(np.int16))
    return d > threshold


def _label(mask: np.ndarray, eight: bool) -> np.ndarray:
    """Connected-component labels of a boolean image; -1 outside the mask.

    Union by minimum label with full path compression, vectorised over all
    edges at once; it converges in a logarithmic number of rounds.
    """
    h, w = mask.shape
    idx = np.arange(h * w).reshape(h, w)
    pairs_a, pairs_b = [], []

    def link(ma, ia, ib):
        pairs_a.append(ia[ma])
        pairs_b.append(ib[ma])

    link(mask[:, :-1] & mask[:, 1:], idx[:, :-1], idx[:, 1:])
    link(mask[:-1, :] & mask[1:, :], idx[:-1, :], idx[1:, :])
    if eight:
        link(mask[:-1, :-1] & mask[1:, 1:], idx[:-1, :-1], idx[1:, 1:])
        link(mask[:-1, 1:] & mask[1:, :-1], idx[:-1, 1:], idx[1:, :-1])
    a = np.concatenate(pairs_a) if pairs_a else np.zeros(0, dtype=np.int64)
    b = np.concatenate(pairs_b) if pairs_b else np.zeros(0, dtype=np.int64)
    lab = np.arange(h * w)
    while a.size:
        la, lb = lab[a], lab[b]
        if np.array_equal(la, lb):
            break
        m = np.minimum(la, lb)
        np.minimum.at(lab, la, m)
        np.minimum.at(lab, lb, m)
        while True:
            nxt = lab[lab]
            if np.array_equal(nxt, lab):
                break
            lab = nxt
    out = lab.reshape(h, w)
    return np.where(mask, out, -1)


def regions(mask: np.ndarray, min_area: float = 500.0) -> list[tuple[int, int, int, int, float]]:
    """Boxes (x, y, w, h, area) of the outermost 8-connected shapes with area > min_area.

    Background connected to the border (4-connected) is outside; everything
    else is a filled shape, so holes and whatever lies in them belong to the
    enclosing shape. Area scores each 2x2 block of a filled shape 1 when all
    four pixels are set and 0.5 when three are.
    """
    h, w = mask.shape
    if h == 0 or w == 0 or not mask.any():
        return []
    bg = _label(~mask, eight=False)
    border = np.unique(np.concatenate([bg[0, :], bg[-1, :], bg[:, 0], bg[:, -1]]))
    border = border[border >= 0]
    outside = np.isin(bg, border)
    filled = ~outside
    lab = _label(filled, eight=True)
    fg = lab >= 0
    ys, xs = np.nonzero(fg)
    labs = lab[fg]
    uniq, inv = np.unique(labs, return_inverse=True)
    n = uniq.size
    x0 = np.full(n, w, dtype=np.int64)
    y0 = np.full(n, h, dtype=np.int64)
    x1 = np.full(n, -1, dtype=np.int64)
    y1 = np.full(n, -1, dtype=np.int64)
    np.minimum.at(x0, inv, xs)
    np.minimum.at(y0, inv, ys)
    np.maximum.at(x1, inv, xs)
    np.maximum.at(y1, inv, ys)
    area = np.zeros(n, dtype=np.float64)
    if h > 1 and w > 1:
        f = filled.astype(np.int8)
        c = f[:-1, :-1] + f[1:, :-1] + f[:-1, 1:] + f[1:, 1:]
        score = np.where(c == 4, 1.0, np.where(c == 3, 0.5, 0.0))
        blk = np.maximum(np.maximum(lab[:-1, :-1], lab[1:, :-1]),
                         np.maximum(lab[:-1, 1:], lab[1:, 1:]))
        sel = score > 0
        if sel.any():
            pos = np.searchsorted(uniq, blk[sel])
            area = np.bincount(pos, weights=score[sel], minlength=n)
    out = []
    for i in range(n):
        if area[i] > min_area:
            out.append((int(x0[i]), int(y0[i]), int(x1[i] - x0[i] + 1), int(y1[i] - y0[i] + 1),
                        float(area[i])))
    out.sort()
    return out


def draw_boxes(bgr: np.ndarray, boxes, color=(0, 255, 0), thickness: int = 2) -> np.ndarray:
    """Copy of a BGR frame with rectangles from (x, y) to (x + w, y + h)."""
    img = bgr.copy()
    h, w = img.shape[:2]
    t0 = thickness // 2
    t1 = thickness - t0
    col = np.array(color, dtype=np.uint8)
    for x, y, bw, bh in boxes:
        xa, ya, xb, yb = x, y, x + bw, y + bh
        for yy in (ya, yb):
            r0, r1 = max(yy - t0, 0), min(yy + t1, h)
            img[r0:r1, max(xa - t0, 0):min(xb + t1, w)] = col
        for xx in (xa, xb):
            c0, c1 = max(xx - t0, 0), min(xx + t1, w)
            img[max(ya - t0, 0):min(yb + t1, h), c0:c1] = col
    return img


def halve(img: np.ndarray) -> np.ndarray:
    """2x downscale of (h, w, c) uint8: rounded mean of each 2x2 block; odd edges dropped."""
    h2, w2 = img.shape[0] // 2, img.shape[1] // 2
    x = img[: 2 * h2, : 2 * w2].astype(np.uint16)
    s = x[0::2, 0::2] + x[1::2, 0::2] + x[0::2, 1::2] + x[1::2, 1::2]
    return ((s + 2) // 4).astype(np.uint8)
