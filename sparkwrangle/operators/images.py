"""Frame tables: readable-frame checks and NumPy pixel kernels run per frame in tasks.

A frame row carries ``height, width, n_channels`` and row-major ``data`` bytes with
channels interleaved as B, G, R (A). Spark selects, filters, joins parameters and
aggregates; each kernel below touches one frame and is applied in Arrow batches by
``map_frames``, so no pixels travel through the driver.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_COLUMNS = ["image_id", "height", "width", "n_channels", "data"]


def readable(frames: DataFrame) -> Column:
    """Frame bytes present and matching height x width x channels."""
    return (F.col("data").isNotNull() & (F.col("height") > 0) & (F.col("width") > 0) &
            (F.length("data") == F.col("height") * F.col("width") * F.col("n_channels")))


def decode_summary(frames: DataFrame) -> DataFrame:
    # An image of no pixels has no bytes and is still in order, though no other job works on it.
    ok = F.coalesce(F.length("data") == F.col("height") * F.col("width") * F.col("n_channels"), F.lit(False))
    return frames.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(ok).alias("readable"),
        F.count_if(~ok).alias("unreadable"),
        F.count_if(ok & (F.col("n_channels") == 1)).alias("gray"),
        F.count_if(ok & (F.col("n_channels") == 4)).alias("with_alpha"))


# ---------------------------------------------------------------- per-frame kernels


def to_array(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(h, w, c)


def gray(img: np.ndarray) -> np.ndarray:
    """round(0.299 R + 0.587 G + 0.114 B), halves up, in exact integer arithmetic."""
    if img.shape[2] == 1:
        return img[:, :, 0].copy()
    b, g, r = (img[:, :, i].astype(np.int64) for i in range(3))
    return ((299 * r + 587 * g + 114 * b + 500) // 1000).astype(np.uint8)


def bgr_to_rgb(img: np.ndarray) -> np.ndarray:
    """Swap the first and third channels (alpha, if any, stays last)."""
    if img.shape[2] < 3:
        return img
    out = img.copy()
    out[:, :, 0], out[:, :, 2] = img[:, :, 2], img[:, :, 0]
    return out


def to_tensor(img: np.ndarray) -> np.ndarray:
    """Channel-first float32 values scaled to [0, 1]."""
    return (img.astype(np.float32) / 255.0).transpose(2, 0, 1)


def paste(img: np.ndarray, x0: int, y0: int, patch: np.ndarray | tuple) -> np.ndarray:
    """Copy a patch (or fill a colour over a (w, h) box given as (w, h, colour)) at (x0, y0),
    clipped at the frame borders."""
    out = img.copy()
    h, w, c = out.shape
    if isinstance(patch, tuple):
        pw, ph, colour = patch
        patch = np.broadcast_to(np.array(colour, dtype=np.uint8)[:c], (ph, pw, c))
    ph, pw = patch.shape[:2]
    ya, yb = max(0, y0), min(h, y0 + ph)
    xa, xb = max(0, x0), min(w, x0 + pw)
    if ya < yb and xa < xb:
        out[ya:yb, xa:xb] = patch[ya - y0:yb - y0, xa - x0:xb - x0]
    return out


def resize_area(img: np.ndarray, fx: int, fy: int) -> np.ndarray:
    """Integer shrink: each output pixel is its fx x fy block mean, halves to even."""
    h, w, c = img.shape
    oh, ow = h // fy, w // fx
    blocks = img[: oh * fy, : ow * fx].astype(np.float64).reshape(oh, fy, ow, fx, c)
    return np.round(blocks.mean(axis=(1, 3))).astype(np.uint8)


def resize_linear(img: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Bilinear resize with pixel centres aligned (edges repeated), rounded to bytes."""
    h, w, c = img.shape
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = (ys - y0)[:, None, None], (xs - x0)[None, :, None]
    f = img.astype(np.float64)
    top = f[y0][:, x0] * (1 - fx) + f[y0][:, x1] * fx
    bot = f[y1][:, x0] * (1 - fx) + f[y1][:, x1] * fx
    return np.clip(np.rint(top * (1 - fy) + bot * fy), 0, 255).astype(np.uint8)


def crop(img: np.ndarray, x0: int, y0: int, x1: int, y1: int) -> np.ndarray:
    h, w, _ = img.shape
    xa, xb = max(0, min(x0, w)), max(0, min(x1, w))
    ya, yb = max(0, min(y0, h)), max(0, min(y1, h))
    return img[ya:max(ya, yb), xa:max(xa, xb)]


def rotate_cw(img: np.ndarray, turns: int = 1) -> np.ndarray:
    """Quarter turns clockwise: out(r, c) = in(H - 1 - c, r) for one turn."""
    return np.rot90(img, k=-turns, axes=(0, 1))


def gaussian_weights(ksize: int, sigma: float = 0.0) -> np.ndarray:
    if sigma <= 0:
        sigma = 0.3 * ((ksize - 1) * 0.5 - 1) + 0.8
    x = np.arange(ksize) - (ksize - 1) / 2
    k = np.exp(-(x ** 2) / (2 * sigma ** 2))
    return k / k.sum()


def blur(img: np.ndarray, ksize: int = 5, sigma: float = 0.0) -> np.ndarray:
    """Separable Gaussian blur (rows then columns), mirrored border without edge repeat."""
    k = gaussian_weights(ksize, sigma)
    r = ksize // 2
    f = img.astype(np.float64)
    pad = np.pad(f, ((0, 0), (r, r), (0, 0)), mode="reflect")
    rows = sum(k[i] * pad[:, i:i + f.shape[1]] for i in range(ksize))
    pad = np.pad(rows, ((r, r), (0, 0), (0, 0)), mode="reflect")
    out = sum(k[i] * pad[i:i + f.shape[0]] for i in range(ksize))
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def histogram256(g: np.ndarray) -> np.ndarray:
    return np.bincount(g.ravel(), minlength=256).astype(np.int64)


def otsu_threshold(hist: np.ndarray) -> int:
    """Smallest t maximising between-class variance w0 w1 (m0 - m1)^2, compared exactly.

    The variance is proportional to (s0 n1 - s1 n0)^2 / (n0 n1), so integer cross
    products decide every comparison without rounding.
    """
    counts = [int(x) for x in hist]
    total_n = sum(counts)
    total_s = sum(i * c for i, c in enumerate(counts))
    best_t, best_num, best_den = 0, 0, 1
    n0 = s0 = 0
    for t in range(256):
        n0 += counts[t]
        s0 += t * counts[t]
        n1, s1 = total_n - n0, total_s - s0
        if n0 == 0 or n1 == 0:
            num, den = 0, 1
        else:
            num, den = (s0 * n1 - s1 * n0) ** 2, n0 * n1
        if num * best_den > best_num * den:
            best_t, best_num, best_den = t, num, den
    return best_t


def adaptive_mask(g: np.ndarray, block: int = 11, c: float = 2.0) -> np.ndarray:
    """255 where gray - local mean > -C; mean over a block x block square, edge repeated."""
    block = max(3, block + 1 if block % 2 == 0 else block)
    r = block // 2
    pad = np.pad(g.astype(np.int64), r, mode="edge")
    ii = np.pad(pad.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    h, w = g.shape
    s = ii[block:block + h, block:block + w] - ii[:h, block:block + w] - ii[block:block + h, :w] + ii[:h, :w]
    mean = np.round(s / (block * block))
    return np.where(g.astype(np.int64) - mean > -c, 255, 0).astype(np.uint8)


def _morph(mask: np.ndarray, grow: bool) -> np.ndarray:
    fill = 0 if grow else 255
    pad = np.pad(mask, 1, mode="constant", constant_values=fill)
    h, w = mask.shape
    stack = [pad[i:i + h, j:j + w] for i in range(3) for j in range(3)]
    return np.maximum.reduce(stack) if grow else np.minimum.reduce(stack)


def morphology(mask: np.ndarray, op: str, iterations: int = 1) -> np.ndarray:
    """3 x 3 dilate/erode (outside pixels ignored); open = erode then dilate; close reverse."""
    plan = {"dilate": [True], "erode": [False], "open": [False, True],
            "close": [True, False]}[op]
    out = mask
    for grow in plan:
        for _ in range(iterations):
            out = _morph(out, grow)
    return out


def _label(mask: np.ndarray) -> np.ndarray:
    """8-connected component labels (0 background) by vectorised min-propagation."""
    h, w = mask.shape
    big = h * w + 1
    lab = np.where(mask, np.arange(1, h * w + 1).reshape(h, w), big)
    while True:
        pad = np.pad(lab, 1, mode="constant", constant_values=big)
        nb = np.minimum.reduce([pad[i:i + h, j:j + w] for i in range(3) for j in range(3)])
        new = np.where(mask, np.minimum(lab, nb), big)
        if np.array_equal(new, lab):
            break
        lab = new
    return np.where(mask, lab, 0)


_DIRS = [(0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1), (-1, 0), (-1, 1)]


def _trace(comp: np.ndarray) -> list[tuple[int, int]]:
    """Outer boundary of one component, clockwise, by Moore-neighbour tracing (y, x)."""
    ys, xs = np.nonzero(comp)
    start = (int(ys.min()), int(xs[ys == ys.min()].min()))
    h, w = comp.shape

    def inside(p):
        return 0 <= p[0] < h and 0 <= p[1] < w and comp[p]

    points, cur, back = [start], start, 4  # came from the west
    for _ in range(4 * comp.size + 8):
        found = None
        for k in range(1, 9):
            d = (back + k) % 8
            nxt = (cur[0] + _DIRS[d][0], cur[1] + _DIRS[d][1])
            if inside(nxt):
                found, back = nxt, (d + 4) % 8
                break
        if found is None or (found == start and len(points) > 1):
            break
        points.append(found)
        cur = found
    return points


def polygon_area(points: list[tuple[int, int]]) -> float:
    if len(points) < 3:
        return 0.0
    y = np.array([p[0] for p in points], dtype=np.float64)
    x = np.array([p[1] for p in points], dtype=np.float64)
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2)


def _label4(mask: np.ndarray) -> np.ndarray:
    """4-connected labels of a boolean mask (0 outside), by min-propagation."""
    h, w = mask.shape
    big = h * w + 1
    lab = np.where(mask, np.arange(1, h * w + 1).reshape(h, w), big)
    while True:
        pad = np.pad(lab, 1, mode="constant", constant_values=big)
        nb = np.minimum.reduce([pad[1:1 + h, 1:1 + w], pad[:h, 1:1 + w], pad[2:, 1:1 + w],
                                pad[1:1 + h, :w], pad[1:1 + h, 2:]])
        new = np.where(mask, np.minimum(lab, nb), big)
        if np.array_equal(new, lab):
            return np.where(mask, lab, 0)
        lab = new


def _compress(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Keep only the points where the chain changes direction."""
    if len(points) < 3:
        return points
    keep = []
    n = len(points)
    for i, p in enumerate(points):
        a, c = points[i - 1], points[(i + 1) % n]
        if (p[0] - a[0], p[1] - a[1]) != (c[0] - p[0], c[1] - p[1]):
            keep.append(p)
    return keep or points[:1]


def contours(mask: np.ndarray, mode: str = "external", approx: str = "none") -> list[dict]:
    """Outlines of a binary mask: foreground components (8-connected) and, for ``list``
    and ``tree``, their holes (4-connected background regions off the border).

    ``tree`` gives each outline its parent (a hole's parent is the component around it,
    a component's parent the hole it sits in); ``approx='simple'`` keeps only the
    corners of straight runs.
    """
    fg = mask > 0
    lab = _label(fg)
    bg = _label4(~fg)
    h, w = fg.shape
    border = set(np.unique(np.concatenate([bg[0], bg[-1], bg[:, 0], bg[:, -1]]))) - {0}
    out: list[dict] = []
    ids: dict[tuple[str, int], int] = {}
    for v in np.unique(lab[lab > 0]):
        ids[("fg", int(v))] = len(ids)
    holes = [int(v) for v in np.unique(bg[bg > 0]) if int(v) not in border]
    if mode != "external":
        for v in holes:
            ids[("hole", v)] = len(ids)
    for (kind, v), cid in ids.items():
        region = (lab == v) if kind == "fg" else (bg == v)
        pts = _trace(region)
        ys, xs = np.nonzero(region)
        y0, x0 = int(ys.min()), int(xs[ys == ys.min()].min())
        parent = -1
        if mode == "tree":
            if kind == "fg" and x0 > 0 and bg[y0, x0 - 1] in holes:
                parent = ids.get(("hole", int(bg[y0, x0 - 1])), -1)
            elif kind == "hole":
                around = lab[y0 - 1, x0] if y0 > 0 else 0
                parent = ids.get(("fg", int(around)), -1)
        elif kind == "fg" and mode == "external" and x0 > 0 and bg[y0, x0 - 1] in holes:
            continue  # inside a hole: not an outer outline
        if approx == "simple":
            pts = _compress(pts)
        out.append({"contour_id": cid, "parent_id": parent, "hole": kind == "hole",
                    "n_points": len(pts), "area": polygon_area(pts),
                    "x": int(xs.min()), "y": int(ys.min()),
                    "w": int(xs.max() - xs.min() + 1), "h": int(ys.max() - ys.min() + 1)})
    return out


def outer_contours(mask: np.ndarray) -> list[dict]:
    """Outer outline of each top-level 8-connected foreground component with area and box."""
    keep = ("contour_id", "n_points", "area", "x", "y", "w", "h")
    return [{k: c[k] for k in keep} for c in contours(mask, "external")]


def canny(g: np.ndarray, low: float, high: float) -> np.ndarray:
    """Edges: 3 x 3 Sobel, L1 magnitude, 4-direction non-maximum suppression, hysteresis."""
    f = np.pad(g.astype(np.float64), 1, mode="reflect")
    h, w = g.shape

    def s(dy: int, dx: int) -> np.ndarray:
        return f[1 + dy:1 + dy + h, 1 + dx:1 + dx + w]

    gx = (s(-1, 1) + 2 * s(0, 1) + s(1, 1)) - (s(-1, -1) + 2 * s(0, -1) + s(1, -1))
    gy = (s(1, -1) + 2 * s(1, 0) + s(1, 1)) - (s(-1, -1) + 2 * s(-1, 0) + s(-1, 1))
    mag = np.abs(gx) + np.abs(gy)
    ang = (np.degrees(np.arctan2(gy, gx)) + 180) % 180
    m = np.pad(mag, 1)
    nb = {0: ((0, -1), (0, 1)), 45: ((-1, 1), (1, -1)), 90: ((-1, 0), (1, 0)), 135: ((-1, -1), (1, 1))}
    q = (np.round(ang / 45) % 4) * 45
    keep = np.zeros_like(mag, dtype=bool)
    for a, ((y1, x1), (y2, x2)) in nb.items():
        sel = q == a
        n1 = m[1 + y1:1 + y1 + h, 1 + x1:1 + x1 + w]
        n2 = m[1 + y2:1 + y2 + h, 1 + x2:1 + x2 + w]
        keep |= sel & (mag > n1) & (mag >= n2)
    strong = keep & (mag > high)
    weak = keep & (mag > low)
    edges = strong
    while True:
        p = np.pad(edges, 1)
        grown = np.logical_or.reduce([p[i:i + h, j:j + w] for i in range(3) for j in range(3)]) & weak
        if np.array_equal(grown, edges):
            break
        edges = grown
    return np.where(edges, 255, 0).astype(np.uint8)


def homography(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """3 x 3 perspective transform mapping four src points to four dst points."""
    a, b = [], []
    for (x, y), (u, v) in zip(src, dst):
        a.append([x, y, 1, 0, 0, 0, -u * x, -u * y])
        a.append([0, 0, 0, x, y, 1, -v * x, -v * y])
        b += [u, v]
    sol = np.linalg.solve(np.array(a, dtype=np.float64), np.array(b, dtype=np.float64))
    return np.append(sol, 1.0).reshape(3, 3)


def rectify(img: np.ndarray, corners: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Warp the quadrilateral ``corners`` (clockwise from top left, x, y) to out_w x out_h.

    Inverse mapping with bilinear sampling; samples outside the frame are 0.
    """
    dst = np.array([[0, 0], [out_w - 1, 0], [out_w - 1, out_h - 1], [0, out_h - 1]], dtype=np.float64)
    inv = homography(dst, corners)
    yy, xx = np.mgrid[0:out_h, 0:out_w]
    pts = np.stack([xx.ravel(), yy.ravel(), np.ones(xx.size)])
    sx, sy, sw = inv @ pts
    sx, sy = sx / sw, sy / sw
    h, w, c = img.shape
    x0, y0 = np.floor(sx).astype(int), np.floor(sy).astype(int)
    fx, fy = sx - x0, sy - y0
    f = img.astype(np.float64)

    def at(yv, xv):
        ok = (xv >= 0) & (xv < w) & (yv >= 0) & (yv < h)
        vals = np.zeros((xv.size, c))
        vals[ok] = f[yv[ok], xv[ok]]
        return vals

    top = at(y0, x0) * (1 - fx)[:, None] + at(y0, x0 + 1) * fx[:, None]
    bot = at(y0 + 1, x0) * (1 - fx)[:, None] + at(y0 + 1, x0 + 1) * fx[:, None]
    out = top * (1 - fy)[:, None] + bot * fy[:, None]
    return np.clip(np.rint(out), 0, 255).astype(np.uint8).reshape(out_h, out_w, c)


def draw(img: np.ndarray, shapes: list[dict]) -> np.ndarray:
    """Burn shapes in order: line (x0,y0,x1,y1), rect (outline), circle (filled), polygon."""
    out = img.copy()
    h, w, c = out.shape

    def put(x, y, color):
        if 0 <= x < w and 0 <= y < h:
            out[y, x] = color[:c]

    def line(x0, y0, x1, y1, color):
        n = max(abs(x1 - x0), abs(y1 - y0), 1)
        for t in range(n + 1):
            put(int(round(x0 + (x1 - x0) * t / n)), int(round(y0 + (y1 - y0) * t / n)), color)

    for s in shapes:
        color = np.array(list(s["color"]) + [255] * 4, dtype=np.uint8)
        p = [int(v) for v in s["points"]]
        if s["kind"] == "line":
            line(*p[:4], color)
        elif s["kind"] == "rect":
            x0, y0, x1, y1 = p[:4]
            for a, b, cc, d in ((x0, y0, x1, y0), (x1, y0, x1, y1), (x1, y1, x0, y1), (x0, y1, x0, y0)):
                line(a, b, cc, d, color)
        elif s["kind"] == "circle":
            cx, cy, r = p[:3]
            yy, xx = np.ogrid[0:h, 0:w]
            out[(xx - cx) ** 2 + (yy - cy) ** 2 <= r * r] = color[:c]
        elif s["kind"] == "polygon":
            pts = list(zip(p[0::2], p[1::2]))
            for (a, b), (cc, d) in zip(pts, pts[1:] + pts[:1]):
                line(a, b, cc, d, color)
    return out


def blend(base: np.ndarray, over_bgra: np.ndarray, x: int, y: int) -> np.ndarray:
    """Alpha-blend a BGRA picture centred at (x, y): over * a + base * (1 - a), clipped."""
    out = base.astype(np.float64)
    oh, ow = over_bgra.shape[:2]
    h, w, c = base.shape
    top, left = y - oh // 2, x - ow // 2
    ya, yb = max(0, top), min(h, top + oh)
    xa, xb = max(0, left), min(w, left + ow)
    if ya >= yb or xa >= xb:
        return base
    patch = over_bgra[ya - top:yb - top, xa - left:xb - left].astype(np.float64)
    a = patch[:, :, 3:4] / 255.0
    colour = patch[:, :, :3]
    if c == 1:
        colour = np.rint(0.299 * colour[:, :, 2:3] + 0.587 * colour[:, :, 1:2] + 0.114 * colour[:, :, 0:1])
    region = out[ya:yb, xa:xb, :min(c, 3)]
    out[ya:yb, xa:xb, :min(c, 3)] = colour[:, :, :min(c, 3)] * a + region * (1 - a)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def disc_overlay(size: int = 7, colour=(0, 0, 255)) -> np.ndarray:
    """A BGRA disc with a soft edge, used as the default keypoint marker."""
    yy, xx = np.mgrid[0:size, 0:size]
    d = np.hypot(yy - (size - 1) / 2, xx - (size - 1) / 2) / (size / 2)
    img = np.zeros((size, size, 4), dtype=np.uint8)
    img[:, :, :3] = colour
    img[:, :, 3] = np.clip((1.0 - d) * 2 * 255, 0, 255).astype(np.uint8)
    return img


# ---------------------------------------------------------------- applying kernels


def map_frames(frames: DataFrame, fn: Callable[[dict], list[dict]],
               schema: T.StructType, columns=FRAME_COLUMNS) -> DataFrame:
    """Apply ``fn`` to each frame row (a dict of its columns); it returns zero or more rows.

    Spark bounds the bytes of a batch (``spark.sql.execution.arrow.maxBytesPerBatch``).
    """
    from sparkwrangle.session import ship_package
    ship_package(frames.sparkSession)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for row in pdf.to_dict("records"):
                rows.extend(fn(row))
            yield pd.DataFrame(rows, columns=names)

    return frames.select(*columns).mapInPandas(run, schema)


def frame_of(row: dict) -> np.ndarray:
    return to_array(row["data"], int(row["height"]), int(row["width"]), int(row["n_channels"]))


FRAME_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()),
    T.StructField("data", T.BinaryType())])


def frame_row(image_id: int, img: np.ndarray, **extra) -> dict:
    h, w = img.shape[:2]
    c = img.shape[2] if img.ndim == 3 else 1
    return {"image_id": int(image_id), "height": h, "width": w, "n_channels": c,
            "data": np.ascontiguousarray(img).tobytes(), **extra}

