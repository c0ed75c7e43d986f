"""Jobs over decoded video frames (``frame_images``).

Spark filters readable frames, fans out parameter sweeps with ``explode`` of literal
lists, and aggregates; NumPy kernels from ``operators.images`` do per-frame pixel work
inside ``mapInPandas`` tasks.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.operators import images as im
from sparkwrangle.operators import ordering
from sparkwrangle.session import run_dir, ship_package, work_dir
from sparkwrangle.sources import png
from sparkwrangle.sources.tables import read_table

SWEEP = [0, 32, 64, 96, 128, 160, 192, 224]
MORPH_OPS = ["dilate", "erode", "open", "close"]
VARIANTS = ["flip_h", "flip_v", "flip_both", "rot90", "rot180", "rot270"]
EDGE_THRESHOLDS = [(50.0, 150.0), (100.0, 200.0)]
RECT_CORNERS = [(0.1, 0.1), (0.9, 0.15), (0.85, 0.9), (0.15, 0.85)]  # relative (x, y), clockwise
_L, _I, _D, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "frame_images")


def readable_frames(frames: DataFrame) -> DataFrame:
    return frames.where(im.readable(frames))


# ---------------------------------------------------------------- checks


def frame_decode_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-video frame counts; unreadable frames are written to a quarantine table."""
    frames = _frames(spark, data_dir)
    quarantine = frames.where(~im.readable(frames)).select(
        "image_id", "video_id", "frame_no", "origin", "height", "width", "n_channels",
        F.when(F.col("data").isNull(), F.lit("no data")).otherwise(
            F.lit("data length does not match height x width x channels")).alias("reason"))
    quarantine.write.mode("errorifexists").parquet(run_dir(spark, "frame_quarantine"))
    return im.decode_summary(frames)


FRAME_DECODE_CHECK_SQL = """
WITH f AS (SELECT video_id, n_channels,
                  COALESCE(octet_length(data) = height * width * n_channels, FALSE) AS ok FROM frame_images)
SELECT video_id, COUNT(*) AS frames, COUNT(*) FILTER (WHERE ok) AS readable,
       COUNT(*) FILTER (WHERE NOT ok) AS unreadable, COUNT(*) FILTER (WHERE ok AND n_channels = 1) AS gray,
       COUNT(*) FILTER (WHERE ok AND n_channels = 4) AS with_alpha
FROM f GROUP BY 1
"""

# ---------------------------------------------------------------- gray, histogram, Otsu

_GRAY_SCHEMA = _schema(("image_id", _L), ("height", _I), ("width", _I), ("gray", _B),
                       ("mean_gray", _D), ("hist", T.ArrayType(_L)), ("otsu", _I))


def gray_frames(frames: DataFrame) -> DataFrame:
    """Readable frames as one gray channel, with their 256-bin histogram and Otsu threshold."""
    def one(row: dict) -> list[dict]:
        g = im.gray(im.frame_of(row))
        hist = im.histogram256(g)
        return [{"image_id": int(row["image_id"]), "height": g.shape[0], "width": g.shape[1],
                 "gray": g.tobytes(), "mean_gray": float(g.mean()) if g.size else None,
                 "hist": hist.tolist(), "otsu": im.otsu_threshold(hist)}]
    return im.map_frames(readable_frames(frames), one, _GRAY_SCHEMA)


def frame_gray_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gray_frames(_frames(spark, data_dir)).select("image_id", "height", "width", "gray", "mean_gray")


def count_above(hist_col: str, t) -> F.Column:
    """Pixels with gray > t from a 256-bin histogram (Spark-side array arithmetic)."""
    t = F.lit(t) if isinstance(t, int) else t
    tail = F.slice(F.col(hist_col), t + 2, F.lit(255) - t)
    return F.coalesce(F.aggregate(tail, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))


def threshold_sweep(gray: DataFrame, thresholds: Sequence[int] = SWEEP) -> DataFrame:
    swept = gray.select("image_id", "hist", F.explode(
        F.array(*[F.lit(int(t)) for t in thresholds])).alias("t"))
    return swept.select("image_id", "t", count_above("hist", F.col("t")).alias("above"))


def frame_threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_sweep(gray_frames(_frames(spark, data_dir)))


def frame_otsu_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gray_frames(_frames(spark, data_dir))
    return g.select("image_id", F.col("otsu").alias("threshold"),
                    count_above("hist", F.col("otsu")).alias("above"))


# ---------------------------------------------------------------- geometric kernels


def frame_resize(frames: DataFrame, fx: int = 2, fy: int = 2) -> DataFrame:
    def one(row):
        return [im.frame_row(row["image_id"], im.resize_area(im.frame_of(row), fx, fy))]
    return im.map_frames(readable_frames(frames), one, im.FRAME_SCHEMA)


def frame_resize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_resize(_frames(spark, data_dir))


def frame_crop(frames: DataFrame, x0: int = 8, y0: int = 6, x1: int = 40, y1: int = 30) -> DataFrame:
    def one(row):
        return [im.frame_row(row["image_id"], im.crop(im.frame_of(row), x0, y0, x1, y1))]
    return im.map_frames(readable_frames(frames), one, im.FRAME_SCHEMA)


def frame_crop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_crop(_frames(spark, data_dir))


_VARIANT_SCHEMA = _schema(("image_id", _L), ("variant", T.StringType()), ("height", _I),
                          ("width", _I), ("n_channels", _I), ("data", _B))


def flip_rotate(frames: DataFrame) -> DataFrame:
    """Six augmentations per frame: three flips and three clockwise quarter turns."""
    def one(row):
        img = im.frame_of(row)
        out = {"flip_h": img[:, ::-1], "flip_v": img[::-1, :], "flip_both": img[::-1, ::-1],
               "rot90": im.rotate_cw(img, 1), "rot180": im.rotate_cw(img, 2),
               "rot270": im.rotate_cw(img, 3)}
        return [im.frame_row(row["image_id"], out[v], variant=v) for v in VARIANTS]
    return im.map_frames(readable_frames(frames), one, _VARIANT_SCHEMA)


def frame_flip_rotate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flip_rotate(_frames(spark, data_dir))


def frame_blur(frames: DataFrame, ksize: int = 5) -> DataFrame:
    def one(row):
        return [im.frame_row(row["image_id"], im.blur(im.frame_of(row), ksize))]
    return im.map_frames(readable_frames(frames), one, im.FRAME_SCHEMA)


def frame_blur_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_blur(_frames(spark, data_dir))


_RETIMED = _schema(("image_id", _L), ("video_id", _L), ("frame_no", _L), ("height", _I),
                   ("width", _I), ("fps", _D), ("t_seconds", _D), ("data", _B))


def _retime_one(speed: float):
    def one(row):
        fps = float(row["fps"]) * speed
        base = {"image_id": int(row["image_id"]), "video_id": int(row["video_id"]),
                "frame_no": int(row["frame_no"]), "fps": fps,
                "t_seconds": float(row["frame_no"]) / fps if fps else None}
        ok = (row["data"] is not None and row["height"] > 0 and row["width"] > 0 and
              len(row["data"]) == row["height"] * row["width"] * row["n_channels"])
        if not ok:
            return [{**base, "height": int(row["height"]), "width": int(row["width"]), "data": None}]
        turned = np.rot90(im.frame_of(row), k=1, axes=(0, 1))  # anticlockwise
        return [{**base, "height": turned.shape[0], "width": turned.shape[1],
                 "data": np.ascontiguousarray(turned).tobytes()}]
    return one


def rotate_retime(frames: DataFrame, speed: float = 4.0) -> DataFrame:
    """Every frame turned a quarter anticlockwise, the rate multiplied by ``speed``."""
    cols = ["image_id", "video_id", "frame_no", "fps", "height", "width", "n_channels", "data"]
    return im.map_frames(frames, _retime_one(speed), _RETIMED, cols)


def frames_rotate_retime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotate_retime(_frames(spark, data_dir))


# ---------------------------------------------------------------- masks


_MASK_SCHEMA = _schema(("image_id", _L), ("ones", _L), ("mask", _B))


def adaptive_threshold(gray: DataFrame, block: int = 11, c: float = 2.0) -> DataFrame:
    def one(row):
        g = np.frombuffer(row["gray"], np.uint8).reshape(int(row["height"]), int(row["width"]))
        m = im.adaptive_mask(g, block, c)
        return [{"image_id": int(row["image_id"]), "ones": int((m == 255).sum()), "mask": m.tobytes()}]
    return im.map_frames(gray, one, _MASK_SCHEMA, ["image_id", "height", "width", "gray"])


def frame_adaptive_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adaptive_threshold(gray_frames(_frames(spark, data_dir)))


def _otsu_mask(row) -> np.ndarray:
    g = np.frombuffer(row["gray"], np.uint8).reshape(int(row["height"]), int(row["width"]))
    return np.where(g > int(row["otsu"]), 255, 0).astype(np.uint8)


_MORPH_SCHEMA = _schema(("image_id", _L), ("op", T.StringType()), ("ones", _L), ("mask", _B))


def morphology(gray: DataFrame, ops: Sequence[str] = MORPH_OPS, iterations: int = 1) -> DataFrame:
    def one(row):
        mask = _otsu_mask(row)
        out = []
        for op in ops:
            m = im.morphology(mask, op, iterations)
            out.append({"image_id": int(row["image_id"]), "op": op,
                        "ones": int((m == 255).sum()), "mask": m.tobytes()})
        return out
    return im.map_frames(gray, one, _MORPH_SCHEMA, ["image_id", "height", "width", "gray", "otsu"])


def frame_morphology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return morphology(gray_frames(_frames(spark, data_dir)))


_CONTOUR_SCHEMA = _schema(("image_id", _L), ("threshold", _I), ("contour_id", _I),
                          ("n_points", _I), ("area", _D), ("x", _I), ("y", _I), ("w", _I),
                          ("h", _I), ("large", T.BooleanType()))


def otsu_contours(gray: DataFrame, min_area: float = 100.0) -> DataFrame:
    """Outer contours of each frame's Otsu mask, their polygon areas and boxes;
    ``large`` marks areas above ``min_area``."""
    def one(row):
        return [{"image_id": int(row["image_id"]), "threshold": int(row["otsu"]), **c,
                 "large": c["area"] > min_area} for c in im.outer_contours(_otsu_mask(row))]
    return im.map_frames(gray, one, _CONTOUR_SCHEMA, ["image_id", "height", "width", "gray", "otsu"])


def frame_otsu_contours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return otsu_contours(gray_frames(_frames(spark, data_dir)))


_EDGE_SCHEMA = _schema(("image_id", _L), ("low", _D), ("high", _D), ("edge_pixels", _L),
                       ("edges", _B))


def edges(gray: DataFrame, pairs: Sequence[tuple[float, float]] = EDGE_THRESHOLDS) -> DataFrame:
    """Edge map and count per frame and (low, high) pair; pairs fan out by ``explode``."""
    pair_col = F.explode(F.array(*[F.struct(F.lit(float(a)).alias("low"), F.lit(float(b)).alias("high"))
                                   for a, b in pairs]))
    fanned = gray.select("image_id", "height", "width", "gray", pair_col.alias("_p")).select(
        "image_id", "height", "width", "gray", "_p.low", "_p.high")

    def one(row):
        g = np.frombuffer(row["gray"], np.uint8).reshape(int(row["height"]), int(row["width"]))
        e = im.canny(g, float(row["low"]), float(row["high"]))
        return [{"image_id": int(row["image_id"]), "low": float(row["low"]), "high": float(row["high"]),
                 "edge_pixels": int((e == 255).sum()), "edges": e.tobytes()}]
    return im.map_frames(fanned, one, _EDGE_SCHEMA, ["image_id", "height", "width", "gray", "low", "high"])


def frame_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges(gray_frames(_frames(spark, data_dir)))


def rectify(frames: DataFrame, corners=RECT_CORNERS, out_w: int = 32, out_h: int = 24) -> DataFrame:
    """Warp a quadrilateral (relative corners, clockwise from top left) to out_w x out_h."""
    def one(row):
        img = im.frame_of(row)
        h, w = img.shape[:2]
        pts = np.array([[x * (w - 1), y * (h - 1)] for x, y in corners], dtype=np.float64)
        return [im.frame_row(row["image_id"], im.rectify(img, pts, out_w, out_h))]
    return im.map_frames(readable_frames(frames), one, im.FRAME_SCHEMA)


def frame_rectify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rectify(_frames(spark, data_dir))


# ---------------------------------------------------------------- detections


def keypoints(frames: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Pixel positions of keypoints of confident detections (Spark-side explode)."""
    dets = readable_frames(frames).select(
        "image_id", "height", "width", F.posexplode("detections").alias("det_no", "det")).where(
        F.col("det.score") >= min_score)
    kps = dets.select("image_id", "height", "width", "det_no",
                      F.posexplode("det.keypoints").alias("kp_no", "kp")).where(
        F.col("kp.x").isNotNull() & F.col("kp.y").isNotNull())
    px = (F.col("kp.x") * F.col("width")).cast("int")
    py = (F.col("kp.y") * F.col("height")).cast("int")
    inside = (px >= 0) & (px < F.col("width")) & (py >= 0) & (py < F.col("height"))
    return kps.select("image_id", F.col("det_no").cast("int"), F.col("kp_no").cast("int"),
                      px.alias("px"), py.alias("py"), inside.alias("inside"))


def blend_overlays(frames: DataFrame, overlay: np.ndarray, min_score: float = 0.7) -> DataFrame:
    """Blend ``overlay`` (BGRA) into each readable frame at its keypoints, clipped at the borders.

    A frame's row holds its detections, so pixels are not moved between machines.
    """
    points = F.flatten(F.transform(
        F.filter("detections", lambda d: d.score >= min_score),
        lambda d: F.transform(
            F.filter(d.keypoints, lambda k: k.x.isNotNull() & k.y.isNotNull()),
            lambda k: F.struct((k.x * F.col("width")).cast("int").alias("px"),
                               (k.y * F.col("height")).cast("int").alias("py")))))

    def one(row):
        img = im.frame_of(row)
        for p in (row["_pts"] if row["_pts"] is not None else []):
            if 0 <= p["px"] < row["width"] and 0 <= p["py"] < row["height"]:
                img = im.blend(img, overlay, int(p["px"]), int(p["py"]))
        return [im.frame_row(row["image_id"], img)]
    return im.map_frames(readable_frames(frames).withColumn("_pts", points), one,
                         im.FRAME_SCHEMA, im.FRAME_COLUMNS + ["_pts"])


def frame_keypoint_overlay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = _frames(spark, data_dir)
    pts = keypoints(frames)
    blend_overlays(frames, im.disc_overlay()).write.mode("errorifexists").parquet(
        run_dir(spark, "frame_overlays"))
    return pts


FRAME_KEYPOINT_OVERLAY_SQL = """
WITH f AS (SELECT * FROM frame_images WHERE data IS NOT NULL AND height > 0 AND width > 0
           AND octet_length(data) = height * width * n_channels),
d AS (SELECT image_id, height, width, u.det, u.det_no - 1 AS det_no
      FROM f, LATERAL (SELECT unnest(detections) AS det, generate_subscripts(detections, 1) AS det_no) u),
k AS (SELECT image_id, height, width, det_no, v.kp, v.kp_no - 1 AS kp_no
      FROM d, LATERAL (SELECT unnest(det.keypoints) AS kp, generate_subscripts(det.keypoints, 1) AS kp_no) v
      WHERE det.score >= 0.7)
SELECT image_id, det_no::INT AS det_no, kp_no::INT AS kp_no, trunc(kp.x * width)::INT AS px,
       trunc(kp.y * height)::INT AS py,
       trunc(kp.x * width) >= 0 AND trunc(kp.x * width) < width AND trunc(kp.y * height) >= 0
         AND trunc(kp.y * height) < height AS inside
FROM k WHERE kp.x IS NOT NULL AND kp.y IS NOT NULL
"""


def face_spans(frames: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Longest runs of consecutive frames of a video that all show a face.

    A frame shows one when a detection scores ``min_score`` or more; NULL and NaN scores
    do not count. Numbering the frames that show a face makes frame number minus position
    constant within a run, also for videos too long for one task.
    """
    scores = F.filter(F.transform("detections", lambda d: d.score),
                      lambda s: (s >= min_score) & ~F.isnan(s))
    shown = (readable_frames(frames).select("video_id", "frame_no", F.array_max(scores).alias("score"))
             .where(F.col("score").isNotNull())
             .groupBy("video_id", "frame_no").agg(F.max("score").alias("score")))
    runs = ordering.with_positions(shown, ["video_id"], ["frame_no"]).withColumn(
        "run", F.col("frame_no") - F.col("pos"))
    return runs.groupBy("video_id", "run").agg(
        F.min("frame_no").alias("first_frame"), F.max("frame_no").alias("last_frame"),
        F.count(F.lit(1)).alias("frames"), F.max("score").alias("best_score")).drop("run")


def video_face_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return face_spans(_frames(spark, data_dir))


VIDEO_FACE_SPANS_SQL = """
WITH s AS (
  SELECT video_id, frame_no, max(u.d.score) AS score
  FROM frame_images, LATERAL (SELECT unnest(detections) AS d) u
  WHERE octet_length(data) = height * width * n_channels AND u.d.score >= 0.7 AND NOT isnan(u.d.score)
  GROUP BY ALL),
first AS (SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM s p WHERE p.video_id = s.video_id AND p.frame_no = s.frame_no - 1))
SELECT s.video_id, f.frame_no AS first_frame, max(s.frame_no) AS last_frame,
       max(s.frame_no) - f.frame_no + 1 AS frames, max(s.score) AS best_score
FROM s ASOF JOIN first f ON s.video_id = f.video_id AND s.frame_no >= f.frame_no
GROUP BY s.video_id, f.frame_no
"""

_ANNOT_SCHEMA = _schema(("image_id", _L), ("shapes", _I), ("height", _I), ("width", _I),
                        ("n_channels", _I), ("data", _B))


def detection_shapes(frames: DataFrame, min_score: float = 0.7) -> DataFrame:
    """A shapes table from detections: each box as a rectangle, each keypoint a circle."""
    dets = readable_frames(frames).select(
        "image_id", "height", "width", F.posexplode("detections").alias("det_no", "det")).where(
        F.col("det.score") >= min_score)
    box = F.col("det.box")
    rect = F.struct(
        F.lit(0).alias("order"), F.lit("rect").alias("kind"),
        F.array((box.xmin * F.col("width")).cast("int"), (box.ymin * F.col("height")).cast("int"),
                ((box.xmin + box.width) * F.col("width")).cast("int"),
                ((box.ymin + box.height) * F.col("height")).cast("int")).alias("points"))
    circles = F.transform(F.filter("det.keypoints", lambda k: k.x.isNotNull() & k.y.isNotNull()),
                          lambda k, i: F.struct(
                              (i + 1).alias("order"), F.lit("circle").alias("kind"),
                              F.array((k.x * F.col("width")).cast("int"),
                                      (k.y * F.col("height")).cast("int"), F.lit(1)).alias("points")))
    shapes = dets.select("image_id", "det_no", F.explode(F.concat(F.array(rect), circles)).alias("s"))
    return shapes.select("image_id", "det_no", "s.order", "s.kind", "s.points")


def annotate(frames: DataFrame, shapes: DataFrame, blank: bool = False,
             colour=(0, 255, 0)) -> DataFrame:
    """Burn shapes into frames (or blank one-channel masks) in (det_no, order) order."""
    grouped = shapes.groupBy("image_id").agg(F.sort_array(F.collect_list(
        F.struct("det_no", "order", "kind", "points"))).alias("_shapes"))
    joined = readable_frames(frames).join(grouped, "image_id", "left")

    def one(row):
        img = im.frame_of(row)
        if blank:
            img = np.zeros(img.shape[:2] + (1,), dtype=np.uint8)
        todo = [{"kind": s["kind"], "points": list(s["points"]), "color": colour}
                for s in (row["_shapes"] if row["_shapes"] is not None else [])]
        out = im.draw(img, todo)
        return [im.frame_row(row["image_id"], out, shapes=len(todo))]
    return im.map_frames(joined, one, _ANNOT_SCHEMA, im.FRAME_COLUMNS + ["_shapes"])


def frame_annotate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = _frames(spark, data_dir)
    return annotate(frames, detection_shapes(frames))


# ---------------------------------------------------------------- export

_PNG_SCHEMA = _schema(("image_id", _L), ("path", T.StringType()), ("bytes", _L))


def export_png(frames: DataFrame, folder: str) -> DataFrame:
    """Write each readable frame as a PNG under ``folder/<video_id>/<image_id>.png``.

    Paths depend only on the ids and each file is written through a temporary name and
    renamed, so a rerun rewrites the same files and leaves no partial ones. ``folder`` is
    an absolute path or a URI that PyArrow's file systems know (``hdfs://``, ``s3://``).
    """
    def one(row):
        content = png.encode(row["data"], int(row["height"]), int(row["width"]), int(row["n_channels"]))
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{int(row['video_id'])}/{int(row['image_id'])}.png"
        store.create_dir(f"{root}/{int(row['video_id'])}")
        with store.open_output_stream(f"{root}/{name}.partial") as out:
            out.write(content)
        store.move(f"{root}/{name}.partial", f"{root}/{name}")
        return [{"image_id": int(row["image_id"]), "path": f"{folder}/{name}", "bytes": len(content)}]
    return im.map_frames(readable_frames(frames), one, _PNG_SCHEMA, im.FRAME_COLUMNS + ["video_id"])


def frame_png_export_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export to ``folder``; by default always to the same one in the shared work folder."""
    folder = folder or f"{work_dir(spark)}/frame_png"
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return export_png(_frames(spark, data_dir), folder)
