"""Frame and audio jobs on the supplied tables against direct per-item computations.

Expected values are computed here from the raw Parquet rows with plain loops and NumPy,
independently of the library's kernels.
"""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkwrangle.plans import audio, frames


@pytest.fixture(scope="module")
def raw_frames(sf001):
    t = pq.read_table(os.path.join(sf001, "frame_images.parquet")).to_pylist()
    out = {}
    for r in t:
        ok = r["data"] is not None and r["height"] > 0 and r["width"] > 0 and \
            len(r["data"]) == r["height"] * r["width"] * r["n_channels"]
        if ok:
            out[r["image_id"]] = np.frombuffer(r["data"], np.uint8).reshape(
                r["height"], r["width"], r["n_channels"])
    return out


def _gray(img):
    if img.shape[2] == 1:
        return img[:, :, 0].astype(int)
    h, w, _ = img.shape
    g = np.zeros((h, w), dtype=int)
    for y in range(h):
        for x in range(w):
            b, gg, r = (int(v) for v in img[y, x, :3])
            g[y, x] = (299 * r + 587 * gg + 114 * b + 500) // 1000
    return g


def test_gray_and_sweep_jobs(spark, sf001, raw_frames):
    got = {r.image_id: r for r in frames.frame_gray_job(spark, sf001).collect()}
    assert set(got) == set(raw_frames)
    for i, img in raw_frames.items():
        g = _gray(img)
        assert np.frombuffer(got[i].gray, np.uint8).tolist() == g.ravel().tolist()
        assert math.isclose(got[i].mean_gray, g.mean())
    for r in frames.frame_threshold_sweep_job(spark, sf001).collect():
        assert r.above == int((_gray(raw_frames[r.image_id]) > r.t).sum())


def test_otsu_job(spark, sf001, raw_frames):
    for r in frames.frame_otsu_threshold_job(spark, sf001).collect():
        g = _gray(raw_frames[r.image_id]).ravel()
        best, best_t = -1.0, None
        for t in range(256):
            lo, hi = g[g <= t], g[g > t]
            v = 0.0 if len(lo) == 0 or len(hi) == 0 else \
                (len(lo) / len(g)) * (len(hi) / len(g)) * (lo.mean() - hi.mean()) ** 2
            if v > best * (1 + 1e-12) + 1e-300:
                best, best_t = v, t
        assert r.threshold == best_t
        assert r.above == int((g > best_t).sum())


def test_crop_and_resize_jobs(spark, sf001, raw_frames):
    for r in frames.frame_crop_job(spark, sf001).collect():
        img = raw_frames[r.image_id]
        want = img[6:30, 8:40]
        assert (r.height, r.width, r.n_channels) == want.shape
        assert r.data == want.tobytes()
    for r in frames.frame_resize_job(spark, sf001).collect():
        img = raw_frames[r.image_id].astype(float)
        h, w, c = img.shape[0] // 2, img.shape[1] // 2, img.shape[2]
        out = np.zeros((h, w, c))
        for y in range(h):
            for x in range(w):
                out[y, x] = img[2 * y:2 * y + 2, 2 * x:2 * x + 2].reshape(-1, c).mean(axis=0)
        assert r.data == np.round(out).astype(np.uint8).tobytes()


def test_blur_job_matches_direct_convolution(spark, sf001, raw_frames):
    sigma = 0.3 * ((5 - 1) * 0.5 - 1) + 0.8
    k1 = np.exp(-((np.arange(5) - 2) ** 2) / (2 * sigma ** 2))
    k1 /= k1.sum()
    kernel = np.outer(k1, k1)
    for r in list(frames.frame_blur_job(spark, sf001).collect())[:6]:
        img = raw_frames[r.image_id].astype(float)
        h, w, c = img.shape
        pad = np.pad(img, ((2, 2), (2, 2), (0, 0)), mode="reflect")
        want = np.zeros_like(img)
        for y in range(h):
            for x in range(w):
                want[y, x] = (pad[y:y + 5, x:x + 5] * kernel[:, :, None]).sum(axis=(0, 1))
        got = np.frombuffer(r.data, np.uint8).reshape(h, w, c).astype(int)
        assert np.abs(got - np.rint(want)).max() <= 1


def test_morphology_and_adaptive_jobs(spark, sf001, raw_frames):
    otsu = {r.image_id: r.threshold for r in frames.frame_otsu_threshold_job(spark, sf001).collect()}
    for r in frames.frame_morphology_job(spark, sf001).where("op = 'dilate'").collect():
        g = _gray(raw_frames[r.image_id])
        m = np.where(g > otsu[r.image_id], 255, 0)
        h, w = m.shape
        want = np.zeros_like(m)
        for y in range(h):
            for x in range(w):
                want[y, x] = m[max(0, y - 1):y + 2, max(0, x - 1):x + 2].max()
        assert np.frombuffer(r.mask, np.uint8).tolist() == want.ravel().tolist()
        assert r.ones == int((want == 255).sum())
    for r in list(frames.frame_adaptive_threshold_job(spark, sf001).collect())[:4]:
        g = _gray(raw_frames[r.image_id])
        pad = np.pad(g, 5, mode="edge")
        h, w = g.shape
        want = np.array([[255 if g[y, x] - np.round(pad[y:y + 11, x:x + 11].mean()) > -2 else 0
                          for x in range(w)] for y in range(h)])
        assert np.frombuffer(r.mask, np.uint8).tolist() == want.ravel().tolist()


def test_edges_rectify_and_annotate_jobs(spark, sf001, raw_frames):
    edges = frames.frame_edges_job(spark, sf001).collect()
    assert {(r.low, r.high) for r in edges} == set(frames.EDGE_THRESHOLDS)
    by = {}
    for r in edges:
        by.setdefault(r.image_id, {})[r.high] = r.edge_pixels
        assert r.edge_pixels == sum(1 for b in r.edges if b == 255)
    assert all(v[200.0] <= v[150.0] for v in by.values())  # higher thresholds keep fewer edges
    for r in frames.frame_rectify_job(spark, sf001).collect():
        assert (r.height, r.width) == (24, 32) and len(r.data) == 24 * 32 * r.n_channels
    ann = {r.image_id: r for r in frames.frame_annotate_job(spark, sf001).collect()}
    for i, r in ann.items():
        changed = r.data != raw_frames[i].tobytes()
        assert changed == (r.shapes > 0)


def test_mel_spectrogram_job(spark, sf001):
    clips = audio.mel_db(spark.read.parquet(os.path.join(sf001, "audio_clips.parquet"))).collect()
    per_clip = {}
    for r in clips:
        assert len(r.mel_db) == audio.N_MELS and all(math.isfinite(v) for v in r.mel_db)
        per_clip.setdefault(r.clip_id, []).append(max(r.mel_db))
    for c, tops in per_clip.items():
        assert min(min(r.mel_db) for r in clips if r.clip_id == c) >= max(tops) - 80.0 - 1e-9
    fb = audio.mel_filters(16000)
    assert fb.shape == (128, 2049) and (fb >= 0).all() and (fb.sum(axis=1) > 0).all()


def test_overlay_blend_formula():
    from sparkwrangle.operators import images as im
    base = np.full((9, 9, 3), 100, dtype=np.uint8)
    over = np.zeros((3, 3, 4), dtype=np.uint8)
    over[:, :, 2] = 250
    over[:, :, 3] = 51  # a = 0.2
    out = im.blend(base, over, 0, 0)  # centred on the corner: clipped to a 2 x 2 block
    assert out[0, 0].tolist() == [80, 80, 130] and out[1, 1].tolist() == [80, 80, 130]
    assert out[2, 2].tolist() == [100, 100, 100]
