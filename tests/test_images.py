"""Frame kernels and jobs: exact gray, turns, resize, blur, Otsu, masks, PNG and workbooks."""

import numpy as np
import pytest

from sparkwrangle.operators import images as im
from sparkwrangle.plans import frames
from sparkwrangle.sources import workbooks
from sparkwrangle.sources.tables import SCHEMAS

RNG = np.random.default_rng(5)


def _frame_rows():
    """Made-up frames for the test: colour, gray, alpha and an unreadable one."""
    out, rng = [], np.random.default_rng(11)
    for i, (h, w, c) in enumerate([(6, 5, 3), (4, 7, 1), (5, 5, 4), (9, 8, 3)]):
        img = rng.integers(0, 256, size=(h, w, c), dtype=np.uint8)
        out.append((i, 0, i, 10.0, f"v/{i}", h, w, c, {1: 0, 3: 16, 4: 24}[c], img.tobytes(), []))
    out.append((9, 0, 9, 10.0, "v/9", -1, -1, -1, -1, None, None))
    return out


@pytest.fixture(scope="module")
def frame_df(spark):
    from sparkwrangle.session import ship_package
    ship_package(spark)
    return spark.createDataFrame(_frame_rows(), SCHEMAS["frame_images"])


def test_gray_is_exact_rounding():
    img = RNG.integers(0, 256, size=(20, 20, 3), dtype=np.uint8)
    b, g, r = (img[:, :, k].astype(np.float64) for k in range(3))
    want = np.floor(0.299 * r + 0.587 * g + 0.114 * b + 0.5)
    assert np.array_equal(im.gray(img), want.astype(np.uint8))


def test_four_turns_and_rotation_rule():
    img = np.arange(6, dtype=np.uint8).reshape(2, 3, 1) + 1
    turned = im.rotate_cw(img)
    assert turned[:, :, 0].tolist() == [[4, 1], [5, 2], [6, 3]]
    assert np.array_equal(im.rotate_cw(img, 4), img)


def test_resize_and_blur():
    img = RNG.integers(0, 256, size=(7, 9, 3), dtype=np.uint8)
    small = im.resize_area(img, 2, 2)
    assert small.shape == (3, 4, 3)
    assert small[1, 2, 0] == np.round(img[2:4, 4:6, 0].astype(float).mean())
    flat = np.full((6, 6, 1), 77, dtype=np.uint8)
    assert np.array_equal(im.blur(flat), flat)


def test_otsu_matches_float_search():
    g = np.concatenate([RNG.integers(20, 60, 300), RNG.integers(150, 220, 200)]).astype(np.uint8)
    hist = im.histogram256(g)
    best, best_t = -1.0, 0
    for t in range(256):
        lo, hi = g[g <= t].astype(float), g[g > t].astype(float)
        v = 0.0 if len(lo) == 0 or len(hi) == 0 else \
            (len(lo) / len(g)) * (len(hi) / len(g)) * (lo.mean() - hi.mean()) ** 2
        if v > best + 1e-12:
            best, best_t = v, t
    assert im.otsu_threshold(hist) == best_t


def test_adaptive_threshold_matches_brute_force():
    g = RNG.integers(0, 256, size=(8, 10), dtype=np.uint8)
    got = im.adaptive_mask(g, 3, 2)
    pad = np.pad(g.astype(float), 1, mode="edge")
    for y in range(8):
        for x in range(10):
            mean = np.round(pad[y:y + 3, x:x + 3].mean())
            assert got[y, x] == (255 if g[y, x] - mean > -2 else 0)


def test_morphology_open_close():
    m = np.zeros((7, 7), dtype=np.uint8)
    m[2:5, 2:5] = 255
    m[0, 6] = 255  # an isolated speck
    assert im.morphology(m, "open")[0, 6] == 0
    assert (im.morphology(m, "dilate") == 255).sum() == 25 + 3  # (1, 5) is shared
    assert (im.morphology(m, "erode") == 255).sum() == 1


def test_contour_area_of_square():
    m = np.zeros((10, 10), dtype=np.uint8)
    m[2:7, 3:8] = 255
    (c,) = im.outer_contours(m)
    assert (c["x"], c["y"], c["w"], c["h"], c["area"]) == (3, 2, 5, 5, 16.0)


def test_workbook_round_trip():
    content = workbooks.workbook_bytes([("rates", [["cate", "rate"], ["0801", 0.5], ["총합", None]]),
                                        ("x", [[1, True]])])
    rows = list(workbooks.read_workbook(content))
    assert rows[0] == ("rates", 0, ["cate", "rate"])
    assert rows[1] == ("rates", 1, ["0801", "0.5"])
    assert rows[2] == ("rates", 2, ["총합"])
    assert rows[3] == ("x", 0, ["1", "1"])


def test_colour_order_tensor_and_paste():
    img = np.arange(2 * 2 * 3, dtype=np.uint8).reshape(2, 2, 3)
    assert im.bgr_to_rgb(img)[0, 0].tolist() == [2, 1, 0]
    t = im.to_tensor(img)
    assert t.shape == (3, 2, 2) and t[2, 0, 0] == np.float32(2 / 255)
    pasted = im.paste(np.zeros((4, 4, 1), np.uint8), 3, 3, (2, 2, (9,)))
    assert pasted.sum() == 9 and pasted[3, 3, 0] == 9


def test_png_files_read_back_through_spark_image_source(spark, frame_df, tmp_path):
    from sparkwrangle.sources.io import scan_images
    folder = str(tmp_path / "pngs")
    written = {r.path.rsplit("/", 1)[-1]: r.image_id for r in frames.export_png(frame_df, folder).collect()}
    scanned = scan_images(spark, folder + "/*")
    assert frames.gray_frames(scanned).count() == len(written)  # feeds the frame jobs directly
    back = scanned.collect()
    raw = {r[0]: r for r in _frame_rows()}
    for r in back:
        src = raw[written[r.origin.rsplit("/", 1)[-1]]]
        assert (r.height, r.width, r.n_channels, bytes(r.data)) == (src[5], src[6], src[7], src[9])


def test_bilinear_resize_keeps_constant_and_corners():
    flat = np.full((5, 7, 3), 42, dtype=np.uint8)
    assert np.array_equal(im.resize_linear(flat, 10, 3), np.full((3, 10, 3), 42, dtype=np.uint8))
    ramp = np.tile(np.arange(0, 200, 50, dtype=np.uint8), (2, 1))[:, :, None]
    assert im.resize_linear(ramp, 4, 2)[:, :, 0].tolist() == ramp[:, :, 0].tolist()


def test_contour_modes_on_a_ring():
    m = np.zeros((12, 12), dtype=np.uint8)
    m[2:10, 2:10] = 255
    m[4:8, 4:8] = 0      # a hole
    m[5:7, 5:7] = 255    # an island inside the hole
    outer = im.contours(m, "external")
    assert len(outer) == 1 and outer[0]["w"] == 8
    tree = {(c["hole"], c["w"]): c for c in im.contours(m, "tree")}
    ring, hole, island = tree[(False, 8)], tree[(True, 4)], tree[(False, 2)]
    assert ring["parent_id"] == -1 and hole["parent_id"] == ring["contour_id"]
    assert island["parent_id"] == hole["contour_id"]
    assert all(c["parent_id"] == -1 for c in im.contours(m, "list"))
    simple = im.contours(m, "external", "simple")[0]
    assert simple["n_points"] == 4 and simple["area"] == outer[0]["area"] == 49.0
