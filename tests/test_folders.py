"""Folders of files: decoded rows against files built here, broken ones included."""

import datetime
import io
import struct
import wave
import zipfile
import zlib

import numpy as np

from sparkwrangle.plans import frames
from sparkwrangle.sources.workbooks import workbook_bytes

FILES = "file_id long, path string, content binary"


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _styled(content: bytes) -> bytes:
    """The same workbook with a formatted cell without value in B2."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b'<c r="C2">', b'<c r="B2" s="1"/><c r="C2">'))
    return out.getvalue()


def test_picture_export_rewrites_the_same_files(spark, sf0001, tmp_path):
    def names():
        frames.frame_png_export_job(spark, sf0001, f"file://{tmp_path}").collect()
        return sorted(str(p) for p in tmp_path.rglob("*") if p.is_file())
    first = names()
    assert first and names() == first
