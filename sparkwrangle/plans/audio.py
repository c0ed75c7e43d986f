"""Jobs over mono recordings (``audio_clips``): clip profiles, short-time spectra, mel power.

Profiles are Spark array expressions. Spectra need FFTs, so each clip is framed and
transformed with NumPy inside ``mapInPandas`` tasks, a block of frames at a time.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.session import run_dir, ship_package
from sparkwrangle.sources.tables import read_table

N_FFT, HOP = 4096, 512
CLIP_LEVEL = 0.999
N_MELS = 128
_BLOCK = 256  # frames transformed together


def _clips(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "audio_clips")


def clip_profile(clips: DataFrame, level: float = CLIP_LEVEL, keep: tuple = ("clip_id",)) -> DataFrame:
    """Length and loudness of each recording, after the columns in ``keep``."""
    s = F.col("samples")
    n = F.size(s)
    sq = F.aggregate(s, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    peak = F.array_max(F.transform(s, lambda x: F.abs(x.cast("double"))))
    clipped = F.size(F.filter(s, lambda x: F.abs(x) >= level))
    empty = n == 0
    return clips.select(
        *keep, "sr", n.cast("long").alias("n_samples"), (n / F.col("sr")).alias("duration"),
        F.when(~empty, F.sqrt(sq / n)).alias("rms"), F.when(~empty, peak).alias("peak"),
        F.when(~empty, clipped / n).alias("clipped_share"))


def audio_clip_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every clip; empty clips are also written to an invalid-clip table."""
    clips = _clips(spark, data_dir)
    clips.where(F.size("samples") == 0).select(
        "clip_id", "origin", "sr", F.lit("empty recording").alias("reason")).write.mode(
        "errorifexists").parquet(run_dir(spark, "audio_invalid"))
    return clip_profile(clips)


AUDIO_CLIP_PROFILE_SQL = """
SELECT clip_id, sr, len(samples)::BIGINT AS n_samples, len(samples) / sr AS duration,
       CASE WHEN len(samples) > 0 THEN sqrt(list_sum(list_transform(samples, lambda x: x::DOUBLE * x::DOUBLE)) / len(samples)) END AS rms,
       CASE WHEN len(samples) > 0 THEN list_max(list_transform(samples, lambda x: abs(x::DOUBLE))) END AS peak,
       CASE WHEN len(samples) > 0 THEN len(list_filter(samples, lambda x: abs(x) >= 0.999)) / len(samples) END AS clipped_share
FROM audio_clips
"""


def hann(n: int = N_FFT) -> np.ndarray:
    """Periodic Hann window w[j] = 0.5 - 0.5 cos(2 pi j / n)."""
    return 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n) / n)


def stft_blocks(y: np.ndarray, n_fft: int = N_FFT, hop: int = HOP) -> Iterator[tuple[int, np.ndarray]]:
    """(first frame, complex spectra of a block of frames) of a centred, zero-padded signal."""
    pad = np.concatenate([np.zeros(n_fft // 2), y.astype(np.float64), np.zeros(n_fft // 2)])
    n_frames = len(y) // hop + 1
    win = hann(n_fft)
    for start in range(0, n_frames, _BLOCK):
        idx = np.arange(start, min(n_frames, start + _BLOCK))[:, None] * hop + np.arange(n_fft)
        yield start, np.fft.rfft(pad[idx] * win, axis=1)


_STFT_SCHEMA = T.StructType([
    T.StructField("clip_id", T.LongType()), T.StructField("frame", T.IntegerType()),
    T.StructField("peak_bin", T.IntegerType()), T.StructField("peak_hz", T.DoubleType()),
    T.StructField("peak_magnitude", T.DoubleType()), T.StructField("energy", T.DoubleType())])


def stft_summary(clips: DataFrame) -> DataFrame:
    """Per clip and frame: the strongest bin, its frequency and magnitude, and the energy."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for clip_id, sr, samples in zip(pdf["clip_id"], pdf["sr"], pdf["samples"]):
                y = np.asarray(samples, dtype=np.float64)
                if y.size == 0:
                    continue
                for start, spec in stft_blocks(y):
                    mag = np.abs(spec)
                    peak = mag.argmax(axis=1)
                    rows = np.arange(len(peak))
                    yield pd.DataFrame({
                        "clip_id": int(clip_id), "frame": (start + rows).astype(np.int32),
                        "peak_bin": peak.astype(np.int32), "peak_hz": peak * float(sr) / N_FFT,
                        "peak_magnitude": mag[rows, peak], "energy": (mag ** 2).sum(axis=1)})
    ship_package(clips.sparkSession)
    return clips.select("clip_id", "sr", "samples").mapInPandas(run, _STFT_SCHEMA)


def audio_stft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stft_summary(_clips(spark, data_dir))


def hz_to_mel(f: np.ndarray) -> np.ndarray:
    """Slaney mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    lin = f / (200.0 / 3)
    log = 15.0 + np.log(np.maximum(f, 1e-12) / 1000.0) / (np.log(6.4) / 27.0)
    return np.where(f >= 1000.0, log, lin)


def mel_to_hz(m: np.ndarray) -> np.ndarray:
    m = np.asarray(m, dtype=np.float64)
    lin = m * (200.0 / 3)
    log = 1000.0 * np.exp((np.log(6.4) / 27.0) * (m - 15.0))
    return np.where(m >= 15.0, log, lin)


def mel_filters(sr: int, n_fft: int = N_FFT, n_mels: int = N_MELS) -> np.ndarray:
    """Triangular, area-normalised mel filters (n_mels x (n_fft/2 + 1))."""
    freqs = np.linspace(0, sr / 2, n_fft // 2 + 1)
    edges = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(sr / 2), n_mels + 2))
    w = np.zeros((n_mels, len(freqs)))
    for i in range(n_mels):
        lo, mid, hi = edges[i], edges[i + 1], edges[i + 2]
        up = (freqs - lo) / (mid - lo)
        down = (hi - freqs) / (hi - mid)
        w[i] = np.maximum(0, np.minimum(up, down)) * (2.0 / (hi - lo))
    return w


_MEL_SCHEMA = T.StructType([
    T.StructField("clip_id", T.LongType()), T.StructField("frame", T.IntegerType()),
    T.StructField("mel_db", T.ArrayType(T.DoubleType()))])


def mel_db(clips: DataFrame, n_mels: int = N_MELS, amin: float = 1e-10, top_db: float = 80.0) -> DataFrame:
    """Mel power spectrogram in decibels (10 log10 of power, floored at ``amin``, and at
    most ``top_db`` below the clip's loudest value)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[int, np.ndarray] = {}
        for pdf in batches:
            for clip_id, sr, samples in zip(pdf["clip_id"], pdf["sr"], pdf["samples"]):
                y = np.asarray(samples, dtype=np.float64)
                if y.size == 0:
                    continue
                fb = cache.setdefault(int(sr), mel_filters(int(sr), N_FFT, n_mels))
                parts = [(start, np.abs(spec) ** 2 @ fb.T) for start, spec in stft_blocks(y)]
                db = [10 * np.log10(np.maximum(amin, p)) for _, p in parts]
                top = max(float(d.max()) for d in db)
                for (start, _), d in zip(parts, db):
                    d = np.maximum(d, top - top_db)
                    yield pd.DataFrame({"clip_id": int(clip_id),
                                        "frame": np.arange(start, start + len(d), dtype=np.int32),
                                        "mel_db": list(d)})
    ship_package(clips.sparkSession)
    return clips.select("clip_id", "sr", "samples").mapInPandas(run, _MEL_SCHEMA)


def audio_mel_db_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mel_db(_clips(spark, data_dir))
