"""Minimal perfect hashing of a table of distinct numbers, and dense vectors indexed by it.

The keys are dealt into buckets, and each bucket is hashed in a task of its own. Its keys
are thrown into twice as many places as there are keys; those that lie alone stay, the
others are thrown again at the next level. The rank of a key's place among all taken places
is its index, so ``n`` keys get the indexes 0 to n - 1 at about four bits a key. A key that
was never hashed can land on a taken place, so the keys are kept too and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import mix

BUCKET_KEYS = 20_000
SLICE = 1 << 16
FAN_IN = 16


def _place(keys: np.ndarray, level: int, size) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % size).astype(np.int64)


def hash_levels(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places at each level, a bit for each taken place, and the keys in the order of their index."""
    sizes, bits, ordered, level = [], [], [keys[:0]], 0
    while len(keys):
        size = 64 * (len(keys) // 32 + 1)
        at = _place(keys, level, np.uint64(size))
        alone = np.bincount(at, minlength=size) == 1
        stays = alone[at]
        sizes.append(size)
        bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
        ordered.append(keys[stays][np.argsort(at[stays])])
        keys, level = keys[~stays], level + 1
    return np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *bits]), np.concatenate(ordered)


class PerfectHash:
    """Index of each known key, read for many keys at once."""

    def __init__(self, buckets: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        levels = max([len(sizes) for sizes, _, _ in buckets], default=0)
        self.size = np.zeros((levels + 1, max(len(buckets), 1)), np.int64)  # the last level is empty
        for k, (sizes, _, _) in enumerate(buckets):
            self.size[:len(sizes), k] = sizes
        by_bucket = self.size.T.ravel()
        self.start = (np.cumsum(by_bucket) - by_bucket).reshape(self.size.T.shape).T
        self.words = np.concatenate([np.zeros(0, np.uint64), *[bits for _, bits, _ in buckets]])
        taken = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(taken) - taken
        self.keys = np.concatenate([np.zeros(0, np.int64), *[keys for _, _, keys in buckets]])

    def __len__(self) -> int:
        return len(self.keys)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, -1 for unknown ones."""
        out = np.full(len(keys), -1, np.int64)
        left, bucket = np.arange(len(keys)), keys % self.size.shape[1]
        for level in range(len(self.size)):
            there = self.size[level, bucket] > 0
            left, bucket = left[there], bucket[there]
            if not len(left):
                break
            at = self.start[level, bucket] + _place(keys[left], level, self.size[level, bucket].astype(np.uint64))
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = self.before[at[hit] >> 6] + below[hit]
            left, bucket = left[~hit], bucket[~hit]
        known = out >= 0
        known[known] = self.keys[out[known]] == keys[known]
        return np.where(known, out, -1)


def perfect_hash(keys: DataFrame, key: str) -> PerfectHash:
    """Hash the distinct non-negative numbers of a column; repeated keys count once, nulls not at all.

    The keys come to the driver as part of the result: hash only keys whose number has a bound.
    """
    keys = keys.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct()
    buckets = keys.count() // BUCKET_KEYS * 2 + 1

    def build(table: pa.Table) -> pa.Table:
        values = table["key"].to_numpy()
        sizes, bits, ordered = hash_levels(values)
        return pa.table({"bucket": [int(values[0] % buckets)], "sizes": [sizes.tobytes()], "bits": [bits.tobytes()],
                         "keys": [ordered.tobytes()]})

    rows = keys.groupBy(F.col("key") % buckets).applyInArrow(build, "bucket long, sizes binary, bits binary, keys binary")
    none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    found = [none] * buckets
    for row in rows.collect():
        found[row.bucket] = (np.frombuffer(row.sizes, np.int64), np.frombuffer(row.bits, np.uint64),
                             np.frombuffer(row.keys, np.int64))
    return PerfectHash(found)


def summed_vector(counts: DataFrame, index, key: str, n: str) -> np.ndarray:
    """Sum of ``n`` under every key of a perfect hash (given as a broadcast), as one dense vector.

    Each task adds its rows up in a vector of its own; vectors are then added in a tree, slice
    by slice. There are no more vectors than rows would fill, so dense ones never take more
    room than the rows did.
    """
    size = len(index.value)
    parts = max(1, counts.count() // max(size, 1))

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            at = index.value.get(batch.column(0).to_numpy())
            np.add.at(total, at[at >= 0], batch.column(1).to_numpy()[at >= 0])
        part = TaskContext.get().partitionId()
        for at in range(0, size, SLICE):
            yield pa.record_batch({"part": [part], "slice": [at // SLICE], "total": [total[at:at + SLICE].tobytes()]})

    def add_vectors(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in table["total"])
        return pa.table({"part": [table["part"][0].as_py() // FAN_IN], "slice": table["slice"][:1], "total": [total.tobytes()]})

    form = "part long, slice long, total binary"
    vectors = counts.select(key, n).coalesce(parts).mapInArrow(add_rows, form)
    while parts > 1:
        vectors = vectors.groupBy("slice", F.floor(F.col("part") / FAN_IN)).applyInArrow(add_vectors, form)
        parts = -(-parts // FAN_IN)
    out = np.zeros(size, np.int64)
    for row in vectors.collect():
        piece = np.frombuffer(row.total, np.int64)
        out[row.slice * SLICE:row.slice * SLICE + len(piece)] = piece
    return out
