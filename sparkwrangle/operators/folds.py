"""Callers' own aggregates with partial results that merge, so that no group is gathered in one place."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPREAD = 16
HELD = 1000


@dataclass(frozen=True)
class Fold:
    """An aggregate in three steps: the state of some rows, one state for two, and the result of a state.

    ``add`` gets an Arrow table of rows of one group. ``merge`` must not care about the order
    of its states. ``finish`` returns one value for each result column.
    """

    add: Callable[[pa.Table], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Sequence[Any]]


def _by_key(table: pa.Table, keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The rows of every key; nulls are a key of their own."""
    code = np.zeros(table.num_rows, np.int64)
    for key in keys:
        column = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        code = np.unique(code * (len(column.dictionary) + 1) + column.indices.to_numpy(), return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    cuts = np.flatnonzero(np.diff(code[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        rows = table.take(pa.array(order[a:b]))
        yield tuple(rows[key][0].as_py() for key in keys), rows


def fold_groups(df: DataFrame, keys: Sequence[str], fold: Fold, result: str) -> DataFrame:
    """One row per group: its keys and the columns of ``result``, which ``fold`` computes.

    Each task folds its rows of a group into one state. The states of a large group are first
    merged in ``SPREAD`` places, one state at a time, then in one. A table without rows gives none.
    """
    by = df.select(*keys).schema
    types = {"part": T.LongType(), "state": T.BinaryType()}
    states = T.StructType([*by, *(T.StructField(name, kind) for name, kind in types.items())])
    form = T.StructType([*by, *T.StructType.fromDDL(result)])
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in states])

    def rows_to_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = (TaskContext.get().partitionId()) % SPREAD
        held: dict[tuple, Any] = {}

        def packed() -> pa.RecordBatch:
            rows = [dict(zip(by.names, key), part=part, state=pickle.dumps(state)) for key, state in held.items()]
            return pa.RecordBatch.from_pylist(rows, arrow)

        for batch in batches:
            for key, rows in _by_key(pa.Table.from_batches([batch]), keys):
                state = fold.add(rows)
                held[key] = fold.merge(held[key], state) if key in held else state
            if len(held) > HELD:
                yield packed()
                held.clear()
        yield packed()

    def merged(batches: Iterator[pa.RecordBatch]) -> tuple[pa.RecordBatch, Any]:
        first, total = None, None
        for batch in batches:
            for state in batch.column("state"):
                state = pickle.loads(state.as_py())
                total = state if first is None else fold.merge(total, state)
                first = first or batch.slice(0, 1)
        return first, total

    def merge_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, total = merged(batches)
        yield first.set_column(first.schema.get_field_index("state"), "state", pa.array([pickle.dumps(total)], pa.binary()))

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, total = merged(batches)
        values = [pa.array([value], _arrow_type(f.dataType)) for value, f in zip(fold.finish(total), form.fields[len(by):])]
        yield pa.RecordBatch.from_arrays([*(first.column(name) for name in by.names), *values], form.names)

    return (df.mapInArrow(rows_to_states, states).groupBy(*keys, "part").applyInArrow(merge_some, states)
            .groupBy(*keys).applyInArrow(merge_all, form))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)
