"""What a worker process keeps between tasks. Workers live on, so anything they hold adds up over a job's stages."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_kept: list = []


def model_for(key: Any, make: Callable[[Any], Any]) -> Any:
    """``make(key)``, built once and kept until another model is asked for."""
    if not _kept or _kept[0] is not make or _kept[1] != key:
        _kept.clear()
        _kept.extend((make, key, make(key)))
    return _kept[2]


def release_memory() -> None:
    """Give memory that is free inside the process back to the system."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
