"""Data that a Python worker keeps from one batch to the next, but not from one stage to the next."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from functools import lru_cache, wraps

import pyarrow as pa
from pyspark import TaskContext

_caches: list = []
_stage: list[int | None] = [None]


def _give_back_memory() -> None:
    """Returns freed memory to the system, which Arrow and the C library would otherwise keep for this process."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def stage_cache(maxsize: int) -> Callable[[Callable], Callable]:
    """Like ``lru_cache``, but everything kept so is dropped once the worker serves another stage.

    Spark uses its Python workers again for later stages, which need the memory for themselves.
    """
    def decorate(make: Callable) -> Callable:
        cached = lru_cache(maxsize)(make)
        _caches.append(cached)

        @wraps(make)
        def get(*args):
            task = TaskContext.get()
            stage = task.stageId() if task else None
            if stage != _stage[0]:
                for cache in _caches:
                    cache.cache_clear()
                _give_back_memory()
                _stage[0] = stage
            return cached(*args)
        return get
    return decorate
