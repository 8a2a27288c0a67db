"""Caching and memory cleanup between tasks in a Python worker.

Spark reuses Python workers across stages, so anything they retain adds to the executor's memory
usage for the rest of the application.
"""

import ctypes
import platform
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa

Value = TypeVar("Value")

_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None

_previous_task_cache: dict[Hashable, Any] = {}
_current_task_cache: dict[Hashable, Any] = {}


def get_or_create_cached(key: Hashable, factory: Callable[[], Value]) -> Value:
    """Get or create an expensive value, cached across tasks until a task does not request it."""
    if key not in _current_task_cache:
        _current_task_cache[key] = (
            _previous_task_cache[key] if key in _previous_task_cache else factory()
        )
    return _current_task_cache[key]


@contextmanager
def task_scope() -> Iterator[None]:
    """On exit, evict cache entries the task did not use and release freed memory to the OS."""
    try:
        yield
    finally:
        _previous_task_cache.clear()
        _previous_task_cache.update(_current_task_cache)
        _current_task_cache.clear()
        pa.default_memory_pool().release_unused()
        if _GLIBC:
            _GLIBC.malloc_trim(0)
