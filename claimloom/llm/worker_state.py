"""Cache an object per Python worker so that a job's tasks can share it, and evict it once it is no longer in use.

Spark reuses Python workers and does not notify them when a job ends. Without eviction, a tokenizer and its caches
would stay in memory for the rest of the session, costing every later job over 100 MB per core.
"""

import gc
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

import pyarrow as pa

IDLE_TIMEOUT_SECONDS = 10.0

State = TypeVar("State")
_idle_states: dict[uuid.UUID, tuple[object, threading.Timer]] = {}


def cache_per_worker(
    build: Callable[[], State], idle_seconds: float = IDLE_TIMEOUT_SECONDS
) -> Callable[[], AbstractContextManager[State]]:
    """Return a context manager factory that tasks can call to acquire their worker's cached result of ``build``.

    The cached object is evicted after ``idle_seconds`` without use, or when another job builds its own.
    """
    return partial(_acquire, uuid.uuid4(), build, idle_seconds)


@contextmanager
def _acquire(
    job: uuid.UUID, build: Callable[[], State], idle_seconds: float
) -> Iterator[State]:
    state, eviction_timer = _idle_states.pop(job, (None, None))
    if eviction_timer:
        eviction_timer.cancel()
    else:
        for other_job in list(_idle_states):
            _release(other_job)
        state = build()
    yield state
    eviction_timer = threading.Timer(idle_seconds, _release, [job])
    eviction_timer.daemon = True
    _idle_states[job] = state, eviction_timer
    eviction_timer.start()


def _release(job: uuid.UUID) -> None:
    if _idle_states.pop(job, None):
        # Force garbage collection because objects that memoize their own methods form reference cycles.
        gc.collect()
        pa.default_memory_pool().release_unused()
