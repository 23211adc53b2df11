"""Tests for caching state in a Python worker across the tasks of a job, and for its eviction."""

import pickle
import time
import weakref

import pytest

from claimloom.llm.worker_state import cache_per_worker


class SelfReferencingState:
    def __init__(self):
        self.itself = self


def use_state_as_task(acquire_state):
    """Acquire the state through a deserialized copy of the function, as a task does, and return a weak reference."""
    with pickle.loads(pickle.dumps(acquire_state))() as state:
        return weakref.ref(state)


def test_state_is_shared_across_tasks_until_evicted_by_another_job():
    first_job = cache_per_worker(SelfReferencingState)
    second_job = cache_per_worker(SelfReferencingState)
    state_ref = use_state_as_task(first_job)
    assert use_state_as_task(first_job)() is state_ref() is not None
    assert use_state_as_task(second_job)() is not None and state_ref() is None


def test_state_is_released_after_idle_timeout():
    state_ref = use_state_as_task(
        cache_per_worker(SelfReferencingState, idle_seconds=0.01)
    )
    deadline = time.monotonic() + 10
    while state_ref() and time.monotonic() < deadline:
        time.sleep(0.05)
    assert state_ref() is None


def test_state_does_not_expire_while_in_use():
    acquire_state = cache_per_worker(SelfReferencingState, idle_seconds=0.5)
    use_state_as_task(acquire_state)
    with acquire_state() as state:
        time.sleep(0.7)
    assert use_state_as_task(acquire_state)() is state


def test_state_is_discarded_after_task_failure():
    acquire_state = cache_per_worker(SelfReferencingState)
    with pytest.raises(MemoryError), acquire_state() as state:
        raise MemoryError
    assert use_state_as_task(acquire_state)() is not state
