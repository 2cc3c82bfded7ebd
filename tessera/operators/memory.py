"""Frames kept in memory, and the release of these and of stored tables once a batch is done."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

_UNDO: ContextVar[list[Callable[[], object]] | None] = ContextVar("undo", default=None)


def at_release(undo: Callable[[], object]) -> None:
    """Within `release_after`, call `undo` at the end of the block."""
    calls = _UNDO.get()
    if calls is not None:
        calls.append(undo)


def keep(df: DataFrame) -> DataFrame:
    """Persist `df`; within `release_after` only until the end of the block."""
    df = df.persist()
    at_release(df.unpersist)
    return df


@contextmanager
def release_after() -> Iterator[None]:
    """Release what the block kept in memory or stored; long-running jobs wrap each batch in it."""
    calls: list[Callable[[], object]] = []
    token = _UNDO.set(calls)
    try:
        yield
    finally:
        _UNDO.reset(token)
        for undo in calls:
            undo()
