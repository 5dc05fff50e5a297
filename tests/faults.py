"""Fault injection helpers for simulating a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at(target: str, damage=None) -> Iterator[None]:
    """Patch the function ``target`` to simulate a crash, and assert that the block reaches it.

    If given, ``damage`` is called first with the function's arguments to simulate a partial write.
    """

    def crash(*args, **kwargs):
        if damage:
            damage(*args, **kwargs)
        raise Stopped

    with mock.patch(target, crash), pytest.raises(Stopped):
        yield
