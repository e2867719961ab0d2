"""Fault injection for simulating a node failure at a chosen point in a job."""

from contextlib import contextmanager

import pytest


@contextmanager
def stop_at(owner, name: str, call: int):
    """Patch ``owner.name`` to raise on its ``call``-th call (1-based) and assert that the block fails with that error."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield
