"""Fault injection for interrupting a job at a specific filesystem operation."""

from contextlib import contextmanager

import pytest

from deskflow import filesystem


@contextmanager
def stopped_at(operation: str, path_substring: str = ""):
    """Inject and expect an InterruptedError when ``operation`` is called on a matching target path."""
    original_operation = getattr(filesystem, operation)

    def interrupt_on_match(spark, *paths):
        if path_substring in paths[-1]:
            raise InterruptedError
        original_operation(spark, *paths)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, operation, interrupt_on_match)
        yield
