"""Fault injection helpers that fail a job just before or just after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from courtcast.sources.namespace import Namespace

FAILURE_MESSAGE = "stopped by the test"


def fail_before_commit(table: str):
    """Fail the job after the table's files are written but before they are committed."""
    return _inject_commit_failure(table, committed=False)


def fail_after_commit(table: str):
    """Fail the job immediately after the table is committed."""
    return _inject_commit_failure(table, committed=True)


@contextmanager
def _inject_commit_failure(table: str, committed: bool) -> Iterator[None]:
    original_commit = Namespace._commit

    def commit_with_failure(namespace, name, record):
        if name != table or committed:
            original_commit(namespace, name, record)
        if name == table:
            raise InterruptedError(FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patch.setattr(Namespace, "_commit", commit_with_failure)
        yield
