"""Fault injection that fails a job after it writes data but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from gatecast.storage import files


@contextmanager
def stop_before_commit(in_path: str = "", after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to paths containing ``in_path``, then fail the next and expect the error."""
    original_create = files.create
    attempted_commits = []

    def create_or_fail(spark, path, text=""):
        if "/_commits/" in path and in_path in path:
            attempted_commits.append(path)
            if len(attempted_commits) > after:
                raise OSError("stopped for the test")
        original_create(spark, path, text)

    with patch.object(files, "create", create_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
