"""Fault injection helpers that simulate a job crashing at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from math import inf
from unittest.mock import patch

from tillhouse.storage.table import Table


class SimulatedCrash(Exception):
    """Raised in place of a commit to simulate a crash."""


@contextmanager
def stop_before_write(
    path_suffix: str, after: int = 0, times: float = inf
) -> Iterator[None]:
    """Allow `after` writes to paths ending in `path_suffix`, then fail the next `times` writes."""
    original_commit, attempts = Table._commit, count()

    def commit_or_fail(self: Table, *args):
        if self.path.endswith(path_suffix) and after <= next(attempts) < after + times:
            raise SimulatedCrash(path_suffix)
        return original_commit(self, *args)

    with patch.object(Table, "_commit", commit_or_fail):
        yield
