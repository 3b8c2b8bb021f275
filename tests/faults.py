"""Fault injection that simulates a job crashing between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from windrow.sources import commits, outputs


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_after_write(number: int = 1) -> Iterator[None]:
    """Raise ``Stopped`` as soon as ``number`` writes have completed."""
    write_counter = count(1)

    def write_and_stop(*args):
        commits.write_commit(*args)
        if next(write_counter) == number:
            raise Stopped

    with patch.object(outputs, "write_commit", write_and_stop):
        yield
