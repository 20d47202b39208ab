"""Fault injection helpers that simulate a job crash just before or after a commit."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pricewright.sources.filesystem import Folder


class SimulatedCrash(Exception):
    pass


def stopped_before_commit(table_name: str):
    """Simulate a crash after the table's data files are written but before they are committed."""
    return _fail_at_commit(table_name, commit=False)


def stopped_after_commit(table_name: str):
    """Simulate a crash immediately after a write to the table is committed."""
    return _fail_at_commit(table_name, commit=True)


@contextmanager
def _fail_at_commit(table_name: str, commit: bool):
    original_touch = Folder.touch

    def touch_and_fail(folder: Folder, name: str) -> None:
        is_target = Path(folder.path).parent.name == table_name
        if commit or not is_target:
            original_touch(folder, name)
        if is_target:
            raise SimulatedCrash(folder.path)

    with patch.object(Folder, "touch", touch_and_fail):
        yield
