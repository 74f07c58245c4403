"""Binary files that Spark tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else
                                  "file://" + path.removeprefix("file:"))


@contextmanager
def whole_file(path: str) -> Iterator:
    """An output stream whose file appears at ``path`` only once it is complete.

    A task that is run again, or twice at a time, replaces the file with an equal one.
    """
    store, target = _located(path)
    store.create_dir(target.rpartition("/")[0], recursive=True)
    draft = f"{target}.{uuid.uuid4().hex}.draft"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, target)


def open_file(path: str):
    """A seekable input file."""
    store, target = _located(path)
    return store.open_input_file(target)
