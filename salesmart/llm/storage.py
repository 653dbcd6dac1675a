"""Files that tasks write and read directly, in any store that pyarrow reaches."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; Hadoop writes ``file:/x`` for ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def publish(store: fs.FileSystem, unfinished: str, final: str) -> None:
    """Give a finished file its name in one step, so that a repeated task leaves one whole copy."""
    store.move(unfinished, final)
