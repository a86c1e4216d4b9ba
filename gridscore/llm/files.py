"""Binary files in the storage that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs

# Most tasks that read files of their own; beyond that, each reads several.
MAX_TASKS = 10_000


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
