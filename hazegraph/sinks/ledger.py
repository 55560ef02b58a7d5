"""Commit log for a small, versioned JSON document. Writing the next version is the commit point."""

import json
from bisect import bisect_left

from hazegraph.filesystem import Location


class VersionLog:
    """A single-writer log of document versions, numbered from 1 and stored one per file."""

    def __init__(self, folder: Location, initial: dict) -> None:
        self._folder = folder
        self.version = 0
        self.content = initial
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, using exponential search to avoid listing the folder."""
        step = 1
        while self._file(self.version + step).exists():
            step *= 2
        if step > 1:
            candidates = range(self.version + step // 2, self.version + step)
            first_missing = bisect_left(
                candidates, True, key=lambda n: not self._file(n).exists()
            )
            self.version = candidates[first_missing - 1]
            self.content = json.loads(self._file(self.version).read_text())

    def commit(self, content: dict) -> None:
        """Write the next version, failing if another writer has already committed it."""
        self._file(self.version + 1).create_text(json.dumps(content))
        self.version += 1
        self.content = content

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"
