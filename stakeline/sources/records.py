"""Small, versioned state records on shared storage, with atomic updates."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from stakeline.sources.files import Folder


class VersionedRecord:
    """A JSON object whose versions are each written atomically to a new numbered file."""

    def __init__(self, parent: Folder, name: str) -> None:
        self._parent = parent
        self._name = name

    def updates(self) -> int:
        """Return the number of versions, using exponential search to avoid listing all files."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda version: not self._exists(version)
        )

    def read(self, version: int | None = None) -> dict[str, Any]:
        """Return the state at ``version`` (default: latest), or ``{}`` before the first update."""
        version = self.updates() if version is None else version
        return (
            json.loads(self._parent.read_text(self._file(version))) if version else {}
        )

    def update(self, **state: Any) -> None:
        """Write ``state`` as a new version."""
        self._parent.create_text(self.next_file(), json.dumps(state, indent=1))

    def next_file(self) -> str:
        """Return the path of the next version's file, relative to the parent folder."""
        return self._file(self.updates() + 1)

    def _exists(self, version: int) -> bool:
        return self._parent.has(self._file(version))

    def _file(self, version: int) -> str:
        return f"{self._name}/{version}.json"
