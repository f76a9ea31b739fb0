"""Atomic, crash-safe storage for small amounts of state."""

import json

from deedbook.storage.location import Location


class Journal:
    """An append-only log of versioned JSON files. The latest entry is the current state."""

    def __init__(self, folder: Location):
        self._folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the latest entry's version and content, or ``(0, {})`` for an empty journal."""
        name = max(self._folder.names(), default=None)
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), json.loads(
            (self._folder / name).read_text()
        )

    def append(self, base_version: int, entry: dict) -> int:
        """Commit ``entry`` as ``base_version + 1``. Fail if that version already exists."""
        text = json.dumps(entry, indent=2, sort_keys=True)
        (self._folder / f"{base_version + 1:08d}.json").publish_text(text)
        return base_version + 1
