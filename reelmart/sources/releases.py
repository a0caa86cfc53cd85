"""Atomic publishing and rollback of a set of tables."""

import uuid

from reelmart.sources.filesystem import create_file, glob_paths
from reelmart.sources.warehouse import Warehouse

PUBLISH, ROLLBACK = "publish", "rollback"


class ReleaseManager:
    """Manages the builds of a set of tables, one directory each, and tracks which is current.

    The release log is a directory of empty files named `<number>.<action>.<build>`. Adding an entry
    switches all tables atomically. Published builds are never modified or deleted.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._home = warehouse.within(name)

    def new_build(self, prefix: str) -> str:
        """Generate a unique build name with the given prefix."""
        return f"{prefix}-{uuid.uuid4().hex[:12]}"

    def tables(self, build: str) -> Warehouse:
        """Return the warehouse that stores a build's tables."""
        return self._home.within(f"builds/{build}")

    def current(self) -> str:
        """Return the name of the currently published build."""
        if not (published := self._published()):
            raise FileNotFoundError(f"No build has been published at {self._home.root}")
        return published[-1]

    def publish(self, build: str) -> None:
        """Switch readers to a build. All of its tables must already be written."""
        self._note(PUBLISH, build)

    def roll_back(self) -> str:
        """Roll back to the previous build and return its name."""
        if len(published := self._published()) < 2:
            raise FileNotFoundError(f"There is no earlier build at {self._home.root}")
        self._note(ROLLBACK, published[-1])
        return published[-2]

    def _entries(self) -> list[list[str]]:
        paths = glob_paths(self._home.spark, self._home.path("log"), "[0-9]*")
        return [path.rpartition("/")[2].split(".", 2) for path in paths]

    def _published(self) -> list[str]:
        builds: list[str] = []
        for _, action, build in self._entries():
            builds = [*builds, build] if action == PUBLISH else builds[:-1]
        return builds

    def _note(self, action: str, build: str) -> None:
        sequence_number = 1 + max(
            (int(entry[0]) for entry in self._entries()), default=0
        )
        create_file(
            self._home.spark,
            self._home.path(f"log/{sequence_number:06d}.{action}.{build}"),
            "",
        )
