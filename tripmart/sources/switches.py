"""Blue-green releases: write to the idle copy, then switch readers to it atomically."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripmart.sources import files

_SLOTS = ("blue", "green")


@dataclass(frozen=True)
class BlueGreenReleases:
    """Two folders under ``root`` that alternate between live and idle.

    A marker file is named after the number of committed releases, which determines the live folder. A run
    that fails before renaming the marker leaves the live folder unchanged. At most two copies are
    stored, and a reader of release N stays valid until release N + 2 begins.
    """

    spark: SparkSession
    root: str

    def count(self) -> int:
        """Return the number of committed releases."""
        return max(
            map(int, files.list_names(self.spark, f"{self.root}/released")), default=0
        )

    def live(self) -> str:
        """Return the folder of the latest committed release."""
        version = self.count()
        if version == 0:
            raise FileNotFoundError(f"nothing has been released under {self.root}")
        return self._folder(version)

    def idle(self) -> str:
        """Return the folder that the next release will make live."""
        return self._folder(self.count() + 1)

    @contextmanager
    def release(self) -> Iterator[str]:
        """Yield the idle folder for writing, and make it live if the block exits without an error."""
        version = self.count()
        yield self._folder(version + 1)
        if version:
            files.move(
                self.spark,
                f"{self.root}/released/{version}",
                f"{self.root}/released/{version + 1}",
            )
        else:
            files.create(self.spark, f"{self.root}/released/1")

    def _folder(self, version: int) -> str:
        return f"{self.root}/{_SLOTS[version % 2]}"


class JsonState(BlueGreenReleases):
    """A small set of settings or counters, stored as JSON and replaced atomically."""

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        version = self.count()
        return (
            json.loads(
                files.read_text(self.spark, f"{self._folder(version)}/note.json")
            )
            if version
            else {}
        )

    def write(self, state: dict) -> None:
        """Replace the stored state."""
        with self.release() as folder:
            files.write_text(self.spark, f"{folder}/note.json", json.dumps(state))
