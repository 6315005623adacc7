"""Version log for incrementally updated tables.

Each write goes to a new ``_versions/table_version=N`` folder and becomes visible once its commit marker exists.
An interrupted job therefore leaves the previous data readable, and writes never delete files.
The leading underscore stops plain Parquet readers from treating the versions as partitions of one table.
Concurrent writers to one table are not supported.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fillgauge.files import SharedPath

VERSION_COLUMN = "table_version"
_MANIFEST_FILE = "_manifest.json"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class TableVersion:
    """A committed write that supersedes versions from ``replaces_from`` onward and applies on top of older ones."""

    number: int
    folder: str
    schema: StructType
    replaces_from: int
    batch_id: int | None


class VersionLog:
    """Tracks and commits the versions of one table.

    The last written version number and the live versions' metadata are cached, so the cost of a micro-batch
    does not grow with the number of previous batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = SharedPath(spark, path) / "_versions"
        self._last_written: int | None = None
        self._known: dict[int, TableVersion] = {}

    def _numbers(self) -> list[int]:
        prefix = f"{VERSION_COLUMN}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.root.child_names()
            if name.startswith(prefix)
        )

    def _last_number(self) -> int:
        if self._last_written and not self._folder(self._last_written + 1).exists():
            return self._last_written
        return max(self._numbers(), default=0)

    def _folder(self, number: int) -> SharedPath:
        return self.root / f"{VERSION_COLUMN}={number}"

    def _finished(self, number: int) -> TableVersion | None:
        folder = self._folder(number)
        if not (folder / _COMMIT_MARKER).exists():
            return None
        manifest = json.loads((folder / _MANIFEST_FILE).read_text())
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(
            number, str(folder), schema, manifest["replaces_from"], manifest["batch_id"]
        )

    def _live_newest_first(self) -> Iterator[TableVersion]:
        number = self._last_number()
        while number > 0:
            if version := self._known.get(number) or self._finished(number):
                yield version
                number = version.replaces_from
            number -= 1

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self._live_newest_first(), None)

    def live(self) -> list[TableVersion]:
        """Return the versions in the current snapshot, oldest first."""
        versions = list(self._live_newest_first())
        if not versions:
            raise FileNotFoundError(f"Nothing has been published under {self.root}")
        self._known = {version.number: version for version in versions}
        return versions[::-1]

    def superseded(self) -> list[str]:
        """Return the version folders that new readers no longer need, for a retention job to delete."""
        live_numbers = [version.number for version in self.live()]
        return [
            str(self._folder(number))
            for number in self._numbers()
            if number < live_numbers[-1] and number not in live_numbers
        ]

    def publish(
        self,
        write_fn: Callable[[str], None],
        schema: StructType,
        *,
        replaces_from: int | None = 0,
        batch_id: int | None = None,
    ) -> TableVersion:
        """Call ``write_fn`` on a new version folder, then commit the version.

        By default it supersedes all earlier versions. Pass ``replaces_from=None`` to append instead.
        """
        number = self._last_number() + 1
        replaces_from = number if replaces_from is None else replaces_from
        folder = self._folder(number)
        write_fn(str(folder))
        manifest = {
            "schema": schema.jsonValue(),
            "replaces_from": replaces_from,
            "batch_id": batch_id,
        }
        (folder / _MANIFEST_FILE).create(json.dumps(manifest))
        (folder / _COMMIT_MARKER).create()
        self._last_written = number
        return TableVersion(number, str(folder), schema, replaces_from, batch_id)
