"""Crash-safe partition overwrites that write the data only once.

Spark's built-in overwrite drops a partition before its replacement is in place. Here, new files are
staged first and then committed by writing a marker file. Only renames remain after the commit, and
the next writer completes them if this one is interrupted.

Replaced files are archived in ``_replaced``, which is never read: the library does not delete data
stored by an earlier run. A writer deletes a replaced partition only if it published that partition
itself.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from skyledger.sources.files import Folder, ManagedFolder


class Partitions:
    """Manages a table's ``<column>=<value>`` partitions. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self._spark = spark
        self._live = Folder(spark, path)
        self._prefix = f"{column}="
        self._published: set[str] = set()

    def paths(self, values: Iterable[str] | None = None) -> list[str]:
        """Return the paths holding committed data, optionally filtered by partition value."""
        partitions_by_root = {self._live.path: self._names(self._live)}
        if staging := self._pending():
            partitions_by_root[self._live.path] -= self._outdated(staging)
            partitions_by_root[staging.path] = self._names(staging)
        requested = (
            None if values is None else {f"{self._prefix}{value}" for value in values}
        )
        return sorted(
            f"{path}/{name}"
            for path, names in partitions_by_root.items()
            for name in (names if requested is None else names & requested)
        )

    def publish(
        self, write_fn: Callable[[str], None], replace_values: Iterable[str]
    ) -> None:
        """Stage and commit the output of ``write_fn``, replacing the given partitions."""
        staging = ManagedFolder(self._spark, f"{self._live.path}/_staged", "rewrite")
        try:
            write_fn(staging.path)
        except Exception:
            staging.remove()
            raise
        outdated = {f"{self._prefix}{value}" for value in replace_values}
        new_files = set(staging.names(f"{self._prefix}*/*"))
        staging.write_note("_replaces", " ".join(outdated))
        self._live.write_note("_pending", staging.name)
        self._swap(staging)
        staging.remove()
        retained = {
            file for file in self._published if file.partition("/")[0] not in outdated
        }
        self._published = retained | new_files

    def finish(self) -> None:
        """Complete any renames left pending by an interrupted writer."""
        if staging := self._pending():
            self._swap(staging)

    def _swap(self, staging: Folder) -> None:
        self._displace(self._outdated(staging) & self._names(self._live), staging)
        if not staging.read_note("_cleared"):
            staging.write_note("_cleared", "yes")
        live_partitions = self._names(self._live)
        for name in self._names(staging):
            for entry in (
                staging.names(f"{name}/*") if name in live_partitions else [name]
            ):
                staging.move(entry, self._live)
        self._live.write_note("_pending", "")

    def _displace(self, names: set[str], staging: Folder) -> None:
        archive = Folder(
            self._spark,
            f"{self._live.path}/_replaced/{staging.path.rpartition('/')[2]}",
        )
        for name in names:
            is_owned = self._published and self._published.issuperset(
                self._live.names(f"{name}/*")
            )
            if is_owned and isinstance(staging, ManagedFolder):
                self._live.move(name, staging, f"_superseded-{name}")
            else:
                archive.make()
                self._live.move(name, archive)

    def _pending(self) -> Folder | None:
        name = self._live.read_note("_pending")
        return (
            Folder(self._spark, f"{self._live.path}/_staged/{name}") if name else None
        )

    def _outdated(self, staging: Folder) -> set[str]:
        """Return the partitions being replaced, or an empty set once all have been moved out."""
        return (
            set()
            if staging.read_note("_cleared")
            else set(staging.read_note("_replaces").split())
        )

    def _names(self, folder: Folder) -> set[str]:
        return set(folder.names(f"{self._prefix}*"))
